"""Jobs that store tables: what they store equals the reports they stand for."""

import os

from bazaarlens import operators as ops
from bazaarlens.plans import jobs
from bazaarlens.sources import load_tables
from tests.conftest import data_root


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_report_suite_stores_each_report(spark):
    folder = os.path.join(data_root(), "sf0.001")
    result = jobs.report_suite(spark, folder).collect()
    assert sorted(r["report_name"] for r in result) == sorted(jobs.SUITE_REPORTS)
    t = load_tables(spark, folder)
    for row in result:
        stored = spark.read.parquet(row["path"])
        assert stored.count() == row["rows"]
        _same(stored, getattr(ops, row["report_name"])(t))


def test_stored_tables_equal_their_reports(spark):
    folder = os.path.join(data_root(), "sf0.001")
    t = load_tables(spark, folder)
    _same(jobs.order_totals(spark, folder), ops.order_totals(t))
    _same(jobs.enriched_order_items(spark, folder), ops.enriched_order_items(t))


def test_derived_tables_replace_recomputation(spark):
    folder = os.path.join(data_root(), "sf0.001")
    t = load_tables(spark, folder)
    marker = ops.order_totals(t).limit(1)
    assert ops.order_totals(t.with_derived(order_totals=marker)) is marker
