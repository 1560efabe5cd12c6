"""Checked loading: declared columns and types, nothing else changed."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bazaarlens.plans import jobs
from bazaarlens.sources import SchemaMismatch, read_table
from bazaarlens.sources.schemas import TABLE_NAMES
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_root


def _copy_tables(spark, folder, out, change=None):
    for name in TABLE_NAMES:
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        if change and name in change:
            df = change[name](df)
        df.write.parquet(f"{out}/{name}.parquet")


def test_row_counts_match_sources(spark):
    folder = os.path.join(data_root(), "sf0.001")
    cols, expected = duckdb_rows(jobs.LOAD_MARKETPLACE_TABLES_SQL, folder)
    assert_same_rows(jobs.load_marketplace_tables(spark, folder), cols, expected)


def test_missing_column_fails(spark):
    folder = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="bazaarlens-missing-")
    _copy_tables(spark, folder, out, {"order_items": lambda df: df.drop("freight_value")})
    with pytest.raises(SchemaMismatch, match="freight_value: missing"):
        jobs.load_marketplace_tables(spark, out)


def test_mistyped_column_fails(spark):
    folder = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="bazaarlens-mistyped-")
    _copy_tables(spark, folder, out, {"shop_orders": lambda df: df.withColumn("order_approved_at", F.col("order_approved_at").cast("string"))})
    with pytest.raises(SchemaMismatch, match="order_approved_at"):
        read_table(spark, out, "shop_orders")


def test_undeclared_columns_dropped_and_narrow_ints_widened(spark):
    folder = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="bazaarlens-extra-")
    _copy_tables(
        spark,
        folder,
        out,
        {"order_items": lambda df: df.withColumn("note", F.lit("x")).withColumn("order_item_id", F.col("order_item_id").cast("short"))},
    )
    df = read_table(spark, out, "order_items")
    assert "note" not in df.columns
    assert dict(df.dtypes)["order_item_id"] == "int"
    assert df.count() == spark.read.parquet(f"{folder}/order_items.parquet").count()


def test_a_column_dropped_between_two_reads_is_noticed(spark):
    source = os.path.join(data_root(), "sf0.001", "order_items.parquet")
    folder = tempfile.mkdtemp(prefix="bazaarlens-changed-")
    lines = spark.read.parquet(source)
    lines.write.parquet(f"{folder}/order_items.parquet")
    assert read_table(spark, folder, "order_items").count() > 0
    lines.drop("freight_value").write.mode("overwrite").parquet(f"{folder}/order_items.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "order_items")
