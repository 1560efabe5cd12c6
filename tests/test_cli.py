"""The command-line entry: job discovery, writing a result, rejecting unknown jobs."""

import os

import pytest

from bazaarlens.__main__ import available_jobs, main
from bazaarlens.plans import jobs
from tests.conftest import data_root


def test_every_folder_job_is_available():
    names = set(available_jobs())
    assert {"monthly_order_volume", "report_suite", "payment_reconciliation", "order_totals_upsert"} <= names
    # Helpers with other arguments are not jobs.
    assert "store_typed_tables" not in names and "table_files" not in names


def test_writes_the_job_result(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    out = os.path.join(scratch_dir, "cli-monthly-order-volume")
    main(["monthly_order_volume", folder, "--output", out])
    expected = jobs.monthly_order_volume(spark, folder)
    got = spark.read.parquet(out)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_rejects_an_unknown_job():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
