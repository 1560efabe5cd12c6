"""Streams over appended files: late rows, restarts and the order totals upsert.

The input is a table split into several Parquet files in file order; the
stream processes one file per micro-batch and is stopped and restarted
between files, as when files keep arriving.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bazaarlens import operators as ops
from bazaarlens.sources import load_tables
from bazaarlens.sources.tables import SchemaMismatch
from bazaarlens.streaming import (
    batch_totals,
    order_totals_table,
    run_daily_sales,
    run_monthly_order_volume,
    run_order_status_counts,
    run_order_totals_upsert,
)
from bazaarlens.streaming.daily import DAILY_SALES_STREAM_SQL
from bazaarlens.streaming.versions import OtherCheckpoint
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_root


def _split(spark, folder, name, parts):
    """Write ``name`` as ``parts`` files of consecutive rows; return the file paths in order."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    rows = df.collect()
    out = tempfile.mkdtemp(prefix=f"bazaarlens-{name}-")
    size = len(rows) // parts + 1
    paths = []
    for i in range(parts):
        chunk = rows[i * size : (i + 1) * size]
        written = os.path.join(out, f"batch-{i:03d}")
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(written)
        (single,) = [f for f in os.listdir(written) if f.endswith(".parquet")]
        paths.append((os.path.join(written, single), f"part-{i:03d}.parquet"))
    return paths


def _stage(paths, upto, folder):
    """Make the first ``upto`` files visible under ``folder`` (as links, so nothing is copied)."""
    for path, name in paths[:upto]:
        target = os.path.join(folder, name)
        if not os.path.exists(target):
            os.symlink(path, target)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_monthly_counts_survive_restart(spark):
    folder = os.path.join(data_root(), "sf0.001")
    paths = _split(spark, folder, "shop_orders", 4)
    run = tempfile.mkdtemp(prefix="bazaarlens-monthly-")
    source = os.path.join(run, "source")
    os.makedirs(source)
    _stage(paths, 2, source)
    run_monthly_order_volume(spark, source, f"{run}/table", f"{run}/ckpt", max_files_per_trigger=1)
    _stage(paths, 4, source)
    got = run_monthly_order_volume(spark, source, f"{run}/table", f"{run}/ckpt", max_files_per_trigger=1)
    _same(got, ops.monthly_order_volume(load_tables(spark, folder)))
    # A third run with no new files changes nothing.
    again = run_monthly_order_volume(spark, source, f"{run}/table", f"{run}/ckpt", max_files_per_trigger=1)
    _same(again, got)


def test_status_counts_exact_across_batches(spark):
    folder = os.path.join(data_root(), "sf0.001")
    paths = _split(spark, folder, "shop_orders", 3)
    run = tempfile.mkdtemp(prefix="bazaarlens-status-")
    source = os.path.join(run, "source")
    os.makedirs(source)
    _stage(paths, 1, source)
    run_order_status_counts(spark, source, f"{run}/table", f"{run}/ckpt", max_files_per_trigger=1)
    _stage(paths, 3, source)
    got = run_order_status_counts(spark, source, f"{run}/table", f"{run}/ckpt", max_files_per_trigger=1)
    _same(got, ops.order_status_snapshot(load_tables(spark, folder), since="1900-01-01"))


def test_order_totals_upsert_merges_late_lines(spark):
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root(), "sf0.001")
    paths = _split(spark, folder, "order_items", 4)
    run = tempfile.mkdtemp(prefix="bazaarlens-upsert-")
    source = os.path.join(run, "source")
    os.makedirs(source)
    _stage(paths, 3, source)
    run_order_totals_upsert(spark, source, f"{run}/table", f"{run}/ckpt", max_files_per_trigger=1)
    _stage(paths, 4, source)
    got = run_order_totals_upsert(spark, source, f"{run}/table", f"{run}/ckpt", max_files_per_trigger=1)
    want = ops.order_totals(load_tables(spark, folder))
    assert got.groupBy("order_id").count().where(F.col("count") > 1).count() == 0
    _same(got, want)


def _newest_base(spark, table):
    newest = max(os.listdir(f"{table}/base"), key=lambda name: int(name.rpartition("=")[2]) if "=" in name else -1)
    return spark.read.parquet(f"{table}/base/{newest}")


def test_stored_order_totals_hold_one_row_per_order_after_every_run(spark):
    folder = os.path.join(data_root(), "sf0.001")
    paths = _split(spark, folder, "order_items", 4)
    run = tempfile.mkdtemp(prefix="bazaarlens-upsert-base-")
    source = os.path.join(run, "source")
    os.makedirs(source)
    for upto in (3, 4):
        _stage(paths, upto, source)
        run_order_totals_upsert(spark, source, f"{run}/table", f"{run}/ckpt", max_files_per_trigger=1)
    _same(_newest_base(spark, f"{run}/table"), ops.order_totals(load_tables(spark, folder)))


@pytest.mark.parametrize(
    "job, name",
    [(run_order_totals_upsert, "order_items"), (run_order_status_counts, "shop_orders"), (run_monthly_order_volume, "shop_orders")],
)
def test_another_checkpoint_is_refused(spark, job, name):
    # Its batches would start at 0 again and pass for those already stored.
    paths = _split(spark, os.path.join(data_root(), "sf0.001"), name, 2)
    run = tempfile.mkdtemp(prefix="bazaarlens-checkpoints-")
    source = os.path.join(run, "source")
    os.makedirs(source)
    _stage(paths, 1, source)
    first = job(spark, source, f"{run}/table", f"{run}/ckpt").collect()
    _stage(paths, 2, source)
    with pytest.raises(OtherCheckpoint):
        job(spark, source, f"{run}/table", f"{run}/new")
    job(spark, source, f"{run}/other", f"{run}/new")
    with pytest.raises(OtherCheckpoint):
        job(spark, source, f"{run}/table", f"{run}/new")
    assert job(spark, source, f"{run}/table", f"{run}/ckpt/").collect() != first


def test_order_totals_batch_replay_counts_once(spark):
    folder = os.path.join(data_root(), "sf0.001")
    lines = load_tables(spark, folder).order_items
    first = batch_totals(lines.where(F.col("order_item_id") == 1))
    rest = batch_totals(lines.where((F.col("order_item_id") != 1) | F.col("order_item_id").isNull()))
    path = tempfile.mkdtemp(prefix="bazaarlens-upsert-replay-")
    table = order_totals_table(spark, path)
    table.add(first, 0)
    table.fold()
    table.add(rest, 1)
    # The same batch handed over again, as after a failure before its commit.
    table.add(rest, 1)
    want = ops.order_totals(load_tables(spark, folder))
    _same(table.read(), want)
    table.fold()
    table.fold()
    _same(_newest_base(spark, path), want)


def test_stream_refuses_files_without_a_declared_column(spark):
    folder = os.path.join(data_root(), "sf0.001")
    run = tempfile.mkdtemp(prefix="bazaarlens-schema-")
    for name, job in (("order_items", run_order_totals_upsert), ("shop_orders", run_order_status_counts)):
        stored = spark.read.parquet(f"{folder}/{name}.parquet")
        stored.drop(stored.columns[-1]).write.parquet(f"{run}/{name}")
        with pytest.raises(SchemaMismatch):
            job(spark, f"{run}/{name}", f"{run}/{name}-table", f"{run}/{name}-ckpt")


@pytest.mark.parametrize("ahead, behind", [("shop_orders", "order_items"), ("order_items", "shop_orders")])
def test_daily_sales_match_orders_and_lines_that_arrive_far_apart(spark, ahead, behind):
    folder = os.path.join(data_root(), "sf0.001")
    run = tempfile.mkdtemp(prefix="bazaarlens-daily-")
    paths = {name: _split(spark, folder, name, 3) for name in (ahead, behind)}
    # The first file arrives once more at the end.
    for files in paths.values():
        files.append((files[0][0], "part-again.parquet"))
    for name in paths:
        os.makedirs(os.path.join(run, name))
    for upto in ({ahead: 3, behind: 1}, {ahead: 3, behind: 2}, {ahead: 4, behind: 4}, {ahead: 4, behind: 4}):
        for name, files in upto.items():
            _stage(paths[name], files, os.path.join(run, name))
        got = run_daily_sales(
            spark, f"{run}/shop_orders", f"{run}/order_items", f"{run}/table", f"{run}/ckpt", max_files_per_trigger=1
        )
    assert_same_rows(got, *duckdb_rows(DAILY_SALES_STREAM_SQL, folder))
