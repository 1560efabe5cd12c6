"""Exact rounding, exact and approximate medians, against brute force in Python."""

import math
import os
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bazaarlens import operators as ops
from bazaarlens.functions.numbers import rounded_ratio
from bazaarlens.operators.pricing import _median_from_histogram
from bazaarlens.sources import load_tables
from tests.conftest import data_root
from tests.fixture import fixture_tables


def half_away(n: int, d: int, digits: int) -> float:
    q = (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)
    return float(q)


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(-(10**15), 10**15).filter(lambda x: x != 0)),
        min_size=1,
        max_size=30,
    ),
    st.integers(0, 4),
)
def test_rounded_ratio_matches_decimal(spark, pairs, digits):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d", digits)).collect()]
    # Python's Decimal keeps 28 digits, enough for these quotients.
    assert got == [half_away(n, d, digits) for n, d in pairs]


def test_rounded_ratio_halves_and_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (29, 200), (1, 0), (None, 3)], "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d", 2)).collect()]
    assert got == [0.13, -0.13, 0.15, None, None]


def _brute_median(values):
    v = sorted(values)
    n = len(v)
    return (v[(n - 1) // 2] + v[n // 2]) / 2


def test_exact_median_by_group(spark):
    rng = random.Random(7)
    rows = []
    for g in range(40):
        # Group 0 is hot: it holds about a third of all rows.
        size = 600 if g == 0 else rng.randint(1, 30)
        rows += [(g, rng.choice([None, rng.randint(0, 50)])) for _ in range(size)]
    rows.append((99, None))
    # A wide group with many distinct values spans many value buckets.
    rows += [(100, rng.randint(-(10**6), 10**6)) for _ in range(5001)]
    df = spark.createDataFrame(rows, "g int, v long")
    got = {r["g"]: (r["n"], r["median"]) for r in _median_from_histogram(df, ["g"], "v").collect()}
    for g in {r[0] for r in rows}:
        values = [v for k, v in rows if k == g and v is not None]
        if values:
            assert got[g] == (len(values), _brute_median(values))
        else:
            assert got[g] == (None, None)


def test_exact_median_single_group(spark):
    rng = random.Random(11)
    for size in (1, 2, 7, 4000):
        values = [rng.randint(0, 10**7) for _ in range(size)] + [rng.randint(0, 3) for _ in range(size)]
        df = spark.createDataFrame([(v,) for v in values], "v long")
        got = _median_from_histogram(df, [], "v").first()
        assert (got["n"], got["total"], got["median"]) == (len(values), sum(values), _brute_median(values))


def test_exact_median_of_weighted_rows(spark):
    # Each row stands for ``w`` equal values; the result must equal the
    # median of the expanded values, also when one value carries most weight.
    rng = random.Random(13)
    rows = [(g, rng.randint(0, 500), rng.randint(1, 40)) for g in range(6) for _ in range(rng.randint(1, 60))]
    rows.append((0, 250, 5000))
    df = spark.createDataFrame(rows, "g int, v long, w long")
    got = {r["g"]: (r["n"], r["total"], r["median"]) for r in _median_from_histogram(df, ["g"], "v", weight="w").collect()}
    for g in {r[0] for r in rows}:
        values = [v for k, v, w in rows if k == g for _ in range(w)]
        assert got[g] == (len(values), sum(values), _brute_median(values))


def _rank_ok(values, picked, tolerance):
    v = sorted(values)
    n = len(v)
    if n <= 2:
        return picked in v
    allowed = math.ceil(tolerance * n)
    middle = n / 2
    ranks = [i + 1 for i, x in enumerate(v) if x == picked]
    return any(abs(r - middle) <= allowed + 1 for r in ranks)


def test_approx_medians_within_rank_tolerance(spark):
    folder = os.path.join(data_root(), "sf0.01")
    t = load_tables(spark, folder)
    exact = {r[0]: r[1:] for r in ops.customer_price_stats(t).collect()}
    approx = ops.customer_price_stats_approx(t).collect()
    assert len(approx) == len(exact)
    totals = (
        t.shop_orders.join(ops.order_totals(t), "order_id")
        .where(F.col("total_price").isNotNull())
        .groupBy("customer_id")
        .agg(F.collect_list(F.col("total_price").cast("double")).alias("v"))
        .collect()
    )
    values = {r[0]: r[1] for r in totals}
    for customer_id, avg_price, median_price in approx:
        assert avg_price == exact[customer_id][0]
        if customer_id in values:
            assert _rank_ok(values[customer_id], median_price, 0.01)
    summary = ops.price_summary_approx(t).first()
    exact_summary = ops.price_summary(t).first()
    assert summary[0] == exact_summary[0]
    all_totals = [r[0] for r in ops.order_product_totals(t).where(F.col("total_price").isNotNull()).select(F.col("total_price").cast("double")).collect()]
    assert _rank_ok(all_totals, summary[1], 0.01)


@pytest.mark.parametrize("partitions", ["1", "16"])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    folder = os.path.join(data_root(), "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        t = load_tables(spark, folder)
        got = sorted(tuple(r) for r in ops.customer_price_stats(t).collect())
        pareto = sorted(tuple(r) for r in ops.category_pareto(t).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    t = load_tables(spark, folder)
    assert got == sorted(tuple(r) for r in ops.customer_price_stats(t).collect())
    assert pareto == sorted(tuple(r) for r in ops.category_pareto(t).collect())


@pytest.mark.parametrize(
    "name",
    [
        "shipping_lanes",
        "monthly_order_value",
        "top_sellers",
        "payment_reconciliation",
        "category_price_stats",
        "enriched_order_items",
    ],
)
def test_reports_that_reuse_partitioning_do_not_depend_on_it(spark, name):
    # Removing copies and joining on a reused partitioning must give the same
    # rows whatever the number of shuffle partitions, on the odd-rows folder
    # where copies and repeated keys are common.
    folder = os.path.join(data_root(), "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "7", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            df = getattr(ops, name)(load_tables(spark, folder))
            results.append(sorted((tuple(r) for r in df.collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]


@pytest.mark.parametrize("name", ["price_summary", "customer_price_stats", "category_price_stats", "top_sellers"])
def test_no_checkpoint_folder_is_needed(spark, monkeypatch, name):
    def refused(self, *args):
        raise RuntimeError("Checkpoint directory has not been set")

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", refused)
    assert getattr(ops, name)(fixture_tables(spark)).count() > 0
