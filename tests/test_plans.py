"""Plan shape: no Python in the hot path, no Cartesian products, filters reach the scan."""

import contextlib
import io
import os

import pytest

from bazaarlens import operators as ops
from bazaarlens.sources import load_tables
from tests.conftest import data_root

REPORTS = [
    "monthly_order_volume",
    "quarterly_sales_growth",
    "category_sales_share",
    "category_pareto",
    "pareto_top_categories",
    "fulfillment_lead_times",
    "on_time_delivery",
    "delivery_stages_by_state",
    "payment_method_mix",
    "order_payment_lines",
    "price_histogram",
    "price_band_distribution",
    "price_summary",
    "customer_price_stats",
    "customer_price_stats_approx",
    "customer_state_share",
    "state_demand_supply",
    "states_without_supply",
    "order_status_snapshot",
    "shipping_lanes",
    "category_fulfillment",
    "monthly_order_value",
    "top_sellers",
    "monthly_delivery_performance",
    "customer_order_frequency",
    "freight_by_weight",
    "purchase_time_profile",
    "payment_reconciliation",
    "category_price_stats",
    "referential_integrity",
    "products_bought_together",
    "customer_segments",
    "pareto_top_products",
    "lane_distance_costs",
    "satisfaction_drivers",
    "stage_duration_curves",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def t(spark):
    return load_tables(spark, os.path.join(data_root(), "sf0.001"))


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian(t, name):
    plan = plan_text(getattr(ops, name)(t))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, (name, banned)


def test_payment_mix_does_not_read_item_lines(t):
    assert "order_items" not in plan_text(ops.payment_method_mix(t))


def test_period_filters_reach_the_scan(t):
    for df, column in [
        (ops.order_status_snapshot(t), "order_purchase_timestamp"),
        (ops.quarterly_sales_growth(t), "order_purchase_timestamp"),
        (ops.category_sales(t), "order_approved_at"),
    ]:
        plan = plan_text(df)
        pushed = [line for line in plan.split("\n") if "PushedFilters" in line]
        assert any(f"GreaterThanOrEqual({column}" in line for line in pushed), plan


def test_scans_read_only_needed_columns(t):
    plan = plan_text(ops.monthly_order_volume(t))
    scans = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert scans and all("order_purchase_timestamp" in s and "customer_id" not in s for s in scans)


def test_line_reports_read_item_lines_once_with_hash_aggregates(t):
    # Removing copies and rolling up per order reuse the order_id partitioning.
    for df in (ops.monthly_order_value(t), ops.shipping_lanes(t)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        item_scans = [line for line in plan.split("\n") if "FileScan" in line and "order_item_id" in line]
        assert len(item_scans) == 1, plan
        assert "SortAggregate" not in plan, plan


def test_top_sellers_has_no_single_partition_window(t):
    plan = plan_text(ops.top_sellers(t))
    assert "Window" not in plan and "TakeOrderedAndProject" in plan


def shuffled_by_order_id(t, report) -> int:
    """Exchanges on order_id in the report's plan, with broadcast joins off as on large tables."""
    spark = t.shop_orders.sparkSession
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(report(t))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    return sum("hashpartitioning(order_id" in line for line in text.split("\n"))


@pytest.mark.parametrize(
    "name, sides",
    [
        # orders, line sums and payment sums
        ("payment_reconciliation", 3),
        # approved order rows, payments and item sums
        ("order_payment_lines", 3),
        # payments and approved order ids
        ("payment_method_mix", 2),
        ("payment_installments_mix", 2),
    ],
)
def test_each_side_is_shuffled_by_order_id_once(t, name, sides):
    # Removing copies and counting per payment reuse the order_id
    # partitioning that the joins need, so no side is shuffled twice.
    assert shuffled_by_order_id(t, getattr(ops, name)) == sides


@pytest.mark.parametrize("name", ["customer_price_stats", "price_summary", "category_price_stats"])
def test_exact_median_computes_its_histogram_once(t, name):
    # The (group, value) histogram is stored when the report is built; every
    # branch of the plan reads it instead of scanning the raw tables again.
    plan = plan_text(getattr(ops, name)(t))
    assert "value-counts" in plan
    for raw in ("order_items", "shop_orders"):
        assert f"{raw}.parquet" not in plan, plan


@pytest.mark.parametrize("name", ["price_histogram", "price_band_distribution", "price_summary_approx"])
def test_price_reports_skip_category_lookups(t, name):
    # Per (order, product) totals need no category, so products and
    # category_names are not read.
    plan = plan_text(getattr(ops, name)(t))
    assert "products.parquet" not in plan and "category_names.parquet" not in plan, plan
