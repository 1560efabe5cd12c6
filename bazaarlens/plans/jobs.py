"""Runnable jobs: each takes a Spark session and the folder holding the raw
tables (``<folder>/<table>.parquet``) and returns the report as a DataFrame.

Reports that only read return a DataFrame that runs when the caller acts on
it; some first store an intermediate table that their plan reads more than once.
Jobs whose purpose is to store a table (typed copies, the
enriched item lines, the order totals, the report suite) write it to a fresh
folder under the session's checkpoint folder and return the stored table.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens import operators as ops
from bazaarlens import streaming
from bazaarlens.plans.cleaning import clean_tables
from bazaarlens.plans.storage import new_run_folder, write_table
from bazaarlens.sources.schemas import TABLE_NAMES
from bazaarlens.sources.tables import MarketplaceTables, load_tables, read_table


def _report(operator: Callable[[MarketplaceTables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The operator as a job over a folder of tables, with its default parameters."""

    def job(spark: SparkSession, folder: str) -> DataFrame:
        return operator(load_tables(spark, folder))

    job.__name__ = job.__qualname__ = operator.__name__
    job.__doc__ = operator.__doc__
    return job


# Intermediate tables


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Roll item lines up per order and store the order totals table."""
    out = new_run_folder(spark, "order_totals")
    return write_table(ops.order_totals(load_tables(spark, folder)), out)


orders_with_totals = _report(ops.orders_with_totals)
order_product_totals = _report(ops.order_product_totals)


def enriched_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalise item lines with category, English name and seller state, and store them."""
    out = new_run_folder(spark, "enriched_order_items")
    return write_table(ops.enriched_order_items(load_tables(spark, folder)), out)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sum up sales for every choice of month, category and customer state, and store the cube."""
    out = new_run_folder(spark, "sales_cube")
    return write_table(ops.sales_cube(load_tables(spark, folder)), out)


# Sales over time

monthly_order_volume = _report(ops.monthly_order_volume)
quarterly_sales = _report(ops.quarterly_sales)
quarterly_sales_growth = _report(ops.quarterly_sales_growth)
quarterly_sales_growth_all = _report(ops.quarterly_sales_growth_all)
sales_change_drivers = _report(ops.sales_change_drivers)
order_status_snapshot = _report(ops.order_status_snapshot)
open_order_ageing = _report(ops.open_order_ageing)
order_status_by_month = _report(ops.order_status_by_month)
repeat_customer_share = _report(ops.repeat_customer_share)
monthly_order_value = _report(ops.monthly_order_value)
purchase_time_profile = _report(ops.purchase_time_profile)
customer_order_frequency = _report(ops.customer_order_frequency)


# Categories

category_sales = _report(ops.category_sales)
category_sales_share = _report(ops.category_sales_share)
category_sales_pct = _report(ops.category_sales_pct)
category_pareto = _report(ops.category_pareto)
pareto_top_categories = _report(ops.pareto_top_categories)
category_sales_share_by_year = _report(ops.category_sales_share_by_year)
category_sales_forecast = _report(ops.category_sales_forecast)


# Products and customers

pareto_top_products = _report(ops.pareto_top_products)
products_bought_together = _report(ops.products_bought_together)
customer_segments = _report(ops.customer_segments)
satisfaction_drivers = _report(ops.satisfaction_drivers)


# Fulfillment

order_backlog_by_day = _report(ops.order_backlog_by_day)
late_delivery_risk = _report(ops.late_delivery_risk)
stage_duration_curves = _report(ops.stage_duration_curves)
distribution_centres = _report(ops.distribution_centres)
lane_distance_costs = _report(ops.lane_distance_costs)
delivery_stages = _report(ops.delivery_stages)
fulfillment_lead_times = _report(ops.fulfillment_lead_times)
on_time_delivery = _report(ops.on_time_delivery)
on_time_rate = _report(ops.on_time_rate)
delivery_stages_by_state = _report(ops.delivery_stages_by_state)
late_orders = _report(ops.late_orders)
seller_handover_delays = _report(ops.seller_handover_delays)
shipping_lanes = _report(ops.shipping_lanes)
category_fulfillment = _report(ops.category_fulfillment)
monthly_delivery_performance = _report(ops.monthly_delivery_performance)
freight_by_weight = _report(ops.freight_by_weight)


# Sellers

top_sellers = _report(ops.top_sellers)
seller_scorecard = _report(ops.seller_scorecard)
key_sellers = _report(ops.key_sellers)


# Payments

order_payment_lines = _report(ops.order_payment_lines)
payment_method_mix = _report(ops.payment_method_mix)
payment_installments_mix = _report(ops.payment_installments_mix)
payment_reconciliation = _report(ops.payment_reconciliation)


# Prices

price_histogram = _report(ops.price_histogram)
price_band_distribution = _report(ops.price_band_distribution)
price_summary = _report(ops.price_summary)
price_summary_approx = _report(ops.price_summary_approx)
customer_price_stats = _report(ops.customer_price_stats)
customer_price_stats_approx = _report(ops.customer_price_stats_approx)
category_price_stats = _report(ops.category_price_stats)


# Geography

state_demand = _report(ops.state_demand)
state_supply = _report(ops.state_supply)
customer_state_share = _report(ops.customer_state_share)
state_demand_supply = _report(ops.state_demand_supply)
top_customer_states = _report(ops.top_customer_states)
states_without_supply = _report(ops.states_without_supply)


# Loading


def _row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    result = counts[0]
    for df in counts[1:]:
        result = result.unionByName(df)
    return result


def store_typed_tables(
    spark: SparkSession, folder: str, out: str, parallel_jobs: int = 4
) -> dict[str, DataFrame]:
    """Read the seven tables with their declared schemas and store typed copies under ``out``.

    A missing or mistyped column fails before anything is written.  Rows
    pass unchanged: no dedup, no fixes.  Returns the stored tables.
    """
    typed = {name: read_table(spark, folder, name) for name in TABLE_NAMES}

    def store(name: str) -> DataFrame:
        return write_table(typed[name], f"{out}/{name}.parquet")

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        return dict(zip(TABLE_NAMES, pool.map(store, TABLE_NAMES)))


referential_integrity = _report(ops.referential_integrity)


def clean_marketplace_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store clean copies of the nine tables; one row per table of what was removed or set aside."""
    return clean_tables(spark, folder, new_run_folder(spark, "clean_tables"))


def load_marketplace_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Check and store typed copies of the seven tables; one row of row count per table."""
    stored = store_typed_tables(spark, folder, new_run_folder(spark, "typed_tables"))
    return _row_counts(spark, stored)


# DuckDB statement stating the row counts, over views named after the tables.
LOAD_MARKETPLACE_TABLES_SQL = """
SELECT 'shop_orders' AS table_name, count(*) AS rows FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'order_payments', count(*) FROM order_payments
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'category_names', count(*) FROM category_names
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'sellers', count(*) FROM sellers
"""


# The twelve reports of the suite, by output table name.
SUITE_REPORTS = (
    "monthly_order_volume",
    "quarterly_sales_growth",
    "category_sales_share",
    "category_pareto",
    "fulfillment_lead_times",
    "on_time_delivery",
    "payment_method_mix",
    "price_histogram",
    "price_band_distribution",
    "customer_state_share",
    "state_demand_supply",
    "order_status_snapshot",
)


def report_suite(spark: SparkSession, folder: str, parallel_jobs: int = 4) -> DataFrame:
    """Run the twelve reports from the raw tables and store each as its own table.

    The raw tables are checked against their declared schemas first, and the
    order totals and order-and-product totals, which several reports read,
    are stored once in the run folder and read back from there.  The
    reports are independent, so up to ``parallel_jobs`` of them are
    submitted at once; Spark runs their stages side by side, which keeps the
    cluster busy through each report's small final stages.  Returns one row
    per report: its name, the rows written and the stored table's path.
    """
    run = new_run_folder(spark, "report_suite")
    raw = load_tables(spark, folder, lazy=False)
    # Intermediates that several reports share are computed and stored once.
    tables = raw.with_derived(
        order_totals=write_table(ops.order_totals(raw), f"{run}/shared/order_totals.parquet"),
        order_product_totals=write_table(
            ops.order_product_totals(raw), f"{run}/shared/order_product_totals.parquet"
        ),
    )

    def store(name: str) -> DataFrame:
        return write_table(getattr(ops, name)(tables), f"{run}/{name}.parquet")

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        written = dict(zip(SUITE_REPORTS, pool.map(store, SUITE_REPORTS)))
    return _row_counts(spark, written).select(
        F.col("table_name").alias("report_name"),
        "rows",
        F.concat(F.lit(f"{run}/"), F.col("table_name"), F.lit(".parquet")).alias("path"),
    )


# Streams over the stored files of a table


def table_files(folder: str, name: str) -> str:
    """The Parquet files of one table as a pattern a file stream source accepts.

    ``<name>.parquet`` may be one file or a folder of part files.  A stream
    source needs a folder or a glob, so the name is wrapped in a one-choice
    glob, which matches exactly that path.
    """
    return f"{folder.rstrip('/')}/{{{name}}}.parquet"


def monthly_order_volume_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream shop_orders into running monthly counts; newest month first."""
    run = new_run_folder(spark, "monthly_order_volume_stream")
    table = streaming.run_monthly_order_volume(
        spark, table_files(folder, "shop_orders"), f"{run}/table", f"{run}/checkpoint"
    )
    return table.orderBy(F.col("purchase_year").desc_nulls_first())


def order_status_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream shop_orders into running orders and exact distinct customers per status."""
    run = new_run_folder(spark, "order_status_counts_stream")
    return streaming.run_order_status_counts(
        spark, table_files(folder, "shop_orders"), f"{run}/table", f"{run}/checkpoint"
    )


def order_totals_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream order_items in batches and merge each into the order totals table."""
    run = new_run_folder(spark, "order_totals_upsert")
    return streaming.run_order_totals_upsert(
        spark, table_files(folder, "order_items"), f"{run}/table", f"{run}/checkpoint"
    )


def daily_sales_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream shop_orders and order_items side by side into orders and sales per purchase day."""
    run = new_run_folder(spark, "daily_sales_stream")
    return streaming.run_daily_sales(
        spark,
        table_files(folder, "shop_orders"),
        table_files(folder, "order_items"),
        f"{run}/table",
        f"{run}/checkpoint",
    )
