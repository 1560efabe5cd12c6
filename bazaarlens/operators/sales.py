"""Order roll-ups and sales over time.

``order_totals`` aggregates item lines once per order before anything joins
them, so that no later join fans out over item lines.  Time filters are
half-open ranges on the raw purchase timestamp, so they reach the Parquet
scan; the result keys are first days of months or quarters as DATEs.

Shares and ratios over periods use windows without a partition; they run on
the already grouped result (one row per month or quarter), never on fact rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.functions.dates import (
    as_date,
    elapsed_days,
    first_month_start_on_or_after,
    first_quarter_start_on_or_after,
    in_range,
    month_start,
    quarter_after,
    quarter_start,
)
from bazaarlens.functions.numbers import cents, line_total, plain_ratio, rounded_ratio, share_of_total
from bazaarlens.sources.tables import MarketplaceTables

SALES = "decimal(33,2)"


def order_totals(t: MarketplaceTables) -> DataFrame:
    """One row per order_id found in order_items, orders known or not.

    ``items`` is the sum of ``order_item_id`` (lines 1, 2, 3 give 6; it is not
    a line count), ``products`` counts lines with a product, ``price`` and
    ``freight_value`` sum the non-NULL values, and ``total_price`` sums
    ``price + freight_value`` over lines that have both, so it can differ from
    ``price + freight_value`` of the row.  Repeated lines count each time.
    The partial aggregate runs before the shuffle, so a very large order
    collapses map-side.
    """
    stored = t.derived("order_totals")
    if stored is not None:
        return stored
    return t.order_items.groupBy("order_id").agg(
        F.sum("order_item_id").cast("bigint").alias("items"),
        F.count("product_id").alias("products"),
        F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight_value"),
        F.sum(line_total()).alias("total_price"),
    )


def orders_with_totals(t: MarketplaceTables, totals: DataFrame | None = None) -> DataFrame:
    """Every shop_orders row (repeats kept) with its order's five totals.

    An order without item lines keeps its row with NULL totals; item lines of
    unknown orders do not appear.  The totals are already hash-partitioned by
    order_id, so only the orders side moves in the sort-merge join.
    """
    totals = order_totals(t) if totals is None else totals
    return t.shop_orders.join(totals, "order_id", "left")


def monthly_order_volume(t: MarketplaceTables) -> DataFrame:
    """Orders per purchase month, newest month first.

    ``purchase_year`` holds, despite its name, the first day of the month.
    Every row counts, whatever its status, repeats included; months without
    orders are absent.
    """
    return (
        t.shop_orders.groupBy(month_start("order_purchase_timestamp").alias("purchase_year"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.col("purchase_year").desc_nulls_first())
    )


def quarterly_sales(
    t: MarketplaceTables,
    start: dt.date | None = None,
    stop: dt.date | None = None,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Items and sales per purchase quarter over all orders of any status.

    Each shop_orders row (repeats counted) takes its order's ``items`` and
    ``total_price`` from :func:`order_totals`; an order without lines adds
    nothing.  ``start``/``stop`` optionally keep purchases in
    ``[start, stop)`` before the join, which lets the scan skip data.
    """
    totals = order_totals(t) if totals is None else totals
    orders = t.shop_orders.where(in_range("order_purchase_timestamp", start, stop)).select(
        "order_id", quarter_start("order_purchase_timestamp").alias("year_quarter")
    )
    return (
        orders.join(totals.select("order_id", "items", "total_price"), "order_id", "left")
        .groupBy("year_quarter")
        .agg(
            F.sum("items").cast("bigint").alias("items"),
            F.sum("total_price").cast(SALES).alias("total_price"),
        )
    )


def _with_growth(quarters: DataFrame) -> DataFrame:
    w = Window.orderBy("year_quarter")
    return (
        quarters.select(
            "year_quarter",
            "total_price",
            F.lag("total_price").over(w).alias("previous_quarterly_sales"),
        )
        .withColumn("qoq_pct", plain_ratio("total_price", "previous_quarterly_sales"))
        .orderBy("year_quarter")
    )


def quarterly_sales_growth(
    t: MarketplaceTables,
    start: str | dt.date = "2017-01-01",
    end: str | dt.date = "2018-09-01",
) -> DataFrame:
    """Quarterly sales with the previous kept quarter's sales and their ratio.

    Keeps quarters whose first day lies in ``[start, end]``; the range applies
    before the lag, so the first kept quarter has no predecessor even when
    older data exists.  A quarter without orders is skipped, not zero.
    ``qoq_pct`` is an unrounded ratio (1.25 means 25% growth), NULL when the
    previous value is NULL or 0.  Oldest first.
    """
    lo = first_quarter_start_on_or_after(as_date(start))
    hi = quarter_after(as_date(end))
    if hi <= lo:
        lo = hi
    return _with_growth(quarterly_sales(t, lo, hi))


def quarterly_sales_growth_all(t: MarketplaceTables) -> DataFrame:
    """Quarter-over-quarter sales and growth ratio over the whole history."""
    return _with_growth(quarterly_sales(t))


def order_status_snapshot(t: MarketplaceTables, since: str | dt.date = "2018-07-01") -> DataFrame:
    """Orders and distinct customers per status for purchase months starting on or after ``since``.

    Statuses are taken exactly as stored, so 'Delivered' is apart from
    'delivered'.  Repeated rows count each time.  There is no upper bound.
    """
    lo = first_month_start_on_or_after(as_date(since))
    return (
        t.shop_orders.where(in_range("order_purchase_timestamp", lo, None))
        .groupBy("order_status")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.countDistinct("customer_id").alias("unique_customers"),
        )
    )


def open_order_ageing(t: MarketplaceTables) -> DataFrame:
    """Per status, how long orders neither delivered nor canceled have waited since their last step.

    The wait runs in whole 24-hour days up to the newest purchase in the table;
    steps recorded for later than that don't count.  Statuses are compared
    trimmed and in lower case, and copies of an order count once.
    """
    steps = [
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    ]
    newest = t.shop_orders.agg(F.max("order_purchase_timestamp")).scalar()
    waiting = (
        t.shop_orders.withColumn("order_status", F.lower(F.trim("order_status")))
        .where(~F.col("order_status").isin("delivered", "canceled"))
        .select("order_id", "order_status", *steps)
        .dropDuplicates(["order_id"])
    )
    last = F.greatest(*(F.when(F.col(step) <= F.col("as_of"), F.col(step)) for step in steps))
    return (
        waiting.withColumn("as_of", newest)
        .withColumn("last_step", last)
        .select("order_status", elapsed_days("as_of", "last_step").alias("days"))
        .groupBy("order_status")
        .agg(
            F.count("*").alias("orders"),
            F.avg("days").alias("avg_days_waiting"),
            F.max("days").alias("max_days_waiting"),
        )
    )


def order_status_by_month(t: MarketplaceTables) -> DataFrame:
    """Orders and distinct customers per purchase month and status, over all history."""
    return t.shop_orders.groupBy(
        month_start("order_purchase_timestamp").alias("purchase_month"), "order_status"
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("customer_id").alias("unique_customers"),
    )


def repeat_customer_share(t: MarketplaceTables) -> DataFrame:
    """Per purchase month: customers with an approved order, how many of them
    had an approved order in an earlier month, and that fraction (2 decimals).

    A customer counts once per month however many orders they placed in it,
    so a second order within the same month does not make a repeat customer.
    Months are purchase months; orders never approved, and rows without a
    customer_id, are left out.  Oldest month first.

    Orders are first reduced to distinct (customer, month) pairs, a partial
    aggregate that collapses a customer with very many orders map-side.  Each
    customer's first month then comes from a window over those pairs, which
    holds at most one row per month for any customer.
    """
    pairs = (
        t.shop_orders.where(
            F.col("order_approved_at").isNotNull() & F.col("customer_id").isNotNull()
        )
        .select("customer_id", month_start("order_purchase_timestamp").alias("purchase_month"))
        .distinct()
    )
    first_month = F.min("purchase_month").over(Window.partitionBy("customer_id"))
    flagged = pairs.select("purchase_month", (F.col("purchase_month") > first_month).alias("returning"))
    return (
        flagged.groupBy("purchase_month")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if("returning").alias("repeat_customers"),
        )
        .select(
            "purchase_month",
            "customers",
            "repeat_customers",
            share_of_total("repeat_customers", "customers", 2).alias("repeat_share"),
        )
        .orderBy("purchase_month")
    )


def monthly_order_value(t: MarketplaceTables) -> DataFrame:
    """Average basket per purchase month, over approved orders with item lines.

    Copies of an order row, and copies of an item line, count once.  Per
    month: ``orders`` (distinct approved orders with at least one line),
    ``lines`` (their distinct item lines), ``revenue`` (``price +
    freight_value`` summed over lines that have both), ``avg_order_value``
    (revenue per order with a revenue, 2 decimals) and
    ``avg_lines_per_order`` (2 decimals).  Oldest month first.

    Orders are reduced to one row per order_id, which leaves them
    hash-partitioned by order_id; the join with the item lines, the removal
    of line copies and the roll-up per order all run on that partitioning,
    so the lines are shuffled once.
    """
    orders = (
        t.shop_orders.where(F.col("order_approved_at").isNotNull())
        .groupBy("order_id")
        .agg(F.max(month_start("order_purchase_timestamp")).alias("purchase_month"))
    )
    per_order = (
        t.order_items.select("order_id", "order_item_id", "price", "freight_value")
        .join(orders, "order_id", "inner")
        .dropDuplicates(["order_id", "order_item_id"])
        .groupBy("order_id", "purchase_month")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(line_total()).alias("revenue"))
    )
    per_month = per_order.groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("revenue").cast(SALES).alias("revenue"),
        F.count("revenue").alias("orders_with_revenue"),
    )
    return per_month.select(
        "purchase_month",
        "orders",
        "lines",
        "revenue",
        rounded_ratio(cents("revenue"), "orders_with_revenue * 100", 2).alias("avg_order_value"),
        rounded_ratio("lines", "orders", 2).alias("avg_lines_per_order"),
    ).orderBy("purchase_month")


def purchase_time_profile(t: MarketplaceTables) -> DataFrame:
    """Orders per weekday and hour of purchase, to see when customers buy.

    Columns: ``weekday`` (1 for Monday to 7 for Sunday), ``weekday_name``,
    ``hour`` (0 to 23, wall-clock), ``orders`` (distinct orders of any
    status; copies of an order row count once) and ``orders_pct``, their
    fraction of all orders to 4 decimals.  Slots without orders are absent.
    Monday 0:00 first.
    """
    ts = F.col("order_purchase_timestamp")
    orders = t.shop_orders.select("order_id", "order_purchase_timestamp").distinct()
    per_slot = orders.groupBy(
        (F.weekday(ts) + F.lit(1)).alias("weekday"),
        F.date_format(ts, "EEEE").alias("weekday_name"),
        F.hour(ts).alias("hour"),
    ).agg(F.count(F.lit(1)).alias("orders"))
    return per_slot.select(
        "weekday",
        "weekday_name",
        "hour",
        "orders",
        share_of_total("orders", "sum(orders) OVER ()", 4).alias("orders_pct"),
    ).orderBy("weekday", "hour")


# DuckDB statements that state the same results from the definitions, over
# views named after the tables.  Tests compare the reports with them.

ORDER_TOTALS_SQL = """
SELECT order_id,
       CAST(sum(order_item_id) AS BIGINT) AS items,
       count(product_id) AS products,
       CAST(sum(price) AS DECIMAL(22,2)) AS price,
       CAST(sum(freight_value) AS DECIMAL(22,2)) AS freight_value,
       CAST(sum(price + freight_value) AS DECIMAL(23,2)) AS total_price
FROM order_items
GROUP BY order_id
"""

ORDERS_WITH_TOTALS_SQL = """
WITH totals AS (
  SELECT order_id,
         sum(order_item_id) AS items,
         count(product_id) AS products,
         sum(price) AS price,
         sum(freight_value) AS freight_value,
         sum(price + freight_value) AS total_price
  FROM order_items
  GROUP BY order_id
)
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
       o.order_approved_at, o.order_delivered_carrier_date,
       o.order_delivered_customer_date, o.order_estimated_delivery_date,
       CAST(t.items AS BIGINT) AS items, CAST(t.products AS BIGINT) AS products,
       CAST(t.price AS DECIMAL(22,2)) AS price,
       CAST(t.freight_value AS DECIMAL(22,2)) AS freight_value,
       CAST(t.total_price AS DECIMAL(23,2)) AS total_price
FROM shop_orders o LEFT JOIN totals t ON o.order_id = t.order_id
"""

MONTHLY_ORDER_VOLUME_SQL = """
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_year,
       count(*) AS orders
FROM shop_orders
GROUP BY 1
ORDER BY 1 DESC
"""

QUARTERLY_SALES_SQL = """
WITH totals AS (
  SELECT order_id, sum(order_item_id) AS items, sum(price + freight_value) AS total_price
  FROM order_items GROUP BY order_id
)
SELECT CAST(date_trunc('quarter', o.order_purchase_timestamp) AS DATE) AS year_quarter,
       CAST(sum(t.items) AS BIGINT) AS items,
       CAST(sum(t.total_price) AS DECIMAL(33,2)) AS total_price
FROM shop_orders o LEFT JOIN totals t ON o.order_id = t.order_id
GROUP BY 1
"""

QUARTERLY_SALES_GROWTH_SQL = """
WITH totals AS (
  SELECT order_id, sum(price + freight_value) AS total_price
  FROM order_items GROUP BY order_id
), quarters AS (
  SELECT CAST(date_trunc('quarter', o.order_purchase_timestamp) AS DATE) AS year_quarter,
         CAST(sum(t.total_price) AS DECIMAL(33,2)) AS total_price
  FROM shop_orders o LEFT JOIN totals t ON o.order_id = t.order_id
  GROUP BY 1
), kept AS (
  SELECT * FROM quarters
  WHERE year_quarter >= DATE '2017-01-01' AND year_quarter <= DATE '2018-09-01'
)
SELECT year_quarter, total_price,
       lag(total_price) OVER (ORDER BY year_quarter) AS previous_quarterly_sales,
       CAST(total_price AS DOUBLE)
         / CAST(nullif(lag(total_price) OVER (ORDER BY year_quarter), 0) AS DOUBLE) AS qoq_pct
FROM kept
ORDER BY year_quarter
"""

QUARTERLY_SALES_GROWTH_ALL_SQL = """
WITH totals AS (
  SELECT order_id, sum(price + freight_value) AS total_price
  FROM order_items GROUP BY order_id
), quarters AS (
  SELECT CAST(date_trunc('quarter', o.order_purchase_timestamp) AS DATE) AS year_quarter,
         CAST(sum(t.total_price) AS DECIMAL(33,2)) AS total_price
  FROM shop_orders o LEFT JOIN totals t ON o.order_id = t.order_id
  GROUP BY 1
)
SELECT year_quarter, total_price,
       lag(total_price) OVER (ORDER BY year_quarter) AS previous_quarterly_sales,
       CAST(total_price AS DOUBLE)
         / CAST(nullif(lag(total_price) OVER (ORDER BY year_quarter), 0) AS DOUBLE) AS qoq_pct
FROM quarters
ORDER BY year_quarter
"""

ORDER_STATUS_SNAPSHOT_SQL = """
SELECT order_status, count(*) AS orders, count(DISTINCT customer_id) AS unique_customers
FROM shop_orders
WHERE CAST(date_trunc('month', order_purchase_timestamp) AS DATE) >= DATE '2018-07-01'
GROUP BY order_status
"""

ORDER_STATUS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month,
       order_status, count(*) AS orders, count(DISTINCT customer_id) AS unique_customers
FROM shop_orders
GROUP BY 1, 2
"""

REPEAT_CUSTOMER_SHARE_SQL = """
WITH pairs AS (
  SELECT DISTINCT customer_id,
         CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month
  FROM shop_orders
  WHERE order_approved_at IS NOT NULL AND customer_id IS NOT NULL
), firsts AS (
  SELECT customer_id, min(purchase_month) AS first_month FROM pairs GROUP BY customer_id
), months AS (
  SELECT p.purchase_month, count(*) AS customers,
         count(*) FILTER (WHERE p.purchase_month > f.first_month) AS repeat_customers
  FROM pairs p JOIN firsts f ON p.customer_id = f.customer_id
  GROUP BY p.purchase_month
)
SELECT purchase_month, customers, repeat_customers,
       ((200 * CAST(repeat_customers AS HUGEINT) + customers) // (2 * CAST(customers AS HUGEINT))) / 100.0
         AS repeat_share
FROM months
ORDER BY purchase_month
"""

MONTHLY_ORDER_VALUE_SQL = """
WITH orders AS (
  SELECT order_id, max(CAST(date_trunc('month', order_purchase_timestamp) AS DATE)) AS purchase_month
  FROM shop_orders WHERE order_approved_at IS NOT NULL GROUP BY order_id
), lines AS (
  SELECT DISTINCT i.order_id, i.order_item_id, i.price, i.freight_value, o.purchase_month
  FROM order_items i JOIN orders o ON i.order_id = o.order_id
), per_order AS (
  SELECT order_id, purchase_month, count(*) AS lines, sum(price + freight_value) AS revenue
  FROM lines GROUP BY order_id, purchase_month
), per_month AS (
  SELECT purchase_month, count(*) AS orders, CAST(sum(lines) AS BIGINT) AS lines,
         CAST(sum(revenue) AS DECIMAL(33,2)) AS revenue, count(revenue) AS orders_with_revenue
  FROM per_order GROUP BY purchase_month
)
SELECT purchase_month, orders, lines, revenue,
       CASE WHEN orders_with_revenue > 0 THEN
         sign(revenue) * ((200 * abs(CAST(revenue * 100 AS HUGEINT)) + 100 * orders_with_revenue)
                          // (200 * orders_with_revenue)) / 100.0
       END AS avg_order_value,
       ((200 * CAST(lines AS HUGEINT) + orders) // (2 * CAST(orders AS HUGEINT))) / 100.0 AS avg_lines_per_order
FROM per_month
ORDER BY purchase_month
"""

PURCHASE_TIME_PROFILE_SQL = """
WITH orders AS (
  SELECT DISTINCT order_id, order_purchase_timestamp AS ts FROM shop_orders
), slots AS (
  SELECT CAST(isodow(ts) AS INTEGER) AS weekday, dayname(ts) AS weekday_name,
         CAST(hour(ts) AS INTEGER) AS hour, count(*) AS orders
  FROM orders GROUP BY 1, 2, 3
), whole AS (
  SELECT *, CAST(sum(orders) OVER () AS HUGEINT) AS d FROM slots
)
SELECT weekday, weekday_name, hour, orders,
       ((20000 * CAST(orders AS HUGEINT) + d) // (2 * d)) / 10000.0 AS orders_pct
FROM whole
ORDER BY weekday, hour
"""
