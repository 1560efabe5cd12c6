"""Sales by month, category and customer state: all subtotals, and what changed them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.functions.dates import (
    as_date,
    first_quarter_start_on_or_after,
    in_range,
    month_start,
    quarter_after,
    quarter_start,
)
from bazaarlens.functions.numbers import cents, line_total, rounded_ratio_units
from bazaarlens.operators.categories import SALES, WITHOUT_CATEGORY, product_categories
from bazaarlens.operators.logistics import upper_state
from bazaarlens.sources.tables import MarketplaceTables


def _categories(t: MarketplaceTables) -> DataFrame:
    return product_categories(t).select("product_id", F.col("product_category_name_english").alias("product_category"))


def _named_category():
    return F.coalesce("product_category", F.lit(WITHOUT_CATEGORY)).alias("product_category")


def sales_cube(t: MarketplaceTables) -> DataFrame:
    """Orders, customers and sales for every choice of month, category and state.

    Takes item lines of approved orders; copies of lines and orders count once.
    ``by_month``, ``by_category`` and ``by_state`` tell which of ``purchase_month``,
    ``product_category`` (English, or ``without_category``) and ``customer_state``
    (trimmed, upper case, NULL if unknown) a row is split by; the others are NULL.
    ``orders`` and ``customers`` count different ones, and ``total_price`` sums price
    plus freight of lines with both, 0 if none.

    Different orders and customers can't be added up from parts, and counting them for
    eight choices would move every line eight times.  So each order is marked in one of
    its categories, and each customer in one row per month, per category and overall.
    Counting marks gives the same numbers, and marks do add up: the cube is taken from
    sums per month, category and state.
    """
    orders = (
        t.shop_orders.where(F.col("order_approved_at").isNotNull())
        .select("order_id", "customer_id", month_start("order_purchase_timestamp").alias("purchase_month"))
        .distinct()
    )
    in_order = Window.partitionBy("order_id").orderBy("product_category")
    per_order = (
        t.order_items.select("order_id", "order_item_id", "product_id", line_total().alias("line_total"))
        .distinct()
        .groupBy("order_id", "product_id")
        .agg(F.sum("line_total").alias("total"))
        .join(_categories(t), "product_id", "left")
        .groupBy("order_id", _named_category())
        .agg(F.sum("total").alias("total"))
        .join(orders, "order_id")
        .withColumn("first_of_order", (F.row_number().over(in_order) == 1).cast("int"))
    )
    # A customer has no more rows than there are months and categories.
    per_customer = per_order.groupBy("customer_id", "purchase_month", "product_category").agg(
        F.count(F.lit(1)).alias("orders_by_category"),
        F.sum("first_of_order").alias("orders"),
        F.sum("total").alias("total"),
    )

    def first_of(*columns: str):
        rest = [c for c in ("purchase_month", "product_category") if c not in columns]
        same = Window.partitionBy("customer_id", *columns).orderBy(*rest)
        return (F.col("customer_id").isNotNull() & (F.row_number().over(same) == 1)).cast("int")

    marked = per_customer.select(
        "*",
        F.col("customer_id").isNotNull().cast("int").alias("customers_by_both"),
        first_of("purchase_month").alias("customers_by_month"),
        first_of("product_category").alias("customers_by_category"),
        first_of().alias("customers"),
    )
    sums = [c for c in marked.columns if c not in ("customer_id", "purchase_month", "product_category")]
    choice = ("purchase_month", "product_category", "customer_state")
    cells = (
        marked.join(t.customers.select("customer_id", upper_state("customer_state")), "customer_id", "left")
        .groupBy(*choice)
        .agg(*(F.sum(c).alias(c) for c in sums))
    )
    by_month, by_category, by_state = (F.grouping(c) == 0 for c in choice)
    cube = cells.cube(*choice).agg(
        by_month.alias("by_month"),
        by_category.alias("by_category"),
        by_state.alias("by_state"),
        *(F.sum(c).alias(c) for c in sums),
    )
    month, category = F.col("by_month"), F.col("by_category")
    return cube.select(
        "by_month",
        "by_category",
        "by_state",
        *choice,
        F.when(category, F.col("orders_by_category")).otherwise(F.col("orders")).alias("orders"),
        F.when(month & category, F.col("customers_by_both"))
        .when(month, F.col("customers_by_month"))
        .when(category, F.col("customers_by_category"))
        .otherwise(F.col("customers"))
        .alias("customers"),
        F.coalesce("total", F.lit(0)).cast("decimal(23,2)").alias("total_price"),
    )


def sales_change_drivers(
    t: MarketplaceTables, start: str | dt.date = "2017-01-01", end: str | dt.date = "2018-09-01"
) -> DataFrame:
    """Each quarter's change in sales, by category and customer state, split into volume and value.

    Takes item lines with price and freight in their order's purchase quarter; repeated
    rows count every time, so sales add up to the quarterly sales.  Keeps quarters with
    orders whose first day lies in ``[start, end]``, and compares each with the kept one
    before, so the first has no rows.  Columns: ``year_quarter``; ``product_category``
    (English, or ``without_category``); ``customer_state`` (trimmed, upper case, NULL if
    unknown); ``total_price`` and ``previous_total_price``, 0 if none; ``volume_effect``,
    the change in lines times the previous sales per line, to 2 decimals, or the whole
    change where there were no lines; and ``value_effect``, the rest of the change.
    """
    lo, hi = first_quarter_start_on_or_after(as_date(start)), quarter_after(as_date(end))
    orders = t.shop_orders.where(in_range("order_purchase_timestamp", lo, hi)).select(
        "order_id", "customer_id", quarter_start("order_purchase_timestamp").alias("year_quarter")
    )
    # One row per quarter.
    in_time = Window.orderBy("year_quarter")
    quarters = (
        orders.select("year_quarter")
        .distinct()
        .select(
            "year_quarter",
            F.lag("year_quarter").over(in_time).alias("previous"),
            F.lead("year_quarter").over(in_time).alias("next"),
        )
    )
    sales = (
        orders.join(t.customers.select("customer_id", upper_state("customer_state")), "customer_id", "left")
        .join(
            t.order_items.select("order_id", "product_id", line_total().alias("line_total")).where("line_total IS NOT NULL"),
            "order_id",
        )
        .groupBy("year_quarter", "product_id", "customer_state")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("line_total").alias("total"))
        .join(_categories(t), "product_id", "left")
        .groupBy("year_quarter", _named_category(), "customer_state")
        .agg(F.sum("lines").alias("lines"), F.sum("total").cast(SALES).alias("total"))
        .join(quarters, "year_quarter")
    )

    # Each sum counts for its own quarter and, as the previous one, for the next.
    def entry(quarter: str, now: bool):
        def figures(mine: bool, suffix: str):
            given = [F.col("lines"), F.col("total")] if mine else [F.lit(0).cast("long"), F.lit(0).cast(SALES)]
            return [c.alias(name + suffix) for c, name in zip(given, ("lines", "total"))]

        return F.struct(F.col(quarter).alias("quarter"), *figures(now, ""), *figures(not now, "_before"))

    own = F.when(F.col("previous").isNotNull(), entry("year_quarter", True))
    following = F.when(F.col("next").isNotNull(), entry("next", False))
    compared = (
        sales.select("product_category", "customer_state", F.explode(F.array_compact(F.array(own, following))).alias("e"))
        .select("product_category", "customer_state", "e.*")
        .groupBy(F.col("quarter").alias("year_quarter"), "product_category", "customer_state")
        .agg(*(F.sum(c).alias(c) for c in ("lines", "lines_before")), *(F.sum(c).cast(SALES).alias(c) for c in ("total", "total_before")))
    )
    change = F.col("total") - F.col("total_before")
    per_line = rounded_ratio_units(f"(lines - lines_before) * {cents('total_before')}", "lines_before", 0)
    volume = F.when(F.col("lines_before") == 0, change).otherwise(per_line.cast("decimal(20,0)") * F.lit("0.01").cast("decimal(3,2)"))
    return compared.withColumn("volume", volume.cast(SALES)).select(
        "year_quarter",
        "product_category",
        "customer_state",
        F.col("total").alias("total_price"),
        F.col("total_before").alias("previous_total_price"),
        F.col("volume").alias("volume_effect"),
        (change - F.col("volume")).cast(SALES).alias("value_effect"),
    )


# DuckDB statements stating the same results, over views named after the tables.
SALES_CUBE_SQL = """
WITH lines AS (
  SELECT o.order_id, o.customer_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS purchase_month,
         coalesce(n.product_category_name_english, 'without_category') AS product_category,
         upper(trim(c.customer_state)) AS customer_state, i.price + i.freight_value AS total
  FROM (SELECT DISTINCT order_id, order_item_id, product_id, price, freight_value FROM order_items) i
  JOIN (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp FROM shop_orders
        WHERE order_approved_at IS NOT NULL) o ON o.order_id = i.order_id
  LEFT JOIN products p ON p.product_id = i.product_id
  LEFT JOIN category_names n ON n.product_category_name = p.product_category_name
  LEFT JOIN customers c ON c.customer_id = o.customer_id
)
SELECT grouping(purchase_month) = 0 AS by_month, grouping(product_category) = 0 AS by_category,
       grouping(customer_state) = 0 AS by_state, purchase_month, product_category, customer_state,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(coalesce(sum(total), 0) AS DECIMAL(23,2)) AS total_price
FROM lines
GROUP BY CUBE (purchase_month, product_category, customer_state)
"""

SALES_CHANGE_DRIVERS_SQL = """
WITH orders AS (
  SELECT order_id, customer_id, CAST(date_trunc('quarter', order_purchase_timestamp) AS DATE) AS quarter
  FROM shop_orders
  WHERE date_trunc('quarter', order_purchase_timestamp) BETWEEN DATE '2017-01-01' AND DATE '2018-09-01'
), quarters AS (
  SELECT quarter, lag(quarter) OVER (ORDER BY quarter) AS previous FROM (SELECT DISTINCT quarter FROM orders)
), sales AS (
  SELECT quarter, coalesce(n.product_category_name_english, 'without_category') AS category,
         coalesce(upper(trim(c.customer_state)), '?') AS state, count(*) AS lines, sum(i.price + i.freight_value) AS total
  FROM orders o JOIN order_items i ON i.order_id = o.order_id
  LEFT JOIN products p ON p.product_id = i.product_id
  LEFT JOIN category_names n ON n.product_category_name = p.product_category_name
  LEFT JOIN customers c ON c.customer_id = o.customer_id
  WHERE i.price + i.freight_value IS NOT NULL
  GROUP BY 1, 2, 3
), cells AS (
  SELECT q.quarter, q.previous, s.category, s.state FROM quarters q JOIN sales s ON s.quarter IN (q.quarter, q.previous)
  WHERE q.previous IS NOT NULL GROUP BY ALL
), compared AS (
  SELECT c.quarter, c.category, c.state, coalesce(a.lines, 0) AS lines, coalesce(a.total, 0) AS total,
         coalesce(b.lines, 0) AS lines_before, coalesce(b.total, 0) AS total_before
  FROM cells c LEFT JOIN sales a ON a.quarter = c.quarter AND a.category = c.category AND a.state = c.state
  LEFT JOIN sales b ON b.quarter = c.previous AND b.category = c.category AND b.state = c.state
), cents AS (
  SELECT *, CAST((lines - lines_before) * total_before * 100 AS HUGEINT) AS n FROM compared
), effects AS (
  SELECT *, CASE WHEN lines_before = 0 THEN total - total_before
                 ELSE CAST(sign(n) * ((2 * abs(n) + lines_before) // (2 * lines_before)) AS DECIMAL(33,0)) / 100 END AS volume
  FROM cents
)
SELECT quarter AS year_quarter, category AS product_category, nullif(state, '?') AS customer_state,
       CAST(total AS DECIMAL(33,2)) AS total_price, CAST(total_before AS DECIMAL(33,2)) AS previous_total_price,
       CAST(volume AS DECIMAL(33,2)) AS volume_effect,
       CAST(CAST(total - total_before AS DECIMAL(33,2)) - CAST(volume AS DECIMAL(33,2)) AS DECIMAL(33,2)) AS value_effect
FROM effects
"""
