"""Customer purchase frequency and segments.

A customer with very many orders is reduced in Spark's map-side partial
aggregation before any shuffle by customer, and the (customer, order) pairs
that remove order copies are spread by order_id, so no task holds one
customer's orders on its own.  The frequency table has one row per distinct
order count, few enough for shares over a window without a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.dates import elapsed_days
from bazaarlens.functions.numbers import line_total, share_of_total
from bazaarlens.operators.running import running_totals
from bazaarlens.plans.storage import new_run_folder, write_table
from bazaarlens.sources.tables import MarketplaceTables

#: Scores run from 1 to this.
SCORES = 5


def customer_order_frequency(t: MarketplaceTables) -> DataFrame:
    """Customers grouped by how many distinct approved orders they placed.

    Columns: ``orders_per_customer``, ``customers`` (customers with exactly
    that many approved orders), ``customers_pct`` (their fraction of all
    customers with an approved order) and ``orders_pct`` (the fraction of
    all approved orders they placed), both to 4 decimals.  Copies of an
    order row count once; customers without an approved order are absent.
    Fewest orders first.
    """
    per_customer = (
        t.shop_orders.where(F.col("order_approved_at").isNotNull())
        .select("customer_id", "order_id")
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    frequency = per_customer.groupBy("orders").agg(F.count(F.lit(1)).alias("customers"))
    return frequency.select(
        F.col("orders").alias("orders_per_customer"),
        "customers",
        share_of_total("customers", "sum(customers) OVER ()", 4).alias("customers_pct"),
        share_of_total("orders * customers", "sum(orders * customers) OVER ()", 4).alias(
            "orders_pct"
        ),
    ).orderBy("orders_per_customer")


def _customer_figures(t: MarketplaceTables) -> DataFrame:
    """Per customer with an approved order: days since the last one, how many, and their total price."""
    as_of = t.shop_orders.agg(F.max("order_purchase_timestamp")).scalar()
    per_order = (
        t.order_items.select("order_id", "order_item_id", line_total().alias("line_total"))
        .where(F.col("order_id").isNotNull() & F.col("line_total").isNotNull())
        .repartition("order_id")
        .distinct()
        .groupBy("order_id")
        .agg(F.sum("line_total").alias("order_price"))
    )
    return (
        t.shop_orders.where(F.col("order_approved_at").isNotNull())
        .select("order_id", "customer_id", "order_purchase_timestamp")
        .distinct()
        .join(per_order, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.max("order_purchase_timestamp").alias("last_order"),
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("order_price"), F.lit(0)).cast("decimal(23,2)").alias("total_price"),
        )
        .withColumn("as_of", as_of)
        .select(
            "customer_id",
            elapsed_days("as_of", "last_order").alias("days_since_last_order"),
            "orders",
            "total_price",
        )
    )


def customer_segments(t: MarketplaceTables) -> DataFrame:
    """Every customer with an approved order, scored by how recently, how often and for how much they bought.

    Columns: ``customer_id``; ``days_since_last_order``, whole 24-hour periods up to
    the newest purchase of all; ``orders``, approved ones; ``total_price``, price plus
    freight of their item lines with both values; and three scores from 1 (worst) to
    5.  A score is 1 + floor(5 * w / n), where w of all n customers are strictly
    worse, so equal figures get equal scores.  Copies of orders and lines count once.

    How many customers are worse is counted per different figure.  Each score starts
    at one figure, so the customers are compared with four figures each, and are
    neither sorted nor joined.
    """
    customers = write_table(_customer_figures(t), new_run_folder(t.shop_orders.sparkSession, "customer-figures"))
    # Larger is better in all three.
    figures = {
        "recency_score": -F.col("days_since_last_order"),
        "frequency_score": F.col("orders"),
        "monetary_score": F.col("total_price"),
    }
    each = F.array(*(F.struct(F.lit(n).alias("score"), c.cast("decimal(33,2)").alias("figure")) for n, c in figures.items()))
    ranks = running_totals(
        customers.select(F.inline(each)).withColumn("customers", F.lit(1)), "figure", "customers", ("score",)
    )
    reached = (1 + F.call_function("div", F.col("before") * SCORES, F.col("total"))).alias("points")
    # At most five rows for each score.
    starts = ranks.groupBy("score", reached).agg(F.min("figure").alias("figure")).orderBy("points").collect()

    def scored(name: str, figure: Column) -> Column:
        points = F.lit(1)
        for row in starts:
            if row["score"] == name:
                points = F.when(figure >= F.lit(row["figure"]), row["points"]).otherwise(points)
        return points.cast("int").alias(name)

    return customers.select("*", *(scored(name, figure) for name, figure in figures.items()))


# DuckDB statements stating the same results, over views named after the tables.
CUSTOMER_SEGMENTS_SQL = """
WITH approved AS (
  SELECT DISTINCT order_id, customer_id, order_purchase_timestamp
  FROM shop_orders WHERE order_approved_at IS NOT NULL
), lines AS (
  SELECT DISTINCT order_id, order_item_id, price + freight_value AS line_total FROM order_items
), priced AS (
  SELECT order_id, sum(line_total) AS order_price FROM lines GROUP BY order_id
), figures AS (
  SELECT customer_id,
         CAST(date_part('day', (SELECT max(order_purchase_timestamp) FROM shop_orders)
                               - max(order_purchase_timestamp)) AS BIGINT) AS days_since_last_order,
         count(*) AS orders,
         CAST(coalesce(sum(order_price), 0) AS DECIMAL(23,2)) AS total_price
  FROM approved LEFT JOIN priced USING (order_id)
  GROUP BY customer_id
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY days_since_last_order DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_price) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM figures
"""

CUSTOMER_ORDER_FREQUENCY_SQL = """
WITH per_customer AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders
  FROM shop_orders WHERE order_approved_at IS NOT NULL
  GROUP BY customer_id
), frequency AS (
  SELECT orders, count(*) AS customers FROM per_customer GROUP BY orders
), whole AS (
  SELECT orders, customers,
         CAST(customers AS HUGEINT) AS n1, CAST(sum(customers) OVER () AS HUGEINT) AS d1,
         CAST(orders * customers AS HUGEINT) AS n2, CAST(sum(orders * customers) OVER () AS HUGEINT) AS d2
  FROM frequency
)
SELECT orders AS orders_per_customer, customers,
       ((20000 * n1 + d1) // (2 * d1)) / 10000.0 AS customers_pct,
       ((20000 * n2 + d2) // (2 * d2)) / 10000.0 AS orders_pct
FROM whole
ORDER BY orders_per_customer
"""
