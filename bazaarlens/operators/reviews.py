"""What goes with good and bad reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.dates import elapsed_days, on_or_before_date
from bazaarlens.functions.numbers import line_total, plain_ratio
from bazaarlens.operators.categories import product_categories
from bazaarlens.operators.fulfillment import DELIVERED, distinct_delivered_orders
from bazaarlens.operators.logistics import upper_state
from bazaarlens.sources.tables import MarketplaceTables


def _order_categories(t: MarketplaceTables) -> DataFrame:
    """Per order and English category: summed freight and total of the lines that have both values."""
    both = line_total().isNotNull()
    per_product = (
        t.order_items.select("order_id", "order_item_id", "product_id", "price", "freight_value")
        .distinct()
        .groupBy("order_id", "product_id")
        .agg(F.sum(F.when(both, F.col("freight_value"))).alias("freight"), F.sum(line_total()).alias("total"))
    )
    categories = product_categories(t).select(
        "product_id", F.col("product_category_name_english").alias("product_category")
    )
    return (
        per_product.join(categories, "product_id", "left")
        .groupBy("order_id", "product_category")
        .agg(F.sum("freight").alias("freight"), F.sum("total").alias("total"))
    )


def satisfaction_drivers(t: MarketplaceTables, status: str = DELIVERED) -> DataFrame:
    """Late deliveries, lead time and freight share by review score, customer state and category.

    Takes reviews of delivered orders, copies once.  A review counts once in each
    category among its order's lines, however many lines that has.  Columns:
    ``customer_state`` (trimmed, upper case), ``product_category`` (English) and
    ``review_score``, where unknown ones form NULL groups; ``reviews``; ``late_share``,
    the fraction whose order came after its estimated date or has no delivery date;
    ``avg_lead_days``, mean whole days from purchase to delivery; and ``freight_share``,
    freight over price plus freight of the category's lines with both, once per review.
    Nothing is rounded.

    Lines are summed per order and category, and reviews per order and score, before
    the two meet, so neither multiplies the other.
    """
    orders = distinct_delivered_orders(t, status).select(
        "order_id",
        "customer_id",
        elapsed_days("order_delivered_customer_date", "order_purchase_timestamp").alias("days"),
        (~on_or_before_date("order_delivered_customer_date", "order_estimated_delivery_date")).cast("int").alias("late"),
    )
    states = t.customers.select("customer_id", upper_state("customer_state"))
    scores = t.order_reviews.distinct().groupBy("order_id", "review_score").agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    groups = (
        orders.join(states, "customer_id", "left")
        .join(scores, "order_id")
        .join(_order_categories(t), "order_id")
        .groupBy("customer_state", "product_category", "review_score")
        .agg(
            F.sum(n).alias("reviews"),
            F.sum(n * F.col("late")).alias("late"),
            F.sum(n * F.col("days")).alias("days"),
            F.sum(F.when(F.col("days").isNotNull(), n)).alias("timed"),
            F.sum(n * F.col("freight")).alias("freight"),
            F.sum(n * F.col("total")).alias("total"),
        )
    )
    return groups.select(
        "customer_state",
        "product_category",
        "review_score",
        "reviews",
        plain_ratio("late", "reviews").alias("late_share"),
        plain_ratio("days", "timed").alias("avg_lead_days"),
        plain_ratio("freight", "total").alias("freight_share"),
    )


# DuckDB statement stating the same result, over views named after the tables.
SATISFACTION_DRIVERS_SQL = """
WITH orders AS (
  SELECT DISTINCT order_id, customer_id,
         CAST(date_part('day', order_delivered_customer_date - order_purchase_timestamp) AS BIGINT) AS days,
         NOT coalesce(CAST(order_delivered_customer_date AS DATE) <= CAST(order_estimated_delivery_date AS DATE), false) AS late
  FROM shop_orders WHERE order_status = 'delivered'
), reviews AS (
  SELECT row_number() OVER () AS review, * FROM (SELECT DISTINCT * FROM order_reviews)
), lines AS (
  SELECT i.order_id, n.product_category_name_english AS product_category, i.price + i.freight_value AS total,
         CASE WHEN i.price IS NOT NULL THEN i.freight_value END AS freight
  FROM (SELECT DISTINCT order_id, order_item_id, product_id, price, freight_value FROM order_items) i
  LEFT JOIN products p ON p.product_id = i.product_id
  LEFT JOIN category_names n ON n.product_category_name = p.product_category_name
), counted AS (
  SELECT upper(trim(c.customer_state)) AS customer_state, l.product_category, r.review_score, r.review,
         any_value(o.late) AS late, any_value(o.days) AS days, sum(l.freight) AS freight, sum(l.total) AS total
  FROM reviews r JOIN orders o ON o.order_id = r.order_id JOIN lines l ON l.order_id = r.order_id
  LEFT JOIN customers c ON c.customer_id = o.customer_id
  GROUP BY 1, 2, 3, 4
)
SELECT customer_state, product_category, review_score, count(*) AS reviews,
       avg(CAST(late AS INTEGER)) AS late_share, avg(days) AS avg_lead_days,
       CAST(sum(freight) AS DOUBLE) / nullif(CAST(sum(total) AS DOUBLE), 0) AS freight_share
FROM counted
GROUP BY 1, 2, 3
"""
