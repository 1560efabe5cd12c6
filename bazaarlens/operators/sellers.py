"""Seller rankings and the scorecard.

Sales per seller are summed with a partial aggregate before any shuffle, so
a seller holding a large share of all lines collapses map-side.  The ranking
keeps only the leading rows in each task before they meet (a top-k sort),
and the sellers lookup runs on those few rows alone.  The total over all
sellers, for the shares, is a scalar subquery: one global sum, never a
window that would move every seller's row into one task.  Building the
report runs one job, which stores the per-seller roll-up that both read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.dates import on_or_before_date
from bazaarlens.functions.numbers import line_total, money_share, plain_ratio
from bazaarlens.operators.logistics import upper_state
from bazaarlens.plans.storage import new_run_folder, write_table
from bazaarlens.sources.tables import MarketplaceTables

SALES = "decimal(33,2)"


def seller_sales(t: MarketplaceTables) -> DataFrame:
    """Per seller: distinct approved orders, distinct item lines and their summed price.

    An item line counts when its order has a row with an approval time;
    copies of a line count once.  ``sales`` sums ``price`` (freight goes to
    the carrier), NULL if no line has a price.

    The semi join keeps order copies from multiplying lines and leaves the
    lines partitioned by order_id, on which the removal of line copies (a
    distinct, since copies agree in every column) and the roll-up per
    (seller, order) run without another shuffle.
    """
    approved = t.shop_orders.where(F.col("order_approved_at").isNotNull()).select("order_id")
    per_seller_order = (
        t.order_items.select("order_id", "order_item_id", "seller_id", "price")
        .join(approved, "order_id", "left_semi")
        .distinct()
        .groupBy("seller_id", "order_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("sales"))
    )
    return per_seller_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("sales").cast(SALES).alias("sales"),
    )


def top_sellers(t: MarketplaceTables, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the highest sales over approved orders.

    Columns: ``seller_id``, ``seller_state`` (as stored; NULL for a seller
    missing from sellers), ``orders``, ``lines``, ``sales`` and
    ``sales_share``, the seller's fraction of all sellers' sales to 4
    decimals.  Highest sales first, ties by seller_id; sellers without sales
    come last.
    """
    if int(n) != n or n < 1:
        raise ValueError("n must be a positive whole number")
    # The roll-up (one row per seller) feeds both the ranking and the total.
    # It is stored once, so the item lines are read and shuffled once, not
    # once per use.
    per_seller = write_table(seller_sales(t), new_run_folder(t.order_items.sparkSession, "seller-sales"))
    all_sales = per_seller.agg(F.sum("sales")).scalar()
    order = [F.col("sales").desc_nulls_last(), F.col("seller_id").asc_nulls_last()]
    leaders = per_seller.orderBy(*order).limit(int(n))
    return (
        leaders.join(t.sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .withColumn("all_sales", all_sales)
        .select(
            "seller_id",
            "seller_state",
            "orders",
            "lines",
            "sales",
            money_share("sales", "all_sales", 4).alias("sales_share"),
        )
        .orderBy(*order)
    )


def seller_scorecard(t: MarketplaceTables) -> DataFrame:
    """Sales, punctuality, cancellations and reviews of every seller with an item line.

    Columns: ``seller_id``; ``seller_state`` (trimmed, upper case, NULL if unknown);
    ``orders``, the different orders of the seller's lines; ``total_price``, price plus
    freight of lines with both, 0 if none; ``late_handover_share``, of the lines whose
    order reached the carrier, those that did after their limit; ``late_delivery_share``,
    of the delivered orders, those that came after the estimated date or lack a delivery
    time; ``canceled_share`` of the orders on record; and ``avg_review_score`` over all
    reviews of the seller's orders.  Copies of any row count once.  Shares and means
    aren't rounded, and NULL where there is nothing to divide by.

    Lines, orders and reviews all meet by order, where they are reduced to one row per
    order and seller.  What remains is a sum per seller, which Spark starts before it
    moves any rows, so a seller with a tenth of all lines makes no large task.
    """
    carried = F.col("order_delivered_carrier_date")
    lines = t.order_items.select(
        "order_id", "order_item_id", "seller_id", "shipping_limit_date", line_total().alias("line_total")
    ).repartition("order_id")
    orders = t.shop_orders.select(
        "order_id",
        (F.col("order_status") == "delivered").cast("int").alias("delivered"),
        (F.col("order_status") == "canceled").cast("int").alias("canceled"),
        (~on_or_before_date("order_delivered_customer_date", "order_estimated_delivery_date")).cast("int").alias("late"),
        "order_delivered_carrier_date",
        F.lit(1).alias("known"),
    ).distinct()
    reviews = (
        t.order_reviews.distinct()
        .groupBy("order_id")
        .agg(F.count("review_score").alias("reviews"), F.sum("review_score").alias("scores"))
    )
    figures = ("known", "delivered", "canceled")
    per_order = (
        lines.distinct()
        .join(orders, "order_id", "left")
        .groupBy("order_id", "seller_id")
        .agg(
            F.sum("line_total").alias("total"),
            F.count(carried).alias("handed"),
            F.count(F.when(carried > F.col("shipping_limit_date"), 1)).alias("handed_late"),
            *(F.max(c).alias(c) for c in figures),
            F.max(F.col("late") * F.col("delivered")).alias("late"),
        )
        .join(reviews, "order_id", "left")
    )
    sums = ("total", "handed", "handed_late", *figures, "late", "reviews", "scores")
    return (
        per_order.groupBy("seller_id")
        .agg(F.count("order_id").alias("orders"), *(F.sum(c).alias(c) for c in sums))
        .join(t.sellers.select("seller_id", upper_state("seller_state")), "seller_id", "left")
        .select(
            "seller_id",
            "seller_state",
            "orders",
            F.coalesce("total", F.lit(0)).cast("decimal(23,2)").alias("total_price"),
            plain_ratio("handed_late", "handed").alias("late_handover_share"),
            plain_ratio("late", "delivered").alias("late_delivery_share"),
            plain_ratio("canceled", "known").alias("canceled_share"),
            plain_ratio("scores", "reviews").alias("avg_review_score"),
        )
    )


# DuckDB statement stating the same result, over views named after the tables.
TOP_SELLERS_SQL = """
WITH approved AS (
  SELECT DISTINCT order_id FROM shop_orders WHERE order_approved_at IS NOT NULL
), lines AS (
  SELECT DISTINCT i.order_id, i.order_item_id, i.seller_id, i.price
  FROM order_items i JOIN approved a ON i.order_id = a.order_id
), per_seller AS (
  SELECT seller_id, count(DISTINCT order_id) AS orders, count(*) AS lines,
         CAST(sum(price) AS DECIMAL(33,2)) AS sales
  FROM lines GROUP BY seller_id
), total AS (
  SELECT CAST(sum(sales) * 100 AS HUGEINT) AS d FROM per_seller
)
SELECT p.seller_id, s.seller_state, p.orders, p.lines, p.sales,
       CASE WHEN t.d <> 0 THEN
         (CASE WHEN (p.sales < 0) <> (t.d < 0) THEN -1 ELSE 1 END)
         * ((20000 * abs(CAST(p.sales * 100 AS HUGEINT)) + abs(t.d)) // (2 * abs(t.d))) / 10000.0
       END AS sales_share
FROM per_seller p CROSS JOIN total t
LEFT JOIN sellers s ON p.seller_id = s.seller_id
ORDER BY p.sales DESC NULLS LAST, p.seller_id ASC NULLS LAST
LIMIT 10
"""

SELLER_SCORECARD_SQL = """
WITH lines AS (
  SELECT DISTINCT order_id, order_item_id, seller_id, shipping_limit_date, price + freight_value AS total FROM order_items
), orders AS (
  SELECT DISTINCT order_id, order_status, order_delivered_carrier_date AS carried,
         coalesce(CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE), true) AS late
  FROM shop_orders
), by_line AS (
  SELECT seller_id, count(DISTINCT order_id) AS orders, CAST(coalesce(sum(total), 0) AS DECIMAL(23,2)) AS total_price,
         avg(CASE WHEN carried IS NOT NULL THEN CAST(carried > shipping_limit_date AS INTEGER) END) AS late_handover_share
  FROM lines LEFT JOIN orders USING (order_id) GROUP BY seller_id
), pairs AS (
  SELECT DISTINCT seller_id, order_id FROM lines
), by_order AS (
  SELECT seller_id, avg(CASE WHEN order_status = 'delivered' THEN CAST(late AS INTEGER) END) AS late_delivery_share,
         avg(CAST(order_status = 'canceled' AS INTEGER)) AS canceled_share
  FROM pairs JOIN orders USING (order_id) GROUP BY seller_id
), by_review AS (
  SELECT seller_id, avg(review_score) AS avg_review_score
  FROM pairs JOIN (SELECT DISTINCT * FROM order_reviews) USING (order_id) GROUP BY seller_id
)
SELECT seller_id, upper(trim(seller_state)) AS seller_state, orders, total_price, late_handover_share,
       late_delivery_share, canceled_share, avg_review_score
FROM by_line LEFT JOIN by_order USING (seller_id) LEFT JOIN by_review USING (seller_id) LEFT JOIN sellers USING (seller_id)
"""
