"""Logistics: freight and delivery figures of item lines per shipping lane,
product category and product weight.

These reports count each distinct item line once (the tables may hold exact
copies of a row, which agree in every column); the lane and category reports
take the lines of distinct delivered orders, the weight bands every line.  Lines
are summed per seller, customer or product before they meet a dimension
table, so a seller holding a large share of all lines, or a product with
very many lines, reaches each lookup as few rows; the figures summed are
additive, so summing them again at a coarser grain is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.numbers import cents, money_share, plain_ratio, price_band, rounded_ratio
from bazaarlens.operators.categories import product_categories
from bazaarlens.operators.fulfillment import DELIVERED, delivered_lines
from bazaarlens.sources.tables import MarketplaceTables


def upper_state(c: str) -> Column:
    """A state code compared in upper case without surrounding spaces; NULL stays NULL."""
    return F.upper(F.trim(F.col(c))).alias(c)


def _line_figures() -> list[Column]:
    # Additive per-line figures; summing them again at a coarser grain gives
    # the same totals as summing the lines directly.
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    return [
        F.count(F.lit(1)).alias("lines"),
        F.sum("freight_value").alias("freight"),
        F.count("freight_value").alias("freight_lines"),
        F.sum(F.when(both, F.col("freight_value"))).alias("paired_freight"),
        F.sum(F.col("price") + F.col("freight_value")).alias("paired_total"),
        F.sum("total_lead_time").alias("lead_sum"),
        F.count("total_lead_time").alias("lead_count"),
        F.count(F.when(~F.col("delivered_on_time"), 1)).alias("late_lines"),
    ]


def _summed_line_figures() -> list[Column]:
    names = ["lines", "freight", "freight_lines", "paired_freight", "paired_total"]
    names += ["lead_sum", "lead_count", "late_lines"]
    return [F.sum(n).alias(n) for n in names]


def _line_report_columns() -> list[Column]:
    return [
        F.col("lines").cast("bigint").alias("lines"),
        rounded_ratio(cents("freight"), "freight_lines * 100", 2).alias("avg_freight"),
        money_share("paired_freight", "paired_total", 2).alias("freight_pct"),
        plain_ratio("lead_sum", "lead_count").alias("avg_lead_time"),
        rounded_ratio("late_lines", "lines", 2).alias("late_pct"),
    ]


def shipping_lanes(t: MarketplaceTables, status: str = DELIVERED) -> DataFrame:
    """Delivered item lines per shipping lane, from seller state to customer state.

    Per lane: ``lines`` (distinct lines of distinct delivered orders),
    ``avg_freight`` (mean freight per line with a freight value, 2
    decimals), ``freight_pct`` (freight as a fraction of price plus freight
    over lines with both, 2 decimals), ``avg_lead_time`` (unrounded mean
    whole days from purchase to delivery over lines with a delivery time)
    and ``late_pct`` (fraction of lines whose order missed its estimated
    date, 2 decimals; a missing delivery time is late).  States are
    compared in upper case without surrounding spaces; an unknown customer
    or seller, or a NULL state, gives a NULL state.  Most lines first.

    The lines are summed per (seller, customer) first, then per (seller,
    customer state) after the customers lookup, and only then looked up in
    sellers; so a seller holding a large share of all lines reaches the
    sellers join as at most one row per customer state.
    """
    per_pair = delivered_lines(t, status).groupBy("seller_id", "customer_id").agg(*_line_figures())
    per_seller = (
        per_pair.join(t.customers.select("customer_id", upper_state("customer_state")), "customer_id", "left")
        .groupBy("seller_id", "customer_state")
        .agg(*_summed_line_figures())
    )
    per_lane = (
        per_seller.join(t.sellers.select("seller_id", upper_state("seller_state")), "seller_id", "left")
        .groupBy("seller_state", "customer_state")
        .agg(*_summed_line_figures())
    )
    return per_lane.select("seller_state", "customer_state", *_line_report_columns()).orderBy(
        F.col("lines").desc(),
        F.col("seller_state").asc_nulls_last(),
        F.col("customer_state").asc_nulls_last(),
    )


def category_fulfillment(t: MarketplaceTables, status: str = DELIVERED) -> DataFrame:
    """Delivery performance per English product category.

    The same figures as :func:`shipping_lanes`, per category instead of per
    lane.  The category comes from products and category_names as in the
    category reports; unknown products, products without a category and
    untranslated names form one NULL category.  Lines are summed per
    product before the lookups, so a hot product reaches them as one row.
    Most lines first.
    """
    per_product = delivered_lines(t, status).groupBy("product_id").agg(*_line_figures())
    lookup = product_categories(t).select(
        "product_id", F.col("product_category_name_english").alias("product_category")
    )
    per_category = (
        per_product.join(lookup, "product_id", "left")
        .groupBy("product_category")
        .agg(*_summed_line_figures())
    )
    return per_category.select("product_category", *_line_report_columns()).orderBy(
        F.col("lines").desc(), F.col("product_category").asc_nulls_last()
    )


# Product weight bands in grams: upper edges (exclusive) of all but the last
# band, which takes everything from the last edge up.
WEIGHT_BAND_EDGES: tuple[int, ...] = (250, 500, 1000, 2000, 5000, 10000, 20000)


def weight_band_labels(edges: tuple[int, ...] = WEIGHT_BAND_EDGES) -> list[str]:
    """Numbered labels, one per band: '1. 0-249 g', ..., 'n. <last edge> g and over'."""
    lows = (0, *edges[:-1])
    labels = [f"{i}. {lo}-{hi - 1} g" for i, (lo, hi) in enumerate(zip(lows, edges), start=1)]
    return [*labels, f"{len(edges) + 1}. {edges[-1]} g and over"]


def freight_by_weight(t: MarketplaceTables, edges: tuple[int, ...] = WEIGHT_BAND_EDGES) -> DataFrame:
    """Freight against product weight: item lines per weight band of their product.

    Every distinct item line of any order counts (copies of a line once).
    Per band: ``weight_band`` (its label), ``min_weight_g`` (its lower edge),
    ``lines``, ``avg_freight`` and ``avg_price`` (means over lines with the
    value, 2 decimals) and ``freight_pct`` (freight as a fraction of price
    plus freight over lines with both, 2 decimals).  Lines of unknown
    products, or of products without a weight, form one NULL band.  Lightest
    band first.

    Lines are summed per product before the products lookup, so a product
    with very many lines reaches the join as one row.
    """
    edges = tuple(int(e) for e in edges)
    if not edges or any(b <= a for a, b in zip((0, *edges), edges)):
        raise ValueError("weight band edges must be positive and increasing")
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    per_product = (
        t.order_items.select("order_id", "order_item_id", "product_id", "price", "freight_value")
        .distinct()
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("freight_value").alias("freight"),
            F.count("freight_value").alias("freight_lines"),
            F.sum("price").alias("price"),
            F.count("price").alias("price_lines"),
            F.sum(F.when(both, F.col("freight_value"))).alias("paired_freight"),
            F.sum(F.col("price") + F.col("freight_value")).alias("paired_total"),
        )
    )
    weight = F.col("product_weight_g")
    known = weight.isNotNull()
    per_band = (
        per_product.join(t.products.select("product_id", "product_weight_g"), "product_id", "left")
        .groupBy(
            F.when(known, price_band(weight, edges, weight_band_labels(edges))).alias("weight_band"),
            F.when(known, price_band(weight, edges, [0, *edges])).alias("min_weight_g"),
        )
        .agg(*[F.sum(c).alias(c) for c in per_product.columns if c != "product_id"])
    )
    return per_band.select(
        "weight_band",
        "min_weight_g",
        F.col("lines").cast("bigint").alias("lines"),
        rounded_ratio(cents("freight"), "freight_lines * 100", 2).alias("avg_freight"),
        rounded_ratio(cents("price"), "price_lines * 100", 2).alias("avg_price"),
        money_share("paired_freight", "paired_total", 2).alias("freight_pct"),
    ).orderBy(F.col("min_weight_g").asc_nulls_last())


# DuckDB statements stating the same results, over views named after the tables.

_DELIVERED_LINES_CTE = """
WITH orders AS (
  SELECT order_id, max(customer_id) AS customer_id,
         CAST(date_part('day', max(order_delivered_customer_date) - max(order_purchase_timestamp)) AS BIGINT)
           AS total_lead_time,
         coalesce(CAST(max(order_delivered_customer_date) AS DATE)
                  <= CAST(max(order_estimated_delivery_date) AS DATE), false) AS delivered_on_time
  FROM shop_orders
  WHERE order_status = 'delivered'
  GROUP BY order_id
), lines AS (
  SELECT DISTINCT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
         o.customer_id, o.total_lead_time, o.delivered_on_time
  FROM order_items i JOIN orders o ON i.order_id = o.order_id
)"""

# Figures per group of lines, then rounded half away from zero on whole
# numbers: sign(n) * ((2 * 10^k * |n| + d) // (2 * d)) / 10^k.
_LINE_FIGURES = """
  count(*) AS lines,
  CAST(sum(freight_value) * 100 AS HUGEINT) AS freight_cents,
  count(freight_value) AS freight_lines,
  CAST(sum(CASE WHEN price IS NOT NULL THEN freight_value END) * 100 AS HUGEINT) AS paired_freight_cents,
  CAST(sum(price + freight_value) * 100 AS HUGEINT) AS paired_total_cents,
  sum(total_lead_time) AS lead_sum,
  count(total_lead_time) AS lead_count,
  count(*) FILTER (WHERE NOT delivered_on_time) AS late_lines"""

_LINE_COLUMNS = """
  lines,
  CASE WHEN freight_lines > 0 THEN sign(freight_cents)
       * ((200 * abs(freight_cents) + 100 * freight_lines) // (200 * freight_lines)) / 100.0 END AS avg_freight,
  CASE WHEN paired_total_cents <> 0 THEN
       (CASE WHEN (paired_freight_cents < 0) <> (paired_total_cents < 0) THEN -1 ELSE 1 END)
       * ((200 * abs(paired_freight_cents) + abs(paired_total_cents)) // (2 * abs(paired_total_cents))) / 100.0
  END AS freight_pct,
  CAST(lead_sum AS DOUBLE) / nullif(lead_count, 0) AS avg_lead_time,
  ((200 * CAST(late_lines AS HUGEINT) + lines) // (2 * CAST(lines AS HUGEINT))) / 100.0 AS late_pct"""

SHIPPING_LANES_SQL = (
    _DELIVERED_LINES_CTE
    + """
, lanes AS (
  SELECT upper(trim(s.seller_state)) AS seller_state, upper(trim(c.customer_state)) AS customer_state,"""
    + _LINE_FIGURES
    + """
  FROM lines l
  LEFT JOIN customers c ON l.customer_id = c.customer_id
  LEFT JOIN sellers s ON l.seller_id = s.seller_id
  GROUP BY 1, 2
)
SELECT seller_state, customer_state,"""
    + _LINE_COLUMNS
    + """
FROM lanes
ORDER BY lines DESC, seller_state ASC NULLS LAST, customer_state ASC NULLS LAST
"""
)

CATEGORY_FULFILLMENT_SQL = (
    _DELIVERED_LINES_CTE
    + """
, per_category AS (
  SELECT n.product_category_name_english AS product_category,"""
    + _LINE_FIGURES
    + """
  FROM lines l
  LEFT JOIN products p ON l.product_id = p.product_id
  LEFT JOIN category_names n ON p.product_category_name = n.product_category_name
  GROUP BY 1
)
SELECT product_category,"""
    + _LINE_COLUMNS
    + """
FROM per_category
ORDER BY lines DESC, product_category ASC NULLS LAST
"""
)

FREIGHT_BY_WEIGHT_SQL = """
WITH lines AS (
  SELECT DISTINCT order_id, order_item_id, product_id, price, freight_value FROM order_items
), banded AS (
  SELECT l.*,
         CASE WHEN p.product_weight_g IS NULL THEN NULL
              WHEN p.product_weight_g < 250 THEN '1. 0-249 g'
              WHEN p.product_weight_g < 500 THEN '2. 250-499 g'
              WHEN p.product_weight_g < 1000 THEN '3. 500-999 g'
              WHEN p.product_weight_g < 2000 THEN '4. 1000-1999 g'
              WHEN p.product_weight_g < 5000 THEN '5. 2000-4999 g'
              WHEN p.product_weight_g < 10000 THEN '6. 5000-9999 g'
              WHEN p.product_weight_g < 20000 THEN '7. 10000-19999 g'
              ELSE '8. 20000 g and over' END AS weight_band,
         CASE WHEN p.product_weight_g IS NULL THEN NULL
              WHEN p.product_weight_g < 250 THEN 0
              WHEN p.product_weight_g < 500 THEN 250
              WHEN p.product_weight_g < 1000 THEN 500
              WHEN p.product_weight_g < 2000 THEN 1000
              WHEN p.product_weight_g < 5000 THEN 2000
              WHEN p.product_weight_g < 10000 THEN 5000
              WHEN p.product_weight_g < 20000 THEN 10000
              ELSE 20000 END AS min_weight_g
  FROM lines l LEFT JOIN products p ON l.product_id = p.product_id
), per_band AS (
  SELECT weight_band, min_weight_g, count(*) AS lines,
         CAST(sum(freight_value) * 100 AS HUGEINT) AS f, count(freight_value) AS fl,
         CAST(sum(price) * 100 AS HUGEINT) AS p, count(price) AS pl,
         CAST(sum(CASE WHEN price IS NOT NULL THEN freight_value END) * 100 AS HUGEINT) AS pf,
         CAST(sum(price + freight_value) * 100 AS HUGEINT) AS pt
  FROM banded GROUP BY 1, 2
)
SELECT weight_band, min_weight_g, lines,
       CASE WHEN fl > 0 THEN sign(f) * ((200 * abs(f) + 100 * fl) // (200 * fl)) / 100.0 END AS avg_freight,
       CASE WHEN pl > 0 THEN sign(p) * ((200 * abs(p) + 100 * pl) // (200 * pl)) / 100.0 END AS avg_price,
       CASE WHEN pt <> 0 THEN (CASE WHEN (pf < 0) <> (pt < 0) THEN -1 ELSE 1 END)
            * ((200 * abs(pf) + abs(pt)) // (2 * abs(pt))) / 100.0 END AS freight_pct
FROM per_band
ORDER BY min_weight_g ASC NULLS LAST
"""
