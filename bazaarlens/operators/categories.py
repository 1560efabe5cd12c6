"""Category sales, shares and the Pareto curve.

An item line's English category comes from two lookups: products by
product_id, then category_names by the exact stored category name.  An
unknown or NULL product, a product without category and an untranslated
name all give one NULL category.

Because products and category_names hold each key once, the category is a
function of product_id.  The reports therefore sum item lines per product
first and look categories up on that small result, so the fact rows never
travel through the dimension joins and a hot product cannot skew them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.functions.dates import in_range, year_bounds
from bazaarlens.functions.numbers import cents, line_total, rounded_ratio, rounded_ratio_units
from bazaarlens.sources.tables import MarketplaceTables

SALES = "decimal(33,2)"
WITHOUT_CATEGORY = "without_category"


def product_categories(t: MarketplaceTables) -> DataFrame:
    """product_id -> product_category_name and its English name (NULL when untranslated)."""
    return t.products.select("product_id", "product_category_name").join(
        t.category_names, "product_category_name", "left"
    )


def _with_english_category(per_product: DataFrame, t: MarketplaceTables) -> DataFrame:
    lookup = product_categories(t).select("product_id", "product_category_name_english")
    return per_product.join(lookup, "product_id", "left")


def order_product_totals(t: MarketplaceTables) -> DataFrame:
    """Money per (order_id, product_id, English category) over every item line.

    Orders of any status, known or not, count.  ``total_price`` sums
    ``price + freight_value`` over lines that have both; a sum with nothing to
    add is NULL; repeated lines count each time.
    """
    stored = t.derived("order_product_totals")
    if stored is not None:
        return stored
    per_order_product = t.order_items.groupBy("order_id", "product_id").agg(
        F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight_value"),
        F.sum(line_total()).alias("total_price"),
    )
    return _with_english_category(per_order_product, t).select(
        "order_id",
        "product_id",
        "product_category_name_english",
        "price",
        "freight_value",
        "total_price",
    )


def enriched_order_items(t: MarketplaceTables) -> DataFrame:
    """Each item line, unchanged, with its category, English name, seller state and line total.

    One output row per input row: the three lookups hit tables that hold each
    key once, so they never drop or multiply lines.  A lookup that finds
    nothing, or starts from NULL, gives NULL.

    The lookups depend only on (product_id, seller_id), so they are resolved
    on the distinct pairs first, a set far smaller than the lines; the full
    lines then take part in one join on the pair, and are shuffled once
    rather than once per lookup.  The pair join is NULL-safe, so a line
    without a product still finds its seller's state.
    """
    items = t.order_items
    pairs = (
        items.select("product_id", "seller_id")
        .distinct()
        .join(product_categories(t), "product_id", "left")
        .join(t.sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .select(
            F.col("product_id").alias("pair_product_id"),
            F.col("seller_id").alias("pair_seller_id"),
            "product_category_name",
            "product_category_name_english",
            "seller_state",
        )
    )
    same_pair = F.col("product_id").eqNullSafe(F.col("pair_product_id")) & F.col(
        "seller_id"
    ).eqNullSafe(F.col("pair_seller_id"))
    return items.join(pairs, same_pair, "left").select(
        *[F.col(c) for c in items.columns],
        "product_category_name",
        "product_category_name_english",
        "seller_state",
        line_total().alias("line_total"),
    )


def approved_lines(t: MarketplaceTables, year: int | None) -> DataFrame:
    """Item lines joined to each shop_orders row approved in ``year`` (any year if None)."""
    orders = t.shop_orders.where(F.col("order_approved_at").isNotNull())
    if year is not None:
        lo, hi = year_bounds(year)
        orders = orders.where(in_range("order_approved_at", lo, hi))
    orders = orders.select("order_id", F.year("order_approved_at").alias("approval_year"))
    return t.order_items.join(orders, "order_id", "inner")


def category_sales(t: MarketplaceTables, year: int = 2017) -> DataFrame:
    """Sales per English category for orders approved in calendar ``year``.

    Each matching shop_orders row counts, so a repeated order row counts its
    lines twice.  Line value is ``price + freight_value``; ``total_price`` is
    the sum of the non-NULL values, NULL if none.  The NULL category is one row.
    """
    per_product = (
        approved_lines(t, year)
        .groupBy("product_id")
        .agg(F.sum(line_total()).alias("total_price"))
    )
    return (
        _with_english_category(per_product, t)
        .groupBy(F.col("product_category_name_english").alias("product_category"))
        .agg(F.sum("total_price").cast(SALES).alias("total_price"))
    )


def category_sales_share(t: MarketplaceTables, year: int = 2017) -> DataFrame:
    """Each category's fraction of the year's sales, 3 decimals, largest first.

    ``total_price_percent`` is a fraction despite its name (0.125 is one
    eighth); the NULL category stays NULL.
    """
    return (
        category_sales(t, year)
        .select(
            "product_category",
            rounded_ratio(cents("total_price"), cents("sum(total_price) OVER ()"), 3).alias(
                "total_price_percent"
            ),
        )
        .orderBy(F.col("total_price_percent").desc_nulls_first())
    )


def _category_pct_units(t: MarketplaceTables, year: int) -> DataFrame:
    """Category percentages in exact thousandths of a percent (125 = 0.125%)."""
    return category_sales(t, year).select(
        F.coalesce("product_category", F.lit(WITHOUT_CATEGORY)).alias("product_category"),
        rounded_ratio_units(
            cents("total_price") + " * 100", cents("sum(total_price) OVER ()"), 3
        ).alias("pct_units"),
    )


def category_sales_pct(t: MarketplaceTables, year: int = 2017) -> DataFrame:
    """Each category's percentage (0 to 100, 3 decimals) of the year's sales.

    The NULL category is renamed ``without_category`` after grouping.
    """
    return _category_pct_units(t, year).select(
        "product_category",
        (F.col("pct_units").cast("double") / F.lit(1000.0)).alias("total_sales_pct"),
    )


def _pareto_units(t: MarketplaceTables, year: int) -> DataFrame:
    # Running total over rows with an equal or larger percentage: the default
    # RANGE frame gives tied rows one shared value.  Summing whole thousandths
    # keeps the total exact; it adds rounded percentages, so it need not end
    # at exactly 100.
    by_size = Window.orderBy(F.col("pct_units").desc_nulls_first())
    return _category_pct_units(t, year).withColumn(
        "running_units", F.sum("pct_units").over(by_size)
    )


def category_pareto(t: MarketplaceTables, year: int = 2017) -> DataFrame:
    """Pareto curve: running total of category percentages from the largest down."""
    return _pareto_units(t, year).select(
        "product_category",
        (F.col("running_units").cast("double") / F.lit(1000.0)).alias("total_sales_running_sum"),
    )


def pareto_top_categories(t: MarketplaceTables, year: int = 2017, threshold: float = 80) -> DataFrame:
    """The leading categories that make up ``threshold`` percent of the year's sales.

    Keeps every category before the one whose running total first reaches
    ``threshold``, that one, and its ties: a row stays when its running total
    minus the percentages of its tie group is below ``threshold``.  Where no
    running total reaches it, or there is none, every category stays.
    """
    ties = Window.partitionBy("pct_units")
    limit = F.lit(float(threshold) * 1000.0)
    reached = F.coalesce(F.max("running_units").over(Window.partitionBy()), F.lit(0)).cast("double")
    return (
        _pareto_units(t, year)
        .withColumn("before_ties", F.col("running_units") - F.sum("pct_units").over(ties))
        .withColumn("reached", reached)
        .where((F.col("before_ties").cast("double") < limit) | (F.col("reached") < limit))
        .select(
            "product_category",
            (F.col("running_units").cast("double") / F.lit(1000.0)).alias(
                "total_sales_running_sum"
            ),
        )
    )


def category_sales_share_by_year(t: MarketplaceTables) -> DataFrame:
    """Each category's fraction of sales in every approval year, 3 decimals."""
    per_product = (
        approved_lines(t, None)
        .groupBy("approval_year", "product_id")
        .agg(F.sum(line_total()).alias("total_price"))
    )
    per_category = (
        _with_english_category(per_product, t)
        .groupBy("approval_year", F.col("product_category_name_english").alias("product_category"))
        .agg(F.sum("total_price").cast(SALES).alias("total_price"))
    )
    year_total = "sum(total_price) OVER (PARTITION BY approval_year)"
    return per_category.select(
        "approval_year",
        "product_category",
        "total_price",
        rounded_ratio(cents("total_price"), cents(year_total), 3).alias("total_price_percent"),
    )


# DuckDB statements stating the same results, over views named after the tables.

_CATEGORY_LINES_CTE = """
lines AS (
  SELECT i.order_id, i.product_id, i.price, i.freight_value,
         cn.product_category_name_english AS category
  FROM order_items i
  LEFT JOIN products p ON i.product_id = p.product_id
  LEFT JOIN category_names cn ON p.product_category_name = cn.product_category_name
)"""

ORDER_PRODUCT_TOTALS_SQL = (
    "WITH"
    + _CATEGORY_LINES_CTE
    + """
SELECT order_id, product_id, category AS product_category_name_english,
       CAST(sum(price) AS DECIMAL(22,2)) AS price,
       CAST(sum(freight_value) AS DECIMAL(22,2)) AS freight_value,
       CAST(sum(price + freight_value) AS DECIMAL(23,2)) AS total_price
FROM lines
GROUP BY 1, 2, 3
"""
)

ENRICHED_ORDER_ITEMS_SQL = """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date,
       i.price, i.freight_value, p.product_category_name,
       cn.product_category_name_english, s.seller_state,
       CAST(i.price + i.freight_value AS DECIMAL(13,2)) AS line_total
FROM order_items i
LEFT JOIN products p ON i.product_id = p.product_id
LEFT JOIN category_names cn ON p.product_category_name = cn.product_category_name
LEFT JOIN sellers s ON i.seller_id = s.seller_id
"""

CATEGORY_SALES_SQL = (
    "WITH"
    + _CATEGORY_LINES_CTE
    + """
SELECT l.category AS product_category,
       CAST(sum(l.price + l.freight_value) AS DECIMAL(33,2)) AS total_price
FROM lines l JOIN shop_orders o ON l.order_id = o.order_id
WHERE o.order_approved_at >= TIMESTAMP '2017-01-01 00:00:00'
  AND o.order_approved_at < TIMESTAMP '2018-01-01 00:00:00'
GROUP BY 1
"""
)

# Shares are rounded half away from zero with exact whole-number arithmetic:
# round(n / d, k) = sign * ((2 * 10^k * |n| + |d|) // (2 * |d|)) / 10^k.
_CATEGORY_SALES_CTE = (
    "WITH"
    + _CATEGORY_LINES_CTE
    + """,
sales AS (
  SELECT l.category AS product_category,
         CAST(sum(l.price + l.freight_value) AS DECIMAL(33,2)) AS total_price
  FROM lines l JOIN shop_orders o ON l.order_id = o.order_id
  WHERE o.order_approved_at >= TIMESTAMP '2017-01-01 00:00:00'
    AND o.order_approved_at < TIMESTAMP '2018-01-01 00:00:00'
  GROUP BY 1
), whole AS (
  SELECT product_category,
         CAST(total_price * 100 AS HUGEINT) AS n,
         CAST(sum(total_price) OVER () * 100 AS HUGEINT) AS d
  FROM sales
)"""
)

CATEGORY_SALES_SHARE_SQL = (
    _CATEGORY_SALES_CTE
    + """
SELECT product_category,
       CASE WHEN d <> 0 THEN sign(n) * sign(d) * ((2000 * abs(n) + abs(d)) // (2 * abs(d))) / 1000.0
       END AS total_price_percent
FROM whole
ORDER BY total_price_percent DESC NULLS FIRST
"""
)

_CATEGORY_PCT_UNITS_CTE = (
    _CATEGORY_SALES_CTE
    + """,
pct AS (
  SELECT coalesce(product_category, 'without_category') AS product_category,
         CASE WHEN d <> 0 THEN sign(n) * sign(d) * ((200000 * abs(n) + abs(d)) // (2 * abs(d))) END AS units
  FROM whole
), running AS (
  SELECT product_category, units,
         (SELECT sum(b.units) FROM pct b WHERE b.units >= a.units) AS running_units,
         (SELECT sum(b.units) FROM pct b WHERE b.units = a.units) AS tie_units
  FROM pct a
)"""
)

CATEGORY_SALES_PCT_SQL = (
    _CATEGORY_PCT_UNITS_CTE
    + """
SELECT product_category, units / 1000.0 AS total_sales_pct FROM pct
"""
)

CATEGORY_PARETO_SQL = (
    _CATEGORY_PCT_UNITS_CTE
    + """
SELECT product_category, running_units / 1000.0 AS total_sales_running_sum FROM running
"""
)

PARETO_TOP_CATEGORIES_SQL = (
    _CATEGORY_PCT_UNITS_CTE
    + """
SELECT product_category, running_units / 1000.0 AS total_sales_running_sum
FROM running
WHERE running_units - tie_units < 80000
"""
)

CATEGORY_SALES_SHARE_BY_YEAR_SQL = (
    "WITH"
    + _CATEGORY_LINES_CTE
    + """,
sales AS (
  SELECT CAST(year(o.order_approved_at) AS INTEGER) AS approval_year,
         l.category AS product_category,
         CAST(sum(l.price + l.freight_value) AS DECIMAL(33,2)) AS total_price
  FROM lines l JOIN shop_orders o ON l.order_id = o.order_id
  WHERE o.order_approved_at IS NOT NULL
  GROUP BY 1, 2
), whole AS (
  SELECT approval_year, product_category, total_price,
         CAST(total_price * 100 AS HUGEINT) AS n,
         CAST(sum(total_price) OVER (PARTITION BY approval_year) * 100 AS HUGEINT) AS d
  FROM sales
)
SELECT approval_year, product_category, total_price,
       CASE WHEN d <> 0 THEN sign(n) * sign(d) * ((2000 * abs(n) + abs(d)) // (2 * abs(d))) / 1000.0
       END AS total_price_percent
FROM whole
"""
)
