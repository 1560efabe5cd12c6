"""Price distributions and price statistics.

The distributions work on the rows of :func:`order_product_totals` (one row
per order and product), not on single items or whole orders; they read them
through :func:`product_line_totals`, which skips the category lookups they
do not need.

Exact medians are taken from a value histogram rather than by collecting
values: rows are counted per (group, value) in cents, split into ordered
value buckets, and only the buckets holding the middle
ranks are walked in order (see :func:`_median_from_histogram`), so a group
holding a large share of all rows is spread over many tasks.  Building an
exact-median report runs one job, which stores the histogram; the returned
DataFrame reads it from there.  The
approximate variants use ``percentile_approx``, whose fixed-size sketches
merge map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.functions.numbers import (
    PRICE_BAND_EDGES,
    PRICE_BAND_LABELS,
    bin_lower_edge,
    cents,
    line_total,
    price_band,
    rounded_ratio,
    share_of_total,
)
from bazaarlens.operators.categories import WITHOUT_CATEGORY, product_categories
from bazaarlens.operators.sales import order_totals
from bazaarlens.plans.storage import new_run_folder, write_table
from bazaarlens.sources.tables import MarketplaceTables

# Sketch accuracy of the approximate median: its rank error is at most n / accuracy,
# here 0.1% of the group's values.
APPROX_ACCURACY = 1000


def product_line_totals(t: MarketplaceTables) -> DataFrame:
    """``total_price`` per (order_id, product_id): the rows of :func:`order_product_totals`.

    The English category there is a function of product_id (products and
    category_names hold each key once), so the same rows come from the item
    lines alone.  The price reports read this instead and skip the two
    category lookups, joins Spark cannot drop by itself.  A stored
    ``order_product_totals`` carried by the bundle is used when present.
    """
    stored = t.derived("order_product_totals")
    if stored is not None:
        return stored.select("order_id", "product_id", "total_price")
    return t.order_items.groupBy("order_id", "product_id").agg(
        F.sum(line_total()).alias("total_price")
    )


def price_histogram(t: MarketplaceTables, width: int = 5) -> DataFrame:
    """Rows of order_product_totals per ``width``-wide bin of ``total_price``, ascending.

    ``bin_size`` is the bin's lower edge; NULL totals form a NULL bin, listed
    last; empty bins are absent.
    """
    return (
        product_line_totals(t)
        .groupBy(bin_lower_edge("total_price", width).alias("bin_size"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("bin_size").asc_nulls_last())
    )


def price_band_distribution(
    t: MarketplaceTables,
    edges: Sequence[float] = PRICE_BAND_EDGES,
    labels: Sequence[str] = PRICE_BAND_LABELS,
) -> DataFrame:
    """Rows of order_product_totals per labelled price band and their fraction, in label order.

    A row takes the first band whose upper edge exceeds its total; the last
    label takes everything from the last edge up and NULL totals.
    """
    bands = (
        product_line_totals(t)
        .groupBy(price_band("total_price", edges, labels).alias("total_price_ranges"))
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    return bands.select(
        "total_price_ranges",
        "purchases",
        share_of_total("purchases", "sum(purchases) OVER ()", 2).alias("price_ranges_pct"),
    ).orderBy("total_price_ranges")


# Exact medians split every group's values into MEDIAN_BUCKETS ranges, equal
# on a log scale between the group's smallest and largest value, so a group
# holding a large share of all rows is walked by many tasks, not one.
MEDIAN_BUCKETS = 64


def _log_bucket(value: str, low: str, high: str) -> str:
    # Non-decreasing in the value, 0 at ``low`` and below MEDIAN_BUCKETS at ``high``.
    return (
        f"CAST(floor({MEDIAN_BUCKETS} * ln(1D + CAST({value} - {low} AS DOUBLE))"
        f" / ln(2D + CAST({high} - {low} AS DOUBLE))) AS INT)"
    )


def _median_from_histogram(
    values: DataFrame, keys: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Exact median, count and sum of whole-number ``value`` per ``keys`` (one row overall if none).

    With ``weight``, each row stands for that many values (rows already
    counted per value upstream); without it, for one.

    Returns ``keys`` plus ``n`` (non-NULL values), ``total`` (their sum) and
    ``median`` (a DOUBLE, the mean of the two middle values for an even
    count).  Groups whose values are all NULL keep a row with NULL figures.

    1. Rows are counted per (group, value): Spark combines them map-side and
       spreads a large group over the cluster by value.
    2. Each group's values fall into ordered buckets, ranges equal on a log
       scale between the group's minimum and maximum.
    3. Row counts per bucket, at most ``MEDIAN_BUCKETS`` rows per group, give
       each bucket's rank range; only the one or two buckets that hold the
       middle ranks are read again.
    4. Inside those buckets a running count in value order finds the values
       at the middle ranks.
    """
    keys = list(keys)
    v = F.col(value)
    # NULL values stay in ``counted`` (their bucket is NULL and they are left
    # out of every count).  Every branch below reads all of its columns, so
    # Spark computes it once and reuses its shuffle output.
    # The histogram feeds three branches of the plan, whose join filters
    # differ enough that Spark would not share one computation of it; it is
    # stored once and read back by all.
    rows = F.sum(weight) if weight else F.count(F.lit(1))
    counted = write_table(
        values.groupBy(*keys, value).agg(rows.cast("bigint").alias("c")),
        new_run_folder(values.sparkSession, "value-counts"),
    )
    group_figures = [
        F.min(v).alias("low"),
        F.max(v).alias("high"),
        F.sum(F.when(v.isNotNull(), F.col("c"))).alias("n"),
        F.sum(v * F.col("c")).alias("total"),
    ]
    if keys:
        # One row per group, also for groups whose values are all NULL.
        ranges = counted.groupBy(*keys).agg(*group_figures)
        tagged = counted.join(
            ranges.where(F.col("low").isNotNull()).select(*keys, "low", "high"), keys, "inner"
        ).withColumn("bucket", F.expr(_log_bucket(value, "low", "high")))
    else:
        # One group: its four figures are taken to the driver.
        row = counted.agg(*group_figures).first()
        if row is None or row["low"] is None:
            return values.sparkSession.createDataFrame(
                [(None, None, None)], "n bigint, total decimal(38,0), median double"
            )
        bucket = F.expr(_log_bucket(value, str(int(row["low"])), str(int(row["high"]))))
        tagged = counted.withColumn("bucket", F.when(v.isNotNull(), bucket))

    per_bucket = tagged.groupBy(*keys, "bucket").agg(
        F.sum(F.when(v.isNotNull(), F.col("c"))).alias("bc")
    )
    group = Window.partitionBy(*keys)
    ranked_buckets = per_bucket.select(
        *keys,
        "bucket",
        "bc",
        (F.sum("bc").over(group.orderBy("bucket")) - F.col("bc")).alias("before"),
        F.sum("bc").over(group).alias("n"),
    )
    n = F.col("n")
    low_rank = F.expr("(n + 1) div 2")
    high_rank = F.expr("n div 2 + 1")
    # Buckets whose rank span [before + 1, before + bc] meets the middle ranks.
    target = ranked_buckets.where(
        (F.col("before") + F.col("bc") >= low_rank) & (F.col("before") < high_rank)
    ).select(*keys, "bucket", "before", "n")

    in_bucket = Window.partitionBy(*keys, "bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, 0
    )
    candidates = tagged.join(target, [*keys, "bucket"], "inner").select(
        *keys, value, "c", "n", (F.col("before") + F.sum("c").over(in_bucket)).alias("upto")
    )
    middle = candidates.where(
        (F.col("upto") >= low_rank) & (F.col("upto") - F.col("c") < high_rank)
    )
    median = ((F.min(v) + F.max(v)).cast("double") / F.lit(2.0)).alias("median")
    if not keys:
        return middle.agg(
            F.lit(row["n"]).cast("bigint").alias("n"),
            F.lit(row["total"]).cast("decimal(38,0)").alias("total"),
            median,
        )
    medians = middle.groupBy(*keys).agg(median)
    return ranges.select(*keys, "n", "total").join(medians, keys, "left")


def _price_stats(per_value: DataFrame, keys: Sequence[str]) -> DataFrame:
    return per_value.select(
        *keys,
        rounded_ratio("total", "n * 100", 2).alias("avg_price"),
        (F.col("median") / F.lit(100.0)).alias("median_price"),
    )


def _approx_price_stats(values: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    v = F.col(value)
    agg: list[Column] = [
        rounded_ratio(f"sum({value})", f"count({value}) * 100", 2).alias("avg_price"),
        (
            F.percentile_approx(v.cast("bigint"), 0.5, APPROX_ACCURACY).cast("double")
            / F.lit(100.0)
        ).alias("median_price"),
    ]
    return values.groupBy(*keys).agg(*agg) if keys else values.agg(*agg)


def _product_total_cents(t: MarketplaceTables) -> DataFrame:
    return product_line_totals(t).select(F.expr(cents("total_price")).alias("price_cents"))


def price_summary(t: MarketplaceTables) -> DataFrame:
    """One row: mean (2 decimals) and exact median of non-NULL order_product_totals totals."""
    values = _product_total_cents(t).where(F.col("price_cents").isNotNull())
    return _price_stats(_median_from_histogram(values, [], "price_cents"), [])


def price_summary_approx(t: MarketplaceTables) -> DataFrame:
    """One row: exact mean (2 decimals) and approximate median of order_product_totals totals."""
    values = _product_total_cents(t).where(F.col("price_cents").isNotNull())
    return _approx_price_stats(values, [], "price_cents")


def _customer_order_cents(t: MarketplaceTables) -> DataFrame:
    # shop_orders rows (repeats counted) whose order has item lines, each with
    # its order's total; an inner join drops orders without lines.
    totals = order_totals(t).select("order_id", F.expr(cents("total_price")).alias("price_cents"))
    return t.shop_orders.select("order_id", "customer_id").join(totals, "order_id", "inner")


def customer_price_stats(t: MarketplaceTables) -> DataFrame:
    """Per customer: mean (2 decimals) and exact median of their order totals.

    Covers shop_orders rows whose order has item lines; a customer whose
    totals are all NULL keeps a row with NULL statistics.
    """
    values = _customer_order_cents(t).select("customer_id", "price_cents")
    return _price_stats(_median_from_histogram(values, ["customer_id"], "price_cents"), ["customer_id"])


def customer_price_stats_approx(t: MarketplaceTables) -> DataFrame:
    """Per customer: exact mean (2 decimals) and approximate median of their order totals."""
    values = _customer_order_cents(t).select("customer_id", "price_cents")
    return _approx_price_stats(values, ["customer_id"], "price_cents")


def category_price_stats(t: MarketplaceTables) -> DataFrame:
    """Per English product category: priced item lines, mean and exact median price.

    Every distinct item line of any order with a price counts once (copies
    of a line once).  ``avg_price`` is rounded to 2 decimals; ``median_price``
    is the middle price, or the mean of the two middle prices.  Unknown
    products, products without a category and untranslated names form the
    category ``without_category``.  Most lines first, ties by name.

    Lines are counted per (product, price) first, which collapses the many
    lines that repeat one product at one price, so only those counts meet
    the category lookups.  Category sizes are skewed, and the median splits
    a large category's prices over many tasks.
    """
    per_product_price = (
        t.order_items.select("order_id", "order_item_id", "product_id", "price")
        .distinct()
        .where(F.col("price").isNotNull())
        .groupBy("product_id", F.expr(cents("price")).alias("price_cents"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    lookup = product_categories(t).select("product_id", "product_category_name_english")
    weighted = per_product_price.join(lookup, "product_id", "left").select(
        F.coalesce("product_category_name_english", F.lit(WITHOUT_CATEGORY)).alias(
            "product_category"
        ),
        "price_cents",
        "lines",
    )
    stats = _median_from_histogram(weighted, ["product_category"], "price_cents", weight="lines")
    return stats.select(
        "product_category",
        F.col("n").alias("lines"),
        rounded_ratio("total", "n * 100", 2).alias("avg_price"),
        (F.col("median") / F.lit(100.0)).alias("median_price"),
    ).orderBy(F.col("lines").desc(), "product_category")


# DuckDB statements stating the same results, over views named after the tables.

_PRODUCT_TOTALS_CTE = """
WITH opt AS (
  SELECT i.order_id, i.product_id, cn.product_category_name_english AS category,
         sum(i.price + i.freight_value) AS total_price
  FROM order_items i
  LEFT JOIN products p ON i.product_id = p.product_id
  LEFT JOIN category_names cn ON p.product_category_name = cn.product_category_name
  GROUP BY 1, 2, 3
)"""

PRICE_HISTOGRAM_SQL = (
    _PRODUCT_TOTALS_CTE
    + """
SELECT CAST(floor(total_price / 5) * 5 AS BIGINT) AS bin_size, count(*) AS count
FROM opt
GROUP BY 1
ORDER BY 1 NULLS LAST
"""
)

PRICE_BAND_DISTRIBUTION_SQL = (
    _PRODUCT_TOTALS_CTE
    + """
, bands AS (
  SELECT CASE WHEN total_price < 50 THEN '1. less than 50'
              WHEN total_price < 100 THEN '2. between 50- 99'
              WHEN total_price < 150 THEN '3. between 100-149'
              WHEN total_price < 200 THEN '4. between 150-199'
              WHEN total_price < 300 THEN '5. between 200-299'
              WHEN total_price < 400 THEN '6. between 300-399'
              WHEN total_price < 500 THEN '7. between 400-499'
              WHEN total_price < 600 THEN '8. between 500-599'
              ELSE '9. more than 500' END AS total_price_ranges,
         count(*) AS purchases
  FROM opt GROUP BY 1
), whole AS (
  SELECT total_price_ranges, purchases, CAST(purchases AS HUGEINT) AS n,
         CAST(sum(purchases) OVER () AS HUGEINT) AS d
  FROM bands
)
SELECT total_price_ranges, purchases,
       CASE WHEN d <> 0 THEN ((200 * n + d) // (2 * d)) / 100.0 END AS price_ranges_pct
FROM whole
ORDER BY total_price_ranges
"""
)

# Mean of cents s / c rounded to 2 decimals of money: ((2 * |s| + c) // (2 * c)) / 100.
PRICE_SUMMARY_SQL = (
    _PRODUCT_TOTALS_CTE
    + """
, v AS (SELECT CAST(total_price * 100 AS HUGEINT) AS p FROM opt WHERE total_price IS NOT NULL)
SELECT CASE WHEN count(p) > 0
            THEN sign(sum(p)) * ((2 * abs(sum(p)) + count(p)) // (2 * count(p))) / 100.0 END AS avg_price,
       median(CAST(p AS BIGINT)) / 100.0 AS median_price
FROM v
"""
)

CUSTOMER_PRICE_STATS_SQL = """
WITH totals AS (
  SELECT order_id, sum(price + freight_value) AS total_price FROM order_items GROUP BY order_id
), v AS (
  SELECT o.customer_id, CAST(t.total_price * 100 AS HUGEINT) AS p
  FROM shop_orders o JOIN totals t ON o.order_id = t.order_id
)
SELECT customer_id,
       CASE WHEN count(p) > 0
            THEN sign(sum(p)) * ((2 * abs(sum(p)) + count(p)) // (2 * count(p))) / 100.0 END AS avg_price,
       median(CAST(p AS BIGINT)) / 100.0 AS median_price
FROM v
GROUP BY customer_id
"""

CATEGORY_PRICE_STATS_SQL = """
WITH lines AS (
  SELECT DISTINCT order_id, order_item_id, product_id, price FROM order_items
), v AS (
  SELECT coalesce(cn.product_category_name_english, 'without_category') AS product_category,
         CAST(l.price * 100 AS HUGEINT) AS p
  FROM lines l
  LEFT JOIN products pr ON l.product_id = pr.product_id
  LEFT JOIN category_names cn ON pr.product_category_name = cn.product_category_name
  WHERE l.price IS NOT NULL
)
SELECT product_category, count(p) AS lines,
       sign(sum(p)) * ((2 * abs(sum(p)) + count(p)) // (2 * count(p))) / 100.0 AS avg_price,
       median(CAST(p AS BIGINT)) / 100.0 AS median_price
FROM v
GROUP BY product_category
ORDER BY lines DESC, product_category
"""
