"""The fewest sellers that carry most of the sales in every category.

This is a set cover with amounts.  The greedy choice, always the seller who brings the
uncovered categories furthest, comes close to the smallest one, but needs to know every
seller's gain after each choice.  Gains only ever shrink, though.  So a round asks Spark
for the sellers with the largest gains, and chooses among these alone for as long as one
of them still gains more than any seller outside the round ever could.  That gives
exactly the greedy choice, while the driver holds one round of sellers at a time.
Sellers whom later choices made superfluous are then dropped in the same way.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.numbers import line_total
from bazaarlens.operators.categories import product_categories
from bazaarlens.plans.storage import new_run_folder, write_table
from bazaarlens.sources.tables import MarketplaceTables


def _seller_sales(t: MarketplaceTables) -> DataFrame:
    """Cents per seller and English category; lines without a category have one of their own, NULL."""
    categories = product_categories(t).select("product_id", F.col("product_category_name_english").alias("category"))
    return (
        t.order_items.select("order_id", "order_item_id", "product_id", "seller_id", line_total().alias("line_total"))
        .where("line_total IS NOT NULL")
        .distinct()
        .groupBy("seller_id", "product_id")
        .agg(F.sum("line_total").alias("total"))
        .join(categories, "product_id", "left")
        .groupBy("seller_id", "category")
        .agg((F.sum("total") * 100).cast("long").alias("cents"))
    )


def _numbers(values: np.ndarray) -> Column:
    return F.array(*(F.lit(v.item()) for v in values))


def _sales_matrix(rows: list, categories: int) -> np.ndarray:
    """Cents by seller and category."""
    sales = np.zeros((len(rows), categories), np.int64)
    for k, row in enumerate(rows):
        sales[k, row["places"]] = row["cents"]
    return sales


def _gains(sales: np.ndarray, open_: np.ndarray, need: np.ndarray) -> np.ndarray:
    """How far each seller brings the categories, each counted as a share of what it needs."""
    return (np.minimum(sales, open_) / np.maximum(need, 1)).sum(1)


def _choose(sellers: DataFrame, need: np.ndarray, path: str, round_sellers: int) -> tuple[DataFrame, np.ndarray]:
    """Sellers who cover the needed cents of every category, and what they sell of each."""
    open_, spark = need.copy(), sellers.sparkSession
    rounds: list[str] = []
    while open_.any():
        gain = F.aggregate(
            F.arrays_zip("places", "cents"),
            F.lit(0.0),
            lambda total, s: total
            + F.least(s["cents"], _numbers(open_)[s["places"]]) / _numbers(np.maximum(need, 1))[s["places"]],
        )
        left = sellers.join(spark.read.parquet(*rounds).select("seller_id"), "seller_id", "left_anti") if rounds else sellers
        # One more than a round takes tells what the others can gain at most.
        best = left.withColumn("gain", gain).orderBy(F.col("gain").desc(), "seller_id").limit(round_sellers + 1).collect()
        outside = best.pop()["gain"] if len(best) > round_sellers else 0.0
        sales, chosen = _sales_matrix(best, len(need)), []
        while open_.any():
            gains = _gains(sales, open_, need)
            gains[chosen] = -1
            k = int(gains.argmax())
            # The first is the best of all, whatever rounding makes of its gain here.
            if chosen and gains[k] < outside:
                break
            chosen.append(k)
            open_ = np.maximum(open_ - sales[k], 0)
        rounds.append(f"{path}/chosen-{len(rounds)}")
        write_table(spark.createDataFrame([best[k] for k in chosen], left.withColumn("gain", gain).schema), rounds[-1])
    chosen = spark.read.parquet(*rounds).drop("gain") if rounds else sellers.limit(0)
    return chosen, _covered(chosen, len(need))


def _covered(sellers: DataFrame, categories: int) -> np.ndarray:
    """Cents that the sellers have together, by category."""
    covered = np.zeros(categories, np.int64)
    sums = sellers.select(F.explode(F.arrays_zip("places", "cents")).alias("s")).groupBy("s.places").agg(F.sum("s.cents"))
    for place, cents in sums.collect():
        covered[place] = cents
    return covered


def _without_superfluous(
    chosen: DataFrame, covered: np.ndarray, need: np.ndarray, path: str, round_sellers: int
) -> tuple[DataFrame, np.ndarray]:
    """The chosen sellers less those whom no category needs, smallest first.

    What a category has to spare only shrinks, so whoever is needed once stays.
    """
    spark, dropped = chosen.sparkSession, 0
    while True:
        spare = covered - need
        fits = F.forall(F.arrays_zip("places", "cents"), lambda s: s["cents"] <= _numbers(spare)[s["places"]])
        size = F.aggregate("cents", F.lit(0).cast("long"), lambda a, b: a + b)
        rows = chosen.where(fits).orderBy(size, "seller_id").limit(round_sellers).collect()
        if not rows:
            return chosen, covered
        out = []
        for row, sales in zip(rows, _sales_matrix(rows, len(need))):
            if (covered - sales >= need).all():
                covered = covered - sales
                out.append((row["seller_id"],))
        gone = write_table(spark.createDataFrame(out, "seller_id string"), f"{path}/superfluous-{dropped}")
        chosen = write_table(chosen.join(gone, "seller_id", "left_anti"), f"{path}/needed-{dropped}")
        dropped += 1


def key_sellers(t: MarketplaceTables, threshold: float = 80, round_sellers: int = 10_000) -> DataFrame:
    """Few sellers who together make ``threshold`` percent of the sales in every category.

    Sales are price plus freight of item lines with both, whatever their order; copies
    count once.  Lines without an English category form one of their own.  Columns:
    ``seller_id``; ``total_price``, the seller's sales in all categories; and
    ``needed_in``, the number of categories that would miss the threshold without this
    one seller, which is never 0.

    The driver holds ``round_sellers`` sellers at most, and one sum per category.
    """
    if not 0 <= threshold <= 100:
        raise ValueError("threshold must be a percentage")
    path = new_run_folder(t.order_items.sparkSession, "key-sellers")
    sales = write_table(_seller_sales(t), f"{path}/sales")
    # As many rows as there are categories.
    totals = sales.groupBy("category").agg(F.sum("cents").alias("cents")).orderBy("category").collect()
    share = Decimal(str(threshold)) / 100
    need = np.array([int((row["cents"] * share).to_integral_value(ROUND_CEILING)) for row in totals], np.int64)
    places = t.order_items.sparkSession.createDataFrame(
        [(row["category"], k) for k, row in enumerate(totals)], "name string, place int"
    )
    sellers = write_table(
        sales.join(F.broadcast(places), F.col("category").eqNullSafe(F.col("name")))
        .groupBy("seller_id")
        .agg(F.sort_array(F.collect_list(F.struct("place", "cents"))).alias("s"))
        .select("seller_id", F.col("s.place").alias("places"), F.col("s.cents").alias("cents")),
        f"{path}/sellers",
    )
    chosen, covered = _choose(sellers, need, path, round_sellers)
    chosen, covered = _without_superfluous(chosen, covered, need, path, round_sellers)
    spare = _numbers(covered - need)
    return chosen.select(
        "seller_id",
        (F.aggregate("cents", F.lit(0).cast("decimal(25,0)"), lambda a, b: (a + b).cast("decimal(25,0)")) / 100)
        .cast("decimal(23,2)")
        .alias("total_price"),
        F.size(F.filter(F.arrays_zip("places", "cents"), lambda s: s["cents"] > spare[s["places"]])).cast("long").alias("needed_in"),
    )
