"""Products that share baskets.

A basket of n products has n(n-1)/2 pairs.  To keep a very large one from being
paired in a single task, its products are dealt into blocks, and each two blocks
of a basket are paired on their own.  Nearly all baskets are one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.functions.numbers import plain_ratio
from bazaarlens.plans.storage import new_run_folder, write_table
from bazaarlens.sources.tables import MarketplaceTables

#: Products of one basket that are paired together.
BLOCK_PRODUCTS = 256


def _baskets(t: MarketplaceTables, block_products: int) -> DataFrame:
    """The different products of each order, the basket's size and its number of blocks."""
    size = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    return (
        t.order_items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .repartition("order_id")
        .distinct()
        .withColumn("size", size)
        .withColumn("blocks", F.ceil(F.col("size") / F.lit(block_products)).cast("int"))
    )


def products_bought_together(t: MarketplaceTables, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Every two products that were ever in one order, and how much more often than by chance.

    A basket holds the different products of an order, whatever the order's status.
    Columns: ``product_a`` and ``product_b``, the smaller id first; ``orders`` with
    both; ``a_to_b_share`` and ``b_to_a_share``, the fraction of the baskets with one
    that also hold the other; and ``lift``, how many times more baskets hold both than
    if the two were bought independently.  Nothing is rounded.

    The baskets are stored first, since pairs, product counts and the number of all
    baskets read them.
    """
    spark = t.order_items.sparkSession
    baskets = write_table(_baskets(t, block_products), new_run_folder(spark, "baskets"))
    block = F.pmod(F.xxhash64("product_id"), "blocks").cast("int")
    in_blocks = (
        baskets.where(F.col("size") > 1)
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "order_id",
            "product_id",
            "block",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
        )
    )
    a, b = in_blocks.alias("a"), in_blocks.alias("b")
    same_blocks = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("order_id", "low", "high")]
    # Products of one block meet where it is paired with itself, and only there.
    once = (F.col("a.low") == F.col("a.high")) | (F.col("a.block") != F.col("b.block"))
    pairs = (
        a.join(b, [*same_blocks, F.col("a.product_id") < F.col("b.product_id"), once])
        .groupBy(F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    with_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    all_baskets = baskets.agg(F.count_distinct("order_id")).scalar()
    return (
        pairs.join(with_product.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a")), "product_a")
        .join(with_product.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b")), "product_b")
        .select(
            "product_a",
            "product_b",
            "orders",
            plain_ratio("orders", "n_a").alias("a_to_b_share"),
            plain_ratio("orders", "n_b").alias("b_to_a_share"),
            plain_ratio(F.col("orders") * all_baskets, F.col("n_a") * F.col("n_b")).alias("lift"),
        )
    )


# DuckDB statement stating the same result, over views named after the tables.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), counts AS (
  SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2
)
SELECT product_a, product_b, orders, orders / a.n AS a_to_b_share, orders / b.n AS b_to_a_share,
       CAST(orders * (SELECT count(DISTINCT order_id) FROM baskets) AS DOUBLE) / (a.n * b.n) AS lift
FROM pairs JOIN counts a ON a.product_id = product_a JOIN counts b ON b.product_id = product_b
"""
