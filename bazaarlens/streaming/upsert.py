"""The order totals table, kept current while item lines arrive in batches.

Each batch's lines are summed per order.  At the end of a run the sums are
folded into the stored table, which then holds one row per order: a line for a
known order updates that order's row.  A money sum stays NULL only while no
batch had a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from bazaarlens.functions.numbers import line_total
from bazaarlens.streaming.versions import FoldedTable, stream_table

ORDER_TOTALS_SCHEMA = StructType(
    [
        StructField("order_id", StringType(), True),
        StructField("items", LongType(), True),
        StructField("products", LongType(), True),
        StructField("price", DecimalType(22, 2), True),
        StructField("freight_value", DecimalType(22, 2), True),
        StructField("total_price", DecimalType(23, 2), True),
    ]
)


def batch_totals(lines: DataFrame) -> DataFrame:
    """Order totals of one batch of item lines, with the stored table's columns."""
    return lines.groupBy("order_id").agg(
        F.sum("order_item_id").cast(LongType()).alias("items"),
        F.count("product_id").alias("products"),
        F.sum("price").cast(DecimalType(22, 2)).alias("price"),
        F.sum("freight_value").cast(DecimalType(22, 2)).alias("freight_value"),
        F.sum(line_total()).cast(DecimalType(23, 2)).alias("total_price"),
    )


def order_totals_table(spark: SparkSession, table_path: str) -> FoldedTable:
    """The stored table; add a batch's :func:`batch_totals`, then fold."""
    return FoldedTable(spark, table_path, ORDER_TOTALS_SCHEMA, ["order_id"])


def run_order_totals_upsert(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge every item-line file not yet seen at ``source`` into the table; return the table.

    A table goes on only with the checkpoint that it was started with.
    """
    table = order_totals_table(spark, table_path)
    table.claim(checkpoint)
    query = (
        stream_table(spark, source, "order_items", max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda lines, batch_id: table.add(batch_totals(lines), batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    table.fold()
    return table.read()


# DuckDB statement stating the table after the whole input, over a view named
# after the table: it equals the order totals of the full table.
ORDER_TOTALS_UPSERT_SQL = """
SELECT order_id,
       CAST(sum(order_item_id) AS BIGINT) AS items,
       count(product_id) AS products,
       CAST(sum(price) AS DECIMAL(22,2)) AS price,
       CAST(sum(freight_value) AS DECIMAL(22,2)) AS freight_value,
       CAST(sum(price + freight_value) AS DECIMAL(23,2)) AS total_price
FROM order_items
GROUP BY order_id
"""
