"""Daily orders and sales, kept current from two streams: orders and their item lines.

An order and its lines may arrive in either sequence, any time apart, and more than
once.  Both streams are read as one.  Spark's state store remembers the keys that came
by, so that only the first copy of an order or a line goes on, however late the others
are; no watermark is set, as that would forget keys.  What is new is summed per order
and added to a stored table, which holds the day of an order, once it is known, beside
the sums of its lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from bazaarlens.functions.numbers import line_total
from bazaarlens.streaming.versions import FoldedTable, stream_table

#: ``purchase_day`` counts days from 1970.  One row of an order has it, so its sum is the day.
ORDER_SALES_SCHEMA = StructType(
    [
        StructField("order_id", StringType(), True),
        StructField("purchase_day", LongType(), True),
        StructField("lines", LongType(), True),
        StructField("total_price", DecimalType(23, 2), True),
    ]
)

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _keys_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on the executors' disks, not in their memory."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def run_daily_sales(
    spark: SparkSession,
    orders_source: str,
    lines_source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process all files not yet seen of both tables and return sales per purchase day.

    Columns: ``purchase_date``; ``orders``, of any status, with or without lines;
    ``lines``, their item lines; and ``total_price``, price plus freight of lines with
    both, 0 if none.  Lines whose order has not arrived wait in the stored table.  Both
    sources must hold a file, and a table goes on only with the checkpoint that it was
    started with.
    """
    table = FoldedTable(spark, table_path, ORDER_SALES_SCHEMA, ["order_id"])
    table.claim(checkpoint)
    orders = stream_table(spark, orders_source, "shop_orders", max_files_per_trigger).select(
        "order_id",
        F.lit(None).cast("int").alias("order_item_id"),
        F.unix_date(F.to_date("order_purchase_timestamp")).cast("long").alias("purchase_day"),
        F.lit(0).cast("long").alias("lines"),
        F.lit(None).cast("decimal(13,2)").alias("total_price"),
    )
    lines = stream_table(spark, lines_source, "order_items", max_files_per_trigger).select(
        "order_id",
        "order_item_id",
        F.lit(None).cast("long").alias("purchase_day"),
        F.lit(1).cast("long").alias("lines"),
        line_total().cast("decimal(13,2)").alias("total_price"),
    )

    def add(new: DataFrame, batch_id: int) -> None:
        sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in ORDER_SALES_SCHEMA.fields[1:]]
        table.add(new.groupBy("order_id").agg(*sums), batch_id)

    with _keys_on_disk(spark):
        query = (
            orders.unionByName(lines)
            .dropDuplicates(["order_id", "order_item_id", "lines"])
            .writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(add)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    table.fold()
    return (
        table.read()
        .where(F.col("purchase_day").isNotNull())
        .groupBy(F.date_from_unix_date(F.col("purchase_day").cast("int")).alias("purchase_date"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("lines").alias("lines"),
            F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(23,2)").alias("total_price"),
        )
    )


# DuckDB statement stating the table after both whole inputs, over views named after the tables.
DAILY_SALES_STREAM_SQL = """
WITH orders AS (
  SELECT DISTINCT order_id, CAST(order_purchase_timestamp AS DATE) AS purchase_date FROM shop_orders
), lines AS (
  SELECT order_id, count(*) AS lines, sum(total) AS total
  FROM (SELECT DISTINCT order_id, order_item_id, price + freight_value AS total FROM order_items)
  GROUP BY order_id
)
SELECT purchase_date, count(*) AS orders, CAST(coalesce(sum(lines), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(total), 0) AS DECIMAL(23,2)) AS total_price
FROM orders LEFT JOIN lines USING (order_id)
GROUP BY purchase_date
"""
