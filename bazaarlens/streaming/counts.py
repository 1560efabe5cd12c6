"""Order counts kept current while order rows stream in.

Both jobs read appended Parquet files of shop_orders.  A stop and restart
resumes from the checkpoint and neither recounts nor skips files.  A run with
another checkpoint on the same table is refused.

The monthly counts live in Spark's state store, one entry per month, and each
micro-batch writes them as a new table version.  No watermark is set: a late row
for an old month still raises that month's count.  The status counts need every
(status, customer) pair seen so far, so those are stored as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from bazaarlens.functions.dates import month_start
from bazaarlens.streaming.versions import (
    VERSION,
    FoldedTable,
    claim_table,
    partition_ids,
    read_latest,
    stream_table,
    write_partition,
)

MONTHLY_SCHEMA = StructType(
    [StructField("purchase_year", DateType(), True), StructField("orders", LongType(), True)]
)
STATUS_CUSTOMERS_SCHEMA = StructType(
    [
        StructField("order_status", StringType(), True),
        StructField("customer_id", StringType(), True),
        StructField("orders", LongType(), True),
    ]
)


def run_monthly_order_volume(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every file not yet seen at ``source`` and return the monthly counts table."""
    claim_table(spark, table_path, partition_ids(spark, table_path, VERSION), checkpoint)
    counts = (
        stream_table(spark, source, "shop_orders", max_files_per_trigger)
        .groupBy(month_start("order_purchase_timestamp").alias("purchase_year"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_partition(batch, table_path, VERSION, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_latest(spark, table_path, MONTHLY_SCHEMA)


def run_order_status_counts(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every file not yet seen at ``source`` and return orders and distinct customers per status.

    Both figures come from one table of orders per status and customer, so they
    always cover the same files.
    """
    table = FoldedTable(spark, table_path, STATUS_CUSTOMERS_SCHEMA, ["order_status", "customer_id"])
    table.claim(checkpoint)

    def add(rows: DataFrame, batch_id: int) -> None:
        table.add(rows.groupBy("order_status", "customer_id").agg(F.count("*").alias("orders")), batch_id)

    query = (
        stream_table(spark, source, "shop_orders", max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(add)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    table.fold()
    return (
        table.read()
        .groupBy("order_status")
        .agg(F.sum("orders").alias("orders"), F.count("customer_id").alias("unique_customers"))
    )


# DuckDB statement stating the table after the whole input, over a view named
# after the table: the monthly counts equal those of the batch report.
MONTHLY_ORDER_VOLUME_STREAM_SQL = """
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_year,
       count(*) AS orders
FROM shop_orders
GROUP BY 1
ORDER BY 1 DESC
"""

ORDER_STATUS_COUNTS_STREAM_SQL = """
SELECT order_status, count(*) AS orders, count(DISTINCT customer_id) AS unique_customers
FROM shop_orders
GROUP BY order_status
"""
