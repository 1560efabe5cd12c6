"""Clean copies of the raw marketplace tables.

Reports read raw extracts, in which states and statuses differ by case or spaces, rows
repeat, and item lines, payments and reviews point to orders that do not exist.  This
job stores tables without these faults, and sets the orphaned rows aside for a look.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bazaarlens.plans.storage import write_table
from bazaarlens.sources.schemas import ALL_TABLE_NAMES
from bazaarlens.sources.tables import read_table

LOWER_CASE = ("order_status", "product_category_name")
UPPER_CASE = ("customer_state", "seller_state")

#: Tables whose rows belong to an order.
PARTS_OF_ORDERS = ("order_items", "order_payments", "order_reviews")


def uniform_spelling(df: DataFrame) -> DataFrame:
    """Texts without surrounding spaces; statuses and categories in lower case, states in upper case."""

    def spelled(name: str):
        text = F.trim(name)
        return F.lower(text) if name in LOWER_CASE else F.upper(text) if name in UPPER_CASE else text

    return df.select(
        *(spelled(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema)
    )


def clean_tables(spark: SparkSession, folder: str, out: str, parallel_jobs: int = 4) -> DataFrame:
    """Store clean copies of the nine tables in the new folder ``out``, and count what was wrong.

    Clean tables are ``<out>/<table>.parquet``, so every report can read ``out`` as its
    input folder.  Of rows that are equal in every column after spelling is made uniform,
    one stays.  Rows of item lines, payments and reviews whose order does not exist go to
    ``<out>/quarantine/<table>.parquet``.  Cleaning a clean folder changes nothing.

    One row per table: ``table_name``, ``rows_read``, ``repeats_removed``,
    ``rows_quarantined`` and ``rows_written``, the size of the clean table.

    A table is matched with the orders before its repeats are removed, so both steps
    share one shuffle by order.
    """
    spelled = {name: uniform_spelling(read_table(spark, folder, name)) for name in ALL_TABLE_NAMES}
    order_ids = spelled["shop_orders"].select("order_id")

    def store(name: str) -> tuple[str, int, int, int, int]:
        rows, quarantined = spelled[name], 0
        if name in PARTS_OF_ORDERS:
            orphans = rows.join(order_ids, "order_id", "left_anti").distinct()
            quarantined = write_table(orphans, f"{out}/quarantine/{name}.parquet").count()
            rows = rows.join(order_ids, "order_id", "left_semi")
        written = write_table(rows.distinct(), f"{out}/{name}.parquet").count()
        read = spelled[name].count()
        return name, read, read - quarantined - written, quarantined, written

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        counts = list(pool.map(store, ALL_TABLE_NAMES))
    return spark.createDataFrame(
        counts,
        "table_name string, rows_read bigint, repeats_removed bigint, rows_quarantined bigint, rows_written bigint",
    )
