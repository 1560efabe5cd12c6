"""Running totals over sorted values that never meet in one task.

A window over a whole table, ``sum(x) OVER (ORDER BY v)``, moves every row to one
task.  Here rows are first summed per value, then dealt into ranges of neighbouring
values.  Each range adds up its own rows, and starts from the sum of all ranges
before it, which are as few as the shuffle has partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.plans.storage import new_run_folder, write_table


def running_totals(rows: DataFrame, value: str, amount: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """For each different ``value`` per ``keys``: what comes before it, in ascending order.

    Columns: ``keys`` and ``value``; ``own``, the sum of ``amount`` over the rows
    with this value, so that ties share one row; ``before``, the same over all
    smaller values; and ``total`` over all.  Rows with a NULL value are left out.

    Runs one job, which stores the sums with their ranges, so that a recomputed task
    finds the same ranges.
    """
    order = [*keys, value]
    ranges = (
        rows.where(F.col(value).isNotNull())
        .groupBy(*order)
        .agg(F.sum(amount).alias("own"))
        .repartitionByRange(*order)
        .withColumn("range", F.spark_partition_id())
    )
    stored = write_table(ranges, new_run_folder(rows.sparkSession, "running-totals"))
    same_keys = Window.partitionBy(*keys)
    starts = (
        stored.groupBy(*keys, "range")
        .agg(F.sum("own").alias("range_sum"))
        .withColumn("start", F.sum("range_sum").over(same_keys.orderBy("range")) - F.col("range_sum"))
        .withColumn("total", F.sum("range_sum").over(same_keys))
    )
    # Null-safe, since a key may be NULL.
    stored = stored.select(*[F.col(c).alias(f"_{c}") if c in (*keys, "range") else F.col(c) for c in stored.columns])
    same = F.col("_range") == F.col("range")
    for key in keys:
        same = same & F.col(f"_{key}").eqNullSafe(F.col(key))
    in_range = Window.partitionBy(*keys, "range").orderBy(value)
    return stored.join(starts, same).select(
        *order,
        "own",
        (F.col("start") + F.sum("own").over(in_range) - F.col("own")).alias("before"),
        "total",
    )
