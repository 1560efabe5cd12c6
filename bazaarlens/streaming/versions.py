"""Tables kept current by a stream, stored as numbered Parquet partitions.

A micro-batch writes its rows into the partition ``<column>=<batch id>``
with dynamic partition overwrite.  If a batch is replayed after a failure,
Spark hands ``foreachBatch`` the same batch id and the same rows, and the
rewrite replaces the partition with identical content, so the table is
exactly-once without any transaction log.

Which ids exist is read from the names of the folders; only the partitions that
are asked for are opened.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bazaarlens.plans.storage import list_folder
from bazaarlens.sources.schemas import table_schema
from bazaarlens.sources.tables import conform

VERSION = "version"
BATCH = "batch"


def stream_table(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rows of a declared table as a stream over the Parquet files at ``source``.

    The stored schema is checked first, since a stream would read a missing
    column as NULL.  ``source`` must hold a file by then.
    """
    conform(spark.read.parquet(source), table_schema(name), name)
    reader = spark.readStream.schema(table_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def write_partition(df: DataFrame, path: str, column: str, value: int) -> None:
    """Store ``df`` as partition ``column=value`` of the table at ``path``, replacing any earlier attempt."""
    (
        df.withColumn(column, F.lit(value).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


class OtherCheckpoint(ValueError):
    """A stream was started on a table with another checkpoint than the one it was built with."""


def claim_table(spark: SparkSession, path: str, batches: list[int], checkpoint: str) -> None:
    """Make sure that a stream goes on with the table at ``path`` where it stopped.

    Batch numbers start at 0 in every new checkpoint, so batches from another one would
    pass for those already stored, and their rows would be lost.  The table therefore
    remembers its checkpoint.  Raises :class:`OtherCheckpoint` if it holds ``batches``
    and ``checkpoint`` is a new or a different folder.
    """
    owner, checkpoint = f"{path}/_checkpoint", checkpoint.rstrip("/")
    known = spark.read.text(owner).first() if list_folder(spark, owner) else None
    started = "metadata" in list_folder(spark, checkpoint)
    if batches and not (started and (known is None or known["value"] == checkpoint)):
        raise OtherCheckpoint(
            f"{path} was built with the checkpoint {known['value'] if known else 'of an earlier run'}; "
            f"go on with that one, or build a new table with {checkpoint}"
        )
    if known is None or known["value"] != checkpoint:
        spark.createDataFrame([(checkpoint,)], "value string").coalesce(1).write.mode("overwrite").text(owner)


def partition_ids(spark: SparkSession, path: str, column: str) -> list[int]:
    """The ids of the stored partitions, ascending; none if the table was never written."""
    names = list_folder(spark, path)
    return sorted(int(m[1]) for m in (re.fullmatch(rf"{re.escape(column)}=(-?\d+)", n) for n in names) if m)


def read_partitions(spark: SparkSession, path: str, schema: StructType, column: str, ids: list[int]) -> DataFrame:
    """Rows of the partitions with these ids."""
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{path}/{column}={i}" for i in ids))


def read_latest(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest stored version of the table, or an empty table before the first batch."""
    return read_partitions(spark, path, schema, VERSION, partition_ids(spark, path, VERSION)[-1:])


class FoldedTable:
    """Sums per key over all batches, in a base table with one row per key.

    A batch writes only its own sums, ``delta/batch=<id>``.  At the end of a run
    :meth:`fold` adds the new ones to the newest base and stores the result as
    ``base/version=<id of the last batch>``.  A replayed batch rewrites its own
    partition, and a fold that a failure prevented is made up by the next one.
    Older bases and deltas stay as the table's history.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str]):
        self.spark, self.path, self.schema, self.keys = spark, path, schema, keys

    def claim(self, checkpoint: str) -> None:
        """Refuse to go on with another checkpoint than before, see :func:`claim_table`."""
        claim_table(self.spark, self.path, partition_ids(self.spark, f"{self.path}/delta", BATCH), checkpoint)

    def add(self, sums: DataFrame, batch_id: int) -> None:
        """Store one batch's sums, a row per key."""
        write_partition(sums, f"{self.path}/delta", BATCH, batch_id)

    def fold(self) -> None:
        """Bring the base up to the last batch."""
        version, pending = self._state()
        if pending:
            write_partition(self._folded(version, pending), f"{self.path}/base", VERSION, pending[-1])

    def read(self) -> DataFrame:
        """One row per key, with batches that have not been folded yet."""
        version, pending = self._state()
        return self._folded(version, pending) if pending else self._base(version)

    def _state(self) -> tuple[list[int], list[int]]:
        version = partition_ids(self.spark, f"{self.path}/base", VERSION)[-1:]
        batches = partition_ids(self.spark, f"{self.path}/delta", BATCH)
        return version, [b for b in batches if not version or b > version[0]]

    def _base(self, version: list[int]) -> DataFrame:
        return read_partitions(self.spark, f"{self.path}/base", self.schema, VERSION, version)

    def _folded(self, version: list[int], pending: list[int]) -> DataFrame:
        deltas = read_partitions(self.spark, f"{self.path}/delta", self.schema, BATCH, pending)
        sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields if f.name not in self.keys]
        return self._base(version).unionByName(deltas).groupBy(*self.keys).agg(*sums)
