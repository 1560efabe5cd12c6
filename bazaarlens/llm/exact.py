"""Identical texts, found against a persistent index of digests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.plans.storage import new_run_folder, write_table


class DigestIndex:
    """The texts seen so far: a table of SHA-256 digests, bucketed and sorted by digest.

    Its rows are ``digest``, and ``keep_id``, the row that stays for that text.
    As the table is stored the way a merge join wants it, looking up a new batch
    moves and sorts only the batch.  Give the same ``folder`` and ``buckets``
    again to go on with an index that an earlier session wrote.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.spark = spark
        self.table = f"digests_{uuid.uuid5(uuid.NAMESPACE_URL, folder).hex}"
        self._write = {"buckets": buckets, "folder": folder}
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, groups: DataFrame) -> None:
        """Append the ``(digest, keep_id)`` rows whose text is not in the index yet."""
        unseen = groups.join(self.rows().hint("merge"), "digest", "left_anti").select("digest", "keep_id")
        # Rows are dealt out by their bucket, so that each bucket is one new file, however many tasks write.
        bucket = F.pmod(F.hash("digest"), F.lit(self._write["buckets"]))
        (
            unseen.repartition(self._write["buckets"], bucket)
            .write.mode("append")
            .format("parquet")
            .bucketBy(self._write["buckets"], "digest")
            .sortBy("digest")
            .option("path", self._write["folder"])
            .saveAsTable(self.table)
        )


def exact_duplicates(
    docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Which of the rows with identical texts stays, also against earlier batches.

    Returns one row per input row: the id, ``keep_id`` (the row that stays: the
    one the index already has for this text, else the largest id of the batch),
    ``group_size`` (rows of this batch with the text), ``kept`` and
    ``text_sha256``.  A null text counts as an empty one.  Rows with a null id
    stay only where no row of their text has an id; rows repeated with id and
    text stay or go together.  The new texts are in the index afterwards.
    """
    folder = new_run_folder(docs.sparkSession, "exact-duplicates")
    digests = write_table(
        docs.select(
            F.col(id_col).cast("long").alias("id"),
            F.unhex(F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")), 256)).alias("digest"),
        ),
        f"{folder}/digests",
    )
    groups = write_table(
        digests.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")),
        f"{folder}/groups",
    )
    index.add(groups)
    settled = write_table(
        groups.drop("keep_id").join(index.rows().hint("merge"), "digest"), f"{folder}/settled"
    )
    return digests.join(settled, "digest").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
