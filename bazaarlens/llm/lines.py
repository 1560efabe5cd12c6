"""Lines that many documents repeat, counted in levelled sorted runs."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.plans.storage import list_folder, new_run_folder, write_table

_WHITE_SPACE = " \t\n\x0b\f\r"


class LineRuns:
    """How many documents hold each line, over all batches so far.

    A run holds line hashes with their document counts, in hash order.  Each new batch
    is merged with the runs by an anti-join: lines that a run already has in ``enough``
    documents are settled, and the batch adds a run of its own with the others.  When a
    level has ``fanout`` runs they are compacted into one run of the next level, so a
    line is rewritten only once per level and the runs to look at stay few.

    A run's name says which batches it covers.  Give the same ``folder``, ``enough`` and
    ``fanout`` again to go on with the runs of an earlier session.
    """

    def __init__(self, spark: SparkSession, folder: str, enough: int, fanout: int = 4):
        self.spark, self.folder, self.enough, self.fanout = spark, folder, enough, fanout
        written = [tuple(map(int, name.split("-")[1:])) for name in list_folder(spark, folder)]
        complete = [run for run in written if "_SUCCESS" in list_folder(spark, self._path(run))]
        # Runs that a compacted one covers stay where they are, but no longer count.
        self.runs = sorted(a for a in complete if not any(a != b and b[0] <= a[0] and a[1] <= b[1] for b in complete))

    def _path(self, run: tuple[int, int]) -> str:
        return f"{self.folder}/batches-{run[0]}-{run[1]}"

    def _write(self, counts: DataFrame, run: tuple[int, int]) -> None:
        # An unfinished run of an earlier session may lie there.
        counts.sortWithinPartitions("line").write.mode("overwrite").parquet(self._path(run))
        self.runs = [own for own in self.runs if not run[0] <= own[0] <= run[1]] + [run]

    def _read(self, runs: list[tuple[int, int]]) -> DataFrame:
        return reduce(DataFrame.union, [self.spark.read.parquet(self._path(run)) for run in runs])

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``line`` hashes, one row for each document that has it."""
        counts = lines.groupBy("line").agg(F.count("*").alias("docs"))
        new = self.runs[-1][1] + 1 if self.runs else 0
        if self.runs:
            settled = self._read(self.runs).where(F.col("docs") >= self.enough)
            counts = counts.join(settled.hint("merge"), "line", "left_anti")
        self._write(counts, (new, new))
        while len(same := self.runs[-self.fanout :]) == self.fanout and len({b - a for a, b in same}) == 1:
            self._write(self._summed(same), (same[0][0], same[-1][1]))

    def _summed(self, runs: list[tuple[int, int]]) -> DataFrame:
        return self._read(runs).groupBy("line").agg(F.sum("docs").alias("docs"))

    def common(self) -> DataFrame:
        """The hashes of lines found in ``enough`` documents or more."""
        counts = self._read(self.runs) if len(self.runs) == 1 else self._summed(self.runs)
        return counts.where(F.col("docs") >= self.enough).select("line")


def _key(line: Column) -> Column:
    """A line's identity: white space at its ends and the case of A-Z don't count."""
    return F.translate(F.btrim(line, F.lit(_WHITE_SPACE)), ascii_uppercase, ascii_lowercase)


def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, batches: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every line that at least ``min_docs`` documents share, wherever it stands.

    The documents are counted in ``batches``, each a run of its own.  Lines are
    compared without white space at their ends and without the case of A-Z;
    blank lines are never removed.  Returns one row per input row: the id,
    ``n_lines`` (before), ``n_dropped`` and ``text`` (the lines that stay).  A
    null or empty text has one, empty, line.  Each row counts as one document,
    also if its id is null or repeated.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "common-lines")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(id_col, text).alias("row"))
    # Two rows with one hash only share the list of their common lines, which does no harm.
    keys = F.array_distinct(F.transform(F.split("text", "\n"), _key))
    lines = write_table(
        docs.select("row", F.explode(keys).alias("key"))
        .where("key <> ''")
        .select(F.pmod("row", F.lit(batches)).alias("batch"), "row", F.unhex(F.md5("key")).alias("line")),
        f"{folder}/lines",
    )
    runs = LineRuns(spark, f"{folder}/runs", min_docs)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    found = lines.join(runs.common(), "line").groupBy("row").agg(F.collect_set("line").alias("common"))
    split = F.split("text", "\n")
    kept = F.filter(split, lambda x: ~F.array_contains("common", F.unhex(F.md5(_key(x)))))
    kept = F.when(F.col("common").isNull(), split).otherwise(kept)
    return (
        docs.join(found, "row", "left")
        .select("id", F.size(split).cast("long").alias("n_lines"), kept.alias("kept"))
        .select(
            F.col("id").alias(id_col),
            "n_lines",
            (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
            F.array_join("kept", "\n").alias("text"),
        )
    )
