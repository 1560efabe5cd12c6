"""From raw documents to token ids for training a language model.

Every stage takes the session, the documents that the stage before kept, and the
folder of tables.  Its result is written as Parquet and read again for the next.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm.exact import DigestIndex, exact_duplicates
from bazaarlens.llm.language import UNDETERMINED, language_guess
from bazaarlens.llm.mixing import apply_rates, mixing_rates
from bazaarlens.llm.near import near_duplicates
from bazaarlens.llm.queries import MIX, label_domains
from bazaarlens.llm.tokens import encode, load_vocabulary
from bazaarlens.plans.storage import new_run_folder, write_table
from bazaarlens.sources.tables import table_path


#: A column that tells the rows of a stage apart.
ROW = "_pipeline_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, in the order of their ids.

    That is the id itself, if every row has one of its own.  Otherwise the rows are
    sorted by id, those without one first, numbered and stored.
    """
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn(ROW, F.col("doc_id").cast("long"))
    numbered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn(ROW, F.monotonically_increasing_id())
    return write_table(numbered, new_run_folder(docs.sparkSession, "numbered-documents"))


def _kept(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The numbered documents that an operator keeps.  Its few columns are hashed, so texts aren't sorted."""
    return docs.join(found.where("kept").select(ROW).hint("shuffle_hash"), ROW, "left_semi").drop(ROW)


def in_a_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in some language; those without a letter go."""
    return docs.where(language_guess(docs)["lang"] != UNDETERMINED)


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, repeated rows and rows without an id included."""
    docs = _numbered(docs)
    return _kept(docs, exact_duplicates(docs, DigestIndex(spark, new_run_folder(spark, "digest-index")), id_col=ROW))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares most runs of five words."""
    docs = _numbered(docs)
    return _kept(docs, near_duplicates(docs, shingle_words=5, percent=80, id_col=ROW))


def mixed_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as it takes for good, poor and toxic text to have their shares.

    One that is most likely good is used at least once, whatever its rate.
    """
    docs = _numbered(docs)
    labels = label_domains(spark.read.parquet(table_path(folder, "labels")))
    marked = docs.select("doc_id", ROW).join(labels, "doc_id").select(ROW, "domain")
    return apply_rates(docs, mixing_rates(docs, marked, MIX, kept="good", id_col=ROW), id_col=ROW).drop(ROW)


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its token ids in place of its text."""
    return encode(docs, load_vocabulary()).drop("text")


STAGES = [
    ("language", in_a_known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("mixing", mixed_to_targets),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the folder's documents; each result stays stored beneath the shared folder."""
    stored = new_run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(folder, "documents"))
    for k, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, folder), f"{stored}/stage-{k}")
    return docs
