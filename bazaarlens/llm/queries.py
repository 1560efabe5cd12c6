"""Jobs that run the text operators over a folder of tables, one row per document.

Each takes a session and the folder.  They leave out the texts, spans and ids
that the operators return and give digests of them instead, so that two runs
are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm.clusters import cluster_vectors
from bazaarlens.llm.divergence import source_divergence
from bazaarlens.llm.exact import DigestIndex, exact_duplicates
from bazaarlens.llm.language import identify_languages
from bazaarlens.llm.lines import drop_common_lines
from bazaarlens.llm.mixing import mixing_rates
from bazaarlens.llm.near import near_duplicates
from bazaarlens.llm.neighbours import nearest_neighbours
from bazaarlens.llm.packing import load_tokenizer, pack_documents
from bazaarlens.llm.pages import extract_articles
from bazaarlens.llm.secrets import FORMS, find_secrets
from bazaarlens.llm.tokens import encode, load_vocabulary
from bazaarlens.llm.toxicity import score_toxicity
from bazaarlens.plans.storage import new_run_folder
from bazaarlens.sources.tables import table_path

#: Shares of all words that the corpus is mixed to: mostly good text, some poor
#: text for variety, and as little toxic text as leaves all good documents in.
MIX = {"good": 0.81, "poor": 0.1, "toxic": 0.09}


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _fold(folds: int) -> Column:
    """A number below ``folds`` for each document, to hold some out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is held out of training."""
    docs = _read(spark, folder, "documents")
    found = identify_languages(docs, known=_fold(4) != 2)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids, and of the text they decode to."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    tokens = encode(docs, load_vocabulary(), decoded_col="decoded")
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    return nearest_neighbours(_read(spark, folder, "embeddings"), every=20, count=20)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each known form every document holds, and where all of them are."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_secrets(_read(spark, folder, "documents"))
    known = F.filter("secrets", lambda s: s["order"] < len(FORMS))
    return found.select(
        "doc_id", *(count(kind) for kind, *_ in FORMS), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def label_domains(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document: toxic, or else good or poor."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").otherwise("poor")
    return labels.select("doc_id", domain.alias("domain"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use every document so that good, poor and toxic text have their shares."""
    labels = label_domains(_read(spark, folder, "labels"))
    return mixing_rates(_read(spark, folder, "documents"), labels, MIX, kept="good")


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that ten documents or more share."""
    kept = drop_common_lines(_read(spark, folder, "documents"), min_docs=10)
    return kept.select("doc_id", "n_lines", F.col("n_dropped").cast("long"), F.sha2("text", 256).alias("kept_sha256"))


def identical_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the documents with the same text stays, with a new digest index."""
    index = DigestIndex(spark, new_run_folder(spark, "digest-index"))
    return exact_duplicates(_read(spark, folder, "documents"), index)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their pairs of neighbouring words."""
    return near_duplicates(_read(spark, folder, "documents"), shingle_words=2, percent=80)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is; a fifth of them is held out of training."""
    scored = score_toxicity(
        _read(spark, folder, "documents"), _read(spark, folder, "labels"), known=_fold(5) != 0
    )
    return scored.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return extract_articles(_read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and in which most."""
    return source_divergence(_read(spark, folder, "documents"), min_docs=10, top=10)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, out of eight."""
    found = cluster_vectors(_read(spark, folder, "embeddings"), clusters=8, rounds=10, size=64)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training windows of up to 2,048 tokens."""
    packed = pack_documents(_read(spark, folder, "documents"), load_tokenizer(), largest=2048)
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", "step_id"
    )
