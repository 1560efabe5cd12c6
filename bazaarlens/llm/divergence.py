"""How much the sources of each language differ in the words they use.

For two sources the audit adds up a divergence over all words.  A word's part
depends only on how often each source uses it.  So each source has an indicator
matrix with a row for every word and a column for every level of use, and the
product of one source's matrix, transposed, with another's says how many words have
each pair of levels.  Each pair of levels is then priced once.

Words are dealt into blocks, and the products of blocks add up.  An indicator matrix
has a single one in each row, so it is kept as that one's column, and a product
counts pairs of columns.  All of it is whole-number arithmetic.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.plans.storage import new_run_folder, write_table

#: Shares of use are whole numbers of this many parts.
PARTS = 1_000_000_000

#: Cells of a block of words: words times sources.
BLOCK_CELLS = 1 << 16

#: Words counted before a task passes their counts on.
HELD_WORDS = 1 << 20

#: Texts whose words are counted together.
SLICE = 256

#: Everything in ASCII but letters separates words; A-Z count as lower case.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of each word by ``lang`` and ``source``, in parts that add up.

    Each task counts before anything is shuffled, so a source with most of all
    documents sends each of its words a few times only.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: defaultdict[tuple, Counter] = defaultdict(Counter)
        documents: defaultdict[tuple, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), words in uses.items():
                seen = documents[lang, source]
                columns = [
                    pa.array([lang] * len(words), pa.string()),
                    pa.array([source] * len(words), pa.string()),
                    pa.array(list(words), pa.binary()).cast(pa.string()),
                    pa.array(list(words.values()), pa.int64()),
                    pa.array(map(seen.__getitem__, words), pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "word", "uses", "documents"])
            uses.clear()
            documents.clear()

        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                for lang, source, text in zip(*(column.to_pylist() for column in batch.slice(at, SLICE).columns)):
                    words = text.encode().translate(_LETTERS).split()
                    uses[lang, source].update(words)
                    documents[lang, source].update(set(words))
                if sum(map(len, uses.values())) > HELD_WORDS:
                    yield from counted()
        yield from counted()

    return docs.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, word string, uses long, documents long"
    )


def level(uses: Column, total: Column, words: Column) -> Column:
    """A word's smoothed share of all uses, in whole parts, never below 1."""
    exact = (uses + 2).cast("decimal(28,0)") * F.lit(PARTS)
    return F.call_function("div", exact, (total + 2 * words).cast("decimal(28,0)")) + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def priced_products(levels: np.ndarray) -> np.ndarray:
    """Every two sources' divergence over a block of words.

    ``levels`` has a row for each source and a column for each word.
    """
    columns = [np.unique(own, return_inverse=True) for own in levels]
    result = np.zeros((len(levels), len(levels)), np.int64)
    for a, (own, own_at) in enumerate(columns):
        for b in range(a):
            other, other_at = columns[b]
            pairs, words = np.unique(own_at * len(other) + other_at, return_counts=True)
            prices = divergence(own[pairs // len(other)], other[pairs % len(other)])
            result[a, b] = result[b, a] = (words * prices).sum()
    return result


def _priced_block(table: pa.Table) -> pa.Table:
    """The divergences of one block: rows without a word hold each source's level of unused words."""
    lang = table["lang"][0].as_py()
    unused = table["word"].is_null().to_numpy()
    sources = table["source"].filter(unused).to_pylist()
    at = {source: k for k, source in enumerate(sources)}
    p = table["p"].to_numpy()
    words = table["word"].filter(~unused).combine_chunks().dictionary_encode()
    levels = np.tile(p[unused].reshape(-1, 1), (1, len(words.dictionary)))
    rows = np.fromiter(map(at.__getitem__, table["source"].filter(~unused).to_pylist()), np.int64)
    levels[rows, words.indices.to_numpy()] = p[~unused]
    totals = priced_products(levels)
    a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
    names = pa.array(sources, pa.string())
    columns = [pa.array([lang] * len(a), pa.string()), names.take(pa.array(a)), names.take(pa.array(b)), pa.array(totals[a, b])]
    return pa.table(columns, ["lang", "source", "item", "value"])


def source_divergence(
    docs: DataFrame,
    min_docs: int = 10,
    top: int = 10,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """How far each source is from the others of its language, and by which words.

    A word is a run of letters, or of any characters beyond ASCII, in the whole
    text; A-Z count as lower case.  A language's words are those in at least
    ``min_docs`` of its documents.  p is 1 + floor(10^9 * (uses + 2) / (all uses +
    2 * words)) in a source, q the same elsewhere, and their divergence is
    floor((p - q)^2 / (p + q)).

    Rows of ``part`` "pair" hold the divergence from every other source, ``item``,
    summed over all words of the language.  Rows of part "term" hold the ``top``
    words that the source uses more than its language does, with their divergence
    from it.  ``rank`` counts from 1 within each source and part, the largest
    ``value`` first, equals by item.

    Null texts, languages and sources count as empty ones.  Repeated rows count
    each.  Sources without words have pairs, too.  Other columns are left out.
    """
    spark = docs.sparkSession
    texts = docs.select(
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in [(lang_col, "lang"), (source_col, "source"), (text_col, "text")])
    )
    same_word = Window.partitionBy("lang", "word")
    counts = (
        word_counts(texts)
        .repartition("lang", "word")
        .groupBy("lang", "source", "word")
        .agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
        .withColumn("lang_uses", F.sum("uses").over(same_word))
        .withColumn("in_docs", F.sum("documents").over(same_word))
        .withColumn("first", F.row_number().over(same_word.orderBy("source")) == 1)
        .where(F.col("in_docs") >= min_docs)
        .select("lang", "source", "word", "uses", "lang_uses", "first")
    )
    counts = write_table(counts, new_run_folder(spark, "source-words"))

    # One row for each source and for each language: few, whatever the number of documents.
    langs = counts.groupBy("lang").agg(F.count_if("first").alias("words"), F.sum("uses").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    sources = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    zero = F.lit(0).cast("long")
    sources = write_table(
        sources.select("lang", "source", *(F.coalesce(c, zero).alias(c) for c in ("total", "words", "lang_total")))
        .withColumn("blocks", F.ceil(F.col("words") * F.count("*").over(Window.partitionBy("lang")) / BLOCK_CELLS))
        .withColumn("blocks", F.greatest("blocks", F.lit(1)).cast("int")),
        new_run_folder(spark, "sources"),
    )

    used = counts.join(sources, ["lang", "source"]).withColumn("p", level(F.col("uses"), F.col("total"), F.col("words")))

    rare = F.when(F.col("words") > 0, level(zero, F.col("total"), F.col("words"))).otherwise(1)
    levels = used.select("lang", F.pmod(F.xxhash64("word"), "blocks").cast("int").alias("block"), "source", "word", "p").unionByName(
        sources.select(
            "lang",
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
            "source",
            F.lit(None).cast("string").alias("word"),
            rare.alias("p"),
        )
    )
    pairs = (
        levels.groupBy("lang", "block")
        .applyInArrow(_priced_block, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("part", F.lit("pair"))
    )

    q = level(F.col("lang_uses"), F.col("lang_total"), F.col("words"))
    p = F.col("p")
    terms = (
        used.withColumn("q", q)
        .where(p > F.col("q"))
        .select("lang", "source", F.col("word").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
        .withColumn("part", F.lit("term"))
    )
    ranked = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return (
        pairs.withColumn("rank", F.row_number().over(ranked))
        .unionByName(terms.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top))
        .select("lang", "source", "part", "item", "value", "rank")
    )
