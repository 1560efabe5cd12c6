"""How abusive a text is, by two Kneser-Ney language models.

One model is trained on texts marked toxic and one on ordinary ones.  Both count in how
many different texts a word occurs, since one text may repeat it often, take a discount
off each count, and hand it to a fallback that they share: the texts of both classes
that use the word.  So a rare expression says little either way.

Abuse may be one remark in a long text.  So every short passage is compared: by how much
the toxic model predicts it better than the ordinary one, per word.  A text's evidence is
that of its most toxic passage.

Spark counts the words of all labelled texts.  The models keep a fixed number of counts,
which words share by their hash, so they do not grow with the vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.words import NOT_ALPHANUMERIC, hashed_words

#: Counts that the words share.
BUCKETS = 1 << 20

#: Taken off every count: how many texts of one class may use a word by chance.
DISCOUNT = 2.0

#: Words of a passage.
PASSAGE = 3

#: One labelled text in so many is left out of the counts; about so many of each class
#: of them set the scale of the scores.
HELD_OUT = 3
SCALE_DOCS = 5_000


@dataclass
class ToxicityModel:
    ratios: np.ndarray  # log P(word | toxic) - log P(word | ordinary), by bucket
    slope: float = 1.0
    offset: float = 0.0


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS)).astype(np.int64)


def build_model(ordinary: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """The models' ratio for each bucket, from the number of texts of each class with its words."""
    counts = np.stack([ordinary, toxic]).astype(float)
    total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    spare = (np.minimum(counts, DISCOUNT).sum(axis=1, keepdims=True) / total).mean()
    shared = counts.sum(axis=0) + 0.5
    likely = np.maximum(counts - DISCOUNT, 0) / total + max(spare, 1e-9) * shared / shared.sum()
    return ToxicityModel(np.log(likely[1] / likely[0]).astype(np.float32))


def evidence(model: ToxicityModel, texts: list[str | None]) -> np.ndarray:
    """The mean log ratio of each text's most toxic passage; 0 without words.

    Passages that the end of a text cuts short count as if neutral words followed.
    """
    found = [np.zeros(0)]
    for hashes, bounds in hashed_words(texts, NOT_ALPHANUMERIC):
        sums = np.concatenate([[0.0], np.cumsum(model.ratios[_buckets(hashes)], dtype=float)])
        sizes = np.diff(bounds)
        ends = np.minimum(np.arange(len(hashes)) + PASSAGE, np.repeat(bounds[1:], sizes))
        passages = (sums[ends] - sums[:-1]) / PASSAGE
        most = np.zeros(len(sizes))
        if len(passages):
            most[sizes > 0] = np.maximum.reduceat(passages, bounds[:-1][sizes > 0])
        found.append(most)
    return np.concatenate(found)


def fit_scale(model: ToxicityModel, x: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> None:
    """Set the slope and offset from evidence ``x`` to log odds, by a logistic regression.

    Each text stands for ``weight`` texts like it.
    """
    share = min(max(float(np.average(toxic, weights=weight)) if len(x) else 0.0, 1e-6), 1 - 1e-6)
    model.slope, model.offset = 0.0, math.log(share / (1 - share))
    if len(x) == 0 or x.std() == 0 or toxic.all() or not toxic.any():
        return
    weight, scale = weight / weight.sum(), x.std()
    points, w = np.stack([x / scale, np.ones(len(x))], axis=1), np.array([0.0, model.offset])
    for _ in range(50):  # Newton's steps
        p = 1 / (1 + np.exp(-np.clip(points @ w, -30, 30)))
        grow = points.T @ (weight * (toxic - p)) - 1e-4 * w
        w = w + np.linalg.solve((points * (weight * p * (1 - p))[:, None]).T @ points + 1e-4 * np.eye(2), grow)
    model.slope, model.offset = float(w[0] / scale), float(w[1])


def _word_texts(labelled: DataFrame) -> np.ndarray:
    """For each class, ordinary and toxic, the number of texts with words of each bucket."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for part in parts:
            start = 0
            for hashes, bounds in hashed_words(part["text"].tolist(), NOT_ALPHANUMERIC):
                n = len(bounds) - 1
                own = np.repeat(np.arange(n), np.diff(bounds)) * BUCKETS + _buckets(hashes)
                own = np.unique(own)  # a text counts once for each word
                toxic = part["toxic"].to_numpy(bool)[start : start + n]
                for k in (0, 1):
                    counts[k] += np.bincount(own[toxic[own // BUCKETS] == k] % BUCKETS, minlength=BUCKETS)
                start += n
        used = np.flatnonzero(counts.any(axis=0))
        yield pd.DataFrame({"bucket": used, "ordinary": counts[0, used], "toxic": counts[1, used]})

    parts = labelled.select("text", "toxic").mapInPandas(count, "bucket long, ordinary long, toxic long")
    # At most BUCKETS rows, however many texts there are.
    summed = parts.groupBy("bucket").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toPandas()
    counts = np.zeros((2, BUCKETS), np.int64)
    counts[:, summed["bucket"].to_numpy(int)] = summed[["ordinary", "toxic"]].to_numpy().T
    return counts


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> DataFrame:
    """Score every whole text from 0 (ordinary) to 1 (toxic).

    ``labels`` marks some ids with 0 or 1 in ``label_col``.  The models learn from the
    whole texts of all its rows where ``known`` holds.  A third of them, chosen by a
    hash of the id, is not counted; some ``SCALE_DOCS`` of each class of these turn
    evidence into probabilities.  Returns one row per input row: the id and ``score``.
    A text that is null or has no word gets the score of one without evidence; without
    labels of both classes all texts get the same.  Ids marked twice count by their
    larger label.  Rows with a null id are scored and never learned from.
    """
    marked = labels.where(F.lit(True) if known is None else known).select(
        F.col(id_col).alias("id"), (F.col(label_col) > 0).alias("toxic")
    )
    marked = marked.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    fold = F.pmod(F.xxhash64("id"), F.lit(HELD_OUT))
    # There may be as many labels as texts, so they are never broadcast here.
    labelled = texts.join(marked.where(fold != 0).hint("shuffle_hash"), "id").where("text IS NOT NULL")
    sizes = {row["toxic"]: row["count"] for row in marked.groupBy("toxic").count().collect()}
    model = build_model(*_word_texts(labelled))

    # Chosen by hash, so no task ranks the texts of a class.
    share = {toxic: min(1.0, SCALE_DOCS * HELD_OUT / n) for toxic, n in sizes.items()}
    drawn = F.pmod(F.xxhash64("id", F.lit("scale")), F.lit(1 << 30)) / (1 << 30)
    limit = F.when(F.col("toxic"), share.get(True, 0.0)).otherwise(share.get(False, 0.0))
    counted = docs.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(evidence(counted.value, batch.tolist()))

    few = F.broadcast(marked.where((fold == 0) & (drawn < limit)))  # some SCALE_DOCS of each class
    held = texts.join(few, "id").where("text IS NOT NULL").select("toxic", F.pandas_udf(weigh, "double")("text").alias("x"))
    held = held.toPandas().sort_values(["toxic", "x"])
    toxic = held["toxic"].to_numpy(bool)
    weight = np.where(toxic, 1 / share.get(True, 1.0), 1 / share.get(False, 1.0))
    fit_scale(model, held["x"].to_numpy(float), toxic, weight)
    slope, offset = model.slope, model.offset

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            odds = evidence(counted.value, batch.tolist()) * slope + offset
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -50, 50))))

    return texts.select(F.col("id").alias(id_col), F.pandas_udf(score, "double")("text").alias("score"))
