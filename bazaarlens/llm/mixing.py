"""How often to use each document, so that the domains of a corpus meet target shares.

A document need not belong to one domain.  A classifier trained on a labelled
table gives each document a chance for every domain, and its words count toward
the domains in these parts.  The rates are the ones closest to using everything
once for which the expected words of every domain come out as wanted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.words import hashed_words
from bazaarlens.plans.storage import new_run_folder, write_table

#: Labelled texts of each domain that the classifier is trained on, about.
TRAIN_DOCS = 1_500

#: Word hashes fall into so many features.
FEATURES = 2048

#: The classifier is trained until no weight moves by more in a step.
SETTLED = 2e-3

#: Steps of the fit at most, and the error relative to all words that ends it.
STEPS = 30
TOLERANCE = 1e-5

#: How many times its first size the mix may reach to meet its targets.
MOST_GROWTH = 2


def _features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Root shares of the hashed words of each text with its length, and its number of words."""
    rows, sizes = [np.zeros((0, FEATURES + 2))], [np.zeros(0, np.int64)]
    for hashes, bounds in hashed_words(texts):
        n = np.diff(bounds)
        place = np.repeat(np.arange(len(n)), n) * FEATURES + (hashes % np.uint64(FEATURES)).astype(np.int64)
        shares = np.bincount(place, minlength=len(n) * FEATURES).reshape(len(n), FEATURES) / np.maximum(n, 1)[:, None]
        rows.append(np.column_stack([np.sqrt(shares), np.log1p(n) / 10, np.ones(len(n))]))
        sizes.append(n)
    return np.concatenate(rows), np.concatenate(sizes)


def _chances(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    odds = features @ weights
    chances = np.exp(odds - odds.max(axis=1, keepdims=True))
    return chances / chances.sum(axis=1, keepdims=True)


def fit_classifier(x: np.ndarray, domains: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression by feature and domain, for domains with these ``shares``."""
    y = np.eye(len(shares))[domains]
    weight = (shares / np.maximum(y.sum(axis=0), 1))[domains][:, None]
    weights, moved = np.zeros((x.shape[1], len(shares))), np.zeros((x.shape[1], len(shares)))
    for _ in range(400):
        moved = 0.9 * moved + 2.0 * (x.T @ (weight * (y - _chances(weights, x))) - 1e-4 * weights)
        weights = weights + moved
        if np.abs(moved).max() < SETTLED:
            break
    return weights


def mixing_rates(
    docs: DataFrame,
    labels: DataFrame,
    targets: dict[str, float],
    least_rate: float = 0.0,
    kept: str | None = None,
    train_docs: int = TRAIN_DOCS,
    id_col: str = "doc_id",
    text_col: str = "text",
    domain_col: str = "domain",
) -> DataFrame:
    """How often to use each document so that domains meet the ``targets``.

    ``labels`` names the domain of some ids.  The whole texts of those in ``targets``,
    about ``train_docs`` of each at most, chosen by a hash of the id, train the classifier.
    ``targets`` are positive shares of all words.  The mix has the size that
    changes rates least, or grows until its bounds leave room for the targets.  Returns one row per input row: the id, ``n_words``,
    ``posteriors`` (the chance of each domain, in the order of ``targets``) and
    ``rate``, at least ``least_rate``, and at least 1 for documents that most
    likely belong to the domain ``kept``.  Where these bounds rule the targets
    out, the shares come as near as the fit gets.  Null and empty texts
    have no words, and the rate 1 where their chances ask for nothing else.
    With no labelled text every domain is as likely as its target.
    """
    names = list(targets)
    wanted = np.array([targets[name] for name in names], float)
    wanted /= wanted.sum()
    folder = new_run_folder(docs.sparkSession, "mixing")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    marked = labels.select(F.col(id_col).alias("id"), F.col(domain_col).alias("domain")).dropna()
    marked = marked.where(F.col("domain").isin(names)).dropDuplicates(["id"])
    counts = {r["domain"]: r["count"] for r in marked.groupBy("domain").count().collect()}
    # Chosen by a hash below a limit for each domain, so no task ranks the texts of one.
    drawn = F.pmod(F.xxhash64("id", F.lit("mixing")), F.lit(1 << 30)) / (1 << 30)
    limit = F.lit(0.0)
    for name, count in counts.items():
        limit = F.when(F.col("domain") == name, min(1.0, train_docs / count)).otherwise(limit)

    def describe(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            features, _ = _features(part["text"].tolist())
            yield pd.DataFrame({"domain": part["domain"], "features": [row.tobytes() for row in features.astype(np.float32)]})

    shares = np.array([counts.get(name, 0) for name in names], float)

    def fit(examples: pd.DataFrame) -> pd.DataFrame:
        examples = examples.sort_values(["domain", "features"])
        domains = examples["domain"].map(names.index).to_numpy(int)
        features = np.frombuffer(b"".join(examples.pop("features")), np.float32).reshape(len(domains), -1).astype(float)
        return pd.DataFrame({"weights": [fit_classifier(features, domains, shares / shares.sum()).tobytes()]})

    # A task fits the bounded sample, whose features have one size however long texts are.  Only weights reach the driver.
    fitted = (
        texts.join(F.broadcast(marked.where(drawn < limit)), "id")  # some train_docs rows for each target
        .where("text IS NOT NULL")
        .select("domain", "text")
        .mapInPandas(describe, "domain string, features binary")
        .groupBy()
        .applyInPandas(fit, "weights binary")
        .collect()
    )
    weights = np.frombuffer(fitted[0]["weights"]).reshape(-1, len(names)) if fitted else None

    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [(np.zeros((0, len(names))), np.zeros(0, np.int64))]
            for start in range(0, len(batch), 1_000):
                features, sizes = _features(batch.iloc[start : start + 1_000].tolist())
                fixed = np.broadcast_to(wanted, (len(sizes), len(names)))
                parts.append((fixed if weights is None else _chances(weights, features), sizes))
            chances, sizes = (np.concatenate(part) for part in zip(*parts))
            yield pd.DataFrame({"n_words": sizes, "posteriors": list(chances)})

    guess = F.pandas_udf(classify, "n_words long, posteriors array<double>")
    members = write_table(
        texts.select("id", guess("text").alias("guess")).select("id", "guess.*"), f"{folder}/posteriors"
    )
    least = F.lit(float(least_rate))
    if kept is not None:
        likely = F.col("posteriors")[names.index(kept)] == F.array_max("posteriors")
        least = F.when(likely, F.greatest(least, F.lit(1.0))).otherwise(least)
    rate = _fit_rates(members, wanted, least)
    return members.select(F.col("id").alias(id_col), "n_words", "posteriors", rate.alias("rate"))


def _fit_rates(members: DataFrame, wanted: np.ndarray, least: Column) -> Column:
    """Least squares with lower bounds by projected gradient, as an expression over a document's posteriors.

    From using everything once, each step moves every document's rate against the
    gradient of the domains' errors, then back to its bound if it fell below.  Errors are
    first weighed by how the domains overlap, so that one step would meet the goal if no
    bound stood in the way.  Where bounds do and a step brings little, the goal grows: a
    larger mix leaves more room beside what has to stay.

    A step is the same few numbers for all documents.  So nothing is stored for them
    between steps: a pass repeats the steps so far and returns one sum for each domain.
    """
    size = range(len(wanted))
    chance = [F.col("posteriors")[d] for d in size]
    steps: list[np.ndarray] = []

    def rate() -> Column:
        start = F.greatest(least, F.lit(1.0))
        if not steps:
            return start
        taken = F.array(*(F.array(*(F.lit(float(x)) for x in step)) for step in steps))
        return F.aggregate(taken, start, lambda now, step: F.greatest(least, now - sum(chance[d] * step[d] for d in size)))

    sums = members.agg(
        *(F.sum(F.col("n_words") * least * chance[d]) for d in size),
        *(F.sum(F.col("n_words") * chance[d] * chance[e]) for d in size for e in size),
    ).first()
    bound, overlap = np.split(np.array([x or 0.0 for x in sums]), [len(wanted)])
    if not overlap.sum():
        return rate()
    overlap = overlap.reshape(len(wanted), -1) + np.eye(len(wanted)) * 1e-9 * overlap.sum()
    goal, error = None, np.inf
    while len(steps) < STEPS:
        used = members.agg(*(F.sum(F.col("n_words") * rate() * chance[d]) for d in size)).first()
        now = np.array(used, float)
        if goal is None:
            pull = np.linalg.solve(overlap, wanted)
            goal = max(pull @ now / (pull @ wanted), (bound / wanted).max()) * wanted
            largest = MOST_GROWTH * goal.sum()
        before, error = error, np.abs(goal - now).max() / goal.sum()
        if error <= TOLERANCE:
            break
        if error > 0.7 * before and 1.05 * goal.sum() <= largest:
            goal = 1.05 * goal
        steps.append(np.linalg.solve(overlap, now - goal))
    return rate()


def apply_rates(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Each document as often as its rate says, with the columns of ``docs``.

    A rate of 1.3 gives one row, and a second one for three in ten documents,
    chosen by a hash of the id.  Rows with a null id are used once.
    """
    chance = F.pmod(F.xxhash64(id_col), F.lit(1_000_003)) / 1_000_003
    rates = rates.select(id_col, F.floor(F.col("rate") + chance).cast("int").alias("uses")).dropDuplicates([id_col])
    times = F.array_repeat(F.lit(0), F.coalesce("uses", F.lit(1)))
    return (
        docs.join(rates, id_col, "left").withColumn("uses", F.explode(times)).select(*(docs[c] for c in docs.columns))
    )
