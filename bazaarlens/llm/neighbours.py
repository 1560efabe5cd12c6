"""Nearest vectors by inner product, through stable projections and kd-trees.

Adding one coordinate gives every vector the same length; the nearest by
distance are then those with the largest inner product.  A few Gaussian
projections keep distances on average: the squared ratio of a projected to a
true distance follows a chi-square law.  So a search that walks through the
projected vectors outwards from the query can stop once anything further out is
unlikely to be nearer than the neighbours verified so far.

A kd-tree over a sample of projected vectors cuts the space into cells.  Every
query first searches its own cell, and then only the cells that the stopping
test cannot rule out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.plans.storage import new_run_folder, write_table

#: Projections, and the chance with which the stopping test keeps a true neighbour.
PROJECTIONS = 16
CONFIDENCE = 0.95

#: Vectors in the sample that the cells are cut by, wanted in a cell and in a
#: leaf of a cell's own tree, and cells at most; fuller cells are searched in blocks.
SAMPLE = 20_000
CELL_ROWS = 8_192
LEAF_ROWS = 1_024
MOST_CELLS = 4_096


def _chi_square(chance: float, freedom: int) -> float:
    """The value that a chi-square variable stays under with this chance (Wilson and Hilferty)."""
    part = 2 / (9 * freedom)
    return freedom * (1 - part + NormalDist().inv_cdf(chance) * part**0.5) ** 3


@dataclass
class _Space:
    """How vectors are projected, and the cuts between cells as a balanced tree."""

    matrix: np.ndarray
    longest: float
    axes: np.ndarray
    values: np.ndarray

    def project(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        rest = np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0.0)
        return vectors @ self.matrix[:-1] + (0.0 if query else np.sqrt(rest)[:, None] * self.matrix[-1])

    def cells(self, points: np.ndarray) -> np.ndarray:
        at = np.zeros(len(points), np.int64)
        for _ in range((len(self.axes) + 1).bit_length() - 1):
            at = 2 * at + 1 + (points[np.arange(len(points)), self.axes[at]] > self.values[at])
        return at - len(self.axes)


def _cut(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """A kd-tree with medians along the widest axis: axes, values, and the rows of each leaf."""
    axes, values, groups = [], [], [np.arange(len(points))]
    for _ in range(depth):
        split = []
        for rows in groups:
            own = points[rows]
            axis = int(np.ptp(own, axis=0).argmax()) if len(rows) else 0
            value = float(np.median(own[:, axis])) if len(rows) else 0.0
            right = own[:, axis] > value
            axes.append(axis)
            values.append(value)
            split += [rows[~right], rows[right]]
        groups = split
    return np.array(axes, np.int64), np.array(values), groups


def _distances(low: np.ndarray, high: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared distances from a point to boxes."""
    return (np.maximum(np.maximum(low - point, point - high), 0.0) ** 2).sum(axis=-1)


def _search(space: _Space, stop: float, count: int):
    """Searches one block of vectors for the queries sent to it."""

    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(queries) and len(vectors):
            data = np.stack(vectors["vector"]).astype(np.float64)
            ids = vectors["id"].to_numpy()
            points = space.project(data)
            leaves = [g for g in _cut(points, max(0, (len(ids) // LEAF_ROWS).bit_length()))[2] if len(g)]
            low = np.stack([points[g].min(axis=0) for g in leaves])
            high = np.stack([points[g].max(axis=0) for g in leaves])
            leaf_data, leaf_ids, leaf_points = ([x[g] for g in leaves] for x in (data, ids, points))
            leaf_squares = [(p**2).sum(axis=1) for p in leaf_points]
            asked = np.stack(queries["vector"]).astype(np.float64)
            for own, vector, point, worst in zip(
                queries["id"], asked, space.project(asked, query=True), queries["worst"]
            ):
                away = _distances(low, high, point)
                norm = float(vector @ vector) + space.longest**2
                scores, names = np.zeros(0), np.zeros(0, np.int64)
                for leaf in np.argsort(away, kind="stable"):
                    # A neighbour must beat `worst`; its true distance is then under a limit.
                    reach = stop * max(norm - 2 * worst, 0.0) + 1e-9
                    if away[leaf] > reach:
                        break
                    near = leaf_squares[leaf] - 2 * (leaf_points[leaf] @ point) + point @ point <= reach
                    near &= leaf_ids[leaf] != own
                    own_scores, own_names = leaf_data[leaf][near] @ vector, leaf_ids[leaf][near]
                    good = own_scores >= worst
                    scores = np.concatenate([scores, own_scores[good]])
                    names = np.concatenate([names, own_names[good]])
                    best = np.lexsort((names, -scores))[:count]
                    scores, names = scores[best], names[best]
                    if len(scores) == count:
                        worst = max(worst, scores[-1])
                found.append((np.full(len(names), own), names, scores))
        parts = [np.concatenate(part) for part in zip(*found)] if found else [[], [], []]
        return pd.DataFrame(dict(zip(("query_id", "id", "score"), parts)))

    return search


def _best(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def nearest_neighbours(
    vectors: DataFrame, every: int = 20, count: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For each vector whose id ``every`` divides, the ``count`` others with the largest inner product.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the
    inner product in double precision; ties go to the smaller id.  A neighbour
    is missed with a chance of at most 1 - ``CONFIDENCE``.  Vectors that are
    null, zero, or hold a null or non-finite component take no part, nor do null
    ids; all others must have one length.  Of rows repeated with id and vector
    one is used.  With no more than one vector the result is empty.
    """
    spark = vectors.sparkSession
    folder = new_run_folder(spark, "neighbours")
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (
        vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
        .where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
        .withColumn("square", F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    )
    total, square, width = usable.agg(F.count("*"), F.max("square"), F.max(F.size("vector"))).first()
    names = f"query_id long, rank int, {id_col} long, score double"
    if not total:
        return spark.createDataFrame([], names)

    # Equal vectors are neighbours together, so only the first of them can matter.
    same = Window.partitionBy("vector").orderBy("id")
    asked = F.pmod("id", F.lit(every)) == 0
    sample = usable.where(F.rand(7) < SAMPLE / total).limit(2 * SAMPLE).select("vector").collect()
    rng = np.random.default_rng(11)
    space = _Space(rng.standard_normal((width + 1, PROJECTIONS)), square**0.5, np.zeros(0, int), np.zeros(0))
    depth = min(max(0, (total // CELL_ROWS).bit_length()), MOST_CELLS.bit_length() - 1) if sample else 0
    if sample:
        points = space.project(np.array([r["vector"] for r in sample], np.float64))
        space.axes, space.values, _ = _cut(points, depth)

    def place(query: bool):
        def to_cell(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                points = space.project(np.stack(batch), query) if len(batch) else np.zeros((0, PROJECTIONS))
                yield pd.DataFrame({"cell": space.cells(points), "point": list(points)})

        return F.pandas_udf(to_cell, "cell long, point array<double>")

    distinct = usable.withColumn("n", F.row_number().over(same)).where(F.col("n") <= count + 1)
    placed = write_table(
        distinct.select("id", "vector", place(False)("vector").alias("at")).select("id", "vector", "at.*"),
        f"{folder}/vectors",
    )
    axes = [f"point[{k}]" for k in range(PROJECTIONS)]
    boxes = placed.groupBy("cell").agg(
        F.count("*").alias("rows"),
        F.array(*(F.min(F.expr(a)) for a in axes)).alias("low"),
        F.array(*(F.max(F.expr(a)) for a in axes)).alias("high"),
    )
    cells = boxes.collect()  # at most MOST_CELLS rows
    low, high = np.array([c["low"] for c in cells]), np.array([c["high"] for c in cells])
    names_of = np.array([c["cell"] for c in cells])
    blocks = np.array([-(-c["rows"] // CELL_ROWS) for c in cells])
    stop = _chi_square(CONFIDENCE, PROJECTIONS)

    def route(first: bool):
        """The blocks a query has to visit: those of the nearest cell, or the rest within reach."""

        def to_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            for vectors_, worst in batches:
                data = np.stack(vectors_) if len(vectors_) else np.zeros((0, width))
                out = []
                for vector_, point, least in zip(data, space.project(data, query=True), worst):
                    away = _distances(low, high, point)
                    near = np.arange(len(away)) == away.argmin()
                    reach = stop * max(float(vector_ @ vector_) + space.longest**2 - 2 * least, 0.0) + 1e-9
                    use = near if first else ~near & (away <= reach)
                    out.append([f"{names_of[k]}-{b}" for k in np.flatnonzero(use) for b in range(blocks[k])])
                yield pd.Series(out)

        return F.pandas_udf(to_blocks, "array<string>")

    sizes = F.create_map(*(F.lit(int(x)) for c, b in zip(names_of, blocks) for x in (c, b)))
    block = F.concat_ws("-", "cell", F.pmod(F.xxhash64("id"), sizes[F.col("cell").cast("int")]))
    stored = placed.select("id", "vector", block.alias("block"))
    queries = usable.where(asked).dropDuplicates(["id"]).select("id", "vector", F.lit(-1e300).alias("worst"))

    def searched(queries: DataFrame, first: bool) -> DataFrame:
        sent = queries.withColumn("block", F.explode(route(first)("vector", "worst")))
        return (
            sent.groupBy("block")
            .cogroup(stored.groupBy("block"))
            .applyInPandas(_search(space, stop, count), "query_id long, id long, score double")
        )

    near = write_table(_best(searched(queries, True), count).drop("rank"), f"{folder}/own-cell")
    reached = near.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n"))
    again = queries.join(reached.withColumnRenamed("query_id", "id"), "id", "left").select(
        "id", "vector", F.when(F.col("n") >= count, F.col("least")).otherwise(F.col("worst")).alias("worst")
    )
    return _best(near.union(searched(again, False)), count).select(
        "query_id", "rank", F.col("id").alias(id_col), "score"
    )
