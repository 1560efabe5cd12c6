"""Vectors grouped around centroids, with exact whole-number arithmetic.

Comparing a vector with every centroid is what costs.  So the vectors are turned
once onto their principal axes and stored with their leading coordinates and the
norm of the rest.  The distance between leading coordinates, plus the squared
difference of the norms, never exceeds the true distance.  Only centroids whose
bound is not above the best distance found so far are compared exactly.

Each round is one pass over the stored table.  Tasks send the sums of each
cluster, never vectors, and the driver holds nothing but the centroids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from bazaarlens.plans.storage import new_run_folder, write_table

#: Whole-number components stay below this, so that squared distances fit in a long.
COMPONENT_LIMIT = 1 << 27

#: Sums of distances beyond this are given as this.
LARGEST_LONG = (1 << 63) - 1

#: Rounding errors of the bounds, as a fraction of the squared norms.
SLACK = 1e-9


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whole_vectors(vectors: DataFrame, size: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``whole``, the vector's components as floor(scale * x).

    Vectors that are null, of another length, or hold a null, non-finite or too
    large component are left out.
    """
    limit = F.lit(float(COMPONENT_LIMIT // scale))
    usable = F.forall(vector_col, lambda x: F.coalesce((x > -limit) & (x < limit) & ~F.isnan(x), F.lit(False)))
    return vectors.where((F.size(vector_col) == size) & usable).select(
        F.col(id_col).alias("id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("whole"),
    )


def principal_axes(whole: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean of all vectors and their principal axes, as columns, widest first."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            rows = np.hstack([np.ones((batch.num_rows, 1)), _matrix(batch.column(0), size)])
            total += rows.T @ rows
        at = np.triu_indices(size + 1)
        columns = [at[0].astype(np.int32), at[1].astype(np.int32), total[at]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["i", "j", "total"])

    summed = whole.select("whole").mapInArrow(products, "i int, j int, total double")
    total = np.zeros((size + 1, size + 1))
    for i, j, value in summed.groupBy("i", "j").agg(F.sum("total")).collect():
        total[i, j] = total[j, i] = value
    count = max(total[0, 0], 1.0)
    mean = total[0, 1:] / count
    _, axes = np.linalg.eigh(total[1:, 1:] / count - np.outer(mean, mean))
    return mean, axes[:, ::-1]


def _turned(whole: np.ndarray, mean: np.ndarray, axes: np.ndarray, leading: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading coordinates of vectors and the norms of the rest."""
    turned = (whole - mean) @ axes
    return turned[:, :leading], np.sqrt((turned[:, leading:] ** 2).sum(axis=1))


def nearest_centroids(
    whole: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, lead_c: np.ndarray, rest_c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the smaller number of equals, and the squared distance."""
    norms = (lead**2).sum(axis=1) + rest**2
    norms_c = (lead_c**2).sum(axis=1) + rest_c**2
    both = norms[:, None] + norms_c
    # |a-b|^2 of the leading coordinates, and (r-s)^2 of the norms of the rest.
    bounds = both - 2 * (lead @ lead_c.T + rest[:, None] * rest_c) - (SLACK * both + 1)
    nearest = bounds.argmin(axis=1)
    distance = ((whole - centroids[nearest]) ** 2).sum(axis=1)
    for k, centroid in enumerate(centroids):
        left = np.flatnonzero((bounds[:, k] <= distance) & (nearest != k))
        exact = ((whole[left] - centroid) ** 2).sum(axis=1)
        closer = (exact < distance[left]) | ((exact == distance[left]) & (k < nearest[left]))
        nearest[left[closer]], distance[left[closer]] = k, exact[closer]
    return nearest, distance


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    size: int = 64,
    scale: int = 1024,
    seed: int = 3,
    leading: int = 16,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The cluster of every vector of ``size`` finite components.

    Components are compared as floor(scale * x).  The first centroids are the
    vectors whose id has the smallest SHA-256 after ``<seed>:``; each round assigns
    all vectors to their nearest centroid, equals to the smaller number, and moves
    each centroid to the floor of its vectors' mean.  An empty cluster stays where
    it is.

    Columns: the id, ``cluster``, the squared ``distance``, its sum over the
    cluster, ``cluster_inertia``, and over all vectors, ``inertia``, and the
    cluster's ``centroid``.  Vectors that are null, of another length, or hold a
    null, non-finite or huge component (beyond 2**27 when scaled) have no row.
    Repeated rows count each.  Rows with a null id take part but start no centroid.
    With fewer vectors than clusters each is a centroid; without any there are no rows.
    """
    spark = vectors.sparkSession
    leading = min(leading, size)
    whole = whole_vectors(vectors, size, scale, id_col, vector_col)
    mean, axes = principal_axes(whole, size)
    id_type = vectors.schema[id_col].dataType

    stored_schema = StructType(
        [
            StructField("id", id_type),
            StructField("whole", ArrayType(IntegerType())),
            StructField("lead", ArrayType(DoubleType())),
            StructField("rest", DoubleType()),
        ]
    )
    arrow = to_arrow_schema(stored_schema)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, rest = _turned(_matrix(batch.column(1), size), mean, axes, leading)
            ends = np.arange(0, leading * batch.num_rows + 1, leading, dtype=np.int32)
            lists = pa.ListArray.from_arrays(ends, lead.ravel()).cast(arrow.field("lead").type)
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(rest)], schema=arrow)

    stored = write_table(whole.mapInArrow(turn, stored_schema), new_run_folder(spark, "vector-clusters"))

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = stored.where(F.col("id").isNotNull()).orderBy(order, "whole").limit(clusters).select("whole").collect()
    centroids = np.array([row["whole"] for row in first], np.int64).reshape(-1, size)
    if not len(centroids):
        stored = stored.limit(0)

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = _matrix(batch.column(0), size).astype(np.int64)
        lead, rest = _matrix(batch.column(1), leading), batch.column(2).to_numpy()
        turned = _turned(centroids, mean, axes, leading)
        return vectors, *nearest_centroids(vectors, lead, rest, centroids, *turned)

    def cluster_sums(centroids: np.ndarray) -> dict[tuple[int, int], int]:
        """By (cluster, place): sums of each component, of the distances' high and low halves, and the count."""

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), size + 3), np.int64)
            for batch in batches:
                vectors, nearest, distance = assigned(batch, centroids)
                figures = np.column_stack([vectors, distance >> 32, distance & (2**32 - 1), np.ones_like(distance)])
                for k in np.unique(nearest):
                    total[k] += figures[nearest == k].sum(axis=0)
            cluster, place = np.indices(total.shape, np.int32)
            columns = [cluster.ravel(), place.ravel(), total.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "place", "total"])

        parts = stored.select("whole", "lead", "rest").mapInArrow(sums, "cluster int, place int, total long")
        exact = F.sum(F.col("total").cast("decimal(20,0)"))
        return {(k, place): int(total) for k, place, total in parts.groupBy("cluster", "place").agg(exact).collect()}

    for _ in range(rounds if len(centroids) else 0):
        sums = cluster_sums(centroids)
        centroids = np.array(
            [
                [sums[k, place] // count for place in range(size)] if (count := sums[k, size + 2]) else centroid
                for k, centroid in enumerate(centroids)
            ],
            np.int64,
        )

    sums = cluster_sums(centroids) if len(centroids) else {}
    inertias = [(sums[k, size] << 32) + sums[k, size + 1] for k in range(len(centroids))]
    in_all = min(sum(inertias), LARGEST_LONG)
    figures = spark.createDataFrame(
        [(k, min(inertias[k], LARGEST_LONG), in_all, centroid.tolist()) for k, centroid in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    result_schema = StructType(
        [StructField(id_col, id_type), StructField("cluster", IntegerType()), StructField("distance", LongType())]
    )
    final = centroids

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, nearest, distance = assigned(batch.select(["whole", "lead", "rest"]), final)
            columns = [batch.column(3), pa.array(nearest.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, schema=to_arrow_schema(result_schema))

    found = stored.select("whole", "lead", "rest", "id").mapInArrow(assign, result_schema)
    return found.join(F.broadcast(figures), "cluster").select(
        id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
