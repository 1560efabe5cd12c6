"""Connected components of a graph stored as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.plans.storage import new_run_folder, write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``.

    A component is named by its smallest node.  Each step hangs a node's larger
    neighbours on its smallest one, then does the same among the smaller ones,
    until every component is a star around its smallest node; the number of
    steps grows with the logarithm of the longest path.  Each step's edges are
    written as a table, so a lost executor never costs more than one step.
    """
    folder = new_run_folder(edges.sparkSession, "components")
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = write_table(edges.distinct(), f"{folder}/step-0")
    state = _fingerprint(edges)
    step = 0
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        hung = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        step += 1
        edges = write_table(hung.where("a <> b").distinct(), f"{folder}/step-{step}")
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal edge sets, whatever their order."""
    hashed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.sum(hashed % 1_000_000_007), F.bit_xor(hashed)).first())
