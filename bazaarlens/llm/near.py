"""Groups of nearly identical texts, by tensored minhash bands.

A text is the set of its word shingles.  Banded minhashing finds similar sets
by looking each one up in many tables, whose keys are usually minhashes of
their own.  Here two small collections of bands are computed, and every pair
of a band from the first with one from the second is a table key: 2 * 10 bands
give 100 tables, so the minhashes needed are about the square root of the usual.

Candidates are confirmed on the full shingle sets.  No bucket is capped and no
bucket is expanded into all its pairs: each text is first compared with the
smallest one it shares a bucket with, which settles nearly all of a group of
copies.  Texts that share a bucket with another group remain.  They are told
apart by how they differ from what most of their cluster has in common, and only
those that differ alike are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.components import connected_components
from bazaarlens.llm.words import hashed_words, mix, shingles
from bazaarlens.plans.storage import new_run_folder, write_table

#: Bands in each collection, and minhashes in a band.  Two sets of similarity s
#: share a table key with chance (1 - (1 - s**3)**10)**2: 0.9985 at 0.8.
BANDS = 10
BAND_HASHES = 3

_SEEDS = mix(np.arange(1, 2 * BANDS * BAND_HASHES + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    """All bands of each non-empty set, a row per set."""
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    joined = np.concatenate(sets)
    least = np.stack([np.minimum.reduceat((joined ^ s) * (s | np.uint64(1)), starts) for s in _SEEDS], axis=1)
    bands = np.zeros((len(sets), 2 * BANDS), np.uint64)
    for k in range(BAND_HASHES):
        bands = mix(bands * np.uint64(3) + least[:, k::BAND_HASHES])
    return bands


def _signatures(size: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for hashes, bounds in hashed_words(batch["text"]):
                sets = [shingles(hashes[a:b], size) for a, b in zip(bounds[:-1], bounds[1:])]
                full = [s for s in sets if len(s)]
                bands = iter(_bands(full).view(np.int64) if full else [])
                yield pd.DataFrame(
                    {
                        "node": batch["node"].iloc[done : done + len(sets)].to_numpy(),
                        "n_shingles": [len(s) for s in sets],
                        "set_a": [int(s.sum().view(np.int64)) if len(s) else None for s in sets],
                        "set_b": [int(mix(s).sum().view(np.int64)) if len(s) else None for s in sets],
                        "bands": [next(bands) if len(s) else None for s in sets],
                    }
                ).astype({"node": "Int64", "set_a": "Int64", "set_b": "Int64"})
                done += len(sets)

    return sign


def _shingle_sets(size: int):
    """Sets as sorted 32-bit values, which halves what comparing them moves.

    Two different shingles agree in them once in 4 billion.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for hashes, bounds in hashed_words(batch["text"]):
                sets = [shingles(hashes[a:b], size) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pd.DataFrame(
                    {
                        "node": batch["node"].iloc[done : done + len(sets)].to_numpy(),
                        "shingles": [(s >> np.uint64(32)).astype(np.uint32).view(np.int32) for s in sets],
                    }
                )
                done += len(sets)

    return build


def _buckets(classes: DataFrame) -> DataFrame:
    """A row for each class and table key."""
    one, two = F.slice("bands", 1, BANDS), F.slice("bands", BANDS + 1, BANDS)
    return (
        classes.select("node", "n", F.posexplode(one).alias("i", "u"), two.alias("two"))
        .select("node", "n", "i", "u", F.posexplode("two").alias("j", "v"))
        .select(F.xxhash64("i", "u", "j", "v").alias("key"), "node", "n")
    )


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets are similar enough."""
    left = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    right = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(left, "b")
        .join(right, "a")
        .where(both * 100 >= (F.size("set_a") + F.size("set_b") - both) * percent)
        .select("a", "b")
    )


def _clusters(members: DataFrame, groups: DataFrame, path: str) -> DataFrame:
    """``(cluster, group, node, n)`` of the texts that share a bucket with another group.

    Groups that share a bucket, directly or through others, are one cluster.
    """
    grouped = members.join(groups.withColumnRenamed("component", "group"), "node", "left").select(
        "key", "node", "n", F.coalesce("group", "node").alias("group")
    )
    spread = grouped.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most"))
    texts = write_table(grouped.join(spread.where("least < most").select("key", "least"), "key"), f"{path}/open")
    clusters = connected_components(texts.select(F.col("group").alias("a"), F.col("least").alias("b")))
    return write_table(
        texts.select("group", "node", "n").distinct().join(
            clusters.select(F.col("node").alias("group"), F.col("component").alias("cluster")), "group"
        ),
        f"{path}/clusters",
    )


def _differences(texts: DataFrame, sets: DataFrame, path: str) -> DataFrame:
    """How each text differs from its cluster's core, the shingles most of its texts have.

    Adds ``d``, the number of shingles that only the text or only the core has,
    and ``rare``, those of them that a similar text may share, rarest first.
    ``own`` more come before these, which no other text of the cluster has.
    """
    shingles = write_table(
        sets.join(texts.select("cluster", "node"), "node").select("cluster", "node", F.explode("shingles").alias("s")),
        f"{path}/shingles",
    )
    sizes = texts.groupBy("cluster").agg(F.count("*").alias("texts"))
    counts = write_table(
        shingles.groupBy("cluster", "s")
        .agg(F.count("*").alias("f"))
        .where("f > 1")
        .join(sizes, "cluster")
        .withColumn("core", F.col("f") * 2 > F.col("texts"))
        .withColumn("f", F.when(F.col("core"), F.col("texts") - F.col("f")).otherwise(F.col("f")))
        .select("cluster", "s", "core", "f"),
        f"{path}/counts",
    )
    # One number for each, as Spark hashes those when it compares arrays, but not structs.
    item = F.shiftleft("f", 32) + F.col("s") + F.lit(1 << 31)
    shared = (
        shingles.join(counts, ["cluster", "s"])
        .groupBy("node")
        .agg(
            F.count("*").alias("shared"),
            F.collect_list(F.when(F.col("core"), item)).alias("has"),
            F.collect_list(F.when(~F.col("core"), item)).alias("extra"),
        )
    )
    cores = counts.where("core").groupBy("cluster").agg(F.collect_list(item).alias("all"))
    none = F.array().cast("array<bigint>")
    lacks = F.array_except(F.coalesce("all", none), F.coalesce("has", none))
    return write_table(
        texts.join(shared, "node", "left")
        .join(cores, "cluster", "left")
        .withColumn("own", F.col("n") - F.coalesce("shared", F.lit(0)))
        .withColumn("rare", F.sort_array(F.concat(F.coalesce("extra", none), lacks)))
        .withColumn("d", F.col("own") + F.size("rare"))
        .select("cluster", "group", "node", "n", "own", "d", "rare"),
        f"{path}/differences",
    )


def _unsettled(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int, path: str) -> DataFrame:
    """Pairs of texts in different groups of a cluster that can still be similar.

    Two texts differ from each other just where their differences from the core
    differ, and similar sets of n and m shingles differ in k = (n + m) * (100 -
    percent) / (100 + percent) at most.  So there are two kinds of pairs:

    * Both are so near the core that their differences add up to k or less.
      Then both are also similar to the text nearest the core, and comparing
      each with that one links them.
    * They share a difference.  The rarest one they share comes early in both
      lists, as what precedes it is in one text only.  Only texts that meet at
      such a place are paired, and one at least of them is outside the largest
      group that meets there.

    Edited copies of one text, each changed in its own way, share hardly any
    differences, so a large group of them is not compared pair by pair.
    """
    texts = _differences(_clusters(members, groups, path), sets, path)
    excess = (100 + percent) * F.col("d") - (100 - percent) * F.col("n")
    texts = texts.withColumn("excess", excess)
    centres = texts.groupBy("cluster").agg(F.min(F.struct("excess", "node", "group")).alias("centre"))
    texts = texts.join(centres, "cluster").withColumn("near", F.col("excess") + F.col("centre.excess") <= 0)
    star = texts.where(F.col("near") & (F.col("group") != F.col("centre.group"))).select(
        F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b")
    )

    limit = F.floor(F.col("n") * (100 - percent) / percent) + 1 - F.col("own")
    places = write_table(
        texts.where(limit > 0)
        .withColumn("group", F.when(F.col("near"), F.col("centre.group")).otherwise(F.col("group")))
        .select("*", F.posexplode(F.slice("rare", F.lit(1), limit.cast("int"))))
        .withColumn("before", F.col("own") + F.col("pos"))
        .select("cluster", F.col("col").alias("s"), "group", "node", "n", "d", "before"),
        f"{path}/places",
    )
    key = ["cluster", "s"]
    main = (
        places.groupBy(*key, "group")
        .agg(F.count("*").alias("size"))
        .groupBy(*key)
        .agg(F.max_by("group", F.struct("size", "group")).alias("main"), F.count("*").alias("groups"))
        .where("groups > 1")
    )
    outside = places.join(main, key).where("group <> main")
    outside = outside.select(*key, "main", *(F.col(c).alias(f"x_{c}") for c in ("group", "node", "n", "d", "before")))
    most = (F.col("n") + F.col("x_n")) * (100 - percent)
    further = (F.col("d") - F.col("x_d")) * (100 + percent)
    once = (F.col("group") == F.col("main")) | (F.col("node") < F.col("x_node"))
    meeting = (
        places.join(outside, key)
        .where((F.col("group") != F.col("x_group")) & once)
        .where(2 * (100 + percent) * F.col("before") <= most + further)
        .where(2 * (100 + percent) * F.col("x_before") <= most - further)
        .select(F.least("node", "x_node").alias("a"), F.greatest("node", "x_node").alias("b"))
    )
    return star.union(meeting).distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group texts whose shingle sets overlap by at least ``percent`` % of their union.

    Returns one row per input row: the id, ``n_shingles`` (distinct shingles),
    ``component_id`` (the smallest id reachable over such links, its own
    included) and ``kept`` (whether that is its own).  A-Z count as lower case,
    words are separated by white space, and a text with fewer words than a
    shingle is one shingle.  Texts that are null or without words have no
    shingles and stand alone.  Rows that share an id count as one text with the
    links of all of them.  Rows with a null id take no part in the search and
    are kept.
    """
    folder = new_run_folder(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).cast("string").alias("text"))
    signed = write_table(
        texts.mapInPandas(
            _signatures(shingle_words), "node long, n_shingles long, set_a long, set_b long, bands array<long>"
        ),
        f"{folder}/signatures",
    )

    # Equal sets are one class, named by its smallest id.
    classes = write_table(
        signed.where("n_shingles > 0 AND node IS NOT NULL")
        .groupBy("set_a", "set_b")
        .agg(F.min("node").alias("node"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")),
        f"{folder}/classes",
    )
    buckets = _buckets(classes)
    shared = buckets.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    members = write_table(
        buckets.join(shared.where("first < last").select("key", "first"), "key"), f"{folder}/members"
    )
    sets = write_table(
        texts.join(members.select("node").distinct().hint("shuffle_hash"), "node", "left_semi").mapInPandas(
            _shingle_sets(shingle_words), "node long, shingles array<int>"
        ),
        f"{folder}/sets",
    )

    nearest = write_table(
        members.where("first < node").groupBy(F.col("node").alias("b")).agg(F.min("first").alias("a")),
        f"{folder}/first-pairs",
    )
    links = write_table(_confirm(nearest, sets, percent), f"{folder}/first-links")
    rest = _unsettled(members, connected_components(links), sets, percent, f"{folder}/unsettled")
    rest = rest.join(nearest, ["a", "b"], "left_anti")
    links = links.union(write_table(_confirm(rest, sets, percent), f"{folder}/other-links"))
    groups = connected_components(links)

    named = classes.select("set_a", "set_b", F.col("node").alias("class")).join(
        groups.withColumnRenamed("node", "class"), "class", "left"
    )
    own = F.coalesce("component", "class", "node")
    return signed.join(named, ["set_a", "set_b"], "left").select(
        F.col("node").alias(id_col),
        "n_shingles",
        own.alias("component_id"),
        own.eqNullSafe(F.col("node")).alias("kept"),
    )
