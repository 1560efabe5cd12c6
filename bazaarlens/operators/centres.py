"""Places for distribution centres, near the customers who order.

This is a k-median problem on the sphere: place the centres so that the summed distance
from every order to its nearest centre is as small as can be.  Orders are first counted
per place.  Many starts are tried on a bounded sample of places, and the best few are
then improved over all places: each pass assigns every place to its nearest centre and
moves the centres towards the median of what they serve.  A pass brings back a handful
of sums for each centre, never places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.operators.distances import EARTH_RADIUS_KM
from bazaarlens.plans.storage import new_run_folder, write_table
from bazaarlens.sources.tables import MarketplaceTables

#: Places that the first search looks at, and how many searches start there.
SAMPLE_PLACES = 2000
STARTS = 40

#: Searches that go on over all places, and how often at most.
FINALISTS = 4
PASSES = 30

#: Points closer than this angle, some 6 km, pull no harder, or a centre could never leave one.
CLOSE = 1e-3

#: A search ends when a pass shortens the summed distance by less than this fraction.
ENOUGH = 1e-4


def _order_places(t: MarketplaceTables) -> DataFrame:
    """Approved orders, copies counted once, per place of their customer's postal code."""
    per_customer = (
        t.shop_orders.where(F.col("order_approved_at").isNotNull())
        .select("order_id", "customer_id")
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    per_code = (
        per_customer.join(t.customers.select("customer_id", "customer_zip_code_prefix"), "customer_id")
        .groupBy(F.col("customer_zip_code_prefix").alias("zip_code_prefix"))
        .agg(F.sum("orders").alias("orders"))
    )
    return (
        per_code.join(t.zip_locations, "zip_code_prefix")
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("latitude", "longitude")
        .agg(F.sum("orders").alias("orders"))
    )


def _on_sphere(places: pd.DataFrame) -> np.ndarray:
    latitude, longitude = np.radians(places["latitude"].to_numpy()), np.radians(places["longitude"].to_numpy())
    return np.column_stack([np.cos(latitude) * np.cos(longitude), np.cos(latitude) * np.sin(longitude), np.sin(latitude)])


def _angles(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The angle between each point and each centre; exact for close ones, too."""
    chords = np.sqrt(((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
    return 2 * np.arcsin(np.minimum(chords / 2, 1))


def served(points: np.ndarray, orders: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """What each centre serves as its nearest: orders, their summed angle, and the pull towards their median.

    The median is where unit pulls from all orders balance, so a point counts by the
    inverse sine of its angle.
    """
    angles = _angles(points, centres)
    nearest = angles.argmin(axis=1)
    angle = angles[np.arange(len(points)), nearest]
    pull = points * (orders / np.maximum(np.sin(angle), CLOSE))[:, None]
    figures = np.column_stack([orders, orders * angle, pull])
    return np.column_stack([np.bincount(nearest, column, len(centres)) for column in figures.T])


def moved(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The centres after one step; one that serves nothing stays."""
    length = np.linalg.norm(sums[:, 2:], axis=1, keepdims=True)
    return np.where(length > 0, sums[:, 2:] / np.maximum(length, 1e-300), centres)


def _search(points: np.ndarray, orders: np.ndarray, count: int, rng: np.random.Generator) -> tuple[float, np.ndarray]:
    """Centres from one random start, each next one likely where orders are far from those before."""
    centres = points[[rng.choice(len(points), p=orders / orders.sum())]]
    while len(centres) < count:
        far = orders * _angles(points, centres).min(axis=1)
        centres = np.vstack([centres, points[rng.choice(len(points), p=far / far.sum())]])
    total = np.inf
    while True:
        sums = served(points, orders, centres)
        if sums[:, 1].sum() >= total * (1 - ENOUGH):
            return total, centres
        total, centres = sums[:, 1].sum(), moved(centres, sums)


def distribution_centres(t: MarketplaceTables, centres: int = 8) -> DataFrame:
    """The places for ``centres`` distribution centres that bring them nearest to the orders.

    Takes approved orders, copies once, at the place of the customer's postal code;
    those without a known place are left out.  Each belongs to its nearest centre, as
    the crow flies.  One row per centre, or per place if there are fewer places:
    ``centre``, numbered from the one with most orders; ``latitude`` and ``longitude``;
    ``orders``; and ``avg_distance_km``, their mean distance to it.

    The same orders give the same centres.
    """
    if int(centres) != centres or centres < 1:
        raise ValueError("the number of centres must be a positive whole number")
    spark = t.shop_orders.sparkSession
    places = write_table(_order_places(t), new_run_folder(spark, "order-places"))
    columns = "centre int, latitude double, longitude double, orders bigint, avg_distance_km double"
    # The sample favours places with many orders: each draws a number that grows with them.
    draw = F.log((F.pmod(F.xxhash64("latitude", "longitude"), F.lit(10**9)) + 1) / (10**9 + 1)) / F.col("orders")
    sample = places.orderBy(draw.desc(), "latitude", "longitude").limit(max(SAMPLE_PLACES, centres)).toPandas()
    if len(sample) <= centres:
        sample = sample.sort_values(["orders", "latitude", "longitude"], ascending=[False, True, True])
        rows = [(k, r.latitude, r.longitude, r.orders, 0.0) for k, r in enumerate(sample.itertuples(), 1)]
        return spark.createDataFrame(rows, columns)

    rng = np.random.default_rng(centres)
    # In the sample each place counts alike, since those with many orders are likelier there.
    points = _on_sphere(sample)
    weights = np.ones(len(sample)) if len(sample) == SAMPLE_PLACES else sample["orders"].to_numpy(float)
    found = sorted((_search(points, weights, centres, rng) for _ in range(STARTS)), key=lambda x: x[0])
    current = [solution for _, solution in found[:FINALISTS]]

    def all_served(solutions: list[np.ndarray]) -> list[np.ndarray]:
        def sums(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((len(solutions), centres, 5))
            for part in parts:
                points, orders = _on_sphere(part), part["orders"].to_numpy(float)
                total += [served(points, orders, solution) for solution in solutions]
            yield pd.DataFrame({"place": np.arange(total.size), "total": total.ravel()})

        result = np.zeros(len(solutions) * centres * 5)
        for place, total in places.mapInPandas(sums, "place int, total double").groupBy("place").agg(F.sum("total")).collect():
            result[place] = total
        return list(result.reshape(len(solutions), centres, 5))

    best, best_sums, total = None, None, np.inf
    for _ in range(PASSES):
        sums = all_served(current)
        # A centre without orders is no solution while there are places enough.
        totals = [own[:, 1].sum() if own[:, 0].all() else np.inf for own in sums]
        at = int(np.argmin(totals))
        if best is not None and totals[at] >= total * (1 - ENOUGH):
            break
        best, best_sums, total = current[at], sums[at], totals[at]
        current = [moved(solution, own) for solution, own in zip(current, sums)]

    order = np.lexsort((best[:, 2], -best_sums[:, 0]))
    rows = [
        (
            k,
            float(np.degrees(np.arcsin(np.clip(best[c, 2], -1, 1)))),
            float(np.degrees(np.arctan2(best[c, 1], best[c, 0]))),
            int(round(best_sums[c, 0])),
            float(EARTH_RADIUS_KM * best_sums[c, 1] / best_sums[c, 0]),
        )
        for k, c in enumerate(order, 1)
    ]
    return spark.createDataFrame(rows, columns)
