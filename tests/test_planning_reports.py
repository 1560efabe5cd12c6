"""Reports for cross-selling, target marketing and planning, on the hand-built
fixture worked out by hand, and on rows that are made up here for one purpose."""

import datetime as dt
import math
import os
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaarlens import operators as ops
from bazaarlens.operators.centres import moved, served
from bazaarlens.plans.cleaning import clean_tables
from bazaarlens.plans.storage import new_run_folder
from bazaarlens.sources import load_tables
from tests.conftest import data_root
from tests.fixture import fixture_rows, fixture_tables, money, ts


@pytest.fixture(scope="module")
def t(spark):
    rows = fixture_rows()
    rows["shop_orders"].append(rows["shop_orders"][0])
    rows["order_items"].append(next(r for r in rows["order_items"] if r[:2] == ("o4", 1)))
    rows["order_reviews"].append(rows["order_reviews"][0])
    return fixture_tables(spark, rows)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_products_bought_together(t):
    # Only o4 has two products, p4 and p5, each in that one of six baskets.
    assert rows(ops.products_bought_together(t)) == [("p4", "p5", 1, 1.0, 1.0, 6.0)]


@pytest.mark.parametrize("block", [7, 256])
def test_a_large_basket_is_paired_in_blocks(spark, block):
    data = fixture_rows()
    baskets = {"big": [f"x{k:03}" for k in range(120)], "small": ["x001", "x002", "y"], "one": ["y"]}
    data["order_items"] = [
        (order, line, product, "s1", None, money("1.00"), None)
        for order, products in baskets.items()
        for line, product in enumerate([*products, products[0], None])
    ]
    got = rows(ops.products_bought_together(fixture_tables(spark, data), block_products=block))
    pairs = Counter(pair for products in baskets.values() for pair in combinations(sorted(products), 2))
    assert {r[:2]: r[2] for r in got} == pairs and len(got) == len(pairs)
    assert next(r for r in got if r[:2] == ("x001", "x002")) == ("x001", "x002", 2, 1.0, 1.0, 1.5)


def test_customer_segments(t):
    # As of 2018-10-02 10:00.  c1: o1 and o2; c2: o3; c3: o4 (o6 was never approved);
    # c4: o5; c9: o7 without lines.
    assert sorted(rows(ops.customer_segments(t))) == [
        ("c1", 599, 2, Decimal("270.00"), 1, 5, 4),
        ("c2", 515, 1, Decimal("50.00"), 2, 1, 2),
        ("c3", 315, 1, Decimal("80.00"), 3, 1, 3),
        ("c4", 93, 1, Decimal("600.00"), 4, 1, 5),
        ("c9", 0, 1, Decimal("0.00"), 5, 1, 1),
    ]


def test_pareto_top_products(t):
    # 2017: p1 440 (its order row repeats), p2 50, p3 50, p4 99.98 (its line repeats), p5 30.01.
    total = 669.99
    got = rows(ops.pareto_top_products(t, threshold=80))
    assert [(r[0], r[1]) for r in got] == [("p1", Decimal("440.00")), ("p4", Decimal("99.98"))]
    assert [r[3] for r in got] == pytest.approx([44000 / total, 53998 / total], rel=1e-12)
    tied = rows(ops.pareto_top_products(t, threshold=81))
    assert {r[0] for r in tied} == {"p1", "p4", "p2", "p3"} and tied[2][3] == tied[3][3]
    assert rows(ops.pareto_top_products(t, year=2001)) == []


def test_lane_distance_costs(t):
    # Customers live at longitude 0 and sellers at 90 on the equator: a quarter of the way round.
    km = 6371 * math.pi / 2
    got = {r[:2]: r[2:] for r in rows(ops.lane_distance_costs(t))}
    assert got["SP", "SP"] == pytest.approx((3, 3, km, 30 / (3 * km), 1000 * 18 / (2 * km)))
    assert got["PR", "RJ"] == pytest.approx((1, 1, km, 9.99 / km, 1000 * 6 / km))
    assert len(got) == 4


def test_satisfaction_drivers(t):
    # o2's two reviews count one by one; o4's lines are both without a known category.
    got = {r[:3]: r[3:] for r in rows(ops.satisfaction_drivers(t))}
    assert got == {
        ("SP", "toys", 5): (1, 0.0, 9.0, pytest.approx(20 / 220)),
        ("SP", "books", 1): (1, 1.0, 15.0, pytest.approx(5 / 50)),
        ("SP", "books", 3): (1, 1.0, 15.0, pytest.approx(5 / 50)),
        ("RJ", None, 5): (1, 0.0, 6.0, pytest.approx(15 / 80)),
    }


def test_a_review_counts_once_in_each_category(spark):
    data = fixture_rows()
    data["order_items"] += [("o2", k, p, "s1", None, money("10.00"), money("10.00")) for k, p in enumerate(["p1", "p1", "p2"], 2)]
    got = {r[:3]: r[3:] for r in rows(ops.satisfaction_drivers(fixture_tables(spark, data)))}
    assert [got["SP", c, s][0] for c in ("toys", "books") for s in (1, 3)] == [1, 1, 1, 1]
    assert got["SP", "toys", 1][3] == 0.5 and got["SP", "books", 1][3] == pytest.approx(15 / 70)


def plain_curves(orders):
    """The product-limit estimate, order by order."""
    as_of = max(o[3] for o in orders)
    result = []
    stages = {"purchase_to_approval": (3, 4), "approval_to_carrier": (4, 5), "carrier_to_customer": (5, 6), "total_lead_time": (3, 6)}
    for stage, (start, end) in stages.items():
        stays = []
        for o in set(orders):
            if o[start] is None or o[start] > as_of:
                continue
            done = o[end] is not None and o[end] <= as_of
            if not done and o[end] is None and (o[2] or "").strip().lower() in ("delivered", "canceled"):
                continue
            stays.append((int(((o[end] if done else as_of) - o[start]) / dt.timedelta(days=1)), done))
        share = 1.0
        for days in sorted({d for d, done in stays if done}):
            finished = stays.count((days, True))
            at_risk = sum(d >= days for d, _ in stays)
            share *= 1 - finished / at_risk
            result.append((stage, days, finished, at_risk, pytest.approx(share)))
    return result


def test_stage_duration_curves(spark, t):
    assert sorted(rows(ops.stage_duration_curves(t)), key=str) == sorted(plain_curves(fixture_rows()["shop_orders"]), key=str)
    tables = load_tables(spark, os.path.join(data_root(), "sf0.001"))
    orders = rows(tables.shop_orders)
    expected = {r[:2]: r[2:] for r in plain_curves(orders)}
    assert {r[:2]: r[2:] for r in rows(ops.stage_duration_curves(tables))} == expected


def test_forecast_ignores_what_came_after_the_cutoff(spark):
    tables = load_tables(spark, os.path.join(data_root(), "sf0.01"))
    got = rows(ops.category_sales_forecast(tables))
    assert all(r[2] >= 0 for r in got) and {r[1] for r in got} == {dt.date(2018, m, 1) for m in (8, 9, 10)}

    past = tables.shop_orders.where("order_purchase_timestamp < TIMESTAMP_NTZ '2018-08-01 00:00:00'")
    names = ("order_items", "products", "category_names")
    without = type(tables)({"shop_orders": past, **{n: tables.table(n) for n in names}})
    blind = rows(ops.category_sales_forecast(without))
    assert {r[:3] for r in blind} == {r[:3] for r in got} and all(r[3] == 0 for r in blind)

    forecast, actual = sum(r[2] for r in got), float(sum(r[3] for r in got))
    assert abs(forecast - actual) < 0.2 * actual
    categories = {r[0] for r in got}
    sums = [(sum(r[2] for r in got if r[0] == c), float(sum(r[3] for r in got if r[0] == c))) for c in categories]
    assert sum(abs(f - a) for f, a in sums) < 0.6 * sum(abs(forecast / len(sums) - a) for _, a in sums)


def test_forecast_of_a_young_category(t):
    got = rows(ops.category_sales_forecast(t, cutoff="2017-02-01", months=2))
    assert {r[0] for r in got} == {"toys"} and {r[3] for r in got} == {Decimal("0.00")}
    with pytest.raises(ValueError):
        ops.category_sales_forecast(t, cutoff="2017-02-02")


def test_clean_tables(spark):
    data = fixture_rows()
    data["shop_orders"].append((*data["shop_orders"][0][:2], " Delivered ", *data["shop_orders"][0][3:]))
    data["order_items"] += [data["order_items"][0], ("none", 1, "p1", "s1", None, None, None), ("none", 1, "p1 ", "s1", None, None, None)]
    data["order_reviews"].append((None, 1, ts("2018-01-01"), None))
    data["customers"].append(("c7", 1, " São Paulo", "sp "))
    raw = new_run_folder(spark, "raw")
    for name, df in ((n, fixture_tables(spark, data).table(n)) for n in data):
        df.write.parquet(f"{raw}/{name}.parquet")
    out = new_run_folder(spark, "clean")
    counts = {r[0]: r[1:] for r in rows(clean_tables(spark, raw, out))}
    assert counts["shop_orders"] == (8, 1, 0, 7)
    assert counts["order_items"] == (11, 2, 1, 8)
    assert counts["order_reviews"] == (6, 0, 1, 5)
    assert len(counts) == 9 and all(r[0] == r[1] + r[2] + r[3] for r in counts.values())
    clean = load_tables(spark, out)
    assert ("c7", 1, "São Paulo", "SP") in rows(clean.customers)
    assert rows(spark.read.parquet(f"{out}/quarantine/order_items.parquet")) == [("none", 1, "p1", "s1", None, None, None)]
    again = rows(clean_tables(spark, out, new_run_folder(spark, "clean")))
    assert all(r[2] == r[3] == 0 for r in again)
    assert {r[0]: r[4] for r in again} == {name: r[3] for name, r in counts.items()}


def summed_distance(orders, centres):
    """Kilometres from every (latitude, longitude, orders) to its nearest centre."""

    def km(a, b):
        (p, q), (r, s) = ([math.radians(x) for x in place[:2]] for place in (a, b))
        half = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(half)))

    return sum(o[2] * min(km(o, c) for c in centres) for o in orders)


def customers_at(spark, places):
    """Tables with so many approved orders at each (latitude, longitude, orders)."""
    data = fixture_rows()
    data["zip_locations"] = [(k, *place[:2]) for k, place in enumerate(places)]
    data["customers"] = [(f"c{k}", k, "city", "SP") for k in range(len(places))]
    day = ts("2018-01-01")
    data["shop_orders"] = [
        (f"o{k}-{n}", f"c{k}", "delivered", day, day, None, None, day)
        for k, place in enumerate(places)
        for n in range(place[2])
    ]
    return fixture_tables(spark, data)


def test_distribution_centres_come_close_to_the_best(spark):
    rng = random.Random(9)
    places = [(rng.uniform(-30, 0), rng.uniform(170, 190), rng.randint(1, 9)) for _ in range(14)]  # across the date line
    got = rows(ops.distribution_centres(customers_at(spark, places), centres=3))
    reached = summed_distance(places, [r[1:3] for r in got])
    # Every choice of three places; centres between places can only be a little better.
    best = min(summed_distance(places, chosen) for chosen in combinations(places, 3))
    assert reached <= best * 1.0001
    assert sum(r[3] for r in got) == sum(p[2] for p in places)
    assert sum(r[3] * r[4] for r in got) == pytest.approx(reached)
    assert [r[0] for r in got] == [1, 2, 3] and [r[3] for r in got] == sorted((r[3] for r in got), reverse=True)


def test_fewer_places_than_centres(spark):
    places = [(10.0, 20.0, 2), (30.0, 40.0, 5), (None, None, 3)]
    assert rows(ops.distribution_centres(customers_at(spark, places))) == [(1, 30.0, 40.0, 5, 0.0), (2, 10.0, 20.0, 2, 0.0)]
    assert rows(ops.distribution_centres(customers_at(spark, places[2:]))) == []


def test_each_step_shortens_the_way():
    rng = np.random.default_rng(4)
    points = rng.normal([3, 0, 0], 0.6, (500, 3))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    orders = rng.integers(1, 50, 500).astype(float)
    centres, totals = points[:6], []
    for _ in range(25):
        sums = served(points, orders, centres)
        totals.append(sums[:, 1].sum())
        centres = moved(centres, sums)
    assert all(b <= a * (1 + 1e-12) for a, b in zip(totals, totals[1:]))


def ranked_better(risks):
    """The share of pairs of a late and a punctual order in which the late one has the higher risk."""
    late, punctual = (np.array([r[1] for r in risks if r[2] is state]) for state in (True, False))
    wins = (late[:, None] > punctual).mean() + (late[:, None] == punctual).mean() / 2
    return wins, sum(late) + sum(punctual), len(late)


def test_late_delivery_risk(spark):
    tables = load_tables(spark, os.path.join(data_root(), "sf0.01"))
    got = sorted(rows(ops.late_delivery_risk(tables)))
    wins, expected, late = ranked_better(got)
    assert wins >= 0.75 and abs(expected - late) <= 0.4 * late
    assert len({r[0] for r in got}) == len(got) and all(0 <= r[1] <= 1 for r in got)

    # What was recorded from the cutoff on, and any status, may not change a risk.
    orders = tables.shop_orders.withColumn("order_status", F.lit("created"))
    for c in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"):
        orders = orders.withColumn(c, F.when(F.col(c) < F.expr("TIMESTAMP_NTZ '2018-08-01 00:00:00'"), F.col(c)))
    names = ("order_items", "customers", "sellers")
    blind = type(tables)({"shop_orders": orders, **{n: tables.table(n) for n in names}})
    assert sorted(rows(ops.late_delivery_risk(blind))) == [(*r[:2], None) for r in got]


def test_late_delivery_risk_without_a_past(t):
    got = {r[0]: r[1:] for r in rows(ops.late_delivery_risk(t, cutoff="2016-01-01"))}
    assert len(got) == 7 and {r[0] for r in got.values()} == {0.5}
    assert [got[o][1] for o in ("o1", "o2", "o3", "o5")] == [False, True, True, None]


def sellers_of(spark, sales):
    """Tables with one item line for each (seller, product, price)."""
    data = fixture_rows()
    data["order_items"] = [(f"o{k}", 1, p, s, None, money(str(v)), money("0.00")) for k, (s, p, v) in enumerate(sales)]
    return fixture_tables(spark, data)


def covers(sales, chosen, threshold):
    """The categories in which the chosen sellers reach the threshold."""
    reached = Counter(), Counter()
    for seller, product, value in sales:
        category = product if product in ("p1", "p2", "p3") else None
        reached[0][category] += value
        reached[1][category] += value * (seller in chosen)
    return {c for c in reached[0] if 100 * reached[1][c] >= threshold * reached[0][c]}


@pytest.mark.parametrize("seed", range(3))
def test_key_sellers_come_close_to_the_fewest(spark, seed):
    rng = random.Random(seed)
    names = [f"s{k}" for k in range(11)]
    products = ["p1", "p2", "p3", "p4", None]
    sales = [(s, p, int(rng.paretovariate(1) * 10)) for s in names for p in rng.sample(products, 2)]
    everywhere = covers(sales, names, 80)
    fewest = next(n for n in range(1, 12) if any(covers(sales, c, 80) == everywhere for c in combinations(names, n)))
    got = rows(ops.key_sellers(sellers_of(spark, sales), round_sellers=3))
    chosen = {r[0] for r in got}
    assert covers(sales, chosen, 80) == everywhere and len(chosen) == len(got) <= math.ceil(1.25 * fewest)
    for seller, total, needed in got:
        assert total == sum(v for s, _, v in sales if s == seller)
        assert needed == len(everywhere - covers(sales, chosen - {seller}, 80)) >= 1


def test_key_sellers_without_sales(spark):
    assert rows(ops.key_sellers(sellers_of(spark, []))) == []
    assert rows(ops.key_sellers(sellers_of(spark, [("s1", "p1", 5)]), threshold=0)) == []
