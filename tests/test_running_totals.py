"""Running totals over ranges against a plain loop."""

import random
from collections import defaultdict

from bazaarlens.operators.running import running_totals


def test_same_as_adding_up_in_order(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.choice([None, *range(-40, 40)]), rng.randint(-5, 5)) for _ in range(3000)]
    rows += [("a", 7, 1)] * 1000  # one value with a quarter of all rows
    got = running_totals(spark.createDataFrame(rows, "k string, v int, n int"), "v", "n", ("k",)).collect()

    sums = defaultdict(lambda: defaultdict(int))
    for k, v, n in rows:
        if v is not None:
            sums[k][v] += n
    expected = set()
    for k, values in sums.items():
        before = 0
        for v in sorted(values):
            expected.add((k, v, values[v], before, sum(values.values())))
            before += values[v]
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_ranges_are_used(spark):
    rows = spark.range(10_000).selectExpr("id as v", "1L as n")
    got = running_totals(rows, "v", "n")
    assert got.where("before != v or total != 10000").count() == 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "range" in plan


def test_no_rows(spark):
    assert running_totals(spark.createDataFrame([], "v int, n int"), "v", "n").collect() == []
