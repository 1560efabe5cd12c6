"""Every report on the hand-built fixture, against results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from bazaarlens import operators as ops
from tests.fixture import fixture_rows, fixture_tables


@pytest.fixture(scope="module")
def t(spark):
    return fixture_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def as_set(df):
    return set(rows(df))


def d(text):
    return dt.date.fromisoformat(text)


def test_monthly_order_volume(t):
    got = rows(ops.monthly_order_volume(t))
    months = ["2018-10-01", "2018-09-01", "2018-07-01", "2017-11-01", "2017-05-01", "2017-02-01", "2016-12-01"]
    assert got == [(d(m), 1) for m in months]


def test_quarterly_sales_growth(t):
    got = rows(ops.quarterly_sales_growth(t))
    assert got == [
        (d("2017-01-01"), Decimal("50.00"), None, None),
        (d("2017-04-01"), Decimal("50.00"), Decimal("50.00"), 1.0),
        (d("2017-10-01"), Decimal("80.00"), Decimal("50.00"), 1.6),
        (d("2018-07-01"), Decimal("1150.00"), Decimal("80.00"), 14.375),
    ]


def test_quarterly_sales_growth_mid_quarter_bounds(t):
    # A start inside a quarter keeps only quarters starting on or after it.
    got = rows(ops.quarterly_sales_growth(t, start="2017-02-15", end="2017-12-31"))
    assert [r[0] for r in got] == [d("2017-04-01"), d("2017-10-01")]
    assert got[0][2] is None


def test_category_sales_share(t):
    got = rows(ops.category_sales_share(t))
    assert got[:2] == [("toys", 0.55), (None, 0.2)]
    assert set(got[2:]) == {("books", 0.125), ("garden", 0.125)}


def test_category_pareto_ties_share_running_total(t):
    got = as_set(ops.category_pareto(t))
    assert got == {("toys", 55.0), ("without_category", 75.0), ("books", 100.0), ("garden", 100.0)}


def test_pareto_top_categories(t):
    assert len(as_set(ops.pareto_top_categories(t))) == 4
    assert as_set(ops.pareto_top_categories(t, threshold=75)) == {("toys", 55.0), ("without_category", 75.0)}


def test_pareto_top_categories_keeps_all_below_the_threshold(t, spark):
    # The running total ends at 100, so 101 is never reached.
    assert as_set(ops.pareto_top_categories(t, threshold=101)) == as_set(ops.category_pareto(t))
    data = fixture_rows()
    data["order_items"] = [("o1", 1, "p1", "s1", None, Decimal("0.00"), Decimal("0.00"))]
    assert rows(ops.pareto_top_categories(fixture_tables(spark, data))) == [("toys", None)]
    data["order_items"] = [
        ("o1", 1, "p1", "s1", None, Decimal("10.00"), Decimal("0.00")),
        ("o1", 2, "p2", "s1", None, None, None),
    ]
    got = ops.pareto_top_categories(fixture_tables(spark, data), threshold=101)
    assert {r[0] for r in rows(got)} == {"toys", "books"}


def test_payment_method_mix(t):
    assert rows(ops.payment_method_mix(t)) == [
        ("credit_card", 4, 0.5),
        ("voucher", 3, 0.38),
        ("boleto", 1, 0.13),
    ]


def test_order_payment_lines_multiplies_repeated_payments(t):
    got = {(r[0], r[2], r[7]): r for r in rows(ops.order_payment_lines(t))}
    voucher = got[("o1", "voucher", Decimal("10.00"))]
    # Two identical vouchers times two item lines: four joined rows.
    assert voucher[3] == 4
    assert voucher[4] == Decimal("400.00") and voucher[6] == Decimal("440.00")
    assert ("o6", "boleto", Decimal("550.00")) not in got  # never approved


def test_price_histogram(t):
    assert rows(ops.price_histogram(t)) == [(30, 1), (45, 1), (50, 2), (220, 1), (550, 1), (600, 1)]


def test_price_band_distribution(t):
    got = rows(ops.price_band_distribution(t))
    assert [(r[0][0], r[1], r[2]) for r in got] == [
        ("1", 2, 0.29),
        ("2", 2, 0.29),
        ("5", 1, 0.14),
        ("8", 1, 0.14),
        ("9", 1, 0.14),
    ]


def test_price_summary(t):
    assert rows(ops.price_summary(t)) == [(221.43, 50.0)]


def test_customer_price_stats(t):
    assert as_set(ops.customer_price_stats(t)) == {
        ("c1", 135.0, 135.0),
        ("c2", 50.0, 50.0),
        ("c3", 315.0, 315.0),
        ("c4", 600.0, 600.0),
    }


def test_order_status_snapshot(t):
    assert as_set(ops.order_status_snapshot(t)) == {("shipped", 1, 1), ("canceled", 1, 1), ("processing", 1, 1)}


def test_open_order_ageing(t, spark):
    # Newest purchase: o7, 2018-10-02 10:00.  o5 reached the carrier on 2018-07-02 at midnight, 92 days
    # and 10 hours earlier.  o7 was approved after the newest purchase, so its wait starts at the purchase.
    want = {("shipped", 1, 92.0, 92), ("processing", 1, 0.0, 0)}
    assert as_set(ops.open_order_ageing(t)) == want
    data = fixture_rows()
    again = [(*o[:2], f" {o[2].upper()} ", *o[3:]) for o in data["shop_orders"] if o[2] == "delivered"]
    data["shop_orders"] += [o for o in data["shop_orders"] if o[0] == "o5"] + again
    assert as_set(ops.open_order_ageing(fixture_tables(spark, data))) == want


def test_order_totals_items_is_line_number_sum(t):
    got = {r[0]: r[1:] for r in rows(ops.order_totals(t))}
    assert got["o1"] == (3, 2, Decimal("200.00"), Decimal("20.00"), Decimal("220.00"))
    assert "o7" not in got


def test_enriched_order_items_keeps_every_line(t):
    got = rows(ops.enriched_order_items(t))
    assert len(got) == 8
    by_line = {(r[0], r[1]): r for r in got}
    assert by_line[("o4", 1)][7:10] == (None, None, "PR")
    assert by_line[("o4", 2)][7:10] == ("cat_x", None, "SP")
    assert by_line[("o6", 1)][9] is None


def test_null_money_drops_line_from_total_only(spark):
    data = fixture_rows()
    data["order_items"] = [("o9", 1, "p1", "s1", None, Decimal("10.00"), None),
                           ("o9", 2, "p1", "s1", None, Decimal("5.00"), Decimal("1.00"))]
    t = fixture_tables(spark, data)
    assert rows(ops.order_totals(t)) == [("o9", 3, 2, Decimal("15.00"), Decimal("1.00"), Decimal("6.00"))]


def test_zero_sales_total_gives_null_shares(spark):
    data = fixture_rows()
    data["order_items"] = [("o1", 1, "p1", "s1", None, Decimal("0.00"), Decimal("0.00"))]
    t = fixture_tables(spark, data)
    assert rows(ops.category_sales_share(t)) == [("toys", None)]
    assert rows(ops.category_sales_pct(t)) == [("toys", None)]


def test_three_equal_categories_sum_to_99_999(spark):
    data = fixture_rows()
    data["order_items"] = [
        ("o1", 1, "p1", "s1", None, Decimal("10.00"), Decimal("0.00")),
        ("o1", 2, "p2", "s1", None, Decimal("10.00"), Decimal("0.00")),
        ("o1", 3, "p3", "s1", None, Decimal("10.00"), Decimal("0.00")),
    ]
    t = fixture_tables(spark, data)
    assert {r[1] for r in rows(ops.category_pareto(t))} == {99.999}
