"""Shipping lanes, category fulfillment, monthly delivery performance,
monthly order value, top sellers and category price statistics on the
hand-built fixture, worked out by hand.

The fixture gets one copied order row (o1) and one copied item line (o4,
line 1); these reports count each order and each line once, so the copies
must not change any figure.
"""

import datetime as dt
from decimal import Decimal

import pytest

from bazaarlens import operators as ops
from tests.fixture import fixture_rows, fixture_tables


@pytest.fixture(scope="module")
def t(spark):
    rows = fixture_rows()
    rows["shop_orders"].append(rows["shop_orders"][0])
    rows["order_items"].append(next(r for r in rows["order_items"] if r[:2] == ("o4", 1)))
    return fixture_tables(spark, rows)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_shipping_lanes(t):
    # Delivered lines: o1 (2 lines, 9 days, on time), o2 (15 days, late),
    # o3 (no delivery time, late), o4 (2 lines to RJ, 6 days, on time).
    assert rows(ops.shipping_lanes(t)) == [
        ("SP", "SP", 3, 10.0, 0.11, 9.0, 0.33),
        ("PR", "RJ", 1, 9.99, 0.2, 6.0, 0.0),
        ("RJ", "SP", 1, 5.0, 0.1, 15.0, 1.0),
        ("SP", "RJ", 1, 5.01, 0.17, 6.0, 0.0),
    ]


def test_shipping_lanes_compare_states_in_upper_case(spark):
    data = fixture_rows()
    data["customers"] = [(c, z, city, s.lower() + " ") for c, z, city, s in data["customers"]]
    lanes = rows(ops.shipping_lanes(fixture_tables(spark, data)))
    assert [(r[0], r[1]) for r in lanes] == [("SP", "SP"), ("PR", "RJ"), ("RJ", "SP"), ("SP", "RJ")]


def test_category_fulfillment(t):
    # p4 has no category and cat_x no translation: both in the NULL category.
    assert rows(ops.category_fulfillment(t)) == [
        ("toys", 2, 10.0, 0.09, 9.0, 0.0),
        (None, 2, 7.5, 0.19, 6.0, 0.0),
        ("books", 1, 5.0, 0.1, 15.0, 1.0),
        ("garden", 1, 10.0, 0.2, None, 1.0),
    ]


def test_monthly_order_value(t):
    # o6 was never approved and o7 has no lines.
    d = dt.date.fromisoformat
    assert rows(ops.monthly_order_value(t)) == [
        (d("2016-12-01"), 1, 2, Decimal("220.00"), 220.0, 2.0),
        (d("2017-02-01"), 1, 1, Decimal("50.00"), 50.0, 1.0),
        (d("2017-05-01"), 1, 1, Decimal("50.00"), 50.0, 1.0),
        (d("2017-11-01"), 1, 2, Decimal("80.00"), 80.0, 2.0),
        (d("2018-07-01"), 1, 1, Decimal("600.00"), 600.0, 1.0),
    ]


def test_top_sellers(t):
    # Approved sales: s1 845.00 over o1, o3, o4, o5; s2 45.00; s3 40.00;
    # s9 sold only on the canceled, never approved o6.  Total 930.00.
    assert rows(ops.top_sellers(t, n=2)) == [
        ("s1", "SP", 4, 5, Decimal("845.00"), 0.9086),
        ("s2", "RJ", 1, 1, Decimal("45.00"), 0.0484),
    ]
    assert [r[0] for r in rows(ops.top_sellers(t))] == ["s1", "s2", "s3"]


def test_top_sellers_rejects_a_bad_count(t):
    with pytest.raises(ValueError):
        ops.top_sellers(t, n=0)


def test_category_price_stats(t):
    # toys: 100, 100, 580; books: 45, 540; p4 (no category) 40 and p5
    # (untranslated) 25 form without_category; garden: 40.  The copy of o4's
    # first line counts once.
    assert rows(ops.category_price_stats(t)) == [
        ("toys", 3, 260.0, 100.0),
        ("books", 2, 292.5, 292.5),
        ("without_category", 2, 32.5, 32.5),
        ("garden", 1, 40.0, 40.0),
    ]


def test_enriched_items_keep_seller_state_without_a_product(spark):
    # A made-up line with no product still finds its seller's state; its
    # category stays NULL.  Every input line appears exactly once.
    data = fixture_rows()
    data["order_items"].append(("o7", 1, None, "s2", None, Decimal("10.00"), Decimal("1.00")))
    got = ops.enriched_order_items(fixture_tables(spark, data)).collect()
    assert len(got) == len(data["order_items"])
    line = next(r for r in got if r["order_id"] == "o7")
    assert (line["seller_state"], line["product_category_name"], line["line_total"]) == ("RJ", None, Decimal("11.00"))
    p1 = next(r for r in got if r["order_id"] == "o5")
    assert (p1["seller_state"], p1["product_category_name_english"]) == ("SP", "toys")
