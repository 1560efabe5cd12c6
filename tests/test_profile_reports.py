"""Customer order frequency, freight by weight, the purchase time profile,
payment reconciliation and referential integrity on the hand-built fixture,
worked out by hand.

As in the other reports that remove copies, the fixture gets one copied
order row (o1) and one copied item line (o4, line 1), which must not change
any figure.
"""

import datetime as dt
from decimal import Decimal

import pytest

from bazaarlens import operators as ops
from bazaarlens.operators.logistics import weight_band_labels
from tests.fixture import ORDERS, fixture_rows, fixture_tables

# Made-up product weights in grams; p3 has none.
WEIGHTS = {"p1": 300, "p2": 100, "p3": None, "p4": 25000, "p5": 250}


@pytest.fixture(scope="module")
def t(spark):
    rows = fixture_rows()
    rows["shop_orders"].append(rows["shop_orders"][0])
    rows["order_items"].append(next(r for r in rows["order_items"] if r[:2] == ("o4", 1)))
    rows["products"] = [(p[0], p[1], p[2], p[3], p[4], WEIGHTS[p[0]]) for p in rows["products"]]
    return fixture_tables(spark, rows)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_customer_order_frequency(t):
    # Approved orders: c1 o1, o2; c2 o3; c3 o4 (o6 never approved); c4 o5; c9 o7.
    assert rows(ops.customer_order_frequency(t)) == [(1, 4, 0.8, 0.6667), (2, 1, 0.2, 0.3333)]


def test_freight_by_weight(t):
    # 0-249 g: o2 and o6 lines of p2; 250-499 g: both o1 lines and o5 (p1),
    # o4 line 2 (p5, exactly 250 g); 20000 g and over: o4 line 1 (p4);
    # no weight: o3 (p3).  15.00 / 600.00 = 0.025 rounds up to 0.03.
    assert rows(ops.freight_by_weight(t)) == [
        ("1. 0-249 g", 0, 2, 7.5, 292.5, 0.03),
        ("2. 250-499 g", 250, 4, 11.25, 201.25, 0.05),
        ("8. 20000 g and over", 20000, 1, 9.99, 40.0, 0.2),
        (None, None, 1, 10.0, 40.0, 0.2),
    ]


def test_weight_band_labels():
    assert weight_band_labels((100, 1000)) == ["1. 0-99 g", "2. 100-999 g", "3. 1000 g and over"]
    with pytest.raises(ValueError):
        ops.freight_by_weight(None, edges=(500, 500))


def test_purchase_time_profile(t):
    expected = {}
    for order in ORDERS:
        ts = dt.datetime.fromisoformat(order[3])
        expected[(ts.isoweekday(), ts.strftime("%A"), ts.hour)] = 1
    got = rows(ops.purchase_time_profile(t))
    assert [r[:4] for r in got] == [(*k, n) for k, n in sorted(expected.items())]
    assert all(r[4] == 0.1429 for r in got)


def test_payment_reconciliation(spark):
    # Made-up payment changes: o2 pays 5.00 short, o3 pays 0.01 short (within
    # the tolerance), o6 pays 10.00 over, o5 pays nothing, o7 pays without
    # item lines, and o1's first voucher is stored twice.
    data = fixture_rows()
    payments = [p for p in data["order_payments"] if p[0] not in ("o2", "o3", "o5", "o6")]
    payments.append(next(p for p in payments if p[:2] == ("o1", 2)))
    payments += [
        ("o2", 1, "boleto", 1, Decimal("45.00")),
        ("o3", 1, "credit_card", 1, Decimal("49.99")),
        ("o6", 1, "boleto", 1, Decimal("560.00")),
        ("o7", 1, "voucher", 1, Decimal("30.00")),
    ]
    data["order_payments"] = payments
    got = rows(ops.payment_reconciliation(fixture_tables(spark, data)))
    assert got == [
        ("matched", 3, 0.4286, Decimal("350.00"), Decimal("349.99")),
        ("underpaid", 1, 0.1429, Decimal("50.00"), Decimal("45.00")),
        ("overpaid", 1, 0.1429, Decimal("550.00"), Decimal("560.00")),
        ("unpaid", 1, 0.1429, Decimal("600.00"), None),
        ("unbilled", 1, 0.1429, None, Decimal("30.00")),
    ]
    strict = rows(ops.payment_reconciliation(fixture_tables(spark, data), tolerance="0"))
    assert [(r[0], r[1]) for r in strict][:2] == [("matched", 2), ("underpaid", 2)]


def test_referential_integrity(spark):
    # c9 is not in customers, s9 not in sellers, cat_x not in category_names
    # and p4 has no category; every order, product and payment key is known.
    got = rows(ops.referential_integrity(fixture_tables(spark)))
    assert got == [
        ("shop_orders", "customer_id", "customers", 7, 1, 0.1429, 0),
        ("order_items", "order_id", "shop_orders", 8, 0, 0.0, 0),
        ("order_items", "product_id", "products", 8, 0, 0.0, 0),
        ("order_items", "seller_id", "sellers", 8, 1, 0.125, 0),
        ("order_payments", "order_id", "shop_orders", 10, 0, 0.0, 0),
        ("products", "product_category_name", "category_names", 4, 1, 0.25, 1),
    ]
