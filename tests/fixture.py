"""A seven-order marketplace built by hand, small enough to work every report out on paper.

All ids, states and amounts are made up for the tests.  Edge cases it holds:
an approval 2 hours after a purchase at 23:00 the day before (0 days), a
carrier hand-over before approval (negative days), a delivered order with no
delivery time (late, NULL days), two identical vouchers on one order, a
product without category, an untranslated category, a customer unknown to
customers, a seller unknown to sellers, and an order without item lines.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from bazaarlens.sources.schemas import table_schema
from bazaarlens.sources.tables import tables_from_frames


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def money(text):
    return None if text is None else Decimal(text)


ORDERS = [
    ("o1", "c1", "delivered", "2016-12-31 23:00", "2017-01-01 01:00", "2017-01-03 12:00", "2017-01-10 18:00", "2017-01-10 00:00"),
    ("o2", "c1", "delivered", "2017-02-10 10:00", "2017-02-13 10:00", "2017-02-11 22:00", "2017-02-25 12:00", "2017-02-20 00:00"),
    ("o3", "c2", "delivered", "2017-05-05 08:00", "2017-05-05 09:00", "2017-05-07 09:00", None, "2017-05-20 00:00"),
    ("o4", "c3", "delivered", "2017-11-20 12:00", "2017-11-21 12:00", "2017-11-23 00:00", "2017-11-27 06:00", "2017-12-05 00:00"),
    ("o5", "c4", "shipped", "2018-07-01 00:00", "2018-07-01 02:00", "2018-07-02 00:00", None, "2018-07-15 00:00"),
    ("o6", "c3", "canceled", "2018-09-15 09:00", None, None, None, "2018-09-30 00:00"),
    ("o7", "c9", "processing", "2018-10-02 10:00", "2018-10-02 11:00", None, None, "2018-10-20 00:00"),
]
ITEMS = [
    ("o1", 1, "p1", "s1", "100.00", "10.00"),
    ("o1", 2, "p1", "s1", "100.00", "10.00"),
    ("o2", 1, "p2", "s2", "45.00", "5.00"),
    ("o3", 1, "p3", "s1", "40.00", "10.00"),
    ("o4", 1, "p4", "s3", "40.00", "9.99"),
    ("o4", 2, "p5", "s1", "25.00", "5.01"),
    ("o5", 1, "p1", "s1", "580.00", "20.00"),
    ("o6", 1, "p2", "s9", "540.00", "10.00"),
]
PAYMENTS = [
    ("o1", 1, "credit_card", 2, "200.00"),
    ("o1", 2, "voucher", 1, "10.00"),
    ("o1", 3, "voucher", 1, "10.00"),
    ("o2", 1, "boleto", 1, "50.00"),
    ("o3", 1, "credit_card", 1, "50.00"),
    ("o4", 1, "credit_card", 1, "80.00"),
    ("o5", 1, "credit_card", 6, "500.00"),
    ("o5", 2, "voucher", 1, "60.00"),
    ("o5", 3, "voucher", 1, "40.00"),
    ("o6", 1, "boleto", 1, "550.00"),
]
PRODUCTS = [("p1", "cat_a"), ("p2", "cat_b"), ("p3", "cat_c"), ("p4", None), ("p5", "cat_x")]
CATEGORY_NAMES = [("cat_a", "toys"), ("cat_b", "books"), ("cat_c", "garden")]
CUSTOMERS = [("c1", "SP"), ("c2", "SP"), ("c3", "RJ"), ("c4", "TO")]
SELLERS = [("s1", "SP"), ("s2", "RJ"), ("s3", "PR")]
REVIEWS = [
    ("o1", 5, "2017-01-11", "2017-01-12 08:00"),
    ("o2", 1, "2017-02-26", None),
    ("o2", 3, "2017-03-05", "2017-03-06 09:00"),
    ("o4", 5, "2017-11-28", "2017-11-28 10:00"),
    ("o6", 2, "2018-09-20", None),
]


def fixture_rows() -> dict[str, list[tuple]]:
    return {
        "shop_orders": [(o[0], o[1], o[2], *[ts(x) for x in o[3:]]) for o in ORDERS],
        "order_items": [(i[0], i[1], i[2], i[3], None, money(i[4]), money(i[5])) for i in ITEMS],
        "order_payments": [(p[0], p[1], p[2], p[3], money(p[4])) for p in PAYMENTS],
        "products": [(p[0], p[1], None, None, None, None) for p in PRODUCTS],
        "category_names": list(CATEGORY_NAMES),
        "customers": [(c[0], 1000, "city", c[1]) for c in CUSTOMERS],
        "sellers": [(s[0], 2000, "city", s[1]) for s in SELLERS],
        "order_reviews": [(r[0], r[1], ts(r[2]), ts(r[3])) for r in REVIEWS],
        "zip_locations": [(1000, 0.0, 0.0), (2000, 0.0, 90.0), (3000, None, None)],
    }


def fixture_tables(spark, rows: dict[str, list[tuple]] | None = None):
    rows = fixture_rows() if rows is None else rows
    return tables_from_frames(
        {name: spark.createDataFrame(data, table_schema(name)) for name, data in rows.items()}
    )
