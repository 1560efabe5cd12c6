"""Payment lines and the payment mix.

A payment counts when it has a type and its order has an approved
shop_orders row.  The mix counts distinct (order, type, value, installments)
quadruples, so identical vouchers on one order count once and vouchers of
different value count apart.

Payments are partitioned by order_id before the quadruples are made
distinct, so the distinct and the join with the approved orders on order_id
share one shuffle of the payments.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.numbers import line_total, share_of_total
from bazaarlens.sources.tables import MarketplaceTables

PAYMENT_KEY = ("order_id", "payment_type", "payment_value", "payment_installments")


def _typed_payments(t: MarketplaceTables) -> DataFrame:
    return t.order_payments.where(F.col("payment_type").isNotNull())


def _approved_orders(t: MarketplaceTables) -> DataFrame:
    return t.shop_orders.where(F.col("order_approved_at").isNotNull())


def order_payment_lines(t: MarketplaceTables) -> DataFrame:
    """Approved orders x item lines x typed payments, grouped per order and payment.

    The defining join multiplies each order's item lines by its payments and
    by repeated order rows.  Rather than build that product, each side is
    summed per order first and the sums are scaled by the other sides'
    multiplicities, which gives the same groups and values:

    * ``orders``: joined rows that have an item line
      (order rows x payments x lines), 0 for an order without lines;
    * ``price``, ``freight_value``, ``total_price``: the order's item sums
      times order rows x payments, NULL when there is nothing to add.

    These money columns repeat an order's items per payment and are not revenue.
    """
    # Payments and order rows are partitioned by order_id before they are
    # counted per payment or per order row; the joins on order_id then reuse
    # that partitioning, so each side is shuffled once.
    payments = (
        _typed_payments(t)
        .repartition("order_id")
        .groupBy(*PAYMENT_KEY)
        .agg(F.count(F.lit(1)).alias("payment_rows"))
    )
    orders = (
        _approved_orders(t)
        .repartition("order_id")
        .groupBy("order_id", "order_approved_at")
        .agg(F.count(F.lit(1)).alias("order_rows"))
    )
    items = t.order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").alias("item_price"),
        F.sum("freight_value").alias("item_freight"),
        F.sum(line_total()).alias("item_total"),
    )
    joined = orders.join(payments, "order_id", "inner").join(items, "order_id", "left")
    copies = F.col("order_rows") * F.col("payment_rows")
    return joined.select(
        "order_id",
        "order_approved_at",
        "payment_type",
        (copies * F.coalesce("lines", F.lit(0))).cast("bigint").alias("orders"),
        (F.col("item_price") * copies).cast("decimal(22,2)").alias("price"),
        (F.col("item_freight") * copies).cast("decimal(22,2)").alias("freight_value"),
        (F.col("item_total") * copies).cast("decimal(23,2)").alias("total_price"),
        "payment_value",
        "payment_installments",
    )


def payment_method_mix(t: MarketplaceTables) -> DataFrame:
    """Purchases per payment type over approved orders, with each type's fraction; most used first."""
    approved_ids = _approved_orders(t).select("order_id")
    purchases = (
        _typed_payments(t)
        .select(*PAYMENT_KEY)
        .repartition("order_id")
        .distinct()
        .join(approved_ids, "order_id", "left_semi")
        .groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    return purchases.select(
        "payment_type",
        "purchases",
        share_of_total("purchases", "sum(purchases) OVER ()", 2).alias("payment_type_pct"),
    ).orderBy(F.col("purchases").desc(), "payment_type")


def payment_installments_mix(t: MarketplaceTables) -> DataFrame:
    """Per payment type and installment count: purchases and their fraction within the type.

    Purchases are counted as in :func:`payment_method_mix`: distinct
    (order, type, value, installments) over typed payments of approved
    orders.  ``installments_pct`` is the fraction of the type's purchases,
    2 decimals.  Ordered by type, then installments.
    """
    approved_ids = _approved_orders(t).select("order_id")
    purchases = (
        _typed_payments(t)
        .select(*PAYMENT_KEY)
        .repartition("order_id")
        .distinct()
        .join(approved_ids, "order_id", "left_semi")
        .groupBy("payment_type", "payment_installments")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    return purchases.select(
        "payment_type",
        "payment_installments",
        "purchases",
        share_of_total("purchases", "sum(purchases) OVER (PARTITION BY payment_type)", 2).alias(
            "installments_pct"
        ),
    ).orderBy("payment_type", "payment_installments")


# Reconciliation classes, in report order.
RECONCILIATION_CLASSES = ("matched", "underpaid", "overpaid", "unpaid", "unbilled")


def payment_reconciliation(t: MarketplaceTables, tolerance: str | Decimal = "0.01") -> DataFrame:
    """Orders grouped by how their payments compare with their item lines.

    Every distinct order_id of shop_orders counts once; lines and payments
    of orders missing from shop_orders are left out, and copies of a line
    or a payment count once.  Per order, ``billed`` is ``price +
    freight_value`` summed over its lines that have both and ``paid`` is
    its summed ``payment_value``.  An order is ``unpaid`` without payments,
    ``unbilled`` with payments but no priced line, ``matched`` when the two
    differ by at most ``tolerance``, and otherwise ``underpaid`` or
    ``overpaid``.  Per class: ``orders``, ``orders_pct`` (fraction of all
    orders, 4 decimals), and the summed ``billed`` and ``paid``.  Classes
    without orders are absent.

    The three sides are each partitioned by order_id once (removing copies
    runs on that partitioning) and then joined on it, so the joins move no
    further data.
    """
    tol = Decimal(str(tolerance))
    if tol < 0:
        raise ValueError("tolerance must not be negative")
    # A distinct on order_id alone is already partitioned by it.
    orders = t.shop_orders.select("order_id").distinct()
    billed = (
        t.order_items.select("order_id", "order_item_id", "price", "freight_value")
        .repartition("order_id")
        .distinct()
        .groupBy("order_id")
        .agg(F.sum(line_total()).alias("billed"))
    )
    paid = (
        t.order_payments.select("order_id", "payment_sequential", "payment_value")
        .repartition("order_id")
        .distinct()
        .groupBy("order_id")
        .agg(F.sum("payment_value").alias("paid"))
    )
    gap = F.col("paid") - F.col("billed")
    kind = (
        F.when(F.col("paid").isNull(), "unpaid")
        .when(F.col("billed").isNull(), "unbilled")
        .when(F.abs(gap) <= F.lit(tol), "matched")
        .when(gap < 0, "underpaid")
        .otherwise("overpaid")
    )
    per_class = (
        orders.join(billed, "order_id", "left")
        .join(paid, "order_id", "left")
        .groupBy(kind.alias("reconciliation"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("billed").cast("decimal(33,2)").alias("billed"),
            F.sum("paid").cast("decimal(33,2)").alias("paid"),
        )
    )
    rank = F.array_position(F.array(*[F.lit(c) for c in RECONCILIATION_CLASSES]), F.col("reconciliation"))
    return per_class.select(
        "reconciliation",
        "orders",
        share_of_total("orders", "sum(orders) OVER ()", 4).alias("orders_pct"),
        "billed",
        "paid",
    ).orderBy(rank)


# DuckDB statements stating the same results, over views named after the tables.
# The oracle builds the three-way join literally.

PAYMENT_METHOD_MIX_SQL = """
WITH bought AS (
  SELECT DISTINCT p.order_id, p.payment_type, p.payment_value, p.payment_installments
  FROM order_payments p
  WHERE p.payment_type IS NOT NULL
    AND p.order_id IN (SELECT order_id FROM shop_orders WHERE order_approved_at IS NOT NULL)
), per_type AS (
  SELECT payment_type, count(*) AS purchases FROM bought GROUP BY 1
), whole AS (
  SELECT payment_type, purchases, CAST(purchases AS HUGEINT) AS n,
         CAST(sum(purchases) OVER () AS HUGEINT) AS d
  FROM per_type
)
SELECT payment_type, purchases,
       CASE WHEN d <> 0 THEN ((200 * n + d) // (2 * d)) / 100.0 END AS payment_type_pct
FROM whole
ORDER BY purchases DESC, payment_type
"""

PAYMENT_INSTALLMENTS_MIX_SQL = """
WITH bought AS (
  SELECT DISTINCT p.order_id, p.payment_type, p.payment_value, p.payment_installments
  FROM order_payments p
  WHERE p.payment_type IS NOT NULL
    AND p.order_id IN (SELECT order_id FROM shop_orders WHERE order_approved_at IS NOT NULL)
), per_count AS (
  SELECT payment_type, payment_installments, count(*) AS purchases FROM bought GROUP BY 1, 2
), whole AS (
  SELECT *, CAST(purchases AS HUGEINT) AS n,
         CAST(sum(purchases) OVER (PARTITION BY payment_type) AS HUGEINT) AS d
  FROM per_count
)
SELECT payment_type, payment_installments, purchases,
       CASE WHEN d <> 0 THEN ((200 * n + d) // (2 * d)) / 100.0 END AS installments_pct
FROM whole
ORDER BY payment_type, payment_installments
"""

PAYMENT_RECONCILIATION_SQL = """
WITH orders AS (
  SELECT DISTINCT order_id FROM shop_orders
), billed AS (
  SELECT order_id, sum(price + freight_value) AS billed
  FROM (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM order_items)
  GROUP BY order_id
), paid AS (
  SELECT order_id, sum(payment_value) AS paid
  FROM (SELECT DISTINCT order_id, payment_sequential, payment_value FROM order_payments)
  GROUP BY order_id
), classed AS (
  SELECT CASE WHEN p.paid IS NULL THEN 'unpaid'
              WHEN b.billed IS NULL THEN 'unbilled'
              WHEN abs(p.paid - b.billed) <= 0.01 THEN 'matched'
              WHEN p.paid < b.billed THEN 'underpaid'
              ELSE 'overpaid' END AS reconciliation,
         b.billed, p.paid
  FROM orders o LEFT JOIN billed b ON o.order_id = b.order_id
  LEFT JOIN paid p ON o.order_id = p.order_id
), per_class AS (
  SELECT reconciliation, count(*) AS orders,
         CAST(sum(billed) AS DECIMAL(33,2)) AS billed, CAST(sum(paid) AS DECIMAL(33,2)) AS paid
  FROM classed GROUP BY reconciliation
)
SELECT reconciliation, orders,
       ((20000 * CAST(orders AS HUGEINT) + sum(orders) OVER ()) // (2 * CAST(sum(orders) OVER () AS HUGEINT))) / 10000.0
         AS orders_pct,
       billed, paid
FROM per_class
ORDER BY list_position(['matched', 'underpaid', 'overpaid', 'unpaid', 'unbilled'], reconciliation)
"""
