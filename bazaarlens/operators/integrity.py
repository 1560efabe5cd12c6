"""Referential integrity of the raw tables.

Child rows are first counted per key value, a partial aggregate that
collapses a hot key (a customer with hundreds of orders, a seller with a
tenth of all lines) map-side.  Only those counts meet the parent's distinct
keys, so each check is one join of two key sets, never of raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.numbers import share_of_total
from bazaarlens.sources.tables import MarketplaceTables

# Key relationships checked: (child table, child column, parent table, parent column).
RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("products", "product_category_name", "category_names", "product_category_name"),
)


def _check(t: MarketplaceTables, child: str, column: str, parent: str, parent_column: str) -> DataFrame:
    per_key = t.table(child).groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("c"))
    known = t.table(parent).select(F.col(parent_column).alias("key")).distinct().withColumn(
        "found", F.lit(True)
    )
    has_key = F.col("key").isNotNull()
    return per_key.join(known, "key", "left").agg(
        F.lit(child).alias("child_table"),
        F.lit(column).alias("child_column"),
        F.lit(parent).alias("parent_table"),
        F.coalesce(F.sum(F.when(has_key, F.col("c"))), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(has_key & F.col("found").isNull(), F.col("c"))), F.lit(0))
        .cast("bigint")
        .alias("missing"),
        F.coalesce(F.sum(F.when(~has_key, F.col("c"))), F.lit(0)).cast("bigint").alias("null_keys"),
    )


def referential_integrity(t: MarketplaceTables) -> DataFrame:
    """Per key relationship: child rows whose key finds no parent row.

    Columns: ``child_table``, ``child_column``, ``parent_table``, ``rows``
    (stored child rows with a non-NULL key, copies each time), ``missing``
    (those whose key matches no parent key exactly; case and spaces count),
    ``missing_pct`` (their fraction of ``rows``, 4 decimals) and
    ``null_keys`` (child rows with a NULL key, never matched).  One row per
    relationship, in the order of :data:`RELATIONSHIPS`.
    """
    checks = [
        _check(t, *relationship).withColumn("position", F.lit(i))
        for i, relationship in enumerate(RELATIONSHIPS)
    ]
    return (
        reduce(DataFrame.unionByName, checks)
        .select(
            "child_table",
            "child_column",
            "parent_table",
            "rows",
            "missing",
            share_of_total("missing", "rows", 4).alias("missing_pct"),
            "null_keys",
            "position",
        )
        .orderBy("position")
        .drop("position")
    )


# DuckDB statement stating the same result, over views named after the tables.
REFERENTIAL_INTEGRITY_SQL = """
WITH checks AS (
  SELECT 1 AS position, 'shop_orders' AS child_table, 'customer_id' AS child_column, 'customers' AS parent_table,
         count(c.customer_id) AS rows,
         count(c.customer_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)) AS missing,
         count(*) FILTER (WHERE c.customer_id IS NULL) AS null_keys
  FROM shop_orders c
  UNION ALL
  SELECT 2, 'order_items', 'order_id', 'shop_orders', count(c.order_id),
         count(c.order_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)),
         count(*) FILTER (WHERE c.order_id IS NULL)
  FROM order_items c
  UNION ALL
  SELECT 3, 'order_items', 'product_id', 'products', count(c.product_id),
         count(c.product_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)),
         count(*) FILTER (WHERE c.product_id IS NULL)
  FROM order_items c
  UNION ALL
  SELECT 4, 'order_items', 'seller_id', 'sellers', count(c.seller_id),
         count(c.seller_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id)),
         count(*) FILTER (WHERE c.seller_id IS NULL)
  FROM order_items c
  UNION ALL
  SELECT 5, 'order_payments', 'order_id', 'shop_orders', count(c.order_id),
         count(c.order_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)),
         count(*) FILTER (WHERE c.order_id IS NULL)
  FROM order_payments c
  UNION ALL
  SELECT 6, 'products', 'product_category_name', 'category_names', count(c.product_category_name),
         count(c.product_category_name) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM category_names p WHERE p.product_category_name = c.product_category_name)),
         count(*) FILTER (WHERE c.product_category_name IS NULL)
  FROM products c
)
SELECT child_table, child_column, parent_table, rows, missing,
       CASE WHEN rows > 0 THEN ((20000 * CAST(missing AS HUGEINT) + rows) // (2 * CAST(rows AS HUGEINT))) / 10000.0 END
         AS missing_pct,
       null_keys
FROM checks
ORDER BY position
"""
