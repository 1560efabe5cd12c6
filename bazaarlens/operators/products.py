"""The products that drive sales."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.numbers import line_total, plain_ratio
from bazaarlens.operators.categories import SALES, approved_lines
from bazaarlens.operators.running import running_totals
from bazaarlens.plans.storage import new_run_folder, write_table
from bazaarlens.sources.tables import MarketplaceTables


def pareto_top_products(t: MarketplaceTables, year: int = 2017, threshold: float = 80) -> DataFrame:
    """The leading products that make up ``threshold`` percent of the year's sales.

    Sales are those of the category reports: each line counts for every matching row
    of an order approved in ``year``.  Lines without a product count in total sales
    only.  Columns: ``product_id``, ``total_price``, ``sales_pct`` (0 to 100) and
    ``running_sum_pct``, the percentage of all products with at least this
    ``total_price``, so ties share a value.  A product is kept if those with more
    sales have less than ``threshold`` percent together.  Nothing is rounded.
    Largest sales first; no rows if total sales are 0.
    """
    per_product = write_table(
        approved_lines(t, year)
        .withColumn("line_total", line_total())
        .where(F.col("line_total").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("line_total").cast(SALES).alias("total_price")),
        new_run_folder(t.order_items.sparkSession, "product-sales"),
    )
    products = per_product.where(F.col("product_id").isNotNull())
    all_sales = per_product.agg(F.sum("total_price")).scalar()
    largest_first = products.select((-F.col("total_price")).alias("place"), "total_price")
    leading = (
        running_totals(largest_first, "place", "total_price")
        .withColumn("all_sales", all_sales)
        .where((F.col("all_sales") != 0) & (F.col("before") * 100 < F.col("all_sales") * F.lit(Decimal(str(threshold)))))
        .select(
            (-F.col("place")).cast(SALES).alias("total_price"),
            (F.col("before") + F.col("own")).alias("running_sum"),
            "all_sales",
        )
    )
    return (
        products.join(leading, "total_price")
        .select(
            "product_id",
            "total_price",
            plain_ratio(F.col("total_price") * 100, "all_sales").alias("sales_pct"),
            plain_ratio(F.col("running_sum") * 100, "all_sales").alias("running_sum_pct"),
        )
        .orderBy(F.col("total_price").desc())
    )


# DuckDB statement stating the same result, over views named after the tables.
PARETO_TOP_PRODUCTS_SQL = """
WITH sales AS (
  SELECT i.product_id, CAST(sum(i.price + i.freight_value) AS DECIMAL(33,2)) AS total_price
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  WHERE o.order_approved_at >= TIMESTAMP '2017-01-01' AND o.order_approved_at < TIMESTAMP '2018-01-01'
    AND i.price + i.freight_value IS NOT NULL
  GROUP BY i.product_id
), ranked AS (
  SELECT product_id, total_price, (SELECT sum(total_price) FROM sales) AS all_sales,
         sum(total_price) OVER (ORDER BY total_price DESC) AS running_sum,
         sum(total_price) OVER (PARTITION BY total_price) AS ties
  FROM sales WHERE product_id IS NOT NULL
)
SELECT product_id, total_price, CAST(100 * total_price AS DOUBLE) / CAST(all_sales AS DOUBLE) AS sales_pct,
       CAST(100 * running_sum AS DOUBLE) / CAST(all_sales AS DOUBLE) AS running_sum_pct
FROM ranked
WHERE all_sales <> 0 AND 100 * (running_sum - ties) < 80 * all_sales
ORDER BY total_price DESC
"""
