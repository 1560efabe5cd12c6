"""Distances between sellers and customers, from the places of their postal codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.numbers import plain_ratio
from bazaarlens.operators.fulfillment import DELIVERED, delivered_lines
from bazaarlens.operators.logistics import upper_state
from bazaarlens.sources.tables import MarketplaceTables

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Kilometres between two places given in degrees, on a sphere; NULL if a coordinate is missing."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    across = F.radians(F.col(lon_b) - F.col(lon_a))
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(across / 2), 2)
    return F.when(half.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0)))))


def _places(t: MarketplaceTables, side: str) -> DataFrame:
    return t.zip_locations.select(
        F.col("zip_code_prefix").alias(f"{side}_zip_code_prefix"),
        F.col("latitude").alias(f"{side}_latitude"),
        F.col("longitude").alias(f"{side}_longitude"),
    )


def lane_distance_costs(t: MarketplaceTables, status: str = DELIVERED) -> DataFrame:
    """Freight per kilometre and delivery time per distance, from seller state to customer state.

    Counts each distinct item line of a distinct delivered order.  Its distance is that
    between the places of its seller's and its customer's postal code; it has none if
    either is unknown.  Columns: ``seller_state`` and ``customer_state`` (trimmed, upper
    case, NULL if unknown); ``lines``; ``located_lines``, those with a distance;
    ``avg_distance_km``; ``freight_per_km``, summed freight over summed distance of
    located lines with a freight value; and ``days_per_1000_km``, summed whole days from
    purchase to delivery over summed distance of located lines with a delivery time.
    Ratios are NULL without such lines, and not rounded.

    The lines are summed per seller and customer, then per seller and customer's postal
    code, so the lookups see sums, and a seller with a tenth of all lines has no more
    rows there than there are postal codes.
    """
    sums = [F.sum(c).alias(c) for c in ("lines", "freight", "freight_lines", "days", "timed_lines")]
    per_pair = (
        delivered_lines(t, status)
        .groupBy("seller_id", "customer_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("freight_value").alias("freight"),
            F.count("freight_value").alias("freight_lines"),
            F.sum("total_lead_time").alias("days"),
            F.count("total_lead_time").alias("timed_lines"),
        )
    )
    to_code = ["customer_state", "customer_zip_code_prefix"]
    between_codes = ["seller_state", "seller_zip_code_prefix", *to_code]
    customers = t.customers.select("customer_id", "customer_zip_code_prefix", upper_state("customer_state"))
    sellers = t.sellers.select("seller_id", "seller_zip_code_prefix", upper_state("seller_state"))
    per_codes = (
        per_pair.join(customers, "customer_id", "left")
        .groupBy("seller_id", *to_code)
        .agg(*sums)
        .join(sellers, "seller_id", "left")
        .groupBy(*between_codes)
        .agg(*sums)
        .join(_places(t, "seller"), "seller_zip_code_prefix", "left")
        .join(_places(t, "customer"), "customer_zip_code_prefix", "left")
        .withColumn("km", great_circle_km("seller_latitude", "seller_longitude", "customer_latitude", "customer_longitude"))
    )
    located = F.col("km").isNotNull()
    per_lane = per_codes.groupBy("seller_state", "customer_state").agg(
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum(F.when(located, F.col("lines"))), F.lit(0)).alias("located_lines"),
        F.sum(F.col("lines") * F.col("km")).alias("km"),
        F.sum(F.when(located, F.col("freight"))).alias("freight"),
        F.sum(F.col("freight_lines") * F.col("km")).alias("freight_km"),
        F.sum(F.when(located, F.col("days"))).alias("days"),
        F.sum(F.col("timed_lines") * F.col("km")).alias("timed_km"),
    )
    return per_lane.select(
        "seller_state",
        "customer_state",
        "lines",
        "located_lines",
        F.when(F.col("km") > 0, plain_ratio("km", "located_lines")).alias("avg_distance_km"),
        plain_ratio("freight", "freight_km").alias("freight_per_km"),
        plain_ratio(F.col("days") * 1000, "timed_km").alias("days_per_1000_km"),
    )


# DuckDB statement stating the same result, over views named after the tables.
LANE_DISTANCE_COSTS_SQL = """
WITH orders AS (
  SELECT DISTINCT order_id, customer_id,
         CAST(date_part('day', order_delivered_customer_date - order_purchase_timestamp) AS BIGINT) AS days
  FROM shop_orders WHERE order_status = 'delivered'
), lines AS (
  SELECT DISTINCT order_id, order_item_id, seller_id, freight_value FROM order_items
), placed AS (
  SELECT upper(trim(s.seller_state)) AS seller_state, upper(trim(c.customer_state)) AS customer_state,
         l.freight_value, o.days,
         2 * 6371 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS km
  FROM lines l JOIN orders o USING (order_id)
  LEFT JOIN sellers s ON s.seller_id = l.seller_id
  LEFT JOIN customers c ON c.customer_id = o.customer_id
  LEFT JOIN zip_locations a ON a.zip_code_prefix = s.seller_zip_code_prefix
  LEFT JOIN zip_locations b ON b.zip_code_prefix = c.customer_zip_code_prefix
)
SELECT seller_state, customer_state, count(*) AS lines,
       count(*) FILTER (WHERE km IS NOT NULL) AS located_lines,
       CASE WHEN sum(km) <> 0 THEN avg(km) END AS avg_distance_km,
       CAST(sum(freight_value) FILTER (WHERE km IS NOT NULL) AS DOUBLE)
         / nullif(sum(km) FILTER (WHERE freight_value IS NOT NULL), 0) AS freight_per_km,
       1000 * CAST(sum(days) FILTER (WHERE km IS NOT NULL) AS DOUBLE)
         / nullif(sum(km) FILTER (WHERE days IS NOT NULL), 0) AS days_per_1000_km
FROM placed
GROUP BY 1, 2
"""
