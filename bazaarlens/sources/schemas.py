"""Declared schemas of the marketplace tables.

Ids and text are strings, times are wall-clock timestamps without a time
zone, money is DECIMAL(12,2) and counts and codes are INT.  Every column is
nullable: the raw extracts do not guarantee any of them.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

MONEY = "DECIMAL(12,2)"

# Table name -> Spark DDL of its declared columns, in stored order.
TABLE_DDL: dict[str, str] = {
    "shop_orders": (
        "order_id STRING, customer_id STRING, order_status STRING, "
        "order_purchase_timestamp TIMESTAMP_NTZ, order_approved_at TIMESTAMP_NTZ, "
        "order_delivered_carrier_date TIMESTAMP_NTZ, "
        "order_delivered_customer_date TIMESTAMP_NTZ, "
        "order_estimated_delivery_date TIMESTAMP_NTZ"
    ),
    "order_items": (
        "order_id STRING, order_item_id INT, product_id STRING, seller_id STRING, "
        f"shipping_limit_date TIMESTAMP_NTZ, price {MONEY}, freight_value {MONEY}"
    ),
    "order_payments": (
        "order_id STRING, payment_sequential INT, payment_type STRING, "
        f"payment_installments INT, payment_value {MONEY}"
    ),
    "products": (
        "product_id STRING, product_category_name STRING, product_name_length INT, "
        "product_description_length INT, product_photos_qty INT, product_weight_g INT"
    ),
    "category_names": "product_category_name STRING, product_category_name_english STRING",
    "customers": (
        "customer_id STRING, customer_zip_code_prefix INT, customer_city STRING, "
        "customer_state STRING"
    ),
    "sellers": (
        "seller_id STRING, seller_zip_code_prefix INT, seller_city STRING, seller_state STRING"
    ),
    "order_reviews": (
        "order_id STRING, review_score INT, review_creation_date TIMESTAMP_NTZ, "
        "review_answer_timestamp TIMESTAMP_NTZ"
    ),
    "zip_locations": "zip_code_prefix INT, latitude DOUBLE, longitude DOUBLE",
}

ALL_TABLE_NAMES: tuple[str, ...] = tuple(TABLE_DDL)

# The tables that the standard reports need; reviews and places are read by a few reports only.
TABLE_NAMES: tuple[str, ...] = ALL_TABLE_NAMES[:7]


def table_schema(name: str) -> StructType:
    """The declared schema of one table, every field nullable."""
    return StructType.fromDDL(TABLE_DDL[name])
