"""The marketplace reports and their shared intermediate tables.

Every function takes a :class:`~bazaarlens.sources.MarketplaceTables` bundle
(plus report parameters) and returns a DataFrame.  Most are lazy; those whose plan
reads an intermediate table more than once store it when built.
"""

from bazaarlens.operators.backlog import order_backlog_by_day
from bazaarlens.operators.baskets import products_bought_together
from bazaarlens.operators.categories import (
    category_pareto,
    category_sales,
    category_sales_pct,
    category_sales_share,
    category_sales_share_by_year,
    enriched_order_items,
    order_product_totals,
    pareto_top_categories,
    product_categories,
)
from bazaarlens.operators.centres import distribution_centres
from bazaarlens.operators.cube import sales_change_drivers, sales_cube
from bazaarlens.operators.customers import customer_order_frequency, customer_segments
from bazaarlens.operators.distances import lane_distance_costs
from bazaarlens.operators.durations import stage_duration_curves
from bazaarlens.operators.forecasts import category_sales_forecast
from bazaarlens.operators.integrity import referential_integrity
from bazaarlens.operators.logistics import category_fulfillment, freight_by_weight, shipping_lanes
from bazaarlens.operators.payments import (
    order_payment_lines,
    payment_installments_mix,
    payment_method_mix,
    payment_reconciliation,
)
from bazaarlens.operators.pricing import (
    category_price_stats,
    customer_price_stats,
    customer_price_stats_approx,
    price_band_distribution,
    price_histogram,
    price_summary,
    price_summary_approx,
)
from bazaarlens.operators.products import pareto_top_products
from bazaarlens.operators.reviews import satisfaction_drivers
from bazaarlens.operators.risks import late_delivery_risk
from bazaarlens.operators.sales import (
    monthly_order_value,
    monthly_order_volume,
    open_order_ageing,
    order_status_by_month,
    repeat_customer_share,
    order_status_snapshot,
    order_totals,
    orders_with_totals,
    purchase_time_profile,
    quarterly_sales,
    quarterly_sales_growth,
    quarterly_sales_growth_all,
)
from bazaarlens.operators.sellers import seller_sales, seller_scorecard, top_sellers
from bazaarlens.operators.suppliers import key_sellers

__all__ = [
    "category_fulfillment",
    "category_pareto",
    "category_price_stats",
    "category_sales",
    "category_sales_forecast",
    "category_sales_pct",
    "category_sales_share",
    "category_sales_share_by_year",
    "customer_order_frequency",
    "customer_price_stats",
    "customer_price_stats_approx",
    "customer_segments",
    "distribution_centres",
    "enriched_order_items",
    "freight_by_weight",
    "key_sellers",
    "lane_distance_costs",
    "late_delivery_risk",
    "monthly_order_value",
    "monthly_order_volume",
    "open_order_ageing",
    "order_backlog_by_day",
    "order_payment_lines",
    "order_product_totals",
    "order_status_by_month",
    "order_status_snapshot",
    "order_totals",
    "orders_with_totals",
    "pareto_top_categories",
    "pareto_top_products",
    "payment_installments_mix",
    "payment_method_mix",
    "payment_reconciliation",
    "price_band_distribution",
    "price_histogram",
    "price_summary",
    "price_summary_approx",
    "product_categories",
    "products_bought_together",
    "purchase_time_profile",
    "quarterly_sales",
    "quarterly_sales_growth",
    "quarterly_sales_growth_all",
    "referential_integrity",
    "repeat_customer_share",
    "sales_change_drivers",
    "sales_cube",
    "satisfaction_drivers",
    "seller_sales",
    "seller_scorecard",
    "shipping_lanes",
    "stage_duration_curves",
    "top_sellers",
]
