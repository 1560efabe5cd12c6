"""Incremental jobs over appended files: running counts, daily sales and the order totals upsert."""

from bazaarlens.streaming.counts import run_monthly_order_volume, run_order_status_counts
from bazaarlens.streaming.daily import run_daily_sales
from bazaarlens.streaming.upsert import batch_totals, order_totals_table, run_order_totals_upsert

__all__ = [
    "batch_totals",
    "order_totals_table",
    "run_daily_sales",
    "run_monthly_order_volume",
    "run_order_status_counts",
    "run_order_totals_upsert",
]
