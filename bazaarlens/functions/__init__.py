"""Column expressions shared by the reports."""

from bazaarlens.functions.dates import (
    calendar_year,
    elapsed_days,
    in_range,
    month_start,
    on_or_before_date,
    quarter_start,
)
from bazaarlens.functions.numbers import (
    PRICE_BAND_EDGES,
    PRICE_BAND_LABELS,
    bin_lower_edge,
    cents,
    line_total,
    money_share,
    plain_ratio,
    price_band,
    rounded_ratio,
    rounded_ratio_units,
    share_of_total,
)

__all__ = [
    "PRICE_BAND_EDGES",
    "PRICE_BAND_LABELS",
    "bin_lower_edge",
    "calendar_year",
    "cents",
    "elapsed_days",
    "in_range",
    "line_total",
    "money_share",
    "month_start",
    "on_or_before_date",
    "plain_ratio",
    "price_band",
    "quarter_start",
    "rounded_ratio",
    "rounded_ratio_units",
    "share_of_total",
]
