"""Monthly sales forecasts, one small model per product category.

A category's sales a day follow a level and a trend that fades, both smoothed
exponentially, times an index of the calendar month.  How fast they adapt, how soon the
trend fades and whether to use the index is chosen for each category by forecasting its
own past: the last months before the cutoff are held out, several times.

Spark sums the lines; a model sees one number per month of one category.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.dates import add_months, as_date, month_start, ntz_literal
from bazaarlens.functions.numbers import line_total
from bazaarlens.operators.categories import WITHOUT_CATEGORY, product_categories
from bazaarlens.plans.storage import new_run_folder, write_table
from bazaarlens.sources.tables import MarketplaceTables

#: Settings that each category chooses from: the weight of the newest month in the
#: level and in the trend, what is left of the trend after a month, and the seasons' weight.
SETTINGS = tuple(product((0.2, 0.4, 0.7), (0.05, 0.2), (0.0, 0.8, 0.95), (0.0, 1.0)))

#: How many times the end of the history is held out, each a month earlier.
HELD_OUT = 4


def _seasons(sales: np.ndarray, month: np.ndarray) -> np.ndarray:
    """How much each calendar month lies above a smooth trend, drawn towards 1 where it was seen seldom."""
    if len(sales) < 12:
        return np.ones(12)
    at = np.linspace(-1, 1, len(sales))
    trend = np.polynomial.Polynomial.fit(at, sales, 2)(at)
    ratio = sales / np.maximum(trend, sales.mean() / 10 + 1e-9)
    seen = np.bincount(month, minlength=12)
    return (np.bincount(month, ratio, minlength=12) + 2) / (seen + 2)


def _smooth(sales: np.ndarray, level_weight: float, trend_weight: float, kept_trend: float, ahead: int) -> np.ndarray:
    level, trend = sales[:3].mean(), 0.0
    for value in sales:
        expected = level + kept_trend * trend
        new = level_weight * value + (1 - level_weight) * expected
        trend = trend_weight * (new - level) + (1 - trend_weight) * kept_trend * trend
        level = new
    return level + trend * np.cumsum(kept_trend ** np.arange(1, ahead + 1))


def forecast_months(sales: np.ndarray, month: np.ndarray, ahead: int) -> np.ndarray:
    """The next ``ahead`` values of a monthly series.

    ``month`` numbers the calendar months of the series and of the months ahead from 0.
    """

    def forecast(end: int, setting: tuple[float, ...]) -> np.ndarray:
        *weights, seasonal = setting
        seasons = _seasons(sales[:end], month[:end]) if seasonal else np.ones(12)
        smooth = _smooth(sales[:end] / seasons[month[:end]], *weights, ahead)
        return np.maximum(smooth * seasons[month[end : end + ahead]], 0)

    def error(setting: tuple[float, ...]) -> float:
        ends = range(max(3, len(sales) - ahead - HELD_OUT + 1), len(sales) - ahead + 1)
        return sum(np.abs(forecast(end, setting) - sales[end : end + ahead]).sum() for end in ends)

    return forecast(len(sales), min(SETTINGS, key=error))


def _monthly_sales(t: MarketplaceTables, stop: dt.date) -> DataFrame:
    """Sales per English category and purchase month before ``stop``; copies of orders and lines count once."""
    orders = (
        t.shop_orders.where(F.col("order_purchase_timestamp") < ntz_literal(stop))
        .select("order_id", month_start("order_purchase_timestamp").alias("sales_month"))
        .distinct()
    )
    per_product = (
        t.order_items.select("order_id", "order_item_id", "product_id", line_total().alias("sales"))
        .where(F.col("sales").isNotNull())
        .join(orders, "order_id")
        .distinct()
        .groupBy("product_id", "sales_month")
        .agg(F.sum("sales").alias("sales"))
    )
    category = F.coalesce("product_category_name_english", F.lit(WITHOUT_CATEGORY)).alias("product_category")
    return (
        per_product.join(product_categories(t), "product_id", "left")
        .groupBy(category, "sales_month")
        .agg(F.sum("sales").cast("decimal(23,2)").alias("sales"))
    )


def category_sales_forecast(t: MarketplaceTables, cutoff: str | dt.date = "2018-08-01", months: int = 3) -> DataFrame:
    """Each category's sales in the ``months`` from ``cutoff`` on, as foreseen before it.

    Columns: ``product_category`` (English, or ``without_category``) with sales before
    the cutoff; ``sales_month``, its first day; ``forecast_sales``, never negative, from
    orders purchased before ``cutoff`` alone; and ``actual_sales``, 0 if none.  Sales are
    price plus freight of lines with both, in the month of purchase.
    """
    cutoff, months = as_date(cutoff), int(months)
    if cutoff.day != 1 or months < 1:
        raise ValueError("the cutoff must be the first of a month, and months at least 1")
    coming = [add_months(cutoff, k) for k in range(months)]

    def forecast(history: pd.DataFrame) -> pd.DataFrame:
        known = dict(zip(history["sales_month"], history["sales"].astype(float)))
        first = min(known)
        count = (cutoff.year - first.year) * 12 + cutoff.month - first.month
        starts = [add_months(first, k) for k in range(count + months + 1)]
        days = np.array([(b - a).days for a, b in zip(starts, starts[1:])])
        daily = np.array([known.get(month, 0.0) for month in starts[:count]]) / days[:count]
        found = forecast_months(daily, np.array([month.month - 1 for month in starts[:-1]]), months)
        return pd.DataFrame(
            {
                "product_category": history["product_category"].iloc[0],
                "sales_month": coming,
                "forecast_sales": found * days[count:],
            }
        )

    spark = t.shop_orders.sparkSession
    sales = write_table(_monthly_sales(t, add_months(cutoff, months)), new_run_folder(spark, "monthly-sales"))
    forecasts = (
        sales.where(F.col("sales_month") < F.lit(cutoff))
        .groupBy("product_category")
        .applyInPandas(forecast, "product_category string, sales_month date, forecast_sales double")
    )
    actual = sales.where(F.col("sales_month") >= F.lit(cutoff))
    return forecasts.join(actual, ["product_category", "sales_month"], "left").select(
        "product_category",
        "sales_month",
        "forecast_sales",
        F.coalesce("sales", F.lit(0)).cast("decimal(23,2)").alias("actual_sales"),
    )
