"""How many orders waited in each fulfillment stage, day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.functions.numbers import plain_ratio
from bazaarlens.sources.tables import MarketplaceTables

PURCHASE, APPROVAL = "order_purchase_timestamp", "order_approved_at"
CARRIER, CUSTOMER = "order_delivered_carrier_date", "order_delivered_customer_date"

#: Each stage with the time that begins it and those that end it.
STAGES = {
    "purchase_to_approval": (PURCHASE, (APPROVAL, CARRIER, CUSTOMER)),
    "approval_to_carrier": (APPROVAL, (CARRIER, CUSTOMER)),
    "carrier_to_customer": (CARRIER, (CUSTOMER,)),
}

DAY_SECONDS = 86400


def _seconds(time: str) -> Column:
    """A wall-clock time as exact seconds since 1970, whatever the session's time zone."""
    return F.expr(
        f"CAST(unix_date(to_date({time})) * {DAY_SECONDS}L + hour({time}) * 3600 + minute({time}) * 60"
        f" AS DECIMAL(20,6)) + extract(SECOND FROM {time})"
    )


def _changes(stage: str, begin: str, ends: tuple[str, ...]) -> Column:
    """The day on which an order joins a stage's queue, and the one on which it leaves it."""
    first = F.greatest(F.to_date(PURCHASE), F.to_date(begin))
    last = F.least(*(F.to_date(end) for end in ends), F.lit("9999-12-31").cast("date"))
    waits = F.col(begin).isNotNull() & (first < last)

    def change(day: Column, sign: int) -> Column:
        return F.struct(
            F.lit(stage).alias("stage"),
            F.when(waits, day).alias("day"),
            F.lit(sign).alias("orders"),
            (_seconds(begin) * sign).alias("begun"),
        )

    return F.array(change(first, 1), change(last, -1))


def order_backlog_by_day(t: MarketplaceTables) -> DataFrame:
    """Orders waiting in each stage at the midnight that ends each day.

    An order waits from its purchase until its delivery, in the stage that its latest
    recorded step begins: the hand-over to the carrier, else the approval, else the
    purchase.  Canceled orders are left out, and delivered ones without a delivery
    time; copies count once.  Columns: ``day``, every calendar day from the first
    purchase to the last; ``stage``; ``orders``, how many wait; and
    ``avg_days_waiting``, their mean time since the step that began the stage, NULL if
    none waits.

    An order only adds one where it joins a queue and takes one away where it leaves
    it.  These changes are summed per day, and running totals over the days give the
    queues, so no order is repeated for every day of its wait.
    """
    status = F.lower(F.trim("order_status"))
    lost = (status == "canceled") | ((status == "delivered") & F.col(CUSTOMER).isNull())
    changes = (
        t.shop_orders.select("order_id", "order_status", PURCHASE, APPROVAL, CARRIER, CUSTOMER)
        .where(~F.coalesce(lost, F.lit(False)))
        .distinct()
        .select(F.inline(F.flatten(F.array(*(_changes(s, begin, ends) for s, (begin, ends) in STAGES.items())))))
        .where(F.col("day").isNotNull())
        .groupBy("stage", "day")
        .agg(F.sum("orders").alias("orders"), F.sum("begun").alias("begun"))
    )
    bounds = t.shop_orders.agg(F.min(F.to_date(PURCHASE)).alias("first"), F.max(F.to_date(PURCHASE)).alias("last"))
    days = (
        bounds.where(F.col("first").isNotNull())
        .select(F.explode(F.sequence("first", "last")).alias("day"))
        .select("day", F.explode(F.array(*map(F.lit, STAGES))).alias("stage"))
    )
    # One row per day of the history and stage.
    so_far = Window.partitionBy("stage").orderBy("day")
    waiting = days.join(changes, ["stage", "day"], "left").select(
        "day",
        "stage",
        F.coalesce(F.sum("orders").over(so_far), F.lit(0)).alias("orders"),
        F.sum("begun").over(so_far).alias("begun"),
    )
    midnight = (F.unix_date("day") + 1).cast("decimal(20,0)") * DAY_SECONDS
    return waiting.select(
        "day",
        "stage",
        "orders",
        plain_ratio(F.col("orders") * midnight - F.col("begun"), F.col("orders") * DAY_SECONDS).alias("avg_days_waiting"),
    )


# DuckDB statement stating the same result, over views named after the tables.
ORDER_BACKLOG_BY_DAY_SQL = """
WITH orders AS (
  SELECT DISTINCT order_id, order_purchase_timestamp AS purchased, order_approved_at AS approved,
         order_delivered_carrier_date AS carried, order_delivered_customer_date AS delivered
  FROM shop_orders
  WHERE lower(trim(order_status)) <> 'canceled'
    AND NOT (lower(trim(order_status)) = 'delivered' AND order_delivered_customer_date IS NULL)
), days AS (
  SELECT CAST(unnest(generate_series(min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE,
                                     INTERVAL 1 DAY)) AS DATE) AS day
  FROM shop_orders
), waiting AS (
  SELECT day,
         CASE WHEN carried < day + 1 THEN 'carrier_to_customer'
              WHEN approved < day + 1 THEN 'approval_to_carrier' ELSE 'purchase_to_approval' END AS stage,
         epoch(CAST(day + 1 AS TIMESTAMP) - CASE WHEN carried < day + 1 THEN carried
                                                 WHEN approved < day + 1 THEN approved ELSE purchased END) AS seconds
  FROM days JOIN orders ON purchased < day + 1 AND (delivered IS NULL OR delivered >= day + 1)
), stages AS (
  SELECT unnest(['purchase_to_approval', 'approval_to_carrier', 'carrier_to_customer']) AS stage
)
SELECT day, stage, count(seconds) AS orders, avg(seconds) / 86400 AS avg_days_waiting
FROM days CROSS JOIN stages LEFT JOIN waiting USING (day, stage)
GROUP BY day, stage
"""
