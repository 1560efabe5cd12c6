"""How long orders stay in each fulfillment stage, unfinished ones included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.functions.dates import elapsed_days
from bazaarlens.sources.tables import MarketplaceTables

PURCHASE, APPROVAL = "order_purchase_timestamp", "order_approved_at"
CARRIER, CUSTOMER = "order_delivered_carrier_date", "order_delivered_customer_date"

#: Each stage with the times at which it starts and ends.
STAGES = {
    "purchase_to_approval": (PURCHASE, APPROVAL),
    "approval_to_carrier": (APPROVAL, CARRIER),
    "carrier_to_customer": (CARRIER, CUSTOMER),
    "total_lead_time": (PURCHASE, CUSTOMER),
}


def _stage(name: str, start: str, end: str) -> Column:
    """An order's stay in a stage: NULL days if it never began or was broken off."""
    closed = F.lower(F.trim("order_status")).isin("delivered", "canceled")
    finished = F.coalesce(F.col(end) <= F.col("as_of"), F.lit(False))
    still_open = (F.col(end) > F.col("as_of")) | (F.col(end).isNull() & ~F.coalesce(closed, F.lit(False)))
    days = F.when(finished, elapsed_days(end, start)).when(still_open, elapsed_days("as_of", start))
    return F.struct(
        F.lit(name).alias("stage"),
        F.when(F.col(start) <= F.col("as_of"), days).alias("days"),
        finished.cast("int").alias("finished"),
    )


def stage_duration_curves(t: MarketplaceTables) -> DataFrame:
    """The share of orders that stay longer than so many days in each stage.

    Leaving out orders that are still in a stage would make it look quicker than it is.
    So an order without the stage's end by the newest purchase time counts as staying at
    least until then, unless it was canceled, or delivered without that time on record.
    This is the product-limit (Kaplan-Meier) estimate.

    One row per ``stage`` and length in whole ``days`` that some order finished after:
    ``finished``, how many did; ``at_risk``, how many stayed at least so long; and
    ``longer_share``, the product of 1 - finished / at_risk up to here.  Copies of an
    order count once.  Stages that end before they start have negative days.

    Orders are counted per stage and day before anything is sorted, so the windows see
    one row per day of the history.
    """
    as_of = t.shop_orders.agg(F.max(PURCHASE)).scalar()
    stays = (
        t.shop_orders.select("order_id", "order_status", PURCHASE, APPROVAL, CARRIER, CUSTOMER)
        .distinct()
        .withColumn("as_of", as_of)
        .select(F.inline(F.array(*(_stage(name, start, end) for name, (start, end) in STAGES.items()))))
        .where(F.col("days").isNotNull())
    )
    per_day = stays.groupBy("stage", "days").agg(F.count(F.lit(1)).alias("stays"), F.sum("finished").alias("finished"))
    longest_first = Window.partitionBy("stage").orderBy(F.col("days").desc())
    shortest_first = Window.partitionBy("stage").orderBy("days")
    return (
        per_day.withColumn("at_risk", F.sum("stays").over(longest_first))
        .where(F.col("finished") > 0)
        .withColumn("longer_share", F.product(1 - F.col("finished") / F.col("at_risk")).over(shortest_first))
        .select("stage", "days", "finished", "at_risk", "longer_share")
    )
