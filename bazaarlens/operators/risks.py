"""How likely a new order is to arrive late, told when it is placed.

An order is late if its delivery takes longer than was promised.  So the risk follows
from how long deliveries took before: it is the share of past ones that took more days
than this order has.  Orders between the same two states are the best guide, but some
lanes have seen few, so each lane's share is drawn towards that of all orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.functions.dates import as_date, ntz_literal, on_or_before_date
from bazaarlens.operators.logistics import upper_state
from bazaarlens.plans.storage import new_run_folder, write_table
from bazaarlens.sources.tables import MarketplaceTables

PURCHASE, DELIVERY, ESTIMATE = "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"

#: A lane counts as if it had seen this many more orders, delivered like those of all lanes.
LANE_WEIGHT = 200

#: Days after which nearly every order has arrived.  Younger ones teach nothing yet, as
#: only the quick among them are known.
SETTLED_DAYS = 60


def _order_lanes(orders: DataFrame, t: MarketplaceTables) -> DataFrame:
    """The orders, once for each state that sellers send them from; once if none is known."""
    sellers = (
        t.order_items.select("order_id", "seller_id")
        .distinct()
        .join(t.sellers.select("seller_id", upper_state("seller_state")), "seller_id")
        .where("seller_state IS NOT NULL")
        .select("order_id", "seller_state")
        .distinct()
    )
    customers = t.customers.select("customer_id", upper_state("customer_state"))
    lane = F.concat_ws(">", F.coalesce("seller_state", F.lit("?")), F.coalesce("customer_state", F.lit("?")))
    return orders.join(customers, "customer_id", "left").join(sellers, "order_id", "left").withColumn("lane", lane)


def _late_shares(took: DataFrame, longest: int) -> DataFrame:
    """Per lane and number of promised days from 0 to ``longest``: how likely it takes longer."""
    days = F.greatest(F.lit(0), F.least("days", F.lit(longest + 1)))
    counts = took.groupBy("lane", days.alias("days")).agg(F.count(F.lit(1)).alias("orders"))
    lanes = counts.select("lane").distinct().select("lane", F.explode(F.sequence(F.lit(0), F.lit(longest))).alias("promised"))
    # A row per lane and day, however many orders there were.
    longer = Window.partitionBy("lane").orderBy(F.col("days").desc())
    steps = lanes.select("lane", F.col("promised").alias("days"), F.lit(0).cast("long").alias("orders")).unionByName(counts)
    per_day = (
        steps.groupBy("lane", "days")
        .agg(F.sum("orders").alias("orders"))
        .withColumn("longer", F.sum("orders").over(longer) - F.col("orders"))
        .withColumn("all", F.sum("orders").over(Window.partitionBy("lane")))
        .where(F.col("days") <= longest)
    )
    overall = per_day.groupBy("days").agg(((F.sum("longer") + 1) / (F.sum("all") + 2)).alias("overall"))
    share = (F.col("longer") + LANE_WEIGHT * F.col("overall")) / (F.col("all") + LANE_WEIGHT)
    return per_day.join(overall, "days").select("lane", F.col("days").alias("promised"), share.alias("share"), "overall")


def late_delivery_risk(
    t: MarketplaceTables, cutoff: str | dt.date = "2018-08-01", longest_promise: int = 365
) -> DataFrame:
    """Every order purchased from ``cutoff`` on, with its risk of arriving late.

    Columns: ``order_id``; ``late_risk``, from 0 to 1; and ``was_late``, for delivered
    orders whether they came after the estimated date or lack a delivery date, else
    NULL.  Copies of an order count once.

    The risk uses the purchase time, the estimated date, the states of the customer and
    the sellers, and orders delivered before ``cutoff``; nothing recorded later and no
    order's status.  An order from several states has the highest risk among them, since
    the last parcel completes it.  Promises of more than ``longest_promise`` days count
    as that many.
    """
    cut = as_date(cutoff)
    orders = t.shop_orders.select(
        "order_id",
        "customer_id",
        PURCHASE,
        DELIVERY,
        F.datediff(F.to_date(DELIVERY), F.to_date(PURCHASE)).alias("days"),
        F.datediff(F.to_date(ESTIMATE), F.to_date(PURCHASE)).alias("promised"),
        F.when(F.col("order_status") == "delivered", ~on_or_before_date(DELIVERY, ESTIMATE)).alias("was_late"),
    ).distinct()
    settled = orders.where(
        (F.col(PURCHASE) < ntz_literal(cut - dt.timedelta(days=SETTLED_DAYS))) & (F.col(DELIVERY) < ntz_literal(cut))
    )
    shares = write_table(
        _late_shares(_order_lanes(settled, t), longest_promise), new_run_folder(t.shop_orders.sparkSession, "late-shares")
    )
    overall = shares.select("promised", "overall").distinct()
    promised = F.greatest(F.lit(0), F.least("promised", F.lit(longest_promise)))
    new = _order_lanes(orders.where(F.col(PURCHASE) >= ntz_literal(cut)), t).withColumn("promised", promised)
    return (
        new.join(shares.drop("overall"), ["lane", "promised"], "left")
        .join(overall, "promised", "left")
        .groupBy("order_id")
        .agg(
            # Without any past order, late and punctual are equally likely.
            F.max(F.coalesce("share", "overall", F.lit(0.5))).alias("late_risk"),
            F.max("was_late").alias("was_late"),
        )
    )
