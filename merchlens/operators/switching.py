"""Customers who leave one merchant for a competitor between two snapshots.

A customer's use of a merchant is compared in neighbouring snapshots: used only
in the earlier one, the customer left it; used only in the later one, the
customer joined it.  Leaving and joining merchants of one group is a switch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usage_changes(activity: DataFrame) -> DataFrame:
    """``snapshot_dt, customer_id, merchant_id, left``: merchants left or joined since the snapshot before.

    Every use stands for itself and for "used before" in the next snapshot, so
    one grouping tells what changed, without joining the activity with itself.
    """
    # One row per snapshot, so the window's single task and the broadcast stay small.
    snapshots = activity.select("snapshot_dt").distinct()
    order = Window.orderBy("snapshot_dt")
    steps = snapshots.select(
        "snapshot_dt", F.lead("snapshot_dt").over(order).alias("later"), (F.row_number().over(order) > 1).alias("compared")
    )
    uses = activity.where(F.col("merchant_id").isNotNull()).select("snapshot_dt", "customer_id", "merchant_id")
    sides = F.array(
        F.struct(F.when(F.col("compared"), F.col("snapshot_dt")).alias("at"), F.lit(False).alias("before")),
        F.struct(F.col("later").alias("at"), F.lit(True).alias("before")),
    )
    return (
        uses.join(F.broadcast(steps), "snapshot_dt")
        .select("customer_id", "merchant_id", F.explode(sides).alias("side"))
        .where("side.at is not null")
        .groupBy(F.col("side.at").alias("snapshot_dt"), "customer_id", "merchant_id")
        .agg(F.min("side.before").alias("left"), F.max("side.before").alias("any_before"))
        .where(F.col("left") == F.col("any_before"))
        .drop("any_before")
    )


def merchant_switches(changes: DataFrame, merchants: DataFrame) -> DataFrame:
    """Switching customers per snapshot and pair of merchants, and their share of the merchant's leavers.

    Merchants without a group have no competitors.  A customer's switches are
    made from one list of merchants left and one of merchants joined per group,
    and go straight into partial counts.
    """
    groups = merchants.where(F.col("merchant_group").isNotNull()).select("merchant_id", "merchant_group")
    moves = (
        changes.join(groups, "merchant_id")
        .groupBy("snapshot_dt", "customer_id", "merchant_group")
        .agg(
            F.collect_list(F.when(F.col("left"), F.col("merchant_id"))).alias("from"),
            F.collect_list(F.when(~F.col("left"), F.col("merchant_id"))).alias("to"),
        )
        .where((F.size("from") > 0) & (F.size("to") > 0))
    )
    switched = (
        moves.select("snapshot_dt", "to", F.explode("from").alias("from_merchant"))
        .select("snapshot_dt", "from_merchant", F.explode("to").alias("to_merchant"))
        .groupBy("snapshot_dt", "from_merchant", "to_merchant")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    leavers = changes.where("left").groupBy("snapshot_dt", F.col("merchant_id").alias("from_merchant")).agg(
        F.count(F.lit(1)).alias("leavers")
    )
    return switched.join(leavers, ["snapshot_dt", "from_merchant"]).select(
        "snapshot_dt", "from_merchant", "to_merchant", "customers", "leavers", (F.col("customers") / F.col("leavers")).alias("share")
    )
