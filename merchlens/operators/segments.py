"""Customer segments over time and what changes with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def segment_periods(history: DataFrame) -> DataFrame:
    """The periods in which each customer kept one segment.

    ``history`` has ``customer_id, month_id, segment``, each row holding from its
    month on.  Repeated rows count once, and months for which a customer has
    several segments are ignored.  A period has its first month and the one
    after its last (``start``, ``end``; null if it is still open), its
    ``segment``, and the segments before and after it, if any.
    """
    customer = Window.partitionBy("customer_id").orderBy("month_id")
    clear = history.groupBy("customer_id", "month_id").agg(F.min("segment").alias("segment"), F.max("segment").alias("other"))
    changes = (
        clear.where(F.col("segment") == F.col("other"))
        .withColumn("before", F.lag("segment").over(customer))
        .where(F.col("before").isNull() | (F.col("before") != F.col("segment")))
    )
    return changes.select(
        "customer_id", F.col("month_id").alias("start"), F.lead("month_id").over(customer).alias("end"),
        "before", "segment", F.lead("segment").over(customer).alias("after"),
    )


def gained_and_dropped(periods: DataFrame, used: DataFrame) -> DataFrame:
    """Merchants that a customer uses only after (``gained``) or only before (``dropped``) a change of segment.

    ``used`` has distinct ``customer_id, month_id, merchant_id``.  A change is
    compared over the two periods that meet in it, so a merchant used in one
    period counts once for the change at its start and once for that at its end.
    """
    inside = (F.col("month_id") >= F.col("start")) & (F.col("end").isNull() | (F.col("month_id") < F.col("end")))
    within = used.join(periods, "customer_id").where(inside).select("merchant_id", *periods.columns).distinct()
    at_start = F.when(
        F.col("before").isNotNull(),
        F.struct(F.col("start").alias("month_id"), F.col("before").alias("from_segment"), F.col("segment").alias("to_segment"), F.lit("gained").alias("movement")),
    )
    at_end = F.when(
        F.col("end").isNotNull(),
        F.struct(F.col("end").alias("month_id"), F.col("segment").alias("from_segment"), F.col("after").alias("to_segment"), F.lit("dropped").alias("movement")),
    )
    sides = within.select("customer_id", "merchant_id", F.explode(F.array(at_start, at_end)).alias("change")).where("change is not null")
    return (
        sides.select("customer_id", "merchant_id", "change.*")
        .groupBy("customer_id", "month_id", "from_segment", "to_segment", "merchant_id")
        .agg(F.min("movement").alias("movement"), F.max("movement").alias("other"))
        .where(F.col("movement") == F.col("other"))
        .select("customer_id", "month_id", "from_segment", "to_segment", "merchant_id", "movement")
    )


def with_segment_then(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """``lines`` with the segment their customer had in the line's ``month_id``.

    A line from before its customer's first period keeps the segment it has.
    A customer's periods don't overlap, so a line meets one at most.
    """
    held = periods.select(
        F.col("customer_id").alias("_customer"), F.col("start").alias("_start"), F.col("end").alias("_end"), F.col("segment").alias("_then")
    )
    within = (F.col("month_id") >= F.col("_start")) & (F.col("_end").isNull() | (F.col("month_id") < F.col("_end")))
    joined = lines.join(held, (F.col("customer_id") == F.col("_customer")) & within, "left")
    return joined.select(*(F.coalesce("_then", "segment").alias(c) if c == "segment" else c for c in lines.columns))
