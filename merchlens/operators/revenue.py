"""Potential revenue of recommended merchants, and customers' top merchants.

A *peer* of a recommended candidate is another merchant of the candidate's
group that the customer used.  The customer's mean activity at peers is the
estimate of what the candidate could take.  Groups come from the merchant
dimension; a merchant missing from it, or without a group, matches nothing.

Joins put the group on the join key (customer, group), so a customer's
candidates only meet that customer's rows of the same group.  The merchant
dimension is bounded (one row per merchant), and Spark broadcasts it once
its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchlens.functions.columns import exact_mean


def attach_merchant_details(df: DataFrame, merchants: DataFrame, key: str = "merchant_id") -> DataFrame:
    """Add ``merchant_group`` and ``merchant_name`` (as stored); unknown merchants drop."""
    details = merchants.select(
        F.col("merchant_id").alias(key), "merchant_group", "merchant_name"
    )
    return df.join(details, key, "inner").select(*df.columns, "merchant_group", "merchant_name")


def _peer_rows(candidates: DataFrame, monthly: DataFrame, merchants: DataFrame, include_self: bool) -> DataFrame:
    groups = merchants.where(F.col("merchant_group").isNotNull()).select("merchant_id", "merchant_group")
    cand = candidates.select("customer_id", "candidate_id").join(
        groups.withColumnRenamed("merchant_id", "candidate_id"), "candidate_id"
    )
    rows = monthly.join(groups, "merchant_id")
    peers = cand.join(rows, ["customer_id", "merchant_group"])
    if not include_self:
        peers = peers.where(F.col("merchant_id") != F.col("candidate_id"))
    return peers


def potential_monthly(
    candidates: DataFrame, monthly: DataFrame, merchants: DataFrame, include_self: bool = False
) -> DataFrame:
    """Per customer, candidate and month: mean count and amount at the candidate's peers.

    ``include_self=True`` lets the candidate's own activity count as a peer.
    Months without peer rows have no row.
    """
    return (
        _peer_rows(candidates, monthly, merchants, include_self)
        .groupBy("customer_id", "candidate_id", "merchant_group", "month_id")
        .agg(exact_mean("txn_count").alias("avg_count"), exact_mean("txn_amount").alias("avg_amount"))
    )


def potential_by_merchant(candidates: DataFrame, monthly: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per candidate: the sum over customers of each customer's mean peer activity.

    A customer's mean is over all of its peer rows of all months together, so
    this is not derived from the monthly means.
    """
    per_customer = (
        _peer_rows(candidates, monthly, merchants, include_self=False)
        .groupBy("customer_id", "candidate_id", "merchant_group")
        .agg(exact_mean("txn_count").alias("c"), exact_mean("txn_amount").alias("a"))
    )
    return per_customer.groupBy("candidate_id", "merchant_group").agg(
        F.sum("c").alias("txn_count"), F.sum("a").alias("txn_amount")
    )


def top_merchants(totals: DataFrame, n: int = 3) -> DataFrame:
    """Each customer's ``n`` merchants with the highest count (ties by smaller id)."""
    order = Window.partitionBy("customer_id").orderBy(F.col("txn_count").desc(), F.col("merchant_id").asc())
    return (
        totals.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("customer_id", F.col("rank").cast("int").alias("rank"), "merchant_id", "txn_count", "txn_amount")
    )


def merchant_pair_spend(candidates: DataFrame, top: DataFrame, merchants: DataFrame) -> DataFrame:
    """Spend at each top merchant by the customers each candidate is recommended to.

    Candidates and top merchants meet per customer (at most ``5 x 3`` rows per
    customer), are summed per merchant pair, and then get both names.
    """
    pairs = (
        candidates.select("customer_id", "candidate_id")
        .join(top.select("customer_id", "merchant_id", "txn_count", "txn_amount"), "customer_id")
        .groupBy("merchant_id", "candidate_id")
        .agg(F.sum("txn_count").alias("txn_count"), F.sum("txn_amount").alias("txn_amount"))
    )
    names = merchants.select("merchant_id", "merchant_name")
    return (
        pairs.join(names, "merchant_id")
        .join(names.select(F.col("merchant_id").alias("candidate_id"), F.col("merchant_name").alias("candidate_name")),
              "candidate_id")
        .select("merchant_id", "merchant_name", "candidate_id", "candidate_name", "txn_count", "txn_amount")
    )
