"""Customer × merchant activity: snapshot selection, feed mapping, roll-ups.

The activity relation is bipartite (customers transact at merchants), and
almost every analysis starts from one of three shapes built here:

* the rows of one snapshot with both ids present;
* the distinct ``(customer_id, merchant_id)`` pairs (incidence);
* summed counts and amounts per pair (weights).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlens.functions.columns import month_key


def snapshot_rows(activity: DataFrame, snapshot: str | None) -> DataFrame:
    """Rows of one snapshot (all snapshots when ``None``) with both ids present."""
    rows = activity
    if snapshot is not None:
        rows = rows.where(F.col("snapshot_dt") == F.lit(snapshot))
    return rows.where(F.col("customer_id").isNotNull() & F.col("merchant_id").isNotNull())


def map_merchant_keys(txns: DataFrame, merchant_map: DataFrame) -> DataFrame:
    """Swap the feed's merchant key for the dense merchant id.

    Keys must match exactly (case and spaces count); lines whose key is
    unknown or null drop out, as do lines without a customer.  The map is a
    bounded dimension (one row per merchant key), so Spark broadcasts it when
    its measured size is under the broadcast threshold and shuffles otherwise.
    """
    keyed = txns.where(F.col("customer_id").isNotNull() & F.col("merchant_key").isNotNull())
    return keyed.join(merchant_map.select("merchant_key", "merchant_id"), "merchant_key", "inner")


_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def loose_key(key: str) -> Column:
    """A merchant key without spaces at its ends and with A-Z as a-z."""
    return F.translate(F.trim(key), _UPPER, _LOWER)


def unmapped_keys(txns: DataFrame, merchant_map: DataFrame) -> DataFrame:
    """Merchant keys that the exact mapping loses, what is lost, and the merchant each probably means.

    The feed is summed by key before anything is joined, so only distinct keys
    meet the map.  ``merchant_id`` belongs to the map key that equals this one
    but for case and outer spaces; it is null without such a key, or when such
    keys belong to several merchants.
    """
    sums = txns.where(F.col("merchant_key").isNotNull()).groupBy("merchant_key").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("txn_count").alias("txn_count"),
        F.sum("txn_amount").alias("txn_amount"),
    )
    one = F.min("merchant_id") == F.max("merchant_id")
    probable = merchant_map.groupBy(loose_key("merchant_key").alias("loose_key")).agg(
        F.when(one, F.min("merchant_id")).alias("merchant_id")
    )
    lost = sums.join(merchant_map.select("merchant_key"), "merchant_key", "left_anti")
    return (
        lost.withColumn("loose_key", loose_key("merchant_key"))
        .join(probable, "loose_key", "left")
        .select("merchant_key", "n_lines", "txn_count", "txn_amount", "merchant_id")
    )


def with_month(rows: DataFrame, date_col: str = "txn_date") -> DataFrame:
    return rows.withColumn("month_id", month_key(date_col))


def distinct_pairs(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct ``(keys..., customer_id, merchant_id)`` pairs, partitioned by customer.

    Duplicates are removed map-side before anything moves, and the first
    shuffle is on the whole pair, so even a customer holding a large share of
    all rows is spread over many tasks.  The de-duplicated pairs (at most
    one per merchant for any customer) are then hash-partitioned by customer,
    the layout that per-customer work (merchant lists, shares) builds on.
    """
    cols = [*keys, "customer_id", "merchant_id"]
    return rows.select(*cols).distinct().repartition(*keys, "customer_id")


def merchant_reach(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct customers per merchant, from de-duplicated pairs.

    A plain count with a map-side partial aggregate, so one very popular
    merchant costs one partial count per task, not one hot reducer.
    """
    return pairs.groupBy(*keys, "merchant_id").agg(F.count(F.lit(1)).alias("reach"))


def pair_totals(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Summed ``txn_count`` and exact summed ``txn_amount`` per customer and merchant."""
    return rows.groupBy(*keys, "customer_id", "merchant_id").agg(
        F.sum("txn_count").alias("txn_count"),
        F.sum("txn_amount").alias("txn_amount"),
    )


def monthly_activity(mapped: DataFrame) -> DataFrame:
    """Monthly count and amount per customer and merchant from mapped feed lines.

    Lines are summed as delivered: a line delivered twice counts twice.
    """
    return (
        with_month(mapped)
        .groupBy("customer_id", "merchant_id", "month_id")
        .agg(F.sum("txn_count").alias("txn_count"), F.sum("txn_amount").alias("txn_amount"))
    )


def count_customers(rows: DataFrame) -> DataFrame:
    """Exact number of distinct customers, as one row ``n_customers``."""
    return rows.agg(F.count_distinct("customer_id").alias("n_customers"))


def feature_dimension(rows: DataFrame) -> DataFrame:
    """Largest merchant id plus one: the length of customer feature vectors."""
    return rows.agg((F.max("merchant_id") + F.lit(1)).cast("long").alias("dimension"))
