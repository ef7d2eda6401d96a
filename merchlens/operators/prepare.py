"""Data preparation: curated roll-ups, bucketed tables and dense ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchlens.session import checkpointed


def curate_activity(raw: DataFrame, merchant_map: DataFrame) -> DataFrame:
    """Roll the feed up by customer, merchant key and category, then map the keys.

    Rolling up first shrinks the feed before the join; nulls in customer or
    category form their own groups, and groups whose key has no exact match
    in the map drop.  Two alias keys of one merchant stay two rows.
    """
    rolled = raw.groupBy("customer_id", "merchant_key", "category").agg(
        F.sum("txn_count").alias("txn_count"), F.sum("txn_amount").alias("txn_amount")
    )
    return rolled.join(merchant_map.select("merchant_key", "merchant_id"), "merchant_key").select(
        "customer_id", "merchant_id", "category", "txn_count", "txn_amount"
    )


def save_bucketed(df: DataFrame, table: str, path: str, num_buckets: int, key: str = "customer_id") -> None:
    """Save ``df`` as an external catalog table hash-bucketed by ``key``.

    Rows are first shuffled on the bucket id itself (the same hash Spark
    buckets with), so each bucket is written by exactly one task: one file
    per bucket instead of one per bucket and task.
    """
    bucket = F.pmod(F.hash(F.col(key)), F.lit(num_buckets))
    (
        df.repartition(bucket)
        .write.mode("errorifexists")
        .bucketBy(num_buckets, key)
        .option("path", path)
        .saveAsTable(table)
    )


def dense_ids(values: DataFrame, col: str, id_col: str = "id") -> DataFrame:
    """Number the distinct values of ``col`` ``0..n-1`` in ascending (binary) order.

    The distinct values are range-partitioned and sorted within partitions,
    then checkpointed, which freezes the sampled range boundaries so the
    numbering cannot change if a task is retried.  Each row's id is its
    position within its partition plus the number of rows in all earlier
    partitions; only the per-partition counts (one row per partition) are
    combined in a single task.
    """
    distinct = values.select(col).distinct()
    ranged = checkpointed(distinct.repartitionByRange(col).sortWithinPartitions(col))
    numbered = ranged.select(
        col,
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # Lower 33 bits of the monotonically increasing id are the row's position
    # within its partition.
    position = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return numbered.join(F.broadcast(offsets), "_pid").select(
        (F.col("_offset") + position).cast("long").alias(id_col), col
    )
