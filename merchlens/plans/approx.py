"""Approximate jobs: sketch-based reach and customer counts, and affinity alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.operators import activity as act
from merchlens.operators import approx
from merchlens.operators.affinity import merchant_affinity
from merchlens.plans.affinity import snapshot_pairs
from merchlens.sources import tables
from merchlens.sources.tables import LATEST_SNAPSHOT


def approx_merchant_reach(spark: SparkSession, root: str, snapshot: str = LATEST_SNAPSHOT) -> DataFrame:
    """Approximate distinct customers per merchant in one snapshot (HLL sketch)."""
    rows = act.snapshot_rows(tables.store_activity(spark, root), snapshot)
    return approx.approx_reach(rows)


def approx_customer_count(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct customers in the whole feed (HLL sketch)."""
    rows = tables.card_txns(spark, root).where(F.col("customer_id").isNotNull())
    return approx.approx_customers(rows)


def approx_merchant_affinity(spark: SparkSession, root: str, snapshot: str = LATEST_SNAPSHOT) -> DataFrame:
    """Affinity of one snapshot's merchant pairs, without the counts behind it.

    Shared customers are counted exactly: pairs are summed where they arise, so
    the count costs less than drawing samples that keep small overlaps accurate.
    """
    return merchant_affinity(snapshot_pairs(spark, root, snapshot)).select("merchant_a", "merchant_b", "affinity")
