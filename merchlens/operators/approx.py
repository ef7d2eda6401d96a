"""Approximate distinct counts by HyperLogLog sketches.

Distinct counts use Spark's mergeable HLL sketches (``hll_sketch_agg``):
each task folds its rows into a fixed-size sketch before the shuffle, so a
merchant with a third of all rows costs one small sketch per task.  Small
sets stay exact in the sketch's list mode, and ``lg_k`` sets the relative
standard error, about ``1.04 / sqrt(2 ** lg_k)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_reach(rows: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per merchant (about 0.8% error at ``lg_k=14``)."""
    return rows.groupBy("merchant_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("long").alias("reach_estimate")
    )


def approx_customers(rows: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated number of distinct customers, as one row (about 0.4% error at ``lg_k=16``)."""
    return rows.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("long").alias("n_customers_estimate")
    )
