"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import os

from merchlens.plans import affinity as A
from merchlens.plans import approx as P

from compare import duck


def test_reach_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    exact = dict(duck(root, A.MERCHANT_REACH_SQL))
    est = {r.merchant_id: r.reach_estimate for r in P.approx_merchant_reach(spark, root).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_customer_count_within_two_percent(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    exact = duck(root, "SELECT count(DISTINCT customer_id) FROM card_txns")[0][0]
    est = P.approx_customer_count(spark, root).first()[0]
    assert abs(est - exact) <= 0.02 * exact


def test_affinity_of_large_merchants_with_small_overlaps(spark, tmp_path):
    """Three merchants of 30,000 customers each; neighbours share 100 and 150 of them."""
    spans = ((1, 0), (2, 29_900), (3, 59_750))
    rows = None
    for merchant, start in spans:
        own = spark.range(start, start + 30_000).selectExpr(
            "id AS customer_id", f"CAST({merchant} AS BIGINT) AS merchant_id", "1L AS txn_count",
            "CAST(1 AS DECIMAL(18,2)) AS txn_amount", "'20241231' AS snapshot_dt",
        )
        rows = own if rows is None else rows.union(own)
    rows.write.parquet(str(tmp_path / "store_activity.parquet"))
    got = {(r.merchant_a, r.merchant_b): r.affinity for r in P.approx_merchant_affinity(spark, str(tmp_path)).collect()}
    assert got == {(1, 1): 1.0, (2, 2): 1.0, (3, 3): 1.0, **{p: 100 / 60_000 for p in ((1, 2), (2, 1))}, **{p: 150 / 60_000 for p in ((2, 3), (3, 2))}}
