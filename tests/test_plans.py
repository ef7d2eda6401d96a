"""Physical-plan checks: pushdown, no nested loops or Python in hot paths."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from merchlens.plans import affinity as A
from merchlens.plans import revenue as V


def _plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_snapshot_filter_and_columns_reach_the_scan(spark, sf0001):
    text = _plan(A.merchant_affinity(spark, sf0001))
    assert "PushedFilters: [IsNotNull(snapshot_dt), EqualTo(snapshot_dt,20241231)" in text
    assert "ReadSchema: struct<customer_id:bigint,merchant_id:bigint,snapshot_dt:string>" in text


def test_affinity_pairs_shuffle_once_by_customer(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(A.merchant_affinity(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Duplicates go map-side first (shuffle on the whole pair), then the
    # de-duplicated pairs move to their customer once; the merchant lists and
    # the reach count both reuse that exchange.
    by_customer = re.compile(r"Exchange hashpartitioning\(customer_id#\d+L, \d+\)")
    lines = [line for line in plan.splitlines() if by_customer.search(line)]
    assert sum("ReusedExchange" not in line for line in lines) == 1
    assert "SortMergeJoin" not in plan


def test_feed_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(V.monthly_activity(spark, sf0001))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    feed = [line for line in schemas if "txn_date" in line]
    assert feed, plan
    for line in feed:
        for unused in ("card_number", "posted_at", "category", "segment", "cross_border"):
            assert unused not in line.split("ReadSchema")[1]


def test_merchant_map_is_broadcast_not_shuffled(spark, sf0001):
    plan = _plan(V.monthly_activity(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
