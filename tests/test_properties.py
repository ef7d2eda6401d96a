"""Properties: affinity against brute force, sweeps against single runs, wide against long."""

from __future__ import annotations

import contextlib
import io
import itertools
import os
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from merchlens.operators import activity as act
from merchlens.operators import affinity as aff
from merchlens.plans import baskets as B
from merchlens.plans.affinity import merchant_affinity

from compare import duck


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 6)), min_size=1, max_size=60))
def test_affinity_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "customer_id bigint, merchant_id bigint")
    got = {(r.merchant_a, r.merchant_b): r.affinity for r in aff.merchant_affinity(act.distinct_pairs(df)).collect()}
    users = defaultdict(set)
    for c, m in rows:
        users[m].add(c)
    want = {}
    for a, b in itertools.product(users, users):
        shared = len(users[a] & users[b])
        if shared:
            want[(a, b)] = 1.0 if a == b else shared / (len(users[a]) + len(users[b]))
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
    assert all(got[(a, b)] == got[(b, a)] for a, b in got)


def test_sweep_cell_equals_a_single_run(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    sweep = B.segment_rule_sweep(spark, root)
    cell = sweep.where(
        (F.col("population") == "Accelerate") & (F.col("min_support") == 1e-4) & (F.col("min_confidence") == 0.75)
    ).select("antecedent", "consequent", "confidence")
    single = B.rule_mining_run(spark, root)
    assert sorted(map(tuple, cell.collect())) == sorted(map(tuple, single.collect()))


def test_reach_equals_distinct_count_sql(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    pairs = act.distinct_pairs(act.snapshot_rows(spark.read.parquet(os.path.join(root, "store_activity.parquet")), None))
    got = {r.merchant_id: r.reach for r in act.merchant_reach(pairs).collect()}
    want = dict(duck(root, "SELECT merchant_id, count(DISTINCT customer_id) FROM store_activity "
                           "WHERE customer_id IS NOT NULL AND merchant_id IS NOT NULL GROUP BY 1"))
    assert got == want


def test_pivots_hold_the_long_totals(spark, data_dir):
    from merchlens.plans import matrices as M

    root = os.path.join(data_dir, "odd")
    totals = {(r.customer_id, r.merchant_id): r for r in M.customer_merchant_totals(spark, root).collect()}
    for job, field in ((M.pivot_txn_counts, "txn_count"), (M.pivot_txn_amounts, "txn_amount")):
        wide = job(spark, root)
        ids = [c for c in wide.columns if c != "customer_id"]
        assert ids == [str(i) for i in sorted(int(c) for c in ids)]
        seen = 0
        for row in wide.collect():
            d = row.asDict()
            for col in ids:
                cell = totals.get((d["customer_id"], int(col)))
                if cell is None:
                    assert d[col] is None
                else:
                    assert d[col] == getattr(cell, field)
                    seen += 1
        assert seen == len(totals)


def test_weighted_clusters_cover_every_customer(spark, data_dir):
    from merchlens.plans import clustering as C
    from merchlens.plans import matrices as M

    root = os.path.join(data_dir, "sf0.001")
    labels = C.weighted_customer_clustering(spark, root).collect()
    customers = {r.customer_id for r in M.weighted_customer_vectors(spark, root).collect()}
    assert {r.customer_id for r in labels} == customers
    assert all(0 <= r.cluster < 10 for r in labels)
    costs = {r.k: r for r in C.cluster_cost_sweep(spark, root).collect()}
    assert set(costs) == {10, 50} and all(r.n_clusters <= r.k and r.training_cost >= 0 for r in costs.values())


def test_min_shared_only_prunes_weak_pairs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    full = {(r.merchant_a, r.merchant_b): r for r in merchant_affinity(spark, root).collect()}
    pruned = {(r.merchant_a, r.merchant_b): r for r in merchant_affinity(spark, root, min_shared=3).collect()}
    assert pruned == {k: r for k, r in full.items() if k[0] == k[1] or r.shared_customers >= 3}
