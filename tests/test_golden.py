"""Golden values on a small hand-built dataset: affinity, scores, revenue, rules."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from merchlens.operators import activity as act
from merchlens.operators import affinity as aff
from merchlens.operators import baskets as bk
from merchlens.operators import revenue as rev

from golden import activity, feed_lines, merchants


@pytest.fixture(scope="module")
def affinity_rows(spark):
    pairs = act.distinct_pairs(act.snapshot_rows(activity(spark).withColumn("snapshot_dt", F.lit("x")), None))
    return {(r.merchant_a, r.merchant_b): r for r in aff.merchant_affinity(pairs).collect()}


def test_affinity_matrix(affinity_rows):
    expected = {
        (0, 0): 1.0, (0, 1): 0.25, (0, 2): 0.4,
        (1, 0): 0.25, (1, 1): 1.0, (1, 2): 0.4, (1, 3): 0.25,
        (2, 0): 0.4, (2, 1): 0.4, (2, 2): 1.0, (2, 3): 0.2,
        (3, 1): 0.25, (3, 2): 0.2, (3, 3): 1.0,
    }
    assert {k: r.affinity for k, r in affinity_rows.items()} == pytest.approx(expected)
    assert (0, 3) not in affinity_rows


def test_affinity_diagonal_uses_reach_once(affinity_rows):
    for (a, b), r in affinity_rows.items():
        if a == b:
            assert r.reach_sum == r.shared_customers
        else:
            assert r.affinity <= 0.5


def _candidates(spark):
    """Each customer's two best candidates, as ranked in ``test_scores_and_top_two``."""
    return spark.createDataFrame(
        [(1, 2, 1), (1, 1, 2), (2, 2, 1), (2, 0, 2), (3, 0, 1), (3, 1, 2), (4, 1, 1), (4, 2, 2)],
        "customer_id bigint, candidate_id bigint, rank int",
    )


def test_potential_monthly(spark):
    monthly = act.monthly_activity(feed_lines(spark))
    got = {
        (r.customer_id, r.candidate_id, r.month_id): (r.merchant_group, r.avg_count, r.avg_amount)
        for r in rev.potential_monthly(_candidates(spark), monthly, merchants(spark)).collect()
    }
    assert got == {
        (1, 1, 202401): ("travel", 3.0, 30.0),
        (1, 1, 202402): ("travel", 4.0, 40.0),
        (2, 0, 202401): ("travel", 3.0, 60.0),
        (3, 0, 202401): ("travel", 2.0, 50.0),
        (4, 2, 202402): ("food", 5.0, 25.0),
    }


def test_potential_with_self(spark):
    monthly = act.monthly_activity(feed_lines(spark))
    rows = rev.potential_monthly(_candidates(spark), monthly, merchants(spark), include_self=True).collect()
    assert len(rows) == 8
    got = {(r.customer_id, r.candidate_id): (r.avg_count, r.avg_amount) for r in rows if r.customer_id == 2}
    assert got[(2, 0)] == (2.0, 45.0)


def test_potential_by_merchant(spark):
    monthly = act.monthly_activity(feed_lines(spark))
    got = {
        r.candidate_id: (r.txn_count, r.txn_amount)
        for r in rev.potential_by_merchant(_candidates(spark), monthly, merchants(spark)).collect()
    }
    assert got == {0: (5.0, 110.0), 1: (3.5, 35.0), 2: (5.0, 25.0)}


def test_merchant_pair_spend(spark):
    lines = feed_lines(spark)
    top = rev.top_merchants(act.pair_totals(lines), 1)
    cands = _candidates(spark)
    got = {
        (r.merchant_id, r.candidate_id): (r.txn_count, float(r.txn_amount))
        for r in rev.merchant_pair_spend(cands, top, merchants(spark)).collect()
    }
    assert got == {
        (0, 1): (7, 70.0), (0, 2): (7, 70.0), (1, 0): (5, 110.0), (1, 1): (2, 50.0),
        (1, 2): (3, 60.0), (3, 1): (5, 25.0), (3, 2): (5, 25.0),
    }


def test_baskets_and_rules(spark):
    baskets = bk.monthly_baskets(feed_lines(spark))
    assert sorted(tuple(r.items) for r in baskets.collect()) == sorted([(0, 2), (0,), (0, 1, 2), (1, 2), (3,), (3,)])
    model = bk.fit(baskets, 0.3, 0.6)
    sets = {tuple(r.items): r.freq for r in bk.frequent_itemsets(model).collect()}
    assert sets == {(0,): 3, (2,): 3, (1,): 2, (3,): 2, (0, 2): 2, (1, 2): 2}
    rules = {(tuple(r.antecedent), r.consequent): r.confidence for r in bk.association_rules(model).collect()}
    assert rules == pytest.approx({((1,), 2): 1.0, ((0,), 2): 2 / 3, ((2,), 0): 2 / 3, ((2,), 1): 2 / 3})


def test_rules_from_itemsets_equal_mined_rules(spark):
    baskets = bk.monthly_baskets(feed_lines(spark))
    model = bk.fit(baskets, 0.3, 0.6)
    derived = bk.rules_from_itemsets(bk.frequent_itemsets(model), 0.6)
    got = {(tuple(r.antecedent), r.consequent): r.confidence for r in derived.collect()}
    mined = {(tuple(r.antecedent), r.consequent): r.confidence for r in bk.association_rules(model).collect()}
    assert got == pytest.approx(mined)


def test_segment_rules(spark):
    lines = feed_lines(spark).where(F.col("cross_border") == 1)
    pop = bk.population_baskets(lines)
    counts = {r.population: r.n_baskets for r in bk.basket_counts(spark, pop).collect()}
    assert counts == {"Accelerate": 3, "Decelerate": 0, "Constant": 2, "Dropped": 0, "Overall": 5}
    sets = bk.sweep_itemsets(pop, counts, [0.5])
    rules = bk.sweep_rules(sets, counts, [0.5], [0.6])
    got = {(r.population, tuple(r.antecedent), r.consequent): r.confidence for r in rules.collect()}
    assert got == pytest.approx({
        ("Accelerate", (0,), 2): 2 / 3,
        ("Accelerate", (2,), 0): 1.0,
        ("Constant", (1,), 2): 1.0,
        ("Constant", (2,), 1): 1.0,
    })


def test_support_threshold_is_ceiling_in_doubles():
    assert bk.min_count(0.07, 100) == 8
    assert bk.min_count(0.0001, 2789) == math.ceil(0.0001 * 2789)


def test_segment_migration_on_made_up_feed(spark):
    import datetime as dt
    import os
    import tempfile
    from decimal import Decimal

    from merchlens.plans.revenue import segment_migration
    from merchlens.sources.tables import CARD_TXNS_SCHEMA

    # Made-up feed lines: customer 1 moves from Constant to Accelerate in
    # March (two Accelerate lines outvote one Constant line); customer 2 stays.
    t = dt.datetime(2024, 1, 2)
    def line(c, day, seg):
        return ("ct_x", c, "NRM-1", "K100", day, 1, Decimal("1.00"), seg, 0, t)
    rows = [
        line(1, "2024-01-05", "Constant"), line(1, "20240210", "Constant"),
        line(1, "2024-03-01", "Accelerate"), line(1, "2024-03-02", "Accelerate"), line(1, "2024-03-03", "Constant"),
        line(2, "2024-01-05", "Dropped"), line(2, "2024-02-05", "Dropped"),
        line(None, "2024-02-05", "Accelerate"),
    ]
    root = tempfile.mkdtemp(prefix="merchlens-feed-")
    spark.createDataFrame(rows, CARD_TXNS_SCHEMA).write.parquet(os.path.join(root, "card_txns.parquet"))
    got = [tuple(r) for r in segment_migration(spark, root).collect()]
    assert got == [(1, 202403, 202402, "Constant", "Accelerate")]
