"""Communities of merchants, learnt factors, switching and held-out rules, by their laws and on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from merchlens.operators import baskets as bk
from merchlens.operators import communities as com
from merchlens.operators import switching
from merchlens.plans import affinity, competition

from compare import duck

ACTIVITY = "customer_id bigint, merchant_id bigint, snapshot_dt string"
AFFINITY = "merchant_a bigint, merchant_b bigint, affinity double"


def _modularity(weights: np.ndarray, member: np.ndarray) -> float:
    together = member[:, None] == member[None]
    degree, total = weights.sum(1), weights.sum()
    return float(((weights - np.outer(degree, degree) / total) * together).sum() / total)


def _matrix(rows) -> tuple[np.ndarray, np.ndarray]:
    nodes = np.unique([r.merchant_a for r in rows])
    weights = np.zeros((len(nodes), len(nodes)))
    for r in rows:
        if r.merchant_a != r.merchant_b:
            weights[np.searchsorted(nodes, r.merchant_a), np.searchsorted(nodes, r.merchant_b)] = r.affinity
    return nodes, weights


@pytest.mark.parametrize("block", [25, 512])
def test_no_move_improves_the_communities(spark, sf001, monkeypatch, block):
    monkeypatch.setattr(com, "BLOCK_MERCHANTS", block)
    nodes, weights = _matrix(affinity.merchant_affinity(spark, sf001).collect())
    got = {r.merchant_id: r for r in competition.merchant_communities(spark, sf001).collect()}
    assert sorted(got) == nodes.tolist()
    member = np.array([got[m].community for m in nodes.tolist()])
    for name in np.unique(member):
        inside = nodes[member == name]
        assert inside.min() == name and {got[m].n_merchants for m in inside.tolist()} == {len(inside)}
    quality = _modularity(weights, member)
    for i in range(len(nodes)):
        for name in (*np.unique(member), -1):
            moved = member.copy()
            moved[i] = name
            assert _modularity(weights, moved) <= quality + 1e-8
    groups = dict(duck(sf001, "SELECT merchant_id, merchant_group FROM merchants WHERE merchant_group IS NOT NULL"))
    listed = np.unique([str(groups.get(m, m)) for m in nodes.tolist()], return_inverse=True)[1]
    assert quality >= _modularity(weights, listed)


def test_planted_communities_are_found_and_unlinked_merchants_stay_alone(spark):
    ends = [(a, b, 0.4 if a // 10 == b // 10 else 0.01) for a in range(40) for b in range(40) if a != b]
    ends += [(m, m, 1.0) for m in (*range(40), 90, 91)]
    merchants = spark.createDataFrame([(m, "one" if m % 2 else None) for m in range(95)], "merchant_id bigint, merchant_group string")
    got = com.merchant_communities(spark.createDataFrame(ends, AFFINITY), merchants)
    assert {tuple(r) for r in got.collect()} == {(m, m // 10 * 10, 10) for m in range(40)} | {(90, 90, 1), (91, 91, 1)}
    assert com.merchant_communities(spark.createDataFrame([], AFFINITY), merchants).count() == 0


def test_switches_between_neighbouring_snapshots_only(spark):
    rows = [
        (1, 10, "q1"), (1, 10, "q1"), (1, 11, "q2"), (1, 10, "q3"),  # there and back
        (2, 10, "q1"), (2, 20, "q2"),  # to another group
        (3, 10, "q1"),  # gone altogether
        (4, 10, "q1"), (4, 10, "q2"), (4, 11, "q2"),  # stays and joins
        (5, 10, "q1"), (5, None, "q2"), (5, 12, "q4"), (6, 30, "q4"),
    ]
    merchants = spark.createDataFrame([(10, "A"), (11, "A"), (12, "A"), (20, "B"), (30, None)], "merchant_id bigint, merchant_group string")
    got = switching.merchant_switches(switching.usage_changes(spark.createDataFrame(rows, ACTIVITY)), merchants)
    assert {tuple(r) for r in got.collect()} == {("q2", 10, 11, 1, 4, 0.25), ("q3", 11, 10, 1, 2, 0.5)}


def test_held_out_rules_without_matching_baskets(spark):
    def baskets(rows):
        return spark.createDataFrame([(r,) for r in rows], "items array<bigint>")

    model = bk.fit(baskets([[1, 2], [1, 2], [3, 4]]), 0.1)
    rules, itemsets = bk.association_rules(model), bk.frequent_itemsets(model)
    got = {(tuple(r[0]), r[1]): tuple(r)[4:] for r in bk.rule_holdout(rules, itemsets, baskets([[1, 2], [1], [3]])).collect()}
    assert got == {((1,), 2): (2, 1, 0.5, 1.5), ((2,), 1): (1, 1, 1.0, 1.5), ((3,), 4): (1, 0, 0.0, None), ((4,), 3): (0, 0, None, None)}
    assert {tuple(r)[4:] for r in bk.rule_holdout(rules, itemsets, baskets([])).collect()} == {(0, 0, None, None)}
    nothing = bk.fit(baskets([]), 0.1)
    assert bk.rule_holdout(bk.association_rules(nothing), bk.frequent_itemsets(nothing), baskets([[1]])).count() == 0
