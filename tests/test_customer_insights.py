"""Applied rules, category sequences, lost keys, segment changes and cluster profiles, on made-up rows and by their laws."""

from __future__ import annotations

import math
import random
from decimal import Decimal
from itertools import combinations

import numpy as np

from merchlens.operators import activity as act
from merchlens.operators import baskets as bk
from merchlens.operators import segments as seg
from merchlens.plans import clustering, matrices
from merchlens.plans import baskets as basket_plans

RULES = "antecedent array<bigint>, consequent bigint, confidence double, support double, lift double"


def test_rules_reach_exactly_the_customers_they_fit(spark):
    draw = random.Random(2)
    used = {c: set(draw.sample(range(12), draw.randint(1, 9))) | {0} for c in range(80)}
    antecedents = [tuple(sorted(draw.sample(range(12), draw.randint(1, 4)))) for _ in range(60)] + [(99,), (0, 99)]
    rules = {(x, y): (draw.random(), 3 * draw.random()) for x in antecedents for y in draw.sample(range(14), 3) if y not in x}
    pairs = spark.createDataFrame([(c, m) for c, ms in used.items() for m in ms], "customer_id bigint, merchant_id bigint")
    table = spark.createDataFrame([(list(x), y, c, 0.1, lift) for (x, y), (c, lift) in rules.items()], RULES)
    want = {}
    for customer, merchants in used.items():
        for (x, y), (confidence, lift) in rules.items():
            if merchants.issuperset(x) and y not in merchants:
                best = want.get((customer, y), (0, 0, 0))
                want[customer, y] = max(best[0], confidence), max(best[1], lift), best[2] + 1
    got = bk.apply_rules(pairs, table)
    assert {(r[0], r[1]): tuple(r[2:]) for r in got.collect()} == want
    assert bk.apply_rules(pairs, table.limit(0)).count() == 0


def _follows(sequence, pattern):
    at = 0
    for items in sequence:
        at += at < len(pattern) and pattern[at] <= items
    return at == len(pattern)


def test_category_sequences_equal_brute_force(spark):
    draw = random.Random(6)
    months = {c: {202300 + m: draw.sample("ABCDE", draw.randint(1, 3)) for m in draw.sample(range(1, 13), draw.randint(1, 4))} for c in range(33)}
    lines = [(c, category, f"{m}15") for c, by_month in months.items() for m, items in by_month.items() for category in items]
    lines += [*lines[:40], (None, "A", "20230115"), (500, None, "20230115")]
    feed = spark.createDataFrame(lines, "customer_id bigint, category string, txn_date string")
    sequences = [[set(by_month[m]) for m in sorted(by_month)] for by_month in months.values()]
    least = math.ceil(0.1 * len(sequences))
    sets = [frozenset(items) for n in range(1, 6) for items in combinations("ABCDE", n)]
    want, longer = {}, [()]
    while longer:
        grown = [(*pattern, items) for pattern in longer for items in sets]
        counts = {pattern: sum(_follows(sequence, pattern) for sequence in sequences) for pattern in grown}
        longer = [pattern for pattern, n in counts.items() if n >= least]
        want |= {tuple(tuple(sorted(items)) for items in pattern): counts[pattern] for pattern in longer}
    got = bk.frequent_sequences(bk.customer_sequences(bk.monthly_baskets(feed, "category")), 0.1).collect()
    assert {tuple(map(tuple, r.pattern)): r.freq for r in got} == want and len(got) == len(want)


def test_category_sequences_of_an_empty_feed(spark, tmp_path):
    spark.createDataFrame([], "customer_id bigint, category string, txn_date string").write.parquet(str(tmp_path / "card_txns.parquet"))
    assert basket_plans.category_sequences(spark, str(tmp_path)).count() == 0


def test_lost_keys_find_their_merchant_unless_it_is_ambiguous(spark):
    lines = [(key, 2, Decimal("1.50")) for key in ("N-1", "n-1 ", "n-1 ", " N-2", "É-3", "é-3", "new", None)]
    lines.append(("n-1 ", 1, Decimal("-4.00")))
    feed = spark.createDataFrame(lines, "merchant_key string, txn_count bigint, txn_amount decimal(18,2)")
    known = spark.createDataFrame(
        [("N-1", 1), ("N-1 ", 1), ("N-2", 2), ("n-2", 7), ("É-3", 3)], "merchant_key string, merchant_id bigint"
    )
    got = {r.merchant_key: tuple(r)[1:] for r in act.unmapped_keys(feed, known).collect()}
    assert got == {
        "n-1 ": (3, 5, Decimal("-1.00"), 1), " N-2": (1, 2, Decimal("1.50"), None),
        "é-3": (1, 2, Decimal("1.50"), None), "new": (1, 2, Decimal("1.50"), None),
    }


def test_several_segment_changes_of_one_customer(spark):
    history = [
        (1, 202303, "Constant"), (1, 202304, "Constant"), (1, 202305, "Dropped"), (1, 202305, "Dropped"),
        (1, 202306, "Constant"), (1, 202306, "Accelerate"), (1, 202308, "Accelerate"), (2, 202301, "Dropped"),
    ]
    periods = seg.segment_periods(spark.createDataFrame(history, "customer_id bigint, month_id int, segment string"))
    used = [
        (1, 202301, 10), (1, 202303, 11), (1, 202304, 12), (1, 202305, 12), (1, 202306, 13), (1, 202307, 10),
        (1, 202312, 11), (1, 202401, 13), (2, 202302, 10), (3, 202302, 10),
    ]
    got = seg.gained_and_dropped(periods, spark.createDataFrame(used, "customer_id bigint, month_id int, merchant_id bigint"))
    first, second = (1, 202305, "Constant", "Dropped"), (1, 202308, "Dropped", "Accelerate")
    assert {tuple(r) for r in got.collect()} == {
        (*first, 11, "dropped"), (*first, 13, "gained"), (*first, 10, "gained"),
        (*second, 10, "dropped"), (*second, 12, "dropped"), (*second, 11, "gained"),
    }


def test_cluster_profiles_are_the_clusters_centres(spark, sf0001):
    profiles = clustering.cluster_profiles(spark, sf0001).toPandas()
    vectors = matrices.binary_customer_vectors(spark, sf0001).toPandas()
    used = np.zeros((len(vectors), vectors["size"].max()))
    for row, indices in enumerate(vectors["indices"]):
        used[row, list(indices)] = 1
    sizes = profiles.groupby("cluster").cluster_customers.agg(["min", "max"])
    assert (sizes["min"] == sizes["max"]).all() and sizes["min"].sum() == len(vectors)
    reach = profiles.groupby("merchant_id").merchant_customers.sum()
    assert (reach == used.sum(0)[reach.index]).all() and len(reach) == (used.sum(0) > 0).sum()
    lift = profiles.share / (used.mean(0)[profiles.merchant_id])
    assert np.allclose(profiles.lift, lift) and np.allclose(profiles.share, profiles.merchant_customers / profiles.cluster_customers)

    centres = np.zeros((sizes.index.max() + 1, used.shape[1]))
    centres[profiles.cluster, profiles.merchant_id] = profiles.share
    distances = ((used[:, None] - centres[sizes.index]) ** 2).sum(2)
    clear = np.diff(np.sort(distances, axis=1)[:, :2], axis=1)[:, 0] > 1e-6
    again = np.bincount(distances.argmin(1), minlength=len(sizes))
    assert np.abs(again - sizes["min"].to_numpy()).sum() <= 2 * (~clear).sum()
