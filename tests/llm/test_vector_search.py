"""Exact vector search against brute force, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from merchlens.llm import vector_search

SCHEMA = "vec_id long, embedding array<double>, score string, rank int"


def _rows():
    """Clusters, ties, a much repeated vector, long and short vectors, and rows that take no part."""
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    near = [(centres[i % 6] + draw.normal(size=8) / 9).tolist() for i in range(500)]
    copies = [near[0]] * 120
    odd = [None, [], [0.5], [1.0] * 12, [None] * 8, [1.0, None], [math.nan] * 8, [math.inf] + [0.0] * 7, [-0.3] * 8]
    rows = [(i * 5 + 7, vector, "kept out", 1) for i, vector in enumerate(near + copies + odd)]
    return [*rows, (None, near[1], "", 0), *rows[:30]]


def _long(score):
    return max(-vector_search.MOST, min(vector_search.MOST, score))


def _brute_force(rows, asks, k, scale):
    vectors = {}
    for i, vector, *_ in rows:
        if i is not None and vector is not None and all(v is not None and math.isfinite(v) for v in vector):
            vectors[i] = [math.floor(v * scale) for v in vector]
    found = set()
    for query in filter(asks, vectors):
        scores = sorted((-_long(sum(a * b for a, b in zip(vectors[query], vector))), i) for i, vector in vectors.items() if i != query)
        found |= {(query, place + 1, i, -score) for place, (score, i) in enumerate(scores[:k])}
    return found


@pytest.mark.parametrize("scale", [1024, 2**27, 2**35])
def test_equals_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(vector_search, "ANNULUS_ROWS", 32)
    rows = _rows()
    got = vector_search.nearest(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 11 == 0, 7, scale)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(row) for row in got.collect()} == _brute_force(rows, lambda i: i % 11 == 0, 7, scale)


def test_fewer_rows_than_asked_for(spark):
    rows = [(i, [float(i), 1.0], None, None) for i in range(3)]
    got = vector_search.nearest(spark.createDataFrame(rows, SCHEMA), F.lit(True), 10, 1)
    assert {tuple(row) for row in got.collect()} == _brute_force(rows, lambda i: True, 10, 1)
    assert vector_search.nearest(spark.createDataFrame(rows[:1], SCHEMA), F.lit(True)).count() == 0


def test_empty_table(spark):
    assert vector_search.nearest(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_bounds_rule_out_far_annuli(spark):
    """The bound never lies below a product, and far annuli of a clustered set fall below near ones."""
    draw = np.random.default_rng(1)
    vectors = np.floor(np.repeat(np.eye(8) * 1000, 50, axis=0) + draw.normal(size=(400, 8)) * 20)
    pivots = vector_search.fit_pivots(vectors, 8)
    distances = vector_search.pivot_distances(vectors, pivots)
    nearest = distances.argmin(1)
    order = np.lexsort([distances[np.arange(400), nearest], nearest])
    shard = vector_search.Shard(order, vectors[order], nearest[order], distances[order, nearest[order]], pivots)
    bounds = vector_search.reach(vectors, distances[:, shard.pivot], shard.near, shard.far, shard.norm)
    best = np.maximum.reduceat(vectors @ shard.vectors.T, shard.starts, axis=1)
    assert (bounds >= best).all()
    tenth = np.sort(vectors @ vectors.T, axis=1)[:, -10]
    assert (bounds < tenth[:, None]).any(1).all()
