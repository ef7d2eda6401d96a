"""Exact top-k search by inner product, over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it.  The index
holds the vectors in that order, cut into shards, so a shard consists of a few
annuli around pivots.  For a query q, a pivot p and a vector x, the triangle
inequality gives |q - x| >= ||q - p| - |x - p||, and so an upper bound of the
inner product of q with everything in an annulus.  A query first searches the
shard that holds it; the k-th score found there rules out most annuli elsewhere,
and it travels only to shards with an annulus that may still hold a better one.

Components are scaled and rounded down to whole numbers first, and products of
whole numbers are exact.  Vectors that are null or hold a null or non-finite
component take no part, nor do rows without an id.  Shorter vectors count as
padded with zeros.  Of rows that share an id, the one with the smallest vector
counts.  Scores beyond a 64-bit integer count as the nearest one.  Other columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchlens.session import stored
from merchlens.sources.tables import read_table

#: Vectors that the pivots are fitted on, and the number of pivots.
SAMPLE, PIVOTS = 8192, 64
#: Components in a shard (which a task holds in memory), vectors in an annulus, and queries compared at a time.
SHARD_VALUES, ANNULUS_ROWS, QUERY_ROWS = 8_000_000, 4096, 512

MOST = 2**63 - 1
INDEX = "shard int, asks boolean, vec_id long, vector binary, norm double, pivot int, distance double, kth long"
KEYED = "vec_id long, asks boolean, vector binary, norm double, pivot int, distance double"
INDEX_NAMES, KEYED_NAMES = [[field.split()[0] for field in schema.split(", ")] for schema in (INDEX, KEYED)]
VALID = "vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"


def whole_numbers(column: pa.Array, width: int, scale: float) -> np.ndarray:
    """One row of scaled, rounded-down components for each vector, padded with zeros to ``width``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out[np.arange(width) < sizes[:, None]] = np.clip(np.floor(values * scale), -1e150, 1e150)
    return out


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def fit_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Centres of the sample after a few rounds of k-means."""
    pivots = sample[np.random.default_rng(7).permutation(len(sample))[:count]]
    for _ in range(8 if len(sample) else 0):
        nearest = pivot_distances(sample, pivots).argmin(1)
        sums = np.zeros_like(pivots)
        np.add.at(sums, nearest, sample)
        sizes = np.bincount(nearest, minlength=len(pivots))[:, None]
        pivots = np.where(sizes > 0, sums / np.maximum(sizes, 1), pivots)
    return pivots


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows, in the cheapest arithmetic that holds them."""
    largest = np.sqrt((a**2).sum(1).max() * (b**2).sum(1).max())
    if largest < 2**53:
        kind = np.float32 if largest < 2**24 else np.float64
        return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    exact = np.array([[int(v) for v in row] for row in a], object) @ np.array([[int(v) for v in row] for row in b], object).T
    return np.clip(exact, -MOST, MOST).astype(np.int64)


def reach(queries: np.ndarray, to_pivot: np.ndarray, near: np.ndarray, far: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """Upper bound of each query's products with each annulus ``near`` to ``far`` from its pivot, whose longest vector has ``norm``."""
    gap = np.maximum(0, np.maximum(near - to_pivot, to_pivot - far))
    squares = (queries**2).sum(1)[:, None] + norm**2
    return (squares - gap**2) / 2 + 1e-6 * (squares + to_pivot**2) + 1  # the last terms cover rounding


class Hits(NamedTuple):
    """Found rows: the query's position, the row's id and the score."""

    query: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


class Shard:
    """The vectors of one shard as annuli around their pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivot: np.ndarray, distance: np.ndarray, pivots: np.ndarray):
        self.ids, self.vectors, self.pivots = ids, vectors, pivots
        first = np.flatnonzero(np.diff(pivot, prepend=-1))
        size = np.diff(first, append=len(ids))
        self.starts = np.concatenate([np.arange(a, a + n, ANNULUS_ROWS) for a, n in zip(first, size)])
        self.ends = np.append(self.starts[1:], len(ids))
        self.pivot, self.near, self.far = pivot[self.starts], distance[self.starts], distance[self.ends - 1]
        self.norm = np.sqrt(np.maximum.reduceat((vectors**2).sum(1), self.starts))

    def best(self, ids: np.ndarray, queries: np.ndarray, kth: np.ndarray, k: int) -> tuple[Hits, np.ndarray]:
        """Each query's ``k`` best rows that score at least ``kth``, and the k-th score known after that."""
        kth, none = kth.copy(), np.zeros(0, np.int64)
        hits = Hits(none, none, none)
        bounds = reach(queries, pivot_distances(queries, self.pivots)[:, self.pivot], self.near, self.far, self.norm)
        for ring in np.argsort(-bounds.max(0)):
            asking = np.flatnonzero(bounds[:, ring] >= kth)
            if not len(asking):
                continue
            rows = slice(self.starts[ring], self.ends[ring])
            scores = products(queries[asking], self.vectors[rows])
            if scores.shape[1] > k and kth[asking].min() == -MOST:  # the query itself may be one of them
                kth[asking] = np.maximum(kth[asking], np.partition(scores, -k - 1, axis=1)[:, -k - 1])
            query, row = np.nonzero(scores >= kth[asking][:, None])
            found = Hits(asking[query], self.ids[rows][row], scores[query, row])
            other = found.ids != ids[found.query]
            hits = Hits(*[np.concatenate([old, new[other]]) for old, new in zip(hits, found)])
            order = np.lexsort([hits.ids, -hits.scores, hits.query])
            hits = Hits(*[x[order] for x in hits])
            rank = np.arange(len(order)) - np.searchsorted(hits.query, hits.query)
            last = rank == k - 1
            kth[hits.query[last]] = np.maximum(kth[hits.query[last]], hits.scores[last])
            hits = Hits(*[x[rank < k] for x in hits])
        return hits, kth


def _packed(vectors: np.ndarray) -> pa.Array:
    kind = np.float32 if np.abs(vectors).max(initial=0) < 2**24 else np.float64
    return pa.array([row.tobytes() for row in vectors.astype(kind)], pa.binary())


def _unpacked(column: pa.Array, width: int) -> np.ndarray:
    return np.array([np.frombuffer(v, np.float32 if len(v) == 4 * width else np.float64) for v in column.to_pylist()], np.float64).reshape(-1, width)


def _arrays(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def build_index(vectors: DataFrame, asks: Column, k: int, scale: float) -> tuple[DataFrame, np.ndarray, int]:
    """The stored index, its pivots and the vectors' width; rows that ``asks`` marks also get their k-th score within their shard."""
    spark = vectors.sparkSession
    valid = vectors.where(VALID)
    count, width = valid.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    width = max(width, 1)
    some = valid.select("embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()["embedding"]
    pivots = fit_pivots(whole_numbers(some, width, scale), PIVOTS)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = whole_numbers(batch["embedding"], width, scale)
                distances = pivot_distances(rows, pivots)
                nearest = distances.argmin(1)
                distance = distances[np.arange(len(rows)), nearest]
                norm = np.sqrt((rows**2).sum(1))
                yield pa.record_batch([batch["vec_id"], batch["asks"], _packed(rows), norm, nearest.astype(np.int32), distance], KEYED_NAMES)

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if batch.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        ids, asking, pivot, distance = _arrays(table, "vec_id", "asks", "pivot", "distance")
        rows = _unpacked(table["vector"], width)
        shard, kth = Shard(ids, rows, pivot, distance, pivots), np.full(len(ids), -MOST)
        for some in np.array_split(queries := np.flatnonzero(asking), len(queries) // QUERY_ROWS + 1):
            if len(some):
                kth[some] = shard.best(ids[some], rows[some], kth[some], k)[1]
        yield from table.append_column("kth", pa.array(kth)).select(INDEX_NAMES).to_batches(max_chunksize=10_000)

    one = valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("asks", F.coalesce(asks, F.lit(False)))
    keyed = one.mapInArrow(key, KEYED)
    shards = max(2 * spark.sparkContext.defaultParallelism, count * width // SHARD_VALUES + 1)
    ranges = keyed.repartitionByRange(shards, "pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
    index = ranges.withColumn("shard", F.spark_partition_id()).mapInArrow(order, INDEX)
    return stored(index, "vector-index"), pivots, width


def nearest(vectors: DataFrame, asks: Column, k: int = 10, scale: float = 1024.0) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` rows that score highest with each row that ``asks`` marks.

    A row never finds its own id; ties go to smaller ids.  Fewer other rows give
    fewer results, and an empty table gives none.
    """
    index, pivots, width = build_index(vectors, asks, k, scale)
    annuli = index.groupBy("shard", "pivot").agg(F.min("distance").alias("near"), F.max("distance").alias("far"), F.max("norm").alias("norm"))
    home, pivot, near, far, norm = _arrays(annuli.toArrow(), "shard", "pivot", "near", "far", "norm")  # a few rows for each shard

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for every shard that may hold one of its best rows."""
        for batch in batches:
            for at in range(0, batch.num_rows, QUERY_ROWS):
                part = batch.slice(at, QUERY_ROWS)
                rows = _unpacked(part["vector"], width)
                bounds = reach(rows, pivot_distances(rows, pivots)[:, pivot], near, far, norm)
                query, ring = np.nonzero(bounds >= part["kth"].to_numpy()[:, None])
                pairs = np.unique(np.stack([home[ring], query]), axis=1)
                sent = part.take(pa.array(pairs[1]))
                yield sent.set_column(0, "shard", pa.array(pairs[0], pa.int32()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hold a shard's vectors, which come first, then answer its queries as they come."""
        number, parts, shard = None, [], None
        for batch in batches:
            homes, asking = _arrays(batch, "shard", "asks")
            runs = np.flatnonzero(np.diff(homes * 2 + asking, prepend=-1))
            for at, end in zip(runs, np.append(runs[1:], batch.num_rows)):
                part = batch.slice(at, end - at)
                if homes[at] != number:
                    number, parts, shard = homes[at], [], None
                if not asking[at]:
                    parts.append(part)
                    continue
                if shard is None:
                    table = pa.Table.from_batches(parts)
                    shard = Shard(*_arrays(table, "vec_id"), _unpacked(table["vector"], width), *_arrays(table, "pivot", "distance"), pivots)
                for start in range(0, part.num_rows, QUERY_ROWS):
                    some = part.slice(start, QUERY_ROWS)
                    ids, kth = _arrays(some, "vec_id", "kth")
                    hits = shard.best(ids, _unpacked(some["vector"], width), kth, k)[0]
                    yield pa.record_batch([ids[hits.query], hits.ids, hits.scores], ["query_id", "vec_id", "score"])

    sent = index.where("asks").mapInArrow(route, INDEX)
    rows = index.withColumn("asks", F.lit(False)).unionByName(sent)
    shards = max(1, len(np.unique(home)))
    found = rows.repartition(shards, "shard").sortWithinPartitions("shard", "asks", "pivot", "distance").mapInArrow(
        scan, "query_id long, vec_id long, score long"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches in ``embeddings`` of every hundredth vector of that table."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
