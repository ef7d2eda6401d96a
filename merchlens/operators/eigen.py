"""Eigenvectors of a covariance matrix that is too wide for one machine's memory.

The rows of the matrix are held in blocks.  Two blocks at a time meet in a
task, which turns their rows until they are orthogonal (the one-sided Jacobi
method).  Once every row is orthogonal to every other, the rows point along the
eigenvectors, and their lengths are the eigenvalues.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlens.functions.columns import vector_parts
from merchlens.llm.words import freed
from merchlens.session import new_work_dir

#: Rows of the matrix in one block; a task holds two blocks.
BLOCK_ROWS = 350

#: Sweeps end when no two rows met with a larger cosine; the turns of that sweep leave about its square.
MAX_COSINE = 1e-8

#: A piece is a number of matrix rows: their ids, lengths and values as the bytes of NumPy arrays, since Spark is slow
#: at arrays of thousands of numbers.
_PIECE = "cosine double, ids binary, lengths binary, data binary"


def _meeting(row: np.ndarray, turn: int, blocks: int, width: int) -> np.ndarray:
    """The pair of blocks that each row belongs to: all blocks meet once in ``blocks - 1`` turns, as in a round-robin tournament."""
    block = row.astype(np.int64) * blocks // width
    seat = np.where(block == 0, 0, (block - 1 + turn) % (blocks - 1) + 1)
    return np.minimum(seat, blocks - 1 - seat).astype(np.int32)


def _pieces(row: np.ndarray, cosine: float, values: np.ndarray, pair: np.ndarray) -> pa.RecordBatch:
    """One piece for each pair of blocks that the rows go to."""
    length, pairs = np.linalg.norm(values, axis=1), np.unique(pair)
    held = [[x[pair == p].tobytes() for p in pairs] for x in (row.astype(np.int32), length, values)]
    columns = [pa.array(np.full(len(pairs), cosine)), *(pa.array(x, pa.binary()) for x in held), pa.array(pairs)]
    return pa.record_batch(columns, ["cosine", "ids", "lengths", "data", "pair"])


def _covariance(vectors: DataFrame, width: int, blocks: int) -> tuple[DataFrame, float]:
    """The rows of the sample covariance plus a multiple of the unit matrix, and that multiple.

    The multiple is the largest variance.  It keeps the eigenvectors and makes
    every eigenvalue positive, so that no row vanishes.
    """
    parts = vectors.select(vector_parts("features").alias("v")).select("v.indices", "v.values")
    indices = F.coalesce("indices", F.sequence(F.lit(0), F.size("values") - 1))
    cells = parts.select(F.arrays_zip(indices.alias("i"), F.col("values").alias("x")).alias("cells"))
    n = vectors.count()
    each = cells.select(F.inline("cells")).groupBy("i").agg(F.sum("x").alias("s"), F.sum(F.col("x") * F.col("x")).alias("s2")).collect()
    sums, squares = np.zeros(width), np.zeros(width)
    for r in each:
        sums[r["i"]], squares[r["i"]] = r["s"], r["s2"]
    shift = float(((squares - sums * sums / n) / (n - 1)).max())

    firsts = cells.select(F.posexplode("cells").alias("at", "a"), "cells")
    met = firsts.select("a", F.explode(F.slice("cells", F.col("at") + 1, F.size("cells"))).alias("b"))
    products = met.groupBy(F.col("a.i").alias("i"), F.col("b.i").alias("j")).agg(F.sum(F.col("a.x") * F.col("b.x")).alias("p"))
    one, other = F.struct("i", "j", "p"), F.struct(F.col("j").alias("i"), F.col("i").alias("j"), "p")
    whole = products.select(F.inline(F.when(F.col("i") == F.col("j"), F.array(one)).otherwise(F.array(one, other))))
    rows = whole.groupBy("i").agg(F.collect_list("j").alias("j"), F.collect_list("p").alias("p"))
    every = vectors.sparkSession.range(width).select(F.col("id").cast("int").alias("row"))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, BLOCK_ROWS) for whole in batches for at in range(0, whole.num_rows, BLOCK_ROWS)):
            row = batch["row"].to_numpy()
            at = np.repeat(np.arange(len(row)), batch["j"].value_lengths().fill_null(0).to_numpy())
            values = np.outer(sums[row], -sums / n)
            values[at, batch["j"].flatten().to_numpy()] += batch["p"].flatten().to_numpy()
            values /= n - 1
            values[np.arange(len(row)), row] += shift
            yield _pieces(row, 0.0, values, _meeting(row, 0, blocks, width))

    return every.join(rows, every["row"] == rows["i"], "left").select("row", "j", "p").mapInArrow(fill, f"{_PIECE}, pair int"), shift


def _turned(turn: int, blocks: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Makes the rows of two blocks orthogonal; the longest go to the first block."""

    def orthogonal(table: pa.Table) -> pa.RecordBatch:
        values = np.concatenate([np.frombuffer(x.as_buffer()) for x in table["data"]]).reshape(-1, width)
        products = values @ values.T
        length = np.sqrt(np.diag(products))
        cosines = np.abs(products / np.outer(length, length))
        np.fill_diagonal(cosines, 0)
        earlier = table["cosine"].to_numpy().max() if turn else 0.0
        values = np.linalg.eigh(products)[1][:, ::-1].T @ values
        row = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.int32) for x in table["ids"]]))
        return _pieces(row, max(cosines.max(), earlier), values, _meeting(row, (turn + 1) % (blocks - 1), blocks, width))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield freed(orthogonal(pa.Table.from_batches(batches)))

    return apply


def covariance_eigenvectors(vectors: DataFrame, width: int, k: int) -> DataFrame:
    """``(component, merchant_id, loading, variance)`` of the sample covariance of ``features``, by variance descending.

    The matrix lies in a working folder between turns, and each turn replaces
    the last but one, so the disk holds it twice at most.
    """
    spark = vectors.sparkSession
    blocks = max(2, -(-width // BLOCK_ROWS))
    blocks += blocks % 2
    work = new_work_dir(spark, "eigenvectors")
    rows, shift = _covariance(vectors, width, blocks)
    rows.write.partitionBy("pair").parquet(f"{work}/0/from=0")

    def meet(pair: int, turn: int, at: int) -> None:
        # The one task of a pair reads the pair's own folders, so nothing is shuffled.
        met = spark.read.schema(_PIECE).parquet(f"{work}/{at}/*/pair={pair}").coalesce(1)
        turned = met.mapInArrow(_turned(turn, blocks, width), f"{_PIECE}, pair int")
        turned.write.mode("overwrite").partitionBy("pair").parquet(f"{work}/{1 - at}/from={pair}")

    at, cosine = 0, 1.0
    with ThreadPoolExecutor(blocks // 2) as pairs:
        while cosine > MAX_COSINE:
            for turn in range(blocks - 1):
                list(pairs.map(lambda pair: meet(pair, turn, at), range(blocks // 2)))
                at = 1 - at
            cosine = spark.read.schema(_PIECE).parquet(f"{work}/{at}/*/*").agg(F.max("cosine")).first()[0]
    found = spark.read.schema(_PIECE).parquet(f"{work}/{at}/*/*")
    lengths = np.zeros(width)
    for piece in found.select("ids", "lengths").collect():
        lengths[np.frombuffer(piece["ids"], np.int32)] = np.frombuffer(piece["lengths"])
    component = np.empty(width, np.int32)
    component[np.argsort(-lengths, kind="stable")] = np.arange(width)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merchants = pa.array(np.arange(width))
        for ids, data in (piece for batch in batches for piece in zip(batch["ids"], batch["data"])):
            for row, values in zip(np.frombuffer(ids.as_buffer(), np.int32), np.frombuffer(data.as_buffer()).reshape(-1, width)):
                if component[row] < k:
                    columns = [np.full(width, component[row]), values / lengths[row], np.full(width, lengths[row] - shift)]
                    first, loading, variance = map(pa.array, columns)
                    yield pa.record_batch([first, merchants, loading, variance], ["component", "merchant_id", "loading", "variance"])

    return found.select("ids", "data").mapInArrow(unpack, "component int, merchant_id long, loading double, variance double")
