"""Recommendations from hidden tastes: factors of customers and merchants learnt by alternating least squares.

A customer's score for a merchant is the dot product of their two vectors.
Only whether a customer used a merchant counts, not how often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlens.operators.prepare import dense_ids

#: Seed of the first factors, so that runs are repeatable.
SEED = 20_240_101
#: Scores held at a time by a task.
BLOCK_SCORES = 4_000_000


def number_pairs(pairs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pairs as ``customer, merchant`` numbers, and the numbers of customers and of merchants.

    The solver takes 32-bit numbers only, so ids are numbered from 0.
    """
    customers = dense_ids(pairs, "customer_id", "customer")
    merchants = dense_ids(pairs, "merchant_id", "merchant")
    numbered = pairs.join(customers, "customer_id").join(merchants, "merchant_id")
    return numbered.select(F.col("customer").cast("int").alias("customer"), F.col("merchant").cast("int").alias("merchant")), customers, merchants


def fit_factors(numbered: DataFrame, rank: int, iterations: int = 10) -> ALSModel:
    """Fit factors of ``rank`` numbers to the pairs, every other pair counting as a weak no."""
    als = ALS(
        rank=rank, maxIter=iterations, regParam=0.1, alpha=10.0, implicitPrefs=True, seed=SEED,
        userCol="customer", itemCol="merchant", ratingCol="used",
    )
    return als.fit(numbered.withColumn("used", F.lit(1.0)))


def load_factors(path: str) -> ALSModel:
    return ALSModel.load(path)


def best_unused(model: ALSModel, numbered: DataFrame, n: int = 5) -> DataFrame:
    """``customer, rank, merchant, score``: each customer's ``n`` best merchants that they don't use yet.

    Ties go to the smaller merchant number.  The merchants' factors are sent to
    every task (a few hundred bytes for each merchant); customers are scored in
    blocks, so neither the scores nor the used merchants become rows.
    """
    factors = model.itemFactors.orderBy("id").toArrow()
    merchants = factors["id"].to_numpy()
    items = numbered.sparkSession.sparkContext.broadcast(
        (merchants, np.array(factors["features"].combine_chunks().flatten(), dtype=float).reshape(len(merchants), -1))
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merchants, vectors = items.value
        size = max(1, BLOCK_SCORES // len(merchants))
        for batch in (whole.slice(at, size) for whole in batches for at in range(0, whole.num_rows, size)):
            scores = batch["features"].flatten().to_numpy().astype(float).reshape(batch.num_rows, -1) @ vectors.T
            owner = np.repeat(np.arange(batch.num_rows), batch["used"].value_lengths().to_numpy())
            scores[owner, np.searchsorted(merchants, batch["used"].flatten().to_numpy())] = -np.inf
            # Only scores that reach a customer's n-th best are sorted.
            nth = max(0, len(merchants) - n)
            least = np.partition(scores, nth, axis=1)[:, nth, None]
            row, chosen = np.nonzero((scores >= least) & (scores > -np.inf))
            order = np.lexsort((chosen, -scores[row, chosen], row))
            row, chosen = row[order], chosen[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            row, chosen, rank = row[rank < n], chosen[rank < n], rank[rank < n]
            columns = [batch["customer"].to_numpy()[row], (rank + 1).astype(np.int32), merchants[chosen], scores[row, chosen]]
            yield pa.record_batch(columns, ["customer", "rank", "merchant", "score"])

    used = numbered.groupBy("customer").agg(F.collect_list("merchant").alias("used"))
    rows = model.userFactors.withColumnRenamed("id", "customer").join(used, "customer")
    return rows.select("customer", "features", "used").mapInArrow(score, "customer int, rank int, merchant int, score double")
