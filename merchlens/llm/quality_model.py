"""Graded text quality by ordinal cumulative-link regression.

One latent score per document, the sum of weights shared by all grades over
hashed words and text-shape bins, is compared with ordered thresholds:
P(grade <= j) = sigmoid(threshold_j - score).  The model gives the expected
grade and the probability of reaching each grade.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.llm.words import FOLDED, find_words, segment_hashes, slices, text_bytes
from merchlens.sources.tables import read_table

#: Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 12_000
HASH_BITS = 18
#: Documents are selected from this probability of the top grade.
SELECT_FROM = 0.5

LETTER = np.zeros(256, dtype=bool)
LETTER[128:] = True
LETTER[[*range(65, 91), *range(97, 123), 39]] = True
UPPER = np.zeros(256, dtype=bool)
UPPER[65:91] = True
SYMBOL = np.zeros(256, dtype=bool)
SYMBOL[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"()-?"]] = True
DIGIT = np.zeros(256, dtype=bool)
DIGIT[48:58] = True
#: Upper edges of the bins of every text-shape share.
SHARE_EDGES = np.array([0.0, 0.005, 0.01, 0.02, 0.04, 0.08, 0.15, 0.25, 0.4, 0.55, 0.7, 0.85])
SHAPES = 6
WIDTH = (1 << HASH_BITS) + SHAPES * (len(SHARE_EDGES) + 1)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers present in each text, and where each text's features start.

    Features are the distinct hashed words (runs of letters, case folded) and
    one bin for each share: symbols, capitals, digits, letters, distinct words,
    and how much of the text its most frequent word takes.
    """
    data, offsets = text_bytes(column)
    n = len(offsets) - 1
    marked = np.where(LETTER[data], data, np.uint8(32))
    starts, ends = find_words(marked, offsets)
    word = (segment_hashes(data, starts, ends, FOLDED) >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    bounds = np.searchsorted(starts, offsets)
    of = np.repeat(np.arange(n), np.diff(bounds))
    keys, counts = np.unique(of << HASH_BITS | word, return_counts=True)
    doc = keys >> HASH_BITS

    def total(flags):
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])

    size, words = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(bounds), 1)
    most = np.zeros(n)
    np.maximum.at(most, doc, counts)
    shares = [
        total(SYMBOL[data]) / size, total(UPPER[data]) / size, total(DIGIT[data]) / size, total(LETTER[data]) / size,
        np.bincount(doc, minlength=n) / words, np.where(words >= 20, most / words, 0),
    ]
    bins = [
        np.searchsorted(SHARE_EDGES, share) + (1 << HASH_BITS) + k * (len(SHARE_EDGES) + 1) for k, share in enumerate(shares)
    ]
    all_docs = np.concatenate([doc, np.tile(np.arange(n), SHAPES)])
    order = np.argsort(all_docs, kind="stable")
    found = np.concatenate([keys & ((1 << HASH_BITS) - 1), *bins])[order]
    return found.astype(np.int32), np.searchsorted(all_docs[order], np.arange(n + 1))


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of each grade from 1 up or a better one, a row per text."""
        score = np.diff(np.concatenate([[0.0], np.cumsum(self.weights[found], dtype=np.float64)])[bounds])
        return 1 / (1 + np.exp(self.thresholds[None, :] - score[:, None]))


def fit_ordinal(found: np.ndarray, bounds: np.ndarray, grades: np.ndarray, levels: int, rounds: int = 150, decay: float = 2e-4) -> OrdinalModel:
    """Maximum-likelihood weights and ordered thresholds, by Adam on the whole sample."""
    row = np.repeat(np.arange(len(grades)), np.diff(bounds))
    below = np.array([(np.sum(grades < j) + 1) / (len(grades) + 2) for j in range(1, levels)])
    first = np.log(below / (1 - below))
    # Thresholds are a first value and positive gaps, so they stay in order.
    params = np.concatenate([np.zeros(WIDTH), first[:1], np.log(np.maximum(np.diff(first), 0.1))])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, rounds + 1):
        gaps = np.exp(params[WIDTH + 1 :])
        thresholds = params[WIDTH] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(row, weights=params[found], minlength=len(grades))
        cumulative = 1 / (1 + np.exp(np.clip(score[:, None] - thresholds[None, :], -60, 60)))
        full = np.column_stack([np.zeros(len(grades)), cumulative, np.ones(len(grades))])
        slope = full * (1 - full)
        every = np.arange(len(grades))
        chance = np.maximum(full[every, grades + 1] - full[every, grades], 1e-12)
        by_score = (slope[every, grades + 1] - slope[every, grades]) / chance / len(grades)
        by_edge = np.zeros((len(grades), levels + 1))
        by_edge[every, grades + 1] -= slope[every, grades + 1] / chance / len(grades)
        by_edge[every, grades] += slope[every, grades] / chance / len(grades)
        edge = by_edge.sum(axis=0)[1:levels]
        tail = np.cumsum(edge[::-1])[::-1]
        slopes = np.concatenate([np.bincount(found, weights=by_score[row], minlength=WIDTH), tail[:1], tail[1:] * gaps])
        slopes[:WIDTH] += decay * params[:WIDTH]
        mean = 0.9 * mean + 0.1 * slopes
        square = 0.99 * square + 0.01 * slopes**2
        params = params - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    thresholds = params[WIDTH] + np.concatenate([[0.0], np.cumsum(np.exp(params[WIDTH + 1 :]))])
    return OrdinalModel(params[:WIDTH].astype(np.float32), thresholds)


def train(docs: DataFrame, ratings: DataFrame, levels: int, id_col: str = "doc_id", text_col: str = "text", rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fit on at most ``rows`` rated documents, chosen by a hash of their id.

    ``ratings`` holds ``id_col`` and ``grade`` from 0 to ``levels`` - 1.  Without
    a single rated document every text gets the same even probabilities.
    """
    chosen = ratings.select(F.col(id_col).alias("rated"), "grade").where("rated is not null and grade is not null")
    chosen = chosen.orderBy(F.xxhash64("rated"), "grade").limit(rows)
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, F.col("id") == F.col("rated"))

    def extract(batches):
        for batch in slices(batches, "text"):
            found, bounds = features(batch["text"])
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(found))
            yield pa.record_batch({"grade": batch["grade"].cast(pa.int32()), "found": lists})

    table = sample.select("text", "grade").mapInArrow(extract, "grade int, found array<int>").toArrow()
    if not table.num_rows:
        return OrdinalModel(np.zeros(WIDTH, np.float32), np.zeros(levels - 1))
    lists = table["found"].combine_chunks()
    bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    return fit_ordinal(lists.flatten().to_numpy(), bounds, table["grade"].to_numpy().astype(np.int64), levels)


def grade(docs: DataFrame, model: OrdinalModel, text_col: str = "text") -> DataFrame:
    """``doc`` (the input row), ``expected_grade`` and ``reach``, the chance of each grade from 1 up.

    A null text is graded as an empty one.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def reach(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(iter([pa.record_batch({"text": texts})]), "text"):
            out += held.value.reach(*features(part["text"])).tolist()
        return pa.array(out, pa.list_(pa.float64()))

    graded = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), reach(F.col(text_col)).alias("reach"))
    return graded.withColumn("expected_grade", F.aggregate("reach", F.lit(0.0), lambda a, b: a + b))


#: Grades of a labelled document: toxic, poor, good.
LEVELS = 3


def label_grades(labels: DataFrame) -> DataFrame:
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2).alias("grade"))


def selected() -> Column:
    """Whether a graded document is likelier than not to have the top grade."""
    return F.element_at("reach", -1) >= SELECT_FROM


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade, chance of each grade and selection of every document."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs, label_grades(read_table(spark, data_dir, "labels")), LEVELS)
    return grade(docs.select("doc_id", "text"), model).select(
        "doc.doc_id", "expected_grade", F.element_at("reach", 1).alias("p_not_toxic"),
        F.element_at("reach", 2).alias("p_good"), selected().alias("selected"),
    )
