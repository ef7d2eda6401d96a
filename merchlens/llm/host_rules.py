"""Quality rules judged per document and per host.

Each document is measured by simple text rules.  A host whose documents fail a
rule unusually often is unreliable as a whole: failure rates per host are
shrunk towards the corpus with a beta prior fitted to all hosts, so a host with
few documents needs more evidence, and hosts above a rule's limit lose even the
documents that pass on their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchlens.llm.words import IS_SPACE, find_words, mix, segment_hashes, slices, text_bytes, window_hashes
from merchlens.session import checkpointed
from merchlens.sources.tables import read_table

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
REPEAT_WINDOW = 5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Failures of one document, as SQL over its measures.
RULES = {
    "short": "n_words < 10",
    "repeats": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "lines": "10 * n_dup_lines > n_words",
}
#: Names of rejected hosts are sent to all tasks up to this many bytes; beyond, they are joined by shuffling.
SENT_BYTES = 64 << 20
#: A host is rejected when its shrunk failure rate for any rule is above this.
HOST_LIMIT = 0.5


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the keys that occur more than once, and of those that occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    twice, before = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    before[order[1:][same]] = True
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, before


def _measure(column: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = text_bytes(column)
    n = len(offsets) - 1
    starts, ends = find_words(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    of = np.repeat(np.arange(n), np.diff(bounds))
    points = ~IS_SPACE[data] & ((data & 0xC0) != 0x80)

    def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[at])

    # Lines that hold a word, equal to an earlier line of the same text.
    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    held = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[held], line_ends[held]
    line_ends = line_ends - (data[line_ends - 1] == 10)
    line_of = np.searchsorted(offsets, line_starts, side="right") - 1
    lines = segment_hashes(data, line_starts, line_ends) ^ mix(line_of.astype(np.uint64))
    dup_lines = np.bincount(line_of[_repeated(lines)[1]], minlength=n)

    # Words inside windows that the same text holds twice or more.
    windows = window_hashes(segment_hashes(data, starts, ends), REPEAT_WINDOW)
    whole = np.flatnonzero(of[: len(windows)] == of[REPEAT_WINDOW - 1 :]) if len(windows) else np.zeros(0, np.int64)
    found = whole[_repeated(windows[whole] ^ mix(of[whole].astype(np.uint64)))[0]]
    cover = np.bincount(found, minlength=len(starts) + 1) - np.bincount(found + REPEAT_WINDOW, minlength=len(starts) + 1)
    return {
        "n_words": np.diff(bounds),
        "word_chars": per_text(points, offsets),
        "n_symbols": per_text(SYMBOLS[data], offsets),
        "n_dup_lines": dup_lines,
        "n_repeat_words": per_text(np.cumsum(cover)[:-1] > 0, bounds),
    }


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` as a struct ``doc`` without its text, and the text's measures as columns.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal
    an earlier line) and ``n_repeat_words`` (words in five-word windows that the
    text holds at least twice).  A null or blank text measures 0 throughout.
    """

    def measure(batches):
        for batch in slices(batches, "text"):
            yield pa.record_batch({"doc": batch["doc"], **{k: pa.array(v, pa.int64()) for k, v in _measure(batch["text"]).items()}})

    rest = docs.select(
        F.struct(F.lit(0).alias("one"), *[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("doc"),
        F.col(text_col).alias("text"),
    )
    schema = T.StructType([rest.schema["doc"], *[T.StructField(name, T.LongType()) for name in MEASURES]])
    return rest.mapInArrow(measure, schema)


def host_verdicts(measured: DataFrame, host: Column, rules: dict[str, str] = RULES, limit: float = HOST_LIMIT) -> DataFrame:
    """Per host: documents, shrunk failure rate of each rule, and ``host_failed``.

    The prior of each rule is the beta distribution whose mean and variance are
    those of the hosts' failure rates (weighted by documents for the mean).
    """
    hosts = measured.where(host.isNotNull()).groupBy(host.alias("host")).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.expr(rule).cast("double")).alias(name) for name, rule in rules.items()]
    )
    total = F.sum("n")
    facts = hosts.agg(*[x for name in rules for x in (
        (F.sum(name) / total).alias(f"{name}_mean"), F.var_pop(F.col(name) / F.col("n")).alias(f"{name}_var"),
    )]).first().asDict()
    judged = hosts
    failed = F.lit(False)
    for name in rules:
        mean, var = facts[f"{name}_mean"] or 0.0, facts[f"{name}_var"] or 0.0
        # Method of moments; hosts that all agree give a strong prior, never an endless one.
        strength = min(max(mean * (1 - mean) / var - 1, 1.0), 1000.0) if var > 0 else 1000.0
        rate = (F.col(name) + mean * strength) / (F.col("n") + strength)
        judged = judged.withColumn(f"{name}_rate", rate)
        failed = failed | (rate > limit)
    return judged.select("host", "n", *[f"{name}_rate" for name in rules], failed.alias("host_failed"))


def judge_documents(docs: DataFrame, host_col: str = "source", text_col: str = "text") -> DataFrame:
    """Measures, own verdict (``base_failed``) and final verdict (``kept``) of every document.

    A document without a host is judged on its own text alone.
    """
    measured = checkpointed(text_measures(docs, text_col))
    hosts = host_verdicts(measured, F.col(f"doc.`{host_col}`"))
    base = F.expr(f"{RULES['short']} or {RULES['repeats']}")
    failed = checkpointed(hosts.where("host_failed").select("host", "host_failed"))
    # A host can hold a large share of all documents, so they are shuffled by host only if they must be.
    if (failed.agg(F.sum(F.octet_length("host") + 32)).first()[0] or 0) <= SENT_BYTES:
        failed = F.broadcast(failed)
    return (
        measured.withColumn("base_failed", base)
        .join(failed, F.col(f"doc.`{host_col}`") == F.col("host"), "left")
        .withColumn("kept", ~F.col("base_failed") & F.col("host_failed").isNull())
        .drop("host", "host_failed")
    )


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures and quality verdict of every document, hosts taken from ``source``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return judge_documents(docs).select(
        "doc.doc_id", *MEASURES, "base_failed", "kept"
    )
