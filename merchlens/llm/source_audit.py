"""How far the sources of each language diverge in the terms they use.

A term is a run of ASCII letters and non-ASCII characters, A-Z lower-cased.  Each
language keeps the terms that enough of its documents hold.  A source's smoothed
share of a term, in billionths, is compared with every other source's and with
the whole language's.

Terms travel as 64-bit digests.  Texts are read a second time for kept digests
only: their smallest and largest strings show which digests stand for several
terms, and those few are counted again by their text.  Otherwise text is joined
back just for the terms that are returned.

Null text, lang or source count as ''.  Documents are counted by row, so repeated
rows count again.  A text of any length is read whole, in one task.  An empty
table gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchlens.llm.words import find_words, segment_hashes, slices, text_bytes
from merchlens.session import stored
from merchlens.sources.tables import read_table

#: Documents of a language that a kept term occurs in, and terms returned for each source.
MIN_DOCS, TOP_TERMS = 30, 50
#: Bytes of text counted at a time; terms and sources compared in one task.
SLICE_BYTES, BLOCK_TERMS, BLOCK_SOURCES = 4 << 20, 2048, 512
#: Most bits in the filter that texts of kept digests pass (16 MB); beyond that it lets more pass, never fewer.
FILTER_BITS = 1 << 27

FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
NO_LETTER = np.array([byte < 128 and not chr(byte).isalpha() for byte in range(256)])

TERM = ["lang", "digest", "variant"]


class Terms:
    """The terms of a slice of documents: which distinct term each is, and the text it stands in."""

    def __init__(self, texts: pa.Array, digest_bits: int):
        data, offsets = text_bytes(texts)
        starts, ends = find_words(data, offsets, NO_LETTER)
        sizes = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
        letters = FOLD[data[~NO_LETTER[data]]]
        found = pa.StringArray.from_buffers(len(starts), pa.py_buffer(sizes), pa.py_buffer(letters)).dictionary_encode()
        self.number, self.distinct = found.indices.to_numpy(), found.dictionary
        self.text = np.searchsorted(offsets, starts, side="right") - 1
        data, offsets = text_bytes(self.distinct)
        self.digests = (segment_hashes(data, offsets[:-1], offsets[1:]) >> np.uint64(64 - digest_bits)).view(np.int64)


def _passes(digests: np.ndarray, bits: np.ndarray) -> np.ndarray:
    at = digests & (len(bits) * 64 - 1)
    return (bits[at >> 6] >> (at & 63)) & 1 == 1


def digest_filter(digests: DataFrame) -> np.ndarray:
    """A bitmap of bounded size that every one of ``digests`` passes, and few others."""
    size = min(FILTER_BITS, max(64, 1 << (16 * digests.count()).bit_length()))
    at = F.col("digest").bitwiseAND(F.lit(size - 1))
    words = digests.select(F.shiftright(at, 6).alias("word"), F.expr("shiftleft(1L, cast(digest & 63 as int))").alias("bit"))
    table = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.int64)
    bits[table["word"].to_numpy()] = table["bits"].to_numpy()
    return bits


def count_terms(docs: DataFrame, digest_bits: int, only: np.ndarray | None = None) -> DataFrame:
    """``n`` occurrences and ``docs`` with each digest by lang and source; with ``only``, those that pass it, by their text (``variant``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            terms = Terms(part["text"], digest_bits)
            lang, source = part["lang"].dictionary_encode(), part["source"].dictionary_encode()
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            size = len(terms.distinct) or 1
            held, times = np.unique(terms.text * size + terms.number, return_counts=True)
            key = group[held // size] * size + held % size
            order = np.argsort(key, kind="stable")
            first = np.flatnonzero(np.diff(key[order], prepend=-1))
            if not len(first):
                continue
            key, n, docs = key[order][first], np.add.reduceat(times[order], first), np.diff(first, append=len(order))
            if only is not None:
                passed = _passes(terms.digests[key % size], only)
                key, n, docs = key[passed], n[passed], docs[passed]
            group, term = key // size, key % size
            variant = terms.distinct if only is not None else pa.array([""] * size)
            columns = [
                lang.dictionary.take(pa.array(group // len(source.dictionary))), source.dictionary.take(pa.array(group % len(source.dictionary))),
                terms.digests[term], variant.take(pa.array(term)), n, docs,
            ]
            yield pa.record_batch(columns, ["lang", "source", "digest", "variant", "n", "docs"])

    counted = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, digest long, variant string, n long, docs long")
    return counted.groupBy("lang", "source", "digest", "variant").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def term_texts(docs: DataFrame, digest_bits: int, only: np.ndarray) -> DataFrame:
    """The smallest (``low``) and largest (``high``) string behind each digest that passes ``only``, by lang."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            terms = Terms(part["text"], digest_bits)
            lang = part["lang"].dictionary_encode()
            size = len(terms.distinct) or 1
            key = np.unique(lang.indices.to_numpy().astype(np.int64)[terms.text] * size + terms.number)
            key = key[_passes(terms.digests[key % size], only)]
            yield pa.record_batch(
                [lang.dictionary.take(pa.array(key // size)), terms.digests[key % size], terms.distinct.take(pa.array(key % size))], ["lang", "digest", "text"]
            )

    texts = docs.select("lang", "text").mapInArrow(read, "lang string, digest long, text string")
    return texts.groupBy("lang", "digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))


def kept_terms(docs: DataFrame, min_docs: int, digest_bits: int) -> tuple[DataFrame, DataFrame]:
    """Occurrences ``n`` of each kept term by lang and source, and the ``text`` of each kept term."""

    def frequent(counts: DataFrame) -> DataFrame:
        return counts.groupBy(TERM).agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).select(TERM)

    counts = stored(count_terms(docs, digest_bits), "term-counts")
    kept = stored(frequent(counts), "kept-digests")
    texts = stored(kept.join(term_texts(docs, digest_bits, digest_filter(kept)), ["lang", "digest"]), "term-texts")
    shared = texts.where("low < high").select("lang", "digest")
    terms = texts.where("low = high").select(*TERM, F.col("low").alias("text"))
    counts = counts.join(terms.select(TERM), TERM)
    if not shared.isEmpty():
        again = stored(count_terms(docs, digest_bits, digest_filter(shared)).join(shared, ["lang", "digest"]), "shared-digests")
        split = frequent(again)
        counts = counts.unionByName(again.join(split, TERM))
        terms = terms.unionByName(split.withColumn("text", F.col("variant")))
    return stored(counts.drop("docs"), "kept-counts"), terms


def share(n: str, total: str) -> Column:
    """1 plus the smoothed share of ``n`` in ``total`` over the lang's ``terms``, in whole billionths."""
    return F.expr(f"1 + ((cast({n} as decimal(20, 0)) + 5) * 1000000000bd) div (cast({total} as decimal(20, 0)) + 5bd * terms)")


def _differences(table: pa.Table) -> pa.Table:
    """Summed differences of shares between the sources of two blocks, over one block of terms.

    Rows without a digest give each source's share of a term that it doesn't use.
    Differences of those shares count for every term of the lang at once, in the
    first block of terms, and each block adds by how much its own terms change that.
    """
    unused, used = table.filter(table["digest"].is_null()), table.filter(table["digest"].is_valid())
    sources, base, side = unused["source"].combine_chunks(), unused["p"].to_numpy(), unused["side"].to_numpy()
    digest = np.unique(used["digest"].to_numpy(), return_inverse=True)[1]
    variant = used["variant"].combine_chunks().dictionary_encode()
    columns, term = np.unique(digest * (len(variant.dictionary) + 1) + variant.indices.to_numpy(), return_inverse=True)
    shares = np.repeat(base[:, None], len(columns), axis=1)
    shares[pc.index_in(used["source"], sources).to_numpy(), term] = used["p"].to_numpy()

    first, a, b, terms = [table[name][0].as_py() for name in ("block", "a", "b", "terms")]
    every = terms if first == 0 else 0
    source, item, value = [], [], []
    for row in range(len(sources)):
        others = np.flatnonzero(side == (b if side[row] == a else a))
        others = others[others != row]
        source.append(np.full(len(others), row))
        item.append(others)
        value.append(np.abs(shares[others] - shares[row]).sum(1) + (every - len(columns)) * np.abs(base[others] - base[row]))
    source, item = [sources.take(pa.array(np.concatenate(x))) for x in (source, item)]
    return pa.table({"lang": pa.repeat(table["lang"][0], len(source)), "source": source, "item": item, "value": np.concatenate(value)})


def source_distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``value``, the summed difference of term shares, for every ordered pair of a lang's sources."""
    side = F.expr("pmod(xxhash64(source), source_blocks)")
    other = F.explode(F.expr("sequence(0L, source_blocks - 1)"))
    used = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "digest", "variant", share("n", "total").alias("p"), "terms", "source_blocks",
        F.expr("pmod(xxhash64(digest, variant), term_blocks)").alias("block"),
    )
    unused = groups.select(
        "lang", "source", F.lit(None).cast("long").alias("digest"), F.lit("").alias("variant"),
        F.when(F.col("terms") > 0, share("0", "total")).otherwise(0).alias("p"), "terms", "source_blocks",
        F.explode(F.expr("sequence(0L, term_blocks - 1)")).alias("block"),
    )
    rows = used.unionByName(unused).withColumn("side", side).withColumn("other", other)
    rows = rows.withColumn("a", F.least("side", "other")).withColumn("b", F.greatest("side", "other")).drop("other", "source_blocks")
    parts = rows.groupBy("lang", "block", "a", "b").applyInArrow(_differences, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def typical_terms(counts: DataFrame, terms: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms whose share in a source exceeds the lang's the most; only those at a source's top get their text."""
    whole = counts.groupBy(TERM).agg(F.sum("n").alias("whole"))
    above = counts.join(whole, TERM).join(groups, ["lang", "source"]).select(
        *TERM, "source", (share("n", "total") - share("whole", "lang_total")).alias("value")
    ).where("value > 0")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    tied = above.withColumn("place", F.rank().over(best)).where(F.col("place") <= top)
    named = tied.join(terms, TERM).select("lang", "source", F.col("text").alias("item"), "value")
    return named.withColumn("rank", F.row_number().over(best.orderBy(F.desc("value"), "item"))).where(F.col("rank") <= top)


def audit(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS, digest_bits: int = 64) -> DataFrame:
    """For each lang and source: its distance to every other source (part ``pair``) and its most typical terms (part ``term``).

    ``rank`` counts from 1 within a part, by ``value`` and then ``item``.  Sources
    without kept terms have distances only.
    """
    docs = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    counts, terms = kept_terms(docs, min_docs, digest_bits)
    sources = docs.select("lang", "source").distinct()
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    whole = Window.partitionBy("lang")
    groups = sources.join(totals, ["lang", "source"], "left").join(terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left")
    groups = stored(
        groups.fillna(0).withColumn("lang_total", F.sum("total").over(whole))
        .withColumn("term_blocks", F.expr(f"terms div {BLOCK_TERMS} + 1"))
        .withColumn("source_blocks", F.floor((F.count(F.lit(1)).over(whole) - 1) / BLOCK_SOURCES) + 1),
        "source-totals",
    )
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_distances(counts, groups).withColumn("rank", F.row_number().over(by_value))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    typical = typical_terms(counts, terms, groups, top)
    return pairs.withColumn("part", F.lit("pair")).select(columns).union(typical.withColumn("part", F.lit("term")).select(columns))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of ``documents``."""
    return audit(read_table(spark, data_dir, "documents"))
