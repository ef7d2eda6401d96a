"""Removal of word windows that already occurred earlier in the corpus.

Every window of ``size`` consecutive words gets a Rabin-Karp hash.  Documents
are cut into chunks of neighbouring ids; each chunk sends every distinct hash
once to the bucket that counts it, so a passage shared by a third of all
documents costs one entry per chunk.  A bucket tells each chunk which of its
hashes an earlier chunk already had, and the chunk merges all repeated windows
into maximal intervals and cuts them out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchlens.llm.words import freed, pack, slices, text_bytes, unpack, window_hashes, word_hashes
from merchlens.sources.tables import read_table

WINDOW = 20
#: Text per chunk, and text whose window hashes share a bucket.
CHUNK_BYTES = 8 << 20
CUT = "struct<n_words:bigint,n_removed:bigint,spans:array<struct<start:bigint,end:bigint>>>"


def _chunk_starts(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> tuple[np.ndarray, int]:
    """Ids at which a new chunk begins, and the text's size.

    Tasks report the first id and the size of runs of half a chunk at most (a
    longer text comes alone); the runs of all tasks are then joined to chunks,
    so a chunk's size does not depend on how many partitions there are.
    """

    def runs(batches):
        for batch in batches:
            if batch.num_rows:
                size = batch["size"].to_numpy()
                firsts = np.flatnonzero(np.diff((np.cumsum(size) - size) // (chunk_bytes // 2), prepend=-1))
                yield pa.record_batch({"id": batch["id"].take(pa.array(firsts)), "size": pa.array(np.add.reduceat(size, firsts))})

    rows = (
        docs.select("id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(runs, "id long, size long")
        .toPandas()
        .sort_values("id")
    )
    ids, size = rows["id"].to_numpy(np.int64), rows["size"].to_numpy(np.int64)
    return np.unique(ids[np.diff((np.cumsum(size) - size) // chunk_bytes, prepend=0) > 0]), int(size.sum())


def _windows(table: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first word of every window of a chunk, and where each document's words start."""
    hashes, firsts, bounds, before = [], [], [np.zeros(1, np.int64)], 0
    for part in slices(iter(table.combine_chunks().to_batches()), "text"):
        words = word_hashes(part["text"])
        of = np.repeat(np.arange(part.num_rows), np.diff(words.bounds))
        found = window_hashes(words.hashes, size)
        whole = np.flatnonzero(of[: len(found)] == of[size - 1 :]) if len(found) else np.zeros(0, np.int64)
        hashes.append(found[whole])
        firsts.append(whole + before)
        bounds.append(words.bounds[1:] + before)
        before += len(words.hashes)
    return np.concatenate(hashes), np.concatenate(firsts), np.concatenate(bounds)


def _in_order(table: pa.Table) -> pa.Table:
    return table.take(pc.sort_indices(table, [("id", "ascending"), ("text", "ascending")]))


def remove_repeated_windows(docs: DataFrame, size: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every repeated window of ``size`` words cut from the text.

    A word goes if any window covering it also starts earlier: in a smaller
    id, or earlier in the same document.  Windows are judged on the input.
    Returns a row per input row: ``doc`` (the input row with the shortened
    text, otherwise untouched) and ``cut``, a struct of ``n_words``,
    ``n_removed`` and ``spans`` (maximal removed word intervals, end excluded).

    A null text has no words and stays null; texts under ``size`` words stay.
    Rows with a null id come first; rows that share an id are taken in order of their text.
    """
    spark = docs.sparkSession
    own = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("id"),
        F.col(text_col).alias("text"),
        F.struct(F.lit(0).alias("one"), *[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("rest"),
    )
    starts, total = _chunk_starts(own)
    starts = spark.sparkContext.broadcast(starts)
    buckets = total // CHUNK_BYTES + 1

    @F.pandas_udf("long")
    def chunk_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts.value, ids.to_numpy(), side="right"))

    def send(key, table):
        found = np.unique(_windows(table, size)[0])
        edges = np.array([(b << 64) // buckets for b in range(1, buckets)], dtype=np.uint64)
        parts = np.split(found, np.searchsorted(found, edges))
        full = [b for b, part in enumerate(parts) if len(part)]
        return pa.table({
            "bucket": pa.array(full, pa.int64()),
            "chunk": pa.array([key[0].as_py()] * len(full), pa.int64()),
            "hashes": pa.array([pack(parts[b]) for b in full], pa.binary()),
        })

    def compare(table):
        table = table.sort_by("chunk")
        lists = [unpack(x) for x in table["hashes"].to_pylist()]
        found = np.concatenate(lists)
        row = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
        order = np.argsort(found, kind="stable")
        again = order[1:][found[order[1:]] == found[order[:-1]]]
        again.sort()
        parts = np.split(found[again], np.searchsorted(row[again], np.arange(1, len(lists))))
        full = [i for i, part in enumerate(parts) if len(part)]
        return pa.table({
            "chunk": table["chunk"].take(pa.array(full, pa.int64())),
            "hashes": pa.array([pack(parts[i]) for i in full], pa.binary()),
        })

    def cut(table, seen):
        table = _in_order(table)
        hashes, firsts, bounds = _windows(table, size)
        order = np.argsort(hashes, kind="stable")
        again = np.zeros(len(hashes), dtype=bool)
        again[order[1:][hashes[order[1:]] == hashes[order[:-1]]]] = True
        if seen.num_rows:
            earlier = np.sort(np.concatenate([unpack(x) for x in seen["hashes"].to_pylist()]))
            at = np.minimum(np.searchsorted(earlier, hashes), len(earlier) - 1)
            again |= earlier[at] == hashes
        cover = np.zeros(bounds[-1] + 1, dtype=np.int32)
        np.add.at(cover, firsts[again], 1)
        np.add.at(cover, firsts[again] + size, -1)
        gone = np.cumsum(cover)[:-1] > 0
        return _cut_texts(table, gone, bounds)

    chunked = own.withColumn("chunk", chunk_of("id"))
    sent = chunked.groupBy("chunk").applyInArrow(lambda key, table: freed(send(key, table)), "bucket long, chunk long, hashes binary")
    seen = sent.groupBy("bucket").applyInArrow(lambda table: freed(compare(table)), "chunk long, hashes binary")
    schema = T.StructType([own.schema["rest"], T.StructField("text", T.StringType()), T.StructField("cut", T.DataType.fromDDL(CUT))])
    done = chunked.groupBy("chunk").cogroup(seen.groupBy("chunk")).applyInArrow(lambda table, seen: freed(cut(table, seen)), schema)
    columns = [F.col("text").alias(text_col) if c == text_col else F.col(f"rest.`{c}`") for c in docs.columns]
    return done.select(F.struct(*columns).alias("doc"), "cut")


def _cut_texts(table: pa.Table, gone: np.ndarray, bounds: np.ndarray) -> pa.Table:
    """The chunk's texts without the words marked in ``gone``; other bytes stay as they are."""
    texts, counts, removed, spans = [], [], [], []
    row = 0
    for part in slices(iter(table.combine_chunks().to_batches()), "text"):
        words = word_hashes(part["text"])
        data, offsets = text_bytes(part["text"])
        for i, value in enumerate(part["text"]):
            a, b = int(bounds[row]), int(bounds[row + 1])
            lost = gone[a:b]
            n = int(lost.sum())
            counts.append(b - a)
            removed.append(n)
            if not n:
                texts.append(value.as_py())
                spans.append([])
            else:
                edges = np.flatnonzero(np.diff(lost, prepend=False, append=False))
                pairs = edges.reshape(-1, 2)
                first = np.append(words.starts[words.bounds[i] : words.bounds[i + 1]], offsets[i + 1])
                keep, at = [], int(offsets[i])
                for s, e in pairs:
                    keep.append(data[at : first[s]].tobytes())
                    at = int(first[e])
                keep.append(data[at : offsets[i + 1]].tobytes())
                texts.append(b"".join(keep).decode())
                spans.append([{"start": int(s), "end": int(e)} for s, e in pairs])
            row += 1
    cut = pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
        ["n_words", "n_removed", "spans"],
    )
    return pa.table({"rest": table["rest"], "text": pa.array(texts, pa.string()), "cut": cut})


def repeated_window_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many went as repeats, and a digest of the words kept."""
    done = remove_repeated_windows(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("doc.text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return done.select("doc.doc_id", "cut.n_words", "cut.n_removed", F.sha2(words, 256).alias("kept_sha256"))
