"""Token ids of documents in compressed binary shards.

A shard holds neighbouring documents in ascending id order::

    frames        one zstandard frame per document, all with one shared dictionary
    index         per document: id, tokens, end of its frame (three int64 arrays)
    footer        shard number, documents, bytes per id, dictionary hash (8 bytes), magic
    line feed     one byte

A short document is read by its index entry and the dictionary alone, which
lies beside the shards.  The dictionary is trained on a bounded sample.
"""

from __future__ import annotations

import struct
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchlens.llm.encoders import TokenizerFile, encoder, tokenizer_path
from merchlens.llm.words import slices
from merchlens.session import new_work_dir
from merchlens.sources.tables import read_table

#: Text per shard.
SHARD_BYTES = 24 << 20
#: Documents, ids of each and bytes of the dictionary sample and the dictionary.
SAMPLE_DOCS, SAMPLE_IDS, DICTIONARY_BYTES = 2000, 2048, 64 << 10
FOOTER = "<qqq8s8s"
MAGIC = b"IDSHARD1"


def _train(samples: list[bytes]) -> bytes:
    """A shared dictionary; corpora too small for one get an empty dictionary."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(data: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(data)} if data else {}


def write_token_files(
    docs: DataFrame, file: TokenizerFile, path: str, end_id: int | None = None, id_bytes: int = 2,
    id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Encode every text and write shards to ``path``/shards and the dictionary to ``path``/dictionary.

    ``end_id`` is appended to every document; ``id_bytes`` is 2 or 4.  A null
    text is an empty one.  Rows with a null id come first; equal ids stay together.
    """
    spark = docs.sparkSession
    held = spark.sparkContext.broadcast(tuple(file))
    kind = {2: "<u2", 4: "<u4"}[id_bytes]
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows, size = own.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()

    def arrays(batch):
        ids, bounds = encoder(TokenizerFile(*held.value)).encode(batch["text"])
        end = np.array([] if end_id is None else [end_id], np.uint32)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.concatenate([ids[a:b], end]).astype(kind, casting="same_kind")

    def sample(batches):
        for batch in slices(batches, "text"):
            yield pa.record_batch({"ids": pa.array([x[:SAMPLE_IDS].tobytes() for x in arrays(batch)], pa.binary())})

    chosen = own.where(F.pmod(F.xxhash64("id"), F.lit(rows // SAMPLE_DOCS + 1)) == 0).limit(2 * SAMPLE_DOCS)
    dictionary = _train([r.ids for r in chosen.mapInArrow(sample, "ids binary").collect()])
    shared = spark.sparkContext.broadcast(dictionary)

    def shard(batches):
        press = zstandard.ZstdCompressor(level=3, **_dictionary(shared.value))
        frames, names, counts = [], [], []
        for batch in slices(batches, "text"):
            names += batch["id"].to_pylist()
            for found in arrays(batch):
                frames.append(press.compress(found.tobytes()))
                counts.append(len(found))
        if names:
            ends = np.cumsum([len(x) for x in frames])
            index = np.array([[-(2**63) if x is None else x for x in names], counts, ends], dtype="<i8")
            footer = struct.pack(FOOTER, TaskContext.get().partitionId(), len(names), id_bytes, sha256(shared.value).digest()[:8], MAGIC)
            yield pa.record_batch({"shard": pa.array([b"".join([*frames, index.tobytes(), footer])], pa.binary())})

    ordered = own.repartitionByRange(size // SHARD_BYTES + 1, "id").sortWithinPartitions("id")
    _write_bytes(ordered.mapInArrow(shard, "shard binary"), "shard", f"{path}/shards")
    _write_bytes(spark.createDataFrame([(bytearray(dictionary),)], "data binary").coalesce(1), "data", f"{path}/dictionary")


def _write_bytes(df: DataFrame, column: str, path: str) -> None:
    """Each row's bytes and a line feed, as they are, by the text writer (which commits whole tasks)."""
    df.select(F.col(column).cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def _index(data: bytes) -> tuple[int, int, bytes, np.ndarray]:
    """Shard number, bytes per id, dictionary hash and the index (ids, tokens, frame ends)."""
    end = len(data) - struct.calcsize(FOOTER) - 1
    number, count, id_bytes, mark, magic = struct.unpack(FOOTER, data[end:-1])
    if magic != MAGIC:
        raise ValueError("not a shard of token ids")
    return number, id_bytes, mark, np.frombuffer(data[end - 24 * count : end], "<i8").reshape(3, -1)


def open_shard(data: bytes, dictionary: bytes):
    """Shard number, and an iterator over (id, the document's token ids)."""
    number, id_bytes, mark, (ids, counts, ends) = _index(data)
    if mark != sha256(dictionary).digest()[:8]:
        raise ValueError("the shard was written with another dictionary")
    unpress = zstandard.ZstdDecompressor(**_dictionary(dictionary))

    def documents():
        start = 0
        for name, size, stop in zip(ids.tolist(), counts.tolist(), ends.tolist()):
            found = unpress.decompress(data[start:stop], max_output_size=size * id_bytes)
            yield None if name == -(2**63) else name, np.frombuffer(found, f"<u{id_bytes}")
            start = stop

    return number, documents()


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` and, unless left out, ``ids``."""
    data = bytes(spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/dictionary").first()["content"])[:-1]
    shared = spark.sparkContext.broadcast(data)

    def read(batches):
        for batch in batches:
            for content in batch["content"]:
                number, documents = open_shard(content.as_buffer().to_pybytes(), shared.value)
                rows = [(name, len(x), crc32(x.astype("<u4").tobytes()), x if with_ids else None) for name, x in documents]
                counts = np.array([r[1] for r in rows])
                out = {
                    "shard": pa.array([number] * len(rows), pa.int64()), "doc_id": pa.array([r[0] for r in rows], pa.int64()),
                    "before": pa.array(np.cumsum(counts) - counts, pa.int64()), "n_tokens": pa.array(counts, pa.int64()),
                    "ids_crc32": pa.array([r[2] for r in rows], pa.int64()),
                }
                if with_ids:
                    out["ids"] = pa.array([r[3] for r in rows], pa.list_(pa.int32()))
                yield pa.record_batch(out)

    schema = "shard long, doc_id long, before long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    # The Arrow batch of a file row is as large as the file; take one at a time.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/shards").select("content")
    found = files.mapInArrow(read, schema)

    def count(batches):
        for batch in batches:
            found = [_index(content.as_buffer().to_pybytes()) for content in batch["content"]]
            sums = [int(index[1].sum()) for *_, index in found]
            yield pa.record_batch({"shard": pa.array([x[0] for x in found], pa.int64()), "total": pa.array(sums, pa.int64())})

    totals = files.mapInArrow(count, "shard long, total long")
    # One row per shard: the only step that sees them all.
    starts = totals.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("first"))
    return found.join(starts, "shard").select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids
    )


def document_token_files(spark: SparkSession, data_dir: str, out_dir: str | None = None, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's word-BPE ids, each document ended by id 1, and read them back."""
    out_dir = out_dir or new_work_dir(spark, "token-files")
    file = TokenizerFile.read(tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    write_token_files(read_table(spark, data_dir, "documents").select("doc_id", "text"), file, out_dir, end_id=1)
    return read_token_files(spark, out_dir, with_ids=False)
