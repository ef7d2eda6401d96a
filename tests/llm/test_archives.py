"""Archive files: sizes, single records, keys without a value (all archives are made up)."""

from __future__ import annotations

import gzip
import random

import pyarrow as pa
from pyspark.sql import functions as F

from merchlens.llm.archives import packed, payload_digest, payload_report, read_arc, read_warc, write_warc
from merchlens.session import new_work_dir

OPENING = b"filedesc://x 0.0.0.0 20200101000000 text/plain 14\n1 0 Crawler\n\n\n\n"


def _archive(payloads):
    """A version 1 archive of ``(key, payload)``; a key of None leaves its header field out."""
    records = []
    for key, payload in payloads:
        http = b"HTTP/1.0 200 OK\r\n" + (b"" if key is None else b"X-Key: %d\r\n" % key) + b"\r\n"
        records.append(b"http://a/ 1.2.3.4 20200102030405 text/html %d\n" % (len(http) + len(payload)) + http + payload + b"\n")
    return bytearray(OPENING + b"".join(records))


def test_files_end_by_bytes_and_keep_every_record(spark):
    draw = random.Random(3)
    payloads = [draw.randbytes(20_000) for _ in range(40)]
    # Repeated payloads, one of them without a key and one whose key occurs twice; the empty payload twice.
    rows = [*enumerate(payloads), (None, payloads[7]), (50, payloads[7]), (7, payloads[7]), (60, b""), (None, b""), (None, b"alone")]
    files = spark.createDataFrame([("a", _archive(rows[:25])), ("b", _archive(rows[25:]))], "path string, content binary").coalesce(1)
    key = F.regexp_extract("http", r"X-Key: (\d+)", 1)
    key = F.when(key != "", key.cast("long"))
    write_warc(read_arc(files), path := new_work_dir(spark, "warc"), key, file_bytes=100_000)
    written = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("length", "content").collect()
    assert len(written) >= 7 and max(r.length for r in written) < 130_000
    for row in written:  # whole gzip files
        assert gzip.decompress(row.content).startswith(b"WARC/1.1\r\n")

    got = [tuple(r) for r in payload_report(read_warc(spark, path), key).collect()]
    first = {payload: min(k for k, p in rows if p == payload and k is not None) for payload in {p for k, p in rows if k is not None}}
    kinds = {}
    for k, size, digest, kind, refers in got:
        kinds.setdefault(digest, []).append(kind)
        assert kind == "response" or refers == first[next(p for p in first if payload_digest(p) == digest)]
        assert kind == "revisit" or refers is None
    assert sorted((str(k), size, digest) for k, size, digest, *_ in got) == sorted((str(k), len(p), payload_digest(p)) for k, p in rows)
    assert all(x.count("response") == 1 for x in kinds.values())
    assert {k for k, _, _, kind, _ in got if kind == "response"} == {*range(40), 60, None}


def test_records_are_gzip_members_of_their_own():
    """The last byte, a zero, is left to the writer; so it is for a record whose length has no such byte."""
    records = [b"first", b"", b"x" * (17 << 20)]
    for held in (records, records[:1]):
        files = [f for batch in packed(iter([pa.record_batch({"record": pa.array(held, pa.binary())})]), 1 << 30) for f in batch["file"].to_pylist()]
        assert len(files) == 1 and gzip.decompress(files[0] + b"\0") == b"".join(held)


def test_no_archives(spark):
    none = spark.createDataFrame([], "path string, content binary")
    write_warc(read_arc(none), path := new_work_dir(spark, "warc"), F.col("date"))
    assert read_warc(spark, path).count() == 0
