"""Conversion of legacy ARC web archives to WARC, and reading WARC back.

An ARC file opens with a version block that names the fields of its record
header lines; every record is one such line, as many bytes as the line's last
field declares, and a line feed.  The converter gives each record what WARC
asks for beyond that: an identifier, an ISO timestamp, a record type and a
payload digest.  Records whose payload was archived before become revisits.
"""

from __future__ import annotations

import gzip
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from io import BytesIO
from typing import BinaryIO
from uuid import UUID

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of a record header line, by ARC version.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "mime", "length"),
    "2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "file", "length"),
}
RECORD = "source string, offset long, url string, ip string, date string, http string, payload binary, payload_digest string"
#: Bytes after which a WARC file ends (its last record may pass them); a file is read by one task.
FILE_BYTES = 32 << 20
#: Payload bytes after which a batch of records is handed on.
BATCH_BYTES = 4 << 20
ARCHIVED = "id string, type string, refers_to string, url string, date string, http string, payload_digest string, payload binary"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def arc_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and content of every record after the version block."""
    line_end = data.index(b"\n")
    length = int(data[:line_end].rsplit(b" ", 1)[1])
    version = data[line_end + 1 : line_end + 2].decode()
    fields = ARC_FIELDS[version]
    at = line_end + 1 + length
    while True:
        while data[at : at + 1] == b"\n":  # one line feed ends a record; writers may add more
            at += 1
        if at >= len(data):
            return
        line_end = data.index(b"\n", at)
        # Only the first field can hold spaces.
        values = data[at:line_end].decode("utf-8", "replace").rsplit(" ", len(fields) - 1)
        header = dict(zip(fields, values, strict=True))
        end = line_end + 1 + int(header["length"])
        yield at, header, data[line_end + 1 : end]
        at = end


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _split_http(content: bytes, mime: str) -> tuple[str, bytes]:
    """HTTP header lines and payload; a record without a header gets one, and every header a length."""
    head, gap, payload = content.partition(b"\r\n\r\n")
    if not gap or not content.startswith(b"HTTP/"):
        head, payload = f"HTTP/1.0 200 OK\r\nContent-Type: {mime}".encode(), content
    lines = [x for x in head.decode("latin-1").split("\r\n") if not x.lower().startswith("content-length:")]
    return "\r\n".join([*lines, f"Content-Length: {len(payload)}"]), payload


def read_arc(files: DataFrame) -> DataFrame:
    """Records of ARC files given as ``path`` and ``content`` (the ``binaryFile`` source); null or empty content has none."""

    def read(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for offset, header, body in arc_records(content.as_py()) if content.is_valid and len(content.as_buffer()) else ():
                    http, payload = _split_http(body, header["mime"])
                    rows.append((path.as_py(), offset, header["url"], header["ip"], header["date"], http, payload, payload_digest(payload)))
                    size += len(payload)
                    if size > BATCH_BYTES:
                        yield _batch(rows, RECORD)
                        rows, size = [], 0
                yield _batch(rows, RECORD)

    return files.select("path", "content").mapInArrow(read, RECORD)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [x.split() for x in schema.split(", ")]
    return pa.record_batch({name: pa.array([r[k] for r in rows], kinds[kind]) for k, (name, kind) in enumerate(fields)})


def http_field(name: str, http: str = "http") -> Column:
    """A field of an HTTP header, null when it has none of that name."""
    value = F.regexp_extract(F.col(http), rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def _record_id() -> Column:
    """The same record of the same archive always gets the same identifier."""
    name = F.sha1(F.concat_ws(" ", "source", F.col("offset").cast("string")))
    return F.concat_ws("-", *[F.substring(name, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])


def packed(batches: Iterator[pa.RecordBatch], file_bytes: int) -> Iterator[pa.RecordBatch]:
    """Contents of WARC files, each record gzipped by itself, without the last byte of each file.

    A gzip member ends in its length, whose highest byte is zero up to 16 MB.
    The text writer's line end supplies that zero.
    """
    members, size = [], 0

    def ended():
        if members[-1][-1]:
            members.append(gzip.compress(b"", mtime=0))
        return pa.record_batch({"file": pa.array([b"".join(members)[:-1]], pa.binary())})

    for batch in batches:
        for record in batch["record"]:
            members.append(gzip.compress(record.as_buffer(), 6, mtime=0))
            size += len(members[-1])
            if size > file_bytes:
                yield ended()
                members, size = [], 0
    if members:
        yield ended()


def write_warc(records: DataFrame, path: str, first_by: Column, file_bytes: int = FILE_BYTES) -> None:
    """Write ARC records as WARC files below ``path``, every record a gzip member that can be read by itself.

    Of the records with equal payloads, the one with the smallest ``first_by``
    (then the smallest identifier) is the response that the others revisit; a
    null ``first_by`` comes last.
    """
    named = records.withColumn("id", _record_id()).withColumn("rank", F.struct(first_by.isNull().alias("none"), first_by.alias("by"), "id"))
    firsts = named.groupBy("payload_digest").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("copies"))
    firsts = firsts.where("copies > 1").select(F.col("payload_digest").alias("of"), F.col("first.id").alias("refers_to"))
    placed = named.join(firsts, F.col("payload_digest") == F.col("of"), "left")
    revisit = F.col("refers_to").isNotNull() & (F.col("refers_to") != F.col("id"))

    stamp = F.regexp_replace(F.rpad("date", 14, "0"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    http = F.concat("http", F.lit("\r\n\r\n")).cast("binary")
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), "id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "), stamp),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {PROFILE}\r\nWARC-Refers-To: <urn:uuid:"), "refers_to", F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    record = F.concat(header.cast("binary"), block, F.lit(b"\r\n\r\n"))
    files = placed.select(record.alias("record")).mapInArrow(lambda batches: packed(batches, file_bytes), "file binary")
    files.select(F.col("file").cast("string")).write.options(lineSep="\0", maxRecordsPerFile="1").text(path)


def warc_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record, by declared lengths."""
    while archive.readline():  # the version line
        fields = {}
        while line := archive.readline().decode().rstrip("\r\n"):
            name, _, value = line.partition(":")
            fields[name.lower()] = value.strip()
        yield fields, archive.read(int(fields["content-length"]))
        archive.read(4)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``id``, ``type``, ``refers_to``, ``url``, ``date``, ``http``, ``payload_digest`` and ``payload`` of every record.

    A revisit has no payload of its own; its digest and HTTP length are those of the full payload.
    """

    def bare(value):
        return None if value is None else str(UUID(value.strip("<>")))

    def read(batches):
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for fields, block in warc_records(gzip.open(BytesIO(content.as_buffer()))):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    revisit = fields["warc-type"] == "revisit"
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    if not revisit and payload_digest(payload) != digest:
                        raise ValueError(f"damaged record {fields['warc-record-id']}")
                    rows.append((
                        bare(fields["warc-record-id"]), fields["warc-type"], bare(fields.get("warc-refers-to")),
                        fields["warc-target-uri"], fields["warc-date"], http.decode(), digest, None if revisit else payload,
                    ))
                    size += len(payload)
                    if size > BATCH_BYTES:
                        yield _batch(rows, ARCHIVED)
                        rows, size = [], 0
                yield _batch(rows, ARCHIVED)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(read, ARCHIVED)


def convert(files: DataFrame, path: str, first_by: Column) -> DataFrame:
    """Convert ARC files to WARC files below ``path``; returns the records read back."""
    write_warc(read_arc(files), path, first_by)
    return read_warc(files.sparkSession, path)


def payload_report(records: DataFrame, key: Column) -> DataFrame:
    """``key``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` of records read from WARC files.

    ``refers_to`` is the ``key`` of the response that a revisit refers to.
    """
    rows = records.select(
        key.alias("key"), http_field("Content-Length").cast("long").alias("payload_bytes"), "payload_digest",
        F.col("type").alias("record_type"), "id", F.col("refers_to").alias("response"),
    )
    responses = rows.where("record_type = 'response'").select(F.col("id").alias("response"), F.col("key").alias("refers_to"))
    return rows.drop("id").join(responses, "response", "left").drop("response")
