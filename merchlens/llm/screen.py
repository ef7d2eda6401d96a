"""Joins of texts with some of their keys, in which the texts that match no key stay where they are.

A screen is a bitmap with one bit for each hash value that a key has.  It has a
fixed size and is sent to every task.  Texts whose bit is not set match no key
and are not shuffled; the others are joined exactly, so the results are those of
the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a screen (4 MB), in rows of as many as Spark's bitmaps hold.
SCREEN_BITS, ROW_BITS = 2**25, 2**15


def _screened(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``may_match``: false only if no row of ``keys`` has the same ``key``."""
    slot = F.pmod(F.xxhash64(key), F.lit(SCREEN_BITS))
    bits = keys.groupBy(F.floor(slot / ROW_BITS).alias("screen_row")).agg(F.bitmap_construct_agg(slot % ROW_BITS).alias("screen_bits"))
    byte = F.conv(F.hex(F.substring("screen_bits", (slot % ROW_BITS / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.getbit(byte, (slot % 8).cast("int")) == 1
    joined = rows.join(F.broadcast(bits), F.floor(slot / ROW_BITS) == F.col("screen_row"), "left")
    return joined.select(*rows.columns, F.coalesce(hit, F.lit(False)).alias("may_match"))


def likely_matches(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` that have a ``key`` of ``keys``, and a few others."""
    return _screened(rows, keys, key).where("may_match").drop("may_match")


def without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` that have no ``key`` of ``keys``."""
    screened = _screened(rows, keys, key)
    doubtful = screened.where("may_match").join(keys, key, "left_anti")
    return screened.where("not may_match").unionByName(doubtful).drop("may_match")
