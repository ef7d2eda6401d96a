"""Readers for the input tables.

Each table is read with an explicit schema, so a file whose columns drifted
fails on read instead of silently changing types further down a plan.  Reads
are lazy: filters and column selections applied later reach the Parquet scan
(``PushedFilters`` / ``ReadSchema`` in ``explain``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CARD_TXNS_SCHEMA = T.StructType(
    [
        T.StructField("card_number", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("merchant_key", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("txn_date", T.StringType()),
        T.StructField("txn_count", T.LongType()),
        T.StructField("txn_amount", T.DecimalType(18, 2)),
        T.StructField("segment", T.StringType()),
        T.StructField("cross_border", T.IntegerType()),
        T.StructField("posted_at", T.TimestampNTZType()),
    ]
)

STORE_ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("txn_count", T.LongType()),
        T.StructField("txn_amount", T.DecimalType(18, 2)),
        T.StructField("snapshot_dt", T.StringType()),
    ]
)

MERCHANT_MAP_SCHEMA = T.StructType(
    [
        T.StructField("merchant_key", T.StringType()),
        T.StructField("merchant_id", T.LongType()),
    ]
)

MERCHANTS_SCHEMA = T.StructType(
    [
        T.StructField("merchant_id", T.LongType()),
        T.StructField("merchant_group", T.StringType()),
        T.StructField("merchant_name", T.StringType()),
    ]
)

CUSTOMER_SEGMENTS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("month_id", T.IntegerType()),
        T.StructField("segment", T.StringType()),
    ]
)

SCHEMAS = {
    "card_txns": CARD_TXNS_SCHEMA,
    "store_activity": STORE_ACTIVITY_SCHEMA,
    "merchant_map": MERCHANT_MAP_SCHEMA,
    "merchants": MERCHANTS_SCHEMA,
    "customer_segments": CUSTOMER_SEGMENTS_SCHEMA,
}

#: Quarter-end date of the most recent activity snapshot.
LATEST_SNAPSHOT = "20241231"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def card_txns(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "card_txns")


def store_activity(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "store_activity")


def merchant_map(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "merchant_map")


def merchants(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "merchants")


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_segments")
