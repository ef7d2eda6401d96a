"""Preparation jobs: the curated bucketed fact table and dense card ids."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.operators import activity as act
from merchlens.operators import prepare as prep
from merchlens.session import new_work_dir
from merchlens.sources import sinks, tables

#: Buckets of the curated activity table (hash of customer_id).
CURATED_BUCKETS = 10_000


def curate_activity_bucketed(
    spark: SparkSession,
    root: str,
    table: str | None = None,
    num_buckets: int = CURATED_BUCKETS,
    out_dir: str | None = None,
) -> DataFrame:
    """Roll up the feed, map merchant keys, and save a table bucketed by customer.

    The table is an external catalog table stored under ``out_dir``; its
    name defaults to a fresh ``curated_activity_<id>``.  Returns the table.
    """
    table = table or f"curated_activity_{uuid.uuid4().hex[:8]}"
    out_dir = out_dir or new_work_dir(spark, "curated_activity")
    curated = prep.curate_activity(tables.card_txns(spark, root), tables.merchant_map(spark, root))
    prep.save_bucketed(curated, table, out_dir, num_buckets)
    return spark.table(table)


def unmapped_merchant_keys(spark: SparkSession, root: str) -> DataFrame:
    """The feed's merchant keys that match no map key exactly, with their lines, counts and amounts."""
    return act.unmapped_keys(tables.card_txns(spark, root), tables.merchant_map(spark, root))


def card_id_assignment(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Dense ids ``0..n-1`` for the distinct card numbers, in binary string order.

    Card numbers are compared exactly (a trailing space makes another card).
    Writes ``id<TAB>card_number`` lines and returns ``(id, card_number)``.
    """
    out_dir = out_dir or new_work_dir(spark, "card_ids")
    ids = prep.dense_ids(tables.card_txns(spark, root), "card_number")
    sinks.write_lines(ids, F.concat_ws("\t", F.col("id").cast("string"), F.col("card_number")), out_dir)
    lines = spark.read.text(out_dir)
    return lines.select(
        F.split("value", "\t", 2)[0].cast("long").alias("id"),
        F.split("value", "\t", 2)[1].alias("card_number"),
    )


CURATE_ACTIVITY_BUCKETED_SQL = """
WITH rolled AS (
  SELECT customer_id, merchant_key, category, CAST(sum(txn_count) AS BIGINT) AS txn_count,
         CAST(sum(txn_amount) AS DECIMAL(28,2)) AS txn_amount
  FROM card_txns GROUP BY 1, 2, 3
)
SELECT r.customer_id, m.merchant_id, r.category, r.txn_count, r.txn_amount
FROM rolled r JOIN merchant_map m ON r.merchant_key = m.merchant_key
"""

CARD_ID_ASSIGNMENT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY card_number COLLATE "C") - 1 AS BIGINT) AS id, card_number
FROM (SELECT DISTINCT card_number FROM card_txns)
"""

UNMAPPED_MERCHANT_KEYS_SQL = """
WITH loose AS (
  SELECT translate(trim(merchant_key, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS k,
         CASE WHEN count(DISTINCT merchant_id) = 1 THEN min(merchant_id) END AS merchant_id
  FROM merchant_map GROUP BY 1
),
lost AS (
  SELECT merchant_key, count(*) AS n_lines, sum(txn_count) AS txn_count, sum(txn_amount) AS txn_amount
  FROM card_txns WHERE merchant_key NOT IN (SELECT merchant_key FROM merchant_map) GROUP BY 1
)
SELECT merchant_key, n_lines, CAST(txn_count AS BIGINT) AS txn_count, CAST(txn_amount AS DECIMAL(28,2)) AS txn_amount,
       loose.merchant_id
FROM lost LEFT JOIN loose
  ON loose.k = translate(trim(merchant_key, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""
