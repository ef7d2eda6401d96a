"""Segment jobs: what customers do differently once their segment changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from merchlens.operators import activity as act
from merchlens.operators import segments as seg
from merchlens.plans.baskets import mapped_feed
from merchlens.session import new_work_dir
from merchlens.sources import tables
from merchlens.streaming import feed


def segment_migration_merchants(spark: SparkSession, root: str) -> DataFrame:
    """For every change of a customer's segment, the merchants gained or dropped across it.

    The segment history decides, not the segment on the feed's lines.
    """
    used = act.distinct_pairs(act.with_month(mapped_feed(spark, root)), ["month_id"])
    return seg.gained_and_dropped(seg.segment_periods(tables.customer_segments(spark, root)), used)


def resegment_feed(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The feed's valid lines, stored under the segment that their customer had in that month.

    The feed's own segment is the customer's first one and goes out of date.
    The lines are written by segment, month and border flag, the layout that
    basket jobs pick their folders from, and read back.
    """
    folder = out_dir or new_work_dir(spark, "resegmented")
    lines = feed.valid_rows(feed.classify(tables.card_txns(spark, root), tables.merchant_map(spark, root)))
    moved = seg.with_segment_then(lines, seg.segment_periods(tables.customer_segments(spark, root)))
    folders = ("segment", "month_id", "cross_border")
    moved.hint("rebalance", *folders).write.partitionBy(*folders).parquet(folder)
    return spark.read.schema(moved.schema).parquet(folder).select(*moved.columns)


SEGMENT_MIGRATION_MERCHANTS_SQL = """
WITH clear AS (
  SELECT customer_id, month_id, min(segment) AS segment FROM customer_segments
  GROUP BY 1, 2 HAVING count(DISTINCT segment) = 1
),
flagged AS (
  SELECT *, lag(segment) OVER w AS old, first_value(month_id) OVER w AS first_month FROM clear
  WINDOW w AS (PARTITION BY customer_id ORDER BY month_id)
),
changes AS (
  SELECT customer_id, month_id, old, segment,
         coalesce(lag(month_id) OVER w, first_month) AS since, coalesce(lead(month_id) OVER w, 999999) AS until
  FROM flagged WHERE old <> segment
  WINDOW w AS (PARTITION BY customer_id ORDER BY month_id)
),
used AS (
  SELECT DISTINCT t.customer_id, m.merchant_id, CAST(substr(replace(t.txn_date, '-', ''), 1, 6) AS INTEGER) AS month
  FROM card_txns t JOIN merchant_map m ON t.merchant_key = m.merchant_key
)
SELECT c.customer_id, c.month_id, c.old AS from_segment, c.segment AS to_segment, u.merchant_id,
       CASE WHEN bool_and(u.month >= c.month_id) THEN 'gained' ELSE 'dropped' END AS movement
FROM changes c JOIN used u ON u.customer_id = c.customer_id AND u.month >= c.since AND u.month < c.until
GROUP BY ALL HAVING bool_and(u.month >= c.month_id) OR bool_and(u.month < c.month_id)
"""

RESEGMENT_FEED_SQL = """
WITH clear AS (
  SELECT customer_id, month_id, min(segment) AS segment FROM customer_segments
  GROUP BY 1, 2 HAVING count(DISTINCT segment) = 1
),
lines AS (
  SELECT t.*, m.merchant_id,
         CASE WHEN regexp_full_match(t.txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(t.txn_date, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(t.txn_date, '[0-9]{8}')
                THEN CAST(try_strptime(t.txn_date, '%Y%m%d') AS DATE) END AS day
  FROM card_txns t JOIN merchant_map m ON t.merchant_key = m.merchant_key WHERE t.customer_id IS NOT NULL
),
months AS (SELECT *, CAST(year(day) * 100 + month(day) AS INTEGER) AS line_month FROM lines WHERE day IS NOT NULL)
SELECT l.customer_id, l.merchant_id, l.txn_count, l.txn_amount, l.day AS txn_date, coalesce(c.segment, l.segment) AS segment,
       l.line_month AS month_id, l.cross_border
FROM months l ASOF LEFT JOIN clear c ON l.customer_id = c.customer_id AND l.line_month >= c.month_id
"""
