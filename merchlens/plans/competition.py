"""Competition jobs: who wins whose customers, and which merchants share them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from merchlens.operators import communities, switching
from merchlens.plans.affinity import merchant_affinity
from merchlens.sources import tables


def merchant_switching(spark: SparkSession, root: str) -> DataFrame:
    """Between which merchants of a group customers move from one quarter to the next."""
    changes = switching.usage_changes(tables.store_activity(spark, root))
    return switching.merchant_switches(changes, tables.merchants(spark, root))


def merchant_communities(spark: SparkSession, root: str) -> DataFrame:
    """Merchants that share customers more than their reach explains, whatever groups they are listed in."""
    return communities.merchant_communities(merchant_affinity(spark, root), tables.merchants(spark, root))


MERCHANT_SWITCHING_SQL = """
WITH steps AS (
  SELECT snapshot_dt AS earlier, lead(snapshot_dt) OVER (ORDER BY snapshot_dt) AS later
  FROM (SELECT DISTINCT snapshot_dt FROM store_activity)
),
used AS (SELECT DISTINCT customer_id, merchant_id, snapshot_dt FROM store_activity WHERE merchant_id IS NOT NULL),
gone AS (
  SELECT u.customer_id, u.merchant_id, s.later AS snapshot_dt FROM used u JOIN steps s ON u.snapshot_dt = s.earlier
  WHERE s.later IS NOT NULL AND NOT EXISTS (
    FROM used v WHERE v.customer_id = u.customer_id AND v.merchant_id = u.merchant_id AND v.snapshot_dt = s.later)
),
new AS (
  SELECT u.customer_id, u.merchant_id, s.later AS snapshot_dt FROM used u JOIN steps s ON u.snapshot_dt = s.later
  WHERE NOT EXISTS (
    FROM used v WHERE v.customer_id = u.customer_id AND v.merchant_id = u.merchant_id AND v.snapshot_dt = s.earlier)
),
leavers AS (SELECT snapshot_dt, merchant_id, count(*) AS leavers FROM gone GROUP BY 1, 2)
SELECT g.snapshot_dt, g.merchant_id AS from_merchant, n.merchant_id AS to_merchant, CAST(count(*) AS BIGINT) AS customers,
       CAST(any_value(l.leavers) AS BIGINT) AS leavers, CAST(count(*) AS DOUBLE) / any_value(l.leavers) AS share
FROM gone g
JOIN new n ON g.customer_id = n.customer_id AND g.snapshot_dt = n.snapshot_dt
JOIN merchants a ON a.merchant_id = g.merchant_id
JOIN merchants b ON b.merchant_id = n.merchant_id AND a.merchant_group = b.merchant_group
JOIN leavers l ON l.snapshot_dt = g.snapshot_dt AND l.merchant_id = g.merchant_id
GROUP BY 1, 2, 3
"""
