"""Affinity jobs: which merchants share customers, per snapshot and over the feed.

Each job takes a session and the folder holding the input tables and returns
a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchlens.operators import activity as act
from merchlens.operators import affinity as aff
from merchlens.session import new_work_dir
from merchlens.sources import sinks, tables
from merchlens.sources.tables import LATEST_SNAPSHOT


def snapshot_pairs(spark: SparkSession, root: str, snapshot: str | None = LATEST_SNAPSHOT) -> DataFrame:
    """Distinct customer–merchant pairs of one activity snapshot."""
    rows = act.snapshot_rows(tables.store_activity(spark, root), snapshot)
    return act.distinct_pairs(rows)


def feed_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customer–merchant pairs of the whole transaction feed, keys mapped."""
    mapped = act.map_merchant_keys(tables.card_txns(spark, root), tables.merchant_map(spark, root))
    return act.distinct_pairs(mapped)


def merchant_affinity(
    spark: SparkSession, root: str, snapshot: str = LATEST_SNAPSHOT, min_shared: int = 1
) -> DataFrame:
    """Affinity of every co-used merchant pair in one snapshot (the latest by default).

    ``min_shared`` keeps only pairs with at least that many shared customers
    (the diagonal always stays); the default keeps every co-used pair.
    """
    result = aff.merchant_affinity(snapshot_pairs(spark, root, snapshot))
    if min_shared > 1:
        keep = (F.col("merchant_a") == F.col("merchant_b")) | (F.col("shared_customers") >= F.lit(min_shared))
        result = result.where(keep)
    return result


def affinity_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Affinity computed independently for every snapshot, in one job."""
    rows = act.snapshot_rows(tables.store_activity(spark, root), None)
    pairs = act.distinct_pairs(rows, keys=["snapshot_dt"])
    return aff.merchant_affinity(pairs, keys=["snapshot_dt"])


def affinity_drift(spark: SparkSession, root: str) -> DataFrame:
    """Change of each pair's affinity from one quarterly snapshot to the next.

    For every snapshot after the first, and every ordered pair with shared
    customers in that snapshot or the one before: ``affinity`` and
    ``previous_affinity`` (0.0 when the pair had no shared customer then) and
    their difference ``change``.  The snapshot order comes from the distinct
    snapshot dates (a handful of rows); the two snapshots are matched with a
    full outer equi-join on (snapshot, pair), so no window runs over the pairs.
    """
    by_snapshot = affinity_by_snapshot(spark, root).select("snapshot_dt", "merchant_a", "merchant_b", "affinity")
    dates = tables.store_activity(spark, root).select("snapshot_dt").distinct()
    order = Window.orderBy("snapshot_dt")
    steps = dates.select(
        "snapshot_dt", F.lag("snapshot_dt").over(order).alias("previous_dt")
    ).where(F.col("previous_dt").isNotNull())
    current = by_snapshot.join(steps, "snapshot_dt")
    previous = by_snapshot.join(
        steps.withColumnRenamed("snapshot_dt", "next_dt").withColumnRenamed("previous_dt", "snapshot_dt"),
        "snapshot_dt",
    ).select(
        F.col("next_dt").alias("snapshot_dt"), "merchant_a", "merchant_b", F.col("affinity").alias("previous_affinity")
    )
    joined = current.select("snapshot_dt", "merchant_a", "merchant_b", "affinity").join(
        previous, ["snapshot_dt", "merchant_a", "merchant_b"], "full_outer"
    )
    now = F.coalesce("affinity", F.lit(0.0))
    before = F.coalesce("previous_affinity", F.lit(0.0))
    return joined.select(
        "snapshot_dt",
        "merchant_a",
        "merchant_b",
        now.alias("affinity"),
        before.alias("previous_affinity"),
        (now - before).alias("change"),
    )


def feed_merchant_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Affinity over every day of the raw feed, after exact key mapping."""
    return aff.merchant_affinity(feed_pairs(spark, root))


def category_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Customer-overlap affinity between merchant categories over the whole feed.

    A coarser view than merchant affinity: the category code as recorded on
    each line (case and spaces count) takes the place of the merchant.
    """
    rows = tables.card_txns(spark, root).where(F.col("customer_id").isNotNull() & F.col("category").isNotNull())
    pairs = act.distinct_pairs(rows.select("customer_id", F.col("category").alias("merchant_id")))
    return aff.merchant_affinity(pairs).select(
        F.col("merchant_a").alias("category_a"),
        F.col("merchant_b").alias("category_b"),
        "shared_customers",
        "reach_sum",
        "affinity",
    )


def merchant_reach(spark: SparkSession, root: str, snapshot: str = LATEST_SNAPSHOT) -> DataFrame:
    """Distinct customers per merchant in one snapshot."""
    return act.merchant_reach(snapshot_pairs(spark, root, snapshot))


def merchant_pair_reach(spark: SparkSession, root: str, snapshot: str = LATEST_SNAPSHOT) -> DataFrame:
    """Distinct shared customers per ordered merchant pair, diagonal included."""
    return aff.pair_reach(snapshot_pairs(spark, root, snapshot))


def co_shopping_pairs(spark: SparkSession, root: str, snapshot: str = LATEST_SNAPSHOT) -> DataFrame:
    """Each customer's ordered merchant pairs, the co-occurrences behind affinity."""
    return aff.co_shopping_pairs(snapshot_pairs(spark, root, snapshot))


# Reference SQL for the affinity of the latest snapshot.  It keeps the
# "a = m OR b = m" join, so the equi-join rewrite above is tested against it.
MERCHANT_AFFINITY_SQL = """
WITH p AS (
  SELECT DISTINCT customer_id, merchant_id FROM store_activity
  WHERE snapshot_dt = '20241231' AND customer_id IS NOT NULL AND merchant_id IS NOT NULL
),
reach AS (SELECT merchant_id AS m, count(*) AS n FROM p GROUP BY merchant_id),
pairs AS (
  SELECT x.merchant_id AS merchant_a, y.merchant_id AS merchant_b, count(*) AS shared_customers
  FROM p x JOIN p y ON x.customer_id = y.customer_id
  GROUP BY 1, 2
)
SELECT merchant_a, merchant_b, CAST(shared_customers AS BIGINT) AS shared_customers,
       CAST(sum(n) AS BIGINT) AS reach_sum,
       CAST(shared_customers AS DOUBLE) / CAST(sum(n) AS DOUBLE) AS affinity
FROM pairs JOIN reach ON pairs.merchant_a = reach.m OR pairs.merchant_b = reach.m
GROUP BY merchant_a, merchant_b, shared_customers
"""

AFFINITY_BY_SNAPSHOT_SQL = """
WITH p AS (
  SELECT DISTINCT snapshot_dt, customer_id, merchant_id FROM store_activity
  WHERE customer_id IS NOT NULL AND merchant_id IS NOT NULL
),
reach AS (SELECT snapshot_dt, merchant_id AS m, count(*) AS n FROM p GROUP BY ALL),
pairs AS (
  SELECT x.snapshot_dt, x.merchant_id AS merchant_a, y.merchant_id AS merchant_b, count(*) AS shared_customers
  FROM p x JOIN p y ON x.customer_id = y.customer_id AND x.snapshot_dt = y.snapshot_dt
  GROUP BY ALL
)
SELECT pairs.snapshot_dt, merchant_a, merchant_b, CAST(shared_customers AS BIGINT) AS shared_customers,
       CAST(sum(n) AS BIGINT) AS reach_sum,
       CAST(shared_customers AS DOUBLE) / CAST(sum(n) AS DOUBLE) AS affinity
FROM pairs JOIN reach ON pairs.snapshot_dt = reach.snapshot_dt
  AND (pairs.merchant_a = reach.m OR pairs.merchant_b = reach.m)
GROUP BY pairs.snapshot_dt, merchant_a, merchant_b, shared_customers
"""

FEED_MERCHANT_AFFINITY_SQL = """
WITH p AS (
  SELECT DISTINCT t.customer_id, m.merchant_id
  FROM card_txns t JOIN merchant_map m ON t.merchant_key = m.merchant_key
  WHERE t.customer_id IS NOT NULL
),
reach AS (SELECT merchant_id AS m, count(*) AS n FROM p GROUP BY merchant_id),
pairs AS (
  SELECT x.merchant_id AS merchant_a, y.merchant_id AS merchant_b, count(*) AS shared_customers
  FROM p x JOIN p y ON x.customer_id = y.customer_id GROUP BY 1, 2
)
SELECT merchant_a, merchant_b, CAST(shared_customers AS BIGINT) AS shared_customers,
       CAST(sum(n) AS BIGINT) AS reach_sum,
       CAST(shared_customers AS DOUBLE) / CAST(sum(n) AS DOUBLE) AS affinity
FROM pairs JOIN reach ON pairs.merchant_a = reach.m OR pairs.merchant_b = reach.m
GROUP BY merchant_a, merchant_b, shared_customers
"""

MERCHANT_REACH_SQL = """
SELECT merchant_id, CAST(count(DISTINCT customer_id) AS BIGINT) AS reach
FROM store_activity
WHERE snapshot_dt = '20241231' AND customer_id IS NOT NULL AND merchant_id IS NOT NULL
GROUP BY merchant_id
"""

MERCHANT_PAIR_REACH_SQL = """
WITH p AS (
  SELECT DISTINCT customer_id, merchant_id FROM store_activity
  WHERE snapshot_dt = '20241231' AND customer_id IS NOT NULL AND merchant_id IS NOT NULL
)
SELECT x.merchant_id AS merchant_a, y.merchant_id AS merchant_b,
       CAST(count(*) AS BIGINT) AS shared_customers
FROM p x JOIN p y ON x.customer_id = y.customer_id
GROUP BY 1, 2
"""

CO_SHOPPING_PAIRS_SQL = """
WITH p AS (
  SELECT DISTINCT customer_id, merchant_id FROM store_activity
  WHERE snapshot_dt = '20241231' AND customer_id IS NOT NULL AND merchant_id IS NOT NULL
)
SELECT x.customer_id, x.merchant_id AS merchant_a, y.merchant_id AS merchant_b
FROM p x JOIN p y ON x.customer_id = y.customer_id
"""


def affinity_matrix_export(
    spark: SparkSession, root: str, snapshot: str = LATEST_SNAPSHOT, out_dir: str | None = None
) -> DataFrame:
    """Export affinity as a wide single-file CSV matrix and a long single-file CSV.

    The wide file has ``merchant_a`` and one column per merchant id (numeric
    order, headed by its decimal text); a missing pair is an empty cell.  The
    long file holds every pair with its counts.  Returns the wide file read
    back in long form (one row per non-empty cell).
    """
    out_dir = out_dir or new_work_dir(spark, "affinity_matrix")
    affinity = merchant_affinity(spark, root, snapshot).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ids = sorted(int(r[0]) for r in affinity.select("merchant_b").distinct().collect())
        wide = affinity.groupBy("merchant_a").pivot("merchant_b", ids).agg(F.first("affinity"))
        sinks.write_single_csv(wide, f"{out_dir}/wide", order_by=["merchant_a"])
        sinks.write_single_csv(affinity, f"{out_dir}/pairs", order_by=["merchant_a", "merchant_b"])
    finally:
        affinity.unpersist()
    back = spark.read.option("header", "true").csv(f"{out_dir}/wide")
    cells = [c for c in back.columns if c != "merchant_a"]
    if not cells:
        return spark.createDataFrame([], "merchant_a bigint, merchant_b bigint, affinity double")
    long = back.unpivot("merchant_a", cells, "merchant_b", "affinity")
    return long.where(F.col("affinity").isNotNull()).select(
        F.col("merchant_a").cast("long").alias("merchant_a"),
        F.col("merchant_b").cast("long").alias("merchant_b"),
        F.col("affinity").cast("double").alias("affinity"),
    )


AFFINITY_MATRIX_EXPORT_SQL = f"""
SELECT merchant_a, merchant_b, affinity FROM ({MERCHANT_AFFINITY_SQL})
"""

CATEGORY_AFFINITY_SQL = """
WITH p AS (
  SELECT DISTINCT customer_id, category FROM card_txns
  WHERE customer_id IS NOT NULL AND category IS NOT NULL
),
reach AS (SELECT category AS k, count(*) AS n FROM p GROUP BY 1),
pairs AS (
  SELECT x.category AS category_a, y.category AS category_b, count(*) AS shared_customers
  FROM p x JOIN p y ON x.customer_id = y.customer_id GROUP BY 1, 2
)
SELECT category_a, category_b, CAST(shared_customers AS BIGINT) AS shared_customers,
       CAST(sum(n) AS BIGINT) AS reach_sum,
       CAST(shared_customers AS DOUBLE) / CAST(sum(n) AS DOUBLE) AS affinity
FROM pairs JOIN reach ON pairs.category_a = reach.k OR pairs.category_b = reach.k
GROUP BY category_a, category_b, shared_customers
"""

AFFINITY_DRIFT_SQL = f"""
WITH a AS ({AFFINITY_BY_SNAPSHOT_SQL}),
d AS (SELECT DISTINCT snapshot_dt FROM store_activity),
steps AS (
  SELECT snapshot_dt, lag(snapshot_dt) OVER (ORDER BY snapshot_dt) AS previous_dt FROM d
),
s AS (SELECT * FROM steps WHERE previous_dt IS NOT NULL),
cur AS (SELECT s.snapshot_dt, a.merchant_a, a.merchant_b, a.affinity FROM a JOIN s ON a.snapshot_dt = s.snapshot_dt),
prev AS (
  SELECT s.snapshot_dt, a.merchant_a, a.merchant_b, a.affinity AS previous_affinity
  FROM a JOIN s ON a.snapshot_dt = s.previous_dt
)
SELECT coalesce(cur.snapshot_dt, prev.snapshot_dt) AS snapshot_dt,
       coalesce(cur.merchant_a, prev.merchant_a) AS merchant_a,
       coalesce(cur.merchant_b, prev.merchant_b) AS merchant_b,
       coalesce(cur.affinity, 0.0) AS affinity,
       coalesce(prev.previous_affinity, 0.0) AS previous_affinity,
       coalesce(cur.affinity, 0.0) - coalesce(prev.previous_affinity, 0.0) AS change
FROM cur FULL OUTER JOIN prev
  ON cur.snapshot_dt = prev.snapshot_dt AND cur.merchant_a = prev.merchant_a AND cur.merchant_b = prev.merchant_b
"""
