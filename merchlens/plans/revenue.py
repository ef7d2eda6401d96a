"""Revenue jobs: monthly activity from the feed, merchant details, potential revenue.

Monthly activity comes from the raw feed (exact key mapping, month from the
transaction day); candidates are the top recommendations of the latest
activity snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchlens.operators import activity as act
from merchlens.operators import revenue as rev
from merchlens.plans.baskets import mapped_feed
from merchlens.plans.recommend import TOP_CANDIDATES_CTES, top_candidates
from merchlens.session import new_work_dir
from merchlens.sources import sinks, tables

#: Number of top merchants kept per customer.
TOP_MERCHANTS = 3

POTENTIAL_MONTHLY_SCHEMA = (
    "customer_id bigint, candidate_id bigint, merchant_group string, month_id int, avg_count double, avg_amount double"
)


def monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Monthly count and exact amount per customer and merchant from the feed."""
    return act.monthly_activity(mapped_feed(spark, root))


def merchant_details_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Monthly activity with merchant group and name; unknown merchants drop."""
    return rev.attach_merchant_details(monthly_activity(spark, root), tables.merchants(spark, root))


def top_merchants(spark: SparkSession, root: str, n: int = TOP_MERCHANTS) -> DataFrame:
    """Each customer's ``n`` most used merchants over the whole feed."""
    return rev.top_merchants(act.pair_totals(mapped_feed(spark, root)), n)


def _potential(spark: SparkSession, root: str, include_self: bool) -> DataFrame:
    return rev.potential_monthly(
        top_candidates(spark, root), monthly_activity(spark, root), tables.merchants(spark, root), include_self
    )


def potential_revenue_monthly(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per recommended candidate and month, the customer's mean activity at its peers.

    Written as a headerless TSV folder; the returned rows are read back.
    """
    out_dir = out_dir or new_work_dir(spark, "potential_revenue_monthly")
    sinks.write_tsv(_potential(spark, root, include_self=False), out_dir)
    return sinks.read_tsv(spark, out_dir, POTENTIAL_MONTHLY_SCHEMA)


def potential_revenue_with_self(spark: SparkSession, root: str) -> DataFrame:
    """The monthly estimate with the candidate's own activity among its peers."""
    return _potential(spark, root, include_self=True)


def potential_revenue_by_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Per candidate: customers' mean peer activity, summed over its customers."""
    return rev.potential_by_merchant(
        top_candidates(spark, root), monthly_activity(spark, root), tables.merchants(spark, root)
    )


def merchant_pair_spend(spark: SparkSession, root: str) -> DataFrame:
    """Spend at each top merchant by the customers a candidate is recommended to."""
    return rev.merchant_pair_spend(
        top_candidates(spark, root), top_merchants(spark, root), tables.merchants(spark, root)
    )


_MONTHLY_CTE = """
monthly AS (
  SELECT t.customer_id, m.merchant_id,
         CAST(substr(replace(t.txn_date, '-', ''), 1, 6) AS INTEGER) AS month_id,
         CAST(sum(t.txn_count) AS BIGINT) AS txn_count,
         CAST(sum(t.txn_amount) AS DECIMAL(28,2)) AS txn_amount
  FROM card_txns t JOIN merchant_map m ON t.merchant_key = m.merchant_key
  WHERE t.customer_id IS NOT NULL
  GROUP BY 1, 2, 3
)"""

MONTHLY_ACTIVITY_SQL = f"WITH {_MONTHLY_CTE}\nSELECT * FROM monthly"

MERCHANT_DETAILS_LOOKUP_SQL = f"""WITH {_MONTHLY_CTE}
SELECT monthly.*, merchants.merchant_group, merchants.merchant_name
FROM monthly JOIN merchants ON monthly.merchant_id = merchants.merchant_id"""

TOP_MERCHANTS_SQL = f"""WITH {_MONTHLY_CTE},
totals AS (
  SELECT customer_id, merchant_id, CAST(sum(txn_count) AS BIGINT) AS txn_count,
         CAST(sum(txn_amount) AS DECIMAL(28,2)) AS txn_amount
  FROM monthly GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY txn_count DESC, merchant_id) AS rank FROM totals
)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, merchant_id, txn_count, txn_amount FROM ranked WHERE rank <= 3"""


def _peer_sql(include_self: bool) -> str:
    self_clause = "" if include_self else "AND mo.merchant_id <> c.candidate_id"
    return f"""WITH {TOP_CANDIDATES_CTES}, {_MONTHLY_CTE},
cand AS (
  SELECT r.customer_id, r.candidate_id, g.merchant_group
  FROM ranked r JOIN merchants g ON r.candidate_id = g.merchant_id
  WHERE r.rank <= 5 AND g.merchant_group IS NOT NULL
),
peers AS (
  SELECT c.customer_id, c.candidate_id, c.merchant_group, mo.month_id, mo.txn_count, mo.txn_amount
  FROM cand c
  JOIN monthly mo ON mo.customer_id = c.customer_id
  JOIN merchants g2 ON mo.merchant_id = g2.merchant_id AND g2.merchant_group = c.merchant_group
  WHERE TRUE {self_clause}
)"""


POTENTIAL_REVENUE_MONTHLY_SQL = _peer_sql(False) + """
SELECT customer_id, candidate_id, merchant_group, month_id,
       CAST(sum(txn_count) AS DOUBLE) / count(txn_count) AS avg_count,
       CAST(sum(txn_amount) AS DOUBLE) / count(txn_amount) AS avg_amount
FROM peers GROUP BY 1, 2, 3, 4"""

POTENTIAL_REVENUE_WITH_SELF_SQL = _peer_sql(True) + """
SELECT customer_id, candidate_id, merchant_group, month_id,
       CAST(sum(txn_count) AS DOUBLE) / count(txn_count) AS avg_count,
       CAST(sum(txn_amount) AS DOUBLE) / count(txn_amount) AS avg_amount
FROM peers GROUP BY 1, 2, 3, 4"""

POTENTIAL_REVENUE_BY_MERCHANT_SQL = _peer_sql(False) + """,
per_customer AS (
  SELECT customer_id, candidate_id, merchant_group,
         CAST(sum(txn_count) AS DOUBLE) / count(txn_count) AS c,
         CAST(sum(txn_amount) AS DOUBLE) / count(txn_amount) AS a
  FROM peers GROUP BY 1, 2, 3
)
SELECT candidate_id, merchant_group, sum(c) AS txn_count, sum(a) AS txn_amount
FROM per_customer GROUP BY 1, 2"""

MERCHANT_PAIR_SPEND_SQL = f"""WITH {TOP_CANDIDATES_CTES}, {_MONTHLY_CTE},
totals AS (
  SELECT customer_id, merchant_id, sum(txn_count) AS txn_count, sum(txn_amount) AS txn_amount
  FROM monthly GROUP BY 1, 2
),
top3 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY txn_count DESC, merchant_id) AS rank FROM totals
  ) WHERE rank <= 3
),
pairs AS (
  SELECT t.merchant_id, r.candidate_id, sum(t.txn_count) AS txn_count, sum(t.txn_amount) AS txn_amount
  FROM ranked r JOIN top3 t ON r.customer_id = t.customer_id
  WHERE r.rank <= 5
  GROUP BY 1, 2
)
SELECT p.merchant_id, a.merchant_name, p.candidate_id, b.merchant_name AS candidate_name,
       CAST(p.txn_count AS BIGINT) AS txn_count, CAST(p.txn_amount AS DECIMAL(38,2)) AS txn_amount
FROM pairs p JOIN merchants a ON p.merchant_id = a.merchant_id JOIN merchants b ON p.candidate_id = b.merchant_id"""


def monthly_merchant_reach(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers per merchant and month over the feed, the base of reach trends."""
    pairs = act.with_month(mapped_feed(spark, root)).select("month_id", "customer_id", "merchant_id")
    return act.merchant_reach(pairs.distinct(), keys=["month_id"]).select("merchant_id", "month_id", "reach")


MONTHLY_MERCHANT_REACH_SQL = """
SELECT m.merchant_id, CAST(substr(replace(t.txn_date, '-', ''), 1, 6) AS INTEGER) AS month_id,
       CAST(count(DISTINCT t.customer_id) AS BIGINT) AS reach
FROM card_txns t JOIN merchant_map m ON t.merchant_key = m.merchant_key
WHERE t.customer_id IS NOT NULL
GROUP BY 1, 2
"""


def segment_migration(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose segment changes from one active month to the next.

    A customer's segment in a month is the one on most of its feed lines that
    month (ties: the alphabetically first).  One row per customer and month
    whose segment differs from that of the customer's previous active month:
    ``customer_id, month_id, previous_month_id, previous_segment, segment``.
    Lines are counted per (customer, month, segment) before any shuffle; the
    window then runs over one customer's months only.
    """
    lines = tables.card_txns(spark, root).where(F.col("customer_id").isNotNull())
    counts = act.with_month(lines).groupBy("customer_id", "month_id", "segment").agg(F.count(F.lit(1)).alias("n"))
    pick = Window.partitionBy("customer_id", "month_id").orderBy(F.col("n").desc(), F.col("segment").asc())
    monthly = counts.withColumn("r", F.row_number().over(pick)).where(F.col("r") == 1).drop("r", "n")
    order = Window.partitionBy("customer_id").orderBy("month_id")
    with_prev = monthly.select(
        "customer_id",
        "month_id",
        F.lag("month_id").over(order).alias("previous_month_id"),
        F.lag("segment").over(order).alias("previous_segment"),
        "segment",
    )
    return with_prev.where(F.col("previous_segment").isNotNull() & (F.col("previous_segment") != F.col("segment")))


SEGMENT_MIGRATION_SQL = """
WITH c AS (
  SELECT customer_id, CAST(substr(replace(txn_date, '-', ''), 1, 6) AS INTEGER) AS month_id, segment, count(*) AS n
  FROM card_txns WHERE customer_id IS NOT NULL GROUP BY 1, 2, 3
),
m AS (
  SELECT customer_id, month_id, segment FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, month_id ORDER BY n DESC, segment) AS r FROM c
  ) WHERE r = 1
),
p AS (
  SELECT customer_id, month_id,
         lag(month_id) OVER (PARTITION BY customer_id ORDER BY month_id) AS previous_month_id,
         lag(segment) OVER (PARTITION BY customer_id ORDER BY month_id) AS previous_segment,
         segment
  FROM m
)
SELECT * FROM p WHERE previous_segment IS NOT NULL AND previous_segment <> segment
"""
