"""Matrix jobs: incidence, roll-ups, pivots, sparse vectors, PCA and exports.

All of them read ``store_activity`` across every snapshot (rows with both ids
present), so the customer × merchant matrix covers the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.operators import activity as act
from merchlens.operators import matrices as mx
from merchlens.session import new_work_dir
from merchlens.sources import tables

#: Largest number of principal components computed (capped by the dimension).
MAX_COMPONENTS = 10_000


def activity_rows(spark: SparkSession, root: str) -> DataFrame:
    return act.snapshot_rows(tables.store_activity(spark, root), None)


def all_pairs(spark: SparkSession, root: str) -> DataFrame:
    return act.distinct_pairs(activity_rows(spark, root))


def distinct_customer_merchant_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customer–merchant pairs over all snapshots (the incidence)."""
    return all_pairs(spark, root)


def distinct_customer_count(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct customers with a merchant in any snapshot."""
    rows = tables.store_activity(spark, root).where(F.col("merchant_id").isNotNull())
    return act.count_customers(rows)


def customer_merchant_totals(spark: SparkSession, root: str) -> DataFrame:
    """Summed count and exact summed amount per customer and merchant, all snapshots."""
    return act.pair_totals(activity_rows(spark, root))


def feature_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Largest merchant id in the activity plus one."""
    return act.feature_dimension(activity_rows(spark, root))


def dimension_value(spark: SparkSession, root: str) -> int:
    """The feature dimension as a Python int (one scalar to the driver)."""
    value = feature_dimension(spark, root).first()["dimension"]
    return 0 if value is None else int(value)


def count_matrix_entries(spark: SparkSession, root: str) -> DataFrame:
    """Coordinate entries of summed transaction counts."""
    return mx.coordinate_entries(customer_merchant_totals(spark, root), "txn_count")


def incidence_entries(spark: SparkSession, root: str) -> DataFrame:
    """Coordinate entries of the binary incidence matrix."""
    return mx.incidence_entries(all_pairs(spark, root))


def matrix_axis_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pairs per customer and per merchant."""
    return mx.matrix_axis_counts(all_pairs(spark, root))


def _merchant_ids(spark: SparkSession, root: str) -> list[int]:
    """Sorted distinct merchant ids (bounded by the merchant dimension)."""
    rows = activity_rows(spark, root).select("merchant_id").distinct().collect()
    return sorted(int(r[0]) for r in rows)


def pivot_txn_counts(spark: SparkSession, root: str) -> DataFrame:
    """Wide customer × merchant table of summed counts, one column per merchant id."""
    totals = customer_merchant_totals(spark, root)
    return mx.pivot_wide(totals, "customer_id", "merchant_id", "txn_count", _merchant_ids(spark, root))


def pivot_txn_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Wide customer × merchant table of summed amounts, one column per merchant id."""
    totals = customer_merchant_totals(spark, root)
    return mx.pivot_wide(totals, "customer_id", "merchant_id", "txn_amount", _merchant_ids(spark, root))


def binary_customer_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: sorted merchant indices with weight 1.0, sized by the dimension."""
    rows = mx.sparse_rows(all_pairs(spark, root), None)
    return mx.with_size(rows, dimension_value(spark, root))


def weighted_customer_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: sorted merchant indices with the summed transaction count."""
    rows = mx.sparse_rows(customer_merchant_totals(spark, root), "txn_count")
    return mx.with_size(rows, dimension_value(spark, root))


def binary_vectors(spark: SparkSession, root: str) -> DataFrame:
    """``(customer_id, features)`` ML vectors of the binary incidence."""
    return mx.to_vectors(binary_customer_vectors(spark, root))


def weighted_vectors(spark: SparkSession, root: str) -> DataFrame:
    """``(customer_id, features)`` ML vectors weighted by transaction count."""
    return mx.to_vectors(weighted_customer_vectors(spark, root))


def principal_components(
    spark: SparkSession, root: str, max_components: int = MAX_COMPONENTS, model_dir: str | None = None
) -> DataFrame:
    """Principal components of the binary incidence matrix.

    One row per component and merchant with the unit-eigenvector entry
    (``loading``) and the component's eigenvalue of the sample covariance
    (``variance``).  MLlib reports each eigenvalue as a share of their sum,
    and that sum is the covariance trace, ``sum_j var(column j)``, computed
    here from the per-merchant customer counts.  The fitted model is saved
    under ``model_dir``.
    """
    model_dir = model_dir or new_work_dir(spark, "pca_model")
    d = dimension_value(spark, root)
    pairs = all_pairs(spark, root)
    stats = act.merchant_reach(pairs).agg(
        F.sum(F.col("reach").cast("double")).alias("s1"),
        F.sum(F.col("reach").cast("double") * F.col("reach").cast("double")).alias("s2"),
    ).first()
    vectors = mx.to_vectors(mx.with_size(mx.sparse_rows(pairs, None), d)).persist()
    try:
        # One row per customer: counting the cached rows also fills the cache
        # that the fit then reads.
        n_rows = vectors.count()
        if d == 0 or n_rows < 2:
            # No covariance without at least two rows and one column.
            return spark.createDataFrame([], "component int, merchant_id bigint, loading double, variance double")
        s1, s2 = float(stats["s1"] or 0.0), float(stats["s2"] or 0.0)
        # Column j holds n_j ones among n rows: var_j = (n_j - n_j^2 / n) / (n - 1).
        trace = (s1 - s2 / n_rows) / (n_rows - 1)
        return mx.component_loadings(vectors, min(max_components, d), model_dir, trace)
    finally:
        vectors.unpersist()


def incidence_matrix_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write each customer's dense incidence row (``1.0``/``0.0``, comma-joined) as Parquet.

    Returns the rows read back from the written folder.
    """
    out_dir = out_dir or new_work_dir(spark, "incidence_rows")
    mx.dense_row_text(binary_vectors(spark, root)).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


DISTINCT_PAIRS_SQL = """
SELECT DISTINCT customer_id, merchant_id FROM store_activity
WHERE customer_id IS NOT NULL AND merchant_id IS NOT NULL
"""

DISTINCT_CUSTOMER_COUNT_SQL = """
SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS n_customers
FROM store_activity WHERE merchant_id IS NOT NULL
"""

CUSTOMER_MERCHANT_TOTALS_SQL = """
SELECT customer_id, merchant_id, CAST(sum(txn_count) AS BIGINT) AS txn_count,
       CAST(sum(txn_amount) AS DECIMAL(28,2)) AS txn_amount
FROM store_activity WHERE customer_id IS NOT NULL AND merchant_id IS NOT NULL
GROUP BY 1, 2
"""

FEATURE_DIMENSION_SQL = """
SELECT CAST(max(merchant_id) + 1 AS BIGINT) AS dimension
FROM store_activity WHERE customer_id IS NOT NULL AND merchant_id IS NOT NULL
"""

COUNT_MATRIX_ENTRIES_SQL = """
SELECT customer_id AS row_id, merchant_id AS col_id, CAST(sum(txn_count) AS DOUBLE) AS value
FROM store_activity WHERE customer_id IS NOT NULL AND merchant_id IS NOT NULL
GROUP BY 1, 2
"""

INCIDENCE_ENTRIES_SQL = """
SELECT DISTINCT customer_id AS row_id, merchant_id AS col_id, 1.0::DOUBLE AS value
FROM store_activity WHERE customer_id IS NOT NULL AND merchant_id IS NOT NULL
"""

MATRIX_AXIS_COUNTS_SQL = """
WITH p AS (
  SELECT DISTINCT customer_id, merchant_id FROM store_activity
  WHERE customer_id IS NOT NULL AND merchant_id IS NOT NULL
)
SELECT 'customer' AS axis, customer_id AS id, CAST(count(*) AS BIGINT) AS entries FROM p GROUP BY 2
UNION ALL
SELECT 'merchant' AS axis, merchant_id AS id, CAST(count(*) AS BIGINT) AS entries FROM p GROUP BY 2
"""

BINARY_CUSTOMER_VECTORS_SQL = """
WITH p AS (
  SELECT DISTINCT customer_id, merchant_id FROM store_activity
  WHERE customer_id IS NOT NULL AND merchant_id IS NOT NULL
),
d AS (SELECT CAST(max(merchant_id) + 1 AS INTEGER) AS size FROM p)
SELECT customer_id, (SELECT size FROM d) AS size,
       list(CAST(merchant_id AS INTEGER) ORDER BY merchant_id) AS indices,
       list(1.0::DOUBLE ORDER BY merchant_id) AS weights
FROM p GROUP BY customer_id
"""

WEIGHTED_CUSTOMER_VECTORS_SQL = """
WITH t AS (
  SELECT customer_id, merchant_id, sum(txn_count) AS c FROM store_activity
  WHERE customer_id IS NOT NULL AND merchant_id IS NOT NULL GROUP BY 1, 2
),
d AS (SELECT CAST(max(merchant_id) + 1 AS INTEGER) AS size FROM t)
SELECT customer_id, (SELECT size FROM d) AS size,
       list(CAST(merchant_id AS INTEGER) ORDER BY merchant_id) AS indices,
       list(CAST(c AS DOUBLE) ORDER BY merchant_id) AS weights
FROM t GROUP BY customer_id
"""

INCIDENCE_MATRIX_EXPORT_SQL = """
WITH p AS (
  SELECT DISTINCT customer_id, merchant_id FROM store_activity
  WHERE customer_id IS NOT NULL AND merchant_id IS NOT NULL
),
d AS (SELECT max(merchant_id) + 1 AS size FROM p),
c AS (SELECT customer_id, list(merchant_id) AS ids FROM p GROUP BY 1)
SELECT customer_id,
       array_to_string(list_transform(range(0, (SELECT size FROM d)),
         lambda i: CASE WHEN list_contains(ids, i) THEN '1.0' ELSE '0.0' END), ',') AS row_values
FROM c
"""
