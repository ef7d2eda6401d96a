"""Clustering jobs: group customers by the merchants they use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from merchlens.operators import activity as act
from merchlens.operators import clustering as cl
from merchlens.operators import matrices as mx
from merchlens.plans.matrices import all_pairs, binary_vectors, dimension_value, weighted_vectors
from merchlens.session import new_work_dir
from merchlens.sources import sinks, tables

ASSIGNMENT_SCHEMA = "customer_id bigint, cluster int"


def _fit_and_export(
    spark: SparkSession, vectors: DataFrame, k: int, max_iter: int, out_dir: str
) -> DataFrame:
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = cl.fit_clusters(vectors, k, max_iter)
        cl.save_model(model, f"{out_dir}/model_{k}clusters")
        folder = f"{out_dir}/assignments_{k}clusters_{max_iter}iters"
        sinks.write_tsv(cl.assign_clusters(model, vectors), folder)
    finally:
        vectors.unpersist()
    return sinks.read_tsv(spark, folder, ASSIGNMENT_SCHEMA)


def customer_clustering_run(
    spark: SparkSession, root: str, k: int = 10, max_iter: int = 100, out_dir: str | None = None
) -> DataFrame:
    """k-means on binary customer vectors; saves the model and TSV assignments.

    Assignments go to ``<out>/assignments_<k>clusters_<iter>iters`` as
    ``customer_id<TAB>cluster`` lines and the model to ``<out>/model_<k>clusters``;
    the returned rows are the assignments read back.
    """
    out_dir = out_dir or new_work_dir(spark, "customer_clusters")
    return _fit_and_export(spark, binary_vectors(spark, root), k, max_iter, out_dir)


def cluster_profiles(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The merchants that each cluster of :func:`customer_clustering_run` uses more or less than customers overall."""
    return cl.cluster_profiles(customer_clustering_run(spark, root, out_dir=out_dir), all_pairs(spark, root))


def weighted_customer_clustering(
    spark: SparkSession, root: str, k: int = 10, max_iter: int = 10, out_dir: str | None = None
) -> DataFrame:
    """k-means on vectors weighted by summed transaction counts (10 iterations)."""
    out_dir = out_dir or new_work_dir(spark, "weighted_clusters")
    return _fit_and_export(spark, weighted_vectors(spark, root), k, max_iter, out_dir)


def snapshot_vectors(spark: SparkSession, root: str, snapshot: str, size: int) -> DataFrame:
    """Binary vectors of one snapshot's customers, with a fixed vector size."""
    pairs = act.distinct_pairs(act.snapshot_rows(tables.store_activity(spark, root), snapshot))
    return mx.to_vectors(mx.with_size(mx.sparse_rows(pairs, None), size))


def cluster_model_scoring(
    spark: SparkSession,
    root: str,
    train_snapshot: str = "20240930",
    score_snapshot: str = "20241231",
    k: int = 10,
    max_iter: int = 100,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit on one snapshot, save, reload, and assign a later snapshot's customers.

    Both snapshots use the dimension of the whole activity table, so the
    saved model accepts the later vectors.  Output: ``customer_id, cluster``.
    """
    out_dir = out_dir or new_work_dir(spark, "cluster_scoring")
    size = dimension_value(spark, root)
    train = snapshot_vectors(spark, root, train_snapshot, size).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = cl.fit_clusters(train, k, max_iter)
        cl.save_model(model, f"{out_dir}/model_{train_snapshot}")
    finally:
        train.unpersist()
    loaded = cl.load_model(f"{out_dir}/model_{train_snapshot}")
    return cl.assign_clusters(loaded, snapshot_vectors(spark, root, score_snapshot, size))


def cluster_cost_sweep(
    spark: SparkSession, root: str, ks: Sequence[int] = (10, 50), max_iter: int = 100
) -> DataFrame:
    """Training cost (sum of squared distances) of binary-vector k-means per ``k``."""
    vectors = binary_vectors(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        for k in ks:
            model = cl.fit_clusters(vectors, k, max_iter)
            summary = model.summary
            rows.append((int(k), float(summary.trainingCost), len(model.clusterCenters()), int(summary.numIter)))
    finally:
        vectors.unpersist()
    return spark.createDataFrame(rows, "k int, training_cost double, n_clusters int, iterations int")
