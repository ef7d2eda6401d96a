"""Customer clustering with MLlib's Euclidean k-means.

Vectors are unscaled sparse rows (binary incidence, or summed counts).  The
fit keeps a fixed seed, so a rerun over the same partitioning gives the same
model; ``tol=0`` lets Lloyd iterations run until the centres stop moving (or
the iteration cap), which makes the final assignment a fixed point: every
point is nearest to the mean of its own cluster.
"""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

#: Seed of every k-means fit, so runs are repeatable.
SEED = 20_240_101


def fit_clusters(vectors: DataFrame, k: int, max_iter: int, seed: int = SEED, tol: float = 0.0) -> KMeansModel:
    """Fit k-means on ``features``; persist ``vectors`` first, the fit makes many passes."""
    km = KMeans(k=k, maxIter=max_iter, seed=seed, tol=tol, featuresCol="features", predictionCol="cluster")
    model = km.fit(vectors)
    if model.summary.numIter >= max_iter:
        log.warning("k-means used all %d iterations; its centres may still move", max_iter)
    return model


def assign_clusters(model: KMeansModel, vectors: DataFrame) -> DataFrame:
    """``(customer_id, cluster)``: the nearest centre of each vector."""
    return model.transform(vectors).select("customer_id", F.col("cluster").cast("int").alias("cluster"))


def cluster_profiles(assignments: DataFrame, pairs: DataFrame) -> DataFrame:
    """How each cluster's use of a merchant compares with that of all customers.

    One row per cluster and merchant used in it: ``cluster_customers``,
    ``merchant_customers`` among them, their ``share``, and ``lift``, the share
    over the merchant's share of all customers.  ``pairs`` are distinct.
    """
    sizes = assignments.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_customers"))
    sizes = sizes.withColumn("customers", F.sum("cluster_customers").over(Window.partitionBy()))
    users = pairs.join(assignments, "customer_id").groupBy("cluster", "merchant_id").agg(
        F.count(F.lit(1)).alias("merchant_customers")
    )
    everywhere = F.sum("merchant_customers").over(Window.partitionBy("merchant_id"))
    share = F.col("merchant_customers") / F.col("cluster_customers")
    return users.withColumn("everywhere", everywhere).join(F.broadcast(sizes), "cluster").select(
        "cluster", "merchant_id", "cluster_customers", "merchant_customers", share.alias("share"),
        (share / (F.col("everywhere") / F.col("customers"))).alias("lift"),
    )


def save_model(model: KMeansModel, path: str) -> None:
    model.save(path)


def load_model(path: str) -> KMeansModel:
    return KMeansModel.load(path)
