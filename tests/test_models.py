"""k-means and PCA: planted clusters, reload, fixed-point and eigen laws."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest

from pyspark.sql import functions as F
from merchlens.operators import eigen
from merchlens.plans import clustering as cplans
from merchlens.plans import matrices as mplans


def test_pca_laws_on_table(spark, sf0001):
    pc = mplans.principal_components(spark, sf0001).toPandas()
    d = int(pc.merchant_id.max()) + 1
    k = int(pc.component.max()) + 1
    loadings = np.zeros((k, d))
    loadings[pc.component.to_numpy(), pc.merchant_id.to_numpy()] = pc.loading.to_numpy()
    assert np.abs(loadings @ loadings.T - np.eye(k)).max() < 1e-8
    vec = mplans.binary_customer_vectors(spark, sf0001).toPandas()
    x = np.zeros((len(vec), d))
    for i, idx in enumerate(vec.indices):
        x[i, list(idx)] = 1.0
    eig = np.sort(np.linalg.eigvalsh(np.cov(x, rowvar=False)))[::-1][:k]
    variance = pc.groupby("component").variance.first().sort_index().to_numpy()
    assert variance == pytest.approx(eig, abs=1e-9)


def test_clustering_run_is_a_fixed_point(spark, sf0001):
    out = tempfile.mkdtemp(prefix="merchlens-clusters-")
    labels = cplans.customer_clustering_run(spark, sf0001, out_dir=os.path.join(out, "run")).toPandas()
    assert labels.cluster.nunique() <= 10
    assert any(name.startswith("assignments_10clusters_100iters") for name in os.listdir(os.path.join(out, "run")))
    vec = mplans.binary_customer_vectors(spark, sf0001).toPandas()
    d = int(vec["size"].iloc[0])
    x = np.zeros((len(vec), d))
    for i, idx in enumerate(vec.indices):
        x[i, list(idx)] = 1.0
    lab = dict(zip(labels.customer_id, labels.cluster))
    assign = np.array([lab[c] for c in vec.customer_id])
    used = sorted(set(assign))
    centres = np.stack([x[assign == c].mean(axis=0) for c in used])
    dist = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = dist[np.arange(len(x)), [used.index(a) for a in assign]]
    assert (own <= dist.min(axis=1) + 1e-6).all()


def test_scoring_a_later_snapshot_with_a_saved_model(spark, sf0001):
    out = tempfile.mkdtemp(prefix="merchlens-scoring-")
    scored = cplans.cluster_model_scoring(spark, sf0001, out_dir=os.path.join(out, "s")).toPandas()
    latest = mplans.activity_rows(spark, sf0001).where("snapshot_dt = '20241231'").select("customer_id").distinct().count()
    assert len(scored) == latest
    assert scored.cluster.between(0, 9).all()
