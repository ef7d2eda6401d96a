"""Each customer's best unused merchants, by given factors."""

from types import SimpleNamespace

from merchlens.operators import latent


def test_best_unused_merchants_with_ties(spark):
    merchants = [(i, [float(s)]) for i, s in enumerate([3, 5, 5, 1, 5, 5, 0])]
    model = SimpleNamespace(
        itemFactors=spark.createDataFrame(merchants, "id int, features array<float>"),
        userFactors=spark.createDataFrame([(0, [1.0]), (1, [2.0])], "id int, features array<float>"),
    )
    used = [(0, 1), *((1, m) for m in range(6))]
    best = latent.best_unused(model, spark.createDataFrame(used, "customer int, merchant int"), 3)
    assert sorted(map(tuple, best.collect())) == [(0, 1, 2, 5.0), (0, 2, 4, 5.0), (0, 3, 5, 5.0), (1, 1, 6, 0.0)]
