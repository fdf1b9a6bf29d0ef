"""Networks against plain derivatives over a few rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from tabeval.operators import models, networks


def frame(spark, x, y):
    rows = [("train" if i % 3 else "validation", Vectors.dense(v), float(t)) for i, (v, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, ["split", "features", "y"]).repartition(3)


def test_the_slope_of_a_network_is_its_derivative():
    random, layers = np.random.default_rng(5), [3, 4, 2]
    x, y, w = random.normal(size=(50, 3)), random.integers(0, 2, 50), random.normal(size=26)
    loss = lambda w: networks.loss_and_slope(x, y, [m.astype(float) for m in networks.layer_weights(w, layers)])
    found = loss(w)
    for i in range(26):
        moved = np.eye(26)[i] * 1e-3
        assert found[1 + i] == pytest.approx((loss(w + moved)[0] - loss(w - moved)[0]) / 2e-3, abs=0.05)


def test_a_network_keeps_its_best_epoch(spark):
    random = np.random.default_rng(6)
    x = random.normal(size=(6000, 2))
    df = frame(spark, x, (x[:, 0] * x[:, 1] > 0).astype(float))  # no linear model tells these apart
    model, auc, epochs = models.fit_mlp(df, "y", (8,), 2, epochs=40, patience=40)
    held = models.positive_probability(model.transform(df)).where("split = 'validation'").toPandas()
    one, zero = (held.loc[held["y"] == k, "probability"].to_numpy() for k in (1, 0))
    assert auc == pytest.approx(np.mean(one[:, None] > zero)) and auc > 0.9 and epochs == 40
