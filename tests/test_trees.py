"""Trees against a plain search over a few rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tabeval.operators import models
from tabeval.sources.tables import write_sized


def frame(spark, x, y):
    rows = [("train" if i % 3 else "validation", Vectors.dense(v), float(t)) for i, (v, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, ["split", "features", "y"]).repartition(3)


def test_a_forest_takes_two_jobs_for_each_level_and_stays_within_the_targets(spark):
    random = np.random.default_rng(4)
    x = random.normal(size=(900, 3))
    df, sc = frame(spark, x, np.where(x[:, 0] > 0, 3, 1) + x[:, 1] / 4), spark.sparkContext
    sc.setJobGroup("forest", "forest")
    model = models.fit_random_forest(df, "y", trees=20, max_depth=4)
    jobs = len(sc.statusTracker().getJobIdsForGroup("forest"))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert jobs <= 2 * 4 + 4
    held = model.transform(df).where("split = 'validation'").agg(F.corr("y", "prediction"), F.min("prediction"), F.max("prediction")).first()
    low, high = df.where("split = 'train'").agg(F.min("y"), F.max("y")).first()
    assert held[0] > 0.9 and low <= held[1] < held[2] <= high


def test_boosted_trees_take_one_stage_for_each_level(spark):
    x = np.random.default_rng(5).normal(size=(900, 3))
    df, sc = write_sized(spark, frame(spark, x, x[:, 0] + x[:, 1] / 4 > 0), "rows"), spark.sparkContext
    sc.setJobGroup("boosting", "boosting")
    model = models.fit_gbt_classifier(df, "y", max_iter=20)
    status = sc.statusTracker()
    stages = sum(len(status.getJobInfo(job).stageIds) for job in status.getJobIdsForGroup("boosting"))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert stages < 20 * 3 * 1.5
    scores = models.positive_probability(model.transform(df)).where("split = 'validation'")
    assert scores.where("(probability > 0.5) = (y = 1)").count() > 0.9 * scores.count()


def test_boosted_numbers_equal_a_plain_loop_over_weighted_rows(spark):
    random = np.random.default_rng(8)
    kind, y, w = random.integers(0, 5, 200), random.normal(size=200), random.uniform(0.1, 1, 200)
    df = spark.createDataFrame([("train", Vectors.dense([k]), float(t), float(v)) for k, t, v in zip(kind, y, w)], ["split", "features", "y", "w"])
    model = models.fit_gbt_regressor(df, "y", weight="w", max_iter=6, max_depth=1, step=0.2, subsample=1.0)
    total = np.zeros(200)
    for i in range(6):
        target, best = 2 * (y - total) if i else y, None
        for cut in range(4):
            sides = [(kind > cut) == side for side in (False, True)]
            fitted = sum(side * np.average(target[side], weights=w[side]) for side in sides)
            error = np.sum(w * (target - fitted)**2)
            best = min(best or (error, cut, fitted), (error, cut, fitted), key=lambda found: found[0])
        total += best[2] * (0.2 if i else 1)
    found = {r["features"][0]: r["prediction"] for r in model.transform(df).collect()}
    assert [found[k] for k in kind] == pytest.approx(total.tolist())
