"""Model fits against exact solutions and plain computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tabeval.operators import models
from tabeval.plans import model_reports


def frame(spark, x, y):
    rows = [("train" if i % 3 else "validation", Vectors.dense(v), float(t)) for i, (v, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, ["split", "features", "y"])


@pytest.fixture(scope="module")
def sample():
    random = np.random.default_rng(6)
    x = random.normal(size=(300, 3))
    return x, (random.random(300) < 1 / (1 + np.exp(-x @ [1.0, -0.5, 0.0]))).astype(float), x @ [3.0, 1.0, 0.0] + random.normal(size=300) + 5


def test_logistic_regression_is_at_the_optimum(spark, sample):
    x, y, _ = sample
    found = models.fit_logistic(frame(spark, x, y), "y", C=0.5)
    train = np.arange(300) % 3 > 0
    a, t, w, penalty = np.c_[x, np.ones(300)][train], y[train], np.zeros(4), np.diag([2.0, 2.0, 2.0, 0.0])
    for _ in range(30):  # Newton's method on the same loss
        p = 1 / (1 + np.exp(-a @ w))
        w -= np.linalg.solve((a.T * (p * (1 - p))) @ a + penalty, a.T @ (p - t) + penalty @ w)
    assert [*found.coefficients, found.intercept] == pytest.approx(w.tolist(), abs=1e-4)


def test_ridge_regression_is_at_the_optimum(spark, sample):
    x, _, y = sample
    found = models.fit_ridge(frame(spark, x, y), "y", alpha=30.0)
    train = np.arange(300) % 3 > 0
    a, t = x[train] - x[train].mean(0), y[train] - y[train].mean()
    w = np.linalg.solve(a.T @ a + 30 * np.eye(3), a.T @ t)
    assert list(found.coefficients) == pytest.approx(w.tolist(), abs=1e-6)


def test_the_best_prefix_of_boosted_trees_is_kept(spark, sample):
    x, y, _ = sample
    df = frame(spark, x, y)
    model = models.fit_gbt_classifier(df, "y", max_iter=12)
    scored = models.with_prefix_scores(df, model)
    row = scored.join(models.positive_probability(model.transform(df)).select("features", "probability"), "features").first()
    assert len(row["prefix_scores"]) == 12 and row["prefix_scores"][-1] == pytest.approx(row["probability"])

    held = scored.where("split = 'validation'")
    rows = held.collect()
    label, scores = np.array([r["y"] for r in rows]) == 1, np.array([r["prefix_scores"] for r in rows])
    aucs = [np.mean((s[label][:, None] > s[~label]) + (s[label][:, None] == s[~label]) / 2) for s in scores.T]
    for buckets in (3, 1000):
        trees, auc = models.best_prefix(held, "y", buckets=buckets)
        assert (trees, auc) == (int(np.argmax(np.round(aucs, 12))) + 1, pytest.approx(max(aucs)))


def test_one_split_of_a_tree_separates_sets_of_categories(spark):
    high = {"b", "d", "f"}
    rows = [("train", c, None, float(c in high)) for c in "abcdef" for _ in range(20)] + [("validation", "new", 1.0, 0.0)]
    df = spark.createDataFrame(rows, "split string, kind string, size double, y double")
    prepared = models.with_tree_features(df, models.fit_preprocessor(df, ["size"], ["kind"]))
    model = models.fit_gbt_classifier(prepared, "y", max_iter=1, max_depth=1, subsample=1.0)
    right = models.positive_probability(model.transform(prepared)).where("split = 'train'").select(((F.col("probability") > 0.5) == (F.col("y") == 1)).alias("ok"))
    assert model.trees[0].numNodes == 3 and right.where("ok").count() == 120


def test_both_variants_of_prepared_features(spark, small_dir):
    found = model_reports.preprocess(spark, small_dir)
    rows = found.select("row_id").distinct().count()
    assert found.count() == found.select("row_id", "variant", "feature").distinct().count()
    numbers = found.where("variant = 'linear' and split = 'train' and feature = 'nps_score'").agg(F.avg("value"), F.stddev_pop("value")).first()
    assert tuple(numbers) == pytest.approx((0, 1), abs=1e-9)
    tree = found.where("variant = 'tree'").groupBy("feature").agg(F.count("*").alias("n"), F.min("value").alias("low"))
    assert {r["feature"]: r["n"] for r in tree.collect()} == dict.fromkeys(
        (*model_reports.SCALED_FEATURES, *model_reports.CATEGORICAL_FEATURES, *model_reports.BOOLEAN_FEATURES), rows)
    # A value is the same category in both variants.
    codes = found.where("feature = 'region'").join(found.where("feature like 'region=%'").select("row_id", F.col("feature").alias("name")), "row_id")
    assert codes.select("name", "value").distinct().count() == codes.select("value").distinct().count() > 1


def test_open_accounts_are_ranked_once(spark, small_dir):
    found = model_reports.score_open_accounts(spark, small_dir).toPandas().sort_values("rank")
    assert found["account_id"].is_unique and found["rank"].tolist() == list(range(1, len(found) + 1))
    assert found["probability"].is_monotonic_decreasing and found["probability"].between(0, 1).all()
    assert (found["snapshot_date"] >= "2025-10-01").all()


def test_folds_share_no_account_and_cover_train(spark, small_dir):
    found = model_reports.grouped_cross_validation(spark, small_dir).toPandas()
    train = model_reports.labelled_split(spark, small_dir).where("split = 'train'")
    want = train.agg(F.countDistinct("account_id"), F.count("*"), F.sum("will_expand_90d")).first()
    assert tuple(found[["accounts", "rows", "positives"]].sum()) == tuple(want) and len(found) == 5
    assert found["mean_auc"].iloc[0] == pytest.approx(found["auc"].mean())
