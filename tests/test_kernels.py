"""The running-sum, quantile and AUC kernels against brute force, including the bucketed path."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabeval.functions import kernels as K


def brute_auc(y, s):
    pos = [b for a, b in zip(y, s) if a == 1]
    neg = [b for a, b in zip(y, s) if a == 0]
    if not pos or not neg:
        return None
    total = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return total / (len(pos) * len(neg))


@pytest.fixture
def many_ranges(spark):
    """Small tables are cut into as many ranges and batches as large ones."""
    changed = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "31", "spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def check_prefix_sums(spark):
    rng = np.random.default_rng(1)
    # One group holds most rows and many ties in the first order key.
    g = np.where(rng.random(3000) < 0.7, "hot", rng.choice(["a", "b", "c", None], 3000))
    t = rng.integers(0, 20, 3000)
    pdf = pd.DataFrame({"g": g, "t": t.astype("int64"), "k": np.arange(3000, dtype="int64"), "v": rng.integers(0, 5, 3000)})
    df = spark.createDataFrame(pdf)
    pdf = pdf.sort_values(["g", "t", "k"])
    pdf["expect"] = pdf.groupby("g", dropna=False)["v"].cumsum() - pdf["v"]
    pdf = pdf.sort_values("k")
    before = K.prefix_sums(df, ["t", "k"], {"s": "v", "half": F.col("v") / 2}, groups=["g"]).toPandas().sort_values("k")
    assert before["s"].tolist() == pdf["expect"].tolist() and (before["half"] * 2).tolist() == pdf["expect"].tolist()
    upto = K.prefix_sums(df, ["t", "k"], {"s": "v"}, groups=["g"], inclusive=True).toPandas().sort_values("k")
    assert upto["s"].tolist() == (pdf["expect"] + pdf["v"]).tolist()


def test_prefix_sums_in_one_range(spark):
    check_prefix_sums(spark)


def test_prefix_sums_do_not_depend_on_ranges_and_batches(spark, many_ranges):
    check_prefix_sums(spark)


def test_ranges_are_even_for_rows_in_time_order(spark, many_ranges):
    rows = K.range_sorted(spark.range(40_000, numPartitions=8), ["id"])
    sizes = [r["count"] for r in rows.groupBy("_range").count().collect()]
    assert len(sizes) == 31 and max(sizes) < 2 * 40_000 / 31


def test_exact_quantiles_match_numpy_linear(spark):
    rng = np.random.default_rng(2)
    vals = np.concatenate([rng.normal(size=500), np.full(200, 1.5), [np.nan] * 5])
    grp = rng.choice(["x", "y"], len(vals))
    df = spark.createDataFrame(pd.DataFrame({"g": grp, "v": vals})).withColumn("v", F.when(~F.isnan("v"), F.col("v")))
    got = K.exact_quantiles(df, "v", [0.1, 0.5, 0.75, 1.0], groups=["g"]).toPandas().set_index("g").sort_index()
    for gname in ["x", "y"]:
        v = vals[(grp == gname) & ~np.isnan(vals)]
        exp = np.quantile(v, [0.1, 0.5, 0.75, 1.0])
        assert np.allclose(got.loc[gname].values, exp)


def test_grouped_auc_matches_brute_force_with_ties_and_one_class(spark):
    rows = [("r1", 0, 0.1), ("r1", 0, 0.4), ("r1", 1, 0.4), ("r1", 1, 0.35), ("r1", 1, 0.8),
            ("r2", 1, 0.5), ("r2", 1, 0.7),  # one class only
            ("r3", 0, 0.5), ("r3", 1, 0.5), ("r3", 0, 0.5)]
    df = spark.createDataFrame(rows, "g string, label int, score double")
    got = {r["g"]: r["auc"] for r in K.grouped_auc(df, ["g"]).collect()}
    assert got["r1"] == pytest.approx(0.75)
    assert got["r2"] is None
    assert got["r3"] == pytest.approx(0.5)


def test_average_precision_small_case(spark):
    rows = [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.35), (1, 0.8)]
    df = spark.createDataFrame(rows, "label int, score double").withColumn("g", F.lit(1))
    ap = K.grouped_average_precision(df, ["g"]).collect()[0]["average_precision"]
    assert ap == pytest.approx(29 / 36)


def test_results_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": rng.choice(["a", "b"], 2000), "label": rng.integers(0, 2, 2000),
                        "score": rng.integers(0, 50, 2000) / 50.0})
    base = spark.createDataFrame(pdf)
    a = sorted(tuple(r) for r in K.grouped_auc(base.repartition(1), ["g"]).collect())
    b = sorted(tuple(r) for r in K.grouped_auc(base.repartition(13, "score"), ["g"]).collect())
    assert a == b
    for g, r in zip(["a", "b"], a):
        sub = pdf[pdf.g == g]
        assert r[3] == pytest.approx(brute_auc(sub.label.tolist(), sub.score.tolist()))
