"""Bootstrap intervals against plain resampling with whole rows."""

from __future__ import annotations

import numpy as np
import pytest

from tabeval.operators import metrics, resampling


def auc(label, score):
    pos, neg = score[label == 1], score[label == 0]
    return np.mean((pos[:, None] > neg) + (pos[:, None] == neg) / 2) if len(pos) and len(neg) else np.nan


def r2(label, score):
    return 1 - np.mean((label - score) ** 2) / np.var(label) if np.ptp(label) else np.nan


def drawn(measure, *columns, times=4000):
    """``measure`` of as many samples of the rows, drawn with replacement."""
    random = np.random.default_rng(8)
    found = [measure(*(c[rows] for c in columns)) for rows in random.integers(0, len(columns[0]), (times, len(columns[0])))]
    return np.array([x for x in found if np.isfinite(x)])


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(2)
    label = random.integers(0, 2, 150)
    a = np.round(label * 0.3 + random.random(150), 1)
    return label, a, np.round(label * 0.5 + random.random(150), 1)


def table(spark, runs, shift=0):
    return spark.createDataFrame([(run, i + shift, float(y), float(s)) for run, (label, score) in runs.items() for i, (y, s) in enumerate(zip(label, score))],
                                 "run string, row_id long, label double, score double")


def test_weights_depend_on_the_row_alone_and_average_one():
    keys = np.random.default_rng(1).integers(-2**62, 2**62, 3000)
    found = resampling.weights(keys, 101, 5)
    assert abs(found.mean() - 1) < 0.01 and abs(found.var() - 1) < 0.02
    assert (resampling.weights(keys[::-1], 101, 5)[::-1] == found).all() and (resampling.weights(keys, 101, 6) != found).any()


@pytest.mark.parametrize("size", [20_000, 7])
def test_auc_intervals(spark, monkeypatch, rows, size):
    monkeypatch.setattr(resampling, "SLICE", size)
    monkeypatch.setattr(resampling, "FAN_IN", 256 if size > 7 else 3)
    label, score, _ = rows
    runs = {"a": (label, score), "constant": (label, np.full(150, 0.5)), "one class": (np.ones(20), score[:20])}
    found = {r["run"]: r for r in metrics.bootstrap_auc(table(spark, runs), ["run"], n=2000).collect()}
    assert found["a"]["auc"] == pytest.approx(auc(label, score))
    assert (found["a"]["lo"], found["a"]["hi"]) == pytest.approx(tuple(np.percentile(drawn(auc, label, score), [2.5, 97.5])), abs=0.02)
    assert (found["constant"]["lo"], found["constant"]["hi"]) == pytest.approx((0.5, 0.5))
    assert found["one class"]["lo"] is None


@pytest.mark.parametrize("size", [20_000, 7])
def test_r2_intervals(spark, monkeypatch, rows, size):
    monkeypatch.setattr(resampling, "SLICE", size)
    amount = 1e6 + rows[0] + rows[1]
    found = {r["run"]: r for r in metrics.bootstrap_r2(table(spark, {"a": (amount, 1e6 + rows[2]), "equal": (np.ones(9), np.ones(9))}), ["run"]).collect()}
    want = drawn(r2, amount, 1e6 + rows[2])
    assert (found["a"]["mean_r2"], found["a"]["lo"], found["a"]["hi"]) == pytest.approx((want.mean(), *np.percentile(want, [2.5, 97.5])), abs=0.08)
    assert found["equal"]["mean_r2"] is None


@pytest.mark.parametrize("metric, measure", [("auc", auc), ("r2", r2)])
def test_paired_differences(spark, rows, metric, measure):
    label, a, b = rows
    pairs = spark.createDataFrame([("a", "b", i, *map(float, r)) for i, r in enumerate(zip(label, a, b))],
                                  "run_a string, run_b string, row_id long, label double, score_a double, score_b double")
    found = metrics.paired_bootstrap(pairs, metric).collect()[0]
    want = drawn(lambda y, p, q: measure(y, p) - measure(y, q), label, a, b)
    assert (found["mean_diff"], found["lo"], found["hi"]) == pytest.approx((want.mean(), *np.percentile(want, [2.5, 97.5])), abs=0.03)
    assert found["share_a_better"] == pytest.approx(np.mean(want > 0), abs=0.03)
