"""Error comparisons, row filters, holdout checks, run files and the Tweedie model on small invented inputs."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from tabeval.operators import errors, models, splits
from tabeval.plans import score_reports
from tabeval.sources.artifacts import scan_artifacts


@pytest.fixture(scope="module")
def scored(spark):
    # Two false negatives (one without a size), one false positive, one right answer of each kind.
    rows = [("m", 1, 1.0, 0.2, 10.0, True), ("m", 2, 1.0, 0.3, None, True), ("m", 3, 0.0, 0.3, 4.0, False),
            ("m", 4, 0.0, 0.9, 6.0, False), ("m", 5, 1.0, 0.4, 2.0, None), ("m", 6, 1.0, 0.5, 8.0, True)]
    return spark.createDataFrame(rows, "run_id string, row_id long, label double, score double, size double, vip boolean")


def test_error_profile_counts_errors_without_the_feature(scored):
    found = {r["error"]: r for r in errors.error_profile(scored, ["run_id"], ["size"]).collect()}
    assert (found["fn"]["errors"], found["fn"]["error_mean"]) == (3, 6)
    assert (found["fp"]["errors"], found["fp"]["error_mean"]) == (1, 6)
    assert found["fn"]["overall_mean"] == 6 and found["fp"]["negative_mean"] == 5
    assert found["fn"]["positive_mean"] == pytest.approx(20 / 3)


def test_missing_flags_are_on_neither_side(scored):
    low = errors.residual_signal(scored, ["run_id"], ["vip"], min_band=4, min_side=1).collect()
    assert [(r["band"], r["rows_with"], r["rows_without"], r["rate_with"], r["rate_without"]) for r in low] == [("low", 2, 1, 1, 0)]
    assert errors.residual_signal(scored, ["run_id"], ["vip"], min_band=5, min_side=1).count() == 0


def test_overlap_uses_shared_rows_only(spark):
    rows = [("e", "a", 1, 1.0, 0.1), ("e", "a", 2, 0.0, 0.8), ("e", "a", 3, 1.0, 0.9), ("e", "a", 4, 1.0, 0.1),
            ("e", "b", 1, 1.0, 0.2), ("e", "b", 2, 0.0, 0.1), ("e", "b", 3, 1.0, 0.7), ("f", "c", 1, 1.0, 0.2)]
    runs = spark.createDataFrame(rows, "experiment_id string, run_id string, row_id long, label double, score double")
    assert [tuple(r) for r in errors.error_overlap(runs, "experiment_id").collect()] == [("e", "a", "b", 3, 1, 1, 0, 0.5)]


def test_training_rows_need_measured_usage(spark):
    day, nan = dt.datetime(2024, 5, 1), float("nan")
    rows = [("kept", day, 1000.0, 5.0, 10), ("filled", day, 5000.0, 4.0, 10), ("no seats", day, 5000.0, 5.0, 0), ("nothing", day, 5000.0, 0.0, 0),
            ("unknown", day, 5000.0, None, 10), ("broken", day, 5000.0, nan, 0), ("small", day, 999.0, 5.0, 10), ("no contract", day, nan, 5.0, 10),
            ("undated", None, 5000.0, 5.0, 10)]
    table = spark.createDataFrame(rows, "k string, snapshot_date timestamp_ntz, contract_value_t0 double, avg_weekly_active_users double, seat_count long")
    assert {r["k"] for r in table.where(splits.usable_for_training()).collect()} == {"kept", "no seats"}


def test_requested_features_are_checked(spark):
    table = spark.createDataFrame([(1, 2.0, True, "x", 0)], "id long, size double, vip boolean, name string, won long")
    assert splits.select_features(table, "id", ["won"]).columns == ["id", "size", "vip"]
    with pytest.raises(ValueError, match="won.*Size"):
        splits.select_features(table, "id", ["won"], ["size", "won", "Size"])
    assert splits.select_features(table, "id", ["won"], ["size", "won"], strict=False).columns == ["id", "size"]
    with pytest.raises(ValueError):
        splits.select_features(table, "id", ["won"], ["won"], strict=False)


def test_unreadable_run_files_are_flagged(spark):
    # Made-up files, some of them damaged on purpose.
    good = json.dumps([{"candidate_id": "é1", "objective_score": 0.5}, "{note", {"candidate_id": None}], indent=1)
    files = {"x/e1/results.json": good, "x/e2/results.json": "[]", "x/e3/results.json": '{"candidate_id": "a"}', "x/e4/results.json": good + "\n>>>>>>> theirs",
             "x/e1/cycles/c1/cycle_summary.json": '{"completion_marker": "DONE", "grade": "Z"}', "x/e1/cycles/c2/cycle_summary.json": "",
             "x/e1/cycles/c1/scorecard.json": '{"overall": 71, "grade": "B"}', "x/e1/cycles/c2/scorecard.json": '{"overall": 7',
             "x/e1/cycles/c3/scorecard.json": '{"overall": 7}, {"overall": 8}', "x/e1/cycles/c4/scorecard.json": '{"overall": 7}}'}
    rows = scan_artifacts(spark.createDataFrame(list(files.items()), "path string, content string")).collect()
    found = {(r["path"][2:], r["item"]): r for r in rows}
    assert len(found) == len(rows) == 10
    assert [found["e1/results.json", i]["candidate_id"] for i in (0, 2)] == ["é1", None]
    assert found["e1/cycles/c1/cycle_summary.json", 0]["completion_marker"] == "DONE" and found["e1/cycles/c1/cycle_summary.json", 0]["grade"] is None
    card = found["e1/cycles/c1/scorecard.json", 0]
    assert (card["experiment_id"], card["kind"], card["cycle_id"], card["overall"], card["grade"]) == ("e1", "scorecard", "c1", 71, "B")
    damaged = {r["path"]: r["corrupt_record"] for r in rows if r["corrupt_record"] is not None}
    assert damaged == {p: files[p] for p in files if p[2:] in {
        "e3/results.json", "e4/results.json", "e1/cycles/c2/cycle_summary.json", "e1/cycles/c2/scorecard.json", "e1/cycles/c3/scorecard.json",
        "e1/cycles/c4/scorecard.json"}}


def test_refused_holdout_runs_name_the_reason(spark, tmp_path):
    day = lambda n: dt.datetime(2025, 3, n)
    scores = [(i, f"run {c}", c, i, "test", "classification", float(i % 2), 0.2 + 0.6 * (i % 2), day(10))
              for i, c in enumerate(c for c in ("open", "good", "late", "used") for _ in range(2))]
    spark.createDataFrame(scores, "score_id long, run_id string, candidate_id string, row_id long, eval_set string, task string, label double,"
                                  " score double, scored_at timestamp").write.parquet(str(tmp_path / "scored_rows.parquet"))
    frozen = [("e", "good", day(9), None, "x"), ("e", "late", day(11), None, "x"), ("e", "used", day(5), day(6), "x"), ("f", "used", day(12), None, "x")]
    spark.createDataFrame(frozen, "experiment_id string, candidate_id string, frozen_at timestamp, holdout_read_at timestamp, frozen_by string").write.parquet(
        str(tmp_path / "frozen_candidates.parquet"))
    found = {r["candidate_id"]: (r["status"], r["rows"], r["value"]) for r in score_reports.score_holdout_with_reasons(spark, str(tmp_path)).collect()}
    assert found == {"open": ("not_frozen", 2, None), "good": ("ok", 2, 1), "late": ("too_early", 2, None), "used": ("already_read", 2, None)}


def test_runs_of_both_score_tables_are_compared(spark, tmp_path):
    # Invented runs: amounts and yes/no outcomes, "a" and "c" in one table and "b" and "d" in the other; "e" shares too few rows.
    rng = np.random.default_rng(4)
    labels = {"regression": rng.gamma(1, 500, 60) * (rng.random(60) < 0.6), "classification": (rng.random(60) < 0.4).astype(float)}
    scores = {r: labels[t] + rng.normal(size=60) * noise * labels[t].std()
              for r, t, noise in (("a", "regression", 0.5), ("b", "regression", 0.7), ("c", "classification", 2), ("d", "classification", 1), ("e", "regression", 1))}
    task = lambda r: "classification" if r in "cd" else "regression"
    for table, runs in (("scored_rows", "ace"), ("validation_scores", "bd")):
        rows = [(i, r, r, i, "validation", task(r), float(labels[task(r)][i]), float(scores[r][i])) for r in runs for i in range(49 if r == "e" else 60)]
        again = [(100 + row[0], *row[1:]) for row in rows[:9]]
        spark.createDataFrame(rows + again, "score_id long, run_id string, candidate_id string, row_id long, eval_set string, task string, label double, score double"
                              ).write.parquet(str(tmp_path / f"{table}.parquet"))

    def r2(y, p):
        return 1 - ((y - p) ** 2).mean() / y.var()

    def auc(y, p):
        above = p[y == 1][:, None] - p[y == 0]
        return ((above > 0) + 0.5 * (above == 0)).mean()

    found = {(r["run_a"], r["run_b"]): r for r in score_reports.paired_bootstrap(spark, str(tmp_path), replicates=1000).collect()}
    assert set(found) == {("a", "b"), ("c", "d")}
    for (a, b), metric in ((("a", "b"), r2), (("c", "d"), auc)):
        y, row = labels[task(a)], found[a, b]
        drawn = [rng.integers(0, 60, 60) for _ in range(2000)]
        plain = np.array([metric(y[i], scores[a][i]) - metric(y[i], scores[b][i]) for i in drawn])
        lo, hi = np.percentile(plain, [2.5, 97.5])
        assert (row["metric"], row["shared_rows"]) == (metric.__name__, 60)
        assert [row["mean_diff"], row["lo"], row["hi"]] == pytest.approx([plain.mean(), lo, hi], abs=max(0.02, (hi - lo) / 5))
        assert row["share_a_better"] == pytest.approx((plain > 0).mean(), abs=0.05)


def test_tweedie_finds_the_rates_behind_zero_heavy_amounts(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(4000, 2))
    y = np.exp(1 + 0.8 * x[:, 0] - 0.5 * x[:, 1]) * rng.gamma(1, 2, 4000) * (rng.random(4000) < 0.5)
    rows = [("train" if i % 4 else "validation", float(v) if i % 4 else 1e9, Vectors.dense(f)) for i, (f, v) in enumerate(zip(x, y))]
    table = spark.createDataFrame(rows, ["split", "amount", "features"])
    found = np.array(table.select(models.fit_tweedie(table, "amount")).toPandas()).ravel()
    assert np.abs(np.log(found) - (1 + 0.8 * x[:, 0] - 0.5 * x[:, 1])).max() < 0.5
