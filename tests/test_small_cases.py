"""Small inputs with answers worked out by hand."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from tabeval.operators import cycles, errors, features, findings, profiling, results
from tabeval.sources.snapshots import SnapshotVerificationError, require_verified


def rows_by(df, key):
    return {row[key]: row for row in df.collect()}


def test_later_features_may_use_earlier_ones(spark):
    seats = spark.createDataFrame([("north", 12.0, 3.0), ("south", 7.0, 0.0)], "site string, used double, bought double")
    made = rows_by(features.derive_features(seats, [
        {"name": "per_seat", "op": "ratio", "left": "used", "right": "bought"},
        {"name": "per_seat_squared", "op": "square", "source": "per_seat"},
        {"name": "busy", "op": "greater_than", "source": "per_seat_squared", "threshold": 15},
    ]), "site")
    assert (made["north"]["per_seat"], made["north"]["per_seat_squared"], made["north"]["busy"]) == (4, 16, 1)
    assert (made["south"]["per_seat"], made["south"]["per_seat_squared"], made["south"]["busy"]) == (0, 0, 0)  # no division by zero


def test_a_lower_bound_does_not_replace_a_missing_value(spark):
    seen = spark.createDataFrame([("missing", None), ("low", -5.0), ("high", 8.0)], "kind string, x double")
    made = rows_by(features.derive_features(seen, [{"name": "y", "op": "sqrt", "source": "x", "lower": 4}]), "kind")
    assert made["missing"]["y"] == 0
    assert made["low"]["y"] == 2
    assert made["high"]["y"] == pytest.approx(math.sqrt(8))


def test_target_scales_are_null_without_an_anchor_and_invert(spark):
    revenue = spark.createDataFrame([("known", 30.0, 120.0), ("unknown", 30.0, None)], "kind string, y double, anchor double")
    scales = features.transform_target(F.col("y"), F.col("anchor"))
    back = {f"{k}_back": features.inverse_target(k, v, F.col("anchor")) for k, v in scales.items()}
    made = rows_by(revenue.withColumns({**scales, **back}), "kind")
    assert made["known"]["rate"] == 0.25 and made["known"]["diff"] == -90
    assert all(made["known"][name] == pytest.approx(30) for name in back)
    assert made["unknown"]["rate"] is None and made["unknown"]["diff"] is None


def test_class_weights_balance_two_to_three(spark):
    labels = spark.createDataFrame([(1,), (1,), (0,), (0,), (0,)], "renewed bigint")
    weights = rows_by(features.class_weights(labels, "renewed"), "label")
    assert weights[1]["balanced_weight"] == pytest.approx(5 / 4)
    assert weights[0]["balanced_weight"] == pytest.approx(5 / 6)
    assert weights[1]["scale_pos_weight"] == pytest.approx(1.5)


def test_segment_r2_leaves_out_constant_segments(spark):
    spark.conf.set("spark.sql.codegen.wholeStage", "false")
    try:
        scored = spark.createDataFrame([("r", "west", 10.0, 10.0), ("r", "west", 20.0, 20.0), ("r", "west", 30.0, 24.0), ("r", "east", 7.0, 9.0)],
                                       "run string, region string, label double, score double")
        found = errors.segment_r2(scored, ["run"], ["region"], min_rows=1).collect()
    finally:
        spark.conf.unset("spark.sql.codegen.wholeStage")
    assert [(r["value"], round(r["r2"], 4)) for r in found] == [("west", 0.82)]  # 1 - 36 / 200


def test_row_overlap_matches_nulls(spark):
    rows = [("train", None, "x"), ("train", 2, "y"), ("test", None, "x"), ("test", 2, "z"), ("validation", 9, "q")]
    shared = rows_by(profiling.row_overlap(spark.createDataFrame(rows, "split string, a int, b string"), ["a", "b"], splits=("validation", "test")), "split")
    assert shared["test"]["overlap"] == 1 and shared["validation"]["overlap"] == 0


RESULTS = ("experiment_id string, seq bigint, candidate_id string, model_family string, feature_set string, objective_metric string, "
           "objective_score double, split_strategy string, status string, notes string, metrics map<string,map<string,double>>, "
           "hyperparameters string, selected_features array<string>, recorded_at timestamp")


def result(seq, candidate, score, interval=None, metrics=None, experiment="churn"):
    settings = json.dumps({"val_auc_ci_95": interval} if interval else {})
    return (experiment, seq, candidate, "trees", "all", "val_auc", score, "time", "completed", "", metrics or {"validation": {"auc": 0.6}}, settings, [], None)


def test_equal_scores_rank_by_order_of_writing(spark):
    board = results.leaderboard(spark.createDataFrame([result(7, "late", 0.61), result(3, "early", 0.61), result(5, "best", 0.66), result(1, "none", float("nan"))], RESULTS))
    assert [r["candidate_id"] for r in board.orderBy("rank").collect()] == ["best", "early", "late"]


def test_a_plateau_needs_a_gap_inside_the_wider_interval(spark):
    near = [result(1, "a", 0.70, [0.66, 0.74]), result(2, "b", 0.65, [0.60, 0.67])]
    apart = [result(1, "a", 0.70, [0.69, 0.71], experiment="other"), result(2, "b", 0.65, [0.64, 0.66], experiment="other")]
    found = results.plateau_signal(results.ranked_results(spark.createDataFrame(near + apart, RESULTS))).collect()
    assert [r["experiment_id"] for r in found] == ["churn"]
    assert found[0]["gap"] == pytest.approx(0.05) and found[0]["width"] == pytest.approx(0.08)


def test_overfitting_counts_candidates_with_a_wide_gap(spark):
    gap = lambda train, validation: {"train": {"auc": train}, "validation": {"auc": validation}}
    rows = [result(1, "a", 0.6, metrics=gap(0.9, 0.6)), result(2, "b", 0.6, metrics=gap(0.8, 0.6)), result(3, "c", 0.6, metrics=gap(0.62, 0.6))]
    found = results.overfit_signal(results.ranked_results(spark.createDataFrame(rows, RESULTS))).collect()[0]
    assert (found["overfit_count"], found["worst_candidate"]) == (2, "a")
    assert found["worst_gap"] == pytest.approx(0.3)


def test_errored_runners_rank_last(spark):
    runs = spark.createDataFrame([(1, "steady", "x", 0), (2, "steady", "y", 1), (3, "broken", "z", 2)], "run_id bigint, runner string, experiment_id string, exit_code int")
    cards = spark.createDataFrame([("x", "one", 40), ("y", "one", 60), ("z", "one", 99)], "experiment_id string, cycle_id string, overall int")
    leaders = spark.createDataFrame([("x", "m", 0.6)], "experiment_id string, candidate_id string, objective_score double")
    found = rows_by(cycles.runner_comparison(runs, cards, leaders), "runner")
    assert (found["steady"]["rank"], found["steady"]["mean_scorecard"], found["steady"]["errored"]) == (1, 50, 1)
    assert found["broken"]["rank"] == 2


def test_unrelated_findings_are_all_kept_in_order(spark):
    rows = [("e", "note", 20.0, None, None, "Ship the table weekly"), ("e", "note", 70.0, None, None, "Rename the export")]
    found = findings.merge_findings(spark.createDataFrame(rows, "experiment_id string, kind string, priority double, subject string, value double, message string"))
    assert [(r["rank"], r["priority"]) for r in found.orderBy("rank").collect()] == [(1, 70), (2, 20)]


def test_every_batch_that_fails_is_named(spark):
    report = spark.range(120).select(F.format_string("week-%03d", "id").alias("batch_id"), (F.col("id") % 2 == 0).alias("verified"))
    with pytest.raises(SnapshotVerificationError) as failure:
        require_verified(report)
    assert "week-001" in str(failure.value) and "week-119" in str(failure.value) and "week-002" not in str(failure.value)
