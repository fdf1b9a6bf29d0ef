"""Jobs with an elaborate plan give what a plain loop over the same rows gives."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tabeval.operators import calibration, cycles, errors, features, results

DAY = dt.timedelta(days=1)


def result_rows(spark, rows):
    return spark.createDataFrame(rows, "experiment_id string, seq long, candidate_id string, objective_metric string, objective_score double, hyperparameters string")


def test_leaders_after_every_five_looks(spark):
    draw = random.Random(4)
    rows = [(e, i, draw.choice("abcdef" if e == "few" else "a"), "val_auc", draw.choice([0.5, 0.6, 0.7, 0.8, 0.9]), '{"val_auc_ci_95": [0.65, 0.95]}')
            for e, n in (("few", 67), ("one", 11), ("short", 4)) for i in range(n)]
    odd = [("few", 900, " ", "val_auc", 1.0, None), ("few", 901, "a", "val_auc", float("nan"), None), ("few", 902, "a", "val_auc", None, None), rows[3]]
    found = {(r["experiment_id"], r["looks"]): r for r in results.validation_erosion(result_rows(spark, rows + odd)).collect()}
    want = {}
    for e in ("few", "one", "short"):
        latest = {}
        for look, row in enumerate([r for r in rows if r[0] == e], 1):
            latest[row[2]] = (-row[4], row[1], row[2])
            if look % 5 == 0:
                best = sorted(latest.values())
                want[e, look] = (best[0][2], -best[0][0], -best[1][0] if len(best) > 1 else None)
    assert {k: (r["leader"], r["leader_score"], r["runner_up_score"]) for k, r in found.items()} == want
    assert all(r["trustworthy"] == (None if r["runner_up_score"] is None else r["runner_up_score"] < 0.65) for r in found.values())


def test_claims_agree_with_the_latest_or_an_older_result(spark):
    known = result_rows(spark, [("e", 1, "x", "m", 0.51234, None), ("e", 2, "x", "m", 0.6, None), ("other", 3, "y", "m", 0.9, None), ("e", 4, "z", "m", float("nan"), None)])
    claims = spark.createDataFrame([("e", "x", 0.6), ("e", "x", 0.5123), ("e", "x", 0.5122), ("e", "x", None), ("e", "y", 0.9), ("e", "z", 0.1)],
                                   "experiment_id string, candidate string, claimed_score double")
    found = {(r["candidate"], r["claimed_score"]): r["status"] for r in results.checked_claims(claims, known).collect()}
    assert found == {("x", 0.6): "current", ("x", 0.5123): "replaced", ("x", 0.5122): "contradicted", ("x", None): "no_number",
                     ("y", 0.9): "unknown_candidate", ("z", 0.1): "contradicted"}


def test_status_of_completed_and_failing_experiments(spark):
    day = dt.datetime(2024, 5, 1)
    rows = [("done", "c1", day, "EXPERIMENT_COMPLETE"), ("read", "c1", day, None), ("bad", "c2", day + DAY, "CYCLE_COMPLETE"), ("bad", "c1", day, None), ("bad", "c1", day, None)]
    made = spark.createDataFrame(rows, "experiment_id string, cycle_id string, started_at timestamp, completion_marker string")
    streaks = made.select("experiment_id", "cycle_id", F.lit("c1").alias("last_success"), F.lit("failed").alias("state")).distinct()
    leaders = spark.createDataFrame([("bad", "m", 0.7)], "experiment_id string, candidate_id string, objective_score double")
    frozen = spark.createDataFrame([("read", "b", None), ("read", "a", day), ("done", "q", None)], "experiment_id string, candidate_id string, holdout_read_at timestamp")
    cards = spark.createDataFrame([("bad", "c1", "C")], "experiment_id string, cycle_id string, grade string")
    found = {r["experiment_id"]: r for r in cycles.experiment_status(made, streaks, leaders, frozen, cards).collect()}
    assert {e: r["status"] for e, r in found.items()} == {"done": "completed", "read": "completed", "bad": "failed"}
    assert (found["bad"]["cycles"], found["bad"]["last_cycle"], found["bad"]["grade"], found["bad"]["frozen"], found["bad"]["leader"]) == (2, "c2", "C", [], "m")
    assert found["read"]["frozen"] == ["a", "b"] and found["read"]["leader_score"] is None


def test_account_history_holds_what_was_known_on_the_day(spark):
    draw, start = random.Random(8), dt.datetime(2024, 1, 1)
    rows = []
    for i in range(160):
        at = start + draw.randrange(300) * DAY
        rows.append((i, draw.choice("aaab"), at, at + draw.choice([0, 0, 1, 40, 200, -3]) * DAY, draw.choice([None, 1.0, 4.0]), draw.choice([None, 0, 1])))
    df = spark.createDataFrame(rows, "id long, account string, at timestamp_ntz, loaded timestamp_ntz, users double, won long")
    found = {r["id"]: r for r in features.history_features(df, "id", "account", "at", "loaded", "users", "won").collect()}
    assert len(found) == len(rows)
    for i, account, at, _, users, _ in rows:
        known = [r for r in rows if r[1] == account and r[2] < at and r[3] <= at]
        last = max(known, key=lambda r: (r[2], r[0]), default=None)
        told = [r[5] for r in known if r[5] is not None and r[2] <= at - 90 * DAY]
        r = found[i]
        assert (r["history_rows"], r["last_row_id"], r["known_outcomes"]) == (len(known), last and last[0], len(told))
        assert r["days_since_last"] == (last and (at - last[2]).days)
        assert r["usage_change"] == (None if last is None or None in (last[4], users) else users - last[4])
        assert r["past_expansion_rate"] == (pytest.approx(sum(told) / len(told)) if told else None)


def isotonic(points):
    """The fitted value of each score by the min-max formula."""
    scores = sorted({s for s, _ in points})
    def mean(a, b):
        labels = [y for s, y in points if scores[a] <= s <= scores[b]]
        return sum(labels) / len(labels)
    return scores, [max(min(mean(a, b) for b in range(i, len(scores))) for a in range(i + 1)) for i in range(len(scores))]


@pytest.mark.parametrize("chunk", [3, 1 << 17])
def test_calibration_learns_from_the_other_fold(spark, monkeypatch, chunk):
    monkeypatch.setattr(calibration, "CHUNK", chunk)
    draw = random.Random(2)
    rows = [("r", i, (s := draw.randrange(25) / 25), float(draw.random() < s)) for i in range(90)] + [("lone", 4, 0.3, 1.0)]
    found = calibration.calibrate(spark.createDataFrame(rows, "run string, id long, score double, label double"), ["run"], "id").collect()
    assert len(found) == len(rows)
    curves = {fold: isotonic([(s, y) for r, i, s, y in rows if r == "r" and i % 2 != fold]) for fold in (0, 1)}
    for r in found:
        if r["run"] == "lone":
            assert r["calibrated"] is None
            continue
        scores, values = curves[r["id"] % 2]
        below = max((k for k, s in enumerate(scores) if s <= r["score"]), default=0)
        above = min((k for k, s in enumerate(scores) if s >= r["score"]), default=len(scores) - 1)
        share = (r["score"] - scores[below]) / (scores[above] - scores[below]) if scores[below] < r["score"] < scores[above] else 0
        assert r["calibrated"] == pytest.approx(values[below] + share * (values[above] - values[below]) if share else values[below if r["score"] >= scores[0] else 0])


def test_the_threshold_with_the_best_f1(spark):
    draw = random.Random(3)
    rows = [("r", draw.randrange(20) / 20, float(draw.random() < 0.4)) for _ in range(60)] + [("none", 0.4, 0.0)]
    found = {r["run"]: r for r in calibration.best_thresholds(spark.createDataFrame(rows, "run string, score double, label double"), ["run"]).collect()}

    def f1(cut):
        hits = [y for r, s, y in rows if r == "r" and s >= cut]
        return 2 * sum(hits) / (len(hits) + sum(y for r, _, y in rows if r == "r"))

    best = max({s for r, s, _ in rows if r == "r"}, key=lambda s: (f1(s), s))
    assert (found["r"]["threshold"], found["r"]["best_f1"], found["r"]["default_f1"]) == (best, pytest.approx(f1(best)), pytest.approx(f1(0.5)))
    assert found["none"]["rows"] == 1 and found["none"]["threshold"] is None and found["none"]["default_f1"] is None


def test_slices_with_the_most_excess_errors(spark):
    draw = random.Random(6)
    rows = [("r", draw.choice(["x", "y", None]), draw.choice("pq"), draw.random() < 0.5, draw.random(), float(draw.random() < 0.5)) for _ in range(200)]
    columns = ["tier", "area", "flag"]
    df = spark.createDataFrame(rows, "run string, tier string, area string, flag boolean, score double, label double")
    found = errors.weak_slices(df, "run", columns, least_rows=20).orderBy("rank").collect()
    cells = [[v if v is None or isinstance(v, str) else str(v).lower() for v in r[1:4]] for r in rows]
    wrong = [(r[4] >= 0.5) != (r[5] == 1) for r in rows]
    sizes, want = {}, []
    for names in [*((i,) for i in range(3)), *combinations(range(3), 2)]:
        for value in {tuple(t[i] for i in names) for t in cells} - {v for v in {tuple(t[i] for i in names) for t in cells} if None in v}:
            inside = [w for t, w in zip(cells, wrong) if tuple(t[i] for i in names) == value]
            sizes[names, value] = len(inside)
            excess = sum(inside) * len(rows) - len(inside) * sum(wrong)
            same = len(names) == 2 and len(inside) in [sizes[(names[k],), (value[k],)] for k in (0, 1)]
            if len(inside) >= 20 and excess > 0 and not same:
                flat = [part for i, v in zip(names, value) for part in (columns[i], v)] + [""] * (4 - 2 * len(names))
                want.append((-excess, *flat))
    assert [(r["column_a"], r["value_a"], r["column_b"] or "", r["value_b"] or "") for r in found] == [w[1:] for w in sorted(want)[:10]]


def test_runs_that_share_enough_rows(spark):
    runs = {"a": range(10), "b": range(4, 12), "c": range(9, 12), "other": range(10)}
    scored = spark.createDataFrame([(r, i, "x" if r != "other" else "y") for r, rows in runs.items() for i in rows], "run string, id long, task string")
    assert {tuple(p) for p in errors.sharing_runs(scored, "run", "id", "task", 3).collect()} == {("a", "b"), ("b", "c")}
