"""Reports that fit models or write tables, run one after another in one session."""

from __future__ import annotations

import pytest

from tabeval.plans import history_reports, model_reports, snapshot_reports
from tabeval.sources.snapshots import SnapshotVerificationError
from tabeval.sources.tables import read_table
from tabeval.sources.versions import read_version


def test_filtered_rows_and_later_fits_share_a_session(spark, small_dir):
    kept = snapshot_reports.filter_training_rows(spark, small_dir)
    assert 0 < kept.count() < read_table(spark, small_dir, "account_snapshots").count()
    assert model_reports.fit_hurdle(spark, small_dir).count() > 0


def test_a_second_evaluation_replaces_the_result_rows(spark, small_dir, tmp_path):
    table = str(tmp_path / "results")
    first = model_reports.evaluate_candidates(spark, small_dir, table).toPandas()
    before = {r["candidate_id"]: r for r in read_version(spark, table).collect()}
    model_reports.evaluate_candidates(spark, small_dir, table)
    after = {r["candidate_id"]: r for r in read_version(spark, table).collect()}
    assert set(first["split"]) == {"train", "validation"} and len(first) == 6
    assert read_version(spark, table).count() == 3 and set(before) == set(after) == set(first["candidate_id"])
    assert all(after[c]["recorded_at"] > before[c]["recorded_at"] for c in after)
    assert set(spark.read.parquet(after["logistic"]["scores"]).select("split").distinct().toPandas()["split"]) == {"train", "validation"}


def test_both_formats_of_an_export_hold_the_same(spark, small_dir, tmp_path):
    found = history_reports.export_tables(spark, small_dir, str(tmp_path / "out")).toPandas().set_index(["export", "format"])
    assert len(found) == 6 and not (tmp_path / "out" / "scores").exists()
    for name in ("leaderboard", "run_metrics", "cycle_ledger"):
        assert found.loc[name, "csv"].equals(found.loc[name, "json"]) and found.loc[name, "csv"]["row_count"] > 0
    assert found.loc["leaderboard", "csv"]["row_count"] == history_reports.leaderboard(spark, small_dir).count()


def test_stale_manifests_fail_the_run_by_name(spark, mid_dir):
    report = snapshot_reports.verify_snapshot_manifests(spark, mid_dir)
    stale = [r["batch_id"] for r in report.where("not verified").orderBy("batch_id").collect()]
    assert stale
    with pytest.raises(SnapshotVerificationError, match=", ".join(stale)):
        snapshot_reports.verify_snapshot_manifests(spark, mid_dir, fail_on_mismatch=True)
