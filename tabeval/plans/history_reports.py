"""Report jobs over experiment history: results, leaderboards, signals, cycles and findings."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabeval.functions.kernels import ordered_position
from tabeval.operators import cycles as cy
from tabeval.operators import findings as fi
from tabeval.operators import results as rs
from tabeval.operators import text as tx
from tabeval.plans import snapshot_reports as snapr
from tabeval.plans import score_reports
from tabeval.plans.data import labelled_split, scored_rows
from tabeval.sources.artifacts import scan_artifacts
from tabeval.sources.exports import export
from tabeval.sources.tables import read_table, run_folder, write_sized


def _results(spark, data_dir):
    return read_table(spark, data_dir, "candidate_results")


def _frozen(spark, data_dir):
    return read_table(spark, data_dir, "frozen_candidates")


def current_results(spark: SparkSession, data_dir: str) -> DataFrame:
    kept, _ = rs.upsert_results(_results(spark, data_dir), _frozen(spark, data_dir))
    return kept


def ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.ranked_results(current_results(spark, data_dir))


def validate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors and warnings of every stored result; rejected rows are written with their errors."""
    docs = read_table(spark, data_dir, "experiment_docs")
    checked = rs.validate_results(rs.dedupe_results(_results(spark, data_dir)), rs.spec_metric(docs))
    path = run_folder(spark, "validate_results")
    checked.where(~F.col("valid")).select("experiment_id", "seq", "candidate_id", "errors", "warnings").write.parquet(path)
    return checked.select("experiment_id", "seq", "errors", "warnings", "valid")


def upsert_candidate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest result per candidate; writes the merged table as a new version and the rejected rows."""
    kept, rejected = rs.upsert_results(_results(spark, data_dir), _frozen(spark, data_dir))
    folder = run_folder(spark, "candidate_results")
    kept.write.parquet(f"{folder}/merged")
    rejected.select("experiment_id", "seq", "candidate_id", "recorded_at", "reason").write.parquet(f"{folder}/rejected")
    merged = spark.read.parquet(f"{folder}/merged")
    return merged.select("experiment_id", "candidate_id", "seq", "model_family", "objective_metric", "objective_score",
                         "status", "recorded_at")


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five per experiment; the table is exported as CSV and JSON."""
    board = write_sized(spark, rs.leaderboard(current_results(spark, data_dir)), "leaderboard")
    export(board, run_folder(spark, "exports"))
    return board


def export_tables(spark: SparkSession, data_dir: str, folder: str | None = None, with_scores: bool = False) -> DataFrame:
    """Write the leaderboard, run metrics and cycle ledger as CSV and JSON, and tell what each file holds when read back.

    They go to ``folder``, or else to a new one. ``with_scores`` adds the row-level scores with their
    rank in each run. Returns ``export``, ``format``, ``row_count``, ``column_count`` and ``control_total``, a sum over one column.
    """
    auc, r2 = score_reports.roc_auc(spark, data_dir), score_reports.regression_metrics(spark, data_dir)
    metrics = [m.select("run_id", "eval_set", F.lit(task).alias("task"), F.lit(name).alias("metric"), F.col(name).alias("value"))
               for m, task, name in ((auc, "classification", "auc"), (r2, "regression", "r2"))]
    tables = {"leaderboard": (rs.leaderboard(current_results(spark, data_dir)), "objective_score"),
              "run_metrics": (metrics[0].unionByName(metrics[1]), "value"),
              "cycle_ledger": (cycle_ledger(spark, data_dir), "runtime_seconds")}
    if with_scores:
        scored = scored_rows(spark, data_dir).withColumn("_down", -F.col("score"))
        ranked_rows = ordered_position(scored, ["_down", "row_id"], ["run_id", "eval_set"], "rank")
        tables["scores"] = (ranked_rows.withColumn("rank", F.col("rank") + 1).drop("_down"), "score")
    folder, report = folder or run_folder(spark, "exports"), []
    for name, (table, total) in tables.items():
        for kind, back in export(write_sized(spark, table, name), os.path.join(folder, name)).items():
            report.append(back.agg(F.lit(name).alias("export"), F.lit(kind).alias("format"), F.count("*").alias("row_count"),
                                   F.lit(len(back.columns)).alias("column_count"), F.sum(total).alias("control_total")))
    return reduce(DataFrame.unionByName, report)


def plateau_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.plateau_signal(ranked(spark, data_dir))


def overfit_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.overfit_signal(ranked(spark, data_dir)).select("experiment_id", F.col("overfit_count").cast("long"),
                                                             "worst_candidate", "worst_gap", "priority")


def baseline_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.baseline_signal(ranked(spark, data_dir))


def instability_concern(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.instability_concern(ranked(spark, data_dir))


def metric_fit_concern(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.metric_fit_concern(ranked(spark, data_dir))


def value_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    pool = labelled_split(spark, data_dir).where(F.col("split") == "validation").agg(F.sum("contract_value_t0")).collect()[0][0]
    return rs.value_capture(F.lit(float(pool or 0.0)), current_results(spark, data_dir), ranked(spark, data_dir))


def _cycles(spark, data_dir):
    return read_table(spark, data_dir, "research_cycles")


def cycle_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return cy.cycle_progress(_cycles(spark, data_dir)).select(
        "experiment_id", "cycle_id", "journal_changed", "sources_changed", "added", "changed", "outcome")


def cycle_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return cy.cycle_streaks(cy.cycle_progress(_cycles(spark, data_dir)))


def cycle_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return cy.cycle_ledger(cy.cycle_progress(_cycles(spark, data_dir)))


def leader_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return cy.leader_history(_cycles(spark, data_dir))


def runner_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    leaders = ranked(spark, data_dir).where(F.col("rank") == 1).select("experiment_id", "candidate_id", "objective_score")
    return cy.runner_comparison(read_table(spark, data_dir, "bench_runs"), read_table(spark, data_dir, "cycle_scorecards"), leaders)


def _docs(spark, data_dir):
    return read_table(spark, data_dir, "experiment_docs").dropDuplicates(["experiment_id", "kind"])


def process_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing error analysis with 3+ candidates (priority 70) and thin external research (priority 60)."""
    docs = _docs(spark, data_dir)
    facts = tx.journal_facts(docs, tx.split_sections(docs))
    cycles = cy.dedupe_cycles(_cycles(spark, data_dir)).groupBy("experiment_id").agg(F.count(F.lit(1)).alias("_cycles"))
    counts = ranked(spark, data_dir).groupBy("experiment_id").agg(F.count(F.lit(1)).alias("candidates"))
    j = facts.join(counts, "experiment_id", "full").join(cycles, "experiment_id", "left")
    n_cycles = F.greatest(F.coalesce("cycles", F.lit(0)), F.coalesce("_cycles", F.lit(0)))
    j = j.withColumn("journal_cycles", n_cycles)
    missing = j.where((F.coalesce("candidates", F.lit(0)) >= 3) & ~F.coalesce("mentions_error_analysis", F.lit(False))).select(
        "experiment_id", F.lit("missing_analysis").alias("signal"), F.lit(70).alias("priority"),
        F.format_string("%d candidates exist but neither error analysis nor diagnostics are recorded yet; inspect failures first",
                        F.col("candidates")).alias("message"))
    cards = F.coalesce("source_cards", F.lit(0))
    thin = j.where((F.col("journal_cycles") >= 1) & ((cards == 0) | ((F.col("journal_cycles") >= 4) & (cards < 2)))).select(
        "experiment_id", F.lit("stale_research").alias("signal"), F.lit(60).alias("priority"),
        F.format_string("External research looks thin after %d cycles (%d source cards)", F.col("journal_cycles"), cards).alias("message"))
    return missing.unionByName(thin)


def _review(spark, data_dir, lab: DataFrame | None = None) -> DataFrame:
    r = ranked(spark, data_dir)
    lab = lab if lab is not None else labelled_split(spark, data_dir)
    return fi.review_findings(snapr.row_overlap(spark, data_dir, lab), snapr.split_reliability(spark, data_dir, lab),
                              rs.instability_concern(r), rs.metric_fit_concern(r))


def evaluation_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leakage, split, instability and metric concerns in one table ordered by priority."""
    return _review(spark, data_dir)


def diagnostic_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labelled_split(spark, data_dir)
    return fi.diagnostic_findings(snapr.feature_drift(spark, data_dir, lab), snapr.missingness(spark, data_dir, lab),
                                  snapr.category_slices(spark, data_dir, lab), snapr.interaction_candidates(spark, data_dir, lab),
                                  _review(spark, data_dir, lab))


def merge_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return fi.merge_findings(diagnostic_findings(spark, data_dir))


def _narratives(spark, data_dir) -> DataFrame:
    """Lower-cased agent output of each cycle's last attempt plus the cycle's journal section."""
    docs = _docs(spark, data_dir)
    sections = tx.split_sections(docs)
    journal = sections.where((F.col("kind") == "journal") & F.col("title").startswith("Cycle"))
    last_section = journal.groupBy("experiment_id").agg(F.max_by("body", "position").alias("_last_body"))
    lines = read_table(spark, data_dir, "agent_log_lines")
    transcripts = tx.transcript_text(lines)
    last = transcripts.groupBy("experiment_id", "cycle_id").agg(F.max_by("text", "attempt").alias("_text"))
    cycles = cy.dedupe_cycles(_cycles(spark, data_dir)).select("experiment_id", "cycle_id")
    own = cycles.join(journal.select("experiment_id", "title", "body"), "experiment_id").where(
        F.col("title").contains(F.col("cycle_id"))).groupBy("experiment_id", "cycle_id").agg(F.first("body").alias("_own"))
    j = cycles.join(last, ["experiment_id", "cycle_id"], "left").join(own, ["experiment_id", "cycle_id"], "left").join(
        last_section, "experiment_id", "left")
    narrative = F.lower(F.concat_ws("\n", F.col("_text"), F.coalesce("_own", "_last_body")))
    return j.select("experiment_id", "cycle_id", narrative.alias("narrative"))


def cycle_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-criterion grade per cycle from state changes, narrative and process findings."""
    docs = _docs(spark, data_dir)
    facts = tx.journal_facts(docs, tx.split_sections(docs)).select("experiment_id", "mentions_error_analysis")
    progress = cy.cycle_progress(_cycles(spark, data_dir))
    return cy.cycle_scorecard(progress, _narratives(spark, data_dir), process_signals(spark, data_dir), facts)


def scan_run_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results, cycle summaries and scorecards from the files of all experiments, with unreadable files flagged."""
    return scan_artifacts(read_table(spark, data_dir, "run_artifacts"))


def experiment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every experiment stands."""
    leaders = rs.leaderboard(current_results(spark, data_dir), top=1)
    return cy.experiment_status(_cycles(spark, data_dir), cycle_streaks(spark, data_dir), leaders, _frozen(spark, data_dir),
                                read_table(spark, data_dir, "cycle_scorecards"))


def validation_erosion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each experiment's leader stood clear of the runner-up after every five results."""
    return rs.validation_erosion(_results(spark, data_dir))


def verify_journal_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score in the journals' result tables, checked against the recorded results."""
    claims = tx.journal_result_rows(tx.split_sections(_docs(spark, data_dir))).withColumnRenamed("score", "claimed_score")
    return rs.checked_claims(claims, _results(spark, data_dir))
