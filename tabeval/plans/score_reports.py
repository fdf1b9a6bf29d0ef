"""Report jobs over scored rows: metrics, uncertainty, error analysis and holdout checks.

Scored rows are counted once per (run_id, row_id) and rows without a score
are dropped; every job groups by run (and evaluation set), so all runs are
measured in one pass.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabeval.operators import calibration as cal
from tabeval.operators import errors as err
from tabeval.operators import metrics as me
from tabeval.plans.data import KEY, PROFILED_FEATURES, RUN_SET, SEGMENT_COLUMNS, TIME_COL, clean, distinct_scores, raw_snapshots, scored_rows
from tabeval.sources.snapshots import clean_values
from tabeval.sources.tables import read_table, run_folder, write_sized

CLS, REG = "classification", "regression"
BOOTSTRAP_REPLICATES = 2000
BOOTSTRAP_SEED = 20240101


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.roc_auc(scored_rows(spark, data_dir, task=CLS), RUN_SET)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.average_precision(scored_rows(spark, data_dir, task=CLS), RUN_SET)


def probability_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.probability_losses(scored_rows(spark, data_dir, task=CLS), RUN_SET)


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.confusion_metrics(scored_rows(spark, data_dir, task=CLS), RUN_SET)


def top_k_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.top_k_metrics(scored_rows(spark, data_dir, task=CLS), RUN_SET)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.regression_metrics(scored_rows(spark, data_dir, task=REG), RUN_SET).withColumn("rows", F.col("rows").cast("long"))


def log_scale_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.log_scale_metrics(scored_rows(spark, data_dir, task=REG), RUN_SET)


def compare_incumbent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run's score against the incumbent health score on the same rows, per (run, set, model)."""
    s = scored_rows(spark, data_dir, task=CLS).join(
        raw_snapshots(spark, data_dir).select(KEY, "health_score"), KEY
    ).where(F.col("health_score").isNotNull() & ~F.isnan("health_score"))
    candidate = s.select("run_id", "eval_set", KEY, "label", F.lit("candidate").alias("model"), F.col("score").alias("score"),
                         F.col("score").alias("prob"))
    incumbent = s.select("run_id", "eval_set", KEY, "label", F.lit("incumbent").alias("model"), F.col("health_score").alias("score"),
                         (F.col("health_score") / 100.0).alias("prob"))
    both = candidate.unionByName(incumbent)
    by = RUN_SET + ["model"]
    auc = me.roc_auc(both, by).select(*by, "auc")
    ap = me.average_precision(both, by)
    losses = me.probability_losses(both.withColumn("score", F.col("prob")), by).select(*by, "brier", "log_loss")
    top = me.top_k_metrics(both, by, ks=(100,)).select(*by, F.col("precision").alias("precision_at_100"))
    return auc.join(ap, by).join(losses, by).join(top, by)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.calibration_table(scored_rows(spark, data_dir, task=CLS), RUN_SET)


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.score_distribution(scored_rows(spark, data_dir), RUN_SET)


def bootstrap_auc(spark: SparkSession, data_dir: str, replicates: int = BOOTSTRAP_REPLICATES) -> DataFrame:
    return me.bootstrap_auc(scored_rows(spark, data_dir, task=CLS), RUN_SET, n=replicates, seed=BOOTSTRAP_SEED)


def bootstrap_r2(spark: SparkSession, data_dir: str, replicates: int = BOOTSTRAP_REPLICATES) -> DataFrame:
    return me.bootstrap_r2(scored_rows(spark, data_dir, task=REG), RUN_SET, n=replicates, seed=BOOTSTRAP_SEED)


def paired_bootstrap(spark: SparkSession, data_dir: str, replicates: int = BOOTSTRAP_REPLICATES, min_shared: int = 50) -> DataFrame:
    """Paired comparison of runs of one task that share at least ``min_shared`` validation rows: AUC, or R squared for amounts.

    Rows that the same runs scored are counted together, so pairs with enough shared rows are known
    before any two scores are joined.
    """
    v = scored_rows(spark, data_dir, eval_set="validation", tables=("scored_rows", "validation_scores")).select("run_id", KEY, "task", "label", "score")
    v = write_sized(spark, v, "validation_pairs")
    kept = write_sized(spark, err.sharing_runs(v, "run_id", KEY, "task", min_shared), "sharing_runs")
    one = v.join(kept, F.col("run_id") == F.col("run_a")).select("run_a", "run_b", KEY, "label", F.col("score").alias("score_a"),
                                                                 F.when(F.col("task") == CLS, "auc").otherwise("r2").alias("metric"))
    pairs = one.join(v.select(F.col("run_id").alias("run_b"), KEY, F.col("score").alias("score_b")), ["run_b", KEY])
    pairs = write_sized(spark, pairs, "run_pairs")
    auc, r2 = (me.paired_bootstrap(pairs.where(F.col("metric") == m), m, n=replicates, seed=BOOTSTRAP_SEED) for m in ("auc", "r2"))
    return pairs.groupBy("run_a", "run_b", "metric").agg(F.count(F.lit(1)).alias("shared_rows")).join(auc.unionByName(r2), ["run_a", "run_b"], "left").select(
        "run_a", "run_b", "metric", F.col("shared_rows").cast("long"), "mean_diff", "lo", "hi", "share_a_better")


def score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics only for runs of frozen candidates; other runs with test rows are violations."""
    test = scored_rows(spark, data_dir, task=CLS, eval_set="test")
    frozen = read_table(spark, data_dir, "frozen_candidates").select("candidate_id").distinct().withColumn("_frozen", F.lit(True))
    runs = test.select("run_id", "candidate_id").distinct().join(frozen, "candidate_id", "left")
    allowed = test.join(runs.where(F.col("_frozen")).select("run_id"), "run_id", "left_semi")
    auc = me.roc_auc(allowed, ["run_id"])
    out = runs.join(auc, "run_id", "left")
    violation = F.col("_frozen").isNull()
    return out.select(
        "run_id", "candidate_id",
        F.when(~violation, F.col("rows")).cast("long").alias("rows"),
        F.when(~violation, F.col("positives")).cast("long").alias("positives"),
        F.when(~violation, F.col("auc")).alias("auc"),
        violation.alias("violation"),
    )


def _validation(spark, data_dir, task):
    return scored_rows(spark, data_dir, task=task, eval_set="validation")


def error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _validation(spark, data_dir, CLS).join(raw_snapshots(spark, data_dir).select(KEY, "plan_tier"), KEY)
    return err.error_rates(s, ["run_id"], "plan_tier")


def hard_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return err.hard_cases(_validation(spark, data_dir, CLS), ["run_id"])


def classification_error_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _validation(spark, data_dir, CLS).join(clean(spark, data_dir).drop("label"), KEY)
    return err.classification_error_shift(s, ["run_id"], PROFILED_FEATURES)


def regression_error_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _validation(spark, data_dir, REG).join(clean(spark, data_dir), KEY)
    return err.regression_error_shift(s, ["run_id"], PROFILED_FEATURES)


def temporal_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _validation(spark, data_dir, CLS).join(raw_snapshots(spark, data_dir).select(KEY, TIME_COL), KEY)
    return err.temporal_errors(s, ["run_id"], TIME_COL)


def zero_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return err.zero_breakdown(_validation(spark, data_dir, REG), ["run_id"])


def tail_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return err.tail_contribution(_validation(spark, data_dir, REG), ["run_id"])


def residual_by_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    return err.residual_by_quartile(_validation(spark, data_dir, REG), ["run_id"])


def top_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return err.top_residuals(_validation(spark, data_dir, REG), ["run_id"])


def segment_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _validation(spark, data_dir, REG).join(clean(spark, data_dir).select(KEY, *SEGMENT_COLUMNS), KEY)
    return err.segment_r2(s, ["run_id"], SEGMENT_COLUMNS)


def residual_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _validation(spark, data_dir, REG).join(clean(spark, data_dir).select(KEY, *PROFILED_FEATURES), KEY)
    s = s.withColumn("label_value", F.col("label")).withColumn("score_value", F.col("score"))
    out = err.residual_correlations(s, ["run_id"], list(PROFILED_FEATURES) + ["label_value", "score_value"])
    name = F.when(F.col("variable") == "label_value", "label").when(F.col("variable") == "score_value", "score").otherwise(F.col("variable"))
    return out.select("run_id", name.alias("variable"), "corr")


ACCOUNT_FLAGS = ("has_exec_sponsor", "is_sales_touched", "multi_product", "previous_expansion")


def error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account features of each run's false negatives and false positives beside the run's averages."""
    features = [*PROFILED_FEATURES, "has_exec_sponsor"]
    accounts = clean_values(raw_snapshots(spark, data_dir)).select(KEY, *features)
    return err.error_profile(_validation(spark, data_dir, CLS).join(accounts, KEY), ["run_id"], features)


def residual_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account flags that still separate outcomes among rows with similar scores."""
    accounts = raw_snapshots(spark, data_dir).select(KEY, *ACCOUNT_FLAGS)
    return err.residual_signal(_validation(spark, data_dir, CLS).join(accounts, KEY), ["run_id"], ACCOUNT_FLAGS)


def error_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mistakes that the classification runs of an experiment share, pair by pair."""
    scores = read_table(spark, data_dir, "validation_scores").where((F.col("task") == CLS) & F.col("score").isNotNull())
    return err.error_overlap(scores.dropDuplicates(["run_id", KEY]), "experiment_id")


def score_holdout_with_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of runs whose candidate was frozen before and whose holdout was unread, and why others are refused.

    They are written to a folder of their own, apart from the candidate results.
    """
    test = scored_rows(spark, data_dir, eval_set="test")
    times = read_table(spark, data_dir, "scored_rows").where("eval_set = 'test'").groupBy("run_id").agg(F.min("scored_at").alias("scored_at"))
    runs = test.groupBy("run_id", "candidate_id", "task").agg(F.count("*").alias("rows")).join(times, "run_id")
    frozen = read_table(spark, data_dir, "frozen_candidates").select("candidate_id", "frozen_at", "holdout_read_at")
    early = F.col("frozen_at") > F.col("scored_at")
    unread = F.col("holdout_read_at").isNull() | (F.col("holdout_read_at") >= F.col("scored_at"))
    judged = runs.join(frozen, "candidate_id", "left").groupBy("run_id", "candidate_id", "task", "rows").agg(
        F.when(F.count("frozen_at") == 0, "not_frozen").when(F.bool_or(~early & unread), "ok")
        .when(F.bool_and(early), "too_early").otherwise("already_read").alias("status"))
    values = (me.roc_auc(test.where(F.col("task") == CLS), ["run_id"]).select("run_id", F.col("auc").alias("_value"))
              .union(me.regression_metrics(test.where(F.col("task") == REG), ["run_id"]).select("run_id", "r2")))
    out = judged.join(values, "run_id", "left").select(
        "run_id", "candidate_id", "status", "rows", F.when(F.col("task") == CLS, "auc").otherwise("r2").alias("metric"),
        F.when(F.col("status") == "ok", F.col("_value")).alias("value"))
    path = run_folder(spark, "holdout_scores")
    out.write.parquet(path)
    return spark.read.parquet(path)


def weak_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account groups in which a classification run errs most beyond its usual rate."""
    columns = ("region", "industry", "plan_tier", "segment", *ACCOUNT_FLAGS)
    accounts = clean_values(raw_snapshots(spark, data_dir)).select(KEY, *columns)
    return err.weak_slices(distinct_scores(spark, data_dir, "validation_scores").join(accounts, KEY), "run_id", columns)


def choose_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's decision threshold, chosen on validation rows, and how it does on test rows where these may be read."""
    scored = distinct_scores(spark, data_dir, "scored_rows")
    chosen = write_sized(spark, cal.best_thresholds(scored.where("eval_set = 'validation'"), ["run_id"]), "thresholds")
    readable = score_holdout_with_reasons(spark, data_dir).where("status = 'ok'").select("run_id").distinct()
    test = scored.where("eval_set = 'test'").join(readable, "run_id", "left_semi").join(chosen.where("threshold is not null").select("run_id", "threshold"), "run_id")
    hit, positive = F.col("score") >= F.col("threshold"), F.col("label") == 1
    found = test.groupBy("run_id").agg(F.count("*").alias("test_rows"), *[F.coalesce(F.try_divide(F.count_if(hit & positive), F.count_if(of)), F.lit(0.0)).alias(name)
                                                                         for name, of in (("test_precision", hit), ("test_recall", positive))])
    return chosen.join(found, "run_id", "left").select("run_id", F.col("rows").alias("validation_rows"), "threshold", F.col("best_f1").alias("validation_f1"),
                                                       "default_f1", "test_rows", "test_precision", "test_recall")


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated probabilities, each from a curve that didn't see its row; the log tells each run's Brier score before and after."""
    scored = distinct_scores(spark, data_dir, "validation_scores").select("run_id", KEY, "label", "score")
    done = write_sized(spark, cal.calibrate(scored, ["run_id"], KEY), "calibrated")
    brier = [F.avg((F.col(c) - F.col("label")) ** 2).alias(c) for c in ("score", "calibrated")]
    losses = write_sized(spark, done.groupBy("run_id").agg(*brier), "calibration_losses")
    for run in losses.orderBy("run_id").toLocalIterator():
        logging.getLogger(__name__).warning("Brier score of %s: %s before calibration, %s after", *run)
    return done.select("run_id", KEY, "score", "calibrated")
