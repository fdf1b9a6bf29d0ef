"""Report jobs over account snapshots: ingestion, freezing, splits, features,
train-fitted transforms and dataset diagnostics.

Each function takes a Spark session and the folder holding the tables and
returns a DataFrame; jobs that must write (ingest, freeze, verify) write
under the session's shared output folder.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabeval.operators import features as feat
from tabeval.operators import profiling as prof
from tabeval.operators import splits as sp
from tabeval.operators import transforms as tr
from tabeval.plans.data import (
    CATEGORICAL_FEATURES, KEY, LABEL, PROFILED_FEATURES, RAW, REVENUE, SCALED_FEATURES, SLICE_COLUMNS, TIME_COL, clean,
    labelled, labelled_split, raw_snapshots, scored_rows,
)
from tabeval.sources import snapshots as snap
from tabeval.sources.tables import read_table, run_folder, table_path

AS_OF_DEFAULT = dt.datetime(2025, 6, 30, 23, 59, 59)
ELIGIBLE = {"region": ["emea", "apac"], "plan_tier": []}
PERIODS = {"train": ["2023"], "validation": ["2024"], "development": ["2023", "2024"], "test": ["2025"]}
DERIVED_SPECS = (
    {"name": "log_contract", "op": "log1p", "source": "contract_value_t0", "lower": 0.0},
    {"name": "seat_ratio", "op": "ratio", "left": "avg_weekly_active_users", "right": "seat_count"},
    {"name": "growth_x_sponsor", "op": "product", "left": "usage_growth_90d", "right": "has_exec_sponsor"},
    {"name": "high_nps", "op": "greater_than", "source": "nps_score", "threshold": 50},
    {"name": "growth_clipped", "op": "clip", "source": "usage_growth_90d", "min": -1.0, "max": 1.0},
    {"name": "capped_ratio", "op": "clip", "source": "seat_ratio", "min": 0.0, "max": 1.5},
)
# Columns compared for shared feature rows: everything but load columns, ids and targets.
OVERLAP_EXCLUDED = ("row_id", "batch_id", "loaded_at", "account_id", LABEL, REVENUE)


def ingest_account_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw export, write clean and quarantine tables with counts, return the clean table."""
    out = snap.ingest_snapshots(spark, table_path(data_dir, "account_snapshots"), run_folder(spark, "ingest"))
    clean_df = spark.read.parquet(out["clean"])
    return clean_df.select(KEY, "account_id", "batch_id", TIME_COL, "loaded_at", "region", "usage_growth_90d",
                           "avg_weekly_active_users", "nps_score", LABEL, REVENUE, "is_labelled")


def freeze_snapshot_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_snapshots(spark, data_dir)
    manifest = snap.freeze_batches(raw, run_folder(spark, "freeze"), source_type="parquet", source_name="account_snapshots")
    return spark.read.parquet(manifest).select("batch_id", "row_count", "column_count", "schema_hash", "as_of",
                                               "source_query", "pulled_at")


def verify_snapshot_manifests(spark: SparkSession, data_dir: str, fail_on_mismatch: bool = False) -> DataFrame:
    """Verification report of every manifest. Batches that don't verify are named, in the log or, with ``fail_on_mismatch``, in an error."""
    report = snap.verify_manifests(read_table(spark, data_dir, "snapshot_manifests"), raw_snapshots(spark, data_dir))
    path = run_folder(spark, "verify")
    report.write.parquet(path)
    written = spark.read.parquet(path)
    try:
        snap.require_verified(written)
    except snap.SnapshotVerificationError as error:
        if fail_on_mismatch:
            raise
        logging.getLogger(__name__).error("%s", error)
    return written


def as_of_snapshot_view(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    view = snap.as_of_view(raw_snapshots(spark, data_dir), as_of)
    return view.select(KEY, "account_id", TIME_COL, "loaded_at", "as_of")


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.time_split(labelled(spark, data_dir).select(KEY, TIME_COL), TIME_COL, KEY).select(KEY, TIME_COL, "position", "split")


def boundary_split(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = clean(spark, data_dir).where("is_labelled")
    return sp.boundary_split(lab, TIME_COL, KEY).select(KEY, "split", "b1", "b2")


def period_split(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = clean(spark, data_dir).where("is_labelled").withColumn("period", sp.year_period(TIME_COL))
    return sp.period_split(lab, "period", PERIODS).select(KEY, "split", "period")


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = clean(spark, data_dir).where("is_labelled").withColumn("period", sp.quarter_period(TIME_COL))
    return sp.expanding_folds(lab, "period", "2024Q1").select("fold", KEY, "role")


def eligibility_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.eligibility_filter(clean(spark, data_dir), ELIGIBLE).select(KEY, "region", "plan_tier")


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    out = feat.derive_features(raw_snapshots(spark, data_dir), DERIVED_SPECS, forbidden=(LABEL, REVENUE))
    return out.select(KEY, *[s["name"] for s in DERIVED_SPECS])


def account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    out = feat.account_features(raw_snapshots(spark, data_dir))
    return out.select(KEY, "seat_utilization", "support_burden", "growth_efficiency", "champion_x_growth",
                      "expansion_capacity", "momentum_signal")


def transform_target(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = clean(spark, data_dir).where(F.col(REVENUE).isNotNull())
    cols = feat.transform_target(F.col(REVENUE), F.col("contract_value_t0"))
    return rows.select(KEY, *[c.alias(k) for k, c in cols.items()])


def recency_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    train = labelled_split(spark, data_dir).where(F.col("split") == "train")
    return feat.recency_weights(train, TIME_COL, 365.0).select(KEY, "age_days", "weight")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    train = labelled_split(spark, data_dir).where(F.col("split") == "train")
    return feat.class_weights(train, LABEL)


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct scored rows paired with their snapshot; label agreement for classification rows."""
    s = read_table(spark, data_dir, "scored_rows")
    per_row = s.groupBy(KEY).agg(
        F.collect_set(F.when(F.col("task") == "classification", F.col("label"))).alias("_labels")
    )
    snaps = raw_snapshots(spark, data_dir).select(KEY, F.col(LABEL).cast("double").alias("_y"))
    j = sp.attach_labels(snaps, per_row, KEY)
    agrees = F.forall("_labels", lambda v: v.eqNullSafe(F.col("_y")))
    return j.select(KEY, F.col("_matched").alias("matched"), (F.col("_matched") & agrees).alias("label_agrees"))


def _numeric_long(spark: SparkSession, data_dir: str, features=SCALED_FEATURES) -> DataFrame:
    return tr.to_long(labelled_split(spark, data_dir), [KEY, "split"], features)


def _categorical_long(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    return tr.to_long(labelled_split(spark, data_dir), [KEY, "split", *extra], CATEGORICAL_FEATURES, value_type="string")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.impute_median(_numeric_long(spark, data_dir)).select(KEY, "feature", "value", "was_missing")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.impute_mode(_categorical_long(spark, data_dir)).select(KEY, "feature", "value")


def _standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.standardize(tr.impute_median(_numeric_long(spark, data_dir)))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return _standardized(spark, data_dir).select(KEY, "feature", "z")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.one_hot(tr.impute_mode(_categorical_long(spark, data_dir)), KEY).select(KEY, "feature", "category", "indicator")


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.ordinal_encode(_categorical_long(spark, data_dir)).select(KEY, "feature", "code")


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    long = _categorical_long(spark, data_dir, extra=(LABEL,))
    return tr.target_encode(long, LABEL).select(KEY, "feature", "encoded")


def ecdf_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.ecdf_rank(_numeric_long(spark, data_dir)).select(KEY, "feature", "rank")


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree-two terms of the standardized features; one wide row per snapshot, then long."""
    lab = labelled_split(spark, data_dir)
    from tabeval.operators.models import fit_preprocessor

    prep = fit_preprocessor(lab, SCALED_FEATURES, [])
    wide = lab.select(KEY, *[c.alias(f) for f, c in zip(SCALED_FEATURES, prep.columns().values())])
    terms = tr.polynomial_terms(wide, SCALED_FEATURES)
    out = wide.select(KEY, *[c.alias(n) for n, c in terms.items()])
    return out.unpivot([KEY], list(terms), "term", "value")


def infer_problem_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.infer_problem_type(raw_snapshots(spark, data_dir))


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.split_profile(labelled_split(spark, data_dir), RAW, TIME_COL, LABEL, REVENUE)


def _split_or(spark: SparkSession, data_dir: str, lab: DataFrame | None) -> DataFrame:
    """The given labelled split, or the one written from ``data_dir``; jobs combining reports share one."""
    return lab if lab is not None else labelled_split(spark, data_dir)


def missingness(spark: SparkSession, data_dir: str, lab: DataFrame | None = None) -> DataFrame:
    return prof.missingness(_split_or(spark, data_dir, lab), RAW)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    train = labelled_split(spark, data_dir).where(F.col("split") == "train")
    return prof.feature_profile(train, [c for c in RAW if c != KEY])


def target_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.target_shift(labelled_split(spark, data_dir), [LABEL, REVENUE])


def feature_drift(spark: SparkSession, data_dir: str, lab: DataFrame | None = None) -> DataFrame:
    return prof.feature_drift(_split_or(spark, data_dir, lab), PROFILED_FEATURES)


def _train(spark, data_dir):
    return labelled_split(spark, data_dir).where(F.col("split") == "train")


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.target_correlation(_train(spark, data_dir), PROFILED_FEATURES, LABEL)


def category_slices(spark: SparkSession, data_dir: str, lab: DataFrame | None = None) -> DataFrame:
    val = _split_or(spark, data_dir, lab).where(F.col("split") == "validation")
    return prof.category_slices(val, SLICE_COLUMNS, LABEL)


def _ranked_features(lab: DataFrame, top: int):
    train = lab.where(F.col("split") == "train")
    rows = prof.target_correlation(train, PROFILED_FEATURES, LABEL).orderBy("rank").limit(top).collect()
    return [(r["feature"], r["abs_corr"]) for r in rows]


def quantile_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labelled_split(spark, data_dir)
    top = [f for f, _ in _ranked_features(lab, 2)]
    return prof.quantile_slices(lab.where(F.col("split") == "validation"), top, LABEL)


def interaction_candidates(spark: SparkSession, data_dir: str, lab: DataFrame | None = None) -> DataFrame:
    lab = _split_or(spark, data_dir, lab)
    ranked = _ranked_features(lab, 6)
    return prof.interaction_candidates(lab.where(F.col("split") == "train"), ranked, LABEL)


def univariate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.univariate_auc(_train(spark, data_dir), PROFILED_FEATURES, LABEL)


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.spearman_matrix(_train(spark, data_dir), PROFILED_FEATURES)


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.cluster_features(spearman_matrix(spark, data_dir), PROFILED_FEATURES)


def stability_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled_split(spark, data_dir).where(F.col("split").isin("train", "validation"))
    rows = rows.withColumn("period", sp.year_period(TIME_COL))
    return prof.stability_flags(rows, PROFILED_FEATURES, LABEL).select("feature", "auc_range", "null_range", "flag")


def feature_shortlist(spark: SparkSession, data_dir: str, top: int = 30) -> DataFrame:
    """Non-constant features ranked by univariate AUC, best of each rank-correlation cluster, top 30."""
    order = {f: i for i, f in enumerate(PROFILED_FEATURES)}
    lab = labelled_split(spark, data_dir)
    train = lab.where(F.col("split") == "train")
    profile = prof.feature_profile(train, [c for c in RAW if c != KEY])
    profile = profile.where(~F.col("constant") & ~F.col("near_constant")).select("feature")
    auc = prof.univariate_auc(train, PROFILED_FEATURES, LABEL).join(profile, "feature")
    clusters = prof.cluster_features(prof.spearman_matrix(train, PROFILED_FEATURES), PROFILED_FEATURES)
    periods = lab.where(F.col("split").isin("train", "validation")).withColumn("period", sp.year_period(TIME_COL))
    flags = prof.stability_flags(periods, PROFILED_FEATURES, LABEL).select("feature", "flag")
    order_df = spark.createDataFrame(list(order.items()), "feature string, _ord int")
    j = auc.join(clusters, "feature", "left").join(flags, "feature", "left").join(order_df, "feature")
    from pyspark.sql import Window

    wc = Window.partitionBy("cluster_id").orderBy(F.col("auc").desc_nulls_last(), "_ord")
    best = j.withColumn("_r", F.row_number().over(wc)).where("_r = 1")
    w = Window.orderBy(F.col("auc").desc_nulls_last(), "_ord")
    ranked = best.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("rank", "feature", "auc", "cluster_id", "flag")


def row_overlap(spark: SparkSession, data_dir: str, lab: DataFrame | None = None) -> DataFrame:
    splits = _split_or(spark, data_dir, lab).select(KEY, "split")
    raw = raw_snapshots(spark, data_dir).join(splits, KEY)
    compare = [c for c in RAW if c not in OVERLAP_EXCLUDED]
    return prof.row_overlap(raw, compare)


def split_reliability(spark: SparkSession, data_dir: str, lab: DataFrame | None = None) -> DataFrame:
    """Concerns from target shift and top drift, all carrying 90 + the worst severity."""
    lab = _split_or(spark, data_dir, lab)
    shift = prof.target_shift(lab, [LABEL, REVENUE])
    train_std = lab.where(F.col("split") == "train").agg(F.stddev_pop(REVENUE)).collect()[0][0] or 0.0
    rate = shift.where((F.col("target") == LABEL) & (F.abs("shift") >= 0.05)).select(
        "split", F.lit("target_rate").alias("kind"), F.col("target").alias("subject"), F.abs("shift").alias("value"),
        F.abs("shift").alias("_sev"))
    level = shift.where((F.col("target") == REVENUE) & (F.abs("shift") >= 0.5 * train_std) & F.lit(train_std > 0)).select(
        "split", F.lit("target_level").alias("kind"), F.col("target").alias("subject"), F.abs("shift").alias("value"),
        (F.abs("shift") / F.lit(train_std if train_std else 1.0)).alias("_sev"))
    drift = prof.feature_drift(lab, PROFILED_FEATURES).where((F.col("rank") == 1) & (F.col("drift") >= 1.0)).select(
        "split", F.lit("feature_drift").alias("kind"), F.col("feature").alias("subject"), F.col("drift").alias("value"),
        F.col("drift").alias("_sev"))
    concerns = rate.unionByName(level).unionByName(drift)
    from pyspark.sql import Window

    worst = F.max("_sev").over(Window.partitionBy())
    return concerns.withColumn("priority", F.lit(90.0) + worst).drop("_sev")


def diagnostics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long report: (section, item, metric, value, detail) for profile, missingness, shift,
    drift, slices, interactions and error patterns of the validation scores."""
    from tabeval.operators import errors as err

    lab = labelled_split(spark, data_dir)
    parts = []

    def add(section, df, item, metrics, detail=None):
        for m in metrics:
            parts.append(df.select(F.lit(section).alias("section"), F.col(item).cast("string").alias("item"),
                                   F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                                   (F.col(detail).cast("string") if detail else F.lit(None).cast("string")).alias("detail")))

    add("split_profile", prof.split_profile(lab, RAW, TIME_COL, LABEL, REVENUE), "split",
        ["rows", "missing_cells", "positive_rate", "revenue_mean", "revenue_std"])
    add("missingness", prof.missingness(lab, RAW), "column_name", ["null_rate"], "rank")
    add("target_shift", prof.target_shift(lab, [LABEL, REVENUE]), "target", ["shift"], "split")
    add("feature_drift", prof.feature_drift(lab, PROFILED_FEATURES), "feature", ["drift"], "split")
    val = lab.where(F.col("split") == "validation")
    add("category_slices", prof.category_slices(val, SLICE_COLUMNS, LABEL), "column_name", ["gap", "low_rate", "high_rate"])
    ranked = [(r["feature"], r["abs_corr"]) for r in prof.target_correlation(lab.where(F.col("split") == "train"),
                                                                              PROFILED_FEATURES, LABEL).orderBy("rank").limit(6).collect()]
    add("quantile_slices", prof.quantile_slices(val, [f for f, _ in ranked[:2]], LABEL), "feature", ["gap"])
    inter = prof.interaction_candidates(lab.where(F.col("split") == "train"), ranked, LABEL)
    add("interactions", inter.withColumn("pair", F.concat_ws("*", "feature_a", "feature_b")), "pair", ["lift"])
    scored = scored_rows(spark, data_dir, task="classification", eval_set="validation").join(
        lab.drop("split"), KEY)
    add("error_patterns", err.classification_error_shift(scored, ["run_id"], PROFILED_FEATURES), "run_id", ["shift"], "feature")
    reg = scored_rows(spark, data_dir, task="regression", eval_set="validation").join(clean(spark, data_dir), KEY)
    add("regression_error_patterns", err.regression_error_shift(reg, ["run_id"], PROFILED_FEATURES), "run_id", ["shift"], "feature")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def filter_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots fit for training. They are written; the log says how many were dropped."""
    raw = raw_snapshots(spark, data_dir)
    path = run_folder(spark, "training_rows")
    raw.where(sp.usable_for_training()).select(
        KEY, "account_id", TIME_COL, "contract_value_t0", "avg_weekly_active_users", "seat_count").write.parquet(path)
    kept = spark.read.parquet(path)
    rows = raw.count()
    logging.getLogger(__name__).warning("dropped %d of %d snapshots before training", rows - kept.count(), rows)
    return kept


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot with the columns a model may use: no labels, and not the incumbent's score."""
    return sp.select_features(raw_snapshots(spark, data_dir), KEY, [LABEL, REVENUE, "health_score"])


INDICATORS = {"is_enterprise": ("segment", "==", "enterprise"), "adoption_high": ("feature_adoption_count", ">=", 4),
              "pro_or_business": ("plan_tier", "in", ("pro", "business"))}


def indicator_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 features from simple business rules; 0 where a value is missing."""
    return feat.indicator_features(raw_snapshots(spark, data_dir), INDICATORS).select(KEY, *INDICATORS)


def account_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot's account history as it was known on that day."""
    return feat.history_features(clean(spark, data_dir), KEY, "account_id", TIME_COL, "loaded_at", "avg_weekly_active_users", LABEL)
