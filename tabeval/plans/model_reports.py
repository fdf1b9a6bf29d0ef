"""Report jobs that fit and score candidate models on the time-split snapshots.

Each job fits on train only, scores the splits it may score (never test,
except where a refit on development is the point), writes the row-level
scores under the shared output folder and returns them read back, so
downstream work does not repeat the fit.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabeval.functions.kernels import ordered_position
from tabeval.operators import baselines as bl
from tabeval.operators import features as feat
from tabeval.operators import metrics as me
from tabeval.operators import models as md
from tabeval.operators import splits as sp
from tabeval.operators.features import rule_score as rule_expr
from tabeval.plans.data import BOOLEAN_FEATURES, CATEGORICAL_FEATURES, KEY, LABEL, REVENUE, SCALED_FEATURES, TIME_COL, clean, labelled_split
from tabeval.sources.tables import output_root, run_folder, write_sized
from tabeval.sources.versions import upsert

MLP_ARCHITECTURES = {"mlp_shallow": (32,), "mlp_wide": (64, 32), "mlp_deep": (128, 64)}
GRID = (
    {"config": "depth2_lr0.10", "max_depth": 2, "step": 0.10, "max_iter": 40},
    {"config": "depth3_lr0.10", "max_depth": 3, "step": 0.10, "max_iter": 40},
    {"config": "depth4_lr0.05", "max_depth": 4, "step": 0.05, "max_iter": 40},
)
RANK_WEIGHTS = {"contract_value_t0": 0.5, "previous_revenue_change_365d": 0.3, "usage_growth_90d": 0.2}


def business_rules():
    """Expansion rules and their weights: sponsor, earlier expansion, growth above 10%, NPS of 50 or more."""
    return (
        (F.col("has_exec_sponsor"), 0.3),
        (F.col("previous_expansion"), 0.2),
        (F.col("usage_growth_90d") > 0.1, 0.3),
        (F.col("nps_score") >= 50, 0.2),
    )


def _write(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _frame(spark: SparkSession, data_dir: str, scale: bool = True, extra_numeric=(), on_log_scale=()):
    lab = labelled_split(spark, data_dir)
    lab = lab.withColumns({c: F.log1p(F.col(c).cast("double")) for c in on_log_scale})
    prep = md.fit_preprocessor(lab, list(SCALED_FEATURES) + list(extra_numeric), CATEGORICAL_FEATURES, scale=scale)
    frame = md.with_features(lab, prep).select(KEY, "split", TIME_COL, LABEL, REVENUE, "contract_value_t0", "features")
    return write_sized(spark, frame, "model_frame"), prep


def _prob(model, df: DataFrame) -> DataFrame:
    return md.positive_probability(model.transform(df)).select(KEY, "split", "probability")


def constant_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.constant_scores(labelled_split(spark, data_dir), LABEL, REVENUE).select(KEY, "split", "rate_score", "median_score")


def rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(spark, data_dir).select(KEY, rule_expr(business_rules()).alias("score"))


def log_linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled_split(spark, data_dir).where(F.col(REVENUE).isNotNull())
    fit = bl.log_linear_fit(rows.where(F.col("split") == "train"), F.col("contract_value_t0"), F.col(REVENUE)).collect()[0]
    out = rows.withColumns({"slope": F.lit(fit["slope"]), "intercept": F.lit(fit["intercept"])})
    return out.select(KEY, "split", bl.log_linear_predict(F.col("contract_value_t0")).alias("prediction"), "slope", "intercept")


def rank_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled_split(spark, data_dir).where(F.col(REVENUE).isNotNull())
    return bl.rank_blend(rows, KEY, RANK_WEIGHTS, REVENUE)


def backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-linear baseline over expanding quarterly folds; one fit per fold in a single grouped aggregate."""
    rows = clean(spark, data_dir).where(F.col("is_labelled") & F.col(REVENUE).isNotNull())
    rows = rows.withColumn("period", sp.quarter_period(TIME_COL))
    folds = sp.expanding_folds(rows, "period", "2024Q1")
    fits = bl.log_linear_fit(folds.where(F.col("role") == "train"), F.col("contract_value_t0"), F.col(REVENUE), groups=["fold"])
    counts = folds.groupBy("fold").agg(F.count_if(F.col("role") == "train").alias("train_rows"),
                                       F.count_if(F.col("role") == "eval").alias("eval_rows"))
    ev = folds.where(F.col("role") == "eval").join(fits, "fold").select(
        "fold", F.col(REVENUE).alias("label"), bl.log_linear_predict(F.col("contract_value_t0")).alias("score"))
    m = me.log_scale_metrics(ev, ["fold"]).select("fold", "log_r2", "neg_log_rmse")
    per = counts.join(m, "fold", "left").select("fold", F.col("train_rows").cast("long"), F.col("eval_rows").cast("long"),
                                                "log_r2", "neg_log_rmse")
    mean = per.agg(F.avg("log_r2").alias("log_r2"), F.avg("neg_log_rmse").alias("neg_log_rmse")).select(
        F.lit("mean").alias("fold"), F.lit(None).cast("long").alias("train_rows"), F.lit(None).cast("long").alias("eval_rows"),
        "log_r2", "neg_log_rmse")
    return per.unionByName(mean)


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    frame, _ = _frame(spark, data_dir)
    model = md.fit_logistic(frame, LABEL, C=1.0)
    return _write(spark, _prob(model, frame), "fit_logistic")


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    frame, _ = _frame(spark, data_dir)
    rows = frame.where(F.col(REVENUE).isNotNull())
    model = md.fit_ridge(rows, REVENUE, alpha=2.0)
    return _write(spark, model.transform(rows).select(KEY, "split", "prediction"), "fit_ridge")


def fit_hurdle(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(y > 0) from logistic regression on all train rows times a ridge amount fitted on positive rows."""
    frame, _ = _frame(spark, data_dir)
    rows = frame.where(F.col(REVENUE).isNotNull()).withColumn("_any", (F.col(REVENUE) > 0).cast("int"))
    clf = md.fit_logistic(rows, "_any", C=1.0)
    amount = md.fit_ridge(rows.where(F.col("_any") == 1), REVENUE, alpha=2.0)
    p = md.positive_probability(clf.transform(rows)).select(KEY, "split", F.col("probability").alias("p_any"))
    a = amount.transform(rows).select(KEY, F.greatest(F.col("prediction"), F.lit(0.0)).alias("amount"))
    out = p.join(a, KEY).withColumn("prediction", F.col("p_any") * F.col("amount"))
    return _write(spark, out.select(KEY, "split", "p_any", "amount", "prediction"), "fit_hurdle")


def fit_gbt_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees for expansion, cut after the tree from which on the validation AUC gets no better."""
    rows = labelled_split(spark, data_dir)
    prep = md.fit_preprocessor(rows, SCALED_FEATURES, CATEGORICAL_FEATURES)
    frame = write_sized(spark, md.with_tree_features(rows, prep, BOOLEAN_FEATURES).select(KEY, "split", LABEL, "features"), "model_frame")
    scored = md.with_prefix_scores(frame.where(F.col("split") != "test"), md.fit_gbt_classifier(frame, LABEL))
    scored = write_sized(spark, scored.select(KEY, "split", LABEL, "prefix_scores"), "prefix_scores")
    trees, _ = md.best_prefix(scored.where(F.col("split") == "validation"), LABEL)
    return _write(spark, scored.select(KEY, "split", F.col("prefix_scores")[trees - 1].alias("probability"), F.lit(trees).alias("trees")), "fit_gbt_classifier")


def preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of all splits for linear models (scaled, an indicator per category) and for trees (unscaled, a code per category).

    Everything is learned from train. One row for each snapshot, variant and feature; indicators that are 0 are left out.
    """
    rows = labelled_split(spark, data_dir)
    prep = md.fit_preprocessor(rows, SCALED_FEATURES, CATEGORICAL_FEATURES)
    linear = {name.split("__", 1)[1]: column for name, column in prep.columns().items() if name.startswith("num__")}
    for c in CATEGORICAL_FEATURES:
        linear |= {f"{c}={k}": F.nullif(prep.columns()[f"cat__{c}__{k}"], F.lit(0.0)) for k in prep.vocab[c]}
    flags = {c: F.col(c).cast("double") for c in BOOLEAN_FEATURES}
    told = [F.struct(F.lit(variant).alias("variant"), F.lit(name).alias("feature"), column.cast("double").alias("value"))
            for variant, columns in (("linear", linear | flags), ("tree", prep.tree_columns() | flags)) for name, column in columns.items()]
    return _write(spark, rows.select(KEY, "split", F.explode(F.filter(F.array(*told), lambda f: f["value"].isNotNull())).alias("_f")).select(KEY, "split", "_f.*"), "preprocess")


def score_open_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose outcome is still open, ranked by the expansion probability of their latest snapshot.

    The model and all it needs to know of features come from the labelled snapshots alone.
    """
    rows = write_sized(spark, clean(spark, data_dir), "clean").withColumn("split", F.when(F.col("is_labelled"), "train").otherwise("open"))
    prep = md.fit_preprocessor(rows, SCALED_FEATURES, CATEGORICAL_FEATURES)
    frame = write_sized(spark, md.with_features(rows.where(F.col("split") == "train"), prep).select("split", LABEL, "features"), "model_frame")
    model = md.fit_logistic(frame, LABEL, C=1.0)
    kept = [KEY, TIME_COL, "region", "segment", "contract_value_t0"]
    needed = [c for c in dict.fromkeys([*kept, *SCALED_FEATURES, *CATEGORICAL_FEATURES])]
    latest = (rows.where(F.col("split") == "open").groupBy("account_id")
              .agg(F.max_by(F.struct(*needed), F.struct(TIME_COL, KEY)).alias("_s")).select("account_id", "_s.*"))
    scored = md.positive_probability(model.transform(md.with_features(latest, prep))).select("account_id", *kept, "probability")
    scored = write_sized(spark, scored.withColumn("_down", -F.col("probability")), "open_accounts")
    ranked = ordered_position(scored, ["_down", "account_id"], name="rank")
    return _write(spark, ranked.select("account_id", *kept, "probability", (F.col("rank") + 1).alias("rank")), "ranked_accounts")


def grouped_cross_validation(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """AUC of logistic regression in each of ``folds`` folds of train that share no account, with mean and spread.

    A fold's model and its preprocessing come from the other folds.
    """
    train = labelled_split(spark, data_dir).where(F.col("split") == "train").withColumn("fold", md.fold_of(F.col("account_id"), folds))
    train = write_sized(spark, train.select("fold", "account_id", KEY, LABEL, *SCALED_FEATURES, *CATEGORICAL_FEATURES), "account_folds")

    def score(fold: int) -> DataFrame:
        rows = train.withColumn("split", F.when(F.col("fold") == fold, "held").otherwise("train"))
        frame = write_sized(spark, md.with_features(rows, md.fit_preprocessor(rows, SCALED_FEATURES, CATEGORICAL_FEATURES)).select("fold", "split", LABEL, "features"), "model_frame")
        model = md.fit_logistic(frame, LABEL, C=1.0)
        return md.positive_probability(model.transform(frame.where(F.col("split") == "held"))).select(
            "fold", F.col(LABEL).cast("double").alias("label"), F.col("probability").alias("score"))

    scored = reduce(DataFrame.unionByName, md.run_concurrently([lambda k=k: score(k) for k in range(folds)]))
    sizes = train.groupBy("fold").agg(F.countDistinct("account_id").alias("accounts"), F.count("*").alias("rows"), F.sum(F.col(LABEL).cast("long")).alias("positives"))
    found = write_sized(spark, sizes.join(me.roc_auc(scored, ["fold"]).select("fold", "auc"), "fold", "left"), "fold_aucs")
    mean, spread = found.agg(F.avg("auc"), F.stddev_pop("auc")).first()
    return found.withColumns({"mean_auc": F.lit(mean).cast("double"), "std_auc": F.lit(spread).cast("double")})


def _aucs(scored: DataFrame, by: list[str]) -> DataFrame:
    named = scored.select(*by, F.col(LABEL).cast("double").alias("label"), F.col("probability").alias("score"))
    return me.roc_auc(named, by)


def sanity_probes(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Three AUCs that tell whether an evaluation is too good to be true. Test rows are never used.

    ``shuffled_target``: the usual model, fitted and scored on labels dealt out at random within each split, finds
    nothing. ``memorization``: how far an account's earlier labels alone get. ``time_shift``: how well validation rows
    can be told from train rows, by models that didn't see the row.
    """
    seen = labelled_split(spark, data_dir).where(F.col("split") != "test")
    prep = md.fit_preprocessor(seen, [*SCALED_FEATURES, "account_age_days"], CATEGORICAL_FEATURES)
    frame = md.with_features(seen, prep).select(KEY, "account_id", "split", LABEL, "features")
    frame = write_sized(spark, frame.withColumns({"_fold": md.fold_of(F.col(KEY), folds), "_random": F.xxhash64(F.lit(29), KEY)}), "model_frame")
    from pyspark.ml.feature import VectorSlicer

    usual = [i for i, name in enumerate(prep.output_columns) if name != "num__account_age_days"]

    def shuffled() -> DataFrame:
        places = ordered_position(frame.select("split", KEY), [KEY], ["split"], "_place")
        dealt = ordered_position(frame.select("split", LABEL, "_random", KEY), ["_random", KEY], ["split"], "_place").select("split", "_place", LABEL)
        rows = frame.drop(LABEL, "split").join(places.join(dealt, ["split", "_place"]), KEY)
        rows = write_sized(spark, VectorSlicer(inputCol="features", outputCol="_usual", indices=usual).transform(rows).select("split", LABEL, F.col("_usual").alias("features")), "model_frame")
        return md.positive_probability(md.fit_logistic(rows, LABEL, C=1.0).transform(rows.where("split = 'validation'"))).select(
            F.lit("shuffled_target").alias("probe"), LABEL, "probability")

    def remembered() -> DataFrame:
        train = frame.where("split = 'train'")
        usual_rate = train.agg(F.avg(LABEL)).first()[0]
        rates = train.groupBy("account_id").agg(F.avg(LABEL).alias("_rate"))
        return frame.where("split = 'validation'").join(rates, "account_id", "left").select(
            F.lit("memorization").alias("probe"), LABEL, F.coalesce("_rate", F.lit(usual_rate)).alias("probability"))

    def told_apart(fold: int) -> DataFrame:
        rows = frame.select("_fold", "features", (F.col("split") == "validation").cast("long").alias(LABEL),
                            F.when(F.col("_fold") == fold, "held").otherwise("train").alias("split"))
        return md.positive_probability(md.fit_logistic(rows, LABEL, C=1.0).transform(rows.where("split = 'held'"))).select(
            F.lit("time_shift").alias("probe"), LABEL, "probability")

    probes = md.run_concurrently([shuffled, remembered, *[lambda k=k: told_apart(k) for k in range(folds)]])
    return _aucs(write_sized(spark, reduce(DataFrame.unionByName, probes), "probes"), ["probe"]).select("probe", "rows", "auc")


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature adds to the validation score, for whether an account expands and for how much.

    Both models are fitted again without each single feature; a category goes with all its indicators.
    """
    frame, prep = _frame(spark, data_dir)
    seen, names = frame.where(F.col("split") != "test"), prep.output_columns
    from pyspark.ml.feature import VectorSlicer

    def score(target: str, dropped: str) -> DataFrame:
        left = [i for i, name in enumerate(names) if name != f"num__{dropped}" and not name.startswith(f"cat__{dropped}__")]
        rows = VectorSlicer(inputCol="features", outputCol="_left", indices=left).transform(seen).drop("features").withColumnRenamed("_left", "features")
        held = F.col("split") == "validation"
        if target == LABEL:
            found = md.positive_probability(md.fit_logistic(rows, LABEL, C=1.0).transform(rows.where(held)), name="score")
        else:
            rows = rows.where(F.col(REVENUE).isNotNull())
            found = md.fit_ridge(rows, REVENUE, alpha=2.0).transform(rows.where(held)).withColumnRenamed("prediction", "score")
        return found.select(F.lit(target).alias("target"), F.lit(dropped).alias("dropped"), F.col(target).cast("double").alias("label"), "score")

    features = ["none", *SCALED_FEATURES, *CATEGORICAL_FEATURES]
    scored = reduce(DataFrame.unionByName, md.run_concurrently([lambda t=t, d=d: score(t, d) for t in (LABEL, REVENUE) for d in features]))
    scored, by = write_sized(spark, scored, "ablation_scores"), ["target", "dropped"]
    values = me.roc_auc(scored.where(F.col("target") == LABEL), by).select(*by, F.lit("auc").alias("metric"), F.col("auc").alias("value")).unionByName(
        me.regression_metrics(scored.where(F.col("target") == REVENUE), by).select(*by, F.lit("r2").alias("metric"), F.col("r2").alias("value")))
    values = write_sized(spark, values, "ablation")
    full = values.where("dropped = 'none'").select("target", F.col("value").alias("_full"))
    return values.join(full, "target").select(*by, "metric", "value", (F.col("_full") - F.col("value")).alias("loss"))


def fit_gbt_regressor(spark: SparkSession, data_dir: str, recency: bool = True) -> DataFrame:
    """Boosted trees on the revenue target with optional half-life recency weights on train rows."""
    frame, _ = _frame(spark, data_dir, scale=False)
    rows = frame.where(F.col(REVENUE).isNotNull())
    weight = None
    if recency:
        train = feat.recency_weights(rows.where(F.col("split") == "train"), TIME_COL).select(KEY, "weight")
        rows = rows.join(train, KEY, "left").withColumn("weight", F.coalesce("weight", F.lit(1.0)))
        weight = "weight"
    model = md.fit_gbt_regressor(rows, REVENUE, weight=weight)
    return _write(spark, model.transform(rows.where(F.col("split") != "test")).select(KEY, "split", "prediction"), "fit_gbt_regressor")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A random forest for the log revenue change, fitted on train; predictions are on the log scale."""
    frame, _ = _frame(spark, data_dir, scale=False)
    model = md.fit_random_forest(frame.withColumn("target", F.log1p(REVENUE)), "target")
    return _write(spark, model.transform(frame).select(KEY, "split", "prediction"), "fit_random_forest")


def fit_tweedie(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model for the revenue change, zeros included, by Tweedie loss on a log link.

    Amounts enter on the log scale too: the link would raise their long tails to a power.
    """
    frame, _ = _frame(spark, data_dir, on_log_scale=("contract_value_t0", "seat_count", "avg_weekly_active_users"))
    prediction = md.fit_tweedie(frame, REVENUE)
    return _write(spark, frame.select(KEY, "split", prediction.alias("prediction")), "fit_tweedie")


def fit_gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    frame, _ = _frame(spark, data_dir)
    model = md.fit_gaussian_nb(frame, LABEL)
    return _write(spark, _prob(model, frame.where(F.col("split") != "test")), "fit_gaussian_nb")


def fit_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    frame, _ = _frame(spark, data_dir)
    scored = md.fit_calibrated_svm(frame.where(F.col("split") != "test"), LABEL, KEY)
    return _write(spark, scored, "fit_linear_svm")


def fit_rbf_svm(spark: SparkSession, data_dir: str, components: int = 100) -> DataFrame:
    """Kernel SVM through random Fourier features of the scaled inputs, then per-fold Platt calibration."""
    lab = labelled_split(spark, data_dir).where(F.col("split") != "test")
    prep = md.fit_preprocessor(lab, SCALED_FEATURES, CATEGORICAL_FEATURES)
    # The prepared inputs are written; every fit computes the random features from them.
    wide = write_sized(spark, lab.withColumns(prep.columns()).select(KEY, "split", LABEL, *prep.output_columns), "rbf_inputs")
    # The kernel's width follows from the variance of all inputs together.
    values = F.array(*[F.col(f"`{c}`") for c in prep.output_columns])
    spread = wide.select(F.explode(values).alias("x")).agg(F.var_pop("x")).first()[0] or 1.0
    frame = md.random_fourier_features(wide, prep.output_columns, n_components=components, gamma=1 / (len(prep.output_columns) * spread))
    return _write(spark, md.fit_calibrated_svm(frame.select(KEY, "split", LABEL, "features"), LABEL, KEY), "fit_rbf_svm")


def _split_auc(scored: DataFrame, label_frame: DataFrame, candidate: str) -> DataFrame:
    s = scored.join(label_frame.select(KEY, F.col(LABEL).cast("double").alias("label")), KEY).withColumnRenamed("probability", "score")
    return me.roc_auc(s, ["split"]).withColumn("candidate_id", F.lit(candidate))


def fit_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three network shapes; each keeps the epoch block with the best validation AUC."""
    frame, prep = _frame(spark, data_dir)
    n_in = len(prep.output_columns)
    rows = []
    fits = md.run_concurrently([lambda h=hidden: md.fit_mlp(frame, LABEL, h, n_in) for hidden in MLP_ARCHITECTURES.values()])
    for name, (model, best_auc, epochs) in zip(MLP_ARCHITECTURES, fits):
        scored = _prob(model, frame.where(F.col("split") != "test"))
        auc = _split_auc(scored, frame, name).withColumns({"best_validation_auc": F.lit(best_auc), "epochs": F.lit(epochs)})
        rows.append(auc)
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return _write(spark, out.select("candidate_id", "split", "rows", "positives", "auc", "best_validation_auc", "epochs"), "fit_mlp")


def grid_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each boosted-tree configuration on train; the best validation AUC wins, the first on ties."""
    frame, _ = _frame(spark, data_dir, scale=False)
    val = frame.where(F.col("split") == "validation")

    def fit_one(cfg):
        model = md.fit_gbt_classifier(frame, LABEL, max_iter=cfg["max_iter"], max_depth=cfg["max_depth"], step=cfg["step"])
        auc = _split_auc(_prob(model, val), frame, cfg["config"]).collect()[0]["auc"]
        return float(auc) if auc is not None else None

    aucs = md.run_concurrently([lambda c=cfg: fit_one(c) for cfg in GRID])
    results = [(order, cfg["config"], auc) for order, (cfg, auc) in enumerate(zip(GRID, aucs))]
    best = max((r for r in results if r[2] is not None), key=lambda r: (r[2], -r[0]), default=None)
    rows = [(o, c, a, best is not None and o == best[0]) for o, c, a in results]
    return spark.createDataFrame(rows, "grid_order int, config string, validation_auc double, selected boolean")


def prune_by_importance(spark: SparkSession, data_dir: str, threshold: float = 0.02, min_kept: int = 5) -> DataFrame:
    """Drop features with normalised importance <= threshold and refit once if enough remain."""
    frame, prep = _frame(spark, data_dir, scale=False)
    rows = frame.where(F.col(REVENUE).isNotNull())
    names = prep.output_columns
    model = md.fit_gbt_regressor(rows, REVENUE)
    imp = model.featureImportances.toArray()
    total = float(imp.sum()) or 1.0
    share = [float(v) / total for v in imp]
    keep = [i for i, s in enumerate(share) if s > threshold]
    refit = len(keep) >= min_kept and len(keep) < len(names)
    val = rows.where(F.col("split") == "validation")

    def r2(m, df):
        s = m.transform(df).select(F.col(REVENUE).alias("label"), F.col("prediction").alias("score"), F.lit("v").alias("g"))
        return me.regression_metrics(s, ["g"]).collect()[0]["r2"]

    base_r2 = r2(model, val)
    pruned_r2 = None
    if refit:
        from pyspark.ml.feature import VectorSlicer

        sliced = VectorSlicer(inputCol="features", outputCol="_f", indices=keep).transform(rows).drop("features").withColumnRenamed("_f", "features")
        m2 = md.fit_gbt_regressor(sliced, REVENUE)
        pruned_r2 = r2(m2, sliced.where(F.col("split") == "validation"))
    out = [(n, share[i], (i in keep) or not refit, base_r2, pruned_r2, refit) for i, n in enumerate(names)]
    return spark.createDataFrame(out, "feature string, importance double, kept boolean, validation_r2 double, "
                                      "pruned_validation_r2 double, refit boolean")


def select_then_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on 2023, score 2024 validation; refit on 2023-2024 development and score 2025 test."""
    c = clean(spark, data_dir).where("is_labelled").withColumn("period", sp.year_period(TIME_COL))
    periods = sp.period_split(c, "period", {"train": ["2023"], "validation": ["2024"], "development": ["2023", "2024"],
                                            "test": ["2025"]})
    periods = write_sized(spark, periods, "period_split")

    def fit_and_score(fit_split: str, eval_split: str) -> DataFrame:
        prep = md.fit_preprocessor(periods, SCALED_FEATURES, CATEGORICAL_FEATURES, fit_split=fit_split)
        sub = md.with_features(periods.where(F.col("split").isin(fit_split, eval_split)), prep)
        sub = sub.withColumn("split", F.when(F.col("split") == fit_split, "train").otherwise(F.col("split")))
        model = md.fit_logistic(sub, LABEL)
        scored = _prob(model, sub.where(F.col("split") == eval_split))
        return _split_auc(scored, sub, "logistic").withColumn("fitted_on", F.lit(fit_split))

    results = md.run_concurrently([lambda: fit_and_score("train", "validation"), lambda: fit_and_score("development", "test")])
    return results[0].unionByName(results[1]).select("fitted_on", "split", "rows", "positives", "auc")


def evaluate_candidates(spark: SparkSession, data_dir: str, results: str | None = None) -> DataFrame:
    """Majority baseline, logistic regression and boosted trees on train and validation; test is withheld.

    The versioned table ``results``, or one in the shared output folder, keeps one row for each
    candidate, which a rerun replaces. Row-level scores go to a new folder, named in that row. Returns
    the metrics of each candidate and split.
    """
    frame, _ = _frame(spark, data_dir)
    seen = frame.where(F.col("split") != "test")
    rate = seen.where(F.col("split") == "train").agg(F.avg(F.col(LABEL).cast("double"))).collect()[0][0]
    label = F.col(LABEL).cast("double").alias("label")
    logit_model, tree_model = md.run_concurrently([lambda: md.fit_logistic(seen, LABEL),
                                                   lambda: md.fit_gbt_classifier(seen, LABEL, max_iter=40)])
    scores = seen.select(KEY, "split", label, F.lit(rate).alias("score"), F.lit("majority_baseline").alias("candidate_id"))
    for name, model in (("logistic", logit_model), ("boosted_trees", tree_model)):
        scored = md.positive_probability(model.transform(seen))
        scores = scores.unionByName(scored.select(KEY, "split", label, F.col("probability").alias("score"), F.lit(name).alias("candidate_id")))
    folder = run_folder(spark, "candidate_scores")
    scores.write.partitionBy("candidate_id").parquet(folder)
    written, by = spark.read.parquet(folder), ["candidate_id", "split"]
    losses = me.probability_losses(written, by).select(*by, "log_loss", "brier")
    metrics = me.roc_auc(written, by).join(losses, by).select(*by, F.col("rows").alias("n_rows"), "positives", "auc", "log_loss", "brier")
    metrics = write_sized(spark, metrics, "candidate_metrics")
    measured = F.map_from_arrays(F.array(*map(F.lit, ("auc", "log_loss", "brier"))), F.array("auc", "log_loss", "brier"))
    rows = metrics.groupBy("candidate_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("split"), measured))).alias("metrics"),
        F.max(F.when(F.col("split") == "validation", F.col("auc"))).alias("objective_score"),
    ).withColumns({"experiment_id": F.lit("account_expansion"), "objective_metric": F.lit("val_auc"), "scores": F.lit(folder),
                   "recorded_at": F.lit(dt.datetime.now(dt.timezone.utc))})
    upsert(write_sized(spark, rows, "candidate_rows"), results or os.path.join(output_root(spark), "evaluated_candidates"), ["experiment_id", "candidate_id"])
    return metrics
