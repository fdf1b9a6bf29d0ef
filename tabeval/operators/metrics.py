"""Model metrics over a long scores table, grouped by any key list.

A scores table has one row per scored row with ``label`` and ``score``
columns; ``by`` names the grouping (run and evaluation set, candidate and
split, fold, slice), so one job measures every group at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabeval.functions.kernels import exact_quantiles, grouped_auc, grouped_average_precision, prefix_sums
from tabeval.operators import resampling as rs

EPS = 1e-9


def roc_auc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    out = grouped_auc(scores, by)
    return out.select(*by, F.col("rows").cast("long"), F.col("positives").cast("long"), "auc")


def average_precision(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    return grouped_average_precision(scores, by)


def probability_losses(scores: DataFrame, by: Sequence[str], eps: float = EPS) -> DataFrame:
    p = F.least(F.greatest(F.col("score"), F.lit(eps)), F.lit(1 - eps))
    y = F.col("label")
    return scores.groupBy(*by).agg(
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
        F.avg((F.col("score") - y) * (F.col("score") - y)).alias("brier"),
        F.avg(y).alias("positive_rate"),
    )


def confusion_metrics(scores: DataFrame, by: Sequence[str], threshold: float = 0.5) -> DataFrame:
    pred = F.col("score") >= F.lit(threshold)
    pos = F.col("label") == 1
    agg = scores.groupBy(*by).agg(
        F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"), F.count_if(~pred & ~pos).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    return agg.select(
        *by, *[F.col(c).cast("long") for c in ("tp", "fp", "fn", "tn")],
        ((tp + tn) / (tp + fp + fn + tn)).alias("accuracy"),
        F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0)).alias("recall"),
        F.try_divide(fn, tp + fn).alias("fnr"),
        F.try_divide(fp, fp + tn).alias("fpr"),
    )


def top_k_metrics(scores: DataFrame, by: Sequence[str], ks: Sequence[int] = (100, 500, 1000), key: str = "row_id") -> DataFrame:
    """Precision, recall and lift among the first min(k, n) rows by (score desc, key).

    The row-number filter is a grouped top-k, so Spark limits each group
    before the shuffle; totals come from a separate map-side aggregate.
    """
    kmax = max(ks)
    w = Window.partitionBy(*by).orderBy(F.col("score").desc(), F.col(key))
    top = scores.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= kmax)
    totals = scores.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_p"))
    hits = top.groupBy(*by).agg(*[F.sum(F.when(F.col("_rn") <= k, F.col("label")).otherwise(0.0)).alias(f"_h{k}") for k in ks])
    joined = totals.join(hits, list(by), "left")
    rows = []
    for k in ks:
        taken = F.least(F.col("_n"), F.lit(k)).cast("double")
        prec = F.col(f"_h{k}") / taken
        rate = F.col("_p") / F.col("_n")
        has_pos = F.col("_p") > 0
        rows.append(joined.select(
            *by, F.lit(k).cast("int").alias("k"),
            F.when(has_pos, prec).otherwise(0.0).alias("precision"),
            F.when(has_pos, F.col(f"_h{k}") / F.col("_p")).otherwise(0.0).alias("recall"),
            F.when(has_pos, prec / rate).otherwise(0.0).alias("lift"),
        ))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _r2(y, p):
    return F.when(F.var_pop(y) > 0, 1 - F.avg((y - p) * (y - p)) / F.var_pop(y))


def regression_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    y, p = F.col("label"), F.col("score")
    mae = F.avg(F.abs(y - p))
    return scores.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        _r2(y, p).alias("r2"),
        F.sqrt(F.avg((y - p) * (y - p))).alias("rmse"),
        mae.alias("mae"),
        (-mae).alias("neg_mae"),
        F.avg(F.abs(y - p) / F.greatest(y, F.lit(1.0))).alias("mape"),
    )


def log_scale_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    s = scores.where((F.col("label") >= 0) & (F.col("score") >= 0))
    ly, lp = F.log1p("label"), F.log1p("score")
    y, p = F.col("label"), F.col("score")
    main = s.groupBy(*by).agg(
        _r2(ly, lp).alias("log_r2"),
        (-F.sqrt(F.avg((ly - lp) * (ly - lp)))).alias("neg_log_rmse"),
        F.avg(F.abs(y - p)).alias("mae"),
        _r2(y, p).alias("r2"),
    )
    ape = s.withColumn("_ape", F.abs(y - p) / F.greatest(y, F.lit(1.0)))
    med = exact_quantiles(ape, "_ape", [0.5], groups=by, name="median_ape").withColumnRenamed("median_ape_0", "median_ape")
    return main.join(med, list(by), "left")


def score_distribution(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    q = exact_quantiles(scores, "score", [0.25, 0.5, 0.75], groups=by)
    base = scores.groupBy(*by).agg(
        F.min("score").alias("min"), F.max("score").alias("max"), F.avg("score").alias("mean"), F.stddev_pop("score").alias("std")
    )
    out = base.join(q, list(by), "left")
    return out.select(*by, "min", F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3"), "max", "mean", "std")


def quantile_bin(scores: DataFrame, by: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Add ``bin``: distinct per-group quantile edges strictly below the value."""
    edges = exact_quantiles(scores, value, probs, groups=by)
    out = scores.join(edges, list(by), "left")
    terms = [(F.col("q_0") < F.col(value)).cast("int")]
    for i in range(1, len(probs)):
        terms.append(((F.col(f"q_{i}") < F.col(value)) & (F.col(f"q_{i}") > F.col(f"q_{i - 1}"))).cast("int"))
    return out.withColumn("bin", sum(terms[1:], terms[0]).cast("int")).drop(*[f"q_{i}" for i in range(len(probs))])


def calibration_table(scores: DataFrame, by: Sequence[str], bins: int = 5) -> DataFrame:
    probs = [i / bins for i in range(1, bins)]
    binned = quantile_bin(scores, by, "score", probs)
    return binned.groupBy(*by, "bin").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score"), F.avg("label").alias("observed_rate")
    )


def bootstrap_auc(scores: DataFrame, by: Sequence[str], n: int = 2000, seed: int = 42, key: str = "row_id") -> DataFrame:
    """AUC with the 2.5 and 97.5 percentiles of its ``n`` Poisson-weighted resamples; one-class resamples are skipped."""
    def interval(aucs: np.ndarray) -> tuple:
        return rs.interval(aucs[np.isfinite(aucs)])

    found = rs.resampled_auc(scores, by, n, seed, key, interval, "lo double, hi double")
    return roc_auc(scores, by).select(*by, "auc").join(found, list(by), "left").select(*by, "auc", "lo", "hi")


# Labels whose standard deviation is below this count as equal.
LEAST_SPREAD = 1e-8


def bootstrap_r2(scores: DataFrame, by: Sequence[str], n: int = 2000, seed: int = 42, key: str = "row_id") -> DataFrame:
    """R squared with the mean and the 2.5 and 97.5 percentiles of its resamples; those with equal labels are skipped."""
    def interval(variance: np.ndarray, error: np.ndarray) -> tuple:
        r2 = 1 - error[variance >= LEAST_SPREAD**2] / variance[variance >= LEAST_SPREAD**2]
        return (r2.mean() if len(r2) else None, *rs.interval(r2))

    found = rs.resampled_errors(scores, by, ["score"], n, seed, key, interval, "mean_r2 double, lo double, hi double")
    return regression_metrics(scores, by).select(*by, "r2").join(found, list(by), "left").select(*by, "r2", "mean_r2", "lo", "hi")


def paired_bootstrap(pairs: DataFrame, metric: str, n: int = 2000, seed: int = 42, key: str = "row_id") -> DataFrame:
    """Paired difference of two runs on their shared rows in ``metric``, ``auc`` or ``r2``.

    ``pairs`` holds (run_a, run_b, row_id, label, score_a, score_b). Both runs use the same weight of a
    row in a resample, so the resamples are paired. Those with one class, or with equal labels for
    ``r2``, are skipped.
    """
    by, columns = ["run_a", "run_b"], "mean_diff double, lo double, hi double, share_a_better double"

    def described(difference: np.ndarray) -> tuple:
        return (difference.mean(), *rs.interval(difference), (difference > 0).mean()) if len(difference) else (None,) * 4

    if metric == "r2":
        def compare(variance: np.ndarray, error_a: np.ndarray, error_b: np.ndarray) -> tuple:
            use = variance >= LEAST_SPREAD**2
            return described((error_b - error_a)[use] / variance[use])

        return rs.resampled_errors(pairs, by, ["score_a", "score_b"], n, seed, key, compare, columns)
    sides = [pairs.select(*by, F.lit(run).alias("run"), key, "label", F.col(f"score_{run}").alias("score")) for run in "ab"]
    aucs = rs.resampled_auc(sides[0].unionByName(sides[1]), [*by, "run"], n, seed, key, lambda aucs: (aucs,), "aucs array<double>")

    def compare_aucs(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = rows.sort_values("run")["aucs"]
        return pd.DataFrame([[*rows.iloc[0][by], *described((a - b)[np.isfinite(a - b)])]], columns=[*by, "mean_diff", "lo", "hi", "share_a_better"])

    return aucs.groupBy(*by).applyInPandas(compare_aucs, f"run_a {pairs.schema['run_a'].dataType.simpleString()}, run_b {pairs.schema['run_b'].dataType.simpleString()}, {columns}")


__all__ = [
    "roc_auc", "average_precision", "probability_losses", "confusion_metrics", "top_k_metrics", "regression_metrics",
    "log_scale_metrics", "score_distribution", "calibration_table", "quantile_bin", "bootstrap_auc", "bootstrap_r2",
    "paired_bootstrap", "prefix_sums",
]
