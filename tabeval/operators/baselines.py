"""Closed-form baselines: constants, rules, log-linear fits and rank blends.

Each fit is one aggregate over the train rows (``regr_slope``,
``regr_intercept``, ``avg``, an exact median), so it can be grouped by fold
or experiment and needs no iterative solver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabeval.functions.kernels import exact_quantiles, scalar_row
from tabeval.operators.transforms import ecdf_rank, to_long


def constant_scores(df: DataFrame, rate_label: str, level_label: str, split_col: str = "split") -> DataFrame:
    """Train positive rate and train median of the level target on every row."""
    train = df.where(F.col(split_col) == "train")
    rate = scalar_row(train, r=F.avg(F.col(rate_label).cast("double")))["r"]
    med = exact_quantiles(train.select(F.col(level_label).alias("v")), "v", [0.5]).collect()
    median = med[0]["q_0"] if med else None
    return df.withColumns({"rate_score": F.lit(rate).cast("double"), "median_score": F.lit(median).cast("double")})


def log_linear_fit(train: DataFrame, x: Column, y: Column, groups: Sequence[str] = ()) -> DataFrame:
    """Least squares of ln(1+y) on ln(1+max(x, 0)): (groups..., slope, intercept)."""
    lx, ly = F.log1p(F.greatest(x, F.lit(0.0))), F.log1p(y)
    return train.groupBy(*groups).agg(F.regr_slope(ly, lx).alias("slope"), F.regr_intercept(ly, lx).alias("intercept"))


def log_linear_predict(x: Column) -> Column:
    return F.expm1(F.col("intercept") + F.col("slope") * F.log1p(F.greatest(x, F.lit(0.0))))


def rank_blend(df: DataFrame, key: str, weights: dict[str, float], label: str, split_col: str = "split") -> DataFrame:
    """Weighted sum of train-ECDF ranks mapped to the label by a train least-squares line.

    Returns (key, split, blend, prediction, slope, intercept).
    """
    long = to_long(df, [key, split_col], list(weights))
    ranks = ecdf_rank(long, split_col)
    w = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))])
    blend = ranks.groupBy(key, split_col).agg(F.sum(F.coalesce(F.col("rank"), F.lit(0.0)) * w[F.col("feature")]).alias("blend"))
    j = blend.join(df.select(key, label), key)
    fit = j.where(F.col(split_col) == "train").agg(F.regr_slope(label, "blend").alias("slope"),
                                                   F.regr_intercept(label, "blend").alias("intercept")).collect()[0]
    slope, intercept = fit["slope"] or 0.0, fit["intercept"] or 0.0
    return j.select(key, split_col, "blend", (F.lit(intercept) + F.lit(slope) * F.col("blend")).alias("prediction"),
                    F.lit(slope).alias("slope"), F.lit(intercept).alias("intercept"))
