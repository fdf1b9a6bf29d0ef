"""Thresholds and calibrated probabilities for classifier scores, for all runs at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabeval.functions.kernels import prefix_sums, running_aggregates, score_counts
from tabeval.sources.tables import write_sized

# Scores that one task turns into a part of a curve.
CHUNK = 1 << 17


def f1(tp: Column, predicted: Column, positives: Column) -> Column:
    return F.try_divide(2.0 * tp, predicted + positives)


def best_thresholds(scored: DataFrame, by: Sequence[str], default: float = 0.5) -> DataFrame:
    """The score from which on a positive prediction gives the highest F1, the highest such score on ties.

    Returns ``rows``, ``threshold``, its ``best_f1`` and the ``default_f1`` at ``default``; without a positive all but the first are null.
    """
    counts = score_counts(scored, by).select(*by, "score", (-F.col("score")).alias("_down"), F.col("_pos").cast("long").alias("pos"),
                                             (F.col("_pos") + F.col("_neg")).cast("long").alias("n"))
    cut = prefix_sums(counts, ["_down"], {"tp": "pos", "predicted": "n"}, groups=by, inclusive=True)
    totals = counts.groupBy(*by).agg(F.sum("n").alias("rows"), F.sum("pos").alias("positives"),
                                     F.sum(F.when(F.col("score") >= default, F.col("pos"))).alias("_tp"),
                                     F.sum(F.when(F.col("score") >= default, F.col("n"))).alias("_predicted"))
    found = cut.join(totals.select(*by, "positives").where("positives > 0"), list(by)).withColumn("f1", f1(F.col("tp"), F.col("predicted"), F.col("positives")))
    best = found.groupBy(*by).agg(F.max(F.struct("f1", "score")).alias("_best"))
    zero = F.lit(0)
    at_default = F.when(F.col("positives") > 0, f1(F.coalesce("_tp", zero), F.coalesce("_predicted", zero), F.col("positives")))
    return totals.join(best, list(by), "left").select(*by, "rows", F.col("_best.score").alias("threshold"), F.col("_best.f1").alias("best_f1"),
                                                      at_default.alias("default_f1"))


def _lower_hull(points: pd.DataFrame) -> pd.DataFrame:
    """The corners of the lower hull of points (n, pos); each corner knows the score that follows it."""
    points = points.sort_values("n", ignore_index=True)
    points["next_score"] = points["next_score"].fillna(points["score"].shift(-1))
    x, y, kept = points["n"].tolist(), points["pos"].tolist(), []
    for i in range(len(x)):
        # Whole numbers: whether a corner lies above the line past it is exact.
        while len(kept) > 1 and (y[kept[-1]] - y[kept[-2]]) * (x[i] - x[kept[-1]]) >= (y[i] - y[kept[-1]]) * (x[kept[-1]] - x[kept[-2]]):
            kept.pop()
        kept.append(i)
    return points.iloc[kept]


def isotonic_steps(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """The non-decreasing curve of ``score`` with the least squared error against a 0/1 ``label``, as steps.

    A step has one ``value`` from score ``low`` to ``high``; the next one begins at ``next_low`` with ``next_value``.
    The slopes of the lower hull of (rows, positives) up to each score are that curve. Hulls of stretches of
    ``CHUNK`` rows come first, then hulls of their corners over ever longer stretches. A stretch of n rows has no
    more than about n^(2/3) corners, so also a run that holds most rows fits into its last task.
    """
    by = list(by)
    counts = score_counts(scored.where(~F.isnan("score")), by).select(*by, "score", F.col("_pos").cast("long").alias("pos"), (F.col("_pos") + F.col("_neg")).cast("long").alias("n"))
    points = prefix_sums(counts, ["score"], {"n": "n", "pos": "pos"}, groups=by, inclusive=True)
    none = F.lit(None).cast("double")
    points = points.select(*by, "score", "n", "pos", none.alias("next_score"))
    points = points.unionByName(points.select(*by).distinct().select(*by, none.alias("score"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("pos"), none.alias("next_score")))
    points = write_sized(scored.sparkSession, points, "curve_points")
    most, size = points.agg(F.max("n")).first()[0] or 0, CHUNK
    while True:
        stretch = F.floor(F.greatest(F.col("n") - 1, F.lit(0)) / size)
        points = points.groupBy(*by, stretch.alias("_s")).applyInPandas(_corners(by), points.schema)
        if size >= most:
            break
        size *= 256
    order = Window.partitionBy(*by).orderBy("n")
    steps = points.select(*by, "n", F.lag("next_score").over(order).alias("low"), F.col("score").alias("high"),
                          ((F.col("pos") - F.lag("pos").over(order)) / (F.col("n") - F.lag("n").over(order))).alias("value")).where("n > 0")
    return steps.select(*by, "low", "high", "value", F.lead("low").over(order).alias("next_low"), F.lead("value").over(order).alias("next_value"))


def _corners(by: list[str]):
    return lambda points: _lower_hull(points)


def calibrate(scored: DataFrame, by: Sequence[str], key: str, folds: int = 2) -> DataFrame:
    """Add ``calibrated``: the value at ``score`` of the isotonic curve that the other folds of the run give.

    A row's fold is ``key`` modulo ``folds``. Between two steps the curve is a straight line, beyond the first and
    last it is level. Null if the other folds are empty.
    """
    by = list(by)
    rows = scored.withColumn("fold", F.pmod(F.col(key), F.lit(folds)).cast("int"))
    others = rows.withColumn("fold", F.explode(F.array_remove(F.sequence(F.lit(0), F.lit(folds - 1)), F.col("fold"))))
    steps = isotonic_steps(others, [*by, "fold"])
    first = Window.partitionBy(*by, "fold").orderBy("high")
    begins = F.when(F.row_number().over(first) == 1, F.lit(float("-inf"))).otherwise(F.col("low"))
    known = steps.select(*by, "fold", begins.alias("score"), F.struct(begins.alias("low"), "high", "value", "next_low", "next_value").alias("_step"))
    both = known.withColumn(key, F.lit(None).cast(rows.schema[key].dataType)).unionByName(rows, allowMissingColumns=True)
    # Steps have no key, so they come before the rows with the same score.
    found = running_aggregates(both, ["score", key], [*by, "fold"], maxima={"_at": F.col("_step")}).where(F.col(key).isNotNull())
    at = F.col("_at")
    between = at["value"] + (at["next_value"] - at["value"]) * (F.col("score") - at["high"]) / (at["next_low"] - at["high"])
    value = F.when((F.col("score") <= at["high"]) | at["next_low"].isNull(), at["value"]).otherwise(F.least(between, at["next_value"]))
    return found.select(*scored.columns, value.alias("calibrated"))
