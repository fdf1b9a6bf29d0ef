"""Bootstrap intervals with all resamples of a row at once.

A resample gives each row a Poisson(1) weight, drawn from a hash of its key, so results repeat and two
models scored on the same rows are compared on the same resamples. Rows are never copied for a
resample: a task turns some thousand rows into one vector per sum, with an entry for each resample,
and only those vectors are combined.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabeval.functions.kernels import prefix_sums
from tabeval.sources.tables import write_sized

# Rows that one task turns into vectors, and vectors that are combined at once, about.
SLICE = 20_000
FAN_IN = 256
CHUNK = 512
MOST_SLICES = 2048  # of rows with one score; all their vectors meet in one task

# The weight for each value of 16 random bits.
POISSON = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(8)]), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype("f4")


def weights(keys: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Weights of the rows with these 64-bit keys in ``n`` resamples."""
    step = np.uint64(0x9E3779B97F4A7C15)
    with np.errstate(over="ignore"):
        x = keys.astype("int64").view("uint64")[:, None] * np.uint64(0xD1342543DE82EF95) + (np.arange(-(-n // 4), dtype="uint64") + np.uint64(seed)) * step
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return POISSON[(x ^ (x >> np.uint64(31))).view("uint16")[:, :n]]


def combined(parts: DataFrame, by: Sequence[str], add: Callable[[pd.DataFrame], np.ndarray], finish: Callable[[np.ndarray], tuple], result: str) -> DataFrame:
    """Combine the ``sums`` of each group in the order of ``place``, some hundred at a time, and ``finish`` those of the whole group."""
    keys = ", ".join(f"`{c}` {parts.schema[c].dataType.simpleString()}" for c in by)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.iloc[:1].assign(place=rows["place"].min() // FAN_IN, sums=[add(rows.sort_values("place"))])

    def close(rows: pd.DataFrame) -> pd.DataFrame:
        values = finish(add(rows.sort_values("place")))
        return pd.DataFrame([[*rows.iloc[0][list(by)], *values]], columns=[*by, *(c.split()[0] for c in result.split(", "))])

    parts = write_sized(parts.sparkSession, parts, "resamples")
    last = parts.agg(F.max("place")).first()[0] or 0
    while last >= FAN_IN:
        parts = parts.groupBy(*by, F.floor(F.col("place") / FAN_IN)).applyInPandas(merge, f"{keys}, place long, sums array<double>")
        last //= FAN_IN
    return parts.groupBy(*by).applyInPandas(close, f"{keys}, {result}")


def interval(values: np.ndarray) -> tuple[float | None, float | None]:
    """The 2.5 and 97.5 percentiles."""
    return tuple(np.percentile(values, [2.5, 97.5]).tolist()) if len(values) else (None, None)


def resampled_auc(scores: DataFrame, by: Sequence[str], n: int, seed: int, key: str, finish: Callable, result: str) -> DataFrame:
    """``finish`` gets the AUC of each group in all resamples, NaN for those with one class; it gives the columns ``result``.

    Each task has rows of neighbouring scores, and equal scores stay together, unless they fill a
    task alone: then any split of them does, as they need no order.
    """
    by = list(by)
    counts = scores.groupBy(*by, "score").agg(F.count("*").alias("_n"))
    placed = prefix_sums(counts, ["score"], {"_before": "_n"}, groups=by)
    alone = F.col("_n") > SLICE
    placed = placed.select(*(F.col(c).alias(f"_{i}") for i, c in enumerate([*by, "score"])), (2 * F.floor(F.col("_before") / SLICE) + alone.cast("int")).alias("place"),
                           F.when(alone, F.least(1 + F.floor(F.col("_n") / SLICE), F.lit(MOST_SLICES))).otherwise(1).alias("_slices"))
    same = [F.col(c).eqNullSafe(F.col(f"_{i}")) for i, c in enumerate([*by, "score"])]
    rows = scores.select(*by, "score", "label", F.xxhash64(key).alias("_key")).join(placed, same).withColumn("_slice", F.pmod("_key", "_slices"))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("score", ignore_index=True)
        starts = np.flatnonzero(np.append(True, np.diff(rows["score"].to_numpy()) != 0))
        ends, positive, total = np.append(starts[1:], len(rows)), (rows["label"] == 1).to_numpy("f4")[:, None], np.zeros((3, n))
        for first in range(0, len(starts), CHUNK):
            # Some hundred different scores at a time; the rows of one are added up in pieces.
            sums = np.zeros((2, min(CHUNK, len(starts) - first), n))
            low, high = starts[first], ends[min(first + CHUNK, len(ends)) - 1]
            for at in range(low, high, CHUNK):
                part = slice(at, min(at + CHUNK, high))
                drawn = weights(rows["_key"].to_numpy()[part], n, seed)
                group = np.searchsorted(starts, np.arange(part.start, part.stop), "right") - 1 - first
                cuts = np.flatnonzero(np.append(True, np.diff(group) != 0))
                sums[0, group[cuts]] += np.add.reduceat(drawn * positive[part], cuts)
                sums[1, group[cuts]] += np.add.reduceat(drawn * (1 - positive[part]), cuts)
            below = np.cumsum(sums[1], 0) - sums[1] / 2
            total[2] += (sums[0] * (below + total[1])).sum(0)
            total[:2] += sums.sum(1)
        return rows.iloc[:1].assign(sums=[total.ravel()])[[*by, "place", "sums"]]

    def add(parts: pd.DataFrame) -> np.ndarray:
        positive, negative, above = np.zeros((3, n))
        for place, group in parts.groupby("place"):
            p, q, a = np.sum(group["sums"].to_list(), 0).reshape(3, n)
            if len(group) > 1:  # slices of a single score
                a = p * q / 2
            above += a + p * negative
            positive, negative = positive + p, negative + q
        return np.concatenate([positive, negative, above])

    def close(sums: np.ndarray) -> tuple:
        positive, negative, above = sums.reshape(3, n)
        with np.errstate(invalid="ignore", divide="ignore"):
            return finish(above / (positive * negative))

    keys = ", ".join(f"`{c}` {scores.schema[c].dataType.simpleString()}" for c in by)
    parts = rows.groupBy(*by, "place", "_slice").applyInPandas(count, f"{keys}, place long, sums array<double>")
    return combined(parts, by, add, close, result)


def resampled_errors(scores: DataFrame, by: Sequence[str], predictions: Sequence[str], n: int, seed: int, key: str, finish: Callable, result: str) -> DataFrame:
    """``finish`` gets, for all resamples of a group, the variance of the labels and the mean squared error of each of ``predictions``."""
    by, keys = list(by), ", ".join(f"`{c}` {scores.schema[c].dataType.simpleString()}" for c in by)
    sizes = scores.groupBy(*by).agg((1 + F.floor(F.count("*") / SLICE)).alias("_slices"), F.avg("label").alias("_mean"))
    sizes = sizes.select(*(F.col(c).alias(f"_{i}") for i, c in enumerate(by)), "_slices", "_mean")
    rows = (scores.select(*by, "label", *predictions, F.xxhash64(key).alias("_key")).join(sizes, [F.col(c).eqNullSafe(F.col(f"_{i}")) for i, c in enumerate(by)])
            .withColumn("place", F.pmod("_key", "_slices")))
    width = 3 + len(predictions)

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        y = rows["label"].to_numpy()
        away = y - rows["_mean"].to_numpy()  # the variance is computed from distances to the mean, which loses no digits
        values = np.stack([np.ones(len(rows)), away, away**2, *((y - rows[p].to_numpy())**2 for p in predictions)])
        drawn = rows["_key"].to_numpy()
        sums = sum(values[:, at:at + CHUNK] @ weights(drawn[at:at + CHUNK], n, seed).astype(float) for at in range(0, len(rows), CHUNK))
        return rows.iloc[:1].assign(sums=[sums.ravel()])[[*by, "place", "sums"]]

    def close(sums: np.ndarray) -> tuple:
        total, first, second, *errors = sums.reshape(width, n)
        with np.errstate(invalid="ignore", divide="ignore"):
            return finish(second / total - (first / total)**2, *(e / total for e in errors))

    parts = rows.groupBy(*by, "place").applyInPandas(count, f"{keys}, place long, sums array<double>")
    return combined(parts, by, lambda parts: np.sum(parts["sums"].to_list(), 0), close, result)
