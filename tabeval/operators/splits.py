"""Time-ordered and period-based splits, fold construction and row filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabeval.functions.kernels import ordered_position, scalar_literals

SPLITS = ("train", "validation", "test")


def time_split(df: DataFrame, time_col: str, key: str, cuts: tuple[float, float] = (0.6, 0.8), min_rows: int = 10) -> DataFrame:
    """Add ``position`` (0-based in (time, key) order) and ``split``.

    Positions below floor(cuts[0]·n) are train, below floor(cuts[1]·n)
    validation, the rest test. Positions come from the bucketed running-count
    kernel, so no single task sees every row.
    """
    n = df.count()
    if n < min_rows:
        raise ValueError(f"time_split needs at least {min_rows} rows, got {n}")
    b1, b2 = int(cuts[0] * n), int(cuts[1] * n)
    out = ordered_position(df, [time_col, key])
    split = F.when(F.col("position") < b1, "train").when(F.col("position") < b2, "validation").otherwise("test")
    return out.withColumn("split", split)


def label_splits(df: DataFrame, time_col: str, key: str, cuts: tuple[float, float] = (0.6, 0.8), min_rows: int = 10) -> DataFrame:
    """Add the ``split`` that ``time_split`` gives, without positions.

    Only the two columns of the order are sorted, to find the first row of validation and of test.
    All rows are then compared with those two, so nothing else is shuffled. ``df`` is read several
    times and should be a written table.
    """
    n = df.count()
    if n < min_rows:
        raise ValueError(f"label_splits needs at least {min_rows} rows, got {n}")
    firsts = [int(cut * n) for cut in cuts]
    placed = ordered_position(df.select(time_col, key), [time_col, key]).where(F.col("position").isin(firsts))
    lits = scalar_literals(placed, **{f"{name}{i}": F.max(F.when(F.col("position") == first, F.col(name)))
                                      for i, first in enumerate(firsts) for name in (time_col, key)})

    def before(i: int) -> Column:
        time, row = lits[f"{time_col}{i}"], lits[f"{key}{i}"]
        earlier = F.coalesce(F.col(time_col) < time, F.col(time_col).isNull() & time.isNotNull())  # rows without a time come first
        return earlier | (F.col(time_col).eqNullSafe(time) & (F.col(key) < row))

    return df.withColumn("split", F.when(before(0), "train").when(before(1), "validation").otherwise("test"))


def boundary_split(df: DataFrame, time_col: str, key: str, cuts: tuple[float, float] = (0.6, 0.8), min_rows: int = 30) -> DataFrame:
    """Split by the times found at positions floor(cuts·n), so equal times stay together."""
    n = df.count()
    if n < min_rows:
        raise ValueError(f"boundary_split needs at least {min_rows} rows, got {n}")
    p1, p2 = int(cuts[0] * n), int(cuts[1] * n)
    pos = ordered_position(df.select(time_col, key), [time_col, key])
    lits = scalar_literals(
        pos.where(F.col("position").isin(p1, p2)),
        b1=F.max(F.when(F.col("position") == p1, F.col(time_col))),
        b2=F.max(F.when(F.col("position") == p2, F.col(time_col))),
    )
    out = df.withColumns({"b1": lits["b1"], "b2": lits["b2"]})
    split = F.when(F.col(time_col) < F.col("b1"), "train").when(F.col(time_col) < F.col("b2"), "validation").otherwise("test")
    out = out.withColumn("split", split)
    sizes = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    empty = [s for s in SPLITS if not sizes.get(s)]
    if empty:
        raise ValueError(f"boundary_split left empty splits: {empty}")
    return out


def period_split(df: DataFrame, period_col: str, periods: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per (row, split) for every split whose period list holds the row's period.

    The (split, period) table has one row per listed period, so it is
    broadcast; the data side is never shuffled.
    """
    spark = df.sparkSession
    pairs = [(s, str(p)) for s, ps in periods.items() for p in ps]
    table = spark.createDataFrame(pairs, "split string, _period string")
    return df.join(F.broadcast(table), F.col(period_col) == F.col("_period"), "inner").drop("_period")


def expanding_folds(df: DataFrame, period_col: str, eval_from: str, min_train: int = 2) -> DataFrame:
    """Expanding-window folds: fold p trains on period < p and evaluates on period = p.

    Evaluation periods are those >= ``eval_from`` that have rows. The fold
    table holds one row per period, so the theta join is a broadcast of a
    small table; folds with under ``min_train`` train rows are dropped.
    """
    counts = df.groupBy(period_col).count()
    evals = counts.where(F.col(period_col) >= F.lit(eval_from)).select(F.col(period_col).alias("fold"))
    cum = counts.select(period_col, "count")
    train_rows = (
        evals.join(F.broadcast(cum), F.col(period_col) < F.col("fold"), "left")
        .groupBy("fold").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("_train_rows"))
        .where(F.col("_train_rows") >= min_train)
        .select("fold")
    )
    folds = F.broadcast(train_rows)
    joined = df.join(folds, F.col(period_col) <= F.col("fold"), "inner")
    role = F.when(F.col(period_col) == F.col("fold"), "eval").otherwise("train")
    return joined.withColumn("role", role)


def usable_for_training(least_contract: float = 1000.0, filled: float = 0.4, tolerance: float = 0.001) -> Column:
    """Whether a snapshot has a date, a large enough contract and usage that was measured.

    Gaps in usage were filled with ``filled`` times the seats, so such a ratio gives them away. No
    ratio at all, from a missing value or 0 users of 0 seats, isn't usable either.
    """
    users, seats, contract = F.col("avg_weekly_active_users"), F.col("seat_count"), F.col("contract_value_t0")
    measured = F.when(F.isnan(users), False).when(seats == 0, users != 0).otherwise(F.abs(F.try_divide(users, seats) - filled) >= tolerance)
    return F.coalesce(F.col("snapshot_date").isNotNull() & ~F.isnan(contract) & (contract >= least_contract) & measured, F.lit(False))


def select_features(df: DataFrame, key: str, forbidden: Sequence[str], requested: Sequence[str] = (), strict: bool = True) -> DataFrame:
    """``key`` and the columns that a model may use: all numeric and boolean ones but ``forbidden``, or those ``requested``.

    Requested columns that are missing or forbidden are an error that names them; without ``strict``
    they are left out, and only having none left is an error.
    """
    barred = {key, *forbidden}
    if not requested:
        return df.select(key, *[f.name for f in df.schema if isinstance(f.dataType, (T.NumericType, T.BooleanType)) and f.name not in barred])
    refused = [c for c in requested if c not in df.columns or c in barred]
    kept = [c for c in dict.fromkeys(requested) if c not in refused]
    if refused and (strict or not kept):
        raise ValueError(f"missing or forbidden features: {refused}")
    return df.select(key, *kept)


def eligibility_filter(df: DataFrame, allowed: Mapping[str, Sequence[str]]) -> DataFrame:
    """AND of IN-lists; an empty list means no restriction; NULL never matches."""
    out = df
    for column, values in allowed.items():
        if values:
            out = out.where(F.col(column).isin(list(values)))
    return out


def attach_labels(features: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Pair two tables on ``key``; adds ``_matched`` (label side found)."""
    return labels.join(features.withColumn("_found", F.lit(True)), on=key, how="left").withColumn(
        "_matched", F.coalesce(F.col("_found"), F.lit(False))
    ).drop("_found")


def orphans(left: DataFrame, right: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Keys only in ``left`` and keys only in ``right``."""
    return (
        left.select(key).distinct().join(right.select(key), key, "left_anti"),
        right.select(key).distinct().join(left.select(key), key, "left_anti"),
    )


def quarter_period(c: str) -> F.Column:
    return F.concat(F.year(c).cast("string"), F.lit("Q"), F.quarter(c).cast("string"))


def year_period(c: str) -> F.Column:
    return F.lpad(F.year(c).cast("string"), 4, "0")
