"""Row-level derived features, target transforms and row weights."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabeval.functions.columns import bool01, clip, finite, nan_to_null, qualify, zero_if_undefined
from tabeval.functions.kernels import running_aggregates, scalar_literals

FEATURE_NAME = re.compile(r"^[a-z0-9][a-z0-9_.-]*$")
UNARY_OPS = ("log1p", "sqrt", "square", "clip")
BINARY_OPS = ("ratio", "difference", "product", "sum")
THRESHOLD_OPS = ("greater_than", "less_than")


def _number(df: DataFrame, name: str) -> Column:
    """A source column coerced to double; unparsable text and NaN become NULL."""
    dtype = df.schema[name].dataType
    c = df[qualify(name)]
    if isinstance(dtype, T.BooleanType):
        c = c.cast("double")
    elif isinstance(dtype, T.StringType):
        c = c.try_cast("double")
    else:
        c = c.cast("double")
    return nan_to_null(c)


def derive_expression(df: DataFrame, spec: Mapping) -> Column:
    """The column expression for one derived-feature spec."""
    op = spec["op"]
    if op in UNARY_OPS:
        x = _number(df, spec["source"])
        if op == "log1p":
            return zero_if_undefined(F.log1p(clip(x, spec.get("lower", 0.0))))
        if op == "sqrt":
            return zero_if_undefined(F.sqrt(clip(x, spec.get("lower", 0.0))))
        if op == "square":
            return zero_if_undefined(x * x)
        return zero_if_undefined(clip(x, spec.get("min"), spec.get("max")))
    if op in BINARY_OPS:
        a, b = _number(df, spec["left"]), _number(df, spec["right"])
        if op == "ratio":
            out = F.try_divide(a, F.when(b != 0, b))
        elif op == "difference":
            out = a - b
        elif op == "product":
            out = a * b
        else:
            out = a + b
        return zero_if_undefined(out)
    if op in THRESHOLD_OPS:
        x = _number(df, spec["source"])
        t = F.lit(float(spec["threshold"]))
        hit = (x > t) if op == "greater_than" else (x < t)
        return F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0))
    raise ValueError(f"unknown derived-feature op {op!r}")


def _sources(spec: Mapping) -> list[str]:
    return [spec[k] for k in ("source", "left", "right") if k in spec]


def derive_features(df: DataFrame, specs: Sequence[Mapping], forbidden: Sequence[str] = ()) -> DataFrame:
    """Apply derived-feature specs in order; later specs may read earlier outputs.

    Names must match ``[a-z0-9][a-z0-9_.-]*``; unknown ops, missing or forbidden
    sources and forbidden names are rejected before any data is read.
    """
    forbidden = set(forbidden)
    out = df
    for spec in specs:
        name = spec["name"]
        if not FEATURE_NAME.match(name):
            raise ValueError(f"invalid feature name {name!r}")
        if name in forbidden:
            raise ValueError(f"feature name {name!r} is forbidden")
        if spec["op"] not in UNARY_OPS + BINARY_OPS + THRESHOLD_OPS:
            raise ValueError(f"unknown derived-feature op {spec['op']!r}")
        for src in _sources(spec):
            if src in forbidden:
                raise ValueError(f"source {src!r} is forbidden")
            if src not in out.columns:
                raise ValueError(f"source {src!r} is missing")
        out = out.withColumn(name, derive_expression(out, spec))
    return out


def account_features(df: DataFrame) -> DataFrame:
    """Engineered account ratios, products and the weighted momentum sum.

    Inputs are used as stored except that NaN counts as NULL; NULL inputs give
    NULL outputs and infinite inputs propagate.
    """
    awau = nan_to_null(F.col("avg_weekly_active_users"))
    seats = F.col("seat_count").cast("double")
    growth = nan_to_null(F.col("usage_growth_90d"))
    tickets = F.col("support_tickets_90d").cast("double")
    champion = nan_to_null(F.col("champion_engagement_score"))
    contract = nan_to_null(F.col("contract_value_t0"))
    nps = nan_to_null(F.col("nps_score"))

    def utilization(cap: float) -> Column:
        return clip(awau / F.greatest(seats, F.lit(1.0)), 0.0, cap)

    def burden(cap: float) -> Column:
        return F.when(awau.isNotNull(), clip(tickets / F.greatest(awau, F.lit(1.0)), 0.0, cap))

    util = utilization(1.5)
    out = df.withColumns({
        "seat_utilization": util,
        "support_burden": burden(1.5),
        "growth_efficiency": F.greatest(growth, F.lit(-0.20)) * util,
        "champion_x_growth": champion / 100.0 * F.greatest(growth, F.lit(0.0)),
        "expansion_capacity": F.greatest(contract, F.lit(0.0)) * util * F.greatest(growth + 0.08, F.lit(0.0)) / 100.0,
        "momentum_signal": (
            0.65 * growth
            + 0.08 * F.col("feature_adoption_count").cast("double")
            + 0.004 * nps
            + 0.12 * utilization(2.0)
            + 0.25 * bool01("has_exec_sponsor")
            + 0.18 * bool01("previous_expansion")
            + 0.10 * (F.col("plan_tier") == "business").cast("double")
            - 0.22 * burden(2.0)
        ),
    })
    # greatest/least skip NULLs, so restore NULL where an input was missing.
    guards = {
        "growth_efficiency": growth.isNull() | util.isNull(),
        "champion_x_growth": champion.isNull() | growth.isNull(),
        "expansion_capacity": contract.isNull() | util.isNull() | growth.isNull(),
    }
    return out.withColumns({k: F.when(~g, F.col(k)) for k, g in guards.items()})


def indicator_features(df: DataFrame, rules: Mapping[str, tuple[str, str, object]]) -> DataFrame:
    """0/1 columns from (column, op, value) rules; op is '==', '>=' or 'in'."""
    cols = {}
    for name, (column, op, value) in rules.items():
        c = F.col(column)
        if op == "==":
            hit = c == F.lit(value)
        elif op == ">=":
            hit = c >= F.lit(value)
        elif op == "in":
            hit = c.isin(list(value))
        else:
            raise ValueError(f"unknown indicator op {op!r}")
        cols[name] = F.coalesce(hit, F.lit(False)).cast("int")
    return df.withColumns(cols)


def history_features(df: DataFrame, key: str, account: str, time_col: str, loaded_col: str, usage: str, outcome: str, outcome_days: int = 90) -> DataFrame:
    """What was known of a row's account at the row's own time: earlier rows, the last of them, and their outcomes.

    An earlier row is known from the later of its two times on, its outcome ``outcome_days`` after it. So
    every row becomes up to three events in time, and one running aggregate over them answers all rows.
    """
    time, loaded = F.col(time_col), F.col(loaded_col)
    row = F.struct(time.alias("time"), F.col(key).alias("row"), F.col(usage).alias("usage"))
    seen = F.greatest(loaded, time + F.expr("interval 1 microsecond"))  # a row at the same time is no earlier one
    told = F.greatest(loaded, time + F.expr(f"interval {outcome_days} days"))
    none = F.lit(None)

    def event(at: Column, order: int, last: Column, result: Column) -> Column:
        return F.struct(at.alias("_when"), F.lit(order).alias("_order"), last.alias("_last"), result.cast("int").alias("_result"))

    no_row = F.when(F.lit(False), row)
    events = F.array(event(seen, 0, row, none), F.when(F.col(outcome).isNotNull(), event(told, 1, no_row, F.col(outcome))), event(time, 2, no_row, none))
    rows = df.select(key, account, time_col, usage, F.explode(F.array_compact(events)).alias("_e")).select(key, account, time_col, usage, "_e.*")
    found = running_aggregates(rows, ["_when", "_order", key], [account],
                               maxima={"_known": F.col("_last")},
                               counts={"history_rows": (F.col("_order") == 0).cast("int"), "known_outcomes": F.col("_result").isNotNull().cast("int"),
                                       "_positive": F.coalesce("_result", F.lit(0))}).where(F.col("_order") == 2)
    return found.select(key, account, time_col, "history_rows", F.col("_known.row").alias("last_row_id"),
                        F.expr(f"cast(extract(day from ({time_col} - _known.time)) as bigint)").alias("days_since_last"),
                        (F.col(usage) - F.col("_known.usage")).alias("usage_change"), "known_outcomes",
                        F.try_divide(F.col("_positive"), F.col("known_outcomes")).alias("past_expansion_rate"))


def transform_target(y: Column, anchor: Column) -> dict[str, Column]:
    """Forward target transforms against an anchor value."""
    return {
        "log_y": F.log1p(y),
        "log_ratio": F.when(anchor > -1, F.log((y + 1.0) / (anchor + 1.0))),
        "diff": y - anchor,
        "rate": y / clip(anchor, 1.0),
    }


def inverse_target(kind: str, pred: Column, anchor: Column) -> Column:
    """Inverse of ``transform_target`` for one kind."""
    if kind == "log_y":
        return F.expm1(pred)
    if kind == "log_ratio":
        return (anchor + 1.0) * F.exp(pred) - 1.0
    if kind == "diff":
        return pred + anchor
    if kind == "rate":
        return F.greatest(pred * anchor, F.lit(0.0))
    raise ValueError(f"unknown target transform {kind!r}")


def recency_weights(df: DataFrame, time_col: str, half_life_days: float = 365.0) -> DataFrame:
    """Add ``age_days`` (whole days before the latest time) and ``weight`` (mean 1)."""
    latest = scalar_literals(df, t=F.max(time_col))["t"]
    age = F.coalesce(F.expr(f"timestampdiff(DAY, {qualify(time_col)}, latest_time)"), F.lit(0)).cast("long")
    out = df.withColumn("latest_time", latest).withColumn("age_days", age).drop("latest_time")
    out = out.withColumn("_raw", F.pow(F.lit(0.5), F.col("age_days") / F.lit(float(half_life_days))))
    mean_raw = scalar_literals(out, m=F.avg("_raw"))["m"]
    return out.withColumn("weight", F.col("_raw") / mean_raw).drop("_raw")


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Per label value: rows, balanced weight n / (2 rows), and negatives / positives."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    lits = scalar_literals(
        counts,
        n=F.sum("rows"),
        pos=F.coalesce(F.sum(F.when(F.col(label) == 1, F.col("rows"))), F.lit(0)),
        neg=F.coalesce(F.sum(F.when(F.col(label) == 0, F.col("rows"))), F.lit(0)),
    )
    spw = F.when(lits["pos"] > 0, lits["neg"] / lits["pos"]).otherwise(F.lit(1.0))
    return counts.select(
        F.col(label).alias("label"),
        F.col("rows").cast("long"),
        (lits["n"] / (2.0 * F.col("rows"))).alias("balanced_weight"),
        spw.cast("double").alias("scale_pos_weight"),
    )


def rule_score(rules: Sequence[tuple[Column, float]], base: float = 0.05, scale: float = 0.9,
               lo: float = 0.05, hi: float = 0.95) -> Column:
    """clip(base + scale · Σ weight·[rule], lo, hi); a NULL rule counts as false."""
    s = sum((F.when(F.coalesce(r, F.lit(False)), F.lit(float(w))).otherwise(F.lit(0.0)) for r, w in rules), F.lit(0.0))
    return F.least(F.greatest(F.lit(base) + F.lit(scale) * s, F.lit(lo)), F.lit(hi))


__all__ = [
    "derive_features", "derive_expression", "account_features", "indicator_features", "transform_target",
    "inverse_target", "recency_weights", "class_weights", "rule_score", "finite",
]
