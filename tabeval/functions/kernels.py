"""Shared distributed kernels.

Ordered statistics (positions in time order, ROC curves, exact quantiles,
ECDF ranks) need running sums over a sort order. A window that is not
partitioned, or is partitioned only by a hot key, sends every row of that key
to one task. ``prefix_sums`` instead range-sorts the rows over all tasks, sums
inside each range as it is written, and adds the totals of all earlier ranges of
the group. Ranges only affect balance, never the result, so everything here is exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabeval.sources.tables import run_folder

_TEMPORAL = (T.TimestampType, T.TimestampNTZType, T.DateType)

def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of the optimized plan (no job is run); huge when unknown."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(size if isinstance(size, int) else size.toString())
    except Exception:
        return 1 << 62


def _literal(value, dtype: T.DataType) -> Column:
    if value is None:
        return F.lit(None).cast(dtype)
    return F.lit(value).cast(dtype)


def range_sorted(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ``df`` over all tasks and add ``_range``, the number of each row's task.

    Spark samples the keys and deals even ranges; a hot group is spread over as many as it fills.
    """
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_range", F.spark_partition_id())


def prefix_sums(df: DataFrame, order: Sequence[str], sums: Mapping[str, str | Column], groups: Sequence[str] = (),
                inclusive: bool = False) -> DataFrame:
    """Add running sums of ``sums`` within ``groups`` in ascending ``order``.

    ``order`` must be a total order within each group; nulls come first. With ``inclusive=False`` each
    sum covers the rows strictly before the row. Sums of whole numbers are ``long``, others ``double``.
    """
    groups, names, columns = list(groups), list(sums), df.columns
    values = {f"_v_{k}": F.coalesce(F.col(v) if isinstance(v, str) else v, F.lit(0)) for k, v in sums.items()}
    rows = df.withColumns(values)
    whole = {k: isinstance(rows.schema[f"_v_{k}"].dataType, T.IntegralType) for k in names}
    rows = rows.withColumns({f"_v_{k}": F.col(f"_v_{k}").cast("long" if whole[k] else "double") for k in names})
    rows = range_sorted(rows, [*groups, *order]).withColumn("_group", F.xxhash64(*groups) if groups else F.lit(0).cast("long"))

    def running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, totals = None, dict.fromkeys(names, 0)
        for batch in batches:
            if not batch.num_rows:
                continue
            group = batch["_group"].to_numpy()
            starts = np.flatnonzero(np.append(group[0] != last, group[1:] != group[:-1]))
            lengths = np.diff(np.append(starts, len(group)))
            for k in names:
                place, value = batch.schema.get_field_index(f"_v_{k}"), batch[f"_v_{k}"].to_numpy()
                done = np.cumsum(value)
                # What was summed up before a group began is taken off again; the first rows may go on with the last group.
                base = np.repeat((done - value)[starts], lengths)
                done -= np.concatenate([np.full(len(group) - len(base), -totals[k], value.dtype), base])
                batch = batch.set_column(place, f"_v_{k}", pa.array(done if inclusive else done - value))
                totals[k] = done[-1]
            last = group[-1]
            yield batch

    parts = [f"_p_{k}" for k in names]
    rows = rows.withColumns({p: F.col(f"_v_{k}") for p, k in zip(parts, names)})
    path = run_folder(df.sparkSession, "running_sums")
    rows.mapInArrow(running, rows.schema).write.parquet(path)
    written = df.sparkSession.read.schema(rows.schema).parquet(path)
    # A range begins with what earlier ones have of its first group; all its other groups begin in it.
    before = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = written.groupBy("_group", "_range").agg(*[F.sum(p).alias(p) for p in parts])
    offsets = totals.select(F.col("_group").alias("_g"), F.col("_range").alias("_r"), *[F.sum(p).over(before).alias(f"_o_{k}") for p, k in zip(parts, names)])
    # That leaves one row for each range at most, so the rows themselves needn't move.
    offsets = F.broadcast(offsets.where(F.col(f"_o_{names[0]}").isNotNull()))
    out = written.join(offsets, (F.col("_group") == F.col("_g")) & (F.col("_range") == F.col("_r")), "left")
    kept = [F.col(f"`{c}`") for c in columns if c not in names]
    return out.select(*kept, *[(F.col(f"_v_{k}") + F.coalesce(f"_o_{k}", F.lit(0))).alias(k) for k in names])


def running_aggregates(df: DataFrame, order: Sequence[str], groups: Sequence[str], maxima: Mapping[str, Column] | None = None,
                       counts: Mapping[str, Column] | None = None) -> DataFrame:
    """Add, for every row, aggregates over its group's rows up to it in ascending ``order`` (a total order, nulls first).

    ``maxima`` may be structs, so the latest of something is the maximum of (time, what is to be known of it); nulls
    don't count. ``counts`` are sums of whole numbers. A hot group is worked on by as many tasks as it fills.
    """
    maxima, counts, groups = dict(maxima or {}), dict(counts or {}), list(groups)
    made = {**{k: (F.max, v) for k, v in maxima.items()}, **{k: (F.sum, v.cast("long")) for k, v in counts.items()}}
    path = run_folder(df.sparkSession, "running_aggregates")
    range_sorted(df.withColumns({k: v for k, (_, v) in made.items()}), [*groups, *order]).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    inside = Window.partitionBy(*groups, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*[f"_g{i}" for i in range(len(groups))]).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], F.col("_range").alias("_r")).agg(
        *[f(k).alias(f"_t_{k}") for k, (f, _) in made.items()])
    totals = totals.select(*[f"_g{i}" for i in range(len(groups))], "_r", *[f(f"_t_{k}").over(earlier).alias(f"_o_{k}") for k, (f, _) in made.items()])
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)], F.col("_range") == F.col("_r"))
    found = rows.withColumns({f"_i_{k}": f(k).over(inside) for k, (f, _) in made.items()}).join(totals, same, "left")
    values = {k: F.greatest(f"_o_{k}", f"_i_{k}") for k in maxima} | {k: F.coalesce(f"_o_{k}", F.lit(0)) + F.coalesce(f"_i_{k}", F.lit(0)) for k in counts}
    return found.select(*[F.col(f"`{c}`") for c in df.columns if c not in made], *[v.alias(k) for k, v in values.items()])


def ordered_position(df: DataFrame, order: Sequence[str], groups: Sequence[str] = (), name: str = "position") -> DataFrame:
    """0-based position of each row in ``order`` within ``groups`` (order must be total)."""
    out = prefix_sums(df, order, {name: F.lit(1).cast("long")}, groups=groups)
    return out.withColumn(name, F.col(name).cast("long"))


def exact_quantiles(
    df: DataFrame, value: str, probs: Sequence[float], groups: Sequence[str] = (), name: str = "q"
) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    Returns one row per group with one column ``{name}_{i}`` per probability.
    Values are counted per distinct value first, so heavy ties stay cheap.
    """
    groups = list(groups)
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    cum = prefix_sums(counts, [value], {"_before": "_c"}, groups=groups)
    def covers(pos: str) -> Column:
        return (F.col("_before") <= F.col(pos)) & (F.col(pos) < F.col("_before") + F.col("_c"))

    def add_targets(frame: DataFrame, n: Column) -> DataFrame:
        targets = {}
        for i, p in enumerate(probs):
            h = (n - 1) * F.lit(float(p))
            targets[f"_lo{i}"] = F.floor(h).cast("long")
            targets[f"_hi{i}"] = F.ceil(h).cast("long")
            targets[f"_fr{i}"] = h - F.floor(h)
        return frame.withColumns(targets)

    if groups:
        sizes = add_targets(counts.groupBy(*groups).agg(F.sum("_c").alias("_n")), F.col("_n"))
        joined = cum.join(F.broadcast(sizes), on=groups, how="inner")  # by shuffling, all values of a group would meet in one task
    else:
        total = counts.agg(F.sum("_c")).collect()[0][0] or 0
        joined = add_targets(cum, F.lit(int(total)))
    aggs = []
    for i in range(len(probs)):
        aggs += [
            F.max(F.when(covers(f"_lo{i}"), F.col(value))).alias(f"_vlo{i}"),
            F.max(F.when(covers(f"_hi{i}"), F.col(value))).alias(f"_vhi{i}"),
            F.first(f"_fr{i}").alias(f"_f{i}"),
        ]
    keep = reduce(lambda a, b: a | b, [covers(f"_lo{i}") | covers(f"_hi{i}") for i in range(len(probs))])
    picked = joined.where(keep)
    res = picked.groupBy(*groups).agg(*aggs)
    cols = [
        (F.col(f"_vlo{i}") + (F.col(f"_vhi{i}") - F.col(f"_vlo{i}")) * F.col(f"_f{i}")).cast("double").alias(f"{name}_{i}")
        for i in range(len(probs))
    ]
    return res.select(*groups, *cols)


def score_counts(df: DataFrame, groups: Sequence[str], score: str = "score", label: str = "label", weight: str | None = None) -> DataFrame:
    """Positive and negative (weighted) counts per distinct score within each group."""
    w = F.col(weight) if weight else F.lit(1.0)
    return df.groupBy(*groups, score).agg(
        F.sum(F.when(F.col(label) == 1, w).otherwise(F.lit(0.0))).alias("_pos"),
        F.sum(F.when(F.col(label) == 1, F.lit(0.0)).otherwise(w)).alias("_neg"),
    )


def grouped_auc(df: DataFrame, groups: Sequence[str], score: str = "score", label: str = "label", weight: str | None = None) -> DataFrame:
    """Exact ROC AUC per group, ties counting one half; NULL with one class.

    Returns groups plus ``rows`` (weighted), ``positives`` and ``auc``.
    """
    groups = list(groups)
    counts = score_counts(df, groups, score, label, weight)
    cum = prefix_sums(counts, [score], {"_neg_below": "_neg"}, groups=groups)
    agg = cum.groupBy(*groups).agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)).alias("_num"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    )
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_num") / (F.col("_p") * F.col("_n")))
    return agg.select(*groups, (F.col("_p") + F.col("_n")).alias("rows"), F.col("_p").alias("positives"), auc.alias("auc"))


def grouped_average_precision(df: DataFrame, groups: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Step-wise average precision over distinct thresholds; NULL with no positive."""
    groups = list(groups)
    counts = score_counts(df, groups, score, label).withColumn("_neg_score", -F.col(score))
    cum = prefix_sums(
        counts, ["_neg_score"], {"_tp": "_pos", "_pred": F.col("_pos") + F.col("_neg")}, groups=groups, inclusive=True
    )
    agg = cum.groupBy(*groups).agg(
        F.sum(F.col("_pos") * F.try_divide(F.col("_tp"), F.col("_pred"))).alias("_s"),
        F.sum("_pos").alias("_p"),
    )
    return agg.select(*groups, F.when(F.col("_p") > 0, F.col("_s") / F.col("_p")).alias("average_precision"))


def pearson(x: Column, y: Column) -> Column:
    """Population Pearson correlation; NULL when either side is constant."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def pearson_or_null(x: Column, y: Column) -> Column:
    r = pearson(x, y)
    return F.when((F.stddev_pop(x) > 0) & (F.stddev_pop(y) > 0), r)


def scalar_row(df: DataFrame, **exprs: Column) -> dict:
    """Evaluate a few aggregates in one job and return them as Python values."""
    row = df.agg(*[e.alias(k) for k, e in exprs.items()]).collect()[0]
    return row.asDict()


def typed_literal(value, dtype: T.DataType | str) -> Column:
    return _literal(value, dtype if isinstance(dtype, T.DataType) else T._parse_datatype_string(dtype))


def scalar_literals(df: DataFrame, **exprs: Column) -> dict[str, Column]:
    """Aggregates collected as typed literals, temporal values through text."""
    agg = df.agg(*[e.alias(k) for k, e in exprs.items()])
    types = {f.name: f.dataType for f in agg.schema.fields}
    sel = [F.col(k).cast("string").alias(k) if isinstance(types[k], _TEMPORAL) else F.col(k) for k in exprs]
    row = agg.select(*sel).collect()[0]
    return {k: _literal(row[k], types[k]) for k in exprs}
