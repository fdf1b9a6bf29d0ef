"""Error analysis of scored rows: where, when and on what a model is wrong.

Residual is ``label - score``. ``by`` is the run grouping; each function is one
or two aggregates over the scored rows joined to their features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabeval.functions.kernels import exact_quantiles, ordered_position, pearson
from tabeval.operators.metrics import quantile_bin
from tabeval.operators.profiling import scaled_shift
from tabeval.operators.transforms import to_long


def error_rates(scored: DataFrame, by: Sequence[str], dimension: str, threshold: float = 0.5) -> DataFrame:
    pred = F.col("score") >= threshold
    pos = F.col("label") == 1
    fn, fp = F.count_if(~pred & pos), F.count_if(pred & ~pos)
    return scored.groupBy(*by, dimension).agg(
        F.count(F.lit(1)).alias("rows"), (fn + fp).alias("errors"), fn.alias("fn"), fp.alias("fp"),
        F.avg("label").alias("actual_rate"), F.avg("score").alias("mean_score"),
    )


def hard_cases(scored: DataFrame, by: Sequence[str], top: int = 10, fn_below: float = 0.35, fp_above: float = 0.65,
               key: str = "row_id") -> DataFrame:
    """Most confident mistakes; the grouped top-k is limited before the shuffle."""
    fn = scored.where((F.col("label") == 1) & (F.col("score") < fn_below)).withColumn("kind", F.lit("fn")).withColumn("_o", F.col("score"))
    fp = scored.where((F.col("label") == 0) & (F.col("score") > fp_above)).withColumn("kind", F.lit("fp")).withColumn("_o", -F.col("score"))
    both = fn.unionByName(fp)
    w = Window.partitionBy(*by, "kind").orderBy("_o", key)
    ranked = both.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top)
    counts = both.groupBy(*by, "kind").agg(F.count(F.lit(1)).alias("kind_count"))
    return ranked.join(counts, list(by) + ["kind"]).select(*by, "kind", key, "score", F.col("kind_count").cast("long"))


def _group_shift(long: DataFrame, by: Sequence[str], group_col: str, error_group: str, correct_group: str,
                 min_rows: int, min_group: int) -> DataFrame:
    stats = long.where(F.col(group_col).isin(error_group, correct_group)).groupBy(*by, "feature", group_col).agg(
        F.count("value").alias("n"), F.avg("value").alias("m"), F.stddev_pop("value").alias("s")
    )
    err = stats.where(F.col(group_col) == error_group).select(*by, "feature", F.col("n").alias("ne"), F.col("m").alias("me"))
    cor = stats.where(F.col(group_col) == correct_group).select(*by, "feature", F.col("n").alias("nc"), F.col("m").alias("mc"), F.col("s").alias("sc"))
    j = err.join(cor, list(by) + ["feature"]).where(
        (F.col("ne") >= min_group) & (F.col("nc") >= min_group) & (F.col("ne") + F.col("nc") >= min_rows)
    )
    return j.withColumn("shift", scaled_shift(F.col("me"), F.col("mc"), F.col("sc")))


def _best(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by).agg(
        F.min_by(F.col("feature"), F.struct(-F.col("shift"), F.col("feature"))).alias("feature"),
        F.max("shift").alias("shift"),
    )


def classification_error_shift(scored: DataFrame, by: Sequence[str], features: Sequence[str], threshold: float = 0.5,
                               min_rows: int = 12, min_group: int = 3) -> DataFrame:
    """Feature with the largest scaled mean shift of FN against TP and of FP against TN."""
    pred = F.col("score") >= threshold
    cell = F.when(pred & (F.col("label") == 1), "tp").when(pred, "fp").when(F.col("label") == 1, "fn").otherwise("tn")
    sized = scored.withColumn("_cell", cell)
    sizes = sized.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"))
    long = to_long(sized.join(sizes, list(by)).where(F.col("_rows") >= min_rows), list(by) + ["_cell"], features)
    out = []
    for comp, err, cor in (("fn_vs_tp", "fn", "tp"), ("fp_vs_tn", "fp", "tn")):
        s = _group_shift(long, by, "_cell", err, cor, 0, min_group)
        out.append(_best(s, by).withColumn("comparison", F.lit(comp)))
    res = out[0].unionByName(out[1])
    return res.select(*by, "comparison", "feature", "shift")


def regression_error_shift(scored: DataFrame, by: Sequence[str], features: Sequence[str], q: float = 0.75,
                           min_group: int = 4) -> DataFrame:
    """Feature that most separates rows with |residual| at or above its q-quantile from the rest."""
    r = scored.withColumn("_abs", F.abs(F.col("label") - F.col("score")))
    cut = exact_quantiles(r, "_abs", [q], groups=by, name="_cut")
    r = r.join(cut, list(by)).withColumn("_grp", F.when(F.col("_abs") >= F.col("_cut_0"), "large").otherwise("rest"))
    long = to_long(r, list(by) + ["_grp"], features)
    s = _group_shift(long, by, "_grp", "large", "rest", 0, min_group)
    return _best(s, by).select(*by, "feature", "shift")


def residual_signal(scored: DataFrame, by: Sequence[str], flags: Sequence[str], min_band: int = 5, min_side: int = 3) -> DataFrame:
    """Actual rate with and without each flag inside low, middle and high score bands.

    A missing flag is on neither side. Bands and sides with too few rows are left out.
    """
    band = F.when(F.col("score") < 0.45, "low").when(F.col("score") <= 0.55, "mid").otherwise("high")
    long = to_long(scored.withColumn("band", band), [*by, "band", "label"], flags, value_type="boolean", name="flag")
    on, off = F.col("value"), ~F.col("value")
    sides = long.groupBy(*by, "band", "flag").agg(
        F.count("*").alias("_rows"), F.count_if(on).alias("rows_with"), F.count_if(off).alias("rows_without"),
        F.avg(F.when(on, F.col("label"))).alias("rate_with"), F.avg(F.when(off, F.col("label"))).alias("rate_without"),
    )
    return sides.where((F.col("_rows") >= min_band) & (F.least("rows_with", "rows_without") >= min_side)).drop("_rows")


def temporal_errors(scored: DataFrame, by: Sequence[str], time_col: str, key: str = "row_id", threshold: float = 0.5) -> DataFrame:
    # Rows without a time sort after all dated rows.
    flagged = scored.withColumn("_undated", F.col(time_col).isNull())
    pos = ordered_position(flagged, ["_undated", time_col, key], groups=by, name="_pos")
    sizes = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    pos = pos.join(sizes, list(by)).withColumn("half", F.when(F.col("_pos") < F.floor(F.col("_n") / 2), "early").otherwise("late"))
    wrong = ((F.col("score") >= threshold) != (F.col("label") == 1)).cast("double")
    return pos.groupBy(*by, "half").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(wrong).alias("error_rate"),
        F.avg("label").alias("actual_rate"), F.avg("score").alias("mean_score"),
    )


def zero_breakdown(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    res = F.col("label") - F.col("score")
    return scored.groupBy(*by, (F.col("label") == 0).alias("is_zero")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(res).alias("mean_residual"), F.avg(F.abs(res)).alias("mae"),
        F.avg((F.col("score") > 0).cast("double")).alias("share_predicted_positive"),
    )


def tail_contribution(scored: DataFrame, by: Sequence[str], pcts: Sequence[int] = (90, 95, 99)) -> DataFrame:
    q = exact_quantiles(scored, "label", [p / 100 for p in pcts], groups=by)
    j = scored.join(q, list(by))
    sq = F.col("label") * F.col("label")
    aggs = [F.sum(sq).alias("_tot")]
    for i in range(len(pcts)):
        aggs += [F.first(f"q_{i}").alias(f"_t{i}"), F.count_if(F.col("label") >= F.col(f"q_{i}")).alias(f"_n{i}"),
                 F.sum(F.when(F.col("label") >= F.col(f"q_{i}"), sq).otherwise(0.0)).alias(f"_s{i}")]
    agg = j.groupBy(*by).agg(*aggs)
    parts = []
    for i, p in enumerate(pcts):
        share = F.when(F.col("_tot") > 0, F.col(f"_s{i}") / F.col("_tot")).otherwise(0.0)
        parts.append(agg.select(*by, F.lit(p).cast("int").alias("pct"), F.col(f"_t{i}").alias("threshold"),
                                F.col(f"_n{i}").cast("long").alias("rows"), share.alias("share")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def residual_by_quartile(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    binned = quantile_bin(scored, by, "score", [0.25, 0.5, 0.75])
    res = F.col("label") - F.col("score")
    return binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("rows"), F.avg(res).alias("mean_residual"), F.avg(F.abs(res)).alias("mae"))


def top_residuals(scored: DataFrame, by: Sequence[str], top: int = 15, key: str = "row_id") -> DataFrame:
    r = scored.withColumn("residual", F.col("label") - F.col("score"))
    w = Window.partitionBy(*by).orderBy(F.abs("residual").desc(), F.col(key))
    return r.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top).select(
        *by, "rank", key, "label", "score", "residual"
    )


def segment_r2(scored: DataFrame, by: Sequence[str], segments: Sequence[str], min_rows: int = 5, min_std: float = 1.0) -> DataFrame:
    long = scored.select(*by, "label", "score", *[F.col(s).cast("string").alias(s) for s in segments]).unpivot(
        list(by) + ["label", "score"], list(segments), "column_name", "value"
    )
    y, p = F.col("label"), F.col("score")
    agg = long.groupBy(*by, "column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.stddev_pop(y).alias("_std"),
        (1 - F.try_divide(F.avg((y - p) * (y - p)), F.var_pop(y))).alias("r2"),
        F.avg(y).alias("mean_label"), F.avg(p).alias("mean_score"),
    )
    return agg.where((F.col("rows") >= min_rows) & (F.col("_std") >= min_std)).drop("_std")


def residual_correlations(scored: DataFrame, by: Sequence[str], variables: Sequence[str], min_pairs: int = 3) -> DataFrame:
    r = scored.withColumn("_abs_res", F.abs(F.col("label") - F.col("score")))
    long = to_long(r, list(by) + ["_abs_res"], variables, name="variable").where(F.col("value").isNotNull())
    agg = long.groupBy(*by, "variable").agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_pop("value").alias("_sx"), F.stddev_pop("_abs_res").alias("_sy"),
        pearson(F.col("_abs_res"), F.col("value")).alias("_r"),
    )
    ok = (F.col("_n") >= min_pairs) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    return agg.select(*by, "variable", F.when(ok, F.col("_r")).alias("corr"))


def error_profile(scored: DataFrame, by: Sequence[str], features: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """Feature means of false negatives and of false positives beside those of all, positive and negative rows.

    One row per group, kind of error (``fn``, ``fp``) and feature, if the group has such errors.
    ``errors`` counts them whether or not they have the feature; means leave missing values out.
    """
    predicted, positive = F.col("score") >= threshold, F.col("label") == 1
    error = F.when(positive & ~predicted, "fn").when(~positive & predicted, "fp")
    long = to_long(scored.withColumns({"_error": error, "_positive": positive}), [*by, "_error", "_positive"], features)
    value = F.col("value")

    def errors_of(kind: str) -> Column:
        is_kind = F.col("_error") == kind
        return F.struct(F.lit(kind).alias("error"), F.count_if(is_kind).alias("errors"), F.avg(F.when(is_kind, value)).alias("error_mean"))

    means = long.groupBy(*by, "feature").agg(
        F.array(errors_of("fn"), errors_of("fp")).alias("_errors"), F.avg(value).alias("overall_mean"),
        F.avg(F.when(F.col("_positive"), value)).alias("positive_mean"), F.avg(F.when(~F.col("_positive"), value)).alias("negative_mean"),
    )
    return (means.withColumn("_e", F.explode("_errors")).where("_e.errors > 0")
            .select(*by, "_e.error", "feature", "_e.errors", "_e.error_mean", "overall_mean", "positive_mean", "negative_mean"))


def error_overlap(scored: DataFrame, group: str, run: str = "run_id", key: str = "row_id", threshold: float = 0.5) -> DataFrame:
    """Shared and separate mistakes of every two runs of a ``group`` on the rows that both scored."""
    wrong = (F.col("score") >= threshold) != (F.col("label") == 1)
    a = scored.select(group, key, F.col(run).alias("run_a"), wrong.alias("_a"))
    b = scored.select(group, key, F.col(run).alias("run_b"), wrong.alias("_b"))
    counts = a.join(b, [group, key]).where("run_a < run_b").groupBy(group, "run_a", "run_b").agg(
        F.count("*").alias("shared_rows"), F.count_if(F.col("_a") & F.col("_b")).alias("both_wrong"),
        F.count_if(F.col("_a") & ~F.col("_b")).alias("only_a_wrong"), F.count_if(~F.col("_a") & F.col("_b")).alias("only_b_wrong"),
    )
    return counts.withColumn("overlap", F.try_divide("both_wrong", F.col("both_wrong") + F.col("only_a_wrong") + F.col("only_b_wrong")))


def weak_slices(scored: DataFrame, run: str, columns: Sequence[str], least_rows: int = 30, top: int = 10, threshold: float = 0.5) -> DataFrame:
    """Values of one or two of ``columns`` whose rows hold the most errors beyond the run's usual rate.

    Rows are first counted by all columns together; only these counts are then summed up by every pair. A slice of two
    columns that is no smaller than one of its columns alone tells nothing new and is left out.
    """
    wrong = F.count_if((F.col("score") >= threshold) != (F.col("label") == 1))
    cells = scored.groupBy(run, *columns).agg(F.count("*").alias("rows"), wrong.alias("errors"))
    total = cells.groupBy(run).agg(F.sum("rows").alias("_rows"), F.sum("errors").alias("_errors"))
    values = {c: F.col(c).cast("string") for c in columns}
    none, names = F.lit(None).cast("string"), ("column_a", "value_a", "column_b", "value_b")

    def slice_of(*parts: Column) -> Column:
        return F.struct(*[part.alias(name) for part, name in zip(parts, names)])

    singles = [F.when(v.isNotNull(), slice_of(F.lit(c), v, none, none)) for c, v in values.items()]
    pairs = [F.when(values[a].isNotNull() & values[b].isNotNull(), slice_of(F.lit(a), values[a], F.lit(b), values[b]))
             for i, a in enumerate(columns) for b in columns[i + 1:]]
    slices = (cells.select(run, "rows", "errors", F.explode(F.array_compact(F.array(*singles, *pairs))).alias("_s"))
              .groupBy(run, "_s").agg(F.sum("rows").alias("rows"), F.sum("errors").alias("errors")).where(F.col("rows") >= least_rows).select(run, "_s.*", "rows", "errors"))
    single = slices.where("column_b is null")
    for side in "ab":
        alone = single.select(run, F.col("column_a").alias(f"column_{side}"), F.col("value_a").alias(f"value_{side}"), F.col("rows").alias(f"_{side}"))
        slices = slices.join(alone, [run, f"column_{side}", f"value_{side}"], "left")
    new = F.col("column_b").isNull() | ((F.col("rows") < F.col("_a")) & (F.col("rows") < F.col("_b")))
    # Whole numbers, so that equal excesses tie exactly.
    excess = F.col("errors").cast("decimal(19,0)") * F.col("_rows") - F.col("rows").cast("decimal(19,0)") * F.col("_errors")
    judged = slices.where(new).join(total, run).withColumn("_excess", excess).where("_excess > 0")
    ranked = judged.withColumn("rank", F.row_number().over(Window.partitionBy(run).orderBy(F.desc("_excess"), *names))).where(F.col("rank") <= top)
    return ranked.select(run, F.col("rank").cast("int"), *names, "rows", "errors", (F.col("errors") / F.col("rows")).alias("error_rate"),
                         (F.col("errors") - F.col("rows") * (F.col("_errors") / F.col("_rows"))).alias("excess_errors"))


def sharing_runs(scored: DataFrame, run: str, key: str, task: str, least: int) -> DataFrame:
    """Pairs (run_a, run_b) of one task that scored at least ``least`` rows both; a run scores a row once.

    Runs mostly score whole evaluation sets. So there are few different sets of runs that share a row, and
    pairs are made for each set, not for each row.
    """
    sets = scored.groupBy(task, key).agg(F.array_sort(F.collect_list(run)).alias("_runs")).where(F.size("_runs") > 1)
    counted = sets.groupBy(task, "_runs").agg(F.count("*").alias("_n"))
    first = counted.select("_n", "_runs", F.posexplode("_runs").alias("_at", "run_a"))
    pairs = first.select("_n", "run_a", F.explode(F.slice("_runs", F.col("_at") + 2, F.size("_runs"))).alias("run_b"))
    return pairs.groupBy("run_a", "run_b").agg(F.sum("_n").alias("_n")).where(F.col("_n") >= least).select("run_a", "run_b")
