"""Profiling, drift, leakage and feature screening over a split table.

Inputs are wide DataFrames with a ``split`` column. Every statistic for all
features is computed in one aggregate over long (unpivoted) rows, never one
job per column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabeval.functions.columns import finite, is_floating
from tabeval.functions.kernels import exact_quantiles, grouped_auc, pearson, prefix_sums
from tabeval.operators.transforms import to_long
from tabeval.sources.tables import write_sized


def infer_problem_type(df: DataFrame) -> DataFrame:
    """Per column: classification when non-floating and the non-null values are a subset of {0, 1}."""
    fields = df.schema.fields
    aggs = []
    for f in fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.BooleanType):
            as_text = c.cast("int").cast("string")
        elif isinstance(f.dataType, (T.MapType, T.ArrayType, T.StructType)):
            as_text = F.lit("x")
        else:
            as_text = c.cast("string")
        binary = F.coalesce(F.bool_and(F.when(c.isNotNull(), as_text.isin("0", "1"))), F.lit(False))
        aggs += [F.count(c).alias(f"n_{len(aggs) // 2}"), binary.alias(f"b_{len(aggs) // 2}")]
    row = df.agg(*aggs).collect()[0]
    out = []
    for i, f in enumerate(fields):
        n, b = row[f"n_{i}"], row[f"b_{i}"]
        if n == 0:
            kind = None
        elif b and not is_floating(f.dataType):
            kind = "classification"
        else:
            kind = "regression"
        out.append((f.name, kind))
    return df.sparkSession.createDataFrame(out, "column_name string, problem_type string")


def split_profile(df: DataFrame, raw_columns: Sequence[str], time_col: str, rate_target: str, level_target: str) -> DataFrame:
    """Per split: rows, columns, missing cells, date range, target rate and level."""
    missing = sum((F.col(c).isNull().cast("long") for c in raw_columns), F.lit(0).cast("long"))
    return df.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(raw_columns)).cast("int").alias("columns"),
        F.sum(missing).alias("missing_cells"),
        F.min(time_col).alias("min_date"),
        F.max(time_col).alias("max_date"),
        F.sum(F.col(rate_target)).cast("long").alias("positives"),
        F.avg(F.col(rate_target).cast("double")).alias("positive_rate"),
        F.avg(level_target).alias("revenue_mean"),
        F.stddev_pop(level_target).alias("revenue_std"),
    )


def null_rates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, null_rate) over all rows, one aggregate."""
    n = F.count(F.lit(1))
    row = df.agg(n.alias("_n"), *[F.sum(F.col(c).isNull().cast("long")).alias(c) for c in columns])
    long = row.unpivot(["_n"], list(columns), "column_name", "_nulls")
    return long.select("column_name", (F.col("_nulls") / F.col("_n")).alias("null_rate"))


def missingness(df: DataFrame, columns: Sequence[str], top: int = 5) -> DataFrame:
    rates = null_rates(df, columns).where(F.col("null_rate") > 0)
    w = Window.orderBy(F.col("null_rate").desc(), F.col("column_name"))
    return rates.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top).select("rank", "column_name", "null_rate")


def feature_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Null count and rate, distinct values, top-value share, constant flags per column."""
    long = to_long(df, [], columns, value_type="string", value="value")
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_c"))
    prof = counts.groupBy("feature").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("_c")).otherwise(0)).alias("null_count"),
        F.sum("_c").alias("_rows"),
        F.count("value").alias("distinct_count"),
        F.max(F.when(F.col("value").isNotNull(), F.col("_c"))).alias("_top"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("_c"))).alias("_nn"),
    )
    top_share = F.try_divide(F.col("_top").cast("double"), F.col("_nn").cast("double"))
    return prof.select(
        "feature",
        F.col("null_count").cast("long"),
        (F.col("null_count") / F.col("_rows")).alias("null_rate"),
        F.col("distinct_count").cast("long"),
        top_share.alias("top_share"),
        (F.col("distinct_count") <= 1).alias("constant"),
        (F.coalesce(top_share > 0.99, F.lit(False)) & (F.col("distinct_count") > 1)).alias("near_constant"),
    )


def target_shift(df: DataFrame, targets: Sequence[str], splits: Sequence[str] = ("validation", "test")) -> DataFrame:
    long = to_long(df, ["split"], targets, name="target")
    means = long.groupBy("target", "split").agg(F.avg("value").alias("mean"))
    train = means.where(F.col("split") == "train").select("target", F.col("mean").alias("train_mean"))
    out = means.where(F.col("split").isin(list(splits))).join(train, "target", "left")
    return out.select("target", "split", "mean", "train_mean", (F.col("mean") - F.col("train_mean")).alias("shift"))


def split_moments(df: DataFrame, features: Sequence[str], by: Sequence[str] = ("split",)) -> DataFrame:
    """(by..., feature, n, mean, std) over non-null values."""
    long = to_long(df, list(by), features)
    return long.groupBy(*by, "feature").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("std")
    )


def scaled_shift(mean_a, mean_b, std_b):
    """abs(mean_a - mean_b) / std_b, falling back to max(|means|, 1e-6) when std_b is 0 or undefined."""
    ok = std_b.isNotNull() & (std_b > 0) & ~F.isnan(std_b)
    fallback = F.greatest(F.abs(mean_b), F.abs(mean_a), F.lit(1e-6))
    return F.abs(mean_a - mean_b) / F.when(ok, std_b).otherwise(fallback)


def feature_drift(df: DataFrame, features: Sequence[str], top: int = 3, min_n: int = 5) -> DataFrame:
    m = split_moments(df, features)
    train = m.where(F.col("split") == "train").select("feature", F.col("n").alias("_tn"), F.col("mean").alias("_tm"), F.col("std").alias("_ts"))
    other = m.where(F.col("split") != "train").join(train, "feature")
    other = other.where((F.col("n") >= min_n) & (F.col("_tn") >= min_n))
    other = other.withColumn("drift", scaled_shift(F.col("mean"), F.col("_tm"), F.col("_ts")))
    w = Window.partitionBy("split").orderBy(F.col("drift").desc(), F.col("feature"))
    ranked = other.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("split", "rank", "feature", "drift")


def target_correlation(df: DataFrame, features: Sequence[str], label: str, min_pairs: int = 12) -> DataFrame:
    """Absolute Pearson correlation of each feature with the label over complete pairs."""
    long = to_long(df, [label], features).where(F.col("value").isNotNull() & F.col(label).isNotNull())
    y = F.col(label).cast("double")
    stats = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.stddev_pop("value").alias("_sx"),
        F.abs(pearson(F.col("value"), y)).alias("abs_corr"),
    )
    stats = stats.where((F.col("pairs") >= min_pairs) & (F.col("_sx") > 0) & F.col("abs_corr").isNotNull())
    w = Window.orderBy(F.col("abs_corr").desc(), F.col("feature"))
    return stats.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "feature", "abs_corr", F.col("pairs").cast("long"))


def _low_high(groups: DataFrame, by: str, value: str, rate: str = "rate") -> DataFrame:
    """Lowest and highest rate group per ``by`` (ties by the smaller value)."""
    agg = groups.groupBy(by).agg(
        F.count(F.lit(1)).alias("_groups"),
        F.min_by(F.col(value), F.struct(F.col(rate), F.col(value))).alias("low_value"),
        F.min(F.col(rate)).alias("low_rate"),
        F.min_by(F.col(value), F.struct((-F.col(rate)), F.col(value))).alias("high_value"),
        F.max(F.col(rate)).alias("high_rate"),
    )
    return agg.where(F.col("_groups") >= 2).withColumn("gap", F.col("high_rate") - F.col("low_rate")).drop("_groups")


def category_slices(df: DataFrame, columns: Sequence[str], label: str, min_rows: int = 5) -> DataFrame:
    long = to_long(df, [label], columns, value_type="string", name="column_name").where(F.col("value").isNotNull())
    groups = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("_n"), F.avg(F.col(label).cast("double")).alias("rate")
    ).where(F.col("_n") >= min_rows)
    out = _low_high(groups, "column_name", "value")
    return out.select("column_name", "low_value", "low_rate", "high_value", "high_rate", "gap")


def quartile_bins(long: DataFrame, edges: DataFrame, by: Sequence[str], value: str = "value", n_edges: int = 3) -> DataFrame:
    """Add ``bin`` = number of distinct edges strictly below the value (right-closed bins)."""
    out = long.join(F.broadcast(edges), list(by), "left")
    terms = [(F.col("q_0") < F.col(value)).cast("int")]
    for i in range(1, n_edges):
        terms.append(((F.col(f"q_{i}") < F.col(value)) & (F.col(f"q_{i}") > F.col(f"q_{i - 1}"))).cast("int"))
    out = out.withColumn("bin", sum(terms[1:], terms[0]).cast("int"))
    return out.drop(*[f"q_{i}" for i in range(n_edges)])


def quantile_slices(df: DataFrame, features: Sequence[str], label: str, min_rows: int = 5) -> DataFrame:
    long = to_long(df, [label], features).where(F.col("value").isNotNull())
    edges = exact_quantiles(long, "value", [0.25, 0.5, 0.75], groups=["feature"])
    binned = quartile_bins(long, edges, ["feature"])
    groups = binned.groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("_n"), F.avg(F.col(label).cast("double")).alias("rate")
    ).where(F.col("_n") >= min_rows)
    out = _low_high(groups, "feature", "bin")
    return out.select("feature", F.col("low_value").alias("low_bin"), "low_rate", F.col("high_value").alias("high_bin"), "high_rate", "gap")


def interaction_candidates(df: DataFrame, ranked: Sequence[tuple[str, float]], label: str, min_rows: int = 30,
                           exploratory_below: int = 100, top: int = 3) -> DataFrame:
    """Correlation gain of a·b over the better single feature, for pairs of ranked features."""
    spark = df.sparkSession
    names = [n for n, _ in ranked]
    score = dict(ranked)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    if not pairs:
        return spark.createDataFrame([], "feature_a string, feature_b string, lift double, exploratory boolean")
    y = F.col(label).cast("double")
    aggs = []
    for i, (a, b) in enumerate(pairs):
        xa, xb = finite(F.col(a).cast("double")), finite(F.col(b).cast("double"))
        ok = xa.isNotNull() & xb.isNotNull() & y.isNotNull()
        prod = F.when(ok, xa * xb)
        yy = F.when(ok, y)
        aggs += [F.count(prod).alias(f"n{i}"), F.abs(pearson(prod, yy)).alias(f"r{i}")]
    row = df.agg(*aggs).collect()[0]
    out = []
    for i, (a, b) in enumerate(pairs):
        n, r = row[f"n{i}"], row[f"r{i}"]
        if n < min_rows or r is None:
            continue
        lift = r - max(score[a], score[b])
        if lift > 0:
            out.append((a, b, float(lift), n < exploratory_below))
    out.sort(key=lambda t: (-t[2], t[0], t[1]))
    return spark.createDataFrame(out[:top], "feature_a string, feature_b string, lift double, exploratory boolean")


def univariate_auc(df: DataFrame, features: Sequence[str], label: str, by: Sequence[str] = (), min_rows: int = 50) -> DataFrame:
    """Direction-free AUC of each raw feature as a score: max(auc, 1 - auc)."""
    long = to_long(df, list(by) + [label], features).where(F.col("value").isNotNull() & F.col(label).isNotNull())
    auc = grouped_auc(long, list(by) + ["feature"], score="value", label=label)
    value = F.when(F.col("rows") >= min_rows, F.greatest(F.col("auc"), 1 - F.col("auc")))
    return auc.select(*by, "feature", F.col("rows").cast("long"), value.alias("auc"))


# Ranks that one task sorts by row, about.
TASK_RANKS = 500_000


def side_by_side(ranks: DataFrame, features: Sequence[str], count: int) -> DataFrame:
    """One row for each ``_row`` with the ranks ``r`` of its features as columns ``r0``, ``r1`` and so on.

    Arrays are grouped by sorting, so all ranks that a task has lie in its memory. They are dealt over
    as many tasks as ``count``, their number, asks for before that.
    """
    tasks = max(ranks.sparkSession.sparkContext.defaultParallelism, 1 + count // TASK_RANKS) if count > TASK_RANKS else 1
    return ranks.select("_row", "feature", "r").repartition(tasks, "_row").groupBy("_row").agg(
        *[F.max(F.when(F.col("feature") == f, F.col("r"))).alias(f"r{i}") for i, f in enumerate(features)])


def spearman_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Absolute Spearman correlation for every ordered pair, on rows where both are present.

    A value is ranked once, with one running count for each other feature: that of the rows where
    the other is present too. So a value has a rank for each pair, without a copy of the rows for
    each. Means and variances of ranks follow from the counts; only their products need the rows.
    """
    feats = list(features)
    wide = df.select(*[finite(F.col(f).cast("double")).alias(f) for f in feats]).withColumn("_row", F.monotonically_increasing_id())
    present = [F.col(f).isNotNull().cast("int").alias(f"n{i}") for i, f in enumerate(feats)]
    counted = wide.select(*feats, *present).unpivot([f"n{i}" for i in range(len(feats))], feats, "feature", "value").where("value is not null")
    counts = counted.groupBy("feature", "value").agg(*[F.sum(f"n{i}").alias(f"n{i}") for i in range(len(feats))])
    below = prefix_sums(counts, ["value"], {f"b{i}": f"n{i}" for i in range(len(feats))}, groups=["feature"])
    ranks = write_sized(df.sparkSession, below.select(
        "feature", "value", F.array(*[F.col(f"n{i}") for i in range(len(feats))]).alias("n"),
        F.array(*[F.col(f"b{i}") + (F.col(f"n{i}") + 1) / 2 for i in range(len(feats))]).alias("r")), "ranks")

    squares = ranks.groupBy("feature").agg(*[F.sum(F.col("n")[i]).alias(f"n{i}") for i in range(len(feats))],
                                           *[F.sum(F.col("n")[i] * F.col("r")[i] * F.col("r")[i]).alias(f"s{i}") for i in range(len(feats))])
    of = {r["feature"]: r for r in squares.collect()}  # a row for each feature
    long = wide.unpivot(["_row"], feats, "feature", "value").where("value is not null").join(ranks.select("feature", "value", "r"), ["feature", "value"])
    rows = side_by_side(long, feats, sum(r[f"n{feats.index(f)}"] for f, r in of.items()))
    pairs = [(i, j) for i in range(len(feats)) for j in range(i + 1, len(feats))]
    products = rows.agg(F.count("*"), *[F.sum(F.col(f"r{i}")[j] * F.col(f"r{j}")[i]).alias(f"p{i}_{j}") for i, j in pairs]).first()

    found = []
    for i, j in pairs:
        rho, a, b = 0.0, of.get(feats[i]), of.get(feats[j])
        if a and b and (n := a[f"n{j}"]):
            mean = (n + 1) / 2
            spread = max(a[f"s{j}"] / n - mean**2, 0.0) * max(b[f"s{i}"] / n - mean**2, 0.0)
            # Ranks are multiples of a half, so a variance that isn't 0 is far above rounding.
            rho = abs(products[f"p{i}_{j}"] / n - mean**2) / math.sqrt(spread) if spread > 1e-9 * mean**2 else 0.0
        found += [(feats[i], feats[j], rho), (feats[j], feats[i], rho)]
    return df.sparkSession.createDataFrame(found, "feature_a string, feature_b string, rho double")


def average_linkage(features: Sequence[str], rho: dict[tuple[str, str], float], cut: float = 0.30) -> list[tuple[str, int, int]]:
    """Average-linkage clusters on distance 1 - rho, merging while the closest pair is <= cut.

    Works on the features-by-features matrix only, which is bounded by the
    number of features, not by the data.
    """
    clusters = [[f] for f in features]

    def dist(c1, c2):
        total = 0.0
        for a in c1:
            for b in c2:
                total += 1.0 - rho.get((a, b), rho.get((b, a), 0.0))
        return total / (len(c1) * len(c2))

    while len(clusters) > 1:
        best = None
        for i in range(len(clusters)):
            for j in range(i + 1, len(clusters)):
                d = dist(clusters[i], clusters[j])
                if best is None or d < best[0] - 1e-15:
                    best = (d, i, j)
        if best is None or best[0] > cut + 1e-12:
            break
        _, i, j = best
        clusters[i] = clusters[i] + clusters[j]
        del clusters[j]
    ordered = sorted(clusters, key=lambda c: min(c))
    out = []
    for cid, members in enumerate(ordered, start=1):
        for m in members:
            out.append((m, cid, len(members)))
    return sorted(out)


def cluster_features(spearman: DataFrame, features: Sequence[str], cut: float = 0.30) -> DataFrame:
    rho = {(r["feature_a"], r["feature_b"]): float(r["rho"]) for r in spearman.collect()}
    rows = average_linkage(features, rho, cut)
    return spearman.sparkSession.createDataFrame(rows, "feature string, cluster_id int, cluster_size int")


def stability_flags(df: DataFrame, features: Sequence[str], label: str, period_col: str = "period") -> DataFrame:
    auc = univariate_auc(df, features, label, by=[period_col])
    long = to_long(df, [period_col], features)
    nulls = long.groupBy(period_col, "feature").agg(F.avg(F.col("value").isNull().cast("double")).alias("_null_rate"))
    per = nulls.join(auc, [period_col, "feature"], "left")
    rng = per.groupBy("feature").agg(
        (F.max("auc") - F.min("auc")).alias("auc_range"),
        (F.max("_null_rate") - F.min("_null_rate")).alias("null_range"),
    )
    a, n = F.coalesce(F.col("auc_range"), F.lit(0.0)), F.coalesce(F.col("null_range"), F.lit(0.0))
    flag = F.when((a > 0.05) | (n > 0.10), "red").when((a > 0.025) | (n > 0.03), "yellow").otherwise("green")
    return rng.withColumn("flag", flag)


def row_overlap(df: DataFrame, compare: Sequence[str], splits: Sequence[str] = ("validation", "test")) -> DataFrame:
    """Distinct compared-value tuples that train shares with each other split (NULLs equal)."""
    spark = df.sparkSession
    train = df.where(F.col("split") == "train").select(*compare)
    rows = []
    for s in splits:
        other = df.where(F.col("split") == s).select(*compare)
        rows.append(train.intersect(other).select(F.lit(s).alias("split"), F.lit(1).alias("_one")))
    union = rows[0]
    for r in rows[1:]:
        union = union.unionByName(r)
    counts = union.groupBy("split").agg(F.count(F.lit(1)).alias("overlap"))
    every = spark.createDataFrame([(s,) for s in splits], "split string")
    out = every.join(counts, "split", "left").select("split", F.coalesce("overlap", F.lit(0)).cast("long").alias("overlap"))
    worst = F.max("overlap").over(Window.partitionBy())
    out = out.withColumn("concern", F.col("overlap") > 0)
    return out.withColumn("priority", F.when(F.col("concern"), F.lit(95) + worst).cast("long"))
