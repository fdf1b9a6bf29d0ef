"""Transforms fitted on the train split and applied unchanged to every split.

All work in long form: one row per (key, feature). Fitted statistics are a
table with one row per feature (or per feature and category), which is tiny
and is broadcast back to the rows; no statistic ever depends on validation or
test rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabeval.functions.columns import finite
from tabeval.functions.kernels import exact_quantiles, prefix_sums


def to_long(df: DataFrame, ids: Sequence[str], features: Sequence[str], value_type: str = "double",
            name: str = "feature", value: str = "value") -> DataFrame:
    """Unpivot ``features`` to (ids..., feature, value); doubles lose NaN and infinities."""
    cols = {f: (finite(F.col(f).cast("double")) if value_type == "double" else F.col(f).cast(value_type)) for f in features}
    wide = df.select(*ids, *[c.alias(f) for f, c in cols.items()])
    return wide.unpivot(list(ids), list(features), name, value)


def _train(long: DataFrame, split_col: str) -> DataFrame:
    return long.where(F.col(split_col) == "train")


def train_medians(long: DataFrame, split_col: str = "split") -> DataFrame:
    """(feature, median, train_has_null) over non-null train values, interpolated."""
    train = _train(long, split_col)
    med = exact_quantiles(train, "value", [0.5], groups=["feature"], name="median").withColumnRenamed("median_0", "median")
    gaps = train.groupBy("feature").agg(F.max(F.col("value").isNull().cast("int")).alias("_gap"))
    return gaps.join(med, "feature", "left").select("feature", "median", (F.col("_gap") == 1).alias("train_has_null"))


def impute_median(long: DataFrame, split_col: str = "split", add_indicator: bool = True) -> DataFrame:
    """Fill NULL values with the train median; ``was_missing`` only for features with train gaps."""
    stats = train_medians(long, split_col)
    out = long.join(F.broadcast(stats), "feature", "left")
    filled = F.coalesce(F.col("value"), F.col("median"))
    flag = F.when(F.col("train_has_null"), F.col("value").isNull().cast("int")) if add_indicator else F.lit(None).cast("int")
    return out.withColumn("was_missing", flag).withColumn("value", filled).drop("median", "train_has_null")


def train_modes(long: DataFrame, split_col: str = "split") -> DataFrame:
    """(feature, mode): most frequent non-null train value, smallest value on ties."""
    counts = _train(long, split_col).where(F.col("value").isNotNull()).groupBy("feature", "value").count()
    w = Window.partitionBy("feature").orderBy(F.col("count").desc(), F.col("value"))
    return counts.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("feature", F.col("value").alias("mode"))


def impute_mode(long: DataFrame, split_col: str = "split") -> DataFrame:
    stats = train_modes(long, split_col)
    return long.join(F.broadcast(stats), "feature", "left").withColumn("value", F.coalesce("value", "mode")).drop("mode")


def standardize(long: DataFrame, split_col: str = "split") -> DataFrame:
    """Add ``z`` = (value - train mean) / train population std (1 when the std is 0)."""
    stats = _train(long, split_col).groupBy("feature").agg(
        F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_std")
    )
    out = long.join(F.broadcast(stats), "feature", "left")
    scale = F.when((F.col("_std") == 0) | F.col("_std").isNull(), F.lit(1.0)).otherwise(F.col("_std"))
    return out.withColumn("z", (F.col("value") - F.col("_mean")) / scale).drop("_mean", "_std")


def vocabulary(long: DataFrame, split_col: str = "split") -> DataFrame:
    """(feature, category, code): distinct non-null train values by code point, coded 0..k-1."""
    cats = _train(long, split_col).where(F.col("value").isNotNull()).select("feature", F.col("value").alias("category")).distinct()
    w = Window.partitionBy("feature").orderBy(F.col("category").cast("binary"))
    return cats.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def one_hot(long: DataFrame, key: str, split_col: str = "split") -> DataFrame:
    """One row per (key, feature, category) of the train vocabulary; unseen values are all 0."""
    vocab = vocabulary(long, split_col).select("feature", "category")
    out = long.join(F.broadcast(vocab), "feature", "inner")
    ind = F.coalesce((F.col("value") == F.col("category")).cast("int"), F.lit(0))
    return out.select(key, split_col, "feature", "category", ind.alias("indicator"))


def ordinal_encode(long: DataFrame, split_col: str = "split") -> DataFrame:
    """``code`` from the sorted train vocabulary; NULL or unseen is -1."""
    vocab = vocabulary(long, split_col).withColumnRenamed("category", "value")
    return long.join(vocab, ["feature", "value"], "left").withColumn("code", F.coalesce("code", F.lit(-1)).cast("int"))


def target_encode(long: DataFrame, label: str, split_col: str = "split") -> DataFrame:
    """``encoded`` = train label mean of the row's category (NULL is a category); unseen gets the train mean."""
    train = _train(long, split_col)
    means = train.groupBy("feature", "value").agg(F.avg(label).alias("_m"))
    overall = train.groupBy("feature").agg(F.avg(label).alias("_g"))
    out = long.join(means, (long["feature"] == means["feature"]) & long["value"].eqNullSafe(means["value"]), "left")
    out = out.drop(means["feature"]).drop(means["value"])
    out = out.join(F.broadcast(overall), "feature", "left")
    return out.withColumn("encoded", F.coalesce("_m", "_g")).drop("_m", "_g")


def ecdf_rank(long: DataFrame, split_col: str = "split") -> DataFrame:
    """``rank`` = share of non-null train values strictly below the value (as-of lookup)."""
    values = long.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        F.sum((F.col(split_col) == "train").cast("long")).alias("_train")
    )
    cum = prefix_sums(values, ["value"], {"_below": "_train"}, groups=["feature"])
    totals = values.groupBy("feature").agg(F.sum("_train").alias("_n"))
    ranks = cum.join(F.broadcast(totals), "feature").select(
        "feature", "value", F.try_divide(F.col("_below").cast("double"), F.col("_n").cast("double")).alias("rank")
    )
    return long.join(ranks, ["feature", "value"], "left")


def polynomial_terms(wide: DataFrame, features: Sequence[str]) -> dict[str, F.Column]:
    """Degree-one and degree-two terms, named 'a' and 'a*b' for a <= b in feature order."""
    terms = {f: F.col(f) for f in features}
    for i, a in enumerate(features):
        for b in features[i:]:
            terms[f"{a}*{b}"] = F.col(a) * F.col(b)
    return terms
