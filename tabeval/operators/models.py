"""Candidate models on MLlib, and the closed-form baselines.

Preprocessing is fitted on train only: medians, means and standard
deviations of numeric features and the sorted category vocabularies are small
(one value per feature or category), so they come back to the driver as
fitted parameters, exactly as an MLlib ``Model`` holds them, and are applied
as plain column expressions with no shuffle. Linear models and naive Bayes are
MLlib's; trees and networks are grown and trained in ``trees`` and ``networks``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from itertools import islice
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabeval.functions.columns import finite
from tabeval.functions.kernels import exact_quantiles, grouped_auc, scalar_row
from tabeval.operators.networks import NetworkModel, class_probabilities, matrix_blocks, training_epochs
from tabeval.operators.transforms import to_long
from tabeval.operators.trees import BoostedModel, ForestModel, fit_boosted, fit_forest

T = TypeVar("T")


@dataclass
class Preprocessor:
    """Train-fitted statistics: numeric median imputation + scaling, categorical mode + one-hot."""

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)
    modes: dict[str, str] = field(default_factory=dict)
    vocab: dict[str, list[str]] = field(default_factory=dict)
    scale: bool = True

    def columns(self) -> dict[str, Column]:
        out = {}
        for c in self.numeric:
            x = F.coalesce(finite(F.col(c).cast("double")), F.lit(self.medians.get(c)))
            if self.scale:
                s = self.stds.get(c) or 1.0
                x = (x - F.lit(self.means.get(c, 0.0))) / F.lit(s)
            out[f"num__{c}"] = x
        for c in self.categorical:
            v = F.coalesce(F.col(c).cast("string"), F.lit(self.modes.get(c)))
            for k in self.vocab.get(c, []):
                out[f"cat__{c}__{k}"] = F.coalesce((v == F.lit(k)).cast("double"), F.lit(0.0))
        return out

    def tree_columns(self) -> dict[str, Column]:
        """Imputed features for trees: numbers as they are, a category as its place in the vocabulary, -1 if train has none such."""
        out = {c: F.coalesce(finite(F.col(c).cast("double")), F.lit(self.medians.get(c))) for c in self.numeric}
        for c in self.categorical:
            seen = F.array(*map(F.lit, self.vocab.get(c, []))).cast("array<string>")
            out[c] = (F.array_position(seen, F.coalesce(F.col(c).cast("string"), F.lit(self.modes.get(c)))) - 1).cast("double")
            out[c] = F.coalesce(out[c], F.lit(-1.0))
        return out

    @property
    def output_columns(self) -> list[str]:
        return list(self.columns())


def fit_preprocessor(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], split_col: str = "split",
                     fit_split: str = "train", scale: bool = True) -> Preprocessor:
    train = df.where(F.col(split_col) == fit_split)
    prep = Preprocessor(list(numeric), list(categorical), scale=scale)
    if numeric:
        long = to_long(train, [], numeric)
        med = exact_quantiles(long, "value", [0.5], groups=["feature"]).collect()
        prep.medians = dict.fromkeys(numeric, 0.0) | {r["feature"]: r["q_0"] for r in med}  # 0 where train has no value at all
        imputed = {c: F.coalesce(finite(F.col(c).cast("double")), F.lit(prep.medians.get(c))) for c in numeric}
        stats = scalar_row(train, **{f"m{i}": F.avg(e) for i, e in enumerate(imputed.values())},
                           **{f"s{i}": F.stddev_pop(e) for i, e in enumerate(imputed.values())})
        for i, c in enumerate(numeric):
            prep.means[c] = stats[f"m{i}"] or 0.0
            s = stats[f"s{i}"]
            prep.stds[c] = s if s and s > 0 and not math.isnan(s) else 1.0
    if categorical:
        # One table of (feature, value, count) gives both the mode (most frequent, smallest on
        # ties) and the sorted vocabulary; it has one row per train category.
        long = to_long(train, [], categorical, value_type="string")
        counts = long.where(F.col("value").isNotNull()).groupBy("feature", "value").count().collect()
        by_feature: dict[str, list[tuple[str, int]]] = {}
        for r in counts:
            by_feature.setdefault(r["feature"], []).append((r["value"], r["count"]))
        for c in categorical:
            seen = by_feature.get(c, [])
            prep.modes[c] = min(seen, key=lambda vc: (-vc[1], vc[0].encode("utf-8")))[0] if seen else None
            prep.vocab[c] = sorted((v for v, _ in seen), key=lambda v: v.encode("utf-8"))
    return prep


def with_features(df: DataFrame, prep: Preprocessor, out: str = "features") -> DataFrame:
    cols = prep.columns()
    wide = df.withColumns(cols)
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(wide)


def with_tree_features(df: DataFrame, prep: Preprocessor, booleans: Sequence[str] = (), out: str = "features") -> DataFrame:
    """Add a vector for tree models, whose columns know which features are categories.

    A split then separates two sets of categories at once, which takes many splits on indicators.
    Categories that train doesn't have share a number of their own.
    """
    columns = prep.tree_columns() | {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in booleans}
    inputs = []
    for name, column in columns.items():
        if name in prep.vocab:
            size = len(prep.vocab[name])
            kind = {"ml_attr": {"type": "nominal", "name": name, "num_vals": size + 1}}
            column = F.when(column < 0, F.lit(float(size))).otherwise(column).alias(f"tree__{name}", metadata=kind)
        inputs.append(column.alias(f"tree__{name}") if name not in prep.vocab else column)
    wide = df.select("*", *inputs)
    assembled = VectorAssembler(inputCols=[f"tree__{c}" for c in columns], outputCol=out, handleInvalid="keep").transform(wide)
    return assembled.drop(*(f"tree__{c}" for c in columns))


def positive_probability(df: DataFrame, col: str = "probability", name: str = "probability") -> DataFrame:
    return df.withColumn(name, vector_to_array(F.col(col))[1])


def fit_logistic(df: DataFrame, label: str, C: float = 1.0, balanced: bool = False, split_col: str = "split",
                 features: str = "features", max_iter: int = 200):
    """L2 logistic regression matching a penalty of ||w||² / (2C) on the summed log loss."""
    train = df.where(F.col(split_col) == "train")
    n = train.count()
    lr = LogisticRegression(featuresCol=features, labelCol=label, regParam=1.0 / (C * max(n, 1)), elasticNetParam=0.0,
                            standardization=False, maxIter=max_iter, tol=1e-9, family="binomial")
    if balanced:
        counts = {r[0]: r[1] for r in train.groupBy(label).count().collect()}
        wpos = n / (2.0 * max(counts.get(1, 0), 1))
        wneg = n / (2.0 * max(counts.get(0, 0), 1))
        df = df.withColumn("_cw", F.when(F.col(label) == 1, wpos).otherwise(wneg))
        train = df.where(F.col(split_col) == "train")
        lr.setWeightCol("_cw")
    return lr.fit(train.withColumn(label, F.col(label).cast("double")))


def fit_ridge(df: DataFrame, label: str, alpha: float = 2.0, split_col: str = "split", features: str = "features",
              weight: str | None = None):
    """Ridge regression with an unpenalised intercept: ||y - Xw||² + alpha ||w||².

    MLlib scales the penalty by the label's standard deviation, so regParam is
    alpha · std(y) / n on the train rows.
    """
    train = df.where((F.col(split_col) == "train") & F.col(label).isNotNull())
    stats = scalar_row(train, n=F.count(F.lit(1)), s=F.stddev_pop(label))
    n, s = stats["n"], stats["s"] or 1.0
    lr = LinearRegression(featuresCol=features, labelCol=label, regParam=alpha * s / max(n, 1), elasticNetParam=0.0,
                          standardization=False, solver="normal", fitIntercept=True)
    if weight:
        lr.setWeightCol(weight)
    return lr.fit(train)


def fit_gbt_classifier(df: DataFrame, label: str, split_col: str = "split", features: str = "features", max_iter: int = 60,
                       max_depth: int = 3, step: float = 0.1, subsample: float = 0.8, seed: int = 7) -> BoostedModel:
    """Boosted trees for a 0/1 label, fitted on train; ``best_prefix`` tells how many of them to keep."""
    return fit_boosted(df.where(F.col(split_col) == "train"), label, features, True, max_iter, max_depth, step, subsample, seed)


def with_prefix_scores(df: DataFrame, model: BoostedModel, out: str = "prefix_scores") -> DataFrame:
    """Add the probabilities that the first tree of a boosted ensemble gives, the first two, and so on, in one pass."""
    return df.withColumn(out, model.scores(every=True))


def best_prefix(scored: DataFrame, label: str, scores: str = "prefix_scores", buckets: int = 1000) -> tuple[int, float | None]:
    """How many trees give the best AUC on ``scored``, the fewest on ties, and that AUC; None with one class.

    Counts by bucket of the probability bound the AUC of every prefix. Only those whose bounds reach
    the best lower bound are then ranked row by row.
    """
    long = scored.select(F.col(label).cast("double").alias("label"), F.posexplode(scores).alias("trees", "score"))
    counts = (long.groupBy("trees", F.floor(F.col("score") * buckets).alias("bucket"))
              .agg(F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg")).toPandas())  # at most buckets x trees rows
    low, high = {}, {}
    for trees, of in counts.sort_values("bucket").groupby("trees"):
        pairs = of["pos"].sum() * of["neg"].sum()
        if not pairs:
            return len(low) + 1, None
        low[trees] = (of["pos"] * (of["neg"].cumsum() - of["neg"])).sum() / pairs
        high[trees] = low[trees] + (of["pos"] * of["neg"]).sum() / pairs
    close = [trees for trees, auc in high.items() if auc >= max(low.values())]
    aucs = grouped_auc(long.where(F.col("trees").isin(close)), ["trees"]).select("trees", "auc").collect()
    trees, auc = max(((r["trees"], r["auc"]) for r in aucs), key=lambda found: (found[1], -found[0]))
    return trees + 1, auc


def fit_gbt_regressor(df: DataFrame, label: str, split_col: str = "split", features: str = "features", weight: str | None = None,
                      max_iter: int = 60, max_depth: int = 3, step: float = 0.1, subsample: float = 0.8, seed: int = 7) -> BoostedModel:
    train = df.where((F.col(split_col) == "train") & F.col(label).isNotNull())
    return fit_boosted(train, label, features, False, max_iter, max_depth, step, subsample, seed, weight=weight)


def fit_tweedie(df: DataFrame, label: str, power: float = 1.5, split_col: str = "split", features: str = "features",
                penalty: float = 1e-4, steps: int = 40) -> Column:
    """Linear regression on a log link with Tweedie loss of a ``power`` between 1 and 2; returns the predicting column.

    The loss is convex, so Newton steps that are halved when it rises find its minimum, also where the
    reweighted least squares of MLlib's generalized linear regression diverge on many zeros.
    Each step is one pass over the train rows.
    """
    rows = df.where((F.col(split_col) == "train") & F.col(label).isNotNull()).select(
        F.col(label).cast("double").alias("y"), F.concat(vector_to_array(features), F.array(F.lit(1.0))).alias("x"))
    width, mean, n = rows.agg(F.max(F.size("x")), F.avg("y"), F.count("*")).first()
    ridge = np.append(np.full(width - 1, penalty), 0.0)

    def sums(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Mean loss, gradient and curvature at ``weights``."""
        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(1 + width + width * width)
            for batch in batches:
                x, y = np.array(batch["x"].tolist()).reshape(-1, width), batch["y"].to_numpy()
                eta = np.clip(x @ weights, -100, 100)
                up, down = np.exp((2 - power) * eta), y * np.exp((1 - power) * eta)
                bend = (2 - power) * up + (power - 1) * down
                total += np.concatenate([[np.sum(up / (2 - power) + down / (power - 1))], x.T @ (up - down), ((x * bend[:, None]).T @ x).ravel()])
            yield pd.DataFrame({"at": np.arange(len(total)), "value": total})

        found = rows.mapInPandas(partial, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
        total = found.sort_values("at")["value"].to_numpy() / n
        return (total[0] + ridge @ weights**2 / 2, total[1:1 + width] + ridge * weights,
                total[1 + width:].reshape(width, width) + np.diag(ridge))

    weights = np.append(np.zeros(width - 1), math.log(max(mean, 1e-9)))
    loss, slope, curve = sums(weights)
    step = np.linalg.lstsq(curve, -slope, rcond=None)[0]
    for _ in range(steps):
        tried = sums(weights + step)
        if tried[0] > loss:
            step = step / 2
            continue
        weights, gain = weights + step, loss - tried[0]
        loss, slope, curve = tried
        if gain < 1e-9 * abs(loss):
            break
        step = np.linalg.lstsq(curve, -slope, rcond=None)[0]
    products = F.zip_with(vector_to_array(features), F.lit(weights[:-1].tolist()), lambda x, w: x * w)
    return F.exp(F.aggregate(products, F.lit(float(weights[-1])), lambda total, x: total + x))


def fit_random_forest(df: DataFrame, label: str, split_col: str = "split", features: str = "features", trees: int = 260,
                      min_leaf: int = 5, feature_share: float = 0.8, max_depth: int = 8, seed: int = 7) -> ForestModel:
    train = df.where((F.col(split_col) == "train") & F.col(label).isNotNull())
    return fit_forest(train, label, features, trees, max_depth, min_leaf, feature_share, seed)


def fit_gaussian_nb(df: DataFrame, label: str, split_col: str = "split", features: str = "features"):
    train = df.where(F.col(split_col) == "train").withColumn(label, F.col(label).cast("double"))
    return NaiveBayes(featuresCol=features, labelCol=label, modelType="gaussian").fit(train)


def run_concurrently(fits: Sequence[Callable[[], T]], workers: int = 8) -> list[T]:
    """Run independent fits as concurrent Spark jobs and return their results in order.

    Small fits spend most of their time in per-iteration job overhead; running
    folds, grid points or architectures side by side keeps the cluster busy,
    as ``CrossValidator(parallelism=...)`` does. Results do not depend on the
    order in which jobs finish.
    """
    if min(workers, len(fits)) <= 1:
        return [f() for f in fits]
    with ThreadPoolExecutor(max_workers=min(workers, len(fits))) as pool:
        return list(pool.map(lambda f: f(), fits))


def fits_at_once(df: DataFrame) -> int:
    """How many fits on ``df`` it takes to keep all cores busy. Each holds a copy of its rows, so more would only take room."""
    return max(1, df.sparkSession.sparkContext.defaultParallelism // max(1, df.rdd.getNumPartitions()))


def fold_of(key: Column, folds: int, seed: int = 3) -> Column:
    """Deterministic fold number from a hash of the key."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(folds)).cast("int")


def fit_calibrated_svm(df: DataFrame, label: str, key: str, folds: int = 5, split_col: str = "split",
                       features: str = "features", reg: float = 0.01) -> DataFrame:
    """Linear SVM with sigmoid (Platt) calibration per held-out fold; fold probabilities are averaged.

    For each fold, an SVM is fitted on the other train folds, a one-feature
    logistic regression maps its margin on the held-out fold to a probability,
    and the pair scores every row. Returns (key, split, probability).
    """
    data = df.withColumn("_fold", fold_of(F.col(key), folds)).withColumn(label, F.col(label).cast("double"))
    train = data.where(F.col(split_col) == "train")

    def fit_fold(k: int):
        fit_part = train.where(F.col("_fold") != k)
        held = train.where(F.col("_fold") == k)
        svm = LinearSVC(featuresCol=features, labelCol=label, regParam=reg, maxIter=50, tol=1e-5).fit(fit_part)
        held_m = svm.transform(held).withColumn("_m", vector_to_array("rawPrediction")[1]).drop("rawPrediction", "prediction")
        held_m = VectorAssembler(inputCols=["_m"], outputCol="_mv").transform(held_m)
        platt = LogisticRegression(featuresCol="_mv", labelCol=label, regParam=0.0, maxIter=50).fit(held_m)
        return svm, float(platt.coefficients[0]), float(platt.intercept)

    scored = data.select(key, split_col, features)
    for k, (svm, a, c) in enumerate(run_concurrently([lambda k=k: fit_fold(k) for k in range(folds)], fits_at_once(df))):
        # Every fold model scores the same rows in one narrow projection: no join between folds.
        svm.setRawPredictionCol(f"_r{k}").setPredictionCol(f"_y{k}")
        margin = vector_to_array(F.col(f"_r{k}"))[1]
        scored = svm.transform(scored).withColumn(f"_p{k}", 1.0 / (1.0 + F.exp(-(F.lit(a) * margin + F.lit(c)))))
        scored = scored.drop(f"_r{k}", f"_y{k}")
    avg = sum((F.col(f"_p{k}") for k in range(folds)), F.lit(0.0)) / folds
    return scored.select(key, split_col, avg.alias("probability"))


def random_fourier_features(df: DataFrame, columns: Sequence[str], n_components: int = 100, gamma: float | None = None,
                            seed: int = 11, out: str = "features") -> DataFrame:
    """Add a vector of random Fourier features approximating an RBF kernel (Rahimi and Recht, 2007).

    ``gamma`` defaults to 1 / (d · mean variance) of the (already scaled)
    inputs, so with standardized inputs it is 1 / d. Projection weights are
    drawn on the driver: d × n_components numbers, independent of the data.
    The vector takes far more room than its inputs, so it is better computed again than written.
    """
    d = len(columns)
    g = gamma if gamma is not None else 1.0 / max(d, 1)
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * g), size=(d, n_components))
    b = rng.uniform(0.0, 2.0 * math.pi, size=n_components)

    @F.pandas_udf("array<double>")
    def project(*inputs: pd.Series) -> pd.Series:
        return pd.Series(list(math.sqrt(2.0 / n_components) * np.cos(np.column_stack(inputs) @ w + b)))

    return df.withColumn(out, array_to_vector(project(*[F.col(f"`{c}`") for c in columns])))


def fit_mlp(df: DataFrame, label: str, hidden: Sequence[int], n_inputs: int, split_col: str = "split", features: str = "features",
            epochs: int = 120, block: int = 10, patience: int = 12, seed: int = 5) -> tuple[NetworkModel, float, int]:
    """Multilayer perceptron that keeps the weights of the epoch with the best validation AUC.

    Validation rows are scored once for every ``block`` of epochs, with the weights of each. Training stops after ``patience`` epochs without improvement.
    Returns the model, its AUC and the number of epochs.
    """
    layers = [n_inputs, *hidden, 2]
    rows = matrix_blocks(df.where(F.col(split_col) == "train"), features, label)
    held = df.where(F.col(split_col) == "validation")
    training = training_epochs(rows, layers, seed)
    best, best_auc, at, done = None, -1.0, 0, 0
    while done < epochs and done - at < patience:
        weights = list(islice(training, min(block, epochs - done)))
        epoch, auc = best_prefix(held.select(label, class_probabilities(layers, weights, features).alias("prefix_scores")), label)
        if best is None or (auc is not None and auc > best_auc + 1e-12):
            best, best_auc, at = NetworkModel(layers, weights[epoch - 1], features), -1.0 if auc is None else auc, done + epoch
        done += len(weights)
    rows.unpersist()
    return best, best_auc, done


__all__ = [
    "Preprocessor", "fit_preprocessor", "with_features", "positive_probability", "fit_logistic", "fit_ridge",
    "fit_gbt_classifier", "fit_gbt_regressor", "fit_tweedie", "fit_random_forest", "fit_gaussian_nb", "fit_calibrated_svm",
    "random_fourier_features", "fit_mlp", "fold_of", "run_concurrently", "Pipeline",
]
