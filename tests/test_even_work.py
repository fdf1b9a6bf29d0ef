"""Large inputs are worked on by many tasks, whatever they are grouped by."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabeval.functions.kernels import prefix_sums
from tabeval.operators import models, transforms
from tabeval.sources.tables import write_sized


@pytest.fixture
def no_estimates(spark):
    """Spark can't tell by itself that a table is small, as with large inputs."""
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "31"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def largest_share(df) -> float:
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def long_rows(spark, value):
    rows = spark.range(4000, numPartitions=8).withColumn("split", F.when(F.col("id") % 3 == 0, "test").otherwise("train"))
    return rows.select("id", "split", F.lit("only").alias("feature"), value.alias("value"))


def test_written_tables_of_some_megabytes_are_read_by_several_tasks(spark):
    large = write_sized(spark, spark.range(800_000, numPartitions=8).select(F.rand(1).alias("x")), "large")
    small = write_sized(spark, spark.range(800, numPartitions=8).select(F.rand(1).alias("x")), "small")
    assert large.rdd.getNumPartitions() > 1 == small.rdd.getNumPartitions()


def test_rows_that_take_little_room_in_files_are_read_by_several_tasks(spark):
    assert largest_share(write_sized(spark, spark.range(2_000_000, numPartitions=1).select(F.lit(1.0).alias("x")), "alike")) < 0.3


def test_numbers_of_one_feature_are_filled_in_many_tasks(spark, no_estimates):
    assert largest_share(transforms.impute_median(long_rows(spark, F.nullif(F.col("id") % 50, F.lit(7)).cast("double")))) < 0.3


def test_numbers_of_one_feature_are_scaled_in_many_tasks(spark, no_estimates):
    assert largest_share(transforms.standardize(long_rows(spark, F.col("id").cast("double")))) < 0.3


def test_categories_of_one_feature_are_encoded_in_many_tasks(spark, no_estimates):
    assert largest_share(transforms.one_hot(long_rows(spark, (F.col("id") % 5).cast("string")), "id")) < 0.3


def test_running_sums_leave_rows_where_they_were_written(spark, no_estimates):
    plan = prefix_sums(spark.range(1000), ["id"], {"s": F.lit(1)})._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan


def test_random_features_approximate_the_kernel_in_one_vector(spark):
    x = np.random.default_rng(4).normal(size=(20, 2))
    df = spark.createDataFrame(x.tolist(), "a double, b double")
    found = np.array([r["features"].toArray() for r in models.random_fourier_features(df, ["a", "b"], n_components=20_000, gamma=0.5).collect()])
    exact = np.exp(-0.5 * ((x[:, None] - x[None]) ** 2).sum(-1))
    assert np.abs(found @ found.T - exact).max() < 0.05
