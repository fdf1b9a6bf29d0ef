"""Datasets come back from files as they were, and files without their target are refused."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabeval.sources.datasets import MissingColumnError, scan_dataset
from tabeval.sources.exports import FORMATS

ROWS = [(1, ' a "b", c\nd ', float("nan"), True, dt.datetime(2024, 1, 2, 3, 4, 5, 678901)), (2, "", float("-inf"), None, None), (3, None, None, False, dt.datetime(1999, 12, 31)),
        (3, "naïve 日本", 1e-300, False, dt.datetime(1999, 12, 31)), (4, "null", float("inf"), True, None)]
TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_values_survive_whatever_the_order_of_columns(spark, tmp_path, fmt):
    df = spark.createDataFrame(ROWS, "won long, note string, x double, flag boolean, at timestamp_ntz")
    path = str(tmp_path / fmt)
    df.select("at", "x", "note", "flag", "won").write.format(fmt).options(**FORMATS.get(fmt, ({}, {}))[0]).options(**({} if fmt == "parquet" else TIMES)).save(path)
    back = scan_dataset(spark, path, fmt, df.schema, "won", "at", TIMES)
    assert back.schema == df.schema and sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_a_missing_target_is_named(spark, tmp_path, fmt):
    df = spark.createDataFrame(ROWS, "won long, note string, x double, flag boolean, at timestamp_ntz")
    df.drop("won").withColumn("at", F.col("at").cast("string")).write.format(fmt).option("header", True).save(str(tmp_path / fmt))
    with pytest.raises(MissingColumnError, match="no column won"):
        scan_dataset(spark, str(tmp_path / fmt), fmt, df.schema, "won", "at")
