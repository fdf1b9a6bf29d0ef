"""Load a dataset from CSV, JSON or Parquet files with declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabeval.sources.exports import FORMATS


class MissingColumnError(ValueError):
    """Files lack a column that a dataset can't do without."""


def _names(spark: SparkSession, path: str, fmt: str, wanted: list[str]) -> list[str]:
    """The columns in the files, in their order; of JSON files, those of ``wanted`` that any record has."""
    if fmt == "json":
        keys = spark.read.text(path).select(F.json_object_keys("value").alias("k"))
        # Each search ends at the first record that has the column.
        return [c for c in wanted if keys.where(F.array_contains("k", c)).limit(1).count()]
    if fmt == "csv":
        return spark.read.options(**FORMATS["csv"][1]).csv(path).columns
    return spark.read.parquet(path).columns


def scan_dataset(spark: SparkSession, path: str, fmt: str, schema: T.StructType, target: str, time_col: str,
                 options: dict | None = None) -> DataFrame:
    """The columns of ``schema`` with its types, whatever their order in the files; null where the files lack one.

    ``fmt`` is csv (with a header; all files in one order), json (one record a line) or parquet. Fails and names the
    column if the files lack the target or the time column. In CSV files nothing at all means null and "" an empty
    text. ``options`` go to Spark's reader.
    """
    if fmt not in ("csv", "json", "parquet"):
        raise ValueError(f"{fmt!r} is none of csv, json and parquet")
    found = _names(spark, path, fmt, [target, time_col] if fmt == "json" else [])
    missing = [c for c in (target, time_col) if c not in found]
    if missing:
        raise MissingColumnError(f"{path} has no column {' and no column '.join(missing)}")
    types = {f.name: f.dataType for f in schema.fields}
    if fmt == "csv":  # its columns are told apart by their place alone
        read = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in found])
    else:
        read = schema
    rows = spark.read.schema(read).format(fmt).options(**FORMATS.get(fmt, ({}, {}))[1]).options(**(options or {})).load(path)
    return rows.select(*[F.col(f"`{c}`") if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in types.items()])
