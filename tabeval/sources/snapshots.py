"""Snapshot ingestion, freezing, verification and as-of reads."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabeval.functions.columns import finite
from tabeval.sources.tables import ACCOUNT_SNAPSHOTS, SCHEMAS

# Columns that only describe how a row was loaded; re-sent copies differ only here.
LOAD_COLUMNS = ("row_id", "batch_id", "loaded_at")
RAW_COLUMNS = tuple(f.name for f in ACCOUNT_SNAPSHOTS.fields)
CONTENT_COLUMNS = tuple(c for c in RAW_COLUMNS if c not in LOAD_COLUMNS)
DOUBLE_COLUMNS = tuple(f.name for f in ACCOUNT_SNAPSHOTS.fields if isinstance(f.dataType, T.DoubleType))


def clean_values(raw: DataFrame) -> DataFrame:
    """Normalise region text, turn NaN and infinities into NULL, drop negative activity."""
    fixes = {c: finite(c) for c in DOUBLE_COLUMNS}
    fixes["avg_weekly_active_users"] = F.when(finite("avg_weekly_active_users") >= 0, F.col("avg_weekly_active_users"))
    fixes["region"] = F.lower(F.regexp_replace("region", r"^\s+|\s+$", ""))
    return raw.withColumns(fixes)


def drop_resent_copies(df: DataFrame, content: tuple[str, ...] = CONTENT_COLUMNS) -> DataFrame:
    """Keep one row per group of rows equal in every content column (NULLs equal).

    The kept row is the earliest loaded, ties by the smallest ``row_id``. This is
    one aggregation keyed on the content itself, so it is combined map-side and
    needs no window over a hot account.
    """
    first = F.min(F.struct("loaded_at", "row_id", "batch_id")).alias("_first")
    kept = df.groupBy(*content).agg(first)
    return kept.select(
        F.col("_first.row_id").alias("row_id"),
        *[c for c in RAW_COLUMNS if c not in LOAD_COLUMNS and c in content],
        F.col("_first.batch_id").alias("batch_id"),
        F.col("_first.loaded_at").alias("loaded_at"),
    ).select(*RAW_COLUMNS)


def clean_snapshots(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (clean, quarantine) for a raw snapshot export.

    clean: rows with a parsable snapshot date, cleaned, re-sent copies removed,
    plus ``is_labelled``. quarantine: unusable rows with a ``reason``.
    """
    cleaned = clean_values(raw.select(*RAW_COLUMNS))
    quarantine = cleaned.where(F.col("snapshot_date").isNull()).withColumn("reason", F.lit("missing_snapshot_date"))
    usable = cleaned.where(F.col("snapshot_date").isNotNull())
    clean = drop_resent_copies(usable).withColumn("is_labelled", F.col("will_expand_90d").isNotNull())
    return clean, quarantine


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot export with the fixed schema."""
    return spark.read.schema(ACCOUNT_SNAPSHOTS).parquet(path)


def ingest_snapshots(spark: SparkSession, source: str, out_dir: str) -> dict:
    """Clean a raw export and write ``clean``, ``quarantine`` and ``summary`` tables.

    Returns the paths and the counts of input rows, quarantined rows and
    removed copies.
    """
    raw = read_snapshots(spark, source)
    clean, quarantine = clean_snapshots(raw)
    clean_path = os.path.join(out_dir, "clean")
    quarantine_path = os.path.join(out_dir, "quarantine")
    clean.write.mode("errorifexists").option("compression", "zstd").parquet(clean_path)
    quarantine.write.mode("errorifexists").option("compression", "zstd").parquet(quarantine_path)
    written = spark.read.parquet(clean_path)
    counts = {
        "input_rows": raw.count(),
        "quarantined_rows": spark.read.parquet(quarantine_path).count(),
        "clean_rows": written.count(),
    }
    counts["removed_copies"] = counts["input_rows"] - counts["quarantined_rows"] - counts["clean_rows"]
    summary_path = os.path.join(out_dir, "summary")
    spark.createDataFrame([counts]).coalesce(1).write.mode("errorifexists").json(summary_path)
    return {"clean": clean_path, "quarantine": quarantine_path, "summary": summary_path, **counts}


def schema_hash(schema: T.StructType) -> str:
    """SHA-256 of ``name:type`` lines in column order, with Spark type names."""
    text = "\n".join(f"{f.name}:{f.dataType.simpleString()}" for f in schema.fields)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def freeze_batches(
    raw: DataFrame,
    out_dir: str,
    source_type: str = "parquet",
    source_name: str = "account_snapshots",
    batch_col: str = "batch_id",
    time_col: str = "loaded_at",
) -> str:
    """Freeze every load batch as zstd Parquet and write a manifest after the data.

    Data goes to ``{out_dir}/data/{batch_col}=...`` in one partitioned write;
    the manifest is computed from what was written and lands in
    ``{out_dir}/manifest``. Returns the manifest path.
    """
    spark = raw.sparkSession
    data_path = os.path.join(out_dir, "data")
    pulled_at = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    raw.write.mode("errorifexists").option("compression", "zstd").partitionBy(batch_col).parquet(data_path)
    written = spark.read.schema(raw.schema).option("basePath", data_path).parquet(data_path)
    digest = schema_hash(raw.schema)
    manifest = written.groupBy(batch_col).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.max(time_col).alias("as_of"),
    ).select(
        F.col(batch_col).alias("batch_id"),
        "row_count",
        F.lit(len(raw.columns)).cast("int").alias("column_count"),
        F.lit(digest).alias("schema_hash"),
        "as_of",
        F.format_string(f"SELECT * FROM {source_name} WHERE {batch_col} = '%s'", F.col(batch_col)).alias("source_query"),
        F.lit(source_type).alias("source_type"),
        F.lit(json.dumps([f.name for f in raw.schema.fields])).alias("columns_json"),
        F.lit(pulled_at).alias("pulled_at"),
        F.concat(F.lit(f"data/{batch_col}="), F.col(batch_col)).alias("snapshot_filename"),
    )
    manifest_path = os.path.join(out_dir, "manifest")
    manifest.write.mode("errorifexists").parquet(manifest_path)
    return manifest_path


def verify_manifests(manifests: DataFrame, snapshots: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Compare each recorded manifest with the batch it describes."""
    actual = snapshots.groupBy(F.col(batch_col).alias("batch_id")).agg(F.count(F.lit(1)).alias("actual_rows"))
    n_cols = len(snapshots.columns)
    rep = manifests.join(actual, on="batch_id", how="left").select(
        "batch_id",
        F.col("row_count").cast("long").alias("expected_rows"),
        F.coalesce("actual_rows", F.lit(0)).cast("long").alias("actual_rows"),
        (F.col("column_count") == F.lit(n_cols)).alias("columns_match"),
    )
    rep = rep.withColumn("rows_match", F.col("expected_rows") == F.col("actual_rows"))
    rep = rep.withColumn("verified", F.col("rows_match") & F.col("columns_match"))
    return rep.select("batch_id", "expected_rows", "actual_rows", "rows_match", "columns_match", "verified")


class SnapshotVerificationError(RuntimeError):
    """Raised when one or more frozen batches no longer match their manifest."""


def require_verified(report: DataFrame) -> None:
    """Fail naming the batches that do not verify."""
    names = [r[0] for r in report.where(~F.col("verified")).select("batch_id").orderBy("batch_id").collect()]
    if names:
        raise SnapshotVerificationError(f"{len(names)} batches do not verify: {', '.join(names)}")


def as_of_view(df: DataFrame, as_of: dt.datetime | str, time_col: str = "loaded_at") -> DataFrame:
    """Rows loaded at or before ``as_of``; the instant is kept on every row.

    The predicate is a plain comparison on a column, so it reaches the Parquet
    scan as a pushed filter.
    """
    instant = as_of.isoformat(sep=" ") if isinstance(as_of, dt.datetime) else str(as_of)
    dtype = dict((f.name, f.dataType) for f in df.schema.fields)[time_col]
    lit = F.lit(instant).cast(dtype)
    return df.where(F.col(time_col) <= lit).withColumn("as_of", lit)


__all__ = [
    "SCHEMAS", "clean_snapshots", "clean_values", "drop_resent_copies", "ingest_snapshots", "freeze_batches",
    "verify_manifests", "require_verified", "as_of_view", "schema_hash",
]
