"""Shared inputs of the report jobs: cleaned snapshots, the time split and scored rows.

Every job takes the folder that holds the tables and reads them through
these functions, so the cleaning, copy removal and split rules are defined
once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabeval.operators.splits import label_splits
from tabeval.sources.snapshots import RAW_COLUMNS, clean_snapshots
from tabeval.sources.tables import read_table, run_folder

TIME_COL = "snapshot_date"
KEY = "row_id"
LABEL = "will_expand_90d"
REVENUE = "net_revenue_change_180d"

# Numeric features that are imputed, scaled and encoded.
SCALED_FEATURES = (
    "seat_count", "avg_weekly_active_users", "usage_growth_90d", "champion_engagement_score", "nps_score",
    "contract_value_t0",
)
# Numeric features that are profiled for drift, correlation and AUC screening.
PROFILED_FEATURES = SCALED_FEATURES + ("support_tickets_90d", "feature_adoption_count")
CATEGORICAL_FEATURES = ("region", "industry", "plan_tier", "segment")
BOOLEAN_FEATURES = ("has_exec_sponsor", "is_sales_touched", "multi_product", "previous_expansion")
SLICE_COLUMNS = ("region", "industry", "plan_tier", "segment", "has_exec_sponsor", "multi_product")
SEGMENT_COLUMNS = ("region", "plan_tier", "segment")


def raw_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "account_snapshots")


def clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_snapshots(raw_snapshots(spark, root))[0]


def labelled(spark: SparkSession, root: str) -> DataFrame:
    """Labelled cleaned snapshots, written once under the shared output folder and read back.

    Reports make several passes over them; each then reads the columns it needs from files instead
    of cleaning and removing copies again.
    """
    path = run_folder(spark, "labelled")
    clean(spark, root).where(F.col("is_labelled")).write.parquet(path)
    return spark.read.parquet(path)


def labelled_split(spark: SparkSession, root: str) -> DataFrame:
    """Labelled cleaned snapshots with their ``split`` in (snapshot_date, row_id) order."""
    return label_splits(labelled(spark, root), TIME_COL, KEY)


def split_keys(spark: SparkSession, root: str) -> DataFrame:
    return labelled_split(spark, root).select(KEY, "split")


def scored_rows(spark: SparkSession, root: str, task: str | None = None, eval_set: str | None = None,
                tables: Sequence[str] = ("scored_rows",)) -> DataFrame:
    """Scored rows of all ``tables`` with a (run_id, row_id) pair once and no NULL score.

    Of repeated pairs the row with the smallest ``score_id`` is the one kept,
    so the choice does not depend on partitioning; rows whose kept copy has no
    score are then dropped.
    """
    cols = ["candidate_id", "eval_set", "task", "label", "score"]
    s = reduce(DataFrame.unionByName, [read_table(spark, root, t).select("score_id", "run_id", KEY, *cols) for t in tables])
    if task is not None:
        s = s.where(F.col("task") == task)
    if eval_set is not None:
        s = s.where(F.col("eval_set") == eval_set)
    first = s.groupBy("run_id", KEY).agg(F.min_by(F.struct(*cols), "score_id").alias("_kept"))
    s = first.select("run_id", KEY, *[F.col(f"_kept.{c}").alias(c) for c in cols]).where(F.col("score").isNotNull())
    return s.select("run_id", "candidate_id", KEY, "eval_set", "task", "label", "score")


def distinct_scores(spark: SparkSession, root: str, table: str, task: str = "classification") -> DataFrame:
    """Rows of ``table`` that have a score, each (run_id, row_id) pair once: the one with the smallest ``score_id``."""
    scored = read_table(spark, root, table).where((F.col("task") == task) & F.col("score").isNotNull())
    first = scored.groupBy("run_id", KEY).agg(F.min_by(F.struct("eval_set", "label", "score"), "score_id").alias("_kept"))
    return first.select("run_id", KEY, "_kept.*")


RUN_SET = ["run_id", "eval_set"]
RAW = RAW_COLUMNS
