"""Explicit schemas of the tables the library reads, and a typed reader."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D, _B, _I = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.IntegerType()
_NTZ, _TS = T.TimestampNTZType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ACCOUNT_SNAPSHOTS = _schema(
    ("row_id", _L), ("account_id", _S), ("batch_id", _S), ("snapshot_date", _NTZ), ("loaded_at", _NTZ),
    ("account_age_days", _L), ("seat_count", _L), ("avg_weekly_active_users", _D), ("usage_growth_90d", _D),
    ("feature_adoption_count", _L), ("champion_engagement_score", _D), ("support_tickets_90d", _L),
    ("nps_score", _D), ("contract_value_t0", _D), ("renewal_window_days", _L),
    ("previous_revenue_change_365d", _D), ("marketing_touchpoints_90d", _L), ("webinar_attendance_90d", _L),
    ("region", _S), ("industry", _S), ("plan_tier", _S), ("segment", _S), ("has_exec_sponsor", _B),
    ("is_sales_touched", _B), ("multi_product", _B), ("previous_expansion", _B), ("health_score", _D),
    ("account_notes", _S), ("will_expand_90d", _L), ("net_revenue_change_180d", _D),
)

SNAPSHOT_MANIFESTS = _schema(
    ("batch_id", _S), ("manifest_version", _I), ("source_type", _S), ("driver", _S), ("query", _S),
    ("as_of", _S), ("row_count", _L), ("column_count", _I), ("columns", T.ArrayType(_S)),
    ("schema_hash", _S), ("sample_seed", _L), ("snapshot_filename", _S), ("pulled_at", _S),
)

SCORED_ROWS = _schema(
    ("score_id", _L), ("run_id", _S), ("candidate_id", _S), ("row_id", _L), ("eval_set", _S), ("task", _S),
    ("label", _D), ("score", _D), ("scored_at", _TS),
)

CANDIDATE_RESULTS = _schema(
    ("experiment_id", _S), ("seq", _L), ("candidate_id", _S), ("model_family", _S), ("feature_set", _S),
    ("objective_metric", _S), ("objective_score", _D), ("split_strategy", _S), ("status", _S), ("notes", _S),
    ("metrics", T.MapType(_S, T.MapType(_S, _D))), ("hyperparameters", _S),
    ("selected_features", T.ArrayType(_S)), ("recorded_at", _TS),
)

FROZEN_CANDIDATES = _schema(
    ("experiment_id", _S), ("candidate_id", _S), ("frozen_at", _TS), ("holdout_read_at", _TS), ("frozen_by", _S),
)

_STATE = T.StructType([
    T.StructField("journal_hash", _S), T.StructField("sources_hash", _S), T.StructField("results_hash", _S),
    T.StructField("candidate_ids", T.ArrayType(_S)), T.StructField("results_by_id", T.MapType(_S, _S)),
])
_ATTEMPT = T.StructType([
    T.StructField("attempt", _I), T.StructField("returncode", _I), T.StructField("failure_reason", _S),
])

RESEARCH_CYCLES = _schema(
    ("experiment_id", _S), ("cycle_id", _S), ("started_at", _TS), ("completed_at", _TS),
    ("completion_marker", _S), ("attempts", T.ArrayType(_ATTEMPT)), ("before_snapshot", _STATE),
    ("after_snapshot", _STATE),
)

CYCLE_SCORECARDS = _schema(
    ("experiment_id", _S), ("cycle_id", _S), ("overall", _I), ("grade", _S),
    ("criteria", T.ArrayType(T.StructType([
        T.StructField("name", _S), T.StructField("score", _D), T.StructField("note", _S)]))),
    ("signals", T.ArrayType(_S)),
)

AGENT_LOG_LINES = _schema(
    ("experiment_id", _S), ("cycle_id", _S), ("attempt", _I), ("line_no", _L), ("line", _S),
)

EXPERIMENT_DOCS = _schema(("experiment_id", _S), ("kind", _S), ("text", _S))

BENCH_RUNS = _schema(
    ("run_id", _L), ("runner", _S), ("experiment_id", _S), ("started_at", _TS), ("elapsed_seconds", _D),
    ("exit_code", _I), ("error", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "account_snapshots": ACCOUNT_SNAPSHOTS,
    "snapshot_manifests": SNAPSHOT_MANIFESTS,
    "scored_rows": SCORED_ROWS,
    "candidate_results": CANDIDATE_RESULTS,
    "frozen_candidates": FROZEN_CANDIDATES,
    "research_cycles": RESEARCH_CYCLES,
    "cycle_scorecards": CYCLE_SCORECARDS,
    "agent_log_lines": AGENT_LOG_LINES,
    "experiment_docs": EXPERIMENT_DOCS,
    "bench_runs": BENCH_RUNS,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``, with the declared schema when there is one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def output_root(spark: SparkSession) -> str:
    """Shared folder for written tables: the session's checkpoint directory.

    On a cluster this must be a shared file system named by
    ``spark.checkpoint.dir``. Only a local session without one gets a fresh
    folder under the system temporary directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for written tables")
        import tempfile

        root = tempfile.mkdtemp(prefix="tabeval-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the output root."""
    return os.path.join(output_root(spark), job, uuid.uuid4().hex)


# Bytes of written data that are worth a task of their own.
FIT_PARTITION_BYTES = 1024 * 1024
# Most rows in a written file. One task reads a file, and rows that take little room there may take much in memory.
FILE_ROWS = 50_000


def write_sized(spark: SparkSession, df: DataFrame, job: str, partition_bytes: int = FIT_PARTITION_BYTES) -> DataFrame:
    """Write ``df`` to a new folder under the output root and read it back in partitions of ``partition_bytes`` or more.

    The written copy cuts the lineage (a lost executor re-reads files instead
    of recomputing splits and fitted transforms). Iterative fits run one job
    per iteration, so tiny inputs are coalesced, down to one partition. All
    others keep the file scan's own split, which gives every core a share: a
    few megabytes of features already take a core minutes to fit, and rows in
    one partition stay in one task through later joins and groupings. The size
    comes from the file listing, the number of rows from the files' footers.
    """
    from tabeval.functions.kernels import estimated_bytes

    path = run_folder(spark, job)
    df.write.option("maxRecordsPerFile", FILE_ROWS).parquet(path)
    back = spark.read.parquet(path)
    parts = max(1, -(-estimated_bytes(back) // partition_bytes), back.count() // FILE_ROWS)
    if parts < back.rdd.getNumPartitions():
        back = back.coalesce(parts)
    return back
