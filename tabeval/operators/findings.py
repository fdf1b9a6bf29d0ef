"""Findings: evaluation concerns, diagnostic observations and their merge.

A findings table has one row per finding:
(experiment_id, kind, priority, subject, value, message). Findings about the
shared snapshot (leakage, split reliability, drift, missing values, slices,
interactions) carry a NULL experiment_id and form their own group; findings
about an experiment's candidate results carry its id. Merging keeps, per
group, the highest-priority finding of each keyword group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keyword groups for de-duplication: a finding whose lower-cased text holds
# every keyword of a group already claimed by a higher-priority finding is dropped.
DEDUP_KEYWORD_GROUPS = (
    ("split", "drift"),
    ("split", "concern"),
    ("split", "reliab"),
    ("leakage",),
    ("instability", "leaderboard"),
    ("metric", "fit"),
)

# Priorities of review concerns by kind; anything else gets the last one.
CONCERN_PRIORITY = {"leakage": 95.0, "split": 90.0, "instability": 80.0, "metric": 75.0}
OTHER_CONCERN_PRIORITY = 60.0


def _finding(df: DataFrame, experiment: Column, kind: str, priority: Column, subject: Column, value: Column,
             message: Column) -> DataFrame:
    return df.select(
        experiment.cast("string").alias("experiment_id"), F.lit(kind).alias("kind"), priority.cast("double").alias("priority"),
        subject.cast("string").alias("subject"), value.cast("double").alias("value"), message.alias("message"),
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def review_findings(overlap: DataFrame, reliability: DataFrame, instability: DataFrame, metric_fit: DataFrame) -> DataFrame:
    """Leakage, split, instability and metric concerns as one findings table."""
    none = F.lit(None)
    return _union([
        _finding(overlap.where("concern"), none, "leakage", F.col("priority"), F.col("split"), F.col("overlap"),
                 F.format_string("Possible leakage: %d feature rows shared by train and %s", F.col("overlap"), F.col("split"))),
        _finding(reliability, none, "split", F.col("priority"), F.concat_ws(":", "split", "kind", "subject"), F.col("value"),
                 F.format_string("Split reliability concern: %s of %s moved by %.3f in %s", F.col("kind"), F.col("subject"),
                                 F.col("value"), F.col("split"))),
        _finding(instability, F.col("experiment_id"), "instability", F.col("priority"), F.lit("leader"), F.col("width"),
                 F.format_string("Leaderboard instability: leader interval width %.3f, gap %.3f", F.col("width"), F.col("gap"))),
        _finding(metric_fit, F.col("experiment_id"), "metric", F.col("priority"), F.col("candidate_id"), F.col("severity"),
                 F.format_string("Metric fit concern: %s ranks by AUC but its threshold metrics look weak", F.col("candidate_id"))),
    ])


def diagnostic_findings(drift: DataFrame, missing: DataFrame, slices: DataFrame, interactions: DataFrame,
                        review: DataFrame) -> DataFrame:
    """Observations with priorities (drift >= 1: 85, missing >= 0.1: 70, gap >= 0.05: 60, lift > 0: 50)
    plus review concerns re-prioritised by kind."""
    none = F.lit(None)
    observations = [
        _finding(drift.where(F.col("drift") >= 1.0), none, "drift", F.lit(85.0), F.col("feature"), F.col("drift"),
                 F.format_string("Split drift: %s shifts by %.2f train std in %s", F.col("feature"), F.col("drift"), F.col("split"))),
        _finding(missing.where(F.col("null_rate") >= 0.1), none, "missing", F.lit(70.0), F.col("column_name"), F.col("null_rate"),
                 F.format_string("Missing values: %s is %.1f%% null", F.col("column_name"), 100 * F.col("null_rate"))),
        _finding(slices.where(F.col("gap") >= 0.05), none, "slice", F.lit(60.0), F.col("column_name"), F.col("gap"),
                 F.format_string("Slice gap: %s ranges from %.3f (%s) to %.3f (%s)", F.col("column_name"), F.col("low_rate"),
                                 F.col("low_value"), F.col("high_rate"), F.col("high_value"))),
        _finding(interactions.where(F.col("lift") > 0), none, "interaction", F.lit(50.0),
                 F.concat_ws("*", "feature_a", "feature_b"), F.col("lift"),
                 F.format_string("Interaction candidate: %s x %s adds %.3f correlation", F.col("feature_a"), F.col("feature_b"),
                                 F.col("lift"))),
    ]
    priority = F.lit(OTHER_CONCERN_PRIORITY)
    for kind, p in CONCERN_PRIORITY.items():
        priority = F.when(F.col("kind") == kind, F.lit(p)).otherwise(priority)
    return _union(observations + [review.withColumn("priority", priority)])


def _all_keywords(text: Column, keywords) -> Column:
    return reduce(lambda a, b: a & b, [text.contains(k) for k in keywords])


def keyword_groups(text: Column) -> Column:
    """0-based indexes of the keyword groups the text matches, in group order."""
    hits = [F.when(_all_keywords(text, g), F.lit(i)) for i, g in enumerate(DEDUP_KEYWORD_GROUPS)]
    return F.array_compact(F.array(*hits))


def merge_findings(findings: DataFrame, cap: int = 8) -> DataFrame:
    """Per group, walk findings by priority; drop those matching a claimed keyword group; keep ``cap``.

    A kept finding claims only the first group it matches that is not yet
    claimed. The walk is an ``aggregate`` over the group's sorted list, whose
    length is the number of findings of one experiment (a few dozen), not the
    data size.
    """
    f = findings.withColumn("_groups", keyword_groups(F.lower("message")))
    item = F.struct((-F.col("priority")).alias("np"), F.col("message"), F.col("kind"), F.col("subject"), F.col("value"),
                    F.col("priority"), F.col("_groups"))
    ordered = f.groupBy("experiment_id").agg(F.array_sort(F.collect_list(item)).alias("_l"))
    list_type = ordered.schema["_l"].dataType
    state0 = F.struct(F.array().cast("array<int>").alias("used"), F.array().cast(list_type).alias("kept"))

    def step(acc, x):
        dup = F.exists(x["_groups"], lambda g: F.array_contains(acc["used"], g))
        first_free = F.get(F.filter(x["_groups"], lambda g: ~F.array_contains(acc["used"], g)), 0)
        used = F.when(first_free.isNotNull(), F.concat(acc["used"], F.array(first_free))).otherwise(acc["used"])
        return F.when(dup, acc).otherwise(F.struct(used.alias("used"), F.concat(acc["kept"], F.array(x)).alias("kept")))

    merged = ordered.select("experiment_id", F.slice(F.aggregate("_l", state0, step)["kept"], 1, cap).alias("_k"))
    out = merged.select("experiment_id", F.posexplode("_k").alias("_i", "_f"))
    return out.select("experiment_id", (F.col("_i") + 1).cast("int").alias("rank"), "_f.kind", "_f.priority", "_f.subject",
                      "_f.value", "_f.message")
