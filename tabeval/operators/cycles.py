"""Research-cycle history: progress diffs, streaks, ledger lines, leaders and grades.

Cycles are ordered by (started_at, cycle_id) within an experiment. Running
counts use the bucketed running-sum kernel, so a very long experiment is not
numbered by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabeval.functions.kernels import ordered_position, prefix_sums

# Completion markers an agent may print; exactly these two end a cycle.
COMPLETION_MARKERS = ("CYCLE_COMPLETE", "EXPERIMENT_COMPLETE")
# Consecutive failed or no-progress cycles that mark an experiment failed or stalled.
STREAK_LIMIT = 3


def dedupe_cycles(cycles: DataFrame) -> DataFrame:
    """Rows equal in (experiment_id, cycle_id) are repeated writes of one summary."""
    return cycles.dropDuplicates(["experiment_id", "cycle_id"])


def _changed(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def cycle_progress(cycles: DataFrame) -> DataFrame:
    b, a = F.col("before_snapshot"), F.col("after_snapshot")
    before_ids = F.coalesce(b["candidate_ids"], F.array().cast("array<string>"))
    after_ids = F.coalesce(a["candidate_ids"], F.array().cast("array<string>"))
    added = F.array_sort(F.array_except(after_ids, before_ids))
    both = F.array_intersect(after_ids, before_ids)
    changed = F.array_sort(F.filter(both, lambda i: ~F.try_element_at(b["results_by_id"], i).eqNullSafe(
        F.try_element_at(a["results_by_id"], i))))
    out = dedupe_cycles(cycles).withColumns({
        "journal_changed": _changed(b["journal_hash"], a["journal_hash"]),
        "sources_changed": _changed(b["sources_hash"], a["sources_hash"]),
        "added": added,
        "changed": changed,
    })
    moved = F.col("journal_changed") | F.col("sources_changed") | (F.size("added") > 0) | (F.size("changed") > 0)
    outcome = (
        F.when(F.col("completion_marker").isin(*COMPLETION_MARKERS), "complete")
        .when(moved, "progress")
        .otherwise("no_progress")
    )
    return out.withColumn("outcome", outcome)


def cycle_streaks(progress: DataFrame) -> DataFrame:
    """Running no-progress and failure streaks, last successful cycle and state.

    Gaps and islands: a streak is the running count of flagged cycles since the
    last unflagged one, both taken from running sums in cycle order.
    """
    last_attempt = F.array_max("attempts")
    failed = F.coalesce(last_attempt["returncode"] != 0, F.lit(False)) | F.col("completed_at").isNull()
    base = progress.select(
        "experiment_id", "cycle_id", "started_at", failed.alias("failed"), (F.col("outcome") == "no_progress").alias("_np")
    )
    order = ["started_at", "cycle_id"]
    runs = prefix_sums(
        base, order,
        {"_np_resets": (~F.col("_np")).cast("long"), "_fail_resets": (~F.col("failed")).cast("long"),
         "_successes": (~F.col("failed")).cast("long")},
        groups=["experiment_id"], inclusive=True,
    )
    np_streak = prefix_sums(runs, order, {"no_progress_streak": F.col("_np").cast("long")},
                            groups=["experiment_id", "_np_resets"], inclusive=True)
    streaks = prefix_sums(np_streak, order, {"failed_streak": F.col("failed").cast("long")},
                          groups=["experiment_id", "_fail_resets"], inclusive=True)
    successes = base.where(~F.col("failed"))
    succ_pos = ordered_position(successes.select("experiment_id", "started_at", "cycle_id"), order, ["experiment_id"], name="_k")
    succ_pos = succ_pos.select("experiment_id", (F.col("_k") + 1).alias("_successes"), F.col("cycle_id").alias("last_success"))
    out = streaks.join(succ_pos, ["experiment_id", "_successes"], "left")
    state = (
        F.when(F.col("failed_streak") >= STREAK_LIMIT, "failed")
        .when(F.col("no_progress_streak") >= STREAK_LIMIT, "stalled")
        .otherwise("active")
    )
    return out.select(
        "experiment_id", "cycle_id", "failed", F.col("no_progress_streak").cast("int"), F.col("failed_streak").cast("int"),
        "last_success", state.alias("state"),
    )


def experiment_status(cycles: DataFrame, streaks: DataFrame, leaders: DataFrame, frozen: DataFrame, scorecards: DataFrame) -> DataFrame:
    """Where each experiment stands: its last cycle and state, leader, frozen candidates, holdout access and latest grade.

    ``leaders`` has one row for an experiment. What is missing is null; no frozen candidate gives an empty list.
    """
    once, when = dedupe_cycles(cycles), F.struct("started_at", "cycle_id")
    last = once.groupBy("experiment_id").agg(F.count("*").alias("cycles"), F.max_by(F.struct("cycle_id", "completion_marker"), when).alias("_last"))
    last = last.select("experiment_id", "cycles", F.col("_last.cycle_id").alias("cycle_id"), F.col("_last.completion_marker").alias("_marker"))
    grades = once.join(scorecards.select("experiment_id", "cycle_id", "grade"), ["experiment_id", "cycle_id"]).groupBy("experiment_id").agg(
        F.max_by("grade", when).alias("grade"))
    kept = frozen.groupBy("experiment_id").agg(F.array_sort(F.collect_set("candidate_id")).alias("_frozen"), F.min("holdout_read_at").alias("holdout_read_at"))
    found = last.join(streaks.select("experiment_id", "cycle_id", "last_success", "state"), ["experiment_id", "cycle_id"], "left")
    for more in (leaders.select("experiment_id", F.col("candidate_id").alias("leader"), F.col("objective_score").alias("leader_score")), kept, grades):
        found = found.join(more, "experiment_id", "left")
    completed = F.col("holdout_read_at").isNotNull() | F.col("_marker").eqNullSafe(COMPLETION_MARKERS[1])
    return found.select("experiment_id", "cycles", F.col("cycle_id").alias("last_cycle"), "last_success",
                        F.when(completed, "completed").otherwise(F.col("state")).alias("status"), "leader", "leader_score",
                        F.coalesce("_frozen", F.array().cast("array<string>")).alias("frozen"), "holdout_read_at", "grade")


def _json_number(text: Column, field: str) -> Column:
    return F.get_json_object(text, f"$.{field}").try_cast("double")


def cycle_ledger(progress: DataFrame) -> DataFrame:
    after = F.col("after_snapshot")["results_by_id"]
    touched = F.concat("added", "changed")

    def val(i, field):
        return _json_number(F.try_element_at(after, i), field)

    scored = F.filter(F.transform(touched, lambda i: F.struct((-val(i, "objective_score")).alias("s"), i.alias("id"))),
                      lambda s: s["s"].isNotNull())

    def total(field):
        vals = F.filter(F.transform(touched, lambda i: val(i, field)), lambda v: v.isNotNull())
        return F.when(F.size(vals) > 0, F.round(F.aggregate(vals, F.lit(0.0), lambda acc, v: acc + v), 6))

    return progress.select(
        "experiment_id", "cycle_id", "outcome",
        F.array_join("added", ";").alias("added"),
        F.array_join("changed", ";").alias("changed"),
        F.array_min(scored)["id"].alias("best_candidate"),
        total("runtime_seconds").alias("runtime_seconds"),
        total("cost_usd").alias("cost_usd"),
        F.greatest(F.size("attempts") - 1, F.lit(1)).cast("int").alias("attempt_count"),
    )


def candidate_first_scores(cycles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(experiment_id, candidate, score, first cycle position) from the after state of first appearance."""
    order = ["started_at", "cycle_id"]
    pos = ordered_position(cycles.select("experiment_id", "cycle_id", "started_at", "after_snapshot"), order,
                           ["experiment_id"], name="cycle_pos")
    seen = pos.select(
        "experiment_id", "cycle_id", "cycle_pos",
        F.explode(F.coalesce(F.col("after_snapshot")["candidate_ids"], F.array().cast("array<string>"))).alias("candidate"),
        F.col("after_snapshot")["results_by_id"].alias("_res"),
    ).withColumn("score", _json_number(F.try_element_at("_res", "candidate"), "objective_score"))
    first = seen.groupBy("experiment_id", "candidate").agg(
        F.min_by(F.struct("cycle_pos", "cycle_id", "score"), F.col("cycle_pos")).alias("_f")
    )
    return first.select("experiment_id", "candidate", F.col("_f.cycle_pos").alias("first_pos"),
                        F.col("_f.cycle_id").alias("first_cycle"), F.col("_f.score").alias("score")), pos


def leader_history(cycles: DataFrame, flat_band: float = 0.001) -> DataFrame:
    """Per cycle: its best new candidate, the running leader, leader changes, margin and trend.

    The leader is the running best of the cycles' best new candidates. The
    runner-up is the running best of all that were beaten: each cycle's second
    candidate, and the worse of its best and the leader before it. Equal scores
    go to the earlier cycle, then to the smaller candidate id.
    """
    first, pos = candidate_first_scores(dedupe_cycles(cycles))
    ranked = first.where(F.col("score").isNotNull())
    entry = F.struct((-F.col("score")).alias("ns"), F.col("first_pos").alias("fp"), F.col("candidate").alias("c"), F.col("score").alias("s"))
    order = Window.partitionBy("experiment_id", "first_pos").orderBy(F.desc("score"), "candidate")
    best = ranked.withColumn("_e", entry).withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= 2)
    per_cycle = best.groupBy("experiment_id", F.col("first_pos").alias("cycle_pos")).agg(
        F.min(F.when(F.col("_r") == 1, F.col("_e"))).alias("_best"), F.min(F.when(F.col("_r") == 2, F.col("_e"))).alias("_next"))
    cyc = pos.select("experiment_id", "cycle_id", "cycle_pos").join(per_cycle, ["experiment_id", "cycle_pos"], "left")
    by_time = Window.partitionBy("experiment_id").orderBy("cycle_pos")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cyc = cyc.withColumn("_lead", F.min("_best").over(so_far)).withColumn("_before", F.lag("_lead").over(by_time))
    beaten = F.when(F.col("_before").isNotNull() & F.col("_best").isNotNull(), F.greatest("_before", "_best"))
    cyc = cyc.withColumn("_second", F.min(F.least("_next", beaten)).over(so_far))
    cyc = cyc.withColumns({
        "cycle_best": F.col("_best.c"),
        "leader": F.col("_lead.c"),
        "leader_score": F.col("_lead.s"),
        "margin": F.col("_lead.s") - F.col("_second.s"),
    })
    wl = Window.partitionBy("experiment_id").orderBy("cycle_pos")
    prev_leader, prev_score = F.lag("leader").over(wl), F.lag("leader_score").over(wl)
    new_leader = F.coalesce(F.col("leader") != prev_leader, F.col("leader").isNotNull() & prev_leader.isNull())
    delta = F.col("leader_score") - prev_score
    trend = F.when(delta > flat_band, "up").when(delta < -flat_band, "down").otherwise("flat")
    return cyc.select("experiment_id", "cycle_id", "cycle_best", "leader", "leader_score",
                      new_leader.alias("new_leader"), "margin", trend.alias("trend"))


def runner_comparison(runs: DataFrame, scorecards: DataFrame, leaders: DataFrame) -> DataFrame:
    """Per runner: runs, errors, best leader score, mean scorecard and a rank.

    ``leaders`` holds rank-1 rows of the leaderboard (experiment_id, candidate_id, objective_score).
    """
    per_runner = runs.groupBy("runner").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("exit_code") != 0).alias("errored")
    )
    pairs = runs.select("runner", "experiment_id").distinct()
    best = pairs.join(leaders, "experiment_id").groupBy("runner").agg(
        F.min_by(F.struct("objective_score", "candidate_id"), F.struct((-F.col("objective_score")), F.col("candidate_id"))).alias("_b")
    )
    cards = scorecards.dropDuplicates(["experiment_id", "cycle_id"]).select("experiment_id", "overall")
    mean = pairs.join(cards, "experiment_id").groupBy("runner").agg(F.avg("overall").alias("mean_scorecard"))
    out = per_runner.join(best, "runner", "left").join(mean, "runner", "left")
    out = out.select("runner", F.col("runs").cast("long"), F.col("errored").cast("long"),
                     F.col("_b.objective_score").alias("best_score"), F.col("_b.candidate_id").alias("best_candidate"), "mean_scorecard")
    w = Window.orderBy((F.col("errored") == F.col("runs")).asc(), F.coalesce("mean_scorecard", F.lit(-1.0)).desc(),
                       F.col("best_score").desc_nulls_last(), F.col("runner"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


# Scorecard rubric vocabularies, matched as lower-case substrings of the narrative.
HYPOTHESIS_TERMS = ("hypothesis", "expect", "predict", "success criterion", "falsif", "we think", "the idea is")
UNCERTAINTY_TERMS = (
    "confidence interval", "ci_95", "ci 95", "95% ci", "bootstrap", "within noise", "within the noise",
    "not significant", "significan", "uncertaint", "std", "standard deviation", "overlap",
)
LEAKAGE_SPLIT_TERMS = ("leakage", "split reliability", "split may be", "target rate differs")
MISSING_ANALYSIS_TERMS = ("neither error analysis nor", "inspect failures")
NARRATIVE_SPLIT_WORDS = ("leak", "split", "drift")
GRADE_BANDS = ((85, "A"), (70, "B"), (55, "C"), (0, "D"))


def _any_term(text: Column, terms) -> Column:
    return F.coalesce(F.greatest(*[text.contains(t) for t in terms]) if len(terms) > 1 else text.contains(terms[0]), F.lit(False))


def cycle_scorecard(progress: DataFrame, narratives: DataFrame, findings: DataFrame, journal_mentions: DataFrame) -> DataFrame:
    """Grade each cycle on six criteria scored 0, 0.5 or 1; overall = round(100 · mean).

    ``narratives``: (experiment_id, cycle_id, narrative) lower-cased agent
    output plus the cycle's journal section. ``findings``: (experiment_id,
    message) advisory findings. ``journal_mentions``: (experiment_id,
    mentions_error_analysis).
    """
    f = findings.select("experiment_id", F.lower("message").alias("m")).groupBy("experiment_id").agg(
        F.max(_any_term(F.col("m"), LEAKAGE_SPLIT_TERMS).cast("int")).alias("_leak"),
        F.max(_any_term(F.col("m"), MISSING_ANALYSIS_TERMS).cast("int")).alias("_missing"),
    )
    j = progress.join(narratives, ["experiment_id", "cycle_id"], "left").join(f, "experiment_id", "left").join(
        journal_mentions, "experiment_id", "left")
    text = F.coalesce(F.col("narrative"), F.lit(""))
    jc = F.col("journal_changed")
    new_results = (F.size("added") > 0) | (F.size("changed") > 0)
    crit = {
        "journal_updated": F.when(jc, 1.0).otherwise(0.0),
        "hypothesis_framed": F.when(_any_term(text, HYPOTHESIS_TERMS), 1.0).when(jc, 0.5).otherwise(0.0),
        "evidence": F.when(new_results, 1.0).when(jc & (F.length(text) > 400), 0.5).otherwise(0.0),
        "noise_awareness": F.when(~new_results | _any_term(text, UNCERTAINTY_TERMS), 1.0).otherwise(0.0),
        "leakage_split_clean": F.when(F.coalesce(F.col("_leak"), F.lit(0)) == 0, 1.0)
        .when(_any_term(text, NARRATIVE_SPLIT_WORDS), 0.5).otherwise(0.0),
        "analysis_when_saturating": F.when((F.coalesce(F.col("_missing"), F.lit(0)) == 0)
                                           | F.coalesce(F.col("mentions_error_analysis"), F.lit(False)), 1.0).otherwise(0.0),
    }
    j = j.withColumns({k: v.cast("double") for k, v in crit.items()})
    overall = F.bround(100.0 * sum((F.col(k) for k in crit), F.lit(0.0)) / len(crit)).cast("int")
    j = j.withColumn("overall", overall)
    grade = F.when(F.col("overall") >= GRADE_BANDS[0][0], GRADE_BANDS[0][1])
    for lo, g in GRADE_BANDS[1:]:
        grade = grade.when(F.col("overall") >= lo, g)
    criteria = F.array(*[F.struct(F.lit(k).alias("name"), F.col(k).alias("score")) for k in crit])
    return j.select("experiment_id", "cycle_id", "overall", grade.alias("grade"), criteria.alias("criteria"), *crit.keys())
