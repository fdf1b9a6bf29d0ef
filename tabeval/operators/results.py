"""Candidate-result history: validation, upsert, leaderboard and advisory signals.

Every function works on a table holding many experiments and groups by
``experiment_id``; nothing loops over experiments on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabeval.functions.columns import INF
from tabeval.functions.kernels import ordered_position

# Model families that count as baselines, beside ids containing "baseline".
BASELINE_FAMILIES = ("rule_based", "constant")


def _blank(c: Column) -> Column:
    return F.coalesce(F.regexp_replace(c, r"\s", "") == "", F.lit(True))


def _non_finite(c: Column) -> Column:
    return F.isnan(c) | (F.abs(c) == F.lit(INF))


def json_is_valid(c: Column) -> Column:
    """True when the text parses as a JSON object (NaN literals allowed)."""
    parsed = F.from_json(c, "map<string,string>", {"allowNonNumericNumbers": "true", "mode": "PERMISSIVE"})
    return c.isNotNull() & parsed.isNotNull()


def spec_metric(docs: DataFrame) -> DataFrame:
    """(experiment_id, spec_metric): first backticked token on the spec's 'Primary:' line."""
    spec = docs.where(F.col("kind") == "spec")
    m = F.regexp_extract(F.col("text"), r"(?m)^[ \t]*Primary:[^`\r\n]*`([^`\r\n]+)`", 1)
    return spec.select("experiment_id", F.when(m != "", m).alias("spec_metric")).dropDuplicates(["experiment_id"])


def validate_results(results: DataFrame, specs: DataFrame) -> DataFrame:
    """Errors and warnings per result row; ``valid`` when there are no errors."""
    r = results.join(specs, "experiment_id", "left") if specs is not None else results.withColumn("spec_metric", F.lit(None))
    bad_metric = F.exists(
        F.map_values(F.coalesce(F.col("metrics"), F.create_map().cast("map<string,map<string,double>>"))),
        lambda m: F.exists(F.map_values(m), lambda v: F.coalesce(_non_finite(v), F.lit(False))),
    )
    metric = F.col("objective_metric")
    metric_blank = _blank(metric)
    errors = F.array(
        F.when(_blank(F.col("candidate_id")), F.lit("blank_candidate_id")),
        F.when(F.col("objective_score").isNull(), F.lit("missing_score")),
        F.when(F.coalesce(_non_finite(F.col("objective_score")), F.lit(False)), F.lit("non_finite_score")),
        F.when(bad_metric, F.lit("non_finite_metric")),
        F.when(~json_is_valid(F.col("hyperparameters")), F.lit("invalid_hyperparameters")),
    )
    warnings = F.array(
        F.when(metric_blank, F.lit("missing_metric")),
        F.when(~metric_blank & ~metric.startswith("val_") & ~metric.startswith("validation_"), F.lit("not_validation_metric")),
        F.when(~metric_blank & F.col("spec_metric").isNotNull() & (metric != F.col("spec_metric")), F.lit("spec_mismatch")),
    )
    out = r.withColumns({
        "errors": F.array_sort(F.array_distinct(F.array_compact(errors))),
        "warnings": F.array_sort(F.array_distinct(F.array_compact(warnings))),
    })
    return out.withColumn("valid", F.size("errors") == 0)


def dedupe_results(results: DataFrame) -> DataFrame:
    """Rows equal in (experiment_id, seq) are copies of one write."""
    return results.dropDuplicates(["experiment_id", "seq"])


def freeze_instants(frozen: DataFrame) -> DataFrame:
    return frozen.groupBy("experiment_id").agg(F.min("frozen_at").alias("frozen_from"))


def upsert_results(results: DataFrame, frozen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected): latest seq per (experiment, candidate); refuse writes after the freeze.

    Rejected rows carry ``reason`` = blank_candidate_id or frozen.
    """
    r = dedupe_results(results)
    r = r.join(freeze_instants(frozen), "experiment_id", "left")
    blank = _blank(F.col("candidate_id"))
    refused = F.coalesce(F.col("recorded_at") > F.col("frozen_from"), F.lit(False))
    reason = F.when(blank, "blank_candidate_id").when(refused, "frozen")
    tagged = r.withColumn("reason", reason)
    rejected = tagged.where(F.col("reason").isNotNull())
    ok = tagged.where(F.col("reason").isNull()).drop("reason", "frozen_from")
    latest = ok.groupBy("experiment_id", "candidate_id").agg(F.max("seq").alias("seq"))
    kept = ok.join(latest, ["experiment_id", "candidate_id", "seq"], "left_semi")
    return kept, rejected.drop("frozen_from")


def metric_family(metric: Column) -> Column:
    m = F.lower(F.coalesce(metric, F.lit("")))
    return (
        F.when(m.contains("auc") | m.contains("precision"), "classification")
        .when(m.contains("r2") | m.contains("mae") | m.contains("rmse"), "regression")
        .otherwise("generic")
    )


def ranked_results(current: DataFrame) -> DataFrame:
    """All current results with a numeric score, ranked per experiment (score desc, seq)."""
    scored = current.where(F.col("objective_score").isNotNull() & ~F.isnan("objective_score"))
    w = Window.partitionBy("experiment_id").orderBy(F.col("objective_score").desc(), F.col("seq"))
    return scored.withColumn("rank", F.row_number().over(w).cast("int"))


def leaderboard(current: DataFrame, top: int = 5) -> DataFrame:
    ranked = ranked_results(current).where(F.col("rank") <= top)
    auc = F.col("metrics")["validation"]["auc"]
    val_auc = F.when(auc.isNotNull() & ~F.isnan(auc), F.round(auc, 3))
    return ranked.select(
        "experiment_id", "rank", "candidate_id", "objective_score", "seq", val_auc.alias("val_auc"),
        metric_family(F.col("objective_metric")).alias("family"),
    )


def interval(hyperparameters: Column, objective_metric: Column) -> Column:
    """The first ``*_ci_95`` interval with a width above 0 as (lo, hi), the objective's own key first."""
    hp = F.from_json(hyperparameters, "map<string,string>", {"allowNonNumericNumbers": "true"})
    entries = F.filter(F.map_entries(hp), lambda e: e["key"].endswith("_ci_95"))

    def bounds(e):
        b = F.from_json(e["value"], "array<double>")
        return F.when(F.size(b) == 2, F.struct(F.get(b, 0).alias("lo"), F.get(b, 1).alias("hi")))

    found = F.transform(entries, lambda e: F.struct(e["key"].alias("k"), bounds(e).alias("b")))
    wide = F.filter(found, lambda s: (s["b"]["hi"] > s["b"]["lo"]) & ~F.isnan(s["b"]["hi"]))
    own = F.filter(wide, lambda s: s["k"] == F.concat(objective_metric, F.lit("_ci_95")))
    return F.coalesce(F.get(own, 0)["b"], F.get(wide, 0)["b"])


def interval_width(hyperparameters: Column, objective_metric: Column) -> Column:
    found = interval(hyperparameters, objective_metric)
    return found["hi"] - found["lo"]


def with_widths(ranked: DataFrame) -> DataFrame:
    return ranked.withColumn("width", interval_width(F.col("hyperparameters"), F.col("objective_metric")))


def _top_two(ranked: DataFrame) -> DataFrame:
    r = with_widths(ranked)
    first = r.where(F.col("rank") == 1).select(
        "experiment_id", F.col("candidate_id").alias("c1"), F.col("objective_score").alias("s1"), F.col("width").alias("w1"),
        F.col("objective_metric").alias("m1"), F.col("metrics").alias("metrics1"),
    )
    second = r.where(F.col("rank") == 2).select(
        "experiment_id", F.col("candidate_id").alias("c2"), F.col("objective_score").alias("s2"), F.col("width").alias("w2")
    )
    return first.join(second, "experiment_id", "left")


def plateau_signal(ranked: DataFrame) -> DataFrame:
    t = _top_two(ranked).where(F.col("w1").isNotNull() & F.col("w2").isNotNull())
    t = t.withColumn("gap", F.col("s1") - F.col("s2")).withColumn("width", F.greatest("w1", "w2"))
    return t.where(F.col("gap") <= F.col("width")).select("experiment_id", "gap", "width", F.lit(90).alias("priority"))


def overfit_signal(ranked: DataFrame, min_candidates: int = 2) -> DataFrame:
    m = F.regexp_replace(F.col("objective_metric"), r"^(val_|validation_)", "")
    train = F.col("metrics")["train"][m]
    val = F.col("metrics")["validation"][m]
    ok = train.isNotNull() & val.isNotNull() & ~_non_finite(train) & ~_non_finite(val)
    gap = F.when(ok, train - val)
    flagged = ranked.withColumn("gap", gap).where(F.col("gap") > F.greatest(F.lit(0.03), 0.1 * F.abs(val)))
    agg = flagged.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("overfit_count"),
        F.min_by("candidate_id", F.struct(-F.col("gap"), F.col("seq"))).alias("worst_candidate"),
        F.max("gap").alias("worst_gap"),
    )
    return agg.where(F.col("overfit_count") >= min_candidates).withColumn("priority", F.lit(80))


def is_baseline(candidate_id: Column, family: Column) -> Column:
    return F.lower(F.coalesce(candidate_id, F.lit(""))).contains("baseline") | F.lower(F.coalesce(family, F.lit(""))).isin(*BASELINE_FAMILIES)


def baseline_signal(ranked: DataFrame) -> DataFrame:
    r = with_widths(ranked)
    counts = r.groupBy("experiment_id").agg(F.count(F.lit(1)).alias("_n"))
    lead = r.where(F.col("rank") == 1).select("experiment_id", F.col("objective_score").alias("_s1"), F.col("width").alias("_w1"))
    base = r.where(is_baseline(F.col("candidate_id"), F.col("model_family"))).groupBy("experiment_id").agg(
        F.min_by(F.struct("candidate_id", "objective_score", "width"), F.col("rank")).alias("_b")
    )
    j = counts.where(F.col("_n") >= 2).join(lead, "experiment_id").join(base, "experiment_id")
    margin = F.col("_s1") - F.col("_b.objective_score")
    limit = F.greatest(F.lit(0.01), F.coalesce("_w1", F.lit(0.0)), F.coalesce(F.col("_b.width"), F.lit(0.0)))
    j = j.withColumn("margin", margin).where(F.col("margin") <= limit)
    return j.select("experiment_id", F.col("_b.candidate_id").alias("baseline_id"), "margin", F.lit(50).alias("priority"))


def instability_concern(ranked: DataFrame) -> DataFrame:
    t = _top_two(ranked).where(F.col("s2").isNotNull() & F.col("w1").isNotNull())
    gap = F.col("s1") - F.col("s2")
    limit = F.greatest(F.col("w1"), F.coalesce(F.col("w2"), F.lit(0.0)), F.lit(0.01))
    t = t.withColumn("gap", gap).where((F.col("w1") >= 0.05) | (F.col("gap") <= limit))
    severity = F.least(F.lit(1.0), F.col("w1") / 0.1)
    return t.select("experiment_id", F.col("w1").alias("width"), "gap", (F.lit(80.0) + severity).alias("priority"))


def metric_fit_concern(ranked: DataFrame) -> DataFrame:
    lead = ranked.where((F.col("rank") == 1) & F.lower(F.coalesce("objective_metric", F.lit(""))).contains("auc"))
    v = F.col("metrics")["validation"]
    prec, rec = v["precision"], v["recall"]
    ap = F.coalesce(v["avg_precision"], v["average_precision"])
    sev = F.when(prec.isNotNull() & rec.isNotNull() & ((prec == 0) | (rec == 0)), F.lit(1.0)).when(ap < 0.1, F.lit(0.5))
    out = lead.withColumn("severity", sev).where(F.col("severity").isNotNull())
    return out.select("experiment_id", "candidate_id", "severity", (F.lit(70.0) + F.col("severity")).alias("priority"))


def value_capture(pool_value: Column, current: DataFrame, ranked: DataFrame) -> DataFrame:
    """Validation value captured by the leader and the best baseline, from stored capture shares.

    ``pool_value`` is a literal: the summed value column over validation rows.
    """
    share = F.get_json_object(F.col("hyperparameters"), "$.capture_share").try_cast("double")
    with_share = current.withColumn("_share", share).where(F.col("_share").isNotNull() & ~_non_finite(F.col("_share")))
    lead = ranked.where(F.col("rank") == 1).select("experiment_id", "candidate_id").join(
        with_share.select("experiment_id", "candidate_id", "_share"), ["experiment_id", "candidate_id"]
    ).select("experiment_id", F.col("candidate_id").alias("winner_id"), F.col("_share").alias("_ws"))
    base = with_share.where(F.lower("candidate_id").contains("baseline")).groupBy("experiment_id").agg(
        F.max_by("candidate_id", F.struct("_share", F.col("candidate_id"))).alias("baseline_id"), F.max("_share").alias("_bs")
    )
    j = lead.join(base, "experiment_id")
    wv, bv = F.bround(pool_value * F.col("_ws"), 2), F.bround(pool_value * F.col("_bs"), 2)
    j = j.withColumn("winner_value", wv).withColumn("baseline_value", bv)
    extra = F.col("winner_value") - F.col("baseline_value")
    gain = F.when(F.col("baseline_value") == 0, F.lit(0.0)).otherwise(100.0 * extra / F.col("baseline_value"))
    return j.select("experiment_id", "winner_id", "baseline_id", "winner_value", "baseline_value",
                    extra.alias("extra_value"), gain.alias("gain_pct"))


def validation_erosion(results: DataFrame, every: int = 5) -> DataFrame:
    """After every ``every`` results of an experiment: does the leader's interval still lie above the runner-up?

    A result counts from its own look at the validation split until the candidate's next one. That span of
    checks is cut into the nodes of a binary tree, which keep their two best results; a check then only reads
    the nodes above it. So the work grows with n log n, and no task gets a whole experiment.
    """
    scored = dedupe_results(results).where(~_blank(F.col("candidate_id")) & F.col("objective_score").isNotNull() & ~_non_finite(F.col("objective_score")))
    looks = ordered_position(scored.select("experiment_id", "candidate_id", "seq", "objective_score"), ["seq"], ["experiment_id"], "_from")
    looks = ordered_position(looks, ["seq"], ["experiment_id", "candidate_id"], "_turn")
    by = ["experiment_id", "candidate_id", "_turn"]
    later = looks.select("experiment_id", "candidate_id", (F.col("_turn") - 1).alias("_turn"), F.col("_from").alias("_until"))
    checks = looks.where((F.col("_from") + 1) % every == 0).select("experiment_id", F.floor((F.col("_from") + 1) / every).alias("check"))
    last = checks.groupBy("experiment_id").agg(F.max("check").alias("_last"))
    # Result number i (from 0) is seen by checks floor(i / every) + 1 and later, until the check that sees its successor.
    spans = looks.join(later, by, "left").join(last, "experiment_id").select(
        "experiment_id", F.struct((-F.col("objective_score")).alias("down"), "seq", "candidate_id").alias("result"), "_last",
        (F.floor(F.col("_from") / every) + 1).alias("a"), F.coalesce(F.floor(F.col("_until") / every) + 1, F.col("_last") + 1).alias("b"))
    levels = F.sequence(F.lit(0), F.ceil(F.log2(F.col("_last") + 1)).cast("int"))
    nodes = spans.where("a < b").withColumn("level", F.explode(levels)).withColumn("size", F.expr("shiftleft(1L, level)"))
    nodes = nodes.withColumns({"l": F.ceil(F.col("a") / F.col("size")), "r": F.floor(F.col("b") / F.col("size"))}).where("l < r")
    ends = F.array_compact(F.array(F.when(F.col("l") % 2 == 1, F.col("l")), F.when(F.col("r") % 2 == 1, F.col("r") - 1)))
    nodes = nodes.select("experiment_id", "result", "level", F.explode(F.array_distinct(ends)).alias("node"))

    def two_best(rows: DataFrame, *by: str) -> DataFrame:
        return rows.withColumn("place", F.row_number().over(Window.partitionBy(*by).orderBy("result"))).where("place <= 2")

    above = checks.join(last, "experiment_id").withColumn("level", F.explode(levels)).select(
        "experiment_id", "check", "level", F.expr("shiftright(check, level)").alias("node"))
    seen = above.join(two_best(nodes, "experiment_id", "level", "node").drop("place"), ["experiment_id", "level", "node"])
    best = two_best(seen, "experiment_id", "check").groupBy("experiment_id", "check").agg(
        F.min(F.when(F.col("place") == 1, F.col("result"))).alias("_1"), F.min(F.when(F.col("place") == 2, F.col("result"))).alias("_2"))
    bounds = scored.select("experiment_id", "seq", interval(F.col("hyperparameters"), F.col("objective_metric")).alias("_i"))
    found = best.withColumn("seq", F.col("_1.seq")).join(bounds, ["experiment_id", "seq"]).select(
        "experiment_id", (F.col("check") * every).alias("looks"), F.col("_1.candidate_id").alias("leader"), (-F.col("_1.down")).alias("leader_score"),
        (-F.col("_2.down")).alias("runner_up_score"), "_i.lo", "_i.hi")
    return found.withColumn("trustworthy", F.col("runner_up_score") < F.col("lo"))


def checked_claims(claims: DataFrame, results: DataFrame, tolerance: float = 0.00006) -> DataFrame:
    """``claims`` (experiment_id, candidate, claimed_score, ...) with the recorded score and a ``status``.

    ``replaced`` means that an older result of the candidate agrees. Scores are compared through buckets as wide as
    the tolerance: the smallest and largest score of a claim's own and its two neighbouring buckets decide.
    """
    by = ["experiment_id", "candidate"]
    known = dedupe_results(results).select("experiment_id", F.col("candidate_id").alias("candidate"), "seq", F.nanvl("objective_score", F.lit(None)).alias("score"))
    latest = known.groupBy(*by).agg(F.max_by(F.struct("score"), "seq").alias("_latest"))
    bucket = F.floor(F.col("score") / tolerance)
    ranges = known.where("score is not null").groupBy(*by, bucket.alias("_bucket")).agg(F.min("score").alias("_low"), F.max("score").alias("_high"))
    near = claims.where("claimed_score is not null").select(*by, "claimed_score").distinct()
    near = near.withColumn("_bucket", F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda d: F.floor(F.col("claimed_score") / tolerance) + d)))

    def agrees(recorded: str) -> Column:
        return F.abs(F.col("claimed_score") - F.col(recorded)) < tolerance

    agreeing = near.join(ranges, [*by, "_bucket"]).where(agrees("_low") | agrees("_high")).select(*by, "claimed_score").distinct().withColumn("_once", F.lit(True))
    found = claims.join(latest, by, "left").join(agreeing, [*by, "claimed_score"], "left").withColumn("recorded_score", F.col("_latest.score"))
    status = (F.when(F.col("_latest").isNull(), "unknown_candidate").when(F.col("claimed_score").isNull(), "no_number")
              .when(agrees("recorded_score"), "current").when(F.col("_once"), "replaced").otherwise("contradicted"))
    return found.select(*claims.columns, "recorded_score", status.alias("status"))
