"""Spearman matrix against pandas on small rows with ties and missing values."""

from __future__ import annotations

import math

import pandas as pd

from tabeval.operators.profiling import TASK_RANKS, side_by_side, spearman_matrix


def test_spearman_matches_pandas(spark):
    rows = [
        (1.0, 2.0, None, 5.0), (2.0, 2.0, 1.0, 4.0), (2.0, 3.0, 1.0, 3.0), (3.0, None, 2.0, 2.0),
        (4.0, 1.0, 8.0, 1.0), (None, 7.0, 3.0, 0.0), (5.0, 7.0, 3.0, float("nan")), (6.0, 0.5, -1.0, 9.0),
        (6.0, 0.5, 4.0, 9.0), (7.0, 9.0, 4.0, 2.0),
    ]
    cols = ["f1", "f2", "f3", "f4"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
    got = {(r["feature_a"], r["feature_b"]): r["rho"] for r in spearman_matrix(df, cols).collect()}
    local = pd.DataFrame(rows, columns=cols)
    assert len(got) == len(cols) * (len(cols) - 1)
    for (a, b), rho in got.items():
        pair = local[[a, b]].dropna()
        ranks = pair.rank(method="average")
        want = abs(ranks[a].corr(ranks[b]))
        assert math.isclose(rho, 0.0 if math.isnan(want) else want, abs_tol=1e-9), (a, b, rho, want)


def test_more_ranks_are_sorted_by_more_tasks(spark):
    ranks = spark.range(3000).selectExpr("id % 1000 as _row", "concat('f', id div 1000) as feature", "array(double(id)) as r")
    rows = side_by_side(ranks, ["f0", "f1", "f2"], 40 * TASK_RANKS)
    sizes = [len(part) for part in rows.rdd.glom().collect()]
    assert len(sizes) > 40 and sum(sizes) == 1000 and max(sizes) < 100
    assert all(r["r1"][0] == r["_row"] + 1000 and r["r2"][0] == r["_row"] + 2000 for r in rows.collect())
