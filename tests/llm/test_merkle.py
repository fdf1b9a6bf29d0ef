"""Merkle manifests against a tree built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tabeval.llm import merkle


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def tree(nodes):
    """The root over ``nodes`` and the siblings of each, from the lowest level up."""
    siblings, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            siblings[i].append(nodes[place ^ 1] if place ^ 1 < len(nodes) else "")
        places = [place // 2 for place in places]
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


@pytest.mark.parametrize("stride", [2, 10])
def test_proofs_equal_those_of_a_whole_tree(spark, stride):
    # Groups of 1 to 21 rows, a null and an empty one among them, some with repeated or null keys; columns that clash with inner names.
    groups = {None: [3, 1, 2], "": [7], "b": [5, 5, 5, None, 9], "é": list(range(21)), "z": [1, 2]}
    rows = [(k, g, digest(str(k), str(g), str(i % 2)), "x", 1) for g, keys in groups.items() for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "id int, kind string, digest string, path string, tree int")
    found = merkle.manifest(df, "id", "kind", "digest", note="path", stride=stride)
    found = found.withColumn("again", merkle.folded(F.col("leaf"), F.col("proof"), F.col("path")))
    found = found.withColumn("false", merkle.folded(F.sha2("leaf", 256), F.col("proof"), F.col("path"))).collect()

    below = {g: sorted((r[0] is not None, r[0] or 0, r[2]) for r in rows if r[1] == g) for g in groups}
    roots = {g: tree([leaf for *_, leaf in below[g]]) for g in groups}
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    root, upper = tree([roots[g][0] for g in order])
    want = [(key if there else None, leaf, roots[g][0], tuple(siblings + above)) for g, above in zip(order, upper)
            for (there, key, leaf), siblings in zip(below[g], roots[g][1])]
    assert sorted(map(repr, want)) == sorted(repr((r["id"], r["leaf"], r["subroot"], tuple(r["proof"]))) for r in found)
    assert all(r["root"] == r["again"] == root != r["false"] and r["note"] == "x" for r in found)


def test_a_lone_row_is_its_own_root_and_no_rows_give_none(spark):
    df = spark.createDataFrame([(1, None, digest("a"))], "id int, kind string, digest string")
    row = merkle.manifest(df, "id", "kind", "digest").first()
    assert row["leaf"] == row["subroot"] == row["root"] == digest("a") and row["proof"] == []
    assert merkle.manifest(df.limit(0), "id", "kind", "digest").count() == 0


def test_a_digest_tells_nulls_and_borders_apart(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "abc"), ("", "abc"), ("-", "abc")], "x string, y string")
    found = [r[0] for r in df.select(merkle.row_digest("x", "y")).collect()]
    assert found[0] == digest("2:ab1:c") and found[2] == digest("-3:abc") and len(set(found)) == 5
