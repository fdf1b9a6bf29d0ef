"""A Merkle tree over a table: one digest for all rows, and a proof for each that it is among them.

Rows form a binary tree for each group, and the roots of the groups form one more above them. Only
every few levels are written. A proof needs the levels between as well: each aligned subtree makes
them again from its stored nodes, hands out the siblings and drops them.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import zip_longest

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabeval.llm.storage import number_in_order, stored


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, or ``-`` if it is null."""
    def told(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(told, values)), 256)


def levels_above(nodes: list[str], count: int) -> list[list[str]]:
    """``nodes`` and the ``count`` levels above them; a last node without a neighbour is hashed alone."""
    levels = [nodes]
    for _ in range(count):
        below = levels[-1]
        levels.append([sha256((a + b).encode()).hexdigest() for a, b in zip_longest(below[::2], below[1::2], fillvalue="")])
    return levels


def build(leaves: DataFrame, stride: int) -> list[DataFrame]:
    """Every ``stride``-th level of all trees, from ``leaves`` (``tree``, ``height``, ``at``, ``hash``) to the root of each tree."""
    leaves = stored(leaves, "merkle")
    levels = [leaves]
    for level in range(0, max(leaves.agg(F.max("height")).first()[0] or 0, 1), stride):
        def top(nodes: pd.DataFrame, *, level: int = level) -> pd.DataFrame:
            nodes = nodes.sort_values("at")
            height = int(nodes["height"].iloc[0])
            root = levels_above(nodes["hash"].tolist(), min(max(height - level, 0), stride))[-1]
            return pd.DataFrame({"tree": nodes["tree"].iloc[0], "height": height, "at": nodes["at"].iloc[0] >> stride, "hash": root})

        subtrees = levels[-1].select("tree", "height", "at", "hash").groupBy("tree", F.shiftright("at", stride))
        levels.append(stored(subtrees.applyInPandas(top, "tree long, height int, at long, hash string"), "merkle"))
    return levels


def prove(levels: list[DataFrame], roots: DataFrame, stride: int) -> DataFrame:
    """Add ``path``, ``proof`` and ``top``, the root of its tree, to each leaf of ``levels``, as ``build`` gave them.

    ``roots`` has the first two for the root of each ``tree``, and ``top``. From one stored level
    down to the next, each subtree puts the siblings inside it before the proof of its root.
    """
    above = roots.withColumn("at", F.lit(0).cast("long"))
    for number in reversed(range(len(levels) - 1)):
        def extend(nodes: pd.DataFrame, parent: pd.DataFrame, *, level: int = number * stride) -> pd.DataFrame:
            nodes = nodes.sort_values("at", ignore_index=True)
            count = min(max(int(nodes["height"].iloc[0]) - level, 0), stride)
            path, proof, top = parent[["path", "proof", "top"]].iloc[0]
            # An empty node after the last one is the sibling that a node without a neighbour gets.
            inside = [[*found, ""] for found in levels_above(nodes["hash"].tolist(), count)[:-1]]
            proofs = [[found[at >> up ^ 1] for up, found in enumerate(inside)] + list(proof) for at in range(len(nodes))]
            return nodes.assign(path=[int(path) << count | at for at in range(len(nodes))], proof=proofs, top=top)

        nodes = levels[number]
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        above = (nodes.groupBy("tree", F.shiftright("at", stride))
                 .cogroup(above.select("tree", "at", "path", "proof", "top").groupBy("tree", "at"))
                 .applyInPandas(extend, f"{columns}, path long, proof array<string>, top string"))
        if number:
            above = stored(above, "merkle_proofs")
    return above


def height_of(size: Column) -> Column:
    """Levels above the leaves of a binary tree with ``size`` leaves: the bits of ``size - 1``."""
    return F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0).cast("int")


def manifest(rows: DataFrame, key: str, group: str, leaf: str, note: str | None = None, stride: int = 10) -> DataFrame:
    """A Merkle proof for each row: ``key`` under its name, ``leaf``, ``subroot``, ``root``, ``proof``, ``path`` and ``note``.

    ``leaf`` names the column with each row's digest, ``note`` a text column to pass on. The rows of
    a ``group`` ascend by ``key`` below its ``subroot``, and the groups ascend below ``root``; nulls
    come first, rows with equal keys go by their digests. ``proof`` lists the siblings from the leaf
    up, empty where a node has none. A bit of ``path``, the lowest for the first sibling, is 1 where
    the sibling stands before the node. No rows give no rows. Other columns are left out.
    A task holds up to 2 ** ``stride`` stored nodes at once.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(F.col(key).alias("_key"), named.alias("_group"), F.col(leaf).alias("hash"),
                         (F.col(note) if note else F.lit(None)).cast("string").alias("note"))
    dealt = number_in_order(stored(leaves, "merkle_leaves"), ["_group", "_key", "hash"], "_place").withColumn("_run", F.shiftright("_place", 10))
    # A run is what a group has of a thousand places or so: joined by runs, a large group isn't one key.
    runs = dealt.groupBy("_group", "_run").agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    groups = runs.groupBy("_group").agg(F.min("_first").alias("_first"), F.sum("_n").alias("_n"))
    trees = stored(number_in_order(groups, ["_group"], "tree"), "merkle_trees").withColumn("height", height_of(F.col("_n")))
    leaves = (dealt.join(runs.select("_group", "_run").join(trees, "_group"), ["_group", "_run"])
              .select("tree", "height", (F.col("_place") - F.col("_first")).alias("at"), "hash", "_key", "note"))
    levels = build(leaves, stride)
    upper = build(levels[-1].select(F.lit(0).cast("long").alias("tree"), height_of(F.lit(trees.count())).alias("height"), F.col("tree").alias("at"), "hash"), stride)
    whole = upper[-1].select("tree", F.lit(0).cast("long").alias("path"), F.array().cast("array<string>").alias("proof"), F.col("hash").alias("top"))
    roots = prove(upper, whole, stride).select(F.col("at").alias("tree"), "path", "proof", F.col("hash").alias("top"))
    root = upper[-1].first()
    return prove(levels, stored(roots, "merkle_proofs"), stride).select(
        F.col("_key").alias(key), F.col("hash").alias("leaf"), F.col("top").alias("subroot"),
        F.lit(root and root["hash"]).cast("string").alias("root"), "proof", "path", "note")


def folded(leaf: Column, proof: Column, path: Column) -> Column:
    """The root that ``leaf`` and the siblings of its ``proof`` give; it differs from the true one if the row was changed."""
    steps = F.transform(proof, lambda sibling, up: F.struct(sibling.alias("sibling"), F.getbit(path, up.cast("int")).alias("before")))
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(
        F.when(step["before"] == 1, F.concat(step["sibling"], node)).otherwise(F.concat(node, step["sibling"])), 256))
