"""Connected components of links between numbers, for link tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabeval.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Map every linked ``a`` or ``b`` to the smallest number it reaches: ``node``, ``root``.

    Each round hangs the larger neighbours of a node on its smallest one, then does the same for the
    smaller neighbours, until every component is a star around its root. A round at least halves the
    longest path, about, and is written to the shared folder. Nodes that are roots aren't returned.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("_m")).select(F.col("a").alias("_a"), F.least("a", "_m").alias("_m"))
        large = (both.where("b > a").join(nearest, F.col("a") == F.col("_a"))
                 .select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct())
        nearest = large.groupBy("a").agg(F.min("b").alias("_m")).select(F.col("a").alias("_a"), "_m")
        joined = large.join(nearest, F.col("a") == F.col("_a"))
        small = joined.where("b != _m").select(F.col("b").alias("a"), F.col("_m").alias("b")).union(nearest.select("_a", "_m"))
        edges = stored(small.distinct(), "components")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
