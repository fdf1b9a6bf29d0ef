"""Exact search for the vectors with the largest inner products, by the threshold algorithm."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabeval.llm.storage import stored

# Vectors in a block, about; one task holds a block and some of the queries.
BLOCK_ROWS = 8_000
QUERY_ROWS = 2_000


def quantized(vector: str | Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null for vectors that are null or hold null or non-finite components."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix; components that a shorter one lacks are 0."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def best_of_block(query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, order: np.ndarray, skip: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``vectors`` with the ``k`` largest products with ``query``, and these products.

    ``order`` lists the rows by each component. The lists are read from the end that adds most, all
    to the same depth, and every row met is scored. A row not met yet can't score more than the
    components at that depth give together; reading stops once that can't reach the k-th best, or
    once every row was met.
    """
    rows, used = len(vectors), np.flatnonzero(query)
    up, met, scores = query[used] > 0, np.zeros(rows, bool), np.zeros(rows, np.int64)
    met[ids == skip] = True
    found, depth, step = np.empty(0, np.int64), 0, max(16, 2 * k)
    while depth < rows and not met.all():
        upto = min(rows, depth + step) if len(used) else rows
        lists = np.where(up, order[::-1][depth:upto, used], order[depth:upto, used])
        seen = met.copy()
        seen[lists if len(used) else slice(None)] = True
        fresh = np.flatnonzero(seen & ~met)
        met[fresh] = True
        scores[fresh] = vectors[fresh] @ query
        found = np.concatenate([found, fresh])
        found = found[np.lexsort((ids[found], -scores[found]))[:k]]
        depth, step = upto, 2 * step
        bound = (vectors[lists[-1], used] * query[used]).sum()
        if len(found) == k and scores[found[-1]] > bound:
            break
    return found, scores[found]


def largest_products(vectors: DataFrame, vec_id: str, vector: str, is_query: Column, k: int, scale: int = 1024) -> DataFrame:
    """For every row where ``is_query`` holds, the ``k`` other rows with the largest inner products.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, an integer product of components
    rounded down to 1/``scale``. Equal scores go to the smaller id. Vectors that are null or hold
    null or non-finite components take no part; missing components of shorter vectors count as 0.
    A row is no candidate for its own id.

    Candidates are dealt over blocks by a hash of their id. Each block gives every query its best
    ``k``, and these are ranked.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), quantized(vector, scale).alias("v"), is_query.alias("query"))
    rows = stored(rows.where("v is not null and vec_id is not null"), "vectors")
    n, queries, width = rows.agg(F.count("*"), F.count_if("query"), F.max(F.size("v"))).first()
    blocks, parts = 1 + n // BLOCK_ROWS, 1 + queries // QUERY_ROWS
    hashed = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    sides = (rows.select(hashed(blocks).alias("block"), every(parts).alias("part"), "vec_id", "v", F.lit(False).alias("query"))
             .union(rows.where("query").select(every(blocks).alias("block"), hashed(parts).alias("part"), "vec_id", "v", F.lit(True).alias("query"))))

    def search(block: pd.DataFrame) -> pd.DataFrame:
        asked, there = block[block["query"]], block[~block["query"]]
        ids, values = there["vec_id"].to_numpy(np.int64), matrix(there["v"], width)
        order, out = np.argsort(values, axis=0, kind="stable"), []
        for query_id, query in zip(asked["vec_id"].to_numpy(np.int64), matrix(asked["v"], width)):
            found, scores = best_of_block(query, ids, values, order, query_id, k)
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[found], "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    best = sides.groupBy("block", "part").applyInPandas(search, "query_id long, vec_id long, score long")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
