"""Short codes for vectors: each part of a vector becomes the index of the nearest entry in a codebook of its position.

Codebooks are learned by Lloyd's method in whole numbers, so every run gives the same result. A part
whose entry stayed where it was keeps its exact distance to it, and only entries that moved can be
nearer; only the other parts look through the whole codebook again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabeval.llm.storage import stored

# Larger components count as this one, so that sums of squares fit 64 bits.
LARGEST = float(1 << 26)


def reassign(parts: np.ndarray, code: np.ndarray, distance: np.ndarray, book: np.ndarray, moved: np.ndarray) -> None:
    """Set ``code`` and squared ``distance`` of ``parts`` (one for each row) to the nearest entry of ``book``; ties go to the lower index.

    They hold the last assignment. Parts whose entry isn't marked in ``moved`` are only compared with those that are.
    """
    stale = moved[code]
    distance[stale] = np.iinfo(np.int64).max
    for entry in range(len(book)):
        rows = slice(None) if moved[entry] else np.flatnonzero(stale)
        far = ((parts[rows] - book[entry]) ** 2).sum(1)
        nearer = (far < distance[rows]) | ((far == distance[rows]) & (entry < code[rows]))
        code[rows], distance[rows] = np.where(nearer, entry, code[rows]), np.where(nearer, far, distance[rows])


def assign(vectors: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """One pass that brings ``code`` and ``distances`` of all vectors up to date with ``books`` (part, entry, position)."""
    count = len(books)

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            parts = np.stack(batch["components"]).reshape(len(batch), count, -1)
            code = np.frombuffer(b"".join(batch["code"]), "u1").reshape(-1, count).astype(int)
            distance = np.array(np.stack(batch["distances"]))
            for at in range(count):
                reassign(parts[:, at], code[:, at], distance[:, at], books[at], moved[at])
            yield batch.assign(code=[row.tobytes() for row in code.astype("u1")], distances=list(distance))

    return stored(vectors.mapInPandas(nearest, vectors.schema), "vector_codes")


def means(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with each entry moved to the mean of its parts, rounded down; unused ones stay."""
    count, entries, width = books.shape

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((count, entries, width + 1), "int64")
        for batch in batches:
            if len(batch):
                parts = np.stack(batch["components"]).reshape(len(batch), count, width)
                code = np.frombuffer(b"".join(batch["code"]), "u1").reshape(-1, count)
                for at in range(count):
                    np.add.at(sums[at, :, :width], code[:, at], parts[:, at])
                    sums[at, :, width] += np.bincount(code[:, at], minlength=entries)
        yield pd.DataFrame({"at": np.arange(sums.size), "value": sums.ravel()})

    # The result has one row for each number in the codebooks, however many vectors there are.
    found = vectors.select("components", "code").mapInPandas(partial, "at long, value long").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    sums = found.sort_values("at")["value"].to_numpy("int64").reshape(count, entries, width + 1)
    used = sums[..., width:] > 0
    return np.where(used, sums[..., :width] // np.maximum(sums[..., width:], 1), books)


def encode(rows: DataFrame, key: str, vector: str, label: str, scale: int, parts: int, entries: int, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors (``key``, ``label``, ``code``, ``error``) and the codebooks (part, entry, position).

    A component x counts as floor(``scale`` * x). Vectors are cut into equal ``parts``; shorter ones, or
    all if the parts don't come out even, are filled up with zeros. The vectors with the smallest keys are the first entries, at most 256,
    or fewer if there are fewer vectors. ``code`` has a byte for each part, ``error`` is the squared
    distance. Null vectors and vectors with a null or non-finite component get no code. A repeated
    key is coded each time. Without any vector, both results are empty.
    """
    x = F.col(vector)
    usable = x.isNotNull() & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    whole = F.transform(x, lambda v: F.floor(F.greatest(F.least(v.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST))))
    kept = rows.where(usable).select(F.col(key).alias("_key"), F.col(label).alias("_label"), whole.alias("components"))
    width = -(-(kept.agg(F.max(F.size("components"))).first()[0] or 0) // parts) or 1
    filled = F.concat("components", F.array_repeat(F.lit(0).cast("long"), F.lit(parts * width) - F.size("components")))
    vectors = stored(kept.select("_key", "_label", filled.alias("components"), F.lit(bytes(parts)).alias("code"),
                                 F.array_repeat(F.lit(0).cast("long"), parts).alias("distances")), "vectors")
    first = vectors.select("_key").orderBy("_key").limit(entries).agg(F.max("_key")).first()[0]
    start = vectors.where(F.col("_key") <= F.lit(first)).orderBy("_key", "components").limit(entries).select("components").toPandas()["components"]
    books = np.array(start.tolist(), "int64").reshape(len(start), parts, width).transpose(1, 0, 2)
    if len(start):
        moved = np.ones(books.shape[:2], bool)
        for _ in range(rounds):
            vectors = assign(vectors, books, moved)
            before, books = books, means(vectors, books)
            moved = (books != before).any(2)
        vectors = assign(vectors, books, moved)
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d)
    return vectors.select(F.col("_key").alias(key), F.col("_label").alias(label), "code", error.alias("error")), books
