"""Near-duplicate documents by SimHash fingerprints, compared at the anchors of a covering code.

A fingerprint has 64 bits in three sections of at most 22. If two differ in at most ``4`` bits, some
section differs in at most one. Each section is looked at as a word of 23 bits under the binary Golay
code, whose 4,096 code words lie within three bits of every word. A fingerprint is at home at the
code word nearest to each of its sections and is copied to all code words within one bit more, so
every pair that counts meets at a home of either. Only there are fingerprints compared.

For each fingerprint about ten copies are made, however many there are, and each is compared with
about one in 250 of the others.
"""

from __future__ import annotations

from functools import lru_cache, partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabeval.llm.components import components
from tabeval.llm.storage import stored

LARGEST_DISTANCE = 4
SECTIONS = ((0, 22), (22, 21), (43, 21))  # first bit and number of bits

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the binary Golay code of length 23.
GENERATOR = 0b110001110101
RADIUS = 3

BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a whole text as an unsigned number; 0 for a text without words.

    Words are runs without ASCII white space, with A-Z in lower case. A text with fewer words than
    a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = b"".join(map(partial(xxhash.xxh64_digest, seed=42), map(b" ".join, shingles)))
    parts = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    values = np.bincount((parts + np.arange(0, 2048, 256)).ravel(), minlength=2048).reshape(8, 256)
    ones = (values @ BITS).ravel()
    return int.from_bytes(np.packbits(2 * ones > len(parts)).tobytes(), "big")


def simhash(text: str | Column, shingle_words: int) -> Column:
    """The fingerprint of ``text`` as a long with the same bits."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(F.col(text) if isinstance(text, str) else text)


@lru_cache(maxsize=1)
def golay_patterns() -> tuple[np.ndarray, np.ndarray]:
    """For each of 2,048 remainders the bit patterns that lead to code words near by, the shortest first; and their number."""
    remainder = {}

    def of(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - 11)
        return word

    single = [of(1 << bit) for bit in range(23)]
    for weight in range(RADIUS + 2):
        for bits in combinations(range(23), weight):
            rest = 0
            for bit in bits:
                rest ^= single[bit]
            remainder.setdefault(rest, []).append(sum(1 << bit for bit in bits))
    count = np.array([len(remainder[r]) for r in range(2048)])
    patterns = np.zeros((2048, count.max()), np.int64)
    for r, found in remainder.items():
        patterns[r, :len(found)] = found
    return patterns, count


def remainders(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator, all at once."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


def anchors(fingerprints: np.ndarray) -> list[list[int]]:
    """The anchors of unsigned 64-bit fingerprints: for each section its home first, then the others in reach.

    Homes are odd numbers, copies even ones; halving gives the anchor.
    """
    patterns, count = golay_patterns()
    rows: list[list[int]] = [[] for _ in fingerprints]
    for section, (first, size) in enumerate(SECTIONS):
        words = (fingerprints >> np.uint64(first) & np.uint64((1 << size) - 1)).astype(np.int64)
        rest = remainders(words)
        codes = (section << 23 | (words[:, None] ^ patterns[rest])) * 2
        codes[:, 0] += 1
        for row, some, n in zip(rows, codes.tolist(), count[rest].tolist()):
            row += some[:n]
    return rows


def local_links(here: np.ndarray, there: np.ndarray, distance: int) -> pd.DataFrame:
    """Compare all of ``here`` with all of ``there`` and return links that join what is near, one at most for each value."""
    near, values = [], np.unique(np.concatenate([here, there]))
    for start in range(0, len(here), 256):
        some = here[start:start + 256]
        close = np.bitwise_count(some[:, None] ^ there[None, :]) <= distance
        for i in np.flatnonzero(close.sum(1) > (np.isin(some, there))):
            near.append(np.searchsorted(values, np.append(there[close[i]], some[i])))
    smallest = np.arange(len(values))
    changed = bool(near)
    while changed:
        changed = False
        for group in near:
            low = smallest[group].min()
            if (smallest[group] != low).any():
                smallest[group] = low
                changed = True
    linked = np.flatnonzero(smallest != np.arange(len(values)))
    return pd.DataFrame({"a": values[linked].view(np.int64), "b": values[smallest[linked]].view(np.int64)})


# A comparison holds at most about so many fingerprints of each side; anchors with more are compared in squares.
SQUARE = 2_000

# Squares are handed to Python together, about so many copies of fingerprints at a time.
TASK_COPIES = 50_000


def near_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct values of ``fp`` that are at most ``distance`` bits apart."""
    if not 0 <= distance <= LARGEST_DISTANCE:
        raise ValueError(f"the sections allow a distance of at most {LARGEST_DISTANCE} bits")

    @F.pandas_udf("array<int>")
    def reached(fps: pd.Series) -> pd.Series:
        return pd.Series(anchors(fps.to_numpy(np.int64).view(np.uint64)))

    copies = fingerprints.select("fp", F.explode(reached("fp")).alias("_at"))
    copies = stored(copies.select("fp", (F.col("_at") % 2 == 1).alias("home"), F.shiftright("_at", 1).alias("anchor")), "anchors")
    sizes = copies.groupBy("anchor").agg(F.ceil(F.count("*") / SQUARE).cast("int").alias("squares"))  # 12,288 anchors at most
    dealt = copies.join(F.broadcast(sizes), "anchor").withColumn("own", F.pmod(F.xxhash64("fp"), "squares"))
    other = F.explode(F.sequence(F.lit(0), F.col("squares") - 1))
    sides = (dealt.where("home").select("anchor", F.col("own").alias("i"), other.alias("j"), "fp", F.lit(True).alias("home"))
             .union(dealt.select("anchor", other.alias("i"), F.col("own").alias("j"), "fp", F.lit(False).alias("home"))))

    def compare(squares: pd.DataFrame) -> pd.DataFrame:
        squares = squares.sort_values("square")
        fps, home = squares["fp"].to_numpy(np.int64).view(np.uint64), squares["home"].to_numpy(bool)
        starts = np.flatnonzero(np.diff(squares["square"].to_numpy(), prepend=squares["square"].iloc[0] - 1))
        return pd.concat([local_links(f[h], f[~h], distance) for f, h in zip(np.split(fps, starts[1:]), np.split(home, starts[1:]))])

    tasks = 16 + copies.count() // TASK_COPIES
    square = F.xxhash64("anchor", "i", "j")
    return (sides.select(square.alias("square"), F.pmod(square, F.lit(tasks)).alias("task"), "fp", "home")
            .groupBy("task").applyInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, doc_id: str, text: str, shingle_words: int, distance: int) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; ``component_id`` is
    the smallest ``doc_id`` that links reach. Null and blank texts have fingerprint zero and are
    linked like any other. Rows that repeat a ``doc_id`` stay.
    """
    docs = stored(docs.select(F.col(doc_id).alias("doc_id"), simhash(text, shingle_words).alias("fp")), "fingerprints")
    groups = stored(docs.groupBy("fp").agg(F.min("doc_id").alias("first")), "fingerprint_groups")
    roots = components(near_links(groups, distance))
    rooted = groups.join(roots, groups["fp"] == roots["node"], "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    found = rooted.join(lowest, "root").select(F.col("fp").alias("_fp"), "component_id")
    return (docs.join(found, F.col("fp") == F.col("_fp"))
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))
