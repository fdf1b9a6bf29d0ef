"""Packing tokenized documents into training sequences of one length.

Documents are cut at whole windows; what is left of each is shorter than a window. Only the
histogram of those lengths is needed to plan the packing, and it never has more entries than a
window has tokens, whatever the size of the corpus.
"""

from __future__ import annotations

import json
import struct
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabeval.llm.byte_pairs import PieceReader, Vocabulary, byte_letters
from tabeval.llm.storage import number_within, stored


@lru_cache(maxsize=2)
def encoder(spec: str):
    """A function from text to its token ids as little-endian 32-bit integers, equal to those of ``Tokenizer.encode``.

    Merging by the id of the result gives the same tokens as the list of merges, if that list is in the order of ids.
    """
    import tiktoken

    vocabulary, numbers = Vocabulary(spec), {letter: byte for byte, letter in enumerate(byte_letters())}
    made = [merged for _, merged in vocabulary.by_rank]
    if made != sorted(set(made)):
        raise ValueError("the merges of the vocabulary aren't in the order of their ids")
    ranks = {bytes(map(numbers.__getitem__, token)): i for token, i in json.loads(spec)["model"]["vocab"].items() if token not in vocabulary.special}
    # Pre-tokens are cut before, as this library's own cutting fails on millions of spaces in a row.
    merges = tiktoken.Encoding("merges", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def measure(word: str) -> bytes:
        ids = merges.encode_ordinary(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    read = PieceReader(measure, b"".join)
    special = {text: struct.pack("<I", i) for text, i in vocabulary.special.items()}

    def encode(text: str | None) -> bytes:
        text, out, at = text or "", [], 0
        for found in vocabulary.special_pattern.finditer(text):
            out += [*read(text[at:found.start()]), special[found[0]]]
            at = found.end()
        return b"".join([*out, *read(text[at:])])

    return encode


def cut_documents(docs: DataFrame, doc_id: str, text: str, tokenizer: str, window: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """Tokenize documents and cut them into pieces of at most ``window`` tokens.

    Returns a row per piece: ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` and ``doc_tokens``; ``ids`` too if ``with_ids``. Each document ends with
    ``end_id``, so a null or empty text still gives one piece of one token.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    kind = "crcs array<long>, doc_tokens long" + ", ids array<array<long>>" * with_ids

    @F.pandas_udf(kind)
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(spec), np.uint32(end_id).astype("<u4").tobytes()
        for texts in batches:
            rows = []
            for value in texts:
                data = encode(value) + end
                parts = [data[i:i + 4 * window] for i in range(0, len(data), 4 * window)]
                rows.append(([zlib.crc32(p) for p in parts], len(data) // 4)
                            + (([np.frombuffer(p, "<u4").astype("int64") for p in parts],) if with_ids else ()))
            yield pd.DataFrame(rows, columns=["crcs", "doc_tokens", "ids"][:2 + with_ids])

    tokens = docs.select(F.col(doc_id).alias("doc_id"), cut(F.col(text)).alias("_t"))
    pieces = tokens.select("doc_id", F.posexplode("_t.crcs").alias("_at", "ids_crc32"), "_t")
    start = F.col("_at").cast("long") * window
    return pieces.select("doc_id", start.alias("start"), F.least(F.lit(window), F.col("_t.doc_tokens") - start).alias("length"),
                         "ids_crc32", F.col("_t.doc_tokens").alias("doc_tokens"),
                         *([F.element_at("_t.ids", F.col("_at") + 1).alias("ids")] if with_ids else []))


def fillings(lengths: np.ndarray, window: int, depth: int = 4, variants: int = 8) -> list[tuple[int, ...]]:
    """Combinations of up to ``depth`` of the given lengths that fill a window exactly.

    All pairs, and for each length some of the deeper ones: its partners are taken evenly from the
    lengths there are.
    """
    there = {int(x) for x in lengths}
    found = {(window,)} & {(x,) for x in there}
    some = [int(x) for x in lengths[np.linspace(0, len(lengths) - 1, min(len(lengths), variants)).astype(int)]]
    for k in range(2, depth + 1):
        for first in there:
            for rest in combinations_with_replacement(some, k - 2):
                last = window - first - sum(rest)
                if last in there:
                    found.add(tuple(sorted((first, *rest, last), reverse=True)))
    return sorted(found, reverse=True)


def repeat_counts(fill: list[tuple[int, ...]], histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """How often to use each filling: non-negative least squares against the histogram.

    All numbers are non-negative, so multiplicative updates keep the counts so and never raise the error.
    """
    window = len(histogram) - 1
    at = np.zeros((len(fill), max(map(len, fill))), int)
    for row, lengths in enumerate(fill):
        at[row, :len(lengths)] = lengths
    used = (at > 0).astype(float)
    wanted = (histogram[at] * used).sum(1)
    x = np.ones(len(fill))
    for _ in range(rounds):
        made = np.bincount(at.ravel(), (used * x[:, None]).ravel(), window + 1)
        x *= wanted / np.maximum((made[at] * used).sum(1), 1e-9)
    return x


def plan_sequences(histogram: np.ndarray) -> pd.DataFrame:
    """Place every piece of a length histogram (index: length) into windows of ``len(histogram) - 1`` tokens.

    Returns ranges of pieces: those of ``length`` numbered ``first`` to ``first + count - 1`` go one each
    to the sequences from ``sequence`` on, at ``offset``. Least squares settles how often to repeat
    exact fillings; what its rounding leaves is packed greedily, longest first, each gap taking the
    longest piece that fits.
    """
    window, left, used = len(histogram) - 1, histogram.astype(np.int64).copy(), np.zeros(len(histogram), np.int64)
    rows, sequence = [], 0

    def place(lengths: list[int] | tuple[int, ...], times: int) -> None:
        nonlocal sequence
        offset = 0
        for length in lengths:
            rows.append((length, used[length], times, sequence, offset))
            used[length] += times
            left[length] -= times
            offset += length
        sequence += times

    def possible(lengths) -> int:
        return min(int(left[x]) // lengths.count(x) for x in set(lengths))

    if fill := fillings(np.flatnonzero(left), window) if left.any() else []:
        x = repeat_counts(fill, histogram)
        for k in np.argsort(-x, kind="stable"):
            if times := min(round(x[k]), possible(fill[k])):
                place(fill[k], times)
    there = np.flatnonzero(left).tolist()
    while there:
        lengths, taken = [there[-1]], {there[-1]: 1}
        gap, upto = window - there[-1], len(there)
        while gap and (upto := bisect_right(there, gap, 0, upto)):
            best = there[upto - 1]
            if taken.get(best, 0) < left[best]:
                lengths.append(best)
                taken[best] = taken.get(best, 0) + 1
                gap -= best
            else:
                upto -= 1
        place(lengths, possible(lengths))
        there = [x for x in there if left[x]]
    return pd.DataFrame(rows, columns=["length", "first", "count", "sequence", "offset"], dtype="int64")


def pack(pieces: DataFrame, window: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``window`` tokens.

    Pieces in one sequence lie side by side from offset 0; every piece is placed once. ``pieces``
    needs ``doc_id`` and ``start`` to number pieces of equal length; extra columns stay. An empty
    table gives an empty one.
    """
    pieces = stored(pieces, "packing")
    histogram = np.zeros(window + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row for each length up to the window
        histogram[row["length"]] = row["count"]
    plan = plan_sequences(histogram).sort_values(["length", "first"])
    starts = plan["length"].to_numpy() * (1 << 48) + plan["first"].to_numpy()
    sequences, firsts, offsets = (plan[c].to_numpy() for c in ("sequence", "first", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, length.to_numpy() * (1 << 48) + number.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + number.to_numpy() - firsts[at], "offset": offsets[at]})

    numbered = number_within(pieces, "length", ["doc_id", "start"], "_number")
    return (numbered.withColumn("_place", place("length", "_number"))
            .select(*pieces.columns, F.col("_place.sequence_id").alias("sequence_id"), F.col("_place.offset").alias("offset")))
