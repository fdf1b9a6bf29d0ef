"""Packing documents into as few training sequences as best fit finds, with all tasks working at once.

Packing goes in rounds. In each, documents and the gaps of open sequences are sorted by size over
all tasks and dealt by their rank, so that every task holds a like share of all sizes. A task then
sweeps its gaps and documents in ascending order. What fits nowhere there goes on to the next round.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabeval.llm.storage import number_in_order, stored
from tabeval.llm.word_pairs import encoder

# Documents and gaps that one task sweeps, about.
SHARE = 20_000


def cut_long(docs: DataFrame, doc_id: str, text: str, tokenizer: str, window: int, end_id: int) -> DataFrame:
    """Tokenize documents, each with ``end_id`` after it, and cut those longer than ``window`` into pieces of that length.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids_crc32``. A null or empty text gives one piece of one token.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()

    @F.pandas_udf("array<struct<length: long, ids_crc32: long>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode, end = encoder(spec), struct.pack("<I", end_id)
        for texts in batches:
            rows = []
            for value in texts:
                data = encode(value) + end
                pieces = [data[i:i + 4 * window] for i in range(0, len(data), 4 * window)]
                rows.append([{"length": len(p) // 4, "ids_crc32": zlib.crc32(p)} for p in pieces])
            yield pd.Series(rows, dtype=object)

    pieces = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(cut(F.col(text))).alias("piece", "_cut"))
    return pieces.select("doc_id", "piece", (F.col("piece").cast("long") * window).alias("start"), "_cut.length", "_cut.ids_crc32")


def sweep(lengths: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Match documents to gaps, both ascending: the gap of each document, or -1, and how many equal ones lie there before it.

    From the smallest gap on, each takes the longest documents that fit and aren't taken yet, as many
    of one length as have room. Equal documents and equal gaps are matched by rank.
    """
    found, before = np.full(len(lengths), -1), np.zeros(len(lengths), int)
    sizes, starts = np.unique(lengths, return_index=True)
    ranges = list(zip(sizes.tolist(), starts.tolist(), [*starts[1:].tolist(), len(lengths)]))[::-1]
    waiting = []
    sizes, starts = np.unique(gaps, return_index=True)
    for gap, at, end in zip(sizes.tolist(), starts.tolist(), [*starts[1:].tolist(), len(gaps)]):
        while ranges and ranges[-1][0] <= gap:
            waiting.append(ranges.pop())
        while at < end and waiting:
            length, first, last = waiting.pop()
            each = gap // length
            taken = min(last - first, (end - at) * each)
            rank = np.arange(taken)
            found[last - taken:last], before[last - taken:last] = at + rank // each, rank % each
            at += -(-taken // each)
            if taken < last - first:
                waiting.append((length, first, last - taken))
    return found, before


def settle(lengths: np.ndarray, gaps: np.ndarray, window: int, last: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sweep until nothing fits any more: the sequence and the offset in it of each document, and the gap left in each sequence.

    Sequences are numbered as in ``gaps``, which end at the window, and new ones follow; -1 is none.
    New ones are opened for as many tokens as surely fill them, and in the ``last`` round for the rest too.
    """
    gaps, place, offset = gaps.copy(), np.full(len(lengths), -1), np.zeros(len(lengths), int)
    while (left := np.flatnonzero(place < 0)).size:
        left, order = left[np.argsort(lengths[left], kind="stable")], np.argsort(gaps, kind="stable")
        found, before = sweep(lengths[left], gaps[order])
        left, found, before = left[found >= 0], order[found[found >= 0]], before[found >= 0]
        if left.size:
            place[left], offset[left] = found, window - gaps[found] + before * lengths[left]
            np.subtract.at(gaps, found, lengths[left])
        elif more := int(lengths[place < 0].sum()) // window or int(last):
            gaps = np.append(gaps, np.full(more, window))
        else:
            break
    return place, offset, gaps


def pack(pieces: DataFrame, length: str, window: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose ``length`` is 1 to ``window`` tokens.

    Pieces in one sequence lie side by side from offset 0. Every row is placed once, repeated ones
    each for themselves. Other columns stay, but older ones of those two names don't. No rows give no rows.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    # The hash spreads pieces of one length over several ranges.
    ranked = stored(number_in_order(stored(pieces.select(*kept, F.xxhash64(*kept).alias("_mix")), "pieces"), [length, "_mix"], "_id"), "best_fit")
    waiting = ranked.select("_id", F.col(length).cast("long").alias("_size"), F.lit(False).alias("_gap"), F.col("_id").alias("_rank"))
    placed, last = [], False
    while not last:
        shares = 1 + waiting.count() // SHARE
        last = shares == 1

        def place(rows: pd.DataFrame, *, last: bool = last) -> pd.DataFrame:
            rows = rows.sort_values(["_gap", "_rank"])
            docs, gaps = rows[~rows["_gap"]], rows[rows["_gap"]]
            at, offset, left = settle(docs["_size"].to_numpy(), gaps["_size"].to_numpy(), window, last)
            names = np.append(gaps["_id"].to_numpy(), np.zeros(len(left) - len(gaps), "int64"))
            opened = (offset == 0) & (at >= len(gaps))
            names[at[opened]] = docs["_id"].to_numpy()[opened]  # a sequence is named after its first piece
            out = docs.assign(sequence_id=np.where(at >= 0, names[at] if len(names) else -1, -1), offset=offset)
            # No more gaps than pieces can be of use to the next round; the widest serve most.
            widest = np.argsort(-left, kind="stable")[:int((at < 0).sum())]
            open_ = pd.DataFrame({"_id": names[widest], "_size": left[widest], "_gap": True, "sequence_id": -1, "offset": 0})
            return pd.concat([out, open_[open_["_size"] > 0]])[["_id", "_size", "_gap", "sequence_id", "offset"]]

        swept = stored(waiting.groupBy(F.pmod("_rank", F.lit(shares))).applyInPandas(
            place, "_id long, _size long, _gap boolean, sequence_id long, offset long"), "best_fit")
        placed.append(swept.where("sequence_id >= 0").select("_id", "sequence_id", "offset"))
        if not last:
            waiting = number_in_order(swept.where("sequence_id < 0").select("_id", "_size", "_gap"), ["_gap", "_size", "_id"], "_rank")
    return ranked.join(reduce(DataFrame.union, placed), "_id").select(*kept, "sequence_id", "offset")
