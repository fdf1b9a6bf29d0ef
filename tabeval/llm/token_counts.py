"""Token counts of texts by byte-pair merging, without producing token ids."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabeval.llm.byte_pairs import PieceReader, Vocabulary, pair_of


def merged_length(word: bytes, vocabulary: Vocabulary) -> int:
    """How many symbols are left of ``word`` when no more pair can merge.

    The symbols form a linked list and their pairs a heap. The pair of lowest rank merges first, the
    leftmost of equal ones; each merge takes one symbol away.
    """
    size, ranks, by_rank = len(word), vocabulary.ranks, vocabulary.by_rank
    symbols = [vocabulary.symbols[b] for b in word]
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    # An entry of the heap is a rank and a place in one number.
    heap = [ranks[pair] << 32 | at for at, pair in enumerate(map(pair_of, symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    left = size
    while heap:
        entry = heapq.heappop(heap)
        at, (pair, merged) = entry & 0xFFFFFFFF, by_rank[entry >> 32]
        following = after[at]
        if following >= size or symbols[at] << 32 | symbols[following] != pair:
            continue  # one of the two has merged since
        left -= 1
        symbols[at], symbols[following] = merged, -1
        following = after[at] = after[following]
        if following < size:
            before[following] = at
            pair = merged << 32 | symbols[following]
            if pair in ranks:
                heapq.heappush(heap, ranks[pair] << 32 | at)
        if (previous := before[at]) >= 0:
            pair = symbols[previous] << 32 | merged
            if pair in ranks:
                heapq.heappush(heap, ranks[pair] << 32 | previous)
    return left


@lru_cache(maxsize=2)
def counter(spec: str):
    """A function from text to its number of tokens; kept by the Python worker for its next tasks."""
    vocabulary = Vocabulary(spec)
    read = PieceReader(lambda word: merged_length(word.encode(), vocabulary), sum)

    def count(text: str | None) -> int:
        sections = vocabulary.special_pattern.split(text or "")
        return len(sections) - 1 + sum(sum(read(section)) for section in sections)

    return count


def token_count(text: str | Column, tokenizer: str) -> Column:
    """The number of tokens of ``text`` under a byte-level BPE vocabulary (the path of its JSON file).

    A null text counts as empty: 0 tokens. The string of a special token inside a text is one token.
    The file is read here once and travels with the tasks.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = counter(spec)
        for texts in batches:
            yield pd.Series([of(text) for text in texts], dtype="int64")

    return count(F.col(text) if isinstance(text, str) else text)
