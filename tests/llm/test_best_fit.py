"""Best-fit packing: every token once, little padding, the same with one task as with many."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort

import numpy as np
import pytest

from tabeval.llm import best_fit

# Made-up texts: empty, blank, special strings, odd white space, signs that change under normalization.
ODD = [None, "", "  ", "a", "<|endoftext|> x<|startoftext|>y", "Don't WE'LL\x1cstop  now　ok", "é ́x ΑΣ İ 日本語 😀", "12345 1,000.5%", "ab" * 3000, "The cat\tsat\n\non the mat. " * 300]


def one_by_one(lengths, window):
    """Sequences that sequential best fit takes, longest first."""
    gaps, opened = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect_left(gaps, length)
        opened += at == len(gaps)
        insort(gaps, (window if at == len(gaps) else gaps.pop(at)) - length)
    return opened


def test_documents_come_back_whole(spark):
    from tokenizers import Tokenizer

    vocabulary, window = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 256
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(ODD)], "doc_id int, text string, offset int")
    found = best_fit.pack(best_fit.cut_long(docs, "doc_id", "text", vocabulary, window, 1), "length", window).toPandas()
    for i, text in enumerate(ODD):
        ids = [*Tokenizer.from_file(vocabulary).encode(text or "", add_special_tokens=False).ids, 1]
        pieces = found[found["doc_id"] == i].sort_values("piece")
        cut = [ids[at:at + window] for at in range(0, len(ids), window)]
        assert pieces["ids_crc32"].tolist() == [zlib.crc32(np.array(c, "<u4").tobytes()) for c in cut]
        assert pieces["length"].tolist() == list(map(len, cut)) and pieces["start"].tolist() == list(range(0, len(ids), window))


@pytest.mark.parametrize("share", [300, 20_000])
def test_every_piece_is_placed_once_and_tightly(spark, monkeypatch, share):
    monkeypatch.setattr(best_fit, "SHARE", share)
    rng = np.random.default_rng(4)
    # A third has one length, and rows repeat.
    lengths = np.concatenate([rng.integers(1, 101, 1500), np.full(1000, 34), rng.integers(1, 5, 500)]).tolist()
    df = spark.createDataFrame([(i // 2, n, "x") for i, n in enumerate(lengths)], "id int, n int, sequence_id string")
    found = best_fit.pack(df, "n", 100).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(zip(found["id"], found["n"])) == sorted((i // 2, n) for i, n in enumerate(lengths))
    ends = found.groupby("sequence_id")["n"].cumsum()
    assert (ends - found["n"] == found["offset"]).all() and ends.max() <= 100
    assert found["sequence_id"].nunique() <= one_by_one(lengths, 100) * 1.01 + 1


def test_nothing_to_pack(spark):
    assert best_fit.pack(spark.createDataFrame([], "id int, n int"), "n", 100).count() == 0
