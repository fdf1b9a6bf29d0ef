"""Byte-level BPE vocabularies: reading one and cutting texts into pieces that merge on their own."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from itertools import chain

import regex

# The split pattern of byte-level BPE vocabularies; no merge crosses its matches.
PRETOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# A match of PRETOKEN always starts at a space before a visible character, so a text can be cut there.
CUT = re.compile(r" (?=\S)")


def byte_letters() -> list[str]:
    """The character that stands for each byte: printable Latin-1 ones stand for themselves, the rest follow from 256."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    moved = iter(range(256, 512))
    return [chr(b if b in own else next(moved)) for b in range(256)]


def pair_of(left: int, right: int) -> int:
    return left << 32 | right


class Vocabulary:
    """The merges and special tokens of a byte-level BPE vocabulary, given as the text of its JSON file."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model, before = parsed["model"], parsed["pre_tokenizer"] or {}
        if parsed["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or model.get("ignore_merges"):
            raise ValueError("only plain byte-level BPE vocabularies without a normalizer or a prefix space are supported")
        ids = model["vocab"]
        self.symbols = [ids[letter] for letter in byte_letters()]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        # A pair of symbols is one number, so that looking it up is cheap. By rank: the pair and what it becomes.
        self.by_rank = [(pair_of(ids[a], ids[b]), ids[a + b]) for a, b in pairs]
        self.ranks = {pair: rank for rank, (pair, _) in enumerate(self.by_rank)}
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        longest = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("|".join(map(re.escape, longest)) if longest else r"(?!)")


class Remembered(dict):
    """Results by piece of text. It starts afresh when it is full, so its memory is bounded; long pieces aren't kept."""

    def __init__(self, measure: Callable, limit: int = 800_000, longest: int = 64):
        super().__init__()
        self.measure, self.limit, self.longest = measure, limit, longest

    def __missing__(self, piece):
        value = self.measure(piece)
        if len(piece) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = value
        return value


class PieceReader:
    """Gives ``join`` of what ``measure`` gives for the pre-tokens of each piece of a text.

    Pieces and pre-tokens that were seen lately are looked up.
    """

    def __init__(self, measure: Callable[[str], object], join: Callable[[Iterator], object]):
        words = Remembered(measure, limit=300_000)
        self.first = Remembered(lambda piece: join(map(words.__getitem__, PRETOKEN.findall(piece))), limit=20_000)
        self.rest = Remembered(lambda piece: join(map(words.__getitem__, PRETOKEN.findall(" " + piece))))

    def __call__(self, text: str) -> Iterator:
        first, *rest = CUT.split(text)
        return chain((self.first[first],), map(self.rest.__getitem__, rest))
