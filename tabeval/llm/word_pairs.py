"""Fast token ids for BPE vocabularies that lower the case, drop white space and mark the ends of words."""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import regex

from tabeval.llm.byte_pairs import Remembered, byte_letters

END = "</w>"

# Pieces that need no normalization but lower case. Special tokens, and long words, are left to the tokenizer itself.
PLAIN = re.compile(r"(?!.*<\|)[\x00-\xff]{0,200}\Z", re.DOTALL)

# The split pattern of such vocabularies, with the white space there is among the first 256 characters.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\t-\r \x85\xa0\p{L}\p{N}]+")


@lru_cache(maxsize=2)
def encoder(spec: str) -> Callable[[str], bytes]:
    """A function from text to its ids as little-endian 32-bit integers, equal to those of ``Tokenizer.encode``.

    ``spec`` is the text of the vocabulary's JSON file. No token reaches over white space, so a text
    is cut there; pieces that were seen lately are looked up.
    """
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer, model, numbers = Tokenizer.from_str(spec), json.loads(spec)["model"], {letter: byte for byte, letter in enumerate(byte_letters())}
    vocabulary = model["vocab"]
    made = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if made != sorted(set(made)) or model.get("end_of_word_suffix") != END:
        raise ValueError("the vocabulary must mark the ends of words, and its merges must be in the order of their ids")
    # A line feed stands for the end of a word, as it is in none.
    ranks = {bytes(map(numbers.__getitem__, token.removesuffix(END))) + b"\n" * token.endswith(END): i for token, i in vocabulary.items()}
    merges = tiktoken.Encoding("merges", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def measure(piece: str) -> bytes:
        if PLAIN.match(piece):
            ids = [i for word in WORD.findall(piece.lower()) for i in merges.encode_ordinary(word + "\n")]
        else:
            ids = tokenizer.encode(piece, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    known = Remembered(measure)

    def encode(text: str | None) -> bytes:
        return b"".join(map(known.__getitem__, (text or "").replace("\n", " ").replace("\t", " ").split(" ")))

    return encode
