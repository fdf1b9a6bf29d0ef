"""Text quality without labels: heuristic labellers vote, their accuracies are estimated, and a scorer learns from the outcome.

No labeller is trusted by itself. Expectation-maximisation finds how often each is right from how
they agree over all documents. The resulting probabilities are the labels that a linear scorer on
hashed token shapes is trained on; it also judges documents on which most labellers abstain.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabeval.llm.byte_pairs import Remembered
from tabeval.llm.linear import fit_logistic, predict
from tabeval.llm.storage import stored

BUCKETS = 128
GOOD, BAD, ABSTAIN = 1, 0, 2

# Labellers look for clear faults, each for its own kind. Without this bound, a kind of fault that only
# few of them see would pass for a habit of good documents.
FALSE_ALARMS = 0.01


def shape(token: str) -> str:
    """Letters become A or a, digits 0, other characters stay; runs are cut to one letter or two signs."""
    out = re.sub(r"[^\W\d_]", lambda m: "A" if m[0].isupper() else "a", token)
    out = re.sub(r"\d", "0", out)
    return re.sub(r"([^\w])\1+", r"\1\1", re.sub(r"(\w)\1+", r"\1", out))


def bucket(form: str) -> int:
    return zlib.crc32(form.encode()) % (BUCKETS - FLAGS)


def traits(token: str) -> int:
    """The hash bucket of a token's shape, plus ``BUCKETS`` times a set of flags.

    Flags: 1 in capitals; 2 odd signs in a word; 4 no letter or digit; 8 a word as prose has it, with
    ordinary punctuation at most; 16 such a word of up to three letters, as most function words are.
    """
    if token.isalpha() and token[1:].islower():
        return bucket("Aa" if token[0].isupper() else "a") + BUCKETS * (8 + 16 * (len(token) <= 3))
    form = shape(token)
    bare = not re.search(r"\w", token)
    capitals = "a" not in form and token.isupper() and len(token) > 1
    odd = not bare and bool(re.search(r"[^\w\s.,;:!?'\"()\-’“”«»¿¡…–—]|([^\w.])\1", token))
    plain = not (bare or capitals or odd)
    return bucket(form) + BUCKETS * (capitals + 2 * odd + 4 * bare + 8 * plain + 16 * (plain and len(token) <= 3))


FLAGS = 6
HAS = np.arange(32)[:, None] >> np.arange(5) & 1


def votes(n: int, repeated: float, distinct: float, capitals: float, odd: float, bare: float, plain: float, short: float) -> list[int]:
    """What each labeller says of a document, from shares of its tokens."""
    def judge(value: float, bad: float, good: float) -> int:
        return BAD if value > bad else GOOD if value <= good else ABSTAIN

    return [judge(repeated, 0.08, 0.02), judge(1 - distinct, 0.75, 0.5) if 30 <= n < 2_000 else ABSTAIN,
            judge(capitals, 0.08, 0.02), judge(odd, 0.08, 0.02), judge(bare, 0.08, 0.02),
            judge(1 - plain, 0.1, 0.04), judge(-short, -0.06, -0.12) if n >= 30 else ABSTAIN]


LABELLERS = 7


def describe(text: str | None, known: Remembered) -> tuple[int, np.ndarray]:
    """The labellers' votes as one number in base 3, and the hashed shapes of a document as shares of its tokens."""
    words = (text or "").split()
    n = len(words)
    if not n:
        return sum(ABSTAIN * 3**i for i in range(LABELLERS)), np.zeros(BUCKETS, np.float32)
    counts = np.bincount(np.fromiter(map(known.__getitem__, words), np.int64, n), minlength=32 * BUCKETS).reshape(32, BUCKETS)
    row = counts.sum(0) / n
    row[-FLAGS] = sum(map(str.__eq__, words, words[1:])) / n
    row[1 - FLAGS:] = counts.sum(1) @ HAS / n
    said = votes(n, row[-FLAGS], len(set(words)) / n, *row[1 - FLAGS:])
    return sum(v * 3**i for i, v in enumerate(said)), np.sqrt(row).astype(np.float32)


def estimate_labels(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that documents with each pattern of votes are good.

    ``patterns`` has a column for each labeller. Every labeller has its own accuracy for good and for
    bad documents, but none speaks against more than ``FALSE_ALARMS`` of the good ones. The first guess
    doubts every document that some labeller speaks against.
    """
    good = ((patterns == GOOD).sum(1) + 1) / ((patterns != ABSTAIN).sum(1) + 2)
    good = np.where((patterns == BAD).any(1), np.minimum(good, 0.4), good)
    for _ in range(rounds):
        total = np.array([(counts * (1 - good)).sum(), (counts * good).sum()])
        log = np.log((total + 1) / (total.sum() + 2)) + np.zeros((len(patterns), 2))
        for votes_of in patterns.T:
            spoke = votes_of != ABSTAIN
            for kind, weight in enumerate((counts * (1 - good), counts * good)):
                said_good = ((weight * (votes_of == GOOD)).sum() + 1) / ((weight * spoke).sum() + 2)
                said_good = max(said_good, 1 - FALSE_ALARMS) if kind else said_good
                log[:, kind] += np.where(spoke, np.log(np.where(votes_of == GOOD, said_good, 1 - said_good)), 0)
        good = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -35, 35)))
    return good


def quality(docs: DataFrame, doc_id: str, text: str, sample_rows: int = 20_000) -> DataFrame:
    """``doc_id`` and ``quality``, the probability that the document is proper prose; a row per row of ``docs``.

    Accuracies of the labellers come from all documents. The scorer is trained on at most
    ``sample_rows`` of them, chosen by a hash of the id, with the estimated labels. Texts that are
    null or blank have no trait that speaks against them and no vote; they get what the scorer gives
    to an empty row.
    """
    @F.pandas_udf("votes int, traits array<float>")
    def described(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Remembered(traits)
        for batch in texts:
            yield pd.DataFrame([describe(t, known) for t in batch], columns=["votes", "traits"])

    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), described(text).alias("_d")).select("doc_id", "_d.*"), "quality")
    counted = rows.groupBy("votes").count().toPandas()  # at most 3^7 patterns
    patterns = counted["votes"].to_numpy()[:, None] // 3 ** np.arange(LABELLERS) % 3
    good = dict(zip(counted["votes"], estimate_labels(patterns, counted["count"].to_numpy(float))))
    # The smallest hashes are below a bound that a few more than the sample meet, so little else is sorted or sent.
    share = 1.2 * (sample_rows + 100) / max(int(counted["count"].sum()), 1)
    bound = min(int(share * 2**64) - 2**63, 2**63 - 1)
    sample = rows.where(F.xxhash64("doc_id") <= bound).orderBy(F.xxhash64("doc_id")).limit(sample_rows).select("votes", "traits").toPandas()
    x = np.array(sample["traits"].tolist(), np.float32).reshape(-1, BUCKETS)
    weights = fit_logistic(x, sample["votes"].map(good).to_numpy(float))

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series(predict(np.array(values.tolist(), np.float32).reshape(-1, BUCKETS), weights))

    return rows.select("doc_id", score("traits").alias("quality"))
