"""Scoring texts with a hierarchical Pitman-Yor language model.

Every word is the context of the word after it, and every context is a restaurant: its customers are the
words that followed the context in training, and the tables they sit at are the customers of one parent
restaurant, shared by all contexts. The base measure is even over the training words and one outcome
for all others.

Gibbs sampling seats the customers. All customers of a word leave a restaurant and are seated again
one by one, given the tables of everybody else; many seatings are averaged when texts are scored.

Contexts are dealt over parts by a hash, each with all its customers and totals. The parent's words are
dealt over as many parts. The two kinds exchange only what each part has of each word. The number of
parts follows the amount of text. Pairs of words that only held-out texts have are kept with no
customers, so that each part knows the parent's probability of every word it is asked for.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabeval.llm.storage import stored

START = b""  # the context of a text's first word; no word is empty
END = b"\n"  # no word is white space
STRENGTH = 1.0
SAMPLES = 2
SWEEPS = 3

PART_BYTES = 32_000_000
CHUNK_CHARACTERS = 6_000_000
CHUNK_TEXTS = 10_000
TURNS = 2
BUSY = 4  # times the usual number of customers


def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches cut and joined so that each has a bounded amount of text, or one text."""
    waiting, size = [], 0
    for batch in batches:
        lengths = batch["text"].str.len().fillna(0)
        for _, piece in batch.groupby(lengths.cumsum().to_numpy() // CHUNK_CHARACTERS):
            for at in range(0, len(piece), CHUNK_TEXTS):
                part = piece[at:at + CHUNK_TEXTS]
                more = lengths[part.index].sum()
                if waiting and (size + more > CHUNK_CHARACTERS or sum(map(len, waiting)) + len(part) > CHUNK_TEXTS):
                    yield pd.concat(waiting, ignore_index=True)
                    waiting, size = [], 0
                waiting.append(part)
                size += more
    if waiting:
        yield pd.concat(waiting, ignore_index=True)


# Spark drops a job's shuffle files after it, as they are about as large as the texts. Rows go to Python in batches of
# about a megabyte: ten thousand long texts, or all counts of a part, would lie in memory several times over.
SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20)}


def stored_alone(df: DataFrame, job: str) -> DataFrame:
    """``stored`` under ``SETTINGS``, which keep the job's disk and memory small."""
    conf = df.sparkSession.conf
    before = {name: conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        conf.set(name, value)
    try:
        return stored(df, job)
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on, compressed, in as few bytes each as the largest needs, after that number of bytes."""
    kind = np.min_scalar_type(int(values.max(initial=0)))
    return zstandard.compress(bytes([kind.itemsize]) + values.astype(kind).tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    plain = zstandard.decompress(packed)
    return np.frombuffer(plain, f"u{plain[0]}", offset=1).astype(np.int64)


def hashes_of(column: pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(h, np.uint64) for h in column]


def count_pairs(texts: list[str | None], parts: int, learned: np.ndarray | None = None) -> Iterator[dict]:
    """Count words by the word before them: a record of arrays for each part of the contexts.

    ``contexts`` and ``words`` are hashes in ascending order. The pairs are in the order of their contexts:
    ``runs`` tells how many each context has, ``word`` is a place in ``words``. They are counted for each
    ``text``, or over the texts that are ``learned``; pairs that only others have then count 0.
    """
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    start = numbers[START]
    read = [np.array(list(map(numbers.__getitem__, [*(t or "").encode().lower().split(), END])), np.int64) for t in texts]
    sizes = np.array([len(r) for r in read])
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in numbers], np.uint64)
    order = np.argsort(hashes)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    hashes, word = hashes[order], rank[np.concatenate(read)]
    context = np.roll(word, 1)
    context[np.cumsum(sizes) - sizes] = rank[start]

    part = (hashes % np.uint64(parts)).astype(np.int64)
    dealt = np.argsort(part, kind="stable")
    place = np.empty_like(dealt)
    place[dealt] = np.arange(len(dealt))
    labels = np.arange(len(texts)) if learned is None else learned.astype(np.int64)
    width = int(labels.max()) + 1
    key, count = np.unique((place[context] * len(hashes) + word) * width + np.repeat(labels, sizes), return_counts=True)
    pair, label = np.divmod(key, width)
    context, word = np.divmod(pair, len(hashes))
    owner = part[dealt[context]]
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    for low, high in zip(starts, np.append(starts[1:], len(owner))):
        first = np.flatnonzero(np.diff(context[low:high], prepend=-1))
        words, at = np.unique(word[low:high], return_inverse=True)
        counted = {"count": pack(count[low:high]), "text": pack(label[low:high])} if learned is None else {"count": pack(count[low:high] * label[low:high])}
        yield {"part": int(owner[low]), "contexts": hashes[dealt[context[low:high][first]]].tobytes(), "words": hashes[words].tobytes(),
               "runs": pack(np.diff(first, append=high - low)), "word": pack(at), **counted}


def merge_counts(rows: pd.DataFrame) -> pd.DataFrame:
    """Add up the counts of one part; the result has the same form."""
    contexts, words = (np.unique(np.concatenate(hashes_of(rows[c]))) for c in ("contexts", "words"))
    keys = np.concatenate([np.repeat(np.searchsorted(contexts, c), unpack(r)) << 32 | np.searchsorted(words, w)[unpack(i)]
                           for c, r, w, i in zip(hashes_of(rows["contexts"]), rows["runs"], hashes_of(rows["words"]), rows["word"])])
    counts = np.concatenate([unpack(c) for c in rows["count"]])
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    del order
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    keys, counts = keys[first], np.add.reduceat(counts, first)
    return pd.DataFrame([{"part": rows["part"].iloc[0], "salt": 0, "contexts": contexts.tobytes(), "words": words.tobytes(),
                          "runs": pack(np.bincount(keys >> 32)), "word": pack(keys & 0xFFFFFFFF), "count": pack(counts)}])


PAIRS = "part int, salt int, contexts binary, words binary, runs binary, word binary"
COUNTS = f"{PAIRS}, count binary"
SEATED = "part int, tables binary, guests binary, parent binary, seen binary"


@dataclass
class Totals:
    """What all parts have to know: the discounts, and customers and tables of the parent restaurant."""

    discount: float
    parent_discount: float = 0.5
    guests: float = 0
    tables: float = 0
    vocabulary: float = 0
    words: float = 0

    @property
    def new_table(self) -> float:
        """The weight of opening a table in the parent restaurant for one word."""
        return (STRENGTH + self.parent_discount * self.tables) / (self.vocabulary + 1)


def draw_tables(customers: np.ndarray, opening: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Seat ``customers`` of one word one after another and return how many tables they take.

    The first opens a table. A later one does so with weight ``opening``, against the customers seated
    before less a discount for each table. After 32 customers groups of a quarter of those seated
    come at once.
    """
    tables = (customers > 0).astype(np.int64)
    seated, active = 1, np.flatnonzero(customers > 1)
    while len(active):
        group = max(1, seated // 4 if seated >= 32 else 1)
        coming = np.minimum(group, customers[active] - seated)
        share = opening[active] / (opening[active] + seated - discount * tables[active])
        tables[active] += random.random(len(active)) < share if group == 1 else random.binomial(coming, share)
        seated += group
        active = active[customers[active] > seated]
    return tables


class Part:
    """Some contexts with all their customers."""

    def __init__(self, row: pd.Series):
        self.number, self.words = int(row["part"]), np.frombuffer(row["words"], np.uint64)
        runs, self.word, self.count = unpack(row["runs"]), unpack(row["word"]), unpack(row["count"])
        self.context = np.repeat(np.arange(len(runs)), runs)

    def by_owner(self, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words in the order of the parts that have them in the parent restaurant, and those parts."""
        owner = (self.words % np.uint64(parts)).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        return order, owner[order]

    def reports(self, tables: np.ndarray, parts: int) -> pd.DataFrame:
        """Tables and customers of each word here, for the parts that have the word in the parent restaurant."""
        order, owner = self.by_owner(parts)
        guests, count = (np.bincount(self.word, v, len(self.words)).astype(np.int64)[order] for v in (tables, self.count))
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        return pd.DataFrame([{"part": int(owner[a]), "source": self.number, "words": self.words[order[a:b]].tobytes(), "guests": pack(guests[a:b]), "count": pack(count[a:b])}
                             for a, b in zip(starts, np.append(starts[1:], len(owner)))])

    def told(self, answers: pd.DataFrame, parts: int) -> list[np.ndarray]:
        """Customers and tables in the parent restaurant and occurrences in training, by word."""
        order, out = self.by_owner(parts)[0], []
        answers = answers.sort_values("owner")
        for name in ("guests", "parent", "count"):
            values = np.empty(len(order), np.int64)
            values[order] = np.concatenate([unpack(v) for v in answers[name]])
            out.append(values)
        return out

    def seat(self, above: np.ndarray, discount: float, random: np.random.Generator) -> Iterator[np.ndarray]:
        """Tables by pair in the last ``SAMPLES`` of ``SWEEPS`` sweeps, which start with one table for each; ``above`` has the parent's probabilities."""
        tables = (self.count > 0).astype(np.int64)
        for sweep in range(SWEEPS):
            opening = STRENGTH + discount * np.bincount(self.context, tables)
            tables = draw_tables(self.count, opening[self.context] * above[self.word], discount, random)
            if sweep >= SWEEPS - SAMPLES:
                yield tables

    def probabilities(self, row: pd.Series, totals: Totals) -> np.ndarray:
        """The probability of each pair's word after its context; it is linear in the tables, so their mean gives the mean over seatings."""
        tables, discount = unpack(row["tables"]) / SAMPLES, totals.discount
        above = parent_probabilities(unpack(row["guests"]), unpack(row["parent"]), totals)
        customers, opening = np.bincount(self.context, self.count), STRENGTH + discount * np.bincount(self.context, tables)
        return (self.count - discount * tables + opening[self.context] * above[self.word]) / (STRENGTH + customers[self.context])


def parent_probabilities(guests: np.ndarray, tables: np.ndarray, totals: Totals) -> np.ndarray:
    return (guests - totals.parent_discount * tables / SAMPLES + totals.new_table) / (STRENGTH + totals.guests)


def discount(once: float | None, twice: float | None) -> float:
    """The discount that so many counts of 1 and 2 suggest."""
    return float(np.clip(((once or 0) + 0.5) / ((once or 0) + 2 * (twice or 0) + 1), 0.05, 0.95))


REPORTS = "part int, source int, words binary, guests binary, count binary"
SUMS = ("guests_sum", "parent_sum", "count_sum", "vocabulary", "alone", "pairs")


def seat_parent(reports: DataFrame, totals: Totals, random_state: int) -> tuple[DataFrame, Totals]:
    """Seat the tables of all contexts in the parent restaurant. Returns what each part of the contexts asked for, and new totals.

    ``parent`` is a sum over ``SAMPLES`` seatings. At first, without totals, each word has one table.
    """
    def seat(rows: pd.DataFrame) -> pd.DataFrame:
        asked = hashes_of(rows["words"])
        words, at = np.unique(np.concatenate(asked), return_inverse=True)
        guests, count = (np.bincount(at, np.concatenate([unpack(v) for v in rows[c]]), len(words)).astype(np.int64) for c in ("guests", "count"))
        random = np.random.default_rng([random_state, int(rows["part"].iloc[0])])
        parent = sum(draw_tables(guests, np.full(len(words), totals.new_table), totals.parent_discount, random) if totals.vocabulary else (guests > 0).astype(np.int64)
                     for _ in range(SAMPLES))
        ends = np.cumsum([len(a) for a in asked])[:-1]
        out = pd.DataFrame({"part": rows["source"].to_numpy(), "owner": rows["part"].to_numpy(),
                            **{n: [pack(v[i]) for i in np.split(at, ends)] for n, v in (("guests", guests), ("parent", parent), ("count", count))}})
        for name, value in zip(SUMS, (guests.sum(), parent.sum(), count.sum(), (count > 0).sum(), (guests == 1).sum(), (guests == 2).sum())):
            out[name] = np.where(np.arange(len(out)) == 0, value, 0)
        return out

    answers = stored_alone(reports.groupBy("part").applyInPandas(
        seat, "part int, owner int, guests binary, parent binary, count binary, " + ", ".join(f"{s} long" for s in SUMS)), "parent")
    got = answers.agg(*(F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in SUMS)).first()
    parent_discount = totals.parent_discount if totals.vocabulary else discount(got["alone"], got["pairs"])
    return answers.drop(*SUMS), Totals(totals.discount, parent_discount, got["guests_sum"], got["parent_sum"] / SAMPLES, got["vocabulary"], got["count_sum"])


def fit(restaurants: DataFrame, parts: int, rounds: int = 1) -> tuple[DataFrame, Totals]:
    """Seat all customers, ``rounds`` times for a better parent restaurant and then for good.

    Returns for each part the ``tables`` of its pairs, a sum over seatings, what the parent has of each of its words, and ``seen``, how
    often that occurs in training; and the totals.
    """
    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                part = Part(row)
                yield part.reports(part.count > 0, parts)

    def tell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [unpack(c) for c in batch["count"]]
            yield pd.DataFrame({"once": [(c == 1).sum() for c in counts], "twice": [(c == 2).sum() for c in counts]})

    got = restaurants.select("count").mapInPandas(tell, "once long, twice long").agg(F.sum("once"), F.sum("twice")).first()
    answers, totals = seat_parent(restaurants.mapInPandas(first, REPORTS), Totals(discount(*got)), 0)

    def seat(rows: pd.DataFrame, answers: pd.DataFrame, number: int) -> tuple[Part, list[np.ndarray], dict[str, list]]:
        part = Part(rows.iloc[0])
        guests, parent, seen = part.told(answers, parts)
        above = parent_probabilities(guests, parent, totals)
        tables = list(part.seat(above, totals.discount, np.random.default_rng([number, part.number])))
        return part, tables, {"guests": [pack(guests)], "parent": [pack(parent)], "seen": [pack(seen)]}

    for number in range(1, rounds + 1):
        def again(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
            part, tables, _ = seat(rows, answers, number)
            return part.reports(tables[-1], parts)

        answers, totals = seat_parent(restaurants.groupBy("part").cogroup(answers.groupBy("part")).applyInPandas(again, REPORTS), totals, number)

    def finish(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        part, tables, parent = seat(rows, answers, rounds + 1)
        return pd.DataFrame({"part": part.number, "tables": [pack(sum(tables))], **parent})

    return stored_alone(restaurants.groupBy("part").cogroup(answers.groupBy("part")).applyInPandas(finish, SEATED), "seated"), totals


def copies_of_busy_parts(restaurants: DataFrame) -> dict[int, int]:
    """How many tasks each part with several times the usual number of customers is to be scored by.

    Together these are fewer than a quarter of the parts; all others have one.
    """
    def tell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"part": batch["part"], "customers": [float(unpack(c).sum()) for c in batch["count"]]})

    customers = stored(restaurants.select("part", "count").mapInPandas(tell, "part int, customers double"), "customers")
    usual = customers.agg(F.avg("customers")).first()[0] or 1.0
    return {r["part"]: 1 + int(r["customers"] / usual / BUSY) for r in customers.where(F.col("customers") >= BUSY * max(usual, 1.0)).collect()}


def score_texts(docs: DataFrame, doc_id: str, text: str, held_out: str) -> DataFrame:
    """Score every text, learning from those that aren't held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens that training
    has), ``train_tokens``, ``base_score`` (log10 probability under unigram counts plus 0.1) and ``score``
    (under the model). Words are runs without ASCII white space, with A-Z in lower case. A null text is
    empty. Ids are whole numbers; rows that share one are added up and rows without one left out.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out")).where("doc_id is not null")
    parts = 12 + int(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    salts = 1 + parts // 64  # a frequent word is in every text, so its part is split by texts

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks(batches):
            yield pd.DataFrame(count_pairs(chunk["text"].tolist(), parts, ~chunk["held_out"].to_numpy(bool))).assign(salt=int(chunk["doc_id"].iloc[0]) % salts)

    counts = docs.mapInPandas(train, COUNTS)
    if salts > 1:
        counts = counts.groupBy("part", "salt").applyInPandas(merge_counts, COUNTS)
    restaurants = stored_alone(counts.groupBy("part").applyInPandas(merge_counts, COUNTS), "restaurants")
    seated, totals = fit(restaurants, parts)
    copies = copies_of_busy_parts(restaurants)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks(batches):
            ids = chunk["doc_id"].to_numpy(np.int64)
            asked = pd.DataFrame(count_pairs(chunk["text"].tolist(), parts)).assign(ids=ids.tobytes())
            yield asked.assign(salt=[int(ids[0]) % copies.get(part, 1) for part in asked["part"]])

    def score(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked):
            # What was counted and how it was seated are two rows.
            row = known.bfill().iloc[0]
            contexts, words = (np.frombuffer(row[c], np.uint64) for c in ("contexts", "words"))
            part, seen = Part(row), unpack(row["seen"])
            keys, scores = part.context << 32 | part.word, np.log10(part.probabilities(row, totals))
            del part, row, known  # the texts' counts need the room
        for _, row in asked.iterrows():
            ids, at, count = np.frombuffer(row["ids"], np.int64), unpack(row["text"]), unpack(row["count"])
            word = np.searchsorted(words, np.frombuffer(row["words"], np.uint64))[unpack(row["word"])]
            context = np.repeat(np.searchsorted(contexts, np.frombuffer(row["contexts"], np.uint64)), unpack(row["runs"]))
            add = lambda values: np.bincount(at, count * values, len(ids))
            sums = pd.DataFrame({"doc_id": ids, "n_tokens": add(1), "n_known": add(seen[word] > 0), "base": add(np.log10(seen[word] + 0.1)),
                                 "score": add(scores[np.searchsorted(keys, context << 32 | word)])})
            out.append(sums[sums["n_tokens"] > 0])
        return pd.concat(out) if out else pd.DataFrame(columns=["doc_id", "n_tokens", "n_known", "base", "score"], dtype=float)

    number = F.coalesce(F.create_map(*(F.lit(x) for pair in copies.items() for x in pair))[F.col("part")], F.lit(1)) if copies else F.lit(1)
    known = restaurants.drop("salt").unionByName(seated, allowMissingColumns=True).withColumn("salt", F.explode(F.sequence(F.lit(0), number - 1)))

    def scored(turn: int) -> DataFrame:
        asked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(TURNS)) == turn).select("doc_id", "text").mapInPandas(look_up, f"{COUNTS}, text binary, ids binary")
        partial = asked.groupBy("part", "salt").cogroup(known.groupBy("part", "salt")).applyInPandas(
            score, "doc_id long, n_tokens double, n_known double, base double, score double")
        return stored_alone(partial.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score"))), "scores")

    # Texts take turns, so that the word pairs of only half of them lie on disk at a time.
    scores = reduce(DataFrame.union, [scored(turn) for turn in range(TURNS)])
    spread = float(np.log10(totals.words + 0.1 * (totals.vocabulary + 1)))
    kept = docs.groupBy("doc_id").agg(F.max("held_out").alias("held_out"))
    return scores.join(kept, "doc_id").select(
        "doc_id", "held_out", F.col("n_tokens").cast("long").alias("n_tokens"), F.col("n_known").cast("long").alias("n_known"),
        F.lit(int(totals.words)).cast("long").alias("train_tokens"), (F.col("base") - F.col("n_tokens") * spread).alias("base_score"), "score")
