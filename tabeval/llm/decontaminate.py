"""Finding benchmark items inside training documents, however long these are.

An item counts as contained if a document has at least 80 % of its distinct five-word shingles. Such a
document lacks at most a fifth of them, so of any set of one more than a fifth it has at least one. Each
item's signature is such a set: its smallest shingle hashes, as in bottom-k MinHash. Items are
partitioned by size, as the length of the signature follows from the largest size in a partition.
Documents that share a signature hash with an item are candidates, and their shingles are then
compared with the item's, text by text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabeval.llm.storage import stored

SHINGLE_WORDS = 5
LEAST_CONTAINED = 0.8


def words(text: str | Column) -> Column:
    """Lower-case runs of letters and digits; none for a null text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def shingles(of: Column, make, short: tuple[int, ...] = ()) -> Column:
    """``make`` of every run of five words; of all words together if there are fewer, and nothing if there are none.

    Runs of the lengths in ``short`` are added.
    """
    def runs(w: Column, length: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - length + 1, F.lit(1))), lambda i: make(F.slice(w, i, length)))

    def all_runs(w: Column) -> Column:
        long = F.when(F.size(w) >= SHINGLE_WORDS, runs(w, SHINGLE_WORDS)).when(F.size(w) > 0, F.array(make(w))).otherwise(F.array())
        return F.concat(long, *(F.when(F.size(w) > n, runs(w, n)).otherwise(F.array()) for n in short)) if short else long

    return F.transform(F.array(of), all_runs)[0]


def joined(run: Column) -> Column:
    return F.array_join(run, " ")


def signatures(items: DataFrame) -> DataFrame:
    """``item_id`` and ``hash``: the smallest shingle hashes of each item, as many as its size partition needs.

    Partition p holds items of 2^p to 2^(p+1) - 1 shingles.
    """
    hashes = F.array_sort(F.transform("shingles", lambda s: F.xxhash64(s)))
    partition = F.floor(F.log2(F.size("shingles").cast("double")))
    largest = F.pow(F.lit(2.0), partition + 1) - 1
    needed = F.floor(largest * (1 - LEAST_CONTAINED) + 1e-9).cast("int") + 1
    return items.select("item_id", F.explode(F.slice(hashes, F.lit(1), needed)).alias("hash"))


def contained_items(docs: DataFrame, doc_id: str, text: str, items: DataFrame, item_id: str, item_text: str) -> DataFrame:
    """Pairs of documents and the items they contain: ``doc_id``, ``item_id``, ``containment`` (0.8 to 1).

    Upper and lower case and punctuation don't matter. An item of fewer than five words is one
    shingle; for such items, documents have shingles of their lengths too. Null and blank texts match nothing. Repeated ids
    count as one document or item with the shingles of all its rows.
    """
    lengths = items.select(F.size(words(item_text)).alias("n")).where(F.col("n").between(1, SHINGLE_WORDS - 1)).distinct().collect()
    short = tuple(sorted(r["n"] for r in lengths))  # four at most
    items = (items.select(F.col(item_id).alias("item_id"), F.explode(shingles(words(item_text), joined)).alias("s"))
             .groupBy("item_id").agg(F.collect_set("s").alias("shingles")))
    items = stored(items, "benchmark_items")
    wanted = stored(signatures(items), "benchmark_signatures")
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    hashes = docs.select("doc_id", F.explode(shingles(words("text"), lambda run: F.xxhash64(joined(run)), short)).alias("hash"))
    pairs = stored(hashes.join(wanted, "hash").select("doc_id", "item_id").distinct(), "benchmark_candidates")

    found = docs.join(pairs.select("doc_id").distinct(), "doc_id", "left_semi")
    inside = found.select("doc_id", F.explode(F.array_distinct(shingles(words("text"), joined, short))).alias("s"))
    parts = items.select("item_id", F.size("shingles").alias("n"), F.explode("shingles").alias("s"))
    shared = (inside.join(parts, "s").select("doc_id", "item_id", "n", "s").distinct()
              .groupBy("doc_id", "item_id").agg((F.count("*") / F.first("n")).alias("containment")))
    return (shared.where(F.col("containment") >= LEAST_CONTAINED - 1e-9).join(pairs, ["doc_id", "item_id"], "left_semi")
            .select("doc_id", "item_id", "containment"))
