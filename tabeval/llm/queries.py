"""Corpus jobs over a folder of tables: each takes a session and the folder and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabeval.llm import best_fit, chat, decontaminate, merkle, packing, pitman_yor, quality, shards, simhash, top_k, toxicity, vector_codes
from tabeval.llm.storage import number_within, stored
from tabeval.llm.token_counts import token_count
from tabeval.sources.tables import read_table

WINDOW = 2048
END_OF_DOCUMENT = 1
REJECTED = 0.5  # a document that is as probably toxic as this is rejected


def vocabulary_file(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def count_tokens(spark: SparkSession, tables: str, limit: int = 1024) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is longer than ``limit`` tokens."""
    docs = read_table(spark, tables, "documents")
    return (docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                        token_count("text", vocabulary_file()).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return packed(read_table(spark, tables, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    pieces = packing.cut_documents(docs, "doc_id", "text", vocabulary_file(), WINDOW, END_OF_DOCUMENT)
    return packing.pack(pieces, WINDOW)


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probability of every document under a Pitman-Yor model and a smoothed unigram model; a tenth is held out."""
    docs = read_table(spark, tables, "documents")
    return pitman_yor.score_texts(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 10 == 0), "doc_id", "text", "held_out")


def format_chats(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what reading the output back gives."""
    return chat.describe_formatted(chat.format_conversations(turns, "conv_id", "turn", "role", "text"))


def shard_documents(spark: SparkSession, tables: str, count: int = 40) -> DataFrame:
    """A shard and a slot in it for every document, and its shard if there were one shard more."""
    docs = read_table(spark, tables, "documents")
    text = F.coalesce("text", F.lit(""))
    placed = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
                         shards.place("doc_id", shards.even_tree(count)).alias("shard"),
                         shards.place("doc_id", shards.even_tree(count + 1)).alias("grown_shard"))
    return (number_within(stored(placed, "shards"), "shard", ["doc_id"], "slot")
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicates(read_table(spark, tables, "documents"), "doc_id", "text", shingle_words=4, distance=4)


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Probabilities of the toxicity categories for every document, and whether it is to be rejected."""
    docs = read_table(spark, tables, "documents")
    found = docs.select("doc_id", toxicity_of(docs, read_table(spark, tables, "labels")).alias("_t"))
    return found.select("doc_id", "_t.insult", "_t.veiled", F.col("_t.toxic").alias("toxicity"), (F.col("_t.toxic") >= REJECTED).alias("rejected"))


def toxicity_of(docs: DataFrame, labels: DataFrame) -> Column:
    """The probabilities of the toxicity categories for a row of ``docs``, from the documents that have ``labels``."""
    return toxicity.toxicity("text", toxicity.fit_toxicity(docs, "doc_id", "text", labels, "doc_id", "toxic"))


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The probability that a document is proper prose, and whether it is to be rejected."""
    scored = quality.quality(read_table(spark, tables, "documents"), "doc_id", "text")
    return scored.withColumn("rejected", F.col("quality") < 0.5)


def find_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of the item's shingles that they hold."""
    return decontaminate.contained_items(read_table(spark, tables, "documents"), "doc_id", "text", read_table(spark, tables, "benchmark"), "item_id", "text")


def search_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest other vectors, by inner product, of every hundredth vector."""
    return top_k.largest_products(read_table(spark, tables, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 100 == 0, k=10)


def prove_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Merkle roots and proofs of all documents, and whether each still verifies.

    As a test of the proofs, one document in seven, by a checksum of its id, is checked with one character
    more in ``n_chars`` than it had; it verifies only if it has no such number.
    """
    docs = read_table(spark, tables, "documents")
    changed = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    leaves = docs.select("doc_id", "lang", merkle.row_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
                         F.when(changed, merkle.row_digest("doc_id", "source", "lang", F.col("n_chars") + 1, "text")).alias("changed"))
    proved = merkle.manifest(leaves, "doc_id", "lang", "leaf", note="changed")
    return (proved.withColumn("folded_root", merkle.folded(F.coalesce("note", "leaf"), F.col("proof"), F.col("path")))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def encode_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding as 16 indexes into learned codebooks, with the error that this makes, alone and by label.

    Components are taken in steps of 1/256.
    """
    rows = read_table(spark, tables, "embeddings")
    codes, books = vector_codes.encode(rows, "vec_id", "embedding", "label", scale=256, parts=16, entries=64, rounds=2)
    totals = codes.groupBy("label").agg(F.sum("error").cast("long").alias("label_error")).withColumnRenamed("label", "_label")
    numbers = ",".join(map(str, books.ravel().tolist()))
    return (codes.join(totals, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.sha2(F.lit(numbers), 256).alias("codebooks_sha256")))


def fill_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document lies in as few sequences of 4,096 tokens as best fit finds; only longer ones are cut."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = best_fit.cut_long(read_table(spark, tables, "documents"), "doc_id", "text", vocabulary, 4096, END_OF_DOCUMENT)
    return best_fit.pack(pieces, "length", 4096)
