"""From raw documents to packed training sequences.

Every stage takes (session, documents, folder of tables) and returns the documents it keeps, with
their columns; the last returns packed pieces. Each is written before the next one reads it.

A null text counts as an empty one. Rows that share a ``doc_id`` are judged together from the quality
stage on: they all stay or all go. Columns that a stage doesn't read pass through it, whatever they are called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabeval.llm import decontaminate, quality, queries, simhash
from tabeval.llm.storage import stored
from tabeval.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity chain, trained on the labelled ones, doesn't reject."""
    return docs.where(queries.toxicity_of(docs, read_table(spark, tables, "labels"))["toxic"] < queries.REJECTED)


def drop_poor(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality scorer takes for proper prose."""
    poor = stored(quality.quality(docs, "doc_id", "text").where("quality < 0.5").select("doc_id").distinct(), "poor")
    return docs.join(poor, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs, "doc_id", "text", shingle_words=4, distance=4)
    copies = stored(groups.where("doc_id != component_id").select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without any benchmark item in them."""
    leaks = decontaminate.contained_items(docs, "doc_id", "text", read_table(spark, tables, "benchmark"), "item_id", "text")
    return docs.join(stored(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of the remaining documents in sequences of 2,048 tokens."""
    return queries.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in the folder ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"corpus_{name}")
    return docs
