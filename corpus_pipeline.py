"""From raw documents to packed training sequences.

STAGES names the steps in order.  Each takes (spark, docs, tables_dir) and returns the documents
it keeps, with their columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.llm import jaccard, packing, passages, quality_rules, source_mix
from landfall.llm.common import read_table, staged


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs, read_table(spark, tables_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard.keep_one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that stand earlier in the corpus."""
    return passages.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their targets."""
    return source_mix.repeat_to_targets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents with their tokens and their places in training sequences."""
    return packing.pack(packing.tokenize(docs, packing.tokenizer_definition(), with_ids=True))


STAGES = [
    ("quality rules", drop_poor),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each to the written result of the one before."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
