"""From raw documents to packed token sequences, one written table after another.

``STAGES`` names the steps in order. Each takes the documents that the step
before it kept and returns those that it keeps, in the same columns; the last
one returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.llm.bpe import tokenizer_file
from tally.llm.language import keep_identified
from tally.llm.near_duplicates import keep_one_of_each
from tally.llm.packing import pack
from tally.llm.private_data import without_private_data
from tally.llm.quality import keep_clean
from tally.sources.sinks import output_root, write_table
from tally.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Removes failed lines, and documents that are short, repetitive or mostly failed lines."""
    return keep_clean(docs)


def language_id(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Removes documents whose language cannot be told."""
    return keep_identified(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def private_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces personal data and the terms that give them away."""
    return without_private_data(docs)


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs the documents into token sequences."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("near-duplicates", near_duplicates),
    ("private data", private_data),
    ("packing", packing),
]


def run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All stages over the documents under ``root``; every stage's table is written under ``out`` and read again."""
    folder, docs = output_root(spark, out), read_table(spark, root, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = write_table(stage(spark, docs, root), f"{folder}/{number}-{name.replace(' ', '-')}")
    return docs
