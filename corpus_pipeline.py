"""Pipeline from raw documents to a training mix.

Each stage takes the documents that the stage before it kept, and its result is
stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm import decontamination, exact_dedup, jaccard_join, language, mixing
from airgrid.llm.texts import read_table, split_class
from airgrid.sources.sinks import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are in none of the labelled languages."""
    return language.drop_rejected(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs, split_class(F.col("doc_id"), 2) != 0)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return jaccard_join.drop_similar(docs, size=5, percent=80)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that benchmark items contaminate."""
    return decontamination.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Thin out sources, languages and topics that have more than their target share of the token budget."""
    return mixing.draw_documents(docs, budget=mixing.TOKEN_BUDGET)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
