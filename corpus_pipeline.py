"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which is written as
Parquet and read back as the next one's documents. The last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridweave.llm import decontaminate, language, packing, pii, simhash
from gridweave.llm.common import stored, table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told."""
    return language.keep_identified(docs, language.profiles(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one(docs, words=3, radius=3)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontaminate.without_leaks(docs, table(spark, folder, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data masked."""
    return pii.mask_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents' tokens in sequences of at most 2048."""
    return packing.sequences(docs, size=2048)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", distinct_documents),
    ("benchmark", clean_of_benchmark),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
