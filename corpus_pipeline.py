"""A training corpus from raw documents: five stages, each kept as Parquet before the next.

Every stage takes (spark, documents, folder), where ``folder`` holds the tables
of labels and benchmark items, and decides on its own input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wageline.llm import decontamination, language, mixing, near_texts, toxicity
from wageline.session import run_dir
from wageline.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents written in a language that labelled ones have."""
    return language.in_known_language(docs, language.learn_languages(docs))


def civil_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that the labelled ones do not show to be toxic."""
    return toxicity.without_toxic(docs, toxicity.learn_toxicity(docs, read_table(spark, sf_dir, "labels")))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_texts.one_of_each(docs)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that hold no benchmark item."""
    return decontamination.without_items(docs, read_table(spark, sf_dir, "benchmark"))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Says how many words of each document the final mix takes."""
    return mixing.mix_sources(docs)


STAGES = [
    ("language", known_languages),
    ("toxicity", civil_texts),
    ("near copies", distinct_texts),
    ("benchmark", unseen_benchmarks),
    ("mixing", weighted_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
