"""Prepare a text corpus for training: drop poor documents, repeated lines, near copies and benchmark passages, then mix sources.

Every stage takes ``(spark, docs, root)`` and returns a DataFrame; ``root`` holds the tables
``documents``, ``labels`` and ``benchmark``. All stages but the last return the columns of
``docs``. ``run`` writes what a stage keeps to the shared folder and the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm import decontaminate, jaccard_join, line_dedup, mixing, quality
from quaylake.sources.tables import read_table
from quaylake.workspace import fresh_dir


def drop_poor_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier rejects go; it learns from the labels of the whole corpus."""
    labels = quality.known_labels(read_table(spark, root, "labels"))
    return quality.good_documents(docs, quality.fit_neighbours(read_table(spark, root, "documents"), labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Long lines that many documents repeat stay in one of them; every document stays."""
    cut = line_dedup.drop_repeated_lines(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return jaccard_join.one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return decontaminate.clean_documents(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document as often as its source's share of the mix takes it."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the training mix."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        out = fresh_dir(spark, f"corpus/{name.replace(' ', '-')}")
        stage(spark, docs, root).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
