"""Training corpus from raw documents: readable, without copies, mixed by source, as token pieces.

Each stage takes the documents its predecessor kept and is written before the
next one reads it. ``run`` applies all of them to a folder's documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgercast.llm import exact_dedup, language, mixing, near_dedup, pieces
from ledgercast.session import free_shuffles, run_path


def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents in a clear language."""
    return language.keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of every text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take documents by source weight; some sources repeat."""
    return mixing.mixed(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token pieces of the mix."""
    return pieces.encode(docs)


STAGES = [
    ("language", identify_language),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table in ``tables``; returns the last one's result."""
    path = run_path(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{path}/{name}")
        free_shuffles(spark)
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
