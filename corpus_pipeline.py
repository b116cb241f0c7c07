"""Cleaning a corpus of documents in five stages, from raw texts to token ids.

Each stage takes and returns the table of documents; the last one adds token
ids. ``run`` writes every stage as Parquet and reads it back, so a stage never
repeats the work of those before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from headroom.llm.byte_bpe import default_ranks, encode_by_folds
from headroom.llm.credentials import redact_secrets
from headroom.llm.decontamination import drop_contaminated
from headroom.llm.language import drop_unidentified
from headroom.llm.near_duplicates import drop_near_duplicates
from headroom.llm.tables import read, shared_folder


def identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Identify the language of every text and drop those that are in none."""
    return drop_unidentified(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark table."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return redact_secrets(docs)


def with_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return encode_by_folds(docs, default_ranks())


STAGES = [
    ("identified_languages", identified_languages),
    ("without_near_duplicates", without_near_duplicates),
    ("without_benchmarks", without_benchmarks),
    ("without_secrets", without_secrets),
    ("with_tokens", with_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's table."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
