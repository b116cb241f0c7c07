"""Token totals by source, language and tokenizer version, kept up to date by batches of changes.

Totals are additive, so a batch of inserted, deleted and revised documents
only needs its signed sums. Committing a batch writes the new totals as a new
version of the table and records the batch with it in one step: a batch that
stopped half-way left nothing behind, and one that is committed again changes
nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.llm.byte_bpe import default_ranks, encode
from headroom.llm.tables import read, shared_folder
from headroom.sources.sinks import published, read_table, write_version

KEYS = ["source", "lang", "tokenizer"]


def signed_sums(changes: DataFrame) -> DataFrame:
    """Change of ``documents`` and ``tokens`` per source, language and tokenizer.

    ``changes`` has the key columns and ``change``: ``insert`` and ``delete``
    count ``n_tokens``; ``revise`` replaces ``previous_tokens`` by it. NULL
    counts are 0, NULL keys are keys of their own, and a row with another
    ``change`` is an error. A document that moves to other keys is deleted
    there and inserted here.
    """
    sign = F.when(F.col("change") == "insert", 1).when(F.col("change") == "delete", -1).when(F.col("change") == "revise", 0)
    sign = F.coalesce(sign, F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("NULL")))).cast("int"))
    now, before = F.coalesce("n_tokens", F.lit(0)), F.coalesce("previous_tokens", F.lit(0))
    tokens = F.when(F.col("change") == "revise", now - before).otherwise(sign * now)
    return changes.groupBy(*KEYS).agg(F.sum(sign).alias("documents"), F.sum(tokens).alias("tokens"))


def token_totals(spark: SparkSession, path: str) -> DataFrame | None:
    """Totals after all committed batches, without keys whose documents are all gone; None before the first batch."""
    totals = read_table(spark, path)
    return None if totals is None else totals.where("documents <> 0 or tokens <> 0")


def commit_batch(spark: SparkSession, path: str, batch: str, changes: DataFrame) -> DataFrame:
    """Add a batch of changes to the totals at ``path`` unless it was committed before; returns the totals.

    One writer at a time may commit to a path.
    """
    log = published(spark, path)
    if log is None or not log.where(F.get_json_object("info", "$.batch") == batch).take(1):
        sums, before = signed_sums(changes), read_table(spark, path)
        if before is not None:
            sums = before.unionByName(sums).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        write_version(sums, path, batch=batch)
    return token_totals(spark, path)


def document_token_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None, batch: str = "documents") -> DataFrame:
    """Token totals after adding all documents as one batch of inserts.

    The totals live in ``out_dir``, by default in a new folder under the
    session's checkpoint folder.
    """
    encoded = encode(read(spark, data_dir, "documents").select("source", "lang", "text"), default_ranks())
    inserts = encoded.select(
        "source", "lang", F.lit("byte_bpe_multi_50k").alias("tokenizer"), F.lit("insert").alias("change"),
        F.size("ids").cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("previous_tokens"),
    )
    return commit_batch(spark, out_dir or f"{shared_folder(spark)}/token-counts-{uuid.uuid4().hex}", batch, inserts)
