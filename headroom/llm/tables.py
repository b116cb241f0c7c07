"""Reading input tables and cutting lineage on the cluster's shared folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the input folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; a new temporary folder on a local master that has none.

    A cluster without the setting is an error, because executors could not
    read each other's local folders.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="run-")
        context.setCheckpointDir(folder)
        folder = context.getCheckpointDir()
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared folder, so a lost executor costs nothing."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def spread_join(rows: DataFrame, keys: DataFrame, on: list[str], parts: int = 64) -> DataFrame:
    """Inner join of ``rows`` with ``keys``, where a frequent key is dealt over many tasks.

    ``keys`` is a stored table with one row per key; its column ``total``,
    which is not returned, counts the rows that hold the key. Keys with over a
    thousandth of that sum are frequent. There are fewer than a thousand of
    them, so they are broadcast to deal their rows over ``parts`` copies of
    the key.
    """
    limit = (keys.agg(F.sum("total")).first()[0] or 0) / 1000
    frequent = keys.where(F.col("total") > limit).select(*on, F.lit(True).alias("_frequent"))
    part = F.pmod(F.xxhash64(*rows.columns, F.spark_partition_id()), F.lit(parts)).cast("int")
    dealt = rows.join(F.broadcast(frequent), on, "left").withColumn("_part", F.when(F.col("_frequent"), part).otherwise(0))
    copies = F.when(F.col("total") > limit, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    return dealt.drop("_frequent").join(keys.withColumn("_part", F.explode(copies)).drop("total"), [*on, "_part"]).drop("_part")
