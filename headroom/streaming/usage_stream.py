"""Continuous hourly usage, daily peaks and validation on Structured Streaming.

Usage files are read as a stream, in any order and batch size, late rows
included (no watermark: no row is ever dropped for arriving late).

* Each micro-batch is reduced to one row per (hourly group, modem) with its
  sums and appended to a log partitioned by date. Hourly figures and daily
  peaks are aggregated from the log when they are read, so the query keeps no
  state between batches, however long the history.
* Validation appends each batch's rows with their reason; counts per reason
  are read from them.

Rows carry their batch id and attempt. A batch replayed after a restart is
appended again as a new attempt, and readers take the newest attempt of each
batch, so every input row counts once and nothing is deleted.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom import __version__
from headroom import params as P
from headroom.functions.columns import hourly_bytes_to_mbps, md_label, safe_div, utc_hour
from headroom.operators.aggregations import daily_peak, dealt_out, distinct_values
from headroom.plans.quality import USAGE_COLUMNS, classify_usage, reason_counts
from headroom.sources.sinks import append_rows, new_token, read_if_exists, shared_root
from headroom.sources.tables import SCHEMAS, USAGE, table_path

HOURLY_KEYS = ["cmts_host_name", "cmts_md_if_index", "state", "event_date_utc", "hour"]


def usage_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Usage rows as a stream of the Parquet file, or of the files appearing in the folder, at ``path``."""
    spark.read.schema(SCHEMAS[USAGE]).parquet(path)  # raises an error if there is nothing at the path
    reader = spark.readStream.schema(SCHEMAS[USAGE])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # As a pattern that only this path fits: a plain path has to be a folder.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def modem_hours(usage: DataFrame, states=P.KNOWN_STATES) -> DataFrame:
    """Byte sums and rows per hourly group and modem."""
    kept = usage.where(F.col("cmts_host_name").isNotNull() & F.col("state").isin(list(states)))
    keys = [*HOURLY_KEYS, "cm_mac_addr"]
    rows = kept.withColumn("hour", utc_hour("start_time_utc")).select(*keys, "up_bytes", "down_bytes")
    return dealt_out(rows, *keys).groupBy(*keys).agg(
        F.sum("up_bytes").alias("up_bytes"),
        F.sum("down_bytes").alias("down_bytes"),
        F.count(F.lit(1)).alias("usage_rows"),
    )


def newest_attempts(log: DataFrame) -> DataFrame:
    """Rows of the newest attempt of each batch of an appended log."""
    newest = log.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    # One short row for each batch. A shuffle would bring all rows of a batch into one task.
    return log.join(F.broadcast(newest), ["batch_id", "attempt"], "left_semi")


def hourly_view(log: DataFrame) -> DataFrame:
    """Hourly measures from rows per hourly group and modem."""
    rows = log.select(*HOURLY_KEYS, "cm_mac_addr", "up_bytes", "down_bytes", "usage_rows")
    state = dealt_out(rows, *HOURLY_KEYS).groupBy(*HOURLY_KEYS).agg(
        F.sum("up_bytes").alias("up_bytes"),
        F.sum("down_bytes").alias("down_bytes"),
        distinct_values("cm_mac_addr").alias("modems"),
        F.sum("usage_rows").alias("usage_rows"),
    )
    return state.select(
        *HOURLY_KEYS,
        hourly_bytes_to_mbps("up_bytes").alias("up_mbps"),
        hourly_bytes_to_mbps("down_bytes").alias("down_mbps"),
        "modems",
        "usage_rows",
        safe_div(hourly_bytes_to_mbps("up_bytes"), "modems").alias("up_per_modem"),
        safe_div(hourly_bytes_to_mbps("down_bytes"), "modems").alias("down_per_modem"),
    )


def stamped(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumns({"batch_id": F.lit(int(batch_id)).cast("long"), "attempt": F.lit(new_token())})


class UsageStreams:
    """Folders of one continuous usage job: the logs and the checkpoints of its queries."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.hourly_log = f"{self.root}/hourly_log"
        self.split = f"{self.root}/split"
        self.checkpoint_hourly = f"{self.root}/_checkpoints/hourly"
        self.checkpoint_split = f"{self.root}/_checkpoints/split"

    def write_hourly_batch(self, batch: DataFrame, batch_id: int) -> None:
        append_rows(stamped(modem_hours(batch), batch_id), self.hourly_log, "event_date_utc")

    def write_split_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write a batch's rows, each with its reason (clean rows have ``ok``)."""
        append_rows(stamped(classify_usage(batch), batch_id), self.split, "reason")

    # -- runs --------------------------------------------------------------

    def run_hourly(self, stream: DataFrame, available_now: bool = True):
        query = (
            stream.writeStream.option("checkpointLocation", self.checkpoint_hourly).foreachBatch(self.write_hourly_batch)
        )
        query = query.trigger(availableNow=True) if available_now else query
        return query.start()

    def run_split(self, stream: DataFrame, available_now: bool = True):
        query = (
            stream.writeStream.option("checkpointLocation", self.checkpoint_split).foreachBatch(self.write_split_batch)
        )
        query = query.trigger(availableNow=True) if available_now else query
        return query.start()

    # -- current results ---------------------------------------------------

    def hourly(self, spark: SparkSession) -> DataFrame:
        log = read_if_exists(spark, self.hourly_log, _HOURLY_LOG_SCHEMA)
        return hourly_view(spark.createDataFrame([], _HOURLY_LOG_SCHEMA) if log is None else newest_attempts(log))

    def daily(self, spark: SparkSession) -> DataFrame:
        return daily_peak(self.hourly(spark).withColumn("md", md_label("cmts_md_if_index")))

    def counts(self, spark: SparkSession) -> DataFrame:
        split = read_if_exists(spark, self.split)
        if split is None:
            return reason_counts(classify_usage(spark.createDataFrame([], SCHEMAS[USAGE])))
        return reason_counts(newest_attempts(split))

    def clean_rows(self, spark: SparkSession) -> DataFrame:
        rows = newest_attempts(spark.read.parquet(self.split))
        return rows.where(F.col("reason") == "ok").select(*USAGE_COLUMNS)

    def quarantined_rows(self, spark: SparkSession) -> DataFrame:
        rows = newest_attempts(spark.read.parquet(self.split))
        return rows.where(F.col("reason") != "ok").drop("batch_id", "attempt")


_HOURLY_LOG_SCHEMA = (
    "cmts_host_name string, cmts_md_if_index bigint, state string, hour int, cm_mac_addr string, "
    "up_bytes bigint, down_bytes bigint, usage_rows bigint, batch_id long, attempt string, event_date_utc date"
)


def _process(spark: SparkSession, data_dir: str, out_dir: str | None, which: str) -> UsageStreams:
    tag = hashlib.sha1(f"{__version__}|{data_dir}".encode()).hexdigest()[:12]
    streams = UsageStreams(out_dir or shared_root(spark, "headroom", "usage_streams", tag))
    source = usage_source(spark, table_path(data_dir, USAGE))
    query = streams.run_hourly(source) if which == "hourly" else streams.run_split(source)
    query.awaitTermination()
    return streams


def hourly_usage_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Process the usage files that are new in ``data_dir`` and return the current hourly table."""
    return _process(spark, data_dir, out_dir, "hourly").hourly(spark)


def daily_peak_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Process the usage files that are new in ``data_dir`` and return the current daily peaks."""
    return _process(spark, data_dir, out_dir, "hourly").daily(spark)


def usage_quarantine_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the usage files that are new into clean and quarantined rows; return rows and modems per reason."""
    return _process(spark, data_dir, out_dir, "split").counts(spark)
