"""Readers for the raw inputs of the capacity forecast.

The five inputs are Parquet tables under one folder (``<root>/<name>.parquet``,
a file or a folder of files), or catalog tables when no folder is given. Readers are
lazy: each job selects only the columns it needs, so Catalyst prunes the scan
to those columns and pushes date predicates into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

USAGE = "modem_usage"
CHANNEL_UTIL = "channel_util"
TOPOLOGY = "segment_topology"
SITES = "site_map"
PLAN = "subscriber_forecast"

# Further inputs, read only by the jobs that need them.
UPSTREAM_UTIL = "upstream_util"
SEGMENT_LOAD = "segment_load"
LOAD_HISTORY = "load_history"
CREWS = "crew_capacity"
PRICES = "upgrade_cost"

# Column types of the five inputs, as the feeds deliver them.
SCHEMAS = {
    USAGE: "cmts_host_name string, cmts_md_if_index bigint, cm_mac_addr string, state string, "
    "event_date_utc date, start_time_utc timestamp, down_bytes bigint, up_bytes bigint",
    CHANNEL_UTIL: "cmts_host_name string, cmts_md_if_index bigint, is_md_lvl_flg string, "
    "time_flag string, date_key date, capacity_bps bigint, ds_throughput_bps_95 bigint",
    TOPOLOGY: "cmts string, mac_domain bigint, fwd_seg string, fiber_node string, received_date date",
    SITES: "cmts_name string, phub string, cbu string, eng_region string",
    PLAN: "forecast_date date, forecast_subscriber double",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``; single-file tables end in ``.parquet``."""
    root = root.rstrip("/")
    return f"{root}/{name}.parquet"


def scan_table(spark: SparkSession, root: str | None, name: str, cols=None) -> DataFrame:
    """Read a table with an optional projection.

    ``cols`` of ``None``, ``"ALL"`` or ``"*"`` keeps every column. With ``root``
    of ``None`` the table is read from the session catalog.
    """
    if root is None:
        df = spark.table(name)
    else:
        df = spark.read.parquet(table_path(root, name))
    if cols is None or cols in ("ALL", "*"):
        return df
    if isinstance(cols, str):
        cols = [cols]
    return df.select(*cols)


@dataclass(frozen=True)
class Inputs:
    """The five inputs of one forecast run, read lazily from a folder.

    Each table is opened once per ``Inputs`` (the reader, not the data), so a
    job that uses a table in several branches lists its files once.
    """

    spark: SparkSession
    root: str | None
    _opened: dict = field(default_factory=dict, compare=False, repr=False)

    def table(self, name: str, cols=None) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = scan_table(self.spark, self.root, name)
        df = self._opened[name]
        if cols is None or cols in ("ALL", "*"):
            return df
        return df.select(*([cols] if isinstance(cols, str) else cols))

    @property
    def usage(self) -> DataFrame:
        return self.table(USAGE)

    @property
    def channel_util(self) -> DataFrame:
        return self.table(CHANNEL_UTIL)

    @property
    def topology(self) -> DataFrame:
        return self.table(TOPOLOGY)

    @property
    def sites(self) -> DataFrame:
        return self.table(SITES)

    @property
    def plan(self) -> DataFrame:
        return self.table(PLAN)


def conform_columns(df: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns to a DDL schema; text that does not convert becomes NULL."""
    fields = [f.strip().split() for f in schema.split(",")]
    return df.select(*[F.col(name).try_cast(dtype).alias(name) for name, dtype in fields])


def load_subscriber_plan(plan: DataFrame) -> DataFrame:
    """The typed subscriber plan, one row per input row, ordered by month (NULL dates last).

    Dates and values that do not convert become NULL; nothing is rounded,
    filled or deduplicated.
    """
    typed = conform_columns(plan, SCHEMAS[PLAN])
    return typed.orderBy(F.col("forecast_date").asc_nulls_last(), F.col("forecast_subscriber").asc_nulls_last())
