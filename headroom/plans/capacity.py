"""Capacity of MAC domain interfaces: snapshot, history and derived reports.

Capacity and 95th-percentile load come from ``channel_util`` (one row per
channel group and day), forward-segment counts from ``segment_topology``.
Both are small daily dimension feeds; they are filtered at the scan and
aggregated to interface grain before they meet.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headroom import params as P
from headroom.functions.columns import host_region, md_label, safe_div
from headroom.operators.aggregations import channel_capacity, segment_counts
from headroom.operators.filters import channel_filter, snapshot_filter
from headroom.operators.joins import attach_segment_counts

SNAPSHOT_COLUMNS = [
    "region",
    "cmts_host_name",
    "cmts_md_if_index",
    "mac_domain",
    "ofdm_p95_mbps",
    "scqam_p95_mbps",
    "total_ds_capacity_mbps",
    "current_md_util_mbps",
    "topo_mac_domain",
    "ct_fwd_seg_in_md",
]


def snapshot_date(as_of=P.DEFAULT_AS_OF, lag_days: int = P.SNAPSHOT_LAG_DAYS) -> _dt.date:
    """The day the capacity snapshot of a run reads."""
    return P.run_date(as_of) - _dt.timedelta(days=lag_days)


def _interface_capacity(kept: DataFrame, extra_keys=()) -> DataFrame:
    keys = ["cmts_host_name", "cmts_md_if_index", *extra_keys]
    return channel_capacity(kept, keys).withColumn("mac_domain", md_label("cmts_md_if_index"))


def capacity_snapshot(channel_util: DataFrame, topology: DataFrame, as_of=P.DEFAULT_AS_OF, lag_days: int = P.SNAPSHOT_LAG_DAYS) -> DataFrame:
    """Per MAC domain interface: capacity, OFDM and SC-QAM p95 load and forward-segment count.

    Reads the snapshot ``lag_days`` before the run. One row per kept (host,
    interface) and per topology interface of the same host and label; NULL
    topology columns when there is none.
    """
    kept = channel_filter(snapshot_filter(channel_util, "date_key", as_of, lag_days))
    cap = _interface_capacity(kept)
    counts = segment_counts(snapshot_filter(topology, "received_date", as_of, lag_days))
    joined = attach_segment_counts(cap, counts)
    return joined.withColumn("region", host_region("cmts_host_name")).select(*SNAPSHOT_COLUMNS)


def capacity_history(channel_util: DataFrame, topology: DataFrame, first=None, last=None) -> DataFrame:
    """The capacity snapshot of every day in ``[first, last]`` in one pass, with ``snapshot_date``.

    Open bounds take every day present. Each day follows the snapshot rules;
    days without a kept channel row give no rows.
    """
    cu = channel_util
    topo = topology
    if first is not None:
        cu = cu.where(F.col("date_key") >= F.lit(P.as_date(first)))
        topo = topo.where(F.col("received_date") >= F.lit(P.as_date(first)))
    if last is not None:
        cu = cu.where(F.col("date_key") <= F.lit(P.as_date(last)))
        topo = topo.where(F.col("received_date") <= F.lit(P.as_date(last)))
    kept = channel_filter(cu).withColumnRenamed("date_key", "snapshot_date")
    cap = _interface_capacity(kept, ["snapshot_date"])
    counts = segment_counts(topo, ("cmts", "mac_domain", "received_date"))
    joined = attach_segment_counts(cap, counts, [("snapshot_date", "received_date")])
    return joined.withColumn("region", host_region("cmts_host_name")).select("snapshot_date", *SNAPSHOT_COLUMNS)


def channel_capacity_history(channel_util: DataFrame) -> DataFrame:
    """Daily capacity, per-kind p95 load and utilisation per host interface, every measured day."""
    kept = channel_filter(channel_util)
    cap = _interface_capacity(kept, ["date_key"])
    return cap.select(
        "cmts_host_name",
        "cmts_md_if_index",
        "date_key",
        "mac_domain",
        "total_ds_capacity_mbps",
        "ofdm_p95_mbps",
        "scqam_p95_mbps",
        "current_md_util_mbps",
        safe_div("current_md_util_mbps", "total_ds_capacity_mbps").alias("utilisation"),
    )


def segment_count_history(topology: DataFrame) -> DataFrame:
    """Distinct forward segments and fibre nodes per topology interface and load date."""
    return topology.groupBy("cmts", "mac_domain", "received_date").agg(
        F.count_distinct("fwd_seg").alias("segments"),
        F.count_distinct("fiber_node").alias("fiber_nodes"),
        F.count(F.lit(1)).alias("topo_rows"),
    )


def _interfaces(snapshot: DataFrame) -> DataFrame:
    """One row per snapshot interface with its capacity, load, utilisation and largest segment count."""
    return snapshot.groupBy("cmts_host_name", "cmts_md_if_index").agg(
        F.first("mac_domain").alias("mac_domain"),
        F.first("total_ds_capacity_mbps").alias("total_ds_capacity_mbps"),
        F.first("current_md_util_mbps").alias("current_md_util_mbps"),
        F.max("ct_fwd_seg_in_md").alias("segments"),
    ).withColumn("utilisation", safe_div("current_md_util_mbps", "total_ds_capacity_mbps"))


def congestion_watchlist(snapshot: DataFrame, threshold: float = P.CONGESTION_THRESHOLD) -> DataFrame:
    """Interfaces whose current load already exceeds the threshold, with their (negative) headroom."""
    ifs = _interfaces(snapshot)
    return ifs.where(F.col("utilisation") > F.lit(float(threshold))).select(
        "cmts_host_name",
        "cmts_md_if_index",
        "mac_domain",
        "utilisation",
        (F.lit(float(threshold)) * F.col("total_ds_capacity_mbps") - F.col("current_md_util_mbps")).alias("headroom_mbps"),
        "segments",
    )


def top_md_by_utilisation(snapshot: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most utilised interfaces, ranked by utilisation, then host and interface.

    A global top-k: each task keeps its own best ``k`` before one small
    final sort, so no full sort of the input happens.
    """
    ifs = _interfaces(snapshot).where(F.col("utilisation").isNotNull())
    order = [F.col("utilisation").desc(), F.col("cmts_host_name").asc(), F.col("cmts_md_if_index").asc()]
    top = ifs.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "cmts_host_name",
        "cmts_md_if_index",
        "mac_domain",
        "utilisation",
        "total_ds_capacity_mbps",
    )


def hub_capacity_summary(snapshot: DataFrame, sites: DataFrame, threshold: float = P.CONGESTION_THRESHOLD) -> DataFrame:
    """Per hub: interfaces, capacity, current load and interfaces above the threshold.

    Each interface joins the distinct hubs listed for its host; a host under
    two hubs counts in both and an unlisted host goes to a NULL hub.
    """
    ifs = _interfaces(snapshot)
    hubs = sites.select(F.col("cmts_name").alias("cmts_host_name"), "phub").distinct()
    joined = ifs.join(hubs, "cmts_host_name", "left")
    return joined.groupBy("phub").agg(
        F.count(F.lit(1)).alias("interfaces"),
        F.sum("total_ds_capacity_mbps").alias("capacity_mbps"),
        F.sum("current_md_util_mbps").alias("util_mbps"),
        F.count(F.when(F.col("utilisation") > F.lit(float(threshold)), F.lit(1))).alias("over_threshold"),
    ).withColumn("hub_util", safe_div("util_mbps", "capacity_mbps"))
