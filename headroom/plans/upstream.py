"""Upstream capacity of MAC domain interfaces and the upstream upgrade plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom import params as P
from headroom.functions.columns import growth_factor, md_label, to_mega
from headroom.operators.aggregations import segment_counts
from headroom.operators.filters import channel_filter, snapshot_filter
from headroom.operators.forecast import compound_projection, plan_upgrades

INTERFACE = ["cmts_host_name", "cmts_md_if_index"]


def upstream_capacity_snapshot(upstream_util: DataFrame, topology: DataFrame, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Per MAC domain interface: upstream capacity, OFDMA and SC-QAM p95 load and forward segments.

    Reads the snapshot three days before the run. Repeated rows count in the
    capacity. The current load is NULL when either kind is missing; the
    segments are those of exactly this interface, NULL without topology.
    """
    kind, p95 = F.col("is_md_lvl_flg"), F.col("us_throughput_bps_95")
    capacity = channel_filter(snapshot_filter(upstream_util, "date_key", as_of)).groupBy(*INTERFACE).agg(
        to_mega(F.max(F.when(kind == P.OFDM_KIND, p95))).alias("ofdma_p95_mbps"),
        to_mega(F.max(F.when(kind == P.SCQAM_KIND, p95))).alias("scqam_p95_mbps"),
        to_mega(F.sum("capacity_bps")).alias("total_us_capacity_mbps"),
    )
    segments = segment_counts(snapshot_filter(topology, "received_date", as_of)).toDF(*INTERFACE, "segments")
    return capacity.join(segments, INTERFACE, "left").select(
        *INTERFACE,
        md_label("cmts_md_if_index").alias("mac_domain"),
        "ofdma_p95_mbps",
        "scqam_p95_mbps",
        "total_us_capacity_mbps",
        (F.col("ofdma_p95_mbps") + F.col("scqam_p95_mbps")).alias("current_us_util_mbps"),
        "segments",
    )


def upstream_upgrade_forecast(snapshot: DataFrame, sites: DataFrame, growth: DataFrame, horizon: int = P.HORIZON) -> DataFrame:
    """Month by month: upstream utilisation of the previous month and the upgrade each interface takes.

    The load compounds by the upstream growth of the host's hub. A host under
    two hubs is planned for each; hosts without a hub drop out.
    """
    hubs = sites.where(F.col("phub").isNotNull()).select(F.col("cmts_name").alias("cmts_host_name"), "phub").distinct()
    rates = growth.select("phub", growth_factor("up_grow_rate").alias("factor"))
    rows = snapshot.join(hubs, "cmts_host_name").join(rates, "phub", "left")
    load = compound_projection("current_us_util_mbps", "factor", horizon)
    steps = plan_upgrades(load, "total_us_capacity_mbps", "segments", horizon=horizon)
    return rows.select("phub", *INTERFACE, "mac_domain", F.inline(steps))
