"""The MAC-domain baseline every forecast starts from, and reports on its coverage.

The profile brings together, per MAC domain interface: capacity and load
(capacity snapshot), subscribers and TV load (weekly usage peaks), the hub
and business unit (site list) and the hub's growth triggers. All inputs are
already aggregated to MAC-domain or hub grain, so these joins are small;
hub totals are aggregated and joined back rather than computed in an
unbounded window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom import params as P
from headroom.functions.columns import domain_key, growth_factor, months_to_reach, safe_div
from headroom.operators.filters import attach_assumptions, capacity_ratios, residual_load

BASELINE_KEY = ["phub", "cbu", "eng_region", "cmts_name", "cmts_md_if_index", "topo_mac_domain"]

PROFILE_COLUMNS = [
    "xref",
    "regional_rhsi_cmgr",
    "regional_t5_trigger",
    "regional_t1_trigger",
    "regional_t3_4_trigger",
    "cbu",
    "eng_region",
    "phub",
    "cmts_name",
    "cmts_md_if_index",
    "topo_mac_domain",
    "mac_domain",
    "total_ds_capacity_in_mbps_scqam_ofdm",
    "current_md_util_mbps",
    "current_ct_fwds_in_md",
    "total_rhsi_only_subs_ium",
    "iptv_throughput_by_phub",
    "md_perc_of_site",
    "md_iptv_sub_impact_mbps",
    "iptv_subs_per_md",
    "iptv_perc_of_total_cap",
    "current_md_rhsi_only_mbps",
    "current_perc_util_per_ium",
]

BASELINE_COLUMNS = PROFILE_COLUMNS + ["cmts_host_name", "region", "throughput_ninety_fifth_mbps_iptv"]


def growth_triggers(growth: DataFrame, threshold: float = P.CONGESTION_THRESHOLD) -> DataFrame:
    """Per hub: growth factor and the T1, T3/4 and T5 trigger utilisations."""
    cmgr = growth_factor("down_grow_rate")
    t34 = months_to_reach(cmgr, P.T3_4_MONTHS, threshold)
    return growth.select(
        F.col("phub").alias("__trig_hub"),
        cmgr.alias("regional_rhsi_cmgr"),
        (t34 + F.lit(P.T5_OFFSET)).alias("regional_t5_trigger"),
        months_to_reach(cmgr, P.T1_MONTHS, threshold).alias("regional_t1_trigger"),
        t34.alias("regional_t3_4_trigger"),
    )


def hub_figures(capacity: DataFrame, weekly: DataFrame, sites: DataFrame) -> DataFrame:
    """Per hub (``phub_raw``, NULL for hosts without one): TV Mbps per TV modem and the modems in internet states.

    A usage row counts once for every interface of its MAC domain and every
    site row of its host. Usage is summed per MAC domain first and then
    weighted by these two numbers, so no joined copies of rows are made.
    """
    tv, net = F.col("state") == P.TV_STATE, F.col("state").isin(list(P.INTERNET_STATES))
    domains = weekly.groupBy("cmts_host_name", F.col("md").alias("mac_domain")).agg(
        F.sum(F.when(tv, F.col("wk_peak_ds_mbps"))).alias("tv_mbps"),
        F.sum(F.when(tv, F.col("wk_max_cm"))).alias("tv_subs"),
        F.sum(F.when(net, F.col("wk_max_cm"))).alias("net_subs"),
    )
    interfaces = capacity.groupBy("cmts_host_name", "mac_domain").agg(F.count(F.lit(1)).alias("interfaces"))
    listings = sites.groupBy(F.col("cmts_name").alias("cmts_host_name"), F.col("phub").alias("phub_raw")).agg(F.count(F.lit(1)).alias("listings"))
    weighted = domains.join(interfaces, ["cmts_host_name", "mac_domain"]).join(listings, "cmts_host_name", "left")
    times = F.col("interfaces") * F.coalesce("listings", F.lit(1))
    sums = weighted.groupBy("phub_raw").agg(*[F.sum(F.col(c) * times).alias(c) for c in ("tv_mbps", "tv_subs", "net_subs")])
    return sums.select(F.col("phub_raw").alias("__hub"), safe_div("tv_mbps", "tv_subs").alias("iptv_throughput_by_phub"), F.col("net_subs").alias("__net_subs"))


def enrich_domains(capacity: DataFrame, weekly: DataFrame, sites: DataFrame, triggers: DataFrame) -> DataFrame:
    """Capacity rows with the figures of their MAC domain and hub: one row for each different site row of the host."""
    figures = ["md_iptv_sub_impact_mbps", "iptv_subs_per_md", "total_rhsi_only_subs_ium"]
    # These figures are the same on every state row of a MAC domain.
    domains = weekly.groupBy("cmts_host_name", F.col("md").alias("mac_domain")).agg(*[F.max(c).alias(c) for c in figures])
    places = sites.select(F.col("cmts_name").alias("cmts_host_name"), "cbu", "eng_region", F.col("phub").alias("phub_raw")).distinct()
    out = capacity.join(domains, ["cmts_host_name", "mac_domain"], "left").join(places, "cmts_host_name", "left")
    out = out.join(triggers, out["phub_raw"] == triggers["__trig_hub"], "left")
    hubs = hub_figures(capacity, weekly, sites)
    out = out.join(hubs, out["phub_raw"].eqNullSafe(hubs["__hub"]), "left")
    share = safe_div("total_rhsi_only_subs_ium", "__net_subs") * F.lit(100.0)
    return out.withColumn("md_perc_of_site", share).drop("__trig_hub", "__hub", "__net_subs")


def domain_profile(capacity: DataFrame, weekly: DataFrame, sites: DataFrame, growth: DataFrame) -> DataFrame:
    """Per MAC domain interface and hub row: capacity, load, subscribers, hub TV rate,
    share of hub subscribers, internet-only load and upgrade trigger thresholds.

    Hub totals treat all rows without a hub as one hub. Missing hubs and
    business units read ``N/A``; the engineering region stays NULL.
    """
    enriched = enrich_domains(capacity, weekly, sites, growth_triggers(growth))
    enriched = capacity_ratios(enriched, "total_ds_capacity_mbps", "md_iptv_sub_impact_mbps", "current_md_util_mbps")
    profile = enriched.select(
        domain_key("cmts_host_name", "mac_domain").alias("xref"),
        "regional_rhsi_cmgr",
        "regional_t5_trigger",
        "regional_t1_trigger",
        "regional_t3_4_trigger",
        F.coalesce(F.col("cbu"), F.lit(P.MISSING_LABEL)).alias("cbu"),
        "eng_region",
        F.coalesce(F.col("phub_raw"), F.lit(P.MISSING_LABEL)).alias("phub"),
        F.col("cmts_host_name").alias("cmts_name"),
        "cmts_md_if_index",
        "topo_mac_domain",
        "mac_domain",
        F.col("total_ds_capacity_mbps").alias("total_ds_capacity_in_mbps_scqam_ofdm"),
        "current_md_util_mbps",
        F.col("ct_fwd_seg_in_md").alias("current_ct_fwds_in_md"),
        "total_rhsi_only_subs_ium",
        "iptv_throughput_by_phub",
        "md_perc_of_site",
        "md_iptv_sub_impact_mbps",
        "iptv_subs_per_md",
        "iptv_perc_of_total_cap",
        residual_load("current_md_util_mbps", "md_iptv_sub_impact_mbps").alias("current_md_rhsi_only_mbps"),
        "current_perc_util_per_ium",
    )
    return attach_assumptions(profile).distinct()


def domain_baseline(profile: DataFrame, tv_p95: DataFrame) -> DataFrame:
    """Profile rows of MAC domains that carried TV traffic in the week, with their TV p95 throughput.

    Inner join on the domain key, host and label; repeated profile rows for
    one label each keep their own row.
    """
    tv = tv_p95.select(
        F.col("xref").alias("__tv_xref"),
        "cmts_host_name",
        F.col("mac_domain").alias("__tv_md"),
        "region",
        "throughput_ninety_fifth_mbps_iptv",
    )
    cond = (
        (profile["xref"] == tv["__tv_xref"])
        & (profile["cmts_name"] == tv["cmts_host_name"])
        & (profile["mac_domain"] == tv["__tv_md"])
    )
    return profile.join(tv, cond, "inner").select(*BASELINE_COLUMNS)


def hub_share_totals(profile: DataFrame) -> DataFrame:
    """Per hub: the sum of its rows' shares of hub internet subscribers, rows, and rows without a share."""
    return profile.groupBy("phub").agg(
        F.sum("md_perc_of_site").alias("share_total"),
        F.count(F.lit(1)).alias("domains"),
        F.count(F.when(F.col("md_perc_of_site").isNull(), F.lit(1))).alias("null_shares"),
    )


def capacity_coverage_gaps(weekly: DataFrame, capacity: DataFrame, sites: DataFrame, tv_p95: DataFrame) -> DataFrame:
    """Per MAC domain with usage in the week: whether capacity, topology, site and TV data exist for it."""
    mds = weekly.select("cmts_host_name", "md").distinct()
    cap = capacity.groupBy(F.col("cmts_host_name").alias("__c_host"), F.col("mac_domain").alias("__c_md")).agg(
        F.max(F.col("ct_fwd_seg_in_md").isNotNull()).alias("__topo")
    )
    site_hosts = sites.select(F.col("cmts_name").alias("__s_host")).distinct()
    tv = tv_p95.select(F.col("cmts_host_name").alias("__t_host"), F.col("mac_domain").alias("__t_md")).distinct()
    out = mds.join(cap, (mds["cmts_host_name"] == cap["__c_host"]) & (mds["md"] == cap["__c_md"]), "left")
    out = out.join(site_hosts, out["cmts_host_name"] == site_hosts["__s_host"], "left")
    out = out.join(tv, (out["cmts_host_name"] == tv["__t_host"]) & (out["md"] == tv["__t_md"]), "left")
    return out.select(
        "cmts_host_name",
        "md",
        F.col("__c_host").isNotNull().alias("has_capacity"),
        F.coalesce(F.col("__topo"), F.lit(False)).alias("has_topology"),
        F.col("__s_host").isNotNull().alias("has_site"),
        F.col("__t_host").isNotNull().alias("has_tv"),
    )


def md_fact_sheet(capacity: DataFrame, weekly: DataFrame, tv_p95: DataFrame) -> DataFrame:
    """One sheet per host and MAC domain label from capacity, internet subscribers and TV throughput.

    A full outer join keeps labels found in any source; absent parts are NULL.
    """
    ifs = capacity.select(
        "cmts_host_name", "cmts_md_if_index", "mac_domain", "total_ds_capacity_mbps", "current_md_util_mbps"
    ).distinct()
    cap = ifs.groupBy("cmts_host_name", "mac_domain").agg(
        F.sum("total_ds_capacity_mbps").alias("capacity_mbps"),
        F.when(
            F.count("current_md_util_mbps") == F.count(F.lit(1)), F.sum("current_md_util_mbps")
        ).alias("util_mbps"),
        F.lit(True).alias("in_capacity"),
    )
    net = weekly.groupBy("cmts_host_name", F.col("md").alias("mac_domain")).agg(
        F.max("total_rhsi_only_subs_ium").alias("internet_subs"), F.lit(True).alias("in_usage")
    )
    tv = tv_p95.where(F.col("cmts_host_name").isNotNull()).select(
        "cmts_host_name",
        "mac_domain",
        F.col("throughput_ninety_fifth_mbps_iptv").alias("tv_p95_mbps"),
        F.col("iptv_distinct_device").alias("tv_devices"),
        F.lit(True).alias("in_tv"),
    )
    keys = ["cmts_host_name", "mac_domain"]
    out = _outer_join_null_safe(_outer_join_null_safe(cap, net, keys), tv, keys)
    return out.select(
        *keys,
        "capacity_mbps",
        "util_mbps",
        "internet_subs",
        "tv_p95_mbps",
        "tv_devices",
        F.coalesce(F.col("in_capacity"), F.lit(False)).alias("in_capacity"),
        F.coalesce(F.col("in_usage"), F.lit(False)).alias("in_usage"),
        F.coalesce(F.col("in_tv"), F.lit(False)).alias("in_tv"),
    )



def _outer_join_null_safe(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Full outer join on ``keys`` where NULL matches NULL, keys coalesced into one column each."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, "full_outer")
    merged = [F.coalesce(left[k], r[f"__r_{k}"]).alias(k) for k in keys]
    rest = [c for c in joined.columns if c not in keys and not c.startswith("__r_")]
    return joined.select(*merged, *rest)
