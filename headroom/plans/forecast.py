"""Internet, TV and total traffic forecasts and the upgrade plan, months 0 to 17.

Every series lives as an array on its baseline row, so the internet, TV and
total series of one row are never crossed with those of another row (a
repeated baseline row keeps its own series) and no per-month rejoin or
shuffle happens. The only aggregation is the subscriber allocation per
(hub, host, MAC domain), which is joined back to its rows. The subscriber
plan (twelve values) and the network subscriber total enter as scalar
subqueries. Results are emitted long, one row per baseline row and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom import params as P
from headroom.functions.columns import region_class
from headroom.operators.aggregations import network_share, subscriber_totals
from headroom.operators.filters import drop_unmapped_hubs
from headroom.operators.forecast import (
    added_load,
    allocate_subscribers,
    compound_projection,
    cumulative_projection,
    plan_by_month,
    plan_upgrades,
    to_long,
    total_traffic,
)
from headroom.plans.baseline import BASELINE_KEY

OUTPUT_KEY = BASELINE_KEY + ["mac_domain"]

# Rate of Mbps per added TV subscriber: the hub's average, or the MAC domain's own p95.
RATE_COLUMNS = {"hub": "iptv_throughput_by_phub", "p95": "throughput_ninety_fifth_mbps_iptv"}


def _rate_col(rate: str) -> str:
    if rate not in RATE_COLUMNS:
        raise ValueError(f"rate must be one of {sorted(RATE_COLUMNS)}")
    return RATE_COLUMNS[rate]


def internet_series(baseline: DataFrame, horizon: int = P.HORIZON) -> Column:
    """Internet-only load compounded monthly by the hub's growth factor."""
    return compound_projection("current_md_rhsi_only_mbps", "regional_rhsi_cmgr", horizon)


def internet_forecast(baseline: DataFrame, horizon: int = P.HORIZON) -> DataFrame:
    """One row per baseline row and month 0..horizon with the projected internet-only load."""
    wide = baseline.select(*OUTPUT_KEY, internet_series(baseline, horizon).alias("rhsi_mbps"))
    return to_long(wide, OUTPUT_KEY, {"rhsi_mbps": "rhsi_mbps"})


def subscriber_allocation(baseline: DataFrame, plan: DataFrame, rate: str = "hub") -> DataFrame:
    """Per (hub, host, MAC domain): network share, the plan's additions allocated by it and added Mbps.

    Shares are taken over every group, hub ``N/A`` included, and those groups
    are dropped afterwards; additions need not sum to the plan. Arrays hold
    plan months 1..12.
    """
    keys = ["phub", "cmts_host_name", "mac_domain"]
    rate_value = F.max(F.col(_rate_col(rate)).cast("double")).alias("utilization_per_macdomain")
    totals = subscriber_totals(baseline, keys, extra=[rate_value])
    shares = network_share(totals)
    plan_values = plan_by_month(plan).select("plan").scalar()
    alloc = drop_unmapped_hubs(shares)
    alloc = alloc.withColumn("add_sub_per_phub", allocate_subscribers("total_subs_per_network", plan_values))
    return alloc.withColumn("add_mbps_approx", added_load("add_sub_per_phub", "utilization_per_macdomain"))


def tv_subscriber_allocation(baseline: DataFrame, plan: DataFrame, rate: str = "hub") -> DataFrame:
    """One row per allocation group and plan month 1..12."""
    alloc = subscriber_allocation(baseline, plan, rate)
    keep = ["phub", "cmts_host_name", "mac_domain", "total_subs_per_network"]
    long = to_long(
        alloc.select(*keep, "utilization_per_macdomain", "add_sub_per_phub", "add_mbps_approx"),
        keep + ["utilization_per_macdomain"],
        {"add_sub_per_phub": "add_sub_per_phub", "add_mbps_approx": "add_mbps_approx"},
        first_month=1,
    )
    return long.select(
        "phub", "cmts_host_name", "mac_domain", "month", "total_subs_per_network", "add_sub_per_phub", "utilization_per_macdomain", "add_mbps_approx"
    )


def forecast_domains(baseline: DataFrame, plan: DataFrame, rate: str = "hub", horizon: int = P.HORIZON) -> DataFrame:
    """Baseline rows with a known hub and their internet, TV and total series side by side.

    Keeps the capacity, segment count and growth factor that later steps need.
    """
    keys = ["phub", "cmts_host_name", "mac_domain"]
    alloc = subscriber_allocation(baseline, plan, rate).select(*[F.col(k).alias(f"__a_{k}") for k in keys], "add_mbps_approx")
    rows = drop_unmapped_hubs(baseline)
    cond = None
    for k in keys:
        c = rows[k] == alloc[f"__a_{k}"]
        cond = c if cond is None else cond & c
    joined = rows.join(alloc, cond, "left")
    rhsi = internet_series(joined, horizon)
    iptv = cumulative_projection("md_iptv_sub_impact_mbps", "md_perc_of_site", "add_mbps_approx", horizon)
    return joined.select(
        *OUTPUT_KEY,
        F.col("total_ds_capacity_in_mbps_scqam_ofdm").alias("capacity_mbps"),
        F.col("current_ct_fwds_in_md").alias("segments"),
        F.col("regional_rhsi_cmgr").alias("growth"),
        rhsi.alias("rhsi_mbps"),
        iptv.alias("iptv_mbps"),
    ).withColumn("total_mbps", total_traffic("rhsi_mbps", "iptv_mbps"))


def tv_forecast(baseline: DataFrame, plan: DataFrame, rate: str = "hub", horizon: int = P.HORIZON) -> DataFrame:
    """One row per baseline row with a known hub and month 0..horizon with the projected TV load."""
    wide = forecast_domains(baseline, plan, rate, horizon)
    return to_long(wide, OUTPUT_KEY, {"iptv_mbps": "iptv_mbps"})


def traffic_forecast(baseline: DataFrame, plan: DataFrame, rate: str = "hub", horizon: int = P.HORIZON) -> DataFrame:
    """Internet, TV and total projected load per baseline row with a known hub and month."""
    wide = forecast_domains(baseline, plan, rate, horizon)
    return to_long(wide, OUTPUT_KEY, {"rhsi_mbps": "rhsi_mbps", "iptv_mbps": "iptv_mbps", "total_mbps": "total_mbps"})


def upgrade_steps(wide: DataFrame, threshold=P.CONGESTION_THRESHOLD, relief: float = P.T34_RELIEF, initial: float = P.INITIAL_ADJUSTMENT, horizon: int = P.HORIZON) -> Column:
    """The upgrade decisions of months 1..horizon of each forecast row."""
    return plan_upgrades("total_mbps", "capacity_mbps", "segments", threshold, relief, initial, horizon)


def _explode_steps(df: DataFrame, keep) -> DataFrame:
    return df.select(*keep, F.inline("steps"))


def upgrade_forecast(baseline: DataFrame, plan: DataFrame, threshold=P.CONGESTION_THRESHOLD, relief: float = P.T34_RELIEF, rate: str = "hub", horizon: int = P.HORIZON) -> DataFrame:
    """Month by month: projected utilisation of the previous month and the upgrade each MAC domain takes."""
    wide = forecast_domains(baseline, plan, rate, horizon)
    steps = wide.select(*OUTPUT_KEY, upgrade_steps(wide, threshold, relief, horizon=horizon).alias("steps"))
    return _explode_steps(steps, OUTPUT_KEY)


def upgrade_plan_from_traffic(traffic_wide: DataFrame, threshold=P.CONGESTION_THRESHOLD, relief: float = P.T34_RELIEF, horizon: int = P.HORIZON) -> DataFrame:
    """The long upgrade plan of forecast rows that already carry their series."""
    steps = traffic_wide.select(*OUTPUT_KEY, upgrade_steps(traffic_wide, threshold, relief, horizon=horizon).alias("steps"))
    return _explode_steps(steps, OUTPUT_KEY)


def _first_upgrade(steps: Column) -> dict:
    taken = F.filter(steps, lambda s: (s["t1"] == 1) | (s["t34"] == 1))
    first = F.try_element_at(taken, F.lit(1))
    has = F.size(taken) > 0
    return {
        "first_month": F.when(has, first["month"]).cast("int"),
        "first_kind": F.when(has, F.when(first["t1"] == 1, F.lit("T1")).otherwise(F.lit("T3/4"))),
        "upgrades": F.size(taken).cast("int"),
        "util_month0": F.try_element_at(steps, F.lit(1))["util_prev_month"],
    }


def first_upgrade_month(baseline: DataFrame, plan: DataFrame, horizon: int = P.HORIZON) -> DataFrame:
    """Per forecast row: first month and kind of upgrade (NULL if none), upgrades taken, month-0 utilisation."""
    wide = forecast_domains(baseline, plan, horizon=horizon)
    steps = wide.select(*OUTPUT_KEY, upgrade_steps(wide, horizon=horizon).alias("steps"))
    return steps.select(*OUTPUT_KEY, *[c.alias(n) for n, c in _first_upgrade(F.col("steps")).items()])


def _month_spine(spark, first: int, last: int) -> DataFrame:
    return spark.range(first, last + 1).select(F.col("id").cast("int").alias("month"))


def upgrade_counts_by_month(baseline: DataFrame, plan: DataFrame, horizon: int = P.HORIZON) -> DataFrame:
    """Network-wide rows taking a T1 and a T3/4 upgrade in each month 1..horizon."""
    plan_long = upgrade_forecast(baseline, plan, horizon=horizon)
    counts = plan_long.groupBy("month").agg(
        F.sum("t1").cast("long").alias("t1_count"), F.sum("t34").cast("long").alias("t34_count"), F.count(F.lit(1)).alias("domains")
    )
    spine = _month_spine(baseline.sparkSession, 1, horizon)
    return spine.join(counts, "month", "left").fillna(0, subset=["t1_count", "t34_count", "domains"])


DEFAULT_THRESHOLDS = (0.65, 0.70, 0.75, 0.80, 0.85)


def threshold_what_if(baseline: DataFrame, plan: DataFrame, thresholds=DEFAULT_THRESHOLDS, horizon: int = P.HORIZON) -> DataFrame:
    """Upgrade counts per month under several thresholds, and rows whose first upgrade falls in that month.

    The forecast is computed once; each row is replicated per threshold
    (a handful) and the fold reruns with that threshold as a column.
    """
    wide = forecast_domains(baseline, plan, horizon=horizon)
    per = wide.withColumn("threshold", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])))
    steps = per.select("threshold", upgrade_steps(per, F.col("threshold"), horizon=horizon).alias("steps"))
    steps = steps.withColumn("__first", _first_upgrade(F.col("steps"))["first_month"])
    long = steps.select("threshold", "__first", F.inline("steps"))
    counts = long.groupBy("threshold", "month").agg(
        F.sum("t1").cast("long").alias("t1_count"),
        F.sum("t34").cast("long").alias("t34_count"),
        F.count(F.when(F.col("month") == F.col("__first"), F.lit(1))).alias("first_time_domains"),
    )
    spine = baseline.sparkSession.createDataFrame(
        [(float(t), m) for t in thresholds for m in range(1, horizon + 1)], "threshold double, month int"
    )
    return spine.join(counts, ["threshold", "month"], "left").fillna(0, subset=["t1_count", "t34_count", "first_time_domains"])


def months_to_congestion(baseline: DataFrame, plan: DataFrame, threshold: float = P.CONGESTION_THRESHOLD, horizon: int = P.HORIZON) -> DataFrame:
    """Per forecast row: the first month total load exceeds the threshold without upgrades, and the peak utilisation."""
    wide = forecast_domains(baseline, plan, horizon=horizon)
    util = F.transform("total_mbps", lambda x, i: F.struct(i.alias("m"), F.try_divide(x, F.col("capacity_mbps")).alias("u")))
    over = F.filter(util, lambda s: s["u"] > F.lit(float(threshold)))
    return wide.select(
        *OUTPUT_KEY,
        F.try_element_at(over, F.lit(1))["m"].cast("int").alias("congested_month"),
        F.array_max(F.transform(util, lambda s: s["u"])).alias("peak_util"),
    )


def hub_traffic_forecast(baseline: DataFrame, plan: DataFrame, horizon: int = P.HORIZON) -> DataFrame:
    """Per hub and month: internet, TV and total load and capacity summed over its forecast rows."""
    wide = forecast_domains(baseline, plan, horizon=horizon)
    long = to_long(
        wide,
        ["phub", "capacity_mbps"],
        {"rhsi_mbps": "rhsi_mbps", "iptv_mbps": "iptv_mbps", "total_mbps": "total_mbps"},
    )
    return long.groupBy("phub", "month").agg(
        F.sum("rhsi_mbps").alias("rhsi_mbps"),
        F.sum("iptv_mbps").alias("iptv_mbps"),
        F.sum("total_mbps").alias("total_mbps"),
        F.sum("capacity_mbps").alias("capacity_mbps"),
        F.count(F.lit(1)).alias("domains"),
    ).withColumn("hub_util", F.try_divide(F.col("total_mbps"), F.col("capacity_mbps")))


def regional_upgrade_summary(first: DataFrame) -> DataFrame:
    """Per business region class: rows whose first upgrade is T1 or T3/4, rows with none, mean first month."""
    return first.withColumn("region", region_class("cbu")).groupBy("region").agg(
        F.count(F.lit(1)).alias("domains"),
        F.count(F.when(F.col("first_kind") == "T1", F.lit(1))).alias("t1_first"),
        F.count(F.when(F.col("first_kind") == "T3/4", F.lit(1))).alias("t34_first"),
        F.count(F.when(F.col("first_month").isNull(), F.lit(1))).alias("no_upgrade"),
        F.avg("first_month").alias("mean_first_month"),
    )


def upgrades_by_hub_month(upgrades: DataFrame) -> DataFrame:
    """Per hub and month: rows taking a T1 split or a T3/4 halving, and rows forecast."""
    return upgrades.groupBy("phub", "month").agg(
        F.sum("t1").cast("long").alias("t1_count"), F.sum("t34").cast("long").alias("t34_count"), F.count(F.lit(1)).alias("domains")
    )

