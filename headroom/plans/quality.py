"""Data-quality checks on the raw feeds.

These explain where forecast rows go missing or turn arbitrary: invalid
usage rows, repeated deliveries, late partitions, unknown states, site list
conflicts, hosts without a site, and channel groups with conflicting p95
values. Each is one aggregation over the feed it checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom import params as P
from headroom.functions.columns import host_region, is_known_state, md_label, utc_date
from headroom.operators.aggregations import dealt_out, reporting_coverage, sort_descending
from headroom.sources.sinks import write_version

USAGE_COLUMNS = ["cmts_host_name", "cmts_md_if_index", "cm_mac_addr", "state", "event_date_utc", "start_time_utc", "down_bytes", "up_bytes"]

OK = "ok"


def usage_reason(states=P.KNOWN_STATES) -> Column:
    """The first rule a usage row breaks, or ``ok``."""
    return (
        F.when(F.col("cmts_host_name").isNull(), F.lit("null_host"))
        .when(F.col("cmts_md_if_index").isNull(), F.lit("null_interface"))
        .when(F.col("cm_mac_addr").isNull(), F.lit("null_modem"))
        .when(F.col("start_time_utc").isNull(), F.lit("null_time"))
        .when(F.col("down_bytes").isNull() | F.col("up_bytes").isNull(), F.lit("null_bytes"))
        .when((F.col("down_bytes") < 0) | (F.col("up_bytes") < 0), F.lit("negative_bytes"))
        .when(~is_known_state("state", states), F.lit("unknown_state"))
        .otherwise(F.lit(OK))
    )


def classify_usage(usage: DataFrame, states=P.KNOWN_STATES) -> DataFrame:
    """Every usage row with its ``reason``; repeated rows are each kept."""
    return usage.select(*USAGE_COLUMNS, usage_reason(states).alias("reason"))


def reason_counts(classified: DataFrame) -> DataFrame:
    """Rows and distinct modems per reason."""
    return classified.groupBy("reason").agg(
        F.count(F.lit(1)).alias("usage_rows"), F.count_distinct("cm_mac_addr").alias("modems")
    )


def usage_quarantine(usage: DataFrame, states=P.KNOWN_STATES) -> DataFrame:
    """Rows and distinct modems per validation reason (``ok`` for clean rows)."""
    return reason_counts(classify_usage(usage, states))


def write_quarantine(usage: DataFrame, path: str, states=P.KNOWN_STATES) -> tuple[DataFrame, DataFrame]:
    """Split usage into clean rows and quarantined rows with their reason, in one pass.

    The classified rows are written once, partitioned by ``reason``, as a new
    published version of the table at ``path``: the ``reason=ok`` partition
    is the clean table (its files hold exactly the original columns) and
    every other partition is the quarantine. A rerun after a stop publishes a
    fresh version, so each input row is in the current version exactly once.
    Returns (clean rows, quarantined rows).
    """
    folder = write_version(classify_usage(usage, states), path, partition_by="reason")
    spark = usage.sparkSession
    return read_clean(spark, folder), read_quarantined(spark, folder)


def read_clean(spark, folder: str) -> DataFrame:
    """The clean usage rows of a quarantine split version, with the original columns."""
    return spark.read.parquet(folder).where(F.col("reason") == OK).select(*USAGE_COLUMNS)


def read_quarantined(spark, folder: str) -> DataFrame:
    """The quarantined usage rows of a split version, with their reason."""
    return spark.read.parquet(folder).where(F.col("reason") != OK)


def usage_exact_duplicates(usage: DataFrame) -> DataFrame:
    """Usage rows delivered more than once, identical in every column, with their number of copies.

    Most rows are unique, so they are dealt out before they are counted.
    """
    return (
        dealt_out(usage.select(*USAGE_COLUMNS), *USAGE_COLUMNS)
        .groupBy(*USAGE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def site_map_conflicts(sites: DataFrame) -> DataFrame:
    """Hosts mapped to several hubs or listed more than once, with their hubs and row counts."""
    cols = ["cmts_name", "phub", "cbu", "eng_region"]
    per_host = sites.groupBy("cmts_name").agg(
        F.sort_array(F.collect_set("phub")).alias("hubs"),
        F.count(F.lit(1)).alias("site_rows"),
        F.count_distinct(F.struct(*cols)).alias("distinct_rows"),
        F.count_distinct("phub").alias("__hubs"),
    )
    return per_host.where((F.col("__hubs") > 1) | (F.col("site_rows") > F.col("distinct_rows"))).drop("__hubs")


def unmapped_hosts(usage: DataFrame, channel_util: DataFrame, sites: DataFrame) -> DataFrame:
    """Hosts with usage or capacity rows but no site entry, with their row counts."""
    u = usage.where(F.col("cmts_host_name").isNotNull()).groupBy(F.col("cmts_host_name").alias("host")).agg(
        F.count(F.lit(1)).alias("usage_rows")
    )
    c = channel_util.where(F.col("cmts_host_name").isNotNull()).groupBy(F.col("cmts_host_name").alias("host")).agg(
        F.count(F.lit(1)).alias("capacity_rows")
    )
    hosts = u.join(c, "host", "full_outer")
    listed = sites.select(F.col("cmts_name").alias("host")).where(F.col("host").isNotNull()).distinct()
    return hosts.join(listed, "host", "left_anti").select(
        "host",
        F.coalesce(F.col("usage_rows"), F.lit(0)).cast("long").alias("usage_rows"),
        F.coalesce(F.col("capacity_rows"), F.lit(0)).cast("long").alias("capacity_rows"),
    )


def late_usage_rows(usage: DataFrame) -> DataFrame:
    """Rows filed under a partition date other than the UTC date of the hour they measure."""
    start_date = utc_date("start_time_utc")
    return (
        usage.where(F.col("start_time_utc").isNotNull() & (start_date != F.col("event_date_utc")))
        .groupBy("event_date_utc", start_date.alias("start_date"))
        .agg(F.count(F.lit(1)).alias("usage_rows"))
        .select(
            "event_date_utc",
            "start_date",
            F.datediff("event_date_utc", "start_date").cast("int").alias("lag_days"),
            "usage_rows",
        )
    )


def channel_kind_conflicts(channel_util: DataFrame) -> DataFrame:
    """Channel groups reporting more than one distinct p95 for the same kind, flag and day."""
    keys = ["cmts_host_name", "cmts_md_if_index", "is_md_lvl_flg", "time_flag", "date_key"]
    return (
        channel_util.groupBy(*keys)
        .agg(
            F.count_distinct("ds_throughput_bps_95").alias("p95_values"),
            F.min("ds_throughput_bps_95").alias("min_p95_bps"),
            F.max("ds_throughput_bps_95").alias("max_p95_bps"),
        )
        .where(F.col("p95_values") > 1)
    )


def state_code_audit(usage: DataFrame, states=P.KNOWN_STATES) -> DataFrame:
    """Every state value with rows, modems, date range and whether the forecast reads it."""
    return usage.groupBy("state").agg(
        F.count(F.lit(1)).alias("usage_rows"),
        F.count_distinct("cm_mac_addr").alias("modems"),
        F.min("event_date_utc").alias("first_date"),
        F.max("event_date_utc").alias("last_date"),
    ).withColumn("known", is_known_state("state", states))


def md_label_map(usage: DataFrame, channel_util: DataFrame, topology: DataFrame) -> DataFrame:
    """Directory of host interfaces: label, region, which feeds hold them, shared labels."""

    def pairs(df, host, idx, flag):
        return (
            df.select(F.col(host).alias("host"), F.col(idx).alias("if_index"))
            .where(F.col("host").isNotNull() & F.col("if_index").isNotNull())
            .distinct()
            .withColumn(flag, F.lit(True))
        )

    u = pairs(usage, "cmts_host_name", "cmts_md_if_index", "in_usage")
    c = pairs(channel_util, "cmts_host_name", "cmts_md_if_index", "in_capacity")
    t = pairs(topology, "cmts", "mac_domain", "in_topology")
    allp = u.join(c, ["host", "if_index"], "full_outer").join(t, ["host", "if_index"], "full_outer")
    allp = allp.select(
        "host",
        "if_index",
        md_label("if_index").alias("mac_domain"),
        host_region("host").alias("region"),
        *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in ("in_usage", "in_capacity", "in_topology")],
    )
    shared = allp.groupBy(F.col("host").alias("__h"), F.col("mac_domain").alias("__m")).agg(
        F.count(F.lit(1)).alias("__n")
    )
    return allp.join(shared, (allp["host"] == shared["__h"]) & (allp["mac_domain"] == shared["__m"]), "left").select(
        "host",
        "if_index",
        "mac_domain",
        "region",
        "in_usage",
        "in_capacity",
        "in_topology",
        (F.col("__n") > 1).alias("label_shared"),
    )


def subscriber_plan_check(plan: DataFrame, months: int = P.PLAN_MONTHS, min_rows: int = P.MIN_PLAN_ROWS) -> DataFrame:
    """Which plan row feeds each allocation month, and whether the plan is usable."""
    rows = plan.select(
        F.struct(
            F.col("forecast_date").isNull().alias("nd"),
            F.col("forecast_date").alias("d"),
            F.col("forecast_subscriber").cast("double").alias("v"),
        ).alias("r")
    ).agg(F.sort_array(F.collect_list("r")).alias("rows"), F.count(F.lit(1)).alias("plan_rows"))
    per_month = rows.select(
        "rows",
        "plan_rows",
        F.explode(F.sequence(F.lit(1), F.lit(months))).alias("month"),
    )
    idx = F.when(F.col("month") < months, F.col("month")).otherwise(F.col("plan_rows"))
    picked = F.when((idx >= 1) & (idx <= F.col("plan_rows")), F.try_element_at(F.col("rows"), idx.cast("int")))
    return per_month.select(
        F.col("month").cast("int").alias("month"),
        picked["d"].alias("forecast_date"),
        picked["v"].alias("forecast_subscriber"),
        F.col("plan_rows").cast("long").alias("plan_rows"),
        (F.col("plan_rows") >= min_rows).alias("usable"),
    )



def usage_feed_coverage(channel_util: DataFrame, usage: DataFrame) -> DataFrame:
    """Per network interface: share of the days between its first and last capacity measurement with usage.

    Interfaces without any usage have 0. Fullest coverage in days first.
    """
    keys = ["cmts_host_name", "cmts_md_if_index"]
    network = F.col("cmts_host_name").startswith(P.NETWORK_HOST_PREFIX) & F.col("cmts_md_if_index").isNotNull()
    measured = channel_util.where(network).groupBy(*keys).agg(F.min("date_key").alias("first_day"), F.max("date_key").alias("last_day"))
    window = measured.agg(F.min("first_day").alias("first"), F.max("last_day").alias("last"))
    recent = usage.where(F.col("event_date_utc").between(window.select("first").scalar(), window.select("last").scalar()))
    days = recent.select(*keys, "event_date_utc").distinct().join(measured, keys)
    span = F.datediff("last_day", "first_day") + 1
    covered = reporting_coverage(days, keys, "event_date_utc", F.col("first_day"), F.col("last_day"), span, "usage_days")
    return sort_descending(measured.join(covered, keys, "left").fillna(0, ["usage_days", "coverage"]), "usage_days")
