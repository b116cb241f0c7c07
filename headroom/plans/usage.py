"""Usage measures: hourly, daily and weekly peaks per MAC domain and state.

``modem_usage`` is the large fact table. Every job here filters it on the
bare date column (pushed into the scan) and prunes it to the columns it
reads, then shuffles the rows once into their hourly groups. Later levels work
on the hourly aggregate.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom import params as P
from headroom.functions.columns import domain_key, host_region, hourly_bytes_to_mbps, md_label, utc_hour
from headroom.operators.aggregations import daily_peak, hourly_usage
from headroom.operators.filters import trailing_week_filter
from headroom.operators.windows import spread_state_peaks
from headroom.plans.dated import refresh_dates

USAGE_COLUMNS = ["cmts_host_name", "cmts_md_if_index", "cm_mac_addr", "state", "event_date_utc", "start_time_utc", "down_bytes", "up_bytes"]

SKETCH_SIZE = 1000  # values that a quantile sketch keeps at its top level

WEEKLY_COLUMNS = [
    "region",
    "cmts_host_name",
    "md",
    "lookup",
    "state",
    "wk_max_cm",
    "wk_peak_us_mbps",
    "wk_peak_ds_mbps",
    "wk_peak_weighted_us_mbps",
    "wk_peak_weighted_ds_mbps",
    "md_iptv_sub_impact_mbps",
    "iptv_subs_per_md",
    "total_rhsi_only_subs_ium",
]


def hourly_md_usage(usage: DataFrame, states=P.KNOWN_STATES) -> DataFrame:
    """Hourly throughput and active modems per host interface and state over the whole history."""
    kept = usage.where(F.col("cmts_host_name").isNotNull() & F.col("state").isin(list(states)))
    return hourly_usage(kept)


def hourly_rollup(usage: DataFrame, path: str, first=None, last=None) -> DataFrame:
    """``hourly_md_usage`` of the dates in ``[first, last]`` from a table kept by date at ``path``.

    Only dates whose usage rows have changed since they were written are
    aggregated again, so a late day costs one partition. All reports on hourly
    peaks read this table instead of the usage feed.
    """
    sources = [(usage.select(*USAGE_COLUMNS), "event_date_utc")]
    return refresh_dates(path, sources, hourly_md_usage, "event_date_utc", first, last)


def daily_md_peaks(usage: DataFrame, states=P.KNOWN_STATES) -> DataFrame:
    """Busiest-hour throughput and modems per host, MAC domain label, state and day."""
    return daily_peak(hourly_md_usage(usage, states))


def _weekly(hourly: DataFrame, per_modem_down_source: str, extra_keys=()) -> DataFrame:
    """Weekly maxima straight from hourly rows: the maximum of daily maxima is the overall maximum."""
    down_per_modem = F.col("up_per_modem") if per_modem_down_source == "up" else F.col("down_per_modem")
    return (
        hourly.withColumn("md", md_label("cmts_md_if_index"))
        .groupBy(*extra_keys, "cmts_host_name", "md", "state")
        .agg(
            F.max("modems").alias("wk_max_cm"),
            F.max("up_mbps").alias("wk_peak_us_mbps"),
            F.max("down_mbps").alias("wk_peak_ds_mbps"),
            F.max("up_per_modem").alias("wk_peak_weighted_us_mbps"),
            F.max(down_per_modem).alias("wk_peak_weighted_ds_mbps"),
        )
    )


def weekly_usage_peaks(usage: DataFrame, as_of=P.DEFAULT_AS_OF, per_modem_down_source: str = "up") -> DataFrame:
    """Per host, MAC domain label and state: peak hourly throughput and modems over the trailing week.

    Keeps the TV and internet states with a host, dated in ``[as_of - 7 days,
    as_of]``. The TV peak Mbps and modems and the larger internet modem peak
    are copied to every state row of the MAC domain. The weighted downstream
    measure divides *upstream* Mbps by modems unless ``per_modem_down_source``
    is ``"down"``, matching how the model has always computed it.
    """
    return weekly_peaks(hourly_usage(trailing_week_filter(usage.select(*USAGE_COLUMNS), as_of)), per_modem_down_source)


def weekly_peaks(hourly: DataFrame, per_modem_down_source: str = "up") -> DataFrame:
    """``weekly_usage_peaks`` from the week's hourly rows."""
    weekly = _weekly(hourly, per_modem_down_source)
    spread = spread_state_peaks(weekly)
    return spread.withColumns(
        {"region": host_region("cmts_host_name"), "lookup": domain_key("cmts_host_name", "md")}
    ).select(*WEEKLY_COLUMNS)


def week_ends(as_of=P.DEFAULT_AS_OF, weeks: int = 4) -> list[_dt.datetime]:
    """The ends of ``weeks`` consecutive weeks, the last of them ``as_of``, newest first."""
    return [P.as_timestamp(as_of) - _dt.timedelta(days=7 * w) for w in range(weeks)]


def weekly_peak_trend(hourly: DataFrame, ends: list[_dt.datetime]) -> DataFrame:
    """Weekly peaks per host, label and state for the weeks up to each of ``ends``, from hourly rows.

    Each hourly row is tagged with every week whose window holds its date.
    """
    windows = [P.trailing_week_dates(e) for e in ends]
    week_table = F.array(
        *[F.struct(F.lit(lo).alias("lo"), F.lit(hi).alias("hi"), F.lit(e.date()).alias("week_end")) for (lo, hi), e in zip(windows, ends)]
    )
    tagged = hourly.withColumn(
        "week_end",
        F.explode(
            F.transform(
                F.filter(week_table, lambda w: F.col("event_date_utc").between(w["lo"], w["hi"])),
                lambda w: w["week_end"],
            )
        ),
    )
    weekly = _weekly(tagged, "up", extra_keys=["week_end"])
    return weekly.select("week_end", "cmts_host_name", "md", "state", "wk_peak_ds_mbps", "wk_peak_us_mbps", "wk_max_cm")


def busy_hour_profile(usage: DataFrame, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Per host and hour of day over the trailing week: mean and peak downstream Mbps and the busy hour."""
    week = trailing_week_filter(usage.select("cmts_host_name", "state", "event_date_utc", "start_time_utc", "down_bytes"), as_of)
    week = week.where(F.col("start_time_utc").isNotNull())
    per_day = week.groupBy("cmts_host_name", "event_date_utc", utc_hour("start_time_utc").alias("hour")).agg(
        F.sum("down_bytes").alias("down_bytes")
    )
    # The mean is taken on exact integer byte sums, so equal means compare equal.
    per_hour = per_day.groupBy("cmts_host_name", "hour").agg(
        (hourly_bytes_to_mbps(F.sum("down_bytes")) / F.count("down_bytes")).alias("mean_down_mbps"),
        hourly_bytes_to_mbps(F.max("down_bytes")).alias("peak_down_mbps"),
    )
    best = per_hour.groupBy(F.col("cmts_host_name").alias("__h")).agg(F.max("mean_down_mbps").alias("__best"))
    joined = per_hour.join(best, per_hour["cmts_host_name"] == best["__h"], "left")
    return joined.select(
        "cmts_host_name",
        F.col("hour").cast("int").alias("hour"),
        "mean_down_mbps",
        "peak_down_mbps",
        F.coalesce(F.col("mean_down_mbps") == F.col("__best"), F.lit(False)).alias("busiest"),
    )


def daily_state_totals(usage: DataFrame) -> DataFrame:
    """Network-wide daily rows, bytes, active modems and hosts per service state."""
    return usage.groupBy("event_date_utc", "state").agg(
        F.count(F.lit(1)).alias("usage_rows"),
        F.sum("down_bytes").alias("down_bytes"),
        F.sum("up_bytes").alias("up_bytes"),
        F.count_distinct("cm_mac_addr").alias("modems"),
        F.count_distinct("cmts_host_name").alias("hosts"),
    )


def distinct_modems_approx(usage: DataFrame, as_of=P.DEFAULT_AS_OF, size: int = 14) -> DataFrame:
    """Approximate distinct modems per host, label and state over the trailing week.

    HyperLogLog sketches of up to ``2 ** size`` registers (a relative standard
    deviation of 0.8% at 14). A sketch of few modems is a short list, and a hot
    group's never outgrows its registers; partial sketches merge.
    """
    week = trailing_week_filter(usage.select("cmts_host_name", "cmts_md_if_index", "cm_mac_addr", "state", "event_date_utc"), as_of)
    return week.groupBy("cmts_host_name", md_label("cmts_md_if_index").alias("md"), "state").agg(
        # An empty text would not be counted without its prefix.
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("m"), "cm_mac_addr"), size)).cast("double").alias("approx_modems"),
        F.count(F.lit(1)).alias("usage_rows"),
    )


def byte_sketches(usage: DataFrame) -> DataFrame:
    """A quantile sketch of hourly downstream bytes per date, host and label, over the known states."""
    kept = usage.where(F.col("cmts_host_name").isNotNull() & F.col("state").isin(list(P.KNOWN_STATES)) & F.col("down_bytes").isNotNull())
    return kept.groupBy("cmts_host_name", md_label("cmts_md_if_index").alias("md"), "event_date_utc").agg(
        F.kll_sketch_agg_bigint("down_bytes", SKETCH_SIZE).alias("sketch")
    )


def usage_percentiles_approx(usage: DataFrame, path: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Approximate median, 95th and 99th percentile of hourly downstream bytes per host and label over the week.

    One sketch for each day is kept at ``path``, and only changed days are
    sketched again, so any week is answered by merging seven small sketches a
    label. The values are bytes that occur; their ranks are off by less than
    half a percent.
    """
    columns = ["cmts_host_name", "cmts_md_if_index", "state", "event_date_utc", "down_bytes"]
    days = refresh_dates(path, [(usage.select(*columns), "event_date_utc")], byte_sketches, "event_date_utc", *P.trailing_week_dates(as_of))
    merged = days.groupBy("cmts_host_name", "md").agg(F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select(
        "cmts_host_name",
        "md",
        *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(q / 100.0)).alias(f"p{q}_bytes") for q in (50, 95, 99)],
    )
