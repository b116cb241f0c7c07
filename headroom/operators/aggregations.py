"""Grouped aggregations of the capacity forecast.

All of them are ``groupBy().agg()`` with built-in aggregate functions, so Spark
aggregates partially before every shuffle: a host that carries a large share
of the usage rows is reduced inside each task before its rows move. Hourly
groups are the exception: they have few rows each, so nothing is gained before
the shuffle, and their rows move once, as they are. Byte sums are taken on the integer columns and converted to Mbps
afterwards, so the result does not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom import params as P
from headroom.functions.columns import hourly_bytes_to_mbps, md_label, safe_div, to_mega, utc_hour


ROWS_A_TASK = 500_000


def dealt_out(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with equal keys in one partition, and more partitions the more rows there are.

    For groups that have few rows each: aggregating them before the shuffle
    would hold every row of a file in memory and save nothing. The number of
    partitions keeps a task's share of the rows the same for any table.
    """
    return rows.repartition(rows.count() // ROWS_A_TASK + 1, *keys)


# ---------------------------------------------------------------- capacity


def channel_capacity(kept: DataFrame, keys) -> DataFrame:
    """Capacity and per-kind 95th-percentile load of channel groups.

    ``total_ds_capacity_mbps`` sums every kept row, repeats and unknown kinds
    included; ``ofdm_p95_mbps`` and ``scqam_p95_mbps`` are the largest p95 of
    kind O and S rows (NULL if none), and ``current_md_util_mbps`` is their sum,
    NULL when either kind is missing.
    """
    kind = F.col("is_md_lvl_flg")
    p95 = F.col("ds_throughput_bps_95")
    out = kept.groupBy(*keys).agg(
        to_mega(F.sum("capacity_bps")).alias("total_ds_capacity_mbps"),
        to_mega(F.max(F.when(kind == P.OFDM_KIND, p95))).alias("ofdm_p95_mbps"),
        to_mega(F.max(F.when(kind == P.SCQAM_KIND, p95))).alias("scqam_p95_mbps"),
    )
    return out.withColumn("current_md_util_mbps", F.col("ofdm_p95_mbps") + F.col("scqam_p95_mbps"))


def segment_counts(topology: DataFrame, keys=("cmts", "mac_domain")) -> DataFrame:
    """Distinct non-NULL forward segments per topology group (raw interface value)."""
    return topology.groupBy(*keys).agg(F.count_distinct("fwd_seg").alias("ct_fwd_seg_in_md"))


# ---------------------------------------------------------------- usage


def distinct_values(col: str) -> Column:
    """Number of distinct non-NULL values of a small group, found in the aggregation of its other measures."""
    return F.size(F.collect_set(col)).cast("long")


def hourly_usage(usage: DataFrame, keys=("cmts_host_name", "cmts_md_if_index", "state", "event_date_utc")) -> DataFrame:
    """Hourly throughput and active modems per group and UTC hour of ``start_time_utc``.

    ``up_mbps`` and ``down_mbps`` are hourly byte sums in Mbps, ``modems`` the
    distinct non-NULL MACs and ``usage_rows`` the rows (repeats count in every
    measure). ``up_per_modem`` and ``down_per_modem`` divide by ``modems``.
    A NULL start time is its own hour.
    """
    rows = usage.select(*keys, utc_hour("start_time_utc").alias("hour"), "cm_mac_addr", "up_bytes", "down_bytes")
    hourly = dealt_out(rows, *keys, "hour").groupBy(*keys, "hour").agg(
        F.sum("up_bytes").alias("up_bytes"),
        F.sum("down_bytes").alias("down_bytes"),
        distinct_values("cm_mac_addr").alias("modems"),
        F.count(F.lit(1)).alias("usage_rows"),
    )
    return hourly.select(
        *keys,
        "hour",
        hourly_bytes_to_mbps("up_bytes").alias("up_mbps"),
        hourly_bytes_to_mbps("down_bytes").alias("down_mbps"),
        "modems",
        "usage_rows",
        safe_div(hourly_bytes_to_mbps("up_bytes"), "modems").alias("up_per_modem"),
        safe_div(hourly_bytes_to_mbps("down_bytes"), "modems").alias("down_per_modem"),
    )


def daily_peak(hourly: DataFrame, keys=("cmts_host_name", "md", "state", "event_date_utc")) -> DataFrame:
    """Busiest-hour measures per day: each hourly measure's maximum, taken independently.

    Interfaces sharing a MAC domain label are merged, so the peaks may come
    from different hours and interfaces.
    """
    if "md" in keys and "md" not in hourly.columns:
        hourly = hourly.withColumn("md", md_label("cmts_md_if_index"))
    return hourly.groupBy(*keys).agg(
        F.max("up_mbps").alias("peak_up_mbps"),
        F.max("down_mbps").alias("peak_down_mbps"),
        F.max("modems").alias("peak_modems"),
        F.max("up_per_modem").alias("peak_up_per_modem"),
        F.max("down_per_modem").alias("peak_down_per_modem"),
    )


# ---------------------------------------------------------------- growth


# ---------------------------------------------------------------- subscribers


def subscriber_totals(baseline: DataFrame, keys=("phub", "cmts_host_name", "mac_domain"), extra=()) -> DataFrame:
    """Internet plus TV subscribers per group, rounded to whole subscribers.

    NULL when either sum is NULL. ``extra`` aggregates ride along in the
    same aggregation.
    """
    return baseline.groupBy(*keys).agg(
        F.round(
            F.sum(F.col("total_rhsi_only_subs_ium").cast("double")) + F.sum(F.col("iptv_subs_per_md").cast("double")),
            0,
        ).alias("total_subs"),
        *extra,
    )


def network_share(totals: DataFrame, col: str = "total_subs", out: str = "total_subs_per_network") -> DataFrame:
    """Each group's share of the network total, in percent rounded to 3 places.

    The grand total is a scalar subquery, evaluated once and shipped to the
    tasks as a value: no driver round trip and no join.
    """
    grand = totals.agg(F.sum(col)).scalar()
    return totals.withColumn(out, F.round(F.try_divide(F.lit(100.0) * F.col(col), grand), 3))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct."""
    return df.distinct()


# ---------------------------------------------------------------- telemetry


def activity_span(df: DataFrame, keys, date_col: str, out: str = "active_days_span") -> DataFrame:
    """First and last date per key and the days between them (0 for a single date); NULL keys go."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return (
        df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.min(date_col).alias("min_polling_date"), F.max(date_col).alias("max_polling_date"))
        .withColumn(out, F.datediff("max_polling_date", "min_polling_date"))
    )


def count_in_range(df: DataFrame, col: str, keys, lower=None, upper=None, out: str = "count") -> DataFrame:
    """Rows per key whose ``col`` lies within inclusive bounds; ``None`` leaves a side open.

    Keys without a matching row are absent; NULL values never match.
    """
    cond = F.col(col).isNotNull()
    if lower is not None:
        cond = cond & (F.col(col) >= F.lit(lower))
    if upper is not None:
        cond = cond & (F.col(col) <= F.lit(upper))
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def max_usage(df: DataFrame, cols, keys, outs=None) -> DataFrame:
    """Per-key maxima of several columns in one aggregation; NULL keys go."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    outs = outs or [f"max_{c}" for c in cols]
    return df.dropna(subset=keys).groupBy(*keys).agg(*[F.max(c).alias(o) for c, o in zip(cols, outs)])


def reporting_coverage(df: DataFrame, keys, date_col: str, start, end, span, count_out: str = "reporting_days", share_out: str = "coverage") -> DataFrame:
    """Distinct reporting dates per key within ``[start, end]`` and that count over ``span`` days.

    Each key has a bitmap of days, one 64-bit number for every 64 days, which
    partial results merge by OR: no distinct count and no row for each day.
    The bounds and the span are values, or columns if each key has its own.
    Sorted by the count, most regular first.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    first, last = (day if isinstance(day, Column) else F.lit(P.as_date(day)) for day in (start, end))
    days = span if isinstance(span, Column) else F.lit(span)
    day = F.unix_date(F.col(date_col).cast("date"))
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(day, F.lit(64)).cast("int")))
    maps = df.where(F.col(date_col).between(first, last)).groupBy(*keys, F.floor(day / 64).alias("__days")).agg(bits.alias("__bits"), F.max(days).alias("__span"))
    counted = maps.groupBy(*keys).agg(F.sum(F.bit_count("__bits")).alias(count_out), F.max("__span").alias("__span"))
    return sort_descending(counted.withColumn(share_out, safe_div(count_out, "__span")).drop("__span"), count_out)


def sort_descending(df: DataFrame, col: str) -> DataFrame:
    """Total order by ``col``, largest first (a range-partitioned sort)."""
    return df.orderBy(F.col(col).desc())
