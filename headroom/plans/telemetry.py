"""Per-modem telemetry over the whole usage history.

Per-modem aggregates are plain ``groupBy`` jobs. Values attached back to
every usage row (a modem's mean, or its mean over a trailing or leading
window) are computed on a compact per-modem series and joined back, so the
rows of a busy modem, or of all rows without a MAC, never have to sit in one
window task; adaptive execution splits a skewed join key instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.operators.aggregations import activity_span, count_in_range, max_usage, reporting_coverage
from headroom.operators.filters import min_max_scale
from headroom.operators.windows import group_average, leading_average, trailing_average

ROW_COLUMNS = ["cm_mac_addr", "start_time_utc", "state", "down_bytes"]


def scaled_down_bytes(usage: DataFrame, lower: float = 0.0, upper: float = 4_500_000_000.0) -> DataFrame:
    """Every usage row with its downstream bytes min-max scaled between the bounds as ``n_ttp``."""
    return min_max_scale(usage.select(*ROW_COLUMNS), "down_bytes", upper, lower, out="n_ttp")


def modem_activity_span(usage: DataFrame) -> DataFrame:
    """Per modem: first and last reporting day and the days between them."""
    out = activity_span(usage.select("cm_mac_addr", "event_date_utc"), "cm_mac_addr", "event_date_utc")
    return out.select("cm_mac_addr", "min_polling_date", "max_polling_date", F.col("active_days_span").cast("int"))


def heavy_hour_counts(usage: DataFrame, lower=2_000_000_000, upper=None) -> DataFrame:
    """Per modem (NULL MACs one group): hourly records with downstream bytes within the bounds."""
    return count_in_range(usage.select("cm_mac_addr", "down_bytes"), "down_bytes", "cm_mac_addr", lower, upper, out="heavy_hours")


def modem_max_usage(usage: DataFrame) -> DataFrame:
    """Per modem: the largest hourly downstream and upstream byte counts."""
    return max_usage(
        usage.select("cm_mac_addr", "down_bytes", "up_bytes"),
        ["down_bytes", "up_bytes"],
        "cm_mac_addr",
        ["max_down_bytes", "max_up_bytes"],
    )


def modem_reporting_coverage(usage: DataFrame, start="2026-02-13", end="2026-03-15", span: int = 31) -> DataFrame:
    """Per modem: reporting days within ``[start, end]`` and their share of ``span``, most regular first."""
    return reporting_coverage(usage.select("cm_mac_addr", "event_date_utc"), "cm_mac_addr", "event_date_utc", start, end, span)


def modem_mean_down(usage: DataFrame) -> DataFrame:
    """Every usage row with its modem's mean downstream bytes over all its rows (0 when none)."""
    return group_average(usage.select(*ROW_COLUMNS), ["cm_mac_addr"], "down_bytes", "mean_down_bytes")


def trailing_modem_usage(usage: DataFrame, from_days: int = 7, to_days: int = 1) -> DataFrame:
    """Every usage row with its modem's mean down and up bytes over ``[t - from_days, t - to_days]``."""
    rows = usage.select(*ROW_COLUMNS, "up_bytes")
    return trailing_average(rows, ["down_bytes", "up_bytes"], "start_time_utc", ["cm_mac_addr"], ["trailing_down", "trailing_up"], from_days, to_days)


def leading_modem_usage(usage: DataFrame, from_days: int = 1, to_days: int = 7) -> DataFrame:
    """Every usage row with its modem's mean down and up bytes over ``[t + from_days, t + to_days]``."""
    rows = usage.select(*ROW_COLUMNS, "up_bytes")
    return leading_average(rows, ["down_bytes", "up_bytes"], "start_time_utc", ["cm_mac_addr"], ["leading_down", "leading_up"], from_days, to_days)
