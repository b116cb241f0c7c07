"""Scalar column expressions shared by every job.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and run unchanged with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from headroom import params as P


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def host_region(host) -> Column:
    """Text after the last dot of a host name; empty when the name has no dot."""
    return F.regexp_extract(col_(host), r"[.]([^.]*)$", 1)


def md_label(if_index) -> Column:
    """MAC domain label: ``md`` plus the last two characters of the interface number.

    Interfaces such as ...101 and ...201 share the label ``md01``.
    """
    return F.concat(F.lit("md"), F.right(col_(if_index).cast("string"), F.lit(2)))


def domain_key(host, label) -> Column:
    """Host and label joined without a separator; NULL when either is NULL."""
    return F.concat(col_(host), col_(label))


def hourly_bytes_to_mbps(bytes_) -> Column:
    """Bytes carried in one hour as megabits per second (binary megabits)."""
    return col_(bytes_).cast("double") * F.lit(8.0) / F.lit(1024.0) / F.lit(1024.0) / F.lit(3600.0)


def to_mega(x) -> Column:
    """Divide by one million: bits/s to Mbps, bytes to MB."""
    return col_(x).cast("double") / F.lit(1e6)


def safe_div(num, den) -> Column:
    """Division that gives NULL for a zero or NULL denominator."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def compound_rate(now, before, periods: int = P.GROWTH_PERIODS_PER_YEAR) -> Column:
    """Compound per-period growth ``(now / before) ** (1 / periods) - 1``.

    NULL when either side is NULL or ``before`` is zero.
    """
    return F.pow(safe_div(now, before), F.lit(1.0 / periods)) - F.lit(1.0)


def growth_factor(rate) -> Column:
    """Monthly growth factor ``1 + rate``."""
    return F.lit(1.0) + col_(rate)


def months_to_reach(factor, months: int, ceiling: float = P.CONGESTION_THRESHOLD) -> Column:
    """Utilisation that grows to ``ceiling`` after ``months`` months of compounding."""
    return F.try_divide(F.lit(float(ceiling)), F.pow(col_(factor), F.lit(float(months))))


def region_class(unit, units=P.NON_ATLANTIC_UNITS, inside=P.NON_ATLANTIC, outside=P.ATLANTIC) -> Column:
    """Business region class of a business unit; NULL units fall outside."""
    return F.when(col_(unit).isin(list(units)), F.lit(inside)).otherwise(F.lit(outside))


def round_half_up(x, scale: int) -> Column:
    """Half-away-from-zero rounding, as ``F.round`` does (never banker's rounding)."""
    return F.round(col_(x), scale)


def is_known_state(state, states=P.KNOWN_STATES) -> Column:
    """True when the state is one of the states the forecast reads (false for NULL)."""
    return F.coalesce(col_(state).isin(list(states)), F.lit(False))


def trigger_thresholds(rate, ceiling: float = P.CONGESTION_THRESHOLD) -> dict:
    """Growth factor and the utilisations that reach ``ceiling`` in 3 and 6 months (T1, T3/4), and T5."""
    g = growth_factor(rate)
    t34 = months_to_reach(g, P.T3_4_MONTHS, ceiling)
    return {
        "cmgr": g,
        "t1": months_to_reach(g, P.T1_MONTHS, ceiling),
        "t3_4": t34,
        "t5": t34 + F.lit(P.T5_OFFSET),
    }


def round_measures(df, scales: dict):
    """Round several columns half up, each to its own number of places."""
    return df.withColumns({c: F.round(F.col(c), int(s)) for c, s in scales.items()})


def utc_hour(ts) -> Column:
    """UTC hour of day of a timestamp, whatever the session's time zone."""
    return F.floor(F.pmod(F.unix_seconds(col_(ts).cast("timestamp")), F.lit(86400)) / 3600).cast("int")


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(ts).cast("timestamp")) / 86400).cast("int"))


def date_parts(ts, as_of=None) -> dict:
    """UTC hour of day, UTC date and epoch seconds of a timestamp, and whole days before ``as_of``."""
    parts = {"hour": utc_hour(ts), "date": utc_date(ts), "epoch_seconds": F.unix_seconds(col_(ts).cast("timestamp"))}
    if as_of is not None:
        parts["days_before_run"] = F.datediff(F.lit(P.run_date(as_of)), utc_date(ts))
    return parts
