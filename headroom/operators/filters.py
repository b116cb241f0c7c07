"""Row filters, labels and row-local measures.

Filters compare bare columns with literals so Catalyst pushes them into the
Parquet scan (and prunes date partitions when the table is partitioned by
date). Row-local measures are single ``select`` expressions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom import params as P
from headroom.functions.columns import col_, safe_div


def snapshot_filter(df: DataFrame, date_col: str, as_of=P.DEFAULT_AS_OF, lag_days: int = P.SNAPSHOT_LAG_DAYS) -> DataFrame:
    """Rows dated exactly ``lag_days`` before the run date."""
    day = P.run_date(as_of) - _dt.timedelta(days=lag_days)
    return df.where(F.col(date_col) == F.lit(day))


def channel_filter(df: DataFrame, host: str = "cmts_host_name", kind: str = "is_md_lvl_flg", flag: str = "time_flag") -> DataFrame:
    """Channel groups that count: all-day flag, a non-NULL kind other than P, a network host."""
    return df.where(
        (F.col(flag) == P.ALL_DAY_FLAG)
        & F.col(kind).isNotNull()
        & (F.col(kind) != P.EXCLUDED_KIND)
        & F.col(host).startswith(P.NETWORK_HOST_PREFIX)
    )


def trailing_week_filter(
    df: DataFrame,
    as_of=P.DEFAULT_AS_OF,
    states=P.KNOWN_STATES,
    require_host: bool = True,
    date_col: str = "event_date_utc",
    days: int = 7,
) -> DataFrame:
    """Usage rows whose date, as midnight UTC, lies in ``[as_of - days, as_of]`` with a state in ``states``."""
    first, last = P.trailing_week_dates(as_of, days)
    out = df.where(F.col(date_col).between(F.lit(first), F.lit(last)))
    if states is not None:
        out = out.where(F.col("state").isin(list(states)))
    if require_host:
        out = out.where(F.col("cmts_host_name").isNotNull())
    return out


def period_bounds(run_day, period) -> tuple[_dt.date, _dt.date]:
    """Inclusive date bounds of a growth period given as (days back from, days back to)."""
    far, near = period
    return run_day - _dt.timedelta(days=far), run_day - _dt.timedelta(days=near)


def drop_unmapped_hubs(df: DataFrame, hub_col: str = "phub") -> DataFrame:
    """Drop rows whose hub is the missing label or NULL."""
    return df.where(F.col(hub_col) != P.MISSING_LABEL)


def residual_load(total, tv, floor: float = 1.0) -> Column:
    """Internet-only load: total minus TV load when that is at least ``floor``, else ``floor``.

    A NULL on either side gives ``floor``.
    """
    diff = col_(total) - col_(tv)
    return F.when(diff >= F.lit(floor), diff).otherwise(F.lit(float(floor)))


def capacity_ratios(df: DataFrame, capacity: str, tv: str, util: str) -> DataFrame:
    """TV load and total load as fractions of capacity (NULL for zero capacity)."""
    return df.withColumns(
        {
            "iptv_perc_of_total_cap": safe_div(tv, capacity),
            "current_perc_util_per_ium": safe_div(util, capacity),
        }
    )


def attach_assumptions(df: DataFrame, assumptions=P.ASSUMPTIONS) -> DataFrame:
    """Carry the planning assumptions as constant columns."""
    return df.withColumns({name: F.lit(float(value)) for name, value in assumptions})


def min_max_scale(df: DataFrame, col: str, upper: float, lower: float, out: str = "n_ttp") -> DataFrame:
    """``(x - lower) / (upper - lower)`` without clipping; NULL when the bounds are equal."""
    span = float(upper) - float(lower)
    return df.withColumn(out, F.try_divide(F.col(col).try_cast("double") - F.lit(float(lower)), F.lit(span)))
