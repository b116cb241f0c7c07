"""Per-group values spread to rows, and time-range averages.

Group totals are computed with ``groupBy`` and joined back instead of an
unbounded window: the aggregation is partial before its shuffle and the join
is planned by size at run time (a small side is broadcast, a skewed key is
split by adaptive execution). Windows are used only on series whose length
per key is bounded, such as one value per timestamp of a modem.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headroom import params as P
from headroom.functions.columns import safe_div


def attach_group_values(df: DataFrame, keys, aggs: dict) -> DataFrame:
    """Add per-group aggregates to every row of the group; NULL keys form their own group."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    tmp = {k: f"__grp_{i}" for i, k in enumerate(keys)}
    totals = df.groupBy(*[F.col(k).alias(tmp[k]) for k in keys]).agg(*[expr.alias(name) for name, expr in aggs.items()])
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(totals[tmp[k]])
        cond = c if cond is None else cond & c
    return df.join(totals, cond, "left").drop(*tmp.values())


def spread_state_peaks(weekly: DataFrame, keys=("cmts_host_name", "md")) -> DataFrame:
    """Copy the TV peak Mbps, TV peak modems and the larger internet peak modems to every state row."""
    w = Window.partitionBy(*keys)
    state = F.col("state")
    return weekly.withColumns(
        {
            "md_iptv_sub_impact_mbps": F.max(F.when(state == P.TV_STATE, F.col("wk_peak_ds_mbps"))).over(w),
            "iptv_subs_per_md": F.max(F.when(state == P.TV_STATE, F.col("wk_max_cm"))).over(w),
            "total_rhsi_only_subs_ium": F.max(F.when(state.isin(list(P.INTERNET_STATES)), F.col("wk_max_cm"))).over(w),
        }
    )


def window_average(df: DataFrame, window, col: str, out: str, missing: float | None = 0) -> DataFrame:
    """Mean of ``col`` over a caller-supplied window; ``missing`` stands for a NULL or NaN mean (None leaves it)."""
    means = df.withColumn(out, F.avg(col).over(window))
    return means if missing is None else means.fillna(missing, subset=[out])


def group_average(df: DataFrame, keys, col: str, out: str) -> DataFrame:
    """Mean of ``col`` over each key's rows, attached to every row; 0 when the key has no value."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    # Whole numbers are summed as wide decimals: a group's bytes can pass the range of a long.
    value = F.col(col).cast("decimal(20,0)") if df.schema[col].dataType.typeName() == "long" else F.col(col)
    return attach_group_values(
        df, keys, {"__sum": F.sum(value).cast("double"), "__cnt": F.count(col)}
    ).withColumn(out, F.coalesce(safe_div("__sum", "__cnt"), F.lit(0.0))).drop("__sum", "__cnt")


def _range_average(df: DataFrame, cols, time_col: str, keys, outs, lo_days: int, hi_days: int) -> DataFrame:
    """Means of ``cols`` over rows of the same key whose time lies in ``[t + lo_days, t + hi_days]``.

    Rows are first reduced to one point per (key, timestamp) with sums and
    counts, so a key's series is bounded by its distinct timestamps however
    many rows repeat them. Running totals over those points, looked up at both
    ends of the window, give its sums, so the work does not depend on its
    length; the result joins back to every row. A NULL time, or a frame without
    values, gives 0.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    pts = df.where(F.col(time_col).isNotNull()).groupBy(*keys, F.col(time_col).alias("__t")).agg(
        *[F.sum(c).alias(f"__s{i}") for i, c in enumerate(cols)],
        *[F.count(c).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    pts = pts.withColumn("__secs", F.unix_seconds(F.col("__t").cast("timestamp")))
    series = Window.partitionBy(*keys).orderBy("__secs")

    def within(col: str) -> Column:
        """Sum over the window: the running total at its end less the one before its start."""
        total = F.sum(F.col(col).cast("decimal(28,0)") if exact[col] else F.col(col))
        end, start = (total.over(series.rangeBetween(Window.unboundedPreceding, bound)) for bound in (hi_days * 86400, lo_days * 86400 - 1))
        return F.coalesce(end, F.lit(0)) - F.coalesce(start, F.lit(0))

    exact = {name: dtype in ("bigint", "int") for name, dtype in pts.dtypes}
    pts = pts.select(
        *[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
        "__t",
        *[
            safe_div(within(f"__s{i}"), within(f"__n{i}")).alias(out)
            for i, out in enumerate(outs)
        ],
    )
    cond = F.col(time_col) == pts["__t"]
    for i, k in enumerate(keys):
        cond = cond & df[k].eqNullSafe(pts[f"__k{i}"])
    out = df.join(pts, cond, "left").drop("__t", *[f"__k{i}" for i in range(len(keys))])
    return out.fillna(0.0, subset=list(outs))


def trailing_average(df: DataFrame, cols, time_col: str, keys, outs, from_days: int = 7, to_days: int = 1) -> DataFrame:
    """Means over ``[t - from_days, t - to_days]`` days, both bounds inclusive."""
    return _range_average(df, cols, time_col, keys, outs, -from_days, -to_days)


def leading_average(df: DataFrame, cols, time_col: str, keys, outs, from_days: int = 1, to_days: int = 7) -> DataFrame:
    """Means over ``[t + from_days, t + to_days]`` days, both bounds inclusive."""
    return _range_average(df, cols, time_col, keys, outs, from_days, to_days)
