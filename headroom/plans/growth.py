"""Year-over-year growth of peak usage, per hub and per host.

The growth rate compares the largest single usage record of the last 31
days with the same days a year earlier and turns the ratio into a compound
monthly rate. Usage is reduced to one row per host and day (partial
aggregation, so the hottest host is reduced inside every task) before any
period logic; several run dates reuse that one scan.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom import params as P
from headroom.functions.columns import compound_rate, growth_factor, months_to_reach, region_class, safe_div, to_mega
from headroom.operators.filters import period_bounds
from headroom.sources.sinks import working_table


def _merge_ranges(ranges):
    merged = []
    for lo, hi in sorted(ranges):
        if merged and lo <= merged[-1][1] + _dt.timedelta(days=1):
            merged[-1] = (merged[-1][0], max(merged[-1][1], hi))
        else:
            merged.append((lo, hi))
    return merged


def host_period_peaks_by_run(usage: DataFrame, run_days) -> DataFrame:
    """Per run date, host and period (2 current, 1 prior): peak record in MB, rounded to 2 places.

    One scan of usage covers every run: rows are reduced to daily maxima per
    host, and no day is repeated for the runs that it counts for.
    """
    run_days = [P.as_date(d) for d in run_days]
    windows = []
    for r in run_days:
        c_lo, c_hi = period_bounds(r, P.CURRENT_PERIOD)
        p_lo, p_hi = period_bounds(r, P.PRIOR_PERIOD)
        windows.append((r, c_lo, c_hi, p_lo, p_hi))
    ranges = _merge_ranges([(w[1], w[2]) for w in windows] + [(w[3], w[4]) for w in windows])
    date = F.col("event_date_utc")
    cond = None
    for lo, hi in ranges:
        c = date.between(F.lit(lo), F.lit(hi))
        cond = c if cond is None else cond | c
    daily = (
        usage.select("cmts_host_name", "event_date_utc", "down_bytes", "up_bytes")
        .where(cond & F.col("cmts_host_name").isNotNull())
        .groupBy("cmts_host_name", "event_date_utc")
        .agg(F.max("down_bytes").alias("down_bytes"), F.max("up_bytes").alias("up_bytes"))
    )
    memberships = F.array(
        *[
            F.struct(F.lit(r).alias("run_date"), F.lit(period).alias("period"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))
            for r, c_lo, c_hi, p_lo, p_hi in windows
            for period, lo, hi in ((2, c_lo, c_hi), (1, p_lo, p_hi))
        ]
    )
    # A host has one short list of days, from which the peaks of all periods are taken.
    hosts = daily.groupBy("cmts_host_name").agg(F.collect_list(F.struct("event_date_utc", "down_bytes", "up_bytes")).alias("days"))

    def peaks(m: Column) -> Column:
        inside = F.filter("days", lambda d: d["event_date_utc"].between(m["lo"], m["hi"]))
        largest = [F.round(to_mega(F.array_max(F.transform(inside, lambda d: d[c]))), 2) for c in ("down_bytes", "up_bytes")]
        return F.struct(m["run_date"].alias("run_date"), m["period"].alias("period"), F.size(inside).alias("n"), largest[0].alias("peak_down_mb"), largest[1].alias("peak_up_mb"))

    periods = hosts.select("cmts_host_name", F.inline(F.transform(memberships, peaks))).where("n > 0")
    return periods.select("run_date", "cmts_host_name", "period", "peak_down_mb", "peak_up_mb")


def _rates(df: DataFrame, keys) -> DataFrame:
    """Current and prior peaks side by side and their compound monthly rates; only keys with a current period."""
    cur = F.col("period") == 2
    prior = F.col("period") == 1
    agg = df.groupBy(*keys).agg(
        F.max(F.when(cur, F.col("peak_down_mb"))).alias("peak_down_mb"),
        F.max(F.when(cur, F.col("peak_up_mb"))).alias("peak_up_mb"),
        F.max(F.when(prior, F.col("peak_down_mb"))).alias("prior_peak_down_mb"),
        F.max(F.when(prior, F.col("peak_up_mb"))).alias("prior_peak_up_mb"),
        F.count(F.when(cur, F.lit(1))).alias("__current_rows"),
    )
    return agg.where(F.col("__current_rows") > 0).drop("__current_rows").withColumns(
        {
            "down_grow_rate": compound_rate("peak_down_mb", "prior_peak_down_mb"),
            "up_grow_rate": compound_rate("peak_up_mb", "prior_peak_up_mb"),
        }
    )


def hub_growth_by_run(usage: DataFrame, sites: DataFrame, run_days) -> DataFrame:
    """Hub growth rates for several run dates from one scan of usage."""
    peaks = host_period_peaks_by_run(usage, run_days)
    pairs = sites.select(F.col("cmts_name").alias("cmts_host_name"), "phub").distinct()
    hub_peaks = peaks.join(pairs, "cmts_host_name", "inner").groupBy("run_date", "phub", "period").agg(
        F.max("peak_down_mb").alias("peak_down_mb"), F.max("peak_up_mb").alias("peak_up_mb")
    )
    return _rates(hub_peaks, ["run_date", "phub"])


def hub_growth_rates(usage: DataFrame, sites: DataFrame, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Per hub: compound monthly growth of the peak downstream and upstream record.

    Hosts attach to hubs by exact name (a host under two hubs counts for
    both); a hub needs a current-period host to appear, and gets NULL rates
    without a prior period or with a zero prior peak.
    """
    return hub_growth_by_run(usage, sites, [P.run_date(as_of)]).select("phub", "down_grow_rate", "up_grow_rate")


def carriable(usage: DataFrame, channels: DataFrame, upstream: DataFrame) -> DataFrame:
    """``usage`` with ``clean_down_bytes`` and ``clean_up_bytes``: NULL where the interface could not have carried the value.

    An interface carries at most the capacity of all its channels on its best
    day. Values of interfaces without a known capacity are taken as they are.
    """

    def limits(util: DataFrame, out: str) -> DataFrame:
        kept = util.where((F.col("time_flag") == P.ALL_DAY_FLAG) & (F.col("is_md_lvl_flg") != P.EXCLUDED_KIND))
        days = kept.groupBy("cmts_host_name", "cmts_md_if_index", "date_key").agg(F.sum("capacity_bps").alias("bps"))
        return days.groupBy("cmts_host_name", "cmts_md_if_index").agg(F.max("bps").alias(out))

    interface = ["cmts_host_name", "cmts_md_if_index"]
    rated = usage.join(limits(channels, "__down"), interface, "left").join(limits(upstream, "__up"), interface, "left")

    def clean(col: str, limit: str) -> Column:
        false = (F.col(limit) > 0) & (F.col(col).cast("double") * 8 / 3600 > F.col(limit))
        return F.when(~F.coalesce(false, F.lit(False)), F.col(col))

    return rated.select(*usage.columns, clean("down_bytes", "__down").alias("clean_down_bytes"), clean("up_bytes", "__up").alias("clean_up_bytes"))


def growth_without_false_peaks(rated: DataFrame, sites: DataFrame, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Hub growth as measured and without values that no interface could carry, and the number of such records.

    Takes the rows of ``carriable``. They are reduced to one row per host and
    day, from which both versions of the growth rates follow.
    """
    day = P.run_date(as_of)
    in_periods = reduce(or_, [F.col("event_date_utc").between(*map(F.lit, period_bounds(day, period))) for period in (P.CURRENT_PERIOD, P.PRIOR_PERIOD)])
    false = reduce(or_, [F.col(c).isNotNull() & F.col(f"clean_{c}").isNull() for c in ("down_bytes", "up_bytes")])
    values = ["down_bytes", "up_bytes", "clean_down_bytes", "clean_up_bytes"]
    daily = rated.where(in_periods).groupBy("cmts_host_name", "event_date_utc").agg(*[F.max(c).alias(c) for c in values], F.count_if(false).alias("false_records"))
    daily = working_table(daily, "daily_peaks")
    measured = hub_growth_rates(daily, sites, as_of)
    clean = daily.select("cmts_host_name", "event_date_utc", *[F.col(f"clean_{c}").alias(c) for c in ("down_bytes", "up_bytes")])
    clean = hub_growth_rates(clean, sites, as_of).toDF("__clean_hub", "clean_down_grow_rate", "clean_up_grow_rate")
    hubs = sites.select(F.col("cmts_name").alias("cmts_host_name"), "phub").distinct()
    records = daily.join(hubs, "cmts_host_name").groupBy(F.col("phub").alias("__hub")).agg(F.sum("false_records").alias("false_records"))
    both = measured.join(clean, F.col("phub").eqNullSafe(F.col("__clean_hub"))).join(records, F.col("phub").eqNullSafe(F.col("__hub")))
    return both.select("phub", "down_grow_rate", "up_grow_rate", "clean_down_grow_rate", "clean_up_grow_rate", "false_records")


def growth_rate_history(usage: DataFrame, sites: DataFrame, last=P.DEFAULT_AS_OF, runs: int = 8, step_days: int = 7) -> DataFrame:
    """Hub growth rates for ``runs`` run dates ``step_days`` apart ending at ``last``."""
    last_day = P.run_date(last)
    days = [last_day - _dt.timedelta(days=step_days * i) for i in range(runs)]
    return hub_growth_by_run(usage, sites, days).select("run_date", "phub", "down_grow_rate", "up_grow_rate")


def host_growth_rates(usage: DataFrame, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Per host: current and prior peak records and their compound monthly growth."""
    peaks = host_period_peaks_by_run(usage, [P.run_date(as_of)])
    return _rates(peaks, ["cmts_host_name"]).select(
        "cmts_host_name",
        "peak_down_mb",
        "peak_up_mb",
        "prior_peak_down_mb",
        "prior_peak_up_mb",
        "down_grow_rate",
        "up_grow_rate",
    )


def hub_triggers(growth: DataFrame, threshold: float = P.CONGESTION_THRESHOLD) -> DataFrame:
    """Per hub: growth factor and the utilisations that reach the threshold in 3 and 6 months.

    The network mean rate is reported on every row (a scalar subquery) but
    alters no trigger.
    """
    cmgr = growth_factor("down_grow_rate")
    return growth.select(
        "phub",
        cmgr.alias("cmgr"),
        months_to_reach(cmgr, P.T1_MONTHS, threshold).alias("t1_trigger"),
        months_to_reach(cmgr, P.T3_4_MONTHS, threshold).alias("t3_4_trigger"),
        (months_to_reach(cmgr, P.T3_4_MONTHS, threshold) + F.lit(P.T5_OFFSET)).alias("t5_trigger"),
        growth.agg(F.avg("down_grow_rate")).scalar().alias("network_mean_rate"),
    )


def hub_business_units(sites: DataFrame) -> DataFrame:
    """Distinct (business unit, hub) pairs with their region class and the hub's number of units."""
    pairs = sites.select("cbu", "phub").distinct()
    units = sites.groupBy(F.col("phub").alias("__hub")).agg(F.count_distinct("cbu").alias("units_of_hub"))
    return pairs.join(units, pairs["phub"].eqNullSafe(units["__hub"]), "left").select(
        "cbu", "phub", region_class("cbu").alias("region"), "units_of_hub"
    )


def regional_growth(growth: DataFrame, sites: DataFrame) -> DataFrame:
    """Largest hub growth rate, downstream and upstream, per business region class.

    Hubs join the distinct (unit, hub) pairs of the site list; a hub under
    two units counts in each.
    """
    pairs = sites.select("cbu", "phub").distinct()
    joined = growth.join(pairs, "phub", "inner").withColumn("region", region_class("cbu"))
    return joined.groupBy("region").agg(
        F.max("down_grow_rate").alias("max_down_growth_rate"), F.max("up_grow_rate").alias("max_up_growth_rate")
    )


def subscriber_movement(usage: DataFrame, sites: DataFrame, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Per hub and service: modems seen in the last 31 days, in the same days a year earlier, or in both.

    A modem that changed hub departs from one and joins the other. Usage is
    reduced to one row per host, service and modem before hubs are attached.
    """
    day = P.run_date(as_of)
    now, before = (F.col("event_date_utc").between(*map(F.lit, period_bounds(day, period))) for period in (P.CURRENT_PERIOD, P.PRIOR_PERIOD))
    service = F.when(F.col("state") == P.TV_STATE, "TV").when(F.col("state").isin(*P.INTERNET_STATES), "internet")
    seen = usage.where((now | before) & F.col("state").isin(*P.KNOWN_STATES) & F.col("cm_mac_addr").isNotNull())
    modems = seen.groupBy("cmts_host_name", service.alias("service"), "cm_mac_addr").agg(F.max(now).alias("now"), F.max(before).alias("before"))
    hubs = sites.select(F.col("cmts_name").alias("cmts_host_name"), "phub").distinct()
    modems = modems.join(hubs, "cmts_host_name").groupBy("phub", "service", "cm_mac_addr").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    return modems.groupBy("phub", "service").agg(
        F.count_if("now").alias("modems_now"),
        F.count_if("before").alias("modems_before"),
        F.count_if(F.col("now") & F.col("before")).alias("kept"),
        F.count_if(~F.col("before")).alias("joined"),
        F.count_if(~F.col("now")).alias("departed"),
    )


def forecast_backtest(history: DataFrame, sites: DataFrame, base="2024-09-01", horizon: int = P.HORIZON) -> DataFrame:
    """The internet forecast as of a past month against the load measured later, per hub and month.

    Growth is the hub's monthly compound rate over the year before ``base``.
    Only interfaces measured in both months count. Of repeated archive rows
    the largest values count.
    """
    keys = ["cmts_host_name", "cmts_md_if_index"]
    start = F.lit(P.as_date(base))
    ahead = F.months_between("month", start).cast("int")
    loads = history.where(F.col("month").between(F.add_months(start, -12), F.add_months(start, horizon))).dropna(subset=keys)
    loads = loads.groupBy(*keys, ahead.alias("month")).agg(F.max("peak_down_bytes").alias("peak"), F.max("internet_ds_bps").alias("load"))
    hubs = sites.select(F.col("cmts_name").alias("cmts_host_name"), "phub").distinct()
    loads = loads.join(hubs, "cmts_host_name")

    def peak(month: int) -> Column:
        return F.round(to_mega(F.max(F.when(F.col("month") == month, F.col("peak")))), 2)

    growth = loads.groupBy(F.col("phub").alias("hub")).agg(growth_factor(compound_rate(peak(0), peak(-12))).alias("factor"))
    then = loads.where("month = 0 and load is not null").select("phub", *keys, F.col("load").alias("base_load"))
    later = loads.where("month > 0 and load is not null").select(F.col("phub").alias("hub_later"), *keys, "month", "load")
    met = later.join(then, keys).where(F.col("phub").eqNullSafe(F.col("hub_later")))
    sums = met.groupBy("phub", "month").agg(F.count(F.lit(1)).alias("domains"), F.sum("base_load").alias("base_load"), F.sum("load").alias("load"))
    rated = sums.join(growth, F.col("phub").eqNullSafe(F.col("hub")), "left")
    forecast = rated.withColumns({"forecast_mbps": to_mega("base_load") * F.pow("factor", "month"), "measured_mbps": to_mega("load")})
    return forecast.select("phub", "month", "domains", "forecast_mbps", "measured_mbps", (safe_div("forecast_mbps", "measured_mbps") - 1).alias("relative_error"))
