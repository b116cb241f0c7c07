"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

Every job reads the five raw inputs from ``data_dir`` (``<data_dir>/<table>.parquet``)
and returns a DataFrame. The stages of the forecast chain, the nightly run,
the backfill and the quarantine split also replace their tables under
``out_dir``, by default a folder under the session's ``spark.checkpoint.dir``,
the shared location every executor can reach. Reports return lazy results;
those on the forecast first write the small baseline that they share, and those
on hourly usage and repeated rows first count the rows that they deal out.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom import __version__
from headroom import params as P
from headroom.operators.aggregations import daily_peak
from headroom.plans import archive as AR
from headroom.plans import baseline as B
from headroom.plans import capacity as C
from headroom.plans import forecast as FC
from headroom.plans import growth as G
from headroom.plans import nightly as N
from headroom.plans import outlook as OL
from headroom.plans import planning as PL
from headroom.plans import publish as PB
from headroom.plans import quality as Q
from headroom.plans import telemetry as TM
from headroom.plans import throughput as T
from headroom.plans import upstream as UP
from headroom.plans import usage as U
from headroom.plans.chain import ForecastChain
from headroom.sources.sinks import replace_table, shared_root
from headroom.sources.tables import CREWS, LOAD_HISTORY, PRICES, SEGMENT_LOAD, UPSTREAM_UTIL, Inputs
from headroom.sources.tables import load_subscriber_plan as _typed_plan
from headroom.streaming import usage_stream


def _in(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(spark, data_dir)


def _chain(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF, rate: str = "hub") -> ForecastChain:
    return ForecastChain(_in(spark, data_dir), as_of, rate, rollup=_out(spark, "hourly_usage", data_dir))


def _hourly(spark: SparkSession, data_dir: str, first=None, last=None) -> DataFrame:
    return U.hourly_rollup(_in(spark, data_dir).usage, _out(spark, "hourly_usage", data_dir), first, last)


def _out(spark: SparkSession, job: str, data_dir: str) -> str:
    """Default output folder of a writing job: one per job, library version and input folder, under the shared root."""
    tag = hashlib.sha1(f"{__version__}|{data_dir}".encode()).hexdigest()[:12]
    return shared_root(spark, "headroom", job, tag)


def _replace_stage(spark: SparkSession, data_dir: str, as_of, stage: str, out_dir: str | None) -> DataFrame:
    """Replace a stage's table in full and return what was written."""
    return replace_table(_chain(spark, data_dir, as_of).build(stage), out_dir or _out(spark, stage, data_dir))


# ------------------------------------------------------------ stage tables


def load_subscriber_plan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the typed subscriber plan table in full and return it ordered by month."""
    out = out_dir or _out(spark, "subscriber_plan", data_dir)
    written = replace_table(_typed_plan(_in(spark, data_dir).plan), out)
    return _typed_plan(written)


def capacity_snapshot(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    return _replace_stage(spark, data_dir, as_of, "capacity_snapshot", out_dir)


def weekly_usage_peaks(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    return _replace_stage(spark, data_dir, as_of, "weekly_usage_peaks", out_dir)


def tv_throughput_p95(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    return _replace_stage(spark, data_dir, as_of, "tv_throughput_p95", out_dir)


def hub_growth_rates(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    return _replace_stage(spark, data_dir, as_of, "hub_growth_rates", out_dir)


def regional_growth(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    chain = _chain(spark, data_dir, as_of)
    return G.regional_growth(chain["hub_growth_rates"], chain.inputs.sites)


def domain_profile(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    return _replace_stage(spark, data_dir, as_of, "domain_profile", out_dir)


def domain_baseline(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    return _replace_stage(spark, data_dir, as_of, "domain_baseline", out_dir)


def internet_forecast(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    return _replace_stage(spark, data_dir, as_of, "internet_forecast", out_dir)


def tv_subscriber_allocation(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    return _replace_stage(spark, data_dir, as_of, "tv_subscriber_allocation", out_dir)


def tv_forecast(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    return _replace_stage(spark, data_dir, as_of, "tv_forecast", out_dir)


def traffic_forecast(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    return _replace_stage(spark, data_dir, as_of, "traffic_forecast", out_dir)


def traffic_forecast_p95_rate(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Total traffic forecast where each added TV subscriber brings the MAC domain's own p95 Mbps."""
    return _chain(spark, data_dir, as_of, rate="p95")["traffic_forecast"]


def upgrade_forecast(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    return _replace_stage(spark, data_dir, as_of, "upgrade_forecast", out_dir)


# ------------------------------------------------------------ forecast reports


def first_upgrade_month(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    chain = _chain(spark, data_dir, as_of)
    return FC.first_upgrade_month(chain["domain_baseline"], chain.inputs.plan)


def upgrade_counts_by_month(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    chain = _chain(spark, data_dir, as_of)
    return FC.upgrade_counts_by_month(chain["domain_baseline"], chain.inputs.plan)


def threshold_what_if(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF, thresholds=FC.DEFAULT_THRESHOLDS) -> DataFrame:
    chain = _chain(spark, data_dir, as_of)
    return FC.threshold_what_if(chain["domain_baseline"], chain.inputs.plan, thresholds)


def months_to_congestion(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    chain = _chain(spark, data_dir, as_of)
    return FC.months_to_congestion(chain["domain_baseline"], chain.inputs.plan)


def hub_traffic_forecast(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    chain = _chain(spark, data_dir, as_of)
    return FC.hub_traffic_forecast(chain["domain_baseline"], chain.inputs.plan)


def regional_upgrade_summary(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    chain = _chain(spark, data_dir, as_of)
    return FC.regional_upgrade_summary(FC.first_upgrade_month(chain["domain_baseline"], chain.inputs.plan))


def upgrades_by_hub_month(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    return FC.upgrades_by_hub_month(_chain(spark, data_dir, as_of)["upgrade_forecast"])


def hub_share_totals(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    return B.hub_share_totals(_chain(spark, data_dir, as_of)["domain_profile"])


def hub_triggers(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    return G.hub_triggers(_chain(spark, data_dir, as_of)["hub_growth_rates"])


def capacity_coverage_gaps(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    chain = _chain(spark, data_dir, as_of)
    return B.capacity_coverage_gaps(chain["weekly_usage_peaks"], chain["capacity_snapshot"], chain.inputs.sites, chain["tv_throughput_p95"])


def md_fact_sheet(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    chain = _chain(spark, data_dir, as_of)
    return B.md_fact_sheet(chain["capacity_snapshot"], chain["weekly_usage_peaks"], chain["tv_throughput_p95"])


# ------------------------------------------------------------ working with the plan


def upgrade_cost_by_hub_month(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    chain = _chain(spark, data_dir, as_of)
    return PL.upgrade_cost_by_hub_month(FC.upgrades_by_hub_month(chain["upgrade_forecast"]), chain.inputs.table(PRICES))


def crew_upgrade_schedule(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    chain = _chain(spark, data_dir, as_of)
    return PL.crew_upgrade_schedule(chain["upgrade_forecast"], chain.inputs.table(CREWS))


def upgrade_plan_changes(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF, previous_as_of="2026-03-10T06:00:00") -> DataFrame:
    return PL.upgrade_plan_changes(first_upgrade_month(spark, data_dir, previous_as_of), first_upgrade_month(spark, data_dir, as_of))


def forecast_change_drivers(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF, previous_as_of="2026-03-10T06:00:00", month: int = 12) -> DataFrame:
    runs = (_chain(spark, data_dir, run)["forecast_series"] for run in (previous_as_of, as_of))
    return PL.forecast_change_drivers(*runs, month)


def segment_split_plan(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    chain = _chain(spark, data_dir, as_of)
    return PL.segment_split_plan(chain.inputs.topology, chain.inputs.table(SEGMENT_LOAD), chain["upgrade_forecast"], as_of)


def segment_rebalance_plan(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    chain = _chain(spark, data_dir, as_of)
    return PL.segment_rebalance_plan(chain.inputs.topology, chain.inputs.table(SEGMENT_LOAD), chain["capacity_snapshot"], as_of)


def congestion_risk(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    chain = _chain(spark, data_dir, as_of)
    history = chain.inputs.table(LOAD_HISTORY)
    return OL.congestion_risk(chain["domain_baseline"], OL.growth_spans(history, AR.past_upgrade_relief(history)), chain.inputs.sites)


def upstream_capacity_snapshot(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    i = _in(spark, data_dir)
    snapshot = UP.upstream_capacity_snapshot(i.table(UPSTREAM_UTIL), i.topology, as_of)
    return replace_table(snapshot, out_dir or _out(spark, "upstream_capacity_snapshot", data_dir))


def upstream_upgrade_forecast(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    chain = _chain(spark, data_dir, as_of)
    snapshot = UP.upstream_capacity_snapshot(chain.inputs.table(UPSTREAM_UTIL), chain.inputs.topology, as_of)
    plan = UP.upstream_upgrade_forecast(snapshot, chain.inputs.sites, chain["hub_growth_rates"])
    return replace_table(plan, out_dir or _out(spark, "upstream_upgrade_forecast", data_dir))


# ------------------------------------------------------------ batch runs that write


def publish_capacity_tables(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF, database: str = "default", out_dir: str | None = None) -> DataFrame:
    """Publish every stage of the run as a catalog table and return their row and column counts."""
    return PB.publish_capacity_tables(_chain(spark, data_dir, as_of), database, out_dir or _out(spark, "published", data_dir))


def nightly_capacity_run(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Write every stage table of the run and return the upgrade plan."""
    out = out_dir or _out(spark, "nightly", data_dir)
    return N.nightly_capacity_run(spark, data_dir, out, as_of)


def capacity_history_backfill(
    spark: SparkSession, data_dir: str, first=None, last=None, out_dir: str | None = None, redo: bool = False
) -> DataFrame:
    """Write the capacity snapshot of every missing day (with ``redo``, of every day) and return the range."""
    out = out_dir or _out(spark, "capacity_history", data_dir)
    return N.capacity_history_backfill(spark, data_dir, out, first, last, redo)


def usage_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split usage into clean and quarantined rows and return the rows and modems per reason."""
    out = out_dir or _out(spark, "usage_split", data_dir)
    clean, quarantined = Q.write_quarantine(_in(spark, data_dir).usage, out)
    return Q.reason_counts(clean.withColumn("reason", F.lit(Q.OK)).unionByName(quarantined))


# ------------------------------------------------------------ capacity reports


def channel_capacity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.channel_capacity_history(_in(spark, data_dir).channel_util)


def segment_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.segment_count_history(_in(spark, data_dir).topology)


def congestion_watchlist(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF, threshold: float = P.CONGESTION_THRESHOLD) -> DataFrame:
    return C.congestion_watchlist(_chain(spark, data_dir, as_of)["capacity_snapshot"], threshold)


def top_md_by_utilisation(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF, k: int = 100) -> DataFrame:
    return C.top_md_by_utilisation(_chain(spark, data_dir, as_of)["capacity_snapshot"], k)


def hub_capacity_summary(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    chain = _chain(spark, data_dir, as_of)
    return C.hub_capacity_summary(chain["capacity_snapshot"], chain.inputs.sites)


# ------------------------------------------------------------ usage reports


def hourly_md_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hourly(spark, data_dir)


def daily_md_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_peak(_hourly(spark, data_dir))


def weekly_peak_trend(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF, weeks: int = 4) -> DataFrame:
    ends = U.week_ends(as_of, weeks)
    hourly = _hourly(spark, data_dir, P.trailing_week_dates(ends[-1])[0], P.trailing_week_dates(ends[0])[1])
    return U.weekly_peak_trend(hourly, ends)


def busy_hour_profile(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    return U.busy_hour_profile(_in(spark, data_dir).usage, as_of)


def daily_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.daily_state_totals(_in(spark, data_dir).usage)


def distinct_modems_approx(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    return U.distinct_modems_approx(_in(spark, data_dir).usage, as_of)


def usage_percentiles_approx(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    return U.usage_percentiles_approx(_in(spark, data_dir).usage, _out(spark, "byte_sketches", data_dir), as_of)


def tv_throughput_p95_approx(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    return T.tv_throughput_p95_approx(_in(spark, data_dir).usage, as_of)


# ------------------------------------------------------------ growth reports


def host_growth_rates(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    return G.host_growth_rates(_in(spark, data_dir).usage, as_of)


def growth_rate_history(spark: SparkSession, data_dir: str, last=P.DEFAULT_AS_OF, runs: int = 8) -> DataFrame:
    i = _in(spark, data_dir)
    return G.growth_rate_history(i.usage, i.sites, last, runs)


def hub_business_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.hub_business_units(_in(spark, data_dir).sites)


def subscriber_movement(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    i = _in(spark, data_dir)
    return G.subscriber_movement(i.usage, i.sites, as_of)


def forecast_backtest(spark: SparkSession, data_dir: str, base="2024-09-01") -> DataFrame:
    i = _in(spark, data_dir)
    return G.forecast_backtest(i.table(LOAD_HISTORY), i.sites, base)


def growth_model_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _in(spark, data_dir)
    return OL.growth_model_choice(i.table(LOAD_HISTORY), i.sites)


def growth_without_false_peaks(spark: SparkSession, data_dir: str, as_of=P.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Write the usage rows with impossible values to a quarantine table and return hub growth with and without them."""
    i = _in(spark, data_dir)
    rated = G.carriable(i.usage, i.channel_util, i.table(UPSTREAM_UTIL))
    false = rated.where("(down_bytes is not null and clean_down_bytes is null) or (up_bytes is not null and clean_up_bytes is null)")
    replace_table(false.select(i.usage.columns), out_dir or _out(spark, "false_usage", data_dir))
    return G.growth_without_false_peaks(rated, i.sites, as_of)


def archive_monthly_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the usage feed into the monthly load archive and return the archive."""
    i = _in(spark, data_dir)
    return AR.archive_monthly_load(i.usage, i.table(LOAD_HISTORY), out_dir or _out(spark, "load_archive", data_dir))


def past_upgrade_relief(spark: SparkSession, data_dir: str, before: int = 3, after: int = 3, limit: float = 0.7) -> DataFrame:
    return AR.past_upgrade_relief(_in(spark, data_dir).table(LOAD_HISTORY), before, after, limit)


# ------------------------------------------------------------ data quality


def load_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _in(spark, data_dir)
    return AR.load_source_reconciliation(i.usage, C.channel_capacity_history(i.channel_util), i.table(SEGMENT_LOAD))


def usage_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _in(spark, data_dir)
    return Q.usage_feed_coverage(i.channel_util, i.usage)


def usage_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.usage_exact_duplicates(_in(spark, data_dir).usage)


def site_map_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.site_map_conflicts(_in(spark, data_dir).sites)


def unmapped_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _in(spark, data_dir)
    return Q.unmapped_hosts(i.usage, i.channel_util, i.sites)


def late_usage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.late_usage_rows(_in(spark, data_dir).usage)


def channel_kind_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.channel_kind_conflicts(_in(spark, data_dir).channel_util)


def state_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.state_code_audit(_in(spark, data_dir).usage)


def md_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _in(spark, data_dir)
    return Q.md_label_map(i.usage, i.channel_util, i.topology)


def subscriber_plan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.subscriber_plan_check(_in(spark, data_dir).plan)


# ------------------------------------------------------------ modem telemetry


def scaled_down_bytes(spark: SparkSession, data_dir: str, lower: float = 0.0, upper: float = 4_500_000_000.0) -> DataFrame:
    return TM.scaled_down_bytes(_in(spark, data_dir).usage, lower, upper)


def modem_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.modem_activity_span(_in(spark, data_dir).usage)


def heavy_hour_counts(spark: SparkSession, data_dir: str, lower=2_000_000_000, upper=None) -> DataFrame:
    return TM.heavy_hour_counts(_in(spark, data_dir).usage, lower, upper)


def modem_max_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.modem_max_usage(_in(spark, data_dir).usage)


def modem_reporting_coverage(spark: SparkSession, data_dir: str, start="2026-02-13", end="2026-03-15", span: int = 31) -> DataFrame:
    return TM.modem_reporting_coverage(_in(spark, data_dir).usage, start, end, span)


def modem_mean_down(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.modem_mean_down(_in(spark, data_dir).usage)


def trailing_modem_usage(spark: SparkSession, data_dir: str, from_days: int = 7, to_days: int = 1) -> DataFrame:
    return TM.trailing_modem_usage(_in(spark, data_dir).usage, from_days, to_days)


def leading_modem_usage(spark: SparkSession, data_dir: str, from_days: int = 1, to_days: int = 7) -> DataFrame:
    return TM.leading_modem_usage(_in(spark, data_dir).usage, from_days, to_days)


# ------------------------------------------------------------ continuous jobs

hourly_usage_stream = usage_stream.hourly_usage_stream
daily_peak_stream = usage_stream.daily_peak_stream
usage_quarantine_stream = usage_stream.usage_quarantine_stream
