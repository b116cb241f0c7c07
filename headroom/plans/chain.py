"""The forecast chain: each stage table built from the stages before it.

``ForecastChain`` builds every stage lazily from the five inputs. Stages
share one lazy plan unless they are replaced by tables written earlier (see
``headroom.plans.nightly``), which cuts lineage between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from headroom import params as P
from headroom.plans import baseline as B
from headroom.plans import capacity as C
from headroom.plans import forecast as FC
from headroom.plans import growth as G
from headroom.plans import throughput as T
from headroom.plans import usage as U
from headroom.sources.sinks import working_table
from headroom.sources.tables import Inputs

# Stage tables in dependency order.
STAGES = (
    "capacity_snapshot",
    "weekly_usage_peaks",
    "tv_throughput_p95",
    "hub_growth_rates",
    "domain_profile",
    "domain_baseline",
    "internet_forecast",
    "tv_subscriber_allocation",
    "forecast_series",
    "tv_forecast",
    "traffic_forecast",
    "upgrade_forecast",
)


# Intermediate stages that are not result tables of their own.
WORKING = ("forecast_series",)

# Stages written to a working table when later stages need them: the MAC-domain
# baseline is small, and every forecast stage and scalar subquery reads it.
SHARED = ("domain_baseline",)


class ForecastChain:
    """Lazily built stage tables of one forecast run.

    The stages in ``SHARED`` are written once, as a working table in the
    session's shared folder, when another stage first reads them, so later
    stages and their subqueries start from a small table instead of running
    the usage aggregations again. With ``rollup``, the folder of the hourly
    rollup, the week's peaks are read from there.
    """

    def __init__(self, inputs: Inputs, as_of=P.DEFAULT_AS_OF, rate: str = "hub", rollup: str | None = None):
        self.inputs = inputs
        self.as_of = P.as_timestamp(as_of)
        self.rate = rate
        self.rollup = rollup
        self._tables: dict[str, DataFrame] = {}

    def set(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (for example a table written earlier) as stage ``name``."""
        self._tables[name] = df

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            df = self.build(name)
            if name in SHARED:
                df = working_table(df, name)
            self._tables[name] = df
        return self._tables[name]

    def build(self, name: str) -> DataFrame:
        """Build stage ``name`` from its inputs and the earlier stages."""
        i = self.inputs
        if name == "capacity_snapshot":
            return C.capacity_snapshot(i.channel_util, i.topology, self.as_of)
        if name == "weekly_usage_peaks":
            if self.rollup:
                return U.weekly_peaks(U.hourly_rollup(i.usage, self.rollup, *P.trailing_week_dates(self.as_of)))
            return U.weekly_usage_peaks(i.usage, self.as_of)
        if name == "tv_throughput_p95":
            return T.tv_throughput_p95(i.usage, self.as_of)
        if name == "hub_growth_rates":
            return G.hub_growth_rates(i.usage, i.sites, self.as_of)
        if name == "domain_profile":
            return B.domain_profile(self["capacity_snapshot"], self["weekly_usage_peaks"], i.sites, self["hub_growth_rates"])
        if name == "domain_baseline":
            return B.domain_baseline(self["domain_profile"], self["tv_throughput_p95"])
        if name == "internet_forecast":
            return FC.internet_forecast(self["domain_baseline"])
        if name == "tv_subscriber_allocation":
            return FC.tv_subscriber_allocation(self["domain_baseline"], i.plan, self.rate)
        if name == "forecast_series":
            return FC.forecast_domains(self["domain_baseline"], i.plan, self.rate)
        if name == "tv_forecast":
            return FC.to_long(self["forecast_series"], FC.OUTPUT_KEY, {"iptv_mbps": "iptv_mbps"})
        if name == "traffic_forecast":
            return FC.to_long(
                self["forecast_series"],
                FC.OUTPUT_KEY,
                {"rhsi_mbps": "rhsi_mbps", "iptv_mbps": "iptv_mbps", "total_mbps": "total_mbps"},
            )
        if name == "upgrade_forecast":
            return FC.upgrade_plan_from_traffic(self["forecast_series"])
        raise KeyError(f"unknown stage {name!r}")
