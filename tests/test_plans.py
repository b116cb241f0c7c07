"""Physical plans: date predicates reach the scan, columns are pruned, no Python UDFs, no cross joins."""

import contextlib
import io

import pytest

from headroom import jobs
from headroom.plans.chain import STAGES, ForecastChain
from headroom.sources.tables import Inputs


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def stage(spark, folder, name):
    """What a stage job computes before it writes its table."""
    return ForecastChain(Inputs(spark, folder)).build(name)


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_week_filter_reaches_the_scan(spark, small):
    text = plan(stage(spark, small, "weekly_usage_peaks"))
    assert "PushedFilters" in text and "event_date_utc" in text.split("PushedFilters", 1)[1].split("\n", 1)[0]


def test_growth_prunes_columns(spark, small):
    text = plan(stage(spark, small, "hub_growth_rates"))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line and "event_date_utc" in line]
    assert schemas and all("cm_mac_addr" not in s and "start_time_utc" not in s for s in schemas)


def test_capacity_snapshot_filter_pushed(spark, small):
    text = plan(stage(spark, small, "capacity_snapshot"))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("date_key" in line for line in pushed) and any("received_date" in line for line in pushed)


@pytest.mark.parametrize(
    "name",
    [
        "weekly_usage_peaks",
        "tv_throughput_p95",
        "hub_growth_rates",
        "domain_profile",
        "upgrade_forecast",
        "threshold_what_if",
        "modem_mean_down",
        "trailing_modem_usage",
        "growth_rate_history",
        "weekly_peak_trend",
        "md_fact_sheet",
    ],
)
def test_no_python_udfs_or_cross_joins(spark, small, name):
    text = plan(stage(spark, small, name) if name in STAGES else getattr(jobs, name)(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, f"{name} plans {node}"


def test_exact_p95_holds_no_group_buffer(spark, small):
    # The exact percentile is computed by counting passes, not by a per-group value buffer.
    text = plan(stage(spark, small, "tv_throughput_p95"))
    assert "percentile(" not in text.lower().replace("percentile_approx", "")
