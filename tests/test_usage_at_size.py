"""Usage jobs keep what one task reads, holds and shuffles in step with the table."""

import datetime as dt

import pytest

from headroom.plans import quality as Q
from headroom.plans import usage as U
from headroom.streaming import usage_stream as US

USAGE = "cmts_host_name string, cmts_md_if_index long, cm_mac_addr string, state string, event_date_utc date, start_time_utc timestamp, down_bytes long, up_bytes long"
DAY = dt.date(2026, 3, 10)


def row(mac, hour=1, down=100, up=10):
    return ("c.metro", 101, mac, "Valid", DAY, None if hour is None else dt.datetime(2026, 3, 10, hour), down, up)


@pytest.fixture
def plan_of(capsys):
    def text(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return text


def test_hourly_usage_moves_its_rows_once(spark, plan_of):
    rows = [row("a"), row("a"), row("b", down=None), row(None), row("", hour=None), row(None, hour=2)]
    hourly = U.hourly_md_usage(spark.createDataFrame(rows, USAGE))
    assert plan_of(hourly).count("Exchange") == 1
    found = {r.hour: (r.modems, r.usage_rows, r.up_per_modem is None) for r in hourly.collect()}
    assert found == {1: (2, 4, False), None: (1, 1, False), 2: (0, 1, True)}


@pytest.fixture
def large_tables(spark):
    """Plans as for tables that are too large to be sent to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def streams(spark, scratch):
    out = US.UsageStreams(scratch)
    for batch in range(2):
        rows = spark.createDataFrame([row("a"), row("b", down=batch)], USAGE)
        out.write_hourly_batch(rows, batch)
        out.write_split_batch(rows, batch)
    # The last batch once more, as after a restart.
    out.write_hourly_batch(rows, 1)
    out.write_split_batch(rows, 1)
    return out


def test_hourly_stream_does_not_gather_batches(spark, streams, large_tables, plan_of):
    hourly = streams.hourly(spark)
    assert "SortMergeJoin" not in plan_of(hourly)
    assert [(r.modems, r.usage_rows) for r in hourly.collect()] == [(2, 4)]


def test_daily_stream_does_not_gather_batches(spark, streams, large_tables, plan_of):
    daily = streams.daily(spark)
    assert "SortMergeJoin" not in plan_of(daily)
    assert [r.peak_modems for r in daily.collect()] == [2]


def test_validation_stream_does_not_gather_batches(spark, streams, large_tables, plan_of):
    counts = streams.counts(spark)
    assert "SortMergeJoin" not in plan_of(counts)
    assert [tuple(r) for r in counts.collect()] == [("ok", 4, 2)]


def test_few_modems_are_counted_one_by_one(spark):
    rows = [row(f"m{i}") for i in range(999)] + [row(""), row("m1"), row(None)]
    alone = ("d.metro", *row(None)[1:])
    counted = U.distinct_modems_approx(spark.createDataFrame([*rows, alone], USAGE)).collect()
    assert {r.cmts_host_name: (r.approx_modems, r.usage_rows) for r in counted} == {"c.metro": (1000.0, 1002), "d.metro": (0.0, 1)}


def test_duplicates_are_counted_after_rows_are_dealt_out(spark, plan_of):
    twice = Q.usage_exact_duplicates(spark.createDataFrame([row("a"), row("a"), row("b"), row(None), row(None)], USAGE))
    plan = plan_of(twice)
    assert 0 <= plan.rindex("HashAggregate") < plan.index("Exchange")
    assert {(r.cm_mac_addr, r.copies) for r in twice.collect()} == {("a", 2), (None, 2)}
