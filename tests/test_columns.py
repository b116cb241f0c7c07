"""Worked examples of the scalar expressions and date windows."""

import datetime as dt

from pyspark.sql import functions as F

from headroom import params as P
from headroom.functions import columns as C
from headroom.operators.filters import residual_load


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_host_region(spark):
    got = one(spark, C.host_region("h"), [("cmts1.a.east",), ("cmts1",), ("cmts1.",), (None,)], "h string")
    assert got == ["east", "", "", None]


def test_md_label(spark):
    got = one(spark, C.md_label("i"), [(1234,), (5,), (536870101,), (536870201,), (None,)], "i long")
    assert got == ["md34", "md5", "md01", "md01", None]


def test_domain_key_null(spark):
    got = one(spark, C.domain_key("a", "b"), [("h", "md01"), (None, "md01")], "a string, b string")
    assert got == ["hmd01", None]


def test_hourly_bytes_to_mbps(spark):
    assert one(spark, C.hourly_bytes_to_mbps("b"), [(471_859_200,)], "b long") == [1.0]


def test_compound_rate(spark):
    got = one(spark, C.compound_rate("n", "b"), [(200.0, 100.0), (5.0, 0.0), (5.0, None)], "n double, b double")
    assert abs(got[0] - 0.059463) < 1e-6
    assert got[1] is None and got[2] is None


def test_trigger_thresholds(spark):
    g = 1.0 + 0.0594630943592953
    t1 = one(spark, C.months_to_reach(F.lit(g), 3), [(1,)], "x int")[0]
    t34 = one(spark, C.months_to_reach(F.lit(g), 6), [(1,)], "x int")[0]
    assert abs(t1 - 0.630672) < 1e-6
    assert abs(t34 - 0.530330) < 1e-6
    assert abs(t34 + 0.01 - 0.540330) < 1e-6


def test_residual_load(spark):
    got = one(spark, residual_load("t", "v"), [(500.0, 120.0), (100.0, 99.5), (None, 5.0)], "t double, v double")
    assert got == [380.0, 1.0, 1.0]


def test_region_class(spark):
    got = one(spark, C.region_class("u"), [("GTA",), ("ONT",), ("ATL",), (None,), ("gta",)], "u string")
    assert got == ["non_Atlantic", "non_Atlantic", "Atlantic", "Atlantic", "Atlantic"]


def test_round_half_up(spark):
    got = one(spark, C.round_half_up("x", 2), [(1.005,), (0.285,), (-2.675,)], "x double")
    assert got == [1.01, 0.29, -2.68]


def test_trailing_week_dates():
    # 06:00 run: the date seven days back lies before the window start.
    assert P.trailing_week_dates(dt.datetime(2026, 3, 15, 6, tzinfo=P.UTC)) == (dt.date(2026, 3, 9), dt.date(2026, 3, 15))
    # Midnight run: that date is included.
    assert P.trailing_week_dates(dt.datetime(2026, 3, 15, 0, tzinfo=P.UTC)) == (dt.date(2026, 3, 8), dt.date(2026, 3, 15))


def test_as_timestamp_forms():
    assert P.as_timestamp("2026-03-15T06:00:00") == P.DEFAULT_AS_OF
    assert P.as_timestamp(dt.date(2026, 3, 15)) == dt.datetime(2026, 3, 15, tzinfo=P.UTC)
