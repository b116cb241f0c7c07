"""Generic per-key telemetry operators on hand-built rows: NULL keys, empty frames, ties, equal bounds."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from headroom.functions.columns import date_parts, round_measures, trigger_thresholds
from headroom.operators import aggregations as A
from headroom.operators import windows as W
from headroom.operators.filters import min_max_scale
from headroom.operators.joins import attach_global_mean, join_frames

SCHEMA = "k string, t timestamp, d date, v long"


def ts(day, hour=0):
    # Naive UTC times: the test process and the session both run in UTC.
    return dt.datetime(2026, 3, day, hour)


def rows(spark):
    return spark.createDataFrame(
        [
            ("a", ts(1), dt.date(2026, 3, 1), 10),
            ("a", ts(1), dt.date(2026, 3, 1), 20),  # tied timestamp
            ("a", ts(3), dt.date(2026, 3, 3), None),
            ("a", ts(9), dt.date(2026, 3, 9), 40),
            (None, ts(2), dt.date(2026, 3, 2), 5),
            (None, ts(4), dt.date(2026, 3, 4), 7),
            ("b", None, dt.date(2026, 3, 5), 1),
        ],
        SCHEMA,
    )


def test_trailing_average(spark):
    out = W.trailing_average(rows(spark), ["v"], "t", ["k"], ["avg_v"], from_days=7, to_days=1).collect()
    got = sorted((r.k or "", r.t, r.v, r.avg_v) for r in out)
    by = {(k, t, v): a for k, t, v, a in got}
    assert by[("a", ts(9), 40)] == 0.0  # frame 2..8 March holds only a NULL value
    assert by[("a", ts(3), None)] == 15.0  # both tied rows of 1 March
    assert by[("", ts(4), 7)] == 5.0  # NULL keys form one group
    assert by[("b", None, 1)] == 0.0  # no time, no frame


def test_leading_average(spark):
    out = {(r.k, r.t, r.v): r.lead for r in W.leading_average(rows(spark), ["v"], "t", ["k"], ["lead"], 1, 7).collect()}
    assert out[("a", ts(1), 10)] == 0.0 and out[("a", ts(3), None)] == 40.0
    assert out[(None, ts(2), 5)] == 7.0


def test_group_average_and_window_average(spark):
    df = rows(spark)
    got = {(r.k, r.v): r.m for r in W.group_average(df, ["k"], "v", "m").collect()}
    assert got[("a", 10)] == 70 / 3 and got[(None, 5)] == 6.0
    w = Window.partitionBy("k")
    wa = {(r.k, r.v): r.m for r in W.window_average(df.where("k = 'a'"), w, "v", "m").collect()}
    assert wa[("a", 10)] == 70 / 3


def test_activity_span_and_max_usage(spark):
    df = rows(spark)
    span = {r.k: (r.min_polling_date, r.max_polling_date, r.active_days_span) for r in A.activity_span(df, "k", "d").collect()}
    assert span == {"a": (dt.date(2026, 3, 1), dt.date(2026, 3, 9), 8), "b": (dt.date(2026, 3, 5), dt.date(2026, 3, 5), 0)}
    mx = {r.k: r.max_v for r in A.max_usage(df, ["v"], "k").collect()}
    assert mx == {"a": 40, "b": 1}


def test_count_in_range_and_coverage(spark):
    df = rows(spark)
    assert {r.k: r["count"] for r in A.count_in_range(df, "v", "k", lower=7).collect()} == {"a": 3, None: 1}
    assert {r.k: r["count"] for r in A.count_in_range(df, "v", "k", upper=7).collect()} == {None: 2, "b": 1}
    cov = A.reporting_coverage(df, "k", "d", "2026-03-01", "2026-03-04", 4).collect()
    assert [(r.k, r.reporting_days, r.coverage) for r in cov][0] == ("a", 2, 0.5)


def test_min_max_scale_equal_bounds(spark):
    df = spark.createDataFrame([(5,), (None,)], "x long")
    assert [r.n_ttp for r in min_max_scale(df, "x", 10, 0).collect()] == [0.5, None]
    assert [r.n_ttp for r in min_max_scale(df, "x", 3, 3).collect()] == [None, None]


def test_join_frames_and_global_mean(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id int, a string")
    b = spark.createDataFrame([(1, 1.0), (2, 3.0)], "id int, b double")
    c = spark.createDataFrame([(1, True)], "id int, c boolean")
    assert join_frames([a, b, c], "id", "left").count() == 2
    assert {r.id: r.m for r in attach_global_mean(b, "b", "m").collect()} == {1: 2.0, 2: 2.0}


def test_scalar_helpers(spark):
    df = spark.createDataFrame([(0.0594630943592953, 1.005, ts(3, 5))], "r double, x double, t timestamp")
    t = df.select(*[c.alias(n) for n, c in trigger_thresholds("r").items()]).first()
    assert abs(t.t1 - 0.630672) < 1e-6 and abs(t.t5 - 0.540330) < 1e-6
    assert round_measures(df, {"x": 2}).first().x == 1.01
    p = df.select(*[c.alias(n) for n, c in date_parts("t", "2026-03-15").items()]).first()
    assert (p.hour, p.date, p.days_before_run) == (5, dt.date(2026, 3, 3), 12)
    assert A.sort_descending(spark.createDataFrame([(1,), (3,), (2,)], "x int"), "x").first().x == 3
    assert F is not None
