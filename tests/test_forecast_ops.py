"""Worked examples of the forecast folds, allocation and upgrade plan."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from headroom.operators import forecast as M
from headroom.operators.aggregations import network_share


def test_compound_projection(spark):
    df = spark.createDataFrame([(100.0, 1.02)], "b double, f double")
    r = df.select(M.compound_projection("b", "f").alias("r")).first().r
    assert len(r) == 18
    assert r[1] == pytest.approx(102.0)
    assert r[17] == pytest.approx(140.024142, abs=1e-6)


def test_compound_projection_null_factor_on_non_nullable_base(spark):
    df = spark.range(1).select(F.lit(100.0).alias("b"), F.lit(None).cast("double").alias("f"))
    r = df.select(M.compound_projection("b", "f").alias("r")).first().r
    assert r[0] == 100.0 and all(v is None for v in r[1:])


def test_allocation_and_added_load(spark):
    # Subscribers 300 and 500 in mapped hubs, 200 unmapped; a plan month of 1,005 additions.
    totals = spark.createDataFrame([("h1", 300.0), ("h2", 500.0), ("N/A", 200.0)], "phub string, total_subs double")
    shares = network_share(totals).where("phub <> 'N/A'")
    plan = F.array(*[F.lit(1005.0)] * 12)
    out = shares.select(
        "phub", "total_subs_per_network", M.allocate_subscribers("total_subs_per_network", plan).alias("add")
    ).withColumn("mbps", M.added_load("add", F.lit(2.5)))
    got = {r.phub: (r.total_subs_per_network, r.add[0], r.mbps[0]) for r in out.collect()}
    assert got["h1"] == (30.0, 302.0, 755.0)
    assert got["h2"] == (50.0, 503.0, 1257.5)


def test_cumulative_projection(spark):
    df = spark.range(1).select(
        F.lit(10.0).alias("b"), F.lit(2.0).alias("s"), F.array(*[F.lit(float(k)) for k in range(1, 13)]).alias("m")
    )
    v = df.select(M.cumulative_projection("b", "s", "m").alias("v")).first().v
    assert [v[k] for k in (1, 4, 5, 12, 13, 17)] == [12.0, 30.0, 41.0, 174.0, 199.0, 299.0]


def test_cumulative_projection_null_term_carries(spark):
    df = spark.createDataFrame([(10.0, None)], "b double, s double").withColumn(
        "m", F.array(*[F.lit(1.0)] * 12)
    )
    v = df.select(M.cumulative_projection("b", "s", "m").alias("v")).first().v
    assert v[0] == 10.0 and all(x is None for x in v[1:])


def _steps(spark, traffic, cap, segs, horizon=4):
    df = spark.createDataFrame([(traffic, cap, segs)], "t array<double>, c double, n long")
    return df.select(M.plan_upgrades("t", "c", "n", horizon=horizon).alias("s")).first().s


def test_plan_upgrades_split(spark):
    s = _steps(spark, [800.0, 900.0, 1200.0, 1800.0], 1000.0, 3)
    assert [round(x.util_prev_month, 6) for x in s] == [0.8, 0.6, 0.8, 0.8]
    assert [x.t1 for x in s] == [1, 0, 1, 1] and [x.t34 for x in s] == [0, 0, 0, 0]
    assert [x.adj for x in s] == pytest.approx([2 / 3, 2 / 3, 4 / 9, 8 / 27])


def test_plan_upgrades_halving(spark):
    s = _steps(spark, [800.0, 900.0, 1200.0, 1800.0], 1000.0, 1)
    assert [round(x.util_prev_month, 6) for x in s] == [0.8, 0.45, 0.6, 0.9]
    assert [x.t34 for x in s] == [1, 0, 0, 1] and [x.t1 for x in s] == [0, 0, 0, 0]
    assert [x.adj for x in s] == [0.5, 0.5, 0.5, 0.25]


@pytest.mark.parametrize(
    "traffic,cap,segs",
    [([750.0] * 4, 1000.0, 3), ([900.0] * 4, 1000.0, None), ([900.0] * 4, 0.0, 2), ([900.0] * 4, 1000.0, 0)],
)
def test_plan_upgrades_no_flags(spark, traffic, cap, segs):
    s = _steps(spark, traffic, cap, segs)
    assert all(x.t1 == 0 and x.t34 == 0 and x.adj == 1.0 for x in s)


def _plan(spark, n):
    rows = [(dt.date(2026, 4, 1) + dt.timedelta(days=31 * i), float(100 + i)) for i in range(n)]
    return spark.createDataFrame(rows, "forecast_date date, forecast_subscriber double")


def test_plan_by_month_eleven_and_thirteen_rows(spark):
    assert M.plan_by_month(_plan(spark, 11)).first().plan == [float(100 + i) for i in range(11)] + [110.0]
    assert M.plan_by_month(_plan(spark, 13)).first().plan == [float(100 + i) for i in range(11)] + [112.0]


def test_plan_by_month_too_short(spark):
    with pytest.raises(Exception, match="at least 11"):
        M.plan_by_month(_plan(spark, 10)).collect()


def test_horizon_must_be_positive():
    with pytest.raises(ValueError):
        M.compound_projection("b", "f", horizon=0)


def test_to_long(spark):
    df = spark.createDataFrame([("k", [1.0, 2.0], [3.0, None])], "k string, a array<double>, b array<double>")
    rows = M.to_long(df, ["k"], {"a": "a", "b": "b"}).orderBy("month").collect()
    assert [(r.month, r.a, r.b) for r in rows] == [(0, 1.0, 3.0), (1, 2.0, None)]
