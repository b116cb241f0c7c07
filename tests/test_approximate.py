"""Approximate percentiles are within the stated rank error; approximate modem counts within 5%."""

import bisect
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from headroom import jobs
from headroom.functions.columns import md_label
from headroom.operators.filters import trailing_week_filter
from headroom.params import TV_STATE
from headroom.sources.tables import Inputs

MBPS = 8 / 1024 / 1024 / 3600


def rank_ok(values, x, q, tol=0.01):
    values = sorted(values)
    n = len(values)
    share = bisect.bisect_right(values, x) / n
    pos = q * (n - 1)
    exact = {values[int(pos)], values[min(int(pos) + 1, n - 1)]}
    return abs(share - q) <= tol or x in exact


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def week_values(spark, folder, states):
    week = trailing_week_filter(Inputs(spark, folder).usage, states=states, require_host=(states != (TV_STATE,)))
    groups = defaultdict(list)
    for r in week.select("cmts_host_name", md_label("cmts_md_if_index").alias("md"), "down_bytes").collect():
        if r.down_bytes is not None:
            groups[(r.cmts_host_name, r.md)].append(r.down_bytes)
    return groups


def test_tv_p95_approx_rank(spark, folder):
    groups = week_values(spark, folder, (TV_STATE,))
    for r in jobs.tv_throughput_p95_approx(spark, folder).collect():
        vals = groups.get((r.cmts_host_name, r.mac_domain))
        if not vals:
            assert r.approx_p95_mbps is None
            continue
        assert rank_ok(vals, round(r.approx_p95_mbps / MBPS), 0.95)


def test_usage_percentiles_rank(spark, folder):
    groups = week_values(spark, folder, ("2_WAVE3_MANAGED", "Valid", "1_WAVE3_HSI"))
    out = jobs.usage_percentiles_approx(spark, folder).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[(r.cmts_host_name, r.md)]
        for q, x in ((0.5, r.p50_bytes), (0.95, r.p95_bytes), (0.99, r.p99_bytes)):
            assert rank_ok(vals, x, q)


def test_distinct_modems_within_five_percent(spark, folder):
    week = trailing_week_filter(Inputs(spark, folder).usage)
    exact = {
        (r.cmts_host_name, r.md, r.state): r.n
        for r in week.groupBy("cmts_host_name", md_label("cmts_md_if_index").alias("md"), "state")
        .agg(F.count_distinct("cm_mac_addr").alias("n"))
        .collect()
    }
    for r in jobs.distinct_modems_approx(spark, folder).collect():
        n = exact[(r.cmts_host_name, r.md, r.state)]
        if n == 0:
            assert r.approx_modems == 0
        else:
            assert r.approx_modems > 0 and abs(r.approx_modems - n) <= 0.05 * n
