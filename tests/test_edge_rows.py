"""Hand-built rows for the rules the bundled tables exercise only partly."""

import datetime as dt

from headroom.plans import capacity as C
from headroom.plans import baseline as B
from headroom.plans import growth as G
from headroom.plans import throughput as T
from headroom.plans import usage as U

CU = "cmts_host_name string, cmts_md_if_index long, is_md_lvl_flg string, time_flag string, date_key date, capacity_bps long, ds_throughput_bps_95 long"
TOPO = "cmts string, mac_domain long, fwd_seg string, fiber_node string, received_date date"
USAGE = "cmts_host_name string, cmts_md_if_index long, cm_mac_addr string, state string, event_date_utc date, start_time_utc timestamp, down_bytes long, up_bytes long"
SITES = "cmts_name string, phub string, cbu string, eng_region string"
S = dt.date(2026, 3, 12)


def test_capacity_snapshot_rules(spark):
    cu = spark.createDataFrame(
        [
            ("cmts1.east", 101, "O", "A", S, 1_000_000_000, 200_000_000),
            ("cmts1.east", 101, "S", "A", S, 500_000_000, 100_000_000),
            ("cmts1.east", 101, "S", "A", S, 500_000_000, 150_000_000),  # a second p95 for one kind: largest kept
            ("cmts1.east", 101, "X", "A", S, 100_000_000, 999_000_000),  # unknown kind: capacity only
            ("cmts1.east", 101, None, "A", S, 100_000_000, 1),  # NULL kind: dropped
            ("cmts1.east", 101, "P", "A", S, 100_000_000, 1),  # excluded kind
            ("cmts1.east", 101, "O", "B", S, 100_000_000, 1),  # other window
            ("CMTS1.east", 101, "O", "A", S, 100_000_000, 1),  # not a network host (case matters)
            ("lab1", 101, "O", "A", S, 100_000_000, 1),
            ("cmts1.east", 201, "O", "A", S, 1_000_000_000, 300_000_000),  # only one kind: no load
            ("cmts1.east", 101, "O", "A", S - dt.timedelta(days=1), 1, 1),  # another day
        ],
        CU,
    )
    topo = spark.createDataFrame(
        [
            ("cmts1.east", 101, "s1", "n1", S),
            ("cmts1.east", 101, "s1", "n2", S),
            ("cmts1.east", 101, "s2", "n3", S),
            ("cmts1.east", 201, "s9", "n9", S),
        ],
        TOPO,
    )
    rows = {
        (r.cmts_md_if_index, r.topo_mac_domain): r
        for r in C.capacity_snapshot(cu, topo).collect()
    }
    # Interfaces 101 and 201 share label md01, so each capacity row meets both topology interfaces.
    assert set(rows) == {(101, 101), (101, 201), (201, 101), (201, 201)}
    r = rows[(101, 101)]
    assert r.total_ds_capacity_mbps == 2100.0
    assert (r.ofdm_p95_mbps, r.scqam_p95_mbps, r.current_md_util_mbps) == (200.0, 150.0, 350.0)
    assert r.ct_fwd_seg_in_md == 2 and r.region == "east" and r.mac_domain == "md01"
    assert rows[(201, 201)].current_md_util_mbps is None and rows[(201, 201)].ct_fwd_seg_in_md == 1


def test_capacity_without_topology(spark):
    cu = spark.createDataFrame([("cmts2", 7, "O", "A", S, 10, 1)], CU)
    topo = spark.createDataFrame([], TOPO)
    r = C.capacity_snapshot(cu, topo).first()
    assert r.topo_mac_domain is None and r.ct_fwd_seg_in_md is None and r.region == ""


def ts(d, h):
    return dt.datetime(d.year, d.month, d.day, h, tzinfo=dt.timezone.utc)


def test_week_bounds_and_weighting(spark):
    d7 = dt.date(2026, 3, 8)
    d6 = dt.date(2026, 3, 9)
    rows = [
        ("cmts1.east", 101, "m1", "Valid", d7, ts(d7, 1), 9_000_000_000, 9_000_000_000),  # D-7 at 06:00 run: outside
        ("cmts1.east", 101, "m1", "Valid", d6, ts(d6, 1), 3600, 7200),
        ("cmts1.east", 101, "m2", "Valid", d6, ts(d6, 1), 3600, 7200),
        ("cmts1.east", 201, "m3", "1_WAVE3_HSI", d6, ts(d6, 2), 1, 1),
        ("cmts1.east", 101, "t1", "2_WAVE3_MANAGED", d6, ts(d6, 3), 471_859_200, 0),
        ("cmts1.east", 101, "x", "valid", d6, ts(d6, 3), 1, 1),  # mis-cased state: ignored
        (None, 101, "x", "Valid", d6, ts(d6, 3), 1, 1),  # no host: ignored
    ]
    out = {r.state: r for r in U.weekly_usage_peaks(spark.createDataFrame(rows, USAGE)).collect()}
    assert set(out) == {"Valid", "1_WAVE3_HSI", "2_WAVE3_MANAGED"}
    v = out["Valid"]
    assert v.wk_max_cm == 2
    # Weighted measures divide upstream Mbps by modems, both of them.
    assert v.wk_peak_weighted_ds_mbps == v.wk_peak_weighted_us_mbps == v.wk_peak_us_mbps / 2
    assert all(r.md_iptv_sub_impact_mbps == 1.0 and r.iptv_subs_per_md == 1 and r.total_rhsi_only_subs_ium == 2 for r in out.values())


def test_midnight_run_includes_day_seven(spark):
    d7 = dt.date(2026, 3, 8)
    rows = [("cmts1.east", 101, "m1", "Valid", d7, ts(d7, 1), 1, 1)]
    df = spark.createDataFrame(rows, USAGE)
    assert U.weekly_usage_peaks(df, as_of=dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)).count() == 1
    assert U.weekly_usage_peaks(df).count() == 0


def test_tv_p95_keeps_null_host(spark):
    d = dt.date(2026, 3, 10)
    rows = [(None, 105, "t1", "2_WAVE3_MANAGED", d, ts(d, 1), b, 0) for b in (1, 2, 3, 10)]
    r = T.tv_throughput_p95(spark.createDataFrame(rows, USAGE)).first()
    assert r.cmts_host_name is None and r.xref is None and r.region == "" and r.mac_domain == "md05"
    assert abs(r.throughput_ninety_fifth_mbps_iptv - 8.95 * 8 / 1024 / 1024 / 3600) < 1e-15


def test_growth_edge_cases(spark):
    cur = dt.date(2026, 3, 1)
    prior = dt.date(2025, 3, 1)
    rows = [
        ("h_up", 1, "m", "s", cur, ts(cur, 1), 200_000_000, 1),
        ("h_up", 1, "m", "s", prior, ts(prior, 1), 100_000_000, 1),
        ("h_zero", 1, "m", "s", cur, ts(cur, 1), 5, 5),
        ("h_zero", 1, "m", "s", prior, ts(prior, 1), 0, 0),
        ("h_new", 1, "m", None, cur, ts(cur, 1), 5, 5),
        ("h_old", 1, "m", "s", prior, ts(prior, 1), 5, 5),
    ]
    sites = spark.createDataFrame(
        [("h_up", "A", "GTA", None), ("h_up", "A", "GTA", None), ("h_zero", "Z", None, None), ("h_new", "N", "ATL", None), ("h_old", "O", "ATL", None)],
        SITES,
    )
    out = {r.phub: r for r in G.hub_growth_rates(spark.createDataFrame(rows, USAGE), sites).collect()}
    assert set(out) == {"A", "Z", "N"}  # a hub with only year-earlier rows gives no row
    assert abs(out["A"].down_grow_rate - 0.059463) < 1e-6
    assert out["Z"].down_grow_rate is None and out["N"].down_grow_rate is None


def test_hub_figures_count_both_internet_states_and_every_repeat(spark):
    # One hub: label A has 30 and 10 modems in the two internet states, label B has 60 in one and a TV peak of 8 Mbps for 4.
    weekly = spark.createDataFrame(
        [("h", "A", "Valid", 30, 1.0), ("h", "A", "1_WAVE3_HSI", 10, 1.0), ("h", "B", "Valid", 60, 2.0), ("h", "B", "2_WAVE3_MANAGED", 4, 8.0), ("x", "C", "Valid", 5, 1.0)],
        "cmts_host_name string, md string, state string, wk_max_cm long, wk_peak_ds_mbps double",
    )
    capacity = [("h", "A"), ("h", "B"), ("x", "C"), ("gone", "A")]
    sites = [("h", "hub"), ("other", "hub")]

    def figures(capacity, sites):
        tables = spark.createDataFrame(capacity, "cmts_host_name string, mac_domain string"), weekly, spark.createDataFrame(sites, "cmts_name string, phub string")
        return {r[0]: tuple(r)[1:] for r in B.hub_figures(*tables).collect()}

    assert figures(capacity, sites) == {"hub": (2.0, 100), None: (None, 5)}
    assert figures(capacity + [("h", "A")], sites) == {"hub": (2.0, 140), None: (None, 5)}
    assert figures(capacity, sites + [("h", "hub"), ("h", None)]) == {"hub": (2.0, 200), None: (2.0, 105)}
