"""Worked examples of the jobs that put the upgrade plan to work."""

import random

from headroom import jobs
from headroom.plans import planning as PL
from headroom.plans import upstream as UP
from headroom.plans.chain import STAGES, WORKING
from headroom.plans.publish import publish_table

PLAN = (
    "phub string, cbu string, eng_region string, cmts_name string, cmts_md_if_index long, topo_mac_domain long, "
    "mac_domain string, month int, util_prev_month double, t1 int, t34 int, adj double"
)


def test_crews_finish_the_queue_month_by_month(spark):
    rng = random.Random(4)
    rows = []
    for n in range(120):
        kind = rng.choice([(1, 0), (0, 1), (0, 0)])
        rows.append((f"H{n % 3}", "GTA", rng.choice([None, "E"]), f"cmts{n % 7}", n, n, "md01", rng.randint(1, 17), rng.choice([0.8, 0.9, 0.90000001]), *kind, 1.0))
    crews = [(f"H{h}", m, rng.randint(0, 4)) for h in range(2) for m in range(1, 18) if m != 5] + [("H0", 3, 2), ("H9", 1, 9)]
    most = {}
    for hub, month, count in crews:
        most[hub, month] = max(count, most.get((hub, month), 0))
    waiting, done = [r for r in rows if r[9] or r[10]], {}
    for month in range(1, 18):
        for hub in ("H0", "H1", "H2"):
            ready = [r for r in waiting if r[0] == hub and r[7] <= month and r[4] not in done]
            ready.sort(key=lambda r: (r[7], -round(r[8], 6), r[3], r[4]))
            done |= {r[4]: month for r in ready[: most.get((hub, month), 0)]}
    got = PL.crew_upgrade_schedule(spark.createDataFrame(rows, PLAN), spark.createDataFrame(crews, "phub string, month long, upgrades long")).collect()
    assert {r.cmts_md_if_index: r.done_month for r in got} == {r[4]: done.get(r[4]) for r in waiting}
    assert len(got) == len(waiting) and all(r.months_late == (r.done_month and r.done_month - r.due_month) for r in got)
    assert {r.kind for r in got} == {"T1", "T3/4"} and any(r.done_month is None for r in got if r.phub == "H2")


def test_changes_between_two_plans(spark):
    schema = "phub string, cbu string, eng_region string, cmts_name string, cmts_md_if_index long, topo_mac_domain long, first_month int, first_kind string"

    def plan(**firsts):
        return spark.createDataFrame([("H", None, None, name, 1, None, *first) for name, first in firsts.items()], schema)

    old = plan(a=(3, "T1"), b=(3, "T1"), c=(3, "T1"), d=(3, "T1"), e=(None, None), gone=(2, "T1"), idle=(None, None))
    new = plan(a=(3, "T1"), b=(2, "T1"), c=(4, "T3/4"), d=(3, "T3/4"), e=(9, "T1"), fresh=(1, "T3/4"))
    got = {r.cmts_name: (r.change, r.in_old, r.in_new) for r in PL.upgrade_plan_changes(old, new).collect()}
    assert got == {
        "b": ("earlier", True, True), "c": ("later", True, True), "d": ("kind", True, True), "e": ("added", True, True),
        "gone": ("removed", True, False), "fresh": ("added", False, True),
    }
    assert PL.upgrade_plan_changes(old, old).count() == 0


def test_a_kind_without_price_has_no_cost(spark):
    upgrades = spark.createDataFrame([("H", 1, 2, 0)], "phub string, month int, t1_count long, t34_count long")
    prices = spark.createDataFrame([("T1", 10.5), ("t3/4", 1.0)], "upgrade string, unit_cost double")
    row = PL.upgrade_cost_by_hub_month(upgrades, prices).first()
    assert (row.t1_cost, row.t34_cost, row.total_cost) == (21.0, None, None)


def test_upstream_upgrades_repeat_until_the_load_fits(spark):
    snapshot = spark.createDataFrame(
        [("cmts1", 101, "md01", 160.0, 100.0, 2), ("cmts1", 102, "md02", 80.0, 100.0, 1), ("cmts2", 101, "md01", 99.0, 100.0, 1)],
        "cmts_host_name string, cmts_md_if_index long, mac_domain string, current_us_util_mbps double, total_us_capacity_mbps double, segments long",
    )
    sites = spark.createDataFrame([("cmts1", "H"), ("cmts1", "H"), ("cmts2", None)], "cmts_name string, phub string")
    growth = spark.createDataFrame([("H", 0.0)], "phub string, up_grow_rate double")
    got = UP.upstream_upgrade_forecast(snapshot, sites, growth).where("month <= 3").orderBy("cmts_md_if_index", "month").collect()
    assert [(r.util_prev_month, r.t1, r.t34, r.adj) for r in got] == [(1.6, 1, 0, 0.5), (0.8, 1, 0, 0.25), (0.4, 0, 0, 0.25), (0.8, 0, 1, 0.5), (0.4, 0, 0, 0.5), (0.4, 0, 0, 0.5)]


def test_published_tables_replace_others_of_their_name_only(spark, scratch, data_root):
    spark.sql(f"CREATE DATABASE shared_plans LOCATION '{scratch}/db'")
    spark.range(3).write.saveAsTable("shared_plans.other")
    for rows in (spark.range(5).toDF("a"), spark.createDataFrame([], "b string, c int")):
        publish_table(rows, "shared_plans", "capacity_snapshot", f"{scratch}/one")
        assert spark.table("shared_plans.capacity_snapshot").schema == rows.schema or spark.table("shared_plans.capacity_snapshot").columns == rows.columns
        assert spark.table("shared_plans.capacity_snapshot").count() == rows.count()
    manifest = jobs.publish_capacity_tables(spark, f"{data_root}/sf0.001", database="shared_plans", out_dir=f"{scratch}/run").collect()
    names = {name for name in STAGES if name not in WORKING}
    assert {r.table_name for r in manifest} == names and len(manifest) == 11
    assert {t.name for t in spark.catalog.listTables("shared_plans")} == names | {"other"}
    assert all(spark.table(f"shared_plans.{r.table_name}").count() == r.row_count for r in manifest)
    assert spark.table("shared_plans.other").count() == 3
    spark.range(2).write.saveAsTable("shared_plans.taken")
    assert publish_table(spark.range(1), "shared_plans", "taken", f"{scratch}/two").count() == 1


def test_change_drivers_add_up_to_the_whole_change(spark):
    schema = "phub string, cbu string, eng_region string, cmts_name string, cmts_md_if_index long, topo_mac_domain long, mac_domain string, "
    schema += "capacity_mbps double, growth double, rhsi_mbps array<double>, iptv_mbps array<double>"

    def series(rows):
        return spark.createDataFrame([("H", None, None, "c", md, None, "md01", c, g, [r], [0.0, 0.0, v]) for md, c, g, r, v in rows], schema)

    old = series([(1, 100.0, 1.0, 50.0, 10.0), (2, 100.0, 1.0, 50.0, 10.0), (3, 100.0, None, 50.0, 10.0), (4, 1.0, 1.0, 1.0, 1.0)])
    new = series([(1, 200.0, 2.0, 60.0, 30.0), (2, 0.0, 1.0, 50.0, 10.0), (3, 100.0, 1.0, 50.0, 10.0), (5, 1.0, 1.0, 1.0, 1.0)])
    rows = {r.cmts_md_if_index: r for r in PL.forecast_change_drivers(old, new, month=2).collect()}
    assert set(rows) == {1, 2, 3}
    first = rows[1]
    assert tuple(round(first[c], 9) for c in ("old_util", "by_capacity", "by_internet", "by_growth", "by_tv", "new_util")) == (0.6, -0.3, 0.05, 0.9, 0.1, 1.35)
    assert rows[2].old_util == 0.6 and rows[2].new_util is None and rows[2].by_capacity is None
    assert rows[3].old_util is None and rows[3].by_growth is None and rows[3].by_tv == 0
