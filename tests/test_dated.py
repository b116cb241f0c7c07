"""Tables kept by date: only changed dates are rebuilt, and readers see the newest version of each."""

import datetime as dt

from compare import normalise, spark_rows
from pyspark.sql import functions as F

from headroom.plans import usage as U
from headroom.plans.dated import refresh_dates
from headroom.plans.publish import publish_table
from headroom.sources.sinks import published

USAGE = "cmts_host_name string, cmts_md_if_index long, cm_mac_addr string, state string, event_date_utc date, start_time_utc timestamp, down_bytes long, up_bytes long"


def usage(spark, rows):
    return spark.createDataFrame([("c.metro", 101, mac, "Valid", dt.date(2026, 3, d), dt.datetime(2026, 3, d, h), b, b // 2) for d, h, mac, b in rows], USAGE)


def written_days(spark, path):
    """The days of each published version, oldest first."""
    log = published(spark, path).orderBy("token")
    return [r.days for r in log.select(F.sort_array(F.map_keys(F.from_json("info", "days map<string,string>")["days"])).alias("days")).collect()]


def test_late_rows_change_only_their_own_day(spark, scratch):
    rows = [(d, h, f"m{m}", 1000 * d + m) for d in (10, 11, 12) for h in (1, 2) for m in range(5)]
    path = f"{scratch}/hourly"
    first = U.hourly_rollup(usage(spark, rows), path)
    assert normalise(spark_rows(first)) == normalise(spark_rows(U.hourly_md_usage(usage(spark, rows)).select(first.columns)))
    late = usage(spark, rows + [(11, 2, "m9", 5)])
    for _ in range(2):
        again = U.hourly_rollup(late, path)
        assert normalise(spark_rows(again)) == normalise(spark_rows(U.hourly_md_usage(late).select(again.columns)))
    assert written_days(spark, path) == [["2026-03-10", "2026-03-11", "2026-03-12"], ["2026-03-11"]]
    # A repeated row is a change too; a range leaves other days alone; a day without usage is gone.
    twice = usage(spark, rows + [(10, 1, "m0", 10000)] * 2)
    assert U.hourly_rollup(twice, path, "2026-03-10", "2026-03-10").count() == 2
    assert written_days(spark, path)[2:] == [["2026-03-10"]]
    assert U.hourly_rollup(usage(spark, [r for r in rows if r[0] != 12]), path).select("event_date_utc").distinct().count() == 2


def test_stopped_refresh_goes_on_and_empty_input_gives_no_rows(spark, scratch):
    rows = usage(spark, [(d, 1, "m", d) for d in range(1, 7)])
    calls = []

    def build(part):
        calls.append(part)
        if len(calls) == 4:
            raise RuntimeError("stopped")
        return part.groupBy("event_date_utc").count()

    refresh = lambda: refresh_dates(f"{scratch}/t", [(rows, "event_date_utc")], build, "event_date_utc", days_per_write=2)
    try:
        refresh()
    except RuntimeError:
        pass
    assert refresh().count() == 6
    assert [len(days) for days in written_days(spark, f"{scratch}/t")] == [2, 2, 2]
    assert U.hourly_rollup(usage(spark, []), f"{scratch}/none").count() == 0


def test_published_table_is_moved_in_one_step(spark, scratch, monkeypatch):
    spark.sql(f"CREATE DATABASE moved LOCATION '{scratch}/db'")
    publish_table(spark.range(3), "moved", "plan", f"{scratch}/plan")
    statements = []
    run = type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: statements.append(text) or run(self, text, *a, **k))
    assert publish_table(spark.range(5), "moved", "plan", f"{scratch}/plan").count() == 5
    assert len(statements) == 1 and "SET LOCATION" in statements[0]
    spark.range(9).write.saveAsTable("moved.taken")
    assert publish_table(spark.range(2).toDF("other"), "moved", "taken", f"{scratch}/taken").columns == ["other"]
    assert {t.name for t in spark.catalog.listTables("moved")} == {"plan", "taken"}
    # The files of the table that gave way are still there.
    assert spark.read.parquet(f"{scratch}/db/taken").count() == 9
