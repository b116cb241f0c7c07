"""Jobs that write tables: full replacement, restart after a stop, partitions per day, split of usage."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from headroom import jobs
from headroom.plans import chain as chain_module
from headroom.plans import nightly
from headroom.plans.quality import USAGE_COLUMNS
from headroom.sources import sinks
from headroom.sources.sinks import current_folder, read_table
from headroom.sources.tables import SCHEMAS, Inputs


def _hashable(v):
    return tuple(_hashable(x) for x in v) if isinstance(v, (list, tuple)) else v


def rows(df):
    return Counter(tuple(_hashable(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_nightly_run_writes_every_stage(spark, small, scratch):
    out = jobs.nightly_capacity_run(spark, small, out_dir=scratch)
    assert rows(out) == rows(jobs.upgrade_forecast(spark, small))
    for stage in chain_module.STAGES:
        assert read_table(spark, nightly.stage_path(scratch, stage)) is not None, stage
    assert rows(read_table(spark, f"{scratch}/domain_baseline")) == rows(jobs.domain_baseline(spark, small))


def test_nightly_run_follows_changed_inputs(spark, small, scratch):
    inputs = f"{scratch}/inputs"
    for name in SCHEMAS:
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{inputs}/{name}.parquet")
    before = rows(jobs.nightly_capacity_run(spark, inputs, out_dir=f"{scratch}/out"))
    smaller = spark.read.parquet(f"{small}/channel_util.parquet").withColumn("capacity_bps", F.expr("capacity_bps div 20"))
    smaller.write.mode("overwrite").parquet(f"{inputs}/channel_util.parquet")
    after = rows(jobs.nightly_capacity_run(spark, inputs, out_dir=f"{scratch}/out"))
    assert after != before
    assert after == rows(jobs.upgrade_forecast(spark, inputs, out_dir=f"{scratch}/alone"))


def test_nightly_run_restarts_after_a_stop(spark, small, scratch, monkeypatch):
    once = f"{scratch}/once"
    twice = f"{scratch}/twice"
    nightly.nightly_capacity_run(spark, small, once)

    real = sinks.write_version
    calls = {"n": 0}

    def stop_after_five(df, path, *a, **k):
        calls["n"] += 1
        if calls["n"] > 5:
            raise RuntimeError("stopped")
        return real(df, path, *a, **k)

    monkeypatch.setattr(nightly, "write_version", stop_after_five)
    with pytest.raises(RuntimeError):
        nightly.nightly_capacity_run(spark, small, twice)
    monkeypatch.setattr(nightly, "write_version", real)
    nightly.nightly_capacity_run(spark, small, twice)
    for stage in chain_module.STAGES:
        a = read_table(spark, nightly.stage_path(once, stage))
        b = read_table(spark, nightly.stage_path(twice, stage))
        assert rows(a) == rows(b), stage
    # The stopped run's finished stages were reused, not written again.
    assert sinks.published(spark, f"{twice}/capacity_snapshot").count() == 1


def test_backfill_in_pieces_equals_one_pass(spark, small, scratch):
    whole = jobs.capacity_history_backfill(spark, small, out_dir=f"{scratch}/whole")
    first = jobs.capacity_history_backfill(spark, small, last="2026-03-09", out_dir=f"{scratch}/pieces")
    assert first.select("snapshot_date").distinct().count() >= 1
    pieces = jobs.capacity_history_backfill(spark, small, out_dir=f"{scratch}/pieces")
    assert rows(pieces) == rows(whole)
    # A second full run finds every day done and leaves the same table.
    again = jobs.capacity_history_backfill(spark, small, out_dir=f"{scratch}/pieces")
    assert rows(again) == rows(whole)


def test_quarantine_split_keeps_every_row_once(spark, small, scratch):
    counts = jobs.usage_quarantine(spark, small, out_dir=scratch)
    folder = current_folder(spark, scratch)
    split = spark.read.parquet(folder)
    usage = Inputs(spark, small).usage
    assert split.count() == usage.count()
    clean = spark.read.parquet(f"{folder}/reason=ok")
    assert clean.columns == USAGE_COLUMNS
    assert dict((r.reason, r.usage_rows) for r in counts.collect())["ok"] == clean.count()
    assert rows(split.select(*USAGE_COLUMNS)) == rows(usage.select(*USAGE_COLUMNS))
    # A second run publishes a new split; the current one still holds every row once.
    jobs.usage_quarantine(spark, small, out_dir=scratch)
    assert spark.read.parquet(current_folder(spark, scratch)).count() == usage.count()


def test_subscriber_plan_table_replaced(spark, small, scratch):
    a = jobs.load_subscriber_plan(spark, small, out_dir=scratch).collect()
    b = jobs.load_subscriber_plan(spark, small, out_dir=scratch).collect()
    assert a == b and len(a) == 12
    assert [r.forecast_date for r in a] == sorted(r.forecast_date for r in a)


def test_backfill_redo_and_empty_range(spark, small, scratch):
    assert jobs.capacity_history_backfill(spark, small, first="2000-01-01", last="2000-01-02", out_dir=f"{scratch}/none").count() == 0
    once = jobs.capacity_history_backfill(spark, small, out_dir=f"{scratch}/days")
    kept = rows(once)
    published = sinks.published(spark, f"{scratch}/days").count()
    assert rows(jobs.capacity_history_backfill(spark, small, out_dir=f"{scratch}/days", redo=True)) == kept
    assert sinks.published(spark, f"{scratch}/days").count() == 2 * published
