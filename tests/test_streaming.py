"""Continuous jobs equal their batch counterparts after any arrival order, batch size and restarts."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from headroom import jobs
from headroom.streaming import usage_stream as US


def norm(df, digits=9):
    out = Counter()
    for r in df.collect():
        out[tuple(float(f"{v:.{digits}g}") if isinstance(v, float) else v for v in r)] += 1
    return out


def test_streams_match_batch_after_restarts(spark, data_root, scratch):
    small = f"{data_root}/sf0.001"
    usage = spark.read.parquet(f"{small}/modem_usage.parquet")
    inbox = f"{scratch}/in"
    os.makedirs(inbox)
    streams = US.UsageStreams(f"{scratch}/out")
    parts = usage.withColumn("k", (F.rand(11) * 3).cast("int"))
    for i in range(3):
        staged = f"{scratch}/stage{i}"
        parts.where(F.col("k") == i).drop("k").coalesce(1).write.parquet(staged)
        name = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
        os.rename(f"{staged}/{name}", f"{inbox}/part{i}.parquet")
        # Each arrival is processed by a fresh start of the queries from their checkpoints.
        streams.run_hourly(US.usage_source(spark, inbox)).awaitTermination()
        streams.run_split(US.usage_source(spark, inbox)).awaitTermination()
    # A restart with nothing new changes nothing.
    streams.run_hourly(US.usage_source(spark, inbox)).awaitTermination()
    assert norm(streams.hourly(spark)) == norm(jobs.hourly_md_usage(spark, small))
    assert norm(streams.daily(spark)) == norm(jobs.daily_md_peaks(spark, small))
    assert norm(streams.counts(spark)) == norm(jobs.usage_quarantine(spark, small, out_dir=f"{scratch}/q"))
    assert streams.clean_rows(spark).count() + streams.quarantined_rows(spark).count() == usage.count()


def test_streams_read_the_table_that_batch_jobs_read(spark, data_root, scratch):
    small = f"{data_root}/sf0.001"
    # The same rows once as a folder of part files, beside another table with a similar name.
    usage = spark.read.parquet(f"{small}/modem_usage.parquet")
    usage.repartition(3).write.parquet(f"{scratch}/parts/modem_usage.parquet")
    usage.write.parquet(f"{scratch}/parts/modem_usage_old.parquet")
    expected = norm(jobs.hourly_md_usage(spark, small))
    assert norm(US.hourly_usage_stream(spark, small, f"{scratch}/a")) == expected
    assert norm(US.hourly_usage_stream(spark, f"{scratch}/parts", f"{scratch}/b")) == expected
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        US.hourly_usage_stream(spark, f"{scratch}/missing", f"{scratch}/c")


def test_hours_are_utc_in_every_session(spark, data_root):
    small = f"{data_root}/sf0.001"
    queries = [jobs.hourly_md_usage, jobs.busy_hour_profile, jobs.late_usage_rows]
    in_utc = [norm(q(spark, small)) for q in queries]
    spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
    try:
        assert [norm(q(spark, small)) for q in queries] == in_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
