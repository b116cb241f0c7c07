"""The command-line runner lists the jobs and writes a job's result."""

import pyarrow.parquet as pq

from headroom.__main__ import available, main
from headroom.sources.sinks import current_folder, published, read_table


def test_lists_every_job():
    names = available()
    assert "upgrade_forecast" in names and "hourly_usage_stream" in names and len(names) == 81


def test_runs_a_job(spark, data_root, scratch):
    main(["capacity_snapshot", "--data", f"{data_root}/sf0.001", "--out", f"{scratch}/snap"])
    main(["capacity_snapshot", "--data", f"{data_root}/sf0.001", "--out", f"{scratch}/snap"])
    folder = current_folder(spark, f"{scratch}/snap")
    assert pq.read_table(folder).num_rows == read_table(spark, f"{scratch}/snap").count() > 0
    assert published(spark, f"{scratch}/snap").count() == 2
