"""Results stay exact when one host carries a third of all usage rows."""

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import diff
from headroom import jobs
from headroom.plans import sql as reference_sql

TABLES = ["modem_usage", "channel_util", "segment_topology", "site_map", "subscriber_forecast"]
HOT = "cmts100000.metro"


@pytest.fixture(scope="module")
def skewed(spark, data_root, tmp_path_factory):
    small = f"{data_root}/sf0.001"
    out = str(tmp_path_factory.mktemp("hot"))
    usage = spark.read.parquet(f"{small}/modem_usage.parquet")
    # Every third row is moved to one host, keeping its interface, so that host holds a third of the rows.
    moved = usage.withColumn(
        "cmts_host_name",
        F.when(F.abs(F.xxhash64(*usage.columns)) % 3 == 0, F.lit(HOT)).otherwise(F.col("cmts_host_name")),
    )
    moved.write.parquet(f"{out}/modem_usage.parquet")
    for t in TABLES[1:]:
        spark.read.parquet(f"{small}/{t}.parquet").write.parquet(f"{out}/{t}.parquet")
    return out


@pytest.mark.parametrize("name", ["weekly_usage_peaks", "tv_throughput_p95", "hub_growth_rates", "modem_mean_down", "domain_baseline"])
def test_hot_host_matches_sql(spark, skewed, name):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{skewed}/{t}.parquet/*.parquet')")
    share = con.sql(f"SELECT avg(CASE WHEN cmts_host_name = '{HOT}' THEN 1 ELSE 0 END) FROM modem_usage").fetchall()[0][0]
    assert share > 0.3
    problem = diff(getattr(jobs, name)(spark, skewed), con, reference_sql.load(name))
    assert not problem, problem
