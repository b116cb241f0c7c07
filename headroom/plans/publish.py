"""Publishing the stage tables of a run in the session's catalog, for others to query by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.plans.chain import STAGES, WORKING, ForecastChain
from headroom.sources.sinks import new_token, replace_table, write_version


def publish_table(df: DataFrame, database: str, name: str, path: str) -> DataFrame:
    """Make ``df`` the catalog table ``database.name``, with its rows in a new version under ``path``.

    A table that has the same columns is pointed at the new version in one
    step of the catalog, so readers always find it, with the old rows or the
    new ones. Anything else of that name gives way in full. No data file is
    removed: earlier versions, and the files of a table that was managed by
    the catalog, stay where they are.
    """
    spark, table = df.sparkSession, f"`{database}`.`{name}`"
    folder = write_version(df, path)
    if spark.catalog.tableExists(table):
        kind = spark.catalog.getTable(table).tableType
        written = spark.read.parquet(folder)
        if kind == "EXTERNAL" and spark.table(table).dtypes == written.dtypes:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(table)
            return spark.table(table)
        if kind == "MANAGED":
            # Dropping a managed table removes the folder that it points to, so it first gets one of our own.
            own = f"{path}/_dropped-{new_token()}"
            written.limit(0).write.parquet(own)
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{own}'")
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {table}")
    spark.catalog.createTable(table, path=folder, source="parquet")
    return spark.table(table)


def publish_capacity_tables(chain: ForecastChain, database: str, out_dir: str) -> DataFrame:
    """Publish every stage of the run; returns ``table_name``, ``row_count`` and ``column_count`` of each."""
    manifest = []
    for name in STAGES:
        stage, path = chain.build(name), f"{out_dir}/{name}"
        if name in WORKING:
            chain.set(name, replace_table(stage, path))
            continue
        table = publish_table(stage, database, name, path)
        chain.set(name, table)
        rows = table.agg(F.count(F.lit(1)).alias("row_count"))
        manifest.append(rows.select(F.lit(name).alias("table_name"), "row_count", F.lit(len(table.columns)).alias("column_count")))
    return reduce(DataFrame.unionByName, manifest)
