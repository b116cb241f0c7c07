"""Batch jobs that write stage tables: the nightly forecast run and the capacity backfill.

Both are restartable and never delete anything (see ``headroom.sources.sinks``).
The nightly run writes each stage table as a new published version, in
dependency order, and appends a completion record per stage. A run that
stopped is taken up at its first unfinished stage as long as the input files
are the same; after a finished run, or with other inputs, everything is
computed anew. Each later stage reads the table written before it, which cuts
lineage between stages.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom import __version__
from headroom import params as P
from headroom.plans.capacity import capacity_history
from headroom.plans.chain import STAGES, WORKING, ForecastChain
from headroom.plans.dated import refresh_dates
from headroom.sources.sinks import append_record, read_records, write_version
from headroom.sources.tables import SCHEMAS, Inputs, table_path


def stage_path(out_root: str, stage: str) -> str:
    """Table folder of a stage; the wide series shared by later stages is a working table."""
    root = out_root.rstrip("/")
    return f"{root}/_work/{stage}" if stage in WORKING else f"{root}/{stage}"


def input_state(spark: SparkSession, data_dir: str | None) -> str:
    """A digest of the names, sizes and times of all input files."""
    parts = []
    for name in sorted(SCHEMAS):
        if data_dir is None:
            parts.append(sorted(spark.table(name).inputFiles()))
            continue
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, name))
        state = F.xxhash64("path", "modificationTime", "length") % 1_000_000_007
        parts.append([name, *files.agg(F.count(F.lit(1)), F.sum(state)).first()])
    return hashlib.sha256(json.dumps(parts).encode()).hexdigest()


def nightly_capacity_run(spark: SparkSession, data_dir: str | None, out_root: str, as_of=P.DEFAULT_AS_OF, rate: str = "hub") -> DataFrame:
    """Run the whole chain from the raw inputs to the upgrade plan, writing every stage table.

    Tables land in ``<out_root>/<stage>`` (read the current version with
    ``headroom.sources.sinks.read_table``); returns the upgrade plan.
    """
    chain = ForecastChain(Inputs(spark, data_dir), as_of, rate, rollup=f"{out_root.rstrip('/')}/_work/hourly_usage")
    state = input_state(spark, data_dir)
    run = json.dumps({"inputs": state, "as_of": chain.as_of.isoformat(), "rate": rate, "version": __version__}, sort_keys=True)
    done_log = f"{out_root.rstrip('/')}/_done"
    done: dict[str, str] = {}
    records = read_records(spark, done_log)
    if records is not None:
        # A handful of small records per run: which stage finished, in which folder.
        for r in records.orderBy("token").select("run", "stage", "folder").collect():
            if r.run != run or r.stage == STAGES[-1]:
                done = {}
            else:
                done[r.stage] = r.folder
    for stage in STAGES:
        if stage in done:
            chain.set(stage, spark.read.parquet(done[stage]))
            continue
        folder = write_version(chain.build(stage), stage_path(out_root, stage), stage=stage, run=run)
        chain.set(stage, spark.read.parquet(folder))
        append_record(spark, done_log, {"run": run, "stage": stage, "folder": folder, "token": folder.rsplit("=", 1)[1]})
    return chain["upgrade_forecast"]


def capacity_history_backfill(
    spark: SparkSession, data_dir: str | None, out_path: str, first=None, last=None, redo: bool = False, days_per_write: int = 7
) -> DataFrame:
    """Write the capacity snapshot of every day in ``[first, last]``, one partition per snapshot date.

    Days are written and published in groups of ``days_per_write``, so a
    restart redoes one group at most. Only days that are missing, or whose
    inputs have changed since they were written, are computed, unless ``redo``
    is set. Returns the days of the range; none if no day has capacity rows.
    """
    inputs = Inputs(spark, data_dir)
    sources = [(inputs.channel_util, "date_key"), (inputs.topology, "received_date")]
    return refresh_dates(out_path, sources, capacity_history, "snapshot_date", first, last, redo, days_per_write)
