"""Writers for stage tables: append-only versions and a publication log.

A table at ``path`` is a set of version folders ``<path>/version=<token>``
and a log ``<path>/_versions`` of the versions that finished. Replacing a
table writes a new version folder and then appends its record to the log;
readers take the newest published version. A run stopped half-way leaves an
unpublished folder that no reader sees, and a rerun publishes a fresh one,
so rows are never appended twice and nothing is ever deleted: the library
removes no files at all. Old versions stay until a retention policy of the
user's choosing removes them.

Output folders live under a shared location: the caller's folder, or the
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt
import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "_versions"


def shared_root(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's ``spark.checkpoint.dir``, the same in every application.

    The checkpoint folder is the shared location every executor can reach.
    Only a local master without the setting gets a temporary folder, one per
    application; a cluster without it is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError(
            "no output folder given and spark.checkpoint.dir is unset; "
            "pass an output folder or set spark.checkpoint.dir to a shared location"
        )
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts if p])


def new_token() -> str:
    """A version token that sorts by creation time and never repeats."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _missing(exc: Exception) -> bool:
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet files at ``path``, or ``None`` when nothing has been written there."""
    try:
        reader = spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except Exception as exc:
        if _missing(exc):
            return None
        raise


def append_record(spark: SparkSession, path: str, record: dict) -> None:
    """Append one JSON record to the log folder at ``path`` (a new file; nothing is rewritten)."""
    spark.createDataFrame([(json.dumps(record, sort_keys=True, default=str),)], "value string").coalesce(1).write.mode(
        "append"
    ).text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame | None:
    """The JSON records appended at ``path`` as rows of their top-level fields, or ``None``."""
    try:
        return spark.read.json(path)
    except Exception as exc:
        if _missing(exc):
            return None
        raise


def publish(spark: SparkSession, path: str, folder: str, token: str, **info) -> None:
    """Make ``folder`` the current version of the table at ``path``."""
    append_record(spark, f"{path}/{LOG}", {"token": token, "folder": folder, "info": json.dumps(info, sort_keys=True, default=str)})


def published(spark: SparkSession, path: str) -> DataFrame | None:
    """The publication log of the table at ``path``: token, folder and info of each finished version."""
    log = read_records(spark, f"{path}/{LOG}")
    return None if log is None else log.select("token", "folder", "info")


def current_folder(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest published version of the table at ``path``."""
    log = published(spark, path)
    if log is None:
        return None
    row = log.orderBy(F.col("token").desc()).select("folder").first()
    return None if row is None else row.folder


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of the table at ``path``, or ``None`` before its first publication."""
    folder = current_folder(spark, path)
    return None if folder is None else spark.read.parquet(folder)


def write_version(df: DataFrame, path: str, partition_by=None, **info) -> str:
    """Write ``df`` as a new version of the table at ``path``, publish it and return its folder."""
    spark = df.sparkSession
    token = new_token()
    folder = f"{path.rstrip('/')}/version={token}"
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.save(folder)
    publish(spark, path.rstrip("/"), folder, token, **info)
    return folder


def replace_table(df: DataFrame, path: str, partition_by=None, name: str | None = None, **info) -> DataFrame:
    """Replace the table at ``path`` in full with ``df`` and return the new version read back.

    The rows go to a new version folder, which is published only once it is
    complete. With ``name`` the table is also registered as a temporary view.
    """
    out = df.sparkSession.read.parquet(write_version(df, path, partition_by, **info))
    if name:
        out.createOrReplaceTempView(name)
    return out


def working_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and read back from a new folder in the shared location."""
    spark = df.sparkSession
    folder = shared_root(spark, "headroom", "_work", new_token(), name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def append_rows(df: DataFrame, path: str, partition_by) -> None:
    """Append ``df`` to the partitioned folder at ``path`` (new files only)."""
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    df.write.mode("append").partitionBy(*cols).format("parquet").save(path)
