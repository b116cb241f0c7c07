"""Derived tables kept by date, of which only the dates whose inputs changed are rebuilt.

Each input date has a state: the number of its rows and two sums of hashes
over all their columns. The publication log of the table keeps the state that
each written date was built from. A refresh compares both, rebuilds the dates
that differ, and leaves all others untouched, so a late row costs one date. A
run that stopped has published some groups of dates and goes on with the rest.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from headroom import params as P
from headroom.sources.sinks import published, write_version


def _between(date: Column, first, last) -> Column:
    low = F.lit(True) if first is None else date >= F.lit(P.as_date(first))
    return low if last is None else low & (date <= F.lit(P.as_date(last)))


def date_states(sources: list[tuple[DataFrame, str]]) -> DataFrame:
    """``day`` and ``state`` of each date that a source has, over the rows of all sources."""
    hashed = []
    for number, (rows, date) in enumerate(sources):
        one = F.xxhash64(F.lit(number), *rows.columns)
        other = F.xxhash64(*rows.columns, F.lit(number))
        hashed.append(rows.select(F.col(date).alias("day"), one.alias("one"), other.alias("other")))
    totals = [F.sum(F.col(c).cast("decimal(20,0)")).cast("string") for c in ("one", "other")]
    states = reduce(DataFrame.unionByName, hashed).groupBy("day").agg(
        F.concat_ws(" ", F.count(F.lit(1)).cast("string"), *totals).alias("state")
    )
    return states.where("day is not null")


def refresh_dates(
    path: str,
    sources: list[tuple[DataFrame, str]],
    build: Callable[..., DataFrame],
    date: str,
    first=None,
    last=None,
    redo: bool = False,
    days_per_write: int = 100,
) -> DataFrame:
    """Bring the table at ``path`` up to date for ``[first, last]`` and return these dates.

    ``sources`` are the inputs with their date columns; ``build`` makes the
    table's rows, with their ``date``, from the inputs cut down to some dates.
    With ``redo`` every date is rebuilt. Dates that no input has any more are
    not returned; rows without a date take no part.
    """
    spark = sources[0][0].sparkSession
    sources = [(rows.where(_between(F.col(name), first, last)), name) for rows, name in sources]
    schema = build(*[rows for rows, _ in sources]).schema
    # One short row for each day.
    states = {r.day: r.state for r in date_states(sources).collect()}
    newest = {} if redo else _newest(spark, path)
    todo = sorted(day for day, state in states.items() if newest.get(str(day), (None, None))[1] != state)
    for start in range(0, len(todo), days_per_write):
        days = todo[start : start + days_per_write]
        rows = build(*[rows.where(F.col(name).isin(days)) for rows, name in sources])
        write_version(rows, path, partition_by=date, days={str(day): states[day] for day in days})
    newest = _newest(spark, path) if todo else newest
    current = [(day, newest[str(day)][0]) for day in states]
    if not current:
        return spark.createDataFrame([], schema)
    version = StructField("version", StringType())
    rows = spark.read.schema(StructType([*schema.fields, version])).parquet(path)
    wanted = F.broadcast(spark.createDataFrame(current, f"{date} date, version string"))
    return rows.where(F.col("version").isin(sorted({v for _, v in current}))).join(wanted, [date, "version"], "left_semi").select(*schema.names)


def _newest(spark, path: str) -> dict[str, tuple[str, str]]:
    """The newest version of each written date and the state it was built from."""
    log = published(spark, path)
    if log is None:
        return {}
    days = log.select("token", F.explode(F.from_json("info", "days map<string,string>")["days"]).alias("day", "state"))
    return {r.day: (r.newest.token, r.newest.state) for r in days.groupBy("day").agg(F.max(F.struct("token", "state")).alias("newest")).collect()}
