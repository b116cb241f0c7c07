"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files headroom.zip headroom/__main__.py upgrade_forecast --data /data/inputs --out /warehouse/upgrade_forecast
    python -m headroom nightly_capacity_run --data /data/inputs --out /warehouse/nightly --as-of 2026-03-15T06:00:00

Jobs that write their own tables (the nightly run, the backfill, the
quarantine split) write under ``--out``; every other job's result becomes a
new published version of the table at ``--out`` (read the current one with
``headroom.sources.sinks.read_table``). Nothing at ``--out`` is deleted.
"""

from __future__ import annotations

import argparse
import inspect

from headroom import jobs
from headroom.session import get_session
from headroom.sources.sinks import write_version

WRITES_ITSELF = {"nightly_capacity_run", "capacity_history_backfill", "usage_quarantine", "load_subscriber_plan"}


def available() -> list[str]:
    return sorted(
        n
        for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if not n.startswith("_") and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]
    )


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="headroom", description="Run a capacity-forecast job.")
    parser.add_argument("job", choices=available())
    parser.add_argument("--data", required=True, help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="where the result (or the job's tables) go")
    parser.add_argument("--as-of", help="run time, ISO format (default: the model's run time)")
    parser.add_argument("--master", help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)

    spark = get_session(app=f"headroom-{args.job}", master=args.master)
    fn = getattr(jobs, args.job)
    kwargs = {}
    params = inspect.signature(fn).parameters
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    if args.job in WRITES_ITSELF or "out_dir" in params:
        kwargs["out_dir"] = args.out
        fn(spark, args.data, **kwargs).count()
    else:
        write_version(fn(spark, args.data, **kwargs), args.out, job=args.job)


if __name__ == "__main__":
    main()
