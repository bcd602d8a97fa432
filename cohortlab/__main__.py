"""Run one job by name and write its result.

    python -m cohortlab list
    python -m cohortlab JOB TABLES_FOLDER OUTPUT_PATH [--format parquet|csv] [--master local[*]]
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from cohortlab.plans import activity, cohorts, forecast, ingest, meals, profiles, risk, streams, wellness

MODULES = (cohorts, profiles, forecast, meals, wellness, activity, risk, ingest, streams)


def jobs() -> dict:
    """Every documented function of the job modules that takes (spark, root) and returns a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith(("_", "write_", "read_", "ingest_")):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            documented_job = fn.__doc__ and sig.return_annotation in ("DataFrame", DataFrame)
            if documented_job and params[:2] == ["spark", "root"] and all(
                p.default is not inspect.Parameter.empty for p in list(inspect.signature(fn).parameters.values())[2:]
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortlab", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables", nargs="?", help="folder holding the stored tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name}: {doc}")
        return 0
    if args.job not in registry or not args.tables or not args.output:
        parser.error("give a known job name, the tables folder and an output path")
    from cohortlab.session import build_session

    spark = build_session(master=args.master)
    df = registry[args.job](spark, args.tables)
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
