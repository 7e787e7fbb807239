"""Run a named job over a table folder: ``python -m nutrilake JOB FOLDER [--out PATH]``."""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from nutrilake.plans import followup, insights, jobs, profiles, segments, studies, uploads
from nutrilake.streaming import meals, uploads as upload_streams

MODULES = (jobs, uploads, followup, profiles, insights, segments, studies, meals, upload_streams)


def available() -> dict:
    """Public job functions of the plan and stream modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_") and not name.endswith("_stream")
                    and params[:2] == ["spark", "folder"] and sig.return_annotation in ("DataFrame", DataFrame)):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="nutrilake", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result to this new folder as Parquet (default: show it)")
    parser.add_argument("--week-start", help="week for jobs that take one (yyyy-MM-dd)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = available()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    fn = registry[args.job]
    spark = SparkSession.builder.appName(f"nutrilake-{args.job}").getOrCreate()
    kwargs = {"week_start": args.week_start} if args.week_start and "week_start" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.folder, **kwargs)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
