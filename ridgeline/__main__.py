"""Run one job from the command line, for ``spark-submit`` or a scheduler.

    python -m ridgeline <job> <data_dir> <output_dir>
    spark-submit --py-files ridgeline.zip ridgeline/__main__.py <job> <data_dir> <output_dir>

The result is written as Parquet to ``<output_dir>/result`` (jobs that deliver their own files also
write them below ``<output_dir>``).  ``python -m ridgeline --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ridgeline.plans import catalog, city, clicklog, files, indexes, journeys, models, sessions, text, vehicles
from ridgeline.streaming import jobs as streams

MODULES = (files, catalog, journeys, clicklog, sessions, city, vehicles, text, indexes, models, streams)


def available_jobs() -> dict:
    """Public ``(spark, data_dir, ...)`` job functions of the plan and streaming modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith(("_", "run_", "load_")) and params[:2] == [
                    "spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ridgeline", description="Run one ridgeline job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.data_dir or not args.output_dir:
        parser.error("give a known job, a data folder and an output folder")
    spark = SparkSession.builder.appName(f"ridgeline-{args.job}").getOrCreate()
    fn = registry[args.job]
    if "output_dir" in inspect.signature(fn).parameters:
        result = fn(spark, args.data_dir, output_dir=f"{args.output_dir}/delivered")
    else:
        result = fn(spark, args.data_dir)
    result.write.mode("errorifexists").parquet(f"{args.output_dir}/result")
    return 0


if __name__ == "__main__":
    sys.exit(main())
