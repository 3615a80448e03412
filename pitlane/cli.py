"""Run one pitlane job and write its result as Parquet.

Usage (local or through ``spark-submit``)::

    python -m pitlane --list
    python -m pitlane race_results --source /data/raw --output /data/presentation/race_results
    spark-submit --py-files pitlane.zip pitlane/cli.py driver_standings \\
        --source s3a://lake/raw --output s3a://lake/presentation/driver_standings --mode overwrite

``--source`` is a folder with the raw datasets as ``{name}.parquet``. Jobs that
keep scratch tables write them under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pitlane.plans import (
    careers,
    dominance,
    estimates,
    explore,
    ingest,
    laps,
    models,
    networks,
    pits,
    qualifying,
    quality,
    race_phases,
    refresh,
    reports,
    seasons,
    standings,
    strengths,
)
from pitlane.session import build_session
from pitlane.streaming import laps as streams

_MODULES = (
    careers, dominance, estimates, explore, ingest, laps, models, networks, pits, qualifying, quality,
    race_phases, refresh, reports, seasons, standings, strengths, streams,
)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``*_job(spark, source_dir)`` of the library, by job name."""
    found = {}
    for module in _MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_") and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pitlane", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--source", help="folder holding the raw datasets")
    parser.add_argument("--output", help="where to write the result as Parquet")
    parser.add_argument(
        "--mode", default="errorifexists", choices=["errorifexists", "overwrite"],
        help="fail if the output exists (default) or replace it",
    )
    parser.add_argument("--processed-root", help="folder of the processed tables, for jobs that use one")
    parser.add_argument("--stream-root", help="folder of a streaming job's progress and results")
    parser.add_argument("--lake-root", help="folder that refresh_lake loads and publishes in")
    parser.add_argument("--replace", action="store_true", default=None, help="replace a published report")
    parser.add_argument("--label", help="source label that loads stamp on rows")
    parser.add_argument("--layout", help="layout of the raw data for loads: parquet or files (CSV and JSON)")
    parser.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(registry))
        return 0
    if args.job not in registry or not args.source or not args.output:
        parser.error("a known job, --source and --output are required")
    job = registry[args.job]
    options = {
        name: value
        for name in ("processed_root", "stream_root", "lake_root", "replace", "label", "layout")
        if (value := getattr(args, name)) is not None
    }
    if unknown := options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = build_session(app_name=f"pitlane-{args.job}", master=args.master)
    job(spark, args.source, **options).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
