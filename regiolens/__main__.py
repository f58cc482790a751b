"""Run one job from the command line and write its result.

    python -m regiolens department_profile /data/registers /data/out/department_profile
    python -m regiolens top_email_provider /data/registers /data/out/top.csv --format csv

The input folder holds the raw register tables as ``{table}.parquet``; the
output is overwritten.  ``--list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from regiolens import jobs


def available_jobs() -> dict[str, object]:
    """Job name -> function for every public (spark, folder) job."""
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> int:
    table = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m regiolens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder of raw register tables")
    parser.add_argument("output", nargs="?", help="output path")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in table or not args.folder or not args.output:
        parser.error("give a known job, an input folder and an output path (see --list)")

    from pyspark.sql import SparkSession

    from regiolens.session import apply_recommended_conf
    from regiolens.sources.csv import write_csv

    spark = apply_recommended_conf(SparkSession.builder.appName(f"regiolens-{args.job}").getOrCreate())
    df = table[args.job](spark, args.folder)
    if args.format == "csv":
        write_csv(df, args.output)
    else:
        df.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
