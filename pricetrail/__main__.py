"""Run one job from the command line:

    python -m pricetrail daily_run /data/tables --out /data/out/report
    spark-submit --py-files pricetrail.zip pricetrail/__main__.py daily_run /data/tables

Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from pricetrail.plans import jobs


def job_names() -> list[str]:
    """Public jobs of ``pricetrail.plans.jobs`` taking (spark, data_dir)."""
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pricetrail", description="Run one pricetrail job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"pricetrail-{args.job}").getOrCreate()
    df = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
