"""Run one job from the command line.

    python -m calora energy_saving /data/tables --as-of 2024-02-10 --out /data/out/energy_saving
    python -m calora energy_saving_refresh /data/tables --store-path /data/kpi/building \\
        --export-path /data/kpi/export --as-of 2024-02-10

Keyword options are passed to the job function in ``calora.jobs`` (dashes become
underscores). With ``--out`` the result is written as Parquet; otherwise the
first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from calora import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and name != "table_path"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m calora", description="Run one indicator job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding telemetry.parquet, building_params.parquet, ...")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when --out is not given")
    args, extra = parser.parse_known_args(argv)
    options = {}
    it = iter(extra)
    for flag in it:
        if not flag.startswith("--"):
            parser.error(f"unexpected argument {flag}")
        options[flag[2:].replace("-", "_")] = next(it)
    fn = getattr(jobs, args.job)
    spark = SparkSession.builder.appName(f"calora-{args.job}").getOrCreate()
    first = list(inspect.signature(fn).parameters)[1]
    df = fn(spark, **{first: args.tables}, **options)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
