"""Run one job from the command line.

    python -m farebox <job> <data_dir> [--out PATH] [--show N]

``<job>`` is a job name of ``farebox.jobs`` (e.g. ``monthly_zone_revenue``,
``refresh_payment_report``, ``session_trip_counts``); ``--out`` writes the
result as Parquet, otherwise ``--show`` rows are printed.  The session's
``spark.checkpoint.dir`` must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import sys
import warnings

from pyspark.sql import SparkSession

from farebox.jobs import analytics, checks, interval, storage, streaming, warehouse

MODULES = (warehouse, interval, analytics, checks, storage, streaming)


def find_job(name: str):
    for module in MODULES:
        for candidate in (name, f"{name}_job"):
            fn = getattr(module, candidate, None)
            if callable(fn) and not candidate.startswith("_"):
                return fn
    return None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="farebox", description="Run one farebox job.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}")
    spark = SparkSession.builder.appName(f"farebox-{args.job}").getOrCreate()
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always", warehouse.DataTestsFailed)
        result = job(spark, args.data_dir)
    failures = [str(w.message) for w in caught if issubclass(w.category, warehouse.DataTestsFailed)]
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    for text in failures:
        print(text, file=sys.stderr)
    return int(bool(failures))


if __name__ == "__main__":
    sys.exit(main())
