"""Run one job from the command line and save or show its result.

    python -m custometry rfm_segmentation /data/retail --output /data/out/rfm
    python -m custometry segment_summary /data/retail --show 20

Jobs are the functions of the ``plans`` and ``streaming`` modules that take
(spark, data_dir). The session comes from ``SparkSession.builder`` (so
spark-submit settings apply); ``--local N`` starts a local one instead.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

JOB_MODULES = [
    "custometry.plans.rfm_jobs",
    "custometry.plans.cltv_jobs",
    "custometry.plans.model_jobs",
    "custometry.plans.profile_jobs",
    "custometry.plans.report_jobs",
    "custometry.plans.cluster_jobs",
    "custometry.plans.basket_jobs",
    "custometry.plans.history_jobs",
    "custometry.plans.ingest_jobs",
    "custometry.streaming.jobs",
]


def available_jobs() -> dict:
    jobs = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == name and not fname.startswith("_") and params[:2] == ["spark", "data_dir"]:
                jobs[fname] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m custometry", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result here as Parquet (a new folder)")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    parser.add_argument("--local", type=int, default=0, help="start a local session with N cores")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; try 'list'")
    if args.local:
        from custometry.session import local_session
        spark = local_session(cores=args.local, shuffle_partitions=args.local * 2)
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        from custometry.sources.sinks import write_table
        write_table(result, args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
