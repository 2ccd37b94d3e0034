"""Command line: run the load, a monthly release, a region refresh or any job.

    python -m rttflow load --input DIR --warehouse DIR [--csv] [--allow-violations]
    python -m rttflow release --input DIR --warehouse DIR [--allow-violations]
    python -m rttflow refresh-regions --input DIR --warehouse DIR
    python -m rttflow run JOB --input DIR [--output DIR] [--show N]
    python -m rttflow list

``load`` reads the extract tables in ``--input``, or with ``--csv`` the raw
``*.csv`` files there. It stops before publishing if rows break a constraint,
unless ``--allow-violations`` is given. ``release`` also loads, then checks the
warehouse and publishes all reports or none; it fails if a check does. ``run`` writes the job's result as Parquet to ``--output`` when given, else
prints the first ``--show`` rows. The Spark session comes from the usual
``spark-submit`` settings; set ``spark.checkpoint.dir`` to shared storage.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import SparkSession


def job_names() -> list[str]:
    from rttflow import jobs

    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and not name.startswith("_")
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rttflow", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p_load = sub.add_parser("load", help="load unloaded months into the warehouse")
    p_load.add_argument("--input", required=True)
    p_load.add_argument("--warehouse", required=True)
    p_load.add_argument("--csv", action="store_true", help="the input folder holds raw CSV files")
    p_load.add_argument("--allow-violations", action="store_true", help="publish rows that break a constraint")
    p_release = sub.add_parser("release", help="load, check the warehouse and publish all reports together")
    p_release.add_argument("--input", required=True)
    p_release.add_argument("--warehouse", required=True)
    p_release.add_argument("--allow-violations", action="store_true", help="load rows that break a constraint")
    p_geo = sub.add_parser("refresh-regions", help="replace the region tables from the lookup")
    p_geo.add_argument("--input", required=True)
    p_geo.add_argument("--warehouse", required=True)
    p_run = sub.add_parser("run", help="run one job")
    p_run.add_argument("job", choices=job_names())
    p_run.add_argument("--input", required=True)
    p_run.add_argument("--output")
    p_run.add_argument("--show", type=int, default=20)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    spark = SparkSession.builder.appName(f"rttflow-{args.command}").config("spark.ui.enabled", "false").getOrCreate()
    if args.command == "load":
        from rttflow.sources.extract import read_extract, store_csv
        from rttflow.warehouse.load import load
        from rttflow.warehouse.store import new_work_folder

        if args.csv:
            extract = store_csv(spark, [f"{args.input}/*.csv"], new_work_folder(spark, "csv"))
        else:
            extract = read_extract(spark, args.input)
        print(json.dumps(load(spark, extract, args.warehouse, allow_violations=args.allow_violations)))
    elif args.command == "release":
        from rttflow.sources.extract import read_extract, read_geo_lookup
        from rttflow.warehouse.release import release_month

        extract, geo = read_extract(spark, args.input), read_geo_lookup(spark, args.input)
        checks = release_month(spark, extract, geo, args.warehouse, allow_violations=args.allow_violations)
        checks.show(truncate=False)
        return 0 if checks.first()["published"] else 1
    elif args.command == "refresh-regions":
        from rttflow.sources.extract import read_geo_lookup
        from rttflow.warehouse.load import refresh_regions

        refresh_regions(spark, read_geo_lookup(spark, args.input), args.warehouse).show()
    else:
        from rttflow import jobs

        df = getattr(jobs, args.job)(spark, args.input)
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
