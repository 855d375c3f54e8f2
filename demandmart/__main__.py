"""Run one job over a folder of landed tables and store its result as Parquet.

    python -m demandmart JOB DATA_DIR OUTPUT [--master local[8]] [--root FOLDER]
    python -m demandmart --list
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from demandmart.plans.catalog import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="demandmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master; default: the environment's")
    parser.add_argument("--root", default=None, help="folder of the tables that a publishing job resumes and extends; default: a new one")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(catalog)))
        return
    if args.job not in catalog or not args.data_dir or not args.output:
        parser.error(f"give a job from --list, a data folder and an output folder (got {args.job!r})")
    builder = SparkSession.builder.appName(f"demandmart-{args.job}").config("spark.sql.session.timeZone", "UTC")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    job = catalog[args.job]
    if args.root and "root" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} publishes no tables and takes no --root")
    job(spark, args.data_dir, **({"root": args.root} if args.root else {})).write.mode("errorifexists").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
