"""Run one job and write its result.

    python -m quarry prices.ticker_summary /data/tables /data/out/ticker_summary [--format parquet]

The job is `<module>.<function>` under `quarry.plans`; it reads
`<data_dir>/<table>.parquet` and its result is written to the output folder,
which must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under quarry.plans, e.g. prices.ticker_summary")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="folder to write the result to (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"quarry.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"quarry {args.job}").getOrCreate()
    writer = job(spark, args.data_dir).write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)


if __name__ == "__main__":
    main()
