"""Command line: run the full load or any job on a folder of raw tables.

    spark-submit --py-files portolan.zip -m portolan load RAW_DIR OUT_DIR
    python -m portolan publish RAW_DIR PUBLISHED_DIR
    python -m portolan run climate.arrivals_by_climate RAW_DIR [--write OUT] [--show 20]

``RAW_DIR`` holds one ``<table>.parquet`` per raw table. ``load`` writes the five star tables under
``OUT_DIR`` and prints the non-empty check; ``publish`` shows a load to readers of ``PUBLISHED_DIR`` only if its
tables and their links pass all checks; ``run`` shows a job's result or writes it as Parquet.
The Spark session comes from the environment (spark-submit options or spark-defaults).
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

_MODULES = ("arrivals", "cleaning", "climate", "model", "places", "profiles", "warehouse", "star", "dictionary")


def _job(spec: str):
    module, _, name = spec.partition(".")
    if module not in _MODULES or not name:
        raise SystemExit(f"job must be <module>.<job> with module in {', '.join(_MODULES)}")
    fn = getattr(importlib.import_module(f"portolan.plans.{module}"), name, None)
    if fn is None or name.startswith("_"):
        raise SystemExit(f"no job {spec}")
    return fn


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="portolan", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="clean the raw tables and write the star schema")
    load.add_argument("raw_dir")
    load.add_argument("out_dir")
    publish = sub.add_parser("publish", help="load, check tables and links, and switch readers to the result if all pass")
    publish.add_argument("raw_dir")
    publish.add_argument("published_dir")
    run = sub.add_parser("run", help="run one job, e.g. climate.arrivals_by_climate")
    run.add_argument("job")
    run.add_argument("raw_dir")
    run.add_argument("--write", help="write the result as Parquet here instead of showing it")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("portolan").getOrCreate()
    if args.command == "load":
        from portolan.plans.warehouse import warehouse_full_load

        report = warehouse_full_load(spark, args.raw_dir, args.out_dir)
        report.show(truncate=False)
        return 0 if all(r["passed"] for r in report.collect()) else 1
    if args.command == "publish":
        from portolan.plans.publishing import RefusedLoad, publish_warehouse
        from portolan.sources.tables import read_all_raw

        try:
            publish_warehouse(spark, read_all_raw(spark, args.raw_dir), args.published_dir).show(truncate=False)
        except RefusedLoad as refused:
            refused.report.show(truncate=False)
            print(refused, file=sys.stderr)
            return 1
        return 0
    result = _job(args.job)(spark, args.raw_dir)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
