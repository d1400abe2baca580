"""Run one job from the command line and save its result.

    python -m weft weft.plans.weblog:page_views_job --tables /data/tables --out /data/out/page_views

The job is any function ``(spark, folder) -> DataFrame``; its result is written as
Parquet (or ``--format json|csv``) to ``--out``, which must not exist yet.  Without
``--master`` the session is whatever ``spark-submit`` provides.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from weft.session import SCALE_SETTINGS


def load_job(path: str):
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


def run_job(spark: SparkSession, job: str, tables: str, out: str, fmt: str = "parquet") -> None:
    """Run ``job`` over ``tables`` and save its result to ``out`` (must not exist)."""
    load_job(job)(spark, tables).write.mode("error").format(fmt).save(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m weft", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function taking (spark, folder)")
    parser.add_argument("--tables", required=True, help="folder holding <name>.parquet tables")
    parser.add_argument("--out", required=True, help="result folder (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None, help="e.g. local[8]; omit under spark-submit")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"weft {args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    run_job(builder.getOrCreate(), args.job, args.tables, args.out, args.format)


if __name__ == "__main__":
    main()
