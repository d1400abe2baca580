"""Named tables stored as ``<folder>/<name>.parquet``.

Reads go through ``spark.read.parquet`` so that Catalyst prunes columns and pushes
filters into the scan; callers select only the columns a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan a named Parquet table (lazy; nothing is read until an action)."""
    return spark.read.parquet(table_path(folder, name))


def table_glob(folder: str, name: str) -> str:
    """A glob naming just this table's file(s), usable as a file-stream source path.

    The streaming file source watches a directory or glob, never a single file, so
    the dot is written as a one-character class.
    """
    return f"{folder.rstrip('/')}/{name}[.]parquet"
