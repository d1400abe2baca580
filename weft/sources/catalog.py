"""Catalog tables and parameterised SQL.

Tables are Spark managed or data-source tables; nothing here needs a Hive session.
Table and database names are identifiers chosen by the caller, and values always
travel as bound parameters, never as text spliced into a statement.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_IDENT = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def _ident(name: str) -> str:
    if not _IDENT.fullmatch(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return f"`{name}`"


def sql_over(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run ``query`` with ``{name}`` placeholders bound to DataFrames."""
    return spark.sql(query, **tables)


def query_with_params(spark: SparkSession, query: str, args: Mapping[str, Any],
                      **tables: DataFrame) -> DataFrame:
    """Run ``query`` with ``:name`` markers bound to ``args`` (values are never pasted
    into the text) and ``{name}`` placeholders bound to DataFrames."""
    return spark.sql(query, args=dict(args), **tables)


def create_database(spark: SparkSession, location: str, name: str | None = None) -> str:
    """Create a database stored under ``location``; returns its name."""
    db = name or f"weft_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(db)} LOCATION '{location}'")
    return db


def create_table(spark: SparkSession, db: str, name: str, schema: str, fmt: str = "parquet",
                 options: Mapping[str, str] | None = None) -> str:
    """Drop ``db.name`` if present and create it empty with ``schema`` (a DDL column list)."""
    full = f"{_ident(db)}.{_ident(name)}"
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE {full} ({schema}) USING {fmt}{opts}")
    return f"{db}.{name}"


def load_table(df: DataFrame, db: str, name: str) -> None:
    """Append ``df`` to an existing table, matching columns by position."""
    df.write.insertInto(f"{db}.{name}")


def load_delimited(spark: SparkSession, path: str, db: str, name: str, sep: str = "\t") -> None:
    """Append a delimited text file to an existing table using the table's schema."""
    schema = spark.table(f"{db}.{name}").schema
    spark.read.schema(schema).option("sep", sep).csv(path).write.insertInto(f"{db}.{name}")


def save_table(spark: SparkSession, df: DataFrame, db: str, name: str) -> DataFrame:
    """Replace the managed table ``db.name`` with ``df`` and return it read back."""
    full = f"{db}.{name}"
    df.write.mode("overwrite").saveAsTable(full)
    return spark.table(full)
