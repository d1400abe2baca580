"""File sources and sinks: text, JSON lines, Parquet (partitioned, schema-merged)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Lines end at "\n" only, so a carriage return stays part of its line.
LINE_SEPARATOR = "\n"


def read_text(spark: SparkSession, path: str | Sequence[str], with_path: bool = False) -> DataFrame:
    """One row per line (``line``) of the text files under ``path``."""
    df = spark.read.option("lineSep", LINE_SEPARATOR).text(path).withColumnRenamed("value", "line")
    if with_path:
        df = df.withColumn("path", F.input_file_name())
    return df


def write_text(df: DataFrame, path: str, mode: str = "error", partition_by: Sequence[str] = ()) -> None:
    """Write a single string column as text lines."""
    writer = df.write.mode(mode).option("lineSep", LINE_SEPARATOR)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines; with no ``schema`` Spark infers one from the data."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


JSON_ROWS = 5_000_000  # in one file, as a compressed file is read by one task


def write_json(df: DataFrame, path: str, mode: str = "error") -> None:
    """JSON lines, compressed by gzip, as they repeat all member names and often whole values;
    the default mode fails when ``path`` already exists."""
    df.write.mode(mode).option("maxRecordsPerFile", JSON_ROWS).json(path, compression="gzip")


def parse_json_column(df: DataFrame, col: str, schema: StructType | str, keep: Sequence[str] = ()) -> DataFrame:
    """Expand JSON text already in a column into typed columns with a fixed schema;
    a missing member is NULL and a malformed line gives all NULLs."""
    return df.select(*keep, F.from_json(F.col(col), schema).alias("_j")).select(*keep, "_j.*")


def from_rows(spark: SparkSession, rows: Sequence[tuple], schema: StructType | str) -> DataFrame:
    """A small literal table (a lookup side); its size is known, so joins may broadcast it."""
    return spark.createDataFrame(list(rows), schema)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "error", partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet folder whose files differ in columns, uniting their schemas and
    discovering ``key=value`` partition folders."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def convert(spark: SparkSession, src: str, dst: str, columns: Sequence[str] | None = None,
            src_format: str = "json", dst_format: str = "parquet", mode: str = "append") -> None:
    """Generic load, project and save; with ``mode='append'`` a rerun adds the rows again."""
    df = spark.read.format(src_format).load(src)
    if columns:
        df = df.select(*columns)
    df.write.format(dst_format).mode(mode).save(dst)


def preview(df: DataFrame, n: int = 20) -> None:
    """Print the schema and the first ``n`` rows (an interactive aid, not a job step)."""
    df.printSchema()
    df.show(n, truncate=False)
