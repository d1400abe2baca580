"""Relational databases over JDBC.

The caller supplies the URL and credentials (``user``, ``password`` and driver
options); nothing is hard-coded.  Reads can be split over ``num_partitions`` ranges
of a numeric column, and writes insert in batches, one transaction per partition.
Write errors propagate and fail the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, options: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Scan a database table; with a partition column the scan runs in parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, options: Mapping[str, str] | None = None,
               mode: str = "append", batch_size: int = 1000) -> None:
    """Insert ``df`` into ``table`` in batches of ``batch_size`` rows."""
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def batch_already_written(spark: SparkSession, url: str, table: str, batch_id: int,
                          options: Mapping[str, str] | None = None, column: str = "batch_id") -> bool:
    """Whether rows of ``batch_id`` are already in ``table`` (a replayed micro-batch).

    The check runs in the database as a ``COUNT`` over one batch id.
    """
    probe = read_jdbc(spark, url, f"(SELECT COUNT(*) AS n FROM {table} WHERE {column} = {int(batch_id)}) t",
                      options)
    return probe.agg(F.sum("n")).first()[0] > 0


def people_scores_via_jdbc(spark: SparkSession, people: DataFrame, scores: DataFrame, url: str,
                           options: Mapping[str, str], people_table: str = "people",
                           scores_table: str = "scores", target: str = "nameagescore") -> DataFrame:
    """Place people and score records in two database tables, read both back over
    JDBC, join them by name and append the joined rows to ``target``.

    Returns the joined rows as read from the database tables (lazy).
    """
    write_jdbc(people.select("name", "age"), url, people_table, options, mode="overwrite")
    write_jdbc(scores.select("name", "score"), url, scores_table, options, mode="overwrite")
    joined = (
        read_jdbc(spark, url, people_table, options)
        .join(read_jdbc(spark, url, scores_table, options), on="name", how="inner")
        .select("name", "age", "score")
    )
    write_jdbc(joined, url, target, options, mode="append")
    return read_jdbc(spark, url, target, options)
