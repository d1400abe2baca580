"""Per-batch folders: the building block of replay-safe micro-batch jobs.

A job writes what it derives from micro-batch ``N`` to ``<path>/batch_id=N``,
replacing that folder.  A batch that is replayed after a failure therefore rewrites
its own output instead of adding to it.  Readers see the union of all batches with a
``batch_id`` column and merge it (sum, distinct union, latest version per key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

EMPTY_BATCH = -1


def init_log(spark: SparkSession, path: str, schema: StructType | str) -> None:
    """Create the log with an empty ``batch_id=-1`` part so it can be read (with its
    schema) before the first batch arrives.  A log that already exists is left as it
    is, so resuming a job never rewrites earlier output."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/batch_id={EMPTY_BATCH}")


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Replace ``<path>/batch_id=<batch_id>`` with ``df``."""
    df.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")


def read_log(spark: SparkSession, path: str, schema: StructType | str, before: int | None = None) -> DataFrame:
    """All batches of a log (``batch_id`` included); ``before`` keeps earlier batches
    only, pruning the later folders.  A log no batch has reached yet reads as empty."""
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    full = StructType(schema.fields + [StructField("batch_id", IntegerType())])
    try:
        log = spark.read.schema(full).option("basePath", path).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        # no batch has been written yet
        log = spark.createDataFrame([], full)
    if before is not None:
        log = log.filter(F.col("batch_id") < before)
    return log


def latest_per_key(log: DataFrame, keys: Sequence[str], version: str = "batch_id") -> DataFrame:
    """Rows of the newest version of each key (an append-only log read as a table)."""
    newest = F.max(version).over(Window.partitionBy(*keys))
    return log.withColumn("_newest", newest).filter(F.col(version) == F.col("_newest")).drop("_newest")


def sum_partials(log: DataFrame, keys: Sequence[str], counts: Sequence[str]) -> DataFrame:
    """Merge per-batch partial counts into totals per key."""
    return log.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])
