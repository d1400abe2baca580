"""Tables laid out for looking up single keys.

Rows are dealt over a fixed number of folders by a hash of the key and sorted within
them.  A lookup opens one folder, and the key ranges in the Parquet files skip what
lies beside it there.  A key with very many rows is spread over several files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

FOLDERS = 64


def _folder(key: Column, folders: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(folders)).cast("int")


def write_lookup(table: DataFrame, path: str, key: str, then: str, folders: int = FOLDERS) -> None:
    """Write ``table`` for lookups by ``key``; rows of a key are ordered by ``then``."""
    placed = table.withColumn("folder", _folder(F.col(key), folders))
    placed.repartitionByRange("folder", key, then).sortWithinPartitions("folder", key, then).write.partitionBy("folder").parquet(path)


def read_lookup(spark: SparkSession, path: str, schema: StructType, key: str, value=None, folders: int = FOLDERS) -> DataFrame:
    """The table at ``path``, or its rows of one ``key``; ``schema`` is that of the written table."""
    table = spark.read.schema(StructType([*schema.fields, StructField("folder", IntegerType())])).parquet(path)
    if value is not None:
        table = table.where((F.col("folder") == _folder(F.lit(value), folders)) & (F.col(key) == F.lit(value)))
    return table.drop("folder")
