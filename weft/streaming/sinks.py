"""Result tables written batch by batch, replay-safe.

Each written row carries the ``batch_id`` that produced it.  A catalog table is
partitioned by ``batch_id`` and a replayed batch overwrites only its own partition;
a JDBC table gets only those rows of a replayed batch that it lacks.
Readers take, per key, the rows of the newest batch (an update log read as a table).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.sources import jdbc
from weft.sources.catalog import _ident
from weft.streaming.batches import latest_per_key


class CatalogTableSink:
    """A Spark catalog table ``db.name`` partitioned by ``batch_id``.

    With a ``location`` the files lie there, and a table made anew over them has their rows.
    """

    def __init__(self, spark: SparkSession, db: str, name: str, schema: str, location: str | None = None):
        self.spark = spark
        self.table = f"{db}.{name}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_ident(db)}.{_ident(name)} ({schema}, batch_id INT) "
            "USING parquet PARTITIONED BY (batch_id)" + (f" LOCATION '{location}'" if location else "")
        )
        if location:
            # an append of no rows makes the folder if there is none
            none = spark.createDataFrame([], f"{schema}, batch_id int")
            none.write.mode("append").partitionBy("batch_id").parquet(location)
            spark.sql(f"ALTER TABLE {_ident(db)}.{_ident(name)} RECOVER PARTITIONS")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Replace partition ``batch_id`` with ``df`` (a static partition overwrite)."""
        df.sparkSession.sql(
            f"INSERT OVERWRITE TABLE {self.table} PARTITION (batch_id = {int(batch_id)}) SELECT * FROM {{rows}}",
            rows=df,
        )

    def read(self) -> DataFrame:
        # batches are written from the stream's own session; list the files afresh
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)


class JdbcTableSink:
    """A database table reached over JDBC; the caller supplies URL and credentials."""

    def __init__(self, spark: SparkSession, url: str, table: str, options: Mapping[str, str]):
        self.spark, self.url, self.table, self.options = spark, url, table, dict(options)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows of the batch that the table lacks: all, or the rest of a write that broke off.

        A replayed batch must have the same rows as before."""
        rows = df.withColumn("batch_id", F.lit(batch_id))
        jdbc.write_jdbc(rows.limit(0), self.url, self.table, self.options)  # makes the table if there is none
        written = self.read().filter(F.col("batch_id") == batch_id).select(*rows.columns)
        jdbc.write_jdbc(rows.exceptAll(written), self.url, self.table, self.options)

    def read(self) -> DataFrame:
        return jdbc.read_jdbc(self.spark, self.url, self.table, self.options)


def current_rows(sink, keys: Sequence[str]) -> DataFrame:
    """The sink's rows from the newest batch that wrote each key."""
    return latest_per_key(sink.read(), keys).drop("batch_id")
