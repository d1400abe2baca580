"""Stream sources: Parquet tables replayed as file streams, watched text folders,
message queues and sockets.

Queue records everywhere use the columns ``topic, kafka_partition, msg_offset,
msg_key, value, ingest_ts`` so that jobs do not depend on where messages come from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.sources.files import LINE_SEPARATOR
from weft.sources.tables import read_table, table_glob

MESSAGE_COLUMNS = ["topic", "kafka_partition", "msg_offset", "msg_key", "value", "ingest_ts"]

# Files admitted per micro-batch when a caller sets no limit: a backlog of a large
# table is then worked off in bounded batches instead of one batch holding it all.
DEFAULT_FILES_PER_TRIGGER = 1000


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Stream the files of table ``name`` in ``folder``; new files are picked up as
    they arrive.  The schema is taken from the table's metadata, not inferred."""
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_glob(folder, name))


def parquet_stream(spark: SparkSession, path: str, schema,
                   max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Stream new Parquet files landing in ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def text_file_stream(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """``line`` rows of new text files in a watched folder; each file is read once
    (the checkpoint remembers which files were taken)."""
    reader = spark.readStream.format("text").option("lineSep", LINE_SEPARATOR)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).withColumnRenamed("value", "line")


def kafka_stream(spark: SparkSession, brokers: str, topics: str | list[str], starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to Kafka topics (needs the Kafka connector on the classpath).

    Without a checkpoint the query starts at ``starting_offsets``; with one it resumes
    after the committed offsets.  ``max_offsets_per_trigger`` limits the records per
    micro-batch.  Columns are renamed to the queue record layout.
    """
    topic_list = topics if isinstance(topics, str) else ",".join(topics)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic_list)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value"),
        F.col("timestamp").alias("ingest_ts"),
    )


def agent_event_stream(spark: SparkSession, path: str,
                       max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """``line`` rows from log-agent events landed as Parquet files with a ``body``
    binary column.  Bodies are decoded as UTF-8; invalid ones become NULL and are
    dropped rather than turned into object ids."""
    events = parquet_stream(spark, path, "body binary", max_files_per_trigger)
    line = F.try_validate_utf8(F.col("body").cast("string"))
    return events.select(line.alias("line")).filter(F.col("line").isNotNull())


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """``line`` rows from a TCP text socket (cannot be replayed after a failure)."""
    return (
        spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
        .withColumnRenamed("value", "line")
    )
