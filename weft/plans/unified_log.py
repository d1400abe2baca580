"""The forum's one clean log table, from daily log files and queue messages.

Both deliveries hold the same events, some of them several times.  An event is its five
fields compared as written, NULL equal to NULL; it is filed under the UTC day of its time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.parse import event_millis
from weft.plans.weblog import event_day
from weft.session import new_run_dir
from weft.sources.tables import read_table
from weft.streaming.messages import userlog_fields

EVENT = ["ts_millis", "user_id", "page_id", "channel", "action"]
SCHEMA = "ts_millis bigint, user_id bigint, page_id bigint, channel string, action string, day date"


def checked_messages(messages: DataFrame) -> DataFrame:
    """The fields of ``userlogs`` messages with ``valid``, and the message itself."""
    body = F.try_validate_utf8(F.col("value").cast("string"))
    fields = userlog_fields("body")
    return messages.where("topic = 'userlogs'").withColumn("body", body).select(
        "kafka_partition", "msg_offset", "value", *[fields[c].alias(c) for c in EVENT], fields["valid"].alias("valid"))


def unified_events(logs: DataFrame, messages: DataFrame) -> DataFrame:
    """``*EVENT, day``: each valid event of either source once; copies are merged before the shuffle."""
    filed = logs.select(*EVENT).where(event_millis("ts_millis").isNotNull())
    queued = checked_messages(messages).where("valid").select(*EVENT)
    return filed.unionByName(queued).distinct().withColumn("day", event_day())


def write_unified_log(logs: DataFrame, messages: DataFrame, target: str) -> DataFrame:
    """Write the table to ``target/events`` by day and return it read back.

    Only days with events in this run are replaced, so a run over the same days again, also after
    a broken one, gives the same table.  Rows and messages that are no valid event go to
    ``rejected_rows`` and ``rejected_messages`` beside it.  A busy day fills several files.
    """
    spark = logs.sparkSession
    (
        unified_events(logs, messages).repartitionByRange("day", "ts_millis", "user_id", "page_id").write
        .option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("day").parquet(f"{target}/events")
    )
    logs.where(event_millis("ts_millis").isNull()).write.mode("overwrite").parquet(f"{target}/rejected_rows")
    checked_messages(messages).where("NOT valid").select("kafka_partition", "msg_offset", "value").write.mode(
        "overwrite").parquet(f"{target}/rejected_messages")
    return spark.read.schema(SCHEMA).parquet(f"{target}/events").select("day", *EVENT)


def unified_weblog_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return write_unified_log(read_table(spark, folder, "page_logs"), read_table(spark, folder, "log_messages"),
                             target or f"{new_run_dir(spark, 'unified-log')}/log")
