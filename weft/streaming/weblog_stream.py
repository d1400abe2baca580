"""Web-log metrics over the message queue (topic ``userlogs``).

Bodies are ``date\\tts_millis\\tuser\\tpage_id\\tchannel\\taction``; the user text
``null`` is an anonymous visitor.  Event time is ``ts_millis`` (UTC).  Every metric
is a :class:`~weft.streaming.partials.PartialJob` over first deliveries, so late log
lines still count in their own interval.

Differences from the batch report that are intended: the channel activity counts
rows of every action, and distinct visitors count all anonymous viewers as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.session import new_run_dir
from weft.streaming.batches import read_log, write_batch
from weft.streaming.messages import MESSAGE_ID, decoded, first_deliveries, parse_userlogs, undecodable, userlog_fields
from weft.streaming.partials import PartialJob, bucket_start, run_and_merge, summed
from weft.streaming.runner import run_foreach_batch
from weft.streaming.sources import table_stream

USERLOGS = "userlogs"
VIEW = "View"
REGISTER = "Register"


def _rows(messages: DataFrame) -> DataFrame:
    return parse_userlogs(decoded(messages, [USERLOGS]))


def _views(messages: DataFrame, every: str) -> DataFrame:
    rows = _rows(messages).filter(F.col("action") == VIEW)
    return rows.withColumn("bucket_start", bucket_start("ts", every))


def page_views_stream(every: str = "5 seconds") -> PartialJob:
    """``bucket_start, page_id, pv``: views per page and interval."""
    return PartialJob(
        partial=lambda m: _views(m, every).groupBy("bucket_start", "page_id").agg(F.count(F.lit(1)).alias("pv")),
        merge=summed(["bucket_start", "page_id"], ["pv"]),
        first_delivery=True,
    )


def unique_visitors_stream(every: str = "5 seconds") -> PartialJob:
    """``bucket_start, page_id, uv``: distinct viewers per page and interval, all
    anonymous viewers together counting as one."""

    def merge(log: DataFrame) -> DataFrame:
        return log.groupBy("bucket_start", "page_id").agg(
            (F.count_distinct("user_id") + F.max(F.col("user_id").isNull().cast("int"))).alias("uv")
        )

    return PartialJob(
        partial=lambda m: _views(m, every).select("bucket_start", "page_id", "user_id").distinct(),
        merge=merge,
        first_delivery=True,
    )


def registrations_stream(every: str = "5 seconds") -> PartialJob:
    """``bucket_start, registrations``: for every interval holding a valid row."""

    def partial(m: DataFrame) -> DataFrame:
        rows = _rows(m).withColumn("bucket_start", bucket_start("ts", every))
        return rows.groupBy("bucket_start").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("action") == REGISTER).cast("bigint").alias("registrations"),
        )

    def merge(log: DataFrame) -> DataFrame:
        return summed(["bucket_start"], ["rows", "registrations"])(log).select("bucket_start", "registrations")

    return PartialJob(partial=partial, merge=merge, first_delivery=True)


def bounces_stream(every: str = "5 seconds") -> PartialJob:
    """``bucket_start, bounces``: viewers with exactly one view in the interval (all
    anonymous viewers as one).  A count, not a rate."""

    def merge(log: DataFrame) -> DataFrame:
        per_user = summed(["bucket_start", "user_id"], ["n"])(log)
        return per_user.groupBy("bucket_start").agg(F.count_if(F.col("n") == 1).cast("bigint").alias("bounces"))

    return PartialJob(
        partial=lambda m: _views(m, every).groupBy("bucket_start", "user_id").agg(F.count(F.lit(1)).alias("n")),
        merge=merge,
        first_delivery=True,
    )


def channel_activity_stream(every: str = "5 seconds") -> PartialJob:
    """``bucket_start, channel, n``: rows of every action per channel as written."""

    def partial(m: DataFrame) -> DataFrame:
        rows = _rows(m).withColumn("bucket_start", bucket_start("ts", every))
        return rows.groupBy("bucket_start", "channel").agg(F.count(F.lit(1)).alias("n"))

    return PartialJob(partial=partial, merge=summed(["bucket_start", "channel"], ["n"]), first_delivery=True)


def hot_pages_stream(length: str = "60 seconds", slide: str = "20 seconds", k: int = 3) -> PartialJob:
    """``window_start, rank, page_id, pv``: the ``k`` most viewed pages per sliding
    window, ties by page id."""

    def partial(m: DataFrame) -> DataFrame:
        views = _rows(m).filter(F.col("action") == VIEW)
        windowed = views.withColumn("window_start", F.window("ts", length, slide).start)
        return windowed.groupBy("window_start", "page_id").agg(F.count(F.lit(1)).alias("pv"))

    def merge(log: DataFrame) -> DataFrame:
        counts = summed(["window_start", "page_id"], ["pv"])(log)
        rank = F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("pv"), F.asc("page_id")))
        return counts.withColumn("rank", rank).filter(F.col("rank") <= k).select(
            "window_start", "rank", "page_id", "pv"
        )

    return PartialJob(partial=partial, merge=merge, first_delivery=True)


def late_rows_stream(every: str = "1 hour", bound: str = "10 minutes") -> PartialJob:
    """``bucket_start, rows, late_rows, max_lag_ms``: per interval of event time,
    valid web-log rows, those that reached the queue more than ``bound`` after their
    event time, and the largest lag seen; used to size watermarks and reprocessing."""

    def partial(m: DataFrame) -> DataFrame:
        # messages with the same lag in milliseconds are counted together: the largest lag may be corrected later
        rows = parse_userlogs(decoded(m, [USERLOGS]), keep=("ingest_ts", "sign"))
        late = F.timestamp_micros(F.unix_micros("ingest_ts") - F.col("ts_millis") * 1000) > F.timestamp_micros(
            F.lit(0)) + F.expr(f"INTERVAL {bound}")
        lag = F.unix_millis("ingest_ts") - F.col("ts_millis")
        return rows.groupBy(bucket_start("ts", every).alias("bucket_start"), lag.alias("lag_ms"), late.alias("late")).agg(
            F.sum("sign").alias("n"))

    def merge(log: DataFrame) -> DataFrame:
        return summed(["bucket_start", "lag_ms", "late"], ["n"])(log).where("n <> 0").groupBy("bucket_start").agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("late"), F.col("n"))), F.lit(0)).alias("late_rows"),
            F.max("lag_ms").alias("max_lag_ms"),
        )

    return PartialJob(partial=partial, merge=merge, first_delivery=True, by_arrival=True)


def ingest_userlogs(spark: SparkSession, stream: DataFrame, target: str, quarantine: str, checkpoint: str,
                    seen: str, trigger: str | None = None, wait: bool = True):
    """Validate and parse ``userlogs`` messages into typed rows appended to ``target``;
    undecodable or malformed messages go to ``quarantine`` with their offsets.

    Both outputs are written per batch (``batch_id=N``), so a replayed batch rewrites
    its own folders and nothing is appended twice.
    """
    fields = userlog_fields("body", strict_date=True)
    columns = ["kafka_partition", "msg_offset", "log_date", "ts", "user_id", "page_id", "channel", "action"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        firsts = first_deliveries(session, batch, seen, batch_id)
        body = F.try_validate_utf8(F.col("value").cast("string"))
        parsed = (
            firsts.filter(F.col("topic") == USERLOGS)
            .withColumn("body", body)
            .select(*MESSAGE_ID, "value", "body", *[v.alias(k) for k, v in fields.items()])
            .persist()
        )
        write_batch(parsed.filter("valid").select(*columns), target, batch_id)
        reason = (
            F.when(undecodable(parsed), "undecodable")
            .when(F.col("value").isNull() | (F.col("body") == ""), "empty")
            .otherwise("malformed")
        )
        write_batch(parsed.filter(~F.col("valid")).select(*MESSAGE_ID, "value", reason.alias("reason")),
                    quarantine, batch_id)
        for cached in (parsed, firsts, batch):
            cached.unpersist()

    return run_foreach_batch(stream, handle, checkpoint, trigger, wait=wait)


INGESTED_SCHEMA = (
    "kafka_partition int, msg_offset bigint, log_date date, ts timestamp, user_id bigint, page_id bigint, "
    "channel string, action string"
)


# ---------------------------------------------------------------------------
# Jobs that replay the message table as a stream and return the final answer.


def _replay(spark: SparkSession, folder: str, job: PartialJob, label: str, workdir: str | None) -> DataFrame:
    # an id belongs to one topic, so no other message can be a copy of a web-log message
    stream = table_stream(spark, folder, "log_messages").where(F.col("topic") == USERLOGS)
    return run_and_merge(spark, stream, job, workdir or new_run_dir(spark, label))


def stream_page_views_job(spark: SparkSession, folder: str, every: str = "5 seconds",
                          workdir: str | None = None) -> DataFrame:
    return _replay(spark, folder, page_views_stream(every), "stream-page-views", workdir)


def stream_unique_visitors_job(spark: SparkSession, folder: str, every: str = "5 seconds",
                               workdir: str | None = None) -> DataFrame:
    return _replay(spark, folder, unique_visitors_stream(every), "stream-unique-visitors", workdir)


def stream_registrations_job(spark: SparkSession, folder: str, every: str = "5 seconds",
                             workdir: str | None = None) -> DataFrame:
    return _replay(spark, folder, registrations_stream(every), "stream-registrations", workdir)


def stream_bounces_job(spark: SparkSession, folder: str, every: str = "5 seconds",
                       workdir: str | None = None) -> DataFrame:
    return _replay(spark, folder, bounces_stream(every), "stream-bounces", workdir)


def stream_channel_activity_job(spark: SparkSession, folder: str, every: str = "5 seconds",
                                workdir: str | None = None) -> DataFrame:
    return _replay(spark, folder, channel_activity_stream(every), "stream-channels", workdir)


def stream_hot_pages_job(spark: SparkSession, folder: str, workdir: str | None = None) -> DataFrame:
    return _replay(spark, folder, hot_pages_stream(), "stream-hot-pages", workdir)


def stream_late_rows_job(spark: SparkSession, folder: str, every: str = "1 hour", bound: str = "10 minutes",
                         workdir: str | None = None) -> DataFrame:
    return _replay(spark, folder, late_rows_stream(every, bound), "stream-late-rows", workdir)


def weblog_stream_ingest_job(spark: SparkSession, folder: str, workdir: str | None = None) -> DataFrame:
    """Ingest the queue's web-log messages and return the parsed table."""
    base = workdir or new_run_dir(spark, "weblog-ingest")
    ingest_userlogs(spark, table_stream(spark, folder, "log_messages"), f"{base}/rows", f"{base}/quarantine",
                    f"{base}/checkpoint", f"{base}/seen")
    return read_log(spark, f"{base}/rows", INGESTED_SCHEMA).drop("batch_id")
