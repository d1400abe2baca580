"""Queue messages: first delivery, body decoding and body parsers.

A message delivered again carries the same ``topic, kafka_partition, msg_offset``
and a later ``ingest_ts``; it must count once, at its first delivery.  Within a
micro-batch the earliest delivery of each id is kept; across batches the ids already
taken live in a log (``seen``), laid out by offsets, where later batches look theirs up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from weft.functions.parse import event_millis, loose_date, strict_int
from weft.functions.text import split_all

MESSAGE_ID = ["topic", "kafka_partition", "msg_offset"]
SEEN_SCHEMA = "topic string, kafka_partition int, msg_offset bigint, ingest_ts timestamp"


def first_in_batch(batch: DataFrame) -> DataFrame:
    """One row per message id: its earliest delivery in this batch.

    Of several copies with the same earliest arrival time one is kept, and a message without
    a whole id stands for itself.  The batch is dealt out by id, so no part of it passes
    through the driver, whatever its size.
    """
    whole = F.concat(*MESSAGE_ID).isNotNull()
    copy = F.row_number().over(Window.partitionBy(*MESSAGE_ID).orderBy(F.asc_nulls_last("ingest_ts")))
    return batch.withColumn("_copy", copy).filter((F.col("_copy") == 1) | ~whole).drop("_copy")


def _block() -> Column:
    """The part of the log of seen messages that an offset belongs to."""
    return F.expr("msg_offset div 1000000").alias("block")


def _counted(spark: SparkSession, ids: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    """``*MESSAGE_ID, counted_ts``: those of ``ids`` that earlier batches took, and the arrival time
    they count at.  Only the log of their blocks of offsets is read, whatever the age of the stream."""
    blocks = ",".join(str(r.block) for r in ids.select(_block()).distinct().collect())
    schema = f"{SEEN_SCHEMA}, block bigint, batch_id int"
    try:
        log = spark.read.schema(schema).option("basePath", seen_path).parquet(f"{seen_path}/block={{{blocks}}}")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        log = spark.createDataFrame([], schema)  # no message of these blocks has come yet
    # a merge of both sides: sending either to all tasks would take it through the driver in each batch
    known = log.where(F.col("batch_id") < batch_id).join(ids.select(*MESSAGE_ID).hint("merge"), MESSAGE_ID, "left_semi")
    return known.groupBy(*MESSAGE_ID).agg(F.min("ingest_ts").alias("counted_ts"))


def first_deliveries(spark: SparkSession, batch: DataFrame, seen_path: str, batch_id: int,
                     corrections: bool = False) -> DataFrame:
    """Messages of this batch that were never delivered in an earlier batch.

    The copy with the earliest arrival counts, also if it comes in a later batch than another
    one (files of a backlog may be read in any order).  With ``corrections`` the result has
    a column ``sign``: 1 for a message at its arrival time, and -1 for one that was counted at a
    later time before and comes again with 1 at the right one.  Summing ``sign`` gives exact
    counts for each arrival time.  Without, only new messages are returned.

    The ids taken are logged under ``seen_path`` by blocks of offsets, so a batch looks up only
    the blocks that it holds messages of.  A replayed batch replaces its own entries.  The
    result is cached; the caller unpersists it.
    """
    firsts = first_in_batch(batch)
    arrived = F.struct(F.col("ingest_ts").alias("ts"), F.lit(1).alias("sign"))
    if batch_id > 0:
        firsts = firsts.join(_counted(spark, batch, seen_path, batch_id).hint("merge"), MESSAGE_ID, "left")
        counted = F.struct(F.col("counted_ts").alias("ts"), F.lit(-1).alias("sign"))
        moved = F.array(arrived, counted) if corrections else F.slice(F.array(arrived), 1, 0)
        change = F.explode(F.when(F.col("counted_ts").isNull(), F.array(arrived)).when(
            F.col("ingest_ts") < F.col("counted_ts"), moved))
    else:
        change = F.explode(F.array(arrived))
    columns = [F.col("_change.ts").alias(c) if c == "ingest_ts" else F.col(c) for c in batch.columns]
    sign = [F.col("_change.sign").alias("sign")] if corrections else []
    new = firsts.withColumn("_change", change).select(*columns, *sign).persist()
    taken = new.where("sign > 0") if corrections else new
    taken.select(*MESSAGE_ID, "ingest_ts", _block(), F.lit(batch_id).alias("batch_id")).write.option(
        "partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("block", "batch_id").parquet(seen_path)
    return new


def decoded(messages: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Add ``body``: the value as UTF-8 text; NULL, empty and invalid bodies are dropped."""
    if topics is not None:
        messages = messages.filter(F.col("topic").isin(topics))
    body = F.try_validate_utf8(F.col("value").cast("string"))
    return messages.withColumn("body", body).filter(F.col("body").isNotNull() & (F.col("body") != ""))


def undecodable(messages: DataFrame) -> Column:
    """True for messages whose value is not valid UTF-8."""
    return F.col("value").isNotNull() & F.try_validate_utf8(F.col("value").cast("string")).isNull()


def userlog_fields(body: str = "body", strict_date: bool = False, parts: str | None = None) -> dict[str, Column]:
    """Parse a web-log body ``date\\tts_millis\\tuser\\tpage_id\\tchannel\\taction``.

    Returns the typed columns plus ``valid``: exactly six tab-separated fields, an integer
    ``ts_millis`` that is a time in the years 1 to 9999, an integer ``page_id``, and a user that is the text ``null`` or an integer.
    With ``strict_date`` the date must also be a real year-month-day date.  ``parts`` names a column
    with the body already split at tabs.
    """
    f = F.col(parts) if parts else split_all(body, "\t")
    user_text = F.get(f, 2)
    user = strict_int(user_text, 64)
    ts = event_millis(strict_int(F.get(f, 1), 64))
    page = strict_int(F.get(f, 3), 64)
    log_date = loose_date(F.get(f, 0))
    valid = (
        (F.size(f) == 6) & ts.isNotNull() & page.isNotNull()
        & ((user_text == "null") | user.isNotNull())
    )
    if strict_date:
        valid = valid & log_date.isNotNull()
    return {
        "date_text": F.get(f, 0),
        "log_date": log_date,
        "ts_millis": ts,
        "ts": F.timestamp_millis(ts),
        "user_id": user,
        "page_id": page,
        "channel": F.get(f, 4),
        "action": F.get(f, 5),
        "valid": F.coalesce(valid, F.lit(False)),
    }


def parse_userlogs(messages: DataFrame, strict_date: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid web-log rows ``*keep, log_date, ts, user_id, page_id, channel, action``
    from decoded ``userlogs`` messages."""
    # exploding one array keeps the split in a step of its own; else each use of a field splits the body again
    split = messages.select(*keep, F.explode(F.array(split_all("body", "\t"))).alias("parts"))
    fields = userlog_fields(strict_date=strict_date, parts="parts")
    parsed = split.select(*keep, *[v.alias(k) for k, v in fields.items()])
    return parsed.filter("valid").drop("valid")


def person_fields(body: str = "body") -> dict[str, Column]:
    """Parse ``name,age``: exactly two comma-separated fields, the second an integer."""
    f = split_all(body, ",")
    age = strict_int(F.get(f, 1), 64)
    return {"name": F.get(f, 0), "age": age, "valid": F.coalesce((F.size(f) == 2) & age.isNotNull(), F.lit(False))}
