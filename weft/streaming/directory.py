"""A table of every person's current age, kept up to date from the queue's ``name,age`` messages.

The newest message of a name counts, by arrival time, then queue partition and offset.  Each
batch merges its messages into the table and writes a new version of it, so a replayed batch
starts from the same version as before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.parse import strict_int
from weft.functions.text import split_all
from weft.session import new_run_dir
from weft.streaming.batches import read_log, write_batch
from weft.streaming.messages import decoded, first_deliveries
from weft.streaming.runner import run_foreach_batch
from weft.streaming.sources import table_stream
from weft.streaming.word_streams import PERSONS

ROW = "name string, age int, updated_ts timestamp, kafka_partition int, msg_offset bigint"
VERSION = ["updated_ts", "kafka_partition", "msg_offset"]


def parse_people(messages: DataFrame) -> DataFrame:
    """``name, age, updated_ts, kafka_partition, msg_offset, sign`` of valid messages: a name that is not
    empty and a 32-bit integer, spaces around it ignored."""
    f = split_all("body", ",")
    age = strict_int(F.trim(F.get(f, 1)), 32)
    return decoded(messages, [PERSONS]).where((F.size(f) == 2) & (F.get(f, 0) != "") & age.isNotNull()).select(
        F.get(f, 0).alias("name"), age.alias("age"), F.col("ingest_ts").alias("updated_ts"), "kafka_partition", "msg_offset", "sign")


def newest(people: DataFrame) -> DataFrame:
    """The newest row of each name; many rows of one name are reduced before the shuffle."""
    rest = F.struct("age", *VERSION)
    return people.groupBy("name").agg(F.max_by(rest, F.struct(*VERSION)).alias("row")).select("name", "row.*")


def keep_directory(spark: SparkSession, stream: DataFrame, workdir: str, trigger: str | None = None, wait: bool = True):
    """Start (or resume) the job: the table's versions lie in ``workdir/table``, its messages in ``workdir/people``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        messages = first_deliveries(session, batch.where(F.col("topic") == PERSONS), f"{workdir}/seen", batch_id, corrections=True)
        people = parse_people(messages).persist()
        new = people.where("sign > 0").drop("sign")
        write_batch(new, f"{workdir}/people", batch_id)
        if batch_id > 0:
            table = session.read.schema(ROW).parquet(f"{workdir}/table/batch_id={batch_id - 1}")
            back = people.where("sign < 0").select("name").distinct()
            if not back.isEmpty():
                # messages that turned out to be older than they seemed: look at all of these names again
                log = read_log(session, f"{workdir}/people", ROW, before=batch_id + 1).join(back, "name", "left_semi")
                again = log.groupBy("name", "age", "kafka_partition", "msg_offset").agg(F.min("updated_ts").alias("updated_ts"))
                table = table.join(back, "name", "left_anti").unionByName(again)
                new = new.join(back, "name", "left_anti")
            new = new.unionByName(table)
        write_batch(newest(new), f"{workdir}/table", batch_id)
        people.unpersist()
        messages.unpersist()

    return run_foreach_batch(stream, handle, f"{workdir}/checkpoint", trigger, wait=wait)


def directory(spark: SparkSession, workdir: str) -> DataFrame:
    """``name, age, updated_ts``: the current table."""
    versions = read_log(spark, f"{workdir}/table", ROW)
    last = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == F.lit(last)).select("name", "age", "updated_ts")


def person_directory_job(spark: SparkSession, folder: str, workdir: str | None = None) -> DataFrame:
    base = workdir or new_run_dir(spark, "person-directory")
    keep_directory(spark, table_stream(spark, folder, "log_messages"), base)
    return directory(spark, base)
