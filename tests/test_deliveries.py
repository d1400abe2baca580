"""Queue jobs give the same result however the messages are dealt over files and batches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, assert_same_rows, rows
from weft.streaming import directory, queue_sql, weblog_stream
from weft.streaming.messages import first_deliveries, first_in_batch
from weft.streaming.sources import table_stream


@pytest.fixture(scope="module")
def shuffled(spark, data_root, tmp_path_factory):
    """``log_messages`` in six files, rows in no order, so copies often come before the first delivery."""
    folder = str(tmp_path_factory.mktemp("shuffled"))
    spark.read.parquet(f"{data_root}/sf0.001/log_messages.parquet").repartition(6, "ingest_ts").write.parquet(
        f"{folder}/log_messages.parquet")
    return folder


def test_person_directory(spark, data_root, shuffled, tmp_path):
    for which in ("sf0.01", "odd"):
        assert_matches_sql(directory.person_directory_job(spark, f"{data_root}/{which}"), f"{data_root}/{which}", queue_sql.PERSON_DIRECTORY)
    for _ in range(2):  # the second run finds nothing new
        directory.keep_directory(spark, table_stream(spark, shuffled, "log_messages", max_files_per_trigger=1), str(tmp_path))
        assert_matches_sql(directory.directory(spark, str(tmp_path)), f"{data_root}/sf0.001", queue_sql.PERSON_DIRECTORY)


def test_a_person_goes_back_when_the_newest_message_was_older(spark, tmp_path):
    # the messages are made up: offset 1 comes as a late copy first, then at its real time
    from tests.test_streams import MSG_SCHEMA, at, msg, stage
    from weft.streaming.sources import parquet_stream

    batches = [[msg(0, "Ann, 30 ", 5, "persons"), msg(1, "Ann,20", 9, "persons")], [msg(1, "Ann,20", 1, "persons"), msg(2, "Bob,x", 2, "persons")],
               [msg(3, ",5", 3, "persons"), msg(4, "Bob,2147483648", 3, "persons"), msg(5, "Cy,-1", 4, "persons")]]
    source = parquet_stream(spark, stage(spark, str(tmp_path / "in"), batches, MSG_SCHEMA), spark.createDataFrame([], MSG_SCHEMA).schema, 1)
    directory.keep_directory(spark, source, str(tmp_path / "job"))
    assert_same_rows(rows(directory.directory(spark, str(tmp_path / "job"))), [("Ann", 30, at(5)), ("Cy", -1, at(4))])


def test_no_batch_passes_through_the_driver(spark, data_root, tmp_path):
    batch = spark.read.parquet(f"{data_root}/sf0.001/log_messages.parquet")
    for batch_id in range(2):
        new = first_deliveries(spark, batch, str(tmp_path / "seen"), batch_id, True)
        assert "BroadcastExchange" not in new._jdf.queryExecution().toString()
        new.unpersist()


def test_messages_without_a_whole_id_stand_for_themselves(spark):
    at = [dt.datetime(2026, 11, 1, 0, 0, s) for s in range(3)]
    batch = spark.createDataFrame(
        [("t", 0, 1, at[1]), ("t", 0, 1, at[0]), ("t", None, 1, at[2]), ("t", None, 1, at[0])],
        "topic string, kafka_partition int, msg_offset bigint, ingest_ts timestamp")
    found = first_in_batch(batch).groupBy("kafka_partition").count().collect()
    assert sorted((r[0] is None, r[1]) for r in found) == [(False, 1), (True, 2)]


def test_late_rows_split_a_body_once_and_count_equal_lags_together(spark, tmp_path):
    # the messages are made up: all came 1.5 seconds after their event, some microseconds apart
    event = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    body = f"2026-11-01\t{int(event.timestamp()) * 1000}\t5\t7\tnews\tView"
    made = [("userlogs", 0, k, None, body.encode(), event + dt.timedelta(microseconds=1_500_000 + k)) for k in range(900)]
    batch = spark.createDataFrame(made, "topic string, kafka_partition int, msg_offset bigint, msg_key string, value binary, ingest_ts timestamp")
    job = weblog_stream.late_rows_stream()
    partial = job.partial(batch.withColumn("sign", F.lit(1)))
    assert partial._jdf.queryExecution().executedPlan().toString().count("split(") == 1
    assert partial.count() == 1
    assert [tuple(r)[1:] for r in job.merge(partial).collect()] == [(900, 0, 1500)]
