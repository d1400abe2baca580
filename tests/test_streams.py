import pytest
import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import rows
from weft.streaming import click_streams, weblog_stream
from weft.streaming.partials import merged, run_partial_job
from weft.streaming.sinks import CatalogTableSink, current_rows
from weft.streaming.sources import parquet_stream
from weft.sources.catalog import create_database

T0 = dt.datetime(2026, 11, 1, 0, 0, 0)
MSG_SCHEMA = "topic string, kafka_partition int, msg_offset bigint, msg_key string, value binary, ingest_ts timestamp"
CLICK_SCHEMA = "line string, arrival_ts timestamp"


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def stage(spark, folder, batches, schema):
    """Write each list of rows as its own Parquet file, in order."""
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return f"{folder}/part*"


def msg(offset, body, seconds, topic="userlogs", partition=0, key=None):
    value = body if isinstance(body, (bytes, type(None))) else body.encode()
    return (topic, partition, offset, key, value, at(seconds))


def log_line(user, page, channel, action, event_seconds):
    millis = int(at(event_seconds).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return f"2026-11-1\t{millis}\t{user}\t{page}\t{channel}\t{action}"


# The six web-log rows of one interval, split over two files, plus a redelivery,
# a body that is not UTF-8 and a short line; all made up for the test.
WEBLOG_BATCHES = [
    [
        msg(0, log_line(1, 10, "Spark", "View", 1), 1),
        msg(1, log_line(1, 10, "Spark", "View", 1), 1),
        msg(2, log_line(2, 10, "Kafka", "View", 2), 2),
    ],
    [
        msg(3, log_line("null", 10, "Spark", "View", 2), 3),
        msg(4, log_line("null", 20, "Kafka", "View", 3), 3),
        msg(5, log_line(3, 20, "Kafka", "Register", 3), 4),
        msg(2, log_line(2, 10, "Kafka", "View", 2), 40),  # redelivered copy
        msg(6, b"\xff\xfe", 4),  # not UTF-8
        msg(7, "2026-11-1\t12", 4),  # too few fields
    ],
]


def run(spark, tmp_path, batches, schema, job, name="job"):
    source = parquet_stream(spark, stage(spark, str(tmp_path / f"{name}-in"), batches, schema),
                            spark.createDataFrame([], schema).schema, max_files_per_trigger=1)
    workdir = str(tmp_path / name)
    run_partial_job(spark, source, job, workdir)
    return merged(spark, source, job, workdir)


def test_weblog_stream_metrics(spark, tmp_path):
    b = at(0)
    pv = run(spark, tmp_path, WEBLOG_BATCHES, MSG_SCHEMA, weblog_stream.page_views_stream(), "pv")
    assert sorted(rows(pv)) == [(b, 10, 4), (b, 20, 1)]
    uv = run(spark, tmp_path, WEBLOG_BATCHES, MSG_SCHEMA, weblog_stream.unique_visitors_stream(), "uv")
    assert sorted(rows(uv)) == [(b, 10, 3), (b, 20, 1)]
    ch = run(spark, tmp_path, WEBLOG_BATCHES, MSG_SCHEMA, weblog_stream.channel_activity_stream(), "ch")
    assert sorted(rows(ch)) == [(b, "Kafka", 3), (b, "Spark", 3)]
    bo = run(spark, tmp_path, WEBLOG_BATCHES, MSG_SCHEMA, weblog_stream.bounces_stream(), "bo")
    assert rows(bo) == [(b, 1)]
    reg = run(spark, tmp_path, WEBLOG_BATCHES, MSG_SCHEMA, weblog_stream.registrations_stream(), "reg")
    assert rows(reg) == [(b, 1)]


def test_sliding_window_top_item(spark, tmp_path):
    # searches at seconds 5, 25, 25 and 65 of a minute
    searches = [[(f"{k},t", at(s)) for s, k in [(5, "a"), (25, "a"), (25, "b"), (65, "b")]]]
    top = run(spark, tmp_path, searches, CLICK_SCHEMA, click_streams.hot_keywords(k=1))
    got = {(r[0] - T0).total_seconds(): (r[2], r[3]) for r in rows(top)}
    assert got == {-40: ("a", 1), -20: ("a", 2), 0: ("a", 2), 20: ("b", 2), 40: ("b", 1), 60: ("b", 1)}


def test_valid_ad_clicks_drop_repeated_keys(spark, tmp_path):
    schema = "click_time string, ip string, user_id string, ad_id string, province string, city string, arrival_ts timestamp"
    key_a = ("2026-11-01 00:00:01", "10.0.0.1", "7", "1", "P", "C")
    key_b = ("2026-11-01 00:00:01", "10.0.0.2", "null", "1", "P", None)
    batches = [[(*key_a, at(1)), (*key_b, at(2))], [(*key_a, at(3))]]
    all_counts = run(spark, tmp_path, batches, schema, click_streams.ad_click_counts(), "all")
    assert sorted(r[-1] for r in rows(all_counts)) == [1, 2]
    valid = run(spark, tmp_path, batches, schema, click_streams.ad_click_counts(max_clicks=1), "valid")
    assert [r[1:] for r in rows(valid)] == [(*key_b, 1)]


def test_blocklist_hits_and_filter(spark, tmp_path):
    blocklist = spark.createDataFrame([("u1", True), ("u2", False), ("u2", False), ("u4", None)],
                                      "name string, flag boolean")
    clicks = [[(f"{u} item cat", at(1)) for u in ["u1", "u1", "u2", "u3"]]]
    marked_source = click_streams.mark_blocked(
        parquet_stream(spark, stage(spark, str(tmp_path / "m"), clicks, CLICK_SCHEMA),
                       spark.createDataFrame([], CLICK_SCHEMA).schema), blocklist)
    job = click_streams.blocklist_hits()
    query = run_partial_job(spark, marked_source, job, str(tmp_path / "hits"))
    hits = merged(spark, marked_source, job, str(tmp_path / "hits"))
    assert sorted((r[1], r[2], r[3]) for r in rows(hits)) == [("u1", 2, True), ("u2", 1, False), ("u3", 1, False)]
    observed = [p["observedMetrics"] for p in query.recentProgress if p["observedMetrics"]]
    assert sum(m[click_streams.BLOCKED_METRIC][click_streams.BLOCKED_METRIC] for m in observed) == 2
    source = parquet_stream(spark, stage(spark, str(tmp_path / "f"), clicks, CLICK_SCHEMA),
                            spark.createDataFrame([], CLICK_SCHEMA).schema)
    passed = click_streams.filter_blocked_stream(source, blocklist)
    from weft.streaming.runner import run_to_files
    run_to_files(passed, str(tmp_path / "passed"), str(tmp_path / "ck"))
    got = spark.read.parquet(str(tmp_path / "passed")).select("line").collect()
    assert sorted(r[0] for r in got) == ["u2 item cat", "u3 item cat"]


def test_catalog_sink_replayed_batch_adds_no_rows(spark, tmp_path):
    db = create_database(spark, str(tmp_path / "db"))
    sink = CatalogTableSink(spark, db, "items", "item string, n bigint")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "item string, n bigint")
    sink.write(first, 0)
    sink.write(first, 0)  # the same batch again after a failure
    sink.write(spark.createDataFrame([("a", 5)], "item string, n bigint"), 1)
    assert sink.read().count() == 3
    assert sorted(rows(current_rows(sink, ["item"]))) == [("a", 5), ("b", 2)]


def test_top_items_table_tracks_windows_across_batches(spark, tmp_path):
    db = create_database(spark, str(tmp_path / "db"))
    sink = CatalogTableSink(spark, db, "top_items",
                            "window_start timestamp, category string, rank int, item string, client_count bigint")
    batches = [
        [("u1 i1 books", at(1)), ("u2 i2 books", at(2)), ("u3 i2 books ", at(3))],
        [("u4 i1 books", at(4)), ("u5 i1 books", at(5)), ("U6 I9", at(5)), ("u7 i3 toys", at(6))],
    ]
    run(spark, tmp_path, batches, CLICK_SCHEMA, click_streams.top_items_to_table(sink, k=2))
    got = sorted(rows(current_rows(sink, ["window_start", "category"])))
    books = [(r[2], r[3], r[4]) for r in got if r[0] == at(0) and r[1] == "books"]
    assert books == [(1, "i1", 3), (2, "i2", 2)]
    assert sorted({r[0] for r in got}) == [at(-40), at(-20), at(0)]



def test_replayed_batch_adds_no_rows(spark, tmp_path):
    """Forget that the last batch was committed, as after a crash just before the
    commit; the restart runs it again and the table ends up the same."""
    import os

    db = create_database(spark, str(tmp_path / "db"))
    sink = CatalogTableSink(spark, db, "item_counts", "bucket_start timestamp, item string, n bigint")
    batches = [[("u1 i1 books", at(1)), ("u2 i2 books", at(2))], [("u3 i1 books", at(3)), ("u4 i1 toys", at(9))]]
    schema = spark.createDataFrame([], CLICK_SCHEMA).schema
    source = parquet_stream(spark, stage(spark, str(tmp_path / "in"), batches, CLICK_SCHEMA), schema, 1)
    job = click_streams.item_counts_to_table(sink)
    workdir = str(tmp_path / "job")
    run_partial_job(spark, source, job, workdir)
    before = sorted(rows(sink.read()))
    for name in ("1", ".1.crc"):
        if os.path.exists(f"{workdir}/checkpoint/commits/{name}"):
            os.remove(f"{workdir}/checkpoint/commits/{name}")
    run_partial_job(spark, source, job, workdir)
    assert sorted(rows(sink.read())) == before
    assert sorted(rows(current_rows(sink, ["bucket_start", "item"]))) == [
        (at(0), "i1", 2), (at(0), "i2", 1), (at(5), "i1", 1)]


def test_table_job_goes_on_after_a_restart(spark, tmp_path, sf001):
    from weft.streaming.click_streams import item_counts_to_db_job

    first = rows(item_counts_to_db_job(spark, sf001, str(tmp_path / "job")))
    again = rows(item_counts_to_db_job(spark, sf001, str(tmp_path / "job")))
    assert first and sorted(first) == sorted(again)


def test_database_sink_completes_a_broken_write(spark, monkeypatch):
    # stand-ins for the database: a list of rows
    from weft.sources import jdbc
    from weft.streaming.sinks import JdbcTableSink

    stored = []
    monkeypatch.setattr(jdbc, "write_jdbc", lambda df, *a: stored.extend(map(tuple, df.collect())))
    monkeypatch.setattr(jdbc, "read_jdbc", lambda spark, *a: spark.createDataFrame(stored, "n int, batch_id int"))
    sink = JdbcTableSink(spark, "url", "t", {})
    batch = spark.createDataFrame([(1,), (1,), (2,)], "n int")
    stored.append((1, 7))
    sink.write(batch, 7)
    sink.write(batch, 7)
    assert sorted(stored) == [(1, 7), (1, 7), (2, 7)]

    def broken(*a):
        raise RuntimeError("no connection")

    monkeypatch.setattr(jdbc, "read_jdbc", broken)
    with pytest.raises(RuntimeError):
        sink.write(batch, 8)


def test_times_out_of_range_are_invalid(spark):
    from weft.plans.weblog import late_rows_per_day, page_views_by_event_day
    from weft.streaming.messages import userlog_fields

    nanos = 1_793_500_000_000_000_000
    bodies = spark.createDataFrame([(f"2026-11-01\t{t}\t5\t1\tjava\tView",) for t in (nanos, 1_793_500_000_000)], "body string")
    assert [r.valid for r in bodies.select(userlog_fields()["valid"].alias("valid")).collect()] == [False, True]
    logs = spark.createDataFrame([("2026-11-01", t, 5, 1, "java", "View") for t in (nanos, 1_793_500_000_000)],
                                 "log_date string, ts_millis long, user_id long, page_id long, channel string, action string")
    assert page_views_by_event_day(logs).agg({"pv": "sum"}).first()[0] == 1
    assert late_rows_per_day(logs).first()["rows"] == 2


def test_only_complete_json_objects_are_parsed(spark):
    from weft.functions.parse import json_integer_member, json_object

    # the broken lines are made up for the test
    lines = ['{"a":1}', ' {"a":2} ', '{"a":1} junk', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}]', '{"a":1}}', "[1]", "", None,
             '{"a":1}] junk [', '{"a":1},"b":{"c":1}']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(json_integer_member(json_object("line"), "a")).collect()]
    assert got == [1, 2] + [None] * 10
