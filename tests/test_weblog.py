import datetime as dt

import pytest

from tests.helpers import assert_matches_sql, assert_same_rows, rows
from weft.plans import weblog, weblog_sql
from weft.sources.tables import read_table

CASES = [
    (weblog.page_views, weblog_sql.PAGE_VIEWS, True),
    (weblog.unique_visitors, weblog_sql.UNIQUE_VISITORS, True),
    (weblog.hot_channels, weblog_sql.HOT_CHANNELS, True),
    (weblog.bounce_rate, weblog_sql.BOUNCE_RATE, False),
    (weblog.registration_ratio, weblog_sql.REGISTRATION_RATIO, False),
    (weblog.daily_summary, weblog_sql.DAILY_SUMMARY, False),
    (weblog.top_pages_per_day, weblog_sql.TOP_PAGES_PER_DAY, False),
    (weblog.single_view_users, weblog_sql.SINGLE_VIEW_USERS, False),
    (weblog.distinct_page_visitors, weblog_sql.DISTINCT_PAGE_VISITORS, False),
    (weblog.anonymous_view_rows, weblog_sql.ANONYMOUS_VIEW_ROWS, False),
    (weblog.count_rows, weblog_sql.COUNT_LOG_ROWS, False),
]


@pytest.mark.parametrize("metric,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_metric_matches_sql(spark, data_root, metric, sql, ordered, which):
    folder = f"{data_root}/{which}"
    assert_matches_sql(metric(read_table(spark, folder, "page_logs")), folder, sql, ordered=ordered)


LOG_SCHEMA = "log_date string, ts_millis bigint, user_id bigint, page_id bigint, channel string, action string"

# A small hand-made log: one day, spelled padded and unpadded.
SMALL_LOG = [
    ("2026-11-1", 1, 1, 10, "Spark", "View"),
    ("2026-11-01", 2, 1, 10, "Spark", "View"),
    ("2026-11-01", 3, 2, 10, "Kafka", "View"),
    ("2026-11-01", 4, None, 10, "Spark", "View"),
    ("2026-11-01", 5, None, 20, "Kafka", "View"),
    ("2026-11-01", 6, 3, 20, "Kafka", "Register"),
    ("2026-11-01", 7, 4, 20, "Kafka", "view"),
    ("2026-11-02", 8, 4, 20, None, None),
]


def test_small_log_metrics(spark):
    logs = spark.createDataFrame(SMALL_LOG, LOG_SCHEMA)
    d1, d2 = dt.date(2026, 11, 1), dt.date(2026, 11, 2)
    assert rows(weblog.page_views(logs)) == [(d1, 10, 4), (d1, 20, 1)]
    assert rows(weblog.unique_visitors(logs)) == [(d1, 10, 2), (d1, 20, 0)]
    assert rows(weblog.hot_channels(logs)) == [(d1, "Spark", 3), (d1, "Kafka", 2)]
    assert rows(weblog.bounce_rate(logs)) == [(d1, 1, 5, 0.2)]
    assert_same_rows(rows(weblog.registration_ratio(logs)), [(d1, 1, 2, 0.5), (d2, 0, 0, None)])
    assert_same_rows(
        rows(weblog.daily_summary(logs)),
        [(d1, 5, 2, 1, 2, 0.5, 1, 0.2), (d2, 0, 0, 0, 0, None, 0, None)],
    )
    assert rows(weblog.count_rows(logs.limit(0))) == [(0,)]


def test_day_parameter_selects_both_spellings(spark):
    logs = spark.createDataFrame(SMALL_LOG, LOG_SCHEMA)
    assert weblog.day_spellings(dt.date(2026, 1, 5)) == ["2026-01-05", "2026-01-5", "2026-1-05", "2026-1-5"]
    assert rows(weblog.page_views(logs, "2026-11-01")) == [(dt.date(2026, 11, 1), 10, 4), (dt.date(2026, 11, 1), 20, 1)]
    assert rows(weblog.page_views(logs, dt.date(2026, 11, 2))) == []


def test_approx_unique_visitors_within_five_percent(spark, sf001):
    logs = read_table(spark, sf001, "page_logs")
    exact = {(r[0], r[1]): r[2] for r in rows(weblog.unique_visitors(logs))}
    approx = {(r[0], r[1]): r[2] for r in rows(weblog.approx_unique_visitors(logs))}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def test_store_by_day_round_trip(spark, sf001, tmp_path):
    logs = read_table(spark, sf001, "page_logs")
    out = weblog.logs_partitioned_by_day_job(spark, sf001)
    assert_matches_sql(out, sf001, weblog_sql.LOGS_PARTITIONED_BY_DAY)
    assert out.count() == logs.count()
    weblog.store_by_day(logs, str(tmp_path / "by_day"))
    assert any(p.name.startswith("log_day=") for p in (tmp_path / "by_day").iterdir())
    assert weblog.read_stored_by_day(spark, str(tmp_path / "by_day"), "2026-11-02").count() > 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_data_quality_reports_match_sql(spark, data_root, which):
    folder = f"{data_root}/{which}"
    logs = read_table(spark, folder, "page_logs")
    assert_matches_sql(weblog.page_views_by_event_day(logs), folder, weblog_sql.PAGE_VIEWS_BY_EVENT_DAY)
    assert_matches_sql(weblog.late_rows_per_day(logs), folder, weblog_sql.LATE_ROWS_PER_DAY)
    assert_matches_sql(weblog.repeated_rows_per_day(logs), folder, weblog_sql.REPEATED_ROWS_PER_DAY)
    assert_matches_sql(weblog.channel_view_share(logs), folder, weblog_sql.CHANNEL_VIEW_SHARE)


def test_weekly_sketches_within_five_percent_of_exact(spark, sf001):
    from pyspark.sql import functions as F

    logs = read_table(spark, sf001, "page_logs")
    approx = {(r[0], r[1]): r[2] for r in rows(weblog.weekly_visitors_job(spark, sf001))}
    views = weblog.views(logs).withColumn("week_start", F.date_trunc("week", "day").cast("date"))
    exact = {(r[0], r[1]): r[2] for r in rows(views.groupBy("week_start", "page_id").agg(F.count_distinct("user_id")))}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - n) <= 0.05 * n for k, n in exact.items())


def test_daily_report_writes_rankings_for_the_day(spark, sf001, tmp_path):
    summary = weblog.daily_summary_job(spark, sf001, "2026-11-03", str(tmp_path / "report"))
    assert [r[0] for r in rows(summary)] == [dt.date(2026, 11, 3)]
    for name in ("page_views", "unique_visitors", "hot_channels"):
        days = {r[0] for r in spark.read.parquet(str(tmp_path / "report" / name)).select("day").collect()}
        assert days == {dt.date(2026, 11, 3)}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_daily_report_parts_match_sql(spark, data_root, which, tmp_path):
    folder = f"{data_root}/{which}"
    report = weblog.daily_report(read_table(spark, folder, "page_logs"), cube_path=str(tmp_path / "cube"))
    assert_matches_sql(report["summary"], folder, weblog_sql.DAILY_SUMMARY)
    assert_matches_sql(report["page_views"], folder, weblog_sql.PAGE_VIEWS, ordered=True)
    assert_matches_sql(report["unique_visitors"], folder, weblog_sql.UNIQUE_VISITORS, ordered=True)
    assert_matches_sql(report["hot_channels"], folder, weblog_sql.HOT_CHANNELS, ordered=True)
