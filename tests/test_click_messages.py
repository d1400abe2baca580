"""Raw ad-click messages, good and malformed, and page trends.  The messages are made up."""

from datetime import datetime

import pytest

from tests.helpers import assert_matches_sql
from weft.plans import weblog, weblog_sql
from weft.plans.clicks import write_region_report
from weft.streaming.click_streams import count_click_messages
from weft.streaming.sources import parquet_stream


def at_second(n):
    return datetime(2026, 11, 1, 0, 0, n)


LINES = ["t\t1.1.1.1\t7\tad\tWest \tX", "t\t1.1.1.1\t7\tad\twest\tx", "t\t1.1.1.1\t7\tad\twest", "", "a\tb\tc\td\te\tf\tg"]


def test_malformed_messages_are_kept_apart(spark, tmp_path):
    messages = spark.createDataFrame([(line, at_second(1)) for line in LINES + ["t\t2.2.2.2\t7\tad\twest\tx"] * 101], "line string, arrival_ts timestamp")
    report = write_region_report(messages, str(tmp_path / "report"))
    assert [tuple(r)[1:] for r in report.collect()] == [("west", "x", "ad", 103, 2)]
    assert spark.read.parquet(str(tmp_path / "report" / "malformed")).count() == 3


def test_only_whole_messages_are_counted(spark, tmp_path):
    messages = spark.createDataFrame([(line, at_second(1)) for line in LINES], "line string, arrival_ts timestamp")
    messages.write.parquet(str(tmp_path / "in"))
    stream = parquet_stream(spark, str(tmp_path / "in"), messages.schema)
    for _ in range(2):
        counts = count_click_messages(spark, stream, str(tmp_path / "job"))
        assert sorted((r.province, r.clicks) for r in counts.collect()) == [("West ", 1), ("west", 1)]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_page_trends(spark, data_root, which):
    folder = f"{data_root}/{which}"
    assert_matches_sql(weblog.page_trends_job(spark, folder), folder, weblog_sql.PAGE_TRENDS, ordered=True)
    assert weblog.page_trends(spark.read.parquet(f"{folder}/page_logs.parquet").limit(0)).count() == 0
