"""Stream jobs replaying whole tables, compared with plain SQL over the same tables."""

import pytest

from tests.helpers import assert_matches_sql
from weft.streaming import click_sql, click_streams, queue_sql, weblog_stream


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_keywords_table_matches_sql_without_write_time(spark, data_root, which):
    folder = f"{data_root}/{which}"
    written = click_streams.search_keywords_to_db_job(spark, folder)
    assert_matches_sql(written.drop("insert_time"), folder, click_sql.SEARCH_KEYWORDS_TO_DB_WITHOUT_TIME)
    assert written.filter("insert_time IS NULL").count() == 0


def test_blocked_click_total_metric(spark, data_root, tmp_path):
    from tests.helpers import duck
    from weft.streaming.click_streams import blocked_click_total

    folder = f"{data_root}/sf0.01"
    click_streams.blacklist_hit_counts_job(spark, folder, str(tmp_path / "job"))
    total = blocked_click_total(spark, str(tmp_path / "job" / "metrics")).first()[0]
    expected = duck(folder, "SELECT COUNT(*) FROM category_clicks WHERE split_part(line, ' ', 1) IN "
                            "(SELECT name FROM block_list WHERE flag)")[0][0]
    assert total == expected


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_added_stream_reports(spark, data_root, which):
    folder = f"{data_root}/{which}"
    assert_matches_sql(weblog_stream.stream_late_rows_job(spark, folder), folder, queue_sql.STREAM_LATE_ROWS)
    assert_matches_sql(click_streams.ad_click_busy_addresses_job(spark, folder), folder,
                       click_sql.AD_CLICK_BUSY_ADDRESSES)
