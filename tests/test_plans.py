"""Physical plans: filters reach the scan, top-k runs as a limit, no Python outside
the user functions, and the block list is broadcast."""

import contextlib
import io

import pytest

from weft.plans import clicks, people, scores, texts, weblog


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_view_filter_and_columns_reach_the_scan(spark, sf001):
    text = plan(weblog.page_views_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(action), EqualTo(action,View)]" in text
    assert "ReadSchema: struct<log_date:string,page_id:bigint,action:string>" in text


def test_day_parameter_reaches_the_scan(spark, sf001):
    text = plan(weblog.page_views_job(spark, sf001, "2026-11-05"))
    assert "In(log_date, [2026-11-05,2026-11-5])" in text


def test_per_group_top_k_limits_before_the_shuffle(spark, sf001):
    text = plan(weblog.top_pages_per_day_job(spark, sf001))
    assert text.count("WindowGroupLimit") >= 2
    text = plan(scores.top_scores_per_name_job(spark, sf001))
    assert text.count("WindowGroupLimit") >= 2


def test_global_top_k_is_a_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan(texts.most_frequent_words_job(spark, sf001))


def test_counts_aggregate_before_the_shuffle(spark, sf001):
    text = plan(texts.text_word_count_job(spark, sf001))
    assert "partial_count" in text


def test_block_list_is_broadcast(spark, sf001):
    text = plan(clicks.exclude_blocked_clicks_job(spark, sf001))
    assert "BroadcastHashJoin" in text and "LeftAnti" in text


@pytest.mark.parametrize("job", [
    weblog.daily_summary_job, weblog.unique_visitors_job, people.people_scores_cogroup_job,
    people.people_scores_join_job, scores.name_score_lists_job, texts.word_token_rows_job,
])
def test_no_python_in_batch_jobs(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "Python" not in text and "ArrowEval" not in text


def test_user_aggregate_runs_in_python(spark, sf001):
    text = plan(texts.udf_word_length_and_count_job(spark, sf001))
    assert "ArrowAggregatePython" in text or "AggregateInPandas" in text
    # partial counts per (word, input task) are summed by a built-in aggregate
    assert "partial_sum" in text
