import pytest

from tests.helpers import assert_matches_sql
from weft.plans import amounts, amounts_sql, clicks, clicks_sql, pairs, pairs_sql, scores, scores_sql
from weft.plans import searches, searches_sql, texts, texts_sql

JOBS = [
    (scores.top_scores_per_name_job, scores_sql.TOP_SCORES_PER_NAME, True),
    (scores.padded_top_scores_per_name_job, scores_sql.PADDED_TOP_SCORES_PER_NAME, False),
    (scores.name_score_lists_job, scores_sql.NAME_SCORE_LISTS, False),
    (scores.top_four_scores_window_job, scores_sql.TOP_FOUR_SCORES_WINDOW, False),
    (scores.flag_even_scores_job, scores_sql.FLAG_EVEN_SCORES, False),
    (pairs.top_five_lines_job, pairs_sql.TOP_FIVE_LINES, True),
    (pairs.top_five_numbers_job, pairs_sql.TOP_FIVE_NUMBERS, True),
    (pairs.secondary_sort_pairs_job, pairs_sql.SECONDARY_SORT_PAIRS, False),
    (pairs.secondary_sort_pairs_desc_job, pairs_sql.SECONDARY_SORT_PAIRS_DESC, False),
    (pairs.merged_schema_partitions_job, pairs_sql.MERGED_SCHEMA_PARTITIONS, False),
    (texts.text_word_count_job, texts_sql.TEXT_WORD_COUNT, False),
    (texts.text_line_count_job, texts_sql.TEXT_LINE_COUNT, False),
    (texts.word_token_rows_job, texts_sql.WORD_TOKEN_ROWS, False),
    (texts.most_frequent_words_job, texts_sql.MOST_FREQUENT_WORDS, True),
    (texts.line_lengths_job, texts_sql.LINE_LENGTHS, False),
    (texts.udf_word_length_and_count_job, texts_sql.UDF_WORD_LENGTH_AND_COUNT, False),
    (amounts.parse_amount_records_job, amounts_sql.PARSE_AMOUNT_RECORDS, False),
    (amounts.daily_amount_summary_job, amounts_sql.DAILY_AMOUNT_SUMMARY, False),
    (clicks.exclude_blocked_clicks_job, clicks_sql.EXCLUDE_BLOCKED_CLICKS, False),
    (clicks.category_top_items_daily_job, clicks_sql.CATEGORY_TOP_ITEMS_DAILY, False),
    (searches.keyword_trends_job, searches_sql.KEYWORD_TRENDS, False),
]


@pytest.mark.parametrize("job,sql,ordered", JOBS, ids=[j[0].__name__ for j in JOBS])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, ordered, which):
    folder = f"{data_root}/{which}"
    assert_matches_sql(job(spark, folder), folder, sql, ordered=ordered)


def test_word_count_of_text_files(spark, data_root, tmp_path):
    from weft.sources import files
    from weft.sources.tables import read_table

    folder = f"{data_root}/odd"
    files.write_text(read_table(spark, folder, "text_lines").select("line").repartition(3), str(tmp_path / "t"))
    assert_matches_sql(texts.word_count_of_files(spark, str(tmp_path / "t")), folder, texts_sql.TEXT_WORD_COUNT)
