"""Suggestions, answers and recommended items against plain SQL, with busy users and odd keywords."""

import random

import pandas as pd
import pytest

from tests.helpers import assert_matches_sql
from weft.plans import recommended, recommended_sql, searches, searches_sql
from weft.streaming.click_streams import parse_category_clicks


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, which):
    folder = f"{data_root}/{which}"
    assert_matches_sql(searches.search_suggestions_job(spark, folder), folder, searches_sql.SEARCH_SUGGESTIONS)
    assert_matches_sql(searches.search_answers_job(spark, folder), folder, searches_sql.SEARCH_ANSWERS)
    assert_matches_sql(recommended.recommended_items_job(spark, folder), folder, recommended_sql.RECOMMENDED_ITEMS)


@pytest.mark.parametrize("slice_size", [7, 10_000])
def test_users_who_clicked_nearly_everything(spark, tmp_path, slice_size):
    rng = random.Random(5)  # the clicks are made up
    lines = [f"u{u} i{rng.randint(0, 40)} c" for u in range(40) for _ in range(rng.choice([1, 3, 6]))]
    lines += [f"bot{b} i{i} c " for b in range(3) for i in range(90) if i > 60 or rng.random() < 0.8] + ["alone x c", "short line"]
    pd.DataFrame({"line": lines}).to_parquet(tmp_path / "category_clicks.parquet")
    clicks = parse_category_clicks(spark.read.parquet(str(tmp_path / "category_clicks.parquet")))
    found = recommended.recommended_items(clicks, slice_size=slice_size)
    assert_matches_sql(found, str(tmp_path), recommended_sql.RECOMMENDED_ITEMS)
    assert recommended.recommended_items(clicks.limit(0)).count() == 0


@pytest.mark.parametrize("cells, clicks_at_once", [(1, 10_000), (700, 50), (10**6, 1)])
def test_recommendations_are_the_same_in_any_blocks(spark, tmp_path, cells, clicks_at_once):
    rng = random.Random(6)  # the clicks are made up
    lines = [f"u{u} i{rng.randint(0, 30)} c" for u in range(20) for _ in range(rng.choice([1, 2, 5]))]
    pd.DataFrame({"line": lines + ["all i%d c" % i for i in range(28)]}).to_parquet(tmp_path / "category_clicks.parquet")
    clicks = parse_category_clicks(spark.read.parquet(str(tmp_path / "category_clicks.parquet")))
    found = recommended.recommended_items(clicks, cells=cells, clicks_at_once=clicks_at_once)
    assert_matches_sql(found, str(tmp_path), recommended_sql.RECOMMENDED_ITEMS)


def test_scores_of_all_items_are_never_rows(spark, sf001):
    # a few busy users make most items similar: a row for each user and item would be users times items
    found = recommended.recommended_items_job(spark, sf001)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "sum(" not in plan


def test_pairs_of_items_are_counted_once(spark):
    members = spark.createDataFrame([("u", 1, 1), ("u", 2, 1)], "user string, bundle long, users long")
    similar = recommended._similarities(members, 1000)
    assert [tuple(r) for r in similar.collect()] == [(1, 2, 1.0)]  # the other way is added to the stored rows


def test_clicks_are_stored_by_user(spark, monkeypatch):
    # they are copied to each block of items, where names in order take less room
    stored = {}
    monkeypatch.setattr(recommended, "staged", lambda df, label, f=recommended.staged: stored.setdefault(label, f(df, label)))
    clicks = spark.createDataFrame([(f"u{i * 7 % 10}", f"i{i % 13}") for i in range(60)], "user string, item string")
    recommended.recommended_items(clicks)
    kept = [(r.user, r.bundle) for r in stored["user-bundles"].coalesce(1).collect()]
    assert len(kept) == 60 and kept == sorted(kept)


def test_answers_and_suggestions_of_odd_keywords(spark, tmp_path):
    asked = ["b  a,2026-11-01 00:00:00", " A b", "a b,", "a a", "ünï", "b zzz,x", ",2026", "", " \t", "the", "the a", "\U0001f600 x"]
    lines = [("f1", "a b a the"), ("f2", "b the"), ("f2", "A"), ("f3", "the ünï"), ("f4", "the  the\r"), ("f5", "")]
    pd.DataFrame({"line": asked}).to_parquet(tmp_path / "search_log.parquet")
    pd.DataFrame(lines, columns=["path", "line"]).assign(line_no=1).to_parquet(tmp_path / "text_lines.parquet")
    folder = str(tmp_path)
    assert_matches_sql(searches.search_answers_job(spark, folder), folder, searches_sql.SEARCH_ANSWERS)
    target = f"{folder}/suggestions"
    assert_matches_sql(searches.search_suggestions_job(spark, folder, target), folder, searches_sql.SEARCH_SUGGESTIONS)
    assert [(r.rank, r.keyword, r.searches) for r in searches.suggestions_for(spark, target, " A ").collect()] == [
        (1, "a b", 2), (2, "a a", 1)]
    for slice_size in (1, 4):
        found = searches.search_answers(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("search_log", "text_lines")), slice_size=slice_size)
        assert_matches_sql(found, folder, searches_sql.SEARCH_ANSWERS)
    nothing = spark.createDataFrame([], "line string")
    assert searches.search_suggestions(nothing).count() == 0
    assert searches.search_answers(nothing, spark.createDataFrame(lines, "path string, line string").selectExpr("*", "1L AS line_no")).count() == 0


def test_words_of_keywords_are_never_shuffled(spark):
    tried = spark.createDataFrame([("a b", "f1"), ("a b", "f2"), ("a", "f2"), ("a a", "f2"), ("a", None)], "keyword string, path string")
    held = spark.createDataFrame([("a", "f1", 1.0), ("b", "f1", 2.0), ("a", "f2", 4.0), ("a", None, 8.0)], "word string, path string, weight double")
    found = searches._files_with_all_words(tried, held, 3)
    assert sorted(map(tuple, found.collect())) == [("a", "f2", 4.0), ("a a", "f2", 4.0), ("a b", "f1", 3.0)]
    plan = searches._files_with_all_words(tried, held, 3)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Exchange shufflepartitionidpassthrough") == 2
