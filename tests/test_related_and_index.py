"""Related items and the search index against plain SQL, with users who clicked nearly everything."""

import itertools
import random
from collections import Counter

import pandas as pd
import pytest

from tests.helpers import assert_matches_sql, duck
from weft.plans import related, related_sql, text_index, text_index_sql
from weft.streaming.click_streams import parse_category_clicks


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, which):
    folder = f"{data_root}/{which}"
    assert_matches_sql(related.related_items_job(spark, folder), folder, related_sql.RELATED_ITEMS)
    assert_matches_sql(text_index.text_search_index_job(spark, folder), folder, text_index_sql.TEXT_SEARCH_INDEX)


@pytest.mark.parametrize("busy_from", [1, 5, 30, 10_000])
def test_busy_users_change_nothing(spark, tmp_path, busy_from):
    rng = random.Random(8)  # the clicks are made up
    lines = [f"u{u} i{rng.randint(0, 90)} c" for u in range(60) for _ in range(rng.choice([1, 3, 6]))]
    lines += [f"bot{b} i{i} c " for b in range(4) for i in range(100) if rng.random() < 0.8]
    pd.DataFrame({"line": lines}).to_parquet(tmp_path / "category_clicks.parquet")
    clicks = parse_category_clicks(spark.read.parquet(str(tmp_path / "category_clicks.parquet")))
    assert_matches_sql(related.related_items(clicks, busy_from=busy_from), str(tmp_path), related_sql.RELATED_ITEMS)
    assert related.related_items(clicks.limit(0)).count() == 0


@pytest.mark.parametrize("slice_size", [3, 1000])
def test_users_in_common_of_busy_users_and_popular_items(spark, slice_size):
    rng = random.Random(9)  # the clicks are made up
    clicked = {f"u{u}": {0, *rng.sample(range(1, 60), rng.choice([1, 2, 5]))} for u in range(50)}  # all clicked item 0
    clicked |= {f"busy{u}": set(rng.sample(range(60), 16 + 5 * u)) for u in range(6)} | {"one": {7}}
    members = spark.createDataFrame([(u, b) for u, own in clicked.items() for b in own] + [(None, 1), (None, 2)], "user string, bundle long")
    want = Counter(pair for own in clicked.values() for pair in itertools.combinations(sorted(own), 2))
    found = related.users_in_common(members, slice_size)
    assert {(r.bundle, r.other): r.n for r in found.collect()} == want
    assert found.count() == len(want)


def test_pairs_of_busy_users_meet_before_they_are_shuffled(spark):
    # the join keeps the tasks that the clicks were dealt to, where busy users share theirs
    members = spark.range(100).selectExpr("concat('u', id % 3) AS user", "id AS bundle")
    plan = related.users_in_common(members)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange shufflepartitionidpassthrough") == 2 and "hashpartitioning(task" not in plan


def test_similarities_carry_no_lists_of_users(spark, sf001):
    # lists of busy users would be sent once for each pair of items
    clicks = parse_category_clicks(spark.read.parquet(f"{sf001}/category_clicks.parquet"))
    plan = related.item_similarities(clicks, 10, 5)._jdf.queryExecution().executedPlan().toString()
    assert "array_intersect" not in plan and "collect_list" not in plan


def test_lines_are_split_into_words_once(spark):
    lines = spark.createDataFrame([("f1", 1, "a A b"), ("f1", 2, "b"), ("f2", 1, "a"), ("f2", 2, None)], "path string, line_no long, line string")
    index = text_index.word_index(lines)
    assert sorted(tuple(r)[:4] for r in index.collect()) == [("a", "f1", 2, 1), ("a", "f2", 1, 1), ("b", "f1", 2, 1)]
    assert "Generate" not in index._jdf.queryExecution().executedPlan().toString()  # it reads the stored counts


def test_one_word_is_looked_up_in_one_folder(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    text_index.text_search_index_job(spark, folder, str(tmp_path / "index"))
    word = duck(folder, f"SELECT word FROM ({text_index_sql.TEXT_SEARCH_INDEX}) ORDER BY n DESC, word LIMIT 1")[0][0]
    found = text_index.files_with(spark, str(tmp_path / "index"), word)
    want = duck(folder, f"SELECT path FROM ({text_index_sql.TEXT_SEARCH_INDEX}) WHERE word = '{word}'")
    assert sorted(r.path for r in found.collect()) == sorted(w[0] for w in want)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(folder" in plan and "EqualTo(word" in plan
