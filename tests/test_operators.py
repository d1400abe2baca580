"""Operators on small hand-written inputs, including odd rows."""

import dataclasses
import datetime as dt
import typing
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tests.helpers import rows
from weft.functions import columns, text
from weft.functions.udfs import counted_by_udf
from weft.operators import aggregates, ranking, records, relational
from weft.plans import amounts, pairs, people, scores
from weft.sources import catalog, files

HELLO = ["Hello Spark Hello Scala", "Hello Hadoop", "Hello Flink", "Spark is awesome", "hadoop spark"]


def lines(spark, values, name="line"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_split_keeps_leading_and_inner_empty_words(spark):
    df = lines(spark, ["a  b  ", "", "   ", " x", None])
    got = [r[0] for r in rows(df.select(text.split_keep_inner("line")))]
    assert got == [("a", "", "b"), ("",), (), ("", "x"), None]


def test_secondary_sort_both_directions(spark):
    df = pairs.parse_pairs(lines(spark, ["2 3 ", "4 1 ", "3 2 ", "4 3 ", "9 7 ", "2 1", "-2147483648 5", "x 1", "1"]))
    up = [(r[0], r[1]) for r in rows(ranking.secondary_sort(df, "first", "second"))]
    assert up == [(-2147483648, 5), (2, 1), (2, 3), (3, 2), (4, 1), (4, 3), (9, 7)]
    down = [(r[0], r[1]) for r in rows(ranking.secondary_sort(df, "first", "second", ascending=False))]
    assert down == list(reversed(up))


GROUPS = ["Spark 100", "Spark 78", "Spark 98", "Spark 99", "Spark 70", "Spark 88", "Spark 90",
          "Hadoop 62", "Hadoop 93", "Hadoop 69", "Hadoop 62", "Hadoop 61", "Hadoop 75", "Hadoop 68",
          "Hadoop 61", "Flink 77", "Kafka 91", "Kafka\t95", "Kafka abc", ""]


def test_top_scores_per_name(spark):
    parsed = scores.parse_score_lines(lines(spark, GROUPS))
    top = rows(scores.top_scores_per_name(parsed).orderBy("name"))
    assert top == [("Flink", (77,)), ("Hadoop", (93, 75, 69, 68, 62)), ("Kafka", (91,)),
                   ("Spark", (100, 99, 98, 90, 88))]
    padded = dict(rows(scores.top_scores_per_name(parsed, pad=True)))
    assert padded["Flink"] == (77, None, None, None, None)
    assert len(rows(scores.top_score_rows(parsed, 4))) == 4 + 4 + 1 + 1


def test_global_top_n_as_text_and_numbers(spark):
    df = lines(spark, ["Spark 100", "Spark 99", "Spark 95", "Spark 98", "Spark 91", "Spark 89", "Spark 195",
                       "Spark 98", "Spark 99"])
    parsed = scores.parse_score_lines(df).withColumn("text", F.col("score").cast("string"))
    as_text = [r[1] for r in rows(ranking.top_n(parsed, [F.desc("text")], 5, ["text"]))]
    assert as_text == ["99", "99", "98", "98", "95"]
    as_numbers = [r[1] for r in rows(ranking.top_n(parsed, [F.desc("score")], 5, ["score"]))]
    assert as_numbers == [195, 100, 99, 99, 98]


def test_people_json_rules(spark):
    df = lines(spark, ['{"name":"Michael"}', '{"name":"Andy", "age":30}', '{"name":"Justin", "age":19}'])
    ppl = people.parse_people(df)
    assert rows(people.age_plus_ten(ppl)) == [("Michael", None, None), ("Andy", 30, 40), ("Justin", 19, 29)]
    assert rows(people.older_than(ppl, 20)) == [("Andy", 30)]
    assert sorted(rows(people.count_by_age(ppl)), key=str) == sorted([(None, 1), (30, 1), (19, 1)], key=str)
    assert rows(people.aged_between_as_maps(ppl)) == [((("age", "19"), ("name", "Justin")),)]


@dataclasses.dataclass
class Person:
    id: typing.Annotated[int, IntegerType()]
    name: str
    age: typing.Annotated[int, IntegerType()]


def test_parse_records_from_a_class(spark):
    df = lines(spark, ["1,Spark,7", "2,Hadoop,11", "3,Flink,5", "4,StROM,299", "5,Short", "6,Bad,x1", "7,Pad, 12 "])
    good, bad = records.parse_records(df, "line", Person)
    assert good.columns == ["id", "name", "age"]
    assert [r[0] for r in rows(good.filter(F.col("age") >= 6))] == [1, 2, 4, 7]
    assert [r[0] for r in rows(good.filter(F.col("age") > 8))] == [2, 4, 7]
    assert sorted(r[0] for r in rows(bad)) == ["5,Short", "6,Bad,x1"]


def test_high_scorers_and_catalog_threshold(spark, tmp_path):
    score_lines = lines(spark, ['{"name":"Michael","score":98}', '{"name":"Andy","score":95}',
                                '{"name":"Justin","score":91}', '{"name":"zhangsan","score":100}',
                                '{"name":"zhangsan","score":96}', '{"name":"Edge","score":90}'])
    people_lines = lines(spark, ['{"name":"Michael","age":20}', '{"name":"Andy","age":17}',
                                 '{"name":"Justin","age":19}', '{"name":"Edge","age":40}'])
    sc, pp = people.parse_scores(score_lines), people.parse_people(people_lines)
    assert sorted(rows(people.high_scorers(pp, sc, 90))) == [
        ("Andy", 17, 95), ("Edge", 40, 90), ("Justin", 19, 91), ("Michael", 20, 98)]
    db = catalog.create_database(spark, str(tmp_path / "db"))
    catalog.create_table(spark, db, "people", "name string, age bigint")
    catalog.load_table(pp, db, "people")
    saved = catalog.save_table(spark, people.high_scorers(spark.table(f"{db}.people"), sc, 90, strict=True),
                               db, "people_scores")
    assert sorted(r[0] for r in rows(saved)) == ["Andy", "Justin", "Michael"]


def test_catalog_tables_from_delimited_files(spark, tmp_path):
    (tmp_path / "people.txt").write_text("Michael\t29\nAndy\t30\nJustin\t19\n")
    db = catalog.create_database(spark, str(tmp_path / "db2"))
    catalog.create_table(spark, db, "people", "name string, age int")
    catalog.load_delimited(spark, str(tmp_path / "people.txt"), db, "people", sep="\t")
    assert rows(spark.table(f"{db}.people").filter(F.col("age").between(13, 19))) == [("Justin", 19)]
    found = catalog.query_with_params(spark, f"SELECT name FROM {db}.people WHERE age = :age", {"age": 30})
    assert rows(found) == [("Andy",)]


def test_cogroup_and_inner_join_by_id(spark):
    names = spark.createDataFrame([(1, "java"), (2, "spark"), (3, "hadoop")], "id int, name string")
    marks = spark.createDataFrame([(1, 100), (2, 90), (3, 70), (1, 60), (2, 80), (2, 50)], "id int, score int")
    grouped = sorted(rows(relational.cogroup(names, marks, "id", "name", "score")))
    assert grouped == [(1, ("java",), (60, 100)), (2, ("spark",), (50, 80, 90)), (3, ("hadoop",), (70,))]
    assert names.join(marks, "id").count() == 6


def test_daily_amounts(spark):
    raw = ["2018-11-9,001,url,1100", "2018-11-9,002,url,1300", "2018-11-9,003,url,110",
           "2018-11-9,004,url,10020", "2018-11-9,002,url,1002", "2018-11-10,004,url,11000",
           "2018-11-10,003,url,1500", "2018-11-10,,url,5", "2018-2-30,001,url,5", "2018-11-10,001,url",
           "2018-11-10,001,url,1.5", "2018-11-10, 001,url,7"]
    valid, invalid = amounts.parse_amount_lines(lines(spark, raw))
    summary = sorted(rows(amounts.daily_amount_summary(valid)))
    assert summary == [(dt.date(2018, 11, 9), 4, 13532, 10020), (dt.date(2018, 11, 10), 3, 12507, 11000)]
    assert invalid.count() == 4


def test_udf_word_length_and_count(spark):
    words = lines(spark, ["Spark"] * 4 + ["Hadoop"] * 2 + ["été"] + [None], "word")
    got = sorted(rows(counted_by_udf(spark, words.repartition(3), "word")), key=str)
    assert got == sorted([("Spark", 4, 5), ("Hadoop", 2, 6), ("été", 1, 3), (None, 1, None)], key=str)


def test_merged_schema_partitions(spark, tmp_path):
    pairs_df = spark.createDataFrame([(i, 2 * i if i % 2 == 0 else 3 * i, "") for i in range(1, 11)],
                                     "first int, second int, line string")
    pairs.write_two_layouts(pairs_df, str(tmp_path / "t"))
    merged = files.read_merged(spark, str(tmp_path / "t"))
    assert set(merged.columns) == {"single", "double", "triple", "key"}
    assert merged.count() == 10 and merged.filter("double IS NULL AND triple IS NULL").count() == 0


def test_column_helpers(spark):
    df = spark.createDataFrame([("a", None, "null", 3, 0)], "a string, b string, u string, x int, z int")
    got = rows(df.select(
        columns.join_text("_", "a", "b"), columns.null_text_as("u", "-1"), columns.ratio("x", "z"),
        columns.default_if_missing("b", "none"), columns.row_as_map(["a", "x"]),
        columns.report_day("2026-11-02", 1), columns.matches({"a": "a", "b": None}),
    ))
    assert got == [("a_null", "-1", None, "none", (("a", "a"), ("x", "3")), "2026-11-01", True)]


def test_generic_aggregates(spark):
    df = spark.createDataFrame([("d1", 1, 5), ("d1", 1, None), ("d1", 2, 7), ("d2", None, 1)],
                               "day string, user int, v int")
    assert sorted(rows(aggregates.count_by(df, ["user"])), key=str) == sorted([(1, 2), (2, 1), (None, 1)], key=str)
    assert sorted(rows(aggregates.distinct_count_by(df, ["day"], "user"))) == [("d1", 2), ("d2", 0)]
    assert sorted(rows(aggregates.sum_by(df, ["day"], "v"))) == [("d1", 12), ("d2", 1)]
    assert sorted(rows(aggregates.max_by_group(df, ["day"], "v"))) == [("d1", 7), ("d2", 1)]
    assert sorted(rows(aggregates.groups_having(df, ["day", "user"], 1)), key=str) == sorted(
        [("d1", 2), ("d2", None)], key=str)
    assert dict(rows(aggregates.group_values(df, "day", "v"))) == {"d1": (None, 5, 7), "d2": (1,)}
    assert rows(aggregates.count_rows(df.limit(0))) == [(0,)]


def test_text_files_round_trip_keeps_carriage_returns(spark, tmp_path):
    df = lines(spark, ["a b\r", "c\td", ""])
    files.write_text(df, str(tmp_path / "t"))
    back = sorted(r[0] for r in rows(files.read_text(spark, str(tmp_path / "t"))))
    assert back == ["", "a b\r", "c\td"]


def test_json_column_and_literal_rows(spark):
    # made-up JSON lines, one of them deliberately broken
    df = lines(spark, ['{"k": 69, "x": "a"}', '{"k": "zz"}', "{broken"])
    got = rows(files.parse_json_column(df, "line", "k bigint, x string"))
    assert got == [(69, "a"), (None, None), (None, None)]
    lookup = files.from_rows(spark, [(1, "one"), (2, "two")], "id int, label string")
    assert lookup.count() == 2


def test_agent_events_decode_bodies(spark, tmp_path):
    from weft.streaming.runner import run_to_files
    from weft.streaming.sources import agent_event_stream

    # made-up event bodies: one text, one byte that is not UTF-8, one missing
    spark.createDataFrame([(b"hello agent",), (b"\xff",), (None,)], "body binary").write.parquet(
        str(tmp_path / "events"))
    run_to_files(agent_event_stream(spark, str(tmp_path / "events")), str(tmp_path / "out"), str(tmp_path / "ck"))
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == [("hello agent",)]


def test_convert_appends_on_rerun(spark, tmp_path):
    src = tmp_path / "people.json"
    src.write_text('{"name": "Ann", "age": 3}\n{"name": "Bo"}\n')
    dst = str(tmp_path / "names")
    files.convert(spark, str(src), dst, ["name"])
    files.convert(spark, str(src), dst, ["name"])
    assert sorted(r[0] for r in rows(spark.read.parquet(dst))) == ["Ann", "Ann", "Bo", "Bo"]


def test_delimited_catalog_table(spark, tmp_path):
    db = catalog.create_database(spark, str(tmp_path / "db3"))
    catalog.create_table(spark, db, "scores", "name string, score int", fmt="csv", options={"sep": "\t"})
    (tmp_path / "score.txt").write_text("Michael\t98\nAndy\t95\nJustin\t91\n")
    catalog.load_delimited(spark, str(tmp_path / "score.txt"), db, "scores", sep="\t")
    joined = catalog.sql_over(spark, "SELECT name FROM {s} WHERE score > 92", s=spark.table(f"{db}.scores"))
    assert sorted(r[0] for r in rows(joined)) == ["Andy", "Michael"]


def test_field_at_and_lengths(spark):
    df = lines(spark, ["a,b,,", "x", "😀é"])
    got = rows(df.select(text.field_at("line", ",", 2), text.field_at("line", ",", 1),
                         text.code_points("line"), text.utf16_units("line")))
    assert got == [("", "b", 5, 5), (None, None, 1, 1), (None, None, 2, 3)]


def test_command_line_runs_a_job(spark, sf001, tmp_path):
    from weft.__main__ import run_job

    out = str(tmp_path / "pv")
    run_job(spark, "weft.plans.weblog:page_views_job", sf001, out)
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("day", "page_id").distinct().count()


def test_rows_of_a_frequent_key_are_joined_in_several_tasks(spark):
    rows = spark.range(3000).select(F.when(F.col("id") < 2900, 0).otherwise(F.col("id")).alias("key"), "id")
    groups = relational.aggregate_for_rows(rows, "key", "id", F.min("id").alias("first"), F.count("*").alias("n"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = relational.join_dealt(rows, groups, "key", "id").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted((r.id, r.key, r.first, r.n) for r in got) == [(k, 0, 0, 2900) if k < 2900 else (k, k, k, 1) for k in range(3000)]
    tasks = Counter(r.task for r in got if r.key == 0)
    assert len(tasks) > 4 and max(tasks.values()) < 1450
