import pytest

from tests.helpers import assert_matches_sql, rows
from weft.plans import people, people_sql
from weft.sources.tables import read_table

JOBS = [
    (people.age_plus_ten_job, people_sql.PEOPLE_AGE_PLUS_TEN),
    (people.older_than_twenty_job, people_sql.PEOPLE_OLDER_THAN_TWENTY),
    (people.count_by_age_job, people_sql.PEOPLE_COUNT_BY_AGE),
    (people.teenagers_as_maps_job, people_sql.TEENAGERS_AS_MAPS),
    (people.score_json_fields_job, people_sql.SCORE_JSON_FIELDS),
    (people.people_with_top_scores_job, people_sql.PEOPLE_WITH_TOP_SCORES),
    (people.people_scores_join_job, people_sql.PEOPLE_SCORES_JOIN),
    (people.people_scores_cogroup_job, people_sql.PEOPLE_SCORES_COGROUP),
    (people.param_lookup_by_age_job, people_sql.PARAM_LOOKUP_BY_AGE),
    (people.high_scorers_json_job, people_sql.HIGH_SCORERS_JSON),
    (people.catalog_people_scores_job, people_sql.CATALOG_PEOPLE_SCORES),
    (people.json_names_to_parquet_job, people_sql.JSON_NAMES_TO_PARQUET),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, which):
    folder = f"{data_root}/{which}"
    assert_matches_sql(job(spark, folder), folder, sql)


def _lines(spark, *lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_json_member_rules(spark):
    # made-up people lines, some deliberately malformed
    lines = _lines(
        spark,
        '{"name": "Andy", "age": 30}',
        '{"name": "Bo", "age": "30"}',  # quoted number
        '{"age": 3.0, "name": 7}',  # decimal age, numeric name
        '{"name": "Cy"',  # truncated
        '[1, 2]',  # not an object
        '{"name": "D\\u00fc \\"x\\"", "age": null, "city": "Z"}',
    )
    assert rows(people.parse_people(lines)) == [
        ("Andy", 30), ("Bo", None), (None, None), ('Dü "x"', None)
    ]
    assert len(rows(people.parse_scores(lines, keep_malformed=True))) == 6


def test_cogroup_keeps_nulls_and_empty_sides(spark):
    p = spark.createDataFrame([("a", 3), ("a", None), ("b", 1), (None, 5)], "name string, age bigint")
    s = spark.createDataFrame([("a", 90), ("c", 70), ("c", None)], "name string, score bigint")
    got = {r[0]: (r[1], r[2]) for r in rows(people.people_scores_lists(p, s))}
    assert got == {
        "a": ((None, 3), (90,)),
        "b": ((1,), ()),
        "c": ((), (None, 70)),
        None: ((5,), ()),
    }


def test_high_scorers_json_refuses_existing_target(spark, sf001, tmp_path):
    target = str(tmp_path / "out")
    people.high_scorers_json_job(spark, sf001, target)
    with pytest.raises(Exception):
        people.high_scorers_json_job(spark, sf001, target)


def test_high_scorers_are_written_compressed(spark, sf001, tmp_path):
    # repeated names multiply rows, so the plain lines would outgrow the input by far
    people.high_scorers_json_job(spark, sf001, str(tmp_path / "out"))
    files = [f.name for f in (tmp_path / "out").glob("part-*")]
    assert files and all(f.endswith(".json.gz") for f in files)


def test_names_append_twice_doubles(spark, sf001, tmp_path):
    target = str(tmp_path / "names")
    once = people.json_names_to_parquet_job(spark, sf001, target).count()
    assert people.json_names_to_parquet_job(spark, sf001, target).count() == 2 * once


def test_schema_inference_reads_members(spark, sf001, tmp_path):
    df = people.people_schema_inference_job(spark, sf001, str(tmp_path / "lines"))
    assert {"name", "age"} <= set(df.columns)
    assert df.count() == read_table(spark, sf001, "people_json").count()


def test_the_last_of_repeated_members_counts(spark):
    from weft.functions.parse import json_integer_member, json_object, json_string_member

    # the lines are made up for the test
    lines = ['{"name":"a","age":1,"age":2}', '{"age":"x","name":1,"name":"b","age":3}', '{"name":"c","name":null}', "{'name':'d'}", '{"age":NaN}', "{}", "null"]
    parsed = spark.createDataFrame([(x,) for x in lines], "line string").select(json_object("line").alias("v"))
    got = parsed.select(json_string_member(parsed["v"], "name"), json_integer_member(parsed["v"], "age")).collect()
    assert [tuple(r) for r in got] == [("a", 2), ("b", 3)] + [(None, None)] * 5
    assert parsed.where("v IS NULL").count() == 3
