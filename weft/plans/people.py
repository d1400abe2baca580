"""People and score records kept as JSON lines.

``people_json`` lines hold ``{"name": ..., "age": ...}`` and ``score_json`` lines
``{"name": ..., "score": ...}``.  Parsing rules:

* a line counts only when it is exactly one complete JSON object; others are skipped;
* ``name`` is the member when it is a JSON string, else NULL;
* ``age`` / ``score`` is the member when it is a JSON integer, else NULL (a quoted
  number, a decimal, a boolean or null all give NULL);
* extra members are ignored and repeated lines stay.

Parsing goes through Spark's VARIANT type, which keeps the JSON type of each member,
so the rules are checked in the JVM without Python.

Joins by name are exact and case-sensitive; NULL names never match.  Twelve names can
be hot on both sides: the joins rely on adaptive execution to split skewed join
partitions, and the grouped lists (cogroup) are the requested result itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.parse import json_integer_member, json_object, json_string_member
from weft.operators.relational import cogroup, semi_join
from weft.sources import catalog, files
from weft.sources.tables import read_table


def parse_people(lines: DataFrame, col: str = "line") -> DataFrame:
    """``name, age`` for every line that is one JSON object."""
    v = json_object(col)
    return (
        lines.select(v.alias("v"))
        .filter(F.col("v").isNotNull())
        .select(
            json_string_member(F.col("v"), "name").alias("name"),
            json_integer_member(F.col("v"), "age").alias("age"),
        )
    )


def parse_scores(lines: DataFrame, col: str = "line", keep_malformed: bool = False) -> DataFrame:
    """``name, score`` per line; ``keep_malformed`` keeps one all-NULL row for lines
    that are not JSON objects, so the row count equals the input's."""
    v = json_object(col)
    parsed = lines.select(v.alias("v"))
    if not keep_malformed:
        parsed = parsed.filter(F.col("v").isNotNull())
    return parsed.select(
        json_string_member(F.col("v"), "name").alias("name"),
        json_integer_member(F.col("v"), "score").alias("score"),
    )


def age_plus_ten(people: DataFrame) -> DataFrame:
    return people.select("name", "age", F.try_add("age", F.lit(10)).alias("age_plus_ten"))


def older_than(people: DataFrame, age: int = 20) -> DataFrame:
    return people.filter(F.col("age") > age).select("name", "age")


def count_by_age(people: DataFrame) -> DataFrame:
    """``age, n``: records per age; a missing age is its own (NULL) group."""
    return people.groupBy("age").agg(F.count(F.lit(1)).alias("n"))


def aged_between_as_maps(people: DataFrame, lo: int = 13, hi: int = 19) -> DataFrame:
    """``fields``: people with ``lo <= age <= hi``, each as a map of field name to text."""
    return people.filter(F.col("age").between(lo, hi)).select(
        F.create_map(
            F.lit("name"), F.col("name"), F.lit("age"), F.col("age").cast("string")
        ).alias("fields")
    )


def with_high_score(people: DataFrame, scores: DataFrame, min_score: int = 90) -> DataFrame:
    """People records whose name has at least one score ``>= min_score``; each
    person appears once per own record however many high scores exist."""
    high = scores.filter(F.col("score") >= min_score).select("name")
    return semi_join(people, high, "name").select("name", "age")


def join_people_scores(people: DataFrame, scores: DataFrame) -> DataFrame:
    """``name, age, score``: inner join on equal non-NULL names."""
    return people.join(scores, on="name", how="inner").select("name", "age", "score")


def high_scorers(people: DataFrame, scores: DataFrame, min_score: int = 90,
                 strict: bool = False) -> DataFrame:
    """Score records with ``score >= min_score`` (``>`` when ``strict``) joined to
    people by name.  The score filter runs before the join."""
    keep = F.col("score") > min_score if strict else F.col("score") >= min_score
    return join_people_scores(people, scores.filter(keep))


def people_scores_lists(people: DataFrame, scores: DataFrame) -> DataFrame:
    """``name, ages, scores``: cogroup of both sides by name, NULL name included."""
    return cogroup(people, scores, "name", "age", "score", "ages", "scores")


def lookup_by_age(spark: SparkSession, people: DataFrame, age: int = 30) -> DataFrame:
    """People whose age equals ``age``, with the value bound as a query parameter."""
    return catalog.query_with_params(
        spark, "SELECT name, age FROM {people} WHERE age = :age", {"age": age}, people=people
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.


def _people(spark: SparkSession, folder: str) -> DataFrame:
    return parse_people(read_table(spark, folder, "people_json"))


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return parse_scores(read_table(spark, folder, "score_json"))


def age_plus_ten_job(spark: SparkSession, folder: str) -> DataFrame:
    return age_plus_ten(_people(spark, folder))


def older_than_twenty_job(spark: SparkSession, folder: str) -> DataFrame:
    return older_than(_people(spark, folder), 20)


def count_by_age_job(spark: SparkSession, folder: str) -> DataFrame:
    return count_by_age(_people(spark, folder))


def teenagers_as_maps_job(spark: SparkSession, folder: str) -> DataFrame:
    return aged_between_as_maps(_people(spark, folder), 13, 19)


def score_json_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse_scores(read_table(spark, folder, "score_json"), keep_malformed=True)


def people_with_top_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return with_high_score(_people(spark, folder), _scores(spark, folder), 90)


def people_scores_join_job(spark: SparkSession, folder: str) -> DataFrame:
    return join_people_scores(_people(spark, folder), _scores(spark, folder))


def people_scores_cogroup_job(spark: SparkSession, folder: str) -> DataFrame:
    return people_scores_lists(_people(spark, folder), _scores(spark, folder))


def param_lookup_by_age_job(spark: SparkSession, folder: str, age: int = 30) -> DataFrame:
    return lookup_by_age(spark, _people(spark, folder), age)


def high_scorers_json_job(spark: SparkSession, folder: str, target: str | None = None,
                          min_score: int = 90) -> DataFrame:
    """Write people with a score ``>= min_score`` as JSON lines to ``target`` (which
    must not exist yet) and return the written rows read back with a fixed schema."""
    from weft.session import new_run_dir

    path = target or f"{new_run_dir(spark, 'high-scorers')}/json"
    result = high_scorers(_people(spark, folder), _scores(spark, folder), min_score)
    files.write_json(result, path, mode="error")
    return files.read_json(spark, path, schema="name string, age bigint, score bigint")


def json_names_to_parquet_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Append the ``name`` column of the people records to a Parquet folder and
    return the folder's content; a second run on the same folder doubles it."""
    from weft.session import new_run_dir

    path = target or f"{new_run_dir(spark, 'names')}/parquet"
    names = _people(spark, folder).select("name")
    files.write_parquet(names, path, mode="append")
    return spark.read.schema("name string").parquet(path)


def people_schema_inference_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land the people lines as JSON-lines files and read them back letting Spark infer
    the schema (conflicting member types widen to string; malformed lines go to
    ``_corrupt_record``)."""
    from weft.session import new_run_dir

    path = target or f"{new_run_dir(spark, 'people-json')}/lines"
    files.write_text(read_table(spark, folder, "people_json").select("line"), path)
    return files.read_json(spark, path)


def catalog_people_scores_job(spark: SparkSession, folder: str, database: str | None = None,
                              above: int = 90) -> DataFrame:
    """Load people and scores into catalog tables, join them by name keeping scores
    strictly above ``above``, save the managed table ``people_scores`` and read it
    back.  Without ``database`` a new database is made under the work folder."""
    from weft.session import new_run_dir

    db = database or catalog.create_database(spark, new_run_dir(spark, "catalog"))
    catalog.create_table(spark, db, "people", "name string, age bigint")
    catalog.create_table(spark, db, "scores", "name string, score bigint")
    catalog.load_table(_people(spark, folder), db, "people")
    catalog.load_table(_scores(spark, folder), db, "scores")
    joined = high_scorers(spark.table(f"{db}.people"), spark.table(f"{db}.scores"), above, strict=True)
    return catalog.save_table(spark, joined, db, "people_scores")
