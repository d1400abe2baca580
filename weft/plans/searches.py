"""Search-log jobs: hourly keyword counts, suggestions while typing, and answers from text files.

A search line is ``keyword,yyyy-MM-dd HH:mm:ss``; the keyword is the text before the
first comma (the whole line if there is none).  The hourly counts take it exactly as written.
Hours are UTC hours of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.columns import without_noise
from weft.functions.text import before_first
from weft.operators.ranking import top_rows_per_group
from weft.plans.text_index import word_index, words_of
from weft.session import new_run_dir, staged
from weft.sources.lookup import read_lookup, write_lookup
from weft.sources.tables import read_table

HOUR_SECONDS = 3600
DAY_SECONDS = 86_400
SLICE = 1_000_000  # keywords that a task tries on one file


def keyword_trends(searches: DataFrame) -> DataFrame:
    """``keyword, hour_start, n, previous_day_n, change``: searches per keyword and
    hour, the count of the same hour one day earlier (0 when there were none) and the
    difference.

    Both sides of the comparison come from one aggregate; the join pairs each hour
    with the hour 24 h earlier on (keyword, hour), so a hot keyword's hours spread
    over tasks like any other key.
    """
    hour = F.floor(F.unix_seconds("arrival_ts") / F.lit(HOUR_SECONDS)) * F.lit(HOUR_SECONDS)
    counts = searches.groupBy(before_first("line", ",").alias("keyword"), hour.alias("hour_s")).agg(
        F.count(F.lit(1)).alias("n")
    )
    previous = counts.select(
        "keyword", (F.col("hour_s") + F.lit(DAY_SECONDS)).alias("hour_s"), F.col("n").alias("previous_day_n")
    )
    joined = counts.join(previous, ["keyword", "hour_s"], "left")
    return joined.select(
        "keyword",
        F.timestamp_seconds("hour_s").alias("hour_start"),
        "n",
        F.coalesce("previous_day_n", F.lit(0)).alias("previous_day_n"),
        (F.col("n") - F.coalesce("previous_day_n", F.lit(0))).alias("change"),
    )


def keyword_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    return keyword_trends(read_table(spark, folder, "search_log"))


def search_suggestions(searches: DataFrame, k: int = 10) -> DataFrame:
    """``prefix, rank, keyword, searches``: the ``k`` most searched keywords that begin with each prefix.

    Case and outer spaces of a keyword don't matter; ties go by keyword.  Keywords are counted
    before they are spread over their prefixes, and each task sends at most ``k`` of them for
    a prefix, however many begin with it.
    """
    keyword = F.lower(F.trim(before_first("line", ",")))
    counts = searches.groupBy(keyword.alias("keyword")).agg(F.count("*").alias("searches")).where("keyword <> ''")
    length = F.explode(F.sequence(F.lit(1), F.char_length("keyword")))
    spread = counts.select("*", length.alias("length")).select(
        F.substring("keyword", F.lit(1), F.col("length")).alias("prefix"), "keyword", "searches")
    return top_rows_per_group(spread, ["prefix"], [F.desc("searches"), F.asc("keyword")], k, rank="rank").select(
        "prefix", "rank", "keyword", "searches")


def suggestions_for(spark: SparkSession, path: str, typed: str) -> DataFrame:
    """The suggestions for what was typed so far, from the table at ``path``, best first."""
    schema = spark.createDataFrame([], "prefix string, rank int, keyword string, searches bigint").schema
    return read_lookup(spark, path, schema, "prefix", typed.lstrip(" ").lower()).orderBy("rank")


def search_suggestions_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The suggestions of ``search_log``, written to ``target`` for lookups of single prefixes (a new
    folder under the work folder if left out) and read back."""
    table = search_suggestions(read_table(spark, folder, "search_log"))
    path = target or f"{new_run_dir(spark, 'suggestions')}/table"
    write_lookup(table, path, "prefix", "rank")
    return read_lookup(spark, path, table.schema, "prefix")


def _files_with_all_words(tried: DataFrame, held: DataFrame, slices: int) -> DataFrame:
    """``keyword, path, score`` of the pairs in ``tried`` (``keyword, path``) whose file holds all words of the keyword.

    ``held`` has ``word, path, weight``.  The keywords to try on a file meet its words in one task,
    so nothing is shuffled once they are split into words.  Very many keywords are dealt into slices,
    each with a task of its own for the file.
    """
    tasks = int(held.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = min(max(slices, 1), tasks)

    def dealt(rows: DataFrame, number: F.Column) -> DataFrame:
        return rows.withColumn("slice", number).withColumn(
            "task", F.pmod(F.xxhash64("path") + F.col("slice"), F.lit(tasks)).cast("int")).drop("slice").repartitionById(tasks, "task")

    words = F.array_distinct(F.split("keyword", " "))
    wanted = dealt(tried, F.pmod(F.xxhash64("keyword"), F.lit(slices))).withColumn("word", F.explode(words))
    # a task has each searched word of its files once, far less than what is looked up there
    there = dealt(held, F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))).hint("shuffle_hash")
    return wanted.join(there, ["word", "path", "task"]).groupBy("task", "keyword", "path").agg(
        F.count("*").alias("n"), F.sum("weight").alias("score")).where(F.col("n") == F.size(words)).select("keyword", "path", "score")


def search_answers(searches: DataFrame, lines: DataFrame, k: int = 10, slice_size: int = SLICE) -> DataFrame:
    """``keyword, searches, matches, rank, path, score``: the ``k`` best files for every keyword.

    A file matches when it holds all words of the keyword; its score is the sum of their weights
    in the word index, ties by path.  A keyword without matches has one row with ``matches``
    and ``rank`` 0.  Words are in lower case, and one space stands between them.

    Only the files that hold a keyword's rarest word are looked at, so a word of nearly all
    files costs nothing beside a rarer one.  A task tries about ``slice_size`` keywords on a file
    at most, which changes no result.
    """
    keyword = F.array_join(words_of(before_first("line", ",")), " ")
    asked = staged(searches.groupBy(keyword.alias("keyword")).agg(F.count("*").alias("searches")).where("keyword <> ''"), "keywords")
    words = asked.select("keyword", F.explode(F.array_distinct(F.split("keyword", " "))).alias("word"))
    held = staged(word_index(lines).join(words.select("word").distinct(), "word", "left_semi").select("word", "path", "weight"), "held-words")

    spread = words.join(held.groupBy("word").agg(F.count("*").alias("files")), "word", "left")
    rarest = spread.groupBy("keyword").agg(
        F.count("*").alias("words"), F.count("files").alias("known"), F.min_by("word", F.struct("files", "word")).alias("word")
    ).where("known = words")
    # merged, the files of a keyword stay together and take little room in the shuffle
    tried = rarest.hint("merge").join(held.select("word", "path"), "word").select("keyword", "path")
    found = staged(_files_with_all_words(tried, held, -(-asked.count() // slice_size)), "answers")

    best = top_rows_per_group(found, ["keyword"], [without_noise("score").desc(), F.asc("path")], k, rank="rank")
    matches = found.groupBy("keyword").agg(F.count("*").alias("matches"))
    return asked.join(matches, "keyword", "left").join(best, "keyword", "left").select(
        "keyword", "searches", F.coalesce("matches", F.lit(0).cast("long")).alias("matches"),
        F.coalesce("rank", F.lit(0)).alias("rank"), "path", "score")


def search_answers_job(spark: SparkSession, folder: str) -> DataFrame:
    return search_answers(read_table(spark, folder, "search_log"), read_table(spark, folder, "text_lines"))
