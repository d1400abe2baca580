"""A search index over text files: which files hold a word, how often, and what it is worth.

Words are runs without white space (space, tab, carriage return, line feed), in lower case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.session import new_run_dir, staged
from weft.sources.lookup import read_lookup, write_lookup
from weft.sources.tables import read_table

BREAKS = "[ \\t\\r\\n]+"


def words_of(text: str) -> F.Column:
    """The words of a text, in order."""
    return F.filter(F.split(F.lower(text), BREAKS), lambda word: word != "")


def word_index(lines: DataFrame) -> DataFrame:
    """``word, path, n, first_line, weight``: one row for each word of each file.

    ``weight`` is ``n`` times the logarithm of how many files there are for each one that
    holds the word, so 0 for words of all files.  Words are counted before the shuffle.  The
    counts are stored, as they are read twice, and so is the number of files of each word: by
    its size Spark can tell whether the counts have to be shuffled again to meet it.
    """
    files = lines.select("path").distinct().count()
    found = staged(lines.select("path", "line_no", F.explode(words_of("line")).alias("word")).groupBy("word", "path").agg(
        F.count("*").alias("n"), F.min("line_no").alias("first_line")), "words-of-files")
    spread = staged(found.groupBy("word").agg(F.count("*").alias("holding")), "files-of-words")
    return found.join(spread, "word").select(
        "word", "path", "n", "first_line", (F.col("n") * F.ln(F.lit(files) / F.col("holding"))).alias("weight"))


def write_word_index(lines: DataFrame, path: str) -> DataFrame:
    """Write the index of ``lines`` to ``path``, laid out for single words, and return it read back."""
    index = word_index(lines)
    write_lookup(index, path, "word", "path")
    return read_lookup(lines.sparkSession, path, index.schema, "word")


def files_with(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The rows of one word (in lower case) from the index at ``path``, heaviest first."""
    schema = spark.createDataFrame([], "word string, path string, n bigint, first_line bigint, weight double").schema
    return read_lookup(spark, path, schema, "word", word).orderBy(F.desc("weight"), "path")


def text_search_index_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The index of ``text_lines``, written to ``target`` (a new folder under the work folder if left out)."""
    return write_word_index(read_table(spark, folder, "text_lines"), target or f"{new_run_dir(spark, 'word-index')}/index")
