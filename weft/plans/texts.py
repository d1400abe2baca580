"""Text-file jobs over ``path, line_no, line`` rows: word and line counts, tokens,
lengths and the most frequent words.

Words: each line is split at single spaces (U+0020); trailing empty pieces are
dropped while leading and inner ones are kept as the empty word; an empty line is one
empty word and a line of only spaces has none.  Tabs and carriage returns are
ordinary characters and nothing is case-folded or normalised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.text import code_points, utf16_units
from weft.functions.udfs import counted_by_udf
from weft.operators.text import line_count, most_frequent, tokenize, word_count
from weft.sources import files
from weft.sources.tables import read_table


def token_rows(lines: DataFrame) -> DataFrame:
    """``path, line_no, position, word``: one row per word occurrence."""
    return tokenize(lines, "line", keep=("path", "line_no"), with_position=True).select(
        "path", "line_no", F.col("position").cast("int"), "word"
    )


def line_lengths(lines: DataFrame) -> DataFrame:
    """``path, line_no, chars, utf16_units``: code points and UTF-16 units per line."""
    return lines.select(
        "path", "line_no", code_points("line").alias("chars"), utf16_units("line").alias("utf16_units")
    )


def top_words(lines: DataFrame, k: int = 3) -> DataFrame:
    """``rank, word, n``: the ``k`` most frequent non-empty words, ties by word."""
    counts = word_count(lines, "line").filter(F.col("word") != "")
    return most_frequent(counts, "word", k)


def word_count_of_files(spark: SparkSession, path: str) -> DataFrame:
    """``word, n`` over text files read line by line (lines end at newline only)."""
    return word_count(files.read_text(spark, path), "line")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def text_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return word_count(_lines(spark, folder), "line")


def text_line_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return line_count(_lines(spark, folder), "line")


def word_token_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return token_rows(_lines(spark, folder))


def most_frequent_words_job(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return top_words(_lines(spark, folder), k)


def line_lengths_job(spark: SparkSession, folder: str) -> DataFrame:
    return line_lengths(_lines(spark, folder))


def udf_word_length_and_count_job(spark: SparkSession, folder: str) -> DataFrame:
    words = tokenize(_lines(spark, folder), "line")
    return counted_by_udf(spark, words, "word")
