"""``name score`` text lines: per-name lists, top scores and flags.

Parsing: trailing spaces are removed, the line is split at single spaces, and a
valid line has exactly two fields, a name and a 32-bit integer score (optional minus
sign, digits only).  Other lines (tabs, missing or non-numeric scores, empty lines)
are skipped; repeated lines count each time.  Names compare exactly.

Five handles are hot.  Per-name top-k runs ``row_number`` under a limit, which Spark
evaluates per task before the shuffle, so a hot name ships at most ``n`` rows per
task; the full per-name lists are the requested result and are built with partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.parse import strict_int
from weft.functions.text import split_all, strip_trailing
from weft.operators.ranking import all_values_per_group, top_rows_per_group, top_values_per_group
from weft.sources.tables import read_table


def parse_score_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """``name, score`` for every valid line."""
    fields = split_all(strip_trailing(col), " ")
    parsed = lines.select(fields.alias("f")).filter(F.size("f") == 2)
    return parsed.select(
        F.col("f")[0].alias("name"), strict_int(F.col("f")[1], 32).alias("score")
    ).filter(F.col("score").isNotNull())


def top_scores_per_name(scores: DataFrame, n: int = 5, pad: bool = False) -> DataFrame:
    """``name, scores``: the ``n`` greatest scores per name, descending, duplicates kept;
    ``pad`` makes every list exactly ``n`` long with trailing NULLs."""
    return top_values_per_group(scores, "name", "score", n, pad=pad, out="scores")


def score_lists(scores: DataFrame) -> DataFrame:
    """``name, scores``: all scores of each name, ascending, duplicates kept."""
    return all_values_per_group(scores, "name", "score", out="scores")


def top_score_rows(scores: DataFrame, n: int = 4) -> DataFrame:
    """``name, score``: each name's ``n`` highest-scoring rows, without a rank column."""
    return top_rows_per_group(scores, ["name"], [F.desc("score")], n).select("name", "score")


def flag_even(scores: DataFrame) -> DataFrame:
    """``name, score, even``: whether the score divides by 2 (negatives included)."""
    return scores.select("name", "score", (F.col("score") % 2 == 0).alias("even"))


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return parse_score_lines(read_table(spark, folder, "score_lines"))


def top_scores_per_name_job(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Top ``n`` scores per name, rows ordered by name."""
    return top_scores_per_name(_scores(spark, folder), n).orderBy("name")


def padded_top_scores_per_name_job(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return top_scores_per_name(_scores(spark, folder), n, pad=True)


def name_score_lists_job(spark: SparkSession, folder: str) -> DataFrame:
    return score_lists(_scores(spark, folder))


def top_four_scores_window_job(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    return top_score_rows(_scores(spark, folder), n)


def flag_even_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return flag_even(_scores(spark, folder))
