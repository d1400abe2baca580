"""Integer pair lines ``first second``: secondary sorts, top-n and a schema-merged
partitioned layout.

Parsing: trailing spaces removed, split at single spaces, exactly two fields that are
both 32-bit integers; other lines are skipped and repeats stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.parse import strict_int
from weft.functions.text import split_all, strip_trailing
from weft.operators.ranking import secondary_sort, top_n
from weft.sources import files
from weft.sources.tables import read_table


def parse_pairs(lines: DataFrame, col: str = "line") -> DataFrame:
    """``first, second, line`` for every valid line (``line`` is the original text)."""
    fields = split_all(strip_trailing(col), " ")
    parsed = lines.select(F.col(col).alias("line"), fields.alias("f")).filter(F.size("f") == 2)
    return parsed.select(
        strict_int(F.col("f")[0]).alias("first"), strict_int(F.col("f")[1]).alias("second"), "line"
    ).filter(F.col("first").isNotNull() & F.col("second").isNotNull())


def top_lines(lines: DataFrame, n: int = 5, col: str = "line") -> DataFrame:
    """``rank, line``: the ``n`` greatest lines as text (code-point order, so 9 > 10)."""
    return top_n(lines.select(F.col(col).alias("line")), [F.desc("line")], n, ["line"])


def top_first_numbers(pairs: DataFrame, n: int = 5) -> DataFrame:
    """``rank, value``: the ``n`` greatest first numbers, compared as integers."""
    return top_n(pairs.select(F.col("first").alias("value")), [F.desc("value")], n, ["value"])


def write_two_layouts(pairs: DataFrame, path: str) -> None:
    """Write even-first pairs under ``key=1`` as ``single, double`` and odd-first pairs
    under ``key=2`` as ``single, triple``: two partitions with different columns."""
    even = pairs.filter(F.col("first") % 2 == 0)
    odd = pairs.filter(F.col("first") % 2 != 0)
    files.write_parquet(even.select(F.col("first").alias("single"), F.col("second").alias("double")),
                        f"{path}/key=1", mode="error")
    files.write_parquet(odd.select(F.col("first").alias("single"), F.col("second").alias("triple")),
                        f"{path}/key=2", mode="error")


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return parse_pairs(read_table(spark, folder, "pair_lines"))


def top_five_lines_job(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return top_lines(read_table(spark, folder, "pair_lines"), n)


def top_five_numbers_job(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return top_first_numbers(_pairs(spark, folder), n)


def secondary_sort_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return secondary_sort(_pairs(spark, folder), "first", "second", ascending=True)


def secondary_sort_pairs_desc_job(spark: SparkSession, folder: str) -> DataFrame:
    return secondary_sort(_pairs(spark, folder), "first", "second", ascending=False)


def merged_schema_partitions_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the two layouts and read the folder back with one merged schema."""
    from weft.session import new_run_dir

    path = target or f"{new_run_dir(spark, 'merged')}/pairs"
    write_two_layouts(_pairs(spark, folder), path)
    merged = files.read_merged(spark, path)
    return merged.select(
        F.col("single").cast("int"), F.col("double").cast("int"), F.col("triple").cast("int"),
        F.col("key").cast("int"),
    )
