"""Grouped counts and sums: rows per key, distinct counts, sums, maxima, groups with
an exact size, distinct rows and value lists.

All but the value lists are algebraic, so Spark aggregates map-side and a hot key
costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], out: str = "n") -> DataFrame:
    """Rows per key; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def distinct_count_by(df: DataFrame, keys: Sequence[str], col: str, out: str = "n") -> DataFrame:
    """Exact number of distinct non-NULL ``col`` values per key."""
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(out))


def sum_by(df: DataFrame, keys: Sequence[str], col: str, out: str = "total") -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(col).alias(out))


def max_by_group(df: DataFrame, keys: Sequence[str], col: str, out: str = "max") -> DataFrame:
    return df.groupBy(*keys).agg(F.max(col).alias(out))


def groups_having(df: DataFrame, keys: Sequence[str], n: int = 1) -> DataFrame:
    """Keys with exactly ``n`` rows."""
    return count_by(df, keys, "_n").filter(F.col("_n") == n).select(*keys)


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def group_values(df: DataFrame, key: str, value: str, out: str = "values") -> DataFrame:
    """All values per key, sorted, duplicates and NULLs kept (NULLs first).

    Values are collected as one-field structs, which are never NULL, so NULL values
    survive ``collect_list``.
    """
    collected = F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"))))
    return df.groupBy(key).agg(F.transform(collected, lambda s: s["v"]).alias(out))


def count_rows(df: DataFrame, out: str = "n") -> DataFrame:
    """One row with the number of rows (0 for an empty input)."""
    return df.agg(F.count(F.lit(1)).alias(out))
