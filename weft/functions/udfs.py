"""User functions callable from SQL: a scalar string length and a row-counting aggregate.

Both are Arrow-batched pandas UDFs.  A pandas aggregate has no partial stage of its own, so
:func:`counted_by_udf` first lets Spark count equal words where they are read, and the
aggregate takes each word with the number of rows it stands for.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf

LENGTH_FUNCTION = "computeLength"
COUNT_FUNCTION = "wordcount"


def code_point_length(values: pd.Series) -> pd.Series:
    """Length in Unicode code points; NULL for NULL."""
    return values.str.len().astype("Int32")


def count_rows(values: pd.Series, *copies: pd.Series) -> int:
    """Number of rows in the group, NULL values included.

    With a second column, a row counts as often as that column says.
    """
    return int(copies[0].sum()) if copies else len(values)


def register_scalar(spark: SparkSession, name: str = LENGTH_FUNCTION):
    """Register the code-point length function for SQL under ``name``."""
    return spark.udf.register(name, pandas_udf(code_point_length, "int"))


def register_aggregate(spark: SparkSession, name: str = COUNT_FUNCTION):
    """Register the row-counting aggregate for SQL under ``name``."""
    return spark.udf.register(name, pandas_udf(count_rows, "bigint"))


def counted_by_udf(spark: SparkSession, words: DataFrame, col: str = "word") -> DataFrame:
    """``word, n, length`` computed in SQL with the registered user functions.

    Python sees one row for each distinct word, however often it occurs.  Both groupings
    use the same shuffle.
    """
    register_scalar(spark)
    register_aggregate(spark)
    return spark.sql(
        f"""
        SELECT word, n, {LENGTH_FUNCTION}(word) AS length
        FROM (
          SELECT word, {COUNT_FUNCTION}(word, copies) AS n
          FROM (SELECT {col} AS word, SUM(1) AS copies FROM {{words}} GROUP BY {col})
          GROUP BY word
        )
        """,
        words=words,
    )
