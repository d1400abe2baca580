"""Rankings and sorts: global top-k, per-group top-k, secondary sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.session import staged


def top_rows_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                       rank: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group under ``order``.

    ``row_number() <= n`` lets Spark insert a group limit before the shuffle, so a hot
    group sends at most ``n`` rows per task.  ``rank`` names an output column holding
    the 1-based position; without it no rank is output.
    """
    col = rank or "_rank"
    ranked = df.withColumn(col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    ranked = ranked.filter(F.col(col) <= n)
    return ranked if rank else ranked.drop(col)


def top_values_per_group(df: DataFrame, key: str, value: str, n: int, pad: bool = False,
                         out: str = "values") -> DataFrame:
    """``key, values``: the ``n`` greatest values per key in descending order,
    duplicates kept; ``pad`` fills short lists with NULL up to ``n`` slots."""
    top = top_rows_per_group(df, [key], [F.desc(value)], n)
    values = F.sort_array(F.collect_list(value), asc=False)
    grouped = top.groupBy(key).agg(values.alias(out))
    if pad:
        filler = F.array_repeat(F.lit(None).cast(df.schema[value].dataType), F.lit(n) - F.size(out))
        grouped = grouped.withColumn(out, F.concat(F.col(out), filler))
    return grouped


def all_values_per_group(df: DataFrame, key: str, value: str, out: str = "values") -> DataFrame:
    """``key, values``: every value of each key in ascending order, duplicates kept."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(out))


def top_n(df: DataFrame, order: Sequence[Column], n: int, cols: Sequence[str]) -> DataFrame:
    """``rank, *cols``: the first ``n`` rows under ``order``, numbered 1..n.

    Planned as a per-task top-n and a merge of at most ``n`` rows per task; nothing
    else is sorted.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *cols)


def secondary_sort(df: DataFrame, first: str, second: str, ascending: bool = True) -> DataFrame:
    """Total order on two columns, both ascending or both descending.

    A range-partitioned sort: each task sorts one key range, so the output is ordered
    across partitions without a single-task merge.  Rows with equal keys may come in
    any order, so a row id is added as a last sort key: a pair repeated millions of
    times is then split over several ranges instead of landing in one task.
    """
    tie = "_row_id"
    keyed = df.withColumn(tie, F.monotonically_increasing_id())
    if ascending:
        ordered = keyed.orderBy(F.asc(first), F.asc(second), F.asc(tie))
    else:
        ordered = keyed.orderBy(F.desc(first), F.desc(second), F.asc(tie))
    return ordered.drop(tie)


def group_limits(df: DataFrame, value: str, groups: int) -> list:
    """The upper limits of the first ``groups - 1`` of that many equal groups of all rows.

    Limit ``k`` is the greatest value up to which at most ``k / groups`` of the rows lie (NULL
    if there is none); equal values never part.  The values are counted, dealt out in
    ranges and summed within each range; the sums of whole ranges come first.  So no task sorts
    all of them, and only one number for each limit reaches the driver.
    """
    counts = df.groupBy(F.col(value).alias("value")).agg(F.count("*").alias("n"))
    ranged = staged(counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()), "ranges")
    sums = ranged.groupBy("range").agg(F.sum("n").alias("own"))
    before = sums.select("range", F.sum("own").over(Window.orderBy("range")).alias("upto"), "own")  # a row per range
    running = F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    upto = ranged.join(before, "range").select("value", (running + F.col("upto") - F.col("own")).alias("upto"))
    rows = before.agg(F.coalesce(F.max("upto"), F.lit(0))).first()[0]
    return list(upto.agg(*[
        F.max(F.when(groups * F.col("upto") <= k * rows, F.col("value"))).alias(f"limit_{k}") for k in range(1, groups)]).first())


def group_number(value: Column, limits: Sequence) -> Column:
    """The group of a value, from 1, by the limits that :func:`group_limits` found."""
    above = [F.lit(1) if limit is None else F.when(value > F.lit(limit), 1).otherwise(0) for limit in limits]
    return sum(above, F.lit(1)).cast("int")
