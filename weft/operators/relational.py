"""Joins and grouping across two inputs: cogroup, semi-join, blocklist exclusion, and groups of any size
joined with what is known of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 32  # parts that the rows of one key are dealt into


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
            left_out: str = "left_values", right_out: str = "right_values") -> DataFrame:
    """``key, left_out, right_out``: for every key on either side (NULL is one key),
    all values of each side as a sorted array; a side without the key gives ``[]``.

    Both sides are tagged and unioned, so one shuffle on ``key`` does the work of a
    full outer join of two grouped sides.  NULL values are kept (sorted first) by
    collecting one-field structs, which are never NULL themselves.
    """
    dtype_l = left.schema[left_value].dataType
    dtype_r = right.schema[right_value].dataType
    tagged = left.select(
        F.col(key).alias("_k"),
        F.struct(F.col(left_value).alias("v")).alias("_l"),
        F.lit(None).cast(f"struct<v:{dtype_r.simpleString()}>").alias("_r"),
    ).unionByName(
        right.select(
            F.col(key).alias("_k"),
            F.lit(None).cast(f"struct<v:{dtype_l.simpleString()}>").alias("_l"),
            F.struct(F.col(right_value).alias("v")).alias("_r"),
        )
    )
    return tagged.groupBy("_k").agg(
        F.transform(F.sort_array(F.collect_list("_l")), lambda s: s["v"]).alias(left_out),
        F.transform(F.sort_array(F.collect_list("_r")), lambda s: s["v"]).alias(right_out),
    ).withColumnRenamed("_k", key)


def semi_join(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` value occurs in ``keys`` (each row at most once)."""
    return df.join(keys.select(on), on=on, how="left_semi")


def blocked_names(blocklist: DataFrame, name: str = "name", flag: str = "flag") -> DataFrame:
    """Distinct names with at least one true flag; false and NULL flags never block."""
    return blocklist.filter(F.col(flag)).select(name).distinct()


def exclude_blocked(df: DataFrame, user: str, blocklist: DataFrame, name: str = "name",
                    flag: str = "flag") -> DataFrame:
    """Rows of ``df`` whose ``user`` is not blocked; repeats kept, never duplicated.

    A left anti join: repeated list entries cannot multiply rows.  The blocked set is
    broadcast only when Catalyst's size estimate is under the broadcast threshold;
    otherwise the join is shuffled.
    """
    blocked = blocked_names(blocklist, name, flag).withColumnRenamed(name, "_blocked")
    return df.join(blocked, df[user] == blocked["_blocked"], "left_anti")


def _slot(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(SLOTS)).cast("int")


def aggregate_for_rows(rows: DataFrame, key: str, deal_by: str, *values: Column) -> DataFrame:
    """One row per ``key`` with ``values``, and with the ``slots`` that :func:`join_dealt` needs."""
    return rows.withColumn("slot", _slot(deal_by)).groupBy(key).agg(*values, F.expr("bit_or(shiftleft(1L, slot))").alias("slots"))


def join_dealt(rows: DataFrame, groups: DataFrame, key: str, deal_by: str) -> DataFrame:
    """``rows`` joined with the row of ``groups`` for their ``key``.

    The rows of a key are dealt into slots by the value of ``deal_by``, and its group is sent to each
    slot in use, so a key that holds most rows is not sorted in one task.
    """
    used = F.filter(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda k: F.getbit("slots", k) == 1)
    sent = groups.withColumn("slot", F.explode(used)).drop("slots")
    return rows.withColumn("slot", _slot(deal_by)).join(sent, [key, "slot"]).drop("slot")
