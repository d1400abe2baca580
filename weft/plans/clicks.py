"""Batch jobs over clicks: product click lines ``user item category``, and accounts that click ads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.functions.text import before_first, split_all
from weft.operators.components import connected_components
from weft.operators.relational import aggregate_for_rows, exclude_blocked, join_dealt
from weft.session import staged
from weft.sources.tables import read_table
from weft.streaming.click_streams import parse_ad_click_lines, parse_category_clicks


def click_user(line: str = "line"):
    """The user of a click line: text before its first space (whole line if none)."""
    return before_first(line, " ")


def drop_blocked_clicks(clicks: DataFrame, blocklist: DataFrame) -> DataFrame:
    """``line, arrival_ts``: clicks whose user is not blocked (exact name, a true flag)."""
    with_user = clicks.withColumn("_user", click_user("line"))
    return exclude_blocked(with_user, "_user", blocklist).select("line", "arrival_ts")


def utc_day(ts: str):
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / F.lit(86_400)).cast("int"))


def daily_top_items(clicks: DataFrame, k: int = 3) -> DataFrame:
    """``day, category, rank, item, clicks``: the ``k`` most clicked items per category
    and UTC day of arrival, ties by item; lines without exactly three fields are
    skipped.  Counting aggregates map-side, and the ranking keeps at most ``k`` rows
    per (day, category) in each task before its shuffle."""
    counts = (
        parse_category_clicks(clicks)
        .groupBy(utc_day("arrival_ts").alias("day"), "category", "item")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    order = Window.partitionBy("day", "category").orderBy(F.desc("clicks"), F.asc("item"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("day", "category", "rank", "item", "clicks")
    )


def category_top_items_daily_job(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return daily_top_items(read_table(spark, folder, "category_clicks"), k)


def exclude_blocked_clicks_job(spark: SparkSession, folder: str) -> DataFrame:
    return drop_blocked_clicks(read_table(spark, folder, "category_clicks"),
                               read_table(spark, folder, "block_list"))


def linked_accounts(clicks: DataFrame, cap: int = 100) -> DataFrame:
    """``user_id, group_id, accounts``: accounts that clicked ads from the same addresses, directly or
    through other accounts, with the smallest one of the group and its size.

    An address with over ``cap`` clicks on any UTC day of arrival links nobody.  The accounts of an
    address are each linked to the smallest one of them, so many accounts cost one edge each, never a
    pair, and an address that only one account uses costs none.
    """
    busy = clicks.where("ip IS NOT NULL").groupBy("ip", utc_day("arrival_ts").alias("day")).agg(
        F.count("*").alias("n")).where(F.col("n") > cap).select("ip").distinct()
    used = clicks.where("ip IS NOT NULL AND user_id <> 'null'").select("ip", "user_id").distinct()
    smallest = F.min("user_id").over(Window.partitionBy("ip"))
    edges = used.join(busy, "ip", "left_anti").select("user_id", smallest.alias("smallest")).where("user_id <> smallest")
    found = staged(connected_components(edges), "linked-accounts")
    sizes = aggregate_for_rows(found, "component", "id", F.count("*").alias("accounts"))
    return join_dealt(found, sizes, "component", "id").select(
        F.col("id").alias("user_id"), F.col("component").alias("group_id"), "accounts")


def linked_accounts_job(spark: SparkSession, folder: str, cap: int = 100) -> DataFrame:
    return linked_accounts(read_table(spark, folder, "ad_click_log").select("user_id", "ip", "arrival_ts"), cap)


def region_report(clicks: DataFrame, cap: int = 100) -> DataFrame:
    """``day, province, city, ad_id, clicks, valid_clicks`` of parsed ad clicks with ``arrival_ts``.

    A click is valid when its address has at most ``cap`` clicks that UTC day.  Case and outer
    spaces of a region don't matter.  Clicks are first counted for each address and ad, so an
    address with very many clicks is a few rows from then on.
    """
    per_address = clicks.groupBy(
        utc_day("arrival_ts").alias("day"), "ip", F.lower(F.trim("province")).alias("province"), F.lower(F.trim("city")).alias("city"), "ad_id",
    ).agg(F.count("*").alias("clicks"))
    loads = per_address.groupBy("day", "ip").agg(F.sum("clicks").alias("all"))
    return per_address.join(loads, ["day", "ip"]).groupBy("day", "province", "city", "ad_id").agg(
        F.sum("clicks").alias("clicks"), F.coalesce(F.sum(F.when(F.col("all") <= cap, F.col("clicks"))), F.lit(0)).alias("valid_clicks"))


def write_region_report(messages: DataFrame, target: str, cap: int = 100) -> DataFrame:
    """The :func:`region_report` of tab-separated messages ``line, arrival_ts``; those without exactly six
    fields are written to ``target/malformed``."""
    messages.where(F.size(split_all("line", "\t")) != 6).write.parquet(f"{target}/malformed")
    return region_report(parse_ad_click_lines(messages), cap)
