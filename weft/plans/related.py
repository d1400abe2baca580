"""Shop items that the same users click.

Two items are alike when many of the users of either one clicked both.  A user with very many
items would make a pair of all of them, so pairs are only formed for users with few items.
The items of the other users are put in groups (crowds) that the same busy users clicked: between
two such groups all pairs have equally many busy users in common, which are counted once for the
groups, and only the best few items of a group can be among the most similar ones.  The
results are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators.ranking import top_rows_per_group
from weft.session import staged
from weft.sources.tables import read_table
from weft.streaming.click_streams import parse_category_clicks

BUSY_FROM = 200  # items of a user
SLICE = 1000  # bundles of one user that a task pairs with the user's other ones


def users_in_common(members: DataFrame, slice_size: int = SLICE) -> DataFrame:
    """``bundle, other, n``: how many users two bundles share (``bundle < other``, ``n`` above 0).

    ``members`` has ``user, bundle``, each pair once.  The bundles of a user are dealt into slices,
    each of which meets all of them, so that the pairs of a busy user are counted by many tasks.
    The slices of users with very many bundles are the same for all of them, one for each task:
    the pairs that such users share meet in one task and are added up before they are shuffled.
    Their bundles are copied less often than they would make pairs.
    """
    # few clicks make very many pairs, so the tasks are not to be merged by the size of what they read
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    busy = F.col("bundles") > 2 * tasks
    loads = members.groupBy("user").agg(F.count("*").alias("bundles")).select(
        "user", busy.alias("busy"), F.when(busy, tasks).otherwise(F.ceil(F.col("bundles") / slice_size)).alias("slices"))
    dealt = members.join(loads, "user")
    one = dealt.select("user", "busy", "bundle", F.pmod(F.xxhash64("bundle"), "slices").alias("slice"))
    all_of_them = dealt.select(
        "user", "busy", F.col("bundle").alias("other"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"))
    task = F.when(F.col("busy"), F.col("slice")).otherwise(F.pmod(F.xxhash64("user", "slice"), F.lit(tasks))).cast("int")
    one, all_of_them = (
        side.select("user", "slice", name, task.alias("task")).repartitionById(tasks, "task")
        for side, name in ((one, "bundle"), (all_of_them, "other")))
    return one.join(all_of_them, ["task", "user", "slice"]).where("bundle < other").groupBy("bundle", "other").agg(F.count("*").alias("n"))


def both_ways(half: DataFrame) -> DataFrame:
    """The rows ``bundle, other, ...`` and the same ones with the two exchanged."""
    rest = [c for c in half.columns if c not in ("bundle", "other")]
    return half.select("bundle", "other", *rest).unionByName(
        half.select(F.col("other").alias("bundle"), F.col("bundle").alias("other"), *rest))


def numbered(names: DataFrame, name: str) -> DataFrame:
    """``names`` with a column ``code``: numbers in the order of ``name``, with gaps."""
    return staged(names.orderBy(name).withColumn("code", F.monotonically_increasing_id()), "numbered")


def _best_of_busy_users(met: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``bundle, other``: for each item those that may be among its ``k`` most similar ones by the
    users with many items alone.

    ``items`` has ``code``, ``users`` and ``crowd``; ``met`` the users that two crowds share.
    """
    # with as many common users, the item with fewer users is more similar, then the smaller name;
    # one more than k, as an item may meet itself
    few = top_rows_per_group(items.where("crowd IS NOT NULL"), ["crowd"], [F.asc("users"), F.asc("code")], k + 1)
    offered = met.join(few.select(F.col("crowd").alias("other_crowd"), F.col("code").alias("other"), "users"), "other_crowd")
    chosen = top_rows_per_group(offered, ["crowd", "met"], [F.asc("users"), F.asc("other")], k + 1)
    return items.select("crowd", F.col("code").alias("bundle")).join(chosen.select("crowd", "other"), "crowd").where(
        "bundle <> other").select("bundle", "other")


def _similarities(clicks: DataFrame, k: int | None, busy_from: int) -> tuple[DataFrame, DataFrame]:
    """The items (``item, code``), and ``bundle, other, common_users, similarity`` of their codes."""
    pairs = staged(clicks.select("user", "item").distinct(), "user-items")
    loads = pairs.groupBy("user").agg(F.count("*").alias("items"))
    marked = pairs.join(loads, "user").withColumn("busy", F.col("items") >= (busy_from if k else 2**62))
    items = numbered(marked.groupBy("item").agg(
        F.count("*").alias("users"), F.count_if("busy").alias("busy"),
        F.bit_xor(F.when(F.col("busy"), F.xxhash64("user"))).alias("crowd_a"),
        F.bit_xor(F.when(F.col("busy"), F.xxhash64(F.lit(1), "user"))).alias("crowd_b")), "item")
    crowds = items.where("busy > 0").groupBy("busy", "crowd_a", "crowd_b").agg(F.min("code").alias("crowd"))
    items = staged(items.join(crowds, ["busy", "crowd_a", "crowd_b"], "left").select("item", "code", "users", "busy", "crowd"), "items")
    coded = marked.join(items.select("item", F.col("code").alias("bundle"), "crowd"), "item")

    common = users_in_common(coded.where("NOT busy").select("user", "bundle"))
    # a crowd is named for its first item, whose busy users are those of them all
    shared = users_in_common(coded.where("busy AND bundle = crowd").select("user", "bundle"))
    own = items.where("code = crowd").select(F.col("crowd").alias("bundle"), F.col("crowd").alias("other"), F.col("busy").alias("n"))
    met = staged(shared.unionByName(own), "crowds-met")
    if k:
        every = both_ways(met.where("bundle < other")).unionByName(met.where("bundle = other"))
        offered = _best_of_busy_users(every.toDF("crowd", "other_crowd", "met"), items, k).select(
            F.least("bundle", "other").alias("bundle"), F.greatest("bundle", "other").alias("other"), F.lit(0).cast("long").alias("n"))
        common = common.unionByName(offered).groupBy("bundle", "other").agg(F.max("n").alias("n"))
    own_crowd = F.coalesce("crowd", -1 - F.col("code"))  # those without one don't meet in one task
    one = items.select(F.col("code").alias("bundle"), "users", own_crowd.alias("crowd"))
    counted = common.join(one, "bundle").join(one.toDF("other", "other_users", "other_crowd"), "other").select(
        "bundle", "other", "n", (F.col("users") + F.col("other_users")).alias("users"),
        F.least("crowd", "other_crowd").alias("crowd"), F.greatest("crowd", "other_crowd").alias("other_crowd"),
    ).join(met.toDF("crowd", "other_crowd", "met"), ["crowd", "other_crowd"], "left").withColumn(
        "common_users", F.col("n") + F.coalesce("met", F.lit(0)))
    return items.select("item", "code"), both_ways(counted.select(
        "bundle", "other", "common_users", (F.col("common_users") / (F.col("users") - F.col("common_users"))).alias("similarity")))


def _named(similar: DataFrame, items: DataFrame) -> DataFrame:
    return similar.join(items.toDF("item", "bundle"), "bundle").join(items.toDF("related_item", "other"), "other")


def item_similarities(clicks: DataFrame, k: int | None = None, busy_from: int = BUSY_FROM) -> DataFrame:
    """``item, related_item, common_users, similarity`` of items that share a user.

    ``similarity`` is the share of the users of either item that clicked both.  With ``k``, some
    pairs are left out that can't be among the ``k`` most similar ones of ``item`` (ties by
    name).
    """
    items, similar = _similarities(clicks, k, busy_from)
    return _named(similar, items).select("item", "related_item", "common_users", "similarity")


def related_items(clicks: DataFrame, k: int = 10, busy_from: int = BUSY_FROM) -> DataFrame:
    """``item, rank, related_item, common_users, similarity``: the ``k`` most similar items of each
    item, ties by name; items that share no user with another have no row."""
    items, similar = _similarities(clicks, k, busy_from)
    best = top_rows_per_group(similar, ["bundle"], [F.desc("similarity"), F.asc("other")], k, rank="rank")  # codes follow names
    return _named(best, items).select("item", "rank", "related_item", "common_users", "similarity")


def related_items_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return related_items(parse_category_clicks(read_table(spark, folder, "category_clicks").select("line")), k)
