"""Shop items for each user: those that best fit what the user clicked.

Items that exactly the same users clicked are alike in every comparison, so they are treated as
one bundle.  That keeps a user who clicked a large part of the shop, most of it things nobody else
looked at, from making a pair of all of them.  The results are exact.

A few busy users make most items similar, so nearly every item has a score for every user.  These
scores are added up in blocks of users and items, of which only the best leave a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.columns import SCORE_SHIFT, SCORE_STEPS, without_noise
from weft.operators.ranking import top_rows_per_group
from weft.plans.related import SLICE, both_ways, numbered, users_in_common
from weft.session import staged
from weft.sources.tables import read_table
from weft.streaming.click_streams import parse_category_clicks

CROWD = ["users", "crowd_a", "crowd_b"]  # number and 128-bit hash of the users of an item
CELLS = 4_000_000  # similarities that a task holds at once
CLICKS = 1_000_000  # pairs of a user and a bundle that a task scores


def _similarities(members: DataFrame, slice_size: int) -> DataFrame:
    """``bundle, other, similarity`` of bundles that share a user (``bundle < other``)."""
    common = users_in_common(members, slice_size)
    sizes = members.select("bundle", "users").distinct()
    share = F.col("n") / (F.col("users") + F.col("other_users") - F.col("n"))
    return common.join(sizes, "bundle").join(
        sizes.select(F.col("bundle").alias("other"), F.col("users").alias("other_users")), "other"
    ).select("bundle", "other", share.alias("similarity"))


def _best_in_block(k: int, cells: int):
    """For each user of a block, the ``k`` best of the bundles ``other`` that the user never clicked."""

    def best(similar: pa.Table, clicked: pa.Table) -> pa.Table:
        names = clicked["user"].combine_chunks().dictionary_encode()
        order = np.argsort(names.indices.to_numpy(), kind="stable")
        users, bundle, items = (x[order] for x in (names.indices.to_numpy(), clicked["bundle"].to_numpy(), clicked["items"].to_numpy()))
        bundles, row = np.unique(similar["bundle"].to_numpy(), return_inverse=True)
        others, column = np.unique(similar["other"].to_numpy(), return_inverse=True)
        found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))]
        if len(users) and len(others):
            matrix = np.zeros((len(bundles) + 1, len(others)))  # the last row is for bundles without similar ones here
            matrix[row, column] = similar["similarity"].to_numpy()
            at = np.searchsorted(bundles, bundle)
            at[bundles[np.minimum(at, len(bundles) - 1)] != bundle] = len(bundles)
            own = np.minimum(np.searchsorted(others, bundle), len(others) - 1)
            starts = np.flatnonzero(np.diff(users, prepend=-1))
            ends = np.append(starts[1:], len(users))
            step = max(1, cells // len(others) // 8)
            for first in range(0, len(starts), step):
                begin, end = starts[first:first + step], ends[first:first + step]
                scores = np.zeros((len(begin), len(others)))
                for u, (a, b) in enumerate(zip(begin, end)):
                    scores[u] = items[a:b] @ matrix[at[a:b]]
                a, b = begin[0], end[-1]
                mine = others[own[a:b]] == bundle[a:b]
                scores[np.repeat(np.arange(len(begin)), end - begin)[mine], own[a:b][mine]] = 0
                steps = np.where(scores > 0, np.rint(scores * SCORE_STEPS + SCORE_SHIFT), -1)
                least = np.partition(steps, -k, axis=1)[:, -k] if len(others) > k else np.zeros(len(begin))
                u, c = np.nonzero(steps >= np.maximum(least, 0)[:, None])
                ranked = np.lexsort((c, -steps[u, c], u))  # ties by name, as numbers follow names
                u, c = u[ranked], c[ranked]
                kept = np.arange(len(u)) - np.searchsorted(u, u) < k
                found.append((users[begin[u[kept]]], others[c[kept]], scores[u[kept], c[kept]]))
        user, other, score = (np.concatenate(x) for x in zip(*found))
        return pa.table({"user": names.dictionary.take(pa.array(user)), "other": other, "score": score})

    return best


def _best_bundles(members: DataFrame, similar: DataFrame, k: int, cells: int, clicks: int) -> DataFrame:
    """``user, other, score``: the best bundles of each user among those never clicked, ``k`` at least
    if there are so many.

    Users and bundles are dealt into blocks, so that the similarities of a block fit in a task.
    """
    bundles, rows = members.agg(F.count_distinct("bundle"), F.count("*")).first()
    columns, blocks = max(1, -(-bundles * bundles // cells)), max(1, -(-rows // clicks))

    def dealt(rows: DataFrame, key: str, own: str, n: int, other: str, copies: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64(key), F.lit(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    return dealt(similar, "other", "column", columns, "block", blocks).groupBy("column", "block").cogroup(
        dealt(members.select("user", "bundle", "items"), "user", "block", blocks, "column", columns).groupBy("column", "block")
    ).applyInArrow(_best_in_block(k, cells), "user string, other bigint, score double")


def recommended_items(clicks: DataFrame, k: int = 10, slice_size: int = SLICE, cells: int = CELLS,
                      clicks_at_once: int = CLICKS) -> DataFrame:
    """``user, rank, item, score``: the ``k`` items that fit each user best among those never clicked.

    Two items are similar by the share of the users of either one that clicked both.  An
    item's score is the sum of its similarities to all items of the user; ties go by name.
    Users with nothing to recommend have no row.  The other parameters bound what one task
    holds and change no result.
    """
    pairs = staged(clicks.select("user", "item").distinct(), "user-items")
    items = staged(pairs.groupBy("item").agg(
        F.count("*").alias("users"), F.bit_xor(F.xxhash64("user")).alias("crowd_a"),
        F.bit_xor(F.xxhash64(F.lit(1), "user")).alias("crowd_b")), "items")
    bundles = numbered(items.groupBy(*CROWD).agg(F.min("item").alias("first"), F.count("*").alias("items")), "first")
    members = staged(  # in order, as equal names that follow each other take little room wherever the rows are copied to
        pairs.join(bundles, F.col("item") == F.col("first")).select("user", F.col("code").alias("bundle"), "users", "items")
        .orderBy("user", "bundle"), "user-bundles")
    similar = both_ways(staged(_similarities(members, slice_size), "similarities"))  # staged first, so pairs are counted once

    # a bundle is named for its first item, so the k best bundles hold the k best items
    best = top_rows_per_group(
        _best_bundles(members, similar, k, cells, clicks_at_once), ["user"], [without_noise("score").desc(), F.asc("other")], k)
    first = top_rows_per_group(items, CROWD, [F.asc("item")], k).join(bundles, CROWD).select(F.col("code").alias("other"), "item")
    offered = best.join(first, "other")
    return top_rows_per_group(offered, ["user"], [without_noise("score").desc(), F.asc("item")], k, rank="rank").select(
        "user", "rank", "item", "score")


def recommended_items_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return recommended_items(parse_category_clicks(read_table(spark, folder, "category_clicks").select("line")), k)
