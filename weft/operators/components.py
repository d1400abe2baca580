"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.operators.relational import aggregate_for_rows, join_dealt
from weft.session import staged


def connected_components(edges: DataFrame, label: str = "components") -> DataFrame:
    """The smallest node id that each node of ``edges`` can reach.

    ``edges`` has two columns of node ids, in any order and direction; rows with a NULL
    and self-loops are ignored.  Returns ``id`` and ``component`` for every node that has
    an edge to another node.

    Alternates two rewrites until nothing changes: every node points its larger
    neighbours at its smallest one, then its smaller neighbours too.  Paths shrink by a
    factor in each round, the neighbours of a node are dealt over several tasks however many
    they are, and each round is staged on shared storage.
    """
    a, b = edges.columns[:2]
    links = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    links = staged(links, label)
    before = _fingerprint(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = aggregate_for_rows(both, "u", "v", F.min(F.least("u", "v")).alias("m"))
        larger = join_dealt(both.where("v > u"), smallest, "u", "v").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = aggregate_for_rows(larger, "u", "v", F.min("v").alias("m"))
        moved = join_dealt(larger, smallest, "u", "v").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = staged(smallest.select("u", F.col("m").alias("v")).unionByName(moved).distinct(), label)
        now = _fingerprint(links)
        if now == before:
            break
        before = now
    roots = links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)
