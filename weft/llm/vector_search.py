"""Nearest vectors by cosine, through randomly rotated one-bit codes.

Vectors are put into lists by their nearest centroid.  Within a list, a vector is coded
as the signs of its randomly rotated distance from the centroid, with two correction
scalars.  The codes give an estimate of each cosine and a bound on its error, and only
vectors whose bound reaches the best ones are compared further: by a matrix product, whose
rounding leaves a few that are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRAIN_PER_LIST = 64  # sampled vectors for each centroid
LISTS = 32
BLOCK = 8192  # vectors, and
QUERY_BLOCK = 512  # queries, that one task compares at once
STEP = 32  # queries whose exact comparisons are made together
ROUNDING = 1e-9  # more than a cosine from a matrix product can be off
ERROR_WIDTH = 3.0  # standard deviations in the error bound


def usable(vectors: DataFrame) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the vectors that have a direction."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("id").isNotNull() & F.col("vector").isNotNull()).select(
        "id", F.col("vector").cast("array<double>").alias("vector")).where(finite & F.exists("vector", lambda x: x != 0))


def _directions(column) -> np.ndarray:
    x = np.array(column.tolist(), dtype=np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # no overflow in the squares
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _centroids(sample: np.ndarray, lists: int, rng: np.random.Generator) -> np.ndarray:
    centres = sample[rng.permutation(len(sample))[:lists]]
    for _ in range(8):
        nearest = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        sizes = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1e-300), centres)
    return centres


def _search_block(vectors: pd.DataFrame, queries: pd.DataFrame, centres: np.ndarray, rotation: np.ndarray, k: int):
    """The k nearest of a block of one list for each query of a block."""
    ids, x = vectors["id"].to_numpy(), _directions(vectors["vector"])
    asked, q = queries["id"].to_numpy(), _directions(queries["vector"])
    centre, size = centres[int(vectors["list"].iloc[0])], x.shape[1]
    rest = x - centre
    length = np.sqrt((rest * rest).sum(axis=1))
    turned = rest @ rotation / np.maximum(length, 1e-12)[:, None]
    codes = np.packbits(turned > 0, axis=1)
    match = np.maximum(np.abs(turned).sum(axis=1) / np.sqrt(size), 1e-6)  # of a code with its vector
    error = ERROR_WIDTH * length * np.sqrt(np.maximum(1 - match**2, 0) / match**2 / max(size - 1, 1))

    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    guess = (q @ rotation).astype(np.float32) @ signs.T / np.sqrt(size)
    guess = guess * (length / match) + (q @ centre)[:, None]
    width = np.where(length < 1e-6, 1e-5, error + 1e-5)
    raw = np.array(vectors["vector"].tolist()), np.array(queries["vector"].tolist())
    found = []
    for first in range(0, len(asked), STEP):
        part = slice(first, first + STEP)
        other = ids != asked[part, None]
        reach = _kth_greatest(np.where(other, guess[part] - width, -np.inf), k)
        near = other & (guess[part] + width >= reach)
        reached = np.flatnonzero(near.any(axis=0))
        near = near[:, reached]
        score = np.where(near, q[part] @ x[reached].T, -np.inf)
        near &= score >= _kth_greatest(score, k) - ROUNDING
        for i, chosen in enumerate(near, first):
            rows = reached[chosen]
            score = cosines(raw[0][rows], raw[1][i])
            best = np.lexsort((ids[rows], -score))[:k]
            found.append((np.full(len(best), asked[i]), ids[rows][best], score[best]))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def _kth_greatest(rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th greatest value of each row, as a column; minus infinity if there are no more than ``k``."""
    n = rows.shape[1]
    return np.partition(rows, n - k, axis=1)[:, n - k, None] if n > k else np.full((len(rows), 1), -np.inf)


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosine of each row with the query, in double precision; equal rows get equal values."""
    scale, own = np.abs(vectors).max(axis=1, keepdims=True), np.abs(query).max()
    x, y = vectors / scale, query / own
    return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum())


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, probes: int = LISTS) -> DataFrame:
    """For each query, up to ``k`` nearest of ``vectors``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``id`` and ``vector``.  A vector with the id of the query is no candidate.  Ties
    go to the smaller id.  Vectors that are NULL, zero, hold NULL or non-finite components or
    have another length than most take no part.

    Centroids are fitted on a bounded sample; every vector is put into a list.  Large lists
    are dealt into blocks, and so are the queries that probe them, so that no task holds
    more than a block of each.  If the lists probed hold fewer than ``k`` vectors, fewer are found.
    """
    spark = vectors.sparkSession
    vectors, queries = usable(vectors), usable(queries)
    sizes = vectors.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    size, total = sizes
    vectors, queries = (t.where(F.size("vector") == size) for t in (vectors, queries))
    lists = min(LISTS, total)
    probes = min(probes, lists)
    rng = np.random.default_rng(17)
    rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(lists * TRAIN_PER_LIST).toPandas()
    centres = _centroids(_directions(sample["vector"]), lists, rng)

    def assign(n: int):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if len(frame):
                    near = np.argsort(-(_directions(frame["vector"]) @ centres.T), axis=1, kind="stable")[:, :n]
                    yield frame.loc[frame.index.repeat(n)].assign(list=near.reshape(-1).astype(np.int32))
        return run

    schema = "id bigint, vector array<double>, list int"
    stored = vectors.select(F.col("id").cast("long"), "vector").mapInPandas(assign(1), schema)
    asked = queries.select(F.col("id").cast("long"), "vector").mapInPandas(assign(probes), schema)
    blocks = stored.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).join(
        asked.groupBy("list").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("query_blocks")), "list")
    blocks = F.broadcast(blocks)  # at most LISTS rows

    def dealt(table: DataFrame, own: str, others: str) -> DataFrame:
        """Each row in one block of its side, once for every block of the other side."""
        return table.join(blocks, "list").select(
            "id", "vector", "list", F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(others))

    keys = ["list", "blocks", "query_blocks"]

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _search_block(left, right, centres, rotation, k)

    found = dealt(stored, "blocks", "query_blocks").groupBy(*keys).cogroup(
        dealt(asked, "query_blocks", "blocks").groupBy(*keys)).applyInPandas(search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
