"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of distinct word shingles.  Two small collections of MinHash bands
are computed, and the key of every hash table is one band of each: 2 * BANDS bands of
ROWS values serve BANDS * BANDS tables, instead of that many bands of twice the size.
Candidates that share a table key are then compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.llm.batches import add_columns
from weft.llm.pairs import ParitySketches, linked_pairs, lists_of, open_members, parity_sketch, possible_pairs, seated
from weft.llm.words import mix, shingle_hashes, text_slices, word_hashes
from weft.operators.components import connected_components
from weft.session import staged

WIDTH = 5  # words in a shingle
PERCENT = 75  # least similarity of linked documents, in hundredths
BANDS, ROWS = 8, 2
TURNS = 2  # comparisons with a random member of each table key, before those of all pairs
SKETCH_HASHES = 512  # MinHash values of which four bits each make the sketch
SKETCH_LONGS = SKETCH_HASHES // 64  # in each of the four bit planes of a sketch
SLICE_ROWS = 1000  # texts whose MinHash values are held at once; they take many times the room of the sketches
SKETCH_SLACK = 3.5  # standard deviations below PERCENT at which a sketch rules a pair out

_U = np.uint64
_RNG = np.random.default_rng(29)
_ODD = _RNG.integers(0, 2**63, SKETCH_HASHES, dtype=np.uint64) * _U(2) + _U(1)
_MASK = _RNG.integers(0, 2**63, SKETCH_HASHES, dtype=np.uint64)

SIGNATURE = T.StructType([
    T.StructField("n_shingles", T.LongType()),
    T.StructField("set_high", T.LongType()),
    T.StructField("set_low", T.LongType()),
    T.StructField("left", T.ArrayType(T.LongType())),
    T.StructField("right", T.ArrayType(T.LongType())),
    T.StructField("sketch", T.ArrayType(T.LongType())),
    T.StructField("parity", T.ArrayType(T.LongType())),
])


def _sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each slice of the column: first row, sorted distinct shingles, row bounds."""
    for begin in range(0, len(column), SLICE_ROWS):
        for part in text_slices(column.slice(begin, SLICE_ROWS)):
            shingles, bounds = shingle_hashes(*word_hashes(part), width)
            sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield begin + part.first, np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def _signatures(width: int):
    def rows_of(values: np.ndarray) -> pa.Array:
        flat = pa.array(np.ascontiguousarray(values).reshape(-1).view(np.int64))
        return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], flat)

    def compute(column: pa.Array) -> list[pa.Array]:
        n = np.zeros(len(column), dtype=np.int64)
        prints = np.zeros((2, len(column)), dtype=np.uint64)
        keys = np.zeros((len(column), 2, BANDS), dtype=np.uint64)
        sketch = np.zeros((len(column), 4 * SKETCH_LONGS), dtype=np.uint64)
        parity = [np.zeros(0, dtype=np.uint64)] * len(column)
        for first, shingles, bounds in _sets(column, width):
            sizes = np.diff(bounds)
            filled = first + np.flatnonzero(sizes)
            n[first:first + len(sizes)] = sizes
            if not len(filled):
                continue
            starts = bounds[:-1][sizes > 0]
            codes = mix(shingles)
            prints[0, filled] = np.add.reduceat(codes, starts)
            prints[1, filled] = np.add.reduceat(mix(shingles ^ _MASK[0]), starts)
            for row, a, b in zip(filled, starts, np.append(starts[1:], len(codes))):
                parity[row] = parity_sketch(codes[a:b])
            values = np.zeros((len(filled), SKETCH_HASHES), dtype=np.uint64)
            for k in range(SKETCH_HASHES):
                values[:, k] = np.minimum.reduceat((shingles ^ _MASK[k]) * _ODD[k], starts)
            values = mix(values)
            bands = values[:, :2 * BANDS * ROWS].reshape(len(filled), 2, BANDS, ROWS)
            joined = bands[..., 0]
            for k in range(1, ROWS):
                joined = mix(joined + bands[..., k])
            keys[filled] = joined
            sketch[filled] = np.concatenate(
                [np.packbits((values >> _U(k)).astype(np.uint8) & 1, axis=1).view(np.uint64) for k in range(4)], axis=1)
        return [pa.array(n), pa.array(prints[0].view(np.int64)), pa.array(prints[1].view(np.int64)),
                rows_of(keys[:, 0]), rows_of(keys[:, 1]), rows_of(sketch), lists_of(parity)]

    return compute


def _few_differ(xors: np.ndarray, percent: int, planes: int, slack: float) -> np.ndarray:
    """Whether so few values of the sketches differ that the sets may be similar enough."""
    bits = np.bitwise_or.reduce(xors.reshape(len(xors), planes, SKETCH_LONGS), axis=1)
    chance = (1 - percent / 100) * (1 - 0.5**planes)
    most = SKETCH_HASHES * chance + slack * (SKETCH_HASHES * chance * (1 - chance)) ** 0.5
    return np.bitwise_count(bits).sum(axis=1) <= most


def _plausible(members: DataFrame, distinct: DataFrame, percent: int, turn: int | None) -> DataFrame:
    """Pairs of members of a table key, not in one group yet, that may be similar enough.

    The members of a key are dealt into blocks, so that none outgrows a task.  With a
    ``turn``, each block is compared with one member drawn from it; without, each guest of the
    key with all members.
    """
    sent = ["n_shingles", "sketch"] + (["left", "right", "parity"] if turn is None else [])
    blocks = (
        seated(members, turn is None).join(distinct.select("id", *sent), "id").groupBy("key", "i", "j", "p", "q")
        .agg(F.collect_list(F.struct("id", "component", "guest", "resident", *sent)).alias("members"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(2).flatten()
            ids, sizes = rows.field("id"), rows.field("n_shingles").to_numpy()
            groups = rows.field("component").dictionary_encode().indices.to_numpy()
            guest, resident = (rows.field(c).to_numpy(zero_copy_only=False) for c in ("guest", "resident"))
            lists = {c: rows.field(c).flatten().to_numpy().reshape(len(rows), -1) for c in sent[1:] if c != "parity"}
            sketch = lists["sketch"].view(np.uint64)  # bits of signed numbers are counted without their sign
            parity = ParitySketches(rows.field("parity")) if turn is None else None
            ends = np.cumsum(batch.column(2).value_lengths().to_numpy())
            found = [np.zeros((2, 0), dtype=np.int64)]
            for i, j, begin, end in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), [0, *ends[:-1]], ends):
                if turn is None:
                    chosen = begin + np.flatnonzero(guest[begin:end])
                else:
                    salt = _MASK[(i * BANDS + j) * TURNS + turn]  # another member for every table
                    chosen = [begin + int(np.argmin(mix(sketch[begin:end].sum(axis=1) + salt)))]
                others = begin + np.flatnonzero(resident[begin:end])
                for x in chosen:
                    y = others[groups[others] != groups[x]]
                    y = y[100 * np.minimum(sizes[y], sizes[x]) >= percent * np.maximum(sizes[y], sizes[x])]
                    # the first bit of each value rules most pairs out
                    y = y[_few_differ(sketch[y, :SKETCH_LONGS] ^ sketch[x, :SKETCH_LONGS], percent, 1, SKETCH_SLACK + 1)]
                    y = y[_few_differ(sketch[y] ^ sketch[x], percent, 4, SKETCH_SLACK)]
                    if turn is None:
                        y = y[(100 + percent) * parity.differing(x, y) <= (100 - percent) * (sizes[y] + sizes[x])]
                        # a pair is taken from the first of the keys that it shares
                        left, right = ((lists[c][y] == lists[c][x]).argmax(axis=1) for c in ("left", "right"))
                        y = y[(left == i) & (right == j)]
                    found.append(np.stack([np.full(len(y), x), y]))
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], names=["a", "b"])

    kind = distinct.schema["id"].dataType
    pairs = blocks.select("i", "j", "members").mapInArrow(compare, T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))
    if turn is not None:
        return pairs  # from the member drawn, which can have very many partners
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def near_duplicates(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``documents``.

    Documents are linked when the common part of their sets is at least ``percent``
    hundredths of the union; ``component_id`` is the smallest ``doc_id`` that links lead to.
    A text without words (or NULL) has an empty set and stands alone, and so does a row
    without ``doc_id``.  Words are runs without ASCII white space, A-Z as a-z; a text of
    fewer than ``width`` words is one shingle.

    Equal sets are merged first, by a 128-bit hash of the whole set, so that only distinct
    texts are compared.  In every table the members are compared with the smallest
    id, which joins a large group of copies with one comparison each; then those of other
    groups with one member drawn at random for each table key, which joins looser groups.
    What still shares a key without being in one group is compared pair by pair, in blocks of
    bounded size: all members with those outside the largest group of the key.  Sketches thin
    these pairs out before a row is made; the last one counts the shingles in which two sets differ,
    so a large group of texts that are just too different to link makes few rows.

    A pair at exactly ``percent`` is missed with a chance of about 0.003, and a more similar one
    with less.
    """
    signed = staged(add_columns(
        documents.select("doc_id", "text"), "text", lambda: _signatures(width), SIGNATURE, ["doc_id"]), "signatures")
    distinct = signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()).groupBy("set_high", "set_low").agg(
        F.min("doc_id").alias("id"), *[F.first(c).alias(c) for c in ("n_shingles", "left", "right", "sketch", "parity")])
    distinct = staged(distinct, "distinct-sets")

    keys = distinct.select("id", F.posexplode("left").alias("i", "l"), "right").select(
        "id", "i", "l", F.posexplode("right").alias("j", "r")).select("id", "i", "j", F.xxhash64("i", "j", "l", "r").alias("key"))
    keys = keys.join(keys.groupBy("key").agg(F.min("id").alias("smallest"), F.count("*").alias("n")).where("n > 1"), "key")
    keys = staged(keys.select("key", "i", "j", "id", "smallest"), "table-keys")

    # a document id can have rows with several texts; any of them can link it
    texts = documents.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    first = keys.where("id <> smallest").select(F.col("smallest").alias("a"), F.col("id").alias("b"))
    links = [staged(linked_pairs(possible_pairs(first.distinct(), distinct, percent), texts, width, percent), "links")]
    members = keys.drop("smallest")
    for turn in [*range(TURNS), None]:
        groups = connected_components(reduce(DataFrame.unionByName, links))
        undecided = staged(open_members(members, groups), "undecided")
        members = undecided.select(*members.columns)
        links.append(staged(linked_pairs(_plausible(undecided, distinct, percent, turn), texts, width, percent), "links"))

    same_set = signed.where("n_shingles > 0").join(
        distinct.select("set_high", "set_low", F.col("id").alias("first_id")), ["set_high", "set_low"])
    links.append(same_set.where("doc_id <> first_id").select(F.col("first_id").alias("a"), F.col("doc_id").alias("b")))
    components = connected_components(reduce(DataFrame.unionByName, links))
    return signed.select("doc_id", "n_shingles").join(components, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
