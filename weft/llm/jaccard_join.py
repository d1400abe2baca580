"""Documents with a similar set of word shingles, joined by parity sketches.

Every shingle of a set flips one bit of a sketch, so two sketches differ in at most as many
bits as there are shingles in one set only.  A long virtual sketch is cut into blocks, and
only a hash of each block is kept: the XOR of the codes of its shingles.  Few shingles
differ between similar sets, so most blocks stay equal (the pigeonhole principle), and sets
that share a block are candidates.  A short real sketch then rules out pairs whose bits
differ too often, which loses no link, and the rest is checked on the full sets.

The number of blocks follows from the size of the set, in bands from one power of two to the
next.  Sets near the upper end of a band join the next one too, as a partner may be there.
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
from weft.llm.pairs import (
    PARITY_BITS, ParitySketches, linked_pairs, lists_of, open_members, parity_sketch, possible_pairs, seated, shingle_sets,
)
from weft.llm.words import mix
from weft.operators.components import connected_components
from weft.session import staged

WIDTH = 5  # words in a shingle
PERCENT = 80  # least similarity of linked documents, in hundredths
KEYS = 32  # blocks of a set that are joined: those with the smallest hashes
HALF = PARITY_BITS // 128  # 64-bit numbers in half of the shortest real sketch

_U = np.uint64
SIGNATURE = T.StructType([
    T.StructField("n_shingles", T.LongType()),
    T.StructField("set_high", T.LongType()),
    T.StructField("set_low", T.LongType()),
    T.StructField("keys", T.ArrayType(T.LongType())),
    T.StructField("parity", T.ArrayType(T.LongType())),
])


def _block_keys(codes: np.ndarray, places: np.ndarray, band: int) -> np.ndarray:
    """The smallest hashes of blocks that hold a shingle, when there are ``2**band`` blocks."""
    block = places >> _U(64 - band) if band else np.zeros(len(places), dtype=np.uint64)
    order = np.argsort(block)
    block = block[order]
    first = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
    parity = np.bitwise_xor.reduceat(codes[order], first)
    keys = mix(parity + mix(block[first] + _U(band << 32)))
    return np.partition(keys, KEYS)[:KEYS] if len(keys) > KEYS else keys


def _signatures(width: int, percent: int):
    def compute(column: pa.Array) -> list[pa.Array]:
        n, prints, keys, parity = [], np.zeros((2, len(column)), dtype=np.uint64), [], []
        for row, shingles in enumerate(shingle_sets(column, width)):
            size = len(shingles)
            n.append(size)
            if not size:
                keys.append(np.zeros(0, dtype=np.uint64))
                parity.append(np.zeros(0, dtype=np.uint64))
                continue
            codes = mix(shingles)
            places = mix(codes + _U(1))
            prints[:, row] = codes.sum(), places.sum()
            band = size.bit_length() - 1
            found = [_block_keys(codes, places, band)]
            if 100 * size >= percent * 2 ** (band + 1):
                found.append(_block_keys(codes, places, band + 1))
            keys.append(np.concatenate(found))
            parity.append(parity_sketch(codes))
        return [pa.array(n, type=pa.int64()), pa.array(prints[0].view(np.int64)), pa.array(prints[1].view(np.int64)),
                lists_of(keys), lists_of(parity)]

    return compute


def _candidates(members: DataFrame, distinct: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs of a guest and a member of another group whose sketches allow a link.

    The members of a block are dealt into slices and its guests too, and one slice of each
    meets at a time, so no task outgrows its memory.  With ``nearest``, guests look
    only within one slice and take the member with the closest sketch.
    """
    blocks = seated(members, not nearest).join(distinct.select("id", "n_shingles", "parity"), "id").groupBy("key", "p", "q").agg(
        F.collect_list(F.struct("id", "component", "guest", "resident", "n_shingles", "parity")).alias("members"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).flatten()
            ids, sizes = rows.field("id"), rows.field("n_shingles").to_numpy()
            groups = rows.field("component").dictionary_encode().indices.to_numpy()
            guest, resident = (rows.field(c).to_numpy(zero_copy_only=False) for c in ("guest", "resident"))
            parity = ParitySketches(rows.field("parity"))
            sketch = parity.folded(np.arange(len(rows)), 2 * HALF)
            ends = np.cumsum(batch.column(0).value_lengths().to_numpy())
            found = [np.zeros((2, 0), dtype=np.int64)]
            for begin, end in zip([0, *ends[:-1]], ends):
                seated = begin + np.flatnonzero(resident[begin:end])
                seated = seated[np.argsort(sizes[seated])]
                ordered = sizes[seated]
                for x in begin + np.flatnonzero(guest[begin:end]):
                    low = np.searchsorted(100 * ordered, percent * sizes[x])
                    high = np.searchsorted(percent * ordered, 100 * sizes[x], "right")
                    y = seated[low:high]
                    y = y[groups[y] != groups[x]]
                    most = (sizes[y] + sizes[x]) * (100 - percent) // (100 + percent)  # shingles in one set only
                    differ = np.bitwise_count(sketch[y, :HALF] ^ sketch[x, :HALF]).sum(axis=1)
                    y, most, differ = (v[differ <= most] for v in (y, most, differ))
                    differ = differ + np.bitwise_count(sketch[y, HALF:] ^ sketch[x, HALF:]).sum(axis=1)
                    y, most = (v[differ <= most] for v in (y, most))
                    differ = parity.differing(x, y)  # large sets have more bits
                    y, most, differ = (v[differ <= most] for v in (y, most, differ))
                    if nearest and len(y):
                        y = y[[np.argmin(differ / (most + 1))]]
                    found.append(np.stack([np.full(len(y), x), y]))
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], names=["a", "b"])

    kind = distinct.schema["id"].dataType
    pairs = blocks.select("members").mapInArrow(compare, T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def jaccard_groups(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``documents``.

    Two documents link when their common shingles are at least ``percent`` hundredths of all
    shingles of both; ``component_id`` is the smallest ``doc_id`` that links lead to.  Words
    are runs without ASCII white space, A-Z as a-z; a text of fewer than ``width`` words is one
    shingle.  A text without words (or NULL) has no shingle and stands alone, and so does a
    row without ``doc_id``.  Rows that repeat a ``doc_id`` are one document; each of its texts
    can link it.

    A set of over ``KEYS`` blocks joins by those with the smallest hashes.  Two sets at the least
    similarity share near half of their blocks, so the chance to miss such a pair is about
    1e-8.  Equal sets are merged first.  Each document is then compared with the smallest
    id that it shares most blocks with, which joins a group of copies with one comparison
    each, and only blocks that still hold several groups are compared further.
    """
    signed = staged(add_columns(
        documents.select("doc_id", "text"), "text", lambda: _signatures(width, percent), SIGNATURE, ["doc_id"]), "parity-sketches")
    filled = signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    distinct = staged(filled.groupBy("set_high", "set_low").agg(
        F.min("doc_id").alias("id"), *[F.first(c).alias(c) for c in ("n_shingles", "keys", "parity")]), "distinct-sets")

    keys = distinct.select("id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("smallest"), F.max("id").alias("largest")).where("smallest < largest")
    members = staged(keys.join(shared.drop("largest"), "key"), "shared-blocks")
    texts = documents.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))

    votes = members.where("id <> smallest").groupBy("id", "smallest").agg(F.count("*").alias("n"))
    first = votes.groupBy("id").agg(F.max_by("smallest", F.struct("n", "smallest")).alias("a"))
    first = possible_pairs(first.select("a", F.col("id").alias("b")), distinct, percent)
    links = [staged(linked_pairs(first, texts, width, percent), "links")]
    members = members.select("key", "id").distinct()
    for nearest in (True, False):
        open_ = staged(open_members(members, connected_components(reduce(DataFrame.unionByName, links))), "undecided")
        members = open_.select("key", "id")
        links.append(staged(linked_pairs(_candidates(open_, distinct, percent, nearest), texts, width, percent), "links"))

    same_set = filled.join(distinct.select("set_high", "set_low", F.col("id").alias("first_id")), ["set_high", "set_low"])
    links.append(same_set.where("doc_id <> first_id").select(F.col("first_id").alias("a"), F.col("doc_id").alias("b")))
    components = connected_components(reduce(DataFrame.unionByName, links))
    return signed.select("doc_id", "n_shingles").join(components, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
