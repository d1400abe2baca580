"""Pairs of documents that share keys: who is still to be compared, and which pairs link.

Documents that share a key are candidates.  Most keys are soon settled, as all their members
are in one group; for the others, the members are dealt into blocks of bounded size.  Neither
step gathers a key, or the partners of a document, in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.words import shingle_hashes, text_slices, word_hashes
from weft.operators.relational import aggregate_for_rows, join_dealt
from weft.session import staged

SLICE = 2000  # members of one key that are compared with as many others at once
PARTS = 64  # parts that the partners of one document are dealt into for the last check
PARITY_BITS = 2048  # of the parity sketch of a set with up to as many shingles


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each row, as hashes."""
    for part in text_slices(column):
        shingles, bounds = shingle_hashes(*word_hashes(part), width)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(shingles[a:b])


def lists_of(rows: list[np.ndarray]) -> pa.ListArray:
    """A list column of 64-bit numbers, one array for each row."""
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, dtype=np.uint64), *rows]).view(np.int64)))


def parity_sketch(codes: np.ndarray) -> np.ndarray:
    """One bit for each place, flipped by every code that falls there, as 64-bit numbers.

    Sketches of two sets differ in at most as many bits as there are codes in one set only.  The
    number of bits is a power of two that keeps up with large sets, as theirs would fill up otherwise.
    """
    bits = max(PARITY_BITS, 1 << (len(codes) - 1).bit_length()) if len(codes) else PARITY_BITS
    return np.packbits(np.bincount((codes % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).view(np.uint64)


class ParitySketches:
    """A column of parity sketches, compared at the length of the shorter one."""

    def __init__(self, column: pa.ListArray):
        self.values = column.flatten().to_numpy().view(np.uint64)  # bits of signed numbers are counted without their sign
        self.lengths = column.value_lengths().to_numpy()
        self.starts = np.cumsum(self.lengths, dtype=np.int64) - self.lengths

    def folded(self, rows: np.ndarray, length: int) -> np.ndarray:
        """The sketches that these rows would have with ``length`` numbers; no row has fewer."""
        short = np.zeros((len(rows), length), dtype=np.uint64)
        for own in np.unique(self.lengths[rows]):
            these = np.flatnonzero(self.lengths[rows] == own)
            whole = self.values[self.starts[rows[these]][:, None] + np.arange(own)]
            short[these] = np.bitwise_xor.reduce(whole.reshape(len(these), -1, length), axis=1)
        return short

    def differing(self, x: int, rows: np.ndarray) -> np.ndarray:
        """In how many bits row ``x`` differs from each of the others."""
        differ = np.zeros(len(rows), dtype=np.int64)
        for own in np.unique(self.lengths[rows]):
            these, length = np.flatnonzero(self.lengths[rows] == own), min(own, self.lengths[x])
            differ[these] = np.bitwise_count(self.folded(rows[these], length) ^ self.folded(np.array([x]), length)).sum(axis=1)
        return differ


def possible_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) without those whose parity sketches rule a link out.

    ``sets`` has ``id``, ``n_shingles`` and ``parity``.  Sketches are a small part of the texts, so most
    candidates go before any text is moved.  Pairs with sketches of two lengths stay.
    """
    sketches = sets.select("id", "n_shingles", "parity")
    right = pairs.join(sketches, F.col("b") == F.col("id")).select("a", "b", F.col("n_shingles").alias("n_b"), F.col("parity").alias("parity_b"))
    left = aggregate_for_rows(pairs, "a", "b").join(sketches, F.col("a") == F.col("id")).drop("id")
    differ = F.aggregate(F.zip_with("parity", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    possible = (100 + percent) * differ <= (100 - percent) * (F.col("n_shingles") + F.col("n_b"))
    return join_dealt(right, left, "a", "b").where((F.size("parity") != F.size("parity_b")) | possible).select("a", "b")


def rows_of_pairs(table: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows of ``table`` whose ``id`` is in one of the pairs (a, b), and few others.

    The ids are marked in a bitmap that is small enough to send to every task, so the rows of all other
    documents are left where they are.
    """
    place = F.xxhash64("id")
    word, bit = F.pmod(place, F.lit(pairs.count() // 4 + 1)), F.shiftrightunsigned(place, 58).cast("int")
    ids = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id")))
    marked = ids.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("marks"))
    return table.withColumn("word", word).join(F.broadcast(marked), "word").where(F.getbit("marks", bit) == 1).select(*table.columns)


def linked_pairs(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar enough.

    The partners of ``a`` come one after the other behind its own text, which is sent once for
    each part of them, however many there are.  Texts that are in no pair aren't moved.  The pairs are
    staged, as they are read several times and finding them is much work.
    """
    dealt = staged(pairs.distinct().withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS))), "candidate-pairs")
    texts = rows_of_pairs(texts, dealt)
    own = dealt.select("a", "part").distinct().join(texts, F.col("a") == F.col("id"))
    others = dealt.join(texts, F.col("b") == F.col("id"))
    rows = (
        own.select("a", "part", F.lit(None).cast(pairs.schema["b"].dataType).alias("b"), "text")
        .unionByName(others.select("a", "part", "b", "text"))
        .repartition("a", "part").sortWithinPartitions("a", "part", F.asc_nulls_first("b"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, sets = None, []
        for batch in batches:
            same = []
            a, part, b = (batch.column(k).to_pylist() for k in range(3))
            for k, shingles in enumerate(shingle_sets(batch.column(3), width)):
                if b[k] is None:
                    if at != (a[k], part[k]):
                        at, sets = (a[k], part[k]), []
                    sets.append(shingles)  # several, if rows repeat an id with other texts
                    same.append(False)
                    continue
                common = [len(np.intersect1d(s, shingles, assume_unique=True)) for s in sets]
                same.append(any(100 * c >= percent * (len(s) + len(shingles) - c) and c for s, c in zip(sets, common)))
            kept = pa.RecordBatch.from_arrays([batch.column(0), batch.column(2)], names=["a", "b"])
            yield kept.filter(pa.array(same, type=pa.bool_()))

    return rows.mapInArrow(compare, pairs.select("a", "b").schema).distinct()


def open_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows (``key``, ``id``, ...) of keys that more than one group shares.

    Adds the ``component`` of the document, whether it is a ``guest`` (not of the largest group
    of the key), and into how many slices the members and the guests of the key are dealt.
    """
    grouped = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = grouped.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("key").agg(
        F.max_by("component", F.struct("n", "component")).alias("home"), F.sum("n").alias("all"), F.max("n").alias("most"),
    ).where("all > most")
    return grouped.join(mixed, "key").select(
        *members.columns, "component", (F.col("component") != F.col("home")).alias("guest"),
        F.ceil(F.col("all") / SLICE).alias("slices"), F.ceil((F.col("all") - F.col("most")) / SLICE).alias("guest_slices"))


def seated(members: DataFrame, all_slices: bool) -> DataFrame:
    """Open members dealt into the blocks (``key``, ``p``, ``q``) in which they are compared.

    With ``all_slices``, every slice of guests meets every slice of members, so each pair of a
    guest and a member is in a block; only ``resident`` rows stand for members there.  Without,
    a block is one slice of the members, and each member is in one block.
    """
    place, zero = F.xxhash64("id"), F.lit(0).cast("long")
    own = members.withColumn("q", F.pmod(place, "slices")).withColumn("resident", F.lit(True))
    if not all_slices:
        return own.withColumn("p", zero)
    residents = own.withColumn("p", F.explode(F.sequence(zero, F.col("guest_slices") - 1))).withColumn("guest", F.lit(False))
    guests = members.where("guest").withColumn("p", F.pmod(place, "guest_slices")).withColumn(
        "q", F.explode(F.sequence(zero, F.col("slices") - 1))).withColumn("resident", F.lit(False))
    return residents.unionByName(guests)
