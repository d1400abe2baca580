"""Benchmark items that appear in training documents.

An item is compared with all windows of a document that are as long as the item, by the
weighted similarity of their word shingles.  Windows may reach over the beginning and the
end of the document; what lies inside is compared.  A window that is similar enough holds at least
one of any few shingles of the item, so an index of the rarest ones names every document
that can hold it.  There the places of all the item's shingles give the similarity of every
window at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.llm.words import shingle_hashes, text_slices, word_hashes

WIDTH = 5
SIMILARITY = 0.75
BLOCK_CHARS = 1_000_000  # benchmark text searched for in one pass over the documents
FILTER_BITS = 22  # of a hash; most shingles of documents are ruled out by these alone


class ShingleIndex:
    """The shingles of items that are cut into shingles of one width.

    ``items`` has for each item the number of its shingles, its distinct ones in rising
    order, how often each occurs and where in the item it occurs first.
    """

    def __init__(self, width: int, words: dict[int, np.ndarray], similarity: float):
        self.width, self.similarity = width, similarity
        hashes = [shingle_hashes(w, np.array([0, len(w)]), width)[0] for w in words.values()]
        self.values, keys, used = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        self.shift = np.uint64(64 - FILTER_BITS)
        self.known = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.known[self.values >> self.shift] = True
        self.items, rare = {}, []
        for number, own in zip(words, np.split(keys, np.cumsum([len(h) for h in hashes])[:-1])):
            distinct, first, counts = np.unique(own, return_index=True, return_counts=True)
            self.items[number] = len(own), distinct, counts, first
            common = max(1, ceil(similarity * len(own) - 1e-9))  # shingles that a similar window shares at least
            chosen = np.unique(own[np.argsort(used[own], kind="stable")[:len(own) - common + 1]])
            rare.append(np.stack([chosen, np.full(len(chosen), number)]))
        listed = np.concatenate(rare, axis=1)
        listed = listed[:, np.argsort(listed[0], kind="stable")]
        self.listed, self.begins = listed[1], np.searchsorted(listed[0], np.arange(len(self.values) + 1))

    def search(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, float, int, int]]:
        """(row, item number, similarity, first word, words) of the best window for each row and item.

        ``words`` are those of several documents; ``bounds`` has the first of each, and the end.
        """
        hashes, bounds = shingle_hashes(words, bounds, self.width)
        at = np.flatnonzero(self.known[hashes >> self.shift])
        keys = np.minimum(np.searchsorted(self.values, hashes[at]), len(self.values) - 1)
        same = self.values[keys] == hashes[at]
        at, keys = at[same], keys[same]
        rows, distinct = np.divmod(np.unique((np.searchsorted(bounds, at, "right") - 1) * len(self.values) + keys), len(self.values))
        n = self.begins[distinct + 1] - self.begins[distinct]
        items = self.listed[np.repeat(self.begins[distinct] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        for row, item in np.unique(np.stack([np.repeat(rows, n), items]), axis=1).T.tolist():
            low, high = np.searchsorted(at, bounds[row:row + 2])
            best = self._best_window(at[low:high] - bounds[row], keys[low:high], int(bounds[row + 1] - bounds[row]), item)
            if best:
                yield row, item, *best

    def _best_window(self, places: np.ndarray, keys: np.ndarray, length: int, item: int) -> tuple[float, int, int] | None:
        """Similarity, first word and words of the best window of a document with ``length`` shingles."""
        size, own, counts, offsets = self.items[item]
        slots = np.minimum(np.searchsorted(own, keys), len(own) - 1)
        mine = np.flatnonzero(own[slots] == keys)
        if len(mine) < self.similarity * size:
            return None
        mine = mine[np.argsort(slots[mine], kind="stable")]
        places, slots = places[mine], slots[mine]
        # A shingle counts in the windows that begin from ``first`` to its place.  Where the item has it
        # n times, a window that also holds the n before it has enough of them.
        first, before = places - size + 1, np.arange(len(places)) - counts[slots]
        again = (before >= 0) & (slots[before] == slots)
        first[again] = np.maximum(first[again], places[before[again]] + 1)
        # between two edges all windows have the same number of shingles in common
        edges = np.unique(np.concatenate([first, places + 1]))
        common = np.searchsorted(np.sort(first), edges[:-1], "right") - np.searchsorted(np.sort(places), edges[:-1], "left")

        def scores(begins: np.ndarray) -> np.ndarray:
            inside = np.minimum(begins + size, length) - np.maximum(begins, 0)
            return common / (size + inside - common)

        begins = np.stack([edges[:-1], edges[1:] - 1])  # the shortest window is one of the outer ones
        found = np.stack([scores(b) for b in begins])
        best = found.max()
        if best < self.similarity:
            return None
        part = int(np.flatnonzero((found == best).any(axis=0))[0])
        begin = int(begins[:, part][found[:, part] == best][0])
        # of equal windows, the one in which the shingles stand where the item has them
        held = (places >= begin) & (places < begin + size)
        aligned = np.clip(int(np.median((places - offsets[slots])[held])), *begins[:, part])
        if scores(aligned)[part] == best:
            begin = int(aligned)
        end = min(begin + size, length) + self.width - 1
        return float(best), max(begin, 0), end - max(begin, 0)


class Benchmark:
    """Some benchmark items, ready to be searched for."""

    def __init__(self, items: list[tuple[object, str]], width: int, similarity: float):
        self.ids = [i for i, _ in items]
        widths: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
        for number, (_, text) in enumerate(items):
            words = np.concatenate([word_hashes(p)[0] for p in text_slices(pa.array([text]))])
            if len(words):  # an item without words is found nowhere
                widths[min(width, len(words))][number] = words
        self.indexes = [ShingleIndex(w, words, similarity) for w, words in widths.items()]

    def search(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, float, int, int]]:
        for index in self.indexes:
            yield from index.search(words, bounds)


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[object, str]]]:
    block, chars = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((row[0], row[1]))
        chars += len(row[1])
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def find_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, width: int = WIDTH, similarity: float = SIMILARITY
) -> DataFrame:
    """Where benchmark items occur in documents: a row for each document and item found.

    Returns ``doc_id``, ``item_id``, ``similarity`` (the best of all windows), ``first_word`` and
    ``n_words`` of that window.  Words are compared with A-Z as a-z.  Documents and items
    that are NULL or without words are never found.  Each task searches whole texts; the
    benchmark is sent in blocks of bounded size, with a pass over the documents for each.
    """
    given = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = T.StructType([
        given.schema["doc_id"], benchmark.schema["item_id"], T.StructField("similarity", T.DoubleType()),
        T.StructField("first_word", T.LongType()), T.StructField("n_words", T.LongType()),
    ])

    def search_for(items: list[tuple[object, str]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searched = Benchmark(items, width, similarity)
            for batch in batches:
                rows = []
                for part in text_slices(batch.column(1)):
                    for row, item, *window in searched.search(*word_hashes(part)):
                        rows.append((part.first + row, searched.ids[item], *window))
                if rows:
                    at, ids, scores, places, sizes = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(at)), pa.array(ids, type=item_type), pa.array(scores),
                         pa.array(places, type=pa.int64()), pa.array(sizes, type=pa.int64())], names=schema.names)

        return given.mapInArrow(run, schema)

    from pyspark.sql.pandas.types import to_arrow_type

    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    passes = [search_for(block) for block in _item_blocks(benchmark)]
    if not passes:
        return documents.sparkSession.createDataFrame([], schema)
    result = passes[0]
    for more in passes[1:]:
        result = result.unionByName(more)
    return result
