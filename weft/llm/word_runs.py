"""Passages that repeat a few words over and over, found in an enhanced suffix array.

The suffixes of a text's words are sorted, and the longest common prefix (LCP) of each two
neighbours is worked out.  Two suffixes ``i`` and ``i + depth`` that part after exactly
``depth`` common words mark the end of a repetition of period ``depth``.  Every LCP interval
is split at its lowest values, and only the suffixes of the smaller side look for such a
partner on the other side, through the inverse suffix array.  No tree is built: an interval
is two numbers for each entry of the LCP array.  All steps are array operations over many
texts at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from weft.llm.batches import add_columns
from weft.llm.words import SPACE, TextSlice, mix, run_hashes, runs, text_slices

MIN_WORDS = 6  # in a run
MIN_TURNS = 4  # times that a run goes through its period
BLOCK = 1 << 22  # suffixes of smaller sides that are tested at once

RUNS = T.StructType([
    T.StructField("runs", T.ArrayType(T.StructType([
        T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))),
    T.StructField("collapsed", T.StringType()),
])


def _word_codes(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """A code for each word, the same only for equal words of one row, and row bounds."""
    starts, ends, bounds = runs(~SPACE[part.data], part.offsets)
    capitals = ((part.data >= 65) & (part.data <= 90)).astype(np.uint8)  # the first hash takes A-Z as a-z
    codes = run_hashes(part.data, starts, ends) ^ mix(run_hashes(capitals, starts, ends))
    rows = np.repeat(np.arange(len(part), dtype=np.uint64), np.diff(bounds))
    return mix(codes + mix(rows + np.uint64(1))), bounds


class SuffixArray:
    """Sorted suffixes of the rows of ``codes``; suffixes of different rows share no prefix.

    ``ranks[k]`` orders all positions by their first ``2**k`` words; equal ranks mean equal
    words.  One more entry, lower than all, stands for the end.
    """

    def __init__(self, codes: np.ndarray, ends: np.ndarray):
        n = len(codes)
        _, first, sizes = np.unique(codes, return_inverse=True, return_counts=True)
        rank = (np.cumsum(sizes) - sizes)[first]
        self.ranks = [np.append(rank, -1).astype(np.int32 if n < 2**31 else np.int64)]
        tied = np.flatnonzero(sizes[first] > 1)
        width = 1
        while len(tied):
            after = np.where(tied + width < ends[tied], rank[np.minimum(tied + width, n - 1)] + 1, 0)
            keys = rank[tied] * (n + 1) + after
            order = np.argsort(keys)
            tied, keys = tied[order], keys[order]
            old, at = rank[tied], np.arange(len(tied))
            new_group = np.append(True, keys[1:] != keys[:-1])
            old_group = np.append(True, old[1:] != old[:-1])
            begins = np.maximum.accumulate(np.where(new_group, at, 0))
            rank[tied] = old + begins - np.maximum.accumulate(np.where(old_group, at, 0))
            self.ranks.append(np.append(rank, -1).astype(self.ranks[0].dtype))
            alone = new_group & np.append(new_group[1:], True)
            tied = tied[~alone]
            width *= 2
        self.position = np.empty(n, dtype=np.int64)
        self.position[rank] = np.arange(n)
        self.rank = rank

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of words that the suffixes at ``a`` and ``b`` share."""
        a, b, total = a.copy(), b.copy(), np.zeros(len(a), dtype=np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            step = (self.ranks[k][a] == self.ranks[k][b]).astype(np.int64) << k
            a, b, total = a + step, b + step, total + step
        return total

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``a`` equal those from ``b``."""
        power = np.frexp(np.maximum(length, 1))[1] - 1
        rest = length - (1 << power)
        equal = length == 0
        for k in np.unique(power[~equal & (power < len(self.ranks))]):
            of = np.flatnonzero(~equal & (power == k))
            rank = self.ranks[k]
            equal[of] = (rank[a[of]] == rank[b[of]]) & (rank[a[of] + rest[of]] == rank[b[of] + rest[of]])
        return equal


def _nearest(lcp: np.ndarray, step: int, ties_stop: bool) -> np.ndarray:
    """For each entry the next lower one (or as low, with ``ties_stop``) in direction ``step``."""
    found = np.arange(len(lcp)) + step
    moving = np.flatnonzero(lcp > 0)
    while len(moving):
        beyond, own = lcp[found[moving]], lcp[moving]
        moving = moving[(beyond > own) if ties_stop else (beyond >= own)]
        found[moving] = found[found[moving]]
    return found


def _run_ends(suffixes: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """End and period of all squares that the next word does not continue."""
    position, rank = suffixes.position, suffixes.rank
    n = len(position)
    lcp = np.zeros(n + 1, dtype=np.int64)
    lcp[1:n] = suffixes.common(position[:-1], position[1:])
    low, high = _nearest(lcp, -1, ties_stop=False), _nearest(lcp, 1, ties_stop=True)
    split = np.flatnonzero(lcp)
    left = split - low[split] <= high[split] - split
    first = np.where(left, low[split], split)
    sizes = np.where(left, split, high[split]) - first
    other = np.where(left, split, low[split]), np.where(left, high[split], split)
    ends, periods = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    upto = np.cumsum(sizes)
    begin = 0
    while begin < len(split):
        end = max(begin + 1, int(np.searchsorted(upto, upto[begin] - sizes[begin] + BLOCK, "right")))
        of = np.repeat(np.arange(begin, end), sizes[begin:end])
        within = np.arange(len(of)) - np.repeat(np.cumsum(sizes[begin:end]) - sizes[begin:end], sizes[begin:end])
        depth, suffix = lcp[split[of]], position[first[of] + within]
        for partner, start in ((suffix + depth, suffix), (suffix - depth, suffix - depth)):
            inside = (partner >= 0) & (partner < n)
            there = rank[np.where(inside, partner, 0)]
            hit = np.flatnonzero(inside & (there >= other[0][of]) & (there < other[1][of]))
            ends.append(start[hit] + 2 * depth[hit])
            periods.append(depth[hit])
        begin = end
    return np.concatenate(ends), np.concatenate(periods)


def word_runs(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs, in order of start and period."""
    counts = np.diff(bounds)
    suffixes = SuffixArray(codes, np.repeat(bounds[1:], counts))
    ends, periods = _run_ends(suffixes)
    row_start = np.repeat(bounds[:-1], counts)[ends - 1]
    starts = ends - MIN_TURNS * periods
    long = np.flatnonzero(starts >= row_start)
    long = long[suffixes.same(starts[long], starts[long] + periods[long], (MIN_TURNS - 1) * periods[long])]
    starts, ends, periods, lowest = starts[long], ends[long], periods[long], row_start[long]
    # each square is rotated to the left as far as the period goes on
    while len(ends) and (lowest < starts).any():
        middle = (lowest + starts) // 2
        goes_on = suffixes.same(middle, middle + periods, ends - periods - middle)
        starts, lowest = np.where(goes_on, middle, starts), np.where(goes_on, lowest, middle + 1)
        lowest = np.minimum(lowest, starts)
    # multiples of a period give the same stretch again
    order = np.lexsort((periods, ends, starts))
    starts, ends, periods = starts[order], ends[order], periods[order]
    new = np.append(True, (starts[1:] != starts[:-1]) | (ends[1:] != ends[:-1]))[:len(starts)]
    keep = np.flatnonzero(new)
    keep = keep[ends[keep] - starts[keep] >= MIN_WORDS]
    keep = keep[np.lexsort((periods[keep], starts[keep]))]
    return starts[keep], ends[keep], periods[keep]


def _collapse(column: pa.Array) -> list[pa.Array]:
    lists, texts = [], []
    for part in text_slices(column):
        codes, bounds = _word_codes(part)
        starts, ends, periods = word_runs(codes, bounds)
        at = np.searchsorted(starts, bounds)
        fields = [pa.array(x) for x in (starts - bounds[np.searchsorted(bounds, starts, "right") - 1], ends - starts, periods)]
        lists.append(pa.ListArray.from_arrays(at.astype(np.int32), pa.StructArray.from_arrays(fields, names=["start", "length", "period"])))
        covered = np.zeros(len(codes) + 1, dtype=np.int64)
        np.add.at(covered, starts + periods, 1)
        np.add.at(covered, ends, -1)
        dropped = np.cumsum(covered)[:-1] > 0
        raw = part.data.tobytes()
        for row in range(len(part)):
            words = raw[part.offsets[row]:part.offsets[row + 1]].split()  # bytes split at ASCII white space
            if at[row] < at[row + 1]:
                gone = dropped[bounds[row]:bounds[row + 1]]
                words = [w for w, out in zip(words, gone) if not out]
            texts.append(b" ".join(words))
    return [pa.concat_arrays(lists), pa.array(texts, type=pa.binary()).cast(pa.string())]


def collapse_runs(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``runs`` and ``collapsed`` added (columns of these names are replaced).

    A run is a longest stretch of words that goes through its smallest period at least four
    times and has at least six words.  ``runs`` lists first word (from 0), length and period,
    by start, then period.  ``collapsed`` is the text with only the first period of each run,
    its words joined by single spaces.  Words are runs without ASCII white space and compared
    exactly.  A NULL or empty text has no runs and an empty ``collapsed``.

    Texts are handled where they lie, so nothing is shuffled; a text is never split.
    """
    return add_columns(documents, "text", lambda: _collapse, RUNS, keep)
