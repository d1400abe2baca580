"""Words and word shingles of Arrow text columns as numpy arrays.

Python workers get text as Arrow buffers.  Splitting and hashing all of a batch's bytes
with array operations costs a few nanoseconds a byte and creates no Python strings.
A word is a run of bytes without ASCII white space, compared with A-Z as a-z.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 256 << 10  # text hashed at once, which takes many times its room; a longer text is a slice of its own

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_U = np.uint64
_BYTE_CODES = np.random.default_rng(11).integers(0, 2**64, 256, dtype=np.uint64)[LOWER]
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_STEPS = np.random.default_rng(13).integers(0, 2**63, 64, dtype=np.uint64) * _U(2) + _U(1)
_powers = {_BASE: np.ones(1, dtype=np.uint64), pow(_BASE, -1, 2**64): np.ones(1, dtype=np.uint64)}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2^64; kept for the next batch."""
    if len(_powers[base]) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@dataclass
class TextSlice:
    """Some rows of a text column: ``data[offsets[i]:offsets[i + 1]]`` is row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The column in runs of rows of about ``limit`` bytes; a NULL counts as empty text."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], dtype=kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, len(column))
        yield TextSlice(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True that stay within a row, and for each row the
    index of its first run (one more entry at the end)."""
    if not len(inside):
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(offsets), dtype=np.int64)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte run, A-Z as a-z, by differences of one prefix sum."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_table(_BASE, len(data) + 1)[:len(data)], out=sums[1:])
    back = _power_table(pow(_BASE, -1, 2**64), len(data) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def word_hashes(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice, and for each row the index of its first word."""
    starts, ends, bounds = runs(~SPACE[part.data], part.offsets)
    return run_hashes(part.data, starts, ends), bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a row, in order, and row bounds.

    A row with fewer words has one shingle, the whole row; a row without words has none.
    """
    counts = np.diff(bounds)
    row_end = np.repeat(bounds[1:], counts)
    at = np.arange(len(words))
    total = np.zeros(len(words), dtype=np.uint64)
    for k in range(min(width, len(words))):
        ok = at[:len(words) - k] + k < row_end[:len(words) - k]
        total[:len(words) - k] += np.where(ok, words[k:] * _STEPS[k], _U(0))
    keep = at + width <= row_end
    keep[bounds[:-1][counts > 0]] = True
    sizes = np.maximum(counts - width + 1, np.minimum(counts, 1))
    return mix(total[keep]), np.concatenate([[0], np.cumsum(sizes)])


class WordTable:
    """Small integers for word hashes, remembered in a table of fixed size.

    A word whose slot another one has taken since is simply worked out again.
    """

    def __init__(self, bits: int = 21):
        self._shift = _U(64 - bits)
        self._keys = np.zeros(1 << bits, dtype=np.uint64)
        self._values = np.zeros(1 << bits, dtype=np.int64)

    def clear(self) -> None:
        self._keys[:] = 0

    def values(self, hashes: np.ndarray, work_out: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The value of each hash.  ``work_out`` gets one index into ``hashes`` for every
        distinct word that the table lacks, and returns their values."""
        slots = hashes >> self._shift
        found = self._values[slots]
        lacking = np.flatnonzero((self._keys[slots] != hashes) | (hashes == 0))
        if len(lacking):
            new, first, back = np.unique(hashes[lacking], return_index=True, return_inverse=True)
            made = work_out(lacking[first])
            found[lacking] = made[back]
            taken, one = np.unique(new >> self._shift, return_index=True)
            self._keys[taken], self._values[taken] = new[one], made[one]
        return found
