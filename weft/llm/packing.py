"""Packing of tokenised documents into training sequences of one length.

Documents longer than a sequence give full sequences and a rest.  Rests are combined by
minimum bin slack: for each sequence a subset-sum dynamic program over the lengths at
hand, held as a bitset, finds the combination that comes closest to the full length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.llm.words import SPACE, WordTable, run_hashes, text_slices

POOL = 2048  # rests at hand when a combination is looked for; twice as many are held at most
TASK_BITS = 40  # a sequence id is the task's number, then as many bits for the sequence

_LETTER, _MARK, _OTHER = 1, 2, 3
_KIND = np.full(256, _OTHER, dtype=np.uint8)
_KIND[33:127] = _MARK
_KIND[48:58] = _OTHER
_KIND[65:91] = _KIND[97:123] = _LETTER


class WordTokenizer:
    """Token ids of whole texts, for a tokenizer that drops white space and ignores case.

    Such a tokenizer treats every word by itself, so each distinct word is encoded once and
    remembered.  Words are also parted between ASCII letters and marks, except at an
    apostrophe, where the tokenizer may see a contraction.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._kind = _KIND.copy()  # special tokens stay whole
        for token in self._tokenizer.get_added_tokens_decoder().values():
            self._kind[list(token.content.encode())] = np.where(
                _KIND[list(token.content.encode())] == _MARK, _OTHER, _KIND[list(token.content.encode())])
        self._table = WordTable()
        self._clear()

    def _clear(self) -> None:
        self._table.clear()
        self._ids: list[np.ndarray] = []
        self._starts: list[np.ndarray] = []
        self._total = self._words = 0

    def _encode(self, words: list[str]) -> np.ndarray:
        """Encode new words; returns their numbers."""
        plain = self._tokenizer.model.tokenize
        ids: list[list[int]] = []
        others = []
        for i, word in enumerate(words):
            if word.isascii() and word.isalpha():
                ids.append([t.id for t in plain(word.lower())])
            else:
                ids.append([])
                others.append(i)
        if others:
            found = self._tokenizer.encode([words[i] for i in others], is_pretokenized=True, add_special_tokens=False)
            for token, word in zip(found.ids, found.word_ids):
                ids[others[word]].append(token)
        sizes = np.array([len(x) for x in ids], dtype=np.int64)
        self._ids.append(np.array([t for x in ids for t in x], dtype=np.uint32))
        self._starts.append(np.stack([self._total + np.cumsum(sizes) - sizes, sizes]))
        self._total += int(sizes.sum())
        self._words += len(words)
        return np.arange(self._words - len(words), self._words)

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order; a NULL has none."""
        for part in text_slices(column):
            data, n = part.data, len(part.data)
            if not n:
                yield from [np.zeros(0, dtype=np.uint32)] * len(part)
                continue
            inside, kind = ~SPACE[data], self._kind[data]
            first = inside.copy()
            first[1:] &= ~inside[:-1]
            plain = (data != 39) & inside
            first[1:] |= (kind[1:] + kind[:-1] == _LETTER + _MARK) & plain[1:] & plain[:-1]
            edges = part.offsets[part.offsets < n]
            first[edges] = inside[edges]
            last = inside.copy()  # a word ends where the next begins or white space follows
            last[:-1] &= ~inside[1:] | first[1:]
            starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
            if self._total > 20_000_000:
                self._clear()
            numbers = self._table.values(run_hashes(data, starts, ends), lambda new: self._encode(
                [data[starts[i]:ends[i]].tobytes().decode("utf-8", "replace") for i in new.tolist()]))
            if len(self._ids) > 1:
                self._ids, self._starts = [np.concatenate(self._ids)], [np.concatenate(self._starts, axis=1)]
            begins, sizes = self._starts[0][:, numbers] if len(numbers) else np.zeros((2, 0), dtype=np.int64)
            at = np.concatenate([[0], np.cumsum(sizes)])
            ids = self._ids[0][np.repeat(begins - at[:-1], sizes) + np.arange(at[-1])] if at[-1] else np.zeros(0, np.uint32)
            yield from np.split(ids, at[np.searchsorted(starts, part.offsets[1:-1])])


@dataclass
class Piece:
    doc: object
    start: int
    ids: np.ndarray
    total: int


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """Which lengths to combine, and how many of each, to come closest to ``room``.

    Bit ``s`` of ``reached`` says that some combination adds up to ``s``.  The bitset before
    every step is kept, and the counts are read off by going back from the best sum.
    """
    reached, steps, full = 1, [], 1 << room
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length], room // length)):
            after = reached | (reached << length) & (2 * full - 1)
            if after == reached:
                break
            steps.append((length, reached))
            reached = after
            if reached & full:
                break
        if reached & full:
            break
    best, used = reached.bit_length() - 1, defaultdict(int)
    for length, before in reversed(steps):
        if not before >> best & 1:
            used[length] += 1
            best -= length
    return used


def _pack(pool: dict[int, list[Piece]], left: int, length: int) -> Iterator[list[Piece]]:
    """Take sequences out of the pool until at most ``left`` pieces remain."""
    held = sum(map(len, pool.values()))
    while held > left:
        longest = max(pool)  # what is hardest to place comes first
        sequence = [_take(pool, longest)]
        for size, n in closest_fill({k: len(v) for k, v in pool.items()}, length - longest).items():
            sequence += [_take(pool, size) for _ in range(n)]
        held -= len(sequence)
        slack = length - sum(len(p.ids) for p in sequence)
        if slack and held:  # no combination fits: cut a piece
            longest = max(pool)
            piece = _take(pool, longest)  # longer than the slack, or it would have been used
            sequence.append(Piece(piece.doc, piece.start, piece.ids[:slack], piece.total))
            pool[longest - slack].append(Piece(piece.doc, piece.start + slack, piece.ids[slack:], piece.total))
        yield sequence


def _take(pool: dict[int, list[Piece]], size: int) -> Piece:
    piece = pool[size].pop()
    if not pool[size]:
        del pool[size]
    return piece


def _powers_of_two(sequence: list[Piece]) -> Iterator[list[Piece]]:
    """The last, unfilled sequence of a task, cut into sequences of power-of-two lengths."""
    rest = sum(len(p.ids) for p in sequence)
    sequence = list(reversed(sequence))
    while rest:
        room = 1 << (rest.bit_length() - 1)
        rest -= room
        part = []
        while room:
            piece = sequence.pop()
            part.append(Piece(piece.doc, piece.start, piece.ids[:room], piece.total))
            if len(piece.ids) > room:
                sequence.append(Piece(piece.doc, piece.start + room, piece.ids[room:], piece.total))
            room -= len(part[-1].ids)
        yield part


def pack_documents(documents: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Sequences of ``length`` tokens made of the texts of ``documents``, a row for each piece.

    ``tokenizer`` is the path of a word tokenizer's file (see :class:`WordTokenizer`), which
    every machine has.  ``end_id`` is added after each text, also a NULL or empty one.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece), ``ids`` (32-bit
    little-endian), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Each task
    packs its own documents and holds a bounded number of rests.  Every sequence is full,
    except for the last tokens of a task: those form sequences of power-of-two lengths,
    which can be batched by length without padding.
    """
    given = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = T.StructType([
        given.schema["doc_id"], T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(tokenizer)
        pool: dict[int, list[Piece]] = defaultdict(list)
        number = TaskContext.get().partitionId() << TASK_BITS
        rows: list[tuple] = []
        end = np.array([end_id], dtype=np.uint32)

        def add(sequence: list[Piece]) -> None:
            nonlocal number
            offset = 0
            for piece in sequence:
                rows.append((piece.doc, piece.start, piece.ids.astype("<u4").tobytes(), piece.total, number, offset))
                offset += len(piece.ids)
            number += 1

        def written() -> pa.RecordBatch:
            types = [id_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            batch = pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), types)], names=schema.names)
            rows.clear()
            return batch

        held = 0
        id_type = None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc, ids in zip(batch.column(0).to_pylist(), words.encode(batch.column(1))):
                ids = np.concatenate([ids, end])
                full = len(ids) // length * length
                for start in range(0, full, length):
                    add([Piece(doc, start, ids[start:start + length], len(ids))])
                if full < len(ids):
                    pool[len(ids) - full].append(Piece(doc, full, ids[full:], len(ids)))
                    held += 1
                if held >= 2 * POOL:
                    for sequence in _pack(pool, POOL, length):
                        add(sequence)
                    held = sum(map(len, pool.values()))
                if len(rows) >= 4096:
                    yield written()
        for sequence in _pack(pool, 0, length):
            if sum(len(p.ids) for p in sequence) == length:
                add(sequence)
            else:
                for part in _powers_of_two(sequence):
                    add(part)
        if rows:
            yield written()

    return given.mapInArrow(run, schema)
