"""Document quality by a small convolutional network over bytes.

Learned filters slide over the bytes of overlapping chunks that together cover the whole
text.  What each filter finds is averaged within a chunk, the strongest chunk counts
(max pooling) beside the mean of all, and a last layer combines these into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from weft.llm.batches import add_columns
from weft.llm.training import fit_logistic, sigmoid
from weft.llm.words import text_slices

FILTERS, REACH = 16, 4  # filters, and the bytes that each one sees
CHUNK = 512  # bytes; chunks begin every half chunk
EPOCHS, BATCH, RATE = 3, 64, 0.02


@dataclass
class QualityModel:
    filters: np.ndarray  # one row for each place and byte: REACH * 256 by FILTERS
    bias: np.ndarray
    weights: np.ndarray  # for the pooled values, then the constant


def _responses(data: np.ndarray, filters: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Rectified filter values at every byte; beyond the end there are zero bytes."""
    padded = np.concatenate([data, np.zeros(REACH - 1, dtype=np.uint8)]).astype(np.int64)
    total = filters[padded[:len(data)]]
    for k in range(1, REACH):
        total += filters[256 * k + padded[k:k + len(data)]]
    total += bias
    return np.maximum(total, 0, out=total)


def _chunk_means(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean response of each filter in each chunk, and the bytes of the chunks."""
    half = CHUNK // 2
    sums = np.add.reduceat(values, np.arange(0, len(values), half), axis=0)
    sizes = np.full(len(sums), half, dtype=np.float32)
    sizes[-1] = len(values) - half * (len(sums) - 1)
    if len(sums) > 1:  # a chunk is two neighbouring halves
        sums, sizes = sums[:-1] + sums[1:], sizes[:-1] + sizes[1:]
    return sums / sizes[:, None], sizes


def pooled(data: np.ndarray, model: QualityModel) -> np.ndarray:
    """The strongest chunk and the mean chunk for each filter.  Empty data gives zeros."""
    if not len(data):
        return np.zeros(2 * FILTERS)
    means, _ = _chunk_means(_responses(data, model.filters, model.bias))
    return np.concatenate([means.max(axis=0), means.mean(axis=0)])


def _slopes(data: np.ndarray, values: np.ndarray, strongest: np.ndarray, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of filters and bias, from those of the strongest and the mean chunk."""
    means, sizes = _chunk_means(values)
    of_chunk = np.tile(mean / len(means), (len(means), 1))
    of_chunk[means.argmax(axis=0), np.arange(FILTERS)] += strongest
    of_chunk /= sizes[:, None]
    halves = -(-len(data) // (CHUNK // 2))
    of_half = np.zeros((max(halves, 2), FILTERS))
    of_half[:-1] += of_chunk
    of_half[1:] += of_chunk
    back = np.where(values > 0, np.repeat(of_half, CHUNK // 2, axis=0)[:len(data)], 0).T.copy()
    padded = np.concatenate([data, np.zeros(REACH - 1, dtype=np.uint8)]).astype(np.int64)
    filters = [np.bincount(padded[k:k + len(data)], row, 256) for k in range(REACH) for row in back]
    return np.reshape(filters, (REACH, FILTERS, 256)).transpose(0, 2, 1).reshape(REACH * 256, FILTERS), back.sum(axis=1)


def fit_quality(labelled: DataFrame, seed: int = 7) -> QualityModel:
    """Learn from ``text`` and ``label`` (1: good).  The rows come to the driver, so they must be a
    bounded sample.  Every byte of their texts is learned from, pooled as in scoring.  Without
    rows of both labels every text scores by their share."""
    rows = labelled.collect()
    texts = [np.frombuffer(r["text"].encode(), dtype=np.uint8) for r in rows]
    y = np.array([r["label"] for r in rows], dtype=np.float32)
    rng = np.random.default_rng(seed)
    model = QualityModel(rng.normal(0, 0.3, (REACH * 256, FILTERS)).astype(np.float32),
                         np.zeros(FILTERS, dtype=np.float32), np.zeros(2 * FILTERS + 1))
    if not 0 < y.sum() < len(y):
        model.weights[-1] = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
        return model

    out = rng.normal(0, 0.3, 2 * FILTERS).astype(np.float32)
    constant, balance = 0.0, (1 - y.mean()) / y.mean()
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (model.filters, model.bias, out)]
    step = 0
    usable = np.flatnonzero([len(t) > 0 for t in texts])
    for _ in range(EPOCHS):
        order = rng.permutation(usable)
        for low in range(0, len(order), BATCH):
            step += 1
            slopes = [np.zeros_like(model.filters), np.zeros_like(model.bias), np.zeros_like(out)]
            for i in order[low:low + BATCH]:
                values = _responses(texts[i], model.filters, model.bias)
                means, _ = _chunk_means(values)
                found = np.concatenate([means.max(axis=0), means.mean(axis=0)])
                p = sigmoid(found @ out + constant)
                d = (p - y[i]) * (balance if y[i] else 1.0) / BATCH
                constant -= 0.5 * d
                for slope, more in zip(slopes, (*_slopes(texts[i], values, d * out[:FILTERS], d * out[FILTERS:]), d * found)):
                    slope += more
            for value, slope, (first, second) in zip((model.filters, model.bias, out), slopes, moments):  # Adam
                first += 0.1 * (slope - first)
                second += 0.001 * (slope * slope - second)
                value -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    features = np.array([pooled(t, model) for t in texts])
    model.weights = fit_logistic(features, y, penalty=0.1)
    return model


def score_quality(documents: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``quality``, the probability (0 to 1) that a text is good.

    Every byte of every text is read; a NULL text counts as an empty one.
    """
    def score(column: pa.Array) -> list[pa.Array]:
        features = np.ones((len(column), 2 * FILTERS + 1))
        for part in text_slices(column):
            for i, (a, b) in enumerate(zip(part.offsets[:-1], part.offsets[1:])):
                features[part.first + i, :-1] = pooled(part.data[a:b], model)
        return [pa.array(sigmoid(features @ model.weights))]

    return add_columns(documents, "text", lambda: score, T.StructType([T.StructField("quality", T.DoubleType())]), keep)
