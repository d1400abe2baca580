"""Bounded samples of labelled documents, and a small logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLDS = 5  # documents whose id falls into fold 0 are never learned from


def fold_of(doc_id) -> F.Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``max_rows`` documents outside fold 0.

    The documents are those with the smallest hashes of their ids, so the sample is the
    same in every run.  Rows without an id or a label are left out.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & (fold_of("doc_id") != 0))
        .select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id", "label").limit(max_rows)
    )
    texts = documents.select(F.col("doc_id").alias("_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "_id").select("text", "label")  # at most max_rows rows are sent


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights, the constant last, by Newton's method; the constant is hardly penalised."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = sigmoid(x @ weights)
        slope = x.T @ (p - y) + ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        weights -= np.linalg.solve(curve, slope)
    return weights
