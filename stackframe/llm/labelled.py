"""A bounded sample of labelled texts to fit a classifier on, and the calibration of its scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackframe.llm.text import fold

#: Every FOLDS-th document, by the hash of its id, is held out of all learning.
FOLDS = 5


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[pa.Array, np.ndarray]:
    """Whole texts and 0/1 labels of at most ``most`` documents outside the held-out fold.

    The documents are picked by a hash of their id, so reruns agree. Null labels and ids are left
    out; an id with several labels takes the largest.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (fold(F.col("doc_id"), FOLDS) != 0))
    picked = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(picked, "doc_id").toArrow()
    texts = texts.take(np.lexsort((texts["text"].to_numpy(), texts["doc_id"].to_numpy()))) if texts.num_rows else texts
    return texts["text"].combine_chunks() if texts.num_rows else pa.array([], pa.string()), texts["label"].to_numpy().astype(np.float64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def calibrate(logits: np.ndarray, truth: np.ndarray, shift: bool = True) -> tuple[float, float]:
    """Scale (and shift) of logits that make their probabilities most likely, by Newton's method.

    One made-up example of each class keeps the scale finite when the classes part cleanly.
    """
    x = np.append(logits, [logits.max(initial=1.0), logits.min(initial=-1.0)])
    y = np.append(truth, [0.0, 1.0])
    design = np.stack([x, np.ones_like(x) * shift], 1)
    weights = np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(design @ weights)
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, design.T @ (p - y) + 1e-6 * weights)
        weights -= np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-8:
            break
    return float(max(weights[0], 1e-3)), float(weights[1] * shift)
