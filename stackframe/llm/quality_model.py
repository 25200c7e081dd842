"""Quality scores from random-indexing word vectors and a small neural network.

Each token has a fixed sparse random vector; its word vector is the sum of those of its neighbours
over the training texts. A text is described by the mean and the spread of its word vectors, and a
network of two layers turns that into a probability, whose temperature is set on texts it was not
trained on. Fitting uses a bounded sample of labelled texts; scoring runs over all texts in Arrow
batches, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackframe.llm.labelled import FOLDS, calibrate, labelled_texts, sigmoid
from stackframe.llm.text import TOKEN_KINDS, fold, hash_words, mix, text_slices

TRAINING_DOCUMENTS = 8_000
BUCKETS, DIMENSIONS, NON_ZEROS = 2**16, 32, 4
NEIGHBOURS = (1, 2)
HIDDEN, EPOCHS, BATCH, RATE = 32, 60, 128, 3e-3


def _tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a slice's tokens (runs of letters or of symbols), and each text's bounds in them."""
    hashes, ends = hash_words(data, bounds, TOKEN_KINDS)
    return (hashes >> np.uint64(48)).astype(np.int64), ends


def word_vectors(texts: pa.Array) -> np.ndarray:
    """Sum the random vectors of every token's neighbours over all texts; each word's sum is set to length 1."""
    seeds = mix(np.arange(BUCKETS * NON_ZEROS, dtype=np.uint64)).reshape(BUCKETS, NON_ZEROS)
    places, signs = (seeds % np.uint64(DIMENSIONS)).astype(np.int64), np.where(seeds >> np.uint64(63), 1.0, -1.0)
    vectors = np.zeros(BUCKETS * DIMENSIONS)
    for _, data, bounds in text_slices(texts):
        tokens, ends = _tokens(data, bounds)
        text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        for step in NEIGHBOURS:
            together = text[step:] == text[:-step]
            left, right = tokens[:-step][together], tokens[step:][together]
            for word, other in ((left, right), (right, left)):
                for k in range(NON_ZEROS):
                    vectors += np.bincount(word * DIMENSIONS + places[other, k], signs[other, k], len(vectors))
    vectors = vectors.reshape(BUCKETS, DIMENSIONS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the word vectors of each text; zeros without tokens."""
    out = np.zeros((len(texts), 2 * DIMENSIONS), np.float32)
    for row, data, bounds in text_slices(texts, 1_000_000):
        tokens, ends = _tokens(data, bounds)
        some = np.flatnonzero(np.diff(ends))
        if len(some):
            own, size = vectors[tokens], np.diff(ends)[some][:, None]
            mean = np.add.reduceat(own, ends[some], axis=0) / size
            np.square(own, out=own)
            spread = np.sqrt(np.maximum(np.add.reduceat(own, ends[some], axis=0) / size - mean**2, 0))
            out[row + some] = np.concatenate([mean, spread], 1)
    return out


class Network:
    """Two layers; ``logit`` is the difference of the two outputs of its softmax, over the temperature."""

    def __init__(self, rows: np.ndarray, truth: np.ndarray):
        random = np.random.default_rng(0)
        self.centre, self.width = rows.mean(0), rows.std(0) + 1e-3
        self.layers = [random.normal(0, 1 / np.sqrt(rows.shape[1]), (rows.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, 0.1, HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        known = random.permutation(len(rows))
        held, known = known[: len(rows) // 5], known[len(rows) // 5 :]
        x = (rows - self.centre) / self.width
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.layers]
        step = 0
        for _ in range(EPOCHS):
            for at in np.array_split(random.permutation(known), max(1, len(known) // BATCH)):
                step += 1
                w1, _, w2, _ = self.layers
                hidden = np.tanh(x[at] @ w1 + self.layers[1])
                error = (sigmoid(hidden @ w2 + self.layers[3]) - truth[at]) / len(at)
                back = error[:, None] * w2 * (1 - hidden**2)
                slopes = [x[at].T @ back + 1e-4 * w1, back.sum(0), hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
                for w, g, (m, v) in zip(self.layers, slopes, moments, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        if len(held) and len(set(truth[held].tolist())) == 2:
            self.temperature = 1 / calibrate(self.logit(rows[held]), truth[held], shift=False)[0]

    def logit(self, rows: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.tanh((rows - self.centre) / self.width @ w1 + b1) @ w2 + b2) / self.temperature


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each whole text is of good quality.

    Reads doc_id and text of ``docs``, doc_id and quality of ``labels``; other columns are ignored. Every
    fifth document by hash is held out of learning. Returns doc_id, held_out and score. Empty and null
    texts have a score too, that of a text whose pooled vectors are zero. Repeated rows score alike.
    Without labelled texts every score is 0.5.
    """
    texts, truth = labelled_texts(docs, labels, "quality", TRAINING_DOCUMENTS)
    vectors = word_vectors(texts)
    network = Network(pool(texts, vectors), truth) if len(texts) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = sigmoid(network.logit(pool(batch.column(2), vectors))) if network else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores.astype(np.float64))], ["doc_id", "held_out", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (fold(F.col("doc_id"), FOLDS) == 0).alias("held_out"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, held_out boolean, score double")
