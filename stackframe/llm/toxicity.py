"""Toxicity scores from averaged subword embeddings.

Every word is a bag of character n-grams, each with an embedding, so a misspelling or a new form
shares most of its vectors with words seen in training. The vectors of a few neighbouring words are
averaged and go through a linear softmax; a text is as toxic as its most toxic passage, whatever
its length. Embeddings and softmax are trained together in NumPy on a bounded sample of labelled
texts; scoring runs over all texts in Arrow batches, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackframe.llm.labelled import FOLDS, calibrate, labelled_texts, sigmoid
from stackframe.llm.text import LOWER, TOKEN_KINDS, fold, text_slices

TRAINING_DOCUMENTS = 8_000
GRAM_CHARS = (3, 4, 5, 6)
BUCKETS = 2**18
DIMENSIONS = 8
PASSAGE_WORDS = 3
EPOCHS, RATE = 12, 0.3


class Subwords:
    """The n-grams of a slice of texts, word by word.

    ``buckets`` and ``valid`` have a row per n-gram length and a column per byte; ``words`` are the first
    bytes of words, ``text_bounds`` the bounds of each text in them.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        # A blank before and after each text marks the ends of words, as white space and symbols do.
        spread = np.full(len(data) + len(bounds), 32, np.uint8)
        spread[np.arange(len(data)) + np.repeat(np.arange(1, len(bounds)), np.diff(bounds))] = LOWER[data]
        bounds = bounds + np.arange(len(bounds))
        inside = TOKEN_KINDS[spread] == 1
        chars = np.where(inside, spread, 32).astype(np.uint64) + np.uint64(1)
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        self.words = starts
        self.text_bounds = np.searchsorted(starts, bounds)
        outside = np.cumsum(~inside)
        size = len(spread)
        self.buckets = np.zeros((len(GRAM_CHARS), size), np.int32)
        self.valid = np.zeros((len(GRAM_CHARS), size), bool)
        hashed = np.zeros(size, np.uint64)
        for k in range(max(GRAM_CHARS)):
            hashed[: size - k] = hashed[: size - k] * np.uint64(0x100000001B3) + chars[k:] if size > k else 0
            if k + 1 in GRAM_CHARS and size > k + 1:
                row = GRAM_CHARS.index(k + 1)
                self.buckets[row] = (hashed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 18)).astype(np.int32)
                # Nothing but word characters between the first and the last one, which may be the word's ends.
                last = size - k
                self.valid[row, :last] = (outside[k - 1 : k - 1 + last] == outside[:last])
        self.begins = np.maximum(starts - 1, 0)

    def passages(self, value: np.ndarray) -> np.ndarray:
        """Mean over each passage of PASSAGE_WORDS words of the mean value of their n-grams; by first word."""
        if not len(self.words):
            return np.zeros(0)
        total = np.zeros(self.buckets.shape[1], np.float32)
        count = np.zeros(self.buckets.shape[1], np.int8)
        for bucket, valid in zip(self.buckets, self.valid, strict=True):
            total += value[bucket] * valid
            count += valid
        mean = np.add.reduceat(total, self.begins) / np.maximum(np.add.reduceat(count, self.begins, dtype=np.int32), 1)
        ends = np.minimum(np.arange(len(mean)) + PASSAGE_WORDS, np.repeat(self.text_bounds[1:], np.diff(self.text_bounds)))
        summed = np.append(0, np.cumsum(mean, dtype=np.float64))
        return (summed[ends] - summed[:-1]) / PASSAGE_WORDS

    def strongest(self, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's largest passage mean, and that passage's first word; 0 and -1 without words."""
        means, best, at = self.passages(value), np.zeros(len(self.text_bounds) - 1), np.full(len(self.text_bounds) - 1, -1)
        some = np.flatnonzero(np.diff(self.text_bounds))
        if len(some):
            best[some] = np.maximum.reduceat(means, self.text_bounds[some])
            hit = np.flatnonzero(means == np.repeat(best, np.diff(self.text_bounds)))
            row = np.searchsorted(self.text_bounds, hit, "right") - 1
            at[row[::-1]] = hit[::-1]
        return best, at

    def grams_of(self, word: int, end: int) -> np.ndarray:
        """Buckets of the n-grams of the words from ``word`` to ``end``."""
        a = self.begins[word]
        b = self.begins[end] if end < len(self.begins) else self.buckets.shape[1]
        return self.buckets[:, a:b][self.valid[:, a:b]]


def _evidence(slices: list[tuple[Subwords, np.ndarray]]) -> np.ndarray:
    """How much oftener texts with each n-gram are toxic, as a cautious log ratio: where training starts."""
    seen, totals = np.zeros((2, BUCKETS)), np.zeros(2)
    for subwords, truth in slices:
        for row, label in enumerate(truth.astype(int)):
            totals[label] += 1
            a, b = subwords.text_bounds[row : row + 2]
            if b > a:
                present = np.zeros(BUCKETS, bool)
                present[subwords.grams_of(a, b)] = True
                seen[label] += present
    share = (totals[1] + 1) / (totals.sum() + 2)
    rate = (seen[1] + 4 * share) / (seen.sum(0) + 4)
    return (np.log(rate / (1 - rate)) - np.log(share / (1 - share))).astype(np.float32)


def train(texts: pa.Array, truth: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Fit embeddings and softmax; returns each n-gram's part in the logit, and the calibration.

    As the softmax is linear, an n-gram's embedding acts on a score only through one number, so only
    that is kept. Without texts of both classes every score is the share of toxic ones.
    """
    if len(set(truth.tolist())) < 2:
        share = (truth.sum() + 1) / (len(truth) + 2)
        return np.zeros(BUCKETS, np.float32), 1.0, float(np.log(share / (1 - share)))
    slices = [(Subwords(data, bounds), truth[row : row + len(bounds) - 1]) for row, data, bounds in text_slices(texts, 500_000)]
    random = np.random.default_rng(0)
    softmax = random.normal(0, 1, (DIMENSIONS, 2)) / np.sqrt(DIMENSIONS)
    toward = softmax[:, 1] - softmax[:, 0]
    embeddings = (random.normal(0, 0.01, (BUCKETS, DIMENSIONS)) + _evidence(slices)[:, None] * toward / (toward @ toward)).astype(np.float32)
    bias, share = -1.0, truth.mean()
    for epoch in range(EPOCHS):
        for k in random.permutation(len(slices)):
            subwords, own = slices[k]
            toward = softmax[:, 1] - softmax[:, 0]
            best, at = subwords.strongest((embeddings @ toward).astype(np.float32))
            error = (sigmoid(best + bias) - own) * np.where(own == 1, 0.5 / share, 0.5 / (1 - share)) * (at >= 0)
            rate = RATE / (1 + 0.3 * epoch)
            pull = np.zeros((DIMENSIONS, 2))
            for row in np.flatnonzero(np.abs(error) > 0.01):
                grams = subwords.grams_of(at[row], min(at[row] + PASSAGE_WORDS, subwords.text_bounds[row + 1]))
                mean = embeddings[grams].mean(0)
                pull += error[row] * mean[:, None] * np.array([-1.0, 1.0])
                np.add.at(embeddings, grams, (-rate * 10 * error[row] / len(grams) * toward).astype(np.float32))
            softmax -= rate * pull / len(own)
            bias -= rate * error.mean()
    value = (embeddings @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32)
    scale, shift = calibrate(np.concatenate([s.strongest(value)[0] for s, _ in slices]), truth)
    return value, scale, shift


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each whole text is toxic.

    Reads doc_id and text of ``docs``, doc_id and toxic of ``labels``; other columns are ignored. Every
    fifth document by hash is held out of learning. Returns doc_id, held_out and score; a text
    without words gets the score of a text without any sign of toxicity. Repeated rows score alike.
    """
    value, scale, shift = train(*labelled_texts(docs, labels, "toxic", TRAINING_DOCUMENTS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = [Subwords(data, bounds).strongest(value)[0] for _, data, bounds in text_slices(batch.column(2), 1_000_000)]
            scores = sigmoid(scale * np.concatenate([*logits, np.zeros(0)]) + shift)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores)], ["doc_id", "held_out", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (fold(F.col("doc_id"), FOLDS) == 0).alias("held_out"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, held_out boolean, score double")
