"""Log-likelihood of whole texts under a gated recurrent language model.

Word counts cover every training document. The most frequent words form the network's vocabulary,
which grows with the corpus until it makes up most of all text. It is split into classes so that a
prediction costs two small softmaxes; any other word is first predicted as "other" and then by its count. The network is trained in NumPy by truncated
back-propagation: first on a few documents, then by every task on its own part of all training
documents, from the same start; the mean of all tasks' weights is the model. Scoring reads each text
once, many texts side by side, and carries the state from window to window to the end of the text.

Scale: a bounded table of frequent words goes to every task. Only words outside it are joined with
the full counts, with a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackframe.llm.labelled import sigmoid
from stackframe.llm.text import fold, hash_words, stored, text_slices

FOLDS, HELD_OUT = 7, 2
#: Words whose counts every task gets; all others are looked up by a join.
FREQUENT_WORDS = 2**18
#: The network knows the most frequent words that make up this share of all text, and so many at least.
NETWORK_SHARE, LEAST_NETWORK_WORDS = 0.8, 1_022
END, OTHER = 0, 1
HIDDEN, WINDOW = 24, 16
CACHED_ROWS = 1_024
RATE = 4e-3
#: The first training, which gives all tasks the same start: documents, passes, and texts read side by side.
FIRST_DOCUMENTS, FIRST_EPOCHS, FIRST_STREAMS = 3_000, 2, 64
#: The second training, by every task on its part of all training documents.
LATER_RATE, LATER_STREAMS = 2e-3, 512


def word_counts(docs: DataFrame) -> DataFrame:
    """Count every word (A-Z lower-cased) of all texts, by its 64-bit hash; ends of texts are not words here."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hash_words(data, bounds, lower=True)[0] for _, data, bounds in text_slices(batch.column(0))]
            if found:
                words, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Frequent words by hash, with log10(count + 1) and the network's number for each.

    ``own`` words have a number of their own; the others share one.
    """

    words: np.ndarray
    logs: np.ndarray
    numbers: np.ndarray
    own: int

    @classmethod
    def of(cls, words: np.ndarray, counts: np.ndarray, total: int) -> Vocabulary:
        """``words`` come by falling count, out of ``total`` words of text; the first ones get numbers of their own."""
        numbers = np.full(len(words), OTHER, np.int32)
        own = min(len(words), max(LEAST_NETWORK_WORDS, int(np.searchsorted(np.cumsum(counts), NETWORK_SHARE * total)) + 1))
        numbers[:own] = np.arange(own) + 2
        order = np.argsort(words)
        return cls(words[order], np.log10(counts[order] + 1.0), numbers[order], own)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word in the table, and whether it is there."""
        if not len(self.words):
            return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return at, self.words[at] == words

    def encode(self, words: np.ndarray) -> np.ndarray:
        at, known = self.find(words)
        return np.where(known, self.numbers[at], OTHER) if len(self.words) else np.full(len(words), OTHER)


def _pick(x: np.ndarray, chosen: np.ndarray, slope: bool) -> np.ndarray:
    """Log-softmax of x at the chosen column of each row. Overwrites x, with the error of each probability if ``slope``."""
    rows = np.arange(len(x))
    x -= x.max(1, keepdims=True)
    own = x[rows, chosen]
    np.exp(x, out=x)
    total = x.sum(1)
    if slope:
        x *= (1 / total)[:, None]
        x[rows, chosen] -= 1
    return own - np.log(total)


class RecurrentModel:
    """A gated recurrent unit over word numbers, with a softmax over classes and one inside each class.

    There are as many classes as words in each, so both softmaxes grow with the root of the vocabulary.
    """

    def __init__(self, frequencies: np.ndarray):
        random = np.random.default_rng(0)
        self.classes = classes = ceil(sqrt(len(frequencies)))
        size = classes**2
        share = np.append(frequencies, np.zeros(size - len(frequencies))) + 1
        inside = (share / share.sum()).reshape(classes, classes)
        draw = lambda *shape: (random.standard_normal(shape, np.float32) * np.float32(0.5 / np.sqrt(HIDDEN)))
        self.weights = {
            "enter": draw(size, 3 * HIDDEN), "enter_bias": np.zeros(3 * HIDDEN, np.float32), "gates": draw(HIDDEN, 2 * HIDDEN), "state": draw(HIDDEN, HIDDEN),
            "classes": 0.1 * draw(HIDDEN, classes), "class_bias": np.log(inside.sum(1)).astype(np.float32),
            "words": 0.1 * draw(classes, HIDDEN, classes), "word_bias": np.log(inside / inside.sum(1, keepdims=True)).astype(np.float32)}

    def step(self, previous: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        entered = w["enter"][previous] + w["enter_bias"]
        gates = sigmoid(entered[:, : 2 * HIDDEN] + state @ w["gates"])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        carried = state @ w["state"]
        new = np.tanh(entered[:, 2 * HIDDEN :] + reset * carried)
        return new + update * (state - new), update, reset, carried, new

    def predict(self, states: np.ndarray, following: np.ndarray, slopes: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log-probability of each following word; with ``slopes``, also adds gradients and returns that of the states."""
        w = self.weights
        group, inside = following // self.classes, following % self.classes
        logs = np.empty(len(following), np.float32)
        back = None if slopes is None else np.empty_like(states)
        # Sorted by class, and in runs that fit the processor's cache.
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(self.classes + 1))
        states, group, inside = states[order], group[order], inside[order]
        for at in range(0, len(order), CACHED_ROWS):
            run = slice(at, at + CACHED_ROWS)
            x = states[run] @ w["classes"]
            x += w["class_bias"]
            logs[run] = _pick(x, group[run], slopes is not None)
            if slopes is not None:
                slopes["classes"] += states[run].T @ x
                slopes["class_bias"] += x.sum(0)
                back[run] = x @ w["classes"].T
        for k in np.flatnonzero(np.diff(cuts)):
            for at in range(cuts[k], cuts[k + 1], CACHED_ROWS):
                run = slice(at, min(at + CACHED_ROWS, cuts[k + 1]))
                x = states[run] @ w["words"][k]
                x += w["word_bias"][k]
                logs[run] += _pick(x, inside[run], slopes is not None)
                if slopes is not None:
                    slopes["words"][k] += states[run].T @ x
                    slopes["word_bias"][k] += x.sum(0)
                    back[run] += x @ w["words"][k].T
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return logs[place], None if back is None else back[place]

    def score(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Natural log-likelihood of each text and its end; texts side by side, longest first."""
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        begins, sizes = bounds[:-1][order], lengths[order] + 1
        total = np.zeros(len(lengths))
        state = np.zeros((len(lengths), HIDDEN), np.float32)
        previous = np.full(len(lengths), END)
        padded = np.append(tokens, END)
        step = 0
        while step < (sizes[0] if len(sizes) else 0):
            states, following, rows = [], [], []
            width = max(1, int((sizes > step).sum()))
            for step in range(step, min(int(sizes[0]), step + max(WINDOW, 20_000 // width))):
                active = int(np.searchsorted(-sizes, -step, "left"))
                state = self.step(previous[:active], state[:active])[0]
                previous = np.where(step == sizes[:active] - 1, END, padded[np.minimum(begins[:active] + step, len(tokens))])
                states.append(state)
                following.append(previous)
                rows.append(np.arange(active))
            step += 1
            logs, _ = self.predict(np.concatenate(states), np.concatenate(following))
            total += np.bincount(np.concatenate(rows), logs, len(total))
        out = np.zeros(len(lengths))
        out[order] = total
        return out

    def train(self, texts: list[np.ndarray], epochs: int, rate: float, most_streams: int) -> None:
        """Truncated back-propagation: gradients stop at a window's edge, the state goes on."""
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        # All texts with their ends in a row, cut into streams of equal length; every text starts with an empty state.
        row = np.concatenate([np.append(t, END) for t in texts] or [np.zeros(0)]).astype(np.int64)
        streams = min(most_streams, max(1, len(row) // WINDOW))
        grid = np.append(row, np.full(-len(row) % streams, END)).reshape(streams, -1).T
        count = 0
        for _ in range(epochs):
            state, previous = np.zeros((grid.shape[1], HIDDEN), np.float32), np.full(grid.shape[1], END)
            for at in range(0, len(grid), WINDOW):
                window, kept = grid[at : at + WINDOW], []
                for following in window:
                    state = state * (previous != END)[:, None]
                    entered = (previous, state)
                    state, *parts = self.step(previous, state)
                    kept.append((*entered, *parts, state))
                    previous = following
                slopes = {k: np.zeros_like(v) for k, v in self.weights.items() if k != "enter"}
                entered_words, entered_slopes = [], []
                _, back = self.predict(np.concatenate([k[-1] for k in kept]), window.ravel(), slopes)
                back, later = back.reshape(len(window), -1, HIDDEN), 0
                for (word, before, update, reset, carried, new, _), error in zip(kept[::-1], back[::-1], strict=True):
                    error = error + later
                    to_new = error * (1 - update) * (1 - new**2)
                    to_gates = np.concatenate([error * (before - new) * update * (1 - update), to_new * carried * reset * (1 - reset)], 1)
                    slopes["gates"] += before.T @ to_gates
                    slopes["state"] += before.T @ (to_new * reset)
                    entering = np.concatenate([to_gates, to_new], 1)
                    entered_words.append(word)
                    entered_slopes.append(entering)
                    slopes["enter_bias"] += entering.sum(0)
                    later = (error * update + to_gates @ self.weights["gates"].T + (to_new * reset) @ self.weights["state"].T) * (word != END)[:, None]
                count += 1
                # Of the words that enter, only those in the window are updated.
                word = np.concatenate(entered_words)
                order = np.argsort(word, kind="stable")
                read, first = np.unique(word[order], return_index=True)
                slopes["enter"] = np.add.reduceat(np.concatenate(entered_slopes)[order], first)
                for name, slope in slopes.items():
                    rows = read if name == "enter" else slice(None)
                    m, v = (moment[rows] for moment in moments[name])
                    slope /= window.size
                    m += 0.1 * (slope - m)
                    slope *= slope
                    v += 0.01 * (slope - v)
                    if name == "enter":
                        moments[name][0][rows], moments[name][1][rows] = m, v
                    step = np.sqrt(v)
                    step /= np.float32(sqrt(1 - 0.99**count))
                    step += np.float32(1e-6)
                    np.divide(m, step, out=step)
                    step *= np.float32(rate / (1 - 0.9**count))
                    self.weights[name][rows] -= step


def _encoded(texts: pa.Array, vocabulary: Vocabulary) -> list[np.ndarray]:
    found = []
    for _, data, bounds in text_slices(texts):
        hashes, ends = hash_words(data, bounds, lower=True)
        found += np.split(vocabulary.encode(hashes), ends[1:-1])
    return found


def _packed(part: int, values: list[np.ndarray]) -> pa.RecordBatch:
    moved = np.concatenate([v.ravel() for v in values]).astype(np.float32)
    return pa.RecordBatch.from_arrays([pa.array([int(part)]), pa.array([moved.tobytes()], pa.binary())], ["part", "moved"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, moved in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            sums[part] = sums.get(part, 0) + np.frombuffer(moved.as_buffer(), np.float32)
    for part, moved in sums.items():
        yield _packed(part, [moved])


def train_on_corpus(model: RecurrentModel, training: DataFrame, vocabulary: Vocabulary) -> None:
    """Go on training over all of ``training``, each task from the same start, and take the mean of the tasks.

    Tasks count by how often they read the word or class that a weight belongs to, so a rare word
    keeps what few tasks learned of it. Weights travel class by class, and only one mean of each
    reaches the driver, whatever the number of tasks.
    """
    size, shared = model.classes, ("enter_bias", "gates", "state", "classes", "class_bias")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, read = {k: v.copy() for k, v in model.weights.items()}, np.zeros(size**2, np.int64)
        for batch in batches:
            for first, _, bounds in text_slices(batch.column(0), 8_000_000):
                texts = _encoded(batch.column(0).slice(first, len(bounds) - 1), vocabulary)
                read += np.bincount(np.concatenate(texts).astype(np.int64), minlength=size**2)
                read[END] += len(texts)
                model.train(texts, 1, LATER_RATE, LATER_STREAMS)
        moved = {k: v - start[k] for k, v in model.weights.items()}
        model.weights = start
        words = read.reshape(size, size)
        for k in np.flatnonzero(words.sum(1)):
            n, own = words[k].sum(), slice(k * size, (k + 1) * size)
            parts = [moved["enter"][own] * words[k][:, None], moved["words"][k] * n, moved["word_bias"][k] * n, words[k]]
            yield _packed(k, parts)
        if read.any():
            yield _packed(size, [*(moved[name] * read.sum() for name in shared), read.sum(keepdims=True)])

    kind = "part long, moved binary"
    for row in training.select("text").mapInArrow(run, kind).repartition("part").mapInArrow(_add_up, kind).toArrow().to_pylist():
        k, sums, at = row["part"], np.frombuffer(row["moved"], np.float32), 0
        if k == size:
            targets = [(model.weights[name], sums[-1]) for name in shared]
        else:
            n = sums[-size:]
            targets = [(model.weights["enter"][k * size : (k + 1) * size], np.maximum(n, 1)[:, None]), (model.weights["words"][k], n.sum()), (model.weights["word_bias"][k], n.sum())]
        for own, read in targets:
            own += sums[at : at + own.size].reshape(own.shape) / read
            at += own.size


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10-likelihood of every whole text, with its end, under word counts and under the recurrent model.

    Learns from the documents outside the held-out fold. Reads doc_id and text; other columns are
    ignored. Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (add-one word counts) and score (the model). A null or empty text is its end alone.
    Repeated rows score alike and count as often as they come.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    training = rows.where("not held_out")
    counts = stored(word_counts(training), "word-counts")
    n_texts = training.count()
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    train_tokens, distinct = totals.tokens + n_texts, totals.words + (n_texts > 0)
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    words, seen = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    vocabulary = Vocabulary.of(words, seen, train_tokens - n_texts)
    named = seen[: vocabulary.own]
    others = train_tokens - n_texts - int(named.sum())
    model = RecurrentModel(np.concatenate([[n_texts, others], named]))
    sample = training.select("doc_id", F.xxhash64("doc_id").alias("place")).orderBy("place", "doc_id").limit(FIRST_DOCUMENTS).distinct()
    texts = training.select("doc_id", "text").join(sample, "doc_id").orderBy("place", "text").select("text").toArrow()["text"].combine_chunks() if n_texts else pa.array([], pa.string())
    model.train(_encoded(texts, vocabulary), FIRST_EPOCHS, RATE, FIRST_STREAMS)
    train_on_corpus(model, training, vocabulary)
    log_total = float(np.log10(train_tokens + distinct + 1))
    end_log = float(np.log10(n_texts + 1))
    # A word that the network calls "other" is told apart by its count; one more stands for all unseen words.
    log_others = float(np.log10(others + max(distinct - 1 - len(named), 0) + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for first, data, bounds in text_slices(batch.column(2), 8_000_000):
                found = [hash_words(part, cuts, lower=True) for _, part, cuts in text_slices(batch.column(2).slice(first, len(bounds) - 1))]
                hashes = np.concatenate([h for h, _ in found])
                ends = np.append(0, np.cumsum(np.concatenate([np.diff(e) for _, e in found])))
                at, known = vocabulary.find(hashes)
                numbers = np.where(known, vocabulary.numbers[at], OTHER) if len(vocabulary.words) else np.full(len(hashes), OTHER)
                logs = np.where(known, vocabulary.logs[at], 0.0) if len(vocabulary.words) else np.zeros(len(hashes))
                text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
                add = lambda values, text=text, n=len(ends) - 1: np.bincount(text, values, n)
                rare_bounds = np.append(0, np.cumsum(add(~known))).astype(np.int32)
                part = batch.slice(first, len(ends) - 1)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + len(part))), part.column(0), part.column(1), pa.array(np.diff(ends) + 1), pa.array(add(known).astype(np.int64)),
                    pa.array(add(logs)), pa.array(model.score(numbers, ends) / np.log(10) + add(np.where(numbers == OTHER, logs - log_others, 0.0))),
                    pa.ListArray.from_arrays(pa.array(rare_bounds), pa.array(hashes[~known].view(np.int64)))],
                    ["row", "doc_id", "held_out", "n_tokens", "known", "logs", "model", "rare"])
                row += len(part)

    scored = stored(rows.mapInArrow(run, "row long, doc_id long, held_out boolean, n_tokens long, known long, logs double, model double, rare array<long>"), "scored")
    looked_up = scored.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(
        F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    more = F.coalesce("more_logs", F.lit(0.0))
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0)) + F.lit(int(n_texts > 0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"), (F.col("logs") + more + end_log - F.col("n_tokens") * log_total).alias("base_score"),
        (F.col("model") + more).alias("score"))
