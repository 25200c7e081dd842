"""Passages that an earlier document already has, found with fixed-block anchors.

A repeat of 13 words always covers one whole block of 7 words of its source when the source is
cut into such blocks. So only those non-overlapping blocks are indexed, every rolling window of 7
words of every document probes them, and hits grow to the full windows of 13 words, which are
compared in turn; overlapping windows join to maximal exact repeats.

Scale: hashes travel in packed arrays, grouped by hash into as many parts as the session has
shuffle partitions. A task first settles the repeats among its own documents and sends each
distinct hash once, so a passage that a third of all documents share reaches its part once per
task, not once per document. Texts are shuffled once, by doc_id.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackframe.llm.text import WORD, grams, hash_words, mix, text_slices

REPEAT_WORDS = 13
#: Any window of REPEAT_WORDS words covers one whole block of its document.
BLOCK_WORDS = (REPEAT_WORDS + 1) // 2
CHUNK_BYTES = 2_500_000

_PACKED = "part int, settled boolean, doc_ids binary, text_keys binary, rows binary, places binary, hashes binary, marks binary"
_FOUND = "doc_id long, text_key long, places array<int>"
_ANSWERS = "part int, doc_ids binary, text_keys binary, places binary"
#: Places found are sent on when this many have gathered.
HELD_ENTRIES = 2_000_000


def _pack(values: np.ndarray) -> bytes:
    """Compress integers that grow slowly: differences, byte by byte of equal weight."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes())


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int64).ravel())


def _groups(order_key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values begin in a sorted array, and the run of each element."""
    begins = np.append(True, order_key[1:] != order_key[:-1]) if len(order_key) else np.zeros(0, bool)
    return np.flatnonzero(begins), np.cumsum(begins) - 1


def _send(parts: int, doc_ids, text_keys, row, place, hashes, marks, settled: bool) -> Iterator[dict]:
    """Pack entries by the part that their hash belongs to."""
    part = (hashes >> np.uint64(40)) % np.uint64(parts) if not settled else np.full(len(hashes), int(mix(hashes[:1])[0] % parts) if len(hashes) else 0)
    order = np.lexsort((place, row, part))
    part, row, place, hashes, marks = part[order], row[order], place[order], hashes[order], marks[order]
    begins, _ = _groups(part)
    for a, b in zip(begins, np.append(begins[1:], len(part)), strict=True):
        own, index = np.unique(row[a:b], return_inverse=True)
        yield {"part": int(part[a]), "settled": settled, "doc_ids": _pack(doc_ids[own]), "text_keys": b"" if text_keys is None else text_keys[own].tobytes(),
               "rows": _pack(index), "places": _pack(place[a:b]), "hashes": b"" if settled else hashes[a:b].tobytes(), "marks": np.packbits(marks[a:b]).tobytes()}


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"part": pa.int32(), "settled": pa.bool_()}
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, kinds.get(name, pa.binary())) for name in
                                                       ("part", "settled", "doc_ids", "text_keys", "rows", "places", "hashes", "marks")]))


def _probe(parts: int):
    """Hash every window of BLOCK_WORDS words; mark those that are a block of their own document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, bounds in text_slices(batch.column(1), CHUNK_BYTES):
                words, ends = hash_words(data, bounds)
                hashes, word = grams(words, ends, BLOCK_WORDS)
                if not len(hashes):
                    continue
                order = np.argsort(hashes)
                begins, group = _groups(hashes[order])
                row = np.searchsorted(ends, word, "right") - 1
                place = word - ends[row]
                counts = np.diff(np.append(begins, len(order)))
                block = np.maximum.reduceat((place % BLOCK_WORDS == 0)[order], begins)
                chosen = order[begins]
                here = doc_ids[first : first + len(bounds) - 1]
                # The low half of the hash is enough to propose a repeat; the full windows decide later.
                sent = [(r | {"hashes": np.frombuffer(r["hashes"], np.uint64).astype(np.uint32).tobytes()}) for r in _send(
                    parts, here, None, row[chosen], place[chosen], hashes[chosen], np.stack([block, counts > 1], 1), False)]
                again = order[counts[group] > 1]
                if len(again):
                    sent += _send(parts, here, None, row[again], place[again], hashes[again], np.zeros((len(again), 0), bool), True)
                yield _batch(sent)
    return run


def _entries(r: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The document, text key and first word of each packed entry."""
    index = _unpack(r["rows"])
    key = np.frombuffer(r["text_keys"], np.int64)[index] if r["text_keys"] else np.zeros(len(index), np.int64)
    return _unpack(r["doc_ids"])[index], key, _unpack(r["places"]).astype(np.int32)


def _places(doc_id: np.ndarray, key: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    order = np.lexsort((place, key, doc_id))
    doc_id, key, place = doc_id[order], key[order], place[order]
    begins = np.flatnonzero(np.append(True, (doc_id[1:] != doc_id[:-1]) | (key[1:] != key[:-1]))) if len(doc_id) else np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays([pa.array(doc_id[begins]), pa.array(key[begins]), pa.ListArray.from_arrays(
        pa.array(np.append(begins, len(doc_id)).astype(np.int32)), pa.array(place))], ["doc_id", "text_key", "places"])


def _answer(parts: int, found: list[tuple]) -> pa.RecordBatch:
    """Pack places by the part that gathers their document, one row each."""
    doc_id, key, place = (np.concatenate(column) for column in zip(*found, strict=True))
    part = ((mix(doc_id.astype(np.uint64)) >> np.uint64(40)) % np.uint64(parts)).astype(np.int32)
    order = np.lexsort((place, key, doc_id, part))
    part, columns = part[order], [c[order] for c in (doc_id, key, place)]
    begins, _ = _groups(part)
    packed = [[_pack(c[a:b]) for a, b in zip(begins, np.append(begins[1:], len(part)), strict=True)] for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(part[begins]), *(pa.array(c, pa.binary()) for c in packed)], ["part", "doc_ids", "text_keys", "places"])


class _Answers:
    """Collects places found by one part and sends them on, packed, when enough have gathered."""

    def __init__(self, parts: int):
        self.parts, self.found, self.held = parts, [], 0

    def add(self, doc_id: np.ndarray, key: np.ndarray, place: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(place):
            self.found.append((doc_id, key, place))
            self.held += len(place)
        if self.held > HELD_ENTRIES:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.found:
            yield _answer(self.parts, self.found)
        self.found, self.held = [], 0


def _match_blocks(parts: int):
    """Windows whose hash is a block somewhere and occurs more than once.

    Only hashes and marks of a part are held open; its other columns stay packed until the hits are known.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        answers, waiting = _Answers(parts), []
        for batch in batches:
            for r in batch.to_pylist():
                if r["settled"]:
                    yield from answers.add(*_entries(r))
                else:
                    waiting.append(r)
        if waiting:
            hashes = np.concatenate([np.frombuffer(r["hashes"], np.uint32) for r in waiting])
            sizes = [len(r["hashes"]) // 4 for r in waiting]
            marks = np.concatenate([np.unpackbits(np.frombuffer(r["marks"], np.uint8))[: 2 * n].reshape(-1, 2) for r, n in zip(waiting, sizes, strict=True)])
            order = np.argsort(hashes)
            hashes = hashes[order]
            begins, _ = _groups(hashes)
            counts = np.diff(np.append(begins, len(order)))
            block, shared = (np.maximum.reduceat(marks[order, k], begins) for k in (0, 1))
            hit = np.zeros(len(order), bool)
            hit[order[np.repeat((block > 0) & ((counts > 1) | (shared > 0)), counts)]] = True
            for r, own in zip(waiting, np.split(hit, np.cumsum(sizes)[:-1]), strict=True):
                if own.any():
                    yield from answers.add(*(column[own] for column in _entries(r)))
        yield from answers.rest()
    return run


def _extend(parts: int):
    """Grow hits to every full window that holds one, and hash those."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, keys = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            hits = pc.fill_null(batch.column(3), pa.scalar([], batch.column(3).type))
            for first, data, bounds in text_slices(batch.column(2), CHUNK_BYTES):
                words, ends = hash_words(data, bounds)
                hashes, word = grams(words, ends, REPEAT_WORDS)
                if not len(hashes):
                    continue
                own = hits.slice(first, len(bounds) - 1)
                if not len(own.flatten()):
                    continue
                at = np.repeat(ends[:-1], np.diff(own.offsets.to_numpy())) + own.flatten().to_numpy()
                near = np.zeros(len(words) + REPEAT_WORDS, np.int32)
                np.add.at(near, np.maximum(at - (REPEAT_WORDS - BLOCK_WORDS), 0), 1)
                np.add.at(near, at + 1, -1)
                keep = np.cumsum(near)[word] > 0
                hashes, word = hashes[keep], word[keep]
                if not len(hashes):
                    continue
                row = np.searchsorted(ends, word, "right") - 1
                place = word - ends[row]
                here, texts = doc_ids[first : first + len(bounds) - 1], keys[first : first + len(bounds) - 1]
                order = np.lexsort((here[row], hashes))
                begins, group = _groups(hashes[order])
                # Whatever a smaller document of this task has is a repeat; only the smallest must ask the others.
                later = here[row[order]] > here[row[order[begins]]][group]
                ask, again = order[~later], order[later]
                sent = list(_send(parts, here, texts, row[ask], place[ask], hashes[ask], np.zeros((len(ask), 2), bool), False))
                if len(again):
                    sent += _send(parts, here, texts, row[again], place[again], hashes[again], np.zeros((len(again), 0), bool), True)
                yield _batch(sent)
    return run


def _match_windows(parts: int):
    """Windows that also start in a document with a smaller id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        answers, waiting = _Answers(parts), []
        for batch in batches:
            for r in batch.to_pylist():
                if r["settled"]:
                    yield from answers.add(*_entries(r))
                else:
                    waiting.append((*_entries(r), np.frombuffer(r["hashes"], np.uint64)))
        if waiting:
            doc_id, key, place, hashes = (np.concatenate(column) for column in zip(*waiting, strict=True))
            order = np.lexsort((doc_id, hashes))
            begins, group = _groups(hashes[order])
            hit = order[doc_id[order] > doc_id[order[begins]][group]]
            yield from answers.add(doc_id[hit], key[hit], place[hit])
        yield from answers.rest()
    return run


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All places found in each text, in order. Those of a document were sent to one part."""
    found = [tuple(_unpack(r[c]) for c in ("doc_ids", "text_keys", "places")) for batch in batches for r in batch.to_pylist()]
    if found:
        doc_id, key, place = (np.concatenate(column) for column in zip(*found, strict=True))
        yield _places(doc_id, key, place.astype(np.int32))


def merge_windows(places: np.ndarray, length: int = REPEAT_WORDS) -> list[tuple[int, int]]:
    """Join overlapping and touching windows, given by their first words in order."""
    if not len(places):
        return []
    cuts = np.flatnonzero(np.diff(places) > length) + 1
    return list(zip(places[np.append(0, cuts)].tolist(), (places[np.append(cuts, len(places)) - 1] + length).tolist(), strict=True))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    word = re.compile(WORD)
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        repeats, n_words, n_removed, kept = [], [], [], []
        for text, places in zip(batch.column(1), batch.column(2), strict=True):
            words, runs = word.findall(text.as_py()), merge_windows(places.values.to_numpy())
            n_words.append(len(words))
            for start, end in reversed(runs):
                del words[start:end]
            repeats.append([{"start": start, "end": end} for start, end in runs])
            n_removed.append(n_words[-1] - len(words))
            kept.append(" ".join(words))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(repeats, span), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                          pa.array(kept, pa.string())], ["doc_id", "repeats", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every word that repeats a passage of a document with a smaller id.

    A passage is REPEAT_WORDS words or more, compared as they stand, in the texts as given. Reads
    doc_id and text; other columns are ignored. Returns per row doc_id, ``repeats`` (the maximal runs
    of repeated words as word numbers, end exclusive), n_words, n_removed and ``kept_text``, the other
    words joined by one space. A document's repeats of itself, and rows that share its doc_id, don't
    count. Rows with a null doc_id are neither cut nor a source of repeats; null texts are empty.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keyed = keyed.withColumn("text_key", F.xxhash64("text"))
    known = keyed.where("doc_id is not null")
    hits = known.select("doc_id", "text").mapInArrow(_probe(parts), _PACKED).repartition(parts, "part").mapInArrow(
        _match_blocks(parts), _ANSWERS).repartition(parts, "part").mapInArrow(_gather, _FOUND)
    # Blocks carry no text key, so this is one row per document.
    gathered = hits.select("doc_id", F.col("places").alias("hits"))
    # Both joins are outer joins of the same texts, so that Spark shuffles those once.
    windows = keyed.join(gathered, "doc_id", "left").select("doc_id", "text_key", "text", "hits").mapInArrow(_extend(parts), _PACKED)
    repeated = windows.repartition(parts, "part").mapInArrow(_match_windows(parts), _ANSWERS).repartition(parts, "part").mapInArrow(_gather, _FOUND)
    per_doc = repeated.groupBy("doc_id").agg(F.collect_list(F.struct("text_key", "places")).alias("found"))
    joined = keyed.join(per_doc, "doc_id", "left").select("doc_id", "text", F.coalesce(
        F.get(F.filter("found", lambda f: f["text_key"] == F.col("text_key")), F.lit(0))["places"], F.array().cast("array<int>")).alias("places"))
    return joined.mapInArrow(_cut, "doc_id long, repeats array<struct<start:int,end:int>>, n_words long, n_removed long, kept_text string")
