"""Compressed token files with direct access to short documents.

Texts are sorted by doc_id over many tasks and encoded there. Every document's ids are
compressed alone, with a dictionary shared by all, so one short document can be read without
its neighbours and still compresses well. A file is a Parquet table, so any storage that Spark
can write to will do and a lost task is simply redone. Its rows are blocks:

    shard, start_in_shard      part of the sorted documents, and ids before this block in that part
    doc_ids, token_counts      the block's documents in ascending order
    offsets                    where each document's bytes start in ``payload``, and the end
    payload, dictionary_hash   zstandard frames of little-endian ids (16 bits if the vocabulary allows)

The dictionary lies beside the blocks, in ``dictionary``.
"""

from __future__ import annotations

import hashlib
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackframe.llm.text import text_slices

BLOCK_BYTES = 1_000_000
DICTIONARY_BYTES = 64_000
#: The dictionary serves short documents; it is trained on at most this many, of at most this length.
DICTIONARY_DOCUMENTS, DICTIONARY_TEXT_CHARS = 2_000, 20_000
#: Words whose ids a task remembers, and new words that are encoded together.
REMEMBERED_WORDS, JOINED_WORDS = 1_000_000, 2_000
#: Bytes of text that are encoded together; one text may be longer.
SLICE_BYTES = 8_000_000

BLOCKS = ("shard int, start_in_shard long, doc_ids array<long>, token_counts array<int>, offsets array<long>, "
          "payload binary, id_bytes int, dictionary_hash string")
#: A full stop or comma after a letter is a word of its own, so that words known without it need not be encoded again.
_LAST_MARK, _APART = r"([a-z])([.,]\s)", r"\1 \2"
_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Encode texts with a tokenizer that drops white space, never joins what it separates, and parts letters from stops.

    For such a tokenizer the ids of a text are those of its words in turn, so each distinct word is
    encoded once. The check on the tokenizer's own definition is made when it is loaded.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.id_type = np.dtype("<u2") if self.tokenizer.get_vocab_size() <= 2**16 else np.dtype("<u4")
        probe = "It's a word,\n and  another-one\t1234 été. A stop. "
        whole = self.tokenizer.encode(probe, add_special_tokens=False).ids
        words = self._split(pa.array([probe])).flatten().to_pylist()
        self.by_word = whole == [i for w in words for i in self.tokenizer.encode(w, add_special_tokens=False).ids]
        self.mark, self.mark_id = self._find_mark(words)
        self.forget()

    @staticmethod
    def _split(texts: pa.Array) -> pa.Array:
        return pc.ascii_split_whitespace(pc.replace_substring_regex(texts, _LAST_MARK, _APART))

    def _find_mark(self, words: list[str]) -> tuple[str, int]:
        """A special token that leaves the words around it as they are, and its id; empty if there is none."""
        apart = [self.tokenizer.encode(w, add_special_tokens=False).ids for w in words]
        for number, token in self.tokenizer.get_added_tokens_decoder().items():
            if self.tokenizer.encode(token.content.join([*words, ""]), add_special_tokens=False).ids == [i for ids in apart for i in [*ids, number]]:
                return token.content, number
        return "", -1

    def forget(self) -> None:
        """Known words are numbered; word k has the ids from ``ends[k]`` to ``ends[k + 1]``."""
        self.known: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def learn(self, words: list[str]) -> None:
        """Encode new words, many in one string with a special token between them, which costs less than one by one."""
        plain = [w for w in words if self.mark and self.mark not in w]
        for k in range(0, len(plain), JOINED_WORDS):
            some = plain[k : k + JOINED_WORDS]
            found = self.tokenizer.encode_batch_fast([self.mark.join([*some, ""])], add_special_tokens=False)[0]
            ids = np.array(found.ids, np.uint32)
            ends = np.flatnonzero(ids == self.mark_id)
            self._add(some, ids[ids != self.mark_id], ends - np.arange(len(ends)))
        for word in words if not self.mark else [w for w in words if self.mark in w]:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32)
            self._add([word], ids, np.array([len(ids)]))

    def _add(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        self.ends.frombytes((ends.astype(np.int64) + len(self.ids)).tobytes())
        self.ids.frombytes(ids.tobytes())
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the bounds of each text in it."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            return np.fromiter((i for ids in found for i in ids), np.uint32), np.cumsum([0, *map(len, found)])
        parts = self._split(texts)
        coded = parts.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        self.learn([w for w in words if w not in self.known])
        number = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        flat, ends_of = np.array(self.ids, np.uint32), np.array(self.ends)
        begins, sizes = ends_of[number], ends_of[number + 1] - ends_of[number]
        index = coded.indices.to_numpy()
        lengths = sizes[index]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = flat[np.arange(total) + np.repeat(begins[index] - ends + lengths, lengths)]
        word_bounds = parts.offsets.to_numpy().astype(np.int64)
        return ids, np.append(0, ends)[word_bounds - word_bounds[0]]


def encoder(tokenizer_file: str) -> WordEncoder:
    """The task's encoder of this file, kept with the words it knows while the Python process lives."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def _documents(texts: pa.Array, tokenizer_file: str, end_id: int) -> Iterator[np.ndarray]:
    """The ids of every text, with the end id, in the type they are stored in."""
    code = encoder(tokenizer_file)
    for row, _, cuts in text_slices(texts, SLICE_BYTES):
        ids, bounds = code.encode(texts.slice(row, len(cuts) - 1))
        for a, b in zip(bounds, bounds[1:], strict=False):
            yield np.append(ids[a:b], np.uint32(end_id)).astype(code.id_type)


def train_dictionary(docs: DataFrame, tokenizer_file: str, end_id: int) -> bytes:
    """A zstandard dictionary from a bounded, repeatable sample of short documents; empty if they are too few.

    Tasks send the driver only documents of a share that holds a few times the sample, however many tasks there are.
    """
    share = min(1.0, 4 * DICTIONARY_DOCUMENTS / max(1, docs.count()))
    place = F.xxhash64("doc_id")
    short = docs.where((F.abs(place % 1_000_000) < 1_000_000 * share) & F.length("text").between(1, DICTIONARY_TEXT_CHARS)).orderBy(
        place, "doc_id", F.xxhash64("text"))
    texts = pa.array([r.text for r in short.select("text").limit(DICTIONARY_DOCUMENTS).collect()], pa.string())
    samples = [ids.tobytes() for ids in _documents(texts, tokenizer_file, end_id)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too little text to learn from
        return b""


def _write_blocks(tokenizer_file: str, end_id: int, dictionary: bytes):
    named = hashlib.sha256(dictionary).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        press = zstandard.ZstdCompressor(level=3, dict_data=shared, write_content_size=True)
        shard, start, size = TaskContext.get().partitionId(), 0, 0
        doc_ids: list = []
        counts: list[int] = []
        frames: list[bytes] = []

        def block() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)])
            row = {"shard": shard, "start_in_shard": start, "doc_ids": doc_ids, "token_counts": counts, "offsets": offsets.tolist(),
                   "payload": b"".join(frames), "id_bytes": encoder(tokenizer_file).id_type.itemsize, "dictionary_hash": named}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("shard", pa.int32()), ("start_in_shard", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("token_counts", pa.list_(pa.int32())),
                ("offsets", pa.list_(pa.int64())), ("payload", pa.binary()), ("id_bytes", pa.int32()), ("dictionary_hash", pa.string())]))

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), _documents(batch.column(1), tokenizer_file, end_id), strict=True):
                doc_ids.append(doc_id)
                counts.append(len(ids))
                frames.append(press.compress(ids.tobytes()))
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    start, size = start + sum(counts), 0
                    doc_ids, counts, frames = [], [], []
        if frames:
            yield block()
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text (null: empty), end each with ``end_id``, and write ids in ascending doc_id order.

    Reads doc_id and text; other columns are ignored. Rows with a null doc_id come first. Rows that
    repeat a doc_id are all written, one after the other, in the order of a hash of their text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    dictionary = train_dictionary(docs, tokenizer_file, end_id)
    docs.sparkSession.createDataFrame([(hashlib.sha256(dictionary).hexdigest(), bytearray(dictionary))], "hash string, dictionary binary").coalesce(
        1).write.parquet(f"{path}/dictionary")
    docs.repartitionByRange("doc_id").withColumn("tie", F.xxhash64("text")).sortWithinPartitions("doc_id", "tie").select("doc_id", "text").mapInArrow(
        _write_blocks(tokenizer_file, end_id, dictionary), BLOCKS).write.parquet(f"{path}/blocks")


def read_dictionary(spark: SparkSession, path: str) -> bytes:
    return bytes(spark.read.parquet(f"{path}/dictionary").first().dictionary)


def unpack(payload: bytes, offsets: list[int], id_bytes: int, dictionary: bytes) -> Iterator[np.ndarray]:
    """The ids of each document of a block; with two offsets, of one document alone."""
    press = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    for a, b in zip(offsets, offsets[1:], strict=False):
        yield np.frombuffer(press.decompress(payload[a:b]), f"<u{id_bytes}")


def _read_back(dictionary: bytes, with_ids: bool):
    named = hashlib.sha256(dictionary).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_hash"] != named:
                    raise ValueError("the block was written with another dictionary")
                found = [ids.astype("<u4") for ids in unpack(row["payload"], row["offsets"], row["id_bytes"], dictionary)]
                counts = np.array([len(ids) for ids in found], np.int64)
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array([row["shard"]] * len(found), pa.int32()),
                           pa.array(row["start_in_shard"] + np.cumsum(counts) - counts), pa.array(counts),
                           pa.array([zlib.crc32(ids) for ids in found], pa.int64())]
                names = ["doc_id", "shard", "start_in_shard", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array(found, pa.list_(pa.int64())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)
    return run


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it), n_tokens and the
    unsigned crc32 of its ids as 32-bit integers; with ``with_ids`` the ids too."""
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    ends = blocks.groupBy("shard").agg(F.max(F.col("start_in_shard") + F.expr("aggregate(token_counts, 0L, (n, c) -> n + c)")).alias("ids"))
    # One row per written part, so one task can add them up.
    before = ends.select(F.col("shard").alias("part"), F.coalesce(
        F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    schema = "doc_id long, shard int, start_in_shard long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    found = blocks.mapInArrow(_read_back(read_dictionary(spark, path), with_ids), schema)
    return found.join(F.broadcast(before), found.shard == before.part).select(
        "doc_id", (F.col("before") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> dict[int, np.ndarray]:
    """The ids of a few documents; only their bytes are decompressed."""
    dictionary = read_dictionary(spark, path)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").select("*", F.posexplode("doc_ids").alias("k", "doc_id"))
    wanted = blocks.where(F.col("doc_id").isin(doc_ids)).select(
        "doc_id", "id_bytes", F.expr("substring(payload, cast(offsets[k] + 1 as int), cast(offsets[k + 1] - offsets[k] as int))").alias("frame"))
    return {r.doc_id: next(unpack(bytes(r.frame), [0, len(r.frame)], r.id_bytes, dictionary)) for r in wanted.collect()}
