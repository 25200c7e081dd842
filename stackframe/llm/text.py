"""Column expressions and NumPy helpers shared by the text operators.

Words are found byte by byte: white space and ASCII symbols are single bytes in UTF-8 and
never part of another character, so whole Arrow string buffers are cut and hashed with a
few vector operations instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackframe.session import scratch_path

#: A word: a run of characters that are not ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_BYTES = np.arange(256)
IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
#: Kind of each byte: 0 white space, 1 part of a word.
WORD_KINDS = np.where(IS_SPACE, 0, 1).astype(np.uint8)
_ALNUM = (_BYTES >= 128) | np.isin(_BYTES, np.frombuffer((ASCII_UPPER + ASCII_UPPER.lower() + "0123456789").encode(), np.uint8))
#: Kind of each byte: 0 white space, 1 letters and digits, 2 symbols; runs of one kind are tokens.
TOKEN_KINDS = np.where(IS_SPACE, 0, np.where(_ALNUM, 1, 2)).astype(np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

#: Bytes of text that are hashed together; one text may be longer.
HASHED_BYTES = 400_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def stored(df: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """Write a table to the shared scratch folder and read it back, compressed and with its size known."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def words(text: Column, pattern: str = WORD) -> Column:
    """The text's words in order; a null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document: crc32 of its id as text, modulo ``folds`` (null id: fold 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """The first n powers of the hash base, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 1024), _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers[:n]


def text_slices(column: pa.Array, max_bytes: int = 2_000_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``max_bytes`` (one text may be longer).

    Yields the first row, the bytes, and the bounds of each text in them. Null texts are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    _, offsets, data = column.buffers()
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.frombuffer(offsets, wide)[column.offset : column.offset + len(column) + 1].astype(np.int64) if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + max_bytes, "right")) - 1)
        yield row, raw[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def hash_words(data: np.ndarray, bounds: np.ndarray, kinds: np.ndarray = WORD_KINDS,
               lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a slice. Returns the 64-bit hashes in order, and the bounds of each text in them.

    Works on a few whole texts at a time, since every byte takes some 30 bytes of memory meanwhile.
    """
    found, ends, row = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
    while row < len(bounds) - 1:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + HASHED_BYTES, "right")) - 1)
        hashes, cuts = _hash_texts(data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row], kinds, lower)
        found.append(hashes)
        ends.append(cuts[1:] + ends[-1][-1])
        row = end
    return np.concatenate(found), np.concatenate(ends)


def _hash_texts(data: np.ndarray, bounds: np.ndarray, kinds: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    if lower:
        data = LOWER[data]
    kind = kinds[data]
    begins = kind != 0
    begins[1:] &= kind[1:] != kind[:-1]
    rows = bounds[:-1][bounds[:-1] < len(data)]
    begins[rows] = kind[rows] != 0
    starts = np.flatnonzero(begins)
    word_bounds = np.searchsorted(starts, bounds)
    if not len(starts):
        return np.zeros(0, np.uint64), word_bounds
    first = starts[0]
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data) - first, dtype=np.int32)
    place -= np.repeat((starts - first).astype(np.int32), lengths)
    value = data[first:].astype(np.uint64)
    value += np.uint64(1)
    value *= kind[first:] != 0
    value *= powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(value, starts - first)), word_bounds


def grams(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of n words inside one text. Returns the hashes and each run's first word."""
    total = len(hashes) - n + 1
    if total <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ends = np.repeat(bounds[1:], np.diff(bounds))[:total]
    first = np.flatnonzero(np.arange(total) + n <= ends)
    joined = np.zeros(total, np.uint64)
    for k, factor in enumerate(powers(n + 1)[1:]):
        joined += hashes[k : k + total] * factor
    return mix(joined[first]), first
