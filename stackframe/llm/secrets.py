"""Secrets in texts: known forms by pattern, unknown ones by how badly they tokenize.

A tokenizer's vocabulary is made of frequent strings, so prose has many characters per token and
random strings have few. Strings with a low ratio are reported unless they have the form of a
known digest or identifier. Work is done text by text, in Arrow batches, without a shuffle.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED_CHARS = 12

#: A string that may be random: long and unbroken.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Forms that are no secrets: MD5, SHA-1 and SHA-2 digests, UUIDs.
KNOWN_FORM = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
                        r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})")
#: Prose has about 4 characters per token, and unknown words over 2.
MOST_CHARS_PER_TOKEN = 2.0
#: How the vocabulary's tokenizer cuts a text before it looks up pieces.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_vocabulary(rank_file: str):
    """A tiktoken encoding from a file of base64 tokens and ranks."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def find_spans(text: str, vocabulary, most_ratio: float = MOST_CHARS_PER_TOKEN) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret, in order; code points, end exclusive."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED_CHARS]
    spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    # Candidates and known spans are walked in order together; `reach` is how far the known spans that start before a candidate's end go.
    known, at, reach = sorted(spans), 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            reach = max(reach, known[at][2])
            at += 1
        if reach <= m.start() and not KNOWN_FORM.fullmatch(m[0]) and len(m[0]) < most_ratio * len(vocabulary.encode_ordinary(m[0])):
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def find_secrets(docs: DataFrame, rank_file: str, most_ratio: float = MOST_CHARS_PER_TOKEN) -> DataFrame:
    """Secrets of every whole text: doc_id and ``spans``, an array of (kind, start, end) by start.

    Reads doc_id and text; other columns are ignored. Null and empty texts have no spans. Repeated
    rows get equal results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(rank_file)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(text.as_py() or "", vocabulary, most_ratio)]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "spans"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")
