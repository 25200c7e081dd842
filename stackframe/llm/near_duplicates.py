"""Groups of near-duplicate documents by min-max hashing.

A document is the set of its distinct 5-word shingles (A-Z lower-cased; a text of fewer
words is one shingle; an empty or null text has none and is linked with nothing). Each
permutation of the shingle hashes gives two signature values, its minimum and its maximum,
so 128 permutations give 256. Bands of these values propose groups; their number and width
follow from the similarity asked for, so that a pair just at it is missed with a chance below
one in a million. Every link is then confirmed on the full sets.

Scale: equal sets collapse into one representative before anything else, so copies cost one
narrow aggregation. Proposed groups are verified in blocks of bounded size that are spread
over tasks, and a block returns a spanning forest of its links, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackframe.llm.components import connected_components
from stackframe.llm.text import grams, hash_words, mix, powers, text_slices
from stackframe.session import cut_lineage

SHINGLE_WORDS = 5
PERMUTATIONS = 128
#: Chance that no band proposes a pair just at the similarity asked for.
MOST_MISSED = 1e-6
#: Documents of a proposed group that one verification task compares with another such block.
BLOCK_DOCUMENTS = 400


def band_shape(percent: int) -> tuple[int, int]:
    """Number of bands and values in each: the widest bands that the signature has room for.

    Below 6 percent even bands of one value need a longer signature.
    """
    needed = lambda values: ceil(log(MOST_MISSED) / log1p(-((min(percent, 99) / 100) ** values)))
    values = 1
    while (values + 1) * needed(values + 1) <= 2 * PERMUTATIONS:
        values += 1
    return needed(values), values


def permutation_factors(bands: int, values: int) -> np.ndarray:
    return mix(np.arange(1, max(PERMUTATIONS, ceil(bands * values / 2)) + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text, in order."""
    for _, data, bounds in text_slices(column):
        words, ends = hash_words(data, bounds, lower=True)
        hashes, first = grams(words, ends, SHINGLE_WORDS)
        cuts = np.searchsorted(first, ends)
        for row in range(len(bounds) - 1):
            n = ends[row + 1] - ends[row]
            if 0 < n < SHINGLE_WORDS:
                own = words[ends[row] : ends[row + 1]]
                yield mix((own * powers(n + 1)[1:]).sum(dtype=np.uint64, keepdims=True) + np.uint64(n))
            else:
                yield np.unique(hashes[cuts[row] : cuts[row + 1]])


def min_max_signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least and the greatest shingle hash under each permutation."""
    step = max(1, 2**17 // len(shingles))
    low, high = np.empty(len(factors), np.uint64), np.empty(len(factors), np.uint64)
    for k in range(0, len(factors), step):
        hashed = shingles[None, :] * factors[k : k + step, None]
        low[k : k + step], high[k : k + step] = hashed.min(1), hashed.max(1)
    return np.concatenate([low, high])


def band_keys(signature: np.ndarray, bands: int, values: int) -> np.ndarray:
    """One 64-bit key per band; keys of different bands never mean the same bucket.

    Neighbouring values, which make up a band, come from different permutations.
    """
    folded = (signature[: bands * values].reshape(bands, values) * powers(values + 1)[1:]).sum(1, dtype=np.uint64)
    return mix(folded + np.arange(bands, dtype=np.uint64))


def _describe(percent: int):
    shape = band_shape(percent)
    factors = permutation_factors(*shape)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, others, keys = [], [], [], []
            for shingles in shingle_sets(batch.column(1)):
                sizes.append(len(shingles))
                sums.append(mix(shingles).sum(dtype=np.uint64))
                others.append(mix(shingles + np.uint64(1)).sum(dtype=np.uint64))
                keys.append(band_keys(min_max_signature(shingles, factors), *shape) if len(shingles) else np.zeros(0, np.uint64))
            bounds = np.cumsum([0, *(len(k) for k in keys)]).astype(np.int32)
            values = np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(sums, np.uint64).view(np.int64)),
                pa.array(np.array(others, np.uint64).view(np.int64)), pa.ListArray.from_arrays(pa.array(bounds), pa.array(values)),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])
    return run


def links_of_unit(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links among a unit's documents, as (document, smallest document it reaches)."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(hashes := np.concatenate(sets), kind="stable")
    begins = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0))
    counts = np.diff(np.append(begins, len(order)))
    # Shingles that the same documents hold count once, with a weight.
    pattern = np.add.reduceat(mix(owner.astype(np.uint64) + np.uint64(1))[order], begins)
    shared = counts > 1
    _, chosen, weight = np.unique(pattern[shared], return_index=True, return_counts=True)
    begins, counts = begins[shared][chosen], counts[shared][chosen]
    common = np.zeros((len(sets), len(sets)), np.float64)
    step = max(1, 2**22 // len(sets))
    for k in range(0, len(begins), step):
        size = counts[k : k + step]
        at = np.repeat(begins[k : k + step] - np.cumsum(size) + size, size) + np.arange(size.sum())
        held = np.zeros((len(sets), len(size)), np.float32)
        held[owner[order[at]], np.repeat(np.arange(len(size)), size)] = 1
        common += (held * weight[k : k + step].astype(np.float32)) @ held.T
    np.fill_diagonal(common, sizes)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    root = ids.copy()
    while True:
        least = np.where(linked, root[None, :], np.iinfo(np.int64).max).min(1)
        if (least == root).all():
            break
        root = least
    return ids[root != ids], root[root != ids]


def _verify(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            a, b = links_of_unit(np.array(ids, np.int64), sets, percent) if len(ids) > 1 else (np.zeros(0, np.int64),) * 2
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            units = zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True)
            for key, doc_id, shingles in zip(units, batch.column(3).to_pylist(), shingle_sets(batch.column(4)), strict=True):
                if key != unit:
                    if len(ids) > 1:
                        yield links()
                    unit, ids, sets = key, [], []
                ids.append(doc_id)
                sets.append(shingles)
        yield links()
    return run


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    Reads ``doc_id`` (integer) and ``text``; other columns are ignored. Returns per row doc_id,
    n_shingles, component_id (the smallest doc_id reachable over links) and kept (it is that
    document). Rows that share a doc_id count as one document with each of their texts. Rows
    with a null doc_id, like empty texts, are linked with nothing and kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = cut_lineage(docs.mapInArrow(_describe(percent), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"))
    sets = described.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.max("doc_id").alias("last_id"))
    sets = cut_lineage(sets)
    firsts = described.join(sets, ["set_a", "set_b"]).where("doc_id = first_id").select("doc_id", F.explode("bands").alias("band"))
    hubs = firsts.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("other")).where("hub < other")
    proposed = connected_components(firsts.join(hubs, "band").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))

    blocks = F.ceil(F.col("members") / BLOCK_DOCUMENTS).cast("int")
    groups = proposed.groupBy("root").agg(F.count("*").alias("members"))
    placed = proposed.join(groups, "root").select(
        F.col("node").alias("doc_id"), "root", blocks.alias("blocks"), F.expr(f"cast(pmod(xxhash64(node), ceil(members / {BLOCK_DOCUMENTS})) as int)").alias("own"))
    units = docs.join(placed, "doc_id").select(
        "root", "own", "doc_id", "text", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with_block")).select(
        "root", F.least("own", "with_block").alias("low"), F.greatest("own", "with_block").alias("high"), "doc_id", "text")
    links = units.repartition("root", "low", "high").sortWithinPartitions("root", "low", "high").mapInArrow(_verify(percent), "a long, b long")
    same_id = described.where("doc_id is not null and n_shingles > 0").join(sets, ["set_a", "set_b"]).where("doc_id <> first_id and copies > 1").select(
        F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    # A repeated doc_id can tie two different sets together; only then do copies matter as nodes.
    repeated = described.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id")
    tied = same_id.join(repeated, same_id.a == repeated.doc_id, "left_semi")
    roots = connected_components(links.union(tied))
    classes = sets.join(roots, sets.first_id == roots.node, "left").select(
        "set_a", "set_b", F.coalesce("root", "first_id").alias("component"))
    found = described.select("doc_id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
