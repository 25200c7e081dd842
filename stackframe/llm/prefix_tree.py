"""The tree of shared beginnings of conversations: which turns many of them have in common, and what that saves.

A node is a sequence of first turns. Most conversations soon leave the others, and from there on their nodes
are theirs alone. A count-min sketch of all beginnings finds these: it never counts too few, so an
estimate of one proves that a beginning belongs to one conversation. Such tails are written where they are;
only beginnings that may be shared are shuffled and grouped exactly.

Beginnings are told apart by two 64-bit digests, which are also the sketch's two hash functions.

Scale: a conversation of any length is sorted into ranges, whose digests are put together from one row per range.
Sums over a node's subtree need no walk through the tree: a turn belongs to the smallest
conversation that has it, so what a conversation adds to a node follows from the first turn it owns. Counts are
combined before every shuffle, and Spark splits the joins of a beginning that very many conversations share.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackframe.llm.ordering import numbered
from stackframe.llm.text import stored

#: Counters in a slice of the sketch.
SLICE_BITS = 16
#: Counters for each beginning, and the most counters for one of the two hash functions. Of a counter only one
#: bit is kept, so the sketch takes 32 MB at most. Beyond 16 million beginnings more of them are grouped exactly.
COUNTERS_EACH, MOST_COUNTERS = 8, 1 << 27

NODE = ["depth", "digest", "digest2"]


def _tally(counters: int):
    """Count a partition's beginnings: per slice of the sketch, the counters hit once and those hit more often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = [np.zeros(0, np.int64)]
        for batch in batches:
            for k in range(2):
                hits.append((np.asarray(batch.column(k)) & (counters - 1)) + k * counters)
        places, counts = np.unique(np.concatenate(hits), return_counts=True)
        cuts = np.flatnonzero(np.diff(places >> SLICE_BITS, prepend=-1))
        rows = [(int(part[0] >> SLICE_BITS), *((part[chosen] & 0xFFFF).astype(np.uint16).tobytes() for chosen in (often == 1, often > 1)))
                for part, often in zip(np.split(places, cuts)[1:], np.split(counts, cuts)[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.binary(), pa.binary()))],
                                         ["slice", "once", "often"])

    return run


def _merge(tallies: pa.Table) -> pa.Table:
    """Add up one slice; keep a bit per counter, set if it was hit more than once."""
    counts = np.zeros(1 << SLICE_BITS, np.int64)
    for once, often in zip(tallies["once"], tallies["often"], strict=True):
        counts[np.frombuffer(once.as_py(), np.uint16)] += 1
        counts[np.frombuffer(often.as_py(), np.uint16)] += 2
    return pa.table({"slice": tallies["slice"][:1], "bits": [np.packbits(counts > 1, bitorder="little").tobytes()]})


def single_test(prefixes: DataFrame):
    """Sketch all beginnings and return a function of two digest columns that is true only where a single conversation has that beginning."""
    counters = 1 << max(SLICE_BITS, min(MOST_COUNTERS, COUNTERS_EACH * prefixes.count()).bit_length())
    counters = min(counters, MOST_COUNTERS)
    slices = prefixes.select("digest", "digest2").mapInArrow(_tally(counters), "slice long, once binary, often binary").groupBy("slice").applyInArrow(
        _merge, "slice long, bits binary").toArrow()
    bits = np.zeros((2 * counters >> SLICE_BITS, 1 << SLICE_BITS >> 3), np.uint8)
    for at, found in zip(slices["slice"].to_pylist(), slices["bits"].to_pylist(), strict=True):
        bits[at] = np.frombuffer(found, np.uint8)
    sketch = prefixes.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.pandas_udf("boolean")
    def single(digest: pd.Series, digest2: pd.Series) -> pd.Series:
        shared = np.ones(len(digest), bool)
        for k, values in enumerate((digest, digest2)):
            place = (values.to_numpy() & (counters - 1)) + k * counters
            shared &= (sketch.value[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
        return pd.Series(~shared)

    return single


def _beginnings(turns: DataFrame) -> DataFrame:
    """Digest every beginning: per turn its depth from 1, the digests up to it and before it, the bytes of text up to it, and whether it is the last."""
    hashed = [F.xxhash64(F.lit(k), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))) for k in range(2)]
    rows = turns.where("conv_id is not null").select("conv_id", "turn", hashed[0].alias("digest"), hashed[1].alias("digest2"),
                                                     F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"))
    rows = numbered(rows, "conv_id", [F.col("turn").asc_nulls_first(), "digest", "digest2"])
    rows = rows.select("conv_id", "piece", "bytes", (F.col("number") + 1).alias("depth"), (F.col("number") + 1 == F.col("group_size")).alias("last"),
                       *(F.xxhash64(d, "number").alias(d) for d in ("digest", "digest2")))
    within = Window.partitionBy("piece", "conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    digests = {d: F.bit_xor(d).over(within) for d in ("digest", "digest2")}
    rows = stored(rows.select("conv_id", "piece", "depth", "last", "bytes", F.sum("bytes").over(within).alias("read"),
                              *(v.alias(d) for d, v in digests.items()), *(v.bitwiseXOR(F.col(d)).alias(f"{d}_before") for d, v in digests.items()),
                              (F.max("depth").over(Window.partitionBy("piece", "conv_id")) == F.col("depth")).alias("piece_end")), "beginnings")
    # Only a conversation at the edge of a range can go on in the next one, so these are at most two rows per range.
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    cut = rows.where("piece_end").select("conv_id", "piece", F.sum("read").over(earlier).alias("skip"),
                                         *(F.bit_xor(d).over(earlier).alias(f"{d}_skip") for d in digests)).where("skip is not null")
    joined = rows.join(F.broadcast(cut), ["conv_id", "piece"], "left")
    fixed = {c: F.col(c).bitwiseXOR(F.coalesce(f"{d}_skip", F.lit(0))) for d in digests for c in (d, f"{d}_before")}
    return joined.select("conv_id", "depth", "last", "bytes", (F.col("read") + F.coalesce("skip", F.lit(0))).alias("read"),
                         *(v.alias(c) for c, v in fixed.items()))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write sorted conversation ids as text, one row per node and batch."""
    for batch in batches:
        if batch.num_rows:
            nodes = np.stack([np.asarray(batch[c]) for c in NODE])
            starts = np.flatnonzero(np.append(True, (nodes[:, 1:] != nodes[:, :-1]).any(axis=0)))
            ids = batch["conv_id"].to_pylist()
            texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch[c].take(pa.array(starts)) for c in (*NODE, "conv_id")), pa.array(texts)], [*NODE, "first_id", "ids"])


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's texts in turn, without ever holding them together."""
    def row(node: tuple, state) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in node] + [pa.array([state.hexdigest()])], [*NODE, "ends_sha256"])

    node, state = None, sha256()
    for batch in batches:
        done = []
        for *key, text in zip(*(batch[c].to_pylist() for c in (*NODE, "ids")), strict=True):
            if key == node:
                state.update(f",{text}".encode())
            else:
                if node:
                    done.append(row(node, state))
                node, state = key, sha256(text.encode())
        yield from done
    if node:
        yield row(node, state)


def _ends(shared: DataFrame) -> DataFrame:
    """Digest of the ids of the conversations that end at each node. Ids are joined to texts in ranges, so that a node where very many end costs its task few rows."""
    order = [*NODE, "conv_id"]
    texts = shared.where("last").select(order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _join_ids, "depth long, digest long, digest2 long, first_id long, ids string")
    return texts.repartition(*NODE).sortWithinPartitions(*NODE, "first_id").mapInArrow(
        _digest_ids, "depth long, digest long, digest2 long, ends_sha256 string")


def _node(depth: Column, suffix: str = "") -> Column:
    return F.struct(depth.alias("depth"), F.col(f"digest{suffix}").alias("digest"), F.col(f"digest2{suffix}").alias("digest2"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Build the tree of beginnings of conversations.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may list further ids that have no turns. Returns
    one row per node, from the root (depth 0) on: conv_id, the smallest conversation that begins so; depth; parent_conv_id, the
    same of the node above; n_convs, the conversations that begin so; n_children; n_leaves, the nodes below without
    children, itself included; saved_tokens, the bytes of text in its subtree that need not be read again for another
    conversation; and ends_sha256, a digest of the ids that end here, in order and joined by commas.

    Turns are ordered by number, null first; turns with equal numbers follow each other by a hash, so reruns agree. A null role
    or text is an empty one. Turns without a conv_id belong to no conversation and are left out. An empty table gives no rows.
    """
    beginnings = stored(_beginnings(turns), "joined-beginnings")
    single = single_test(beginnings)
    own = (F.col("depth") > 1) & single("digest_before", "digest2_before")
    beginnings = stored(beginnings.select("*", single("digest", "digest2").alias("single"), own.alias("parent_single")), "screened-beginnings")

    ids = beginnings.where("depth = 1").select("conv_id", F.lit(False).alias("last"))
    if conversations is not None:
        listed = conversations.where("conv_id is not null").select("conv_id", F.lit(True).alias("last"))
        ids = ids.union(listed).groupBy("conv_id").agg(F.min("last").alias("last"))
    zero = F.lit(0).cast("long")
    root = ids.select("conv_id", zero.alias("depth"), "last", *(zero.alias(c) for c in ("bytes", "read", "digest", "digest_before", "digest2", "digest2_before")))
    shared = beginnings.where("not single").drop("single", "parent_single").unionByName(root).withColumn("before", F.col("read") - F.col("bytes"))
    tails = beginnings.where("single")
    tops = tails.where("not parent_single")

    # The conversation that owns each node, and the node above it.
    groups = shared.groupBy(*NODE).agg(F.min(F.struct("conv_id", "before", "digest_before", "digest2_before")).alias("own"))
    groups = stored(groups.select(*NODE, "own.*"), "shared-beginnings")
    owned = groups.select("conv_id", "depth", "before", "digest_before", "digest2_before", F.lit(False).alias("tail")).union(
        tops.select("conv_id", "depth", F.col("read") - F.col("bytes"), "digest_before", "digest2_before", F.lit(True)))
    links = owned.where("depth > 0").select("conv_id", "depth", "tail", _node(F.col("depth") - 1, "_before").alias("above"))
    children = links.groupBy("above").agg(F.count("*").alias("n_children"))
    leaves = groups.select("conv_id", _node(F.col("depth")).alias("above")).join(children, "above", "left_anti")

    # What others own of a conversation comes before the first node it owns; if it owns none, that is all of it.
    first = owned.groupBy("conv_id").agg(F.min("before").alias("others"), F.max(F.col("tail").cast("long")).alias("leaf"))
    total = shared.groupBy("conv_id").agg(F.max("read").alias("total"))
    owners = total.join(first, "conv_id", "left").join(leaves.select("conv_id", F.lit(1).cast("long").alias("end")), "conv_id", "left").select(
        "conv_id", F.coalesce("others", "total").alias("others"), F.coalesce(F.greatest("leaf", "end"), zero).alias("leaf"))
    sums = shared.join(owners, "conv_id").groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("leaf").alias("n_leaves"),
        F.sum(F.greatest(F.col("others") - F.col("before"), zero)).alias("saved_tokens"))

    # A node above that is in no group is a single one of the same conversation.
    parents = links.join(groups.select(_node(F.col("depth")).alias("above"), F.col("conv_id").alias("owner")), "above", "left").withColumn(
        "parent_conv_id", F.coalesce("owner", "conv_id"))
    nodes = sums.join(children.select("above.*", "n_children"), NODE, "left").join(_ends(shared), NODE, "left").join(
        parents.where("not tail").select("conv_id", "depth", "parent_conv_id"), ["conv_id", "depth"], "left")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    nodes = nodes.withColumns({"n_children": F.coalesce("n_children", zero), "ends_sha256": F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))})

    def tail(rows: DataFrame, parent: str) -> DataFrame:
        one = F.lit(1).cast("long")
        return rows.select("conv_id", "depth", F.col(parent).alias("parent_conv_id"), one.alias("n_convs"), F.when(F.col("last"), zero).otherwise(one).alias("n_children"),
                           one.alias("n_leaves"), zero.alias("saved_tokens"), F.sha2(F.when(F.col("last"), F.col("conv_id").cast("string")).otherwise(""), 256).alias("ends_sha256"))

    starts = tops.join(parents.where("tail").select("conv_id", "depth", "parent_conv_id"), ["conv_id", "depth"])
    return nodes.select(columns).union(tail(tails.where("parent_single"), "conv_id")).union(tail(starts, "parent_conv_id"))
