"""A Merkle manifest of a dataset: one root digest, and for every row a witness that it belongs to it.

Rows are leaves of one tree per group (a language, say); the groups' roots are leaves of the tree above.
At every level two neighbours are hashed together, and a last one without a neighbour alone.

A tree is built by appending leaves in order. Subtrees that wait for their right-hand sibling stay
open, and each of their leaves holds the witness as far as it is known. When the sibling is complete,
its digest is attached to all of them at once. Spark appends blocks of 4,096 aligned leaves
in parallel; the roots of the blocks are appended in the same way, block by block, and their witnesses
continue those of the leaves.

Scale: a task holds one block. Every round has 4,096 times fewer rows than the one below, and is written
to the shared scratch folder, so a lost executor costs a part of one level.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackframe.llm.ordering import numbered
from stackframe.llm.text import stored

#: Levels of a block: its leaves are two to this power.
BLOCK_LEVELS = 12


def digest_of(fields: list[Column]) -> Column:
    """Hex SHA-256 of a row's fields, each written as its length in bytes, a colon and the value, or ``-`` if null."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*(written(f) for f in fields)), 256)


class BlockTree:
    """Append-only tree over one block that keeps the witness of every leaf up to date."""

    def __init__(self, leaves: int, levels: int):
        #: Sibling of leaf i's subtree at each level, and whether there is one.
        self.siblings = np.zeros((leaves, levels, 32), np.uint8)
        self.known = np.zeros((leaves, levels), bool)
        #: Open subtrees from left to right: first leaf, level, hex digest.
        self.open: list[tuple[int, int, str]] = []
        self.size = 0

    def append(self, digest: str) -> None:
        self.open.append((self.size, 0, digest))
        self.size += 1
        while len(self.open) > 1 and self.open[-1][1] == self.open[-2][1]:
            self._join()

    def _join(self) -> None:
        middle, level, right = self.open.pop()
        first, _, left = self.open.pop()
        self.siblings[first:middle, level] = np.frombuffer(bytes.fromhex(right), np.uint8)
        self.siblings[middle : self.size, level] = np.frombuffer(bytes.fromhex(left), np.uint8)
        self.known[first : self.size, level] = True
        self.open.append((first, level + 1, sha256((left + right).encode()).hexdigest()))

    def close(self, level: int) -> str:
        """Complete the tree without further leaves, up to one subtree of at least the given level; return its root."""
        while len(self.open) > 1 or self.open[0][1] < level:
            if len(self.open) > 1 and self.open[-1][1] == self.open[-2][1]:
                self._join()
            else:
                first, lone, digest = self.open.pop()
                self.open.append((first, lone + 1, sha256(digest.encode()).hexdigest()))
        return self.open[0][2]


def _append_block(rows: pa.Table, block_levels: int) -> pa.Table:
    """Append one block's leaves in order; add their siblings in the block and the block's root."""
    rows = rows.take(pc.sort_indices(rows["number"]))
    more_blocks = rows["group_size"][0].as_py() > 1 << block_levels
    levels = block_levels if more_blocks else (len(rows) - 1).bit_length()
    tree = BlockTree(len(rows), levels)
    for digest in rows["leaf"].to_pylist():
        tree.append(digest)
    root = tree.close(levels if more_blocks else 0)
    digests = pa.FixedSizeBinaryArray.from_buffers(pa.binary(32), tree.known.size, [None, pa.py_buffer(tree.siblings)])
    digests = pc.if_else(pa.array(tree.known.ravel()), digests.cast(pa.binary()), pa.scalar(None, pa.binary()))
    ends = np.arange(0, tree.known.size + 1, levels, dtype=np.int32) if levels else np.zeros(len(rows) + 1, np.int32)
    return rows.append_column("siblings", pa.ListArray.from_arrays(ends, digests)).append_column("root", pa.array([root] * len(rows)))


def _witnesses(leaves: DataFrame, block_levels: int) -> DataFrame:
    """Add to each leaf its siblings from the bottom up (null where it has none) and its group's root.

    ``leaves`` has group, number, group_size and leaf, and any other columns.
    """
    schema = T.StructType([*leaves.schema, T.StructField("siblings", T.ArrayType(T.BinaryType())), T.StructField("root", T.StringType())])
    block, size = F.shiftright("number", block_levels), 1 << block_levels
    rows = stored(leaves.groupBy("group", block.alias("block")).applyInArrow(lambda t: _append_block(t, block_levels), schema), "witnesses")
    blocks = rows.where((F.col("number") % size == 0) & (F.col("group_size") > size)).select(
        "group", block.alias("number"), (F.shiftright(F.col("group_size") - 1, block_levels) + 1).alias("group_size"), F.col("root").alias("leaf"))
    if blocks.isEmpty():
        return rows
    above = _witnesses(blocks, block_levels).select(F.col("group").alias("of_group"), F.col("number").alias("block"), F.col("siblings").alias("higher"),
                                      F.col("root").alias("top"))
    joined = rows.join(above, F.col("group").eqNullSafe(F.col("of_group")) & (block == F.col("block")), "left")
    return joined.withColumns({"siblings": F.concat("siblings", F.coalesce("higher", F.array().cast("array<binary>"))),
                               "root": F.coalesce("top", "root")}).select(rows.columns)


def _sided(siblings: Column, number: Column) -> Column:
    """Say for each sibling whether it stands before or after: odd places of a level have theirs before them."""
    def side(sibling: Column, level: Column) -> Column:
        text, odd = F.lower(F.hex(sibling)), F.call_function("getbit", number, level) == 1
        return F.struct(F.when(odd, text).alias("before"), F.when(~odd, text).alias("after"))

    return F.transform(siblings, side)


def manifest(rows: DataFrame, leaf: Column, group: str, order: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of a table.

    ``leaf`` is a row's digest as hex text, ``group`` the column whose values have a tree each, and ``order`` the
    column that orders a group. Returns the input row as the struct ``document``, with leaf, group_root, root
    and ``witness``: from the bottom up, the digests to hash before and after one's own, null where
    there is none. ``root_from_witness`` folds them.

    Nulls come first, in groups and in orders; rows with an equal order follow each other by their digest. Select only
    the columns needed: they are carried along. An empty table gives no rows, and so no root.
    """
    leaves = rows.select(F.struct("*").alias("document"), F.col(group).alias("group"), F.col(order).alias("order"), leaf.alias("leaf"))
    placed = numbered(leaves, "group", [F.col("order").asc_nulls_first(), "leaf"]).drop("order")
    lower = _witnesses(placed, block_levels)
    groups = lower.where("number = 0").select(F.lit(0).alias("group"), F.col("group").alias("name"), F.col("root").alias("leaf"))
    upper = _witnesses(numbered(groups, "group", [F.col("name").asc_nulls_first()]), block_levels)
    upper = stored(upper.select("name", F.col("root").alias("whole"), _sided(F.col("siblings"), F.col("number")).alias("upper")), "group-witnesses")
    return lower.join(upper, F.col("group").eqNullSafe(F.col("name"))).select(
        "document", "leaf", F.col("root").alias("group_root"), F.col("whole").alias("root"),
        F.concat(_sided(F.col("siblings"), F.col("number")), "upper").alias("witness"))


def root_from_witness(leaf: Column, witness: Column) -> Column:
    """The root that a leaf leads to; it differs from the manifest's unless the leaf is unchanged."""
    return F.aggregate(witness, leaf, lambda digest, level: F.sha2(
        F.concat(F.coalesce(level["before"], F.lit("")), digest, F.coalesce(level["after"], F.lit(""))), 256))
