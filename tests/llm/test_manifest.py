"""Merkle manifests against trees built in memory."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from stackframe.llm.manifest import BlockTree, digest_of, manifest, root_from_witness


def digest(text):
    return sha256(text.encode()).hexdigest()


def root_of(leaves):
    while len(leaves) > 1:
        leaves = [digest("".join(leaves[i : i + 2])) for i in range(0, len(leaves), 2)]
    return leaves[0]


def test_fields_are_written_with_their_length(spark):
    row = spark.createDataFrame([(12, None, "é", "")], "a long, b string, c string, d string")
    assert row.select(digest_of([F.col(c) for c in row.columns])).first()[0] == digest("2:12-2:é0:")


@pytest.mark.parametrize("size", [1, 2, 3, 6, 13])
def test_appending_leaves_keeps_all_witnesses(size):
    leaves = [digest(str(k)) for k in range(size)]
    tree = BlockTree(size, 4)
    for leaf in leaves:
        tree.append(leaf)
    assert tree.close(0) == root_of(leaves)
    for k in range(size):
        level, place = leaves, k
        for height in range((size - 1).bit_length()):
            other = level[place ^ 1] if place ^ 1 < len(level) else None
            assert (tree.siblings[k, height].tobytes().hex() if tree.known[k, height] else None) == other
            level, place = [digest("".join(level[i : i + 2])) for i in range(0, len(level), 2)], place // 2


@pytest.mark.parametrize("block_levels", [2, 12])
def test_roots_and_witnesses(spark, block_levels):
    # Groups of 1 to 60 rows, one without a name; a null and some repeated keys; a column named like an internal one.
    rows = [(None if k == 5 else k // 2, None if k % 11 == 0 else "ab"[k % 2] if k < 120 else "z", f"leaf {k % 100}") for k in range(121)]
    table = spark.createDataFrame(rows, "key long, name string, root string").repartition(5)
    found = manifest(table, F.sha2("root", 256), "name", "key", block_levels).withColumn("folded", root_from_witness(F.col("leaf"), F.col("witness"))).collect()
    groups = {}
    for key, name, text in rows:
        groups.setdefault(name, []).append((key is not None, key or 0, digest(text)))
    roots = {name: root_of([leaf for *_, leaf in sorted(group)]) for name, group in groups.items()}
    root = root_of([roots[name] for name in sorted(roots, key=lambda name: (name is not None, name or ""))])
    assert len(found) == len(rows)
    assert {r.document.name: r.group_root for r in found} == roots
    assert {(r.root, r.folded) for r in found} == {(root, root)}


def test_a_changed_row_leads_elsewhere(spark):
    rows = manifest(spark.range(9), F.sha2(F.col("id").cast("string"), 256), "id", "id")
    assert rows.where(root_from_witness(F.sha2(F.lit("other"), 256), F.col("witness")) == F.col("root")).isEmpty()


def test_empty_table(spark):
    assert manifest(spark.range(0), F.sha2(F.lit("x"), 256), "id", "id").collect() == []
