"""The tree of conversations' beginnings against one built in memory. All turns are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from stackframe.llm import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string"


def build(rows, ids=()):
    whole = {c: [] for c in ids}
    for conv, turn, role, text in rows:
        if conv is not None:
            whole.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in whole.items()}
    members = {}
    for conv, turns in whole.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in convs if len(whole[c]) == len(node))))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def check(spark, rows, ids=None):
    listed = None if ids is None else spark.createDataFrame([(c,) for c in ids], "conv_id long")
    found = prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(5), listed).collect()
    assert sorted(map(tuple, found), key=str) == build(rows, ids or ())


def test_shared_beginnings_copies_and_odd_rows(spark):
    rng, rows = np.random.default_rng(1), []
    for conv in range(60):
        for turn in range(rng.integers(1, 7)):
            said = "hello" if turn == 0 and conv % 3 else f"{'é' * turn}{rng.integers(0, 2)}"
            rows.append((conv, turn, "user" if turn % 2 else None, said))
    rows += [(100 + k, turn, "user", f"same {turn}") for k in range(20) for turn in range(4)]
    rows += [(200, None, "user", None), (200, 1, "user", "a"), (200, 1, "user", "a"), (None, 0, "user", "nobody's"), (201, 0, "", "")]
    check(spark, rows, ids=[*range(60), 300, 301])


def test_one_long_conversation_over_many_ranges(spark):
    rows = [(7, turn, "user", f"turn {turn}") for turn in range(150)] + [(9, turn, "user", f"turn {turn}") for turn in range(140)]
    check(spark, rows)


def test_conversations_without_turns_and_none_at_all(spark):
    check(spark, [], ids=[4, 2])
    check(spark, [])


def test_sketch_never_calls_a_shared_beginning_single(spark):
    rng = np.random.default_rng(2)
    pairs = rng.integers(-(2**63), 2**63 - 1, (3000, 2))
    rows = spark.createDataFrame([(int(a), int(b), k) for k, (a, b) in enumerate([*pairs, *pairs[:500]])], "digest long, digest2 long, k int")
    single = {r.k for r in rows.where(prefix_tree.single_test(rows)("digest", "digest2")).collect()}
    assert not single & {*range(500), *range(3000, 3500)}
    assert len(single) > 0.9 * 2500


@pytest.mark.parametrize("table", ["sf0.01"])
def test_given_conversations(spark, data_root, table):
    from stackframe.llm import jobs

    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{table}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert sorted(map(tuple, jobs.conversation_beginnings(spark, f"{data_root}/{table}").collect()), key=str) == build(rows)
