"""Feature-matrix jobs: reference SQL, brute-force line checks and file round trips."""

from __future__ import annotations

import glob
import os

import pytest

from stackframe.plans import listing_jobs as lj
from stackframe.plans import matrix_jobs as mj
from tests.compare import assert_same

CASES = [
    ("merge_feature_blocks", mj.MERGE_FEATURE_BLOCKS_SQL, ["listing_id"]),
    ("assemble_feature_vector", mj.ASSEMBLE_FEATURE_VECTOR_SQL, ["listing_id", "ix"]),
    ("read_feature_matrix", mj.READ_FEATURE_MATRIX_SQL, ["listing_id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, name, sql, key):
    df = getattr(mj, name)(spark, sf_small)
    assert assert_same(df, sql, sf_small, key, tol=1e-9) > 0


def _parse(line: str):
    body, key = line.split(" # ")
    parts = body.split(" ")
    entries = {int(p.split(":")[0]): float(p.split(":")[1]) for p in parts[1:]}
    return int(key), int(parts[0]), entries


def test_export_lines_match_block(spark, sf_small):
    block = {r["listing_id"]: r for r in lj.manager_quality_block(spark, sf_small).collect()}
    lines = mj.feature_matrix_export(spark, sf_small).collect()
    assert len(lines) == len(block)
    for r in lines:
        key, label, entries = _parse(r["line"])
        assert key == r["listing_id"]
        src = block[key]
        assert label == (src["label"] if src["label"] is not None else 0)
        assert list(entries) == sorted(entries)
        for ix, name in enumerate(mj.MANAGER_QUALITY_FEATURES):
            v = src[name]
            want = 0.0 if v is None else float(v)
            assert entries.get(ix, 0.0) == want  # exact: values round-trip
            if want == 0.0:
                assert ix not in entries


def test_export_writes_all_files(spark, sf_small, tmp_path):
    out = str(tmp_path / "matrix")
    block = lj.manager_quality_block(spark, sf_small)
    mj.write_feature_matrix(spark, block, mj.MANAGER_QUALITY_FEATURES, out)
    n_lines = 0
    for split in ("train", "test"):
        for part in glob.glob(os.path.join(out, split, "part-*")):
            with open(part) as fh:
                n_lines += len(fh.read().splitlines())
    assert n_lines == block.count()
    fmap = []
    for part in glob.glob(os.path.join(out, "feature_map", "part-*")):
        with open(part) as fh:
            fmap += [line.split("\t") for line in fh.read().splitlines()]
    assert fmap == [[str(i), n, "q"] for i, n in enumerate(mj.MANAGER_QUALITY_FEATURES)]


def test_duplicate_feature_names_rejected():
    with pytest.raises(ValueError):
        mj.assemble.merged_names(["a", "b"], ["b", "c"])


def test_merged_map_offsets_second_block(spark, sf_small, tmp_path):
    out = str(tmp_path / "merged")
    missing = mj.write_merged_blocks(spark, sf_small, out)
    assert missing == 0
    names = []
    for part in glob.glob(os.path.join(out, "feature_map", "part-*")):
        with open(part) as fh:
            names += [line.split("\t")[1] for line in fh.read().splitlines()]
    assert names.index("num_photos") == 9
