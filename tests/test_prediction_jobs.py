"""Jobs over stored model outputs against reference SQL, on the sf0.01 tables and the odd copy."""

from __future__ import annotations

import gzip
import glob
import os

import pytest

from stackframe.plans import prediction_jobs as pj
from tests.compare import assert_same, duck

CASES = [
    ("listing_key_integrity", pj.LISTING_KEY_INTEGRITY_SQL, ["model"]),
    ("stack_input", pj.STACK_INPUT_SQL, ["listing_id"]),
    ("submission_file", pj.SUBMISSION_FILE_SQL, ["listing_id"]),
    ("prediction_log_loss", pj.PREDICTION_LOG_LOSS_SQL, ["model", "fold"]),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, name, sql, key):
    df = getattr(pj, name)(spark, data_dir)
    assert assert_same(df, sql, data_dir, key, tol=1e-9) > 0


def test_integrity_counts_add_up(spark, sf_small):
    for r in pj.listing_key_integrity(spark, sf_small).collect():
        assert r["found"] - r["added"] == r["expected"] - r["lost"]


def test_submission_is_gzip_csv_with_header(spark, sf_small, tmp_path):
    out = str(tmp_path / "submission")
    missing = pj.write_submission(spark, sf_small, out)
    assert missing >= 0
    parts = sorted(glob.glob(os.path.join(out, "part-*.csv.gz")))
    assert parts
    rows = 0
    for part in parts:
        with gzip.open(part, "rt") as fh:
            lines = fh.read().splitlines()
        if lines:
            assert lines[0] == "listing_id,low,medium,high"
            rows += len(lines) - 1
    assert rows == pj.submission_file(spark, sf_small).count()


def test_stack_input_written_with_missing_report(spark, sf_small, tmp_path):
    missing = pj.write_stack_input(spark, sf_small, str(tmp_path / "stack"))
    assert set(missing) == set(pj.base_models(spark, sf_small))
    expected = duck("SELECT count(*) AS n FROM model_predictions", sf_small)  # tables are readable
    assert int(expected["n"][0]) > 0
    assert all(v >= 0 for v in missing.values())
