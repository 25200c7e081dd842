"""Photo jobs: reference SQL where it can state the result, brute force and laws elsewhere."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from stackframe.plans import photo_jobs as pj
from tests.compare import assert_same, duck

CASES = [
    ("scan_images", pj.SCAN_IMAGES_SQL, ["listing_id", "file_name"]),
    ("photo_geometry", pj.PHOTO_GEOMETRY_SQL, ["listing_id", "file_name"]),
    ("floorplan_flag", pj.FLOORPLAN_FLAG_SQL, ["listing_id", "filepath", "measured_at"]),
    ("photo_display_order", pj.PHOTO_DISPLAY_ORDER_SQL, ["listing_id", "pos"]),
    ("ordered_photos", pj.ORDERED_PHOTOS_SQL, ["listing_id", "filepath"]),
    ("photo_listing_rollup", pj.PHOTO_LISTING_ROLLUP_SQL, ["listing_id"]),
    ("photo_rollup_spread", pj.PHOTO_ROLLUP_SPREAD_SQL, ["listing_id"]),
    ("first_photos_rollup", pj.FIRST_PHOTOS_ROLLUP_SQL, ["listing_id"]),
    ("photo_missing_flag", pj.PHOTO_MISSING_FLAG_SQL, ["listing_id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, name, sql, key):
    df = getattr(pj, name)(spark, sf_small)
    assert assert_same(df, sql, sf_small, key, tol=1e-9) > 0


def _image_row(listing_dir, name, bgr: np.ndarray, length=1000):
    h, w, ch = bgr.shape
    return (f"file:/data/photos/{listing_dir}/{name}", listing_dir, name, h, w, ch, 16 if ch == 3 else 0,
            bytes(bgr.astype(np.uint8).reshape(-1)), length, None)


def _brute(bgr: np.ndarray):
    """Straightforward per-pixel version of the measures, written independently."""
    px = bgr.astype(float)
    h, w, _ = px.shape
    r, g, b = px[:, :, 2].mean(), px[:, :, 1].mean(), px[:, :, 0].mean()
    y = 0.30 * r + 0.59 * g + 0.11 * b
    vals = px[:, :, :3].reshape(-1)
    lo, hi = vals.min(), vals.max()
    counts = [0] * 50
    for v in vals:
        k = 0 if hi == lo else min(int((v - lo) / (hi - lo) * 50), 49)
        counts[k] += 1
    skew = sum(sorted(counts)[-4:]) / len(vals)
    rows, cols = h - w // 2, w - h // 2
    if rows <= 0 or cols <= 0:
        rows, cols = h // 2, w // 2
    grey = [[(0.2125 * px[i, j, 2] + 0.7154 * px[i, j, 1] + 0.0721 * px[i, j, 0]) / 255 for j in range(cols)]
            for i in range(rows)]

    def at(i, j):
        return grey[min(max(i, 0), rows - 1)][min(max(j, 0), cols - 1)]

    lap = sorted(abs(at(i - 1, j) + at(i + 1, j) + at(i, j - 1) + at(i, j + 1) - 4 * at(i, j))
                 for i in range(rows) for j in range(cols))
    pos = 0.9 * (len(lap) - 1)
    lo_i = int(pos)
    sharp = lap[lo_i] + (lap[min(lo_i + 1, len(lap) - 1)] - lap[lo_i]) * (pos - lo_i)
    return {"img_y": y, "img_i": 0.74 * (r - y) - 0.27 * (b - y), "img_q": 0.48 * (r - y) + 0.41 * (b - y),
            "histogram_skew": skew, "sharpness_90pct": sharp, "hw_ratio": max(w / h, h / w),
            "portrait": int(w <= h)}


def test_colour_clusters_laws(spark, sf_small):
    out = pj.colour_clusters(spark, sf_small)
    rows = out.toPandas()
    assert rows["colour_cluster"].nunique() <= 10
    assert len(rows) == len(rows.drop_duplicates(["listing_id", "filepath", "measured_at"]))
    want = duck("SELECT count(*) AS n FROM (SELECT DISTINCT * FROM photo_measures)", sf_small)["n"][0]
    assert len(rows) == want


def test_model_roundtrip_agrees(spark, sf_small):
    rows = pj.model_roundtrip(spark, sf_small).toPandas()
    assert len(rows) > 0 and (rows["cluster_before"] == rows["cluster_after"]).all()


def test_shards_round_trip(spark, sf_small):
    back = pj.photo_aggregate_shards(spark, sf_small).toPandas().set_index("listing_id").sort_index()
    orig = pj.photo_listing_rollup(spark, sf_small).select("listing_id", "avg_img_y", "max_filesize",
                                                           "has_floorplan").toPandas()
    orig = orig.set_index("listing_id").sort_index()
    assert list(back.index) == list(orig.index)
    assert np.allclose(back.values.astype(float), orig.values.astype(float), rtol=1e-12, equal_nan=True)


def test_photos_are_told_apart_once_for_fitting_and_scoring(spark, sf_small):
    scored = pj.colour_clusters(spark, sf_small)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan and "Aggregate" not in plan


def test_photo_block_orders_the_photos_once(spark, sf_small, monkeypatch):
    calls, ordered = [], pj._ordered
    monkeypatch.setattr(pj, "_ordered", lambda *a: calls.append(a) or ordered(*a))
    pj.photo_feature_set_img1(spark, sf_small)
    assert len(calls) == 1


def test_cluster_sequences_and_img1(spark, sf_small):
    seq = pj.cluster_sequence_features(spark, sf_small).toPandas()
    ordered = pj.ordered_photos(spark, sf_small).groupBy("listing_id").count().toPandas()
    sizes = dict(zip(ordered["listing_id"], ordered["count"]))
    assert all(len(a) == sizes[k] for k, a in zip(seq["listing_id"], seq["yiq_clusters"]))
    assert ((seq["cluster_uniqueness"] > 0) & (seq["cluster_uniqueness"] <= 1)).all()
    img1 = pj.photo_feature_set_img1(spark, sf_small)
    assert len(img1.columns) == 1 + 35 + 1
    n = img1.count()
    assert n == img1.select("listing_id").distinct().count()


def test_pixels_are_dropped_before_any_shuffle(spark, sf_small):
    plan = pj.extract_photo_measures(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    above, _, below = plan.partition("MapInArrow")
    assert "Exchange" in above and "Exchange" not in below and "Sort" not in below


def test_refreshed_aggregates_change_only_their_source_once_new_measures_are_stored(spark, sf_small, tmp_path):
    stored, scan, order = pj._measures(spark, sf_small), pj._scan(spark, sf_small), pj._order(spark, sf_small)
    before = pj.photo_aggregates(pj.incremental_measures(stored, scan), order).toPandas().sort_values("listing_id", ignore_index=True)
    assert set(before["source"]) == {"stored", "new"}

    path = str(tmp_path / "measures")
    stored.write.parquet(path)
    assert pj.append_new_measures(spark, path, scan) > 0
    assert pj.append_new_measures(spark, path, scan) == 0
    after = pj.photo_aggregates(pj.incremental_measures(spark.read.parquet(path), scan), order).toPandas()
    after = after.sort_values("listing_id", ignore_index=True)
    assert set(after["source"]) == {"stored"}
    pd.testing.assert_frame_equal(before.drop(columns="source"), after.drop(columns="source"))

    shown = pj.refresh_photo_aggregates(spark, sf_small).toPandas().sort_values("listing_id", ignore_index=True)
    pd.testing.assert_frame_equal(shown, before[list(shown.columns)])


def test_pixels_are_never_shuffled(spark, sf_small):
    new = pj.new_measures(pj._measures(spark, sf_small), pj._scan(spark, sf_small))
    plan = new._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line or "Exchange rangepartitioning" in line]
    assert shuffles and "MapInArrow" in plan
    below = plan[plan.index("MapInArrow"):].splitlines()
    depth = below[1].index("+-") if "+-" in below[1] else 0
    assert depth and not any("Exchange hash" in line for line in below[1:6])
