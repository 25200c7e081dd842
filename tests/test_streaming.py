"""Streaming jobs: the final tables equal the batch results, across batch splits,
out-of-order arrival and a restart from the checkpoint."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq

from stackframe.plans import listing_jobs as lj
from stackframe.plans import photo_jobs as pj
from stackframe.streaming import listings_stream


def _write_chunks(table, folder: str, parts: list[np.ndarray], start: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, idx in enumerate(parts):
        pq.write_table(table.take(idx), os.path.join(folder, f"part-{start + i:03d}.parquet"))


def _same(a, b) -> None:
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_listings_stream_survives_restart(spark, sf_small, tmp_path):
    table = pq.read_table(os.path.join(sf_small, "listings.parquet"))
    order = np.random.default_rng(7).permutation(table.num_rows)  # late versions may come first
    parts = np.array_split(order, 8)
    feed, out = str(tmp_path / "feed"), str(tmp_path / "table")
    _write_chunks(table, feed, parts[:5], 0)
    listings_stream.start_current_listings(spark, feed, out, max_files_per_batch=2).awaitTermination()
    _write_chunks(table, feed, parts[5:], 5)
    listings_stream.start_current_listings(spark, feed, out, max_files_per_batch=1).awaitTermination()
    got = listings_stream.read_current_table(spark, out)
    want = lj.read_listings(spark, sf_small)
    _same(got.select(*want.columns), want)
    assert got.count() == got.select("listing_id").distinct().count()


def test_listings_stream_replays_nothing_twice(spark, sf_small, tmp_path):
    table = pq.read_table(os.path.join(sf_small, "listings.parquet"))
    feed, out = str(tmp_path / "feed"), str(tmp_path / "table")
    _write_chunks(table, feed, np.array_split(np.arange(table.num_rows), 3), 0)
    listings_stream.start_current_listings(spark, feed, out).awaitTermination()
    first = listings_stream.read_current_table(spark, out).count()
    listings_stream.start_current_listings(spark, feed, out).awaitTermination()
    assert listings_stream.read_current_table(spark, out).count() == first


def test_registered_stream_queries_match_batch(spark, sf_small):
    got = lj.current_listings_stream(spark, sf_small)
    want = lj.current(spark, sf_small, ["price", "manager_id", "building_id"]).select(*lj.STREAM_COLUMNS)
    _same(got, want)


def test_stream_jobs_read_tables_that_are_folders(spark, sf_small, tmp_path):
    for name in ("listings", "photo_scan"):
        table = pq.read_table(os.path.join(sf_small, f"{name}.parquet")).slice(0, 130)
        _write_chunks(table, str(tmp_path / f"{name}.parquet"), np.array_split(np.arange(130), 2), 0)
    here = str(tmp_path)
    _same(lj.current_listings_stream(spark, here),
          lj.current(spark, here, ["price", "manager_id", "building_id"]).select(*lj.STREAM_COLUMNS))
    _same(pj.photo_measures_stream(spark, here), pj.extract_photo_measures(spark, here).select(*pj.STREAM_COLUMNS))
