"""Refreshed features equal those built afresh by the jobs for each of them."""

from __future__ import annotations

import math
import os

from stackframe.plans import listing_jobs, refresh_jobs
from stackframe.sources.listings import read_listing_feed


def _values(rows):
    return {r["listing_id"]: tuple(None if r[c] is None or math.isnan(r[c]) else round(r[c], 9) for c in refresh_jobs.FEATURES) for r in rows.collect()}


def test_refreshed_features_equal_fresh_ones(spark, sf_small):
    found = refresh_jobs.refresh_listing_features(spark, sf_small)
    jobs = (listing_jobs.room_price_ratios, listing_jobs.shared_photo_flag, listing_jobs.manager_prior_count, listing_jobs.manager_past_quality)
    fresh = listing_jobs.manager_class_stats(spark, sf_small).select("listing_id", "manager_quality")
    for job in jobs:
        block = job(spark, sf_small)
        fresh = fresh.join(block.select("listing_id", *[c for c in block.columns if c in refresh_jobs.FEATURES]), "listing_id")
    fresh = fresh.join(listing_jobs.category_counts(spark, sf_small, refresh_jobs.COUNT_CAP).select("listing_id", "manager_id_ct"), "listing_id")
    assert _values(found) == _values(fresh)
    assert {r["change"] for r in found.select("change").distinct().collect()} == {"new", "changed", "same"}


def test_nothing_delivered_changes_nothing(spark, sf_tiny):
    feed = read_listing_feed(spark, os.path.join(sf_tiny, "listings.parquet"))
    listings, features = refresh_jobs.build(feed)
    again = refresh_jobs.refresh(listings, features.drop("change"), feed.where("false"))[1]
    assert _values(again) == _values(features) and again.where("change != 'same'").count() == 0
