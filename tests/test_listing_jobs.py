"""Listing jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from stackframe.plans import listing_jobs as lj
from stackframe.sources.listings import READ_LISTINGS_SQL
from tests.compare import assert_same

CASES = [
    ("read_listings", READ_LISTINGS_SQL, ["listing_id"]),
    ("fold_assignment", lj.FOLD_ASSIGNMENT_SQL, ["listing_id"]),
    ("sample_listings", lj.SAMPLE_LISTINGS_SQL, ["listing_id"]),
    ("latitude_range_filter", lj.LATITUDE_RANGE_FILTER_SQL, ["listing_id"]),
    ("room_price_ratios", lj.ROOM_PRICE_RATIOS_SQL, ["listing_id"]),
    ("listing_list_features", lj.LISTING_LIST_FEATURES_SQL, ["listing_id"]),
    ("created_date_parts", lj.CREATED_DATE_PARTS_SQL, ["listing_id"]),
    ("address_features", lj.ADDRESS_FEATURES_SQL, ["listing_id"]),
    ("tag_tokens", lj.TAG_TOKENS_SQL, ["listing_id"]),
    ("manager_class_stats", lj.MANAGER_CLASS_STATS_SQL, ["listing_id"]),
    ("building_class_stats", lj.BUILDING_CLASS_STATS_SQL, ["listing_id"]),
    ("manager_class_means", lj.MANAGER_CLASS_MEANS_SQL, ["listing_id"]),
    ("manager_class_ranges", lj.MANAGER_CLASS_RANGES_SQL, ["listing_id"]),
    ("manager_class_stddev", lj.MANAGER_CLASS_STDDEV_SQL, ["listing_id"]),
    ("manager_class_likelihood", lj.MANAGER_CLASS_LIKELIHOOD_SQL, ["listing_id"]),
    ("manager_prior_count", lj.MANAGER_PRIOR_COUNT_SQL, ["listing_id"]),
    ("manager_past_quality", lj.MANAGER_PAST_QUALITY_SQL, ["listing_id"]),
    ("manager_quality_entry", lj.MANAGER_QUALITY_ENTRY_SQL, ["listing_id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, name, sql, key):
    df = getattr(lj, name)(spark, sf_small)
    assert assert_same(df, sql, sf_small, key) > 0


ENCODER_CASES = [
    ("rare_category_codes", lj.RARE_CATEGORY_CODES_SQL, ["listing_id"]),
    ("sorted_category_codes", lj.SORTED_CATEGORY_CODES_SQL, ["listing_id"]),
    ("one_hot_rare", lj.ONE_HOT_RARE_SQL, ["listing_id", "column"]),
    ("category_counts", lj.CATEGORY_COUNTS_SQL, ["listing_id"]),
    ("rank_gauss", lj.RANK_GAUSS_SQL, ["listing_id"]),
    ("tag_vocabulary_counts", lj.TAG_VOCABULARY_COUNTS_SQL, ["listing_id", "name"]),
    ("fixed_tag_counts", lj.FIXED_TAG_COUNTS_SQL, ["listing_id"]),
    ("shared_photo_flag", lj.SHARED_PHOTO_FLAG_SQL, ["listing_id"]),
    ("image_timestamp_join", lj.IMAGE_TIMESTAMP_JOIN_SQL, ["listing_id"]),
]


@pytest.mark.parametrize("name,sql,key", ENCODER_CASES, ids=[c[0] for c in ENCODER_CASES])
def test_encoders_match_reference_sql(spark, sf_small, name, sql, key):
    df = getattr(lj, name)(spark, sf_small)
    assert assert_same(df, sql, sf_small, key) > 0
