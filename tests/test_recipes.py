"""Feature sets: every block agrees with the job that computes it alone (each of which is
checked against reference SQL), and the rank-gauss mapping agrees with a direct
computation of the empirical distribution."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from stackframe.plans import listing_jobs as lj
from stackframe.plans import recipes


@pytest.fixture(scope="module")
def tree(spark, sf_small) -> pd.DataFrame:
    return recipes.tree_features_f6a(spark, sf_small).toPandas().set_index("listing_id")


@pytest.fixture(scope="module")
def linear(spark, sf_small) -> pd.DataFrame:
    return recipes.linear_features_n6a(spark, sf_small).toPandas().set_index("listing_id")


def _alone(spark, sf, name: str) -> pd.DataFrame:
    return getattr(lj, name)(spark, sf).toPandas().set_index("listing_id")


def _same_filled(got: pd.Series, want: pd.Series) -> None:
    """``got`` is ``want`` with missing values as 0 (same keys, values within 1e-9)."""
    want = want.reindex(got.index).astype(float).fillna(0.0)
    bad = (got.astype(float) - want).abs() > 1e-9 * want.abs().clip(lower=1.0)
    assert not bad.any(), got[bad].head().to_dict()


def test_one_row_per_current_listing(spark, sf_small, tree, linear):
    current = lj.read_listings(spark, sf_small).select("listing_id").toPandas()["listing_id"]
    for df in (tree, linear):
        assert df.index.is_unique
        assert set(df.index) == set(current)


def test_tree_numbers_have_no_missing_values(tree):
    numbers = tree.drop(columns=["split", "label", "fold", "tag_counts"])
    assert not numbers.isna().any().any()
    assert (tree["label"].isna() == (tree["split"] == "test")).all()


@pytest.mark.parametrize("job,columns", [
    ("manager_class_stats", ["manager_l_frac", "manager_m_frac", "manager_h_frac", "manager_quality"]),
    ("building_class_stats", ["bldg_l_frac", "bldg_m_frac", "bldg_h_frac", "bldg_quality"]),
    ("manager_past_quality", ["manager_past_quality"]),
    ("manager_prior_count", ["manager_past_listing_ct"]),
    ("rare_category_codes", ["manager_id_code", "building_id_code", "display_address_code", "street_address_code"]),
    ("shared_photo_flag", ["has_dupe_photo"]),
    ("image_timestamp_join", ["image_timestamp"]),
    ("room_price_ratios", ["rooms", "price_per_room", "price_per_bed", "bed_ratio"]),
    ("listing_list_features", ["num_photos", "num_features", "has_long_feature", "num_description_words"]),
    ("created_date_parts", ["created_year", "created_month", "created_day", "created_hour", "created_dow"]),
])
def test_tree_blocks_match_their_jobs(spark, sf_small, tree, job, columns):
    alone = _alone(spark, sf_small, job)
    for c in columns:
        _same_filled(tree[c], alone[c])


def test_tree_counts_match_brute_force(spark, sf_small, tree):
    """Counts over all current listings, capped at 100,000 (values compared exactly)."""
    cur = lj.read_listings(spark, sf_small).toPandas().set_index("listing_id")
    for c in recipes.CATEGORIES:
        freq = cur[c].value_counts(dropna=True)
        want = cur[c].map(freq).clip(upper=100_000)
        _same_filled(tree[f"{c}_ct"], want)


def test_tree_tags_match_vocabulary_counts(spark, sf_small, tree):
    rows = lj.tag_vocabulary_counts(spark, sf_small).toPandas()
    want = {k: dict(zip(g["name"], g["count"])) for k, g in rows.groupby("listing_id")}
    got = {k: dict(v) for k, v in tree["tag_counts"].items() if v}
    assert got == want


def test_geo_clusters_are_ids_below_k(tree):
    for k in recipes.GEO_SIZES:
        ids = tree[f"geo_cluster_{k}"]
        assert ids.between(0, k - 1).all() and (ids == ids.round()).all()


def _rank_gauss_direct(raw: pd.Series) -> pd.Series:
    """Phi^-1(0.998 F(x) + 0.001), F the share of values <= x, computed row by row."""
    inv = NormalDist().inv_cdf
    sorted_vals = pd.Series(raw.astype(float).sort_values().to_numpy())
    upto = sorted_vals.searchsorted(raw.astype(float).to_numpy(), side="right")
    return pd.Series([inv(0.998 * u / len(raw) + 0.001) for u in upto], index=raw.index)


def test_linear_rank_gauss_matches_direct_computation(tree, linear):
    """Mapped values of columns that the tree set carries unmapped (zero-filled)."""
    for c in ["price", "latitude", "num_photos", "manager_l_frac", "has_dupe_photo", "manager_id_ct"]:
        got = linear[c].reindex(tree.index)
        assert (got - _rank_gauss_direct(tree[c])).abs().max() < 1e-9, c


def test_linear_values_within_normal_range(linear):
    numbers = linear.drop(columns=["split", "label", "fold", "tag_counts", "one_hot"])
    bound = -NormalDist().inv_cdf(0.001)
    assert numbers.abs().max().max() <= bound + 1e-9
    assert not numbers.isna().any().any()


def test_linear_one_hot_matches_rare_indicators(spark, sf_small, linear):
    rows = lj.one_hot_rare(spark, sf_small).toPandas()
    want = {(k, f"{c}={s}") for k, c, s in zip(rows["listing_id"], rows["column"], rows["slot"])}
    got = {(k, name) for k, m in linear["one_hot"].items() for name in (m or {})
           if name.split("=")[0] in set(rows["column"])}
    assert got == want
    assert all(v == 1 for m in linear["one_hot"] if m for v in dict(m).values())


def test_linear_likelihoods_match_their_job(spark, sf_small, linear):
    alone = _alone(spark, sf_small, "manager_class_likelihood").reindex(linear.index)
    for c in [f"manager_prob_{k}_given_log_price" for k in "lmh"]:
        want = _rank_gauss_direct(alone[c].astype(float).fillna(0.0))
        assert (linear[c] - want).abs().max() < 1e-9, c


@pytest.fixture(scope="module")
def early_sets(spark, sf_small) -> dict[str, pd.DataFrame]:
    return {name: getattr(recipes, f"tree_features_{name}")(spark, sf_small).toPandas().set_index("listing_id")
            for name in ("f1", "f3", "f5a4")}


def test_presets_grow_from_the_first_set(early_sets, tree):
    f1, f3, f5a4 = early_sets["f1"], early_sets["f3"], early_sets["f5a4"]
    assert set(f1.columns) < set(f3.columns) < set(f5a4.columns)
    assert "manager_past_quality" in f5a4 and "geo_cluster_8" not in f5a4 and "has_dupe_photo" not in f5a4
    assert "created_dow" not in f1 and "has_st_num" not in f1 and "manager_id_ct" not in f1
    for c in ["price", "num_photos", "created_year", "manager_id_code", "building_id_code"]:
        assert (f1[c] == tree[c].reindex(f1.index)).all(), c


def test_f3_counts_are_capped_at_ten(spark, sf_small, early_sets):
    alone = _alone(spark, sf_small, "category_counts")
    for c in recipes.CATEGORIES:
        _same_filled(early_sets["f3"][f"{c}_ct"], alone[f"{c}_ct"])


def test_bed_ratio_of_listings_without_rooms(early_sets):
    f3 = early_sets["f3"]
    roomless = f3["bed_ratio"] == 1_000_000
    assert roomless.any() and (f3.loc[roomless, ["bedrooms", "bathrooms"]] == 0).all().all()
    assert (early_sets["f5a4"]["bed_ratio"] <= 1).all()


def test_f5a4_uses_four_folds(early_sets):
    f5a4 = early_sets["f5a4"]
    assert set(f5a4.loc[f5a4["split"] == "train", "fold"]) == {0, 1, 2, 3}
    assert set(f5a4.loc[f5a4["split"] == "test", "fold"]) == {-1}
    assert not f5a4.drop(columns=["split", "label", "fold", "tag_counts"]).isna().any().any()


def test_n1_set(spark, sf_small, tree):
    n1 = recipes.linear_features_n1(spark, sf_small).toPandas().set_index("listing_id")
    assert n1.index.is_unique and set(n1.index) == set(tree.index)
    for c in ["price", "bedrooms", "num_photos", "num_description_words"]:
        assert (n1[c] - _rank_gauss_direct(tree[c]).reindex(n1.index)).abs().max() < 1e-9, c
    # A log is monotone, so it maps to the same values as its argument.
    assert (n1["log_num_features"] - n1["num_features"]).abs().max() < 1e-12
    prefixes = {name.split("=")[0] for m in n1["one_hot"] if m for name in dict(m)}
    assert prefixes <= set(recipes.N1_CATEGORIES) and {"manager_id", "created_month"} <= prefixes


def test_tree_set_merged_with_photo_block(spark, sf_small):
    from stackframe.plans.photo_jobs import photo_feature_set_img1

    merged = recipes.tree_photo_features_f6img1(spark, sf_small).toPandas().set_index("listing_id")
    photo = photo_feature_set_img1(spark, sf_small).toPandas().set_index("listing_id")
    f6 = recipes.tree_features(spark, sf_small, recipes.TREE_PRESETS["f6"]).toPandas().set_index("listing_id")
    assert merged.index.is_unique and set(merged.index) == set(f6.index) == set(photo.index)
    assert list(merged.columns) == list(f6.columns) + list(photo.columns)
    for c in ["price", "manager_quality", "avg_img_y", "null_img_feats", "cluster_uniqueness"]:
        part = f6 if c in f6 else photo
        assert np.allclose(merged[c].astype(float), part[c].reindex(merged.index).astype(float)), c


WIDTHS = {"f2": 22, "f4": 59, "f4a": 47, "f4b": 96, "f4c": 108, "f5": 110, "f5a": 101, "f6": 105}


def test_presets_have_their_widths_and_every_listing(spark, sf_tiny):
    found = recipes.tree_features_presets(spark, sf_tiny).toPandas()
    assert found.groupby("feature_set")["n_features"].unique().map(list).to_dict() == {name: [n] for name, n in WIDTHS.items()}
    listings = {r.listing_id for r in lj.current(spark, sf_tiny, []).collect()}
    assert all(set(rows["listing_id"]) == listings and len(rows) == len(listings) for _, rows in found.groupby("feature_set"))
    # A column is null in a whole set or nowhere.
    filled = found.groupby("feature_set").apply(lambda rows: rows.notna().mean(), include_groups=False)
    assert filled.isin([0.0, 1.0]).all().all()
    having = {c: set(filled.index[filled[c] == 1]) for c in filled.columns}
    assert having["manager_quality"] == set(WIDTHS) - {"f2"}
    assert having["manager_h_frac"] == {"f5a", "f6"} and having["image_timestamp"] == {"f6"}
    assert having["manager_h_avg_price"] == {"f4", "f4a", "f4b"}
    assert found.loc[found["feature_set"] == "f4a", "manager_id_ct"].max() <= 10


def test_linear_set_has_its_numbers_and_a_feature_map(spark, sf_tiny):
    stored = recipes._write_n6(spark, sf_tiny)
    numbers = [c for c in stored.columns if c not in ("listing_id", "split", "label", "fold", "one_hot", "tag_counts")]
    assert len(numbers) == 106 and "has_dupe_photo" not in numbers and not any("price_mod" in c for c in numbers)
    rows = recipes.feature_names(stored).orderBy("ix").collect()
    names = [r.name for r in rows]
    assert [r.ix for r in rows] == list(range(len(rows))) and len(set(names)) == len(names)
    assert names[:106] == numbers and names[-1].startswith("tag_")
    assert {k for r in stored.collect() for k in [*r.one_hot, *r.tag_counts]} == set(names[106:])
