"""End-to-end feature sets: the tree-model set and the linear-model set.

Plan shape (the same for both sets):

1. **Base rows** -- current listings with their fold and every per-row feature (list
   sizes, tag flags, word count, date parts, address parts, room and price
   arithmetic), written once to the checkpoint folder. Everything below reads this
   table, so the feed is parsed and de-duplicated exactly once.
2. **Location clusters** -- three k-means fits on the base rows; assigning a cluster is
   a per-row projection, so it adds no shuffle.
3. **Narrow blocks** -- each whole-table feature is computed from only the base
   columns it needs and keyed by ``listing_id``: shared-photo flag, photo-folder time,
   the manager's history, out-of-fold manager and building statistics, capped counts,
   frequency codes and tag counts. No block carries the wide row, so each shuffle
   moves a few columns, never the hundred-odd of the finished row.
4. **One assembly** -- the base numbers left-joined with every block on
   ``listing_id``. Blocks aggregated by ``listing_id`` arrive already partitioned on it,
   so the assembly adds at most one exchange per block.

* :func:`tree_features` -- a tree-model set chosen by a :class:`TreePreset`; the sets
  f1 to f6a of ``TREE_PRESETS`` each add blocks to an earlier one. f6a (the full set):
  numbers as they are (missing filled with 0), manager and building class fractions,
  quality, per-class means and ranges, the spread of the manager's log price per room,
  the manager's history, counts and frequency codes of the categories and location
  clusters, and the 200 most frequent train tags as a ``tag_counts`` map. Statistic
  names follow one scheme in every set (the earliest sets named some differently).
* :func:`linear_features_n6a` -- raw numbers, row features, shared photos, photo-folder
  time, history and the f6 statistics plus the manager's class likelihoods and the
  spread of the log price, filled with 0 and mapped through rank-gauss; categories,
  date parts, the price remainder and location clusters as one-hot indicators
  (``one_hot`` map of ``<column>=<slot>`` to 1) and, except the clusters, as capped
  counts; tags of all listings as ``tag_counts``. :func:`linear_features_n1` is the
  first, small linear set.
* :func:`tree_photo_features_f6img1`, :func:`linear_photo_features_n6aimg1` -- a set
  beside the photo block, as the stacked models train on them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackframe.functions import listing_columns as lc
from stackframe.operators import clustering, encoders, joins
from stackframe.operators.assemble import fill_zero
from stackframe.operators.folds import DEFAULT_FOLDS
from stackframe.operators.history import add_prior_count, add_trailing_label_mean
from stackframe.operators.running import sorted_index
from stackframe.operators.target_stats import (
    add_out_of_fold_stats, class_counts, class_likelihood, class_means, class_ranges, class_stddevs, stat_outputs,
)
from stackframe.plans import listing_jobs, photo_jobs, price_jobs
from stackframe.session import cut_lineage, scratch_path, table_path
from stackframe.sources import exports
from stackframe.sources.side_tables import read_image_times

KEY = "listing_id"
RAW_NUMBERS = ["bathrooms", "bedrooms", "latitude", "longitude", "price"]
CATEGORIES = ["manager_id", "building_id", "display_address", "street_address"]
# Location clusters of the recipes: sizes of the three k-means fits.
GEO_SIZES = (8, 30, 100)
GEO_COLUMNS = [f"geo_cluster_{k}" for k in GEO_SIZES]
TAG_VOCABULARY = 200
# Count cap of the linear set and the least frequency that earns a code or an indicator.
COUNT_CAP = 100_000
MIN_OBS = 10
# Per-row measures whose per-class means the entity statistics carry.
MEAN_MEASURES = ("bedrooms", "bathrooms", "rooms", "log_price", "log_price_per_room", "price_per_bed",
                 "price_per_bath")
# The same means on raw prices, as the earlier tree-model sets use them.
RAW_PRICE_MEASURES = ("price_per_bed", "price_per_bath")
RAW_MEAN_MEASURES = ("bedrooms", "bathrooms", "rooms", "price", "price_per_room", "price_per_bed", "price_per_bath")
HISTORY = ["manager_past_listing_ct", "manager_past_quality"]


def _row_feature_columns() -> dict[str, Column]:
    cols: dict[str, Column] = {}
    for group in (lc.list_feature_columns(), lc.date_part_columns(), lc.address_columns(), lc.room_price_columns()):
        cols.update(group)
    return cols


def _base(spark: SparkSession, data_dir: str, n_folds: int = DEFAULT_FOLDS) -> DataFrame:
    """Current listings with fold and per-row features, materialised once."""
    cols = ["price", "bedrooms", "bathrooms", "latitude", "longitude", "created", "description", "features",
            "photos", "display_address", "street_address", "manager_id", "building_id"]
    rows = listing_jobs.listings_with_folds(spark, data_dir, cols, n_folds).withColumns(_row_feature_columns())
    return cut_lineage(rows.drop("description", "created"))


def _with_geo_clusters(spark: SparkSession, base: DataFrame) -> DataFrame:
    models = clustering.geo_cluster_models(base, scratch_path(spark, "recipe-geo"), GEO_SIZES,
                                           listing_jobs.DEFAULT_SEED)
    for k, model in models.items():
        base = clustering.add_clusters(base, model, f"geo_cluster_{k}")
    return base


def shared_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base rows with location clusters, for several feature sets."""
    return cut_lineage(_with_geo_clusters(spark, _base(spark, data_dir)))


def _shared_photo_block(base: DataFrame) -> DataFrame:
    return joins.add_shared_photo_flag(base.select(KEY, "photos")).select(KEY, "has_dupe_photo")


def _image_time_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """One photo-folder time per listing (the smallest when the side table repeats a key)."""
    times = read_image_times(spark, table_path(data_dir, "image_times"))
    return times.groupBy(KEY).agg(F.min("time_stamp").alias("image_timestamp"))


def _history_block(base: DataFrame, n_folds: int = DEFAULT_FOLDS) -> DataFrame:
    rows = base.select(KEY, "manager_id", "fold", "label")
    return add_trailing_label_mean(add_prior_count(rows), n_folds).select(KEY, *HISTORY)


def _stat_blocks(base: DataFrame, specs: list, n_folds: int) -> tuple[list[DataFrame], list[str]]:
    needed = [KEY, "fold", "label", "price", "price_per_room", *MEAN_MEASURES, *RAW_PRICE_MEASURES]
    blocks, names = [], []
    for entity, prefix, stats, keep in specs:
        if not stats:
            continue
        outs = [n for n in stat_outputs(prefix, stats) if keep(n)]
        rows = base.select(*dict.fromkeys([*needed, entity]))
        blocks.append(add_out_of_fold_stats(rows, entity, prefix, stats, n_folds).select(KEY, *outs))
        names += outs
    return blocks, names


def _tag_block(base: DataFrame, train_only: bool, vocabulary: list[str] | None = None) -> DataFrame:
    """``tag_counts`` map of the most frequent tokens (vocabulary from train rows, or all),
    or of a given ``vocabulary``."""
    tok = base.select(KEY, "split", lc.tag_tokens(F.col("features")).alias("tokens"))
    source = tok.filter(F.col("split") == "train") if train_only else tok
    vocab = vocabulary if vocabulary is not None else encoders.top_tokens(source, "tokens", TAG_VOCABULARY)
    long = encoders.token_counts(tok, KEY, "tokens", vocab)
    return long.groupBy(KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("name", F.col("count").cast("int")))).alias("tag_counts"))


def _empty_map_if_null(column: str) -> Column:
    return F.coalesce(F.col(column), F.create_map().cast("map<string,int>")).alias(column)


def _assemble(head: DataFrame, blocks: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, block: acc.join(block, KEY, "left"), blocks, head)


@dataclass(frozen=True)
class TreePreset:
    """Which blocks a tree-model feature set carries (each set adds to an earlier one).

    ``manager_stats`` / ``building_stats`` name out-of-fold statistics: ``counts``,
    ``fractions``, ``quality``, ``means`` (raw prices), ``log_means`` (log price and log
    price per room instead), ``ranges``, ``std`` (log price per room), ``std_log_price``
    and ``likelihood`` (manager only).
    """

    weekday: bool = False
    address: bool = False
    rooms: bool = False
    # Share of bedrooms where a listing has no rooms at all; missing unless set.
    roomless_bed_ratio: float | None = None
    price_remainder: bool = False
    count_cap: int | None = None
    manager_stats: tuple[str, ...] = ()
    building_stats: tuple[str, ...] = ()
    history: bool = False
    image_time: bool = False
    geo: bool = False
    shared_photo: bool = False
    geo_counts: bool = False
    fixed_tags: bool = False
    n_folds: int = DEFAULT_FOLDS


_F4_MANAGER = ("counts", "quality", "means")
_F4B = ("counts", "quality", "means", "ranges")
_F4C_MANAGER = ("counts", "quality", "log_means", "ranges", "std", "std_log_price", "likelihood")
_F5A = ("fractions", "quality", "log_means", "ranges", "std")
_F5A_BUILDING = ("fractions", "quality", "means", "ranges")
# The linear set: f6's statistics plus both spreads and the likelihoods of the manager.
_N6_MANAGER = ("fractions", "quality", "log_means", "ranges", "std", "std_log_price", "likelihood")

# The tree-model feature sets, each as the change from the set before it.
TREE_PRESETS: dict[str, TreePreset] = {}
TREE_PRESETS["f1"] = TreePreset()
TREE_PRESETS["f2"] = replace(TREE_PRESETS["f1"], address=True)
TREE_PRESETS["f3"] = replace(TREE_PRESETS["f2"], weekday=True, rooms=True, roomless_bed_ratio=lc.ZERO_DIVISOR_FILL, count_cap=10)
TREE_PRESETS["f4"] = replace(TREE_PRESETS["f3"], roomless_bed_ratio=None, count_cap=100_000, manager_stats=_F4_MANAGER)
TREE_PRESETS["f4a"] = replace(TREE_PRESETS["f3"], roomless_bed_ratio=None, manager_stats=("quality", "room_means"), fixed_tags=True)
TREE_PRESETS["f4b"] = replace(TREE_PRESETS["f4"], manager_stats=_F4B, building_stats=_F4B)
TREE_PRESETS["f4c"] = replace(TREE_PRESETS["f4b"], manager_stats=_F4C_MANAGER)
TREE_PRESETS["f5"] = replace(TREE_PRESETS["f4c"], history=True)
TREE_PRESETS["f5a"] = replace(TREE_PRESETS["f5"], manager_stats=_F5A, building_stats=_F5A_BUILDING)
TREE_PRESETS["f5a4"] = replace(TREE_PRESETS["f5a"], n_folds=4)
TREE_PRESETS["f6"] = replace(TREE_PRESETS["f5a"], image_time=True, geo=True)
TREE_PRESETS["f6a"] = replace(TREE_PRESETS["f6"], price_remainder=True, shared_photo=True, geo_counts=True)


def _stat_spec(names: tuple[str, ...], manager: bool) -> tuple[list, Callable[[str], bool]]:
    stats = []
    if {"counts", "fractions", "quality"} & set(names):
        stats.append(class_counts())
    if "means" in names:
        stats.append(class_means({m: F.col(m) for m in RAW_MEAN_MEASURES}))
    if "room_means" in names:
        stats.append(class_means({m: F.col(m) for m in ("bedrooms", "bathrooms", "rooms", "price")}))
    if "log_means" in names:
        stats.append(class_means({m: F.col(m) for m in MEAN_MEASURES}))
    if "ranges" in names:
        stats.append(class_ranges({"price": F.col("price"), "price_per_room": F.col("price_per_room")}))
    spreads = {}
    if "std" in names:
        spreads["log_price_per_room"] = F.col("log_price_per_room")
    if "std_log_price" in names:
        spreads["log_price"] = F.col("log_price")
    if spreads:
        stats.append(class_stddevs(spreads))
    if manager and "likelihood" in names:
        stats += [class_likelihood("log_price", F.col("log_price")),
                  class_likelihood("log_price_per_room", F.col("log_price_per_room"))]

    def keep(name: str) -> bool:
        if name.endswith("_count"):
            return "counts" in names
        if name.endswith("_frac"):
            return "fractions" in names
        if name.endswith("_quality"):
            return "quality" in names
        return True

    return stats, keep


def tree_features(spark: SparkSession, data_dir: str, preset: TreePreset, base: DataFrame | None = None) -> DataFrame:
    """A tree-model feature set, one row per current listing, missing numbers as 0 and
    tag counts as a ``tag_counts`` map. ``base`` may hold base rows with clusters that several sets share."""
    if base is None:
        base = _base(spark, data_dir, preset.n_folds)
        if preset.geo:
            base = _with_geo_clusters(spark, base)
    geo = GEO_COLUMNS if preset.geo else []
    row_numbers = list(lc.list_feature_columns()) + [c for c in lc.date_part_columns()
                                                     if preset.weekday or c != "created_dow"]
    if preset.address:
        row_numbers += ["has_st_num", "valid_addr_suffix"]
    if preset.rooms:
        row_numbers += [c for c in lc.room_price_columns() if c not in ("price_mod_100", "log_price", "log_price_per_room")]
    if preset.price_remainder:
        row_numbers.append("price_mod_100")
    head = base.select(KEY, "split", "label", "fold", *RAW_NUMBERS, F.col(KEY).cast("double").alias("listing_id_value"),
                       *row_numbers, *geo)
    if preset.roomless_bed_ratio is not None:
        head = head.withColumn("bed_ratio", F.when(F.col("rooms") == 0, F.lit(preset.roomless_bed_ratio)).otherwise(F.col("bed_ratio")))
    blocks, whole = [], []
    if preset.shared_photo:
        blocks.append(_shared_photo_block(base))
        whole.append("has_dupe_photo")
    if preset.image_time:
        blocks.append(_image_time_block(spark, data_dir))
        whole.append("image_timestamp")
    whole += geo
    if preset.history:
        blocks.append(_history_block(base, preset.n_folds))
        whole += HISTORY
    specs = []
    for entity, prefix, names, manager in (("manager_id", "manager", preset.manager_stats, True),
                                           ("building_id", "bldg", preset.building_stats, False)):
        stats, keep = _stat_spec(names, manager)
        specs.append((entity, prefix, stats, keep))
    stat_blocks, stats = _stat_blocks(base, specs, preset.n_folds)
    blocks += stat_blocks
    counted = CATEGORIES + (["disp_addr_suffix"] if preset.address else []) + (geo if preset.geo_counts else [])
    if preset.count_cap is not None:
        blocks.append(encoders.count_encode(base.select(KEY, *counted), KEY, counted, preset.count_cap))
    coded = CATEGORIES + (["disp_addr_suffix"] if preset.address else [])
    blocks.append(encoders.encode_rare_codes(base.select(KEY, *coded), KEY, coded, MIN_OBS))
    fixed = listing_jobs.FIXED_TAGS if preset.fixed_tags else None
    blocks.append(_tag_block(base, train_only=True, vocabulary=fixed))
    counts = [f"{c}_ct" for c in counted] if preset.count_cap is not None else []
    numbers = (RAW_NUMBERS + ["listing_id_value"] + row_numbers + whole + stats + counts
               + [f"{c}_code" for c in coded])
    out = _assemble(head, blocks)
    return fill_zero(out.select(KEY, "split", "label", "fold", *numbers, _empty_map_if_null("tag_counts")), numbers)


def tree_features_f6a(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full tree-model set: raw numbers, row features, shared photos, photo-folder
    time, location clusters, the manager's history, out-of-fold manager and building
    statistics, capped counts, frequency codes and the 200 most frequent train tags."""
    return tree_features(spark, data_dir, TREE_PRESETS["f6a"])


def tree_features_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first tree-model set: raw numbers, list sizes, word count, date parts, four
    frequency codes and the 200 most frequent train tags."""
    return tree_features(spark, data_dir, TREE_PRESETS["f1"])


def tree_features_f3(spark: SparkSession, data_dir: str) -> DataFrame:
    """f1 plus address features, weekday, room and price arithmetic and counts capped at 10."""
    return tree_features(spark, data_dir, TREE_PRESETS["f3"])


def tree_features_f5a4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold statistics and history over four folds, without location or photo blocks."""
    return tree_features(spark, data_dir, TREE_PRESETS["f5a4"])


# Categories of the linear set: one-hot encoded together with the location clusters,
# and counted (capped) on their own.
LINEAR_CATEGORIES = ["display_address", "manager_id", "building_id", "street_address", "disp_addr_suffix",
                     "created_year", "created_month", "created_day", "created_hour", "created_dow",
                     "price_mod_100"]
LINEAR_ROW_NUMBERS = ["num_photos", "num_features", "has_long_feature", "has_all_caps_feature",
                      "num_description_words", "has_st_num", "valid_addr_suffix", "price_per_room",
                      "price_per_bed", "price_per_bath", "beds_minus_baths", "rooms", "bed_ratio"]


def linear_features(spark: SparkSession, data_dir: str, categories: list[str], shared_photo: bool, base: DataFrame | None = None) -> DataFrame:
    """A linear-model feature set: zero-filled numbers mapped through rank-gauss, one-hot ``categories`` and
    location clusters, and tag counts, one row per current listing. ``base`` is as in :func:`tree_features`."""
    base = shared_base(spark, data_dir) if base is None else base
    specs = [("manager_id", "manager", *_stat_spec(_N6_MANAGER, True)),
             ("building_id", "bldg", *_stat_spec(_F5A_BUILDING, False))]
    stat_blocks, stats = _stat_blocks(base, specs, DEFAULT_FOLDS)
    counts = encoders.count_encode(base.select(KEY, *categories), KEY, categories, COUNT_CAP)
    head = base.select(KEY, "split", "label", "fold", *RAW_NUMBERS,
                       F.col(KEY).cast("double").alias("listing_id_value"), *LINEAR_ROW_NUMBERS)
    blocks = [_image_time_block(spark, data_dir), _history_block(base), *stat_blocks, counts]
    numbers = RAW_NUMBERS + ["listing_id_value"] + LINEAR_ROW_NUMBERS
    if shared_photo:
        blocks.append(_shared_photo_block(base))
        numbers = [*numbers, "has_dupe_photo"]
    numbers = numbers + ["image_timestamp", *HISTORY] + stats + [f"{c}_ct" for c in categories]
    # Rank-gauss reads the filled numbers twice (cut points, then values): materialise them.
    filled = cut_lineage(fill_zero(_assemble(head, blocks).select(KEY, "split", "label", "fold", *numbers), numbers))
    mapped = encoders.rank_gauss(filled, KEY, numbers, suffix="")
    hot_map = _one_hot_map(base, categories + GEO_COLUMNS)
    out = _assemble(filled.select(KEY, "split", "label", "fold"), [mapped, hot_map, _tag_block(base, train_only=False)])
    return out.select(KEY, "split", "label", "fold", *numbers, _empty_map_if_null("one_hot"),
                      _empty_map_if_null("tag_counts"))


def linear_features_n6a(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full linear-model set, with shared photos and the price remainder."""
    return linear_features(spark, data_dir, LINEAR_CATEGORIES, shared_photo=True)


N6_SHOWN = ["price", "bathrooms", "image_timestamp", "manager_h_frac", "bldg_h_frac", "manager_past_listing_ct", "manager_past_quality", "created_hour_ct"]


N6_CATEGORIES = [c for c in LINEAR_CATEGORIES if c != "price_mod_100"]


def _write_n6(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the linear-model set without shared photos and the price remainder."""
    return write_feature_set(linear_features(spark, data_dir, N6_CATEGORIES, shared_photo=False), scratch_path(spark, "features-n6"))


def _slot(column: str) -> Column:
    """The slot of a listing's indicator for a column, null if its value is rare."""
    own = F.filter(F.map_keys("one_hot"), lambda name: name.startswith(f"{column}="))
    return F.substring_index(F.get(own, F.lit(0)), "=", -1).cast("int").alias(f"{column}_slot")


def linear_features_n6(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and indicators of the linear-model set without shared photos and the price remainder; the whole set is written with its feature map."""
    return _write_n6(spark, data_dir).select(KEY, *N6_SHOWN, _slot("manager_id"), _slot("disp_addr_suffix"))


def _price_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's price bucket, its slot among the frequent ones, and the indicator of that slot."""
    buckets = cut_lineage(price_jobs.price_quantile_features(spark, data_dir))
    hot = encoders.one_hot_rare(buckets, KEY, ["price_quantile_bucket"], MIN_OBS).select(KEY, F.col("slot").alias("price_quantile_slot"))
    name = F.concat(F.lit("price_quantile_bucket="), F.col("price_quantile_slot").cast("string"))
    hot_map = F.when(F.col("price_quantile_slot").isNotNull(), F.create_map(name, F.lit(1))).otherwise(F.create_map().cast("map<string,int>"))
    return buckets.join(hot, KEY, "left").withColumn("price_one_hot", hot_map)


def linear_price_features_n6pq4(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same set beside indicators of each listing's price bucket, as one of the base models trains on."""
    block = _price_block(spark, data_dir)
    merged = joins.merge_blocks(_write_n6(spark, data_dir), block.select(KEY, "price_one_hot"), KEY)
    stored = write_feature_set(merged, scratch_path(spark, "features-n6pq4"))
    return stored.select(KEY, "price", "bathrooms", "image_timestamp", _slot("manager_id")).join(
        block.select(KEY, "price_quantile_bucket", "price_quantile_slot"), KEY)


def feature_names(features: DataFrame) -> DataFrame:
    """The feature map of a set: its number columns, then the keys of each map column in order. A vocabulary may grow with the data, so it stays distributed."""
    numbers = [f.name for f in features.schema if f.name not in (KEY, "split", "label", "fold") and not isinstance(f.dataType, T.MapType)]
    maps = [f.name for f in features.schema if isinstance(f.dataType, T.MapType)]
    names = features.sparkSession.createDataFrame([(0, k, name) for k, name in enumerate(numbers)], "block int, place int, name string")
    for k, column in enumerate(maps, start=1):
        names = names.union(features.select(F.lit(k), F.lit(0), F.explode(F.map_keys(column))).distinct())
    return sorted_index(names, [F.col("block"), F.col("place"), F.col("name")], "ix").select(F.col("ix").cast("int").alias("ix"), "name", F.lit("q").alias("kind"))


def write_feature_set(features: DataFrame, path: str) -> DataFrame:
    """Write a feature set and its feature map below ``path``; return the stored set."""
    features.write.parquet(f"{path}/features")
    stored = features.sparkSession.read.parquet(f"{path}/features")
    exports.write_feature_map(feature_names(stored), f"{path}/feature_map")
    return stored


PRESET_SETS = ("f2", "f4", "f4a", "f4b", "f4c", "f5", "f5a", "f6")
# Features that some of the sets share, with their types.
PRESET_SHOWN = {"disp_addr_suffix_code": "int", "manager_id_ct": "bigint", "manager_quality": "double", "manager_h_count": "bigint", "manager_h_frac": "double",
                "manager_h_avg_price": "double", "manager_h_avg_log_price": "double", "manager_past_quality": "double", "image_timestamp": "bigint"}


def tree_features_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write eight tree-model feature sets from the same base rows, each with its feature map, and return what they share side by side."""
    base = shared_base(spark, data_dir)
    listings, parts = base.count(), []
    for name in PRESET_SETS:
        stored = write_feature_set(tree_features(spark, data_dir, TREE_PRESETS[name], base), scratch_path(spark, f"features-{name}"))
        if stored.count() != listings or stored.select(KEY).distinct().count() != listings:
            raise ValueError(f"feature set {name} has lost or added listings")
        width = len([c for c in stored.columns if c not in (KEY, "split", "label", "fold", "tag_counts")])
        shown = [(F.col(c) if c in stored.columns else F.lit(None)).cast(t).alias(c.removesuffix("_code")) for c, t in PRESET_SHOWN.items()]
        parts.append(stored.select(F.lit(name).alias("feature_set"), KEY, F.lit(width).alias("n_features"), *shown))
    return reduce(DataFrame.union, parts)


# The first linear-model set: its numbers, and the categories it one-hot encodes.
N1_NUMBERS = ["bathrooms", "bedrooms", "price", "log_price", "num_photos", "num_features", "log_num_features",
              "has_long_feature", "has_all_caps_feature", "num_description_words", "log_num_description_words"]
N1_CATEGORIES = ["display_address", "manager_id", "building_id", "street_address", "created_year",
                 "created_month", "created_day", "created_hour"]


def _one_hot_map(base: DataFrame, categories: list[str]) -> DataFrame:
    hot = encoders.one_hot_rare(base.select(KEY, *[F.col(c).cast("string").alias(c) for c in categories]),
                                KEY, categories, MIN_OBS)
    return hot.groupBy(KEY).agg(F.map_from_entries(F.collect_list(F.struct(
        F.concat("column", F.lit("="), F.col("slot").cast("string")), F.lit(1)))).alias("one_hot"))


def linear_features_n1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first linear-model set: eleven numbers (three of them logs) mapped through
    rank-gauss, one-hot indicators of four categories and four date parts, and tag
    counts over all listings; one row per current listing."""
    base = _base(spark, data_dir)
    extra = {"log_num_features": lc.log_plus_one(F.col("num_features")),
             "log_num_description_words": lc.log_plus_one(F.col("num_description_words"))}
    filled = cut_lineage(fill_zero(base.select(KEY, "split", "label", "fold", *[
        extra.get(c, F.col(c)).alias(c) for c in N1_NUMBERS]), N1_NUMBERS))
    mapped = encoders.rank_gauss(filled, KEY, N1_NUMBERS, suffix="")
    out = _assemble(filled.select(KEY, "split", "label", "fold"),
                    [mapped, _one_hot_map(base, N1_CATEGORIES), _tag_block(base, train_only=False)])
    return out.select(KEY, "split", "label", "fold", *N1_NUMBERS, _empty_map_if_null("one_hot"),
                      _empty_map_if_null("tag_counts"))


def _with_photo_block(spark: SparkSession, data_dir: str, first: DataFrame) -> DataFrame:
    """The feature set beside the photo block on ``listing_id`` (both have every current
    listing); a feature name present in both is rejected."""
    return joins.merge_blocks(first, photo_jobs.photo_feature_set_img1(spark, data_dir), KEY)


def tree_photo_features_f6img1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The f6 tree-model set merged with the photo feature block."""
    return _with_photo_block(spark, data_dir, tree_features(spark, data_dir, TREE_PRESETS["f6"]))


def linear_photo_features_n6aimg1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linear-model set merged with the photo feature block."""
    return _with_photo_block(spark, data_dir, linear_features_n6a(spark, data_dir))


def write_base_model_features(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Write the five feature sets that the base models of a stack train on, each with its feature map, below ``out_dir``.

    The base rows, the location clusters and the photo block are computed once for all of them.
    """
    base = shared_base(spark, data_dir)
    photo = write_feature_set(photo_jobs.photo_feature_set_img1(spark, data_dir), f"{out_dir}/img1")
    prices = _price_block(spark, data_dir).select(KEY, "price_one_hot")
    sets = {
        "f6a": tree_features(spark, data_dir, TREE_PRESETS["f6a"], base),
        "f6img1": joins.merge_blocks(tree_features(spark, data_dir, TREE_PRESETS["f6"], base), photo, KEY),
        "n6pq4": joins.merge_blocks(linear_features(spark, data_dir, N6_CATEGORIES, shared_photo=False, base=base), prices, KEY),
        "n6aimg1": joins.merge_blocks(linear_features(spark, data_dir, LINEAR_CATEGORIES, shared_photo=True, base=base), photo, KEY),
    }
    return {"img1": photo} | {name: write_feature_set(features, f"{out_dir}/{name}") for name, features in sets.items()}
