"""Listing jobs: each takes ``(spark, data_dir)`` and returns a DataFrame keyed by listing.

``data_dir`` is a folder of Parquet tables (``listings.parquet``, ``image_times.parquet``,
...). Every job starts from the current listings of the raw feed.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackframe.functions import listing_columns as lc
from stackframe.functions.normal import inverse_normal_cdf_sql
from stackframe.operators import clustering, encoders, joins
from stackframe.operators.folds import DEFAULT_FOLDS, DEFAULT_SEED, assign_folds, sample_by_key
from stackframe.operators.history import add_prior_count, add_trailing_label_mean
from stackframe.operators.target_stats import (
    add_out_of_fold_stats, class_counts, class_likelihood, class_means, class_ranges, class_stddevs,
)
from stackframe.session import scratch_path, table_path
from stackframe.sources.listings import CURRENT_LISTINGS_CTE, column_json_rows, current_listings, load_current_listings
from stackframe.sources.side_tables import image_times_from_csv, read_image_times


def listings_with_folds(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
                        n_folds: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED) -> DataFrame:
    return assign_folds(current(spark, data_dir, columns), n_folds, seed)


def current(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current listings of ``data_dir``, carrying only ``columns`` (plus key, split, label)."""
    return load_current_listings(spark, table_path(data_dir, "listings"), columns)


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listings of the raw feed, typed, with split and label."""
    return current(spark, data_dir)


def _feed_files(spark: SparkSession, data_dir: str, ending: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "feed_files")).filter(F.col("file_name").endswith(ending))


def listings_from_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listings of a partner's feed that arrives as column-oriented JSON files."""
    rows = column_json_rows(_feed_files(spark, data_dir, ".json"))
    return current_listings(rows.filter("listing_id is not null"))


def image_times_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's photo-folder time, from the partner's CSV files."""
    return image_times_from_csv(_feed_files(spark, data_dir, ".csv"))


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic 5-fold assignment (seed 2017); test rows get -1."""
    return listings_with_folds(spark, data_dir, []).select("listing_id", "split", "fold")


def sample_listings(spark: SparkSession, data_dir: str, fraction: float = 0.5, seed: int = DEFAULT_SEED) -> DataFrame:
    """A seeded half of the current listings, identical on every run."""
    return sample_by_key(current(spark, data_dir, []), fraction, seed).select("listing_id", "split")


def latitude_range_filter(spark: SparkSession, data_dir: str, lo: float = 40.55, hi: float = 40.95) -> DataFrame:
    """Listings inside the city latitude band used by the price models."""
    cur = current(spark, data_dir, ["latitude", "longitude"])
    return cur.filter(lc.in_range(F.col("latitude"), lo, hi)).select("listing_id", "latitude", "longitude")


def room_price_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room arithmetic, sentinel price ratios, price remainder and log transforms."""
    cur = current(spark, data_dir, ["price", "bedrooms", "bathrooms"])
    cols = lc.room_price_columns()
    return cur.select("listing_id", *[c.alias(n) for n, c in cols.items()])


def listing_list_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Photo and tag counts, tag flags and description word count."""
    cur = current(spark, data_dir, ["photos", "features", "description"])
    return cur.select("listing_id", *[c.alias(n) for n, c in lc.list_feature_columns().items()])


def created_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, day, hour and weekday of the creation time."""
    cur = current(spark, data_dir, ["created"])
    return cur.select("listing_id", *[c.alias(n) for n, c in lc.date_part_columns().items()])


def address_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street-number flag and normalised street suffix."""
    cur = current(spark, data_dir, ["street_address", "display_address"])
    return cur.select("listing_id", *[c.alias(n) for n, c in lc.address_columns().items()])


def tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of each listing's amenity tags."""
    cur = current(spark, data_dir, ["features"])
    return cur.select("listing_id", lc.tag_tokens(F.col("features")).alias("tokens"))


_PRICE_INPUTS = ["manager_id", "price", "bedrooms", "bathrooms"]


def _with_price_measures(df: DataFrame) -> DataFrame:
    cols = lc.room_price_columns()
    return df.withColumns({n: cols[n] for n in ("rooms", "price_per_room", "log_price", "log_price_per_room")})


def manager_class_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manager class counts, fractions and quality from other folds."""
    rows = listings_with_folds(spark, data_dir, ["manager_id"])
    out = add_out_of_fold_stats(rows, "manager_id", "manager", [class_counts()], DEFAULT_FOLDS)
    return out.select("listing_id", "fold", *[f"manager_{c}_count" for c in "lmh"],
                      *[f"manager_{c}_frac" for c in "lmh"], "manager_quality")


def building_class_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building class counts, fractions and quality from other folds."""
    rows = listings_with_folds(spark, data_dir, ["building_id"])
    out = add_out_of_fold_stats(rows, "building_id", "bldg", [class_counts()], DEFAULT_FOLDS)
    return out.select("listing_id", *[f"bldg_{c}_count" for c in "lmh"],
                      *[f"bldg_{c}_frac" for c in "lmh"], "bldg_quality")


def manager_class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold per-class means of price, rooms and the two log prices."""
    rows = _with_price_measures(listings_with_folds(spark, data_dir, _PRICE_INPUTS))
    measures = {m: F.col(m) for m in ("price", "rooms", "log_price", "log_price_per_room")}
    out = add_out_of_fold_stats(rows, "manager_id", "manager", [class_means(measures)], DEFAULT_FOLDS)
    return out.select("listing_id", *[f"manager_{c}_avg_{m}" for m in measures for c in "lmh"])


def manager_class_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold per-class range of price and price per room."""
    rows = _with_price_measures(listings_with_folds(spark, data_dir, _PRICE_INPUTS))
    measures = {m: F.col(m) for m in ("price", "price_per_room")}
    out = add_out_of_fold_stats(rows, "manager_id", "manager", [class_ranges(measures)], DEFAULT_FOLDS)
    return out.select("listing_id", *[f"manager_{c}_range_{m}" for m in measures for c in "lmh"])


def manager_class_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold per-class sample std of log price and log price per room."""
    rows = _with_price_measures(listings_with_folds(spark, data_dir, _PRICE_INPUTS))
    measures = {"log_price": F.col("log_price"), "log_price_per_room": F.col("log_price_per_room")}
    out = add_out_of_fold_stats(rows, "manager_id", "manager", [class_stddevs(measures)], DEFAULT_FOLDS)
    return out.select("listing_id", *[f"manager_{c}_std_{m}" for m in measures for c in "lmh"])


def manager_class_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised class likelihoods of the row's log price under its manager's pool."""
    rows = _with_price_measures(listings_with_folds(spark, data_dir, _PRICE_INPUTS))
    out = add_out_of_fold_stats(rows, "manager_id", "manager",
                                [class_likelihood("log_price", F.col("log_price"))], DEFAULT_FOLDS)
    return out.select("listing_id", *[f"manager_prob_{c}_given_log_price" for c in "lmh"])


def manager_prior_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many listings the manager posted with a smaller id (train and test alike)."""
    rows = current(spark, data_dir, ["manager_id"]).select("listing_id", "manager_id")
    return add_prior_count(rows).select("listing_id", "manager_past_listing_ct")


def manager_past_quality(spark: SparkSession, data_dir: str, lookback: int = 70) -> DataFrame:
    """Mean label of the manager's last ``lookback`` earlier labelled listings in other folds."""
    rows = listings_with_folds(spark, data_dir, ["manager_id"])
    return add_trailing_label_mean(rows, DEFAULT_FOLDS, lookback).select("listing_id", "manager_past_quality")


def manager_quality_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, split, label and fold of each listing with its price per room, its manager's
    out-of-fold class fractions and quality, and the manager's prior listing count."""
    rows = listings_with_folds(spark, data_dir, _PRICE_INPUTS).withColumn(
        "price_per_room", lc.room_price_columns()["price_per_room"])
    rows = add_out_of_fold_stats(rows, "manager_id", "manager", [class_counts()], DEFAULT_FOLDS)
    rows = add_prior_count(rows)
    return rows.select("listing_id", "split", "label", "fold", "price_per_room", "manager_l_frac",
                       "manager_m_frac", "manager_h_frac", "manager_quality", "manager_past_listing_ct")


def manager_quality_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each listing: its manager's out-of-fold class fractions and quality, beside its
    price per room and the manager's prior listing count."""
    return manager_quality_block(spark, data_dir).drop("label")


GEO_CLUSTER_SIZES = (8, 30, 100)


def geo_cluster_models(spark: SparkSession, data_dir: str, sizes: tuple[int, ...] = GEO_CLUSTER_SIZES,
                       seed: int = DEFAULT_SEED, path: str | None = None) -> dict[int, PipelineModel]:
    """Fit (and save under ``path``) one location k-means per size on a seeded half of the
    labelled listings; returns the reloaded models."""
    base = path or scratch_path(spark, "geo-clusters")
    rows = current(spark, data_dir, ["latitude", "longitude"])
    return clustering.geo_cluster_models(rows, base, sizes, seed)


def geo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest location-cluster id of every current listing for k = 8, 30 and 100."""
    models = geo_cluster_models(spark, data_dir)
    rows = current(spark, data_dir, ["latitude", "longitude"]).select("listing_id", "latitude", "longitude")
    for k, model in models.items():
        rows = clustering.add_clusters(rows, model, f"geo_cluster_{k}")
    return rows.select("listing_id", *[f"geo_cluster_{k}" for k in models])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names). Written
# the naive way -- self-joins over explicit pools -- so they check the Spark plans
# above rather than mirror them.
# ---------------------------------------------------------------------------

_FOLD = "(('0x' || substr(md5('2017:' || CAST(listing_id AS VARCHAR)), 1, 8))::BIGINT % 5)"

_MEASURES_CTE = CURRENT_LISTINGS_CTE + f""",
folded AS (
  SELECT *, CASE WHEN label IS NULL THEN -1 ELSE {_FOLD} END AS fold,
         bedrooms + bathrooms AS rooms,
         CASE WHEN bedrooms + bathrooms = 0 AND price > 0 THEN 1000000.0
              WHEN bedrooms + bathrooms = 0 THEN NULL ELSE price / (bedrooms + bathrooms) END AS price_per_room
  FROM cur
),
m AS (
  SELECT *, CASE WHEN price > -1 THEN ln(price + 1) END AS log_price,
         CASE WHEN price_per_room > -1 THEN ln(price_per_room + 1) END AS log_price_per_room
  FROM folded
)"""

FOLD_ASSIGNMENT_SQL = "WITH " + _MEASURES_CTE + "\nSELECT listing_id, split, fold FROM m"

SAMPLE_LISTINGS_SQL = "WITH " + CURRENT_LISTINGS_CTE + """
SELECT listing_id, split FROM cur
WHERE ('0x' || substr(md5('2017:' || CAST(listing_id AS VARCHAR)), 1, 8))::BIGINT < 2147483648"""

LATITUDE_RANGE_FILTER_SQL = "WITH " + CURRENT_LISTINGS_CTE + """
SELECT listing_id, latitude, longitude FROM cur WHERE latitude BETWEEN 40.55 AND 40.95"""

ROOM_PRICE_RATIOS_SQL = "WITH " + _MEASURES_CTE + """
SELECT listing_id, rooms, bedrooms - bathrooms AS beds_minus_baths, price_per_room,
  CASE WHEN bedrooms = 0 AND price > 0 THEN 1000000.0 WHEN bedrooms = 0 THEN NULL ELSE price / bedrooms END AS price_per_bed,
  CASE WHEN bathrooms = 0 AND price > 0 THEN 1000000.0 WHEN bathrooms = 0 THEN NULL ELSE price / bathrooms END AS price_per_bath,
  CASE WHEN rooms = 0 AND bedrooms > 0 THEN 1000000.0 WHEN rooms = 0 THEN NULL ELSE bedrooms / rooms END AS bed_ratio,
  price - 100 * floor(price / 100) AS price_mod_100, log_price, log_price_per_room
FROM m"""

LISTING_LIST_FEATURES_SQL = "WITH " + CURRENT_LISTINGS_CTE + """
SELECT listing_id, len(photos) AS num_photos, len(features) AS num_features,
  CASE WHEN len(list_filter(features, lambda t: length(t) >= 27)) > 0 THEN 1 ELSE 0 END AS has_long_feature,
  CASE WHEN len(list_filter(features, lambda t: length(t) >= 5 AND t = upper(t))) > 0 THEN 1 ELSE 0 END AS has_all_caps_feature,
  len(string_split(coalesce(description, ''), ' ')) AS num_description_words
FROM cur"""

CREATED_DATE_PARTS_SQL = "WITH " + CURRENT_LISTINGS_CTE + """
SELECT listing_id, year(created) AS created_year, month(created) AS created_month,
  day(created) AS created_day, hour(created) AS created_hour, isodow(created) - 1 AS created_dow
FROM cur"""

ADDRESS_FEATURES_SQL = "WITH " + CURRENT_LISTINGS_CTE + """,
w AS (
  SELECT listing_id, street_address,
    trim(lower(coalesce(list_last(list_filter(regexp_split_to_array(coalesce(display_address, ''), '\\s+'),
                                              lambda x: x <> '')), '')), '.,') AS word
  FROM cur
),
s AS (
  SELECT listing_id, street_address,
    CASE word WHEN 'street' THEN 'st' WHEN 'avenue' THEN 'ave' WHEN 'place' THEN 'pl'
      WHEN 'boulevard' THEN 'blvd' WHEN 'lane' THEN 'ln' WHEN 'road' THEN 'rd' WHEN 'parkway' THEN 'pkwy'
      WHEN 'court' THEN 'ct' WHEN 'plaza' THEN 'plz' WHEN 'terrace' THEN 'ter' WHEN 'center' THEN 'ctr'
      WHEN 'square' THEN 'sq' ELSE word END AS suffix
  FROM w
)
SELECT listing_id,
  CASE WHEN regexp_matches(coalesce(street_address, ''), '^\\s*[0-9]') THEN 1 ELSE 0 END AS has_st_num,
  suffix AS disp_addr_suffix,
  CASE WHEN suffix IN ('st','ave','pl','blvd','ln','rd','pkwy','ct','plz','ter','ctr','sq') THEN 1 ELSE 0 END AS valid_addr_suffix
FROM s"""

TAG_TOKENS_SQL = "WITH " + CURRENT_LISTINGS_CTE + """
SELECT listing_id,
  regexp_extract_all(lower(array_to_string(
      list_transform(features, lambda t: regexp_replace(trim(coalesce(t, ''), ' '), '\\s+', '_', 'g')), ' ')),
    '[\\p{L}\\p{Nd}_]{2,}') AS tokens
FROM cur"""


def _class_stats_sql(entity: str, prefix: str, with_fold: bool) -> str:
    fold_col = "a.fold, " if with_fold else ""
    return "WITH " + _MEASURES_CTE + f""",
pool AS (
  SELECT a.listing_id, {fold_col}
    sum(CASE WHEN b.label = 0 THEN 1 END) AS l, sum(CASE WHEN b.label = 1 THEN 1 END) AS md,
    sum(CASE WHEN b.label = 2 THEN 1 END) AS h, count(b.listing_id) AS n
  FROM m a LEFT JOIN m b
    ON a.{entity} = b.{entity} AND b.label IS NOT NULL AND b.fold <> a.fold
  GROUP BY ALL
)
SELECT listing_id, {fold_col.replace('a.', '')}
  l AS {prefix}_l_count, md AS {prefix}_m_count, h AS {prefix}_h_count,
  l / n AS {prefix}_l_frac, md / n AS {prefix}_m_frac, h / n AS {prefix}_h_frac,
  2 * (h / n) + md / n AS {prefix}_quality
FROM pool"""


MANAGER_CLASS_STATS_SQL = _class_stats_sql("manager_id", "manager", True)
BUILDING_CLASS_STATS_SQL = _class_stats_sql("building_id", "bldg", False)

_POOL_JOIN = """FROM m a LEFT JOIN m b
    ON a.manager_id = b.manager_id AND b.label IS NOT NULL AND b.fold <> a.fold
  GROUP BY a.listing_id"""

MANAGER_CLASS_MEANS_SQL = "WITH " + _MEASURES_CTE + "\nSELECT a.listing_id, " + ",\n".join(
    f"avg(CASE WHEN b.label = {code} THEN b.{meas} END) AS manager_{c}_avg_{meas}"
    for meas in ("price", "rooms", "log_price", "log_price_per_room")
    for c, code in (("l", 0), ("m", 1), ("h", 2))) + "\n" + _POOL_JOIN

MANAGER_CLASS_RANGES_SQL = "WITH " + _MEASURES_CTE + "\nSELECT a.listing_id, " + ",\n".join(
    f"max(CASE WHEN b.label = {code} THEN b.{meas} END) - min(CASE WHEN b.label = {code} THEN b.{meas} END)"
    f" AS manager_{c}_range_{meas}"
    for meas in ("price", "price_per_room")
    for c, code in (("l", 0), ("m", 1), ("h", 2))) + "\n" + _POOL_JOIN

MANAGER_CLASS_STDDEV_SQL = "WITH " + _MEASURES_CTE + "\nSELECT a.listing_id, " + ",\n".join(
    f"stddev_samp(CASE WHEN b.label = {code} THEN b.{meas} END) AS manager_{c}_std_{meas}"
    for meas in ("log_price", "log_price_per_room")
    for c, code in (("l", 0), ("m", 1), ("h", 2))) + "\n" + _POOL_JOIN

MANAGER_CLASS_LIKELIHOOD_SQL = "WITH " + _MEASURES_CTE + """,
s AS (
  SELECT a.listing_id, any_value(a.log_price) AS x,
    avg(CASE WHEN b.label = 0 THEN b.log_price END) AS ml, stddev_samp(CASE WHEN b.label = 0 THEN b.log_price END) AS sl,
    count(CASE WHEN b.label = 0 THEN b.log_price END) AS nl,
    avg(CASE WHEN b.label = 1 THEN b.log_price END) AS mm, stddev_samp(CASE WHEN b.label = 1 THEN b.log_price END) AS sm,
    count(CASE WHEN b.label = 1 THEN b.log_price END) AS nm,
    avg(CASE WHEN b.label = 2 THEN b.log_price END) AS mh, stddev_samp(CASE WHEN b.label = 2 THEN b.log_price END) AS sh,
    count(CASE WHEN b.label = 2 THEN b.log_price END) AS nh
  """ + _POOL_JOIN + """
),
d AS (
  SELECT listing_id, x, nl, nm, nh,
    CASE WHEN x - sl > 0 THEN exp(-pow(ln(x - sl), 2) / (2 * ml * ml)) / (ml * (x - sl) * sqrt(2 * pi())) ELSE 0 END AS dl,
    CASE WHEN x - sm > 0 THEN exp(-pow(ln(x - sm), 2) / (2 * mm * mm)) / (mm * (x - sm) * sqrt(2 * pi())) ELSE 0 END AS dm,
    CASE WHEN x - sh > 0 THEN exp(-pow(ln(x - sh), 2) / (2 * mh * mh)) / (mh * (x - sh) * sqrt(2 * pi())) ELSE 0 END AS dh
  FROM s
)
SELECT listing_id,
  CASE WHEN ok THEN dl / (dl + dm + dh) END AS manager_prob_l_given_log_price,
  CASE WHEN ok THEN dm / (dl + dm + dh) END AS manager_prob_m_given_log_price,
  CASE WHEN ok THEN dh / (dl + dm + dh) END AS manager_prob_h_given_log_price
FROM (SELECT *, (nl >= 2 AND nm >= 2 AND nh >= 2 AND x IS NOT NULL AND dl + dm + dh > 0) AS ok FROM d)"""

MANAGER_PRIOR_COUNT_SQL = "WITH " + CURRENT_LISTINGS_CTE + """
SELECT a.listing_id, count(b.listing_id) AS manager_past_listing_ct
FROM cur a LEFT JOIN cur b ON a.manager_id = b.manager_id AND b.listing_id < a.listing_id
GROUP BY a.listing_id"""

MANAGER_PAST_QUALITY_SQL = "WITH " + _MEASURES_CTE + """,
cands AS (
  SELECT a.listing_id, b.label,
    row_number() OVER (PARTITION BY a.listing_id ORDER BY b.listing_id DESC) AS k
  FROM m a JOIN m b
    ON a.manager_id = b.manager_id AND b.label IS NOT NULL AND b.fold <> a.fold AND b.listing_id < a.listing_id
)
SELECT m.listing_id, avg(c.label) AS manager_past_quality
FROM m LEFT JOIN cands c ON c.listing_id = m.listing_id AND c.k <= 70
GROUP BY m.listing_id"""

MANAGER_QUALITY_BLOCK_CTE = "WITH " + _MEASURES_CTE + """,
pool AS (
  SELECT a.listing_id,
    sum(CASE WHEN b.label = 0 THEN 1 END) AS l, sum(CASE WHEN b.label = 1 THEN 1 END) AS md,
    sum(CASE WHEN b.label = 2 THEN 1 END) AS h, count(b.listing_id) AS n
  FROM m a LEFT JOIN m b ON a.manager_id = b.manager_id AND b.label IS NOT NULL AND b.fold <> a.fold
  GROUP BY a.listing_id
),
prior AS (
  SELECT a.listing_id, count(b.listing_id) AS ct
  FROM m a LEFT JOIN m b ON a.manager_id = b.manager_id AND b.listing_id < a.listing_id
  GROUP BY a.listing_id
),
block AS (
  SELECT m.listing_id, m.split, m.label, m.fold, m.price_per_room,
    pool.l / pool.n AS manager_l_frac, pool.md / pool.n AS manager_m_frac, pool.h / pool.n AS manager_h_frac,
    2 * (pool.h / pool.n) + pool.md / pool.n AS manager_quality, prior.ct AS manager_past_listing_ct
  FROM m JOIN pool USING (listing_id) JOIN prior USING (listing_id)
)"""

MANAGER_QUALITY_ENTRY_SQL = MANAGER_QUALITY_BLOCK_CTE + """
SELECT listing_id, split, fold, price_per_room, manager_l_frac, manager_m_frac, manager_h_frac,
  manager_quality, manager_past_listing_ct
FROM block"""


# ---------------------------------------------------------------------------
# Encoders and enrichment joins
# ---------------------------------------------------------------------------

CATEGORY_COLUMNS = ["manager_id", "building_id", "display_address", "street_address"]
RANK_GAUSS_COLUMNS = ["price", "bedrooms", "bathrooms", "latitude", "longitude"]

# Ten amenity tokens counted by the fixed tag list, in output order.
FIXED_TAGS = ["no_fee", "furnished", "laundry_in_building", "laundry_in_unit", "hardwood_floors",
              "dogs_allowed", "exclusive", "simplex", "doorman", "reduced_fee"]


def rare_category_codes(spark: SparkSession, data_dir: str, min_obs: int = 10) -> DataFrame:
    """Frequency codes of the four category columns; values under ``min_obs`` share code 0."""
    cur = current(spark, data_dir, CATEGORY_COLUMNS)
    out = encoders.encode_rare_codes(cur, "listing_id", CATEGORY_COLUMNS, min_obs)
    return out.select("listing_id", *[F.col(f"{c}_code").cast("int") for c in CATEGORY_COLUMNS])


def sorted_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes 0..n-1 of manager and building ids in sorted value order."""
    cur = current(spark, data_dir, ["manager_id", "building_id"])
    out = encoders.encode_sorted_codes(cur, "listing_id", {"manager_id": "manager_code",
                                                           "building_id": "building_code"})
    return out.select("listing_id", "manager_code", "building_code")


def one_hot_rare(spark: SparkSession, data_dir: str, min_obs: int = 10) -> DataFrame:
    """Long one-hot rows of frequent category values."""
    cur = current(spark, data_dir, CATEGORY_COLUMNS)
    return encoders.one_hot_rare(cur, "listing_id", CATEGORY_COLUMNS, min_obs)


def rank_gauss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns mapped to a normal shape through their empirical distribution."""
    cur = current(spark, data_dir, RANK_GAUSS_COLUMNS)
    out = encoders.rank_gauss(cur, "listing_id", RANK_GAUSS_COLUMNS)
    return out.select("listing_id", *[f"{c}_rg" for c in RANK_GAUSS_COLUMNS])


def category_counts(spark: SparkSession, data_dir: str, cap: int = 10) -> DataFrame:
    """Capped frequency of each category value over all current listings."""
    cur = current(spark, data_dir, CATEGORY_COLUMNS)
    out = encoders.count_encode(cur, "listing_id", CATEGORY_COLUMNS, cap)
    return out.select("listing_id", *[f"{c}_ct" for c in CATEGORY_COLUMNS])


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current(spark, data_dir, ["features"])
    return cur.select("listing_id", "split", lc.tag_tokens(F.col("features")).alias("tokens"))


def tag_vocabulary_counts(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """Counts of the ``n`` most frequent train-row tokens per listing (long form)."""
    tok = _tokens(spark, data_dir)
    vocab = encoders.top_tokens(tok.filter(F.col("split") == "train"), "tokens", n)
    return encoders.token_counts(tok, "listing_id", "tokens", vocab)


def fixed_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of ten chosen amenity tokens per listing."""
    tok = _tokens(spark, data_dir)
    cols = encoders.fixed_token_columns(F.col("tokens"), FIXED_TAGS)
    return tok.select("listing_id", *[c.alias(n) for n, c in cols.items()])


def shared_photo_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag listings with a photo link that appears more than once among current listings."""
    cur = current(spark, data_dir, ["photos"])
    return joins.add_shared_photo_flag(cur).select("listing_id", "has_dupe_photo")


def image_timestamp_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's photo-folder time (smallest when several), null when absent."""
    cur = current(spark, data_dir, [])
    times = read_image_times(spark, table_path(data_dir, "image_times")).distinct()
    out = joins.add_side_value(cur, times, "listing_id", "time_stamp", "image_timestamp")
    return out.select("listing_id", "image_timestamp")


def _code_sql(col: str, min_obs: int = 10) -> str:
    return f"""(SELECT v.c FROM (SELECT {col} AS val,
      row_number() OVER (ORDER BY count(*) DESC, {col}) AS c
      FROM cur WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) >= {min_obs}) v WHERE v.val = x.{col})"""


RARE_CATEGORY_CODES_SQL = "WITH " + CURRENT_LISTINGS_CTE + "\nSELECT listing_id, " + ", ".join(
    f"CAST(coalesce({_code_sql(c)}, 0) AS INTEGER) AS {c}_code" for c in CATEGORY_COLUMNS) + "\nFROM cur x"

SORTED_CATEGORY_CODES_SQL = "WITH " + CURRENT_LISTINGS_CTE + """,
mv AS (SELECT manager_id AS v, CAST(row_number() OVER (ORDER BY manager_id) - 1 AS INTEGER) AS code
       FROM (SELECT DISTINCT manager_id FROM cur WHERE manager_id IS NOT NULL)),
bv AS (SELECT building_id AS v, CAST(row_number() OVER (ORDER BY building_id) - 1 AS INTEGER) AS code
       FROM (SELECT DISTINCT building_id FROM cur WHERE building_id IS NOT NULL))
SELECT listing_id, mv.code AS manager_code, bv.code AS building_code
FROM cur LEFT JOIN mv ON cur.manager_id = mv.v LEFT JOIN bv ON cur.building_id = bv.v"""

ONE_HOT_RARE_SQL = "WITH " + CURRENT_LISTINGS_CTE + ",\nlong AS (" + "\n  UNION ALL ".join(
    f"SELECT listing_id, '{c}' AS col, {c} AS val FROM cur" for c in CATEGORY_COLUMNS) + """),
voc AS (SELECT col, val, CAST(row_number() OVER (PARTITION BY col ORDER BY count(*) DESC, val) - 1 AS INTEGER) AS slot
        FROM long WHERE val IS NOT NULL GROUP BY col, val HAVING count(*) >= 10)
SELECT listing_id, long.col AS "column", slot, 1.0 AS "value" FROM long JOIN voc USING (col, val)"""

CATEGORY_COUNTS_SQL = "WITH " + CURRENT_LISTINGS_CTE + "\nSELECT listing_id, " + ", ".join(
    f"CASE WHEN x.{c} IS NULL THEN NULL ELSE least((SELECT count(*) FROM cur y WHERE y.{c} = x.{c}), 10) END"
    f" AS {c}_ct" for c in CATEGORY_COLUMNS) + "\nFROM cur x"

RANK_GAUSS_SQL = "WITH " + CURRENT_LISTINGS_CTE + ",\necdf AS (SELECT listing_id, " + ", ".join(
    f"CASE WHEN x.{c} IS NULL THEN NULL ELSE 0.998 * (SELECT count(*) FROM cur y WHERE y.{c} <= x.{c}) / "
    f"(SELECT count({c}) FROM cur) + 0.001 END AS p_{c}" for c in RANK_GAUSS_COLUMNS) + " FROM cur x)\n" + \
    "SELECT listing_id, " + ", ".join(
        f"{inverse_normal_cdf_sql(f'p_{c}')} AS {c}_rg" for c in RANK_GAUSS_COLUMNS) + "\nFROM ecdf"

_TOKENS_CTE = CURRENT_LISTINGS_CTE + """,
tok AS (
  SELECT listing_id, split, regexp_extract_all(lower(array_to_string(
      list_transform(features, lambda t: regexp_replace(trim(coalesce(t, ''), ' '), '\\s+', '_', 'g')), ' ')),
    '[\\p{L}\\p{Nd}_]{2,}') AS tokens
  FROM cur
),
occ AS (SELECT listing_id, split, unnest(tokens) AS token FROM tok)"""

TAG_VOCABULARY_COUNTS_SQL = "WITH " + _TOKENS_CTE + """,
voc AS (SELECT token FROM occ WHERE split = 'train' GROUP BY token ORDER BY count(*) DESC, token LIMIT 200)
SELECT listing_id, 'tag_' || token AS name, count(*) AS count
FROM occ WHERE token IN (SELECT token FROM voc) GROUP BY listing_id, token"""

FIXED_TAG_COUNTS_SQL = "WITH " + _TOKENS_CTE + "\nSELECT listing_id, " + ", ".join(
    f"CAST(len(list_filter(tokens, lambda t: t = '{t}')) AS INTEGER) AS tag_{t}" for t in FIXED_TAGS) + "\nFROM tok"

SHARED_PHOTO_FLAG_SQL = "WITH " + CURRENT_LISTINGS_CTE + """,
ph AS (SELECT listing_id, unnest(photos) AS photo FROM cur),
dup AS (SELECT photo FROM ph GROUP BY photo HAVING count(*) > 1)
SELECT listing_id, CASE WHEN listing_id IN (SELECT listing_id FROM ph WHERE photo IN (SELECT photo FROM dup))
  THEN 1 ELSE 0 END AS has_dupe_photo
FROM cur"""

IMAGE_TIMESTAMP_JOIN_SQL = "WITH " + CURRENT_LISTINGS_CTE + """
SELECT listing_id, (SELECT min(time_stamp) FROM image_times t WHERE t.listing_id = cur.listing_id) AS image_timestamp
FROM cur"""


STREAM_COLUMNS = ["listing_id", "split", "label", "price", "manager_id", "building_id"]


def current_listings_stream(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Run the listings upsert stream over the feed until it is drained, then read the
    current listings it maintains (columns that change between versions)."""
    from stackframe.streaming.listings_stream import read_current_table, start_current_listings

    table_dir = table_dir or scratch_path(spark, "current-listings")
    start_current_listings(spark, table_path(data_dir, "listings"), table_dir).awaitTermination()
    return read_current_table(spark, table_dir).select(*STREAM_COLUMNS)


CURRENT_LISTINGS_STREAM_SQL = "WITH " + CURRENT_LISTINGS_CTE + "\nSELECT " + ", ".join(STREAM_COLUMNS) + " FROM cur"
