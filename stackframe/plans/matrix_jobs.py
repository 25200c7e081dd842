"""Feature-matrix jobs: export a block as sparse label-first text with its feature map, read it
back, merge two blocks, and assemble columns and tag counts into one named vector.

Each query takes ``(spark, data_dir)``; the ``write_*`` functions also take an output folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackframe.functions import listing_columns as lc
from stackframe.operators import assemble, encoders, joins
from stackframe.plans import listing_jobs
from stackframe.session import scratch_path
from stackframe.sources import exports
from stackframe.sources.listings import CURRENT_LISTINGS_CTE

log = logging.getLogger(__name__)

# Feature columns of the manager-quality block, in feature-map order.
MANAGER_QUALITY_FEATURES = ["price_per_room", "manager_l_frac", "manager_m_frac", "manager_h_frac",
                            "manager_quality", "manager_past_listing_ct"]


def _label_or_zero() -> F.Column:
    return F.coalesce(F.col("label"), F.lit(0)).cast("int")


def export_lines(block: DataFrame, features: list[str], key: str = "listing_id") -> DataFrame:
    """``(key, split, line)``: one sparse text line per row of a block with a label column."""
    line = exports.sparse_line(_label_or_zero(), [F.col(c) for c in features], F.col(key))
    return block.select(key, "split", line.alias("line"))


def write_feature_matrix(spark: SparkSession, block: DataFrame, features: list[str], out_dir: str,
                         key: str = "listing_id") -> None:
    """Write ``train`` and ``test`` sparse text, the tab-separated ``feature_map`` and the
    ``ids_labels`` CSV (with header) of a block under ``out_dir``."""
    lines = export_lines(block, features, key)
    for split in ("train", "test"):
        exports.write_sparse_text(lines.filter(F.col("split") == split), f"{out_dir}/{split}")
    exports.write_feature_map(exports.feature_map(spark, features), f"{out_dir}/feature_map")
    exports.write_csv(block.select(key, _label_or_zero().alias("label")), f"{out_dir}/ids_labels")


def feature_matrix_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse label-first lines of the manager-quality block, one per current listing."""
    block = listing_jobs.manager_quality_block(spark, data_dir)
    return export_lines(block, MANAGER_QUALITY_FEATURES).select("listing_id", "line")


def read_feature_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the manager-quality block, then read the train and test text and the feature
    map back into named columns."""
    out_dir = out_dir or scratch_path(spark, "feature-matrix")
    block = listing_jobs.manager_quality_block(spark, data_dir)
    write_feature_matrix(spark, block, MANAGER_QUALITY_FEATURES, out_dir)
    return exports.read_sparse_matrix(spark, f"{out_dir}/{{train,test}}", f"{out_dir}/feature_map")


def _ratio_block(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    cur = listing_jobs.current(spark, data_dir, ["price", "bedrooms", "bathrooms"])
    cols = lc.room_price_columns()
    return cur.select("listing_id", "label", *[c.alias(n) for n, c in cols.items()]), list(cols)


def _list_block(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    cur = listing_jobs.current(spark, data_dir, ["photos", "features", "description"])
    cols = lc.list_feature_columns()
    return cur.select("listing_id", *[c.alias(n) for n, c in cols.items()]), list(cols)


def merge_blocks(first: DataFrame, first_names: list[str], second: DataFrame, second_names: list[str],
                 key: str = "listing_id") -> tuple[DataFrame, list[str], DataFrame]:
    """Two blocks side by side on ``key``: the first block's label, then its features,
    then the second's. Returns the merged block, its feature names, and the keys found in
    only one block (reported, not merged)."""
    names = assemble.merged_names(first_names, second_names)
    merged = joins.merge_blocks(first.select(key, "label", *first_names), second.select(key, *second_names), key)
    unmatched = joins.unmatched_keys(first, second, key)
    return merged.select(key, _label_or_zero().alias("label"), *names), names, unmatched


def merge_feature_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room and price ratios merged with the photo and tag list features."""
    a, a_names = _ratio_block(spark, data_dir)
    b, b_names = _list_block(spark, data_dir)
    merged, _, _ = merge_blocks(a, a_names, b, b_names)
    return merged


def write_merged_blocks(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    """Write the merged block (Parquet) and its merged feature map; return (and log) the
    number of listings missing from either block."""
    a, a_names = _ratio_block(spark, data_dir)
    b, b_names = _list_block(spark, data_dir)
    merged, names, unmatched = merge_blocks(a, a_names, b, b_names)
    merged.write.mode("overwrite").parquet(f"{out_dir}/block")
    exports.write_feature_map(exports.feature_map(spark, names), f"{out_dir}/feature_map")
    missing = unmatched.count()
    log.info("listings present in only one block: %d", missing)
    return missing


def assemble_feature_vector(spark: SparkSession, data_dir: str, n_tags: int = 200) -> DataFrame:
    """Ratio columns then tag counts (vocabulary in name order) as one named vector per
    listing, shown as its non-zero slots."""
    cur = listing_jobs.current(spark, data_dir, ["price", "bedrooms", "bathrooms", "features"])
    ratios = lc.room_price_columns()
    rows = cur.select("listing_id", "split", *[c.alias(n) for n, c in ratios.items()],
                      lc.tag_tokens(F.col("features")).alias("tokens"))
    vocab = sorted(encoders.top_tokens(rows.filter(F.col("split") == "train"), "tokens", n_tags))
    assembled, names = assemble.assemble_vector(rows, list(ratios), "tokens", vocab)
    return assemble.vector_entries(assembled, "listing_id", "feature_vector", names)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_RATIOS = """bedrooms + bathrooms AS rooms, bedrooms - bathrooms AS beds_minus_baths,
  CASE WHEN bedrooms + bathrooms = 0 AND price > 0 THEN 1000000.0 WHEN bedrooms + bathrooms = 0 THEN NULL
       ELSE price / (bedrooms + bathrooms) END AS price_per_room,
  CASE WHEN bedrooms = 0 AND price > 0 THEN 1000000.0 WHEN bedrooms = 0 THEN NULL ELSE price / bedrooms END AS price_per_bed,
  CASE WHEN bathrooms = 0 AND price > 0 THEN 1000000.0 WHEN bathrooms = 0 THEN NULL ELSE price / bathrooms END AS price_per_bath,
  CASE WHEN bedrooms + bathrooms = 0 AND bedrooms > 0 THEN 1000000.0 WHEN bedrooms + bathrooms = 0 THEN NULL
       ELSE bedrooms / (bedrooms + bathrooms) END AS bed_ratio,
  price - 100 * floor(price / 100) AS price_mod_100"""

MERGE_FEATURE_BLOCKS_SQL = "WITH " + CURRENT_LISTINGS_CTE + f""",
a AS (SELECT cur.*, {_RATIOS} FROM cur),
b AS (SELECT *, CASE WHEN price > -1 THEN ln(price + 1) END AS log_price,
        CASE WHEN price_per_room > -1 THEN ln(price_per_room + 1) END AS log_price_per_room FROM a)
SELECT listing_id, coalesce(label, 0)::INTEGER AS label, rooms, beds_minus_baths, price_per_room, price_per_bed,
  price_per_bath, bed_ratio, price_mod_100, log_price, log_price_per_room,
  len(photos)::INTEGER AS num_photos, len(features)::INTEGER AS num_features,
  CASE WHEN len(list_filter(features, lambda t: length(t) >= 27)) > 0 THEN 1 ELSE 0 END AS has_long_feature,
  CASE WHEN len(list_filter(features, lambda t: length(t) >= 5 AND t = upper(t))) > 0 THEN 1 ELSE 0 END
    AS has_all_caps_feature,
  len(string_split(coalesce(description, ''), ' '))::INTEGER AS num_description_words
FROM b"""

ASSEMBLE_FEATURE_VECTOR_SQL = "WITH " + CURRENT_LISTINGS_CTE + f""",
a AS (SELECT listing_id, features, {_RATIOS}, CASE WHEN price > -1 THEN ln(price + 1) END AS log_price FROM cur),
r AS (SELECT *, CASE WHEN price_per_room > -1 THEN ln(price_per_room + 1) END AS log_price_per_room FROM a),
tok AS (
  SELECT listing_id, split, regexp_extract_all(lower(array_to_string(
      list_transform(features, lambda t: regexp_replace(trim(coalesce(t, ''), ' '), '\\s+', '_', 'g')), ' ')),
    '[\\p{{L}}\\p{{Nd}}_]{{2,}}') AS tokens
  FROM cur
),
occ AS (SELECT listing_id, split, unnest(tokens) AS token FROM tok),
voc AS (SELECT token, CAST(row_number() OVER (ORDER BY token) - 1 AS INTEGER) AS k FROM
         (SELECT token FROM occ WHERE split = 'train' GROUP BY token ORDER BY count(*) DESC, token LIMIT 200)),
cols AS (
  SELECT listing_id, 0 AS ix, 'rooms' AS name, rooms AS value FROM r
  UNION ALL SELECT listing_id, 1, 'beds_minus_baths', beds_minus_baths FROM r
  UNION ALL SELECT listing_id, 2, 'price_per_room', price_per_room FROM r
  UNION ALL SELECT listing_id, 3, 'price_per_bed', price_per_bed FROM r
  UNION ALL SELECT listing_id, 4, 'price_per_bath', price_per_bath FROM r
  UNION ALL SELECT listing_id, 5, 'bed_ratio', bed_ratio FROM r
  UNION ALL SELECT listing_id, 6, 'price_mod_100', price_mod_100 FROM r
  UNION ALL SELECT listing_id, 7, 'log_price', log_price FROM r
  UNION ALL SELECT listing_id, 8, 'log_price_per_room', log_price_per_room FROM r
  UNION ALL
  SELECT listing_id, 9 + voc.k, 'tag_' || occ.token, count(*)::DOUBLE FROM occ JOIN voc USING (token)
  GROUP BY listing_id, voc.k, occ.token
)
SELECT listing_id, ix::INTEGER AS ix, name, value FROM cols WHERE value IS NOT NULL AND value <> 0"""

READ_FEATURE_MATRIX_SQL = listing_jobs.MANAGER_QUALITY_BLOCK_CTE + """
SELECT listing_id, coalesce(label, 0)::INTEGER AS label, """ + ", ".join(
    f"coalesce({c}, 0)::DOUBLE AS {c}" for c in MANAGER_QUALITY_FEATURES) + "\nFROM block"
