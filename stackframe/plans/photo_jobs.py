"""Photo jobs: scan filtering, pixel measures, display order, rollups and colour clusters.

Each takes ``(spark, data_dir)`` where ``data_dir`` holds ``photo_scan``,
``photo_measures``, ``photo_order`` and ``listings`` as Parquet tables.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackframe.operators import clustering, encoders, joins, photos, pixels
from stackframe.plans.listing_jobs import current
from stackframe.session import cut_lineage, scratch_path, table_path
from stackframe.sources import images, shards
from stackframe.sources.listings import CURRENT_LISTINGS_CTE
from stackframe.sources.side_tables import photo_display_order as explode_order
from stackframe.sources.side_tables import read_photo_order

log = logging.getLogger(__name__)


def _scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return images.read_photo_scan(spark, table_path(data_dir, "photo_scan"))


def _measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(photos.PHOTO_MEASURES_SCHEMA).parquet(table_path(data_dir, "photo_measures"))


def _order(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_order(read_photo_order(spark, table_path(data_dir, "photo_order")))


def scan_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable photos of the raw scan, keyed by listing (unusable files counted by reason)."""
    scan = _scan(spark, data_dir)
    return images.usable_photos(scan, keep_pixels=False)


def skipped_scan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable scan files per reason: name, folder, decode, size, channels."""
    return images.skipped_counts(_scan(spark, data_dir))


def photo_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aspect ratio, orientation and file size of each usable photo."""
    usable = images.usable_photos(_scan(spark, data_dir), keep_pixels=False)
    return usable.withColumns(pixels.geometry_columns()).select(
        "listing_id", "file_name", "hw_ratio", "portrait", "filesize")


def extract_photo_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """All measures of every usable photo of the scan, one row per photo."""
    return pixels.photo_measures(images.usable_photos(_scan(spark, data_dir)))


def photo_mean_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean colour of each usable photo as Y, I, Q."""
    return extract_photo_measures(spark, data_dir).select("listing_id", "file_name", "img_y", "img_i", "img_q")


def photo_histogram_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of channel values in the four fullest of 50 bins, per usable photo."""
    return extract_photo_measures(spark, data_dir).select("listing_id", "file_name", "histogram_skew")


def photo_sharpness(spark: SparkSession, data_dir: str) -> DataFrame:
    """90th percentile of the absolute Laplacian of a grey corner crop, per usable photo."""
    return extract_photo_measures(spark, data_dir).select("listing_id", "file_name", "sharpness_90pct")


def write_photo_measures(spark: SparkSession, data_dir: str, out_path: str) -> dict:
    """Measure the scan into ``out_path`` (Parquet); log and return skipped-file counts."""
    extract_photo_measures(spark, data_dir).write.mode("overwrite").parquet(out_path)
    skipped = {r["reason"]: r["count"] for r in skipped_scan_files(spark, data_dir).collect()}
    log.info("photo measures written to %s; skipped files: %s", out_path, skipped)
    return skipped


def _new_measure_rows(measured: DataFrame) -> DataFrame:
    return measured.select(
        "listing_id", F.col("file_name").alias("filepath"), F.lit(0).alias("num_exif_tags"), "hw_ratio",
        "portrait", "img_y", "img_i", "img_q", "filesize", "histogram_skew", F.lit("").alias("ocr_words"),
        F.lit(0.0).alias("is_floorplan"), "sharpness_90pct")


def _maybe_among(photos: DataFrame, keys: DataFrame) -> DataFrame:
    """Photos of the listings in ``keys``, and by chance a few others.

    The ids are hashed into one bit each, so the broadcast table takes 16 MB at most and the pixels stay where they are.
    """
    bit = F.pmod(F.xxhash64("listing_id"), F.lit(1 << 27)) + 1
    bits = keys.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("_bits"))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("bigint")
    return photos.join(F.broadcast(bits), F.bitmap_bucket_number(bit) == F.col("_bucket")).filter(
        F.getbit(byte, place % 8) == 1).drop("_bucket", "_bits")


def new_measures(stored: DataFrame, scan: DataFrame) -> DataFrame:
    """Measures of the scan's usable photos of listings without a stored row.

    The scan is read twice: first only its names, to find those listings, then their pixels. No shuffle carries pixels.
    """
    missing = images.usable_photos(scan, keep_pixels=False).select("listing_id").distinct().join(
        stored.select("listing_id"), "listing_id", "left_anti")
    measured = pixels.photo_measures(_maybe_among(images.usable_photos(scan), missing))
    return _new_measure_rows(measured.join(missing, "listing_id", "left_semi"))


def incremental_measures(stored: DataFrame, scan: DataFrame) -> DataFrame:
    """Distinct stored rows (source 'stored') plus measures of scan photos whose listing
    has no stored row (source 'new'). Listings already stored are never re-measured."""
    old = stored.dropDuplicates().withColumn("source", F.lit("stored"))
    return old.unionByName(new_measures(stored, scan).withColumn("source", F.lit("new")), allowMissingColumns=True)


def photo_aggregates(measures: DataFrame, display_order: DataFrame) -> DataFrame:
    """All rollups per listing of measures with their ``source``, for listings with at least one photo in the display order."""
    ordered = cut_lineage(photos.ordered_photos(measures, display_order))
    counts = ordered.groupBy("listing_id").agg(F.max("source").alias("source"), F.count("*").alias("num_photos"))
    return counts.join(photos.photo_rollup(ordered), "listing_id").join(photos.first_photos_rollup(ordered), "listing_id")


def refresh_photo_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Photo aggregates per listing after a new scan: stored measures stay, new listings are measured, unusable files are counted."""
    new = new_measures(_measures(spark, data_dir), _scan(spark, data_dir)).withColumn("measured_at", F.localtimestamp().cast("timestamp_ntz"))
    path = scratch_path(spark, "photo-refresh")
    new.write.parquet(f"{path}/new_measures")
    skipped = {r["reason"]: r["count"] for r in skipped_scan_files(spark, data_dir).collect()}
    log.info("new photo measures in %s; skipped files: %s", path, skipped)
    both = _measures(spark, data_dir).withColumn("source", F.lit("stored")).unionByName(
        spark.read.parquet(f"{path}/new_measures").withColumn("source", F.lit("new")))
    photo_aggregates(both, _order(spark, data_dir)).write.parquet(f"{path}/aggregates")
    return spark.read.parquet(f"{path}/aggregates").select("listing_id", "source", "num_photos", "avg_hw_ratio", "avg_img_y", "max_filesize", "avg_histogram_skew",
                                                           "max_sharpness_90pct", "ct_portrait", "avg_img_y_top2")


def incremental_photo_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored measures plus new measures for listings not measured before."""
    merged = incremental_measures(_measures(spark, data_dir), _scan(spark, data_dir))
    return merged.select("listing_id", "filepath", "source", "hw_ratio", "img_y", "histogram_skew",
                         "sharpness_90pct")


def append_new_measures(spark: SparkSession, stored_path: str, scan: DataFrame) -> int:
    """Append measures of not-yet-stored listings to the Parquet table at ``stored_path``.

    A rerun finds those listings stored and appends nothing. Returns rows appended.
    """
    stored = spark.read.schema(photos.PHOTO_MEASURES_SCHEMA).parquet(stored_path)
    new = new_measures(stored, scan).withColumn(
        "measured_at", F.localtimestamp().cast("timestamp_ntz"))
    staged = scratch_path(spark, "new-photo-measures")
    new.write.parquet(staged)
    rows = spark.read.parquet(staged)
    count = rows.count()
    if count:
        rows.select(*[f.name for f in photos.PHOTO_MEASURES_SCHEMA.fields]).write.mode("append").parquet(stored_path)
    return count


def floorplan_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor-plan flag of stored measures from OCR text and histogram skew."""
    return photos.floorplan_flags(_measures(spark, data_dir))


def photo_display_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listing photo position from the ';'-joined display order."""
    return _order(spark, data_dir)


def _ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return photos.ordered_photos(_measures(spark, data_dir), _order(spark, data_dir))


def ordered_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stored measures of each listing's photos, in display order."""
    return _ordered(spark, data_dir).select("listing_id", "filepath", "pos", "hw_ratio", "portrait", "img_y",
                                            "histogram_skew", "is_floorplan")


ROLLUP_COLUMNS = ["listing_id"] + [f"{s}_{m}" for m in photos.ROLLUP_MEASURES for s in ("avg", "min", "max")] + [
    "max_num_exif_tags", "sum_ocr_len", "has_floorplan", "ct_portrait"]


def photo_listing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """25 photo values per listing over its ordered photos."""
    return photos.photo_rollup(_ordered(spark, data_dir)).select(*ROLLUP_COLUMNS)


SPREAD_COLUMNS = ["listing_id", "avg_img_y", "std_img_y", "avg_img_i", "std_img_i", "avg_img_q", "std_img_q",
                  "avg_histogram_skew", "std_histogram_skew", "avg_filesize", "max_filesize", "std_filesize",
                  "avg_hw_ratio", "min_hw_ratio", "max_hw_ratio", "avg_sharpness_90pct", "min_sharpness_90pct",
                  "max_sharpness_90pct", "avg_portrait", "max_num_exif_tags", "sum_ocr_len", "has_floorplan"]


def photo_rollup_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second photo rollup: means, spreads and extremes (21 values)."""
    return photos.photo_rollup_spread(_ordered(spark, data_dir)).select(*SPREAD_COLUMNS)


def first_photos_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rollup of each listing's first two displayed photos."""
    return photos.first_photos_rollup(_ordered(spark, data_dir))


def photo_missing_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """All current listings with a flag for missing or incomplete photo aggregates."""
    rollup = photo_listing_rollup(spark, data_dir)
    aligned = joins.align_with_missing_flag(current(spark, data_dir, []), rollup, "listing_id")
    return aligned.select("listing_id", "null_img_feats", "avg_img_y", "has_floorplan")


def _coloured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and colour of each distinct stored photo, found once for fitting and scoring."""
    return cut_lineage(_measures(spark, data_dir).dropDuplicates().select("listing_id", "filepath", "measured_at", *clustering.COLOUR_INPUTS))


def _colour_model(spark: SparkSession, data_dir: str, path: str | None = None) -> tuple[DataFrame, PipelineModel]:
    distinct = _coloured(spark, data_dir)
    path = path or scratch_path(spark, "colour-clusters")
    return distinct, clustering.colour_cluster_model(distinct, path)


def colour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten colour clusters of standardised Y, I, Q; every stored photo assigned by the
    saved and reloaded model."""
    distinct, model = _colour_model(spark, data_dir)
    out = clustering.add_clusters(distinct, model, "colour_cluster")
    return out.select("listing_id", "filepath", "measured_at", "colour_cluster")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the colour pipeline before saving it, and again in a new session that knows only the saved folder."""
    distinct = _coloured(spark, data_dir)
    fit_rows = clustering.points_to_fit(distinct, clustering.COLOUR_INPUTS)
    fitted = clustering.fit_clusters(clustering.kmeans_pipeline(clustering.COLOUR_INPUTS, 10, 2017, True, "colour_cluster"), fit_rows)
    path = scratch_path(spark, "colour-pipeline")
    fitted.write().overwrite().save(path)
    clustering.add_clusters(distinct, fitted, "colour_cluster").withColumnRenamed("colour_cluster", "cluster_before").write.parquet(f"{path}-scored")

    fresh = spark.newSession()
    reloaded = PipelineModel.read().session(fresh).load(path)
    again = clustering.add_clusters(fresh.read.parquet(f"{path}-scored"), reloaded, "colour_cluster").withColumnRenamed("colour_cluster", "cluster_after")
    again.select("listing_id", "filepath", "measured_at", "cluster_before", "cluster_after").write.parquet(f"{path}-rescored")
    return spark.read.parquet(f"{path}-rescored")


def _clustered_sequences(spark: SparkSession, data_dir: str, ordered: DataFrame) -> DataFrame:
    _, model = _colour_model(spark, data_dir)
    scored = clustering.add_clusters(ordered.select("listing_id", "pos", *clustering.COLOUR_INPUTS), model, "colour_cluster")
    return photos.cluster_sequences(scored)


def cluster_sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour cluster ids in display order, the first two, uniqueness and tag total."""
    seqs = _clustered_sequences(spark, data_dir, _ordered(spark, data_dir))
    return seqs.withColumn("n_tags", F.size("yiq_clusters") + F.size("yiq_clusters_top2")).select(
        "listing_id", "yiq_clusters", "yiq_clusters_top2", "cluster_uniqueness", "n_tags")


def photo_aggregate_shards(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the per-listing rollup as JSON shards and read the folder back."""
    rollup = photo_listing_rollup(spark, data_dir)
    path = path or scratch_path(spark, "photo-aggregates")
    shards.write_json_shards(rollup, "listing_id", path)
    types = {f.name: f.dataType.simpleString() for f in rollup.schema.fields}
    back = shards.read_json_shards(spark, path, "listing_id", types)
    return back.select("listing_id", "avg_img_y", "max_filesize", "has_floorplan")


IMG1_VALUES = ROLLUP_COLUMNS[1:] + [
    "avg_hw_ratio_top2", "avg_img_y_top2", "avg_img_i_top2", "avg_img_q_top2", "avg_filesize_top2",
    "avg_histogram_skew_top2", "ct_portrait_top2", "sum_ocr_len_top2"]


def photo_feature_set_img1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The photo feature block: 33 rollup values, the missing flag and cluster
    uniqueness, zero-filled and rank-gauss mapped over all listings, plus cluster tag
    counts as a map column."""
    # Rolled up twice and clustered.
    ordered = cut_lineage(_ordered(spark, data_dir))
    blocks = photos.photo_rollup(ordered).join(photos.first_photos_rollup(ordered), "listing_id", "left")
    listings = current(spark, data_dir, [])
    aligned = joins.align_with_missing_flag(listings, blocks, "listing_id")
    seqs = cut_lineage(_clustered_sequences(spark, data_dir, ordered))
    with_seq = aligned.join(seqs.select("listing_id", "cluster_uniqueness"), "listing_id", "left")
    values = IMG1_VALUES + ["null_img_feats", "cluster_uniqueness"]
    filled = with_seq.select("listing_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                             for c in values])
    # The mapping reads the block twice (cut points, then values): materialise it once.
    normal = encoders.rank_gauss(cut_lineage(filled), "listing_id", values, suffix="")
    tags = photos.cluster_tag_counts(seqs).groupBy("listing_id").agg(
        F.map_from_entries(F.collect_list(F.struct("name", F.col("count").cast("int")))).alias("cluster_tags"))
    return normal.join(tags, "listing_id", "left").select("listing_id", *values, "cluster_tags")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_USABLE = """usable AS (
  SELECT DISTINCT ON (origin) TRY_CAST(listing_dir AS BIGINT) AS listing_id, file_name, width, height,
         n_channels, length AS filesize
  FROM photo_scan
  WHERE lower(file_name) LIKE '%jpg' AND regexp_full_match(listing_dir, '[0-9]+')
    AND width <> -1 AND height <> -1 AND width >= 20 AND height >= 20 AND n_channels >= 3
)"""

SCAN_IMAGES_SQL = "WITH " + _USABLE + "\nSELECT * FROM usable"

PHOTO_GEOMETRY_SQL = "WITH " + _USABLE + """
SELECT listing_id, file_name, greatest(width / height, height / width) AS hw_ratio,
  CASE WHEN width <= height THEN 1 ELSE 0 END AS portrait, filesize
FROM usable"""

_OCR = "length(regexp_replace(coalesce(ocr_words, ''), '[^\\p{L}\\p{Nd}]', '', 'g'))"

FLOORPLAN_FLAG_SQL = """
SELECT DISTINCT listing_id, filepath, measured_at,
  regexp_replace(coalesce(ocr_words, ''), '[^\\p{L}\\p{Nd}]', '', 'g') AS ocr_clean,
  CAST(""" + _OCR + """ AS INTEGER) AS ocr_len,
  CASE WHEN """ + _OCR + """ > 0 AND histogram_skew > 0.4 THEN 1.0 ELSE 0.0 END AS floorplan
FROM (SELECT DISTINCT * FROM photo_measures)"""

_ORDER_CTE = """best AS (SELECT listing_id, max(photos) AS photos FROM photo_order GROUP BY listing_id),
names AS (
  SELECT listing_id, list_filter(string_split(coalesce(photos, ''), ';'), lambda n: n <> '') AS names FROM best
),
display AS (
  SELECT listing_id, CAST(generate_subscripts(names, 1) - 1 AS INTEGER) AS pos, unnest(names) AS file_name
  FROM names
)"""

PHOTO_DISPLAY_ORDER_SQL = "WITH " + _ORDER_CTE + "\nSELECT listing_id, pos, file_name FROM display"

_ORDERED_CTE = _ORDER_CTE + """,
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY listing_id, filepath ORDER BY measured_at DESC, filesize DESC) AS rn
    FROM photo_measures)
  WHERE rn = 1
),
firstpos AS (SELECT listing_id, file_name AS filepath, min(pos) AS pos FROM display GROUP BY ALL),
ordered AS (SELECT latest.*, firstpos.pos FROM latest JOIN firstpos USING (listing_id, filepath))"""

ORDERED_PHOTOS_SQL = "WITH " + _ORDERED_CTE + """
SELECT listing_id, filepath, pos, hw_ratio, portrait, img_y, histogram_skew, is_floorplan FROM ordered"""

_ROLLUP_SELECT = "SELECT listing_id, " + ", ".join(
    f"{s}({m}) AS {s}_{m}" for m in photos.ROLLUP_MEASURES for s in ("avg", "min", "max")) + """,
  CAST(max(coalesce(num_exif_tags, 0)) AS INTEGER) AS max_num_exif_tags,
  CAST(sum(""" + _OCR + """) AS BIGINT) AS sum_ocr_len, sum(is_floorplan) AS has_floorplan,
  CAST(sum(portrait) AS BIGINT) AS ct_portrait
FROM ordered GROUP BY listing_id"""

PHOTO_LISTING_ROLLUP_SQL = "WITH " + _ORDERED_CTE + "\n" + _ROLLUP_SELECT

PHOTO_ROLLUP_SPREAD_SQL = "WITH " + _ORDERED_CTE + """
SELECT listing_id, avg(img_y) AS avg_img_y, stddev_samp(img_y) AS std_img_y, avg(img_i) AS avg_img_i,
  stddev_samp(img_i) AS std_img_i, avg(img_q) AS avg_img_q, stddev_samp(img_q) AS std_img_q,
  avg(histogram_skew) AS avg_histogram_skew, stddev_samp(histogram_skew) AS std_histogram_skew,
  avg(filesize) AS avg_filesize, max(filesize) AS max_filesize, stddev_samp(filesize) AS std_filesize,
  avg(hw_ratio) AS avg_hw_ratio, min(hw_ratio) AS min_hw_ratio, max(hw_ratio) AS max_hw_ratio,
  avg(sharpness_90pct) AS avg_sharpness_90pct, min(sharpness_90pct) AS min_sharpness_90pct,
  max(sharpness_90pct) AS max_sharpness_90pct, avg(portrait) AS avg_portrait,
  CAST(max(coalesce(num_exif_tags, 0)) AS INTEGER) AS max_num_exif_tags,
  CAST(sum(""" + _OCR + """) AS BIGINT) AS sum_ocr_len, sum(is_floorplan) AS has_floorplan
FROM ordered GROUP BY listing_id"""

FIRST_PHOTOS_ROLLUP_SQL = "WITH " + _ORDERED_CTE + """,
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY pos) AS k FROM ordered) WHERE k <= 2)
SELECT listing_id, avg(hw_ratio) AS avg_hw_ratio_top2, avg(img_y) AS avg_img_y_top2, avg(img_i) AS avg_img_i_top2,
  avg(img_q) AS avg_img_q_top2, avg(filesize) AS avg_filesize_top2, avg(histogram_skew) AS avg_histogram_skew_top2,
  CAST(sum(portrait) AS BIGINT) AS ct_portrait_top2, CAST(sum(""" + _OCR + """) AS BIGINT) AS sum_ocr_len_top2
FROM top GROUP BY listing_id"""

PHOTO_MISSING_FLAG_SQL = "WITH " + CURRENT_LISTINGS_CTE + ", " + _ORDERED_CTE + """,
roll AS (""" + _ROLLUP_SELECT + """)
SELECT cur.listing_id,
  CASE WHEN roll.listing_id IS NULL OR """ + " OR ".join(f"roll.{c} IS NULL" for c in ROLLUP_COLUMNS[1:]) + """
       THEN 1 ELSE 0 END AS null_img_feats,
  roll.avg_img_y, roll.has_floorplan
FROM cur LEFT JOIN roll ON cur.listing_id = roll.listing_id"""


STREAM_COLUMNS = ["listing_id", "file_name", "hw_ratio", "img_y", "histogram_skew", "sharpness_90pct"]


def photo_measures_stream(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Measure the scan as a stream until it is drained, then read the stored measures."""
    from stackframe.streaming.photo_stream import read_measures, start_photo_measures

    table_dir = table_dir or scratch_path(spark, "photo-measures-stream")
    start_photo_measures(spark, table_path(data_dir, "photo_scan"), table_dir).awaitTermination()
    return read_measures(spark, table_dir).select(*STREAM_COLUMNS)
