"""Stored photo measures: clean-up, display order, per-listing rollups and OCR flags.

Every rollup is a single ``groupBy(listing_id).agg(...)`` with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PHOTO_MEASURES_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("filepath", T.StringType()),
    T.StructField("num_exif_tags", T.IntegerType()),
    T.StructField("hw_ratio", T.DoubleType()),
    T.StructField("portrait", T.IntegerType()),
    T.StructField("img_y", T.DoubleType()),
    T.StructField("img_i", T.DoubleType()),
    T.StructField("img_q", T.DoubleType()),
    T.StructField("filesize", T.LongType()),
    T.StructField("histogram_skew", T.DoubleType()),
    T.StructField("ocr_words", T.StringType()),
    T.StructField("is_floorplan", T.DoubleType()),
    T.StructField("sharpness_90pct", T.DoubleType()),
    T.StructField("measured_at", T.TimestampNTZType()),
])

ROLLUP_MEASURES = ["hw_ratio", "img_y", "img_i", "img_q", "filesize", "histogram_skew", "sharpness_90pct"]


def ocr_clean(text: Column) -> Column:
    """OCR text with every character that is not a Unicode letter or digit removed."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{Nd}]", "")


def ocr_length(text: Column) -> Column:
    return F.length(ocr_clean(text))


def floorplan_flags(measures: DataFrame, skew_threshold: float = 0.4) -> DataFrame:
    """Distinct measure rows with ``ocr_clean``, ``ocr_len`` and ``floorplan`` (1.0 when
    cleaned OCR text exists and skew > threshold)."""
    distinct = measures.dropDuplicates()
    clean = ocr_clean(F.col("ocr_words"))
    flag = F.when((F.length(clean) > 0) & F.coalesce(F.col("histogram_skew") > skew_threshold, F.lit(False)),
                  F.lit(1.0)).otherwise(F.lit(0.0))
    return distinct.select("listing_id", "filepath", "measured_at", clean.alias("ocr_clean"),
                           F.length(clean).alias("ocr_len"), flag.alias("floorplan"))


def latest_measures(measures: DataFrame) -> DataFrame:
    """One measure row per (listing_id, filepath): the latest ``measured_at``, then the
    greatest ``filesize``."""
    others = [c for c in measures.columns if c not in ("listing_id", "filepath")]
    picked = measures.groupBy("listing_id", "filepath").agg(
        F.max_by(F.struct(*others), F.struct("measured_at", "filesize")).alias("_m"))
    return picked.select("listing_id", "filepath", "_m.*")


def ordered_photos(measures: DataFrame, display_order: DataFrame) -> DataFrame:
    """Latest measures in display order; photos missing from either side are dropped and
    a name repeated in the order keeps its first position."""
    first_pos = display_order.groupBy("listing_id", F.col("file_name").alias("filepath")).agg(
        F.min("pos").alias("pos"))
    return latest_measures(measures).join(first_pos, ["listing_id", "filepath"], "inner")


def _exif(c: str = "num_exif_tags") -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def photo_rollup(photos: DataFrame) -> DataFrame:
    """25 values per listing: avg, min and max of seven measures, max EXIF count, total
    OCR characters, floor-plan count and portrait count."""
    aggs = []
    for m in ROLLUP_MEASURES:
        aggs += [F.avg(m).alias(f"avg_{m}"), F.min(m).alias(f"min_{m}"), F.max(m).alias(f"max_{m}")]
    aggs += [F.max(_exif()).cast("int").alias("max_num_exif_tags"),
             F.sum(ocr_length(F.col("ocr_words"))).cast("bigint").alias("sum_ocr_len"),
             F.sum("is_floorplan").alias("has_floorplan"),
             F.sum("portrait").cast("bigint").alias("ct_portrait")]
    return photos.groupBy("listing_id").agg(*aggs)


def photo_rollup_spread(photos: DataFrame) -> DataFrame:
    """21 values per listing: means, sample standard deviations and extremes."""
    aggs = []
    for m in ["img_y", "img_i", "img_q", "histogram_skew"]:
        aggs += [F.avg(m).alias(f"avg_{m}"), F.stddev_samp(m).alias(f"std_{m}")]
    aggs += [F.avg("filesize").alias("avg_filesize"), F.max("filesize").alias("max_filesize"),
             F.stddev_samp("filesize").alias("std_filesize")]
    for m in ["hw_ratio", "sharpness_90pct"]:
        aggs += [F.avg(m).alias(f"avg_{m}"), F.min(m).alias(f"min_{m}"), F.max(m).alias(f"max_{m}")]
    aggs += [F.avg("portrait").alias("avg_portrait"),
             F.max(_exif()).cast("int").alias("max_num_exif_tags"),
             F.sum(ocr_length(F.col("ocr_words"))).cast("bigint").alias("sum_ocr_len"),
             F.sum("is_floorplan").alias("has_floorplan")]
    return photos.groupBy("listing_id").agg(*aggs)


def first_photos(photos: DataFrame, n: int = 2, order: str = "pos", key: str = "listing_id") -> DataFrame:
    """Each listing's ``n`` photos with the smallest ``order`` (positions are unique per listing). Spark
    limits every task's part to ``n`` rows per listing before the shuffle, so no listing can pin one task."""
    place = F.row_number().over(Window.partitionBy(key).orderBy(order))
    return photos.withColumn("_place", place).filter(F.col("_place") <= n).drop("_place")


def first_photos_rollup(photos: DataFrame) -> DataFrame:
    """Rollup of the first two displayed photos of each listing (``*_top2``)."""
    top = first_photos(photos, 2)
    aggs = [F.avg(m).alias(f"avg_{m}_top2") for m in
            ["hw_ratio", "img_y", "img_i", "img_q", "filesize", "histogram_skew"]]
    aggs += [F.sum("portrait").cast("bigint").alias("ct_portrait_top2"),
             F.sum(ocr_length(F.col("ocr_words"))).cast("bigint").alias("sum_ocr_len_top2")]
    return top.groupBy("listing_id").agg(*aggs)


def cluster_sequences(photos: DataFrame, cluster: str = "colour_cluster") -> DataFrame:
    """Per listing: cluster ids in display order, the first two, and distinct / count."""
    seq = photos.groupBy("listing_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", cluster))).alias("_s"))
    ids = F.transform(F.col("_s"), lambda x: x[cluster])
    out = seq.select("listing_id", ids.alias("yiq_clusters"))
    return out.withColumns({
        "yiq_clusters_top2": F.slice("yiq_clusters", 1, 2),
        "cluster_uniqueness": F.coalesce(
            F.try_divide(F.size(F.array_distinct("yiq_clusters")).cast("double"), F.size("yiq_clusters")),
            F.lit(0.0)),
    })


def cluster_tag_counts(seqs: DataFrame, lists: tuple[str, ...] = ("yiq_clusters", "yiq_clusters_top2")) -> DataFrame:
    """Long counts ``(listing_id, name, count)`` of ``tag_<list>_<id>`` over cluster lists."""
    def prefixed(name: str) -> Column:
        prefix = F.lit(f"tag_{name}_")
        return F.transform(F.coalesce(F.col(name), F.array().cast("array<int>")),
                           lambda x: F.concat(prefix, x.cast("string")))

    tokens = F.concat(*[prefixed(name) for name in lists])
    return (seqs.select("listing_id", F.explode(tokens).alias("name"))
            .groupBy("listing_id", "name").agg(F.count(F.lit(1)).alias("count")))
