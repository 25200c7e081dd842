"""The raw listings feed: typed read, current-version selection and label quarantine.

The feed delivers one row per version of a listing, in delivery order. A *current
listing* is the version with the latest ``ingested_at`` (ties: greatest price; rows
equal in every column count once). A current row whose label is present but not one
of the known class names is quarantined: kept, raw, in a separate table and left out
of every downstream job.

Picking the latest version is an aggregation keyed by ``listing_id`` with
``max_by``, so Spark combines partial results map-side before the shuffle.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackframe.functions.listing_columns import parse_created
from stackframe.session import cut_lineage

log = logging.getLogger(__name__)

# Class names of the interest label, in label-code order (low 0, medium 1, high 2).
CLASS_NAMES = ("low", "medium", "high")

LISTINGS_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("bathrooms", T.DoubleType()),
    T.StructField("bedrooms", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("created", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("display_address", T.StringType()),
    T.StructField("street_address", T.StringType()),
    T.StructField("manager_id", T.StringType()),
    T.StructField("building_id", T.StringType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("photos", T.ArrayType(T.StringType())),
    T.StructField("interest_level", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

CURRENT_COLUMNS = (
    "listing_id", "split", "label", "created", "price", "bedrooms", "bathrooms", "latitude",
    "longitude", "manager_id", "building_id", "display_address", "street_address",
    "description", "features", "photos",
)

_DOUBLE_COLUMNS = ("bathrooms", "price", "latitude", "longitude")


def read_listing_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw feed (Parquet) with the explicit listings schema."""
    return spark.read.schema(LISTINGS_SCHEMA).parquet(path)


def read_column_json(spark: SparkSession, path: str, schema: T.StructType = LISTINGS_SCHEMA) -> DataFrame:
    """Read listings stored as column-oriented JSON files, ``{column: {row: value}}``.

    Each file is one JSON object (so one task per file; for large inputs prefer JSON
    Lines or Parquet). Cells are parsed as raw JSON text, gathered back into rows by
    ``(file, row)`` with one shuffle, then typed by ``schema``: arrays are parsed,
    timestamps accept ISO text or epoch milliseconds, and columns absent from a file
    (such as the label of unlabelled rows) are null.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content"))
    return column_json_rows(files, schema)


def _json_object(text: Column) -> Column:
    """The cells of a text that is one complete JSON object, else null (as for text after the object)."""
    whole = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string, map<string, string>>>")
    return F.when(F.size(whole) == 1, whole[0])


def column_json_rows(files: DataFrame, schema: T.StructType = LISTINGS_SCHEMA) -> DataFrame:
    """Rows of column-oriented JSON texts, given as ``file_name``, ``content`` and, if known, ``delivered_at``.

    A row's label ties its cells together within its file. Absent cells and columns are null,
    broken files give no rows (see :func:`broken_json_files`), and ``delivered_at`` becomes ``ingested_at``.
    """
    keys = ["file_name", *(c for c in ("delivered_at",) if c in files.columns)]
    columns = files.select(*keys, F.explode(_json_object(F.col("content"))).alias("_column", "_cells"))
    cells = columns.select(*keys, "_column", F.explode("_cells").alias("_row", "_text"))
    rows = cells.groupBy(*keys, "_row").agg(*[
        F.max(F.when(F.col("_column") == f.name, F.col("_text"))).alias(f.name) for f in schema.fields])
    typed = {f.name: _typed_cell(F.col(f.name), f.dataType) for f in schema.fields}
    if "delivered_at" in keys:
        typed["ingested_at"] = F.col("delivered_at").cast("timestamp_ntz")
    return rows.select(*[value.alias(name) for name, value in typed.items()])


def broken_json_files(files: DataFrame) -> DataFrame:
    """Names of the files whose text is not one complete JSON object."""
    return files.filter(_json_object(F.col("content")).isNull()).select("file_name")


def _typed_cell(text: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.ArrayType):
        return F.from_json(text, data_type)
    if isinstance(data_type, T.TimestampNTZType):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        millis = F.timestamp_add("MILLISECOND", text.cast("long"), epoch)
        return F.when(text.rlike(r"^-?[0-9]+$"), millis).otherwise(F.try_to_timestamp(text).cast("timestamp_ntz"))
    if isinstance(data_type, T.IntegralType):
        # Whole numbers may be written as 2.0.
        return F.coalesce(text.try_cast(data_type), text.try_cast("double").try_cast(data_type))
    return text.try_cast(data_type)


def label_code(level: Column) -> Column:
    """Class name to 0/1/2; anything else (including case or space variants) to null."""
    return (F.when(level == "low", F.lit(0))
            .when(level == "medium", F.lit(1))
            .when(level == "high", F.lit(2))
            .cast("int"))


def _nan_to_null(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in _DOUBLE_COLUMNS})


def latest_versions(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per listing_id: the latest ``ingested_at``, ties by greatest price.

    Repeated deliveries and superseded versions are dropped. ``max_by`` over a struct
    of the ordering keys aggregates with a map-side partial step, so copies collapse
    before the shuffle. Only ``columns`` (default: all) are carried through the
    aggregate, so the scan reads just those -- a struct inside an aggregate would
    otherwise defeat column pruning.
    """
    clean = _nan_to_null(raw)
    keep = {"ingested_at", "price", "interest_level", *(columns or clean.columns)}
    others = [c for c in clean.columns if c != "listing_id" and c in keep]
    picked = clean.groupBy("listing_id").agg(
        F.max_by(F.struct(*others), F.struct("ingested_at", "price")).alias("_row"))
    return picked.select("listing_id", "_row.*")


def _is_known_label(level: Column) -> Column:
    return level.isNull() | level.isin(*CLASS_NAMES)


def current_listings(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current listings with typed columns, ``split`` and integer ``label``.

    ``features`` and ``photos`` are never null (a null list reads as empty);
    ``created`` is parsed wall-clock time without a zone. ``columns`` limits the
    source columns carried (``listing_id``, ``split`` and ``label`` always come).
    """
    wanted = [c for c in CURRENT_COLUMNS if c not in ("listing_id", "split", "label")]
    if columns is not None:
        wanted = [c for c in wanted if c in columns]
    latest = latest_versions(raw, wanted)
    kept = latest.filter(_is_known_label(F.col("interest_level")))
    empty = F.array().cast("array<string>")
    typed = {
        "created": parse_created(F.col("created")),
        "features": F.coalesce("features", empty),
        "photos": F.coalesce("photos", empty),
    }
    return kept.select(
        "listing_id",
        F.when(F.col("interest_level").isNull(), F.lit("test")).otherwise(F.lit("train")).alias("split"),
        label_code(F.col("interest_level")).alias("label"),
        *[typed.get(c, F.col(c)).alias(c) for c in wanted],
    )


def quarantined_listings(raw: DataFrame) -> DataFrame:
    """Current versions whose label is present but unknown, kept raw."""
    return latest_versions(raw).filter(~_is_known_label(F.col("interest_level")))


def load_current_listings(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read the feed at ``path`` and return its current listings (optionally only ``columns``)."""
    return current_listings(read_listing_feed(spark, path), columns)


def write_current_listings(spark: SparkSession, feed_path: str, out_dir: str) -> dict:
    """Clean the feed at ``feed_path`` into tables under ``out_dir``, see :func:`write_listings`."""
    return write_listings(read_listing_feed(spark, feed_path), out_dir)


def write_feed_files(files: DataFrame, out_dir: str) -> dict:
    """Clean listings delivered as JSON files; also writes the names of broken ones to ``out_dir/broken_files``."""
    broken_json_files(files).write.mode("overwrite").parquet(f"{out_dir}/broken_files")
    counts = {"files": files.count(), "broken_files": files.sparkSession.read.parquet(f"{out_dir}/broken_files").count()}
    return counts | write_listings(cut_lineage(column_json_rows(files).filter("listing_id is not null")), out_dir)


def write_listings(raw: DataFrame, out_dir: str) -> dict:
    """Clean raw rows into ``out_dir/current`` and ``out_dir/quarantine``; return counts.

    The counts report rows read, rows dropped as repeats or superseded versions,
    rows quarantined and rows written.
    """
    spark = raw.sparkSession
    current = current_listings(raw)
    current.write.mode("overwrite").parquet(f"{out_dir}/current")
    quarantined_listings(raw).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    stored = spark.read.parquet(f"{out_dir}/current")
    n_read = raw.count()
    n_quarantined = spark.read.parquet(f"{out_dir}/quarantine").count()
    n_written = stored.count()
    report = {
        "read": n_read,
        "dropped": n_read - n_written - n_quarantined,
        "quarantined": n_quarantined,
        "written": n_written,
    }
    log.info("listings cleaned: %s", report)
    return report


# Current listings in DuckDB SQL: the same selection written independently, as a
# common table expression that the reference queries below build on.
CURRENT_LISTINGS_CTE = """
feed AS (
  SELECT * REPLACE (
    CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
    CASE WHEN isnan(bathrooms) THEN NULL ELSE bathrooms END AS bathrooms,
    CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
    CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude)
  FROM listings
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY listing_id
                               ORDER BY ingested_at DESC, price DESC NULLS LAST) AS rn
  FROM feed
),
cur AS (
  SELECT listing_id,
         CASE WHEN interest_level IS NULL THEN 'test' ELSE 'train' END AS split,
         CASE interest_level WHEN 'low' THEN 0 WHEN 'medium' THEN 1 WHEN 'high' THEN 2 END AS label,
         CASE WHEN regexp_full_match(created, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
              THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END AS created,
         price, bedrooms, bathrooms, latitude, longitude, manager_id, building_id,
         display_address, street_address, description,
         coalesce(features, []::VARCHAR[]) AS features,
         coalesce(photos, []::VARCHAR[]) AS photos
  FROM ranked
  WHERE rn = 1 AND (interest_level IS NULL OR interest_level IN ('low', 'medium', 'high'))
)"""

READ_LISTINGS_SQL = "WITH " + CURRENT_LISTINGS_CTE + "\nSELECT * FROM cur"
