"""Side tables: photo-folder times and photo display order, read with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

IMAGE_TIMES_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("time_stamp", T.LongType()),
])

PHOTO_ORDER_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("photos", T.StringType()),
])


def read_image_times(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(IMAGE_TIMES_SCHEMA).parquet(path)


def read_image_times_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """The side CSV (``Listing_Id,time_stamp``), renamed to the table's column names."""
    raw = spark.read.option("header", header).schema(
        T.StructType([T.StructField("Listing_Id", T.LongType()), T.StructField("time_stamp", T.LongType())])
    ).csv(path)
    return raw.withColumnsRenamed({"Listing_Id": "listing_id"})


def _side_csv_lines(files: DataFrame) -> DataFrame:
    """Every line after the header, with its two fields by name; texts are given as ``file_name`` and ``content``."""
    lines = F.split(F.col("content"), "\r?\n", -1)
    header = F.split(F.get(lines, F.lit(0)), ",")
    cells = files.select("file_name", header.alias("header"), F.explode(F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1)))).alias("line")).filter("line <> ''")
    field = lambda name: F.get(F.split("line", ",", -1), (F.array_position("header", name) - 1).cast("int"))
    return cells.select("file_name", "line", *[
        F.when(field(name).rlike(r"^[+-]?[0-9]+$"), field(name).try_cast("long")).alias(column)
        for name, column in (("Listing_Id", "listing_id"), ("time_stamp", "image_timestamp"))])


def image_times_from_csv(files: DataFrame) -> DataFrame:
    """One photo-folder time per listing, the smallest over all files; unreadable lines give none."""
    return _side_csv_lines(files).filter("listing_id is not null and image_timestamp is not null").groupBy(
        "listing_id").agg(F.min("image_timestamp").alias("image_timestamp"))


def unreadable_csv_lines(files: DataFrame) -> DataFrame:
    """Lines in which a field is not a whole number, with their file's name."""
    return _side_csv_lines(files).filter("listing_id is null or image_timestamp is null").select("file_name", "line")


# The same in DuckDB SQL, over a table of files.
IMAGE_TIMES_FROM_CSV_SQL = """
WITH files AS (
  SELECT string_split(replace(content, chr(13), ''), chr(10)) AS lines FROM feed_files WHERE file_name LIKE '%.csv'
),
cells AS (SELECT string_split(lines[1], ',') AS header, string_split(unnest(lines[2:]), ',') AS cells FROM files),
fields AS (
  SELECT cells[list_position(header, 'Listing_Id')] AS id, cells[list_position(header, 'time_stamp')] AS seconds FROM cells
)
SELECT CAST(id AS BIGINT) AS listing_id, min(CAST(seconds AS BIGINT)) AS image_timestamp
FROM fields
WHERE regexp_full_match(id, '[+-]?[0-9]+') AND regexp_full_match(seconds, '[+-]?[0-9]+')
GROUP BY 1"""


def read_photo_order(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PHOTO_ORDER_SCHEMA).parquet(path)


def photo_display_order(order: DataFrame) -> DataFrame:
    """One row per (listing_id, pos, file_name) from the ';'-joined order text.

    Empty names are dropped and ``pos`` counts kept names from 0. If a listing has
    several order rows, the one with the greatest text wins.
    """
    best = order.groupBy("listing_id").agg(F.max("photos").alias("photos"))
    names = F.filter(F.split(F.coalesce(F.col("photos"), F.lit("")), ";", -1), lambda n: n != "")
    return best.select("listing_id", F.posexplode(names).alias("pos", "file_name")).withColumn(
        "pos", F.col("pos").cast("int"))
