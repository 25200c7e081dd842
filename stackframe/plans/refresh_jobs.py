"""Listing features kept up to date: a delivery changes the listings it names, and those that share a manager or photo with them.

Only these are computed again; all other listings keep their stored features.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackframe.functions import listing_columns as lc
from stackframe.operators import encoders
from stackframe.operators.folds import DEFAULT_FOLDS, assign_folds
from stackframe.operators.history import add_prior_count, add_trailing_label_mean
from stackframe.operators.target_stats import add_out_of_fold_stats, class_counts
from stackframe.session import cut_lineage, scratch_path, table_path
from stackframe.sources.listings import current_listings, read_listing_feed

log = logging.getLogger(__name__)

KEY = "listing_id"
LISTING_COLUMNS = ["price", "bedrooms", "bathrooms", "manager_id", "photos"]
MANAGER_FEATURES = ["manager_id_ct", "manager_past_listing_ct", "manager_quality", "manager_past_quality"]
FEATURES = ["price_per_room", "manager_id_ct", "has_dupe_photo", "manager_past_listing_ct", "manager_quality", "manager_past_quality"]
COUNT_CAP = 100_000
# Rows that arrived from this time on are the delivery.
DELIVERED_FROM = "2016-06-30 00:00:00"


def _manager_features(rows: DataFrame) -> DataFrame:
    """What the managers of ``rows`` tell of each listing; ``rows`` has all listings of each of them."""
    rows = assign_folds(rows.select(KEY, "label", "manager_id"))
    counts = encoders.count_encode(rows.select(KEY, "manager_id"), KEY, ["manager_id"], COUNT_CAP)
    stats = add_out_of_fold_stats(rows, "manager_id", "manager", [class_counts()], DEFAULT_FOLDS).select(KEY, "manager_quality")
    history = add_trailing_label_mean(add_prior_count(rows), DEFAULT_FOLDS).select(KEY, "manager_past_listing_ct", "manager_past_quality")
    return history.join(stats, KEY).join(counts, KEY, "left").select(KEY, *MANAGER_FEATURES)


def _photo_flags(listings: DataFrame, touched: DataFrame) -> DataFrame:
    """The shared-photo flag of the ``touched`` listings and of all that show, or showed, one of their photos."""
    links = listings.select(KEY, F.explode("photos").alias("photo"))
    asked = links.join(touched.select(F.explode("photos").alias("photo")).distinct(), "photo", "left_semi").select(KEY).union(
        touched.select(KEY)).distinct()
    own = links.join(asked, KEY, "left_semi")
    repeated = links.join(own.select("photo").distinct(), "photo", "left_semi").groupBy("photo").count().where("count > 1")
    shared = own.join(repeated, "photo", "left_semi").select(KEY).distinct().withColumn("_shared", F.lit(1))
    return asked.join(shared, KEY, "left").select(KEY, F.coalesce("_shared", F.lit(0)).alias("has_dupe_photo"))


def refresh(stored: DataFrame, features: DataFrame, delivery: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bring listings and their features up to date with feed rows that arrived after all stored ones.

    Returns the current listings, and their features with ``change``: new, changed or same.
    """
    delivered = cut_lineage(current_listings(delivery, LISTING_COLUMNS))
    named = delivery.select(KEY).distinct()
    listings = cut_lineage(stored.join(named, KEY, "left_anti").unionByName(delivered))
    # Both versions count: the former manager and photos have lost a listing.
    touched = cut_lineage(stored.join(named, KEY, "left_semi").unionByName(delivered))
    managers = touched.select("manager_id").where("manager_id is not null").distinct()
    of_managers = listings.join(managers, "manager_id", "left_semi").unionByName(delivered.where("manager_id is null"))
    renewed = [(_manager_features(cut_lineage(of_managers)), MANAGER_FEATURES), (_photo_flags(listings, touched), ["has_dupe_photo"]),
               (delivered.select(KEY, lc.room_price_columns()["price_per_room"].alias("price_per_room")), ["price_per_room"])]
    rows, value = listings.select(KEY).join(features.select(KEY, F.struct(*FEATURES).alias("_old")), KEY, "left"), {}
    for k, (block, names) in enumerate(renewed):
        rows = rows.join(block.select(KEY, F.struct(*names).alias(f"_{k}")), KEY, "left")
        value |= {n: F.when(F.col(f"_{k}").isNotNull(), F.col(f"_{k}.{n}")).otherwise(F.col(f"_old.{n}")) for n in names}
    same = reduce(lambda a, b: a & b, [F.col(n).eqNullSafe(F.col(f"_old.{n}")) for n in FEATURES])
    change = F.when(F.col("_old").isNull(), "new").when(same, "same").otherwise("changed")
    found = cut_lineage(rows.select(KEY, "_old", *[value[n].alias(n) for n in FEATURES]).select(KEY, change.alias("change"), *FEATURES))
    counts = {r["change"]: r["count"] for r in found.groupBy("change").count().collect()}
    log.info("listings by change: %s; removed: %d", counts, features.join(listings, KEY, "left_anti").count())
    return listings, found


def build(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current listings of a feed and their features, with nothing stored before."""
    nothing = current_listings(feed.where("false"), LISTING_COLUMNS)
    return refresh(nothing, feed.sparkSession.createDataFrame([], "listing_id long, price_per_room double, manager_id_ct long, has_dupe_photo int, "
                                                              "manager_past_listing_ct long, manager_quality double, manager_past_quality double"), feed)


def refresh_listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the features of the listings known before the last delivery, then bring the stored table up to date with it."""
    feed, path = read_listing_feed(spark, table_path(data_dir, "listings")), scratch_path(spark, "listing-features")
    late = F.coalesce(F.col("ingested_at") >= F.lit(DELIVERED_FROM).cast("timestamp_ntz"), F.lit(False))
    listings, features = build(feed.where(~late))
    features.drop("change").write.parquet(f"{path}/before")
    refresh(listings, spark.read.parquet(f"{path}/before"), feed.where(late))[1].write.parquet(f"{path}/after")
    return spark.read.parquet(f"{path}/after")
