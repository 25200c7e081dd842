"""Joins that enrich listings: side tables, shared photos, feature blocks.

Side keys are made unique before any join, so a join can never add or lose rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys of a lookup that are joined by broadcast because they may hold most of the rows.
FREQUENT_KEYS = 1000


def lookup_join(rows: DataFrame, table: DataFrame, on: list[str], weight: str, spread_by: str) -> DataFrame:
    """Left-join ``table``, which has one row per key ``on``, when a few keys may hold most of the rows.

    The keys with the greatest ``weight`` (say, how many rows have them) are looked up in a broadcast
    table of at most ``FREQUENT_KEYS`` rows. All others are joined by shuffle; rows that are done, or have a null
    key, are spread there by the hash of ``spread_by``, so no key gathers them in one task.
    """
    found = F.struct(*[c for c in table.columns if c not in on])
    frequent = table.orderBy(F.desc(weight), *on).limit(FREQUENT_KEYS).select(*[F.col(c).alias(f"_f_{c}") for c in on], found.alias("_frequent"))
    others = table.select(*[F.col(c).alias(f"_o_{c}") for c in on], F.xxhash64(*on).alias("_o_spread"), found.alias("_other"))
    open_ = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in on], F.col("_frequent").isNull())
    near = rows.join(F.broadcast(frequent), reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_f_{c}") for c in on]), "left").withColumn(
        "_spread", F.when(open_, F.xxhash64(*on)).otherwise(F.xxhash64(spread_by)))
    joined = near.join(others, reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_o_{c}") for c in on], F.col("_spread") == F.col("_o_spread")), "left")
    return joined.select(*rows.columns, F.coalesce("_frequent", "_other").alias("_found")).select(*rows.columns, "_found.*")


def add_side_value(rows: DataFrame, side: DataFrame, key: str, value: str, out: str,
                   pick: str = "min") -> DataFrame:
    """Left-join one value per key from ``side`` (several values: smallest, or largest
    with ``pick='max'``); keys absent from ``side`` get null."""
    agg = F.min(value) if pick == "min" else F.max(value)
    unique = side.groupBy(F.col(key).alias("_sk")).agg(agg.alias(out))
    return rows.join(unique, rows[key] == unique["_sk"], "left").drop("_sk")


def add_shared_photo_flag(rows: DataFrame, key: str = "listing_id", photos: str = "photos",
                          out: str = "has_dupe_photo") -> DataFrame:
    """1 if any of the row's photo strings occurs more than once over all rows
    (repeats inside one row included), else 0."""
    exploded = rows.select(F.col(key).alias("_pk"), F.explode(F.col(photos)).alias("_photo"))
    counts = exploded.groupBy("_photo").agg(F.count(F.lit(1)).alias("_n"))
    shared = (exploded.join(counts.filter(F.col("_n") > 1).select(F.col("_photo").alias("_sp")),
                            exploded["_photo"] == F.col("_sp"), "left_semi")
              .select("_pk").distinct())
    flagged = rows.join(shared, rows[key] == shared["_pk"], "left")
    return flagged.withColumn(out, F.col("_pk").isNotNull().cast("int")).drop("_pk")


def align_with_missing_flag(rows: DataFrame, block: DataFrame, key: str, out: str = "null_img_feats") -> DataFrame:
    """Left-join a per-key block to all rows; ``out`` = 1 when the row has no block row or
    any block value is null."""
    cols = [c for c in block.columns if c != key]
    b = block.withColumn("_present", F.lit(True)).withColumnRenamed(key, "_bk")
    joined = rows.join(b, rows[key] == b["_bk"], "left").drop("_bk")
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return joined.withColumn(out, (F.col("_present").isNull() | any_null).cast("int")).drop("_present")


def merge_blocks(left: DataFrame, right: DataFrame, key: str, keep_left: list[str] | None = None) -> DataFrame:
    """Put two blocks side by side on ``key`` (inner join); a feature name in both is rejected."""
    lcols = [c for c in left.columns if c != key]
    rcols = [c for c in right.columns if c != key and c not in (keep_left or [])]
    clash = sorted(set(lcols) & set(rcols))
    if clash:
        raise ValueError(f"feature names present in both blocks: {clash}")
    return left.join(right.select(key, *rcols), key, "inner")


def unmatched_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Keys present in only one of two blocks, with the side that has them."""
    lk, rk = left.select(key).distinct(), right.select(key).distinct()
    return (lk.join(rk, key, "left_anti").withColumn("present_in", F.lit("left"))
            .unionByName(rk.join(lk, key, "left_anti").withColumn("present_in", F.lit("right"))))
