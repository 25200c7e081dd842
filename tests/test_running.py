"""Positions in a global sort order."""

from __future__ import annotations

from pyspark.sql import functions as F

from stackframe.operators.running import sorted_index


def test_positions_are_gapless_without_exchange_reuse(spark):
    rows = spark.range(60_000).select(F.xxhash64("id").alias("key"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = sorted_index(rows, [F.col("key")]).agg(F.min("index"), F.max("index"), F.count_distinct("index")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(found) == (0, 59_999, 60_000)
