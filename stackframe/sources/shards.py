"""Split-oriented JSON shards: ``{"columns": [...], "index": [...], "data": [[...], ...]}``.

Rows are spread over hash buckets of the key, each bucket becoming one JSON object
(one line of a text file), so a shard never holds more than about
``rows_per_shard`` rows. Reading concatenates all shards in the folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARD_SCHEMA = "struct<columns: array<string>, index: array<bigint>, data: array<array<double>>>"


def write_json_shards(df: DataFrame, key: str, path: str, rows_per_shard: int = 20000) -> int:
    """Overwrite ``path`` with JSON shards of ``df``; returns the number of shards."""
    n_rows = df.count()
    n_shards = max(1, math.ceil(n_rows / rows_per_shard))
    cols = [c for c in df.columns if c != key]
    values = F.array(*[F.col(c).cast("double") for c in cols])
    packed = (df.withColumn("_shard", F.pmod(F.xxhash64(key), F.lit(n_shards)))
              .groupBy("_shard")
              .agg(F.sort_array(F.collect_list(F.struct(F.col(key).alias("k"), values.alias("v")))).alias("_rows")))
    doc = F.struct(F.array(*[F.lit(c) for c in cols]).alias("columns"),
                   F.transform("_rows", lambda r: r["k"]).alias("index"),
                   F.transform("_rows", lambda r: r["v"]).alias("data"))
    packed.select(F.to_json(doc).alias("value")).write.mode("overwrite").text(path)
    return n_shards


def read_json_shards(spark: SparkSession, path: str, key: str, types: dict[str, str] | None = None) -> DataFrame:
    """Read every shard in ``path`` into one row per index entry, named by ``columns``.

    ``types`` casts columns back to their stored types (default double).
    """
    shards = spark.read.text(path).select(F.from_json("value", SHARD_SCHEMA).alias("s"))
    first = shards.select("s.columns").first()
    names = list(first["columns"]) if first else []
    rows = shards.select(F.col("s.columns").alias("_cols"),
                         F.inline(F.arrays_zip(F.col("s.index").alias("k"), F.col("s.data").alias("v"))))
    types = types or {}
    picked = [F.element_at("v", F.array_position("_cols", F.lit(c)).cast("int")).cast(types.get(c, "double")).alias(c)
              for c in names]
    return rows.select(F.col("k").alias(key), *picked)
