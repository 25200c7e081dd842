"""Deterministic cross-validation folds and seeded row samples.

Both depend only on the row key and a seed, so every job, rerun and partitioning of
the data agrees on them without a shuffle or a stored assignment table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 2017
DEFAULT_FOLDS = 5


def key_hash32(key: Column, seed: int) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an unsigned 32-bit number."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def fold_of(key: Column, n_folds: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED) -> Column:
    return F.pmod(key_hash32(key, seed), F.lit(n_folds)).cast("int")


def assign_folds(df: DataFrame, n_folds: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED,
                 key: str = "listing_id", label: str = "label", out: str = "fold") -> DataFrame:
    """Add ``fold``: hash of the key mod K for labelled rows, -1 for unlabelled rows."""
    return df.withColumn(out, F.when(F.col(label).isNull(), F.lit(-1))
                         .otherwise(fold_of(F.col(key), n_folds, seed)))


def sample_by_key(df: DataFrame, fraction: float, seed: int, key: str = "listing_id") -> DataFrame:
    """Keep a row when the key's seeded hash falls below ``fraction`` of the hash range.

    Membership depends only on (key, seed); a larger fraction keeps a superset.
    """
    threshold = int(fraction * 2**32)
    return df.filter(key_hash32(F.col(key), seed) < F.lit(threshold))


# Reference SQL (DuckDB) for the fold of a key column `k` with seed 2017 and K = 5.
FOLD_SQL_EXPR = "(('0x' || substr(md5('2017:' || CAST({k} AS VARCHAR)), 1, 8))::BIGINT % 5)"
