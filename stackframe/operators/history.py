"""Point-in-time history of an entity: prior listing counts and trailing label means.

"Earlier" means a smaller ordering key (``listing_id``), not an earlier timestamp.
Both operators are windows over (entity, key range) partitions with exact offsets
from earlier ranges (see :mod:`stackframe.operators.running`), so an entity holding
a third of all rows is still spread across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackframe.operators.running import DEFAULT_BUCKETS, bucket_of, range_boundaries, running_totals


def add_prior_count(rows: DataFrame, entity: str = "manager_id", order: str = "listing_id",
                    out: str = "manager_past_listing_ct", n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Number of rows with the same entity and a strictly smaller ``order`` key; 0 if none
    or when the entity is null."""
    cuts = range_boundaries(rows, order, n_buckets)
    keyed = rows.withColumn("_bucket", bucket_of(F.col(order), cuts))
    counted = running_totals(keyed, [entity], "_bucket", order,
                             {"_before": F.when(F.col(entity).isNotNull(), F.lit(1)).otherwise(F.lit(0))})
    return counted.withColumn(
        out, F.when(F.col(entity).isNull(), F.lit(0)).otherwise(F.col("_before")).cast("bigint")
    ).drop("_bucket", "_before")


def add_trailing_label_mean(rows: DataFrame, n_folds: int, lookback: int = 70, entity: str = "manager_id",
                            order: str = "listing_id", fold: str = "fold", label: str = "label",
                            out: str = "manager_past_quality", n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Mean label of the ``lookback`` latest candidates before each row.

    Candidates of a row in fold f are labelled rows of the same entity, with a smaller
    key, in another fold (any fold for an unlabelled row, fold -1). Same-fold and
    unlabelled rows never use up a place. Null when there are no candidates.

    Plan: each labelled row is copied into every view it is a candidate for (as in the
    out-of-fold statistics); the row itself is added to its own view as a query. Per
    (entity, view), running totals give each query the number ``q`` and label sum of
    candidates before it, and each candidate its 1-based position. The sum of the
    first ``q - lookback`` candidates is looked up by an equi-join on position.
    """
    cuts = range_boundaries(rows, order, n_buckets)
    queries = rows.filter(F.col(entity).isNotNull()).select(
        F.col(entity).alias("_e"), F.col(fold).alias("_view"), F.col(order).alias("_k"),
        F.lit(0).alias("_cand"), F.lit(0).alias("_y"))
    pool = rows.filter(F.col(entity).isNotNull() & F.col(label).isNotNull() & (F.col(fold) >= 0))
    views = F.filter(F.sequence(F.lit(-1), F.lit(n_folds - 1)), lambda v: v != F.col(fold))
    cands = pool.select(F.col(entity).alias("_e"), F.explode(views).alias("_view"), F.col(order).alias("_k"),
                        F.lit(1).alias("_cand"), F.col(label).alias("_y"))
    both = queries.unionByName(cands).withColumn("_bucket", bucket_of(F.col("_k"), cuts))
    totals = running_totals(both, ["_e", "_view"], "_bucket", "_k",
                            {"_n_before": F.col("_cand"), "_sum_before": F.col("_y")})

    q = totals.filter(F.col("_cand") == 0).select(
        "_e", "_view", "_k", "_n_before", "_sum_before",
        (F.col("_n_before") - lookback).alias("_target"))
    c = totals.filter(F.col("_cand") == 1).select(
        F.col("_e").alias("_ce"), F.col("_view").alias("_cview"),
        (F.col("_n_before") + 1).alias("_pos"),
        (F.col("_sum_before") + F.col("_y")).alias("_sum_through"))
    looked = q.join(c, (q["_e"] == c["_ce"]) & (q["_view"] == c["_cview"]) & (q["_target"] == c["_pos"]), "left")
    mean = F.when(F.col("_n_before") > 0,
                  (F.col("_sum_before") - F.coalesce(F.col("_sum_through"), F.lit(0))).cast("double")
                  / F.least(F.col("_n_before"), F.lit(lookback)))
    result = looked.select(F.col("_k").alias("_rk"), mean.alias(out))
    return rows.join(result, rows[order] == result["_rk"], "left").drop("_rk")
