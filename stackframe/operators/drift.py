"""How far the values of new rows differ from those of known rows, column by column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackframe.operators.encoders import to_long
from stackframe.operators.running import DEFAULT_BUCKETS, running_totals


def _counts(known: DataFrame, new: DataFrame, key: str, columns: list[str], value_type: str) -> DataFrame:
    """How many known and new rows have each value of each column; nulls are a value here."""
    sides = [to_long(rows, key, columns, value_type).select("column", "value", F.lit(k).alias("is_new")) for k, rows in enumerate((known, new))]
    return sides[0].union(sides[1]).groupBy("column", "value").agg(
        F.sum(1 - F.col("is_new")).alias("known"), F.sum("is_new").alias("new"))


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole)


def _summary(counts: DataFrame) -> DataFrame:
    """Rows with and without a value on each side, and new rows with a value that no known row has: one row per column."""
    has, total = F.col("value").isNotNull(), lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    sums = counts.groupBy(F.col("column").alias("feature")).agg(
        *[total(F.when(has, F.col(s))).alias(f"n_{s}") for s in ("known", "new")], *[total(F.col(s)).alias(f"all_{s}") for s in ("known", "new")],
        total(F.when(has & (F.col("known") == 0), F.col("new"))).alias("unseen"))
    return sums.select("feature", "n_known", "n_new", *[_share(F.col(f"all_{s}") - F.col(f"n_{s}"), F.col(f"all_{s}")).alias(f"null_share_{s}") for s in ("known", "new")],
                       _share(F.col("unseen"), F.col("n_new")).alias("unseen_share"))


def drift(known: DataFrame, new: DataFrame, key: str, numbers: list[str], texts: list[str]) -> DataFrame:
    """Compare two tables column by column: one row per column.

    ``distance`` looks at rows with a value only. For numbers it is the largest difference between the shares of rows at or below any
    value; for texts, half the sum of the differences between the shares of each value. ``unseen_share`` is the share of new
    rows whose value no known row has. Shares of no rows are null.
    """
    parts = []
    for columns, value_type in ((numbers, "double"), (texts, "string")):
        if not columns:
            continue
        counts = _counts(known, new, key, columns, value_type)
        summary = _summary(counts)
        # One row per column, so it is safe to broadcast.
        valued = counts.where("value is not null").join(F.broadcast(summary.select(F.col("feature").alias("column"), "n_known", "n_new")), "column")
        difference = F.abs(_share(F.col("known"), F.col("n_known")) - _share(F.col("new"), F.col("n_new")))
        if value_type == "double":
            probs = F.array(*[F.lit(k / DEFAULT_BUCKETS) for k in range(1, DEFAULT_BUCKETS)])
            cuts = valued.groupBy("column").agg(F.percentile_approx("value", probs).alias("cuts"))
            ranged = valued.join(F.broadcast(cuts), "column").withColumn("range", F.size(F.filter("cuts", lambda c: c <= F.col("value")))).drop("cuts")
            valued = running_totals(ranged, ["column"], "range", "value", {"upto_known": F.col("known"), "upto_new": F.col("new")}, through_peers=True).select(
                "column", "n_known", "n_new", F.col("upto_known").alias("known"), F.col("upto_new").alias("new"))
        distance = (F.max if value_type == "double" else lambda c: F.sum(c) / 2)(difference)
        parts.append(summary.join(valued.groupBy(F.col("column").alias("feature")).agg(distance.alias("distance")), "feature", "left"))
    return reduce(DataFrame.unionByName, parts).select("feature", "n_known", "n_new", "null_share_known", "null_share_new", "distance", "unseen_share")
