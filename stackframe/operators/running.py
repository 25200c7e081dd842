"""Exact running totals over ordered groups that stay balanced when one group is huge.

A plain ``Window.partitionBy(group).orderBy(key)`` puts a whole group in one task, and
an unpartitioned window puts the whole table in one. Here every group is cut into
key ranges ("buckets") with fixed boundaries, each (group, bucket) is a window
partition of its own, and the totals of earlier buckets are added back from a small
per-bucket table. The result is exact; the hottest group is spread over up to
``n_buckets`` tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackframe.session import cut_lineage

DEFAULT_BUCKETS = 64


def range_boundaries(df: DataFrame, column: str, n_buckets: int = DEFAULT_BUCKETS,
                     relative_error: float = 1e-3) -> list[float]:
    """Approximate quantile cut points of ``column`` (at most ``n_buckets - 1`` numbers).

    Only these few numbers reach the driver; they need not be exact, since any fixed
    cut points give exact totals -- they only decide how evenly the work is spread.
    """
    if n_buckets <= 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = df.approxQuantile(column, probs, relative_error)
    return sorted(set(float(c) for c in cuts))


def bucket_of(value: Column, boundaries: list[float]) -> Column:
    """Index of the key range holding ``value``: the number of cut points <= value."""
    if not boundaries:
        return F.lit(0)
    cuts = F.array(*[F.lit(b) for b in boundaries])
    return F.size(F.filter(cuts, lambda b: b <= value))


def running_totals(df: DataFrame, groups: list[str], bucket: str, order: str,
                   weights: dict[str, Column], through_peers: bool = False) -> DataFrame:
    """Add, per weight, the sum over rows of the same group ordered before this row.

    ``through_peers=False`` sums rows with a strictly smaller ``order`` value;
    ``True`` also includes rows with an equal value (this row among them). Groups are
    matched null-safely, so a null group is one group like any other.
    """
    names = list(weights)
    tmp = {n: f"_w_{n}" for n in names}
    data = df.withColumns({tmp[n]: weights[n] for n in names})
    part = [*groups, bucket]
    upto = Window.partitionBy(*part).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    peers = Window.partitionBy(*part, order)
    whole = Window.partitionBy(*part)
    local = {}
    for n in names:
        through = F.coalesce(F.sum(tmp[n]).over(upto), F.lit(0))
        local[f"_loc_{n}"] = through if through_peers else through - F.coalesce(F.sum(tmp[n]).over(peers), F.lit(0))
        local[f"_tot_{n}"] = F.coalesce(F.sum(tmp[n]).over(whole), F.lit(0))
    windowed = data.withColumns(local)

    per_bucket = windowed.groupBy(*part).agg(*[F.first(f"_tot_{n}").alias(f"_tot_{n}") for n in names])
    earlier = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *[F.col(c).alias(f"_k_{c}") for c in part],
        *[F.coalesce(F.sum(f"_tot_{n}").over(earlier), F.lit(0)).alias(f"_off_{n}") for n in names])
    cond = None
    for c in part:
        term = windowed[c].eqNullSafe(offsets[f"_k_{c}"])
        cond = term if cond is None else cond & term
    joined = windowed.join(offsets, cond, "left")
    out = joined.withColumns({n: F.col(f"_loc_{n}") + F.coalesce(F.col(f"_off_{n}"), F.lit(0)) for n in names})
    drop = [*tmp.values(), *[f"_loc_{n}" for n in names], *[f"_tot_{n}" for n in names],
            *[f"_off_{n}" for n in names], *[f"_k_{c}" for c in part]]
    return out.drop(*drop)


def sorted_index(df: DataFrame, order: list[Column], out: str = "index") -> DataFrame:
    """Add the 0-based position of each row in the global sort order (keys must be unique).

    The sort range-partitions the rows; ``monotonically_increasing_id`` then numbers
    rows in sorted order inside each partition, and each partition's offset is the
    count of rows in earlier partitions (a table with one row per partition). The
    numbered rows are written once, since sorting them again could cut the partitions
    elsewhere than where they were counted.
    """
    ranked = cut_lineage(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    ranked = ranked.withColumns({"_pid": F.shiftright(F.col("_mid"), 33),
                                 "_row": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))})
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        F.col("_pid").alias("_opid"),
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    # One row per partition of the sorted data: bounded by the partition count, so safe to broadcast.
    joined = ranked.join(F.broadcast(offsets), ranked["_pid"] == offsets["_opid"], "left")
    return joined.withColumn(out, (F.col("_row") + F.col("_off")).cast("bigint")).drop(
        "_mid", "_pid", "_row", "_opid", "_off")
