"""Exact places in an order that no single task sees whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackframe.llm.text import stored

#: ``monotonically_increasing_id`` holds the partition above this many bits and the row's place in it below.
PLACE_BITS = 33


def partition_of(place: Column) -> Column:
    return F.shiftrightunsigned(place, PLACE_BITS)


def place_in_partition(place: Column) -> Column:
    return place.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def numbered(rows: DataFrame, group: str, order: list[Column | str]) -> DataFrame:
    """Add ``number``, each row's place from 0 in the order of its group, ``group_size``, and ``piece``,
    the range of the sorted table that holds the row.

    The rows are sorted by group and order into ranges, so a group of any size is spread over many
    tasks. They are written once; what comes before a range is added up from one row per range and
    group. A null group is a group like any other. Rows that are equal in ``order`` follow each
    other in any order. An empty table stays empty.
    """
    placed = stored(rows.orderBy(F.col(group).asc_nulls_first(), *order).withColumn("place", F.monotonically_increasing_id()), "numbered", "zstd")
    pieces = placed.groupBy(F.col(group).alias("of_group"), partition_of(F.col("place")).alias("piece")).agg(
        F.min("place").alias("first_place"), F.count("*").alias("rows"))
    whole = Window.partitionBy("of_group")
    before = F.coalesce(F.sum("rows").over(whole.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Written, so that Spark knows their size and need not shuffle the rows again to join a few starts.
    starts = stored(pieces.select("of_group", "piece", (before - F.col("first_place")).alias("shift"), F.sum("rows").over(whole).alias("group_size")), "starts")
    same = F.col(group).eqNullSafe(F.col("of_group")) & (partition_of(F.col("place")) == F.col("piece"))
    return placed.join(starts, same).withColumn("number", F.col("place") + F.col("shift")).drop("place", "of_group", "shift")
