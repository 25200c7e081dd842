"""Mixing sources to target weights over a training run.

Each source has a weight schedule over training time, from 0 to 1. Its integral gives the
source's share of all words; a share stops at a number of repeats of the source and the
excess goes to the others by weight. A document's place in its source's stream of words is
turned into a training position by inverting the source's cumulative demand, so early and
late stages of training see the mix that the schedule asks for.

Scale: a source may hold a third of all rows, so running totals are taken in 4,096 hash
ranges per source, whose totals are added up apart. Only one total per source reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 4096
MOST_REPEATS = 3

#: A schedule: (training time, weight) knots from time 0 to time 1, joined by straight lines.
Schedule = Sequence[tuple[float, float]]


def schedule_pieces(schedule: Schedule) -> list[tuple[float, float, float, float, float]]:
    """Straight pieces of a schedule as (demand before it, demand after it, start time, start weight, slope)."""
    pieces, before = [], 0.0
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:], strict=False):
        if t1 > t0:
            after = before + (w0 + w1) / 2 * (t1 - t0)
            pieces.append((float(before), float(after), float(t0), float(w0), (w1 - w0) / (t1 - t0)))
            before = after
    return pieces


def share_out(sizes: dict, weights: dict, repeats: float = MOST_REPEATS) -> dict:
    """Split the sum of all sizes by weight; a source over ``repeats`` times its size stops there
    and the excess is shared by weight among the rest, until none is above."""
    targets = dict.fromkeys(sizes, 0.0)
    left, open_ = float(sum(sizes.values())), {s for s in sizes if weights[s] > 0}
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total > repeats * sizes[s]}
        if not full:
            targets |= {s: left * weights[s] / total for s in open_}
            break
        targets |= {s: float(repeats * sizes[s]) for s in full}
        left -= sum(repeats * sizes[s] for s in full)
        open_ -= full
    return targets


def mix_sources(docs: DataFrame, size, schedule_of: Callable[[int, str | None], Schedule], repeats: int = MOST_REPEATS) -> DataFrame:
    """Decide how often, and when in training, each document is read.

    ``size`` is a column expression for a document's words. ``schedule_of(k, source)`` gives the
    schedule of the k-th source in code-point order, null last. Returns the input row as the struct
    ``document`` (so that its own columns can't clash), with size, source_size, target, copies,
    taken (size x copies) and positions (a training time in [0, 1) per copy, empty if left out).

    Documents of a source follow each other by a hash of their id, again and again, until the
    target is met to half a document. Equal rows may swap places; the result is the same. A document
    without words takes nothing; a table without words takes nothing at all.
    """
    rows = docs.select(F.struct("*").alias("document"), F.coalesce(size, F.lit(0)).cast("long").alias("size")).select(
        "*", F.col("document.source").alias("source"), F.xxhash64("document.doc_id").alias("place"))
    rows = rows.withColumn("range", F.shiftrightunsigned("place", 64 - RANGES.bit_length() + 1))
    totals = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    sizes = {r.source: r.words for r in totals.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    pieces = {s: schedule_pieces(schedule_of(k, s)) for k, s in enumerate(order)}
    targets = share_out(sizes, {s: pieces[s][-1][1] if pieces[s] else 0.0 for s in order}, repeats)
    plan = docs.sparkSession.createDataFrame(
        [(s, int(sizes[s]), float(targets[s]), pieces[s]) for s in order],
        "source string, source_size long, target double, pieces array<struct<low:double,high:double,time:double,weight:double,slope:double>>")

    before = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = totals.select(F.col("source").alias("of"), F.col("range").alias("at"), before.alias("before")).join(
        plan, F.col("of").eqNullSafe(plan.source)).drop("source")
    within = Window.partitionBy("source", "range").orderBy("place", "document.doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
    copy_starts = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda k: k * F.col("source_size") + F.col("before") + F.col("within"))
    taken = placed.withColumn("starts", F.filter(copy_starts, lambda at: (F.col("size") > 0) & (at + F.col("size") / 2 <= F.col("target"))))

    def training_time(at):
        demand = F.least(at / F.col("target"), F.lit(1.0)) * F.element_at("pieces", -1)["high"]
        piece = F.get(F.filter("pieces", lambda p: demand <= p["high"]), F.lit(0))
        rest = demand - piece["low"]
        # The time at which the area under a straight line reaches `rest`, in the form that also holds for a flat line.
        root = F.sqrt(F.greatest(piece["weight"] * piece["weight"] + 2 * piece["slope"] * rest, F.lit(0.0)))
        return F.least(piece["time"] + F.when(rest > 0, 2 * rest / (piece["weight"] + root)).otherwise(0.0), F.lit(1.0))

    return taken.select("document", "size", "source_size", "target", F.size("starts").alias("copies"),
                        (F.size("starts") * F.col("size")).alias("taken"), F.transform("starts", training_time).alias("positions"))


def training_order(mixed: DataFrame) -> DataFrame:
    """One row per copy with its ``position``, range-sorted into the order in which training reads them."""
    return mixed.select("document", F.explode("positions").alias("position")).orderBy("position", "document.doc_id")
