"""Deal documents into shards of exact size, in uniformly random order.

Where a global shuffle would sort all rows by one random key, this one first decides how many rows
go from each partition to each shard. Those counts form the communication matrix. Its rows add up to the
partitions and its columns to the shards, and it is drawn as a random shuffle would fill it: by
hypergeometric draws, halving the set of partitions again and again. Then every partition shuffles
its own rows, sends the first of them to the first shard and so on, and the shards shuffle
what they got.

Scale: the matrix has one row per partition, however many documents there are. Shards are sorted in
ranges, so a shard may be larger than a task can hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackframe.llm.ordering import numbered, partition_of, place_in_partition
from stackframe.llm.text import stored

#: Halvings of the set of partitions after which the halves are spread over the cluster.
SPREAD_AFTER = 8


def _walk(places: Column, ratio, start: Column, target: Column) -> Column:
    """Add up the weights of outcomes in turn, each ``ratio(place)`` times the last, from ``start`` on.
    Returns the sum, and how many outcomes end at or below ``target``."""
    def step(state: Column, place: Column) -> Column:
        weight = state["weight"] * ratio(place)
        total = state["total"] + weight
        return F.struct(weight.alias("weight"), total.alias("total"),
                        (state["passed"] + F.when(total <= target, 1).otherwise(0)).cast("long").alias("passed"))

    first = F.struct(F.lit(1.0).alias("weight"), start.cast("double").alias("total"), F.lit(0).cast("long").alias("passed"))
    return F.aggregate(places, first, step)


def _with(value: Column, use) -> Column:
    """Name a value inside an expression, so that it is computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def hypergeometric(population: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` items are marked, when they are drawn without replacement from
    ``population`` items of which ``marked`` are; ``chance`` is a uniform number in [0, 1).

    Weights are taken relative to the likeliest count and reach ten standard deviations (and 20
    counts) to both sides; all counts beyond weigh less than a double can tell.
    """
    lowest = F.greatest(F.lit(0), drawn - (population - marked))
    highest = F.least(drawn, marked)
    likeliest = F.floor((drawn + 1.0) * (marked + 1.0) / (population + 2.0))
    share = marked / F.greatest(population, F.lit(1))
    reach = F.ceil(10 * F.sqrt(drawn * share * F.greatest(1 - share, F.lit(0.0)))) + 20

    def pick(at: Column) -> Column:
        mode, rest = at["mode"], population - marked - drawn
        up = lambda k: (marked - k + 1.0) * (drawn - k + 1.0) / (k * (rest + k + 0.0))
        down = lambda k: (k + 1.0) * (rest + k + 1.0) / ((marked - k + 0.0) * (drawn - k))
        above = F.when(at["top"] > mode, F.sequence(mode + 1, at["top"])).otherwise(F.array().cast("array<bigint>"))
        below = F.when(at["bottom"] < mode, F.sequence(mode - 1, at["bottom"])).otherwise(F.array().cast("array<bigint>"))
        nowhere = F.lit(-1.0)

        def choose(sums: Column) -> Column:
            target = chance * (1 + sums["above"] + sums["below"])
            higher = mode + 1 + _walk(above, up, F.lit(1.0), target)["passed"]
            lower = mode - 1 - _walk(below, down, 1 + sums["above"], target)["passed"]
            return F.when(target < 1, mode).when(target < 1 + sums["above"], F.least(higher, at["top"])).otherwise(F.greatest(lower, at["bottom"]))

        return _with(F.struct(_walk(above, up, F.lit(0.0), nowhere)["total"].alias("above"),
                              _walk(below, down, F.lit(0.0), nowhere)["total"].alias("below")), choose)

    mode = F.greatest(lowest, F.least(highest, likeliest)).cast("long")
    return _with(F.struct(mode.alias("mode"), F.least(highest, mode + reach).cast("long").alias("top"),
                          F.greatest(lowest, mode - reach).cast("long").alias("bottom")), pick).cast("long")


def _share_of_half(room: Column, rows: Column, seed: Column) -> Column:
    """How much of each shard's ``room`` is filled by ``rows`` rows drawn from all that fill it."""
    def step(state: Column, k: Column) -> Column:
        size = F.get(room, k)
        chance = F.shiftrightunsigned(F.xxhash64(seed, k), 11) / F.lit(float(1 << 53))
        return _with(hypergeometric(state["population"], size, state["rows"], chance), lambda taken: F.struct(
            (state["population"] - size).alias("population"), (state["rows"] - taken).alias("rows"),
            F.concat(state["taken"], F.array(taken)).alias("taken")))

    start = F.struct(_total(room).alias("population"), rows.alias("rows"), F.array().cast("array<bigint>").alias("taken"))
    return F.aggregate(F.sequence(F.lit(0), F.size(room) - 1), start, step, lambda state: state["taken"])


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda total, n: total + n)


def communication_matrix(sizes: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Draw how many rows each partition sends to each shard.

    ``sizes`` has one row per partition, with ``piece`` and ``rows``. Returns ``piece`` and ``counts``,
    an array with one count per shard. Shards get equally many rows, the first ones one more where
    they don't divide.
    """
    rows = F.sum("rows")
    nodes = sizes.groupBy().agg(F.sort_array(F.collect_list(F.struct("piece", "rows"))).alias("pieces"), rows.alias("rows")).where(
        "rows > 0").select("pieces", F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda k: F.floor(
            (F.col("rows") + shards - 1 - k) / shards).cast("long")).alias("room"))
    for level in range(max(sizes.count() - 1, 0).bit_length()):
        half = F.floor(F.size("pieces") / 2).cast("int")
        nodes = nodes.select("room", F.slice("pieces", F.lit(1), half).alias("left"),
                             F.slice("pieces", half + 1, F.size("pieces")).alias("right"))
        drawn = _share_of_half(F.col("room"), _total(F.transform("left", lambda p: p["rows"])),
                               F.xxhash64(F.lit(seed), F.lit(level), F.get("right", F.lit(0))["piece"]))
        nodes = nodes.withColumn("drawn", drawn).select(F.explode(F.array(
            F.struct(F.col("left").alias("pieces"), F.col("drawn").alias("room")),
            F.struct(F.col("right").alias("pieces"), F.zip_with("room", "drawn", lambda a, b: a - b).alias("room")))).alias("half"))
        nodes = nodes.select("half.*").where(F.size("pieces") > 0)
        if level == SPREAD_AFTER:
            nodes = nodes.repartition(F.get("pieces", F.lit(0))["piece"])
    return nodes.select(F.get("pieces", F.lit(0))["piece"].alias("piece"), F.col("room").alias("counts"))


def deal_into_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal all rows of a table into ``shards`` shards whose sizes differ by one at most.

    Returns each input row as the struct ``document`` (so that its own columns can't clash), with
    ``shard`` and ``slot``, its place in the shard from 0 without gaps. Any order of the documents is equally likely.

    The shuffle depends on the rows' values, the seed and how the table is cut into partitions, so
    reruns over the same files agree. Nulls and empty texts are values like others; equal rows may swap
    places, with the same result. An empty table gives no rows, and a table of fewer rows than shards
    leaves some shards empty. Select only the columns needed: all of them are shuffled.
    """
    values = [F.col("document").getField(f.name) for f in docs.schema
              if not any(kind in f.dataType.simpleString() for kind in ("map<", "variant"))]
    lot = lambda turn: F.xxhash64(F.lit(seed), F.lit(turn), *values)
    rows = stored(docs.select(F.struct("*").alias("document")).withColumn("lot", lot("first")).sortWithinPartitions("lot").select(
        "document", F.monotonically_increasing_id().alias("place")), "shuffled-partitions", "zstd")
    sizes = rows.groupBy(partition_of(F.col("place")).alias("piece")).agg(F.count("*").alias("rows"))
    # Written, so that Spark knows the matrix's size when it chooses how to join it.
    matrix = stored(communication_matrix(sizes, shards, seed), "communication-matrix")
    ends = F.transform(F.sequence(F.lit(1), F.lit(shards)), lambda k: _total(F.slice("counts", F.lit(1), k)))
    dealt = rows.join(matrix.select("piece", ends.alias("ends")), partition_of(F.col("place")) == F.col("piece")).select(
        "document", F.size(F.filter("ends", lambda end: end <= place_in_partition(F.col("place")))).alias("shard"), lot("second").alias("lot"))
    return numbered(dealt, "shard", ["lot"]).select("document", "shard", F.col("number").alias("slot"))
