"""Fitted encoders over categorical, numeric and tag columns.

Every encoder works on a *long* table ``(key, column, value)`` so that any number of
source columns costs one aggregation and one join, not one per column. Vocabularies
are DataFrames; only bounded things (a top-N token list, per-column cut points) reach
the driver. Ranks over a vocabulary are exact and distributed (range-sorted, never an
unpartitioned window).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackframe.functions.normal import inverse_normal_cdf
from stackframe.operators.joins import lookup_join
from stackframe.operators.running import DEFAULT_BUCKETS, running_totals, sorted_index


def to_long(df: DataFrame, key: str, columns: list[str], value_type: str = "string") -> DataFrame:
    """``(key, column, value)`` rows, one per source row and column (nulls kept)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(value_type).alias("value"))
                      for c in columns])
    return df.select(key, F.inline(pairs))


def to_wide(long: DataFrame, key: str, value: str, columns: list[str], names: dict[str, str]) -> DataFrame:
    """Back from long to one row per key: column ``names[c]`` holds ``value`` of column ``c``.

    One shuffle by key gathers each key's ``column -> value`` pairs into a map, and each
    output column is a lookup in it. (A conditional aggregate per column would test
    every column name on every row, and a pivot would shuffle the long rows twice.)
    A key whose values are all null still gets its row, with nulls.
    """
    pair = F.when(F.col(value).isNotNull(), F.struct(F.col("column"), F.col(value)))
    gathered = long.groupBy(key).agg(F.map_from_entries(F.collect_list(pair)).alias("_values"))
    return gathered.select(key, *[F.col("_values")[c].alias(names[c]) for c in columns])


def value_counts(long: DataFrame) -> DataFrame:
    """Occurrences of each non-null ``(column, value)``; partial counts combine map-side."""
    return long.filter(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def _rank_within_column(vocab: DataFrame, order: list[Column], out: str) -> DataFrame:
    """0-based rank of each vocabulary row inside its ``column`` under ``order``."""
    indexed = sorted_index(vocab, [F.col("column"), *order], "_gidx")
    firsts = indexed.groupBy(F.col("column").alias("_c")).agg(F.min("_gidx").alias("_first"))
    # One row per encoded source column: a handful of rows, safe to broadcast.
    joined = indexed.join(F.broadcast(firsts), indexed["column"] == firsts["_c"])
    return joined.withColumn(out, (F.col("_gidx") - F.col("_first")).cast("int")).drop("_gidx", "_c", "_first")


def frequency_codes(long: DataFrame, min_obs: int) -> DataFrame:
    """Vocabulary ``(column, value, n, code)``: values seen ``min_obs``+ times get codes
    1, 2, ... by count descending, then value ascending."""
    frequent = value_counts(long).filter(F.col("n") >= min_obs)
    ranked = _rank_within_column(frequent, [F.desc("n"), F.asc("value")], "rank0")
    return ranked.withColumn("code", F.col("rank0") + 1).drop("rank0")


def sorted_codes(long: DataFrame) -> DataFrame:
    """Vocabulary ``(column, value, n, code)``: distinct non-null values get 0..n-1 in sorted order."""
    return _rank_within_column(value_counts(long), [F.asc("value")], "code")


def _lookup(long: DataFrame, vocab: DataFrame, fields: list[str]) -> DataFrame:
    """Add ``fields`` of each row's value. One value may fill most of a column, as zeros do after filling."""
    key = next(c for c in long.columns if c not in ("column", "value"))
    vocab = vocab.select("column", "value", F.col("n").alias("_n"), *[F.col(f).alias(f"_{f}_") for f in fields])
    found = lookup_join(long, vocab, ["column", "value"], "_n", key)
    return found.select(*long.columns, *[F.col(f"_{f}_").alias(f) for f in fields])


def encode_rare_codes(df: DataFrame, key: str, columns: list[str], min_obs: int = 10,
                      suffix: str = "_code") -> DataFrame:
    """``<col><suffix>``: frequency code, 0 for values seen under ``min_obs`` times and null."""
    long = to_long(df, key, columns)
    coded = _lookup(long, frequency_codes(long, min_obs), ["code"]).withColumn(
        "code", F.coalesce(F.col("code"), F.lit(0)))
    return to_wide(coded, key, "code", columns, {c: f"{c}{suffix}" for c in columns})


def encode_sorted_codes(df: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Codes 0..n-1 in sorted value order per column (``columns`` maps source to output name)."""
    long = to_long(df, key, list(columns))
    coded = _lookup(long, sorted_codes(long), ["code"])
    return to_wide(coded, key, "code", list(columns), columns)


def one_hot_rare(df: DataFrame, key: str, columns: list[str], min_obs: int = 10) -> DataFrame:
    """Long sparse one-hot rows ``(key, column, slot, value=1.0)`` for frequent values only.

    Slot = frequency code - 1; rare and null values have no row. The width of a
    column's indicator block is its number of frequent values.
    """
    long = to_long(df, key, columns)
    hit = _lookup(long, frequency_codes(long, min_obs), ["code"]).filter(F.col("code").isNotNull())
    return hit.select(key, "column", (F.col("code") - 1).cast("int").alias("slot"), F.lit(1.0).alias("value"))


def count_encode(df: DataFrame, key: str, columns: list[str], cap: int | None = 10,
                 suffix: str = "_ct") -> DataFrame:
    """``<col><suffix>`` = min(number of rows with exactly this value, cap); null stays null."""
    long = to_long(df, key, columns)
    counted = _lookup(long, value_counts(long), ["n"])
    value = F.when(F.col("n").isNotNull(), F.least(F.col("n"), F.lit(cap).cast("bigint"))) if cap is not None \
        else F.col("n")
    return to_wide(counted.withColumn("n", value), key, "n", columns, {c: f"{c}{suffix}" for c in columns})


def rank_gauss(df: DataFrame, key: str, columns: list[str], suffix: str = "_rg",
               n_buckets: int = DEFAULT_BUCKETS, accuracy: int = 1000) -> DataFrame:
    """Map each column through Phi^-1(0.998 F(x) + 0.001), F the empirical CDF.

    F(x) is the share of non-null values <= x (ties share the upper value). The
    cumulative counts are exact running totals over per-column value ranges, whose
    cut points (approximate quantiles of the distinct values) only balance the work.
    """
    long = to_long(df, key, columns, "double").withColumn(
        "value", F.when(~F.isnan("value"), F.col("value")))
    counts = value_counts(long)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = F.percentile_approx("value", probs, accuracy) if probs else F.array().cast("array<double>")
    # One row per mapped column (its cut points and total): bounded by the column count.
    per_column = counts.groupBy(F.col("column").alias("_pc")).agg(cuts.alias("_cuts"), F.sum("n").alias("_total"))
    keyed = counts.join(F.broadcast(per_column), counts["column"] == per_column["_pc"]).withColumn(
        "_bucket", F.size(F.filter("_cuts", lambda b: b <= F.col("value")))).drop("_pc", "_cuts")
    cum = running_totals(keyed, ["column"], "_bucket", "value", {"_upto": F.col("n")}, through_peers=True)
    mapped = cum.select("column", "value", "n",
                        inverse_normal_cdf(0.998 * F.col("_upto") / F.col("_total") + 0.001).alias("rg"))
    out = _lookup(long, mapped, ["rg"])
    return to_wide(out, key, "rg", columns, {c: f"{c}{suffix}" for c in columns})


def top_tokens(tokens_df: DataFrame, tokens: str, n: int) -> list[str]:
    """The ``n`` most frequent tokens (ties by token ascending); a bounded list for the driver."""
    counted = tokens_df.select(F.explode(tokens).alias("token")).groupBy("token").count()
    return [r["token"] for r in counted.orderBy(F.desc("count"), F.asc("token")).limit(n).collect()]


def token_counts(df: DataFrame, key: str, tokens: str, vocabulary: list[str], prefix: str = "tag_") -> DataFrame:
    """Long counts ``(key, name, count)`` of vocabulary tokens per row; zero counts are absent."""
    vocab = F.array(*[F.lit(t) for t in vocabulary]) if vocabulary else F.array().cast("array<string>")
    hits = df.select(key, F.explode(F.filter(F.col(tokens), lambda t: F.array_contains(vocab, t))).alias("token"))
    return hits.groupBy(key, "token").agg(F.count(F.lit(1)).alias("count")).select(
        key, F.concat(F.lit(prefix), F.col("token")).alias("name"), "count")


def fixed_token_columns(tokens: Column, vocabulary: list[str], prefix: str = "tag_") -> dict[str, Column]:
    """One count column per listed token (0 when absent), in list order."""
    return {f"{prefix}{t}": F.size(F.filter(tokens, lambda x: x == F.lit(t))) for t in vocabulary}
