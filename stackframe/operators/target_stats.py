"""Out-of-fold entity statistics of the label (target statistics without leakage).

A row's statistics come from its *pool*: labelled rows of the same entity in other
folds; for an unlabelled row (fold -1), all labelled rows of the entity.

Plan: every labelled row is copied once to each *view* it belongs to -- view -1 (the
view of unlabelled rows) and every fold other than its own. One ``groupBy(entity,
view)`` then computes any aggregate for all pools at once, with Spark's partial
aggregation combining copies before the shuffle, and a left join on
``(entity, fold = view)`` hands each row the statistics of its pool. Changing labels
in fold f cannot change a value of a row in f, because view f never contains fold f.
Entities with no pool (null entity, unseen entity) keep nulls.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Class suffixes and label codes, in code order.
CLASSES = (("l", 0), ("m", 1), ("h", 2))


@dataclass
class PoolStat:
    """An aggregate over a pool (``aggs``) plus row-level columns computed after the join
    (``finish``, evaluated in order; each may refer to earlier outputs)."""

    aggs: Callable[[str], list[Column]]
    finish: Callable[[str], list[tuple[str, Column]]] = field(default=lambda prefix: [])
    outputs: Callable[[str], list[str]] = field(default=lambda prefix: [])
    helpers: Callable[[str], list[str]] = field(default=lambda prefix: [])


def _in_class(label: Column, code: int, value: Column) -> Column:
    return F.when(label == code, value)


def class_counts(label: str = "label", absent_class: str = "null") -> PoolStat:
    """``<p>_<c>_count``, ``<p>_<c>_frac`` and ``<p>_quality`` = 2 x high + medium fraction.

    With ``absent_class='null'`` a class missing from the pool gives a null count
    (and so a null fraction and quality); with ``'zero'`` it gives 0.
    """
    y = F.col(label)

    def aggs(p: str) -> list[Column]:
        out = [F.count(F.lit(1)).alias(f"{p}_pool_n")]
        for c, code in CLASSES:
            counted = F.sum(_in_class(y, code, F.lit(1)))
            if absent_class == "zero":
                counted = F.coalesce(counted, F.lit(0).cast("bigint"))
            out.append(counted.alias(f"{p}_{c}_count"))
        return out

    def finish(p: str) -> list[tuple[str, Column]]:
        fr = [(f"{p}_{c}_frac", F.try_divide(F.col(f"{p}_{c}_count").cast("double"), F.col(f"{p}_pool_n")))
              for c, _ in CLASSES]
        quality = 2.0 * F.col(f"{p}_h_frac") + F.col(f"{p}_m_frac")
        return fr + [(f"{p}_quality", quality)]

    def outputs(p: str) -> list[str]:
        return ([f"{p}_{c}_count" for c, _ in CLASSES] + [f"{p}_{c}_frac" for c, _ in CLASSES]
                + [f"{p}_quality"])

    return PoolStat(aggs, finish, outputs, helpers=lambda p: [f"{p}_pool_n"])


def class_means(measures: dict[str, Column], label: str = "label", stat: str = "avg") -> PoolStat:
    """``<p>_<c>_<stat>_<name>``: per-class mean of each measure over non-null pool values."""
    y = F.col(label)

    def aggs(p: str) -> list[Column]:
        return [F.avg(_in_class(y, code, m)).alias(f"{p}_{c}_{stat}_{n}")
                for n, m in measures.items() for c, code in CLASSES]

    return PoolStat(aggs, outputs=lambda p: [f"{p}_{c}_{stat}_{n}" for n in measures for c, _ in CLASSES])


def class_ranges(measures: dict[str, Column], label: str = "label") -> PoolStat:
    """``<p>_<c>_range_<name>``: max - min per class (0 for one value, null for none)."""
    y = F.col(label)

    def aggs(p: str) -> list[Column]:
        return [(F.max(_in_class(y, code, m)) - F.min(_in_class(y, code, m))).alias(f"{p}_{c}_range_{n}")
                for n, m in measures.items() for c, code in CLASSES]

    return PoolStat(aggs, outputs=lambda p: [f"{p}_{c}_range_{n}" for n in measures for c, _ in CLASSES])


def class_stddevs(measures: dict[str, Column], label: str = "label") -> PoolStat:
    """``<p>_<c>_std_<name>``: sample standard deviation per class, null under two values."""
    y = F.col(label)

    def aggs(p: str) -> list[Column]:
        return [F.stddev_samp(_in_class(y, code, m)).alias(f"{p}_{c}_std_{n}")
                for n, m in measures.items() for c, code in CLASSES]

    return PoolStat(aggs, outputs=lambda p: [f"{p}_{c}_std_{n}" for n in measures for c, _ in CLASSES])


def shifted_lognormal_density(x: Column, mean: Column, std: Column) -> Column:
    """Density used by the class likelihoods: with z = x - std,
    exp(-ln(z)^2 / (2 mean^2)) / (mean z sqrt(2 pi)) for z > 0, else 0."""
    z = x - std
    dens = F.exp(-F.pow(F.log(z), 2) / (2.0 * mean * mean)) / (mean * z * math.sqrt(2 * math.pi))
    return F.when(z > 0, dens).otherwise(F.lit(0.0))


def normal_density(x: Column, mean: Column, std: Column) -> Column:
    return F.exp(-F.pow((x - mean) / std, 2) / 2.0) / (std * math.sqrt(2 * math.pi))


def class_likelihood(name: str, x: Column, label: str = "label", density: str = "shifted_lognormal") -> PoolStat:
    """``<p>_prob_<c>_given_<name>``: each class's density of the row's x, normalised.

    Uses the pool's per-class mean and sample std of x. All three are null when a class
    has fewer than two pool values, x is null or the densities sum to 0.
    """
    y = F.col(label)
    dens_fn = shifted_lognormal_density if density == "shifted_lognormal" else normal_density

    def aggs(p: str) -> list[Column]:
        out = []
        for c, code in CLASSES:
            out += [F.avg(_in_class(y, code, x)).alias(f"_{p}_{c}_lk_mean_{name}"),
                    F.stddev_samp(_in_class(y, code, x)).alias(f"_{p}_{c}_lk_std_{name}"),
                    F.count(_in_class(y, code, x)).alias(f"_{p}_{c}_lk_n_{name}")]
        return out

    def finish(p: str) -> list[tuple[str, Column]]:
        dens = {c: dens_fn(x, F.col(f"_{p}_{c}_lk_mean_{name}"), F.col(f"_{p}_{c}_lk_std_{name}"))
                for c, _ in CLASSES}
        total = dens["l"] + dens["m"] + dens["h"]
        enough = None
        for c, _ in CLASSES:
            ok = F.coalesce(F.col(f"_{p}_{c}_lk_n_{name}"), F.lit(0)) >= 2
            enough = ok if enough is None else enough & ok
        valid = enough & x.isNotNull() & (total > 0)
        return [(f"{p}_prob_{c}_given_{name}", F.when(valid, dens[c] / total)) for c, _ in CLASSES]

    def helpers(p: str) -> list[str]:
        return [f"_{p}_{c}_lk_{s}_{name}" for c, _ in CLASSES for s in ("mean", "std", "n")]

    return PoolStat(aggs, finish, outputs=lambda p: [f"{p}_prob_{c}_given_{name}" for c, _ in CLASSES],
                    helpers=helpers)


def add_out_of_fold_stats(rows: DataFrame, entity: str, prefix: str, stats: list[PoolStat],
                          n_folds: int, fold: str = "fold", label: str = "label") -> DataFrame:
    """Add every statistic in ``stats`` for ``entity``, computed out of fold, in one pass.

    ``rows`` need ``entity``, ``fold`` (-1 for unlabelled rows) and ``label``; the pool
    is the labelled rows (``fold >= 0`` and a label) with a non-null entity.
    """
    pool = rows.filter(F.col(label).isNotNull() & (F.col(fold) >= 0) & F.col(entity).isNotNull())
    views = F.filter(F.sequence(F.lit(-1), F.lit(n_folds - 1)), lambda v: v != F.col(fold))
    copies = pool.withColumn("_view", F.explode(views))
    aggs = [a for s in stats for a in s.aggs(prefix)]
    by_view = copies.groupBy(F.col(entity).alias("_entity"), "_view").agg(*aggs)
    joined = rows.join(by_view, (rows[entity] == by_view["_entity"]) & (rows[fold] == by_view["_view"]), "left")
    joined = joined.drop("_entity", "_view")
    for s in stats:
        for name, col in s.finish(prefix):
            joined = joined.withColumn(name, col)
    helpers = [h for s in stats for h in s.helpers(prefix)]
    return joined.drop(*helpers)


def stat_outputs(prefix: str, stats: list[PoolStat]) -> list[str]:
    return [o for s in stats for o in s.outputs(prefix)]
