"""How well interest is predicted for listings posted after training, with a model refitted each week on the past only.

A listing is described by its own values and by what its manager's listings of earlier weeks were labelled. Both are
fixed once its week starts, so one table of features, partitioned by week, serves every fit.
"""

from __future__ import annotations

import logging
import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackframe.functions import listing_columns as lc
from stackframe.operators import metrics
from stackframe.operators.assemble import fill_zero
from stackframe.operators.joins import lookup_join
from stackframe.plans import listing_jobs
from stackframe.session import cut_lineage, scratch_path
from stackframe.sources.predictions import PROBABILITY_COLUMNS

log = logging.getLogger(__name__)

LISTING_COLUMNS = ["price", "bedrooms", "bathrooms", "created", "description", "features", "photos", "manager_id"]
OWN_FEATURES = ["log_price", "log_price_per_room", "num_photos", "num_features", "num_description_words", "created_hour"]
PAST_FEATURES = ["past_listings", *(f"past_{c}" for c in PROBABILITY_COLUMNS)]
# Fits that run at the same time.
WORKERS = 3


def monday(time: Column) -> Column:
    """The Monday of a time's week."""
    return F.date_sub(F.to_date(time), F.weekday(F.to_date(time)))


def _manager_past(rows: DataFrame) -> DataFrame:
    """For each manager and week with listings, the class counts of the manager's earlier weeks."""
    by_week = rows.where("manager_id is not null").groupBy("manager_id", "week").agg(
        F.count("*").alias("weight"), *[F.count_if(F.col("label") == k).alias(f"_{c}") for k, c in enumerate(PROBABILITY_COLUMNS)])
    # Counted first, so a manager has at most one row a week here.
    before = Window.partitionBy("manager_id").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    return by_week.select("manager_id", "week", "weight", *[F.sum(f"_{c}").over(before).alias(f"_{c}") for c in PROBABILITY_COLUMNS])


def weekly_features(listings: DataFrame) -> DataFrame:
    """Week, label and feature vector of the labelled listings whose time of creation is known."""
    rows = listings.where("label is not null and created is not null").withColumn("week", monday(F.col("created")))
    described = lookup_join(rows, _manager_past(rows), ["manager_id", "week"], "weight", "listing_id")
    own = lc.list_feature_columns() | lc.date_part_columns() | lc.room_price_columns()
    counts = {c: F.coalesce(f"_{c}", F.lit(0)) for c in PROBABILITY_COLUMNS}
    total = reduce(lambda a, b: a + b, counts.values())
    past = {"past_listings": F.log1p(total)} | {f"past_{c}": F.log((n + 1) / (total + len(counts))) for c, n in counts.items()}
    named = described.select("listing_id", "week", "label", *[own[c].alias(c) for c in OWN_FEATURES], *[v.alias(c) for c, v in past.items()])
    columns = [*OWN_FEATURES, *PAST_FEATURES]
    return VectorAssembler(inputCols=columns, outputCol="feature_vector").transform(fill_zero(named, columns)).select(
        "listing_id", "week", "label", "feature_vector")


def _scored_week(rows: DataFrame, week, n_train: int) -> DataFrame:
    """Probabilities of a week's rows from a model of all earlier rows."""
    past = rows.where(F.col("week") < F.lit(week)).select(F.col("label").cast("double").alias("label"), "feature_vector")
    # An average listing of each class makes sure that the model knows all classes, however short the past.
    average = past.agg(Summarizer.mean(F.col("feature_vector")).alias("feature_vector"))
    known = past.unionByName(average.select(F.explode(F.array(*[F.lit(float(k)) for k in range(len(PROBABILITY_COLUMNS))])).alias("label"), "feature_vector"))
    model = LogisticRegression(featuresCol="feature_vector", family="multinomial", regParam=1 / (n_train + 3), maxIter=500, tol=1e-10).fit(known)
    found = vector_to_array("probability")
    return model.transform(rows.where(F.col("week") == F.lit(week))).select(
        "week", "listing_id", F.lit(n_train).cast("long").alias("n_train"), "label", *[found[k].alias(c) for k, c in enumerate(PROBABILITY_COLUMNS)])


def backtest(listings: DataFrame) -> DataFrame:
    """Score each week's labelled listings with a model of the weeks before; the first week has none and is left out.

    The log loss of each week and of all is logged beside that of the class shares known at the time.
    """
    spark, path = listings.sparkSession, scratch_path(listings.sparkSession, "backtest")
    weekly_features(listings).write.partitionBy("week").parquet(path)
    rows = spark.read.parquet(path)
    counted = rows.groupBy("week").agg(*[F.count_if(F.col("label") == k).alias(c) for k, c in enumerate(PROBABILITY_COLUMNS)]).orderBy("week").collect()
    known, weeks = [0] * len(PROBABILITY_COLUMNS), {}
    for r in counted:
        if sum(known):
            weeks[r["week"]] = list(known)
        known = [n + r[c] for n, c in zip(known, PROBABILITY_COLUMNS, strict=True)]
    if not weeks:
        return _scored_nothing(rows)
    with ThreadPoolExecutor(WORKERS) as pool:
        parts = list(pool.map(lambda week: _scored_week(rows, week, sum(weeks[week])), weeks))
    scored = cut_lineage(reduce(DataFrame.unionByName, parts))
    _log_losses(scored, weeks)
    return scored


def _scored_nothing(rows: DataFrame) -> DataFrame:
    return rows.where("false").select("week", "listing_id", F.lit(0).cast("long").alias("n_train"), "label", *[F.lit(0.0).alias(c) for c in PROBABILITY_COLUMNS])


def _log_losses(scored: DataFrame, weeks: dict) -> None:
    loss = metrics.row_log_loss(F.col("label"), [F.col(c) for c in PROBABILITY_COLUMNS])
    sums = scored.groupBy("week", "label").agg(F.count("*").alias("n"), F.sum(loss).alias("loss")).collect()

    def report(name: str, chosen: list) -> None:
        n = sum(r["n"] for r in chosen)
        shares = sum(-r["n"] * math.log(max(weeks[r["week"]][r["label"]] / sum(weeks[r["week"]]), metrics.EPS)) for r in chosen)
        log.info("%s: log loss %.5f, of the class shares %.5f, over %d listings", name, sum(r["loss"] for r in chosen) / n, shares / n, n)

    for week in weeks:
        report(str(week), [r for r in sums if r["week"] == week])
    report("all weeks", sums)


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities of each labelled listing from a model of the weeks before its own."""
    return backtest(listing_jobs.current(spark, data_dir, LISTING_COLUMNS))
