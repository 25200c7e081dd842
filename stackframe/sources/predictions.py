"""Stored model outputs: per-listing class probabilities of earlier runs and the run settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Probability columns, always in label-code order (low 0, medium 1, high 2).
PROBABILITY_COLUMNS = ("low", "medium", "high")

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("listing_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("medium", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
])

MODEL_RUNS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("algorithm", T.StringType()),
    T.StructField("feature_set", T.StringType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("inverse_reg", T.DoubleType()),
    T.StructField("n_folds", T.IntegerType()),
])


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PREDICTIONS_SCHEMA).parquet(path)


def read_model_runs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_RUNS_SCHEMA).parquet(path)


def model_names(runs: DataFrame, level: int) -> list[str]:
    """Names of the runs at ``level``, sorted. The run table holds one row per model
    setting -- a handful of rows -- so the list is small enough for the driver."""
    rows = runs.filter(F.col("level") == level).select("model").distinct().orderBy("model").collect()
    return [r["model"] for r in rows]


def averaged_predictions(preds: DataFrame) -> DataFrame:
    """One row per (model, listing_id): the mean of each probability over repeated rows.

    Repeated rows of one pair are copies, so ``split`` and ``fold`` are taken as the
    smallest value, which is then the only one.
    """
    return preds.groupBy("model", "listing_id").agg(
        F.min("split").alias("split"), F.min("fold").alias("fold"),
        *[F.avg(c).alias(c) for c in PROBABILITY_COLUMNS])
