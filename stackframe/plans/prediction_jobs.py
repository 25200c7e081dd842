"""Jobs over stored model outputs: key checks, the level-two input table, submissions and
out-of-fold losses. Each takes ``(spark, data_dir)`` with ``listings``, ``model_predictions``
and ``model_runs`` as Parquet tables in ``data_dir``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackframe.operators import metrics, stacking
from stackframe.plans.listing_jobs import current
from stackframe.session import table_path
from stackframe.sources import exports
from stackframe.sources.listings import CURRENT_LISTINGS_CTE
from stackframe.sources.predictions import (
    PROBABILITY_COLUMNS, averaged_predictions, model_names, read_model_runs, read_predictions,
)

log = logging.getLogger(__name__)

DEFAULT_SUBMISSION_MODEL = "gb_d6_r02_f6a"


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_predictions(spark, table_path(data_dir, "model_predictions"))


def base_models(spark: SparkSession, data_dir: str, level: int = 1) -> list[str]:
    return model_names(read_model_runs(spark, table_path(data_dir, "model_runs")), level)


def listing_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: how its prediction keys cover the current listings (lost, added, repeated,
    split mismatches)."""
    cur = current(spark, data_dir, [])
    expected = cur.count()
    return stacking.key_integrity(cur, _predictions(spark, data_dir), expected)


def stack_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, split and fold of each current listing beside every base model's probabilities."""
    models = base_models(spark, data_dir)
    return stacking.stack_rows(current(spark, data_dir, []), _predictions(spark, data_dir), models)


def write_stack_input(spark: SparkSession, data_dir: str, out_path: str) -> dict[str, int]:
    """Write the level-two input table to ``out_path`` (Parquet) and return, per base model,
    how many current listings have no prediction from it."""
    models = base_models(spark, data_dir)
    stack_input(spark, data_dir).write.mode("overwrite").parquet(out_path)
    stored = spark.read.parquet(out_path)
    missing = {r["model"]: r["missing"] for r in stacking.missing_per_model(stored, models).collect()}
    log.info("listings without a prediction, per base model: %s", missing)
    return missing


def submission_rows(spark: SparkSession, data_dir: str, model: str = DEFAULT_SUBMISSION_MODEL) -> DataFrame:
    """Test listings' stored probabilities from ``model`` (repeated rows averaged)."""
    tests = current(spark, data_dir, []).filter(F.col("split") == "test").select("listing_id")
    preds = _predictions(spark, data_dir).filter(F.col("model") == model)
    probs = preds.groupBy("listing_id").agg(*[F.avg(c).alias(c) for c in PROBABILITY_COLUMNS])
    return tests.join(probs, "listing_id", "inner").select("listing_id", *PROBABILITY_COLUMNS)


def submission_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows a submission of the default model holds."""
    return submission_rows(spark, data_dir)


def write_submission(spark: SparkSession, data_dir: str, out_path: str,
                     model: str = DEFAULT_SUBMISSION_MODEL) -> int:
    """Write the submission as gzip CSV with header; return the number of test listings
    the model has no prediction for (logged)."""
    rows = submission_rows(spark, data_dir, model)
    exports.write_csv(rows, out_path, compression="gzip")
    tests = current(spark, data_dir, []).filter(F.col("split") == "test").select("listing_id")
    missing = tests.join(rows.select("listing_id"), "listing_id", "left_anti").count()
    log.info("test listings without a prediction from %s: %d", model, missing)
    return missing


def prediction_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss of each model's out-of-fold predictions per fold and pooled (fold -1)."""
    labelled = current(spark, data_dir, []).filter(F.col("label").isNotNull()).select("listing_id", "label")
    oof = averaged_predictions(_predictions(spark, data_dir).filter(F.col("split") == "train"))
    scored = oof.join(labelled, "listing_id", "inner")
    return metrics.log_loss_per_fold(scored, ["model"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), written directly over the stored tables.
# ---------------------------------------------------------------------------

LISTING_KEY_INTEGRITY_SQL = "WITH " + CURRENT_LISTINGS_CTE + """,
pk AS (SELECT model, listing_id, count(*) AS rows, min(split) AS lo, max(split) AS hi
       FROM model_predictions GROUP BY model, listing_id),
models AS (SELECT DISTINCT model FROM model_predictions)
SELECT models.model,
  (SELECT count(*) FROM cur) AS expected,
  (SELECT count(*) FROM pk WHERE pk.model = models.model) AS found,
  (SELECT count(*) FROM cur WHERE listing_id NOT IN
      (SELECT listing_id FROM pk WHERE pk.model = models.model)) AS lost,
  (SELECT count(*) FROM pk WHERE pk.model = models.model AND listing_id NOT IN (SELECT listing_id FROM cur)) AS added,
  (SELECT count(*) FROM pk WHERE pk.model = models.model AND rows > 1) AS repeated,
  (SELECT count(*) FROM pk JOIN cur USING (listing_id)
    WHERE pk.model = models.model AND (pk.lo <> cur.split OR pk.hi <> cur.split)) AS split_mismatch
FROM models"""


def stack_input_sql(models: list[str]) -> str:
    """Level-two input in SQL, one scalar subquery per model and class."""
    cols = ",\n  ".join(
        f"(SELECT avg({c}) FROM model_predictions p WHERE p.model = '{m}' AND p.listing_id = cur.listing_id)"
        f" AS {m}_{c}" for m in models for c in PROBABILITY_COLUMNS)
    in_list = ", ".join(f"'{m}'" for m in models)
    return "WITH " + CURRENT_LISTINGS_CTE + f""",
firsts AS (
  SELECT listing_id, split, fold FROM (
    SELECT listing_id, split, fold, row_number() OVER (PARTITION BY listing_id ORDER BY model) AS rn
    FROM model_predictions WHERE model IN ({in_list})) WHERE rn = 1
)
SELECT cur.listing_id, cur.label, firsts.split, firsts.fold,
  {cols}
FROM cur LEFT JOIN firsts USING (listing_id)"""


# The five level-1 models of the run table, by name.
STACK_INPUT_SQL = stack_input_sql(
    ["gb_d3_r30_f6img1", "gb_d6_r02_f6a", "lr_c010_n6pq4", "lr_c085_n6aimg1", "lr_c100_img1"])

SUBMISSION_FILE_SQL = "WITH " + CURRENT_LISTINGS_CTE + """
SELECT listing_id, avg(low) AS low, avg(medium) AS medium, avg(high) AS high
FROM model_predictions p JOIN cur USING (listing_id)
WHERE p.model = 'gb_d6_r02_f6a' AND cur.split = 'test'
GROUP BY listing_id"""

PREDICTION_LOG_LOSS_SQL = "WITH " + CURRENT_LISTINGS_CTE + """,
avgd AS (SELECT model, listing_id, min(fold) AS fold, avg(low) AS low, avg(medium) AS medium, avg(high) AS high
         FROM model_predictions WHERE split = 'train' GROUP BY model, listing_id),
c AS (SELECT model, fold, label,
        least(greatest(low, 1e-15), 1 - 1e-15) AS l, least(greatest(medium, 1e-15), 1 - 1e-15) AS m,
        least(greatest(high, 1e-15), 1 - 1e-15) AS h
      FROM avgd JOIN cur USING (listing_id) WHERE cur.label IS NOT NULL),
r AS (SELECT model, fold, -ln(CASE label WHEN 0 THEN l WHEN 1 THEN m ELSE h END / (l + m + h)) AS loss FROM c)
SELECT model, fold, avg(loss) AS log_loss, count(*) AS n FROM r GROUP BY model, fold
UNION ALL
SELECT model, -1 AS fold, avg(loss) AS log_loss, count(*) AS n FROM r GROUP BY model"""
