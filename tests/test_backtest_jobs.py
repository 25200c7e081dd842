"""The weekly backtest learns from the past alone, and learns something."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import functions as F
from stackframe.plans import backtest_jobs, listing_jobs

COLUMNS = ["low", "medium", "high"]


def test_later_and_own_labels_change_nothing(spark, sf_small, caplog):
    caplog.set_level(logging.INFO)
    listings = listing_jobs.current(spark, sf_small, backtest_jobs.LISTING_COLUMNS).cache()
    whole = backtest_jobs.backtest(listings).toPandas().set_index("listing_id")
    assert whole.index.is_unique and "all weeks: log loss" in caplog.text
    assert np.allclose(whole[COLUMNS].sum(axis=1), 1, atol=1e-6) and whole[COLUMNS].min().min() >= 0

    # Dates by pandas: every labelled listing after the first week has a row, and counts those before its Monday.
    raw = listings.where("label is not null and created is not null").select("listing_id", "created").toPandas().set_index("listing_id")["created"]
    mondays = raw.dt.to_period("W-SUN").dt.start_time
    assert set(whole.index) == set(raw.index[mondays > mondays.min()])
    assert all(n == (raw < mondays[key]).sum() for key, n in whole["n_train"].items())

    # Labels from a week on are made up, and a third of its listings is gone.
    week = sorted(whole["week"].unique())[4]
    late = backtest_jobs.monday(F.col("created")) >= F.lit(week)
    other = listings.where(~late | (F.col("listing_id") % 3 != 0) | F.col("created").isNull()).withColumn(
        "label", F.when(late, (F.col("label") + 1) % 3).otherwise(F.col("label"))).where(backtest_jobs.monday(F.col("created")) <= F.lit(week))
    changed = backtest_jobs.backtest(other).toPandas().set_index("listing_id")
    assert len(changed) and np.allclose(changed[COLUMNS], whole.loc[changed.index, COLUMNS], atol=1e-5)


def test_one_week_has_no_past(spark, sf_small):
    rows = listing_jobs.current(spark, sf_small, backtest_jobs.LISTING_COLUMNS)
    first = rows.where(backtest_jobs.monday(F.col("created")) == rows.where("label is not null").agg(F.min(backtest_jobs.monday(F.col("created")))).first()[0])
    assert backtest_jobs.backtest(first).count() == 0
