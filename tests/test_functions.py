"""Column functions on small hand-built rows, including odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stackframe.functions import listing_columns as lc
from stackframe.operators import encoders
from stackframe.operators.folds import fold_of


def test_rank_gauss_ties_take_upper_value(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 20.0), (4, 30.0), (5, None)], "k long, x double")
    out = {r["k"]: r["x_rg"] for r in encoders.rank_gauss(df, "k", ["x"], n_buckets=2).collect()}
    assert out[1] == pytest.approx(-0.672917, abs=1e-6)
    assert out[2] == out[3] == pytest.approx(0.672917, abs=1e-6)
    assert out[4] == pytest.approx(3.090232, abs=1e-6)
    assert out[5] is None


def test_folds_of_small_keys(spark):
    got = [r["f"] for r in spark.range(1, 9).select(fold_of(F.col("id"), 5, 2017).alias("f")).collect()]
    assert got == [4, 1, 2, 1, 4, 0, 4, 0]


def test_tag_flags_and_word_counts(spark):
    rows = [([], ""), (["x" * 26], "a  b "), (["x" * 27], None), (["LOFT"], "one"), (["NO FEE"], "a"),
            (["12345"], "a"), (None, "a"), ([None, "ok"], "a")]
    df = spark.createDataFrame(rows, "features array<string>, description string")
    got = df.select(lc.has_long_tag(F.col("features")).alias("long"),
                    lc.has_all_caps_tag(F.col("features")).alias("caps"),
                    lc.word_count(F.col("description")).alias("words")).collect()
    assert [r["long"] for r in got] == [0, 0, 1, 0, 0, 0, 0, 0]
    assert [r["caps"] for r in got] == [0, 0, 0, 0, 1, 1, 0, 0]
    assert [r["words"] for r in got][:3] == [1, 4, 1]


def test_address_columns(spark):
    df = spark.createDataFrame([(" 12 Elm", "Park AVENUE,"), ("Elm", "W 13 St."), ("", "Broadway"),
                                (" ", ""), (None, None), (" 7 X", "  Main  Street  ")], "s string, d string")
    got = df.select(*[c.alias(n) for n, c in lc.address_columns("s", "d").items()]).collect()
    assert [r["has_st_num"] for r in got] == [1, 0, 0, 0, 0, 1]
    assert [r["disp_addr_suffix"] for r in got] == ["ave", "st", "broadway", "", "", "st"]
    assert [r["valid_addr_suffix"] for r in got] == [1, 1, 0, 0, 0, 1]


def test_tag_tokens_example(spark):
    df = spark.createDataFrame([(["No Fee", "Pre-War", "Washer/Dryer in Unit", "A/C", "Café"],), (None,)],
                               "t array<string>")
    got = [r["k"] for r in df.select(lc.tag_tokens(F.col("t")).alias("k")).collect()]
    assert got == [["no_fee", "pre", "war", "washer", "dryer_in_unit", "café"], []]


def test_ratios_and_dates(spark):
    df = spark.createDataFrame([(3000.0, 0, 0.0, "2016-06-06 10:00:00"), (0.0, 0, 0.0, "2016-13-01 00:00:00"),
                                (2995.0, 1, 1.0, "bad")], "price double, bedrooms int, bathrooms double, created string")
    cols = lc.room_price_columns()
    got = df.select(*[c.alias(n) for n, c in cols.items()],
                    lc.parse_created(F.col("created")).alias("ts")).collect()
    assert got[0]["price_per_room"] == 1e6 and got[0]["bed_ratio"] is None
    assert got[1]["price_per_room"] is None
    assert got[2]["price_mod_100"] == 95.0
    assert got[0]["ts"] == dt.datetime(2016, 6, 6, 10) and got[1]["ts"] is None and got[2]["ts"] is None
    monday = spark.createDataFrame([(dt.datetime(2016, 6, 6),)], "ts timestamp_ntz")
    assert monday.select(lc.date_part_columns("ts")["created_dow"]).first()[0] == 0
