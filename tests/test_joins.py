"""Lookups by keys of which one may hold most rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from stackframe.operators import joins


def test_every_row_finds_its_key(spark, monkeypatch):
    monkeypatch.setattr(joins, "FREQUENT_KEYS", 2)
    rows = spark.createDataFrame([(k, None if k % 10 == 0 else "abcde"[k % 5], k % 2) for k in range(50)], "id long, a string, b int")
    table = spark.createDataFrame([(a, b, n, f"{a}{b}") for n, (a, b) in enumerate([(a, b) for a in "abcd" for b in (0, 1)])] + [(None, 1, 99, "null")], "a string, b int, n long, found string")
    out = joins.lookup_join(rows, table, ["a", "b"], "n", "id")
    assert out.columns == ["id", "a", "b", "n", "found"]
    got = {r.id: r.found for r in out.collect()}
    assert got == {k: f"{'abcde'[k % 5]}{k % 2}" if k % 10 and k % 5 != 4 else None for k in range(50)}


def test_one_key_on_most_rows_fills_no_task(spark):
    """Nine rows in ten have one value, and some have none; still no task gets twice the rows of the median one."""
    key = F.when(F.col("id") % 10 == 0, F.col("id")).when(F.col("id") % 10 < 9, F.lit(-1))
    rows = spark.range(40_000).withColumn("value", key)
    table = rows.where("value is not null").groupBy("value").agg(F.count("*").alias("n"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = joins.lookup_join(rows, table, ["value"], "n", "id").groupBy(F.spark_partition_id()).agg(F.count("*").alias("rows"), F.count("n").alias("known")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    counts = sorted(r.rows for r in found)
    assert len(counts) > 1 and counts[-1] < 2 * counts[len(counts) // 2]
    assert sum(r.known for r in found) == 36_000
