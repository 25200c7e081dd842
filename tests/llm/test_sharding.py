"""Shards of exact size in random order."""

from __future__ import annotations

from math import comb

import pytest
from pyspark.sql import functions as F

from stackframe.llm import jobs, sharding


def test_hypergeometric_draws_follow_the_law(spark):
    n, chance = 4000, (F.col("id") + 0.5) / 4000
    for population, marked, drawn in ((30, 12, 10), (9, 4, 9), (50, 1, 20), (7, 0, 3)):
        number = [F.lit(v).cast("long") for v in (population, marked, drawn)]
        found = dict(spark.range(n).groupBy(sharding.hypergeometric(*number, chance).alias("k")).count().collect())
        for k in range(drawn + 1):
            want = comb(marked, k) * comb(population - marked, drawn - k) / comb(population, drawn)
            assert found.get(k, 0) == pytest.approx(n * want, abs=1.01)


def test_large_draws_stay_near_their_mean(spark):
    number = [F.lit(v).cast("long") for v in (20_000_000_000, 800_000_000, 10_000_000_000)]
    draws = [r[0] for r in spark.range(40).select(sharding.hypergeometric(*number, (F.col("id") + 0.5) / 40)).collect()]
    assert len(set(draws)) > 30
    assert all(abs(k - 4e8) < 5 * 14_000 for k in draws)


def test_matrix_meets_both_margins(spark):
    sizes = [5, 0, 1, 40, 17, 3, 100]
    rows = spark.createDataFrame(list(enumerate(sizes)), "piece long, rows long")
    counts = dict(sharding.communication_matrix(rows, 4, seed=3).collect())
    assert [sum(counts[k]) for k in range(len(sizes))] == sizes
    assert [sum(column) for column in zip(*counts.values(), strict=True)] == [42, 42, 41, 41]
    assert all(n >= 0 for row in counts.values() for n in row)


def test_every_row_has_one_slot(spark):
    # Clashing column names, nulls, empty texts and repeated rows.
    rows = [(k % 90 if k % 7 else None, "" if k % 5 else None, k % 3, "x") for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, slot string").repartition(9)
    found = sharding.deal_into_shards(docs, 7, seed=1).collect()
    assert sorted(map(str, (tuple(r.document) for r in found))) == sorted(map(str, rows))
    places = {}
    for r in found:
        places.setdefault(r.shard, []).append(r.slot)
    assert sorted(len(v) for v in places.values()) == [28, 28, 28, 29, 29, 29, 29]
    assert all(sorted(v) == list(range(len(v))) for v in places.values())


def test_fewer_rows_than_shards_and_none(spark):
    docs = spark.range(3).withColumnRenamed("id", "doc_id")
    assert sorted((r.shard, r.slot) for r in sharding.deal_into_shards(docs, 5).collect()) == [(0, 0), (1, 0), (2, 0)]
    assert sharding.deal_into_shards(docs.limit(0), 5).collect() == []


def test_order_is_random(spark):
    """Neighbours in the table land in unrelated shards and slots, whatever partition they come from."""
    rows = sharding.deal_into_shards(spark.range(0, 8000, 1, 6), 8, seed=5).select("document.id", "shard", "slot")
    assert abs(rows.stat.corr("id", "shard")) < 0.05
    assert abs(rows.stat.corr("id", "slot")) < 0.05
    # Of each eighth of the table, every shard holds about an eighth.
    counts = [r["count"] for r in rows.groupBy("shard", F.floor(F.col("id") / 1000)).count().collect()]
    assert len(counts) == 64 and min(counts) > 80 and max(counts) < 175


def test_shards_of_given_documents(spark, sf_small):
    found = jobs.document_shards(spark, sf_small)
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    rows = found.collect()
    assert {r.doc_id: r.size for r in rows} == {k: len(t.encode()) + 8 for k, t in docs.items()}
    assert len({(r.shard, r.slot) for r in rows}) == len(docs)
    assert {(r.doc_id, r.shard, r.slot) for r in jobs.document_shards(spark, sf_small).collect()} == {(r.doc_id, r.shard, r.slot) for r in rows}


def test_documents_are_dealt_whole(spark, sf_small, monkeypatch):
    """The job deals the documents themselves, with all their fields, not a digest of them."""
    dealt = []

    def deal(docs, *args, **kwargs):
        dealt.append(deal_into_shards(docs, *args, **kwargs))
        return dealt[-1]

    deal_into_shards = sharding.deal_into_shards
    monkeypatch.setattr(sharding, "deal_into_shards", deal)
    jobs.document_shards(spark, sf_small)
    given = spark.read.parquet(f"{sf_small}/documents.parquet")
    assert sorted(dealt[0].select("document.*").collect(), key=lambda r: r.doc_id) == sorted(given.collect(), key=lambda r: r.doc_id)
