"""What the pipeline's stages keep, on small texts made up here."""

from __future__ import annotations

from math import isclose

from pyspark.sql import functions as F

import corpus_pipeline
from stackframe.llm import near_duplicates


def changed(words: list[str], *places: int) -> str:
    return " ".join("new" if k in places else w for k, w in enumerate(words))


def test_documents_that_share_four_fifths_are_duplicates(spark):
    base = [f"word{k}" for k in range(100)]
    # Two changed words leave 86 of 106 shingles in common (0.81), three leave 81 of 111 (0.73).
    rows = [(1, changed(base)), (2, changed(base, 30, 60)), (3, changed(base, 10, 45, 80))]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_bands_find_pairs_at_any_similarity():
    for percent in (3, 30, 50, 80, 85, 99):
        bands, values = near_duplicates.band_shape(percent)
        missed = (1 - (percent / 100) ** values) ** bands
        assert missed < 1e-6 or isclose(missed, 1e-6)
        assert 2 * len(near_duplicates.permutation_factors(bands, values)) >= bands * values


def test_documents_without_an_own_id_are_judged_one_by_one(spark, tmp_path):
    text = lambda name: " ".join(f"{name}{k}" for k in range(40))
    docs = spark.createDataFrame([(None, text("a")), (None, text("b")), (7, text("c")), (7, text("d")), (7, text("d")), (3, text("e")), (9, text("e")),
                                  (None, text("e")), (None, "too short"), (None, None)], "doc_id long, text string")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, text("b")), (2, text("d"))], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = lambda df: sorted(((r.doc_id or 0, (r.text or "")[:2]) for r in df.collect()))
    good = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert found(good) == [(0, "a0"), (0, "b0"), (0, "e0"), (3, "e0"), (7, "c0"), (7, "d0"), (7, "d0"), (9, "e0")]
    single = corpus_pipeline.keep_one_of_each_group(spark, good, str(tmp_path))
    assert found(single) == [(0, "a0"), (0, "b0"), (3, "e0"), (7, "c0"), (7, "d0")]
    clean = corpus_pipeline.keep_clean_of_benchmark(spark, single, str(tmp_path))
    assert found(clean) == [(0, "a0"), (3, "e0"), (7, "c0")]


def test_stages_keep_columns_of_any_name(spark, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet").withColumns({"doc_key": F.lit("mine"), "document": F.lit("too"), "kept": F.lit(None).cast("string")})
    for _, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, docs, sf_tiny)
        assert found.columns == docs.columns
        assert {(r.doc_key, r.document, r.kept) for r in found.collect()} == {("mine", "too", None)}


def test_stages_take_an_empty_table(spark, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf_tiny).collect() == []
