"""From raw documents to token files: filter, remove duplicates and benchmark passages, mix, encode.

Every stage takes a session, the documents its predecessor kept and the folder of the other
tables, and returns a DataFrame. ``run`` applies them in turn and writes each result as Parquet
in the shared scratch folder, so a failure costs one stage.

In every stage a null text is an empty one, rows without an id are judged by their text, columns of
any name are carried along, and an empty table stays empty. The mix repeats documents in training order; the token
files are sorted by id again, so the shares of the sources remain in them, not that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackframe.llm import decontamination, jobs, mixing, near_duplicates, quality_rules, token_files
from stackframe.llm.text import stored
from stackframe.session import scratch_path, table_path

#: Share of their 5-word shingles from which two documents are near-duplicates.
SAME_PERCENT = 80


def _keyed(docs: DataFrame) -> DataFrame:
    """The row as the struct ``document``, beside its id, text and ``doc_key``, which tells documents apart that have no id or
    share one; only equal id and text give equal keys."""
    return docs.select(F.struct("*").alias("document"), "doc_id", "text", F.xxhash64(F.col("doc_id"), F.col("text").cast("string")).alias("doc_key"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the base checks or the learned rules reject."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    rejected = quality_rules.apply_quality_rules(_keyed(docs), labels, "doc_key").where("not kept").select("doc_key").distinct()
    return _keyed(docs).join(rejected, "doc_key", "left_anti").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one of rows that repeat id and text.

    Documents without an id are compared like all others, and come last in their group.
    """
    keyed = _keyed(docs)
    groups = near_duplicates.near_duplicate_groups(keyed.select(F.col("doc_key").alias("doc_id"), "text"), percent=SAME_PERCENT)
    members = keyed.select("doc_key", "doc_id").distinct().join(
        groups.select(F.col("doc_id").alias("doc_key"), "component_id").distinct(), "doc_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc_key"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.doc_key")
    return keyed.join(kept, "doc_key", "left_semi").dropDuplicates(["doc_key"]).select("document.*")


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    rejected = decontamination.benchmark_overlap(docs, items).where("contaminated").select("doc_key").distinct()
    return _keyed(docs).join(rejected, "doc_key", "left_anti").select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share, in training order."""
    return mixing.training_order(jobs.mix_documents(docs)).select("document.*")


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and return where each document starts in them."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(docs, path, jobs.tokenizer_file(), jobs.END_ID)
    return token_files.read_token_files(spark, path).select("*", F.lit(path).alias("path"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_clean_of_benchmark),
    ("source mix", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last stage's result."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
