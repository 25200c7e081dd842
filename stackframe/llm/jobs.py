"""One job per text operator: each takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackframe.llm import (
    decontamination,
    language_model,
    manifest,
    mixing,
    near_duplicates,
    prefix_tree,
    quality_model,
    quality_rules,
    repeated_passages,
    secrets,
    sharding,
    token_files,
    toxicity,
)
from stackframe.llm.text import stored, words
from stackframe.session import scratch_path, table_path

#: Weights of the sources in code-point order, repeating, and how each changes over training
#: (weight at the start and at the end, as a multiple of its mean).
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
SOURCE_TRENDS = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SECRETS_VOCABULARY = "byte_bpe_50k.tiktoken"
#: Shards that training workers read, and the fields of a document that its manifest covers.
SHARDS = 24
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Scores from which a document is called good, and toxic.
GOOD_FROM, TOXIC_FROM = 0.3, 0.5


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_file(name: str = TOKENIZER) -> str:
    """Path of a public tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_schedule(k: int, source: str | None) -> mixing.Schedule:
    """The k-th source's weight over training: heavy sources fade, light ones grow."""
    weight, (first, last) = SOURCE_WEIGHTS[k % 3], SOURCE_TRENDS[k % 3]
    return (0.0, weight * first), (1.0, weight * last)


def word_count() -> Column:
    return F.size(words(F.col("text"))).cast("long")


def mix_documents(docs: DataFrame) -> DataFrame:
    return mixing.mix_sources(docs, word_count(), source_schedule)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a training run takes, and when it first reads it, in that order."""
    # Only the sizes are needed, so texts are read once and never shuffled.
    sizes = stored(_read(spark, data_dir, "documents").select("doc_id", "source", word_count().alias("words")), "document-sizes")
    mixed = mixing.mix_sources(sizes, F.col("words"), source_schedule)
    return mixed.select("document.doc_id", "size", "source_size", "target", F.col("taken").cast("long").alias("taken"), "copies",
                        F.array_min("positions").alias("first_position")).orderBy(F.col("first_position").asc_nulls_last(), "doc_id")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the base checks and the learned rules keep it."""
    return quality_rules.apply_quality_rules(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of all documents, then describe every document as read back from them."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_read(spark, data_dir, "documents"), path, tokenizer_file(), END_ID)
    return token_files.read_token_files(spark, path)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    found = decontamination.benchmark_overlap(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and the one document kept of it."""
    return near_duplicates.near_duplicate_groups(_read(spark, data_dir, "documents"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from its words."""
    found = quality_model.score_quality(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))
    return found.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from its words' spelling."""
    found = toxicity.score_toxicity(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))
    return found.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets: counts and a digest of those of known form, and all spans as text."""
    found = secrets.find_secrets(_read(spark, data_dir, "documents"), tokenizer_file(SECRETS_VOCABULARY))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in secrets.KINDS),
                        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"), joined("spans").alias("spans"))


def document_repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat a passage of an earlier one, and a digest of the rest."""
    found = repeated_passages.remove_repeats(_read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "repeats")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10-likelihood of each document under word counts and under a recurrent language model."""
    return language_model.score_texts(_read(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal whole documents into equally many per shard, in random order, and describe each one as it lies in its shard."""
    dealt = sharding.deal_into_shards(_read(spark, data_dir, "documents"), SHARDS)
    text = F.coalesce("document.text", F.lit(""))
    return dealt.select("document.doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents by language: the root of the dataset, and each document's witness."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "lang", manifest.digest_of([F.col(c) for c in DOCUMENT_FIELDS]).alias("leaf"))
    return manifest.manifest(docs, F.col("leaf"), "lang", "doc_id").select("document.doc_id", "leaf", "group_root", "root", "witness")


def conversation_beginnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree of beginnings that conversations share, with the text that reading them once saves."""
    return prefix_tree.prefix_tree(_read(spark, data_dir, "conversations"))
