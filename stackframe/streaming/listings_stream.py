"""The current listings table maintained from the raw feed read as a stream.

The stream keeps, per ``listing_id``, the latest version seen so far (latest
``ingested_at``, ties by greatest price) in Spark's state store: a streaming
aggregation, partitioned by key and saved in the query's checkpoint. Each micro-batch
writes the keys it touched into ``<table>/changes/batch=<id>``, overwriting that
folder, so a batch replayed after a restart writes the same files once. Reading the
table applies the same latest-version rule over the change log, so a row that
arrives after a newer version of its listing can never replace it, and then drops
unknown labels (kept apart by :func:`~stackframe.sources.listings.quarantined_listings`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stackframe.session import stream_table
from stackframe.sources.listings import LISTINGS_SCHEMA, current_listings, latest_versions, quarantined_listings


def start_current_listings(spark: SparkSession, feed_path: str, table_dir: str,
                           max_files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the upsert stream from the Parquet feed at ``feed_path`` (a folder of
    files or a single file) into ``table_dir``; the checkpoint is
    ``table_dir/_checkpoint``."""
    latest = latest_versions(stream_table(spark, feed_path, LISTINGS_SCHEMA, max_files_per_batch))
    changes = f"{table_dir}/changes"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={batch_id}")

    writer = (latest.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", f"{table_dir}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _change_log(spark: SparkSession, table_dir: str) -> DataFrame:
    log = spark.read.parquet(f"{table_dir}/changes")
    return log.select(*[log[f.name].cast(f.dataType).alias(f.name) for f in LISTINGS_SCHEMA.fields])


def read_current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current listings as the stream has left them: typed, with split and label."""
    return current_listings(_change_log(spark, table_dir))


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current versions whose label is present but unknown."""
    return quarantined_listings(_change_log(spark, table_dir))
