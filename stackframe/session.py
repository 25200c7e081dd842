"""Session helpers: a local session for tests and scripts, and durable scratch folders.

Jobs never pick machine-local temporary folders for intermediate data: lineage is cut
with ``DataFrame.checkpoint()`` or written tables under the cluster's
``spark.checkpoint.dir``, which the session already names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def local_session(app_name: str = "stackframe", cores: str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Build (or reuse) a local session configured like the cluster jobs expect."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark, checkpoint_dir)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the session's checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` wins; ``fallback`` is used only when it
    is unset. Without either, a local session uses a ``_checkpoints`` folder beside its tables,
    and any other raises, since its executors may not share that folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or fallback
    if target is None:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse or not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; pass a shared folder for checkpoints")
        target = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a frame reading it,
    so repeated use (model fits, rounds) neither recomputes nor carries the plan."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder for written tables."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def finished_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path`` if it was written to the end, else None."""
    try:
        spark.read.format("binaryFile").load(f"{path}/_SUCCESS")
    except AnalysisException:
        return None
    return spark.read.parquet(path)


def stream_table(spark: SparkSession, path: str, schema: StructType, max_files_per_batch: int | None = None) -> DataFrame:
    """Read a Parquet table, a folder of files or a single file, as a stream of its files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    folder, name = os.path.split(path.rstrip("/"))
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and os.path.basename(files[0]) == name:
        # A stream reads folders only.
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def table_path(data_dir: str, table: str) -> str:
    """Path of a Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")
