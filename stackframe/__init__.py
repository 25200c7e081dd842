"""stackframe: Spark-native feature engineering and model stacking for listing tables.

Modules are grouped the way a Spark job is built:

* ``sources``   -- typed readers and writers (raw feed, side tables, photo scans,
  sparse text matrices, JSON shards, CSV exports).
* ``functions`` -- ``Column`` expressions for per-row features.
* ``operators`` -- DataFrame-to-DataFrame steps: folds, out-of-fold target
  statistics, history windows, encoders, photo rollups, models and metrics.
* ``plans``     -- end-to-end jobs that take ``(spark, data_dir)`` and return a
  DataFrame, plus the feature recipes built from the operators.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
