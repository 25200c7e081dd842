"""Cluster centres are the means of the points they were fitted on."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from stackframe.operators.clustering import fit_and_save, fit_clusters, kmeans_pipeline, points_to_fit


def test_each_centre_is_the_mean_of_its_points(spark, tmp_path):
    points = spark.range(4_000).select((F.randn(3) + F.col("id") % 3).alias("x"), F.randn(4).alias("y")).checkpoint()
    for k in (8, 30):
        model = fit_and_save(kmeans_pipeline(["x", "y"], k, 7, False, "cluster"), points, str(tmp_path / str(k)))
        means = {r.cluster: (r.x, r.y) for r in model.transform(points).groupBy("cluster").agg(F.mean("x").alias("x"), F.mean("y").alias("y")).collect()}
        for cluster, centre in enumerate(model.stages[-1].clusterCenters()):
            assert np.allclose(centre, means[cluster], atol=1e-4)


def test_points_in_many_parts_are_fitted_in_few(spark):
    rows = spark.range(3_000).select("id", F.when(F.col("id") % 100 > 0, F.rand(3)).alias("x"), F.rand(4).alias("y")).repartition(60)
    points = points_to_fit(rows, ["x", "y"])
    assert points.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert points.columns == ["x", "y"] and points.count() == 2_970


def test_centres_rest_after_few_passes_over_all_points(spark):
    rows = points_to_fit(spark.range(20_000).select(F.rand(3).alias("x"), F.rand(4).alias("y")), ["x", "y"])
    spark.sparkContext.setJobGroup("k-means", "fit")
    model = fit_clusters(kmeans_pipeline(["x", "y"], 10, 7, False, "cluster"), rows)
    passes = len(spark.sparkContext.statusTracker().getJobIdsForGroup("k-means"))
    spark.sparkContext.setJobGroup("tests", "")
    points, centres = np.array(rows.collect()), np.array(model.stages[-1].clusterCenters())
    nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert np.allclose(centres, [points[nearest == c].mean(axis=0) for c in range(10)], atol=1e-12)
    # One for each iteration would be far more than this.
    assert passes < 50


def test_centres_and_their_numbers_are_those_of_plain_iterations(spark):
    rows = points_to_fit(spark.range(6_000).select(F.rand(3).alias("x"), F.rand(4).alias("y")), ["x", "y"])
    pipeline = kmeans_pipeline(["x", "y"], 12, 7, True, "cluster")
    kmeans = pipeline.getStages()[-1]
    plain = Pipeline(stages=[*pipeline.getStages()[:-1], kmeans.copy({kmeans.maxIter: 3_000, kmeans.tol: 0.0})]).fit(rows)
    assert np.allclose(fit_clusters(pipeline, rows).stages[-1].clusterCenters(), plain.stages[-1].clusterCenters(), atol=1e-9)


def test_fewer_different_points_than_clusters(spark):
    rows = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (3.0, 4.0)] * 5, "x double, y double")
    centres = fit_clusters(kmeans_pipeline(["x", "y"], 8, 7, False, "cluster"), rows).stages[-1].clusterCenters()
    assert sorted(c.tolist() for c in centres) == [[0.0, 0.0], [3.0, 4.0]]
