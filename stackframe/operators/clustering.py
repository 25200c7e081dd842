"""K-means clusters of listing locations and photo colours, as saved MLlib pipelines.

Models are saved and assignments always come from the reloaded model, so every job
that labels rows later uses exactly the same centroids.

A fit starts from the centres of MLlib's k-means|| and goes on until no centre moves, so each centre is the mean of
the points it holds. That takes hundreds of iterations, most of which only move points close to a border between two
clusters. So a pass over all points adds up those that can't change their cluster while no centre moves further than some
distance, and returns the few others. They are enough for exact iterations until a centre has moved that far.
A fit that reaches the limit of iterations first is reported in the log.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackframe.operators.folds import sample_by_key
from stackframe.session import cut_lineage

MAX_ITER = 3000
# Distances from border points to centres that an iteration works out between two passes over all points.
BORDER_DISTANCES = 1_000_000

log = logging.getLogger(__name__)


def kmeans_pipeline(inputs: list[str], k: int, seed: int, standardise: bool, prediction: str) -> Pipeline:
    """The stages of a clustering; ``fit_clusters`` fits them to the end."""
    stages = [VectorAssembler(inputCols=inputs, outputCol="_xyz", handleInvalid="keep")]
    features = "_xyz"
    if standardise:
        stages.append(StandardScaler(inputCol="_xyz", outputCol="_zs", withMean=True, withStd=True))
        features = "_zs"
    stages.append(KMeans(featuresCol=features, predictionCol=prediction, k=k, seed=seed,
                         maxIter=1, initMode="k-means||"))
    return Pipeline(stages=stages)


def points_to_fit(rows: DataFrame, inputs: list[str]) -> DataFrame:
    """The complete rows' ``inputs``, stored once, in no more parts than can be worked on at once.

    A fit passes over its few numbers hundreds of times, and every part costs a task and an answer to the driver each time.
    """
    return cut_lineage(rows.select(*inputs).dropna(subset=inputs)).coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre, and how far all centres may move before another one can be nearer."""
    columns, owners = np.ascontiguousarray(points.T), np.zeros(len(points), np.int64)
    first, second = np.full((2, len(points)), np.inf)
    for c, centre in enumerate(centres):
        square = sum((column - x) ** 2 for column, x in zip(columns, centre, strict=True))
        owners[square < first] = c
        second = np.minimum(second, np.maximum(first, square))
        first = np.minimum(first, square)
    return owners, (np.sqrt(second) - np.sqrt(first)) / 2


def _totals(points: np.ndarray, owners: np.ndarray, k: int) -> np.ndarray:
    """Per centre the number of its points and the sum of each coordinate."""
    return np.stack([np.bincount(owners, weights, k) for weights in (None, *points.T)], axis=1).astype(float)


class _Division:
    """Points added up per centre, except those closest to a border, which are kept. While no centre moves as far as ``reach``,
    the others keep theirs."""

    def __init__(self, centres: np.ndarray):
        self.centres, self.totals, self.reach = centres, np.zeros((len(centres), centres.shape[1] + 1)), np.inf
        self.border, self.owners, self.room = np.empty((0, centres.shape[1])), np.empty(0, np.int64), np.empty(0)

    def add(self, points: np.ndarray) -> None:
        for name, new in zip(("border", "owners", "room"), (points, *_nearest(points, self.centres)), strict=True):
            setattr(self, name, np.concatenate([getattr(self, name), new]))

    def settle(self, most: int) -> None:
        """Keep at most so many points."""
        if most < len(self.room):
            order = np.argpartition(self.room, most)
            kept, done = order[:most], order[most:]
            self.totals = self.totals + _totals(self.border[done], self.owners[done], len(self.centres))
            self.reach = min(self.reach, self.room[done].min())
            self.border, self.owners, self.room = self.border[kept], self.owners[kept], self.room[kept]


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the points of each batch into one value, since they are read many times."""
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"points": [np.asarray(batch["point"].flatten(), np.float64).tobytes()]})


def _divide(centres: np.ndarray, most: int):
    """Divide the points of a part, with at most ``most`` of them, and a quarter, left at the border."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = _Division(centres), 0
        for block in (np.frombuffer(b.as_py()) for batch in batches for b in batch["points"]):
            part.add(block.reshape(-1, centres.shape[1]))
            seen += len(block) // centres.shape[1]
            if len(part.room) > 2 * most:
                part.settle(most)
        part.settle(min(most, seen // 4))
        yield pa.RecordBatch.from_pydict({"totals": [part.totals.tobytes()], "reach": [float(part.reach)], "border": [part.border.tobytes()]})

    return run


def _iterate(centres: np.ndarray, settled: np.ndarray, border: np.ndarray, reach: float, most: int) -> tuple[np.ndarray, int, bool]:
    """Move centres to the means of their points until none moves, one has moved by ``reach``, or ``most`` iterations are done.
    Returns them, the iterations, and whether they rest."""
    begin, steps, rest = centres, 0, False
    while not rest and steps < most and (steps == 0 or np.sqrt(((centres - begin) ** 2).sum(axis=1)).max() < reach):
        if len(border) > 1_000:
            part = _Division(centres)
            part.add(border)
            part.settle(len(border) // 8)
            # How far the centres may still move from here.
            left = reach - np.sqrt(((centres - begin) ** 2).sum(axis=1)).max()
            centres, more, rest = _iterate(centres, settled + part.totals, part.border, min(part.reach, left), most - steps)
            steps += more
        else:
            totals, before = settled + _totals(border, _nearest(border, centres)[0], len(centres)), centres
            centres = np.where(totals[:, :1] > 0, totals[:, 1:] / np.maximum(totals[:, :1], 1), centres)
            # Sums of the same points in another order differ in their last digits.
            steps, rest = steps + 1, np.allclose(centres, before, rtol=1e-13, atol=1e-13)
    return centres, steps, rest


def _resting_centres(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Move each centre to the mean of its points until none moves."""
    steps, passes, rest = 0, 0, False
    most = max(1, BORDER_DISTANCES // len(centres) // max(1, points.rdd.getNumPartitions()))
    while not rest and steps < MAX_ITER:
        parts = points.mapInArrow(_divide(centres, most), "totals binary, reach double, border binary").toArrow().to_pydict()
        settled = sum(np.frombuffer(t).reshape(len(centres), -1) for t in parts["totals"])
        border = np.frombuffer(b"".join(parts["border"])).reshape(-1, centres.shape[1])
        centres, more, rest = _iterate(centres, settled, border, min(parts["reach"]), MAX_ITER - steps)
        steps, passes = steps + more, passes + 1
    if rest:
        log.info("k-means: %d centres at rest after %d iterations, with %d passes over all points", len(centres), steps, passes)
    else:
        log.warning("k-means stopped after %d iterations while its centres still moved", steps)
    return centres


def _model_of(centres: np.ndarray, kmeans: KMeans, spark: SparkSession) -> KMeansModel:
    """The model with these centres: one fitted on them alone, with each of them as a start."""
    def fit(points: np.ndarray) -> KMeansModel:
        rows = spark.createDataFrame([(p.tolist(),) for p in points], "point array<double>").coalesce(1)
        return kmeans.copy({kmeans.initMode: "random"}).fit(rows.select(array_to_vector("point").alias(kmeans.getFeaturesCol())))

    model = fit(centres)
    drawn = _nearest(np.array(model.clusterCenters()), centres)[0]
    if len(drawn) < len(centres):
        return model
    # The starts are drawn in an order that depends on the seed only; given in this one, they keep their numbers.
    ordered = np.empty_like(centres)
    ordered[drawn] = centres
    return fit(ordered)


def fit_clusters(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """Fit the stages of ``kmeans_pipeline``, the centres until none moves."""
    model, kmeans = pipeline.fit(rows), pipeline.getStages()[-1]
    points = PipelineModel(model.stages[:-1]).transform(rows).select(vector_to_array(kmeans.getFeaturesCol()).alias("point")).mapInArrow(_in_blocks, "points binary").persist()
    try:
        centres = _resting_centres(points, np.array(model.stages[-1].clusterCenters()))
    finally:
        points.unpersist()
    return PipelineModel([*model.stages[:-1], _model_of(centres, kmeans, rows.sparkSession)])


def fit_and_save(pipeline: Pipeline, rows: DataFrame, path: str) -> PipelineModel:
    fit_clusters(pipeline, rows).write().overwrite().save(path)
    return PipelineModel.load(path)


COLOUR_INPUTS = ["img_y", "img_i", "img_q"]


def colour_cluster_model(photos: DataFrame, path: str, k: int = 10, seed: int = 2017) -> PipelineModel:
    """Standardise Y, I, Q (sample std) and fit ``k`` colour clusters; saved at ``path``."""
    pipe = kmeans_pipeline(COLOUR_INPUTS, k, seed, True, "colour_cluster")
    return fit_and_save(pipe, points_to_fit(photos, COLOUR_INPUTS), path)


GEO_INPUTS = ["longitude", "latitude"]


def geo_cluster_models(listings: DataFrame, base_path: str, sizes: tuple[int, ...], seed: int,
                       fraction: float = 0.5) -> dict[int, PipelineModel]:
    """K-means on raw (longitude, latitude) of a seeded half of the labelled listings,
    one model per size, saved under ``<base_path>/k<size>``.

    The sample is written once to the checkpoint folder (every fit iterates over it),
    and the fits are submitted together so their small iteration jobs share the
    cluster instead of queueing one model behind another.
    """
    train = listings.filter((F.col("split") == "train") & F.col("latitude").isNotNull()
                            & F.col("longitude").isNotNull())
    sample = points_to_fit(sample_by_key(train, fraction, seed), GEO_INPUTS)

    def fit(k: int) -> PipelineModel:
        pipe = kmeans_pipeline(GEO_INPUTS, k, seed, False, f"geo_cluster_{k}")
        return fit_and_save(pipe, sample, f"{base_path}/k{k}")

    with ThreadPoolExecutor(max_workers=max(1, len(sizes))) as pool:
        fitted = list(pool.map(fit, sizes))
    return dict(zip(sizes, fitted))


def add_clusters(rows: DataFrame, model: PipelineModel, prediction: str) -> DataFrame:
    """Add the model's cluster id to every row; null when an input is null or NaN.

    Scoring is a per-row projection (nearest of k broadcast centroids; ties go to the
    smaller id), so it runs in the same stage as the rows, with no join.
    """
    inputs = model.stages[0].getInputCols()
    complete = F.lit(True)
    for c in inputs:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    scored = model.transform(rows)
    temp = [c for c in scored.columns if c not in rows.columns and c != prediction]
    return scored.withColumn(prediction, F.when(complete, F.col(prediction).cast("int"))).drop(*temp)
