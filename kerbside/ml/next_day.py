"""Hotspots of the coming day, from models fitted on the whole history."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.config import TASKS
from kerbside.ml import models, training
from kerbside.operators.reuse import shared

# Memory for the statistics of the nodes that are split at once: with more, deep trees need fewer passes.
NODE_MEMORY_MB = 1024
SHOWN = ["lag_1d", "lag_7d", "rolling_mean_7d", "severity_sum_rolling_mean_7d"]


def forecast(runs: training.RunFolder, history: DataFrame, coming: DataFrame, family: str, seed: int, overrides: dict | None = None) -> DataFrame:
    """Expected tickets and hotspot probability of each slot in ``coming``, ranked within its station and bin.

    ``history`` is the feature grid with labels, all of which is learnt from; ``coming`` has the same features.
    Both models of ``family`` are saved in the run folder under the variant ``next_day``, with the list of
    their features as the inputs of the first stage.
    """
    columns = training.feature_columns("base")
    # a part for each core, each in a fixed order, as the trees' samples depend on it
    parts = history.sparkSession.sparkContext.defaultParallelism
    dealt = history.repartition(parts, *training.KEY).sortWithinPartitions(*training.KEY)
    rows = shared(dealt.select(*columns, "violation_count", "is_hotspot"))

    def fit(task: str) -> PipelineModel:
        labelled = rows.withColumn("label", training.label_column(task))
        weighted = task == "classification"
        params = models.default_params(family, task) | {"maxMemoryInMB": NODE_MEMORY_MB} | (overrides or {})
        stages = [VectorAssembler(inputCols=columns, outputCol="features"), models.estimator(family, task, params, seed, weighted)]
        fitted = Pipeline(stages=stages).fit(training.with_class_weights(labelled, family) if weighted else labelled)
        fitted.write().overwrite().save(runs.model_path("next_day", family, task))
        return fitted

    with ThreadPoolExecutor(len(TASKS)) as pool:
        counts, hotspots = pool.map(fit, TASKS)
    rows.unpersist()
    scored = counts.transform(coming).withColumn("pred_count", F.greatest(F.expm1("prediction"), F.lit(0.0))).drop("features", "prediction")
    scored = hotspots.transform(scored).withColumn("prob_hotspot", vector_to_array("probability")[1])
    place = Window.partitionBy("police_station", "time_bin").orderBy(F.desc("prob_hotspot"), "grid_cell")
    return scored.select("grid_cell", "date", "time_bin", "police_station", *SHOWN, F.lit(family).alias("model"), "pred_count", "prob_hotspot", F.row_number().over(place).alias("rank"))
