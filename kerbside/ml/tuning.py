"""Seeded random hyper-parameter search over expanding time folds, with a resumable cache.

For every (model, task) pair not already in the cache, ``n_trials`` parameter
sets are drawn from the family's search space (a NumPy generator seeded per
pair, so reruns draw the same sets).  A trial fits the family on each fold's
training block and scores the fold's test block (-RMSE of log counts, or F1
of the hotspot class); a fold whose training block holds one class scores 0.
The best mean over folds is written to the cache folder as soon as the pair
finishes, so a stopped search resumes with the remaining pairs.  A trial
whose fit fails counts as the worst; only whole searches are cached.

Only parameters with an MLlib counterpart are searched (trees, depth, step
size, row and feature subsampling, minimum rows per leaf, feature subset).
"""

from __future__ import annotations

import json
import math
import zlib

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.config import TASKS, TUNED_FAMILIES
from kerbside.ml import models
from kerbside.ml.training import KEY, feature_columns, label_column, with_class_weights
from kerbside.operators.reuse import shared

CACHE_SCHEMA = "model string, task string, best_params string, best_value double, n_trials_completed int"
N_TRIALS = 50


def draw_params(model: str, rng: np.random.Generator) -> dict:
    """One parameter set of the family's search space, in the search-space names."""
    def log_uniform(lo, hi):
        return float(math.exp(rng.uniform(math.log(lo), math.log(hi))))

    if model in ("boost_a", "boost_b"):
        p = {
            "n_estimators": int(rng.integers(1, 11)) * 100,
            "max_depth": int(rng.integers(4, 13)),
            "learning_rate": round(log_uniform(0.01, 0.3), 5),
            "subsample": round(float(rng.uniform(0.6, 1.0)), 3),
            "colsample_bytree": round(float(rng.uniform(0.5, 1.0)), 3),
        }
        if model == "boost_b":
            p["min_child_samples"] = int(rng.integers(5, 101))
        return p
    if model == "boost_c":
        return {
            "n_estimators": int(rng.integers(1, 11)) * 100,
            "max_depth": int(rng.integers(4, 11)),
            "learning_rate": round(log_uniform(0.01, 0.3), 5),
        }
    return {
        "n_estimators": int(rng.integers(2, 11)) * 50,
        "max_depth": int(rng.integers(5, 26)),
        "min_samples_leaf": int(rng.integers(1, 31)),
        "max_features": str(rng.choice(["sqrt", "log2", "0.5", "0.8"])),
    }


def pair_seed(seed: int, model: str, task: str) -> int:
    return seed + zlib.crc32(f"{model}/{task}".encode()) % 100_000


class TuningCache:
    """Finished searches, one small parquet row each, below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._fs = jvm.org.apache.hadoop.fs.Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._path = jvm.org.apache.hadoop.fs.Path

    def read(self) -> DataFrame:
        if not self._fs.exists(self._path(self.root)):
            return self.spark.createDataFrame([], CACHE_SCHEMA)
        return self.spark.read.schema(CACHE_SCHEMA).parquet(self.root)

    def write(self, row: tuple) -> None:
        self.spark.createDataFrame([row], CACHE_SCHEMA).coalesce(1).write.mode("append").parquet(self.root)


def fold_score(train: DataFrame, test: DataFrame, model: str, task: str, params: dict, cols, seed: int) -> float:
    if task == "classification":
        classes = train.agg(F.countDistinct("label")).first()[0]
        if classes < 2:
            return 0.0
        train = with_class_weights(train, model)
    est = models.estimator(model, task, params, seed, weighted=task == "classification")
    fitted = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="features"), est]).fit(train)
    scored = fitted.transform(test)
    if task == "regression":
        return -RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse").evaluate(scored)
    tp = scored.agg(
        F.sum(((F.col("prediction") == 1) & (F.col("label") == 1)).cast("int")).alias("tp"),
        F.sum((F.col("prediction") == 1).cast("int")).alias("pp"),
        F.sum((F.col("label") == 1).cast("int")).alias("ap"),
    ).first()
    tp_, pp, ap = (tp["tp"] or 0), (tp["pp"] or 0), (tp["ap"] or 0)
    return 0.0 if pp + ap == 0 else 2.0 * tp_ / (pp + ap)


def search_pair(rows: DataFrame, folds: DataFrame, model: str, task: str, seed: int, n_trials: int,
                param_overrides: dict | None = None) -> tuple:
    """(best_params JSON, best_value, trials run) of one (model, task) pair."""
    cols = feature_columns("base")
    data = rows.select(*KEY, *cols, label_column(task).alias("label"))
    labelled = shared(folds.join(data, KEY))
    rng = np.random.default_rng(pair_seed(seed, model, task))
    best_value, best_params, done = -math.inf, None, 0
    fold_ids = sorted(r[0] for r in folds.select("fold").distinct().collect())
    for _ in range(n_trials):
        drawn = draw_params(model, rng)
        spark_params = models.default_params(model, task)
        spark_params.update(models.tuned_params(model, json.dumps(drawn)))
        spark_params.update((param_overrides or {}).get(model, {}))
        try:
            scores = [
                fold_score(labelled.where((F.col("fold") == f) & (F.col("role") == "train")),
                           labelled.where((F.col("fold") == f) & (F.col("role") == "test")),
                           model, task, spark_params, cols, seed)
                for f in fold_ids
            ]
            mean = float(np.mean(scores)) if scores else 0.0
        except (PySparkException, Py4JJavaError):
            mean = -math.inf  # these settings can't be fitted; the other trials still count
        done += 1
        if mean > best_value:
            best_value, best_params = mean, drawn
    labelled.unpersist()
    if best_params is None:
        raise RuntimeError(f"no trial of {model} for {task} could be fitted")
    return json.dumps(best_params, sort_keys=True), float(best_value), done


def hyperparameter_search(rows: DataFrame, folds: DataFrame, lookup: DataFrame, cache: TuningCache, seed: int,
                          n_trials: int = N_TRIALS, models_=TUNED_FAMILIES, tasks=TASKS,
                          param_overrides: dict | None = None) -> DataFrame:
    """One row per (model, task): cached pairs copied, the others searched and cached at once."""
    spark = rows.sparkSession
    given = {(r["model"], r["task"]): r for r in lookup.where("cached").collect()}
    finished = {(r["model"], r["task"]): r for r in cache.read().collect()}
    out = []
    for model in models_:
        for task in tasks:
            if (model, task) in given:
                r = given[(model, task)]
                out.append((model, task, r["best_params"], float(r["best_value"]), int(r["n_trials_completed"]), True))
                continue
            if (model, task) not in finished:
                params, value, done = search_pair(rows, folds, model, task, seed, n_trials, param_overrides)
                cache.write((model, task, params, value, done))
                finished[(model, task)] = {"best_params": params, "best_value": value, "n_trials_completed": done}
            r = finished[(model, task)]
            out.append((model, task, r["best_params"], float(r["best_value"]), int(r["n_trials_completed"]), False))
    return spark.createDataFrame(
        out, "model string, task string, best_params string, best_value double, n_trials_completed int, cached boolean"
    )
