"""Stacked models: two boosted bases blended on their out-of-fold predictions.

The folds are contiguous blocks of the training rows in time order, found
with :func:`kerbside.plans.splits.time_positions` (no global sort).  For each
fold both bases are fitted on the other two folds and score the held-out
fold; the blend is then fitted on those out-of-fold scores, and the bases
are refitted on all training rows to score the hold-out period.

* regression: a ridge blend (penalty 1 on the weights, intercept free),
  via ``LinearRegression`` with the normal-equation solver; MLlib scales its
  penalty by the label's standard deviation, so ``regParam`` is set to
  ``alpha * stddev_pop(label) / n`` to minimise ``SSE + alpha * |w|^2``;
* classification: a logistic blend with balanced class weights and
  ``C = 1``, i.e. ``regParam = 1 / (C * sum of weights)`` in MLlib's
  weighted-mean loss; folds are cut per class.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.ml import models
from kerbside.ml.training import (
    KEY, RunFolder, classification_output, feature_columns, label_column, regression_output, split_rows,
    with_class_weights,
)
from kerbside.operators.reuse import shared
from kerbside.plans.splits import time_positions

BASES = ("boost_a", "boost_b")
N_FOLDS = 3
RIDGE_ALPHA = 1.0
LOGISTIC_C = 1.0


def contiguous_folds(rows: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """``fold`` 0..n_folds-1 by time position; the first n mod k folds hold one row more."""
    rows = shared(rows)
    n = rows.count()
    size, extra = divmod(n, n_folds)
    bounds, start = [], 0
    for i in range(n_folds):
        start += size + (1 if i < extra else 0)
        bounds.append(start)
    positioned = time_positions(rows)
    fold = F.lit(n_folds - 1)
    for i in reversed(range(n_folds - 1)):
        fold = F.when(F.col("position") < bounds[i], F.lit(i)).otherwise(fold)
    return positioned.withColumn("fold", fold.cast("int")).drop("position")


def _base_pipeline(model: str, task: str, cols: list[str], seed: int, overrides: dict | None, weighted: bool):
    params = models.params_for(model, task)
    params.update((overrides or {}).get(model, {}))
    return Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="features"),
        models.estimator(model, task, params, seed, weighted),
    ]), params


def _base_score(scored: DataFrame, task: str):
    if task == "regression":
        return F.col("prediction")
    return vector_to_array("probability").getItem(1)


def _fit_rows(rows: DataFrame, model: str, task: str) -> DataFrame:
    return with_class_weights(rows, model) if task == "classification" else rows


def out_of_fold_scores(train: DataFrame, task: str, cols: list[str], seed: int, overrides: dict | None) -> DataFrame:
    """Key, label and one out-of-fold score column per base for every training row."""
    parts = []
    for k in range(N_FOLDS):
        fit_part, held = train.where(F.col("fold") != k), train.where(F.col("fold") == k)
        scores = held.select(*KEY, "label")
        for base in BASES:
            pipeline, _ = _base_pipeline(base, task, cols, seed, overrides, task == "classification")
            fitted = pipeline.fit(_fit_rows(fit_part, base, task))
            s = fitted.transform(held).select(*KEY, _base_score(None, task).alias(f"oof_{base}"))
            scores = scores.join(s, KEY)
        parts.append(scores)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def train_stacked(runs: RunFolder, features: DataFrame, variant: str, task: str, split_date, seed: int,
                  overrides: dict | None = None) -> bool:
    """Fit the stacked model of ``task`` for ``variant``; False when already finished."""
    if f"{variant}_stacked_{task}" in runs.finished():
        return False
    cols = feature_columns(variant)
    train, test = split_rows(features, split_date)
    train = train.select(*KEY, *cols, "violation_count", "is_hotspot", label_column(task).alias("label"))
    if task == "regression":
        train = contiguous_folds(train)
    else:
        # folds cut within each class, each class in time order
        train = contiguous_folds(train.where("label = 0")).unionByName(contiguous_folds(train.where("label = 1")))
    train = shared(train)
    test = shared(test.select(*KEY, *cols, "violation_count", "is_hotspot"))
    try:
        oof = shared(out_of_fold_scores(train, task, cols, seed, overrides))
        blend_in = VectorAssembler(inputCols=[f"oof_{b}" for b in BASES], outputCol="blend_features")
        oof_vec = blend_in.transform(oof)
        n = oof.count()
        if task == "regression":
            sd = oof.agg(F.stddev_pop("label")).first()[0] or 0.0
            blend = LinearRegression(featuresCol="blend_features", labelCol="label", solver="normal",
                                     regParam=RIDGE_ALPHA * sd / max(n, 1), elasticNetParam=0.0, standardization=False)
            blend_model = blend.fit(oof_vec)
        else:
            weighted = with_class_weights(oof_vec, "balanced")
            total_w = weighted.agg(F.sum("weight")).first()[0] or 1.0
            blend = LogisticRegression(featuresCol="blend_features", labelCol="label", weightCol="weight",
                                       regParam=1.0 / (LOGISTIC_C * total_w), elasticNetParam=0.0,
                                       standardization=False, maxIter=1000, tol=1e-10)
            blend_model = blend.fit(weighted)
        blend_model.write().overwrite().save(runs.model_path(variant, "stacked", task) + "/blend")

        scored = test
        for base in BASES:
            pipeline, _ = _base_pipeline(base, task, cols, seed, overrides, task == "classification")
            fitted = pipeline.fit(_fit_rows(train, base, task))
            fitted.write().overwrite().save(runs.model_path(variant, "stacked", task) + f"/{base}")
            s = fitted.transform(test).select(*KEY, _base_score(None, task).alias(f"oof_{base}"))
            scored = scored.join(s, KEY)
        final = blend_model.transform(blend_in.transform(scored))
        if task == "regression":
            out = regression_output(final, variant, "stacked")
        else:
            out = classification_output(final, variant, "stacked")
        runs.write_predictions(task, variant, "stacked", out)
        detail = {"bases": list(BASES), "blend": [float(x) for x in blend_model.coefficients] + [
            float(blend_model.intercept)]}
        runs.mark(variant, task, "stacked", True, json.dumps(detail))
        return True
    except Exception as exc:
        runs.mark(variant, task, "stacked", False, repr(exc)[-2000:])
        raise
    finally:
        train.unpersist()
        test.unpersist()
