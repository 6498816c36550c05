"""Feature importance of trained tree models: built-in split importance and permutation loss.

Permutation importance shuffles one feature across the hold-out rows and
measures how much the score drops.  The shuffle is distributed: every row
draws a random bucket and a random rank inside it, and the feature value of
the row at rank r of a bucket moves to the row holding rank r in a second,
independent draw of the same bucket.  Buckets are numbered per row, so the
permutation needs one shuffle join and no global sort or single task.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.ml.training import KEY, RunFolder, feature_columns, label_column

SHUFFLE_BUCKETS = 64
IMPORTANCE_SCHEMA = ("variant string, task string, model string, feature string, builtin_importance double, "
                     "permutation_loss double, builtin_rank int, permutation_rank int")


def permuted(rows: DataFrame, column: str, seed: int, buckets: int = SHUFFLE_BUCKETS) -> DataFrame:
    """``rows`` with ``column`` randomly permuted among rows (within random buckets)."""
    a = rows.withColumn("_b", (F.rand(seed) * buckets).cast("int")).withColumn("_r1", F.rand(seed + 1))
    a = a.withColumn("_slot", F.row_number().over(Window.partitionBy("_b").orderBy("_r1", *KEY)))
    b = a.select("_b", F.col(column).alias("_v"), F.rand(seed + 2).alias("_r2"), *KEY)
    b = b.withColumn("_slot", F.row_number().over(Window.partitionBy("_b").orderBy("_r2", *KEY)))
    joined = a.drop(column).join(b.select("_b", "_slot", "_v"), ["_b", "_slot"])
    return joined.withColumnRenamed("_v", column).drop("_b", "_slot", "_r1")


def _score(model: PipelineModel, rows: DataFrame, task: str) -> float:
    scored = model.transform(rows)
    if task == "regression":
        return -RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse").evaluate(scored)
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)


def model_importance(model: PipelineModel, test: DataFrame, variant: str, task: str, name: str, seed: int) -> list:
    cols = feature_columns(variant)
    tree = model.stages[-1]
    builtin = tree.featureImportances.toArray().tolist() if hasattr(tree, "featureImportances") else [0.0] * len(cols)
    base = _score(model, test, task)
    losses = [base - _score(model, permuted(test, c, seed + i), task) for i, c in enumerate(cols)]
    return [(variant, task, name, c, float(b), float(loss)) for c, b, loss in zip(cols, builtin, losses)]


def feature_importance(runs: RunFolder, features: dict, split_date, seed: int) -> DataFrame:
    """One row per (variant, task, model, feature) of every finished tree model in ``runs``.

    ``features`` maps a variant to its feature grid; scores are taken on the
    hold-out rows (-RMSE of log counts for regression, ROC AUC for classes).
    """
    spark = runs.spark
    rows = []
    finished = runs.marks().where("ok").select("variant", "task", "model").distinct().collect()
    for r in sorted(finished, key=lambda r: (r["variant"], r["task"], r["model"])):
        if r["model"] in ("neural_net", "stacked") or r["variant"] not in features:
            continue
        model = PipelineModel.load(runs.model_path(r["variant"], r["model"], r["task"]))
        test = features[r["variant"]].where(F.col("date") >= F.lit(split_date))
        test = test.select(*KEY, *feature_columns(r["variant"]), label_column(r["task"]).alias("label")).cache()
        rows += model_importance(model, test, r["variant"], r["task"], r["model"], seed)
        test.unpersist()
    df = spark.createDataFrame(rows, "variant string, task string, model string, feature string, "
                                     "builtin_importance double, permutation_loss double")
    group = Window.partitionBy("variant", "task", "model")
    return df.select(
        "*",
        F.row_number().over(group.orderBy(F.desc("builtin_importance"), "feature")).cast("int").alias("builtin_rank"),
        F.row_number().over(group.orderBy(F.desc("permutation_loss"), "feature")).cast("int").alias("permutation_rank"),
    )
