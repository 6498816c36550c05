"""Leaderboards of a training run folder.

Regression and classification predictions are stored apart; they are
joined per (variant, model, grid row) into the prediction-store layout the
evaluation plans read, with ``row_id`` the row's 0-based place in
(date, time_bin, grid_cell) order among the hold-out rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.ml.training import KEY, RunFolder
from kerbside.plans import evaluation
from kerbside.plans.splits import time_positions


def prediction_store(runs: RunFolder) -> DataFrame:
    """All predictions of the run in one table: y/pred of both tasks where present."""
    reg = runs.predictions("regression")
    cls = runs.predictions("classification")
    both = reg.join(cls, ["variant", "model", *KEY], "full")
    rows = both.select(*KEY).distinct()
    ids = time_positions(rows).select(*KEY, F.col("position").alias("row_id"))
    return both.join(ids, KEY).select(
        "row_id", "variant", "model", *KEY, "y_reg", "pred_reg", "y_cls", "pred_cls", "prob_cls",
    )


def write_leaderboards(runs: RunFolder, store: DataFrame) -> DataFrame:
    """Write the four leaderboards (task x variant) and return (variant, task, model, place, score)."""
    reg = evaluation.leaderboard_regression(store.where(F.col("pred_reg").isNotNull()))
    cls = evaluation.leaderboard_classification(store.where(F.col("prob_cls").isNotNull()))
    for task, board in (("regression", reg), ("classification", cls)):
        for variant in ("base", "enhanced"):
            board.where(F.col("variant") == variant).coalesce(1).write.mode("overwrite").parquet(
                f"{runs.root}/leaderboards/{task}_{variant}"
            )
    board_reg = runs.spark.read.parquet(*[f"{runs.root}/leaderboards/regression_{v}" for v in ("base", "enhanced")])
    board_cls = runs.spark.read.parquet(*[f"{runs.root}/leaderboards/classification_{v}" for v in ("base", "enhanced")])
    return board_reg.select("variant", F.lit("regression").alias("task"), "model", "place",
                            F.col("r2").alias("score")).unionByName(
        board_cls.select("variant", F.lit("classification").alias("task"), "model", "place",
                         F.col("f1").alias("score")))
