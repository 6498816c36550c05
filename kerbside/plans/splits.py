"""Temporal train/test split, class balance, balanced weights and expanding time folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.reuse import stored


def split_class_balance(features: DataFrame, split_date) -> DataFrame:
    """Rows, positives, negatives, boosted-model weight and total count on each side of the split."""
    side = F.when(F.col("date") < F.lit(split_date), "train").otherwise("test")
    return (
        features.groupBy(side.alias("split"))
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("is_hotspot").cast("bigint").alias("n_pos"),
            F.sum("violation_count").cast("bigint").alias("total_count"),
        )
        .select(
            "split", "n_rows", "n_pos",
            (F.col("n_rows") - F.col("n_pos")).alias("n_neg"),
            ((F.col("n_rows") - F.col("n_pos")) / F.greatest(F.col("n_pos"), F.lit(1))).cast("double").alias("scale_pos_weight"),
            "total_count",
        )
    )


def training_rows(features: DataFrame, split_date) -> DataFrame:
    return features.where(F.col("date") < F.lit(split_date))



def balanced_weights(train: DataFrame, label: str = "is_hotspot") -> DataFrame:
    """Per-row weight n / (2 * n_class): the two classes then weigh the same in total."""
    train = stored(train, "training-rows")
    per_class = train.groupBy(label).agg(F.count("*").alias("_n_c"))
    n = train.agg(F.count("*")).scalar()
    return train.join(per_class, label).select(
        *train.columns, (n / (F.lit(2.0) * F.col("_n_c"))).alias("weight")
    )


def time_positions(train: DataFrame, order=("date", "time_bin", "grid_cell")) -> DataFrame:
    """0-based position of every row in (date, time_bin, grid_cell) order, without a global sort.

    Rows are counted per (date, time_bin) (at most bins x days groups); a
    running sum over that small table gives each group's offset, and a
    window inside each group (one slot's cells) numbers its rows.
    """
    first, second, third = order
    per_slot = train.groupBy(first, second).agg(F.count("*").alias("_n"))
    offsets = per_slot.select(
        first, second,
        (F.sum("_n").over(Window.orderBy(first, second).rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).select(first, second, F.coalesce("_off", F.lit(0)).alias("_off"))
    within = F.row_number().over(Window.partitionBy(first, second).orderBy(third)) - 1
    return train.join(F.broadcast(offsets), [first, second]).select(
        *train.columns, (F.col("_off") + within).cast("bigint").alias("position")
    )


def expanding_folds(train: DataFrame, n_folds: int = 3) -> DataFrame:
    """Rows of each expanding-window fold with their role ('train' before the block, 'test' in it).

    With n rows and s = n div (n_folds + 1), fold f tests positions
    [n - (k+1-f)s, n - (k-f)s) and trains on every earlier position.
    """
    train = stored(train, "training-rows")
    positioned = time_positions(train)
    n = train.agg(F.count("*")).scalar()
    s = F.floor(n / F.lit(n_folds + 1))
    fold = F.col("fold")
    test_start = n - (F.lit(n_folds + 1) - fold) * s
    test_end = n - (F.lit(n_folds) - fold) * s
    out = positioned.select(
        "grid_cell", "date", "time_bin", "position",
        F.explode(F.sequence(F.lit(1), F.lit(n_folds))).alias("fold"),
    )
    return (
        out.where((n >= F.lit(n_folds + 1)) & (F.col("position") < test_end))
        .select(
            "grid_cell", "date", "time_bin", "position", fold.cast("int").alias("fold"),
            F.when(F.col("position") >= test_start, "test").otherwise("train").alias("role"),
        )
    )
