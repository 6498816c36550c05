"""Scoring stored hold-out predictions: metrics, leaderboards and the variant comparison.

All metrics are grouped aggregates per (variant, model) over the prediction
store after removing the copies a resumed run may have written.  ROC AUC
uses a per-score histogram (ties counted half); precision at K uses a
salted two-stage top-K so no model's rows ever sit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["row_id", "variant", "model"]
GROUP = ["variant", "model"]
SCORE_RANGES = 4096


def dedupe(predictions: DataFrame) -> DataFrame:
    """One row per (row_id, variant, model); repeated rows are identical copies."""
    return predictions.dropDuplicates(KEY)


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def regression_metrics(preds: DataFrame) -> DataFrame:
    p = preds.where(F.col("pred_reg").isNotNull())
    err = F.col("y_reg") - F.col("pred_reg")
    agg = p.groupBy(*GROUP).agg(
        F.count("*").alias("n"),
        F.sum(err * err).alias("sse"),
        F.avg(F.abs(err)).alias("mae"),
        (F.var_pop("y_reg") * F.count("*")).alias("sst"),
        F.avg(F.when(F.col("y_reg") > 0, F.abs(err) / F.col("y_reg"))).alias("_mape"),
    )
    r2 = F.when(F.col("sst") == 0, F.when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
        F.lit(1.0) - F.col("sse") / F.col("sst")
    )
    mse = F.col("sse") / F.col("n")
    return agg.select(
        *GROUP, "n", r2.alias("r2"), F.sqrt(mse).alias("rmse"), "mae", mse.alias("mse"),
        (F.col("_mape") * 100).alias("mape_nonzero"),
    )


def classification_metrics(preds: DataFrame) -> DataFrame:
    y, p = F.col("y_cls") == 1, F.col("pred_cls") == 1
    agg = preds.groupBy(*GROUP).agg(
        F.count("*").alias("n"),
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"),
        F.count_if(~y & ~p).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return agg.select(
        *GROUP, "n", "tp", "fp", "fn", "tn",
        _ratio(tp + tn, F.col("n")).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def roc_auc(preds: DataFrame) -> DataFrame:
    """Share of (positive, negative) pairs ordered correctly, ties half; 0.5 with one class.

    Rows are first counted per distinct score.  Running sums go over ranges of
    scores, then over the scores inside each range, so no task orders all
    scores of a model.
    """
    hist = preds.groupBy(*GROUP, "prob_cls").agg(
        F.count_if(F.col("y_cls") == 1).alias("pos"), F.count_if(F.col("y_cls") != 1).alias("neg")
    ).withColumn("_range", F.coalesce(F.floor(F.col("prob_cls") * SCORE_RANGES), F.lit(-1)))
    lower = Window.partitionBy(*GROUP).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = hist.groupBy(*GROUP, "_range").agg(F.sum("neg").alias("_neg")).select(
        *GROUP, "_range", F.coalesce(F.sum("_neg").over(lower), F.lit(0)).alias("_lower")
    )
    w = Window.partitionBy(*GROUP, "_range").orderBy("prob_cls").rowsBetween(Window.unboundedPreceding, -1)
    scored = hist.join(ranges, [*GROUP, "_range"]).select(
        "*", (F.col("_lower") + F.coalesce(F.sum("neg").over(w), F.lit(0))).alias("neg_below")
    )
    agg = scored.groupBy(*GROUP).agg(
        F.sum("pos").cast("bigint").alias("n_pos"),
        F.sum("neg").cast("bigint").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("_wins"),
    )
    return agg.select(
        *GROUP, "n_pos", "n_neg",
        F.when((F.col("n_pos") == 0) | (F.col("n_neg") == 0), F.lit(0.5))
        .otherwise(F.col("_wins") / (F.col("n_pos") * F.col("n_neg"))).alias("roc_auc"),
    )


def top_k_rows(preds: DataFrame, k: int, salt_buckets: int = 64) -> DataFrame:
    """The k best-scored rows per (variant, model), by prob_cls desc then row_id asc.

    Stage one ranks inside (variant, model, hash bucket of row_id) and keeps
    k per bucket; stage two ranks the at most k x buckets survivors.
    """
    bucket = F.pmod(F.xxhash64("row_id"), F.lit(salt_buckets))
    order = [F.col("prob_cls").desc(), F.col("row_id")]
    w1 = Window.partitionBy(*GROUP, "_b").orderBy(*order)
    stage1 = preds.select(*GROUP, "row_id", "prob_cls", "y_cls", bucket.alias("_b")).select(
        "*", F.row_number().over(w1).alias("_r1")
    ).where(F.col("_r1") <= k)
    w2 = Window.partitionBy(*GROUP).orderBy(*order)
    return stage1.select(*GROUP, "row_id", "prob_cls", "y_cls", F.row_number().over(w2).alias("rank")).where(
        F.col("rank") <= k
    )


def precision_recall_at_k(preds: DataFrame, ks=(100, 500), recall_k: int = 100) -> DataFrame:
    top = top_k_rows(preds, max(ks))
    hits = top.groupBy(*GROUP).agg(
        *[F.count_if((F.col("rank") <= k) & (F.col("y_cls") == 1)).alias(f"_h{k}") for k in ks],
        F.count("*").alias("_m"),
    )
    totals = preds.groupBy(*GROUP).agg(F.count("*").alias("_n"), F.count_if(F.col("y_cls") == 1).alias("_pos"))
    j = totals.join(hits, GROUP, "left")
    cols = [_ratio(F.coalesce(f"_h{k}", F.lit(0)), F.least(F.lit(k), F.col("_n"))).alias(f"p_at_{k}") for k in ks]
    cols.append(_ratio(F.coalesce(f"_h{recall_k}", F.lit(0)), F.col("_pos")).alias(f"r_at_{recall_k}"))
    return j.select(*GROUP, *cols)


def leaderboard_regression(preds: DataFrame) -> DataFrame:
    m = regression_metrics(preds)
    w = Window.partitionBy("variant").orderBy(F.col("r2").desc(), "model")
    return m.select("variant", F.row_number().over(w).cast("int").alias("place"), "model", "r2", "rmse", "mae", "mse", "mape_nonzero")


def leaderboard_classification(preds: DataFrame) -> DataFrame:
    j = classification_metrics(preds).join(roc_auc(preds), GROUP).join(precision_recall_at_k(preds), GROUP)
    w = Window.partitionBy("variant").orderBy(F.col("f1").desc(), "model")
    return j.select(
        "variant", F.row_number().over(w).cast("int").alias("place"), "model", "f1", "roc_auc", "p_at_100",
        "p_at_500", "r_at_100", "accuracy", "precision", "recall",
    )


def _both_variants(df: DataFrame, cols: list[str]) -> DataFrame:
    base = df.where(F.col("variant") == "base").select("model", *[F.col(c).alias(f"{c}_base") for c in cols])
    enh = df.where(F.col("variant") == "enhanced").select("model", *[F.col(c).alias(f"{c}_enhanced") for c in cols])
    return base.join(enh, "model")


def variant_comparison(reg: DataFrame, cls_board: DataFrame) -> DataFrame:
    """Base vs enhanced scores of every model that has both variants (copied, not recomputed)."""
    r = _both_variants(reg, ["r2", "rmse"])
    c = _both_variants(cls_board, ["f1", "roc_auc", "p_at_100"])
    out = r.join(c, "model", "full")
    return out.select(
        "model", "r2_base", "r2_enhanced", "rmse_base", "rmse_enhanced", "f1_base", "f1_enhanced",
        "roc_auc_base", "roc_auc_enhanced", "p_at_100_base", "p_at_100_enhanced",
    )
