"""Model training jobs: output shape and value rules, resume, stacking folds and blends.

The model sizes are shrunk (few trees, shallow) so the suite stays quick;
the rules checked do not depend on the sizes.
"""

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside import jobs
from kerbside.ml import stacking

SMALL = {
    "boost_a": {"maxIter": 4, "maxDepth": 3},
    "boost_b": {"maxIter": 4, "maxDepth": 3},
    "boost_c": {"maxIter": 4, "maxDepth": 3},
    "random_forest": {"numTrees": 4, "maxDepth": 4},
    "extra_trees": {"numTrees": 4, "maxDepth": 4},
}


@pytest.fixture(scope="module")
def sf(root):
    return os.path.join(root, "sf0.001")


@pytest.fixture(scope="module")
def run_root():
    return tempfile.mkdtemp(prefix="kerbside-training-test-")


def test_same_seed_same_values(spark, sf):
    a = jobs.train_count_regressors(spark, sf, tempfile.mkdtemp(prefix="kerbside-seed-a-"),
                                    families=("boost_a",), overrides=SMALL)
    b = jobs.train_count_regressors(spark, sf, tempfile.mkdtemp(prefix="kerbside-seed-b-"),
                                    families=("boost_a",), overrides=SMALL)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_contiguous_folds(spark):
    # ten made-up rows in time order
    rows = spark.createDataFrame(
        [("c", f"2024-01-{d:02d}", 0) for d in range(1, 11)], "grid_cell string, date string, time_bin int"
    ).withColumn("date", F.to_date("date"))
    folds = {r["date"].day: r["fold"] for r in stacking.contiguous_folds(rows).collect()}
    assert folds == {1: 0, 2: 0, 3: 0, 4: 0, 5: 1, 6: 1, 7: 1, 8: 2, 9: 2, 10: 2}


def test_ridge_blend_matches_closed_form(spark):
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=200), rng.normal(size=200)
    y = 0.7 * a - 0.3 * b + 0.5 + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame([(float(x), float(z), float(t)) for x, z, t in zip(a, b, y)], "a double, b double, label double")
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    vec = VectorAssembler(inputCols=["a", "b"], outputCol="f").transform(df)
    sd = float(np.std(y))
    m = LinearRegression(featuresCol="f", labelCol="label", solver="normal", regParam=sd / 200,
                         elasticNetParam=0.0, standardization=False).fit(vec)
    X = np.column_stack([a - a.mean(), b - b.mean()])
    w = np.linalg.solve(X.T @ X + np.eye(2), X.T @ (y - y.mean()))
    assert np.allclose(m.coefficients.toArray(), w, atol=1e-6)
    assert math.isclose(m.intercept, y.mean() - w @ np.array([a.mean(), b.mean()]), abs_tol=1e-6)


def test_stacked_and_neural(spark, sf, run_root):
    reg = jobs.stacked_count_regressor(spark, sf, run_root, overrides=SMALL)
    cls = jobs.stacked_hotspot_classifier(spark, sf, run_root, overrides=SMALL)
    nn = jobs.neural_hotspot_classifier(spark, sf, run_root, max_iter=20)
    test_rows = jobs.lag_features(spark, sf).where(F.col("date") >= F.lit("2024-03-01")).count()
    assert reg.count() == 2 * test_rows and cls.count() == 2 * test_rows and nn.count() == 2 * test_rows
    assert reg.where(F.col("pred_reg") < 0).count() == 0
    for p in (cls, nn):
        assert p.where(F.col("pred_cls") != (F.col("prob_cls") >= 0.5).cast("int")).count() == 0


def test_permutation_keeps_values(spark):
    rows = spark.range(500).select(
        F.lit("c").alias("grid_cell"), F.lit(None).cast("date").alias("date"), F.col("id").cast("int").alias("time_bin"),
        (F.col("id") * 3).alias("v"),
    )
    from kerbside.ml.importance import permuted
    out = permuted(rows, "v", seed=1, buckets=4)
    assert sorted(r["v"] for r in out.collect()) == [3 * i for i in range(500)]
    assert out.count() == 500


def test_hyperparameter_search_reuses_cache(spark, sf):
    root = tempfile.mkdtemp(prefix="kerbside-tuning-test-")
    first = jobs.hyperparameter_search(spark, sf, root, n_trials=2, families=("boost_c", "random_forest"),
                                       overrides=SMALL)
    rows = {(r["model"], r["task"]): r for r in first.collect()}
    assert set(rows) == {(m, t) for m in ("boost_c", "random_forest") for t in ("regression", "classification")}
    cached = {(r["model"], r["task"]): r for r in jobs.tuned_params_lookup(spark, sf).where("cached").collect()}
    for pair, r in rows.items():
        if pair in cached:
            assert r["cached"] and r["best_params"] == cached[pair]["best_params"]
        else:
            assert not r["cached"] and r["n_trials_completed"] == 2
    searched = [pair for pair in rows if pair not in cached]
    cache = f"{root}/tuning_cache"
    before = spark.read.parquet(cache).count() if searched else 0
    again = jobs.hyperparameter_search(spark, sf, root, n_trials=2, families=("boost_c", "random_forest"),
                                       overrides=SMALL)
    assert sorted(again.collect()) == sorted(first.collect())
    if searched:
        assert spark.read.parquet(cache).count() == before


def test_next_day_forecast_ranks_each_stations_cells(spark, root, tmp_path):
    small = {"numTrees": 5, "maxDepth": 4}
    args = (spark, f"{root}/sf0.001", str(tmp_path))
    rows = jobs.next_day_hotspot_forecast(*args, overrides=small).collect()
    assert rows and all(r["pred_count"] >= 0 and 0 <= r["prob_hotspot"] <= 1 and r["rolling_mean_7d"] > 0 for r in rows)
    groups = {}
    for r in rows:
        groups.setdefault((r["police_station"], r["time_bin"]), []).append(r)
    for found in groups.values():
        assert [r["rank"] for r in sorted(found, key=lambda r: (-r["prob_hotspot"], r["grid_cell"]))] == list(range(1, len(found) + 1))
    again = jobs.next_day_hotspot_forecast(*args, overrides=small).collect()
    assert sorted(again) == sorted(rows)
