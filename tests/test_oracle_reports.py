"""Incident, split, dashboard, forecast, evaluation and run-bookkeeping jobs against reference SQL."""

import os

import pytest

from kerbside import jobs
from kerbside.plans import sql
from tests.frames import assert_same, duckdb_result

QUERIES = [
    "ingest_incidents", "incidents_per_cell", "incidents_per_slot", "enrich_with_incidents", "tickets_near_incidents",
    "split_class_balance", "balanced_row_weights", "time_series_folds", "train_period_priors",
    "dashboard_ticket_scan", "dashboard_incident_scan", "dashboard_kpis", "impact_heatmap", "top_stations",
    "patrol_hotspots", "hotspot_zones", "dashboard_filter_cube", "economic_impact", "filter_value_lists", "weekday_mean_forecast",
    "station_daily_counts", "station_trend_forecast", "station_forecast_backtest",
    "dedupe_predictions", "regression_metrics", "classification_metrics", "roc_auc", "precision_recall_at_k",
    "leaderboard_regression", "leaderboard_classification", "variant_comparison",
    "completed_runs", "runs_to_train", "tuned_params_lookup",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, root, scale, name):
    base = os.path.join(root, scale)
    assert_same(getattr(jobs, name)(spark, base), duckdb_result(sql.load(name), base))
