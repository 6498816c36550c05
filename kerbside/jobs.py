"""Runnable jobs: each takes (spark, base_dir) where ``base_dir`` holds the raw tables
(``violations.parquet``, ``incidents.parquet``, ...) and returns a DataFrame.

These are the entry points a scheduler or the command line calls; the
DataFrame-level logic lives in :mod:`kerbside.plans`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kerbside.config import DEFAULT, TASKS, VARIANTS
from kerbside.ml import boards, importance, models, next_day, stacking, training, tuning
from kerbside.plans import dashboard, evaluation, forecast, incidents, ingest, runs, splits, zones
from kerbside.operators.reuse import shared, stored
from kerbside.plans.grid import TicketGrid
from kerbside.session import checkpoint_dir, scratch_path
from kerbside.sources import csv_exports, readers

BACKTEST_CUTOFFS = (dt.date(2024, 3, 1), dt.date(2024, 4, 1), dt.date(2024, 5, 1))


def _prepared(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.ingest_violations(readers.read_violations(spark, base_dir))


def _grid(spark: SparkSession, base_dir: str, fit_before=None) -> TicketGrid:
    return TicketGrid(_prepared(spark, base_dir), DEFAULT, fit_before=fit_before)


# ---- ingest ------------------------------------------------------------------------------
def ingest_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ticket table: latest version per id, local time fields, grid cell, severity."""
    return _prepared(spark, base_dir)


def ingest_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed incident table with UTC times, resolution default, local date, bin and cell."""
    return ingest.ingest_incidents(readers.read_incidents(spark, base_dir))


def ingest_csv_exports(spark: SparkSession, exports: str, out: str | None = None) -> DataFrame:
    """Prepared tickets, with remarks, from the CSV files in ``<exports>/violations`` and ``<exports>/incidents``.

    Writes ``tickets`` and ``incidents`` to the folder ``out``, a fresh one in the scratch folder if none is given.
    """
    out = out or scratch_path(spark, "csv-ingest")
    tickets, events = (readers.with_null_tokens(csv_exports.read_csv(spark, f"{exports}/{name}", name)) for name in ("violations", "incidents"))
    ingest.ingest_violations(tickets, extra=("remarks",)).write.parquet(f"{out}/tickets")
    ingest.ingest_incidents(events).write.parquet(f"{out}/incidents")
    return spark.read.parquet(f"{out}/tickets")


def ticket_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loader severity of every ticket (latest version, any status)."""
    return ingest.ticket_severities(readers.read_violations(spark, base_dir))


def dashboard_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard severity of every ticket (comma rule only)."""
    return ingest.dashboard_severities(readers.read_violations(spark, base_dir))


def approved_rejected_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded tickets per normalised validation status."""
    return ingest.status_counts(_prepared(spark, base_dir))


def quarantine_bad_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets the grid jobs cannot use, with their reasons."""
    return ingest.quarantine(readers.read_violations(spark, base_dir))


# ---- grid --------------------------------------------------------------------------------
def grid_time_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approved in-box tickets and severity per (cell, date, bin) with any ticket."""
    return _grid(spark, base_dir).slot_counts


def active_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells with at least five approved in-box tickets, centroid and main station."""
    return _grid(spark, base_dir).active_cells


def junction_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean position of the approved in-box tickets naming each junction."""
    return _grid(spark, base_dir).junction_centroids


def nearest_junction_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance from every active cell to its nearest junction centroid."""
    return _grid(spark, base_dir).nearest_junction


def cell_priors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cell total, rate per grid slot and scaled popularity rank."""
    return _grid(spark, base_dir).cell_priors


def station_daily_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily ticket count of each station over the grid dates."""
    return _grid(spark, base_dir).station_daily_average


def time_bin_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean count per grid row of each 4-hour bin, zeros included."""
    return _grid(spark, base_dir).time_bin_rates


def station_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """0-based code of each grid station in binary name order."""
    return _grid(spark, base_dir).station_codes


def build_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dense (cell, date, bin) grid with targets and the 17 base features."""
    return _grid(spark, base_dir).dense


def hotspot_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact percentile of non-zero slot counts, at least 1."""
    return _grid(spark, base_dir).hotspot_threshold()


def approx_hotspot_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based percentile of non-zero slot counts, at least 1."""
    return _grid(spark, base_dir).approx_hotspot_threshold()


def lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid rows with recent activity plus lags, rolling means and the hotspot label."""
    return _grid(spark, base_dir).lag_features


def calendar_lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lags and rolling means over calendar days instead of grid dates."""
    return _grid(spark, base_dir).calendar_lag_features


def grid_run_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size figures of the grid job in one row."""
    return _grid(spark, base_dir).run_statistics()


def train_period_priors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cell, station and bin priors and the hotspot threshold from training dates only."""
    from pyspark.sql import functions as F

    g = _grid(spark, base_dir, fit_before=DEFAULT.split_date)
    rates = g.time_bin_rates.agg(
        F.map_from_entries(F.collect_list(F.struct("time_bin", "time_bin_rate")))
    ).scalar()
    threshold = g.hotspot_threshold().select("threshold").scalar()
    priors = g.cell_priors.join(g.active_cells.select("grid_cell", "police_station"), "grid_cell").join(
        g.station_daily_average, "police_station", "left"
    )
    return priors.select(
        "grid_cell", "cell_total", "historical_violation_rate", "grid_cell_rank", "police_station",
        "station_avg_violations",
        *[F.element_at(rates, F.lit(b)).alias(f"time_bin_rate_{b}") for b in range(DEFAULT.bins_per_day)],
        threshold.alias("threshold"),
    )


# ---- incidents ---------------------------------------------------------------------------
def incidents_per_cell(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-box incidents per cell, total and by cause keyword."""
    return incidents.per_cell(ingest_incidents(spark, base_dir))


def incidents_per_slot(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-box incidents per (cell, local date, bin)."""
    return incidents.per_slot(ingest_incidents(spark, base_dir))


def enrich_with_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pruned feature grid with per-cell, per-slot and per-cause incident counts."""
    return incidents.enrich(lag_features(spark, base_dir), ingest_incidents(spark, base_dir))


def tickets_near_incidents(spark: SparkSession, base_dir: str, radius_km: float = 0.5) -> DataFrame:
    """Tickets around each incident while it lasted, against the same hours a week before."""
    return incidents.tickets_near(ingest_incidents(spark, base_dir), _prepared(spark, base_dir), radius_km)


def hotspot_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Touching hotspot cells joined into zones, with their tickets and peak time."""
    return zones.hotspot_zones(lag_features(spark, base_dir))


def emerging_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active cells around which tickets are both concentrated and rising from week to week."""
    return zones.emerging_hotspots(_grid(spark, base_dir))


# ---- splits ------------------------------------------------------------------------------
def split_class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, positives, negatives and boosted-model class weight per side of the split date."""
    return splits.split_class_balance(lag_features(spark, base_dir), DEFAULT.split_date)


def balanced_row_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced class weight of every training row."""
    train = splits.training_rows(lag_features(spark, base_dir), DEFAULT.split_date)
    return splits.balanced_weights(train.select("grid_cell", "date", "time_bin", "is_hotspot"))


def time_series_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows assigned to three expanding time folds."""
    train = splits.training_rows(lag_features(spark, base_dir), DEFAULT.split_date)
    return splits.expanding_folds(train.select("grid_cell", "date", "time_bin"))


# ---- dashboard ---------------------------------------------------------------------------
def dashboard_ticket_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's ticket table (exact 'approved', no box filter, junction distance)."""
    return dashboard.ticket_scan(readers.read_violations(spark, base_dir))


def dashboard_incident_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's incident table (coordinates required, no box filter)."""
    return dashboard.incident_scan(readers.read_incidents(spark, base_dir))


def _dashboard_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's tickets for reports that don't read the junction distance."""
    return dashboard.ticket_rows(readers.read_violations(spark, base_dir))


def dashboard_kpis(spark: SparkSession, base_dir: str, vehicle: str = "ALL", days=dashboard.ALL_DAYS) -> DataFrame:
    """Headline figures for the default filters (all vehicles, all weekdays)."""
    return dashboard.kpis(_dashboard_rows(spark, base_dir), readers.read_raw(spark, base_dir, "incidents", ["id"]), vehicle, days)


def approx_dashboard_kpis(spark: SparkSession, base_dir: str, vehicle: str = "ALL", days=dashboard.ALL_DAYS) -> DataFrame:
    """Headline figures with a sketch estimate of the distinct cells."""
    return dashboard.approx_kpis(
        _dashboard_rows(spark, base_dir), readers.read_raw(spark, base_dir, "incidents", ["id"]), vehicle, days
    )


def heat_points(spark: SparkSession, base_dir: str, vehicle: str = "ALL", days=dashboard.ALL_DAYS, hours=(0, 23)) -> DataFrame:
    """Density-map points: at most 15,000 filtered tickets, a seeded uniform draw."""
    return dashboard.heat_points(_dashboard_rows(spark, base_dir), vehicle, days, hours, DEFAULT.heat_sample_size, DEFAULT.seed)


def impact_heatmap(spark: SparkSession, base_dir: str, vehicle: str = "ALL", days=dashboard.ALL_DAYS, hours=(0, 23)) -> DataFrame:
    """Congestion impact per cell, scaled by the largest impact."""
    return dashboard.impact_heatmap(
        dashboard_ticket_scan(spark, base_dir), dashboard_incident_scan(spark, base_dir), vehicle, days, hours
    )


def top_stations(spark: SparkSession, base_dir: str, vehicle: str = "ALL", days=dashboard.ALL_DAYS, hours=(0, 23)) -> DataFrame:
    """The five stations with the most filtered tickets."""
    return dashboard.top_stations(_dashboard_rows(spark, base_dir), vehicle, days, hours)


def patrol_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-5 impact cells of every (station, bin)."""
    return dashboard.patrol_hotspots(dashboard_ticket_scan(spark, base_dir), dashboard_incident_scan(spark, base_dir))


def patrol_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greedy visiting order of each (station, bin)'s patrol cells (squared degrees)."""
    return dashboard.patrol_route(patrol_hotspots(spark, base_dir))


def haversine_patrol_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greedy visiting order by great-circle km, with leg and route lengths."""
    return dashboard.haversine_patrol_route(patrol_hotspots(spark, base_dir), DEFAULT.earth_radius_km)


def economic_impact(spark: SparkSession, base_dir: str, vehicle: str = "ALL", days=dashboard.ALL_DAYS) -> DataFrame:
    """Savings if filtered tickets fell by 5%..50%."""
    return dashboard.economic_impact(_dashboard_rows(spark, base_dir), vehicle, days)


def filter_value_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct vehicle types and stations for the dashboard filters."""
    return dashboard.filter_value_lists(_dashboard_rows(spark, base_dir))


def dashboard_filter_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's ticket figures for every choice of vehicle type, weekday and hour, and all totals."""
    return dashboard.filter_cube(_dashboard_rows(spark, base_dir))


# ---- forecasts ---------------------------------------------------------------------------
def station_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approved in-box tickets per station and day."""
    return forecast.station_daily_counts(_prepared(spark, base_dir))


def station_trend_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear trend plus weekday offsets per station, 30 days ahead with an 80% band."""
    return forecast.trend_forecast(stored(station_daily_counts(spark, base_dir), "station-days"), DEFAULT)


def weekday_mean_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fallback forecast: mean daily count of the same weekday per dashboard station."""
    return forecast.weekday_mean_forecast(_dashboard_rows(spark, base_dir), DEFAULT.forecast_days)


def station_forecast_backtest(spark: SparkSession, base_dir: str, cutoffs=BACKTEST_CUTOFFS) -> DataFrame:
    """Errors that both station forecasts would have made in the 30 days after each cutoff."""
    return forecast.backtest(stored(station_daily_counts(spark, base_dir), "station-days"), list(cutoffs))


# ---- evaluation --------------------------------------------------------------------------
def _predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return shared(evaluation.dedupe(readers.read_predictions(spark, base_dir)))


def dedupe_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prediction store with copies from resumed runs removed."""
    return _predictions(spark, base_dir).select(
        "row_id", "variant", "model", "grid_cell", "date", "time_bin", "y_reg", "pred_reg", "y_cls", "pred_cls", "prob_cls"
    )


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and error of every model's count predictions, per variant."""
    return evaluation.regression_metrics(_predictions(spark, base_dir))


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of hotspot classes, per variant."""
    return evaluation.classification_metrics(_predictions(spark, base_dir))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tie-aware ROC AUC of hotspot probabilities, per variant."""
    return evaluation.roc_auc(_predictions(spark, base_dir))


def precision_recall_at_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision at 100 and 500 and recall at 100, per variant and model."""
    return evaluation.precision_recall_at_k(_predictions(spark, base_dir))


def leaderboard_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regression leaderboard per variant ordered by R squared."""
    return evaluation.leaderboard_regression(_predictions(spark, base_dir))


def leaderboard_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classification leaderboard per variant ordered by F1."""
    return evaluation.leaderboard_classification(_predictions(spark, base_dir))


def variant_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base versus enhanced scores of every model with both variants."""
    p = _predictions(spark, base_dir)
    return evaluation.variant_comparison(evaluation.regression_metrics(p), evaluation.leaderboard_classification(p))


# ---- run bookkeeping ---------------------------------------------------------------------
def completed_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest checkpoint mark of every run and whether its saved models exist."""
    return runs.completed_runs(readers.read_run_checkpoints(spark, base_dir))


def runs_to_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested training runs that are not complete, in resume order."""
    return runs.runs_to_train(readers.read_run_checkpoints(spark, base_dir))


def tuned_params_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cached best hyper-parameters per (model, task), or a flag to search anew."""
    return runs.tuned_params_lookup(readers.read_tuning_results(spark, base_dir))


# ---- model training ----------------------------------------------------------------------
def _training_folder(spark: SparkSession, run_root: str | None) -> training.RunFolder:
    checkpoint_dir(spark)  # long boosted fits cut their lineage there, whatever the run folder
    return training.RunFolder(spark, run_root or scratch_path(spark, "training"))


def training_features(spark: SparkSession, base_dir: str, runs: training.RunFolder, variant: str) -> DataFrame:
    """The feature grid of ``variant``, written once to the run folder and read back from there.

    Writing it cuts the long lineage of the grid job, so model fits and
    retries after a lost executor start from the written table.
    """
    path = f"{runs.root}/features/variant={variant}"
    if not runs.exists(f"{path}/_SUCCESS"):
        grid = lag_features(spark, base_dir) if variant == "base" else enrich_with_incidents(spark, base_dir)
        order = ["date", "time_bin", "grid_cell"]  # row sampling depends on it
        grid.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _cached_tuning(spark: SparkSession, base_dir: str) -> dict:
    return training.cached_params(tuned_params_lookup(spark, base_dir))


def _train_task(spark, base_dir, task, run_root, families, overrides):
    runs = _training_folder(spark, run_root)
    cached = _cached_tuning(spark, base_dir)
    for variant in VARIANTS:
        features = training_features(spark, base_dir, runs, variant)
        training.train_tree_families(runs, features, variant, task, DEFAULT.split_date, DEFAULT.seed,
                                     families=families, cached=cached, param_overrides=overrides)
    return runs.predictions(task, model_names=families)


def train_count_regressors(spark: SparkSession, base_dir: str, run_root: str | None = None,
                           families=models.TREE_FAMILIES, overrides: dict | None = None) -> DataFrame:
    """Hold-out ticket-count predictions of every tree family for both feature variants."""
    return _train_task(spark, base_dir, "regression", run_root, families, overrides)


def train_hotspot_classifiers(spark: SparkSession, base_dir: str, run_root: str | None = None,
                              families=models.TREE_FAMILIES, overrides: dict | None = None) -> DataFrame:
    """Hold-out hotspot classes and probabilities of every tree family for both feature variants."""
    return _train_task(spark, base_dir, "classification", run_root, families, overrides)


def _train_stacked(spark, base_dir, task, run_root, overrides):
    runs = _training_folder(spark, run_root)
    for variant in VARIANTS:
        features = training_features(spark, base_dir, runs, variant)
        stacking.train_stacked(runs, features, variant, task, DEFAULT.split_date, DEFAULT.seed, overrides)
    return runs.predictions(task, model_names=["stacked"])


def stacked_count_regressor(spark: SparkSession, base_dir: str, run_root: str | None = None,
                            overrides: dict | None = None) -> DataFrame:
    """Ridge blend of two boosted count models on out-of-fold predictions, per variant."""
    return _train_stacked(spark, base_dir, "regression", run_root, overrides)


def stacked_hotspot_classifier(spark: SparkSession, base_dir: str, run_root: str | None = None,
                               overrides: dict | None = None) -> DataFrame:
    """Balanced logistic blend of two boosted hotspot classifiers, per variant."""
    return _train_stacked(spark, base_dir, "classification", run_root, overrides)


def neural_hotspot_classifier(spark: SparkSession, base_dir: str, run_root: str | None = None,
                              max_iter: int = 200) -> DataFrame:
    """Standardised features into a feed-forward network, hold-out hotspot scores per variant."""
    runs = _training_folder(spark, run_root)
    for variant in VARIANTS:
        features = training_features(spark, base_dir, runs, variant)
        training.train_neural(runs, features, variant, DEFAULT.split_date, DEFAULT.seed, max_iter)
    return runs.predictions("classification", model_names=["neural_net"])


def next_day_hotspot_forecast(spark: SparkSession, base_dir: str, run_root: str | None = None,
                              family: str = "extra_trees", overrides: dict | None = None) -> DataFrame:
    """The coming day's slots scored by models of the whole history, each station's cells ranked as patrol targets."""
    runs = _training_folder(spark, run_root)
    grid = _grid(spark, base_dir)
    return next_day.forecast(runs, stored(grid.lag_features, "history"), stored(grid.next_day_features, "next-day"), family, DEFAULT.seed, overrides)


def feature_importance(spark: SparkSession, base_dir: str, run_root: str | None = None,
                       families=models.TREE_FAMILIES, overrides: dict | None = None) -> DataFrame:
    """Built-in and permutation importance of every tree family for both tasks and feature variants.

    Models that the run folder already holds are reused.
    """
    runs = _training_folder(spark, run_root)
    cached = _cached_tuning(spark, base_dir)
    features = {variant: training_features(spark, base_dir, runs, variant) for variant in VARIANTS}
    for variant in VARIANTS:
        for task in TASKS:
            training.train_tree_families(runs, features[variant], variant, task, DEFAULT.split_date, DEFAULT.seed,
                                         families=families, cached=cached, param_overrides=overrides)
    return importance.feature_importance(runs, features, DEFAULT.split_date, DEFAULT.seed)


def hyperparameter_search(spark: SparkSession, base_dir: str, run_root: str | None = None,
                          n_trials: int = tuning.N_TRIALS, families=None, overrides: dict | None = None) -> DataFrame:
    """Best settings per (model, task): cached searches reused, the rest searched over time folds."""
    runs = _training_folder(spark, run_root)
    train = splits.training_rows(training_features(spark, base_dir, runs, "base"), DEFAULT.split_date)
    folds = shared(splits.expanding_folds(train.select("grid_cell", "date", "time_bin")))
    cache = tuning.TuningCache(spark, f"{runs.root}/tuning_cache")
    lookup = tuned_params_lookup(spark, base_dir)
    kwargs = {"models_": tuple(families)} if families else {}
    return tuning.hyperparameter_search(train, folds, lookup, cache, DEFAULT.seed, n_trials,
                                        param_overrides=overrides, **kwargs)


def full_training_run(spark: SparkSession, base_dir: str, run_root: str | None = None,
                      n_trials: int = tuning.N_TRIALS, overrides: dict | None = None,
                      neural_iter: int = 200) -> DataFrame:
    """Features, search (or cached settings), every model for both variants with resume, leaderboards."""
    runs = _training_folder(spark, run_root)
    searched = hyperparameter_search(spark, base_dir, runs.root, n_trials=n_trials, overrides=overrides)
    tuned = {(r["model"], r["task"]): r["best_params"] for r in searched.collect()}
    for variant in VARIANTS:
        features = training_features(spark, base_dir, runs, variant)
        for task in TASKS:
            training.train_tree_families(runs, features, variant, task, DEFAULT.split_date, DEFAULT.seed,
                                         cached=tuned, param_overrides=overrides)
            stacking.train_stacked(runs, features, variant, task, DEFAULT.split_date, DEFAULT.seed, overrides)
        training.train_neural(runs, features, variant, DEFAULT.split_date, DEFAULT.seed, neural_iter)
    return boards.write_leaderboards(runs, boards.prediction_store(runs))
