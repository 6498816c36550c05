"""Writing the result tables to a folder, with the figures that each run reports.

Each function takes the folder of the raw tables and an output folder.  A table that
already exists there is never replaced: give every run a folder of its own.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import jobs
from kerbside.config import DEFAULT
from kerbside.operators.markers import Markers
from kerbside.operators.reuse import stored
from kerbside.plans import evaluation, forecast, incidents, ingest
from kerbside.plans.grid import TicketGrid
from kerbside.session import scratch_path
from kerbside.sources import readers, schemas

# The published tables and the folders that the writers below give them.
PUBLISHED = {
    "tickets": "tickets",
    "quarantine": "quarantine",
    "incidents": "incidents",
    "grid": "grid",
    "feature_grid": "features",
    "enhanced_grid": "enhanced_features",
    "predictions": "predictions",
    "leaderboard_regression": "leaderboard_regression",
    "leaderboard_classification": "leaderboard_classification",
    "station_forecast": "station_forecast",
}

GRID_ORDER = ["date", "time_bin", "grid_cell"]


def write_tickets(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    """``tickets`` by date and ``quarantine`` beside it; returns how many tickets were dropped, by cause.

    The rebalance hint brings a date's tickets together and splits the dates with very many.
    """
    jobs.ingest_violations(spark, base_dir).hint("rebalance", "date").write.partitionBy("date").parquet(f"{out}/tickets")
    jobs.quarantine_bad_tickets(spark, base_dir).write.parquet(f"{out}/quarantine")
    return ingest.dropped_ticket_counts(readers.read_violations(spark, base_dir))


def write_incidents(spark: SparkSession, base_dir: str, out: str) -> None:
    jobs.ingest_incidents(spark, base_dir).write.parquet(f"{out}/incidents")


def write_grids(spark: SparkSession, base_dir: str, out: str, tickets: DataFrame | None = None) -> DataFrame:
    """The dense ``grid``, the sorted ``features`` and ``enhanced_features`` with incidents; returns the size figures.

    ``tickets`` is the prepared ticket table if it is stored already.
    """
    grid = TicketGrid(jobs.ingest_violations(spark, base_dir) if tickets is None else tickets, DEFAULT)
    grid.dense.write.parquet(f"{out}/grid")
    write_sorted(grid.lag_features, f"{out}/features")
    features = spark.read.parquet(f"{out}/features")
    write_sorted(incidents.enrich(features, jobs.ingest_incidents(spark, base_dir)), f"{out}/enhanced_features")
    return grid.run_statistics()


def write_sorted(features: DataFrame, path: str) -> None:
    """Write grid rows in the order of date, bin and cell, over all files."""
    features.repartitionByRange(*GRID_ORDER).sortWithinPartitions(*GRID_ORDER).write.parquet(path)


def write_station_models(spark: SparkSession, base_dir: str, out: str, daily: DataFrame | None = None) -> None:
    """``station_coefficients``: each station's fitted trend and weekday offsets, for forecasts without a new fit.

    ``daily`` is the table of station days if it is stored already.
    """
    daily = jobs.station_daily_counts(spark, base_dir) if daily is None else daily
    forecast.trend_coefficients(daily).write.parquet(f"{out}/station_coefficients")


def write_evaluation(spark: SparkSession, base_dir: str, out: str) -> None:
    """``predictions`` by variant and model without copies, and a leaderboard file per task and variant, best model first."""
    jobs.dedupe_predictions(spark, base_dir).hint("rebalance", "variant", "model").write.partitionBy("variant", "model").parquet(f"{out}/predictions")
    stored_rows = spark.read.schema(schemas.PREDICTIONS).parquet(f"{out}/predictions")
    for task, board in (("regression", evaluation.leaderboard_regression), ("classification", evaluation.leaderboard_classification)):
        ranked = board(stored_rows).repartition("variant").sortWithinPartitions("variant", "place")
        ranked.write.partitionBy("variant").parquet(f"{out}/leaderboard_{task}")


def publish(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    """Write all tables anew and let them replace those published before; returns the report of the run.

    Each run has a folder of its own below ``out``.  Only when every table is whole does a marker make
    the run the current one, so readers (:func:`published`) see the tables of one run, the old ones or the
    new, also when a run stops midway.  Earlier runs stay until someone deletes their folders.

    The report has one row per table, counted on what is stored: its rows, its first and last date.  How
    many tickets were dropped, and the grid's size figures, are stored as ``dropped_tickets`` and ``grid_statistics``.
    """
    done = Markers(spark, f"{out}/_published")
    number = 1 + max((int(name.split("-")[0]) for name in done.names()), default=0)
    run = f"{number:08d}-{uuid.uuid4().hex}"
    folder = f"{out}/{run}"
    write_tickets(spark, base_dir, folder).write.parquet(f"{folder}/dropped_tickets")
    write_incidents(spark, base_dir, folder)
    # The other tables start from the stored tickets, so the exports are put in order once.
    tickets = spark.read.schema(jobs.ingest_violations(spark, base_dir).schema).parquet(f"{folder}/tickets").select(*ingest.TICKET_COLUMNS)
    write_grids(spark, base_dir, folder, tickets).write.parquet(f"{folder}/grid_statistics")
    daily = stored(forecast.station_daily_counts(tickets), "station-days")
    write_station_models(spark, base_dir, folder, daily)
    forecast.trend_forecast(daily, DEFAULT).write.parquet(f"{folder}/station_forecast")
    write_evaluation(spark, base_dir, folder)
    done.add(run)
    return reduce(DataFrame.unionByName, [_figures(published(spark, out, name), name) for name in PUBLISHED])


def published(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The table ``name`` of the last whole run."""
    return spark.read.parquet(f"{out}/{max(Markers(spark, f'{out}/_published').names())}/{PUBLISHED[name]}")


def _figures(table: DataFrame, name: str) -> DataFrame:
    day = next((F.col(c) for c in ("date", "ds") if c in table.columns), F.lit(None)).cast("date")
    return table.agg(F.count("*").alias("n_rows"), F.min(day).alias("first_date"), F.max(day).alias("last_date")).select(
        F.lit(name).alias("table_name"), "n_rows", "first_date", "last_date"
    )


def publish_tables(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """:func:`publish` to the folder ``out``, or to a fresh one in the scratch folder."""
    return publish(spark, base_dir, out or scratch_path(spark, "published"))
