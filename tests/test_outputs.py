"""Every written table read back against the job that it comes from."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from kerbside import jobs, outputs


@pytest.fixture(scope="module")
def sf(root):
    return f"{root}/sf0.001"


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return str(tmp_path_factory.mktemp("outputs"))


def same(written, job):
    columns = [c for c in job.columns]
    return written.count() == job.count() and written.select(columns).exceptAll(job).isEmpty()


def test_tickets_and_quarantine(spark, sf, out):
    dropped = outputs.write_tickets(spark, sf, out).first()
    tickets = jobs.ingest_violations(spark, sf)
    assert same(spark.read.parquet(f"{out}/tickets"), tickets)
    assert same(spark.read.parquet(f"{out}/quarantine"), jobs.quarantine_bad_tickets(spark, sf))
    assert dropped["latest_tickets"] - dropped["dropped_missing_coordinates"] - dropped["dropped_missing_time"] == tickets.count()
    with pytest.raises(AnalysisException):
        outputs.write_tickets(spark, sf, out)


def test_grids_are_sorted_over_all_files(spark, sf, out):
    figures = outputs.write_grids(spark, sf, out).first()
    assert spark.read.parquet(f"{out}/grid").count() == figures["grid_rows"]
    features = spark.read.parquet(f"{out}/features")
    assert features.count() == figures["rows_kept"] == spark.read.parquet(f"{out}/enhanced_features").count()
    by_file = features.groupBy(F.input_file_name().alias("file")).agg(F.min(F.struct(*outputs.GRID_ORDER)).alias("low"), F.max(F.struct(*outputs.GRID_ORDER)).alias("high"))
    spans = by_file.orderBy("file").collect()
    assert all(a["high"] < b["low"] for a, b in zip(spans, spans[1:]))


def test_station_models_and_evaluation(spark, sf, out):
    outputs.write_station_models(spark, sf, out)
    stations = jobs.station_trend_forecast(spark, sf).select("station").distinct()
    assert same(spark.read.parquet(f"{out}/station_coefficients").select("station"), stations)
    outputs.write_evaluation(spark, sf, out)
    assert same(spark.read.parquet(f"{out}/predictions"), jobs.dedupe_predictions(spark, sf))
    board = spark.read.parquet(f"{out}/leaderboard_regression/variant=base")
    assert len(board.inputFiles()) == 1 and [r["place"] for r in board.collect()] == list(range(1, board.count() + 1))


def test_published_tables_replace_those_of_the_run_before(spark, sf, tmp_path, monkeypatch):
    out = str(tmp_path)
    report = {r["table_name"]: tuple(r)[1:] for r in outputs.publish(spark, sf, out).collect()}
    assert report.keys() == outputs.PUBLISHED.keys() and report["quarantine"][1:] == (None, None)
    for name, job in {"tickets": jobs.ingest_violations, "feature_grid": jobs.lag_features, "station_forecast": jobs.station_trend_forecast}.items():
        table = job(spark, sf)
        assert outputs.published(spark, out, name).count() == report[name][0] == table.count()
        assert set(outputs.published(spark, out, name).columns) == set(table.columns)

    def stopped(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(outputs, "write_incidents", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        outputs.publish(spark, sf, out)
    assert outputs.published(spark, out, "tickets").count() == report["tickets"][0]
    monkeypatch.undo()
    assert {r["table_name"]: tuple(r)[1:] for r in outputs.publish(spark, sf, out).collect()} == report
