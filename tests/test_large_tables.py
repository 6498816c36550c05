"""The jobs keep their tasks, shuffles and stream state in bounds as the tables grow."""

import pytest
from pyspark.sql import functions as F

from kerbside import jobs, outputs
from kerbside.functions import severity
from kerbside.operators.lags import shifted_slot_sums
from kerbside.session import size_tasks

FIRST = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def settings(spark):
    """Puts the session's task sizes back after a test."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    yield spark.conf
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    spark.conf.unset(FIRST)


def test_larger_tables_get_more_partitions(spark, settings, tmp_path):
    spark.range(20_000).write.parquet(path := str(tmp_path / "t"))
    size_tasks(spark, path, scan_bytes=1 << 20, shuffle_bytes=1 << 10)
    few = int(settings.get(FIRST))
    spark.range(80_000).write.mode("append").parquet(path)
    size_tasks(spark, path, scan_bytes=1 << 20, shuffle_bytes=1 << 10)
    assert int(settings.get(FIRST)) > 3 * few > 12
    assert settings.get("spark.sql.files.maxPartitionBytes") == str(1 << 20)
    size_tasks(spark, path)
    assert int(settings.get(FIRST)) > 3 * few  # never fewer than before


def test_a_slot_is_shuffled_once_not_once_per_lag(spark):
    sparse = spark.createDataFrame([("a", 0, 1, 2), ("a", 0, 2, 3), ("b", 1, 2, 5)], "grid_cell string, time_bin int, day int, n int")
    sums = shifted_slot_sums(sparse, F.col("day"), {"": "n"})
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")
    assert {(r["grid_cell"], r["_target"]): r["lag_1d"] for r in sums.where("lag_1d > 0").collect()} == {("a", 2): 2, ("a", 3): 3, ("b", 3): 5}


def test_text_that_only_looks_like_json(spark):
    texts = {"['DOUBLE PARKING']": 5, "[DOUBLE PARKING, X]": 5, "[ [\"DOUBLE PARKING\"]]": 1, "null": 1, "\t[\"DOUBLE PARKING\"]": 5, "no parking, x": 3, "[-1, \"NO PARKING\"]": 3}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", severity.ticket_severity(F.col("t")).alias("s"))
    assert {r["t"]: r["s"] for r in rows.collect()} == texts
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("end of offences") <= 3  # parsed in one place


def test_publishing_orders_the_exports_once(spark, root, tmp_path, monkeypatch):
    read, ran = [], jobs.station_daily_counts
    monkeypatch.setattr(jobs, "station_daily_counts", lambda *a: read.append(a) or ran(*a))
    report = outputs.publish(spark, f"{root}/sf0.001", str(tmp_path / "published"))
    assert not read
    rows = {r["table_name"]: r["n_rows"] for r in report.collect()}
    assert rows["tickets"] == jobs.ingest_violations(spark, f"{root}/sf0.001").count()
    assert rows["station_forecast"] == jobs.station_trend_forecast(spark, f"{root}/sf0.001").count()
