"""Small hand-made cases with the values that the rules give."""

import math

import pytest
from pyspark.sql import functions as F

from kerbside import jobs
from kerbside.functions import severity, timefields
from kerbside.plans import dashboard, grid
from kerbside.sources import schemas
from kerbside.streaming.ticket_store import RAW_COLUMNS, TicketStore


@pytest.fixture(scope="module")
def sf(root):
    return f"{root}/sf0.001"


def test_json_severity_needs_one_whole_value(spark):
    weight = {n: w for n, w in severity.SEVERITY_WEIGHTS.items()}
    low, high = min(weight, key=weight.get), max(weight, key=weight.get)
    rows = {
        f'["{low}"]],["{high}"]': weight[high],  # broken JSON: the comma rule reads both names
        f'["{low}"]': weight[low],
        f' "{high}" ': weight[high],
        f'{low}, {high}': weight[high],
        f'{{"a": "{high}"}}': severity.DEFAULT_SEVERITY,
    }
    got = spark.createDataFrame([(t,) for t in rows], "t string").select("t", severity.ticket_severity(F.col("t")).alias("s")).collect()
    assert {r["t"]: r["s"] for r in got} == rows


def test_heavy_names_are_found_without_taking_plain_lists_apart(spark):
    plain = {'["NO ENTRY", "double parking"]': 5, "['PARKING ON FOOTPATH','X']": 2, '["NO PARKING ZONE"]': 1, ' [ "NO PARKING" ] ': 3}
    other = {'["A\',\'DOUBLE PARKING"]': 1, '["NO PARKING, DOUBLE PARKING"]': 1, '[" DOUBLE PARKING "]': 5, '["DOUBLE\\u0020PARKING"]': 5}
    text = F.col("t")
    rows = spark.createDataFrame([(t,) for t in plain | other], "t string").select(
        "t", severity.ticket_severity(text).alias("s"), F.when(text.rlike(severity._QUOTED_LIST), severity._heaviest_quoted(text, severity.SEVERITY_WEIGHTS, 1)).alias("direct")
    ).collect()
    assert {r["t"]: r["s"] for r in rows} == plain | other
    assert {r["t"]: r["direct"] for r in rows} == plain | dict.fromkeys(other)


def test_time_text_must_match_to_its_very_end(spark):
    texts = ["2024-01-02 03:04:05", "2024-01-02T03:04:05.5+00:00", "2024-01-02 03:04:05\n", "2024-13-02 03:04:05", "NA"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(timefields.utc_timestamp(F.col("t")).isNotNull().alias("ok")).collect()
    assert [r["ok"] for r in got] == [True, True, False, False, False]


def test_dashboard_filters_reach_the_reports(spark, sf):
    tickets = jobs.dashboard_ticket_scan(spark, sf).cache()
    vehicle = tickets.where("vehicle_type is not null").first()["vehicle_type"]
    chosen = tickets.where((F.col("vehicle_type") == vehicle) & F.col("dow").isin(0, 6))
    kpi = jobs.dashboard_kpis(spark, sf, vehicle, (0, 6)).first()
    assert (kpi["n_tickets"], kpi["n_cells"]) == (chosen.count(), chosen.select("grid_cell").distinct().count())
    late = chosen.where("hour between 18 and 23")
    assert {r["id"] for r in jobs.heat_points(spark, sf, vehicle, (0, 6), (18, 23)).collect()} == {r["id"] for r in late.collect()}
    assert sum(r["n_tickets"] for r in jobs.top_stations(spark, sf, vehicle, (0, 6), (18, 23)).collect()) <= late.count()
    estimate = jobs.approx_dashboard_kpis(spark, sf).first()
    exact = jobs.dashboard_kpis(spark, sf).first()
    assert estimate["n_tickets"] == exact["n_tickets"] and abs(estimate["n_cells_est"] - exact["n_cells"]) <= 0.05 * exact["n_cells"]


def test_heat_points_are_a_sample_of_fixed_size(spark):
    rows = spark.range(1000).select("id", F.lit(12.9).alias("latitude"), F.lit(77.6).alias("longitude"), F.lit("CAR").alias("vehicle_type"), (F.col("id") % 7).cast("int").alias("dow"), F.lit(9).alias("hour"))
    drawn = [r["id"] for r in dashboard.heat_points(rows, size=100).collect()]
    assert len(drawn) == len(set(drawn)) == 100
    assert dashboard.heat_points(rows.where("id < 40"), size=100).count() == 40


def test_approximate_threshold_is_near_the_exact_one(spark):
    counts = spark.range(1, 5001).select((F.col("id") % 500).alias("n"))
    exact, rough = (f(counts, "n", 90.0).first()["threshold"] for f in (grid.percentile_threshold, grid.approx_percentile_threshold))
    assert abs(exact - rough) <= 1


def test_route_goes_to_the_nearest_cell_next(spark):
    points = [("s", 1, 1, "a", 0.0, 0.0), ("s", 1, 2, "b", 0.0, 5.0), ("s", 1, 3, "c", 0.0, 1.0), ("s", 1, 4, "d", 0.0, 2.5)]
    cells = spark.createDataFrame(points, "police_station string, time_bin int, rank int, grid_cell string, latitude double, longitude double")
    assert [r["grid_cell"] for r in dashboard.patrol_route(cells).orderBy("stop").collect()] == ["a", "c", "d", "b"]
    legs = dashboard.haversine_patrol_route(cells, 6367.0).orderBy("stop").collect()
    assert [r["grid_cell"] for r in legs] == ["a", "c", "d", "b"]
    assert math.isclose(legs[0]["route_km"], 6367.0 * math.radians(5.0), rel_tol=1e-9)


def test_a_stopped_second_write_keeps_the_first(spark, tmp_path):
    fields = [f for f in schemas.VIOLATIONS.fields if f.name in RAW_COLUMNS]
    batch = lambda status: spark.createDataFrame([tuple(7 if f.name == "id" else status if f.name == "validation_status" else "2024-01-01 00:00:00" if f.name == "updated_datetime" else None for f in fields)], type(schemas.VIOLATIONS)(fields))
    store = TicketStore(spark, str(tmp_path / "store"))
    assert store.apply("day.1", batch("pending")) and not store.apply("day.1", batch("approved"))
    broken = batch("approved").withColumn("validation_status", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        store.apply("day.1", broken, force=True)
    again = TicketStore(spark, str(tmp_path / "store"))
    assert [r["validation_status"] for r in again.versions().collect()] == ["pending"] and again.applied() == ["day.1"]
    assert again.apply("day.1", batch("approved"), force=True)
    assert [r["validation_status"] for r in again.versions().collect()] == ["approved"]


def test_compaction_keeps_the_newest_version_of_every_ticket(spark, tmp_path):
    def batch(*rows):
        """Made-up exports (id, latitude, time, day of the export, status)."""
        return spark.createDataFrame([(i, lat, 77.6, t, f"2024-01-0{day} 00:00:00", status, None, "NA", None, None, None) for i, lat, t, day, status in rows], schemas.VIOLATIONS)

    time = "2024-01-01 10:00:00"
    root = str(tmp_path / "store")
    store = TicketStore(spark, root)
    first = batch((1, 12.9, time, 1, "pending"), (2, 12.9, time, 1, "approved"), (3, 12.9, time, 1, "approved"))
    store.apply("day.1", first)
    store.apply("day.2", batch((1, 12.9, time, 2, "approved"), (2, None, time, 2, "approved")))
    before = store.prepared().collect()
    store.compact()
    assert not (tmp_path / "store" / "versions" / "batch=day.1.1").exists()
    again = TicketStore(spark, root)
    assert again.applied() == ["day.1", "day.2"] and not again.apply("day.1", first)
    assert sorted(again.prepared().collect()) == sorted(before)
    again.apply("day.1", first, force=True)  # delivered once more: older than what the snapshot holds
    again.apply("day.3", batch((3, 12.9, None, 3, "approved"), (4, 13.0, time, 3, "rejected")))
    raw = again.current_raw().collect()
    again.compact()
    assert sorted((r["id"], r["updated_datetime"][9], r["usable"], r["in_box"], r["status"]) for r in again.snapshot().collect()) == [
        (1, "2", True, True, "approved"), (2, "2", False, None, "approved"), (3, "3", False, True, "approved"), (4, "3", True, True, "rejected"),
    ]
    assert sorted(map(str, again.current_raw().collect())) == sorted(map(str, raw))
    rows = again.snapshot().collect()
    again.compact()
    assert sorted(map(str, again.snapshot().collect())) == sorted(map(str, rows))


def test_batches_written_together_are_committed_in_order(spark, tmp_path):
    row = lambda n, day, status: (n, 12.9, 77.6, "2024-01-01 00:00:00", f"2024-02-{day:02d} 00:00:00", status, None, None, None, None)
    batch = lambda *rows: spark.createDataFrame([*rows], ", ".join(f"{c} {'bigint' if c == 'id' else 'double' if c in ('latitude', 'longitude') else 'string'}" for c in RAW_COLUMNS))
    broken = batch(row(3, 3, "approved")).withColumn("latitude", F.raise_error(F.lit("made up for the test")).cast("double"))
    days = [("1", batch(row(1, 1, "approved")), False), ("2", batch(row(1, 2, "rejected"), row(2, 2, "approved")), False), ("2", batch(row(1, 2, "rejected"), row(2, 2, "approved")), True)]
    store = TicketStore(spark, str(tmp_path / "store"))
    with pytest.raises(Exception, match="made up"):
        store.apply_all([*days, ("3", broken, False), ("4", batch(row(4, 4, "approved")), False)])
    assert store.applied() == ["1", "2"]
    again = TicketStore(spark, store.root)
    assert again.apply_all([*days[:2], ("3", batch(row(1, 1, "approved")), False)]) == ["3"]
    assert {(r["id"], r["status"]) for r in again.prepared().collect()} == {(1, "rejected"), (2, "approved")}
