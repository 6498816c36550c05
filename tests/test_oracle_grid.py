"""Grid jobs against reference SQL that builds the dense grid by brute force."""

import os

import pytest
from pyspark.sql import functions as F

from kerbside import jobs
from kerbside.plans import grid, ingest, sql
from kerbside.sources import readers
from tests.frames import assert_same, duckdb_result

QUERIES = [
    "grid_time_counts", "active_cells", "junction_centroids", "nearest_junction_distance", "cell_priors",
    "station_daily_average", "time_bin_rate", "station_codes", "build_grid", "hotspot_threshold",
    "lag_features", "grid_run_statistics", "calendar_lag_features",
]


def test_next_day_rows_are_those_of_a_grid_with_one_more_date(spark, root):
    """A made-up far cell with a ticket on the coming day makes that day a grid date; all other slots there have no ticket yet."""
    raw = readers.read_violations(spark, f"{root}/odd")
    tickets = ingest.ingest_violations(raw)
    day = grid.TicketGrid(tickets).next_day_features
    date = day.first()["date"]
    extra = tickets.where("status = 'approved' and in_box and date is not null").limit(5)
    made = {"latitude": F.lit(13.3999), "longitude": F.lit(77.3001), "grid_cell": F.lit("13.4_77.3"), "date": F.lit(date), "time_bin": F.lit(0), "junction_name": F.lit(None).cast("string")}
    longer = grid.TicketGrid(tickets.unionByName(extra.withColumns(made))).lag_features.where((F.col("date") == F.lit(date)) & (F.col("grid_cell") != "13.4_77.3"))
    columns = ["grid_cell", "time_bin", "dayofweek", "month", "dist_to_nearest_junction", *grid.lag_column_names()]
    got, expected = day.select(columns), longer.select(columns)
    assert 0 < got.count() == expected.count() and got.exceptAll(expected).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, root, scale, name):
    if name == "build_grid" and scale != "sf0.001":
        pytest.skip("the dense grid of the larger table is compared through lag_features")
    base = os.path.join(root, scale)
    assert_same(getattr(jobs, name)(spark, base), duckdb_result(sql.load(name), base))
