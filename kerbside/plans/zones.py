"""Zones of touching hotspot cells, and places where tickets concentrate more and more."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.config import DEFAULT, Settings
from kerbside.operators.components import components
from kerbside.operators.reuse import stored
from kerbside.plans.grid import TicketGrid


def neighbour_links(cells: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """(a, b): each pair of ``grid_cell`` keys that touch, at a side or a corner, once."""
    place = lambda part: F.round(F.split("grid_cell", "_")[part].cast("double") * 10**s.grid_decimals).cast("long")
    placed = cells.select("grid_cell", place(0).alias("row"), place(1).alias("column"))
    ahead = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in ((0, 1), (1, -1), (1, 0), (1, 1))])
    asked = placed.select(F.col("grid_cell").alias("a"), "row", "column", F.explode(ahead).alias("step")).select(
        "a", (F.col("row") + F.col("step.i")).alias("row"), (F.col("column") + F.col("step.j")).alias("column")
    )
    return asked.join(placed.withColumnRenamed("grid_cell", "b"), ["row", "column"]).select("a", "b")


def hotspot_zones(features: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """One row per zone: a largest set of cells with a hotspot slot that are linked by touching one another.

    ``features`` is the feature grid with hotspot labels.  A zone is named by its smallest cell key;
    its position is the mean of its cells' centroids, and its peak the bin with most tickets.
    """
    bins = range(s.bins_per_day)
    cells = features.groupBy("grid_cell").agg(
        F.sum("is_hotspot").alias("hotspot_slots"),
        F.first("latitude").alias("latitude"),
        F.first("longitude").alias("longitude"),
        *[F.sum(F.when(F.col("time_bin") == b, F.col("violation_count")).otherwise(0)).alias(f"bin_{b}") for b in bins],
    )
    cells = stored(cells.where("hotspot_slots > 0"), "hotspot-cells")
    linked = components(neighbour_links(cells, s)).withColumnRenamed("node", "grid_cell")
    by_bin = F.array(*[F.struct(F.sum(f"bin_{b}").alias("tickets"), F.lit(-b).alias("earlier")) for b in bins])
    return (
        cells.join(linked, "grid_cell", "left")
        .groupBy(F.coalesce("component", "grid_cell").alias("zone"))
        .agg(
            F.count("*").alias("n_cells"),
            F.sum(sum((F.col(f"bin_{b}") for b in bins), F.lit(0))).alias("n_tickets"),
            F.sum("hotspot_slots").alias("hotspot_slots"),
            F.avg("latitude").alias("latitude"),
            F.avg("longitude").alias("longitude"),
            (-F.array_max(by_bin)["earlier"]).alias("peak_time_bin"),
        )
    )


def _rises(weeks: Column) -> Column:
    """Pairs of weeks of which the later has more tickets, less those of which it has fewer (Mann-Kendall's S)."""
    later = lambda y, i: F.aggregate(F.slice(weeks, i + 2, F.size(weeks)), F.lit(0).cast("long"), lambda n, z: n + F.signum(z - y).cast("long"))
    return F.aggregate(F.transform(weeks, later), F.lit(0).cast("long"), lambda a, b: a + b)


def _rise_variance(weeks: Column) -> Column:
    """Variance of :func:`_rises` without a trend, less what weeks with equal counts take from it."""
    n = F.size(weeks).cast("double")
    equal = lambda y: F.size(F.filter(weeks, lambda z: z == y)).cast("double")
    ties = F.aggregate(F.transform(weeks, lambda y: (equal(y) - 1) * (2 * equal(y) + 5)), F.lit(0.0), lambda a, b: a + b)
    return (n * (n - 1) * (2 * n + 5) - ties) / 18


def emerging_hotspots(grid: TicketGrid, significant: float = 1.96) -> DataFrame:
    """One row per active cell: whether tickets concentrate around it, and whether they rise from week to week.

    A cell's area is the cell and the active cells that touch it.  ``concentration`` is the Getis-Ord score of the
    area's tickets against the whole city, null where there is nothing to compare with.  ``trend_z`` is the Mann-Kendall
    score of the area's tickets in the full weeks that end with the last grid date.  A cell is emerging when both are
    at least ``significant``.  Only per-cell counts are joined, and an area has at most one number per week.
    """
    totals = grid.cell_totals.withColumnRenamed("cell_total", "n_tickets")
    links = neighbour_links(totals, grid.s)
    cell = F.col("grid_cell")
    areas = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).unionByName(totals.select(cell.alias("a"), cell.alias("b"))), "areas")
    sums = areas.join(totals.withColumnRenamed("grid_cell", "b"), "b").groupBy("a").agg(F.count("*").alias("m"), F.sum("n_tickets").alias("held"))

    days = grid.grid_dates.agg(F.struct(F.min("date").alias("first"), F.max("date").alias("last"))).scalar()
    back = F.floor(F.date_diff(days["last"], "date") / 7).cast("int")
    by_week = grid.active_counts.groupBy(cell.alias("b"), back.alias("back")).agg(F.sum("violation_count").alias("n"))
    by_area = areas.join(by_week, "b").groupBy("a", "back").agg(F.sum("n").alias("n"))
    counts = by_area.groupBy("a").agg(F.map_from_entries(F.collect_list(F.struct("back", "n"))).alias("by_week"))
    n_weeks = F.coalesce(F.floor((F.date_diff(days["last"], days["first"]) + 1) / 7), F.lit(0)).cast("int")
    filled = F.transform(F.sequence(F.col("n_weeks") - 1, F.lit(0), F.lit(-1)), lambda k: F.coalesce(F.try_element_at("by_week", k), F.lit(0).cast("long")))
    weeks = F.when(F.col("n_weeks") > 0, filled).otherwise(F.array().cast("array<long>"))

    city = totals.agg(F.struct(
        F.count("*").alias("n"), F.avg("n_tickets").alias("mean"), F.stddev_pop("n_tickets").alias("sd"), (F.min("n_tickets") < F.max("n_tickets")).alias("varied")
    )).scalar()
    m, n = F.col("m").cast("double"), city["n"].cast("double")
    score = F.try_divide(F.col("held") - m * city["mean"], city["sd"] * F.sqrt(F.try_divide(n * m - m * m, n - 1)))
    rows = totals.join(sums.withColumnRenamed("a", "grid_cell"), "grid_cell").join(counts.withColumnRenamed("a", "grid_cell"), "grid_cell", "left").withColumn("n_weeks", n_weeks)
    rows = rows.select("grid_cell", "n_tickets", F.when(city["varied"] & (m < n), score).alias("concentration"), weeks.alias("weeks"))
    rows = rows.withColumn("trend", _rises(F.col("weeks")))
    moved = F.col("trend") - F.signum("trend")
    rows = rows.withColumn("trend_z", F.when(F.col("trend") == 0, 0.0).otherwise(moved / F.sqrt(_rise_variance(F.col("weeks")))))
    emerging = F.coalesce((F.col("concentration") >= significant) & (F.col("trend_z") >= significant), F.lit(False))
    return rows.select("grid_cell", "n_tickets", "concentration", "trend", "trend_z", emerging.alias("emerging"))
