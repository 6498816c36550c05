"""Dashboard tables and reports: ticket/incident scans, KPIs, heat map, patrol targets and routes.

The dashboard reads tickets whose status is exactly 'approved' (no trimming
or case folding), keeps out-of-box points, and scores severity with the
comma rule.  Reports take the filter parameters of the dashboard:
``vehicle`` ('ALL' = any), ``days`` (weekday numbers, Monday 0) and an
inclusive local ``hours`` range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.config import DEFAULT, Settings
from kerbside.functions import geo, severity, timefields
from kerbside.operators.nearest import nearest_target
from kerbside.operators.reuse import stored
from kerbside.operators.route import great_circle, greedy_order, squared_degrees
from kerbside.plans.ingest import latest_tickets

ALL_DAYS = (0, 1, 2, 3, 4, 5, 6)


def ticket_rows(raw: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Exact-'approved' latest tickets with coordinates: time fields, cell and severity."""
    t = latest_tickets(raw).where(
        (F.col("validation_status") == "approved") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    local = timefields.local_wall_clock(F.col("created_datetime"), s.local_offset_minutes)
    fields = timefields.local_fields(local, s.hours_per_bin)
    return t.select(
        "id", "latitude", "longitude",
        timefields.utc_timestamp(F.col("created_datetime")).alias("created_utc"),
        *[c.alias(n) for n, c in fields.items()],
        geo.grid_cell(F.col("latitude"), F.col("longitude"), s.grid_decimals).alias("grid_cell"),
        severity.dashboard_severity(F.col("violation_type"), s.severity_weights).alias("severity"),
        "police_station", "vehicle_type", "junction_name",
    )


def ticket_scan(raw: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """The rows of :func:`ticket_rows` with the distance of their cell to the nearest junction."""
    rows = stored(ticket_rows(raw, s), "dashboard-tickets")
    cells = rows.groupBy("grid_cell").agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    junctions = (
        rows.where(F.col("junction_name").isNotNull())
        .groupBy("junction_name")
        .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    )
    dist = nearest_target(cells, junctions, "grid_cell", "junction_name", s.earth_radius_km).select(
        "grid_cell", F.coalesce("distance_km", F.lit(s.no_junction_distance)).alias("dist_km")
    )
    return rows.drop("junction_name").join(dist, "grid_cell", "left").select(
        "id", "latitude", "longitude", "created_utc", "date", "hour", "dow", "time_bin", "grid_cell",
        "severity", "police_station", "vehicle_type", "dist_km",
    )


def incident_scan(raw: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Every incident with coordinates: UTC start, local date, hour, bin and cell (no box filter)."""
    start = F.col("start_datetime")
    local = timefields.local_wall_clock(start, s.local_offset_minutes)
    fields = timefields.local_fields(local, s.hours_per_bin)
    return raw.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "id", "latitude", "longitude",
        timefields.utc_timestamp(start).alias("start_utc"),
        fields["date"].alias("date"), fields["hour"].alias("hour"), fields["time_bin"].alias("time_bin"),
        geo.grid_cell(F.col("latitude"), F.col("longitude"), s.grid_decimals).alias("grid_cell"),
        F.col("event_cause").alias("cause"),
    )


def filtered(tickets: DataFrame, vehicle: str = "ALL", days=ALL_DAYS) -> DataFrame:
    """Tickets of one vehicle type ('ALL' = any) on the chosen weekdays; unknown weekday never passes."""
    cond = F.col("dow").isin(*[int(d) for d in days])
    if vehicle != "ALL":
        cond = cond & (F.col("vehicle_type") == F.lit(vehicle))
    return tickets.where(cond)


def in_hours(df: DataFrame, hours=(0, 23)) -> DataFrame:
    return df.where(F.col("hour").between(int(hours[0]), int(hours[1])))


def kpis(tickets: DataFrame, incidents_raw: DataFrame, vehicle="ALL", days=ALL_DAYS) -> DataFrame:
    f = filtered(tickets, vehicle, days).agg(
        F.count("*").alias("n_tickets"), F.count_distinct("grid_cell").alias("n_cells")
    )
    n_inc = incidents_raw.agg(F.count("*")).scalar()
    return f.select("n_tickets", "n_cells", n_inc.alias("n_incidents"))


def approx_kpis(tickets: DataFrame, incidents_raw: DataFrame, vehicle="ALL", days=ALL_DAYS) -> DataFrame:
    """As :func:`kpis` with the distinct-cell count from a HyperLogLog++ sketch (1% relative std. error)."""
    f = filtered(tickets, vehicle, days).agg(
        F.count("*").alias("n_tickets"), F.approx_count_distinct("grid_cell", 0.01).alias("n_cells_est")
    )
    n_inc = incidents_raw.agg(F.count("*")).scalar()
    return f.select("n_tickets", F.col("n_cells_est").cast("bigint").alias("n_cells_est"), n_inc.alias("n_incidents"))


def heat_points(tickets: DataFrame, vehicle="ALL", days=ALL_DAYS, hours=(0, 23), size=15000, seed=42) -> DataFrame:
    """At most ``size`` eligible tickets, a seeded uniform draw without replacement when there are more.

    Ordering by a seeded hash of the id and taking the first ``size`` is a
    per-partition top-k followed by a merge of at most ``size`` rows per task.
    """
    eligible = in_hours(filtered(tickets, vehicle, days), hours)
    return (
        eligible.select("id", "latitude", "longitude")
        .orderBy(F.xxhash64(F.col("id"), F.lit(seed)), "id")
        .limit(size)
    )


def _impact(severity_sum, event_count, dist_km):
    return severity_sum + F.lit(10) * event_count + F.lit(2.0) / (dist_km + F.lit(0.05))


def impact_heatmap(tickets: DataFrame, incidents: DataFrame, vehicle="ALL", days=ALL_DAYS, hours=(0, 23)) -> DataFrame:
    """Congestion impact per cell, scaled by the largest impact."""
    t = in_hours(filtered(tickets, vehicle, days), hours)
    events = in_hours(incidents, hours).groupBy("grid_cell").agg(F.count("*").alias("event_count"))
    cells = t.groupBy("grid_cell").agg(
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.sum("severity").cast("bigint").alias("severity_sum"),
        F.min("dist_km").alias("dist_km"),
    )
    scored = cells.join(events, "grid_cell", "left").select(
        "grid_cell", "latitude", "longitude", "severity_sum",
        F.coalesce("event_count", F.lit(0)).cast("bigint").alias("event_count"),
        "dist_km",
    ).withColumn("impact", _impact(F.col("severity_sum"), F.col("event_count"), F.col("dist_km")))
    top = scored.agg(F.max("impact")).scalar()
    return scored.withColumn("weight", F.col("impact") / top)


def top_stations(tickets: DataFrame, vehicle="ALL", days=ALL_DAYS, hours=(0, 23), k=5) -> DataFrame:
    t = in_hours(filtered(tickets, vehicle, days), hours).where(F.col("police_station").isNotNull())
    counts = t.groupBy("police_station").agg(F.count("*").alias("n_tickets"))
    order = [F.col("n_tickets").desc(), F.col("police_station").cast("binary")]
    best = counts.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "police_station", "n_tickets"
    )


def patrol_hotspots(tickets: DataFrame, incidents: DataFrame, k=5) -> DataFrame:
    """The k highest-impact cells of every (station, bin), ties by cell key."""
    t = tickets.where(F.col("police_station").isNotNull() & F.col("time_bin").isNotNull())
    events = (
        incidents.where(F.col("time_bin").isNotNull())
        .groupBy("grid_cell", "time_bin")
        .agg(F.count("*").alias("event_count"))
    )
    cells = t.groupBy("police_station", "time_bin", "grid_cell").agg(
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.count("*").alias("n_tickets"),
        F.sum("severity").cast("bigint").alias("severity_sum"),
        F.min("dist_km").alias("dist_km"),
    )
    scored = cells.join(events, ["grid_cell", "time_bin"], "left").select(
        "police_station", "time_bin", "grid_cell", "latitude", "longitude", "n_tickets", "severity_sum",
        F.coalesce("event_count", F.lit(0)).cast("bigint").alias("event_count"), "dist_km",
    ).withColumn("impact", _impact(F.col("severity_sum"), F.col("event_count"), F.col("dist_km")))
    w = Window.partitionBy("police_station", "time_bin").orderBy(F.col("impact").desc(), "grid_cell")
    return scored.select("*", F.row_number().over(w).cast("int").alias("rank")).where(F.col("rank") <= k).select(
        "police_station", "time_bin", "rank", "grid_cell", "latitude", "longitude", "n_tickets",
        "severity_sum", "event_count", "dist_km", "impact",
    )


def _route_points(hotspots: DataFrame) -> DataFrame:
    return hotspots.groupBy("police_station", "time_bin").agg(
        F.array_sort(F.collect_list(F.struct("rank", "grid_cell", "latitude", "longitude"))).alias("pts")
    )


def patrol_route(hotspots: DataFrame) -> DataFrame:
    """Visiting order of each group's cells by squared-degree greedy nearest neighbour."""
    groups = _route_points(hotspots).select(
        "police_station", "time_bin", "pts", greedy_order(F.col("pts"), squared_degrees).alias("order"),
        (F.aggregate("pts", F.lit(0.0), lambda a, p: a + p["latitude"]) / F.size("pts")).alias("center_latitude"),
        (F.aggregate("pts", F.lit(0.0), lambda a, p: a + p["longitude"]) / F.size("pts")).alias("center_longitude"),
    )
    stops = groups.select("*", F.posexplode("order").alias("_pos", "_idx"))
    p = F.get(F.col("pts"), F.col("_idx"))
    return stops.select(
        "police_station", "time_bin", (F.col("_pos") + 1).cast("int").alias("stop"),
        p["rank"].alias("rank"), p["grid_cell"].alias("grid_cell"),
        p["latitude"].alias("latitude"), p["longitude"].alias("longitude"),
        "center_latitude", "center_longitude",
    )


def haversine_patrol_route(hotspots: DataFrame, radius_km: float = 6367.0) -> DataFrame:
    """As :func:`patrol_route` with great-circle km, plus each leg and the route length."""
    dist = great_circle(radius_km)
    groups = _route_points(hotspots).select(
        "police_station", "time_bin", "pts", greedy_order(F.col("pts"), dist).alias("order")
    )
    ordered = groups.select(
        "police_station", "time_bin", F.transform("order", lambda i: F.get(F.col("pts"), i)).alias("path")
    )
    legs = ordered.select(
        "police_station", "time_bin", "path",
        F.transform("path", lambda p, i: F.when(i == 0, F.lit(0.0)).otherwise(dist(F.get(F.col("path"), i - 1), p))).alias("legs"),
    )
    with_total = legs.select("*", F.aggregate("legs", F.lit(0.0), lambda a, x: a + x).alias("route_km"))
    stops = with_total.select("*", F.posexplode("path").alias("_pos", "_p"))
    return stops.select(
        "police_station", "time_bin", (F.col("_pos") + 1).cast("int").alias("stop"),
        F.col("_p.rank").alias("rank"), F.col("_p.grid_cell").alias("grid_cell"),
        F.col("_p.latitude").alias("latitude"), F.col("_p.longitude").alias("longitude"),
        F.get(F.col("legs"), F.col("_pos")).alias("leg_km"), "route_km",
    )


def economic_impact(tickets: DataFrame, vehicle="ALL", days=ALL_DAYS) -> DataFrame:
    """Hours, fuel, money and CO2 saved for ticket reductions of 5%..50% (whole history)."""
    n = filtered(tickets, vehicle, days).agg(F.count("*").alias("n_tickets"))

    def chain(reduced):
        hours = reduced * 10 * 5 / 60
        fuel = hours * 0.5
        return hours, fuel, fuel * 100, fuel * 2.3

    rows = n.select("n_tickets", F.explode(F.sequence(F.lit(5), F.lit(50), F.lit(5))).alias("target_pct"))
    reduced = F.floor(F.col("n_tickets") * (F.col("target_pct") / F.lit(100.0)))
    hours, fuel, money, co2 = chain(reduced)
    full = chain(F.floor(F.col("n_tickets") * F.lit(1.0)))[2]
    return rows.select(
        F.col("target_pct").cast("int").alias("target_pct"), "n_tickets", reduced.cast("bigint").alias("reduced"),
        hours.cast("double").alias("hours_saved"), fuel.cast("double").alias("fuel_litres"),
        money.cast("double").alias("money_saved_total"), co2.cast("double").alias("co2_kg"),
        full.cast("double").alias("money_at_full"),
    )


def filter_value_lists(tickets: DataFrame) -> DataFrame:
    """Sorted distinct vehicle types and stations offered as filter choices."""
    lists = tickets.select(
        F.explode(F.array(
            F.struct(F.lit("vehicle_type").alias("list_name"), F.col("vehicle_type").alias("value")),
            F.struct(F.lit("police_station").alias("list_name"), F.col("police_station").alias("value")),
        )).alias("_e")
    ).select("_e.*").where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("list_name").orderBy(F.col("value").cast("binary"))
    return lists.select("list_name", (F.row_number().over(w) - 1).cast("int").alias("position"), "value")


def filter_cube(tickets: DataFrame) -> DataFrame:
    """The ticket figures of every filter choice: vehicle type ('ALL' = any), weekday and hour (-1 = any).

    Tickets without a readable time are left out, as the filters do.  The tickets are first counted by
    type, weekday, hour, station and cell; only these counts are added up for the totals.
    """
    base = tickets.where("dow is not null").groupBy("vehicle_type", "dow", "hour", "police_station", "grid_cell").agg(
        F.count("*").alias("n"), F.sum("severity").alias("severity")
    )
    own = F.when(F.col("vehicle_type") != "ALL", F.col("vehicle_type"))
    choices = (
        base.withColumn("vehicle_type", F.explode(F.array_compact(F.array(F.lit("ALL"), own))))
        .withColumn("dow", F.explode(F.array(F.lit(-1), F.col("dow"))))
        .withColumn("hour", F.explode(F.array(F.lit(-1), F.col("hour"))))
    )
    choice = ["vehicle_type", "dow", "hour"]
    places = choices.groupBy(*choice, "police_station", "grid_cell").agg(F.sum("n").alias("n"), F.sum("severity").alias("severity"))
    places = stored(places, "filter-places")
    cells = places.groupBy(*choice, "grid_cell").agg(F.sum("n").alias("n"), F.sum("severity").alias("severity")).groupBy(*choice).agg(
        F.sum("n").alias("n_tickets"), F.count("*").alias("n_cells"), F.sum("severity").alias("severity_sum")
    )
    stations = places.where("police_station is not null").groupBy(*choice, "police_station").agg(F.sum("n").alias("n"))
    top = stations.groupBy(*choice).agg(F.min(F.struct((-F.col("n")).alias("fewer"), "police_station")).alias("top"))
    return cells.join(top, choice, "left").select(
        *choice, "n_tickets", "n_cells", "severity_sum",
        F.col("top.police_station").alias("top_station"), F.coalesce(-F.col("top.fewer"), F.lit(0)).cast("bigint").alias("top_station_tickets"),
    )
