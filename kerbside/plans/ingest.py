"""Turning raw ticket and incident exports into typed tables.

A ticket may be exported several times (exact repeats, and later versions
with a changed status); only its latest version (greatest
``updated_datetime``) counts everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.config import DEFAULT, Settings
from kerbside.functions import geo, severity, timefields
from kerbside.operators.dedupe import latest_by_key

TICKET_COLUMNS = [
    "id", "latitude", "longitude", "created_utc", "date", "hour", "dow", "time_bin", "grid_cell",
    "in_box", "status", "severity", "police_station", "junction_name", "vehicle_type",
]

INCIDENT_COLUMNS = [
    "id", "latitude", "longitude", "start_utc", "resolved_utc", "resolved_or_default", "date",
    "time_bin", "grid_cell", "in_box", "cause",
]

QUARANTINE_REASONS = ("bad_time", "missing_coordinates", "missing_time", "outside_box")


def latest_tickets(raw: DataFrame) -> DataFrame:
    """One row per ticket id: its latest exported version (null tokens already applied)."""
    return latest_by_key(raw, ["id"], "updated_datetime")


def with_ticket_fields(tickets: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Add parsed time, local calendar fields, grid cell, box flag, status and severity."""
    local = timefields.local_wall_clock(F.col("created_datetime"), s.local_offset_minutes)
    fields = timefields.local_fields(local, s.hours_per_bin)
    return tickets.select(
        "*",
        timefields.utc_timestamp(F.col("created_datetime")).alias("created_utc"),
        *[c.alias(n) for n, c in fields.items()],
        geo.grid_cell(F.col("latitude"), F.col("longitude"), s.grid_decimals).alias("grid_cell"),
        geo.in_box(F.col("latitude"), F.col("longitude"), s).alias("in_box"),
        F.lower(F.trim(F.coalesce(F.col("validation_status"), F.lit("unknown")))).alias("status"),
        severity.ticket_severity(F.col("violation_type"), s.severity_weights).alias("severity"),
    )


def ingest_violations(raw: DataFrame, s: Settings = DEFAULT, extra: tuple[str, ...] = ()) -> DataFrame:
    """The prepared ticket table: latest versions with coordinates and time text, typed fields and ``extra`` raw columns added."""
    kept = latest_tickets(raw).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("created_datetime").isNotNull()
    )
    return with_ticket_fields(kept, s).select(*TICKET_COLUMNS, *extra)


def dropped_ticket_counts(raw: DataFrame) -> DataFrame:
    """How many latest-version tickets the ingest drops, by cause (one row)."""
    t = latest_tickets(raw.select("id", "updated_datetime", "latitude", "longitude", "created_datetime"))
    no_coords = F.col("latitude").isNull() | F.col("longitude").isNull()
    return t.agg(
        F.count("*").alias("latest_tickets"),
        F.count_if(no_coords).alias("dropped_missing_coordinates"),
        F.count_if(~no_coords & F.col("created_datetime").isNull()).alias("dropped_missing_time"),
    )


def ticket_severities(raw: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Loader severity of every ticket's latest version."""
    t = latest_tickets(raw.select("id", "updated_datetime", "violation_type"))
    return t.select("id", severity.ticket_severity(F.col("violation_type"), s.severity_weights).alias("severity"))


def dashboard_severities(raw: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Dashboard severity of every ticket's latest version."""
    t = latest_tickets(raw.select("id", "updated_datetime", "violation_type"))
    return t.select("id", severity.dashboard_severity(F.col("violation_type"), s.severity_weights).alias("severity"))


def status_counts(prepared: DataFrame) -> DataFrame:
    """Tickets per normalised validation status."""
    return prepared.groupBy("status").agg(F.count("*").alias("n_tickets"))


def quarantine_reasons(tickets: DataFrame, s: Settings = DEFAULT):
    """Sorted array of the reasons a (null-token cleaned) ticket row cannot be used; empty when usable."""
    lat, lon, text = F.col("latitude"), F.col("longitude"), F.col("created_datetime")
    has_coords = lat.isNotNull() & lon.isNotNull()
    flags = {
        "bad_time": text.isNotNull() & timefields.utc_wall_clock(text).isNull(),
        "missing_coordinates": ~has_coords,
        "missing_time": text.isNull(),
        "outside_box": has_coords & ~geo.in_box(lat, lon, s),
    }
    return F.filter(F.array(*[F.when(flags[r], F.lit(r)) for r in QUARANTINE_REASONS]), lambda r: r.isNotNull())


def quarantine(raw: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Tickets the grid jobs cannot use, with every reason that applies (sorted)."""
    t = latest_tickets(raw.select("id", "updated_datetime", "latitude", "longitude", "created_datetime"))
    return t.select("id", quarantine_reasons(t, s).alias("reasons"), "updated_datetime").where(F.size("reasons") > 0)


def ingest_incidents(raw: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """The prepared incident table (no box filter; ``in_box`` tells)."""
    start = F.col("start_datetime")
    start_utc = timefields.utc_timestamp(start)
    resolved_utc = timefields.utc_timestamp(F.col("resolved_datetime"))
    local = timefields.local_wall_clock(start, s.local_offset_minutes)
    fields = timefields.local_fields(local, s.hours_per_bin)
    kept = raw.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & start.isNotNull())
    return kept.select(
        "id",
        "latitude",
        "longitude",
        start_utc.alias("start_utc"),
        resolved_utc.alias("resolved_utc"),
        F.coalesce(resolved_utc, start_utc + F.make_dt_interval(hours=F.lit(4))).alias("resolved_or_default"),
        fields["date"].alias("date"),
        fields["time_bin"].alias("time_bin"),
        geo.grid_cell(F.col("latitude"), F.col("longitude"), s.grid_decimals).alias("grid_cell"),
        geo.in_box(F.col("latitude"), F.col("longitude"), s).alias("in_box"),
        F.coalesce(F.col("event_cause"), F.lit("")).alias("cause"),
    )
