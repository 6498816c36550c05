"""The (grid cell, local date, 4-hour bin) ticket grid and its features.

Input is the prepared ticket table (see :mod:`kerbside.plans.ingest`).
Only approved tickets inside the city box take part.  A cell is *active*
when it holds at least ``min_cell_tickets`` such tickets (tickets with an
unreadable time count here).  The grid dates are the distinct dates of
active-cell tickets, and the dense grid is every active cell x grid date x
bin.

Priors (cell rate and rank, station average, bin rate) and the hotspot
threshold are computed from the sparse per-slot counts with closed forms:
every cell has the same number of grid rows (bins x grid dates), so no
aggregate has to scan the mostly-zero dense grid.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.config import DEFAULT, Settings
from kerbside.operators.lags import calendar_day_lags, observed_date_lags, shifted_slot_sums
from kerbside.operators.nearest import nearest_target
from kerbside.operators.reuse import stored

GRID_COLUMNS = [
    "grid_cell", "date", "time_bin", "violation_count", "severity_sum", "latitude", "longitude",
    "police_station", "police_station_code", "dayofweek", "month", "hour_start", "sin_hour", "cos_hour",
    "sin_dow", "cos_dow", "is_weekend", "historical_violation_rate", "station_avg_violations",
    "grid_cell_rank", "time_bin_rate", "cell_time_interaction", "dist_to_nearest_junction",
]


def lag_column_names(s: Settings = DEFAULT) -> list[str]:
    names = []
    for prefix in ("", "severity_sum_"):
        names += [f"{prefix}lag_{k}d" for k in s.lag_days] + [f"{prefix}rolling_mean_{k}d" for k in s.rolling_days]
    return names


def scaled_dense_rank(totals: DataFrame, value: str, out: str) -> DataFrame:
    """Dense rank of ``value`` (largest = 1) divided by the largest rank, per distinct value.

    The window runs over the distinct values only, which number at most the
    number of cells.
    """
    distinct = totals.select(value).distinct()
    ranked = distinct.select(value, F.dense_rank().over(Window.orderBy(F.col(value).desc())).alias("_r"))
    return ranked.select(value, (F.col("_r") / F.max("_r").over(Window.partitionBy())).alias(out))


def percentile_threshold(counts: DataFrame, value: str, p: float) -> DataFrame:
    """One row: p, number of non-zero values, exact linear-interpolated percentile, threshold >= 1.

    The exact ``percentile`` aggregate keeps a value -> frequency map, whose
    size is the number of distinct counts (small), and merges partial maps.
    """
    nz = counts.where(F.col(value) > 0)
    return nz.agg(
        F.lit(float(p)).alias("percentile"),
        F.count("*").alias("n_nonzero"),
        F.percentile(F.col(value).cast("double"), F.lit(p / 100.0)).alias("percentile_value"),
    ).select(
        "percentile", "n_nonzero", "percentile_value",
        F.greatest(F.coalesce(F.col("percentile_value"), F.lit(1.0)), F.lit(1.0)).alias("threshold"),
    )


def approx_percentile_threshold(counts: DataFrame, value: str, p: float, accuracy: int = 10000) -> DataFrame:
    """As :func:`percentile_threshold` with a sketch percentile (rank error about 1/accuracy)."""
    nz = counts.where(F.col(value) > 0)
    return nz.agg(
        F.lit(float(p)).alias("percentile"),
        F.count("*").alias("n_nonzero"),
        F.percentile_approx(F.col(value), F.lit(p / 100.0), F.lit(accuracy)).cast("double").alias("percentile_value"),
    ).select(
        "percentile", "n_nonzero", "percentile_value",
        F.greatest(F.coalesce(F.col("percentile_value"), F.lit(1.0)), F.lit(1.0)).alias("threshold"),
    )


class TicketGrid:
    """All grid tables of one prepared ticket table, built lazily and shared."""

    def __init__(self, prepared: DataFrame, settings: Settings = DEFAULT, fit_before=None):
        self.prepared = prepared
        self.s = settings
        self.fit_before = fit_before

    # ---- tickets and sparse counts -------------------------------------------------
    @cached_property
    def tickets(self) -> DataFrame:
        """Approved tickets inside the box (null times included), only the columns the grid reads."""
        return stored(
            self.prepared.where((F.col("status") == "approved") & F.col("in_box")).select(
                "grid_cell", "date", "time_bin", "severity", "latitude", "longitude", "police_station", "junction_name"
            ),
            "grid-tickets",
        )

    @cached_property
    def slot_counts(self) -> DataFrame:
        """Tickets and severity per (cell, date, bin) where any ticket exists; no active filter."""
        return (
            self.tickets.where(F.col("date").isNotNull())
            .groupBy("grid_cell", "date", "time_bin")
            .agg(F.count("*").alias("violation_count"), F.sum("severity").cast("bigint").alias("severity_sum"))
        )

    @cached_property
    def active_cells(self) -> DataFrame:
        """Cells with enough tickets: count, centroid and most frequent station ('UNKNOWN' if none)."""
        return (
            self.tickets.groupBy("grid_cell")
            .agg(
                F.count("*").alias("n_tickets"),
                F.avg("latitude").alias("latitude"),
                F.avg("longitude").alias("longitude"),
                F.mode("police_station", True).alias("police_station"),
            )
            .where(F.col("n_tickets") >= self.s.min_cell_tickets)
            .select(
                "grid_cell", "n_tickets", "latitude", "longitude",
                F.coalesce("police_station", F.lit("UNKNOWN")).alias("police_station"),
            )
        ).transform(stored, "active-cells")

    @cached_property
    def active_counts(self) -> DataFrame:
        """Non-zero grid rows: slot counts of active cells (all on grid dates by definition)."""
        return stored(self.slot_counts.join(self.active_cells.select("grid_cell"), "grid_cell", "left_semi"), "slot-counts")

    @cached_property
    def grid_dates(self) -> DataFrame:
        """Distinct dates of active-cell tickets; bounded by the number of calendar days."""
        return self.active_counts.select("date").distinct()

    @cached_property
    def n_dates(self) -> Column:
        return self.grid_dates.agg(F.count("*")).scalar()

    @cached_property
    def n_cells(self) -> Column:
        return self.active_cells.agg(F.count("*")).scalar()

    # ---- junctions ----------------------------------------------------------------------
    @cached_property
    def junction_centroids(self) -> DataFrame:
        return (
            self.tickets.where(F.col("junction_name").isNotNull())
            .groupBy("junction_name")
            .agg(
                F.avg("latitude").alias("latitude"),
                F.avg("longitude").alias("longitude"),
                F.count("*").alias("n_tickets"),
            )
        )

    @cached_property
    def nearest_junction(self) -> DataFrame:
        found = nearest_target(
            self.active_cells, self.junction_centroids, "grid_cell", "junction_name", self.s.earth_radius_km
        )
        return found.select(
            "grid_cell",
            F.coalesce("distance_km", F.lit(self.s.no_junction_distance)).alias("dist_to_nearest_junction"),
            F.col("nearest").alias("nearest_junction"),
        )

    # ---- priors ---------------------------------------------------------------------------
    def _fit_counts(self) -> DataFrame:
        if self.fit_before is None:
            return self.active_counts
        return self.active_counts.where(F.col("date") < F.lit(self.fit_before))

    def _fit_dates(self) -> Column:
        if self.fit_before is None:
            return self.n_dates
        return self.grid_dates.where(F.col("date") < F.lit(self.fit_before)).agg(F.count("*")).scalar()

    @cached_property
    def cell_totals(self) -> DataFrame:
        per_cell = self._fit_counts().groupBy("grid_cell").agg(F.sum("violation_count").alias("cell_total"))
        return self.active_cells.select("grid_cell").join(per_cell, "grid_cell", "left").select(
            "grid_cell", F.coalesce("cell_total", F.lit(0)).cast("bigint").alias("cell_total")
        )

    @cached_property
    def cell_priors(self) -> DataFrame:
        slots = F.lit(self.s.bins_per_day) * self._fit_dates()
        rank = scaled_dense_rank(self.cell_totals, "cell_total", "grid_cell_rank")
        return self.cell_totals.join(rank, "cell_total").select(
            "grid_cell",
            "cell_total",
            F.coalesce(F.try_divide(F.col("cell_total").cast("double"), slots), F.lit(0.0)).alias("historical_violation_rate"),
            "grid_cell_rank",
        )

    @cached_property
    def station_daily_average(self) -> DataFrame:
        totals = self.cell_totals.join(self.active_cells.select("grid_cell", "police_station"), "grid_cell")
        return totals.groupBy("police_station").agg(
            F.try_divide(F.sum("cell_total").cast("double"), self._fit_dates()).alias("station_avg_violations")
        )

    @cached_property
    def time_bin_rates(self) -> DataFrame:
        per_bin = self._fit_counts().groupBy("time_bin").agg(F.sum("violation_count").alias("_t"))
        bins = self.prepared.sparkSession.range(self.s.bins_per_day).select(F.col("id").cast("int").alias("time_bin"))
        denom = self.n_cells * self._fit_dates()
        return bins.join(per_bin, "time_bin", "left").select(
            "time_bin",
            F.try_divide(F.coalesce("_t", F.lit(0)).cast("double"), denom).alias("time_bin_rate"),
        )

    @cached_property
    def station_codes(self) -> DataFrame:
        stations = self.active_cells.select("police_station").distinct()
        w = Window.orderBy(F.col("police_station").cast("binary"))
        return stations.select("police_station", (F.row_number().over(w) - 1).cast("int").alias("police_station_code"))

    def hotspot_threshold(self, percentile: float | None = None) -> DataFrame:
        p = self.s.hotspot_percentile if percentile is None else percentile
        return percentile_threshold(self._fit_counts(), "violation_count", p)

    def approx_hotspot_threshold(self, percentile: float | None = None) -> DataFrame:
        p = self.s.hotspot_percentile if percentile is None else percentile
        return approx_percentile_threshold(self._fit_counts(), "violation_count", p)

    # ---- dense grid -----------------------------------------------------------------------
    @cached_property
    def cell_features(self) -> DataFrame:
        """Every per-cell column of the grid (one row per active cell), written once for the plans that join it."""
        return (
            self.active_cells.select("grid_cell", "latitude", "longitude", "police_station")
            .join(self.station_codes, "police_station", "left")
            .join(self.station_daily_average, "police_station", "left")
            .join(self.cell_priors.drop("cell_total"), "grid_cell", "left")
            .join(self.nearest_junction.drop("nearest_junction"), "grid_cell", "left")
        ).transform(stored, "cell-features")

    @cached_property
    def slot_calendar(self) -> Column:
        """Sorted array of (date, time_bin, time_bin_rate) for every grid date and bin.

        A scalar subquery: at most bins x calendar days entries, computed once
        and shipped to every task, so the dense grid is generated per cell
        without joining a date table.
        """
        slots = self.grid_dates.select(
            "date", F.explode(F.sequence(F.lit(0), F.lit(self.s.bins_per_day - 1))).alias("time_bin")
        ).join(self.time_bin_rates, "time_bin")
        return slots.agg(F.sort_array(F.collect_list(F.struct("date", "time_bin", "time_bin_rate")))).scalar()

    @cached_property
    def cell_slot_counts(self) -> DataFrame:
        """Per active cell, a map (date, time_bin) -> (count, severity) of its non-zero slots.

        At most grid dates x bins entries per cell, however many tickets the cell has.
        """
        return self.active_counts.groupBy("grid_cell").agg(
            F.map_from_entries(F.collect_list(F.struct(
                F.struct("date", "time_bin"), F.struct("violation_count", "severity_sum")
            ))).alias("_slots")
        )

    def _grid_columns(self, rows: DataFrame, count: Column, sev: Column, carry=()) -> DataFrame:
        dow = F.weekday("date")
        hour_start = F.col("time_bin") * self.s.hours_per_bin
        two_pi = 2.0 * math.pi
        return rows.select(
            "grid_cell",
            "date",
            "time_bin",
            F.coalesce(count, F.lit(0)).cast("bigint").alias("violation_count"),
            F.coalesce(sev, F.lit(0)).cast("double").alias("severity_sum"),
            "latitude",
            "longitude",
            "police_station",
            "police_station_code",
            dow.alias("dayofweek"),
            F.month("date").alias("month"),
            hour_start.cast("int").alias("hour_start"),
            F.sin(hour_start * two_pi / 24).alias("sin_hour"),
            F.cos(hour_start * two_pi / 24).alias("cos_hour"),
            F.sin(dow * two_pi / 7).alias("sin_dow"),
            F.cos(dow * two_pi / 7).alias("cos_dow"),
            (dow >= 5).cast("int").alias("is_weekend"),
            "historical_violation_rate",
            "station_avg_violations",
            "grid_cell_rank",
            "time_bin_rate",
            (F.col("historical_violation_rate") * F.col("time_bin_rate")).alias("cell_time_interaction"),
            "dist_to_nearest_junction",
            *carry,
        )

    @cached_property
    def dense(self) -> DataFrame:
        """The dense grid with targets and the 17 base features.

        Each active cell carries its own non-zero slots as a map; its rows are
        generated from the shared slot calendar and filled by map lookup, so
        building the grid needs no join of grid-sized tables.
        """
        cells = self.cell_features.join(self.cell_slot_counts, "grid_cell", "left")
        rows = cells.select("*", F.explode(self.slot_calendar).alias("_s")).select(
            *[c for c in cells.columns], "_s.date", "_s.time_bin", "_s.time_bin_rate"
        )
        hit = F.element_at(F.col("_slots"), F.struct(F.col("date"), F.col("time_bin")))
        return self._grid_columns(rows, hit["violation_count"], hit["severity_sum"])

    # ---- lags, label, pruning ------------------------------------------------------------
    @cached_property
    def date_list(self) -> Column:
        """Sorted array of grid dates (a scalar subquery, at most one entry per calendar day)."""
        return self.grid_dates.agg(F.sort_array(F.collect_list("date"))).scalar()

    def _threshold(self) -> Column:
        return self.hotspot_threshold().select("threshold").scalar()

    @staticmethod
    def _active_rule() -> Column:
        return (
            (F.col("violation_count") > 0) | (F.col("lag_1d") > 0) | (F.col("lag_2d") > 0)
            | (F.col("lag_7d") > 0) | (F.col("rolling_mean_7d") > 0)
        )

    def _sparse_lags(self, calendar: bool) -> DataFrame:
        """Kept grid rows with lags, from the non-zero slots (see :func:`shifted_slot_sums`)."""
        s = self.s
        dates = self.date_list
        values = {"": "violation_count", "severity_sum_": "severity_sum"}
        if calendar:
            ordinal = F.unix_date("date")
            valid = F.array_contains(dates, F.date_from_unix_date("_target"))
        else:
            ordinal = F.array_position(dates, F.col("date")).cast("int")
            valid = F.col("_target") <= F.size(dates)
        sums = shifted_slot_sums(self.active_counts, ordinal, values, s.lag_days, s.rolling_days, valid_target=valid)
        target_date = (
            F.date_from_unix_date("_target") if calendar else F.element_at(dates, F.col("_target").cast("int"))
        )
        return sums.select(
            "grid_cell", "time_bin", target_date.alias("date"),
            F.col("_now_").alias("_count"), F.col("_now_severity_sum_").alias("_sev"),
            *lag_column_names(s),
        )

    @cached_property
    def bin_rate_map(self) -> Column:
        """time_bin -> time_bin_rate as a scalar-subquery map (one entry per bin)."""
        return self.time_bin_rates.agg(
            F.map_from_entries(F.collect_list(F.struct("time_bin", "time_bin_rate")))
        ).scalar()

    @cached_property
    def lag_features(self) -> DataFrame:
        """Grid rows with recent activity, with lags over grid dates, rolling means and the hotspot label.

        Built from the non-zero slots: rows that no non-zero slot reaches are
        exactly the rows the activity rule drops, so the dense grid is never
        materialised.  Per-cell columns come from a join with the (small)
        cell table, per-bin rates from a 6-entry map.
        """
        lags = lag_column_names(self.s)
        rows = self._sparse_lags(calendar=False).join(self.cell_features, "grid_cell").withColumn(
            "time_bin_rate", F.element_at(self.bin_rate_map, F.col("time_bin"))
        )
        out = self._grid_columns(rows, F.col("_count"), F.col("_sev"), carry=lags)
        hot = (F.col("violation_count") >= self._threshold()).cast("int").alias("is_hotspot")
        return out.where(self._active_rule()).select(*GRID_COLUMNS, *lags, hot)

    @cached_property
    def next_day_features(self) -> DataFrame:
        """The rows that :attr:`lag_features` would have for the day after the last grid date, before it has any ticket.

        Only slots with a ticket in the same cell and bin on one of the last 7 grid dates are there, by the activity rule.
        """
        dates = self.date_list
        values = {"": "violation_count", "severity_sum_": "severity_sum"}
        ordinal = F.array_position(dates, F.col("date")).cast("int")
        sums = shifted_slot_sums(self.active_counts, ordinal, values, self.s.lag_days, self.s.rolling_days, valid_target=F.col("_target") == F.size(dates) + 1)
        lags = lag_column_names(self.s)
        rows = sums.select("grid_cell", "time_bin", F.date_add(F.element_at(dates, -1), 1).alias("date"), *lags).join(self.cell_features, "grid_cell")
        rows = rows.withColumn("time_bin_rate", F.element_at(self.bin_rate_map, F.col("time_bin")))
        none = F.lit(None).cast("bigint")
        return self._grid_columns(rows, none, none, carry=lags).where("rolling_mean_7d > 0")

    @cached_property
    def calendar_lag_features(self) -> DataFrame:
        """As :attr:`lag_features` but 'k back' means k calendar days (a non-grid day counts 0)."""
        lagged = self._sparse_lags(calendar=True)
        out = lagged.select(
            "grid_cell", "date", "time_bin",
            F.coalesce("_count", F.lit(0)).cast("bigint").alias("violation_count"),
            *lag_column_names(self.s),
        )
        return out.withColumn("is_hotspot", (F.col("violation_count") >= self._threshold()).cast("int")).where(
            self._active_rule()
        )

    def dense_lag_features(self, calendar: bool = False) -> DataFrame:
        """Reference form of the lag features: window functions over the whole dense grid."""
        s = self.s
        g = self.dense
        fn = calendar_day_lags if calendar else observed_date_lags
        cols = fn(g, "violation_count", "", s.lag_days, s.rolling_days)
        cols += fn(g, "severity_sum", "severity_sum_", s.lag_days, s.rolling_days)
        out = g.select("*", *cols).withColumn("is_hotspot", (F.col("violation_count") >= self._threshold()).cast("int"))
        return out.where(self._active_rule()).select(*GRID_COLUMNS, *lag_column_names(s), "is_hotspot")

    def run_statistics(self) -> DataFrame:
        """The grid job's size figures in one row."""
        grid_rows = self.n_cells * self.n_dates * F.lit(self.s.bins_per_day)
        th = self.hotspot_threshold().select("threshold").scalar()
        hot = self.active_counts.where(F.col("violation_count") >= th).agg(F.count("*")).scalar()
        total = self.active_counts.agg(F.sum("violation_count")).scalar()
        kept = (
            self._sparse_lags(calendar=False)
            .withColumn("violation_count", F.coalesce(F.col("_count"), F.lit(0)))
            .where(self._active_rule())
            .agg(F.count("*"))
            .scalar()
        )
        approved = self.tickets.agg(F.count("*")).scalar()
        spark = self.prepared.sparkSession
        one = spark.range(1)
        return one.select(
            approved.cast("bigint").alias("approved_in_box"),
            self.n_cells.cast("bigint").alias("active_cells"),
            self.n_dates.cast("bigint").alias("grid_dates"),
            grid_rows.cast("bigint").alias("grid_rows"),
            F.coalesce(total, F.lit(0)).cast("bigint").alias("total_count"),
            th.cast("double").alias("hotspot_threshold"),
            # a threshold >= 1 means zero rows are never hotspots
            hot.cast("bigint").alias("hotspot_rows"),
            kept.cast("bigint").alias("rows_kept"),
            F.coalesce(F.try_divide(kept.cast("double"), grid_rows), F.lit(0.0)).alias("kept_share"),
            F.coalesce(F.try_divide(hot.cast("double"), grid_rows), F.lit(0.0)).alias("hotspot_share"),
        )
