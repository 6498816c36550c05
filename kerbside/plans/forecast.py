"""Per-station daily counts and 30-day forecasts, all stations in one job.

The trend forecast fits, per station, a least-squares line of daily count on
days since the station's first date plus a mean residual per weekday; the
band is yhat -/+ z * (sample std. dev. of the final residuals).  Every step
is a grouped aggregate keyed by station, so stations are fitted in parallel
and no station's history is collected anywhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.config import DEFAULT, Settings


def station_daily_counts(prepared: DataFrame) -> DataFrame:
    """Approved in-box tickets per (upper-cased station, local date) on days with tickets."""
    t = prepared.where(
        (F.col("status") == "approved") & F.col("in_box") & F.col("date").isNotNull()
        & F.col("police_station").isNotNull()
    )
    return t.groupBy(F.upper("police_station").alias("station"), "date").agg(F.count("*").alias("y"))


def trend_coefficients(daily: DataFrame, min_days: int = 10) -> DataFrame:
    """Fitted trend, weekday offsets and residual spread of every station with enough days.

    Columns: station, first_date, last_date, n_days, intercept, slope,
    weekday_offsets (array of 7, Monday first; 0 for unseen weekdays), sigma.
    """
    span = daily.groupBy("station").agg(
        F.count("*").alias("n_days"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    ).where(F.col("n_days") >= min_days)
    d = daily.join(span, "station").select(
        "station", "date", "y", F.datediff("date", "first_date").cast("double").alias("t"),
        F.weekday("date").alias("w"),
    )
    line = d.groupBy("station").agg(
        F.regr_intercept(F.col("y").cast("double"), "t").alias("intercept"),
        F.regr_slope(F.col("y").cast("double"), "t").alias("slope"),
    )
    resid = d.join(line, "station").withColumn("r", F.col("y") - (F.col("intercept") + F.col("slope") * F.col("t")))
    season = resid.groupBy("station", "w").agg(F.avg("r").alias("s"))
    offsets = season.groupBy("station").agg(F.map_from_entries(F.collect_list(F.struct("w", "s"))).alias("_m"))
    per_station = span.join(line, "station").join(offsets, "station").select(
        "station", "first_date", "last_date", "n_days", "intercept", "slope",
        F.transform(F.sequence(F.lit(0), F.lit(6)), lambda w: F.coalesce(F.element_at("_m", w), F.lit(0.0))).alias("weekday_offsets"),
    )
    fitted = d.join(per_station, "station").select(
        "station",
        (F.col("y") - (F.col("intercept") + F.col("slope") * F.col("t") + F.get(F.col("weekday_offsets"), F.col("w")))).alias("e"),
    )
    sigma = fitted.groupBy("station").agg(F.stddev_samp("e").alias("sigma"))
    return per_station.join(sigma, "station")


def trend_forecast(daily: DataFrame, s: Settings = DEFAULT, min_days: int = 10) -> DataFrame:
    """Fitted values on observed days and forecasts for the ``forecast_days`` after the last one."""
    coef = trend_coefficients(daily, min_days)
    future = coef.select(
        "station", F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", s.forecast_days))).alias("ds")
    ).select("station", "ds", F.lit(None).cast("bigint").alias("y"), F.lit(True).alias("is_future"))
    observed = daily.select("station", F.col("date").alias("ds"), "y", F.lit(False).alias("is_future"))
    rows = observed.unionByName(future).join(coef, "station")
    t = F.datediff("ds", "first_date").cast("double")
    yhat = F.col("intercept") + F.col("slope") * t + F.get(F.col("weekday_offsets"), F.weekday("ds"))
    band = F.lit(s.forecast_z) * F.col("sigma")
    return rows.select(
        "station", "ds", "y", yhat.alias("yhat"), (yhat - band).alias("yhat_lower"), (yhat + band).alias("yhat_upper"),
        "is_future",
    )


def weekday_mean_forecast(tickets: DataFrame, days_ahead: int = 30) -> DataFrame:
    """Mean daily count of the same weekday for the days after each station's last date.

    A weekday the station never had tickets on gets the mean of its weekday means.
    """
    t = tickets.where(F.col("date").isNotNull() & F.col("police_station").isNotNull())
    daily = t.groupBy("police_station", "date").agg(F.count("*").alias("n"))
    by_weekday = daily.groupBy("police_station", F.weekday("date").alias("w")).agg(F.avg("n").alias("m"))
    per_station = by_weekday.groupBy("police_station").agg(
        F.map_from_entries(F.collect_list(F.struct("w", "m"))).alias("_m"), F.avg("m").alias("_fallback")
    )
    last = daily.groupBy("police_station").agg(F.max("date").alias("_last"))
    rows = last.join(per_station, "police_station").select(
        "police_station", "_m", "_fallback",
        F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", days_ahead))).alias("ds"),
    )
    return rows.select(
        "police_station", "ds",
        F.coalesce(F.element_at("_m", F.weekday("ds")), F.col("_fallback")).cast("double").alias("yhat"),
    )


def backtest(daily: DataFrame, cutoffs: list[dt.date], s: Settings = DEFAULT, min_days: int = 10) -> DataFrame:
    """How well both forecasts, fitted before each cutoff, would have met the ``forecast_days`` from it on.

    One row per station and cutoff with at least ``min_days`` observed days before it and one among the days
    forecast; only observed days are compared.  A day adds to the sums of each later cutoff and weekday.
    Trend, weekday offsets, residual spread and weekday means all follow from these sums, so the daily
    table is read once for all fits, and no later ticket can touch an earlier one.
    """
    dates = F.array(*[F.lit(c) for c in cutoffs])
    weekday = F.weekday("date").alias("w")
    # days are counted from the first cutoff: a line's fit doesn't depend on where they start
    rows = daily.select("station", "date", F.col("y").cast("double").alias("y"), F.datediff("date", F.lit(min(cutoffs))).cast("double").alias("t"), weekday)
    before = rows.select("*", F.explode(F.filter(dates, lambda c: c > F.col("date"))).alias("cutoff"))
    products = {"n": F.lit(1.0), "t": F.col("t"), "y": F.col("y"), "tt": F.col("t") * F.col("t"), "ty": F.col("t") * F.col("y"), "yy": F.col("y") * F.col("y")}
    sums = before.groupBy("station", "cutoff", "w").agg(*[F.sum(c).alias(name) for name, c in products.items()])
    fits = sums.groupBy("station", "cutoff").agg(F.collect_list(F.struct("w", *products)).alias("days"), *[F.sum(name).alias(name) for name in products])
    fits = fits.where(F.col("n") >= min_days)
    spread = F.col("n") * F.col("tt") - F.col("t") * F.col("t")
    fits = fits.withColumn("slope", F.coalesce(F.try_divide(F.col("n") * F.col("ty") - F.col("t") * F.col("y"), spread), F.lit(0.0)))
    fits = fits.withColumn("intercept", (F.col("y") - F.col("slope") * F.col("t")) / F.col("n"))

    a, b = F.col("intercept"), F.col("slope")
    offset = lambda d: (d["y"] - a * d["n"] - b * d["t"]) / d["n"]
    # squared distances from the line, less what the weekday's offset takes away
    left = lambda d: d["yy"] - 2 * a * d["y"] - 2 * b * d["ty"] + a * a * d["n"] + 2 * a * b * d["t"] + b * b * d["tt"] - d["n"] * offset(d) * offset(d)
    squares = F.aggregate(F.transform("days", left), F.lit(0.0), lambda total, x: total + x)
    means = F.transform("days", lambda d: d["y"] / d["n"])
    fits = fits.select(
        "station", "cutoff", "intercept", "slope", F.col("n").cast("bigint").alias("n_train"),
        F.map_from_arrays(F.col("days.w"), F.transform("days", offset)).alias("offsets"),
        F.map_from_arrays(F.col("days.w"), means).alias("means"),
        (F.aggregate(means, F.lit(0.0), lambda total, x: total + x) / F.size("days")).alias("any_day"),
        F.sqrt(F.greatest(squares, F.lit(0.0)) / (F.col("n") - 1)).alias("sigma"),
    )

    ahead = F.filter(dates, lambda c: (c <= F.col("date")) & (F.col("date") < F.date_add(c, s.forecast_days)))
    tested = rows.select("*", F.explode(ahead).alias("cutoff")).join(fits, ["station", "cutoff"])
    trend = a + b * F.col("t") + F.coalesce(F.try_element_at("offsets", F.col("w")), F.lit(0.0))
    error = F.abs(F.col("y") - trend)
    by_weekday = F.abs(F.col("y") - F.coalesce(F.try_element_at("means", F.col("w")), F.col("any_day")))
    return tested.groupBy("station", "cutoff", "n_train").agg(
        F.count("*").alias("n_test"),
        F.round(F.avg(error), 6).alias("mae_trend"),
        F.round(F.avg(by_weekday), 6).alias("mae_weekday"),
        F.avg((error <= F.lit(s.forecast_z) * F.col("sigma") + 1e-6).cast("double")).alias("band_coverage"),
    )
