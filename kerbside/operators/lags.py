"""Same-slot lag and rolling-mean features over a (cell, date, bin) grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A task holds about ten rows for each of its slots.
SLOTS_PER_TASK = 50_000


def _names(prefix: str, lags, rolls) -> tuple[list[str], list[str]]:
    return [f"{prefix}lag_{k}d" for k in lags], [f"{prefix}rolling_mean_{k}d" for k in rolls]


def observed_date_lags(
    grid: DataFrame, value: str, prefix: str, lags=(1, 2, 7, 14), rolls=(3, 7),
    keys=("grid_cell", "time_bin"), order="date",
) -> list[Column]:
    """Lags counted in grid rows of the same (cell, bin): 'k back' is the k-th earlier grid date.

    Absent earlier rows count 0; rolling means always divide by the window length.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    v = F.col(value).cast("double")
    lag_names, roll_names = _names(prefix, lags, rolls)
    cols = [F.lag(v, k, 0.0).over(w).alias(n) for k, n in zip(lags, lag_names)]
    cols += [
        (F.coalesce(F.sum(v).over(w.rowsBetween(-k, -1)), F.lit(0.0)) / F.lit(float(k))).alias(n)
        for k, n in zip(rolls, roll_names)
    ]
    return cols


def calendar_day_lags(
    grid: DataFrame, value: str, prefix: str, lags=(1, 2, 7, 14), rolls=(3, 7),
    keys=("grid_cell", "time_bin"), order="date",
) -> list[Column]:
    """Lags counted in calendar days: 'k back' is exactly k days earlier, 0 when that day has no row."""
    day = F.unix_date(F.col(order))
    w = Window.partitionBy(*keys).orderBy(day)
    v = F.col(value).cast("double")
    lag_names, roll_names = _names(prefix, lags, rolls)
    cols = [F.coalesce(F.sum(v).over(w.rangeBetween(-k, -k)), F.lit(0.0)).alias(n) for k, n in zip(lags, lag_names)]
    cols += [
        (F.coalesce(F.sum(v).over(w.rangeBetween(-k, -1)), F.lit(0.0)) / F.lit(float(k))).alias(n)
        for k, n in zip(rolls, roll_names)
    ]
    return cols


def offsets_needed(lags=(1, 2, 7, 14), rolls=(3, 7)) -> list[int]:
    """Offsets (0 = the row itself) whose values some lag or rolling sum reads."""
    return sorted({0, *lags, *range(1, max(rolls) + 1)})


def shifted_slot_sums(
    sparse: DataFrame, ordinal: Column, values: dict, lags=(1, 2, 7, 14), rolls=(3, 7),
    keys=("grid_cell", "time_bin"), valid_target=None,
) -> DataFrame:
    """Lags and rolling means from non-zero slots only, without the dense grid.

    Each non-zero slot at position ``ordinal`` is copied forward to every
    position ``ordinal + k`` that reads it (k in :func:`offsets_needed`);
    grouping by (keys, target) then gives, per target slot, its own value
    (k = 0), each lag (k = lag) and each rolling sum (1 <= k <= window).
    Slots no non-zero value reaches are exactly the slots whose lags and
    rolling sums are all 0.  ``valid_target`` (a predicate on ``_target``)
    drops positions that are not grid slots.  ``values`` maps an output
    prefix to a value column name.

    The slots are brought together by the first key before they are copied, so
    a shuffle carries each slot once, and a later join by that key needs none.
    ``sparse`` is counted for that, so it should be a stored table.
    """
    ks = offsets_needed(lags, rolls)
    shifted = sparse.repartition(1 + sparse.count() // SLOTS_PER_TASK, keys[0]).select(
        *keys, *[F.col(c).alias(f"_v_{p}") for p, c in values.items()],
        F.explode(F.array(*[F.lit(k) for k in ks])).alias("_k"), ordinal.alias("_o"),
    ).withColumn("_target", F.col("_o") + F.col("_k"))
    if valid_target is not None:
        shifted = shifted.where(valid_target)
    k = F.col("_k")
    aggs = []
    for prefix in values:
        v = F.col(f"_v_{prefix}").cast("double")
        aggs.append(F.sum(F.when(k == 0, v)).alias(f"_now_{prefix}"))
        aggs += [F.coalesce(F.sum(F.when(k == lag, v)), F.lit(0.0)).alias(f"{prefix}lag_{lag}d") for lag in lags]
        aggs += [
            (F.coalesce(F.sum(F.when((k >= 1) & (k <= r), v)), F.lit(0.0)) / F.lit(float(r))).alias(f"{prefix}rolling_mean_{r}d")
            for r in rolls
        ]
    return shifted.groupBy(*keys, "_target").agg(*aggs)
