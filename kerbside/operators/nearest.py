"""Exact nearest-neighbour search between two point sets without an all-pairs join.

The targets' area is cut into 8 x 8 cells, each of these again, and so on, as often as their
number asks for.  The cuts are quantiles of the targets' coordinates, so no row or column of the
last cells holds more than about the square root of all targets, however they cluster.  Every query point goes down from the whole area.  At each level it meets
the parts of the cells it is left with.  Of each part two bounds are known: no target in it is
closer than its bounding box, and one of its targets is a known point.  Parts that are
further away than the closest known point are dropped.  In the last cells the distances are
exact.  So a query compares itself with a few dozen cells a level, however far away it
lies and however many targets there are.

Bounds are compared as straight lines through the earth, which order points as the
distances on its surface do, at the poles and the date line too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.geo import haversine_km
from kerbside.operators.reuse import stored

CUTS = 8
# One part in a million million of the earth's radius, far below any coordinate's precision.
_TOLERANCE = 1e-12
_AXES = ("x", "y", "z")


def _on_sphere(lat: Column, lon: Column) -> list[Column]:
    """The point's position with the earth's radius as 1."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]


def _length(parts: list[Column]) -> Column:
    return F.sqrt(sum((p * p for p in parts), F.lit(0.0)))


def nearest_target(queries: DataFrame, targets: DataFrame, query_key: str, target_key: str, radius_km: float) -> DataFrame:
    """For each query point, the nearest target and its haversine distance.

    ``queries`` has (query_key, latitude, longitude), with distinct keys; ``targets`` has
    (target_key, latitude, longitude).  Equal distances go to the smallest target key.
    Targets without a position are ignored.  Query points get nulls if they have no
    position or there is no target.  Output: (query_key, distance_km, nearest).
    """
    points = targets.select(F.col(target_key).alias("target"), F.col("latitude").alias("t_lat"), F.col("longitude").alias("t_lon"))
    points = stored(points.where("t_lat is not null and t_lon is not null"), "targets")
    total = points.count()
    asked = queries.select(F.col(query_key).alias("query"), F.col("latitude").alias("q_lat"), F.col("longitude").alias("q_lon"))
    if not total:
        return asked.select(F.col("query").alias(query_key), F.lit(None).cast("double").alias("distance_km"), F.lit(None).cast(points.schema["target"].dataType).alias("nearest"))

    depth = max(1, math.ceil(math.log(total, CUTS * CUTS)))
    n = CUTS**depth
    cuts = dict(zip(("t_lat", "t_lon"), points.approxQuantile(["t_lat", "t_lon"], [i / n for i in range(1, n)], 0.25 / n), strict=True))
    place = lambda at: F.size(F.filter(F.lit(cuts[at]), lambda cut: cut <= F.col(at))).cast("long")
    placed = points.select("target", *_on_sphere(F.col("t_lat"), F.col("t_lon")), "t_lat", "t_lon", place("t_lat").alias("last_row"), place("t_lon").alias("last_column"))

    def cell(level: int) -> list[Column]:
        """Row and column of a target's cell among CUTS ** level rows and columns."""
        return [F.expr(f"last_{c} div {CUTS ** (depth - level)}").alias(c) for c in ("row", "column")]

    left = asked.where("q_lat is not null and q_lon is not null").select("*", *_on_sphere(F.col("q_lat"), F.col("q_lon")), F.lit(0).cast("long").alias("up_row"), F.lit(0).cast("long").alias("up_column"))
    for level in range(1, depth + 1):
        boxes = placed.groupBy(*cell(level)).agg(
            *[F.min(a).alias(f"{a}_low") for a in _AXES], *[F.max(a).alias(f"{a}_high") for a in _AXES], F.min(F.struct(*_AXES)).alias("known")
        )
        boxes = boxes.select("*", F.expr(f"row div {CUTS}").alias("up_row"), F.expr(f"column div {CUTS}").alias("up_column"))
        boxes = F.broadcast(boxes) if level <= 2 else boxes  # at most CUTS ** 4 rows
        closest = _length([F.greatest(F.col(f"{a}_low") - F.col(a), F.col(a) - F.col(f"{a}_high"), F.lit(0.0)) for a in _AXES])
        surely = _length([F.col(f"known.{a}") - F.col(a) for a in _AXES])
        met = left.join(boxes, ["up_row", "up_column"]).select("query", "q_lat", "q_lon", *_AXES, "row", "column", closest.alias("closest"), surely.alias("surely"))
        left = (
            met.withColumn("surely", F.min("surely").over(Window.partitionBy("query")))
            .where(F.col("closest") <= F.col("surely") + _TOLERANCE)
            .select("query", "q_lat", "q_lon", *_AXES, F.col("row").alias("up_row"), F.col("column").alias("up_column"))
        )
    last = placed.select("target", "t_lat", "t_lon", F.col("last_row").alias("up_row"), F.col("last_column").alias("up_column"))
    distance = haversine_km(F.col("q_lat"), F.col("q_lon"), F.col("t_lat"), F.col("t_lon"), radius_km)
    best = left.join(last, ["up_row", "up_column"]).groupBy("query").agg(F.min(F.struct(distance.alias("d"), "target")).alias("best"))
    return asked.select("query").join(best, "query", "left").select(
        F.col("query").alias(query_key), F.col("best.d").alias("distance_km"), F.col("best.target").alias("nearest")
    )
