"""Greedy nearest-neighbour visiting order over a small array of points, as array expressions.

Each group's points (a bounded top-k list) are held in one array; the
visit order is built with ``aggregate`` over the array, so the whole route
is computed inside the JVM without a Python UDF.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.geo import haversine_km


def squared_degrees(a: Column, b: Column) -> Column:
    return F.pow(a["latitude"] - b["latitude"], 2) + F.pow(a["longitude"] - b["longitude"], 2)


def great_circle(radius_km: float) -> Callable[[Column, Column], Column]:
    def dist(a: Column, b: Column) -> Column:
        return haversine_km(a["latitude"], a["longitude"], b["latitude"], b["longitude"], radius_km)

    return dist


def greedy_order(points: Column, dist: Callable[[Column, Column], Column]) -> Column:
    """Indices of ``points`` in visiting order, starting at index 0.

    ``points`` is an array of structs with ``latitude`` and ``longitude``,
    already sorted by priority; the next stop is the unvisited point
    nearest to the current one, equal distances going to the earlier index.
    """
    n = F.size(points)

    def step(acc, _):
        current = F.element_at(points, F.element_at(acc, -1) + 1)
        unvisited = F.filter(F.sequence(F.lit(0), n - 1), lambda i: ~F.array_contains(acc, i))
        candidates = F.transform(unvisited, lambda i: F.struct(dist(current, F.get(points, i)).alias("d"), i.alias("i")))
        return F.concat(acc, F.array(F.array_min(candidates)["i"]))

    walk = F.aggregate(F.sequence(F.lit(1), n - 1), F.array(F.lit(0)), step)
    return F.when(n > 1, walk).otherwise(F.array(F.lit(0)))
