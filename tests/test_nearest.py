"""The nearest-target search against all pairs."""

import math
import random

import pytest

from kerbside.operators.nearest import nearest_target


def km(a, b):
    (p, q), (r, s) = map(math.radians, a), map(math.radians, b)
    return 2 * 6367 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))


@pytest.mark.parametrize("n_targets", [1, 30, 5000])
def test_equals_all_pairs(spark, n_targets):
    """Clustered targets, some far away; queries near them, elsewhere on earth, at the poles and the date line."""
    rng = random.Random(n_targets)
    spot = lambda spread: (12.9 + rng.gauss(0, spread), 77.6 + rng.gauss(0, spread))
    anywhere = lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180))
    targets = [(f"t{i}", *(anywhere() if i % 50 == 7 else spot(0.05))) for i in range(n_targets)]
    targets += [("same", *targets[0][1:]), ("nowhere", None, 77.0)]
    queries = [spot(0.1) for _ in range(150)] + [anywhere() for _ in range(100)] + [(77.6, 12.9), (90.0, 0.0), (-90.0, 5.0), (0.0, 180.0), (0.0, -180.0), targets[0][1:]]
    table = spark.createDataFrame([(i, *q) for i, q in enumerate(queries)] + [(-1, None, 1.0)], "q int, latitude double, longitude double")
    got = {r["q"]: r for r in nearest_target(table, spark.createDataFrame(targets, "t string, latitude double, longitude double"), "q", "t", 6367.0).collect()}
    assert len(got) == len(queries) + 1 and got[-1]["nearest"] is None
    for i, q in enumerate(queries):
        least = min(km(q, t[1:]) for t in targets if t[1] is not None)
        assert got[i]["distance_km"] == pytest.approx(least, abs=1e-6)
    assert got[len(queries) - 1]["nearest"] == "same"


def test_no_targets(spark):
    table = spark.createDataFrame([(1, 12.9, 77.6)], "q int, latitude double, longitude double")
    row = nearest_target(table, table.limit(0), "q", "q", 6367.0).first()
    assert tuple(row) == (1, None, None)
