"""Emerging hotspots against a plain Python version over the same slot counts."""

import math
import statistics
from collections import Counter

import pytest

from kerbside.plans import grid, ingest, zones
from kerbside.sources import readers


def brute_force(totals, slots):
    place = {c: tuple(round(float(x) * 1000) for x in c.split("_")) for c in totals}
    dates = [d for _, d, _ in slots]
    n_weeks = ((max(dates) - min(dates)).days + 1) // 7 if dates else 0
    counts = list(totals.values())
    mean, sd, n = statistics.fmean(counts), statistics.pstdev(counts), len(totals)
    found = {}
    for cell, (x, y) in place.items():
        area = {c for c, (i, j) in place.items() if abs(i - x) <= 1 and abs(j - y) <= 1}
        m, held = len(area), sum(totals[c] for c in area)
        score = (held - m * mean) / (sd * math.sqrt((n * m - m * m) / (n - 1))) if sd and m < n else None
        weeks = [0] * n_weeks
        for c, date, count in slots:
            if c in area and (back := (max(dates) - date).days // 7) < n_weeks:
                weeks[n_weeks - 1 - back] += count
        trend = sum((b > a) - (b < a) for i, a in enumerate(weeks) for b in weeks[i + 1 :])
        ties = sum(t * (t - 1) * (2 * t + 5) for t in Counter(weeks).values())
        spread = math.sqrt((n_weeks * (n_weeks - 1) * (2 * n_weeks + 5) - ties) / 18) if trend else 1
        z = (trend - (trend > 0) + (trend < 0)) / spread
        found[cell] = (totals[cell], score, trend, z, score is not None and score >= 1.96 and z >= 1.96)
    return found


@pytest.mark.parametrize("most", [None, 3, 0])
def test_equals_plain_python(spark, root, most):
    """All tickets of a small table, those of three days (no full week), and none."""
    tickets = ingest.ingest_violations(readers.read_violations(spark, f"{root}/sf0.001"))
    if most is not None:
        days = [r["date"] for r in tickets.where("date is not null").groupBy("date").count().orderBy("date").limit(3).collect()]
        tickets = tickets.where(tickets["date"].isin(days)) if most else tickets.limit(0)
    table = grid.TicketGrid(tickets)
    got = {r["grid_cell"]: tuple(r)[1:] for r in zones.emerging_hotspots(table).collect()}
    totals = {r["grid_cell"]: r["cell_total"] for r in table.cell_totals.collect()}
    slots = [(r["grid_cell"], r["date"], r["violation_count"]) for r in table.active_counts.collect()]
    expected = brute_force(totals, slots) if totals else {}
    assert got.keys() == expected.keys() and (most == 0 or got or most == 3)
    for cell, row in expected.items():
        assert got[cell] == pytest.approx(row, rel=1e-9, abs=1e-9)
