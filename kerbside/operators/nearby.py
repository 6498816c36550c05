"""Events near places and within their time windows, without comparing all with all.

Space is cut into squares as wide as the radius, so an event within reach lies in a place's
own square or one of the eight around it.  Time is cut into slots of four hours and days of
six slots: a window asks for the slots at its two ends and for the whole days between them.
A window of a year is thus a few hundred rows, and never shortened.  Both sides meet in an
equi-join on square and slot; only then are distance and time compared exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.geo import haversine_km

SLOT_HOURS, DAY_SLOTS = 4, 6


def _slot(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(SLOT_HOURS * 3_600_000_000.0))


def _day(slot: Column) -> Column:
    return F.floor(slot / F.lit(DAY_SLOTS))


def _asked(since: Column, until: Column) -> Column:
    """The slots and whole days that cover a window, each moment once."""
    a, b = _slot(since), _slot(until)
    long = _day(b) - _day(a) > 1
    ends = F.when(long, F.concat(F.sequence(a, _day(a) * DAY_SLOTS + DAY_SLOTS - 1), F.sequence(_day(b) * DAY_SLOTS, b))).otherwise(F.sequence(a, b))
    between = F.when(long, F.sequence(_day(a) + 1, _day(b) - 1)).otherwise(F.array().cast("array<bigint>"))
    marked = lambda times, whole: F.transform(times, lambda t: F.struct(F.lit(whole).alias("whole_day"), t.alias("time")))
    return F.concat(marked(ends, False), marked(between, True))


def events_nearby(places: DataFrame, events: DataFrame, radius_km: float, earth_km: float, max_latitude: float) -> DataFrame:
    """Each place with each event at most ``radius_km`` away and within its window, bounds included.

    ``places`` has latitude, longitude, since and until, ``events`` has event_latitude, event_longitude
    and at; other columns are carried along and must differ in name.  A window that ends before it starts holds
    nothing.  No latitude may be further from the equator than ``max_latitude``.  Aggregate the
    result by place: the pairs are then combined before any shuffle, and are never stored.
    """
    reach = radius_km / earth_km
    tall = math.degrees(reach) * (1 + 1e-9)
    wide = math.degrees(2 * math.asin(min(1.0, math.sin(reach / 2) / math.cos(math.radians(max_latitude))))) * (1 + 1e-9)
    first, last = events.agg(F.min("at"), F.max("at")).first()

    # what lies before the first event or after the last needs no slots
    since, until = F.greatest("since", F.lit(first)), F.least("until", F.lit(last))
    around = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    asked = (
        places.where((F.col("since") <= F.col("until")) & (since <= until))
        .select("*", F.explode(_asked(since, until)).alias("slot"))
        .select("*", F.explode(around).alias("step"))
        .withColumns({"row": F.floor(F.col("latitude") / tall) + F.col("step.i"), "column": F.floor(F.col("longitude") / wide) + F.col("step.j")})
        .drop("step")
    )
    slot = _slot(F.col("at"))
    held = F.array(F.struct(F.lit(False).alias("whole_day"), slot.alias("time")), F.struct(F.lit(True).alias("whole_day"), _day(slot).alias("time")))
    offered = events.select(
        "*", F.explode(held).alias("slot"), F.floor(F.col("event_latitude") / tall).alias("row"), F.floor(F.col("event_longitude") / wide).alias("column")
    )
    distance = haversine_km(F.col("latitude"), F.col("longitude"), F.col("event_latitude"), F.col("event_longitude"), earth_km)
    return asked.join(offered, ["slot", "row", "column"]).where(F.col("at").between(F.col("since"), F.col("until")) & (distance <= radius_km)).drop("slot", "row", "column")
