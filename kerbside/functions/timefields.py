"""Reading exported UTC time text and deriving local calendar fields.

Accepted text: ``YYYY-MM-DD``, a space or ``T``, ``HH:MM:SS``, an optional
fraction, and an optional ``+00:00`` or ``Z``.  Anything else (or an
impossible date) reads as null; the row itself is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(\+00:00|Z)?\z"


def _wall_clock_text(c: Column) -> Column:
    return F.when(c.rlike(UTC_TEXT_PATTERN), F.regexp_replace(c, r"(\+00:00|Z)$", ""))


def utc_timestamp(c: Column) -> Column:
    """Instant (``timestamp``) of a UTC time text, independent of the session time zone."""
    return F.concat(_wall_clock_text(c), F.lit("Z")).try_cast("timestamp")


def utc_wall_clock(c: Column) -> Column:
    """The same UTC time as a zone-less ``timestamp_ntz``."""
    return _wall_clock_text(c).try_cast("timestamp_ntz")


def local_wall_clock(c: Column, offset_minutes: int) -> Column:
    """Local wall-clock time (``timestamp_ntz``) of a UTC time text."""
    return utc_wall_clock(c) + F.make_dt_interval(mins=F.lit(offset_minutes))


def time_bin(hour: Column, hours_per_bin: int = 4) -> Column:
    """Index of the ``hours_per_bin``-hour slot of the day holding ``hour``."""
    return F.floor(hour / F.lit(hours_per_bin)).cast("int")


def local_fields(local: Column, hours_per_bin: int = 4) -> dict[str, Column]:
    """date, hour, dow (Monday 0) and time_bin of a local wall-clock time."""
    hour = F.hour(local)
    return {
        "date": F.to_date(local),
        "hour": hour,
        "dow": F.weekday(F.to_date(local)),
        "time_bin": time_bin(hour, hours_per_bin),
    }
