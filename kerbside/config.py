"""Constants of the ticket analytics workload, gathered in one place.

Every job takes a :class:`Settings` value; the defaults below are the
values the analysis is defined with.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Text values that the raw exports use for a missing value.  A string cell
# holding exactly one of these is read as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "nan", "NaN", "None", "#N/A")

# Offence name -> severity weight.  Names not listed weigh 1.
SEVERITY_WEIGHTS = {
    "WRONG PARKING": 3,
    "NO PARKING": 3,
    "PARKING IN A MAIN ROAD": 5,
    "PARKING NEAR ROAD CROSSING": 5,
    "PARKING NEAR BUSTOP/SCHOOL/HOSPITAL ETC": 4,
    "DOUBLE PARKING": 5,
    "PARKING OPPOSITE TO ANOTHER PARKED VEHICLE": 4,
    "PARKING ON FOOTPATH": 2,
    "DEFECTIVE NUMBER PLATE": 1,
    "REFUSE TO GO FOR HIRE": 1,
}
DEFAULT_SEVERITY = 1

# Incident cause keywords, matched as substrings of the lower-cased cause,
# with the suffix used in output column names.
CAUSE_KEYWORDS = (
    ("vehicle_breakdown", "vehicle breakdown"),
    ("potholes", "potholes"),
    ("construction", "construction"),
    ("water_logging", "water logging"),
    ("accident", "accident"),
)

# Model families and feature-set variants of the training job, in the
# order training runs (and resumes).
VARIANTS = ("base", "enhanced")
MODEL_FAMILIES = ("boost_a", "boost_b", "boost_c", "random_forest", "extra_trees", "neural_net", "stacked")
TUNED_FAMILIES = ("boost_a", "boost_b", "boost_c", "random_forest", "extra_trees")
TASKS = ("regression", "classification")


@dataclass(frozen=True)
class Settings:
    """Parameters of the analysis; override any field with ``dataclasses.replace``."""

    lat_min: float = 12.7
    lat_max: float = 13.4
    lon_min: float = 77.3
    lon_max: float = 77.9
    grid_decimals: int = 3
    local_offset_minutes: int = 330  # local time = UTC + 5:30
    bins_per_day: int = 6
    hours_per_bin: int = 4
    min_cell_tickets: int = 5
    split_date: _dt.date = _dt.date(2024, 3, 1)
    hotspot_percentile: float = 75.0
    seed: int = 42
    earth_radius_km: float = 6367.0
    no_junction_distance: float = 999.0
    forecast_days: int = 30
    forecast_z: float = 1.2816  # two-sided 80% band
    heat_sample_size: int = 15000
    patrol_top_k: int = 5
    lag_days: tuple = (1, 2, 7, 14)
    rolling_days: tuple = (3, 7)
    severity_weights: dict = field(default_factory=lambda: dict(SEVERITY_WEIGHTS))


DEFAULT = Settings()
