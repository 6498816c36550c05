"""Grid-cell keys, the city box and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.config import Settings


def rounded_coordinate(c: Column, decimals: int = 3) -> Column:
    """Round half to even at ``decimals`` places, as a double."""
    scale = float(10**decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def grid_cell(lat: Column, lon: Column, decimals: int = 3) -> Column:
    """Cell key ``'<lat>_<lon>'`` of the rounded coordinates in shortest double text."""
    return F.concat(
        rounded_coordinate(lat, decimals).cast("string"),
        F.lit("_"),
        rounded_coordinate(lon, decimals).cast("string"),
    )


def in_box(lat: Column, lon: Column, s: Settings) -> Column:
    """True when the point lies in the inclusive city box (null coordinates give false)."""
    return F.coalesce(
        lat.between(F.lit(s.lat_min), F.lit(s.lat_max)) & lon.between(F.lit(s.lon_min), F.lit(s.lon_max)),
        F.lit(False),
    )


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = 6367.0) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))
