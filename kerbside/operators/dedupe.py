"""Keeping the latest version of each key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version``.

    Rows equal in (keys, version) must be copies, so the winner is unique.
    Written as a ``max`` over a struct led by the version, which Spark
    aggregates partially before the shuffle: a key repeated many times
    (even one holding a large share of all rows) is reduced map-side
    instead of landing whole in one task.
    """
    others = [c for c in df.columns if c not in keys and c != version]
    packed = F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("_latest")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [version, *others]])


def drop_copies(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop repeated rows that are known to be identical on ``keys``."""
    return df.dropDuplicates(keys)
