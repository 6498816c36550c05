"""Scans of the raw exports with declared schemas and missing-value tokens applied."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kerbside.functions.text import null_if_token
from kerbside.session import size_tasks
from kerbside.sources import schemas

# Columns whose text is kept verbatim: fixed-format keys that are never null.
_VERBATIM = {"updated_datetime", "run_key", "variant", "model"}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def with_null_tokens(df: DataFrame) -> DataFrame:
    """Replace missing-value tokens by null in every free-text column."""
    cols = [
        null_if_token(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) and f.name not in _VERBATIM
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def read_raw(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one raw table with its declared schema; ``columns`` prunes the scan."""
    schema = schemas.BY_NAME[name]
    size_tasks(spark, table_path(base_dir, name))
    df = spark.read.schema(schema).parquet(table_path(base_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_violations(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Raw ticket export rows with null tokens applied (``remarks`` is not read unless asked)."""
    if columns is None:
        columns = [f.name for f in schemas.VIOLATIONS.fields if f.name != "remarks"]
    return with_null_tokens(read_raw(spark, base_dir, "violations", columns))


def read_incidents(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Raw incident rows with null tokens applied (``description`` is not read unless asked)."""
    if columns is None:
        columns = [f.name for f in schemas.INCIDENTS.fields if f.name != "description"]
    return with_null_tokens(read_raw(spark, base_dir, "incidents", columns))


def read_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "predictions")


def read_run_checkpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "run_checkpoints")


def read_tuning_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "tuning_results")
