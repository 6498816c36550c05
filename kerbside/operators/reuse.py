"""Sharing one computed table between the branches of a job."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from kerbside.session import scratch_path


def shared(df: DataFrame) -> DataFrame:
    """Keep ``df`` once computed (memory, spilling to disk) for the several branches that read it.

    A job such as the feature grid aggregates the same deduplicated tickets
    many times (counts, cells, junctions, dates, priors); without this each
    branch would rescan and re-deduplicate the raw export.  Lost blocks are
    recomputed from lineage, so executor loss only costs time.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Later steps plan over the written table alone, so their plans stay small, and a
    lost executor costs no recomputation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
