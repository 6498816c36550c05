"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.config import NULL_TOKENS


def null_if_token(c: Column, tokens=NULL_TOKENS) -> Column:
    """The value, or null when it is exactly one of the export's missing-value tokens."""
    return F.when(c.isin(*tokens), F.lit(None)).otherwise(c)
