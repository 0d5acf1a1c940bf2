"""Record filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELIVERED = "delivered"
SUBMITTED = "submitted"


def filter_status(df: DataFrame, status: str) -> DataFrame:
    """Keep records whose ``type`` equals ``status`` exactly.

    Case-sensitive and untrimmed: with 'delivered', 'Delivered' and
    ' delivered' fail; a null type never passes.  A plain column predicate,
    so Parquet scans receive it as a pushed filter.
    """
    return df.where(F.col("type") == F.lit(status))
