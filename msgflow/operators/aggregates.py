"""Keyed aggregations: last arrival per key, counts per time window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.functions.days import MS_PER_DAY, MS_PER_MINUTE, floor_ms

# Arrival order of log records: record time, then partition, then offset.
ARRIVAL_ORDER = ("ts", "partition", "offset")


def latest_per_key(df: DataFrame, keys: list[str], values: list[str],
                   order: tuple = ARRIVAL_ORDER) -> DataFrame:
    """Per key, the values of the row that comes last in ``order``.

    This is last arrival, not the greatest value.  ``max_by`` combines
    map-side, so a key holding many rows never gathers them in one task,
    and verbatim copies of a record cannot change the answer.
    """
    last = F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(last.alias("_last")).select(*keys, "_last.*")


def count_per_window(df: DataFrame, keys: list[str], ts: str, size_ms: int) -> DataFrame:
    """Rows per key and epoch-aligned window: start, end (epoch ms, end excluded), count."""
    start = floor_ms(F.unix_millis(F.col(ts)), size_ms)
    return (df.groupBy(start.alias("start"), *keys).count()
            .select("start", (F.col("start") + F.lit(size_ms)).alias("end"), *keys, "count"))


def count_daily(df: DataFrame, keys: list[str], ts: str = "ts") -> DataFrame:
    """Rows per key and UTC calendar day."""
    return count_per_window(df, keys, ts, MS_PER_DAY)


def count_per_minute(df: DataFrame, keys: list[str], ts: str = "ts") -> DataFrame:
    """Rows per key and epoch-aligned minute."""
    return count_per_window(df, keys, ts, MS_PER_MINUTE)
