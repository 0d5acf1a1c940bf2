"""Record selections shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.operators.filters import DELIVERED, filter_status
from msgflow.sources.tables import distinct_records

# Chunk sizes for running aggregates (see operators.running): time chunks
# for per-pair or per-day running values, offset chunks for per-partition
# scans in log order.
TIME_CHUNK_MS = 3_600_000
OFFSET_CHUNK = 100_000


def delivered(callbacks: DataFrame, cols=("key", "ts", "partition", "offset", "from", "to"), where=None) -> DataFrame:
    """Delivered receipts, one per log record, with only the needed columns.

    Filters (the status and ``where``) run before the de-duplication so the
    scan receives them; copies are verbatim, so the order does not matter.
    """
    d = filter_status(callbacks, DELIVERED)
    if where is not None:
        d = d.where(where)
    return distinct_records(d.select(*cols))


def records(df: DataFrame, *cols: str, where=None) -> DataFrame:
    """One row per log record, filtered by ``where`` first, projected to ``cols``."""
    if where is not None:
        df = df.where(where)
    return distinct_records(df.select(*cols) if cols else df)


def time_chunk(ts: str = "ts", size_ms: int = TIME_CHUNK_MS):
    return F.floor(F.unix_millis(F.col(ts)) / F.lit(size_ms))
