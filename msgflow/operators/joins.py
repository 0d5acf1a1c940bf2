"""Time-bounded equi-joins.

Two records match when their keys are equal (neither null) and their times
lie within ``width`` of each other, both bounds inclusive.  Spark has no
native interval join, so the time range is turned into an equi-join key:
time is cut into buckets of ``bucket_factor * width``; the left side keeps
its own bucket and each right row is sent to the one or two buckets its
range [t - width, t + width] touches.  With the default factor of 4 a right
row is copied 1.5 times on average.  A key that holds a large share of the
rows (a load generator's literal key, say) is thus split into many
(key, bucket) groups instead of landing in one task and forming all pairs,
and each matching pair is produced exactly once because the left row lives
in exactly one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIVE_HOURS_MS = 5 * 3600 * 1000


def interval_join(left: DataFrame, right: DataFrame, *, left_key: str, right_key: str,
                  left_ms: str, right_ms: str, width_ms: int = FIVE_HOURS_MS,
                  bucket_factor: int = 4, how: str = "inner") -> DataFrame:
    """Join rows with equal keys and |left_ms - right_ms| <= width_ms.

    ``left_ms`` and ``right_ms`` are epoch-millisecond columns.  The output
    has every column of both sides plus nothing else; column names must not
    clash.  ``how`` may be 'inner', 'left', 'left_semi' or 'left_anti'; the
    outer and anti forms are exact too, because each left row lives in one
    bucket together with every right row it can match.
    """
    size = width_ms * bucket_factor
    lb = F.floor(F.col(left_ms) / F.lit(size))
    # Null keys never match; outer and anti joins must still return those rows.
    l = left if how in ("left", "left_anti") else left.where(F.col(left_key).isNotNull())
    l = l.withColumn("_jb", lb.cast("long"))
    lo = F.floor((F.col(right_ms) - F.lit(width_ms)) / F.lit(size)).cast("long")
    hi = F.floor((F.col(right_ms) + F.lit(width_ms)) / F.lit(size)).cast("long")
    r = (right.where(F.col(right_key).isNotNull())
         .withColumn("_rb", F.explode(F.array_distinct(F.array(lo, hi)))))
    cond = (
        (F.col(left_key) == F.col(right_key))
        & (F.col("_jb") == F.col("_rb"))
        & F.col(left_ms).between(F.col(right_ms) - F.lit(width_ms), F.col(right_ms) + F.lit(width_ms))
    )
    out = l.join(r, cond, how)
    return out.drop("_jb", "_rb")


# Largest row count a side may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 100_000


def within_rows(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows; reads no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it provably holds at most ``max_rows`` rows.

    A reference table such as the country list is tiny, but it is still
    data: if it ever grows past the bound the join stays an ordinary
    shuffled join (with adaptive skew handling) instead of shipping an
    unbounded table to every executor.
    """
    return F.broadcast(df) if within_rows(df, max_rows) else df
