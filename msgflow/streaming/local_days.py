"""Final delivery totals per sender and destination country, by the country's own business day.

Business days last 23 to 25 hours and start at another instant in every zone.  Each is counted once,
when the records read have passed its own end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from msgflow.functions.days import MS_PER_DAY
from msgflow.plans.correlation import sender_country_local_daily
from msgflow.streaming.closed_windows import closed_windows, start_closed_windows
from msgflow.streaming.common import StreamInput
from msgflow.streaming.correlation import DEFAULT_JOIN_GRACE_MS, WIDTH_MS

LOCAL_DAYS = "local_day_totals"
DEFAULT_DAY_GRACE_MS = 24 * 3_600_000


def start_local_days(spark: SparkSession, callbacks: StreamInput, messages: StreamInput, countries: DataFrame, out_dir: str,
                     trigger: dict | None = None, join_grace_ms: int = DEFAULT_JOIN_GRACE_MS,
                     day_grace_ms: int = DEFAULT_DAY_GRACE_MS, width_ms: int = WIDTH_MS):
    """Append each business day's count per sender and country once, after ``day_grace_ms`` past its end.

    A day also waits for the join grace and two join widths: by then no receipt that is still
    accepted can find a partner in it.
    """
    return start_closed_windows(
        spark, callbacks, messages, out_dir, LOCAL_DAYS, lambda c, m: sender_country_local_daily(c, m, countries, width_ms),
        "unix_millis(window_end)", longest_ms=2 * MS_PER_DAY, wait_ms=max(day_grace_ms, join_grace_ms + 2 * width_ms),
        width_ms=width_ms, trigger=trigger)


def local_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """The business days appended so far."""
    return closed_windows(spark, out_dir, LOCAL_DAYS)
