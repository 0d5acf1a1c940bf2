"""Calendar-day and minute windows on instants.

UTC days and epoch-aligned minutes are plain integer arithmetic on epoch
milliseconds.  Zoned business days follow the wall clock of a time zone:
day d starts when the clock reads h:00 on date d; when a clock change skips
that time the day starts at the first instant after the gap, and when the
time occurs twice it starts at the earlier one.  Windows therefore tile time
and last 23, 24 or 25 hours.  ``make_timestamp`` with a zone resolves gaps
and overlaps exactly that way, so the bounds come from it directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_MINUTE = 60_000


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_ms(ms, size_ms: int) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding ``ms``."""
    m = _c(ms)
    return m - F.pmod(m, F.lit(size_ms))


def utc_day_start_ms(ts) -> Column:
    """Epoch ms of the UTC midnight at or before ``ts``."""
    return floor_ms(F.unix_millis(_c(ts)), MS_PER_DAY)


def _lit_or_col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def local_day_start(day, zone, start_hour) -> Column:
    """Instant at which local business day ``day`` begins in ``zone``."""
    d = _c(day)
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d),
                            _lit_or_col(start_hour), F.lit(0), F.lit(0).cast("decimal(8,6)"),
                            _lit_or_col(zone))


def zoned_day(ts, zone="UTC", start_hour=0) -> Column:
    """Struct(day, start, end) of the local business day holding ``ts``.

    ``zone`` and ``start_hour`` may be literals or columns (a zone per row,
    for example the destination country's).  ``day`` is the local date whose
    window holds the instant; ``start`` and ``end`` are instants, end excluded.
    """
    z = _lit_or_col(zone)
    h = _lit_or_col(start_hour)
    wall = F.from_utc_timestamp(_c(ts), z)
    day = F.to_date(wall - F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0), h))
    return F.struct(
        day.alias("day"),
        local_day_start(day, z, h).alias("start"),
        local_day_start(F.date_add(day, 1), z, h).alias("end"),
    )
