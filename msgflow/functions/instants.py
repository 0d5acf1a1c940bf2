"""Instants: ISO-8601 text, epoch milliseconds, parsing both JSON encodings.

All text is UTC; the jobs run with a UTC session clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(ts) -> Column:
    """Whole milliseconds since the epoch, rounded down."""
    return F.unix_millis(_c(ts))


def from_epoch_millis(ms) -> Column:
    return F.timestamp_millis(_c(ms))


def shift_instant(ts, ms: int) -> Column:
    """The instant ``ms`` milliseconds after ``ts`` (earlier when negative)."""
    return _c(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(ms / 1000.0).cast("decimal(18,6)"))


def format_instant(ts) -> Column:
    """ISO-8601 UTC text with the shortest exact fraction: 0, 3 or 6 digits.

    '2024-03-01T10:00:00Z', '2024-03-01T10:00:00.120Z',
    '2024-03-01T10:00:00.000500Z'.
    """
    t = _c(ts)
    micros = F.pmod(F.unix_micros(t), F.lit(1_000_000))
    base = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    return (
        F.when(t.isNull(), F.lit(None))
        .when(micros == 0, F.concat(base, F.lit("Z")))
        .when(micros % 1000 == 0,
              F.concat(base, F.lit("."), F.lpad((micros / 1000).cast("int").cast("string"), 3, "0"), F.lit("Z")))
        .otherwise(F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0"), F.lit("Z")))
    )


def format_millis(ms) -> Column:
    """ISO-8601 UTC text of an epoch-millisecond value: '.SSS' only when non-zero."""
    return format_instant(F.timestamp_millis(_c(ms)))


# ISO-8601 UTC text accepted in JSON records: date, 'T', time, optional
# fraction of 1 to 9 digits, 'Z'.
ISO_UTC_PATTERN = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?Z\z"


def parse_iso_instant(text) -> Column:
    """Parse ISO-8601 UTC text, truncating the fraction to microseconds.

    Returns null for text in any other form or for an invalid date or time.
    The pattern is matched once; since it fixes where the date, clock and
    fraction digits sit, they are then cut out by position rather than by
    matching again.
    """
    t = _c(text)
    ok = t.rlike(ISO_UTC_PATTERN)
    # 'yyyy-MM-ddTHH:mm:ss' is 19 characters; fraction digits, if any,
    # follow the '.' at 20 and end before the closing 'Z'.
    whole = F.try_to_timestamp(F.substring(t, 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    digits = t.substr(F.lit(21), F.length(t) - F.lit(21))
    frac = F.rpad(F.substring(digits, 1, 6), 6, "0")
    micros = F.unix_micros(whole) + frac.try_cast("long")
    return F.when(ok & whole.isNotNull(), F.timestamp_micros(micros))

