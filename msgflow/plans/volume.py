"""Delivered volume per sender, recipient and day, and its lookups.

The source counts delivered receipts per (from, to) and calendar day, keeps
today's running count queryable, and emits each day's final count once the
day has closed, dropping records that arrive after the day's end plus a
100 ms grace.  These jobs give the batch forms: all days, final days, the
records dropped as late, the update stream of running counts, zoned days,
and the lookups answered from the running counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.functions.days import MS_PER_DAY, utc_day_start_ms, zoned_day
from msgflow.functions.instants import format_millis
from msgflow.functions.keys import compose_key
from msgflow.operators.aggregates import count_daily
from msgflow.operators.filters import DELIVERED, filter_status
from msgflow.operators.running import running_aggregate
from msgflow.plans.common import OFFSET_CHUNK, delivered, records, time_chunk

DEFAULT_GRACE_MS = 100
# Retention of daily windows for lookups: window size plus grace.
DEFAULT_RETENTION_MS = MS_PER_DAY + DEFAULT_GRACE_MS


def daily_volume(callbacks: DataFrame) -> DataFrame:
    """Delivered receipts per (from, to, UTC day), open and closed days alike.

    One shuffle keyed on the record id removes replayed copies; the count is
    then combined map-side, so a hot pair only sends partial counts.
    """
    return count_daily(delivered(callbacks, ("ts", "partition", "offset", "from", "to")), ["from", "to"])


def with_stream_time(callbacks: DataFrame, grace_ms: int = DEFAULT_GRACE_MS) -> DataFrame:
    """Delivered records with the source's lateness verdict.

    Within each log partition, in offset order, the stream time of a record
    is the greatest ts seen so far, itself included.  A record is late when
    its UTC day's end plus ``grace_ms`` is at or below that stream time.
    The running maximum is computed per offset chunk (operators.running),
    so no task sorts a whole log partition.
    """
    d = delivered(callbacks, ("ts", "partition", "offset", "from", "to"))
    d = running_aggregate(d, ["partition"], ["offset"], F.col("ts"),
                          F.floor(F.col("offset") / F.lit(OFFSET_CHUNK)), how="max", out="stream_time")
    end = utc_day_start_ms("ts") + F.lit(MS_PER_DAY)
    return (d.withColumn("window_end", end)
            .withColumn("late", F.col("window_end") + F.lit(grace_ms) <= F.unix_millis("stream_time")))


def drop_late(callbacks: DataFrame, grace_ms: int = DEFAULT_GRACE_MS) -> DataFrame:
    """Delivered records the final daily count drops as late."""
    return (with_stream_time(callbacks, grace_ms).where("late")
            .select("partition", "offset", "from", "to", "ts", "window_end", "stream_time"))


def late_rows_by_day(callbacks: DataFrame, grace_ms: int = DEFAULT_GRACE_MS) -> DataFrame:
    """Per UTC day: delivered records, those dropped as late, and the share dropped."""
    d = with_stream_time(callbacks, grace_ms)
    return (d.groupBy(F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("delivered"), F.count_if("late").alias("dropped"))
            .withColumn("dropped_share", F.col("dropped") / F.col("delivered")))


def daily_volume_final(callbacks: DataFrame, grace_ms: int = DEFAULT_GRACE_MS) -> DataFrame:
    """Final daily counts as the source emits them to its mt-country output.

    Late records are dropped, and a day is emitted only once closed: its end
    plus grace is at or below the greatest delivered ts.  That maximum is a
    scalar subquery, evaluated once and used as a literal.
    """
    d = with_stream_time(callbacks, grace_ms)
    # A maximum needs no de-duplication.
    stream_end = filter_status(callbacks, DELIVERED).select(F.max(F.unix_millis("ts"))).scalar()
    kept = count_daily(d.where(~F.col("late")), ["from", "to"])
    return (kept.where(F.col("end") + F.lit(grace_ms) <= stream_end)
            .select(compose_key("from", "to").alias("key"), "start", "end", "from", "to", "count"))


def daily_volume_zoned(callbacks: DataFrame, zone: str = "UTC", start_hour: int = 0) -> DataFrame:
    """Delivered receipts per (from, to) and local business day in ``zone``."""
    d = delivered(callbacks, ("ts", "partition", "offset", "from", "to"))
    w = zoned_day("ts", zone, start_hour)
    return (d.groupBy(w.alias("w"), "from", "to").count()
            .select(F.col("w.day").alias("day"), F.unix_millis("w.start").alias("start"),
                    F.unix_millis("w.end").alias("end"), "from", "to", "count"))


def daily_volume_changelog(callbacks: DataFrame) -> DataFrame:
    """After each delivered receipt, its pair's running count for that UTC day.

    Records are ordered by (ts, partition, offset); the running count is
    computed per hour chunk of each (pair, day) group, so a hot pair is
    spread over many tasks.
    """
    d = delivered(callbacks, ("ts", "partition", "offset", "from", "to"))
    d = d.withColumn("start", utc_day_start_ms("ts"))
    out = running_aggregate(d, ["from", "to", "start"], ["ts", "partition", "offset"],
                            F.lit(1), time_chunk(), how="sum", out="count")
    return out.select("partition", "offset", compose_key("from", "to").alias("key"),
                      "from", "to", "start", "count")


def enrich_with_volume(callbacks: DataFrame) -> DataFrame:
    """For every callback, its pair's delivered count so far that UTC day.

    This is the per-callback volume lookup answered in bulk: records of any
    type are ordered by (ts, partition, offset); a record's volume counts the
    delivered records of the same pair and day up to and including it, and
    is null instead of 0.
    """
    c = records(callbacks, "ts", "partition", "offset", "from", "to", "type")
    c = c.withColumn("_day", utc_day_start_ms("ts"))
    out = running_aggregate(c, ["from", "to", "_day"], ["ts", "partition", "offset"],
                            F.when(F.col("type") == "delivered", F.lit(1)).otherwise(F.lit(0)),
                            time_chunk(), how="sum", out="_n")
    return out.select("partition", "offset", "from", "to", "type", "ts",
                      F.when(F.col("_n") > 0, F.col("_n")).alias("volume"))


def volume_check(requests: DataFrame, callbacks: DataFrame) -> DataFrame:
    """Answer volume-check lookups in bulk.

    A request's volume counts the delivered records of its exact pair with ts
    from the UTC midnight of as_of up to as_of itself; null when there are
    none or when the pair has a null part.  Requests and deliveries form one
    time-ordered stream per (pair, day), requests sorted after deliveries of
    the same instant, and a chunked running count gives each request its
    value, with no pairwise join between requests and deliveries.
    """
    req = requests.where(F.col("kind") == "volume-check").select("request_id", "from", "to", "as_of")
    askable = req.where(F.col("from").isNotNull() & F.col("to").isNotNull())
    # Only the deliveries of requested pairs and days take part.
    asked = askable.select("from", "to", utc_day_start_ms("as_of").alias("_day")).distinct()
    wanted = callbacks.withColumn("_day", utc_day_start_ms("ts")).join(asked, ["from", "to", "_day"], "left_semi")
    d = delivered(wanted, ("ts", "partition", "offset", "from", "to"))
    events = (
        d.select("from", "to", "ts", F.lit(0).alias("_kind"), F.lit(None).cast("string").alias("request_id"),
                 F.lit(1).alias("_w"))
        .unionByName(askable.select("from", "to", F.col("as_of").alias("ts"), F.lit(1).alias("_kind"),
                                    "request_id", F.lit(0).alias("_w")))
        .withColumn("_day", utc_day_start_ms("ts"))
    )
    counted = running_aggregate(events, ["from", "to", "_day"], ["ts", "_kind", "request_id"],
                                F.col("_w"), time_chunk(), how="sum", out="_n")
    answers = counted.where(F.col("_kind") == 1).select(
        "request_id", F.when(F.col("_n") > 0, F.col("_n")).alias("volume"))
    return req.join(answers, "request_id", "left").select("request_id", "from", "to", "as_of", "volume")


def retained_volumes(callbacks: DataFrame, as_of=None, retention_ms: int = DEFAULT_RETENTION_MS) -> DataFrame:
    """Daily windows a lookup can still see at ``as_of``: counts so far, within retention.

    ``as_of`` defaults to the greatest delivered ts (a scalar subquery).
    """
    d = delivered(callbacks, ("ts", "partition", "offset", "from", "to"))
    if as_of is None:
        as_of_col = filter_status(callbacks, DELIVERED).select(F.max("ts")).scalar()
    else:
        as_of_col = F.lit(as_of).cast("timestamp")
    counts = count_daily(d.where(F.col("ts") <= as_of_col), ["from", "to"])
    return counts.where(F.col("start") > F.unix_millis(as_of_col) - F.lit(retention_ms))


def list_volumes(callbacks: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Daily volumes as text lines with ISO window bounds, optionally lo <= start < hi.

    The bounds on the day start are turned into bounds on ts, which the
    Parquet scan receives as pushed filters.
    """
    cb = callbacks
    if lo is not None:
        first_ms = -(-lo // MS_PER_DAY) * MS_PER_DAY
        cb = cb.where(F.col("ts") >= F.timestamp_millis(F.lit(first_ms)))
    if hi is not None:
        stop_ms = -(-hi // MS_PER_DAY) * MS_PER_DAY
        cb = cb.where(F.col("ts") < F.timestamp_millis(F.lit(stop_ms)))
    v = daily_volume(cb)
    n = F.col("count").cast("string")
    line = F.concat(F.lit("key="), compose_key("from", "to"), F.lit(" - "), n,
                    F.lit(" window ["), format_millis("start"), F.lit(" - "), format_millis("end"),
                    F.lit("] count = "), n)
    return v.select("from", "to", "start", line.alias("line"))
