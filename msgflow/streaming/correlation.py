"""Streaming correlation: both interval joins on streams, then running minute counts.

Stream-stream joins keep each side's rows in state until the other side's
watermark passes them by more than the join width; the time-range condition
on the watermarked columns is what lets Spark evict that state.  Part of the
join key is a stretch of time, so the state of a key that holds much of the
traffic is spread over many partitions.

Final counts are appended once the records read have passed a minute's end (see
``closed_windows``).  Running counts take two queries: the joined
delivery rows are appended to an intermediate table, and a second query
counts them in update mode, which Spark refuses right after a stream-stream join.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.functions.days import MS_PER_MINUTE
from msgflow.functions.keys import compose_key
from msgflow.operators.filters import DELIVERED, SUBMITTED, filter_status
from msgflow.plans.correlation import count_minutes, joined_deliveries
from msgflow.schemas import CALLBACK_FIELDS, MESSAGE_FIELDS
from msgflow.sources.sinks import read_newest, write_batch
from msgflow.streaming.closed_windows import closed_windows, start_closed_windows
from msgflow.streaming.common import StreamInput, interval, metered, records_within, start_batch_table, start_file_sink

SUBMITTED_OUT = "submitted"
JOINED_OUT = "delivered_joined"
MINUTES_OUT = "agg-recipient-country"
FINAL_MINUTES_OUT = f"final/{MINUTES_OUT}"
# What the second join needs of a correlated submission.
SUBMITTED_NEEDS, MESSAGE_NEEDS = ("externalId",), ("from", "country")
WIDTH_MS = 5 * 3_600_000
DEFAULT_JOIN_GRACE_MS = 14 * 3_600_000
DEFAULT_MINUTE_GRACE_MS = 23 * 3_600_000 + 59 * 60_000


def _join_within(left: DataFrame, right: DataFrame, key: tuple[str, str], ts: tuple[str, str], width_ms: int) -> DataFrame:
    """Pairs of rows with equal keys and times at most ``width_ms`` apart.

    Time is cut into stretches of four widths.  A left row belongs to its own, a right row to each
    that it can have partners in, so a pair meets once.
    """
    width = F.expr(f"INTERVAL '{width_ms // 1000}.{width_ms % 1000:03d}' SECOND")
    stretch = lambda time: F.floor(F.unix_millis(time) / F.lit(4 * max(width_ms, 1)))
    (a, b), at = ts, F.col(ts[1])
    left = left.withColumn("_left", stretch(F.col(a)))
    right = right.withColumn("_right", F.explode(F.array_distinct(F.array(stretch(at - width), stretch(at + width)))))
    near = (F.col(a) >= at - width) & (F.col(a) <= at + width)
    return left.join(right, (F.col(key[0]) == F.col(key[1])) & (F.col("_left") == F.col("_right")) & near).drop("_left", "_right")


def correlated_stream(spark: SparkSession, callbacks, messages: StreamInput,
                      grace_ms: int = DEFAULT_JOIN_GRACE_MS, width_ms: int = WIDTH_MS,
                      callback_fields=CALLBACK_FIELDS, message_fields=MESSAGE_FIELDS) -> DataFrame:
    """Submission receipts joined to messages at most ``width_ms`` apart, as a stream.

    ``callbacks`` is a ``StreamInput`` or an already opened callbacks stream.  The fields are those of
    the ``submitted`` and ``message`` structs, ``externalId`` among them; the join's state holds them all.
    """
    cb = callbacks.read(spark, "callbacks") if isinstance(callbacks, StreamInput) else callbacks
    c = records_within(filter_status(cb, SUBMITTED), grace_ms).select(
        F.col("key").alias("c_key"), F.col("ts").alias("c_ts"), F.col("partition").alias("c_partition"),
        F.col("offset").alias("c_offset"), F.struct(*[F.col(f) for f in callback_fields]).alias("submitted"))
    m = records_within(messages.read(spark, "messages"), grace_ms).select(
        F.col("key").alias("m_key"), F.col("ts").alias("m_ts"), F.col("partition").alias("m_partition"),
        F.col("offset").alias("m_offset"), F.struct(*[F.col(f) for f in message_fields]).alias("message"))
    j = _join_within(c, m, ("c_key", "m_key"), ("c_ts", "m_ts"), width_ms)
    out = j.select(F.col("submitted.externalId").alias("key"), F.col("c_ts").alias("ts"), "submitted", "message",
                   "c_partition", "c_offset", "m_partition", "m_offset")
    return metered(out, "submitted-join")


def start_correlate_submissions(spark: SparkSession, callbacks: StreamInput, messages: StreamInput, out_dir: str,
                                trigger: dict | None = None, grace_ms: int = DEFAULT_JOIN_GRACE_MS,
                                width_ms: int = WIDTH_MS, callback_fields=CALLBACK_FIELDS, message_fields=MESSAGE_FIELDS):
    """Append correlated submissions to the submitted output."""
    joined = correlated_stream(spark, callbacks, messages, grace_ms, width_ms, callback_fields, message_fields)
    return [start_file_sink(joined, out_dir, SUBMITTED_OUT, trigger, closing=False)]


def correlated(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, SUBMITTED_OUT))


def delivered_stream(spark: SparkSession, callbacks: StreamInput, messages: StreamInput,
                     grace_ms: int = DEFAULT_JOIN_GRACE_MS, width_ms: int = WIDTH_MS,
                     submissions_dir: str | None = None) -> DataFrame:
    """Delivered receipts joined to their correlated submissions, as a stream.

    The callbacks stream is opened once and feeds both the submission and
    the delivery side.  With ``submissions_dir``, the submissions are those that
    ``start_correlate_submissions`` has appended there, and the first join is not run again.
    """
    cb = callbacks.read(spark, "callbacks")
    if submissions_dir:
        path = os.path.join(submissions_dir, SUBMITTED_OUT)
        # A submission is appended when its message is there, up to a width later.
        s = spark.readStream.schema(spark.read.parquet(path).schema).parquet(path).withWatermark("ts", interval(grace_ms + width_ms))
    else:
        s = correlated_stream(spark, cb, messages, grace_ms, width_ms, SUBMITTED_NEEDS, MESSAGE_NEEDS)
    s = s.select(
        F.col("key").alias("s_key"), F.col("ts").alias("s_ts"), "c_partition", "c_offset", "m_partition",
        "m_offset", F.col("message.from").alias("from"), F.col("message.country").alias("country"))
    d = records_within(filter_status(cb, DELIVERED), grace_ms).select(
        F.col("key").alias("d_key"), F.col("ts").alias("d_ts"), F.col("partition").alias("d_partition"),
        F.col("offset").alias("d_offset"))
    j = _join_within(d, s, ("d_key", "s_key"), ("d_ts", "s_ts"), width_ms)
    return metered(j.select("d_ts", "s_ts", "d_partition", "d_offset", "c_partition", "c_offset", "m_partition",
                            "m_offset", "from", "country"), "delivered-join")


def start_final_minutes(spark: SparkSession, callbacks: StreamInput, messages: StreamInput, out_dir: str,
                        trigger: dict | None = None, join_grace_ms: int = DEFAULT_JOIN_GRACE_MS, width_ms: int = WIDTH_MS):
    """Append each minute's count per sender and country once, after it has closed.

    A minute closes when the records read are ``join_grace_ms`` and two join widths past its end: by
    then no receipt that is still accepted can find a partner in it.
    """
    return start_closed_windows(
        spark, callbacks, messages, out_dir, FINAL_MINUTES_OUT, lambda c, m: count_minutes(joined_deliveries(c, m, width_ms)),
        "`end`", longest_ms=MS_PER_MINUTE, wait_ms=join_grace_ms + 2 * width_ms, width_ms=width_ms, trigger=trigger)


def final_minutes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The minutes appended so far."""
    return closed_windows(spark, out_dir, FINAL_MINUTES_OUT)


def _minute_rows(counts: DataFrame) -> DataFrame:
    return counts.select(compose_key("from", "country").alias("key"), F.unix_millis("window.start").alias("start"),
                         F.unix_millis("window.end").alias("end"), "country", "from", "count")


def start_minute_deliveries(spark: SparkSession, callbacks: StreamInput, messages: StreamInput, out_dir: str,
                            trigger: dict | None = None, join_grace_ms: int = DEFAULT_JOIN_GRACE_MS,
                            width_ms: int = WIDTH_MS, submissions_dir: str | None = None):
    """First stage of the running counts: append the joined deliveries; see ``delivered_stream``."""
    joined = delivered_stream(spark, callbacks, messages, join_grace_ms, width_ms, submissions_dir)
    return [start_file_sink(joined, out_dir, JOINED_OUT, trigger, closing=False)]


def start_minute_counts(spark: SparkSession, out_dir: str, trigger: dict | None = None,
                        grace_ms: int = DEFAULT_MINUTE_GRACE_MS):
    """Second stage: running counts per sender, country and minute over the joined rows."""
    schema = spark.read.parquet(os.path.join(out_dir, JOINED_OUT)).schema
    joined = spark.readStream.schema(schema).parquet(os.path.join(out_dir, JOINED_OUT))
    counts = (joined.withWatermark("d_ts", f"{grace_ms} milliseconds")
              .groupBy(F.window("d_ts", "1 minute"), "from", "country").count())

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(_minute_rows(batch), os.path.join(out_dir, MINUTES_OUT), batch_id)

    return [start_batch_table(counts, out_dir, MINUTES_OUT, publish, trigger)]


def published_minutes(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_newest(spark, os.path.join(out_dir, MINUTES_OUT), ["from", "country", "start"]).select(
        "key", "start", "end", "country", "from", "count")
