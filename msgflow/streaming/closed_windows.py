"""Final delivery counts of windows that have ended, from callbacks and messages read as streams.

A window can only be counted once all records that may still join are in.  Until then the records
lie in files by week, not in the memory of a running join, so a first run over a long history
needs no more room than a later one.  Each micro-batch joins the records around the windows that have
ended since the batch before, and appends their counts.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.functions.days import MS_PER_DAY
from msgflow.operators.filters import DELIVERED, SUBMITTED
from msgflow.sources.sinks import read_batch, read_batches, write_batch
from msgflow.streaming.common import StreamInput, start_batch_table

MESSAGE = "message"
MS_PER_WEEK = 7 * MS_PER_DAY
RECORD_SCHEMA = "key string, ts timestamp, partition int, offset long, externalId string, from string, country string, type string, week long"
TIME_SCHEMA = "type string, newest long, closed long"
#: Before any window.
NEVER = -(1 << 60)


def _records(callbacks: DataFrame, messages: DataFrame) -> DataFrame:
    """What the joins need of submitted and delivered receipts and of messages, told apart by ``type``."""
    record, none = ("key", "ts", "partition", "offset"), F.lit(None).cast("string")
    receipts = callbacks.where(F.col("type").isin(SUBMITTED, DELIVERED)).select(
        *record, "externalId", none.alias("from"), none.alias("country"), "type")
    sent = messages.select(*record, none.alias("externalId"), "from", "country", F.lit(MESSAGE).alias("type"))
    return receipts.unionByName(sent).withColumn("week", F.floor(F.unix_millis("ts") / F.lit(MS_PER_WEEK)))


def start_closed_windows(spark: SparkSession, callbacks: StreamInput, messages: StreamInput, out_dir: str, name: str,
                         count: Callable[[DataFrame, DataFrame], DataFrame], end_ms: str, longest_ms: int, wait_ms: int,
                         width_ms: int, trigger: dict | None = None):
    """Append the rows of ``count(callbacks, messages)`` once, when all inputs are ``wait_ms`` past their window's end.

    ``end_ms`` is an expression for that end, in epoch milliseconds; no window is longer than ``longest_ms``.
    A record that comes after its window was appended is left out.
    """
    kept, times = (os.path.join(out_dir, "_kept", name, part) for part in ("records", "times"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, kept, batch_id, ("week",))
        known = read_batch(spark, times, batch_id - 1)
        # One row per type of record.
        known = known.collect() if known else []
        newest = {row.type: row.newest for row in known}
        for row in batch.groupBy("type").agg(F.max(F.unix_millis("ts")).alias("newest")).collect():
            newest[row.type] = max(row.newest, newest.get(row.type, row.newest))
        before = max((row.closed for row in known), default=NEVER)
        closed = max(before, min(newest.values()) - wait_ms) if len(newest) == 3 else before

        # A receipt has its submission within one width and the message within two.
        first, last = before - longest_ms - 2 * width_ms, closed + 2 * width_ms
        near = F.col("week").between(first // MS_PER_WEEK, last // MS_PER_WEEK) & F.unix_millis("ts").between(first, last)
        rows = read_batches(spark, kept, RECORD_SCHEMA).where(near).drop("week", "batch_id")
        # The joins carry these two along; no count needs them.
        sent = rows.where(F.col("type") == MESSAGE).withColumns({"id": F.lit(None), "to": F.lit(None)})
        counts = count(rows.where(F.col("type") != MESSAGE), sent)
        write_batch(counts.where((F.expr(end_ms) > before) & (F.expr(end_ms) <= closed)), os.path.join(out_dir, name), batch_id)
        write_batch(spark.createDataFrame([(*item, closed) for item in newest.items()], TIME_SCHEMA), times, batch_id)

    records = _records(callbacks.read(spark, "callbacks"), messages.read(spark, "messages"))
    return [start_batch_table(records, out_dir, name, publish, trigger, output_mode="append")]


def closed_windows(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The rows appended so far."""
    return read_batches(spark, os.path.join(out_dir, name)).drop("batch_id")
