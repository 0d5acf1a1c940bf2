"""Final daily volumes as a stream, with lateness judged record by record.

Spark's watermark is one time for the whole stream and moves between micro-batches, so what it
drops depends on how the stream is cut.  Here every log partition has a time of its own: the
greatest delivered ts up to a record, in offset order.  A micro-batch works out these times for its
records, starting from where the batch before it ended, and leaves them to the next one in a
table with a row per log partition.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.functions.days import MS_PER_DAY, utc_day_start_ms
from msgflow.functions.keys import compose_key
from msgflow.operators.aggregates import count_daily
from msgflow.operators.running import running_aggregate
from msgflow.plans.common import OFFSET_CHUNK, delivered
from msgflow.sources.sinks import read_batch, read_batches, write_batch
from msgflow.streaming.common import StreamInput, start_batch_table

FINAL = "mt-country"
LATE = "late_receipts"
COUNTS = "open_counts"
TIMES = "partition_times"
COUNT_SCHEMA = "end long, from string, to string, count long, start long"
TIME_SCHEMA = "partition int, last_offset long, stream_time timestamp, closed long"
DEFAULT_GRACE_MS = 100
#: Stands for the batch that is written when the log has ended.
END_OF_LOG = -1


def _closed_days(spark: SparkSession, out_dir: str, after: int, upto: int) -> DataFrame:
    """Total counts of the days that start after ``after`` and end by ``upto`` (epoch ms); other days' folders are not read."""
    counts = read_batches(spark, os.path.join(out_dir, COUNTS), COUNT_SCHEMA)
    days = counts.where((F.col("start") > after) & (F.col("start") + MS_PER_DAY <= upto))
    return days.groupBy("start", "end", "from", "to").agg(F.sum("count").alias("count")).select(
        compose_key("from", "to").alias("key"), "start", "end", "from", "to", "count")


def start_exact_volume(spark: SparkSession, src: StreamInput, out_dir: str, log_partitions: int, trigger: dict | None = None,
                       grace_ms: int = DEFAULT_GRACE_MS):
    """Append each day's counts once all ``log_partitions`` have passed its end, and late receipts to their own output.

    The records of a log partition must be read in offset order; copies of a record count once.
    A day that some partition never passes waits for ``finish_exact_volume``.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        path = lambda name: os.path.join(out_dir, name)
        if read_batch(spark, path(FINAL), END_OF_LOG) is not None:
            raise ValueError("records arrived after finish_exact_volume")
        known = read_batch(spark, path(TIMES), batch_id - 1)
        # One row per log partition.
        known = spark.createDataFrame(known.collect() if known else [], TIME_SCHEMA)
        before = known.select("partition", "last_offset", F.col("stream_time").alias("time_before"))
        rows = delivered(batch, ("ts", "partition", "offset", "from", "to")).join(F.broadcast(before), "partition", "left")
        rows = rows.where("last_offset IS NULL OR offset > last_offset")
        rows = running_aggregate(rows, ["partition"], ["offset"], F.col("ts"), F.floor(F.col("offset") / F.lit(OFFSET_CHUNK)),
                                 how="max", out="time_here")
        end = utc_day_start_ms("ts") + F.lit(MS_PER_DAY)
        rows = rows.withColumn("stream_time", F.greatest("time_before", "time_here")).withColumn("window_end", end)
        rows = rows.withColumn("late", F.col("window_end") + F.lit(grace_ms) <= F.unix_millis("stream_time")).persist()
        write_batch(rows.where("late").select("partition", "offset", "from", "to", "ts", "window_end", "stream_time"), path(LATE), batch_id)
        write_batch(count_daily(rows.where("NOT late"), ["from", "to"]), path(COUNTS), batch_id, ("start",))

        times = known.drop("closed").unionByName(rows.select("partition", F.col("offset").alias("last_offset"), "stream_time"))
        times = times.groupBy("partition").agg(F.max("last_offset").alias("last_offset"), F.max("stream_time").alias("stream_time"))
        times = times.withColumn("ms", F.unix_millis("stream_time")).collect()
        rows.unpersist()
        closed = max((row.closed for row in known.select("closed").collect()), default=0)
        passed = min(row.ms for row in times) - grace_ms if len(times) >= log_partitions else closed
        write_batch(_closed_days(spark, out_dir, closed - MS_PER_DAY, passed), path(FINAL), batch_id)
        passed = max(closed, passed - passed % MS_PER_DAY)
        write_batch(spark.createDataFrame([(*row[:3], passed) for row in times], TIME_SCHEMA), path(TIMES), batch_id)

    return [start_batch_table(src.read(spark, "callbacks"), out_dir, FINAL, publish, trigger, output_mode="append")]


def finish_exact_volume(spark: SparkSession, out_dir: str, grace_ms: int = DEFAULT_GRACE_MS) -> None:
    """Append the days that ended before the log did; for a log that gets no more records.

    Doing so again adds nothing; a stream that reads further records afterwards stops with an error.
    """
    times = read_batches(spark, os.path.join(out_dir, TIMES), TIME_SCHEMA)
    closed, last = times.agg(F.max("closed"), F.max(F.unix_millis("stream_time"))).first()
    if last is not None:
        write_batch(_closed_days(spark, out_dir, closed - MS_PER_DAY, last - grace_ms), os.path.join(out_dir, FINAL), END_OF_LOG)


def exact_volumes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The days appended so far."""
    return read_batches(spark, os.path.join(out_dir, FINAL)).drop("batch_id")


def late_receipts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The receipts that came too late for their day."""
    return read_batches(spark, os.path.join(out_dir, LATE)).drop("batch_id")
