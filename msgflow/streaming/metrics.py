"""Streaming stage meters: 10-second event-time counts and decaying rates per stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.functions.days import MS_PER_DAY
from msgflow.operators.metrics import DECAY_TAUS, LEAD_IN_MS, bucket_weights, rates_of_buckets
from msgflow.sources.sinks import read_newest, write_batch
from msgflow.streaming import correlation
from msgflow.streaming.common import StreamInput, records_within, start_batch_table

RATES = "event_rates"
WEIGHTS = "bucket_weights"
DECAYING = "decaying_rates"
DECAYING_SCHEMA = "stage string, t_ms long, " + ", ".join(f"{name} double" for name in DECAY_TAUS) + ", day long"
# Default grace: a week; lengthen it to count a replay of a longer history
# exactly, shorten it to keep less state on a live stream.
DEFAULT_GRACE_MS = 7 * 86_400_000


def _joined_rows(spark: SparkSession, joins_dir: str, name: str, ts: str) -> DataFrame:
    path = os.path.join(joins_dir, name)
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).parquet(path).select(F.col(ts).alias("ts"))


def _stage_rows(spark: SparkSession, callbacks: StreamInput, messages: StreamInput, inbound: StreamInput,
                joins_dir: str, grace_ms: int) -> DataFrame:
    """(stage, ts) of every record that leaves a stage.

    Ingest stages read the topics; join stages read the appended outputs of
    the streaming correlation jobs found in ``joins_dir``.
    """
    def stage(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("stage"), "ts")

    return (stage(records_within(messages.read(spark, "messages"), grace_ms), "messages")
            .unionByName(stage(records_within(callbacks.read(spark, "callbacks"), grace_ms), "callbacks"))
            .unionByName(stage(records_within(inbound.read(spark, "inbound"), grace_ms), "messages-mo"))
            .unionByName(stage(_joined_rows(spark, joins_dir, correlation.SUBMITTED_OUT, "ts")
                               .withWatermark("ts", f"{grace_ms} milliseconds"), "submitted-join"))
            .unionByName(stage(_joined_rows(spark, joins_dir, correlation.JOINED_OUT, "d_ts")
                               .withWatermark("ts", f"{grace_ms} milliseconds"), "delivered-join")))


def start_event_rates(spark: SparkSession, callbacks: StreamInput, messages: StreamInput, inbound: StreamInput,
                      joins_dir: str, out_dir: str, trigger: dict | None = None,
                      grace_ms: int = DEFAULT_GRACE_MS):
    """Publish updated (stage, 10-second bucket) counts per micro-batch."""
    rows = _stage_rows(spark, callbacks, messages, inbound, joins_dir, grace_ms)
    counts = (rows.groupBy("stage", F.window("ts", "10 seconds")).count()
              .select("stage", F.col("window.start").alias("bucket_start"), "count",
                      (F.col("count") / F.lit(10.0)).alias("rate")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, os.path.join(out_dir, RATES), batch_id)

    return [start_batch_table(counts, out_dir, RATES, publish, trigger)]


def published_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_newest(spark, os.path.join(out_dir, RATES), ["stage", "bucket_start"]).select(
        "stage", "bucket_start", "count", "rate")


def start_decaying_rates(spark: SparkSession, callbacks: StreamInput, messages: StreamInput, inbound: StreamInput,
                         joins_dir: str, out_dir: str, trigger: dict | None = None, grace_ms: int = DEFAULT_GRACE_MS):
    """Publish the decaying rates that are new or have changed, per micro-batch.

    What the rows of a 10-second bucket weigh at its end is kept per bucket, and the rates go on
    from the buckets of the day before: older ones have decayed to nothing.  A late row
    changes its bucket, and with it the rates of the day that follows.
    """
    rows = _stage_rows(spark, callbacks, messages, inbound, joins_dir, grace_ms)
    weights = rows.groupBy("stage", F.window("ts", "10 seconds")).agg(*bucket_weights())
    weights = weights.select("stage", F.unix_millis("window.end").alias("t_ms"), *DECAY_TAUS)
    day = F.floor(F.col("t_ms") / F.lit(MS_PER_DAY)).alias("day")

    def publish(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("*", day).persist()
        write_batch(changed, os.path.join(out_dir, WEIGHTS), batch_id, ("day",))
        first, last = changed.agg(F.coalesce(F.min("t_ms"), F.lit(0)), F.coalesce(F.max("t_ms"), F.lit(0))).first()
        changed.unpersist()
        upto = last + LEAD_IN_MS
        buckets = _kept(spark, out_dir, WEIGHTS, first - LEAD_IN_MS, upto)
        rates = rates_of_buckets(buckets).select("stage", F.unix_millis("t").alias("t_ms"), *DECAY_TAUS)
        rates = rates.where(F.col("t_ms") >= first).select("*", day)
        if batch_id > 0:
            new, old = rates.alias("new"), _kept(spark, out_dir, DECAYING, first, upto).alias("old")
            # Sums taken from another start differ in their last digits.
            same = [F.abs(F.col(f"new.{name}") - F.col(f"old.{name}")) <= F.col(f"old.{name}") * 1e-12 for name in DECAY_TAUS]
            at = [F.col(f"new.{name}") == F.col(f"old.{name}") for name in ("stage", "t_ms")]
            rates = new.join(old, [*at, *same], "left_anti")
        write_batch(rates, os.path.join(out_dir, DECAYING), batch_id, ("day",))

    return [start_batch_table(weights, out_dir, DECAYING, publish, trigger)]


def _kept(spark: SparkSession, out_dir: str, name: str, first_ms: int, last_ms: int) -> DataFrame:
    """The newest rows of a table from ``first_ms`` to ``last_ms``; other days' folders are not read."""
    rows = read_newest(spark, os.path.join(out_dir, name), ["stage", "t_ms", "day"], DECAYING_SCHEMA)
    return rows.where(F.col("day").between(first_ms // MS_PER_DAY, last_ms // MS_PER_DAY) & F.col("t_ms").between(first_ms, last_ms))


def published_decaying_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_newest(spark, os.path.join(out_dir, DECAYING), ["stage", "t_ms", "day"], DECAYING_SCHEMA)
    return rows.select("stage", F.timestamp_millis("t_ms").alias("t"), *DECAY_TAUS)
