"""Streaming last inbound arrival per pair, published as a keyed table and molatest updates."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.functions.instants import format_instant
from msgflow.functions.keys import compose_key
from msgflow.operators.aggregates import ARRIVAL_ORDER
from msgflow.sources.sinks import read_newest, write_batch
from msgflow.sources.tables import RECORD_ID, distinct_records
from msgflow.streaming.common import StreamInput, metered, start_batch_table, start_file_sink

LATEST = "latest_inbound"
MOLATEST = "molatest"
REJECTS = "inbound_rejects"


def start_latest_inbound(spark: SparkSession, src: StreamInput, out_dir: str, trigger: dict | None = None):
    """Start the latest-inbound stream: keyed table updates, molatest records, and rejects.

    The aggregation state holds one row per pair.  Last arrival is a
    maximum over (ts, partition, offset), so micro-batch boundaries,
    restarts and replayed copies cannot change it.  A pair is published
    when its last arrival is new, not when an older record is read late.
    """
    ib = src.read(spark, "inbound")
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    accepted = metered(ib.where(F.col("receivedAt").isNotNull()), "aggregatedByLastMo")
    # A micro-batch has one current time, also when it is replayed: it tells in which one a record was read first.
    read = -F.unix_micros(F.current_timestamp())
    latest = (accepted.withColumn("read", read).groupBy("from", "to")
              .agg(F.max(F.struct(order.alias("arrival"), "read", "receivedAt")).alias("_l"))
              .where(F.col("_l.read") == read)
              .select("from", "to", "_l.receivedAt", "_l.arrival.ts"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(compose_key("from", "to").alias("key"), "from", "to",
                            F.col("receivedAt").alias("received_at"), format_instant("receivedAt").alias("value"),
                            F.col("ts").alias("updated_at")).persist()
        write_batch(rows, os.path.join(out_dir, LATEST), batch_id)
        write_batch(rows.select("key", "value"), os.path.join(out_dir, MOLATEST), batch_id)
        rows.unpersist()

    q1 = start_batch_table(latest, out_dir, LATEST, publish, trigger)
    rejects = ib.where(F.col("receivedAt").isNull()).withColumn("reason", F.lit("missing_received_at"))
    q2 = start_file_sink(rejects, out_dir, REJECTS, trigger)
    return [q1, q2]


def rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    """The inbound records without a receive time so far, each once."""
    return distinct_records(spark.read.parquet(os.path.join(out_dir, REJECTS)), RECORD_ID)


def published_latest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published latest-inbound table: newest row per (from, to)."""
    return read_newest(spark, os.path.join(out_dir, LATEST), ["from", "to"]).select(
        "key", "from", "to", "received_at", "value", "updated_at")
