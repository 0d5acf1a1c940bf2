"""Streaming landing of raw JSON topic records into typed tables and rejects."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.plans.landing import TOPIC_TABLES
from msgflow.sources import codec
from msgflow.sources.sinks import read_batches, write_batch
from msgflow.sources.tables import RAW_RECORD_ID, RECORD_ID, distinct_records
from msgflow.streaming.common import start_batch_table

REJECTS = "rejects"


def start_land_raw_records(spark: SparkSession, raw: DataFrame, out_dir: str, trigger: dict | None = None):
    """Decode a stream of raw records into one table per topic plus a rejects table.

    ``raw`` has the raw-record shape (a landed folder read as a stream, or
    ``sources.kafka.read_kafka``).  Every micro-batch writes under its batch
    id in each table once (``write_batch``), so a replayed batch adds no
    rows.  No record is too late; replayed copies collapse in ``landed``.
    """
    topics = list(TOPIC_TABLES)
    classified = codec.classify(raw.where(F.col("topic").isin(*topics)), topics)

    def publish(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        for topic, table in TOPIC_TABLES.items():
            fields = codec.TOPIC_RULES[topic]["fields"]
            good = b.where((F.col("topic") == topic) & F.col("_reason").isNull()).select(
                "partition", "offset", "key", "ts", *fields)
            write_batch(good, os.path.join(out_dir, table), batch_id)
        bad = b.where(F.col("_reason").isNotNull()).select(
            "topic", "partition", "offset", "key", "value", F.col("_reason").alias("reason"))
        write_batch(bad, os.path.join(out_dir, REJECTS), batch_id)
        b.unpersist()

    return [start_batch_table(classified, out_dir, "landing", publish, trigger, output_mode="append")]


def landed(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A landed table, one row per record (replayed copies collapse)."""
    ids = RAW_RECORD_ID if table == REJECTS else RECORD_ID
    return distinct_records(read_batches(spark, os.path.join(out_dir, table)).drop("batch_id"), ids)
