"""Streaming expansion of messages into status receipts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from msgflow.plans.lifecycle import expand_lifecycle
from msgflow.streaming.common import StreamInput, start_file_sink

RECEIPTS = "callbacks"


def start_expand_lifecycle(spark: SparkSession, messages: StreamInput, out_dir: str,
                           trigger: dict | None = None):
    """Append two receipts per message record to the callbacks output.

    External ids derive from the record id, so a micro-batch replayed after
    a restart produces identical rows, and the file sink's commit log keeps
    only one copy of the batch.  No record is too late; receipts of replayed
    copies are equal and collapse in ``expanded``.
    """
    m = messages.read(spark, "messages")
    return [start_file_sink(expand_lifecycle(m, distinct=False), out_dir, RECEIPTS, trigger)]


def expanded(spark: SparkSession, out_dir: str) -> DataFrame:
    """The receipts appended so far, each once."""
    return spark.read.parquet(os.path.join(out_dir, RECEIPTS)).distinct()
