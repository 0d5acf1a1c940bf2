"""Streaming read of a landed topic into a record table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from msgflow.sources.tables import RECORD_ID, distinct_records
from msgflow.streaming.common import StreamInput, start_file_sink


def start_read_topic(spark: SparkSession, src: StreamInput, out_dir: str, table: str = "callbacks",
                     trigger: dict | None = None):
    """Append a topic's landed records to ``out_dir/<table>``, however late they come.

    The declared schema is enforced at the source; the checkpoint records
    which files were read, so a restart neither skips nor repeats a file.
    Replayed copies are appended too: telling them apart while streaming
    would take state for all history, or a cut that loses late records.
    ``read_records`` collapses them.
    """
    return [start_file_sink(src.read(spark, table), out_dir, table, trigger)]


def read_records(spark: SparkSession, out_dir: str, table: str = "callbacks") -> DataFrame:
    """One row per log record of what has been copied so far."""
    return distinct_records(spark.read.parquet(os.path.join(out_dir, table)), RECORD_ID)
