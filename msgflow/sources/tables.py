"""Readers for landed topics and reference tables.

Every landed topic is a set of Parquet files with the log envelope
(key, ts, partition, offset) beside the payload.  A ``(partition, offset)``
pair names one log record; the landing may hold verbatim copies of a record
(replays), which ``distinct_records`` collapses.  Readers always apply the
declared schema; nothing is inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import MapType

from msgflow.schemas import TABLES

RECORD_ID = ("partition", "offset")
RAW_RECORD_ID = ("topic", "partition", "offset")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table under its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def distinct_records(df: DataFrame, ids=RECORD_ID) -> DataFrame:
    """One row per log record.

    Copies of a record are verbatim in every column, so collapsing equal
    rows is the same as keeping one row per record id.  That is done as a
    plain ``distinct``: a hash aggregation that combines copies map-side,
    where ``dropDuplicates(ids)`` keeps the other columns with ``first``
    and so sorts every row before and after the shuffle.  The shuffle key
    includes the record id, which is unique per record and so never skewed;
    filter and project before calling it so that only the needed columns
    cross the shuffle.  Map columns cannot be hashed as grouping keys, so a
    frame holding one falls back to ``dropDuplicates``.
    """
    missing = [c for c in ids if c not in df.columns]
    if missing:
        raise ValueError(f"record id columns missing: {missing}")
    if any(isinstance(f.dataType, MapType) for f in df.schema.fields):
        return df.dropDuplicates(list(ids))
    return df.distinct()


def read_topic(spark: SparkSession, tables_dir: str, name: str = "callbacks") -> DataFrame:
    """A landed topic as a batch, one row per log record."""
    return distinct_records(load_table(spark, tables_dir, name))
