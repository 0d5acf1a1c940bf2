"""Audit of landed logs: replayed copies, gaps in the offsets and late records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.operators.running import running_aggregate
from msgflow.plans.common import OFFSET_CHUNK


def topic_audit(logs: dict[str, DataFrame], topics: dict[str, str]) -> DataFrame:
    """Per table, topic and log partition: records, copies, missing offsets and late records.

    ``topics`` names the topic of each table in ``logs``; a table that is not
    in it has a ``topic`` column.  A record is late when one with a lower
    offset has a later time.  The greatest time so far is computed per chunk
    of offsets, so no task holds a whole log partition.
    """
    log = ["source", "topic", "partition"]
    rows = reduce(DataFrame.unionByName, [
        table.select(F.lit(name).alias("source"), (F.lit(topics[name]) if name in topics else F.col("topic")).alias("topic"),
                     "partition", "offset", F.unix_millis("ts").alias("ms")) for name, table in logs.items()])
    found = rows.groupBy(*log, "offset").agg(F.min("ms").alias("ms"), F.count("*").alias("rows"))
    found = running_aggregate(found, log, ["offset"], F.col("ms"), F.floor(F.col("offset") / F.lit(OFFSET_CHUNK)), how="max",
                              out="latest")
    late = F.col("latest") - F.col("ms")
    return found.groupBy(*log).agg(
        F.count("*").alias("records"), (F.sum("rows") - F.count("*")).alias("copies"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count("*")).alias("missing"),
        F.count_if(late > 0).alias("late"), F.max(late).alias("max_lateness_ms"))
