"""Keyed document tables: merging message updates by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.operators.aggregates import ARRIVAL_ORDER, latest_per_key
from msgflow.schemas import MESSAGE_FIELDS

DOC_FIELDS = MESSAGE_FIELDS[1:]


def upsert_message_docs(docs: DataFrame, messages: DataFrame) -> DataFrame:
    """The document table after merging messages by id.

    Each id carried by a message becomes its last-arriving record (greatest
    (ts, partition, offset)), with saved_at its ts; other documents stay.
    Merging the same updates again gives the same table.
    """
    updates = messages.where(F.col("id").isNotNull()).select(
        "id", *DOC_FIELDS, F.col("ts").alias("saved_at"), F.struct(*ARRIVAL_ORDER).alias("_arrival"))
    # A stored document has no arrival, and null comes before every message's.
    order = "struct<ts: timestamp, partition: int, offset: bigint>"
    stored = docs.select("id", *DOC_FIELDS, "saved_at", F.lit(None).cast(order).alias("_arrival"))
    both = stored.unionByName(updates).withColumn("_order", F.struct("_arrival"))
    return latest_per_key(both, ["id"], [*DOC_FIELDS, "saved_at"], ("_order",))
