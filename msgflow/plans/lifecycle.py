"""Expanding messages into the carrier's status receipts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgflow.functions.instants import shift_instant
from msgflow.plans.common import records

# The carrier's delivery receipt follows its submission receipt by 100 ms.
DELIVERY_DELAY_MS = 100


def external_id(partition: Column, offset: Column) -> Column:
    """'e-' and 32 hex digits derived from the log record id.

    Deterministic, so reruns and task retries give the same ids; distinct
    records get distinct ids.
    """
    return F.concat(F.lit("e-"), F.md5(F.concat_ws("/", partition.cast("string"), offset.cast("string"))))


def expand_lifecycle(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """Each message record becomes a 'submitted' and a 'delivered' receipt sharing one external id.

    ``distinct=False`` skips the removal of replayed copies, for inputs that
    are already one row per record (a de-duplicated stream).
    """
    cols = ("key", "ts", "partition", "offset", "id", "from", "to")
    m = records(messages, *cols) if distinct else messages.select(*cols)
    eid = external_id(F.col("partition"), F.col("offset"))

    def row(key, mid, typ, received):
        return F.struct(
            key.alias("key"), F.col("ts").alias("ts"), mid.alias("messageid"), eid.alias("externalId"),
            F.lit(typ).alias("type"), F.col("from").alias("from"), F.col("to").alias("to"),
            received.alias("receivedAt"), F.col("partition").alias("src_partition"),
            F.col("offset").alias("src_offset"))

    both = F.array(
        row(F.col("key"), F.col("id"), "submitted", F.col("ts")),
        row(eid, F.lit(None).cast("string"), "delivered", shift_instant("ts", DELIVERY_DELAY_MS)),
    )
    return m.select(F.inline(both))
