"""Two-way traffic of senders and subscribers: what a reply answers, and where conversations end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msgflow.functions.days import MS_PER_DAY, floor_ms
from msgflow.operators.running import running_aggregate
from msgflow.plans.common import records, time_chunk

SENT = "struct<ts: timestamp, partition: int, offset: bigint, id: string>"


def attribute_replies(inbound: DataFrame, messages: DataFrame) -> DataFrame:
    """Every inbound record with the last message that its addressee had sent to that subscriber.

    Messages and replies of a pair form one stream in time.  A chunked
    running maximum carries the last message along it, so a busy pair is
    neither joined row by row nor held by one task.  Replies without a
    sender or addressee answer nothing and stay out of that stream.
    """
    paired = F.col("from").isNotNull() & F.col("to").isNotNull()
    replies = records(inbound, "partition", "offset", "from", "to", "ts")
    sent = records(messages, "ts", "partition", "offset", "id", "from", "to", where=paired)
    events = sent.select(
        F.col("from").alias("sender"), F.col("to").alias("subscriber"), "ts", "partition", "offset",
        F.lit(0).alias("_kind"), F.struct("ts", "partition", "offset", "id").alias("_sent"),
    ).unionByName(replies.where(paired).select(
        F.col("to").alias("sender"), F.col("from").alias("subscriber"), "ts", "partition", "offset",
        F.lit(1).alias("_kind"), F.lit(None).cast(SENT).alias("_sent")))
    # At equal instants messages come first, so a reply at a message's instant answers it.
    ran = running_aggregate(events, ["sender", "subscriber"], ["ts", "_kind", "partition", "offset"], F.col("_sent"),
                            time_chunk(), how="max", out="_answered")
    answered = ran.where("_kind = 1").select(
        "partition", "offset", F.col("subscriber").alias("from"), F.col("sender").alias("to"), "ts", "_answered")
    others = replies.where(~paired).withColumn("_answered", F.lit(None).cast(SENT))
    return answered.unionByName(others).select(
        "partition", "offset", "from", "to", "ts", F.col("_answered.partition").alias("m_partition"),
        F.col("_answered.offset").alias("m_offset"), F.col("_answered.id").alias("message_id"),
        (F.unix_millis("ts") - F.unix_millis("_answered.ts")).alias("gap_ms"))


def conversation_sessions(messages: DataFrame, inbound: DataFrame, gap_ms: int = MS_PER_DAY) -> DataFrame:
    """Conversations of each sender and subscriber: a silence of more than ``gap_ms`` ends one.

    Time is cut into spans as long as the gap.  Records of a pair in one span
    always belong together, so they are combined first, and the window that
    looks for silences holds one row per busy span, not one per record.
    """
    paired = F.col("from").isNotNull() & F.col("to").isNotNull()
    sent, received = (records(t, "ts", "partition", "offset", "from", "to", where=paired) for t in (messages, inbound))
    both = sent.select(F.col("from").alias("sender"), F.col("to").alias("subscriber"), "ts", F.lit(True).alias("_out")).unionByName(
        received.select(F.col("to").alias("sender"), F.col("from").alias("subscriber"), "ts", F.lit(False).alias("_out")))
    pair, gap = ["sender", "subscriber"], gap_ms * 1000
    spans = both.groupBy(*pair, floor_ms(F.unix_micros("ts"), max(gap, 1)).alias("_span")).agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
        F.count_if("_out").alias("outbound"), F.count_if(~F.col("_out")).alias("inbound"))
    order = Window.partitionBy(*pair).orderBy("_span")
    silence = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(order))
    spans = spans.withColumn("_new", F.coalesce(silence > gap, F.lit(True)).cast("long"))
    return (spans.withColumn("_nr", F.sum("_new").over(order)).groupBy(*pair, "_nr")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.sum("outbound").alias("outbound"), F.sum("inbound").alias("inbound")).drop("_nr"))
