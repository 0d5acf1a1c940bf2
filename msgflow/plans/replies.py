"""Replies: how often and how fast subscribers answer delivered messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.operators.running import running_aggregate
from msgflow.plans.common import TIME_CHUNK_MS, delivered, records

DEFAULT_REPLY_WINDOW_MS = 86_400_000


def first_reply(callbacks: DataFrame, inbound: DataFrame) -> DataFrame:
    """Each delivered receipt with the first inbound reply of its pair at or after it.

    A delivery from sender S to subscriber R is answered by an inbound record
    from R to S.  Deliveries and replies of a pair form one stream ordered
    backwards in time; a chunked running maximum of the negated reply time
    gives every delivery the earliest reply at or after it, without pairing
    deliveries and replies one by one.
    """
    d = delivered(callbacks, ("ts", "partition", "offset", "from", "to"),
                  where=F.col("from").isNotNull() & F.col("to").isNotNull())
    r = records(inbound, "ts", "partition", "offset", "from", "to",
                where=F.col("from").isNotNull() & F.col("to").isNotNull())
    events = (
        d.select(F.col("from").alias("sender"), F.col("to").alias("subscriber"), "ts", "partition", "offset",
                 F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_neg"))
        .unionByName(r.select(F.col("to").alias("sender"), F.col("from").alias("subscriber"), "ts", "partition",
                              "offset", F.lit(0).alias("_kind"), (-F.unix_micros("ts")).alias("_neg")))
    )
    # Backwards order: later instants first; at equal instants replies come
    # before deliveries so that a reply at the delivery's instant counts.
    order = [F.col("ts").desc(), F.col("_kind").asc(), F.col("partition").desc(), F.col("offset").desc()]
    chunk = -F.floor(F.unix_millis("ts") / F.lit(TIME_CHUNK_MS))
    ran = running_aggregate(events, ["sender", "subscriber"], order, F.col("_neg"), chunk, how="max", out="_first")
    return (ran.where(F.col("_kind") == 1)
            .select("sender", "subscriber", "partition", "offset", F.col("ts").alias("delivered_at"),
                    F.timestamp_micros(-F.col("_first")).alias("replied_at")))


def reply_latency(callbacks: DataFrame, inbound: DataFrame, window_ms: int = DEFAULT_REPLY_WINDOW_MS) -> DataFrame:
    """Per sender and UTC day of delivery: deliveries, those answered within the window, reply rate
    and approximate median and 95th-percentile reply time in seconds."""
    f = first_reply(callbacks, inbound)
    secs = (F.unix_micros("replied_at") - F.unix_micros("delivered_at")) / F.lit(1e6)
    answered = F.col("replied_at").isNotNull() & (secs <= F.lit(window_ms / 1000.0))
    g = f.withColumn("_s", F.when(answered, secs))
    p = F.percentile_approx("_s", [0.5, 0.95], 10_000)
    return (g.groupBy("sender", F.to_date("delivered_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("delivered"), F.count("_s").alias("replied"), p.alias("_p"))
            .select("sender", "day", "delivered", "replied", (F.col("replied") / F.col("delivered")).alias("reply_rate"),
                    F.col("_p")[0].alias("p50_reply_s"), F.col("_p")[1].alias("p95_reply_s")))
