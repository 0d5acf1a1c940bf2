"""Inbound (MO) messages: last arrival per pair, lookups and listings.

The source keeps, per (from, to), the receive time of the inbound record
that arrived last on the log, publishes it as a keyed table and an update
stream, and answers "has this pair written in?" from it.  Arrival order is
(ts, partition, offset); it is not the order of receivedAt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.functions.instants import format_instant, shift_instant
from msgflow.functions.keys import compose_key
from msgflow.operators.aggregates import ARRIVAL_ORDER, count_daily, latest_per_key
from msgflow.operators.running import running_aggregate
from msgflow.plans.common import records, time_chunk

# Documents of the last inbound time expire 60 seconds after receivedAt.
TTL_MS = 60_000


def accepted_inbound(inbound: DataFrame) -> DataFrame:
    """Inbound records that take part: a receive time is required."""
    return inbound.where(F.col("receivedAt").isNotNull())


def rejected_inbound(inbound: DataFrame) -> DataFrame:
    """Inbound records without a receive time, with the reason."""
    return records(inbound.where(F.col("receivedAt").isNull())).withColumn(
        "reason", F.lit("missing_received_at"))


def latest_inbound(inbound: DataFrame) -> DataFrame:
    """Per (from, to): receive time of the last-arrived record, as instant and ISO text.

    Copies of a record cannot change a maximum, so no de-duplication shuffle
    is needed; ``max_by`` combines map-side.
    """
    last = latest_per_key(accepted_inbound(inbound), ["from", "to"], ["receivedAt", "ts"])
    return last.select(
        compose_key("from", "to").alias("key"), "from", "to",
        F.col("receivedAt").alias("received_at"), format_instant("receivedAt").alias("value"),
        F.col("ts").alias("updated_at"))


def inbound_updates(inbound: DataFrame) -> DataFrame:
    """The molatest log: for every accepted record its pair's ``key`` and, as ``value``, the receive time as text."""
    received = records(accepted_inbound(inbound), "partition", "offset", "from", "to", "receivedAt")
    return received.select(compose_key("from", "to").alias("key"), format_instant("receivedAt").alias("value"))


def list_latest(inbound: DataFrame) -> DataFrame:
    """Every latest-inbound entry as a 'key=K - V' line."""
    return latest_inbound(inbound).select(
        "from", "to", F.concat(F.lit("key="), "key", F.lit(" - "), "value").alias("line"))


def inbound_documents(inbound: DataFrame) -> DataFrame:
    """Expiring documents of the last inbound time per pair, keyed 'from#to', and when it arrived."""
    last = latest_per_key(accepted_inbound(inbound), ["from", "to"], ["receivedAt", *ARRIVAL_ORDER])
    return last.select(
        compose_key("from", "to").alias("id"), "from", "to",
        F.unix_millis("receivedAt").alias("received_at_ms"),
        shift_instant("receivedAt", TTL_MS).alias("expires_at"),
        F.struct(*ARRIVAL_ORDER).alias("arrival"))


def live_documents(docs: DataFrame, as_of) -> DataFrame:
    """Documents not yet expired at ``as_of`` (expiry judged on the last arrival only)."""
    return docs.where(F.col("expires_at") > as_of)


def _with_requests(requests: DataFrame, inbound: DataFrame) -> DataFrame:
    """Last arrival at or before each last-mo-check request's as_of.

    Requests and inbound records of a pair form one time-ordered stream; a
    chunked running maximum of (ts, partition, offset, receivedAt) gives
    each request the pair's last arrival so far.
    """
    req = requests.where(F.col("kind") == "last-mo-check").select("request_id", "from", "to", "as_of")
    askable = req.where(F.col("from").isNotNull() & F.col("to").isNotNull())
    arrival = F.struct(*[F.col(c) for c in ARRIVAL_ORDER], F.col("receivedAt"))
    asked = askable.select("from", "to").distinct()
    ib = accepted_inbound(inbound).join(asked, ["from", "to"], "left_semi").select(
        "from", "to", "ts", F.lit(0).alias("_kind"), F.lit(None).cast("string").alias("request_id"),
        "partition", "offset", arrival.alias("_arr"))
    rq = askable.select(
        "from", "to", F.col("as_of").alias("ts"), F.lit(1).alias("_kind"), "request_id",
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
        F.lit(None).cast(ib.schema["_arr"].dataType).alias("_arr"))
    events = ib.unionByName(rq)
    ran = running_aggregate(events, ["from", "to"], ["ts", "_kind", "partition", "offset", "request_id"],
                            F.col("_arr"), time_chunk(), how="max", out="_last")
    answers = ran.where(F.col("_kind") == 1).select("request_id", F.col("_last.receivedAt").alias("received_at"))
    return req.join(answers, "request_id", "left")


def has_inbound(requests: DataFrame, inbound: DataFrame) -> DataFrame:
    """Whether each requested pair has inbound traffic at or before as_of, and its last receive time."""
    r = _with_requests(requests, inbound)
    return r.select("request_id", "from", "to", "as_of",
                    F.col("received_at").isNotNull().alias("has_inbound"), "received_at")


def has_inbound_ttl(requests: DataFrame, inbound: DataFrame) -> DataFrame:
    """Last-mo-check against expiring documents: live while the last inbound is under 60 s old."""
    r = _with_requests(requests, inbound)
    live = (F.col("received_at").isNotNull()
            & (shift_instant("received_at", TTL_MS) > F.col("as_of")))
    return r.select("request_id", "from", "to", "as_of", live.alias("live"))


def inbound_pair_keys(inbound: DataFrame) -> DataFrame:
    """Each distinct inbound (from, to) with its '#'-joined text key."""
    return inbound.select("from", "to").distinct().select("from", "to", compose_key("from", "to").alias("key"))


def latest_vs_max_inbound(inbound: DataFrame) -> DataFrame:
    """Pairs whose last-arrived receive time differs from their greatest receive time."""
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    return (accepted_inbound(inbound).groupBy("from", "to")
            .agg(F.max_by("receivedAt", order).alias("last_arrival"), F.max("receivedAt").alias("max_received"))
            .where(F.col("last_arrival") != F.col("max_received")))


def inbound_daily_volume(inbound: DataFrame) -> DataFrame:
    """Inbound records per (from, to, UTC day); records without receive time count too."""
    return count_daily(records(inbound, "ts", "partition", "offset", "from", "to"), ["from", "to"])
