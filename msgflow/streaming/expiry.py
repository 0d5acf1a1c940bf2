"""Last inbound times as documents that expire by themselves, kept while the stream runs.

A pair's document appears with a record and goes when the pair's next record replaces it, or 60
seconds after its receive time.  Both ends are known as soon as the records are, so each record is
published with the period in which its document can be seen, and a lookup at any time finds the
live ones.  Nothing has to be deleted, and no state is kept for pairs that have gone quiet.

A late record changes its predecessor's period and no other.  A micro-batch therefore reads back
only the days that its records can touch, for its own pairs, and publishes what has changed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgflow.functions.days import MS_PER_DAY, utc_day_start_ms
from msgflow.functions.instants import shift_instant
from msgflow.operators.aggregates import ARRIVAL_ORDER
from msgflow.plans.common import records
from msgflow.plans.inbound import TTL_MS, accepted_inbound, rejected_inbound
from msgflow.sources.sinks import read_batch, read_batches, read_newest, write_batch
from msgflow.streaming.common import StreamInput, start_batch_table

DOCUMENTS = "inbound_documents"
REJECTS = "inbound_rejects"
REACH = "document_reach"
SCHEMA = ("partition int, offset long, `from` string, `to` string, ts timestamp, expires_at timestamp, "
          "visible_until timestamp, ended_by string, start long")
#: A pair's records are put in order in parts of an hour at least, so one pair can't fill a task.
PART_MS = 3_600_000


def _periods(documents: DataFrame, reach_ms: int) -> DataFrame:
    """``documents`` with the time until which each is seen; none lasts longer than ``reach_ms``."""
    size = max(PART_MS, reach_ms)
    part = lambda ms: F.floor(ms / F.lit(size))
    ms = F.unix_millis("ts")
    # A record also goes to the part before its own if a document from there can last until it comes.
    parts = documents.withColumn("part", F.explode(F.sequence(part(ms - F.lit(reach_ms)), part(ms))))
    following = F.lead("ts").over(Window.partitionBy("from", "to", "part").orderBy(*ARRIVAL_ORDER))
    parts = parts.withColumn("next", following).where(F.col("part") == part(ms)).drop("part")
    return parts.select("*", F.least("expires_at", "next").alias("visible_until"),
                        F.when(F.col("next") < F.col("expires_at"), "replaced").otherwise("expired").alias("ended_by")).drop("next")


def _published(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_newest(spark, os.path.join(out_dir, DOCUMENTS), ["partition", "offset", "start"], SCHEMA)


def start_expiring_documents(spark: SparkSession, src: StreamInput, out_dir: str, trigger: dict | None = None):
    """Publish each inbound record's document with its period; records without a receive time go to the rejects."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        path = lambda name: os.path.join(out_dir, name)
        write_batch(rejected_inbound(batch), path(REJECTS), batch_id)
        new = records(accepted_inbound(batch), *ARRIVAL_ORDER, "from", "to", "receivedAt").select(
            *ARRIVAL_ORDER, "from", "to", shift_instant("receivedAt", TTL_MS).alias("expires_at")).persist()
        first, last, longest = new.agg(F.min(F.unix_millis("ts")), F.max(F.unix_millis(F.greatest("ts", "expires_at"))),
                                       F.max(F.unix_millis("expires_at") - F.unix_millis("ts"))).first()
        before = read_batch(spark, path(REACH), batch_id - 1)
        reach = max(longest or 0, before.first().reach_ms if before else 0)
        documents = new.withColumn("published", F.lit(None).cast("timestamp"))
        if before and first is not None:
            pair = F.struct("from", "to")
            touched = _published(spark, out_dir).where(F.col("start").between(first - reach - MS_PER_DAY, last))
            old = touched.withColumn("pair", pair).join(new.select(pair.alias("pair")).distinct(), "pair", "left_semi")
            documents = documents.unionByName(old.select(*new.columns, F.col("visible_until").alias("published")))
            # A copy of a record read before adds nothing.
            documents = documents.groupBy(*new.columns).agg(F.max("published").alias("published"))
        changed = _periods(documents, reach).where(~F.col("published").eqNullSafe(F.col("visible_until")))
        write_batch(changed.drop("published").withColumn("start", utc_day_start_ms("ts")), path(DOCUMENTS), batch_id, ("start",))
        write_batch(spark.createDataFrame([(reach,)], "reach_ms long"), path(REACH), batch_id)
        new.unpersist()

    return [start_batch_table(src.read(spark, "inbound"), out_dir, DOCUMENTS, publish, trigger, output_mode="append")]


def document_periods(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each document that could be seen at all: from when, until when (excluded), and what ended it."""
    return _published(spark, out_dir).where("visible_until > ts").select(
        "partition", "offset", "from", "to", F.col("ts").alias("visible_from"), "visible_until", "ended_by")


def live_documents(spark: SparkSession, out_dir: str, as_of) -> DataFrame:
    """The documents that a lookup finds at ``as_of``; only days from which one can last until then are read."""
    reach = read_batches(spark, os.path.join(out_dir, REACH)).agg(F.max("reach_ms")).first()[0] or 0
    at = F.lit(as_of).cast("timestamp")
    near = F.col("start").between(F.unix_millis(at) - F.lit(reach + MS_PER_DAY), F.unix_millis(at))
    found = _published(spark, out_dir).where(near & (F.col("ts") <= at) & (F.col("visible_until") > at))
    return found.select("from", "to", "ts", "expires_at")


def rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    """The records without a receive time, with the reason."""
    return read_batches(spark, os.path.join(out_dir, REJECTS)).drop("batch_id").distinct()
