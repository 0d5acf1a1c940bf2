"""Volume lookups answered while they stream in, and what each answer could not know yet.

An answer counts the deliveries published when the lookup arrived.  Those that had happened by
then but were not published are counted as missed.  Lookups and callbacks are read by one query,
so neither can slip past the other; a receipt that is read late corrects the answers it belongs to.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.functions.days import utc_day_start_ms
from msgflow.operators.filters import DELIVERED, filter_status
from msgflow.operators.running import running_aggregate
from msgflow.plans.common import time_chunk
from msgflow.sources.sinks import read_batches, read_newest, write_batch
from msgflow.streaming.common import StreamInput, start_batch_table

ANSWERS = "lookup_answers"
QUESTIONS = "lookups"
RECEIPTS = "receipts"
PAIR_DAY = ["from", "to", "start"]
RECEIPT_SCHEMA = "partition int, offset long, `from` string, `to` string, ts timestamp, start long"
QUESTION_SCHEMA = ("arrival_id long, request_id string, arrived_at timestamp, published_to timestamp, "
                   "`from` string, `to` string, start long")


def answers(questions: DataFrame, receipts: DataFrame) -> DataFrame:
    """``volume`` and ``missed`` of each question, from one running count per pair and day.

    A question stands in the count twice, at ``published_to`` and at ``arrived_at``, so a busy pair
    with many lookups never forms pairs of lookups and receipts.
    """
    asked = F.explode(F.array(F.struct(F.col("published_to").alias("ts"), F.lit(1).alias("place")),
                              F.struct(F.col("arrived_at").alias("ts"), F.lit(2).alias("place"))))
    asks = questions.withColumn("at", asked).select(*PAIR_DAY, "arrival_id", "request_id", "arrived_at", "at.*")
    events = receipts.select(*PAIR_DAY, "ts", F.lit(0).alias("place")).unionByName(asks, allowMissingColumns=True)
    counted = running_aggregate(events, PAIR_DAY, ["ts", "place", "arrival_id"], (F.col("place") == 0).cast("long"), time_chunk(),
                                out="seen").where("place > 0")
    seen = lambda place: F.max(F.when(F.col("place") == place, F.col("seen")))
    found = counted.groupBy("arrival_id", "request_id", "arrived_at").agg(seen(1).alias("published"), seen(2).alias("happened"))
    return found.select("arrival_id", "request_id", "arrived_at", F.when(F.col("published") > 0, F.col("published")).alias("volume"),
                        F.greatest(F.col("happened") - F.col("published"), F.lit(0)).alias("missed"))


def start_lookup_answers(spark: SparkSession, arrivals: StreamInput, callbacks: StreamInput, requests: DataFrame, out_dir: str,
                         trigger: dict | None = None):
    """Answer each arrival of a volume lookup, and answer again when receipts of its pair and day are read later."""
    wanted = requests.where(F.col("kind") == "volume-check").select("request_id", "from", "to", utc_day_start_ms("as_of").alias("start"))
    # A pair with a null part matches nothing.
    delivered = filter_status(callbacks.read(spark, "callbacks"), DELIVERED).where("`from` IS NOT NULL AND `to` IS NOT NULL")
    both = delivered.select("partition", "offset", "from", "to", "ts").unionByName(
        arrivals.read(spark, "lookup_arrivals"), allowMissingColumns=True)

    def publish(batch: DataFrame, batch_id: int) -> None:
        path = lambda name: os.path.join(out_dir, name)
        batch = batch.persist()
        new = batch.where("arrival_id IS NULL").select("partition", "offset", "from", "to", "ts", utc_day_start_ms("ts").alias("start"))
        write_batch(new, path(RECEIPTS), batch_id, ("start",))
        arrived = batch.where("arrival_id IS NOT NULL").select("arrival_id", "request_id", "arrived_at", "published_to")
        write_batch(arrived.join(wanted, "request_id"), path(QUESTIONS), batch_id, ("start",))

        questions = read_batches(spark, path(QUESTIONS), QUESTION_SCHEMA)
        asked_now = questions.where(F.col("batch_id") == batch_id)
        days = new.select("start").unionByName(asked_now.select("start"))
        in_reach = F.col("start").between(*[F.lit(day) for day in days.agg(F.min("start"), F.max("start")).first()])
        asked_before = questions.where(F.col("batch_id") < batch_id).where(in_reach)
        corrected = asked_before.join(new.select(*PAIR_DAY).distinct(), PAIR_DAY, "left_semi")
        open_ = asked_now.unionByName(corrected.select(*asked_now.columns)).drop("batch_id")
        # A record may have been read more than once.
        receipts = read_batches(spark, path(RECEIPTS), RECEIPT_SCHEMA).where(in_reach).drop("batch_id")
        receipts = receipts.join(open_.select(*PAIR_DAY).distinct(), PAIR_DAY, "left_semi").distinct()
        write_batch(answers(open_, receipts), path(ANSWERS), batch_id)
        batch.unpersist()

    return [start_batch_table(both, out_dir, ANSWERS, publish, trigger, output_mode="append")]


def lookup_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest answer to each arrival."""
    return read_newest(spark, os.path.join(out_dir, ANSWERS), ["arrival_id"]).select(
        "arrival_id", "request_id", "arrived_at", "volume", "missed")
