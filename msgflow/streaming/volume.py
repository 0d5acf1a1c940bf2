"""Streaming daily delivered volumes: final days, running published counts, lookups."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.functions.days import utc_day_start_ms
from msgflow.functions.keys import compose_key
from msgflow.operators.filters import DELIVERED, filter_status
from msgflow.sources.sinks import read_newest, write_batch
from msgflow.streaming.common import StreamInput, interval, metered, start_batch_table, start_file_sink

FINAL = "mt-country"
VOLUMES = "volumes"
ENRICHED = "enriched_callbacks"
ANSWERS = "volume_answers"
VOLUME_SCHEMA = "start long, end long, from string, to string, count long"
DEFAULT_GRACE_MS = 100
# Grace for the published running counts: long enough that no delivery of
# a still-retained day is ignored.
DEFAULT_PUBLISH_GRACE_MS = 7 * 86_400_000


def _daily(deliveries: DataFrame, grace_ms: int) -> DataFrame:
    """Deliveries per day and pair, each log record once.

    Records are told apart within their day, so both the records seen and the
    counts are kept until the watermark passes the day's end, and a delivery
    counts for as long as its day is open.
    """
    d = deliveries.withWatermark("ts", interval(grace_ms)).withColumn("window", F.window("ts", "1 day"))
    return (d.dropDuplicates(["partition", "offset", "window"]).groupBy("window", "from", "to").count()
            .select(F.unix_millis("window.start").alias("start"), F.unix_millis("window.end").alias("end"),
                    "from", "to", "count"))


def start_daily_volume_final(spark: SparkSession, src: StreamInput, out_dir: str, trigger: dict | None = None,
                             grace_ms: int = DEFAULT_GRACE_MS):
    """Append each closed day's count once to the mt-country output.

    The watermark trails the greatest delivered ts by ``grace_ms``; a day is
    emitted when the watermark passes its end, and later rows for it are
    dropped as late.
    """
    d = filter_status(src.read(spark, "callbacks"), DELIVERED)
    out = _daily(d, grace_ms).select(compose_key("from", "to").alias("key"), "start", "end", "from", "to", "count")
    return [start_file_sink(metered(out, "aggregatedBySender"), out_dir, FINAL, trigger)]


def final_volumes(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, FINAL))


def start_materialize_volumes(spark: SparkSession, src: StreamInput, out_dir: str, trigger: dict | None = None,
                              grace_ms: int = DEFAULT_PUBLISH_GRACE_MS):
    """Publish running daily counts per pair: each micro-batch writes its changed rows under its id."""
    d = filter_status(src.read(spark, "callbacks"), DELIVERED)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, os.path.join(out_dir, VOLUMES), batch_id, partition_by=("start",))

    return [start_batch_table(_daily(d, grace_ms), out_dir, VOLUMES, publish, trigger)]


def published_volumes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lookup table: newest count per (from, to, start)."""
    return read_newest(spark, os.path.join(out_dir, VOLUMES), ["from", "to", "start"], VOLUME_SCHEMA).select(
        "start", "end", "from", "to", "count")


def _volumes_for(spark: SparkSession, volumes_dir: str, batch: DataFrame, day: str) -> DataFrame:
    """The published counts from the first to the last day of a micro-batch; other days' folders are not read."""
    first, last = batch.agg(F.min(day), F.max(day)).first()
    return published_volumes(spark, volumes_dir).where(F.col("start").between(F.lit(first), F.lit(last)))


def start_enrich_with_volume(spark: SparkSession, src: StreamInput, volumes_dir: str, out_dir: str,
                             trigger: dict | None = None):
    """Each callback looks up its pair's count for its UTC day in the latest published table."""
    cb = src.read(spark, "callbacks")

    def publish(batch: DataFrame, batch_id: int) -> None:
        b = batch.withColumn("_day", utc_day_start_ms("ts"))
        table = _volumes_for(spark, volumes_dir, b, "_day").select(
            F.col("from").alias("_f"), F.col("to").alias("_t"), F.col("start").alias("_s"),
            F.col("count").alias("volume"))
        cond = [F.col("from").eqNullSafe(F.col("_f")), F.col("to").eqNullSafe(F.col("_t")), F.col("_day") == F.col("_s")]
        j = b.join(table, cond, "left")
        write_batch(j.select("partition", "offset", "from", "to", "type", "ts", "volume"),
                    os.path.join(out_dir, ENRICHED), batch_id)

    return [start_batch_table(cb, out_dir, ENRICHED, publish, trigger, output_mode="append")]


def start_volume_check(spark: SparkSession, src: StreamInput, volumes_dir: str, out_dir: str,
                       trigger: dict | None = None):
    """Answer volume-check lookups arriving as a stream from the published daily-count table."""
    req = src.read(spark, "lookup_requests").where(F.col("kind") == "volume-check")

    def publish(batch: DataFrame, batch_id: int) -> None:
        b = batch.withColumn("start", utc_day_start_ms("as_of"))
        table = _volumes_for(spark, volumes_dir, b, "start")
        j = b.join(table.select("from", "to", "start", F.col("count").alias("volume")),
                   ["from", "to", "start"], "left")
        write_batch(j.select("request_id", "from", "to", "as_of", "volume"), os.path.join(out_dir, ANSWERS), batch_id)

    return [start_batch_table(req, out_dir, ANSWERS, publish, trigger, output_mode="append")]
