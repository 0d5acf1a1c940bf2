"""Sinks: keyed output logs, versioned upserts and per-batch published tables.

There is no transactional table format on the classpath, so keyed tables are
kept as plain Parquet with two idempotent layouts:

* a *versioned* table: each write produces a complete new version folder
  and then a marker naming it; the newest marked version is current, and
  rewriting the same input produces an equal version;
* a *batch-keyed* table: a streaming micro-batch writes its changed rows
  under ``batch_id=<n>`` and marks the batch done, so a batch replayed after
  a restart is not written twice; readers take the newest row per key.

Both layouts only ever add files: nothing a previous run wrote is
overwritten or removed.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.functions.keys import compose_key


#: Nulls are written out, and times keep their microseconds.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def keyed_records(df: DataFrame, key, value_cols: list[str]) -> DataFrame:
    """(key, value) records with the value as JSON, as an output log holds them."""
    k = F.col(key) if isinstance(key, str) else key
    return df.select(k.alias("key"), F.to_json(F.struct(*value_cols), JSON_OPTIONS).alias("value"))


# Output logs of the jobs and how their records are keyed.
TOPIC_KEYS = {
    "submitted": lambda df: F.col("key"),
    "molatest": lambda df: compose_key("from", "to"),
    "mt-country": lambda df: compose_key("from", "to"),
    "agg-recipient-country": lambda df: compose_key("from", "country"),
    "callbacks": lambda df: F.col("key"),
}


def kafka_options(topic: str | None, options: dict[str, str] | None) -> dict[str, str]:
    """Options of a Kafka writer: the caller's own, which must name the servers, and the topic if rows don't name theirs."""
    if not (options or {}).get("kafka.bootstrap.servers"):
        raise ValueError("writing to Kafka needs the option kafka.bootstrap.servers")
    return {**options, "topic": topic} if topic else dict(options)


def write_topic(df: DataFrame, path: str | None, topic: str, value_cols: list[str] | None = None,
                fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Write a batch of result records to an output log folder (or a Kafka topic).

    With ``fmt='kafka'`` the records go to the broker that ``options`` names
    (this needs the Kafka connector on the classpath); otherwise they land
    as files in ``path``.
    """
    cols = value_cols or [c for c in df.columns if c != "key"]
    recs = keyed_records(df, TOPIC_KEYS[topic](df), cols)
    if fmt == "kafka":
        recs.write.format("kafka").options(**kafka_options(topic, options)).save()
    else:
        recs.write.mode("append").parquet(os.path.join(path, topic))


def write_topic_stream(df: DataFrame, path: str | None, topic: str, checkpoint: str, value_cols: list[str] | None = None,
                       output_mode: str = "append", trigger: dict | None = None, fmt: str = "parquet",
                       options: dict[str, str] | None = None):
    """Start a streaming query writing keyed records to an output log, checkpointed; see ``write_topic``."""
    cols = value_cols or [c for c in df.columns if c != "key"]
    recs = keyed_records(df, TOPIC_KEYS[topic](df), cols)
    from msgflow.streaming.common import state_partitions
    target = kafka_options(topic, options) if fmt == "kafka" else {"path": os.path.join(path, topic)}
    w = (recs.writeStream.format(fmt).options(**target)
         .option("checkpointLocation", checkpoint).outputMode(output_mode))
    with state_partitions(df.sparkSession):
        return w.trigger(**(trigger or {"availableNow": True})).start()


def new_version_name() -> str:
    """A version folder name no other write uses: the time, then a random tag."""
    return f"v{time.time_ns() // 1_000_000:013d}-{uuid.uuid4().hex[:8]}"


def _commits(path: str) -> str:
    return os.path.join(path, "commits")


def _committed(spark: SparkSession, marker_glob: str) -> list[str]:
    try:
        return [r[0] for r in spark.read.text(marker_glob).collect()]
    except AnalysisException:
        return []


def current_version(spark: SparkSession, path: str) -> str | None:
    """Name of the newest version folder under ``path`` whose write completed."""
    names = _committed(spark, os.path.join(_commits(path), "*"))
    return max(names) if names else None


def read_versioned(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of a versioned table, or None before the first write."""
    v = current_version(spark, path)
    return spark.read.parquet(os.path.join(path, v)) if v else None


def write_versioned(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path`` and return it read back.

    Every version goes to a folder of its own, and a one-line marker named
    after it, written only once the data is in place, makes it current.
    Nothing is ever overwritten or removed: a failed write leaves an
    unmarked folder that readers ignore, and older versions stay readable
    until the owner of the folder clears them.
    """
    nxt = new_version_name()
    df.write.parquet(os.path.join(path, nxt))
    spark.createDataFrame([(nxt,)], "value string").coalesce(1).write.text(os.path.join(_commits(path), nxt))
    return spark.read.parquet(os.path.join(path, nxt))


def upsert_by_key(spark: SparkSession, updates: DataFrame, path: str, keys: list[str],
                  version: str | None = None) -> DataFrame:
    """Replace rows of the versioned table at ``path`` by key with ``updates``.

    ``updates`` must hold one row per key.  The new version is the old rows
    whose key is not updated plus the updates, so replaying the same
    updates leaves the table equal.  Keys match null-safely: a null key
    part is a value like any other.  With ``version``, a column that orders
    the states of a key, the greater one stays, so an older batch that is
    replayed later changes nothing.
    """
    cur = read_versioned(spark, path)
    if cur is None:
        return write_versioned(spark, updates, path)
    if version:
        rest = [c for c in updates.columns if c not in keys]
        newest = F.max_by(F.struct(*rest), F.col(version)).alias("_r")
        merged = cur.unionByName(updates).groupBy(*keys).agg(newest).select(*keys, "_r.*")
        return write_versioned(spark, merged.select(*updates.columns), path)
    upd_keys = updates.select(*[F.col(k).alias(f"_u_{k}") for k in keys])
    cond = [cur[k].eqNullSafe(upd_keys[f"_u_{k}"]) for k in keys]
    merged = cur.join(upd_keys, cond, "left_anti").unionByName(updates)
    return write_versioned(spark, merged, path)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows under its batch id, once.

    Every attempt writes a folder of its own, and a marker names the attempt
    that is done.  Structured Streaming replays an unfinished batch with the
    same rows; a batch that has its marker is skipped, and what an attempt
    without one left behind is never read (``read_batches``).
    """
    spark = df.sparkSession
    marker = os.path.join(f"{path}-commits", f"batch_id={batch_id}")
    if _committed(spark, marker):
        return
    attempt = uuid.uuid4().hex
    df.write.partitionBy(*partition_by).parquet(os.path.join(path, f"batch_id={batch_id}", f"attempt={attempt}"))
    spark.createDataFrame([(attempt,)], "value string").coalesce(1).write.mode("append").text(marker)


def publish_once(records: DataFrame, path: str, broker: dict[str, str] | None = None) -> DataFrame:
    """Write (topic, key, value) records to their logs under ``path``, and to a broker if its options are given.

    ``path`` stands for one publication: once it is complete, publishing again
    writes and sends nothing.  A run that breaks off while it sends may
    repeat records on the broker, which has no way to take them back.
    """
    options = kafka_options(None, broker) if broker is not None else None
    write_batch(records, path, 0, ("topic",))
    spark, sent = records.sparkSession, f"{path}-sent"
    published = read_batches(spark, path, "topic string, key string, value string").select("topic", "key", "value")
    if options and not _committed(spark, sent):
        published.write.format("kafka").options(**options).save()
        spark.createDataFrame([("sent",)], "value string").coalesce(1).write.text(sent)
    return published


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The rows of all committed micro-batches, with ``batch_id``.

    A table written with ``partition_by`` needs its ``schema``, for its empty batches leave no file to take it from.
    """
    done = spark.read.text(f"{path}-commits").select(F.col("value").alias("attempt"))
    t = (spark.read.schema(f"{schema}, batch_id long, attempt string") if schema else spark.read).parquet(path)
    return t.join(done, "attempt", "left_semi").drop("attempt").withColumn("batch_id", F.col("batch_id").cast("long"))


def read_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The rows of one committed micro-batch, or None if there is none; its cost does not grow with the others."""
    done = _committed(spark, os.path.join(f"{path}-commits", f"batch_id={batch_id}"))
    return spark.read.parquet(os.path.join(path, f"batch_id={batch_id}", f"attempt={done[0]}")) if done else None


def read_newest(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """View of a batch-keyed table: the row with the highest batch id per key."""
    t = read_batches(spark, path, schema)
    newest = F.max_by(F.struct(*[c for c in t.columns if c not in keys and c != "batch_id"]), F.col("batch_id"))
    return t.groupBy(*keys).agg(newest.alias("_r")).select(*keys, "_r.*")
