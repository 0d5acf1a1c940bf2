"""Kafka topics as sources.

Spark's Kafka source yields ``key`` and ``value`` as bytes beside ``topic``,
``partition``, ``offset`` and ``timestamp``.  ``kafka_records`` turns that
into the raw-record shape (text key and value, log record time ``ts``) that
the JSON codecs decode, so a topic read from a broker and a landed
``raw_records`` table go through the same rules.  The Kafka connector must
be on the classpath (``spark.jars.packages``) for ``read_kafka``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_records(df: DataFrame) -> DataFrame:
    """Kafka source rows as raw records: key, value, topic, partition, offset, ts."""
    return df.select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.col("topic"), F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"), F.col("timestamp").alias("ts"))


def read_kafka(spark: SparkSession, servers: str, topics: list[str], streaming: bool = True,
               options: dict | None = None) -> DataFrame:
    """Raw records of ``topics`` from a Kafka cluster, as a stream or as a batch."""
    reader = spark.readStream if streaming else spark.read
    r = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", ",".join(topics))
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return kafka_records(r.load())
