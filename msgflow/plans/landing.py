"""Landing raw JSON topic records as typed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.sources import codec
from msgflow.sources.sinks import current_version, new_version_name
from msgflow.sources.tables import RAW_RECORD_ID, distinct_records

TOPIC_TABLES = {"callbacks": "callbacks", "messages": "messages", "messages-mo": "inbound"}


def land_raw_records(spark: SparkSession, raw: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """Decode every topic into its own table and the failures into a rejects table.

    Records are de-duplicated and parsed once: the classified rows are
    written to a staging folder partitioned by outcome (a topic name or
    'rejects'), and each typed table is then a pruned read of its own
    partition.  Each run lands into a new version folder under ``out_dir``
    (see ``landed_dir``) and never touches what earlier runs wrote, so a
    rerun on the same input writes equal tables beside the old ones.
    Returns per topic the distinct records, those landed and those
    rejected, counted from what was written.
    """
    topics = list(TOPIC_TABLES)
    recs = distinct_records(raw.where(F.col("topic").isin(*topics)), RAW_RECORD_ID)
    # Each topic is judged by its own fields only; the union carries every
    # topic's typed columns, null where a row belongs to another topic.
    classified = None
    for topic in topics:
        c = codec.classify(recs.where(F.col("topic") == topic), [topic])
        classified = c if classified is None else classified.unionByName(c, allowMissingColumns=True)
    if strict:
        codec.raise_first_reject(classified)
    version = new_version_name()
    run_dir = os.path.join(out_dir, version)
    staged_path = os.path.join(run_dir, "_staged")
    outcome = F.when(F.col("_reason").isNull(), F.col("topic")).otherwise(F.lit("rejects"))
    classified.withColumn("_outcome", outcome).write.partitionBy("_outcome").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    for topic, table in TOPIC_TABLES.items():
        fields = codec.TOPIC_RULES[topic]["fields"]
        (staged.where(F.col("_outcome") == topic).select("partition", "offset", "key", "ts", *fields)
         .write.parquet(os.path.join(run_dir, table)))
    (staged.where(F.col("_outcome") == "rejects")
     .select("topic", "partition", "offset", "key", "value", F.col("_reason").alias("reason"))
     .write.parquet(os.path.join(run_dir, "rejects")))
    spark.createDataFrame([(version,)], "value string").coalesce(1).write.text(
        os.path.join(out_dir, "commits", version))
    counts = (spark.read.parquet(staged_path).groupBy("topic")
              .agg(F.count(F.lit(1)).alias("total"),
                   F.count_if(F.col("_outcome") != "rejects").alias("landed"),
                   F.count_if(F.col("_outcome") == "rejects").alias("rejected")))
    return counts.select("topic", "total", "landed", "rejected")


def landed_dir(spark: SparkSession, out_dir: str) -> str | None:
    """Folder of the newest completed landing under ``out_dir`` (holding one folder per table)."""
    v = current_version(spark, out_dir)
    return os.path.join(out_dir, v) if v else None
