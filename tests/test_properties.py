"""End-to-end properties over data derived from the tables by Spark."""

from pyspark.sql import functions as F

from msgflow.plans import correlation, lifecycle, volume
from msgflow.sources.tables import load_table


def test_expansion_then_correlation_counts_each_message_once(spark, sf001):
    msgs = load_table(spark, sf001, "messages").dropDuplicates(["partition", "offset"])
    unique_keys = msgs.groupBy("key").count().where("count = 1 AND key IS NOT NULL").select("key")
    m = msgs.join(unique_keys, "key")
    receipts = lifecycle.expand_lifecycle(m).select(
        "key", "ts", F.col("src_partition").alias("partition"),
        (F.col("src_offset") * 2 + F.when(F.col("type") == "delivered", 1).otherwise(0)).alias("offset"),
        "messageid", "externalId", "type", "from", "to", "receivedAt")
    s = correlation.correlate_submissions(receipts, m)
    assert s.count() == m.count()
    minutes = correlation.minute_deliveries(receipts, m)
    assert minutes.agg(F.sum("count")).first()[0] == m.count()
    assert volume.daily_volume(receipts).agg(F.sum("count")).first()[0] == m.count()


def test_repartitioning_changes_no_result(spark, sf001):
    cb = load_table(spark, sf001, "callbacks")
    ms = load_table(spark, sf001, "messages")
    base = sorted(map(tuple, correlation.minute_deliveries(cb, ms).collect()), key=repr)
    shuffled = sorted(map(tuple, correlation.minute_deliveries(
        cb.repartition(13, F.rand(3)), ms.repartition(5, "country")).collect()), key=repr)
    assert base == shuffled
    v1 = sorted(map(tuple, volume.daily_volume_changelog(cb).collect()), key=repr)
    v2 = sorted(map(tuple, volume.daily_volume_changelog(cb.repartition(7, F.rand(1))).collect()), key=repr)
    assert v1 == v2
