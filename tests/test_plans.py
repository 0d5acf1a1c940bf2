"""Plan shape: no Cartesian products, no unpartitioned windows, no Python on
the hot path, filters pushed into the scans."""

import re

import pytest
from pyspark.sql import functions as F

from msgflow import jobs

BATCH = [n for n in dir(jobs) if not n.startswith("_") and getattr(getattr(jobs, n), "__module__", "") == "msgflow.jobs"
         and not n.endswith("_stream") and n not in {"materialize_volumes", "write_topic", "land_raw_records",
                                                      "upsert_message_docs", "latest_inbound_ttl_upsert"}]
# Jobs allowed to run Python: the decaying-rate recurrence over per-stage bucket series.
PYTHON_OK = {"decaying_rates"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_plan_shape(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not re.search(r"Window \[[^\]]*\], \[\]", plan), "window without partitioning"
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only partial aggregates (one row per task) may be gathered into one partition.
            assert "HashAggregate" in lines[i + 1] and "partial_" in lines[i + 1], line
    if name not in PYTHON_OK:
        assert "EvalPython" not in plan and "InPandas" not in plan


def test_status_filter_reaches_scan(spark, sf001):
    plan = plan_of(jobs.daily_volume(spark, sf001))
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,delivered)]" in plan
    assert re.search(r"ReadSchema: struct<ts:timestamp,partition:int,offset:bigint,type:string,from:string,to:string>",
                     plan)


def test_broadcast_only_within_row_bound(spark, sf001):
    from msgflow.operators.joins import broadcast_if_bounded, within_rows
    from msgflow.sources.tables import load_table

    countries = load_table(spark, sf001, "countries")
    n = countries.count()
    assert within_rows(countries, n) and not within_rows(countries, n - 1)
    msgs = load_table(spark, sf001, "messages").select("country")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = msgs.join(broadcast_if_bounded(countries.select(F.col("name").alias("country")), n), "country")
        large = msgs.join(broadcast_if_bounded(countries.select(F.col("name").alias("country")), n - 1), "country")
        assert "BroadcastHashJoin" in plan_of(small)
        assert "BroadcastHashJoin" not in plan_of(large)
        assert small.count() == large.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
