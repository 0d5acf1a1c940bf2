"""Sinks, idempotent writes, job parameters and the command line."""

import datetime as dt
import json
import os
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from msgflow import jobs
from msgflow.__main__ import job_names, main
from msgflow.sources import sinks

UTC = dt.timezone.utc


def test_upsert_replay_leaves_table_equal(spark, tmp_path):
    path = str(tmp_path / "docs")
    first = spark.createDataFrame([("a", "b", 1), ("c", None, 2)], "from string, to string, v long")
    sinks.upsert_by_key(spark, first, path, ["from", "to"])
    upd = spark.createDataFrame([("a", "b", 5), (None, "x", 7)], "from string, to string, v long")
    once = sorted(map(tuple, sinks.upsert_by_key(spark, upd, path, ["from", "to"]).collect()), key=repr)
    twice = sorted(map(tuple, sinks.upsert_by_key(spark, upd, path, ["from", "to"]).collect()), key=repr)
    assert once == twice == sorted([("a", "b", 5), ("c", None, 2), (None, "x", 7)], key=repr)


def test_write_topic_keys_and_nulls(spark, tmp_path):
    df = spark.createDataFrame([(None, "b", 1, 2, "x", 3)], "from string, to string, start long, end long, c string, count long")
    sinks.write_topic(df.drop("c"), str(tmp_path), "mt-country")
    rows = spark.read.parquet(str(tmp_path / "mt-country")).collect()
    assert rows[0]["key"] == "null#b"
    assert json.loads(rows[0]["value"]) == {"from": None, "to": "b", "start": 1, "end": 2, "count": 3}


def test_list_volumes_bounds(spark, sf001):
    all_rows = jobs.list_volumes(spark, sf001)
    lo, hi = 1709596800000 + 3600_000, 1710201600000  # mid-day lower bound, midnight upper bound
    got = jobs.list_volumes(spark, sf001, lo=lo, hi=hi)
    want = all_rows.where((F.col("start") >= lo) & (F.col("start") < hi))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert got.count() > 0


def _window(ts, zone, h):
    z = ZoneInfo(zone)
    def start(d):
        return dt.datetime(d.year, d.month, d.day, h, tzinfo=z, fold=0).astimezone(UTC)
    d = (ts.astimezone(z) - dt.timedelta(hours=h)).date()
    for c in (d - dt.timedelta(days=1), d, d + dt.timedelta(days=1)):
        if start(c) <= ts < start(c + dt.timedelta(days=1)):
            return c, start(c), start(c + dt.timedelta(days=1))
    raise AssertionError(ts)


def test_daily_volume_in_a_zone(spark, sf001):
    zone, h = "America/New_York", 2
    seen = {}
    for r in pq.read_table(os.path.join(sf001, "callbacks.parquet")).to_pylist():
        if r["type"] == "delivered":
            seen[(r["partition"], r["offset"])] = r
    want = {}
    for r in seen.values():
        day, s, e = _window(r["ts"], zone, h)
        k = (day, int(s.timestamp() * 1000), int(e.timestamp() * 1000), r["from"], r["to"])
        want[k] = want.get(k, 0) + 1
    got = {(r["day"], r["start"], r["end"], r["from"], r["to"]): r["count"]
           for r in jobs.daily_volume_zoned(spark, sf001, zone=zone, start_hour=h).collect()}
    assert got == want


def test_start_of_day_in_a_zone(spark, sf001):
    zone, h = "Australia/Sydney", 6
    got = {r["request_id"]: r for r in jobs.start_of_day(spark, sf001, zone=zone, start_hour=h).collect()}
    for r in pq.read_table(os.path.join(sf001, "lookup_requests.parquet")).to_pylist():
        day, s, _ = _window(r["as_of"], zone, h)
        g = got[r["request_id"]]
        assert (g["day"], g["day_start_ms"]) == (day, int(s.timestamp() * 1000))


def test_command_line_runs_a_job(spark, sf0001, tmp_path):
    assert "daily_volume" in job_names()
    out = str(tmp_path / "dv")
    assert main(["daily_volume", sf0001, out, "--master", "local[2]"]) == 0
    assert spark.read.parquet(out).count() == jobs.daily_volume(spark, sf0001).count()
    out2 = str(tmp_path / "zoned")
    assert main(["daily_volume_zoned", sf0001, out2, "--param", "zone=Asia/Kolkata", "--param", "start_hour=6"]) == 0
    assert spark.read.parquet(out2).count() > 0
    # An existing output folder is refused, and what it holds is left as it was.
    before = sorted(spark.read.parquet(out).inputFiles())
    with pytest.raises(AnalysisException):
        main(["daily_volume_zoned", sf0001, out])
    assert sorted(spark.read.parquet(out).inputFiles()) == before


def test_versions_only_add_files(spark, tmp_path):
    path = str(tmp_path / "docs")
    a = spark.createDataFrame([("a", 1)], "k string, v long")
    b = spark.createDataFrame([("a", 2), ("b", 3)], "k string, v long")
    sinks.write_versioned(spark, a, path)
    first = sinks.current_version(spark, path)
    sinks.write_versioned(spark, b, path)
    second = sinks.current_version(spark, path)
    assert second > first
    # The earlier version is still there, unchanged; the newest one is current.
    assert [tuple(r) for r in spark.read.parquet(os.path.join(path, first)).collect()] == [("a", 1)]
    assert sorted(map(tuple, sinks.read_versioned(spark, path).collect())) == [("a", 2), ("b", 3)]
    # A version folder without its commit marker (a failed write) is never current.
    a.write.parquet(os.path.join(path, "v9999999999999-unmarked"))
    assert sinks.current_version(spark, path) == second


def test_materialize_writes_a_new_folder_each_time(spark):
    from msgflow.session import materialize

    df = spark.range(5).withColumn("sq", F.col("id") * F.col("id"))
    one, two = materialize(df, "squares"), materialize(df, "squares")
    assert one.inputFiles() and set(one.inputFiles()).isdisjoint(two.inputFiles())
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect())) == [(i, i * i) for i in range(5)]


def test_kafka_output_needs_servers():
    servers = {"kafka.bootstrap.servers": "broker:9092", "kafka.acks": "all"}
    assert sinks.kafka_options("submitted", servers) == {**servers, "topic": "submitted"}
    with pytest.raises(ValueError, match="bootstrap"):
        sinks.kafka_options("submitted", None)


def test_published_results_are_those_of_the_jobs_and_come_once(spark, odd_dir, tmp_path):
    out = str(tmp_path / "out")
    jobs.publish_results(spark, odd_dir, out)
    found = jobs.publish_results(spark, odd_dir, out)
    counts = {r["topic"]: r["count"] for r in found.groupBy("topic").count().collect()}
    inbound = spark.read.parquet(f"{odd_dir}/inbound.parquet").where("receivedAt IS NOT NULL")
    want = {"submitted": jobs.correlate_submissions(spark, odd_dir).count(),
            "mt-country": jobs.daily_volume_final(spark, odd_dir).count(),
            "agg-recipient-country": jobs.minute_delivery_updates(spark, odd_dir).count(),
            "molatest": inbound.select("partition", "offset").distinct().count()}
    assert counts == {topic: n for topic, n in want.items() if n}
    volumes = found.where("topic = 'mt-country'").select(
        F.from_json("value", "start long, end long, from string, to string, count long").alias("v")).select("v.*")
    kept = jobs.daily_volume_final(spark, odd_dir).select("start", "end", "from", "to", "count")
    assert sorted(map(tuple, volumes.collect()), key=repr) == sorted(map(tuple, kept.collect()), key=repr)


def test_publishing_to_a_broker_needs_its_address(spark, tmp_path):
    records = spark.createDataFrame([("submitted", None, "{}")], "topic string, key string, value string")
    with pytest.raises(ValueError, match="bootstrap"):
        sinks.publish_once(records, str(tmp_path / "out"), {})
