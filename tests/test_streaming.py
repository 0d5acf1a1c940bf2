"""Streaming jobs against their batch forms, with micro-batches and a restart.

Inputs are cut into files at common time boundaries and fed one file per
trigger; half the files arrive before a first run and the rest before a
second run from the same checkpoints.  Fed in time order, no record is late,
so the streams must reproduce the batch results exactly.
"""

import datetime as dt
import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from msgflow import jobs
from msgflow.plans import correlation, inbound, lifecycle, volume
from msgflow.sources.sinks import keyed_records, read_batches, read_newest, write_batch
from msgflow.sources.tables import load_table
from msgflow.streaming import common, correlation as s_corr, inbound as s_inbound, lifecycle as s_life
from msgflow.streaming import volume as s_volume
from tests.compare import multiset_diff, spark_rows

BOUNDS = ["2024-03-05", "2024-03-15", "2024-03-25"]


def split(src_dir, table, dest):
    os.makedirs(dest, exist_ok=True)
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    edges = [None] + [dt.datetime.fromisoformat(b).replace(tzinfo=dt.timezone.utc) for b in BOUNDS] + [None]
    paths = []
    for i in range(len(edges) - 1):
        mask = None
        if edges[i] is not None:
            mask = pc.greater_equal(t["ts"], edges[i])
        if edges[i + 1] is not None:
            m2 = pc.less(t["ts"], edges[i + 1])
            mask = m2 if mask is None else pc.and_(mask, m2)
        part = t.filter(mask)
        p = os.path.join(dest, f"part-{i:03d}.staged")
        pq.write_table(part, p)
        paths.append(p)
    return paths


def arrive(paths, upto):
    """Make the first ``upto`` staged files visible to the stream."""
    for p in paths[:upto]:
        final = p[:-len(".staged")] + ".parquet"
        if not os.path.exists(final):
            os.rename(p, final)


@pytest.fixture()
def feeds(sf001, tmp_path):
    def make(*tables):
        out = {}
        for t in tables:
            folder = str(tmp_path / "in" / t)
            out[t] = (common.StreamInput(folder, "*.parquet", 1), split(sf001, t, folder))
        return out
    return make


def run_in_two_halves(feeds, start):
    for src, paths in feeds.values():
        arrive(paths, 2)
    common.await_all(start())
    for src, paths in feeds.values():
        arrive(paths, len(paths))
    common.await_all(start())


def same(a, b):
    oa, ob = multiset_diff(spark_rows(a), spark_rows(b))
    assert not oa and not ob, (oa, ob)


def test_latest_inbound_stream_equals_batch(spark, sf001, feeds, tmp_path):
    f = feeds("inbound")
    out = str(tmp_path / "out")
    run_in_two_halves(f, lambda: s_inbound.start_latest_inbound(spark, f["inbound"][0], out))
    same(s_inbound.published_latest(spark, out), inbound.latest_inbound(load_table(spark, sf001, "inbound")))
    rejects = s_inbound.rejected(spark, out)
    want = load_table(spark, sf001, "inbound").where(F.col("receivedAt").isNull()).select("partition", "offset")
    assert rejects.select("partition", "offset").distinct().count() == want.distinct().count()
    assert rejects.count() == rejects.select("partition", "offset").distinct().count()


def test_daily_volume_stream_emits_closed_days(spark, sf001, feeds, tmp_path):
    f = feeds("callbacks")
    out = str(tmp_path / "out")
    run_in_two_halves(f, lambda: s_volume.start_daily_volume_final(spark, f["callbacks"][0], out))
    cb = load_table(spark, sf001, "callbacks")
    got = s_volume.final_volumes(spark, out)
    assert got.groupBy("from", "to", "start").count().where("count > 1").count() == 0
    mx = cb.where("type = 'delivered'").select(F.unix_millis(F.max("ts"))).first()[0]
    want = volume.daily_volume(cb).where(F.col("end") + 100 <= mx)
    same(got.select("start", "end", "from", "to", "count"), want)


def test_materialized_volumes_equal_batch(spark, sf001, feeds, tmp_path):
    f = feeds("callbacks")
    out = str(tmp_path / "out")
    run_in_two_halves(f, lambda: s_volume.start_materialize_volumes(spark, f["callbacks"][0], out))
    same(s_volume.published_volumes(spark, out), volume.daily_volume(load_table(spark, sf001, "callbacks")))


def test_correlate_stream_equals_batch(spark, sf001, feeds, tmp_path):
    f = feeds("callbacks", "messages")
    out = str(tmp_path / "out")
    run_in_two_halves(f, lambda: s_corr.start_correlate_submissions(spark, f["callbacks"][0], f["messages"][0], out))
    want = correlation.correlate_submissions(load_table(spark, sf001, "callbacks"), load_table(spark, sf001, "messages"))
    same(s_corr.correlated(spark, out), want)


def test_minute_deliveries_stream_equals_batch(spark, sf001, feeds, tmp_path):
    f = feeds("callbacks", "messages")
    out = str(tmp_path / "out")
    run_in_two_halves(f, lambda: s_corr.start_minute_deliveries(spark, f["callbacks"][0], f["messages"][0], out))
    common.await_all(s_corr.start_minute_counts(spark, out))
    want = correlation.minute_deliveries(load_table(spark, sf001, "callbacks"), load_table(spark, sf001, "messages"))
    same(s_corr.published_minutes(spark, out), want)


def test_expand_lifecycle_stream_equals_batch(spark, sf001, feeds, tmp_path):
    f = feeds("messages")
    out = str(tmp_path / "out")
    run_in_two_halves(f, lambda: s_life.start_expand_lifecycle(spark, f["messages"][0], out))
    same(s_life.expanded(spark, out), lifecycle.expand_lifecycle(load_table(spark, sf001, "messages")))


def test_replayed_batch_is_written_once(spark, tmp_path):
    path = str(tmp_path / "t")
    a = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    write_batch(a, path, 0)
    write_batch(spark.createDataFrame([("a", 5)], "k string, v long"), path, 1)
    write_batch(spark.createDataFrame([("a", 5)], "k string, v long"), path, 1)
    got = {r["k"]: r["v"] for r in read_newest(spark, path, ["k"]).collect()}
    assert got == {"a": 5, "b": 2}
    assert read_batches(spark, path).count() == 3
    # What a crashed attempt left without a marker is never read.
    a.write.parquet(os.path.join(path, "batch_id=2", "attempt=crashed"))
    write_batch(a, path, 2)
    assert read_batches(spark, path).count() == 5


def test_write_topic_records(spark, sf001, tmp_path):
    out = jobs.write_topic(spark, sf001, out_dir=str(tmp_path / "out"))
    assert out.columns == ["key", "value"]
    assert out.count() == jobs.correlate_submissions(spark, sf001).count()


def test_stage_meter_counts_stream_rows(spark, sf001, feeds, tmp_path):
    f = feeds("inbound")
    out = str(tmp_path / "out")
    meter = common.StageMeter()
    spark.streams.addListener(meter.listener)
    try:
        for _, paths in f.values():
            arrive(paths, len(paths))
        common.await_all(s_inbound.start_latest_inbound(spark, f["inbound"][0], out))
        want = load_table(spark, sf001, "inbound").where(F.col("receivedAt").isNotNull()).count()
        # Progress events reach listeners asynchronously.
        deadline = time.time() + 30
        while meter.totals.get("aggregatedByLastMo", 0) < want and time.time() < deadline:
            time.sleep(0.2)
    finally:
        spark.streams.removeListener(meter.listener)
    assert meter.totals.get("aggregatedByLastMo") == want


def test_read_topic_stream_equals_batch(spark, sf001, feeds, tmp_path):
    from msgflow.streaming import topics
    f = feeds("callbacks")
    out = str(tmp_path / "out")
    run_in_two_halves(f, lambda: topics.start_read_topic(spark, f["callbacks"][0], out))
    # A third run with nothing new changes nothing.
    common.await_all(topics.start_read_topic(spark, f["callbacks"][0], out))
    same(topics.read_records(spark, out), jobs.read_topic(spark, sf001))


def test_event_rates_stream_equals_batch_counts(spark, sf001, feeds, tmp_path):
    from msgflow.plans import metrics
    from msgflow.streaming import metrics as s_metrics
    f = feeds("callbacks", "messages", "inbound")
    out = str(tmp_path / "out")
    cb, ms, ib = f["callbacks"][0], f["messages"][0], f["inbound"][0]

    def start():
        qs = s_corr.start_correlate_submissions(spark, cb, ms, out)
        qs += s_corr.start_minute_deliveries(spark, cb, ms, out)
        return qs

    run_in_two_halves(f, start)
    common.await_all(s_metrics.start_event_rates(spark, cb, ms, ib, out, out))
    got = s_metrics.published_rates(spark, out)
    want = metrics.event_rates(*[load_table(spark, sf001, t) for t in ("callbacks", "messages", "inbound")])
    same(got, want.select("stage", "bucket_start", "count", "rate"))


def test_streaming_landing_equals_batch_decoding(spark, sf001, tmp_path):
    from msgflow.sources import codec
    from msgflow.streaming import landing
    folder = str(tmp_path / "raw")
    paths = split(sf001, "raw_records", folder)
    arrive(paths, len(paths))
    raw = common.StreamInput(folder, "*.parquet", 1).read(spark, "raw_records")
    out = str(tmp_path / "out")
    common.await_all(landing.start_land_raw_records(spark, raw, out))
    raw_batch = load_table(spark, sf001, "raw_records")
    same(landing.landed(spark, out, "callbacks"), codec.decode_callbacks(raw_batch))
    same(landing.landed(spark, out, "inbound"), codec.decode_inbound(raw_batch))
    same(landing.landed(spark, out, "rejects"), codec.reject_records(raw_batch))


def test_kafka_shaped_rows_decode_like_landed_ones(spark):
    from msgflow.sources import codec, kafka
    # Made-up Kafka rows: binary key and value, as the Kafka source delivers them.
    rows = [(b"e-1", b'{"messageid":null,"externalId":"e-1","type":"delivered","from":"S","to":"+1",'
             b'"receivedAt":"2024-03-01T10:00:00.5Z"}', "callbacks", 0, 7, dt.datetime(2024, 3, 1, 10, 0, 1), 0),
            (None, b"{bad", "callbacks", 0, 8, dt.datetime(2024, 3, 1, 10, 0, 2), 0)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                     "timestamp timestamp, timestampType int")
    raw = kafka.kafka_records(df)
    good, bad = codec.decode_topic(raw, "callbacks")
    g = good.collect()
    assert [(r["offset"], r["externalId"], r["type"]) for r in g] == [(7, "e-1", "delivered")]
    assert [r["reason"] for r in bad.collect()] == ["malformed"]


@pytest.fixture()
def by_partition(sf001, tmp_path):
    """Tables as folders with a file per log partition, newest partition first, one file per trigger."""
    def make(table):
        folder = tmp_path / "tables" / f"{table}.parquet"
        folder.mkdir(parents=True)
        t = pq.read_table(os.path.join(sf001, f"{table}.parquet"))
        now = time.time()
        for i in sorted(set(t["partition"].to_pylist()), reverse=True):
            path = str(folder / f"part-{i:03d}.parquet")
            pq.write_table(t.filter(pc.equal(t["partition"], i)), path)
            os.utime(path, (now - i, now - i))
        return common.table_input(str(tmp_path / "tables"), table, 1)
    return make


def test_no_record_is_too_late(spark, sf001, by_partition, tmp_path):
    from msgflow.streaming import topics
    common.await_all(topics.start_read_topic(spark, by_partition("callbacks"), str(tmp_path / "a")))
    same(topics.read_records(spark, str(tmp_path / "a")), jobs.read_topic(spark, sf001))
    common.await_all(s_life.start_expand_lifecycle(spark, by_partition("messages"), str(tmp_path / "b")))
    same(s_life.expanded(spark, str(tmp_path / "b")), lifecycle.expand_lifecycle(load_table(spark, sf001, "messages")))


def test_late_delivery_counts_while_its_day_is_open(spark, tmp_path):
    # Made-up receipts: the second file's delivery is an hour behind the stream, its day still open.
    row = lambda ts, offset: ("k", dt.datetime.fromisoformat(ts), 0, offset, None, "k", "delivered", "S", "+1", None)
    schema = load_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.01", "callbacks").schema
    folder = str(tmp_path / "in")
    for i, ts in enumerate(["2024-03-01T12:00:00+00:00", "2024-03-01T11:00:00+00:00", "2024-03-03T00:00:00+00:00"]):
        spark.createDataFrame([row(ts, i)], schema).coalesce(1).write.mode("append").parquet(folder)
        common.await_all(s_volume.start_daily_volume_final(
            spark, common.StreamInput(folder, "*.parquet", 1), str(tmp_path / "out")))
    assert [r["count"] for r in s_volume.final_volumes(spark, str(tmp_path / "out")).collect()] == [2]


def test_published_logs_hold_the_returned_rows(spark, sf001, tmp_path):
    for job, log in ((jobs.latest_inbound, "molatest"), (jobs.daily_volume_final, "mt-country"),
                     (jobs.correlate_submissions, "submitted"), (jobs.minute_deliveries, "agg-recipient-country"),
                     (jobs.expand_lifecycle, "callbacks")):
        out = str(tmp_path / log)
        rows = job(spark, sf001, out_dir=out)
        records = spark.read.parquet(os.path.join(out, log))
        assert records.columns == ["key", "value"]
        # These two logs hold every update on the way to the table.
        n = {"molatest": lambda: inbound.accepted_inbound(load_table(spark, sf001, "inbound")).select("partition", "offset").distinct().count(),
             "agg-recipient-country": lambda: rows.agg(F.sum("count")).first()[0]}.get(log, rows.count)()
        assert records.count() == n > 0


def test_only_a_newer_arrival_updates_its_pair(spark, tmp_path):
    # Made-up inbound messages: an older record, a copy of the first one and a newer record follow the first.
    schema = load_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.01", "inbound").schema
    time_of = lambda minute: dt.datetime(2024, 3, 1, 12, minute, tzinfo=dt.timezone.utc)
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    for minute, offset in ((5, 1), (3, 0), (5, 1), (9, 2)):
        values = {"ts": time_of(minute), "receivedAt": time_of(minute), "partition": 0, "offset": offset, "from": "+1", "to": "S"}
        row = tuple(values.get(name) for name in schema.names)
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(folder)
        common.await_all(s_inbound.start_latest_inbound(spark, common.StreamInput(folder, "*.parquet", 1), out))
    sent = read_batches(spark, os.path.join(out, s_inbound.MOLATEST)).orderBy("batch_id").select("value").collect()
    assert [r.value for r in sent] == ["2024-03-01T12:05:00Z", "2024-03-01T12:09:00Z"]


def test_published_values_keep_microseconds(spark):
    exact = spark.sql("SELECT 'k' AS key, named_struct('at', timestamp'2024-03-01 12:00:00.123456Z') AS submitted")
    value = keyed_records(exact, "key", ["submitted"]).first().value
    assert value == '{"submitted":{"at":"2024-03-01T12:00:00.123456Z"}}'


def test_lookup_streams_answer_from_the_published_days(spark, sf001, tmp_path):
    counts = {(r["from"], r["to"], r["start"]): r["count"]
              for r in volume.daily_volume(load_table(spark, sf001, "callbacks")).collect()}
    day = F.floor(F.unix_millis("ts") / 86_400_000) * 86_400_000
    rows = jobs.enrich_with_volume_stream(spark, sf001, str(tmp_path / "enriched")).withColumn("day", day).collect()
    assert rows and all(r["volume"] == counts.get((r["from"], r["to"], r["day"])) for r in rows)
    answers = jobs.volume_check_stream(spark, sf001, str(tmp_path / "answers")).withColumnRenamed("as_of", "ts")
    rows = answers.withColumn("day", day).collect()
    assert any(r["volume"] for r in rows)
    assert all(r["volume"] == counts.get((r["from"], r["to"], r["day"])) for r in rows)


def test_published_volumes_may_hold_only_empty_batches(spark, tmp_path):
    path = str(tmp_path / s_volume.VOLUMES)
    write_batch(spark.createDataFrame([], s_volume.VOLUME_SCHEMA), path, 0, partition_by=("start",))
    assert s_volume.published_volumes(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("job", ["event_rates_stream", "decaying_rates_stream"])
def test_meters_join_submissions_once(spark, sf001, tmp_path, monkeypatch, job):
    joins = []

    def wait(queries):
        for q in queries:
            q.awaitTermination()
            joins.extend(o.operatorName for p in q.recentProgress for o in p.stateOperators if "Join" in o.operatorName)

    monkeypatch.setattr(common, "await_all", wait)
    got = getattr(jobs, job)(spark, sf001, str(tmp_path), grace_ms=90 * 86_400_000)
    assert len(joins) == 2
    want = getattr(jobs, job.removesuffix("_stream"))(spark, sf001)
    same(got, want.select(got.columns))
