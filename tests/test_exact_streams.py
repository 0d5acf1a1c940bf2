"""Streams that must equal their batch form however their input is cut and however often they stop."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from msgflow.plans import correlation as minutes, metrics as meters, volume
from msgflow.sources.tables import load_table
from msgflow.streaming import common, correlation, exact_volume, expiry, local_days, lookups, metrics


def rows(df):
    return sorted(df.collect(), key=repr)


def land(spark, table, folder, cuts):
    """Cut a topic into files, each log partition in offset order, and return the input that reads one at a time.

    Partitions are cut at different places, so their times drift apart.
    """
    share = F.expr("percent_rank() OVER (PARTITION BY partition ORDER BY offset)")
    part = F.least(F.floor((share + F.col("partition") % 3 / 10) * cuts), F.lit(cuts - 1))
    for i, rows in enumerate([table.withColumn("part", part).where(F.col("part") == i).drop("part") for i in range(cuts)]):
        rows.coalesce(1).write.parquet(os.path.join(folder, f"staged-{i}"))
    return common.StreamInput(os.path.join(folder, "in"), "*.parquet", 1)


def arrive(folder, i):
    os.makedirs(os.path.join(folder, "in"), exist_ok=True)
    staged = os.path.join(folder, f"staged-{i}")
    for name in os.listdir(staged):
        if name.endswith(".parquet"):
            os.link(os.path.join(staged, name), os.path.join(folder, "in", f"{i}.parquet"))


@pytest.mark.parametrize("cuts", [1, 4])
def test_final_days_do_not_depend_on_batches(spark, odd_dir, tmp_path, cuts):
    callbacks = load_table(spark, odd_dir, "callbacks")
    folder, out = str(tmp_path), str(tmp_path / "out")
    src = land(spark, callbacks, folder, cuts)
    n = callbacks.select("partition").distinct().count()
    emitted = 0
    for i in range(cuts):
        arrive(folder, i)
        common.await_all(exact_volume.start_exact_volume(spark, src, out, n))
        now = exact_volume.exact_volumes(spark, out).count()
        assert now >= emitted
        emitted = now
    for _ in range(2):
        exact_volume.finish_exact_volume(spark, out)
    assert rows(exact_volume.exact_volumes(spark, out)) == rows(volume.daily_volume_final(callbacks))
    assert rows(exact_volume.late_receipts(spark, out)) == rows(volume.drop_late(callbacks))


def test_a_partition_is_late_by_its_own_time_only(spark, tmp_path):
    # Made-up receipts: partition 0 runs two days ahead of partition 1, then gets one of the first day.
    schema = load_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001", "callbacks").schema
    receipts = [(0, 0, "2024-03-01T10"), (0, 1, "2024-03-03T10"), (1, 0, "2024-03-01T11"), (0, 2, "2024-03-01T12"), (1, 1, "2024-03-03T01")]
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    counts = []
    for partition, offset, hour in receipts:
        values = {"partition": partition, "offset": offset, "ts": dt.datetime.fromisoformat(f"{hour}:00+00:00"),
                  "type": "delivered", "from": "S", "to": "+1"}
        spark.createDataFrame([tuple(values.get(c) for c in schema.names)], schema).coalesce(1).write.mode("append").parquet(folder)
        common.await_all(exact_volume.start_exact_volume(spark, common.StreamInput(folder, "*.parquet", 1), out, 2))
        counts.append([r["count"] for r in exact_volume.exact_volumes(spark, out).collect()])
    assert counts == [[], [], [], [], [2]]
    assert [(r.partition, r.offset) for r in exact_volume.late_receipts(spark, out).collect()] == [(0, 2)]


def periods_by_hand(inbound):
    """Each visible document, from the records of its pair in order."""
    pairs = {}
    for r in {(r.ts, r.partition, r.offset, r["from"], r["to"], r.receivedAt) for r in inbound.collect() if r.receivedAt}:
        pairs.setdefault(r[3:5], []).append(r)
    found = []
    for (sender, to), rows in pairs.items():
        rows.sort(key=lambda r: r[:3])
        for row, following in zip(rows, [*rows[1:], None], strict=True):
            expiry_ = row[5] + dt.timedelta(seconds=60)
            replaced = following is not None and following[0] < expiry_
            until = following[0] if replaced else expiry_
            if until > row[0]:
                found.append((row[1], row[2], sender, to, row[0], until, "replaced" if replaced else "expired"))
    return sorted(found, key=repr)


@pytest.mark.parametrize("cuts", [1, 3])
def test_documents_expire_or_are_replaced(spark, odd_dir, tmp_path, cuts):
    inbound = load_table(spark, odd_dir, "inbound")
    # Made-up receive times close to the record times, and few pairs, so that documents replace each other.
    inbound = inbound.withColumn("from", F.when(F.col("offset") % 7 > 0, F.lit("+1")))
    minute = F.timestamp_micros(F.unix_micros("ts") % 7_200_000_000 + 1_710_000_000_000_000)
    inbound = inbound.withColumn("to", F.lit("S")).withColumn("ts", minute)
    inbound = inbound.withColumn("receivedAt", F.when(F.col("offset") % 11 > 0, F.expr("ts - make_dt_interval(0, 0, 0, offset % 70)")))
    folder, out = str(tmp_path), str(tmp_path / "out")
    src = land(spark, inbound, folder, cuts)
    for i in range(cuts):
        arrive(folder, i)
        common.await_all(expiry.start_expiring_documents(spark, src, out))
    want = periods_by_hand(inbound)
    assert {row[-1] for row in want} == {"replaced", "expired"}
    assert [tuple(r) for r in rows(expiry.document_periods(spark, out))] == want
    at = want[len(want) // 2][4]
    live = {(r["from"], r["to"], r.ts) for r in expiry.live_documents(spark, out, at).collect()}
    assert live == {(f, t, start) for _, _, f, t, start, until, _ in want if start <= at < until} != set()
    assert expiry.rejected(spark, out).count() == inbound.where("receivedAt IS NULL").select("partition", "offset").distinct().count()


def test_closed_minutes_come_once(spark, odd_dir, tmp_path):
    callbacks, messages = (load_table(spark, odd_dir, name) for name in ("callbacks", "messages"))
    bounds = ["2024-03-10", "2024-03-24"]
    out, srcs = str(tmp_path / "out"), {}
    for i in range(3):
        for name, table in (("callbacks", callbacks), ("messages", messages)):
            part = F.lit(0)
            for bound in bounds:
                part = part + (F.col("ts") >= F.lit(bound).cast("timestamp")).cast("int")
            table.where(part == i).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
            srcs[name] = common.StreamInput(str(tmp_path / name), "*.parquet", 1)
        common.await_all(correlation.start_final_minutes(spark, srcs["callbacks"], srcs["messages"], out))
    last = min(t.agg(F.max(F.unix_millis("ts"))).first()[0] for t in (callbacks, messages))
    # Nothing was read late, so every minute that has closed has its full count.
    closed = minutes.minute_deliveries(callbacks, messages).where(F.col("end") <= last - 24 * 3_600_000)
    assert rows(correlation.final_minutes(spark, out)) == rows(closed) != []


def test_local_days_end_by_their_own_clock(spark, odd_dir, tmp_path):
    callbacks, messages, countries = (load_table(spark, odd_dir, name) for name in ("callbacks", "messages", "countries"))
    want = minutes.sender_country_local_daily(callbacks, messages, countries).collect()
    # The clocks of New York and London change within these bounds.
    bounds, out, srcs = ["2024-03-12", "2024-04-02"], str(tmp_path / "out"), {}
    issued, grace = [], dt.timedelta(hours=30)
    for i in range(3):
        newest = []
        for name, table in (("callbacks", callbacks), ("messages", messages)):
            part = F.lit(0)
            for bound in bounds:
                part = part + (F.col("ts") >= F.lit(bound).cast("timestamp")).cast("int")
            table.where(part == i).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
            srcs[name] = common.StreamInput(str(tmp_path / name), "*.parquet", 1)
            newest.append(table.where(part <= i).agg(F.max("ts")).first()[0])
        common.await_all(local_days.start_local_days(spark, srcs["callbacks"], srcs["messages"], countries, out,
                                                     day_grace_ms=grace // dt.timedelta(milliseconds=1)))
        now = rows(local_days.local_days(spark, out))
        assert set(issued) <= set(now) and len(now) == len(set(now))
        assert all(r.window_end + grace <= max(newest) for r in now)
        issued = now
    # Nothing was read late, so every day that has ended has its full count.
    assert issued == sorted((r for r in want if r.window_end + grace <= min(newest)), key=repr)
    assert len({r.window_end - r.window_start for r in issued}) > 1


def test_state_of_one_key_is_spread(spark, tmp_path):
    # Made-up receipts and messages that all share one key, over ten days.
    schema = {name: load_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001", name).schema for name in ("callbacks", "messages")}
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    srcs, tables = {}, {}
    for name in schema:
        values = [{"key": "k", "partition": 0, "offset": i, "ts": start + dt.timedelta(hours=i), "type": "submitted", "externalId": "e"}
                  for i in range(240)]
        tables[name] = spark.createDataFrame([tuple(v.get(c) for c in schema[name].names) for v in values], schema[name])
        tables[name].coalesce(1).write.parquet(str(tmp_path / name))
        srcs[name] = common.StreamInput(str(tmp_path / name), "*.parquet")
    out = str(tmp_path / "out")
    query, = correlation.start_correlate_submissions(spark, srcs["callbacks"], srcs["messages"], out, grace_ms=20 * 86_400_000)
    query.awaitTermination()
    want = minutes.correlate_submissions(tables["callbacks"], tables["messages"])
    assert correlation.correlated(spark, out).count() == want.count() > 2000
    state = spark.read.format("statestore").option("joinSide", "left").option("operatorId", 0).load(
        os.path.join(out, "_checkpoints", correlation.SUBMITTED_OUT))
    assert state.select("partition_id").distinct().count() > 2


def append_part(table, folder, i, cuts, place):
    """Add every ``cuts``-th row to ``folder``, so each part spans the whole time and the later ones are late."""
    table.where(F.pmod(F.xxhash64(place), F.lit(cuts)) == i).coalesce(1).write.mode("append").parquet(folder)


def test_lookups_count_what_was_published_and_what_was_missed(spark, odd_dir, tmp_path):
    callbacks, requests, arrivals = (load_table(spark, odd_dir, name) for name in ("callbacks", "lookup_requests", "lookup_arrivals"))
    # Made-up times: published up to six hours before the lookup came, so that answers miss something.
    arrivals = arrivals.withColumn("published_to", F.expr("arrived_at - make_dt_interval(0, arrival_id % 7)"))
    receipts = {(r.partition, r.offset): r for r in callbacks.where("type = 'delivered'").collect()}
    asked = {r.request_id: r for r in requests.where("kind = 'volume-check'").collect()}
    want = []
    for a in arrivals.collect():
        if a.request_id in asked:
            r = asked[a.request_id]
            times = [c.ts for c in receipts.values() if None not in (r["from"], r["to"]) and c.ts.date() == r.as_of.date()
                     and (c["from"], c["to"]) == (r["from"], r["to"])]
            seen = sum(t <= a.published_to for t in times)
            want.append((a.arrival_id, a.request_id, a.arrived_at, seen or None, sum(a.published_to < t <= a.arrived_at for t in times)))
    assert any(row[3] for row in want) and any(row[4] for row in want)
    folder, out = str(tmp_path), str(tmp_path / "out")
    srcs = [common.StreamInput(f"{folder}/{name}") for name in ("arrivals", "callbacks")]
    for i in range(3):
        append_part(arrivals, f"{folder}/arrivals", i, 3, "arrival_id")
        append_part(callbacks, f"{folder}/callbacks", i, 3, "offset")
        common.await_all(lookups.start_lookup_answers(spark, *srcs, requests, out))
    assert [tuple(r) for r in lookups.lookup_answers(spark, out).orderBy("arrival_id").collect()] == sorted(want)


def test_rates_go_on_after_a_stop(spark, odd_dir, tmp_path):
    topics = {name: load_table(spark, odd_dir, name) for name in ("callbacks", "messages", "inbound")}
    subs, dels = minutes.join_stages(topics["callbacks"], topics["messages"])
    joined = {correlation.SUBMITTED_OUT: subs.select(F.col("s_ts").alias("ts")), correlation.JOINED_OUT: dels.select("d_ts")}
    folder, out = str(tmp_path), str(tmp_path / "out")
    published = []
    for i in range(3):
        for name, table in topics.items():
            append_part(table, f"{folder}/{name}", i, 3, "offset")
        for name, table in joined.items():
            append_part(table, f"{folder}/joins/{name}", i, 3, table.columns[0])
        srcs = [common.StreamInput(f"{folder}/{name}") for name in topics]
        common.await_all(metrics.start_decaying_rates(spark, *srcs, f"{folder}/joins", out, grace_ms=90 * 86_400_000))
        published.append(metrics.published_decaying_rates(spark, out).count())
    assert published == sorted(set(published))
    found, want = ({(r.stage, r.t): r[2:] for r in df.collect()} for df in (
        metrics.published_decaying_rates(spark, out), meters.decaying_rates(*topics.values())))
    assert found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k], rel=1e-9) for k in want)


def test_records_wait_in_files_for_their_window(spark, sf001, tmp_path):
    srcs, out = [common.table_input(sf001, name) for name in ("callbacks", "messages")], str(tmp_path)
    queries = correlation.start_final_minutes(spark, *srcs, out)
    queries += local_days.start_local_days(spark, *srcs, load_table(spark, sf001, "countries"), out)
    common.await_all(queries)
    assert not any(p.stateOperators for q in queries for p in q.recentProgress)
    assert correlation.final_minutes(spark, out).count() > local_days.local_days(spark, out).count() > 0


def test_joins_clear_their_state_with_the_next_data(spark, sf001, tmp_path):
    srcs, out = [common.table_input(sf001, name) for name in ("callbacks", "messages")], str(tmp_path)
    for start in (lambda: correlation.start_minute_deliveries(spark, *srcs, out), lambda: correlation.start_minute_counts(spark, out)):
        query, = start()
        query.awaitTermination()
        assert [p.numInputRows > 0 for p in query.recentProgress if "addBatch" in p.durationMs] == [True]
