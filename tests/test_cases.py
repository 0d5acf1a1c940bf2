"""Hand-worked cases on small rows built here, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from msgflow.functions.days import zoned_day
from msgflow.plans import correlation, inbound, volume
from msgflow.schemas import CALLBACKS_TOPIC, INBOUND_TOPIC, LOOKUP_REQUESTS, MESSAGES_TOPIC

UTC = dt.timezone.utc
W = 5 * 3600 * 1000


def t(ms):
    return dt.datetime.fromtimestamp(ms / 1000, UTC)


def at(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def cb(spark, rows):
    """Callbacks from (key, ts, partition, offset, messageid, externalId, type, from, to, receivedAt)."""
    return spark.createDataFrame(rows, CALLBACKS_TOPIC)


def msgs(spark, rows):
    return spark.createDataFrame(rows, MESSAGES_TOPIC)


BASE = 1_709_000_000_000


def test_join_bounds_are_inclusive(spark):
    m = msgs(spark, [("m1", t(BASE), 0, 0, "m1", "S", "R", "1", "1", "Kenya")])
    offsets = [-W - 1, -W, W, W + 1]
    c = cb(spark, [("m1", t(BASE + o), 0, i, "m1", f"e-{i}", "submitted", "S", "R", t(BASE + o))
                   for i, o in enumerate(offsets)])
    got = sorted(r["key"] for r in correlation.correlate_submissions(c, m).collect())
    assert got == ["e-1", "e-2"]


def test_duplicates_multiply_in_second_join(spark):
    m = msgs(spark, [("m1", t(BASE), 0, 0, "m1", "S", "R", "1", "1", "Kenya"),
                     ("m1", t(BASE + 1000), 0, 1, "m1", "S", "R", "1", "1", "Kenya")])
    c = cb(spark, [("m1", t(BASE), 1, 0, "m1", "e-1", "submitted", "S", "R", t(BASE)),
                   ("e-1", t(BASE + 10), 1, 1, None, "e-1", "delivered", "S", "R", t(BASE)),
                   ("e-1", t(BASE + 20), 1, 2, None, "e-1", "delivered", "S", "R", t(BASE)),
                   # a replayed copy of the last record counts once
                   ("e-1", t(BASE + 20), 1, 2, None, "e-1", "delivered", "S", "R", t(BASE))])
    md = correlation.minute_deliveries(c, m).collect()
    assert sum(r["count"] for r in md) == 4
    assert {r["key"] for r in md} == {"S#Kenya"}


def test_delivery_without_submission(spark):
    m = msgs(spark, [("m1", t(BASE), 0, 0, "m1", "S", "R", "1", "1", "Kenya")])
    c = cb(spark, [("e-9", t(BASE), 0, 0, None, "e-9", "delivered", "S", "R", t(BASE)),
                   (None, t(BASE), 0, 1, None, None, "delivered", "S", "R", t(BASE))])
    assert correlation.minute_deliveries(c, m).count() == 0
    assert volume.daily_volume(c).first()["count"] == 2
    reasons = sorted(r["reason"] for r in correlation.orphan_deliveries(c, m).collect())
    assert reasons == ["no_submission", "no_submission"]


def test_status_filter_is_exact(spark):
    rows = [("k", t(BASE), 0, i, None, "e", typ, "S", "R", None)
            for i, typ in enumerate(["delivered", "Delivered", "DELIVERED", " delivered", "rejected", None])]
    assert volume.daily_volume(cb(spark, rows)).first()["count"] == 1


def test_last_arrival_not_latest_time(spark):
    rows = [("i1", at("2024-03-01 10:00:00"), 0, 0, "i1", "a", "b", "X", at("2024-03-01 12:00:00")),
            ("i2", at("2024-03-01 10:00:01"), 0, 1, "i2", "a", "b", "X", at("2024-03-01 09:00:00")),
            ("i3", at("2024-03-01 10:00:02"), 0, 2, "i3", "a", "b", "X", None)]
    r = inbound.latest_inbound(spark.createDataFrame(rows, INBOUND_TOPIC)).collect()
    assert len(r) == 1 and r[0]["value"] == "2024-03-01T09:00:00Z" and r[0]["key"] == "a#b"


def test_null_parts_stay_distinct_from_text_null(spark):
    rows = [("i1", t(BASE), 0, 0, "i1", None, "x", "X", t(BASE)),
            ("i2", t(BASE), 0, 1, "i2", "null", "x", "X", t(BASE + 5))]
    r = inbound.latest_inbound(spark.createDataFrame(rows, INBOUND_TOPIC)).collect()
    assert len(r) == 2 and {x["key"] for x in r} == {"null#x"}


def test_lookups_test_the_key(spark):
    ib = spark.createDataFrame([("i1", t(BASE), 0, 0, "i1", "a", "b", "X", t(BASE))], INBOUND_TOPIC)
    c = cb(spark, [("e", t(BASE), 0, 0, None, "e", "delivered", "a", "b", t(BASE))])
    req = spark.createDataFrame([("q1", "last-mo-check", "b", "a", t(BASE + 1)),
                                 ("q2", "last-mo-check", "a", "b", t(BASE + 1)),
                                 ("q3", "volume-check", "b", "a", t(BASE + 1)),
                                 ("q4", "volume-check", "a", "b", t(BASE)),
                                 ("q5", "volume-check", None, "b", t(BASE)),
                                 ("q6", "last-mo-check", "a", "b", t(BASE - 1))], LOOKUP_REQUESTS)
    h = {r["request_id"]: r["has_inbound"] for r in inbound.has_inbound(req, ib).collect()}
    assert h == {"q1": False, "q2": True, "q6": False}
    v = {r["request_id"]: r["volume"] for r in volume.volume_check(req, c).collect()}
    assert v == {"q3": None, "q4": 1, "q5": None}


def test_late_rows_and_closing(spark):
    times = ["2024-01-01 10:00:00", "2024-01-01 23:59:59.999", "2024-01-02 00:00:00.099", "2024-01-01 01:00:00",
             "2024-01-02 00:00:00.100", "2024-01-01 02:00:00", "2024-01-01 03:00:00"]
    rows = [("k", at(s), 0, i, None, "e", "delivered", "a", "b", None) for i, s in enumerate(times)]
    c = cb(spark, rows)
    dropped = sorted(r["offset"] for r in volume.drop_late(c).collect())
    assert dropped == [5, 6]
    final = volume.daily_volume_final(c).collect()
    assert [(r["start"], r["count"]) for r in final] == [(1704067200000, 3)]


def test_enrichment_counts_so_far(spark):
    seq = ["submitted", "delivered", "submitted", "delivered"]
    rows = [("k", t(BASE + i), 0, i, None, "e", typ, "a", "b", None) for i, typ in enumerate(seq)]
    got = [r["volume"] for r in volume.enrich_with_volume(cb(spark, rows)).orderBy("offset").collect()]
    assert got == [None, 1, 1, 2]


def test_ttl_expiry(spark):
    ib = spark.createDataFrame([("i1", at("2024-03-01 10:00:00"), 0, 0, "i1", "a", "b", "X",
                                 at("2024-03-01 10:00:00"))], INBOUND_TOPIC)
    req = spark.createDataFrame([("q1", "last-mo-check", "a", "b", at("2024-03-01 10:00:59.999")),
                                 ("q2", "last-mo-check", "a", "b", at("2024-03-01 10:01:00"))], LOOKUP_REQUESTS)
    live = {r["request_id"]: r["live"] for r in inbound.has_inbound_ttl(req, ib).collect()}
    assert live == {"q1": True, "q2": False}
    docs = inbound.inbound_documents(ib)
    assert inbound.live_documents(docs, F.lit(at("2024-03-01 10:00:59.999"))).count() == 1
    assert inbound.live_documents(docs, F.lit(at("2024-03-01 10:01:00"))).count() == 0


def test_expired_last_arrival_hides_older_one(spark):
    rows = [("i1", at("2024-03-01 10:00:00"), 0, 0, "i1", "a", "b", "X", at("2024-03-01 10:00:30")),
            ("i2", at("2024-03-01 10:00:10"), 0, 1, "i2", "a", "b", "X", at("2024-03-01 09:00:00"))]
    ib = spark.createDataFrame(rows, INBOUND_TOPIC)
    req = spark.createDataFrame([("q1", "last-mo-check", "a", "b", at("2024-03-01 10:00:20"))], LOOKUP_REQUESTS)
    assert inbound.has_inbound_ttl(req, ib).first()["live"] is False


ZONE_CASES = [
    ("UTC", 6, "2024-01-02 05:59:59.999", "2024-01-01 06:00:00", "2024-01-02 06:00:00"),
    ("Asia/Kolkata", 0, "2024-01-01 18:30:00", "2024-01-01 18:30:00", "2024-01-02 18:30:00"),
    ("America/New_York", 0, "2024-03-10 12:00:00", "2024-03-10 05:00:00", "2024-03-11 04:00:00"),
    ("America/New_York", 0, "2024-11-03 12:00:00", "2024-11-03 04:00:00", "2024-11-04 05:00:00"),
    ("America/New_York", 2, "2024-03-10 12:00:00", "2024-03-10 07:00:00", "2024-03-11 06:00:00"),
    ("America/New_York", 1, "2024-11-03 06:30:00", "2024-11-03 05:00:00", "2024-11-04 06:00:00"),
]


def test_zoned_days(spark):
    rows = [(z, h, at(i)) for z, h, i, _, _ in ZONE_CASES]
    df = spark.createDataFrame(rows, "zone string, h int, ts timestamp")
    got = df.select(zoned_day("ts", F.col("zone"), F.col("h")).alias("w")).collect()
    for (z, h, i, s, e), r in zip(ZONE_CASES, got):
        got_bounds = tuple(v.replace(tzinfo=UTC) if v.tzinfo is None else v for v in (r["w"]["start"], r["w"]["end"]))
        assert got_bounds == (at(s), at(e)), (z, h, i)


def test_zoned_days_tile_time(spark):
    # Every instant of a year falls in exactly one window; windows meet end to start.
    hours = spark.range(0, 366 * 24 * 4).select(
        (F.lit(at("2024-01-01 00:00:00")) + F.make_dt_interval(F.lit(0), F.lit(0), F.col("id") * 15)).alias("ts"))
    for zone, h in [("America/New_York", 2), ("Australia/Lord_Howe", 2), ("Europe/London", 1), ("Asia/Tehran", 0)]:
        w = hours.select("ts", zoned_day("ts", zone, h).alias("w"))
        assert w.where((F.col("ts") < F.col("w.start")) | (F.col("ts") >= F.col("w.end"))).count() == 0
        days = w.select("w.*").distinct()
        nxt = days.select(F.date_sub("day", 1).alias("day"), F.col("start").alias("next_start"))
        joined = days.join(nxt, "day")
        assert joined.where(F.col("end") != F.col("next_start")).count() == 0


def test_minute_update_stream_ends_at_final_counts(spark, sf001):
    from msgflow.sources.tables import load_table
    cb, ms = load_table(spark, sf001, "callbacks"), load_table(spark, sf001, "messages")
    upd = correlation.minute_delivery_updates(cb, ms)
    last = upd.groupBy("key", "start", "end", "country", "from").agg(F.max("count").alias("count"))
    final = correlation.minute_deliveries(cb, ms)
    assert sorted(map(tuple, last.select(final.columns).collect()), key=repr) == \
        sorted(map(tuple, final.collect()), key=repr)
