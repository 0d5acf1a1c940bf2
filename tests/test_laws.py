"""Queries without an exact SQL statement, checked by brute force and by their laws."""

import datetime as dt
import math
import random
import re
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from msgflow import jobs
from msgflow.operators import metrics as meters
from msgflow.plans import correlation
from msgflow.sources.tables import load_table

UTC = dt.timezone.utc


def as_utc(v):
    return v.replace(tzinfo=UTC) if v.tzinfo is None else v


def test_decaying_rates_match_brute_force(spark):
    rnd = random.Random(5)
    base = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = []
    for stage in ("a", "b"):
        t = base
        for i in range(600):
            # Mostly seconds apart, sometimes hours, so that series cross days and gaps.
            step = rnd.randrange(1, 90_000_000) if i % 50 else rnd.randrange(1, 60 * 3_600_000_000)
            t = t + dt.timedelta(microseconds=step)
            rows.append((stage, t))
    assert rows[-1][1] - base > dt.timedelta(days=14)
    df = spark.createDataFrame(rows, "stage string, ts timestamp")
    got = {(r["stage"], as_utc(r["t"])): r for r in meters.decaying_rates(df).collect()}
    for (stage, t), r in got.items():
        mine = [ts for s, ts in rows if s == stage and ts < t]
        for name, tau in meters.DECAY_TAUS.items():
            want = sum(math.exp(-(t - ts).total_seconds() / tau) for ts in mine) / tau
            assert r[name] == pytest.approx(want, rel=1e-9, abs=1e-12)
    buckets = {(s, ts.replace(microsecond=0, second=ts.second - ts.second % 10) + dt.timedelta(seconds=10))
               for s, ts in rows}
    assert set(got) == buckets


def _exact_latencies(spark, tables_dir):
    j = correlation.joined_deliveries(load_table(spark, tables_dir, "callbacks"), load_table(spark, tables_dir, "messages"))
    out = {}
    for r in j.select("country", F.to_date("d_ts").alias("day"), (F.col("d_ms") - F.col("s_ms")).alias("v")).collect():
        out.setdefault((r["country"], r["day"]), []).append(r["v"])
    return out


def test_approx_percentiles_within_rank_bounds(spark, sf001):
    exact = _exact_latencies(spark, sf001)
    got = {(r["country"], r["day"]): r for r in jobs.latency_percentiles_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, vals in exact.items():
        vals = sorted(vals)
        n = len(vals)
        assert got[key]["n"] == n
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vals[lo - 1] <= got[key][col] <= vals[hi - 1]


def test_approx_distinct_recipients_within_five_percent(spark, sf001):
    cb = load_table(spark, sf001, "callbacks").where("type = 'delivered'").dropDuplicates(["partition", "offset"])
    exact = {(r["from"], r["day"]): (r["r"], r["n"]) for r in cb.groupBy("from", F.to_date("ts").alias("day")).agg(
        F.count_distinct("to").alias("r"), F.count(F.lit(1)).alias("n")).collect()}
    got = {(r["from"], r["day"]): (r["recipients"], r["deliveries"])
           for r in jobs.approx_distinct_recipients(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, (r, n) in exact.items():
        est, cnt = got[k]
        assert cnt == n
        assert math.floor(r * 0.95) <= est <= math.ceil(r * 1.05)
        assert (est >= 1) == (r >= 1)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_unknown_countries_case_folding(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    names = pq.read_table(f"{tables_dir}/countries.parquet").column("name").to_pylist()
    folded = {n.strip().casefold(): n for n in names}
    seen = {}
    for r in pq.read_table(f"{tables_dir}/messages.parquet", columns=["partition", "offset", "country"]).to_pylist():
        seen[(r["partition"], r["offset"])] = r["country"]
    want = {}
    for c in seen.values():
        if c is not None and c not in names:
            want.setdefault(c, [0, folded.get(c.strip().casefold())])[0] += 1
    got = {r["country"]: [r["records"], r["match"]] for r in jobs.unknown_countries(spark, tables_dir).collect()}
    assert got == want


def local_window(ts, zone, h):
    """Business-day window of an instant by the clock-reading rule, via zoneinfo."""
    z = ZoneInfo(zone)
    def start(d):
        # fold=0: the earlier of a repeated time; inside a gap, the offset from
        # before the gap, which lands on the first instant after it.
        return dt.datetime(d.year, d.month, d.day, h, tzinfo=z, fold=0).astimezone(UTC)
    d = (ts.astimezone(z) - dt.timedelta(hours=h)).date()
    for cand in (d - dt.timedelta(days=1), d, d + dt.timedelta(days=1)):
        if start(cand) <= ts < start(cand + dt.timedelta(days=1)):
            return cand, start(cand), start(cand + dt.timedelta(days=1))
    raise AssertionError((ts, zone, h))


def test_zoned_day_window_matches_zoneinfo(spark, sf001):
    countries = {r["name"]: (r["zone"], r["day_start_hour"])
                 for r in pq.read_table(f"{sf001}/countries.parquet").to_pylist()}
    got = {(r["partition"], r["offset"]): r for r in jobs.zoned_day_window(spark, sf001).collect()}
    msgs = {}
    for r in pq.read_table(f"{sf001}/messages.parquet", columns=["partition", "offset", "ts", "country"]).to_pylist():
        msgs[(r["partition"], r["offset"])] = r
    want_keys = {k for k, r in msgs.items() if r["country"] in countries}
    assert set(got) == want_keys
    for k in want_keys:
        zone, h = countries[msgs[k]["country"]]
        day, s, e = local_window(msgs[k]["ts"], zone, h)
        g = got[k]
        assert (g["day"], as_utc(g["window_start"]), as_utc(g["window_end"]), g["zone"]) == (day, s, e, zone)


def test_sender_country_local_daily_matches_zoneinfo(spark, sf001):
    countries = {r["name"]: (r["zone"], r["day_start_hour"])
                 for r in pq.read_table(f"{sf001}/countries.parquet").to_pylist()}
    j = correlation.joined_deliveries(load_table(spark, sf001, "callbacks"), load_table(spark, sf001, "messages"))
    want = {}
    for r in j.select("from", "country", "d_ts").collect():
        if r["country"] not in countries:
            continue
        zone, h = countries[r["country"]]
        day, s, e = local_window(as_utc(r["d_ts"]), zone, h)
        k = (r["from"], r["country"], day)
        want[k] = want.get(k, 0) + 1
    got = {(r["from"], r["country"], r["day"]): r["count"] for r in jobs.sender_country_local_daily(spark, sf001).collect()}
    assert got == want


def test_expand_lifecycle_laws(spark, odd_dir):
    out = jobs.expand_lifecycle(spark, odd_dir).collect()
    msgs = {(r["partition"], r["offset"]): r
            for r in pq.read_table(f"{odd_dir}/messages.parquet").to_pylist()}
    by_rec = {}
    for r in out:
        by_rec.setdefault((r["src_partition"], r["src_offset"]), []).append(r)
    assert set(by_rec) == set(msgs)
    ids = set()
    for k, pair in by_rec.items():
        assert sorted(r["type"] for r in pair) == ["delivered", "submitted"]
        sub = next(r for r in pair if r["type"] == "submitted")
        dlv = next(r for r in pair if r["type"] == "delivered")
        assert re.fullmatch(r"e-[0-9a-f]{32}", sub["externalId"]) and sub["externalId"] == dlv["externalId"]
        assert dlv["key"] == dlv["externalId"] and dlv["messageid"] is None
        assert sub["key"] == msgs[k]["key"] and sub["messageid"] == msgs[k]["id"]
        assert as_utc(dlv["receivedAt"]) - as_utc(sub["receivedAt"]) == dt.timedelta(milliseconds=100)
        assert as_utc(sub["ts"]) == as_utc(dlv["ts"]) == msgs[k]["ts"]
        ids.add(sub["externalId"])
    assert len(ids) == len(by_rec)
    again = {(r["src_partition"], r["src_offset"]): r["externalId"] for r in jobs.expand_lifecycle(spark, odd_dir).collect()}
    assert again == {k: v[0]["externalId"] for k, v in by_rec.items()}


def test_first_reply_matches_brute_force(spark, odd_dir):
    from msgflow.plans import replies
    from tests.compare import duckdb_rows, multiset_diff, spark_rows
    sql = """
    WITH d AS (SELECT DISTINCT "partition", "offset", ts, "from", "to" FROM callbacks
               WHERE type = 'delivered' AND "from" IS NOT NULL AND "to" IS NOT NULL),
    i AS (SELECT DISTINCT * FROM inbound WHERE "from" IS NOT NULL AND "to" IS NOT NULL)
    SELECT d."from" AS sender, d."to" AS subscriber, d."partition", d."offset", d.ts AS delivered_at,
           (SELECT min(i.ts) FROM i WHERE i."from" = d."to" AND i."to" = d."from" AND i.ts >= d.ts) AS replied_at
    FROM d
    """
    got = replies.first_reply(load_table(spark, odd_dir, "callbacks"), load_table(spark, odd_dir, "inbound"))
    cols, want = duckdb_rows(sql, odd_dir)
    assert got.columns == cols
    a, b = multiset_diff(spark_rows(got), want)
    assert not a and not b, (a, b)
    assert any(r[-1] is not None for r in want)


def test_reply_latency_counts(spark, sf001):
    from msgflow.plans import replies
    f = replies.first_reply(load_table(spark, sf001, "callbacks"), load_table(spark, sf001, "inbound"))
    lat = jobs.reply_latency(spark, sf001)
    assert lat.agg(F.sum("delivered")).first()[0] == f.count()
    within = f.where(F.col("replied_at").isNotNull()
                     & (F.unix_micros("replied_at") - F.unix_micros("delivered_at") <= 86_400_000_000)).count()
    assert lat.agg(F.sum("replied")).first()[0] == within
