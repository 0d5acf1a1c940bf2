"""Decoding and encoding against a plain-Python restatement of the rules."""

import datetime as dt
import decimal
import json
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from msgflow import jobs
from msgflow.plans import landing
from msgflow.sources import codec
from tests.compare import norm

FIELDS = {
    "callbacks": ["messageid", "externalId", "type", "from", "to", "receivedAt"],
    "messages": ["id", "from", "to", "price", "cost", "country"],
    "messages-mo": ["id", "from", "to", "country", "receivedAt"],
}
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?Z")
EPOCH = re.compile(r"^-?\d+(\.\d{1,9})?$")
UTC = dt.timezone.utc


def py_instant(v):
    """Instant in epoch microseconds, or None when invalid."""
    if isinstance(v, str):
        m = ISO.fullmatch(v)
        if not m:
            return None
        try:
            base = dt.datetime.strptime(m.group(1) + " " + m.group(2), "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)
        except ValueError:
            return None
        frac = (m.group(3) or "")[:6].ljust(6, "0")
        return int(base.timestamp()) * 1_000_000 + int(frac)
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        d = decimal.Decimal(v)
        if d.as_tuple().exponent < -9 and d != d.quantize(decimal.Decimal("1e-9")):
            return None
        return int(d * 1_000_000)
    return None


def py_decode(value, topic):
    """(reason, fields) by the decoding rules; reason is None when the record decodes."""
    if value is None:
        return "null_value", None
    text = value.strip(" \t\r\n")
    try:
        obj = json.loads(text, parse_float=decimal.Decimal)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    fields = FIELDS[topic]
    if set(obj) - set(fields):
        return "unknown_field", None
    for f in fields:
        v = obj.get(f)
        if f == "receivedAt":
            ok = v is None or isinstance(v, (str, int, decimal.Decimal)) and not isinstance(v, bool)
        else:
            ok = v is None or isinstance(v, str)
        if not ok:
            return "bad_type", None
    if topic == "callbacks" and obj.get("type") is None:
        return "null_type", None
    if topic == "messages-mo" and obj.get("receivedAt") is None:
        return "missing_received_at", None
    out = {}
    for f in fields:
        if f == "receivedAt" and obj.get(f) is not None:
            t = py_instant(obj[f])
            if t is None:
                return "bad_timestamp", None
            out[f] = t
        else:
            out[f] = obj.get(f)
    return None, out


def raw_rows(tables_dir):
    rows = pq.read_table(f"{tables_dir}/raw_records.parquet").to_pylist()
    seen = {}
    for r in rows:
        seen[(r["topic"], r["partition"], r["offset"])] = r
    return list(seen.values())


def ts_us(v):
    return None if v is None else norm(v)[1]


@pytest.mark.parametrize("topic,job", [("callbacks", "decode_callbacks"), ("messages", "decode_messages"),
                                       ("messages-mo", "decode_inbound")])
def test_decode_matches_python_rules(spark, odd_dir, topic, job):
    want = {}
    for r in raw_rows(odd_dir):
        if r["topic"] != topic:
            continue
        reason, out = py_decode(r["value"], topic)
        if reason is None:
            want[(r["partition"], r["offset"])] = tuple(out[f] for f in FIELDS[topic])
    df = getattr(jobs, job)(spark, odd_dir)
    got = {}
    for r in df.collect():
        vals = []
        for f in FIELDS[topic]:
            vals.append(ts_us(r[f]) if f == "receivedAt" else r[f])
        got[(r["partition"], r["offset"])] = tuple(vals)
    assert got == want


def test_rejects_match_python_rules(spark, odd_dir):
    want = {}
    for r in raw_rows(odd_dir):
        if r["topic"] not in FIELDS:
            continue
        reason, _ = py_decode(r["value"], r["topic"])
        if reason is not None:
            want[(r["topic"], r["partition"], r["offset"])] = reason
    got = {(r["topic"], r["partition"], r["offset"]): r["reason"] for r in jobs.reject_records(spark, odd_dir).collect()}
    assert got == want


def test_landing_counts_add_up(spark, odd_dir, scratch):
    out = {r["topic"]: r for r in jobs.land_raw_records(spark, odd_dir, out_dir=scratch).collect()}
    for topic, r in out.items():
        assert r["landed"] + r["rejected"] == r["total"]
    first = landing.landed_dir(spark, scratch)
    again = {r["topic"]: r.asDict() for r in jobs.land_raw_records(spark, odd_dir, out_dir=scratch).collect()}
    assert again == {k: v.asDict() for k, v in out.items()}
    # Each landed table holds exactly what its decoder returns.
    for table, decoded in (("callbacks", jobs.decode_callbacks), ("messages", jobs.decode_messages),
                           ("inbound", jobs.decode_inbound), ("rejects", jobs.reject_records)):
        got, want = spark.read.parquet(os.path.join(first, table)), decoded(spark, odd_dir)
        assert got.columns == want.columns
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # The rerun lands beside the first run, which stays readable and equal.
    second = landing.landed_dir(spark, scratch)
    assert second != first and second > first
    for table in ("callbacks", "messages", "inbound", "rejects"):
        a = spark.read.parquet(os.path.join(first, table))
        b = spark.read.parquet(os.path.join(second, table))
        assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_strict_decoding_fails_on_reject(spark, odd_dir):
    with pytest.raises(codec.RejectedRecordError):
        jobs.decode_callbacks(spark, odd_dir, strict=True)


def test_parse_instant_both_encodings(spark):
    # Made-up records: the same instant in the two encodings, plus invalid values.
    rows = [("callbacks", 0, 1, '{"receivedAt":"2024-01-01T00:00:00.123Z"}'),
            ("callbacks", 0, 2, '{"receivedAt":1704067200.123000000}'),
            ("callbacks", 0, 3, '{"receivedAt":"2024-01-01T00:00:00.123456789Z"}'),
            ("messages-mo", 0, 4, '{"receivedAt":"yesterday 10:00"}'),
            ("messages-mo", 0, 5, '{"receivedAt":null}'),
            ("messages-mo", 0, 6, '{"id":"x"}')]
    raw = spark.createDataFrame(rows, "topic string, partition int, offset long, value string").withColumn(
        "ts", F.current_timestamp()).withColumn("key", F.lit(None).cast("string"))
    got = {r["offset"]: ts_us(r["received_at"]) for r in codec.parse_received_at(raw).collect()}
    assert got[1] == got[2] == 1704067200123000
    assert got[3] == 1704067200123456
    assert got[4] is None and got[5] is None and 6 not in got


def test_encode_then_decode_round_trip(spark, odd_dir):
    enc = jobs.encode_records(spark, odd_dir)
    raw = enc.select("key", "value", F.lit("callbacks").alias("topic"), "partition", "offset",
                     F.current_timestamp().alias("ts"))
    back = codec.decode_callbacks(raw)
    cb = jobs.read_topic(spark, odd_dir).where(F.col("type").isNotNull())
    cols = ["partition", "offset", "messageid", "externalId", "type", "from", "to", "receivedAt"]
    def rows(df):
        return sorted((tuple(ts_us(v) if c == "receivedAt" else v for c, v in zip(cols, r)))
                      for r in df.select(cols).collect())
    assert rows(back) == rows(cb)
    rejected = codec.decode_topic(raw, "callbacks")[1]
    assert {r["reason"] for r in rejected.collect()} <= {"null_type"}


def test_only_one_whole_object_decodes(spark):
    # Made-up records: trailing text, a second value, and times that only look right.
    good = '{"type":"delivered","receivedAt":"2024-01-01T00:00:00Z"}'
    cases = {good: None, f" {good}\n": None, good + "}": "malformed", good + ' {"x":1}': "malformed", good + " xyz }": "malformed",
             good + "," + good: "malformed", good + "],[" + good: "malformed",
             good.replace("00Z", "00Z\\n"): "bad_timestamp", good.replace("00Z", "00.5Z\\n"): "bad_timestamp",
             '{"type":"delivered","receivedAt":1704067200000000000}': None,
             '{"type":"delivered","receivedAt":99999999999999999999}': "bad_timestamp"}
    rows = [("k", v, "callbacks", 0, i, dt.datetime(2024, 1, 1)) for i, v in enumerate(cases)]
    raw = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long, ts timestamp")
    got = {r["offset"]: r["reason"] for r in codec.reject_records(raw).collect()}
    want = {i: r for i, r in enumerate(cases.values()) if r}
    # Epoch nanoseconds do not fit an instant.
    assert got == want | {9: "bad_timestamp"}
    assert sum(r["rejected"] for r in codec.rejects_by_reason(raw).collect()) == len(got)
