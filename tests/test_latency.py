"""Latency percentiles from stored daily summaries, compared with the exact ranks."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from msgflow import jobs
from msgflow.plans import correlation, latency
from msgflow.sources import sinks


def within_one_percent(found, values, q):
    values, n = sorted(values), len(values)
    lowest, highest = (values[min(max(math.ceil((q + d) * n), 1), n) - 1] for d in (-0.01, 0.01))
    return lowest <= found <= highest


@pytest.fixture(scope="module")
def latencies(spark, odd_dir):
    callbacks, messages = (jobs.load_table(spark, odd_dir, name) for name in ("callbacks", "messages"))
    found = {}
    for r in correlation.joined_deliveries(callbacks, messages).select("country", "d_ts", "d_ms", "s_ms").collect():
        found.setdefault(r.country, []).append((r.d_ts.date(), r.d_ms - r.s_ms))
    return found


@pytest.mark.parametrize("days", [1, 7, 30])
def test_percentiles_of_the_days_before(spark, odd_dir, latencies, days):
    rows = jobs.rolling_latency(spark, odd_dir, days).collect()
    assert {(r.country, r.day) for r in rows} == {(c, day) for c, values in latencies.items() for day, _ in values}
    assert len(rows) == len({(r.country, r.day) for r in rows}) > 0
    for r in rows:
        values = [ms for day, ms in latencies[r.country] if dt.timedelta(0) <= r.day - day < dt.timedelta(days=days)]
        assert r.n == len(values)
        assert all(within_one_percent(r[name], values, q) for name, q in latency.PERCENTILES.items())


def test_another_span_needs_the_summaries_only(spark, odd_dir, latencies, tmp_path):
    table = str(tmp_path / "latencies")
    jobs.rolling_latency(spark, odd_dir, table_path=table)
    jobs.rolling_latency(spark, odd_dir, table_path=table)
    span = dt.date(2024, 3, 5), dt.date(2024, 3, 20)
    rows = latency.latency_between(sinks.read_versioned(spark, table), *span).collect()
    expected = {c: [ms for day, ms in values if span[0] <= day <= span[1]] for c, values in latencies.items()}
    assert {r.country: r.n for r in rows} == {c: len(values) for c, values in expected.items() if values}
    assert all(within_one_percent(r.p95_ms, expected[r.country], 0.95) for r in rows)


def test_sketches_of_many_rows_keep_their_ranks(spark):
    # Made-up latencies: each value is its own rank, spread over 30 days with one busy day.
    n = 300_000
    rows = spark.range(1, n + 1).select("id", F.when(F.col("id") % 3 > 0, 0).otherwise(F.xxhash64("id") % 30).alias("day"))
    days = rows.groupBy(F.lit("X").alias("country"), F.date_add(F.lit(dt.date(2024, 3, 1)), F.abs("day").cast("int")).alias("day")).agg(
        F.count("*").alias("n"), F.kll_sketch_agg_bigint("id", latency.SKETCH_SIZE).alias("latencies"))
    last = latency.rolling_latency(days).orderBy(F.desc("day")).first()
    assert last.n == n
    assert all(abs(last[name] - q * n) <= 0.01 * n for name, q in latency.PERCENTILES.items())
