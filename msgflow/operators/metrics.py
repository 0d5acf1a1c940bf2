"""Stage meters: row counts per stage, event-time rates and decaying rates.

The source marks a meter for every record leaving five stages and reports
rates every 10 seconds.  Here a stage is a DataFrame of (stage, ts) rows;
rates are computed from event time, so reruns give the same numbers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msgflow.functions.days import floor_ms

BUCKET_MS = 10_000
# Decay constants of the one-, five- and fifteen-minute rates, in seconds.
DECAY_TAUS = {"m1_rate": 60.0, "m5_rate": 300.0, "m15_rate": 900.0}


def bucket_counts(stage_rows: DataFrame) -> DataFrame:
    """(stage, bucket_start_ms, count) over epoch-aligned 10-second buckets."""
    b = floor_ms(F.unix_millis("ts"), BUCKET_MS)
    return stage_rows.groupBy("stage", b.alias("_b")).agg(F.count(F.lit(1)).alias("count"))


def event_rates(stage_rows: DataFrame) -> DataFrame:
    """Rows per stage and 10-second bucket, per-second rate and running mean rate.

    The running mean divides the rows up to the bucket's end by the seconds
    since the stage's first bucket began.  Its window runs over a stage's
    bucket counts, one row per busy 10-second bucket: bounded by the time
    span (8,640 a day), not by the number of rows.
    """
    c = bucket_counts(stage_rows)
    upto = Window.partitionBy("stage").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    first = Window.partitionBy("stage")
    seconds = (F.col("_b") + F.lit(BUCKET_MS) - F.min("_b").over(first)) / F.lit(1000.0)
    return c.select(
        "stage", F.timestamp_millis("_b").alias("bucket_start"), "count",
        (F.col("count") / F.lit(BUCKET_MS / 1000.0)).alias("rate"),
        (F.sum("count").over(upto) / seconds).alias("mean_rate"))


def decayed_sums(t_s: np.ndarray, c: np.ndarray, tau: float) -> np.ndarray:
    """For sorted times t_s, out[k] = sum over j <= k of c[j] * exp(-(t_s[k] - t_s[j]) / tau).

    Vectorized per block: inside a block shorter than 600 tau the weights
    exp((t - t0) / tau) stay finite, so the decayed sum is a cumulative sum
    divided by the weight; blocks are chained by carrying the last value.
    """
    out = np.empty_like(c)
    carry, t_prev, start, n = 0.0, None, 0, len(c)
    while start < n:
        t0 = t_s[start]
        end = max(int(np.searchsorted(t_s, t0 + 600.0 * tau, side="left")), start + 1)
        w = np.exp((t_s[start:end] - t0) / tau)
        block = np.cumsum(c[start:end] * w) / w
        if t_prev is not None:
            block = block + carry * np.exp(-(t_s[start:end] - t_prev) / tau)
        out[start:end] = block
        carry, t_prev, start = block[-1], t_s[end - 1], end
    return out


# The decay recurrence runs per week-long segment, each led in by the last
# day of the previous segment.  That is exact in double precision: a row
# older than the lead-in has decayed by more than a day, a factor below
# exp(-86400 / 900) = 2e-42 even for the fifteen-minute rate.
SEGMENT_MS = 7 * 86_400_000
LEAD_IN_MS = 86_400_000


def decaying_rates(stage_rows: DataFrame) -> DataFrame:
    """Exponentially decaying 1-, 5- and 15-minute rates per stage at each busy bucket's end.

    rate_tau(t) = sum over rows with ts < t of exp(-(t - ts) / tau) / tau.

    1. Spark sums each row's weight inside its 10-second bucket.
    2. Per (stage, week) the bucket series, preceded by the previous week's
       last day, is folded by the recurrence
       R_k = R_{k-1} * exp(-(t_k - t_{k-1}) / tau) + C_k / tau with
       ``applyInPandas`` (vectorized, see ``decayed_sums``).  Weeks run in parallel and each holds at most
       69,120 buckets, whatever the row count.
    """
    return rates_of_buckets(stage_rows.groupBy("stage", _bucket_end_ms().alias("t_ms")).agg(*bucket_weights()))


def _bucket_end_ms() -> Column:
    return floor_ms(F.unix_millis("ts"), BUCKET_MS) + F.lit(BUCKET_MS)


def bucket_weights() -> list[Column]:
    """Aggregates over the rows of one bucket: what they still weigh at its end, for each rate."""
    age_s = (_bucket_end_ms() * F.lit(1000) - F.unix_micros("ts")) / F.lit(1e6)
    return [F.sum(F.exp(-age_s / F.lit(tau))).alias(name) for name, tau in DECAY_TAUS.items()]


def rates_of_buckets(buckets: DataFrame) -> DataFrame:
    """The rates at the end ``t_ms`` of every bucket of each stage, from the buckets' weights."""
    per_bucket = buckets.withColumn("seg", F.floor(F.col("t_ms") / F.lit(SEGMENT_MS)).cast("long"))
    # Each bucket row serves its own week and, when it lies in the week's
    # last day, also leads in the next week: one pass emits both copies.
    in_last_day = F.col("t_ms") >= (F.col("seg") + 1) * F.lit(SEGMENT_MS) - F.lit(LEAD_IN_MS)
    copies = F.array_compact(F.array(
        F.struct(F.col("seg").alias("seg"), F.lit(True).alias("own")),
        F.when(in_last_day, F.struct((F.col("seg") + 1).alias("seg"), F.lit(False).alias("own")))))
    placed = (per_bucket.withColumn("_copy", F.explode(copies))
              .select("stage", "t_ms", *DECAY_TAUS, "_copy.seg", "_copy.own"))

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t_ms").reset_index(drop=True)
        t_s = pdf["t_ms"].to_numpy(dtype="float64") / 1000.0
        out = {"stage": pdf["stage"], "t_ms": pdf["t_ms"], "own": pdf["own"]}
        for name, tau in DECAY_TAUS.items():
            out[name] = decayed_sums(t_s, pdf[name].to_numpy(dtype="float64"), tau) / tau
        return pd.DataFrame(out)

    schema = "stage string, t_ms long, own boolean, " + ", ".join(f"{n} double" for n in DECAY_TAUS)
    rates = placed.groupBy("stage", "seg").applyInPandas(fold, schema)
    return rates.where("own").select("stage", F.timestamp_millis("t_ms").alias("t"), *DECAY_TAUS)
