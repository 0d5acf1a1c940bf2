"""Delivery latency over any span of days, from one small stored summary per country and day.

A summary is a quantile sketch: a few kilobytes, whatever the traffic, and sketches merge.  A new
span therefore reads the summaries of its days and no receipts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msgflow.plans.correlation import joined_deliveries

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
#: Size of a sketch; at 800 its ranks are off by less than 0.4 % of the rows.
SKETCH_SIZE = 800


def daily_latencies(callbacks: DataFrame, messages: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """The summary to store: ``n`` and the ``latencies`` sketch per country and UTC day of delivery."""
    joined = joined_deliveries(callbacks, messages)
    return joined.groupBy("country", F.to_date("d_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint(F.col("d_ms") - F.col("s_ms"), sketch_size).alias("latencies"))


def _percentiles(merged: DataFrame, *keys: str) -> DataFrame:
    return merged.select(*keys, "n", *[F.kll_sketch_get_quantile_bigint("latencies", F.lit(q)).alias(name)
                                       for name, q in PERCENTILES.items()])


def rolling_latency(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Percentiles per country and day over the ``days`` calendar days up to it.

    A country's summaries meet in one task: one row a day, however many messages it gets.
    """
    span = Window.partitionBy("country").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    merged = summaries.select("country", "day", F.sum("n").over(span).alias("n"),
                              F.kll_merge_agg_bigint("latencies").over(span).alias("latencies"))
    return _percentiles(merged, "country", "day")


def latency_between(summaries: DataFrame, first_day, last_day) -> DataFrame:
    """Percentiles per country over all deliveries from ``first_day`` to ``last_day``, both included."""
    chosen = summaries.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return _percentiles(chosen.groupBy("country").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_bigint("latencies").alias("latencies")), "country")
