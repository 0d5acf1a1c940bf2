"""Correlating receipts with messages, and what the correlation shows.

A submission receipt is keyed by message id; the source joins it to the
message with the same key within five hours either way and re-keys the
pair by the carrier's external id.  A delivery receipt, keyed by external
id, reaches the message (and its destination country) only through that
correlated submission, by a second five-hour join.  Both joins are inner
and multiply duplicates.  Delivered volume per sender, country and minute
is counted on the second join's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msgflow.functions.days import zoned_day
from msgflow.functions.keys import compose_key
from msgflow.operators.aggregates import ARRIVAL_ORDER, count_per_minute
from msgflow.operators.filters import SUBMITTED, filter_status
from msgflow.operators.joins import FIVE_HOURS_MS, broadcast_if_bounded, interval_join
from msgflow.operators.running import running_aggregate
from msgflow.plans.common import delivered, records, time_chunk
from msgflow.schemas import CALLBACK_FIELDS, MESSAGE_FIELDS
from msgflow.session import materialize
from msgflow.sources.tables import distinct_records

# Percentiles the source's latency timer reports, in thousandths.
LATENCY_PERMILLE = {"p50_ms": 500, "p75_ms": 750, "p95_ms": 950, "p98_ms": 980,
                    "p99_ms": 990, "p999_ms": 999}


def _callback_side(callbacks: DataFrame, fields=CALLBACK_FIELDS) -> DataFrame:
    # Projected before de-duplication: copies are verbatim, and a distinct
    # over fewer columns moves less data.
    c = distinct_records(filter_status(callbacks, SUBMITTED).select("key", "ts", "partition", "offset", *fields))
    return c.select(
        F.col("key").alias("c_key"), F.col("ts").alias("c_ts"), F.unix_millis("ts").alias("c_ms"),
        F.col("partition").alias("c_partition"), F.col("offset").alias("c_offset"),
        F.struct(*[F.col(f) for f in fields]).alias("submitted"))


def _message_side(messages: DataFrame, fields=MESSAGE_FIELDS) -> DataFrame:
    m = records(messages, "key", "ts", "partition", "offset", *fields)
    return m.select(
        F.col("key").alias("m_key"), F.col("ts").alias("m_ts"), F.unix_millis("ts").alias("m_ms"),
        F.col("partition").alias("m_partition"), F.col("offset").alias("m_offset"),
        F.struct(*[F.col(f) for f in fields]).alias("message"))


def correlate_submissions(callbacks: DataFrame, messages: DataFrame, width_ms: int = FIVE_HOURS_MS,
                          callback_fields=CALLBACK_FIELDS, message_fields=MESSAGE_FIELDS) -> DataFrame:
    """Submission receipts joined to their messages, keyed by external id.

    ``callback_fields`` and ``message_fields`` choose the payload carried in
    the ``submitted`` and ``message`` structs; ``externalId`` must be among
    the callback fields.
    """
    j = interval_join(_callback_side(callbacks, callback_fields), _message_side(messages, message_fields),
                      left_key="c_key", right_key="m_key", left_ms="c_ms", right_ms="m_ms", width_ms=width_ms)
    return j.select(F.col("submitted.externalId").alias("key"), F.col("c_ts").alias("ts"), "submitted", "message",
                    "c_partition", "c_offset", "m_partition", "m_offset")


def _submission_side(callbacks: DataFrame, messages: DataFrame, width_ms: int) -> DataFrame:
    return _as_join_side(correlate_submissions(callbacks, messages, width_ms, ["externalId"], ["id", "from", "to", "country"]))


def _as_join_side(submissions: DataFrame) -> DataFrame:
    return submissions.select(F.col("key").alias("s_key"), F.col("ts").alias("s_ts"), F.unix_millis("ts").alias("s_ms"),
                    "c_partition", "c_offset", "m_partition", "m_offset",
                    F.col("message.from").alias("from"), F.col("message.country").alias("country"),
                    F.col("message.to").alias("to"), F.col("message.id").alias("message_id"))


def _delivery_side(callbacks: DataFrame) -> DataFrame:
    d = delivered(callbacks, ("key", "ts", "partition", "offset"))
    return d.select(F.col("key").alias("d_key"), F.col("ts").alias("d_ts"), F.unix_millis("ts").alias("d_ms"),
                    F.col("partition").alias("d_partition"), F.col("offset").alias("d_offset"))


def joined_deliveries(callbacks: DataFrame, messages: DataFrame, width_ms: int = FIVE_HOURS_MS,
                      submissions: DataFrame | None = None) -> DataFrame:
    """Each delivered receipt matched to a correlated submission within ``width_ms``.

    Columns: d_ts, d_ms, d_partition, d_offset, s_ts, s_ms, c/m record ids,
    and the message's from, to, country and id.  Unused columns are pruned
    by the optimizer through both joins.  ``submissions``, the result of
    ``correlate_submissions``, saves the first join where it is written already.
    """
    side = _submission_side(callbacks, messages, width_ms) if submissions is None else _as_join_side(submissions)
    return interval_join(_delivery_side(callbacks), side,
                         left_key="d_key", right_key="s_key", left_ms="d_ms", right_ms="s_ms", width_ms=width_ms)


def join_stages(callbacks: DataFrame, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows leaving both joins, narrowed to keys and times, with the first join run once.

    Returns (submissions: s_key, s_ts, s_ms; deliveries: d_ts, s_ts).  The
    correlated submissions feed the second join as well, so they are
    written to the shared folder rather than joined again; three narrow
    columns per row is what is written.
    """
    s = materialize(_submission_side(callbacks, messages, FIVE_HOURS_MS).select("s_key", "s_ts", "s_ms"),
                    "correlated_submissions")
    d = interval_join(_delivery_side(callbacks), s, left_key="d_key", right_key="s_key", left_ms="d_ms",
                      right_ms="s_ms", width_ms=FIVE_HOURS_MS)
    return s, d.select("d_ts", "s_ts")


def minute_deliveries(callbacks: DataFrame, messages: DataFrame) -> DataFrame:
    """Delivered receipts per message sender, message country and epoch minute."""
    return count_minutes(joined_deliveries(callbacks, messages))


def count_minutes(joined: DataFrame) -> DataFrame:
    """Joined deliveries per sender, country and epoch minute."""
    c = count_per_minute(joined.select("from", "country", "d_ts"), ["from", "country"], ts="d_ts")
    return c.select(compose_key("from", "country").alias("key"), "start", "end", "country", "from", "count")


def _look_up_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with ``_seen`` where ``keys`` holds their key.

    Rows without a key match nothing; a second join column deals them out by
    their place in the log, so they don't all meet in one partition.
    """
    spread = F.when(F.col("key").isNull(), F.xxhash64("partition", "offset")).otherwise(F.xxhash64("key"))
    seen = keys.distinct().select("key", F.xxhash64("key").alias("_spread"), F.lit(True).alias("_seen"))
    return rows.withColumn("_spread", spread).join(seen, ["key", "_spread"], "left")


def orphan_deliveries(callbacks: DataFrame, messages: DataFrame) -> DataFrame:
    """Delivered receipts with no correlated submission within five hours.

    The correlated submissions, narrowed to key and time, serve both the
    window test and the key test, so they are written to the shared folder
    once.
    """
    d = delivered(callbacks, ("key", "ts", "partition", "offset", "from", "to")).withColumn(
        "d_ms", F.unix_millis("ts"))
    s = materialize(_submission_side(callbacks, messages, FIVE_HOURS_MS).select("s_key", "s_ms"),
                    "correlated_submissions")
    orphans = interval_join(d, s, left_key="key", right_key="s_key", left_ms="d_ms", right_ms="s_ms", how="left_anti")
    return (_look_up_keys(orphans, s.select(F.col("s_key").alias("key")))
            .select("partition", "offset", "key", "ts", "from", "to",
                    F.when(F.col("_seen"), F.lit("outside_window")).otherwise(F.lit("no_submission")).alias("reason")))


def unmatched_submissions(callbacks: DataFrame, messages: DataFrame) -> DataFrame:
    """Submission receipts with no message of the same key within five hours."""
    c = distinct_records(filter_status(callbacks, SUBMITTED).select("key", "ts", "partition", "offset", "externalId"))
    c = c.withColumn("c_ms", F.unix_millis("ts"))
    m = records(messages, "key", "ts", "partition", "offset").select(
        F.col("key").alias("m_key"), F.unix_millis("ts").alias("m_ms"))
    lost = interval_join(c, m, left_key="key", right_key="m_key", left_ms="c_ms", right_ms="m_ms", how="left_anti")
    return (_look_up_keys(lost, m.select(F.col("m_key").alias("key")))
            .select("partition", "offset", "key", "ts", F.col("externalId").alias("external_id"),
                    F.when(F.col("_seen"), F.lit("outside_window")).otherwise(F.lit("no_message")).alias("reason")))


def _undelivered(callbacks: DataFrame, messages: DataFrame) -> DataFrame:
    """Correlated submissions with no delivery within five hours, with the last other status."""
    s = _submission_side(callbacks, messages, FIVE_HOURS_MS)
    d = _delivery_side(callbacks).select("d_key", "d_ms")
    waiting = interval_join(s, d, left_key="s_key", right_key="d_key", left_ms="s_ms", right_ms="d_ms",
                            how="left_anti")
    # The last status per key is a maximum, which replayed copies cannot change.
    other = callbacks.where(
        F.col("type").isNotNull() & ~F.col("type").isin("submitted", "delivered") & F.col("key").isNotNull())
    last = (other.groupBy(F.col("key").alias("s_key"))
            .agg(F.max_by("type", F.struct(*[F.col(c) for c in ARRIVAL_ORDER])).alias("final_status")))
    return waiting.join(last, "s_key", "left")


def undelivered_messages(callbacks: DataFrame, messages: DataFrame) -> DataFrame:
    """Correlated submissions with no matching delivery, and the last other status reported."""
    return _undelivered(callbacks, messages).select(
        "c_partition", "c_offset", "m_partition", "m_offset", F.col("s_key").alias("external_id"),
        "message_id", "from", "to", "country", "final_status")


def _lifecycle(callbacks: DataFrame, messages: DataFrame) -> DataFrame:
    # Each correlated submission, left-joined to the deliveries that match it,
    # gives both times of its message in one pass over the two joins.
    m = records(messages, "partition", "offset", "ts", "id", "from", "to", "country")
    s = _submission_side(callbacks, messages, FIVE_HOURS_MS).select("s_key", "s_ts", "s_ms", "m_partition", "m_offset")
    d = _delivery_side(callbacks).select("d_key", "d_ts", "d_ms")
    times = (interval_join(s, d, left_key="s_key", right_key="d_key", left_ms="s_ms", right_ms="d_ms", how="left")
             .groupBy(F.col("m_partition").alias("partition"), F.col("m_offset").alias("offset"))
             .agg(F.min("s_ts").alias("submitted_at"), F.min("d_ts").alias("delivered_at")))
    out = m.join(times, ["partition", "offset"], "left")
    status = (F.when(F.col("delivered_at").isNotNull(), F.lit("delivered"))
              .when(F.col("submitted_at").isNotNull(), F.lit("submitted")).otherwise(F.lit("pending")))
    latency = F.when(F.col("delivered_at").isNotNull() & F.col("submitted_at").isNotNull(),
                     F.unix_millis("delivered_at") - F.unix_millis("submitted_at"))
    return out.select("partition", "offset", "ts", "id", "from", "to", "country", "submitted_at", "delivered_at",
                      status.alias("status"), latency.alias("latency_ms"))


def message_status(callbacks: DataFrame, messages: DataFrame) -> DataFrame:
    """Lifecycle of every message record: submitted and delivered times, status, latency.

    Submission and delivery times are aggregated per message record id, so
    the join back to the messages is keyed on (partition, offset).
    """
    return _lifecycle(callbacks, messages).drop("ts")


def delivery_rate_by_country(callbacks: DataFrame, messages: DataFrame) -> DataFrame:
    """Per destination country and UTC day of the message: messages, submitted, delivered, share."""
    return (_lifecycle(callbacks, messages)
            .groupBy("country", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count("submitted_at").alias("submitted"),
                 F.count("delivered_at").alias("delivered"))
            .withColumn("delivery_rate", F.col("delivered") / F.col("messages")))


def _latencies(callbacks: DataFrame, messages: DataFrame) -> DataFrame:
    j = joined_deliveries(callbacks, messages)
    return j.select("country", "d_ts", (F.col("d_ms") - F.col("s_ms")).alias("latency_ms"))


def latency_summary(callbacks: DataFrame, messages: DataFrame) -> DataFrame:
    """Submission-to-delivery latency per country: count, extremes, mean, deviation, percentiles.

    Percentiles are exact nearest-rank values: the smallest latency whose
    cumulative count reaches q * n, compared in integers.  They come from
    counts per distinct (country, latency) value; the cumulative count is a
    chunked running sum (one chunk per second of latency), so even a
    country with most of the traffic is spread over many tasks.

    The joined rows are read once: two grouping sets give, in one aggregation, the
    count per (country, latency) and the summary per country.  That result
    holds one row per distinct latency value, so it is written to the shared
    folder and the percentile steps read it instead of running the two
    joins again.
    """
    lat = _latencies(callbacks, messages)
    rolled = (lat.groupingSets([["country"], ["country", "latency_ms"]], "country", "latency_ms")
              .agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("_c"),
                   F.min("latency_ms").alias("min_ms"), F.max("latency_ms").alias("max_ms"),
                   F.avg("latency_ms").alias("mean_ms"), F.stddev_samp("latency_ms").alias("stddev_ms")))
    rolled = materialize(rolled, "latency_rollup")
    stats = rolled.where(F.col("_gid") == 1).select(
        "country", F.col("_c").alias("n"), "min_ms", "max_ms", "mean_ms", "stddev_ms")
    counts = rolled.where(F.col("_gid") == 0).select("country", "latency_ms", "_c")
    cum = running_aggregate(counts, ["country"], ["latency_ms"], F.col("_c"),
                            F.floor(F.col("latency_ms") / F.lit(1000)), how="sum", out="_cum")
    n = stats.select(F.col("country").alias("_k"), F.col("n").alias("_n"))
    cum = cum.join(n, cum["country"].eqNullSafe(n["_k"]))
    pcts = cum.groupBy("country").agg(*[
        F.min(F.when(F.col("_cum") * 1000 >= F.col("_n") * q, F.col("latency_ms"))).alias(name)
        for name, q in LATENCY_PERMILLE.items()])
    return stats.join(pcts, stats["country"].eqNullSafe(pcts["country"])).select(
        stats["country"], "n", "min_ms", "max_ms", "mean_ms", "stddev_ms", *LATENCY_PERMILLE)


def latency_percentiles_approx(callbacks: DataFrame, messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate latency percentiles per (country, UTC day of delivery), for large volumes.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side; its rank error is at most n / accuracy.
    """
    lat = _latencies(callbacks, messages)
    p = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (lat.groupBy("country", F.to_date("d_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), p.alias("_p"))
            .select("country", "day", "n", F.col("_p")[0].alias("p50_ms"), F.col("_p")[1].alias("p95_ms"),
                    F.col("_p")[2].alias("p99_ms")))


def minute_peaks(callbacks: DataFrame, messages: DataFrame) -> DataFrame:
    """Busiest delivery minute per destination country and UTC day (earliest on a tie)."""
    per_minute = (minute_deliveries(callbacks, messages)
                  .groupBy("country", "start").agg(F.sum("count").alias("n")))
    best = F.max_by("start", F.struct(F.col("n"), -F.col("start")))
    return (per_minute.groupBy("country", F.to_date(F.timestamp_millis("start")).alias("day"))
            .agg(best.alias("_s"), F.max("n").alias("peak_count"))
            .select("country", "day", F.timestamp_millis("_s").alias("peak_start"), "peak_count"))


def sender_country_local_daily(callbacks: DataFrame, messages: DataFrame, countries: DataFrame,
                               width_ms: int = FIVE_HOURS_MS) -> DataFrame:
    """Delivered counts per sender and destination country over the country's local business day.

    The countries list is a reference table of a few hundred rows at most,
    so it is broadcast once its row count is checked.
    """
    j = joined_deliveries(callbacks, messages, width_ms).select("from", "country", "d_ts")
    c = broadcast_if_bounded(countries.select(F.col("name").alias("country"), "zone", "day_start_hour"))
    w = zoned_day("d_ts", F.col("zone"), F.col("day_start_hour"))
    return (j.join(c, "country")
            .groupBy("from", "country", w.alias("w")).count()
            .select("from", "country", F.col("w.day").alias("day"), F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "count"))


def zoned_day_window(messages: DataFrame, countries: DataFrame) -> DataFrame:
    """Each message's local business day in its destination country's zone."""
    m = records(messages, "partition", "offset", "ts", "country")
    c = broadcast_if_bounded(countries.select(F.col("name").alias("country"), "zone", "day_start_hour"))
    w = zoned_day("ts", F.col("zone"), F.col("day_start_hour"))
    return (m.join(c, "country")
            .select("partition", "offset", "country", "zone", w.alias("w"))
            .select("partition", "offset", "country", "zone", F.col("w.day").alias("day"),
                    F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")))


def undelivered_by_status(callbacks: DataFrame, messages: DataFrame) -> DataFrame:
    """Undelivered correlated submissions per destination country, UTC day and last reported status.

    A daily roll-up of ``undelivered_messages``: which failure statuses
    (or none at all) leave messages undelivered, country by country.  The
    day is that of the submission receipt.
    """
    return (_undelivered(callbacks, messages)
            .groupBy("country", F.to_date("s_ts").alias("day"), "final_status")
            .agg(F.count(F.lit(1)).alias("messages")))


def delivery_outages(callbacks: DataFrame, messages: DataFrame, min_length: int = 3) -> DataFrame:
    """Unbroken runs of at least ``min_length`` submissions per destination country of which none was delivered.

    A run is what shares one count of delivered submissions before it.  That
    count runs in chunks of time, and runs are then plain aggregates, so
    neither a busy country nor a long outage gathers in one task.
    """
    s = materialize(_submission_side(callbacks, messages, FIVE_HOURS_MS), "correlated_submissions")
    d = _delivery_side(callbacks).select("d_key", "d_ms")
    halves = [interval_join(s, d, left_key="s_key", right_key="d_key", left_ms="s_ms", right_ms="d_ms", how=how)
              .select("country", "from", F.col("s_ts").alias("ts"), "c_partition", "c_offset", "m_partition", "m_offset",
                      F.lit(delivered).alias("_delivered")) for how, delivered in (("left_semi", 1), ("left_anti", 0))]
    rows = materialize(halves[0].unionByName(halves[1]), "submission_outcomes")
    place = ["ts", "c_partition", "c_offset", "m_partition", "m_offset"]
    runs = (running_aggregate(rows, ["country"], place, F.col("_delivered"), time_chunk(), how="sum", out="_run")
            .where("_delivered = 0").groupBy("country", "_run")
            .agg(F.min(F.struct(*place)).alias("_first"), F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("submissions"),
                 F.count_distinct("from").alias("senders")).where(F.col("submissions") >= min_length))
    totals = rows.groupBy(F.col("country").alias("_country")).agg(F.sum("_delivered").alias("_total"))
    return runs.join(totals, F.col("country").eqNullSafe(F.col("_country"))).select(
        "country", F.col("_first.ts").alias("started_at"), "ended_at", "submissions", "senders",
        (F.col("_run") == F.col("_total")).alias("ongoing"), *[F.col(f"_first.{c}").alias(c) for c in place[1:]])


def minute_delivery_updates(callbacks: DataFrame, messages: DataFrame) -> DataFrame:
    """The update stream of per-minute counts: after each joined delivery row, its group's new count.

    Joined rows are ordered by (delivery ts, delivery record, correlated
    submission); the running count per (sender, country, minute) needs no
    chunking because a minute is already a small slice of one group.
    """
    j = joined_deliveries(callbacks, messages)
    receipt = ["d_partition", "d_offset", "c_partition", "c_offset", "m_partition", "m_offset"]
    w = (Window.partitionBy("from", "country", "_start")
         .orderBy("d_ts", *receipt)
         .rowsBetween(Window.unboundedPreceding, 0))
    return (j.withColumn("_start", F.col("d_ms") - F.pmod(F.col("d_ms"), F.lit(60_000)))
            .select(compose_key("from", "country").alias("key"), F.col("_start").alias("start"),
                    (F.col("_start") + F.lit(60_000)).alias("end"), "country", "from",
                    F.count(F.lit(1)).over(w).alias("count"), *receipt)
            .select(*receipt, "key", "start", "end", "country", "from", "count"))
