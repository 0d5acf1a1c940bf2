"""Every job as a function of (spark, tables_dir).

``tables_dir`` is a folder of landed tables (``callbacks.parquet``,
``messages.parquet``, ``inbound.parquet``, ``raw_records.parquet``,
``lookup_requests.parquet``, ``message_docs.parquet``,
``countries.parquet``).  Each function reads what it needs under the fixed
schemas and returns a lazy DataFrame; nothing is collected.  Jobs that
write (landing, upserts, streams) use the session's shared checkpoint
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.functions.days import zoned_day
from msgflow.functions.instants import epoch_millis as _ms, format_instant as _iso, from_epoch_millis
from msgflow.operators.filters import filter_status as _filter_status
from msgflow.plans import audit, conversations, correlation, documents, inbound as mo, landing, latency, lifecycle, metrics, publish
from msgflow.plans import replies, reports, run_report as runs, volume
from msgflow.plans.common import records
from msgflow.session import shared_dir
from msgflow.sources import codec, sinks
from msgflow.sources.tables import load_table, read_topic as _read_topic
from msgflow.streaming import common, correlation as s_corr, inbound as s_inbound, lifecycle as s_life
from msgflow.streaming import exact_volume, expiry, local_days, lookups, metrics as s_metrics, topics, volume as s_volume


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return load_table(spark, tables_dir, name)


def _scratch(spark: SparkSession, name: str) -> str:
    return os.path.join(shared_dir(spark), "msgflow", name, uuid.uuid4().hex)


def _written(result: DataFrame, path: str) -> DataFrame:
    result.write.parquet(path)
    return result.sparkSession.read.parquet(path)


def _publish(spark: SparkSession, result: DataFrame, log: str, out_dir: str | None,
             value_cols: list[str] | None = None) -> DataFrame:
    """Write a job's result as a table and as keyed records of its output log; return the table.

    Both go to ``out_dir`` (a fresh folder under the shared folder when not
    given): ``table`` for lookups, and a folder named after the log.
    """
    out = out_dir or _scratch(spark, log)
    table = _written(result, os.path.join(out, "table"))
    sinks.write_topic(table, out, log, value_cols)
    return table


# --- delivered volume -------------------------------------------------------

def daily_volume(spark, tables_dir):
    return volume.daily_volume(_t(spark, tables_dir, "callbacks"))


def daily_volume_final(spark, tables_dir, grace_ms: int = volume.DEFAULT_GRACE_MS, out_dir: str | None = None):
    """Final daily counts, also written to the mt-country log."""
    return _publish(spark, volume.daily_volume_final(_t(spark, tables_dir, "callbacks"), grace_ms), "mt-country", out_dir)


def daily_volume_zoned(spark, tables_dir, zone: str = "UTC", start_hour: int = 0):
    return volume.daily_volume_zoned(_t(spark, tables_dir, "callbacks"), zone, start_hour)


def daily_volume_changelog(spark, tables_dir):
    return volume.daily_volume_changelog(_t(spark, tables_dir, "callbacks"))


def drop_late(spark, tables_dir, grace_ms: int = volume.DEFAULT_GRACE_MS):
    return volume.drop_late(_t(spark, tables_dir, "callbacks"), grace_ms)


def late_rows_by_day(spark, tables_dir, grace_ms: int = volume.DEFAULT_GRACE_MS):
    return volume.late_rows_by_day(_t(spark, tables_dir, "callbacks"), grace_ms)


def enrich_with_volume(spark, tables_dir):
    return volume.enrich_with_volume(_t(spark, tables_dir, "callbacks"))


def volume_check(spark, tables_dir):
    return volume.volume_check(_t(spark, tables_dir, "lookup_requests"), _t(spark, tables_dir, "callbacks"))


def retained_volumes(spark, tables_dir, as_of=None, retention_ms: int = volume.DEFAULT_RETENTION_MS):
    return volume.retained_volumes(_t(spark, tables_dir, "callbacks"), as_of, retention_ms)


def list_volumes(spark, tables_dir, lo: int | None = None, hi: int | None = None):
    return volume.list_volumes(_t(spark, tables_dir, "callbacks"), lo, hi)


# --- inbound ----------------------------------------------------------------

def latest_inbound(spark, tables_dir, out_dir: str | None = None):
    """The latest-inbound table; each update goes to the molatest log, and rejected records to a table beside it."""
    out = out_dir or _scratch(spark, "latest_inbound")
    ib = _t(spark, tables_dir, "inbound")
    mo.rejected_inbound(ib).write.parquet(os.path.join(out, "rejects"))
    mo.inbound_updates(ib).write.parquet(os.path.join(out, "molatest"))
    return _written(mo.latest_inbound(ib), os.path.join(out, "table"))


def list_latest(spark, tables_dir):
    return mo.list_latest(_t(spark, tables_dir, "inbound"))


def has_inbound(spark, tables_dir):
    return mo.has_inbound(_t(spark, tables_dir, "lookup_requests"), _t(spark, tables_dir, "inbound"))


def has_inbound_ttl(spark, tables_dir):
    return mo.has_inbound_ttl(_t(spark, tables_dir, "lookup_requests"), _t(spark, tables_dir, "inbound"))


def latest_inbound_ttl_upsert(spark, tables_dir, as_of=None, table_path: str | None = None):
    """Upsert the expiring last-inbound documents, then return those live at ``as_of``.

    ``as_of`` defaults to the greatest ts of the input.  The document table
    lives at ``table_path`` (a fresh folder under the shared folder when not
    given); replaying the same input leaves it equal.
    """
    ib = _t(spark, tables_dir, "inbound")
    path = table_path or _scratch(spark, "inbound_docs")
    docs = sinks.upsert_by_key(spark, mo.inbound_documents(ib), path, ["from", "to"], "arrival").drop("arrival")
    cut = ib.select(F.max("ts")).scalar() if as_of is None else F.lit(as_of).cast("timestamp")
    return mo.live_documents(docs, cut)


def compose_key(spark, tables_dir):
    return mo.inbound_pair_keys(_t(spark, tables_dir, "inbound"))


def latest_vs_max_inbound(spark, tables_dir):
    return mo.latest_vs_max_inbound(_t(spark, tables_dir, "inbound"))


def inbound_daily_volume(spark, tables_dir):
    return mo.inbound_daily_volume(_t(spark, tables_dir, "inbound"))


# --- correlation ------------------------------------------------------------

def correlate_submissions(spark, tables_dir, out_dir: str | None = None):
    """Submissions joined to their messages, also written to the submitted log."""
    joined = correlation.correlate_submissions(_t(spark, tables_dir, "callbacks"), _t(spark, tables_dir, "messages"))
    return _publish(spark, joined, "submitted", out_dir)


def minute_deliveries(spark, tables_dir, out_dir: str | None = None):
    """Delivered counts per minute; each new count on the way there goes to the agg-recipient-country log."""
    out = out_dir or _scratch(spark, "minute_deliveries")
    updates = correlation.minute_delivery_updates(_t(spark, tables_dir, "callbacks"), _t(spark, tables_dir, "messages"))
    fields = ["start", "end", "country", "from"]
    updates = _written(updates.select("key", *fields, "count"), os.path.join(out, "updates"))
    sinks.write_topic(updates, out, "agg-recipient-country")
    counts = updates.groupBy("key", *fields).agg(F.max("count").alias("count"))
    return _written(counts, os.path.join(out, "table"))


def minute_delivery_updates(spark, tables_dir, out_dir: str | None = None):
    """The running count after every joined delivery, also written to the agg-recipient-country log."""
    updates = correlation.minute_delivery_updates(_t(spark, tables_dir, "callbacks"), _t(spark, tables_dir, "messages"))
    return _publish(spark, updates, "agg-recipient-country", out_dir, ["start", "end", "country", "from", "count"])


def orphan_deliveries(spark, tables_dir):
    return correlation.orphan_deliveries(_t(spark, tables_dir, "callbacks"), _t(spark, tables_dir, "messages"))


def unmatched_submissions(spark, tables_dir):
    return correlation.unmatched_submissions(_t(spark, tables_dir, "callbacks"), _t(spark, tables_dir, "messages"))


def undelivered_messages(spark, tables_dir):
    return correlation.undelivered_messages(_t(spark, tables_dir, "callbacks"), _t(spark, tables_dir, "messages"))


def message_status(spark, tables_dir):
    return correlation.message_status(_t(spark, tables_dir, "callbacks"), _t(spark, tables_dir, "messages"))


def delivery_rate_by_country(spark, tables_dir):
    return correlation.delivery_rate_by_country(_t(spark, tables_dir, "callbacks"), _t(spark, tables_dir, "messages"))


def latency_summary(spark, tables_dir):
    return correlation.latency_summary(_t(spark, tables_dir, "callbacks"), _t(spark, tables_dir, "messages"))


def rolling_latency(spark, tables_dir, days: int = 30, table_path: str | None = None):
    """Latency percentiles per country over the ``days`` days up to each day.

    They are answered from the summaries at ``table_path`` (a fresh folder under the shared folder when
    not given), which gets those of the landed days first; days landed earlier stay.
    """
    new = latency.daily_latencies(_t(spark, tables_dir, "callbacks"), _t(spark, tables_dir, "messages"))
    path = table_path or _scratch(spark, "daily_latencies")
    return latency.rolling_latency(sinks.upsert_by_key(spark, new, path, ["country", "day"]), days)


def latency_percentiles_approx(spark, tables_dir):
    return correlation.latency_percentiles_approx(_t(spark, tables_dir, "callbacks"),
                                                  _t(spark, tables_dir, "messages"))


def minute_peaks(spark, tables_dir):
    return correlation.minute_peaks(_t(spark, tables_dir, "callbacks"), _t(spark, tables_dir, "messages"))


def sender_country_local_daily(spark, tables_dir):
    return correlation.sender_country_local_daily(_t(spark, tables_dir, "callbacks"),
                                                  _t(spark, tables_dir, "messages"),
                                                  _t(spark, tables_dir, "countries"))


def zoned_day_window(spark, tables_dir):
    return correlation.zoned_day_window(_t(spark, tables_dir, "messages"), _t(spark, tables_dir, "countries"))


def undelivered_by_status(spark, tables_dir):
    return correlation.undelivered_by_status(_t(spark, tables_dir, "callbacks"), _t(spark, tables_dir, "messages"))


def delivery_outages(spark, tables_dir, min_length: int = 3):
    return correlation.delivery_outages(_t(spark, tables_dir, "callbacks"), _t(spark, tables_dir, "messages"), min_length)


def publish_results(spark, tables_dir, out_dir: str | None = None, broker: dict[str, str] | None = None):
    """Publish all results to their output logs, and to the broker that ``broker`` names (Kafka writer options)."""
    found = publish.result_records(*[_t(spark, tables_dir, n) for n in ("callbacks", "messages", "inbound")])
    return sinks.publish_once(found, os.path.join(out_dir or _scratch(spark, "publish_results"), "results"), broker)


def attribute_replies(spark, tables_dir):
    return conversations.attribute_replies(_t(spark, tables_dir, "inbound"), _t(spark, tables_dir, "messages"))


def conversation_sessions(spark, tables_dir, gap_ms: int = 86_400_000):
    return conversations.conversation_sessions(_t(spark, tables_dir, "messages"), _t(spark, tables_dir, "inbound"), gap_ms)


def reply_latency(spark, tables_dir):
    return replies.reply_latency(_t(spark, tables_dir, "callbacks"), _t(spark, tables_dir, "inbound"))


# --- reports ----------------------------------------------------------------

def callback_status_mix(spark, tables_dir):
    return reports.callback_status_mix(_t(spark, tables_dir, "callbacks"))


def top_senders_daily(spark, tables_dir):
    return reports.top_senders_daily(_t(spark, tables_dir, "callbacks"))


def duplicate_receipts(spark, tables_dir):
    return reports.duplicate_receipts(_t(spark, tables_dir, "callbacks"))


def repeated_messages(spark, tables_dir):
    return reports.repeated_messages(_t(spark, tables_dir, "messages"))


def key_collisions(spark, tables_dir):
    return reports.key_collisions(_t(spark, tables_dir, "callbacks"))


def split_key(spark, tables_dir):
    return reports.split_keys(_t(spark, tables_dir, "messages"))


def unknown_countries(spark, tables_dir):
    return reports.unknown_countries(_t(spark, tables_dir, "messages"), _t(spark, tables_dir, "countries"))


def sender_daily_totals(spark, tables_dir):
    return reports.sender_daily_totals(_t(spark, tables_dir, "callbacks"))


def sender_statement(spark, tables_dir):
    return reports.sender_statement(_t(spark, tables_dir, "messages"), _t(spark, tables_dir, "countries"))


def topic_audit(spark, tables_dir):
    """Copies, gaps and late records of every landed log partition."""
    logs = {n: _t(spark, tables_dir, n) for n in ("messages", "callbacks", "inbound", "raw_records")}
    return audit.topic_audit(logs, {"messages": "messages", "callbacks": "callbacks", "inbound": "messages-mo"})


def approx_distinct_recipients(spark, tables_dir):
    return reports.approx_distinct_recipients(_t(spark, tables_dir, "callbacks"))


def two_way_pairs(spark, tables_dir):
    return reports.two_way_pairs(_t(spark, tables_dir, "callbacks"), _t(spark, tables_dir, "inbound"))


def misplaced_numbers(spark, tables_dir):
    return reports.misplaced_numbers(*[_t(spark, tables_dir, n) for n in ("messages", "inbound", "countries")])


# --- metrics ----------------------------------------------------------------

def run_report(spark, tables_dir, out_dir: str | None = None):
    """Run the four analytics, write their tables, and report what each took in, wrote and left out."""
    return runs.run_report(*[_t(spark, tables_dir, n) for n in ("callbacks", "messages", "inbound")],
                           out_dir or _scratch(spark, "run_report"))


def stage_counts(spark, tables_dir):
    return metrics.stage_counts(*[_t(spark, tables_dir, n) for n in ("callbacks", "messages", "inbound")])


def event_rates(spark, tables_dir):
    return metrics.event_rates(*[_t(spark, tables_dir, n) for n in ("callbacks", "messages", "inbound")])


def decaying_rates(spark, tables_dir):
    return metrics.decaying_rates(*[_t(spark, tables_dir, n) for n in ("callbacks", "messages", "inbound")])


# --- records, codecs and instants -------------------------------------------

def read_topic(spark, tables_dir):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return _read_topic(spark, tables_dir, "callbacks")


def filter_status(spark, tables_dir, status: str = "delivered"):
    return _filter_status(records(_t(spark, tables_dir, "callbacks")), status)


def _decode(spark, tables_dir, topic: str, strict: bool, out_dir: str | None) -> DataFrame:
    """The topic's records that decode; the others go to ``rejects`` with a reason."""
    good, bad = codec.decode_topic(_t(spark, tables_dir, "raw_records"), topic, strict)
    bad.write.parquet(os.path.join(out_dir or _scratch(spark, f"decode-{topic}"), "rejects"))
    return good


def decode_callbacks(spark, tables_dir, strict: bool = False, out_dir: str | None = None):
    return _decode(spark, tables_dir, "callbacks", strict, out_dir)


def decode_messages(spark, tables_dir, strict: bool = False, out_dir: str | None = None):
    return _decode(spark, tables_dir, "messages", strict, out_dir)


def decode_inbound(spark, tables_dir, strict: bool = False, out_dir: str | None = None):
    return _decode(spark, tables_dir, "messages-mo", strict, out_dir)


def rejects_by_reason(spark, tables_dir):
    return codec.rejects_by_reason(_t(spark, tables_dir, "raw_records"))


def reject_records(spark, tables_dir):
    return codec.reject_records(_t(spark, tables_dir, "raw_records"))


def parse_instant(spark, tables_dir):
    return codec.parse_received_at(_t(spark, tables_dir, "raw_records"))


def encode_records(spark, tables_dir):
    return codec.encode_callbacks(records(_t(spark, tables_dir, "callbacks")))


def land_raw_records(spark, tables_dir, out_dir: str | None = None, strict: bool = False):
    out = out_dir or _scratch(spark, "landed")
    return landing.land_raw_records(spark, _t(spark, tables_dir, "raw_records"), out, strict)


def format_instant(spark, tables_dir):
    ib = records(_t(spark, tables_dir, "inbound"), "partition", "offset", "receivedAt")
    return ib.select("partition", "offset", F.col("receivedAt").alias("received_at"), _iso("receivedAt").alias("text"))


def epoch_millis(spark, tables_dir):
    cb = records(_t(spark, tables_dir, "callbacks"), "partition", "offset", "ts", "receivedAt")
    return cb.select("partition", "offset", _ms("ts").alias("ts_ms"), _ms("receivedAt").alias("received_ms"),
                     from_epoch_millis(_ms("receivedAt")).alias("received_back"))


def start_of_day(spark, tables_dir, zone: str = "UTC", start_hour: int = 0):
    r = _t(spark, tables_dir, "lookup_requests")
    w = zoned_day("as_of", zone, start_hour)
    return r.select("request_id", "as_of", w.alias("w")).select(
        "request_id", "as_of", F.col("w.day").alias("day"), F.col("w.start").alias("day_start"),
        F.unix_millis("w.start").alias("day_start_ms"))


# --- documents and expansion ------------------------------------------------

def upsert_message_docs(spark, tables_dir, table_path: str | None = None):
    """Merge messages into the document table and write it as the table's new version."""
    docs = _t(spark, tables_dir, "message_docs")
    merged = documents.upsert_message_docs(docs, _t(spark, tables_dir, "messages"))
    path = table_path or _scratch(spark, "message_docs")
    return sinks.write_versioned(spark, merged, path)


def expand_lifecycle(spark, tables_dir, out_dir: str | None = None):
    """Two receipts per message, also written to the callbacks log."""
    return _publish(spark, lifecycle.expand_lifecycle(_t(spark, tables_dir, "messages")), "callbacks", out_dir)


# --- streaming forms ---------------------------------------------------------
# Each reads the tables folder's landed files as streams, runs to the end of
# the available input (a scheduled run), and returns what it published.

def _stream_dir(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or _scratch(spark, name)


def latest_inbound_stream(spark, tables_dir, out_dir: str | None = None):
    out = _stream_dir(spark, "latest_inbound_stream", out_dir)
    _t(spark, tables_dir, "inbound")
    common.await_all(s_inbound.start_latest_inbound(spark, common.table_input(tables_dir, "inbound"), out))
    return s_inbound.published_latest(spark, out)


def daily_volume_stream(spark, tables_dir, out_dir: str | None = None, grace_ms: int = volume.DEFAULT_GRACE_MS):
    out = _stream_dir(spark, "daily_volume_stream", out_dir)
    _t(spark, tables_dir, "callbacks")
    common.await_all(s_volume.start_daily_volume_final(
        spark, common.table_input(tables_dir, "callbacks"), out, grace_ms=grace_ms))
    return s_volume.final_volumes(spark, out)


def daily_volume_exact_stream(spark, tables_dir, out_dir: str | None = None, grace_ms: int = volume.DEFAULT_GRACE_MS):
    """Final daily counts of a log that has ended, lateness judged by each log partition's own time."""
    out = _stream_dir(spark, "daily_volume_exact_stream", out_dir)
    log_partitions = _t(spark, tables_dir, "callbacks").select("partition").distinct().count()
    common.await_all(exact_volume.start_exact_volume(
        spark, common.table_input(tables_dir, "callbacks"), out, log_partitions, grace_ms=grace_ms))
    exact_volume.finish_exact_volume(spark, out, grace_ms)
    return exact_volume.exact_volumes(spark, out)


def inbound_expiry_stream(spark, tables_dir, out_dir: str | None = None):
    """When each pair's last inbound time could be looked up: until it was replaced or expired."""
    out = _stream_dir(spark, "inbound_expiry_stream", out_dir)
    _t(spark, tables_dir, "inbound")
    common.await_all(expiry.start_expiring_documents(spark, common.table_input(tables_dir, "inbound"), out))
    return expiry.document_periods(spark, out)


def materialize_volumes(spark, tables_dir, out_dir: str | None = None,
                        grace_ms: int = s_volume.DEFAULT_PUBLISH_GRACE_MS):
    out = _stream_dir(spark, "materialize_volumes", out_dir)
    _t(spark, tables_dir, "callbacks")
    common.await_all(s_volume.start_materialize_volumes(
        spark, common.table_input(tables_dir, "callbacks"), out, grace_ms=grace_ms))
    return s_volume.published_volumes(spark, out)


def enrich_with_volume_stream(spark, tables_dir, out_dir: str | None = None):
    out = _stream_dir(spark, "enrich_with_volume_stream", out_dir)
    src = common.table_input(tables_dir, "callbacks")
    _t(spark, tables_dir, "callbacks")
    common.await_all(s_volume.start_materialize_volumes(spark, src, out))
    common.await_all(s_volume.start_enrich_with_volume(spark, src, out, out))
    return sinks.read_batches(spark, os.path.join(out, s_volume.ENRICHED)).drop("batch_id")


def volume_check_stream(spark, tables_dir, out_dir: str | None = None):
    out = _stream_dir(spark, "volume_check_stream", out_dir)
    _t(spark, tables_dir, "callbacks")
    common.await_all(s_volume.start_materialize_volumes(spark, common.table_input(tables_dir, "callbacks"), out))
    common.await_all(s_volume.start_volume_check(spark, common.table_input(tables_dir, "lookup_requests"), out, out))
    return sinks.read_batches(spark, os.path.join(out, s_volume.ANSWERS)).drop("batch_id")


def correlate_submissions_stream(spark, tables_dir, out_dir: str | None = None,
                                 grace_ms: int = s_corr.DEFAULT_JOIN_GRACE_MS, width_ms: int = s_corr.WIDTH_MS):
    out = _stream_dir(spark, "correlate_submissions_stream", out_dir)
    _t(spark, tables_dir, "callbacks")
    common.await_all(s_corr.start_correlate_submissions(
        spark, common.table_input(tables_dir, "callbacks"), common.table_input(tables_dir, "messages"), out,
        grace_ms=grace_ms, width_ms=width_ms))
    return s_corr.correlated(spark, out)


def minute_deliveries_stream(spark, tables_dir, out_dir: str | None = None,
                             join_grace_ms: int = s_corr.DEFAULT_JOIN_GRACE_MS,
                             minute_grace_ms: int = s_corr.DEFAULT_MINUTE_GRACE_MS, width_ms: int = s_corr.WIDTH_MS):
    out = _stream_dir(spark, "minute_deliveries_stream", out_dir)
    _t(spark, tables_dir, "callbacks")
    common.await_all(s_corr.start_minute_deliveries(
        spark, common.table_input(tables_dir, "callbacks"), common.table_input(tables_dir, "messages"), out,
        join_grace_ms=join_grace_ms, width_ms=width_ms))
    common.await_all(s_corr.start_minute_counts(spark, out, grace_ms=minute_grace_ms))
    return s_corr.published_minutes(spark, out)


def minute_deliveries_final_stream(spark, tables_dir, out_dir: str | None = None,
                                   join_grace_ms: int = s_corr.DEFAULT_JOIN_GRACE_MS, width_ms: int = s_corr.WIDTH_MS):
    """Delivered counts of the minutes that have closed, each appended once."""
    out = _stream_dir(spark, "minute_deliveries_final_stream", out_dir)
    _t(spark, tables_dir, "callbacks")
    common.await_all(s_corr.start_final_minutes(
        spark, common.table_input(tables_dir, "callbacks"), common.table_input(tables_dir, "messages"), out,
        join_grace_ms=join_grace_ms, width_ms=width_ms))
    return s_corr.final_minutes(spark, out)


def local_day_totals_stream(spark, tables_dir, out_dir: str | None = None, join_grace_ms: int = s_corr.DEFAULT_JOIN_GRACE_MS,
                            day_grace_ms: int = local_days.DEFAULT_DAY_GRACE_MS, width_ms: int = s_corr.WIDTH_MS):
    """Delivered counts per sender and country of the country's business days that have ended, each appended once."""
    out = _stream_dir(spark, "local_day_totals_stream", out_dir)
    common.await_all(local_days.start_local_days(
        spark, common.table_input(tables_dir, "callbacks"), common.table_input(tables_dir, "messages"),
        _t(spark, tables_dir, "countries"), out, join_grace_ms=join_grace_ms, day_grace_ms=day_grace_ms, width_ms=width_ms))
    return local_days.local_days(spark, out)


def expand_lifecycle_stream(spark, tables_dir, out_dir: str | None = None):
    out = _stream_dir(spark, "expand_lifecycle_stream", out_dir)
    _t(spark, tables_dir, "messages")
    common.await_all(s_life.start_expand_lifecycle(spark, common.table_input(tables_dir, "messages"), out))
    return s_life.expanded(spark, out)


def _append_joins(spark, callbacks, messages, out_dir: str, grace_ms: int) -> None:
    """Append the rows of both joins for the meters, which need no payload."""
    common.await_all(s_corr.start_correlate_submissions(
        spark, callbacks, messages, out_dir, grace_ms=grace_ms,
        callback_fields=s_corr.SUBMITTED_NEEDS, message_fields=s_corr.MESSAGE_NEEDS))
    common.await_all(s_corr.start_minute_deliveries(
        spark, callbacks, messages, out_dir, join_grace_ms=grace_ms, submissions_dir=out_dir))


def event_rates_stream(spark, tables_dir, out_dir: str | None = None, grace_ms: int = s_metrics.DEFAULT_GRACE_MS):
    out = _stream_dir(spark, "event_rates_stream", out_dir)
    cb, ms, ib = (common.table_input(tables_dir, n) for n in ("callbacks", "messages", "inbound"))
    _t(spark, tables_dir, "callbacks")
    _append_joins(spark, cb, ms, out, grace_ms)
    common.await_all(s_metrics.start_event_rates(spark, cb, ms, ib, out, out, grace_ms=grace_ms))
    return s_metrics.published_rates(spark, out)


def decaying_rates_stream(spark, tables_dir, out_dir: str | None = None, grace_ms: int = s_metrics.DEFAULT_GRACE_MS):
    """Decaying rates per stage, carried on from batch to batch."""
    out = _stream_dir(spark, "decaying_rates_stream", out_dir)
    cb, ms, ib = (common.table_input(tables_dir, n) for n in ("callbacks", "messages", "inbound"))
    _t(spark, tables_dir, "callbacks")
    _append_joins(spark, cb, ms, out, grace_ms)
    common.await_all(s_metrics.start_decaying_rates(spark, cb, ms, ib, out, out, grace_ms=grace_ms))
    return s_metrics.published_decaying_rates(spark, out)


def lookup_answers_stream(spark, tables_dir, out_dir: str | None = None):
    """Answers to volume lookups as they arrive, with the deliveries that each answer missed."""
    out = _stream_dir(spark, "lookup_answers_stream", out_dir)
    common.await_all(lookups.start_lookup_answers(
        spark, common.table_input(tables_dir, "lookup_arrivals"), common.table_input(tables_dir, "callbacks"),
        _t(spark, tables_dir, "lookup_requests"), out))
    return lookups.lookup_answers(spark, out)


def read_topic_stream(spark, tables_dir, out_dir: str | None = None):
    """Stream the callbacks topic's files into a de-duplicated record table and return it."""
    out = _stream_dir(spark, "read_topic_stream", out_dir)
    _t(spark, tables_dir, "callbacks")
    common.await_all(topics.start_read_topic(spark, common.table_input(tables_dir, "callbacks"), out))
    return topics.read_records(spark, out)


def write_topic(spark, tables_dir, out_dir: str | None = None):
    """Stream correlated submissions into the 'submitted' output log as keyed JSON records."""
    out = _stream_dir(spark, "write_topic", out_dir)
    _t(spark, tables_dir, "callbacks")
    stream = s_corr.correlated_stream(spark, common.table_input(tables_dir, "callbacks"),
                                      common.table_input(tables_dir, "messages"))
    q = sinks.write_topic_stream(stream, out, "submitted", os.path.join(out, "_checkpoints", "submitted"))
    common.await_all([q])
    return spark.read.parquet(os.path.join(out, "submitted"))
