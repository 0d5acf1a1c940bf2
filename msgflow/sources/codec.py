"""JSON record codecs for the log topics.

Decoding is strict by the topic's fixed schema: a value must be one JSON
object, name only the schema's fields (exact case) and hold each field in its
JSON type.  Every failing record gets exactly one reason, the first that
applies, so that decoded rows plus rejects always equal the input records.
The checks run inside the JVM on Spark's VARIANT type: ``try_parse_json``
parses once per record, and each field's JSON type is read from the parsed
value instead of being coerced.

``receivedAt`` comes in the two encodings the producers write: ISO-8601 UTC
text, or a JSON number of epoch seconds with up to nine fraction digits.
Both are truncated to microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgflow.functions.instants import format_instant, parse_iso_instant
from msgflow.schemas import CALLBACK_FIELDS, INBOUND_FIELDS, MESSAGE_FIELDS
from msgflow.sources.tables import RAW_RECORD_ID, distinct_records

# Reasons, in the order they are tested.
REASONS = ["null_value", "malformed", "unknown_field", "bad_type", "null_type",
           "missing_received_at", "bad_timestamp"]

# Per topic: payload fields, which of them is the time field, and the extra
# rule the topic adds ('type' must be present on callbacks; the receive time
# must be present on inbound messages).
TOPIC_RULES = {
    "callbacks": {"fields": CALLBACK_FIELDS, "time": "receivedAt", "require": "type"},
    "messages": {"fields": MESSAGE_FIELDS, "time": None, "require": None},
    "messages-mo": {"fields": INBOUND_FIELDS, "time": "receivedAt", "require": "receivedAt"},
}

# JSON white space, trimmed from both ends of a value before it is judged.
_WS = " \t\r\n"


class RejectedRecordError(RuntimeError):
    """Raised by strict decoding when any record fails."""


def _field(v: Column, name: str) -> Column:
    # A JSON path with a bracketed name, so that any field name is addressable.
    return F.try_variant_get(v, f"$['{name}']", "variant")


def _kind_of_type(s: Column) -> Column:
    """JSON kind from a variant type name (null when the field is missing):
    'missing', 'null', 'string', 'number' or 'other'."""
    return (
        F.when(s.isNull(), F.lit("missing"))
        .when(s == "VOID", F.lit("null"))
        .when(s == "STRING", F.lit("string"))
        .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
              | s.startswith("DECIMAL"), F.lit("number"))
        .otherwise(F.lit("other"))
    )


def _json_kind(sub: Column) -> Column:
    """JSON kind of a parsed field."""
    return _kind_of_type(F.schema_of_variant(sub))


def epoch_seconds_to_instant(sub: Column) -> Column:
    """A JSON number of epoch seconds (up to 9 fraction digits) as an instant."""
    s = F.schema_of_variant(sub)
    dec = F.try_variant_get(sub, "$", "decimal(30,9)")
    scale = F.regexp_extract(s, r"^DECIMAL\(\d+,(\d+)\)$", 1)
    ok = ~s.startswith("DECIMAL") | (scale.cast("int") <= 9)
    micros = (dec * F.lit(1_000_000)).try_cast("long")
    return F.when(ok & dec.isNotNull(), F.timestamp_micros(micros))


def json_instant(sub: Column) -> Column:
    """Instant from a parsed JSON field holding ISO text or epoch seconds."""
    kind = _json_kind(sub)
    return (
        F.when(kind == "string", parse_iso_instant(F.try_variant_get(sub, "$", "string")))
        .when(kind == "number", epoch_seconds_to_instant(sub))
    )


def _one_object(text: Column, parsed: Column) -> Column:
    """Whether trimmed text is one JSON object and nothing else.

    The parser ignores what follows a value.  Inside brackets and inside an
    object nothing can follow, so trailing text or a second value fails there.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"x":'), text, F.lit("}")))
    return (parsed.isNotNull() & F.schema_of_variant(parsed).startswith("OBJECT") & text.startswith("{")
            & text.endswith("}") & listed.isNotNull() & named.isNotNull()
            & F.try_variant_get(listed, "$[1]", "variant").isNull())


def classify(df: DataFrame, topics: list[str]) -> DataFrame:
    """Add ``_reason`` (null when the record decodes) and the typed payload fields.

    Works in stages, each a projection over the previous one: trim and
    parse once; read each field's JSON kind once; then derive the reason
    and the typed values from those columns.  ``df`` may mix several topics;
    each row is judged by its own topic's rules.
    """
    all_fields = []
    for t in topics:
        all_fields += [f for f in TOPIC_RULES[t]["fields"] if f not in all_fields]
    text = F.btrim(F.col("value"), F.lit(_WS))
    d = df.withColumn("_text", text)
    d = d.withColumn("_v", F.try_parse_json(F.col("_text"))).withColumn(
        "_keys", F.json_object_keys(F.col("_text")))
    v = F.col("_v")
    # One variant lookup per field: its type name (null when missing).
    d = d.select(
        "*",
        _one_object(F.col("_text"), v).alias("_obj"),
        *[F.schema_of_variant(_field(v, f)).alias(f"_s_{f}") for f in all_fields],
    )
    d = d.select("*", *[_kind_of_type(F.col(f"_s_{f}")).alias(f"_k_{f}") for f in all_fields])
    reason = F.when(F.col("value").isNull(), F.lit("null_value")).when(~F.col("_obj"), F.lit("malformed"))
    by_topic = None
    for t in topics:
        rules = TOPIC_RULES[t]
        fields, time_field, required = rules["fields"], rules["time"], rules["require"]
        unknown = F.size(F.array_except(F.col("_keys"), F.array(*[F.lit(f) for f in fields]))) > 0
        bad_type = F.lit(False)
        for f in fields:
            allowed = ["missing", "null", "string"] + (["number"] if f == time_field else [])
            bad_type = bad_type | ~F.col(f"_k_{f}").isin(*allowed)
        r = F.when(unknown, F.lit("unknown_field")).when(bad_type, F.lit("bad_type"))
        if required == "type":
            r = r.when(F.col("_k_type").isin("missing", "null"), F.lit("null_type"))
        if required == "receivedAt":
            r = r.when(F.col("_k_receivedAt").isin("missing", "null"), F.lit("missing_received_at"))
        if time_field:
            r = r.when(F.col(f"_k_{time_field}").isin("string", "number") & F.col("_time").isNull(),
                       F.lit("bad_timestamp"))
        by_topic = (F.when(F.col("topic") == t, r) if by_topic is None
                    else by_topic.when(F.col("topic") == t, r))
    reason = reason.otherwise(by_topic)
    has_time = any(TOPIC_RULES[t]["time"] for t in topics)
    if has_time:
        kind = F.col("_k_receivedAt")
        sub = _field(v, "receivedAt")
        d = d.withColumn("_time", F.when(kind == "string", parse_iso_instant(F.try_variant_get(sub, "$", "string")))
                         .when(kind == "number", epoch_seconds_to_instant(sub)))
    else:
        d = d.withColumn("_time", F.lit(None).cast("timestamp"))
    typed = [F.col("_time").alias(f) if f == "receivedAt" else F.try_variant_get(v, f"$['{f}']", "string").alias(f)
             for f in all_fields]
    row = F.struct(*[F.col(c) for c in df.columns], reason.alias("_reason"), *typed)
    # Emitting the row through a one-element inline keeps later filters on
    # _reason above the classification; otherwise the optimizer would copy
    # the whole classification into the filter and evaluate it twice.
    return d.select(F.inline(F.array(row)))


def raise_first_reject(classified: DataFrame) -> None:
    """Fail with the first rejected record of a classified frame, if any."""
    first = (classified.where(F.col("_reason").isNotNull())
             .select("topic", "partition", "offset", "_reason").limit(1).collect())
    if first:
        t, p, o, r = first[0]
        raise RejectedRecordError(f"{t} record {p}/{o} rejected: {r}")


def _raw_topic(raw: DataFrame, topic: str) -> DataFrame:
    return distinct_records(raw.where(F.col("topic") == topic), RAW_RECORD_ID)


def decode_topic(raw: DataFrame, topic: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split one topic's raw records into (typed rows, rejects).

    The typed rows carry partition, offset, key, ts and the payload fields;
    rejects carry topic, partition, offset, key, value and reason.  With
    ``strict`` the job fails on the first reject instead.
    """
    fields = TOPIC_RULES[topic]["fields"]
    classified = classify(_raw_topic(raw, topic), [topic])
    if strict:
        raise_first_reject(classified)
    good = classified.where(F.col("_reason").isNull()).select(
        "partition", "offset", "key", "ts", *[F.col(f) for f in fields])
    bad = classified.where(F.col("_reason").isNotNull()).select(
        "topic", "partition", "offset", "key", "value", F.col("_reason").alias("reason"))
    return good, bad


def decode_callbacks(raw: DataFrame, strict: bool = False) -> DataFrame:
    return decode_topic(raw, "callbacks", strict)[0]


def decode_messages(raw: DataFrame, strict: bool = False) -> DataFrame:
    return decode_topic(raw, "messages", strict)[0]


def decode_inbound(raw: DataFrame, strict: bool = False) -> DataFrame:
    return decode_topic(raw, "messages-mo", strict)[0]


def reject_records(raw: DataFrame) -> DataFrame:
    """Every raw record of a known topic that fails decoding, with its reason.

    Each topic is classified by its own fields only (a union of per-topic
    passes, each reading just its topic's records), which costs less than
    judging every record against the fields of all topics.
    """
    out = None
    for topic in TOPIC_RULES:
        bad = decode_topic(raw, topic)[1]
        out = bad if out is None else out.unionByName(bad)
    return out


def rejects_by_reason(raw: DataFrame) -> DataFrame:
    """Records that fail decoding, per topic, UTC day of the record and reason."""
    out = None
    for topic in TOPIC_RULES:
        bad = classify(_raw_topic(raw, topic), [topic]).where(F.col("_reason").isNotNull()).select(
            "topic", F.to_date("ts").alias("day"), F.col("_reason").alias("reason"))
        out = bad if out is None else out.unionByName(bad)
    return out.groupBy("topic", "day", "reason").agg(F.count(F.lit(1)).alias("rejected"))


def parse_received_at(raw: DataFrame) -> DataFrame:
    """receivedAt of every callback or inbound record that is a JSON object with that field."""
    recs = distinct_records(raw.where(F.col("topic").isin("callbacks", "messages-mo")), RAW_RECORD_ID)
    text = F.btrim(F.col("value"), F.lit(_WS))
    v = F.try_parse_json(text)
    sub = _field(v, "receivedAt")
    return (recs.select("topic", "partition", "offset", _one_object(text, v).alias("_obj"), sub.alias("_sub"))
            .where(F.col("_obj") & F.col("_sub").isNotNull())
            .select("topic", "partition", "offset", json_instant(F.col("_sub")).alias("received_at")))


def encode_callbacks(callbacks: DataFrame) -> DataFrame:
    """Callback rows as (partition, offset, key, JSON value).

    Every payload field is written, nulls as JSON null; receivedAt as
    ISO-8601 UTC text with 0, 3 or 6 fraction digits, which decodes back to
    the same microsecond.
    """
    payload = F.struct(
        *[F.col(f) for f in CALLBACK_FIELDS[:-1]],
        format_instant("receivedAt").alias("receivedAt"),
    )
    return callbacks.select(
        "partition", "offset", "key",
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"),
    )
