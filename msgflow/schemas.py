"""Fixed record schemas of the topics.

Nothing is inferred: every reader applies one of these.  The log envelope
(key, record time, partition, offset) sits beside the payload fields.
"""

from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

ENVELOPE = [
    StructField("key", StringType()),
    StructField("ts", TimestampType(), False),
    StructField("partition", IntegerType(), False),
    StructField("offset", LongType(), False),
]

# Payload of an outbound (MT) message.
MESSAGE_FIELDS = ["id", "from", "to", "price", "cost", "country"]
MESSAGE = StructType([StructField(f, StringType()) for f in MESSAGE_FIELDS])

# Payload of a carrier status receipt.
CALLBACK_FIELDS = ["messageid", "externalId", "type", "from", "to", "receivedAt"]
CALLBACK = StructType(
    [StructField(f, StringType()) for f in CALLBACK_FIELDS[:-1]]
    + [StructField("receivedAt", TimestampType())]
)

# Payload of an inbound (MO) message.
INBOUND_FIELDS = ["id", "from", "to", "country", "receivedAt"]
INBOUND = StructType(
    [StructField(f, StringType()) for f in INBOUND_FIELDS[:-1]]
    + [StructField("receivedAt", TimestampType())]
)

MESSAGES_TOPIC = StructType(ENVELOPE + MESSAGE.fields)
CALLBACKS_TOPIC = StructType(ENVELOPE + CALLBACK.fields)
INBOUND_TOPIC = StructType(ENVELOPE + INBOUND.fields)

RAW_RECORDS = StructType([
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("topic", StringType(), False),
    StructField("partition", IntegerType(), False),
    StructField("offset", LongType(), False),
    StructField("ts", TimestampType(), False),
])

LOOKUP_REQUESTS = StructType([
    StructField("request_id", StringType(), False),
    StructField("kind", StringType(), False),
    StructField("from", StringType()),
    StructField("to", StringType()),
    StructField("as_of", TimestampType(), False),
])

MESSAGE_DOCS = StructType([
    StructField("id", StringType(), False),
    *[StructField(f, StringType()) for f in MESSAGE_FIELDS[1:]],
    StructField("saved_at", TimestampType(), False),
])

COUNTRIES = StructType([
    StructField("country_code", StringType(), False),
    StructField("name", StringType(), False),
    StructField("calling_code", StringType(), False),
    StructField("zone", StringType(), False),
    StructField("day_start_hour", IntegerType(), False),
])

# Volume lookups as they come in: when one arrived, and up to when deliveries were published by then.
LOOKUP_ARRIVALS = StructType([
    StructField("arrival_id", LongType(), False),
    StructField("request_id", StringType(), False),
    StructField("arrived_at", TimestampType(), False),
    StructField("published_to", TimestampType(), False),
])

# Table name -> schema, for the landed tables a job reads.
TABLES = {
    "messages": MESSAGES_TOPIC,
    "callbacks": CALLBACKS_TOPIC,
    "inbound": INBOUND_TOPIC,
    "raw_records": RAW_RECORDS,
    "lookup_requests": LOOKUP_REQUESTS,
    "lookup_arrivals": LOOKUP_ARRIVALS,
    "message_docs": MESSAGE_DOCS,
    "countries": COUNTRIES,
}
