"""The results of all analytics as keyed records of their output logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.plans.correlation import correlate_submissions, minute_delivery_updates
from msgflow.plans.inbound import inbound_updates
from msgflow.plans.volume import daily_volume_final
from msgflow.sources.sinks import keyed_records


def result_records(callbacks: DataFrame, messages: DataFrame, inbound: DataFrame) -> DataFrame:
    """``topic``, ``key`` and ``value`` of every result and every update, none coalesced."""
    logs = {
        "submitted": keyed_records(correlate_submissions(callbacks, messages), "key", ["submitted", "message"]),
        "mt-country": keyed_records(daily_volume_final(callbacks), "key", ["start", "end", "from", "to", "count"]),
        "agg-recipient-country": keyed_records(minute_delivery_updates(callbacks, messages), "key",
                                               ["start", "end", "country", "from", "count"]),
        "molatest": inbound_updates(inbound),
    }
    return reduce(DataFrame.unionByName, [log.select(F.lit(name).alias("topic"), "key", "value") for name, log in logs.items()])
