"""Per-stage metrics of the pipelines, computed from the data itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.operators import metrics as meters
from msgflow.plans.common import records
from msgflow.plans.correlation import join_stages
from msgflow.plans.inbound import accepted_inbound
from msgflow.plans.volume import daily_volume_final

STAGES = ["submitted-join", "delivered-join", "aggregatedBySender", "aggregatedByLastMo", "upsert-lastMo"]


def stage_rows(callbacks: DataFrame, messages: DataFrame, inbound: DataFrame) -> DataFrame:
    """(stage, ts) for every record entering or leaving the metered stages."""
    def at(df, stage, ts="ts"):
        return df.select(F.lit(stage).alias("stage"), F.col(ts).alias("ts"))

    subs, dels = join_stages(callbacks, messages)
    return (at(records(messages, "partition", "offset", "ts"), "messages")
            .unionByName(at(records(callbacks, "partition", "offset", "ts"), "callbacks"))
            .unionByName(at(records(inbound, "partition", "offset", "ts"), "messages-mo"))
            .unionByName(at(subs, "submitted-join", "s_ts"))
            .unionByName(at(dels, "delivered-join", "d_ts")))


def stage_counts(callbacks: DataFrame, messages: DataFrame, inbound: DataFrame) -> DataFrame:
    """Rows leaving each of the five metered stages, one per update, all stages listed."""
    def n(df, stage):
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), "rows")

    mo_updates = records(accepted_inbound(inbound), "partition", "offset")
    subs, dels = join_stages(callbacks, messages)
    return (n(subs, "submitted-join")
            .unionByName(n(dels, "delivered-join"))
            .unionByName(n(daily_volume_final(callbacks), "aggregatedBySender"))
            .unionByName(n(mo_updates, "aggregatedByLastMo"))
            .unionByName(n(mo_updates, "upsert-lastMo")))


def event_rates(callbacks: DataFrame, messages: DataFrame, inbound: DataFrame) -> DataFrame:
    return meters.event_rates(stage_rows(callbacks, messages, inbound))


def decaying_rates(callbacks: DataFrame, messages: DataFrame, inbound: DataFrame) -> DataFrame:
    return meters.decaying_rates(stage_rows(callbacks, messages, inbound))
