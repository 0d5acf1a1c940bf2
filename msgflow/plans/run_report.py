"""One run of the four analytics, with an account of what each took in, wrote and left out."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.operators.filters import DELIVERED, SUBMITTED
from msgflow.plans import correlation
from msgflow.plans.common import records
from msgflow.plans.inbound import latest_inbound
from msgflow.plans.volume import daily_volume_final


def _figures(job: str, rows: DataFrame, **sums) -> DataFrame:
    """One row of partial figures of a job; those not given are zero."""
    names = ("records_in", "rows_out", "left_out")
    return rows.agg(*[F.coalesce(F.sum(sums.get(name, F.lit(0))), F.lit(0)).cast("long").alias(name) for name in names]).withColumn(
        "job", F.lit(job))


def run_report(callbacks: DataFrame, messages: DataFrame, inbound: DataFrame, out_dir: str) -> DataFrame:
    """Write the four result tables to folders of their names under ``out_dir`` and return a row of figures per job.

    Figures are counted on the written tables, which hold each row once even when a lost
    executor's tasks ran again; counters that tasks report on the way would count those twice.
    The minute counts build on the submissions table, so the first join runs once.
    """
    def written(name: str, rows: DataFrame) -> DataFrame:
        path = os.path.join(out_dir, name)
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    latest = written("latest_inbound", latest_inbound(inbound))
    submissions = written("correlate_submissions", correlation.correlate_submissions(callbacks, messages))
    days = written("daily_volume_final", daily_volume_final(callbacks))
    joined = correlation.joined_deliveries(callbacks, messages, submissions=submissions)
    joined = written("joined_deliveries", joined.select("d_partition", "d_offset", "d_ts", "from", "country"))
    per_minute = written("minute_deliveries", correlation.count_minutes(joined))

    one, receipts = F.lit(1), records(callbacks, "partition", "offset", "type", where=F.col("type").isin(SUBMITTED, DELIVERED))
    of_type = lambda status: (F.col("type") == status).cast("long")
    parts = [
        _figures("latest_inbound", records(inbound, "partition", "offset", "receivedAt"), records_in=one,
                 left_out=F.col("receivedAt").isNull().cast("long")),
        _figures("correlate_submissions", receipts, records_in=of_type(SUBMITTED), left_out=of_type(SUBMITTED)),
        _figures("correlate_submissions", submissions.select("c_partition", "c_offset").distinct(), left_out=-one),
        _figures("daily_volume_final", receipts, records_in=of_type(DELIVERED), left_out=of_type(DELIVERED)),
        _figures("daily_volume_final", days, left_out=-F.col("count")),
        _figures("minute_deliveries", receipts, records_in=of_type(DELIVERED), left_out=of_type(DELIVERED)),
        _figures("minute_deliveries", joined.select("d_partition", "d_offset").distinct(), left_out=-one),
    ]
    tables = {"latest_inbound": latest, "correlate_submissions": submissions, "daily_volume_final": days, "minute_deliveries": per_minute}
    parts += [_figures(job, table, rows_out=one) for job, table in tables.items()]
    return reduce(DataFrame.unionByName, parts).groupBy("job").agg(
        *[F.sum(name).alias(name) for name in ("records_in", "rows_out", "left_out")])
