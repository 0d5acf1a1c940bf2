"""Stream inputs, triggers and helpers shared by the streaming jobs."""

from __future__ import annotations

import os
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.schemas import TABLES


@dataclass(frozen=True)
class StreamInput:
    """Where a landed topic's files arrive: a folder and a file-name pattern."""

    folder: str
    pattern: str = "*.parquet"
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        reader = spark.readStream.schema(TABLES[table]).option("pathGlobFilter", self.pattern)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(self.folder)


def table_input(tables_dir: str, table: str, max_files_per_trigger: int | None = None) -> StreamInput:
    """A landed table of a tables folder, one file or a folder of part files, read as a stream.

    Streams take a pattern that matches a single file, but not its plain path.
    """
    return StreamInput(f"{tables_dir}/{table}.parque[t]", "*.parquet", max_files_per_trigger)


# Default trigger: process what is there, then stop (a scheduled job).
AVAILABLE_NOW = {"availableNow": True}


def interval(ms: int) -> str:
    return f"{int(ms)} milliseconds"


def records_within(df: DataFrame, delay_ms: int, ts: str = "ts", ids=("partition", "offset")) -> DataFrame:
    """Watermark ``ts`` and drop replayed copies of a log record.

    Copies carry the same ts, so the de-duplication state of a record is
    kept only until the watermark passes it: state stays bounded by the
    records of the last ``delay_ms``.
    """
    return df.withWatermark(ts, interval(delay_ms)).dropDuplicatesWithinWatermark(list(ids))


@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None, closing: bool = True):
    """Start streaming queries with ``n`` state partitions (default: the cluster's cores).

    A stateful query keeps the shuffle partition count it started with in
    its checkpoint for good, so it is chosen here on purpose instead of
    inheriting whatever the batch jobs of the session use.  A restarted
    query keeps its original count.  ``closing`` is for queries that emit rows
    once the watermark has passed them: they get another micro-batch after the last
    data.  Others would only clear their state in it, which the next data does too.
    """
    n = n or spark.sparkContext.defaultParallelism
    conf = {"spark.sql.shuffle.partitions": str(n), "spark.sql.streaming.noDataMicroBatches.enabled": str(closing).lower()}
    old = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield n
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)


def sink_paths(out_dir: str, name: str) -> tuple[str, str]:
    """(data folder, checkpoint folder) of one output of a streaming job."""
    return os.path.join(out_dir, name), os.path.join(out_dir, "_checkpoints", name)


def start_file_sink(df: DataFrame, out_dir: str, name: str, trigger: dict | None = None,
                    partition_by: list[str] | None = None, closing: bool = True):
    path, ck = sink_paths(out_dir, name)
    w = (df.writeStream.format("parquet").outputMode("append").option("path", path)
         .option("checkpointLocation", ck))
    if partition_by:
        w = w.partitionBy(*partition_by)
    with state_partitions(df.sparkSession, closing=closing):
        return w.trigger(**(trigger or AVAILABLE_NOW)).start()


def start_batch_table(df: DataFrame, out_dir: str, name: str, publish, trigger: dict | None = None,
                      output_mode: str = "update"):
    """Run ``publish(batch_df, batch_id)`` for each micro-batch of ``df``."""
    _, ck = sink_paths(out_dir, name)
    w = (df.writeStream.outputMode(output_mode).foreachBatch(publish).option("checkpointLocation", ck)
         .trigger(**(trigger or AVAILABLE_NOW)))
    with state_partitions(df.sparkSession, closing=output_mode != "update"):
        return w.start()


def await_all(queries) -> None:
    for q in queries:
        q.awaitTermination()


def millis(col: str):
    return F.unix_millis(F.col(col))


def metered(df: DataFrame, stage: str) -> DataFrame:
    """Count the rows leaving a stage in every micro-batch, without changing them.

    The count appears in the query's progress under ``observedMetrics`` and
    is accumulated by a ``StageMeter`` listener.
    """
    return df.observe(stage, F.count(F.lit(1)).alias("rows"))


class StageMeter:
    """Accumulates per-stage row counts reported by streaming queries.

    Register with ``spark.streams.addListener(meter.listener)``; ``totals``
    then holds, per stage name, the rows counted so far across queries and
    micro-batches.
    """

    def __init__(self):
        from pyspark.sql.streaming import StreamingQueryListener

        meter = self
        self.totals: dict[str, int] = {}

        class _Listener(StreamingQueryListener):
            def onQueryStarted(self, event):
                pass

            def onQueryProgress(self, event):
                for name, row in (event.progress.observedMetrics or {}).items():
                    meter.totals[name] = meter.totals.get(name, 0) + int(row["rows"] or 0)

            def onQueryIdle(self, event):
                pass

            def onQueryTerminated(self, event):
                pass

        self.listener = _Listener()
