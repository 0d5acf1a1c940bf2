"""Running (prefix) aggregates that stay parallel on hot groups.

A running count or running maximum per group, in a total order, is
naturally a window ``partitionBy(group).orderBy(order)``.  That puts a
whole group into one task, which fails when one sender, one pair or one log
partition holds a large share of the rows.  Here each group is cut into
chunks by a column that grows with the order (time bucket, offset bucket):

1. per (group, chunk), the running value inside the chunk: a window
   partitioned by (group, chunk), so no task holds more than one chunk;
2. per (group, chunk) total, aggregated from the input with map-side
   partial aggregation, so only partial totals are shuffled for it;
3. per group, the total of all earlier chunks: a window over the chunk
   totals only, whose size is bounded by the number of chunks, not rows;
4. step 1 joined with step 3 on (group, chunk), the rows side keeping its
   partitioning.

The rows therefore cross the network once after the input; only the small
chunk tables are shuffled besides.  The input feeds steps 1 and 2; an
exchange below it (such as a de-duplication) is shared by both, so only a
narrow scan is repeated.  Grouping columns are packed into one struct so
that null values group and join as values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Chunk of rows whose chunk value is null: before every other chunk.  The
# chunk and group columns are thus never null, so the join back to the chunk
# prefixes infers no not-null filter that would make its two uses of the
# input differ and lose their shared exchange.
NULL_CHUNK = -(2**63)


def running_aggregate(df: DataFrame, group_cols: list[str], order_cols: list,
                      value: Column, chunk: Column, how: str = "sum",
                      out: str = "running") -> DataFrame:
    """Add ``out``: the sum or max of ``value`` over rows at or before each row.

    ``order_cols`` must order rows totally within a group, and ``chunk`` must
    never decrease along that order.  ``how`` is 'sum' or 'max'.  Null values
    are ignored; a sum over no non-null value is 0, a max is null.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    d = (df.withColumn("_g", F.struct(*[F.col(c) for c in group_cols]))
         .withColumn("_ck", F.coalesce(chunk.cast("long"), F.lit(NULL_CHUNK)))
         .withColumn("_val", value))
    inside = Window.partitionBy("_g", "_ck").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = d.withColumn("_in", agg("_val").over(inside))
    # Chunk totals come from the input with map-side partial aggregation, so
    # only partial totals cross the network for them; any exchange below
    # (a de-duplication, say) is shared with the rows' own branch.
    totals = d.groupBy("_g", "_ck").agg(agg("_val").alias("_tot"))
    before = Window.partitionBy("_g").orderBy("_ck").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select("_g", "_ck", agg("_tot").over(before).alias("_pre"))
    joined = rows.join(prefix, ["_g", "_ck"], "inner")
    if how == "sum":
        total = F.coalesce(F.col("_pre"), F.lit(0)) + F.coalesce(F.col("_in"), F.lit(0))
    else:
        total = F.greatest(F.col("_pre"), F.col("_in"))
    return joined.withColumn(out, total).drop("_g", "_ck", "_val", "_pre", "_in")
