"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node reachable from it, for every linked node.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats, self-links and rows
    with a null do not matter.  Each round points every node's larger neighbours at its
    smallest one, then every node and its smaller neighbours at the smallest of these,
    which ends in stars after a number of rounds that grows with the logarithm of the
    longest path.  A round is written to the shared folder, so the plan stays short and
    lost executors do not repeat earlier rounds.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"),
                         (F.col("a").isNull() | F.col("b").isNull()).alias("open"))
    pairs = materialize(pairs.where("NOT open AND a > b").select("a", "b").distinct(), "links")
    state = _state(pairs)
    while state[0]:
        both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("p"))
        pairs = materialize(small.select("p.a", "p.b").where("a > b").distinct(), "links")
        after = _state(pairs)
        if after == state:
            break
        state = after
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)


def _state(pairs: DataFrame) -> tuple:
    """Row count and order-free checksum, to see whether a round changed anything."""
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                           F.sum(F.xxhash64("b", "a") % 1_000_003)).first())
