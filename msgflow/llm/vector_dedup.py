"""Near-equal vectors, found through binary codes learnt by iterative quantisation.

A rotation of the vectors is learnt on a sample so that their signs make balanced codes that
lose little.  Every vector's code is then held in several Hamming tables, each keyed by a
selection of the code's bits.  Codes that meet in a table are compared by their differing bits, and
only vectors with a near code there are fetched and compared by their original components.
There are as many tables as it takes for a share of ``RECALL`` of sample pairs at the least
similarity to meet in one of them.  Vectors of each length are searched on their own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.llm.graph import connected_components
from msgflow.session import materialize

MIN_COSINE = 0.93
RECALL = 0.995
#: At most so many vectors, those with the lowest hashes of their ids, teach the rotation.
SAMPLE = 10_000
#: A table key with more vectors is compared in chunks of about so many.
CHUNK = 512
MOST_TABLES = 256


def learn_rotation(sample: np.ndarray, rounds: int = 30, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The sample's mean, and the rotation that brings the centred vectors nearest to the corners of a cube."""
    d = sample.shape[1]
    mean = sample.mean(0) if len(sample) else np.zeros(d)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred + 1e-9 * np.eye(d))
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(d, d)))
    flat = centred @ axes
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return mean, axes @ turn


def least_pairs(sample: np.ndarray, mean: np.ndarray, turn: np.ndarray, min_cosine: float) -> list[np.ndarray]:
    """Which code bits differ in pairs at the least cosine: each sample vector and one turned away from it.

    The first pairs turn in any direction, the second ones towards another vector of the sample.
    """
    dealer = np.random.default_rng(5)
    differ = []
    for aim in (dealer.normal(size=sample.shape), sample[dealer.permutation(len(sample))]):
        aside = aim - (aim * sample).sum(1, keepdims=True) * sample
        length = np.linalg.norm(aside, axis=1, keepdims=True)
        some = length[:, 0] > 1e-6
        near = min_cosine * sample[some] + math.sqrt(1 - min_cosine ** 2) * aside[some] / length[some]
        differ.append(((sample[some] - mean) @ turn >= 0) != ((near - mean) @ turn >= 0))
    return [d for d in differ if len(d)]


def table_bits(n_bits: int, n_vectors: int, differ: list[np.ndarray], recall: float = RECALL) -> list[np.ndarray]:
    """The code bits that key each table, for sample pairs whose codes ``differ`` in some bits.

    Keys are as long as it takes to leave a few dozen unrelated vectors under each, or shorter
    where ``MOST_TABLES`` tables would not bring enough pairs together.
    """
    width = min(n_bits, max(8, math.ceil(math.log2(max(1, n_vectors) / 32))))
    while True:
        dealer = np.random.default_rng(11)
        tables, met = [], [np.zeros(len(d), bool) for d in differ]
        while len(tables) < MOST_TABLES:
            tables.append(np.sort(dealer.permutation(n_bits)[:width]))
            met = [m | ~d[:, tables[-1]].any(1) for m, d in zip(met, differ, strict=True)]
            if all(m.mean() >= recall for m in met):
                return tables
        width -= 1


def unit_vectors(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of one length as rows of length one."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    rows = np.asarray(flat.flatten(), np.float64).reshape(len(flat), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _code_bits(codes: pa.ChunkedArray | pa.Array, d: int) -> np.ndarray:
    """Packed codes as rows of ``d`` booleans."""
    packed = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)
    return np.unpackbits(packed, axis=1, count=d).astype(bool)


def _new_pairs(alike: np.ndarray, chunk: np.ndarray, keys: np.ndarray, table: int) -> np.ndarray:
    """``alike`` without the pairs that are compared elsewhere.

    A pair that an earlier table brings together too is left to that one.  When the vectors come
    from two chunks, those of one chunk are not compared with each other.
    """
    np.fill_diagonal(alike, False)
    if (chunk != chunk[0]).any():
        alike &= chunk[:, None] != chunk
    if table:
        a, b = np.nonzero(alike)
        alike[a, b] = (keys[a, :table] != keys[b, :table]).all(1)
    return alike


def _links(ids: np.ndarray, copies: np.ndarray, alike: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector, how many others it is ``alike`` with, and the smallest id it reaches."""
    least, before = ids, None
    while before is None or (least != before).any():
        before = least
        least = np.minimum(least, np.where(alike, least, np.iinfo(np.int64).max).min(1))
    return alike @ copies, least


def _valid(vector: str) -> F.Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    return F.expr(f"coalesce(NOT exists({vector}, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity')) "
                  f"AND exists({vector}, x -> x <> 0), false)")


def _search(classes: DataFrame, d: int, count: int, min_cosine: float) -> DataFrame:
    """``id``, number of links and smallest linked id of the ``count`` different vectors of length ``d``."""
    sample = classes.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("embedding").toArrow()
    sample = unit_vectors(sample["embedding"])
    mean, turn = learn_rotation(sample)
    differ = least_pairs(sample, mean, turn, min_cosine)
    bits = table_bits(d, count, differ)
    weights = [np.int64(1) << np.arange(len(b), dtype=np.int64) for b in bits]
    # No sample pair differs in more bits.
    reach = max((int(pairs.sum(1).max()) for pairs in differ), default=d)
    table_keys = lambda codes: np.column_stack([codes[:, b] @ w for b, w in zip(bits, weights, strict=True)])

    def encode(batches):
        for batch in batches:
            if len(batch):
                codes = np.packbits((unit_vectors(batch.column(3)) - mean) @ turn >= 0, axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary())],
                                                 names=[*batch.schema.names, "code"])

    def hold(batches):
        for batch in batches:
            if len(batch):
                held = table_keys(_code_bits(batch.column(2), d))
                lists = pa.FixedSizeListArray.from_arrays(pa.array(held.ravel()), len(bits)).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "keys"])

    label = f"label {dict(classes.dtypes)['label']}"
    coded = materialize(classes.select("id", "copies", "label", "embedding").mapInArrow(
        encode, f"id long, copies long, {label}, embedding array<double>, code binary"), "codes")
    held = coded.select("id", "label", "code").mapInArrow(hold, f"id long, {label}, code binary, keys array<long>")
    held = held.select("id", "label", "code", F.posexplode("keys").alias("nr", "key"))
    crowded = held.groupBy("label", "nr", "key").agg(F.count("*").alias("n")).where("n > 1")
    held = held.join(crowded, ["label", "nr", "key"]).withColumn("chunks", F.ceil(F.col("n") / CHUNK).cast("long"))
    held = held.withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks"))
    # A crowded key is compared chunk by chunk: each member goes to every pair of chunks that has its own.
    held = held.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    group = F.xxhash64("label", "nr", "key", F.least("chunk", "other"), F.greatest("chunk", "other"))
    # Groups are small; tasks take many at a time.
    bins = max(64, count * len(bits) // 20_000)
    held = held.select("id", "code", "nr", "chunk", group.alias("grp"), F.when(F.col("chunks") > 1, group).otherwise(
        F.pmod(group, F.lit(bins))).alias("bin"))

    def groups(table: pa.Table):
        """The rows of a bin in order of their groups, and where each group of two or more lies."""
        table = table.take(np.argsort(table["grp"].to_numpy(), kind="stable"))
        cuts = [0, *(np.flatnonzero(np.diff(table["grp"].to_numpy())) + 1), len(table)]
        return table, [(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b - a > 1]

    def near_codes(table: pa.Table) -> pa.Table:
        table, parts = groups(table)
        chunk, nr, some = table["chunk"].to_numpy(), table["nr"].to_numpy(), np.zeros(len(table), bool)
        codes = _code_bits(table["code"], d)
        keys, signs = table_keys(codes), np.where(codes, 1, -1).astype(np.float32)
        for a, b in parts:
            near = signs[a:b] @ signs[a:b].T >= d - 2 * reach
            some[a:b] = _new_pairs(near, chunk[a:b], keys[a:b], int(nr[a])).any(1)
        return table.filter(pa.array(some))

    def compare(table: pa.Table) -> pa.Table:
        table, parts = groups(table)
        ids, copies, chunk, nr = (table[c].to_numpy() for c in ("id", "copies", "chunk", "nr"))
        unit, keys = unit_vectors(table["embedding"]), table_keys(_code_bits(table["code"], d))
        counts, least = np.zeros(len(ids), np.int64), ids.copy()
        for a, b in parts:
            alike = _new_pairs(unit[a:b] @ unit[a:b].T >= min_cosine, chunk[a:b], keys[a:b], int(nr[a]))
            counts[a:b], least[a:b] = _links(ids[a:b], copies[a:b], alike)
        some = counts > 0
        return pa.table({"id": ids[some], "n": counts[some], "least": least[some]})

    near = materialize(held.groupBy("bin").applyInArrow(near_codes, held.schema), "near_codes")
    return materialize(near.join(coded.select("id", "copies", "embedding"), "id").groupBy("bin").applyInArrow(
        compare, "id long, n long, least long"), "links")


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Vectors of equal, non-null ``label`` link when their cosine is ``min_cosine`` or more;
    ``component_id`` is the smallest id that links reach.  A vector that is null, zero or has a
    null or non-finite component links with nothing, and vectors of two lengths do not link.
    Equal vectors are compared once and counted as often as they come.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>"))
    rows = rows.withColumn("key", F.when(_valid("embedding") & F.col("label").isNotNull(), F.xxhash64("label", "embedding")))
    classes = materialize(rows.where("key IS NOT NULL").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")).where("id IS NOT NULL"), "vectors")
    lengths = classes.groupBy(F.size("embedding").alias("d")).count().where("count > 1").orderBy("d").collect()
    found = classes.select("id", F.lit(0).cast("long").alias("n"), F.col("id").alias("least")).limit(0)
    for d, count in lengths:
        found = found.unionAll(_search(classes.where(F.size("embedding") == d), d, count, min_cosine))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    named = classes.select("key", "id", "copies").join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left").join(
        components.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"),
                         F.coalesce("component", "id").alias("component"))
    out = rows.select("vec_id", "key").join(named, "key", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of vectors of one label that point nearly the same way."""
    return link_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
