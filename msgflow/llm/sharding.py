"""Shards over fixed virtual slots.

A record's id decides its slot for good.  Which shard holds a slot stands in a map, kept in
numbered versions; rebalancing edits the map and moves only the slots that it names.  Slots
are placed by their bytes, so shards come out nearly equal.
"""

from __future__ import annotations

import heapq
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgflow.session import shared_dir

SLOTS = 4096
SLOT_MAP = "virtual_slot int, shard int, bytes long, n_rows long"


def virtual_slot(id_column: str = "doc_id", slots: int = SLOTS):
    """The slot of a record; records without an id share one."""
    return F.pmod(F.xxhash64(F.col(id_column)), F.lit(slots)).cast("int")


def record_size(text_column: str = "text"):
    """UTF-8 bytes of the text, none for null, and one more for the record itself."""
    return F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 1


def slot_sizes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", slots: int = SLOTS) -> list[tuple]:
    """(slot, bytes, records) of all slots that hold any: at most ``slots`` rows, so they fit the driver."""
    sizes = docs.select(virtual_slot(id_column, slots).alias("s"), record_size(text_column).alias("b"))
    return sorted(map(tuple, sizes.groupBy("s").agg(F.sum("b"), F.count("*")).collect()))


def place_slots(sizes: list[tuple], shards: int) -> dict[int, int]:
    """A shard for each slot: the largest slots first, each to the shard with the fewest bytes."""
    load = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot, size, _ in sorted(sizes, key=lambda s: (-s[1], s[0])):
        held, shard = heapq.heappop(load)
        placed[slot] = shard
        heapq.heappush(load, (held + size, shard))
    return placed


def rebalance(placed: dict[int, int], sizes: list[tuple], shards: int, tolerance: float = 0.01) -> dict[int, int]:
    """An edited map: slots move from the fullest shard to the emptiest while that helps.

    It ends when the shards differ by at most ``tolerance`` of the mean, or no slot is small
    enough to bring them nearer.  Slots new to the map go to the emptiest shards; those of shards
    beyond ``shards`` are placed anew.
    """
    size = {slot: b for slot, b, _ in sizes}
    placed = {slot: shard for slot, shard in placed.items() if shard < shards}
    load, held = [0] * shards, [set() for _ in range(shards)]
    for slot, shard in placed.items():
        load[shard] += size.get(slot, 0)
        held[shard].add(slot)
    for slot in sorted(size.keys() - placed.keys(), key=lambda s: (-size[s], s)):
        shard = min(range(shards), key=lambda i: (load[i], i))
        placed[slot] = shard
        load[shard] += size[slot]
        held[shard].add(slot)
    while True:
        full, empty = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[full] - load[empty]
        fits = [s for s in held[full] if 0 < size.get(s, 0) < gap]
        if gap <= tolerance * sum(load) / shards or not fits:
            return placed
        slot = min(fits, key=lambda s: (abs(size[s] - gap / 2), s))
        held[full].remove(slot)
        held[empty].add(slot)
        load[full] -= size[slot]
        load[empty] += size[slot]
        placed[slot] = empty


def save_map(spark: SparkSession, placed: dict[int, int], sizes: list[tuple], folder: str, version: int) -> DataFrame:
    """Write the map as a version of its own; an existing version is an error."""
    held = {slot: (b, n) for slot, b, n in sizes}
    rows = [(slot, shard, *held.get(slot, (0, 0))) for slot, shard in sorted(placed.items())]
    spark.createDataFrame(rows, SLOT_MAP).coalesce(1).write.parquet(f"{folder}/version={version}")
    return load_map(spark, folder, version)


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """One version of the slot map."""
    return spark.read.schema(SLOT_MAP).parquet(f"{folder}/version={version}")


def write_shards(docs: DataFrame, slot_map: DataFrame, folder: str, id_column: str = "doc_id",
                 slots: int = SLOTS) -> DataFrame:
    """Write the records as Parquet, a folder per shard, and return them as read back.

    ``virtual_slot`` and ``shard`` are added and replace columns of these names.  Rows are dealt
    to files in the order of shard and slot, so a shard has few files and a slot lies together.
    """
    rows = docs.drop("shard", "virtual_slot").withColumn("virtual_slot", virtual_slot(id_column, slots))
    rows = rows.join(F.broadcast(slot_map.select("virtual_slot", "shard")), "virtual_slot")
    rows = rows.repartitionByRange("shard", "virtual_slot", F.xxhash64(id_column))
    rows.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(rows.schema).parquet(folder)


def numbered(sharded: DataFrame, slot_map: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Adds ``slot``, each record's place in its shard from 0 on: by virtual slot, then by id.

    Places are counted within virtual slots, and the map tells how many records lie before one.
    """
    before = F.sum("n_rows").over(Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(
        Window.unboundedPreceding, -1))
    starts = slot_map.select("virtual_slot", F.coalesce(before, F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(id_column)) - 1
    return sharded.withColumn("_within", within).join(F.broadcast(starts), "virtual_slot").withColumn(
        "slot", F.col("_before") + F.col("_within")).drop("_before", "_within")


def shard_digest(spark: SparkSession, tables: str, shards: int = 16) -> DataFrame:
    """Write all documents to shards of nearly equal bytes, and list where each one lies."""
    folder = f"{shared_dir(spark)}/shards/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    sizes = slot_sizes(docs)
    slot_map = save_map(spark, place_slots(sizes, shards), sizes, f"{folder}/map", 1)
    held = write_shards(docs, slot_map, f"{folder}/data").select(
        "doc_id", record_size().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        "shard", "virtual_slot")
    return numbered(held, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
