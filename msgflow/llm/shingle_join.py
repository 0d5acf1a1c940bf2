"""Join documents whose sets of word shingles are alike (Jaccard), by T-occurrence search.

Two sets whose similarity reaches the threshold share at least T shingles.  The search keeps
an inverted list of documents per shingle, merges a document's short lists, and looks the
candidates up in its long lists by binary search (DivideSkip), so the lists of frequent
shingles are never read in full.

Around that search the work is cut down without losing a link:

1. Documents with equal sets form one class, searched once.
2. Only shingles found in two classes or more can be shared.  A class of which fewer than T
   shingles are shared links with nothing and is dropped.
3. Linked classes share one of their first ``n - T + 1`` shingles in any fixed order, here the
   rarest first, so classes are searched only within groups connected through these.  The
   smaller of two linked sets shares more of its own shingles than T, so fewer of its first
   ones count: pages that have only a template in common connect with none of each other.
4. A group too large for one task is cut into chunks of like size.  Each chunk is searched in
   itself, then by one class of each part found so far, and last by every class outside the
   group's largest part.  Any link between two parts has an end outside the largest one.  The
   asking classes are cut into blocks too, so a task holds one chunk and one block at most, and
   a block asks only the chunks whose sizes its shared shingles can match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgflow.llm.graph import connected_components
from msgflow.llm.repeats import Occurrences, block_bits, repeated_grams
from msgflow.llm.words import grams, hash_words, mix, split_words, text_slices
from msgflow.session import materialize

SHINGLE_WORDS = 5
PERCENT = 75
CHUNK = 256


def shingle_sets(ids: np.ndarray, texts: pa.Array, size: int) -> tuple[Occurrences, np.ndarray]:
    """The distinct shingles of each text, and a 64-bit key that equal sets share (0 for no words).

    A text of fewer words than ``size`` has its whole sequence as its only shingle.
    """
    words = split_words(texts)
    hashes = hash_words(words, lower=True)
    found, at = grams(hashes, words.first, size)
    owner = np.searchsorted(words.first, at, "right") - 1
    n_words = np.diff(words.first)
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    whole = [mix(np.bitwise_xor.reduce(mix(hashes[a:b] + np.arange(b - a, dtype=np.uint64)), keepdims=True)
                 + np.uint64(b - a))[0] for a, b in zip(words.first[short], words.first[short + 1], strict=True)]
    found = np.concatenate([found, np.array(whole, np.uint64)])
    owner = np.concatenate([owner, short])
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (np.diff(owner) != 0) | (found[1:] != found[:-1])
    found, owner = found[new], owner[new]
    counts = np.bincount(owner, minlength=len(texts))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found), dtype=np.uint64)])
    ends = np.cumsum(counts)
    keys = mix(sums[ends] - sums[ends - counts] + counts.astype(np.uint64)) >> np.uint64(1)
    keys[counts == 0] = 0
    return Occurrences(keys.astype(np.int64), counts.astype(np.int32), counts, found, np.zeros(len(found), np.int64)), keys


def _classes(docs: DataFrame, id_column: str, text_column: str, size: int) -> DataFrame:
    """Each document's number of shingles and the key of its set."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                sets, keys = shingle_sets(np.zeros(len(texts)), texts, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(sets.counts.astype(np.int64)),
                     pa.array(keys.astype(np.int64))], names=["id", "n_shingles", "key"])

    return docs.select(F.col(id_column).cast("long").alias("id"), text_column).mapInArrow(
        describe, "id long, n_shingles long, key long")


def _needed(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The least number of shingles that a set of n shares with any set similar to it."""
    return -(-n * percent // 100)


def _shared_sets(docs: DataFrame, text_column: str, size: int, percent: int, bits: int) -> DataFrame:
    """``key``, ``n`` and the ascending shared shingles of every class that has enough of them."""
    def sets(_: np.ndarray, texts: pa.Array) -> Occurrences:
        found, keys = shingle_sets(_, texts, size)
        # One copy of each set per slice is enough.
        one = np.zeros(len(keys), bool)
        one[np.unique(keys, return_index=True)[1]] = True
        one &= found.counts > 0
        keep = np.repeat(one, found.counts)
        return Occurrences(found.owners[one], found.sizes[one], found.counts[one], found.grams[keep], found.places[keep])

    rows = docs.select(F.lit(0).alias("_id"), text_column)
    found = repeated_grams(rows, "_id", text_column, bits, sets, by_place=False, gram_bytes=4)
    found = found.groupBy("owner").agg(F.first("size").alias("n"), F.collect_list("at").alias("lists"))
    found = found.select(F.col("owner").alias("key"), "n", F.array_distinct(F.flatten("lists")).alias("shingles"))
    return found.where(F.size("shingles") * 100 >= F.col("n") * percent).withColumn("shingles", F.array_sort("shingles"))


def _reach(percent: int) -> F.Column:
    """The size of the largest set that a class's shared shingles can make it similar to."""
    return F.expr(f"size(shingles) * {100 + percent}L div {percent} - n")


def _groups(sets: DataFrame, percent: int) -> DataFrame:
    """Classes connected through shared shingles among their first ones: ``node`` and ``component``.

    Rare shingles come first, so that a passage that many documents quote connects none of them
    unless it makes up most of their text.  A shingle connects only if it is among the first ones
    of a class as the smaller set of a pair.
    """
    posted = sets.select("key", "n", F.size("shingles").alias("held"), F.explode("shingles").alias("shingle"))
    counts = posted.groupBy("shingle").agg(F.count("*").alias("c"))
    ranked = posted.join(counts, "shingle").groupBy("key").agg(
        F.first("n").alias("n"), F.first("held").alias("held"),
        F.sort_array(F.collect_list(F.struct("c", "shingle"))).alias("ranked"))
    larger = F.expr(f"held - int(ceil(n * {percent} / 100)) + 1")
    smaller = F.expr(f"held - int(ceil(n * {2 * percent} / {100 + percent})) + 1")
    first = ranked.select("key", smaller.alias("smaller"), F.posexplode(F.slice("ranked", 1, larger)).alias("place", "x"))
    first = materialize(first.select("key", F.col("x.shingle").alias("shingle"), F.expr("place < smaller").alias("smaller")), "first")
    low = first.where("smaller").groupBy("shingle").agg(F.min("key").alias("low"))
    return connected_components(first.join(low, "shingle").select(F.col("key").alias("a"), F.col("low").alias("b")))


class Index:
    """Inverted lists over the shingles of some sets, searched by DivideSkip."""

    def __init__(self, sizes: np.ndarray, sets: list[np.ndarray]):
        self.sizes, self.sets = sizes, sets
        counts = np.fromiter(map(len, sets), np.int64, len(sets))
        shingles = np.concatenate(sets) if sets else np.zeros(0, np.int64)
        order = np.argsort(shingles, kind="stable")
        self.members = np.repeat(np.arange(len(sets)), counts)[order]
        self.shingles, self.starts = np.unique(shingles[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(shingles))

    def search(self, n: int, shingles: np.ndarray, percent: int) -> np.ndarray:
        """Members whose similarity with a set of ``n`` shingles, of which these may be shared, is high enough."""
        at = np.searchsorted(self.shingles, shingles)
        known = at < len(self.shingles)
        at, shingles = at[known], shingles[known]
        at = at[self.shingles[at] == shingles]
        needed = int(_needed(n, percent))
        if len(at) < needed:
            return at[:0]
        lengths = self.ends[at] - self.starts[at]
        order = np.argsort(lengths, kind="stable")
        at, lengths = at[order], lengths[order]
        n_long = min(needed - 1, int(needed / (0.1 * np.log2(lengths[-1] + 1) + 1)))
        short, long = at[:len(at) - n_long], at[len(at) - n_long:]
        merged = np.concatenate([self.members[a:b] for a, b in zip(self.starts[short], self.ends[short], strict=True)])
        found, counts = np.unique(merged, return_counts=True)
        keep = counts >= needed - n_long
        found, counts = found[keep], counts[keep]
        for a, b in zip(self.starts[long], self.ends[long], strict=True) if len(found) else ():
            members = self.members[a:b]
            place = np.minimum(np.searchsorted(members, found), len(members) - 1)
            counts += members[place] == found
        return found[counts * (100 + percent) >= percent * (n + self.sizes[found])]


def _link_within(keys: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a chunk: each part's members with one of them.

    Sets reached are taken out of the search, and the index is built anew once half are gone,
    so a chunk of copies of one text costs little more than one search.
    """
    links, left = [], np.ones(len(keys), bool)
    index, place = Index(sizes, sets), np.arange(len(keys))
    for seed in range(len(keys)):
        if not left[seed]:
            continue
        left[seed] = False
        reached = [seed]
        while reached:
            one = reached.pop()
            found = place[index.search(int(sizes[one]), sets[one], percent)]
            found = found[left[found]]
            left[found] = False
            reached.extend(found.tolist())
            links.extend((int(keys[seed]), int(keys[i])) for i in found)
            if left.sum() * 2 < len(place):
                place = np.flatnonzero(left)
                index = Index(sizes[place], [sets[i] for i in place])
                if not len(place):
                    return links
    return links


def _searched(rows: DataFrame, percent: int) -> DataFrame:
    """Links found in each ``chunk``: among its members, or of its ``asks`` rows with its members."""
    def search(table: pa.Table) -> pa.Table:
        keys, sizes = table["key"].to_numpy(), table["n"].to_numpy().astype(np.int64)
        lists = table["shingles"].combine_chunks()
        sets = [np.asarray(lists[i].values) for i in range(len(lists))]
        asks = table["asks"].to_numpy().astype(bool)
        if not asks.any():
            links = _link_within(keys, sizes, sets, percent)
        else:
            held = np.flatnonzero(~asks)
            index = Index(sizes[held], [sets[i] for i in held])
            links = [(int(keys[i]), int(keys[held[j]])) for i in np.flatnonzero(asks)
                     for j in _one_each(index.search(int(sizes[i]), sets[i], percent), table["part"].to_numpy()[held])]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return rows.select("chunk", "key", "n", "shingles", "asks", "part").groupBy("chunk").applyInArrow(
        search, "a long, b long")


def _one_each(found: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """One of the found members for each part they belong to."""
    return found[np.unique(parts[found], return_index=True)[1]]


def _chunks(classes: DataFrame, chunk: int) -> DataFrame:
    """The classes of large groups with ``nr``, their chunk: classes that can match a set of their own size apart, each by size."""
    order = [F.col("reach") >= F.col("n"), F.col("n")]
    sizes = classes.groupBy("component", order[0].alias("whole"), "n").agg(F.count("*").alias("c"))
    before = F.sum("c").over(Window.partitionBy("component").orderBy("whole", "n")) - F.col("c")
    sizes = sizes.withColumn("before", before)
    placed = classes.withColumn("whole", order[0]).join(sizes, ["component", "whole", "n"])
    return placed.select("key", F.floor((F.col("before") + F.pmod(F.xxhash64("key"), "c")) / chunk).alias("nr"))


def _asked(large: DataFrame, asking: DataFrame, chunk: int) -> DataFrame:
    """Every ``chunk`` of large groups beside each block of ``asking`` classes that may match some of it."""
    homes = asking.groupBy("component", "nr").agg(F.count("*").alias("c"), F.min("n").alias("low"), F.max("reach").alias("far"))
    before = F.sum("c").over(Window.partitionBy("component").orderBy("nr")) - F.col("c")
    homes = materialize(homes.withColumn("block", F.floor(before / chunk)), "blocks")
    blocks = homes.groupBy("component", "block").agg(F.min("low").alias("low"), F.max("far").alias("far"))
    held = large.groupBy("component", "nr").agg(F.min("n").alias("least"), F.max("reach").alias("most"))
    pairs = materialize(blocks.join(held, "component").where("low <= most AND least <= far").select("component", "nr", "block"), "pairs")
    asking = asking.join(homes.select("component", "nr", "block"), ["component", "nr"]).drop("nr").join(pairs, ["component", "block"])
    both = large.join(pairs, ["component", "nr"]).withColumn("asks", F.lit(False)).unionByName(
        asking.withColumn("asks", F.lit(True)))
    return both.withColumn("chunk", F.struct("component", "nr", "block"))


def linked_classes(sets: DataFrame, percent: int = PERCENT, chunk: int = CHUNK) -> DataFrame:
    """``node`` and ``component`` of all classes that link with another."""
    groups = _groups(sets, percent)
    sized = groups.join(groups.groupBy("component").agg(F.count("*").alias("members")), "component")
    rows = materialize(sets.join(sized.withColumnRenamed("node", "key"), "key").select(
        "key", "n", "shingles", _reach(percent).alias("reach"), "component", (F.col("members") > chunk).alias("large")), "sets")
    small = rows.where("NOT large")
    # Small groups share chunks; a large one has chunks of its own.
    bins = max(64, small.count() // chunk)
    small = small.withColumn("chunk", F.struct(F.lit(0).cast("long").alias("component"), F.pmod(F.xxhash64("component"), F.lit(bins)).alias("nr")))
    large = rows.where("large")
    some = not large.isEmpty()
    if some:
        large = materialize(large.join(_chunks(large.select("key", "n", "reach", "component"), chunk), "key"), "sets")
        small = small.unionByName(large.withColumn("chunk", F.struct("component", "nr")).drop("nr"))
    links = materialize(_searched(small.withColumns({"asks": F.lit(False), "part": F.lit(0)}), percent), "links")
    for last in (False, True) if some else ():
        parts = connected_components(links).select(F.col("node").alias("key"), F.col("component").alias("part"))
        held = large.join(parts, "key", "left").withColumn("part", F.coalesce("part", "key"))
        if last:
            counted = held.groupBy("component", "part").agg(F.count("*").alias("c"))
            most = counted.groupBy("component").agg(F.max_by("part", F.struct("c", "part")).alias("most"))
            asking = held.join(most, "component").where("part <> most").drop("most")
        else:
            asking = held.where("key = part")
        links = materialize(links.unionAll(_searched(_asked(held, asking, chunk), percent)), "links")
    return connected_components(links)


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      size: int = SHINGLE_WORDS, percent: int = PERCENT, chunk: int = CHUNK) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` of every row of ``docs``.

    A document's set is its distinct ``size``-word shingles, A-Z read as a-z.  Documents link
    when their sets' intersection is at least ``percent`` % of their union; ``component_id``
    is the smallest id that links reach, ``class_id`` the smallest with the same set.  Texts
    that are null or have no words have an empty set and are on their own.  Rows without an
    id take part, but never name a component; repeated rows are copies of each other.
    """
    classes = materialize(_classes(docs, id_column, text_column, size), "classes")
    n_shingles = classes.agg(F.sum("n_shingles")).first()[0] or 0
    sets = materialize(_shared_sets(docs, text_column, size, percent, block_bits(n_shingles)), "sets")
    linked = linked_classes(sets, percent, chunk)
    least = classes.where("n_shingles > 0").groupBy("key").agg(F.min("id").alias("class_id"))
    least = least.join(linked.withColumnRenamed("node", "key"), "key", "left")
    least = materialize(least.select("key", "class_id", F.coalesce("component", "key").alias("component")), "classes")
    named = least.groupBy("component").agg(F.min("class_id").alias("component_id"))
    named = least.join(named, "component").select("key", "class_id", "component_id")
    return classes.join(named, "key", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("class_id", "id").alias("class_id"))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return similar_documents(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
