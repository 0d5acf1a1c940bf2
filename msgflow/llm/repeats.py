"""Find which word n-grams of a corpus occur more than once, and where.

Every n-gram is hashed and sent to one block of the hash space, so equal n-grams meet
there.  Before they are sent, each slice of documents settles the n-grams that it repeats
itself and sends one occurrence of each, so an n-gram that a third of all documents share
reaches its block once per slice and not once per document.  What a slice has settled of an
owner that other slices have too is dealt out anew, so it comes back once and not per slice.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.llm.words import mix, text_slices

FOUND = "owner long, size int, at array<long>, ref array<long>, shift array<long>"
POSTED = "block int, owners binary, sizes binary, counts binary, grams binary, places binary, known boolean, " + FOUND

#: n-grams per block; a block is held by one task.
BLOCK_GRAMS = 3_000_000


class Occurrences(NamedTuple):
    """n-grams of a slice of texts: owner i has the next ``counts[i]`` of ``grams`` at ``places``."""

    owners: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray
    grams: np.ndarray
    places: np.ndarray


def block_bits(n_grams: int) -> int:
    """The blocks are two to this power: at least 64, more in proportion to the corpus."""
    return max(6, math.ceil(math.log2(max(1, n_grams) / BLOCK_GRAMS)) if n_grams else 6)


def repeated_grams(docs: DataFrame, id_column: str, text_column: str, bits: int,
                   occurrences: Callable[[np.ndarray, pa.Array], Occurrences], by_place: bool,
                   gram_bytes: int) -> DataFrame:
    """One row per block and owner that holds n-grams found more than once.

    With ``by_place``, ``at`` has the places of those n-grams in ascending order, ``ref`` and
    ``shift`` the owner of another occurrence (the first known, or the second for the first
    itself) and how much later it stands there.  Else an n-gram counts once per owner, and
    ``at`` has the n-grams.  n-grams are told apart by ``bits`` and 8 * ``gram_bytes`` bits of
    their hashes.  Rows without an id are left out.
    """
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for at, texts in text_slices(batch.column(1)):
                found = occurrences(ids[at:at + len(texts)], texts)
                if len(found.grams):
                    yield from _post(found, bits, by_place, gram_bytes)

    def settle(table: pa.Table) -> pa.Table:
        own = table.filter(pa.compute.is_valid(table["owner"])).select([f.name for f in FOUND_SCHEMA])
        sent = table.filter(pa.compute.is_null(table["owner"]))
        known, sent = sent.filter(sent["known"]), sent.filter(pa.compute.invert(sent["known"]))
        parts = [own.cast(FOUND_SCHEMA)]
        if len(sent):
            owners, sizes, grams, places = _unpack(sent, gram_bytes)
            member, ref = _repeats(grams, owners, places)
            if not by_place:
                grams = grams | np.uint64(sent["block"][0].as_py() << 8 * gram_bytes)
                member = ref = _once(owners, grams, member)
            parts.append(pa.Table.from_batches([_found(owners, sizes, grams, places, member, ref, by_place)]))
        if len(known):
            owners, sizes, grams, places = _unpack(known, 8)
            member = _once(owners, grams, np.arange(len(grams)))
            parts.append(pa.Table.from_batches([_found(owners, sizes, grams, places, member, member, by_place)]))
        return pa.concat_tables(parts)

    rows = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), text_column)
    return rows.mapInArrow(post, POSTED).groupBy("block").applyInArrow(settle, FOUND)


FOUND_SCHEMA = pa.schema([("owner", pa.int64()), ("size", pa.int32())] + [
    (name, pa.list_(pa.int64())) for name in ("at", "ref", "shift")])
_SENT_SCHEMA = pa.schema([("block", pa.int32())] + [
    (name, pa.binary()) for name in ("owners", "sizes", "counts", "grams", "places")] + [("known", pa.bool_())])


def _repeats(grams: np.ndarray, owners: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all n-grams that occur at two places or more, and of another occurrence of each."""
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    near = np.zeros(len(order), bool)
    near[1:] |= same
    near[:-1] |= same
    order = order[near]
    if not len(order):
        return order, order
    new = np.ones(len(order), bool)
    new[1:] = grams[order[1:]] != grams[order[:-1]]
    heads = np.flatnonzero(new)
    head = np.repeat(heads, np.diff(np.append(heads, len(order))))
    other = (owners[order] != owners[order[head]]) | (places[order] != places[order[head]])
    second = np.minimum.reduceat(np.where(other, np.arange(len(order)), len(order)), heads)
    second = np.repeat(second, np.diff(np.append(heads, len(order))))
    real = second < len(order)
    return order[real], order[np.where(other, head, second)[real]]


def _once(owners: np.ndarray, grams: np.ndarray, member: np.ndarray) -> np.ndarray:
    """Those of the indices ``member`` that are the first of their owner and n-gram."""
    order = member[np.lexsort((grams[member], owners[member]))]
    new = np.ones(len(order), bool)
    new[1:] = (owners[order[1:]] != owners[order[:-1]]) | (grams[order[1:]] != grams[order[:-1]])
    return order[new]


def _post(found: Occurrences, bits: int, by_place: bool, gram_bytes: int) -> Iterator[pa.RecordBatch]:
    """Rows for the blocks, and the n-grams that this slice itself repeats."""
    index = np.repeat(np.arange(len(found.owners)), found.counts)
    owners = found.owners[index]
    block = found.grams >> np.uint64(64 - bits)
    token = found.grams if by_place else (
        block << np.uint64(8 * gram_bytes) | found.grams & np.uint64((1 << 8 * gram_bytes) - 1))
    member, ref = _repeats(token, owners, found.places if by_place else np.zeros(len(index), np.int64))
    once = np.ones(len(index), bool)
    once[member] = False
    if len(member):
        once[member[np.unique(token[member], return_index=True)[1]]] = True
        if by_place:
            own = _found(owners, found.sizes[index], token, found.places, member, ref, by_place)
            spread = (own.column("owner").to_numpy() % (1 << bits)).astype(np.int32)
            empty = pa.nulls(len(own), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(spread), *[empty] * 5, pa.nulls(len(own), pa.bool_()), *own.columns],
                                             names=_SENT_SCHEMA.names + FOUND_SCHEMA.names)
        else:
            # Other slices may repeat the same n-grams of the same owner.  Each such pair has a block of
            # its own choice, so neither a frequent n-gram nor a frequent owner gathers in one.
            member = np.sort(member)
            pair = mix(token[member] ^ mix(owners[member].astype(np.uint64))) >> np.uint64(64 - bits)
            yield _sent(found, index, member, pair.astype(np.int64), token, bits, False, 8, True)
    sent = np.flatnonzero(once)
    yield _sent(found, index, sent, block[sent].astype(np.int64), token, bits, by_place, gram_bytes, False)


def _sent(found: Occurrences, index: np.ndarray, sent: np.ndarray, block: np.ndarray, token: np.ndarray, bits: int,
          by_place: bool, gram_bytes: int, known: bool) -> pa.RecordBatch:
    """A row for each block with the n-grams ``sent`` to it; ``known`` ones have been found repeated."""
    order = np.argsort(block.astype(np.uint16 if bits <= 16 else np.int64), kind="stable")
    sent, block = sent[order], block[order]
    cuts = np.append(np.flatnonzero(np.diff(block, prepend=-1)), len(block))
    rows: dict[str, list] = {name: [] for name in _SENT_SCHEMA.names}
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        at = sent[low:high]
        have, counts = np.unique(index[at], return_counts=True)
        rows["block"].append(int(block[low]))
        rows["owners"].append(_packed(found.owners[have], np.int64))
        rows["sizes"].append(_packed(found.sizes[have]))
        rows["counts"].append(_packed(counts))
        rows["grams"].append(token[at].view(np.uint8).reshape(-1, 8)[:, :gram_bytes].tobytes())
        rows["places"].append(_packed(found.places[at]) if by_place else b"")
        rows["known"].append(known)
    batch = pa.RecordBatch.from_pydict(rows, schema=_SENT_SCHEMA)
    return pa.RecordBatch.from_arrays(
        [*batch.columns, *[pa.nulls(len(batch), f.type) for f in FOUND_SCHEMA]],
        names=_SENT_SCHEMA.names + FOUND_SCHEMA.names)


def _packed(values: np.ndarray, kind: type = np.int32) -> bytes:
    """The steps from value to value, all first bytes before all second ones and so on.

    The high bytes of small steps are zero; side by side they compress away in the shuffle.
    """
    steps = np.diff(values.astype(kind), prepend=kind(0))
    return steps.view(np.uint8).reshape(-1, steps.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type = np.int32) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(kind).ravel(), dtype=np.int64)


def _unpack(sent: pa.Table, gram_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Owner, size, n-gram and place of everything sent to a block."""
    parts = []
    for row in sent.select(["owners", "sizes", "counts", "grams", "places"]).to_pylist():
        counts = _unpacked(row["counts"])
        grams = np.zeros((len(row["grams"]) // gram_bytes, 8), np.uint8)
        grams[:, :gram_bytes] = np.frombuffer(row["grams"], np.uint8).reshape(-1, gram_bytes)
        grams = grams.view(np.uint64).ravel()
        places = _unpacked(row["places"]) if row["places"] else np.zeros(len(grams), np.int64)
        parts.append((np.repeat(_unpacked(row["owners"], np.int64), counts), np.repeat(_unpacked(row["sizes"]), counts),
                      grams, places))
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def _found(owners: np.ndarray, sizes: np.ndarray, grams: np.ndarray, places: np.ndarray, member: np.ndarray,
           ref: np.ndarray, by_place: bool) -> pa.RecordBatch:
    """A row for each owner of the n-grams ``member``."""
    values = places if by_place else grams
    order = np.lexsort((values[member], owners[member]))
    member, ref = member[order], ref[order]
    cuts = np.flatnonzero(np.diff(owners[member], prepend=owners[member[0]] - 1)) if len(member) else np.zeros(0, int)
    offsets = pa.array(np.append(cuts, len(member)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(values[member].astype(np.int64)))]
    if by_place:
        lists += [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int64)))
                  for x in (owners[ref], places[ref] - places[member])]
    else:
        lists += [pa.nulls(len(cuts), pa.list_(pa.int64()))] * 2
    return pa.RecordBatch.from_arrays([pa.array(owners[member[cuts]].astype(np.int64)),
                                       pa.array(sizes[member[cuts]].astype(np.int32)), *lists], schema=FOUND_SCHEMA)
