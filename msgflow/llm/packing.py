"""Pack documents into training sequences in their order, by dynamic programming.

The documents' ids form one stream.  It may be cut at the end of a document, at the end of a
sentence, or, in a sentence too long to move as a whole, at regular places inside.  Among all
ways to cut it into sequences of at most ``length`` ids, the one with the least padding plus
penalties for cut documents is chosen.  The best way to reach a cut needs the least value
among the cuts up to ``length`` ids before it, which a monotone queue keeps at hand.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.llm.tokens import SLICE_BYTES, encoder, tokenizer_file, with_end
from msgflow.llm.words import text_slices

LENGTH = 2048
#: Penalties, in ids of padding that are as bad.
SENTENCE_CUT, WORD_CUT, SEQUENCE = 2, 32, 8
#: A sentence of more ids than this may be cut inside, at every so many ids.
LONG_SENTENCE, STEP = 256, 64
#: Ids that are packed together; each such block ends a sequence.
BLOCK = 1 << 20

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "sequence_length long, ids binary")


def cut_places(document_ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, 0 first, and the penalty of each place."""
    places = np.union1d(sentence_ends, document_ends)
    places = np.concatenate([[0], places])
    gaps = np.diff(places)
    long = np.flatnonzero(gaps > LONG_SENTENCE)
    inside = [np.arange(places[i] + STEP, places[i + 1], STEP) for i in long]
    inside = np.concatenate(inside) if inside else np.zeros(0, np.int64)
    penalty = np.where(np.isin(places, document_ends), 0, SENTENCE_CUT)
    order = np.argsort(np.concatenate([places, inside]), kind="stable")
    return (np.concatenate([places, inside])[order].astype(np.int64),
            np.concatenate([penalty, np.full(len(inside), WORD_CUT)])[order])


def best_cuts(places: np.ndarray, penalty: np.ndarray, length: int = LENGTH) -> list[int]:
    """The cuts of least cost, first and last place included.

    A sequence of n ids costs ``length - n``, or nothing beyond ``SEQUENCE`` when n is a power
    of two, for such sequences are not padded.
    """
    n = len(places)
    exact: list[list[int]] = [[] for _ in range(n)]
    size = 64
    while size < length:
        at = np.searchsorted(places, places - size)
        for j in np.flatnonzero(places[at] == places - size).tolist():
            exact[j].append(int(at[j]))
        size *= 2
    place, extra = places.tolist(), penalty.tolist()
    cost, back = [0] * n, [0] * n
    queue: deque[tuple[int, int]] = deque([(0, 0)])
    for j in range(1, n):
        here = place[j]
        while place[queue[0][1]] < here - length:
            queue.popleft()
        value, best = queue[0]
        value += length - here
        for i in exact[j]:
            if cost[i] < value:
                value, best = cost[i], i
        cost[j], back[j] = value + extra[j] + SEQUENCE, best
        key = cost[j] + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts = [n - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return [place[i] for i in reversed(cuts)]


def _pack(ids: np.ndarray, counts: np.ndarray, doc_ids: list, ends: np.ndarray, length: int, first: int) -> pa.RecordBatch:
    """The pieces of a block of whole documents; sequences are numbered from ``first``."""
    doc_ends = np.cumsum(counts)
    cuts = np.array(best_cuts(*cut_places(doc_ends, np.flatnonzero(ends[ids]) + 1), length))
    edges = np.union1d(cuts, doc_ends)
    start = edges[:-1] if edges[0] == 0 else np.concatenate([[0], edges[:-1]])
    end = edges[-len(start):]
    doc = np.searchsorted(doc_ends, start, "right")
    sequence = np.searchsorted(cuts, start, "right") - 1
    data = pa.py_buffer(ids.astype("<u4").tobytes())
    offsets = pa.py_buffer((np.append(start, end[-1]) * 4).astype(np.int32).tobytes())
    columns = [start - (doc_ends - counts)[doc], end - start, counts[doc], sequence + first, start - cuts[sequence],
               np.diff(cuts)[sequence]]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()).take(pa.array(doc)), *[pa.array(c.astype(np.int64)) for c in columns],
         pa.Array.from_buffers(pa.binary(), len(start), [None, offsets, data])],
        names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "sequence_length", "ids"])


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text",
                   length: int = LENGTH) -> DataFrame:
    """The documents' pieces in sequences of at most ``length`` ids, in ascending order of their ids.

    A row is a piece: ``start`` counts the document's ids before it, ``offset`` the sequence's;
    ``ids`` are little-endian unsigned 32-bit integers.  ``end_id`` follows each document.  A null
    text is empty and leaves the end id alone; documents without an id come first; repeated rows
    are packed as often as they come.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        ends = np.append(encode.sentence_ends(), np.zeros(max(0, end_id + 1), bool))
        sequence = TaskContext.get().partitionId() << 40
        held: list[tuple[np.ndarray, np.ndarray]] = []
        names: list = []
        n = 0
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for at, texts in text_slices(batch.column(1), SLICE_BYTES):
                held.append(with_end(*encode.encode(texts), end_id))
                names += ids[at:at + len(texts)]
                n += len(held[-1][0])
                if n >= BLOCK:
                    out = _pack(*map(np.concatenate, zip(*held, strict=True)), names, ends, length, sequence)
                    sequence = out.column(4)[-1].as_py() + 1
                    held, names, n = [], [], 0
                    yield out
        if held:
            yield _pack(*map(np.concatenate, zip(*held, strict=True)), names, ends, length, sequence)

    rows = docs.select(F.col(id_column).cast("long").alias("id"), text_column)
    return rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(pack, PIECES)


def packed_digest(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document in training sequences of 2,048 ids, with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file(tokenizer), 1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "sequence_length")
