"""Find the faults of conversations, and the cheapest edits that give them a sound structure.

A sound conversation is empty, or has an optional system turn and then user and assistant turns
in alternation, the assistant's last.  The edits come from iterative-deepening A*: a depth-first
search tries them in the order of their letters within a bound on the cost, and starts again
with the next higher bound until a path fits.  What it learns about a place that failed, the least
cost from there, is kept in a table and cuts off later visits.  The first path that fits is
the cheapest one and, among these, the first in the alphabet.

Long conversations are searched in blocks, from the last to the first, so the work grows with
the number of turns.  Texts take no part in the search: it reads one letter for each
turn's role and fault.  A second pass streams the texts through the edits and digests them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of the edits: delete a turn, insert an empty one, keep it, or give it another role.
DELETE, INSERT, KEEP, REROLE = 2, 5, 0, 1
#: What it costs to leave a truncated turn in place.
TRUNCATED = 5
#: Turns that are searched at once.
BLOCK = 64

#: Letters of a turn's fault; a turn without one has "-".
BLANK, DUPLICATE, CUT = "bdt"

# What came last: nothing yet, a system turn, a user's or an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Pairs of neighbouring roles that a sound conversation can have.
SOUND = ("su", "ua", "au")

FOUND = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _steps(role: str, fault: str, last: int) -> Iterator[tuple[str, int, int, int]]:
    """The edits at a turn, in the order of their letters: letter, cost, turns taken, and what is last then."""
    wanted = ASSISTANT if last == USER else USER
    yield "D", DELETE, 1, last
    yield "I", INSERT, 0, wanted
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED if fault == CUT else 0
        if role == "ua"[wanted - USER]:
            yield "K", KEEP + extra, 1, wanted
        elif role == "s" and last == START:
            yield "K", KEEP + extra, 1, SYSTEM
        yield "R", REROLE + extra, 1, wanted


def _search(roles: str, faults: str, first: int, after: list[int]) -> tuple[int, str, int]:
    """Cost, edits and last role for a block that begins after ``first``; ``after`` has the cost that follows each last role."""
    n = len(roles)
    # The least cost from each place on: at first, what the faults cost at least.
    rest = [min(after)] * (n + 1)
    for i in reversed(range(n)):
        rest[i] = rest[i + 1] + (min(DELETE, TRUNCATED) if faults[i] != "-" else 0)
    least = [[cost] * 4 for cost in rest[:n]] + [after]
    path: list[str] = []

    def fits(at: int, last: int, budget: int) -> int | None:
        """The last role of the first path within the budget; without one, raises the place's least cost."""
        if least[at][last] > budget:
            return None
        if at == n:
            return last
        bound = None
        for letter, cost, taken, then in _steps(roles[at], faults[at], last):
            path.append(letter)
            end = fits(at + taken, then, budget - cost)
            if end is not None:
                return end
            path.pop()
            over = cost + least[at + taken][then]
            bound = over if bound is None else min(bound, over)
        least[at][last] = bound
        return None

    while True:
        cost = least[0][first]
        end = fits(0, first, cost)
        if end is not None:
            return cost, "".join(path), end


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the edits that make a conversation sound, given each turn's role and fault as a letter."""
    # Behind the last turn, an assistant's or both turns of a pair may have to be inserted.
    after, closing = [0, 2 * INSERT, INSERT, 0], ["", "II", "I", ""]
    blocks = []
    for at in reversed(range(0, len(roles), BLOCK)):
        firsts = range(4) if at else [START]
        found = [_search(roles[at:at + BLOCK], faults[at:at + BLOCK], first, after) for first in firsts]
        after = [cost for cost, _, _ in found]
        blocks.append(found)
    last, edits = START, []
    for found in reversed(blocks):
        _, path, last = found[last]
        edits.append(path)
    return after[START], "".join(edits) + closing[last]


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[pa.RecordBatch]]]:
    """Each conversation's id and slices, from rows in the order of ``conv_id``."""
    def slices() -> Iterator[tuple[int, int | None, pa.RecordBatch]]:
        number, last = 0, object()
        for batch in batches:
            ids = batch["conv_id"].to_pylist()
            for low, high in pairwise([0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]):
                if high > low:
                    number += ids[low] != last
                    last = ids[low]
                    yield number, last, batch.slice(low, high - low)

    for (_, conv_id), parts in groupby(slices(), itemgetter(0, 1)):
        yield conv_id, (part for _, _, part in parts)


def _as_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, 1024):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), schema, strict=True)], schema=schema)


_LONGS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_FOUND = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in _LONGS), ("audit", pa.string())])
_REPAIRED = _FOUND.append(pa.field("repaired_sha256", pa.string()))


def _judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and edits of each conversation, from ``turn``, ``initial`` and ``fault`` in order."""
    def judged() -> Iterator[tuple]:
        for conv_id, parts in _conversations(batches):
            roles, faults, lowest, highest, distinct = [], [], None, None, 0
            for part in parts:
                roles.append("".join(part["initial"].to_pylist()))
                faults.append("".join(part["fault"].to_pylist()))
                turns = part["turn"].drop_null().to_numpy()
                if len(turns):
                    distinct += int(turns[0] != highest) + int((np.diff(turns) != 0).sum())
                    lowest, highest = int(turns[0]) if lowest is None else lowest, int(turns[-1])
            role, fault = "".join(roles), "".join(faults)
            gaps = highest - lowest + 1 - distinct if distinct else 0
            illegal = len(role) - 1 - sum(a + b in SOUND for a, b in pairwise(role))
            yield conv_id, gaps, *map(fault.count, (BLANK, DUPLICATE, CUT)), illegal, *cheapest_edits(role, fault)

    return _as_batches(judged(), _FOUND)


def _repaired(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[str]:
    """The lines of a repaired conversation."""
    last = ASSISTANT
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if last == USER else "user"
        last = USER if role.startswith("u") else ASSISTANT
        yield f"{role}:{text}"


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What was found for each conversation, its first row, with a digest of its repaired turns, the rows behind it."""
    def digested() -> Iterator[tuple]:
        for conv_id, parts in _conversations(batches):
            rows = (row for part in parts for row in zip(*(part[c].to_pylist() for c in part.schema.names[1:]), strict=True))
            *found, audit, _, _ = next(rows)
            digest = hashlib.sha256()
            for i, line in enumerate(_repaired(audit, (row[-2:] for row in rows))):
                digest.update(b"\n" * (i > 0) + line.encode())
            yield conv_id, *found, audit, digest.hexdigest()

    return _as_batches(digested(), _REPAIRED)


def repair_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every ``conv_id`` in ``conversations``, from ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  A
    conversation's turns are ordered by ``turn``, null first; turns of one number go by role,
    then by the first 64 characters of the text, then by its digest.  Roles count by their first
    letter.  A turn has one fault at most: ``blank`` (no text), ``duplicate`` (an earlier turn has
    its role and text) or ``truncated`` (the text does not end in ``.``, ``!`` or ``?``).  ``gaps``
    counts missing turn numbers, ``illegal`` neighbours that a sound conversation can't have.

    ``audit`` has a letter per edit: D deletes a turn, I inserts an empty one, K keeps it and R
    gives it the role that is wanted there.  ``repaired_sha256`` digests the lines ``role:text``
    of the result.  Null roles and texts count as empty; conversations without turns get zeros and
    empty texts; rows without a ``conv_id`` are one conversation.  Repeated rows are duplicates.

    A task keeps two letters per turn and reads texts as a stream, however long a conversation is.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("head", F.substring("text", 1, 64)).withColumn("digest", F.unhex(F.sha2("text", 256)))
    order = ["turn", "role", "head", "digest"]
    first = F.expr("row_number() OVER (PARTITION BY conv_id, role, digest ORDER BY turn) = 1")
    fault = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
    end = F.when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), CUT).otherwise("-")
    initial = F.when(F.col("role").rlike("^[sua]"), F.substring("role", 1, 1)).otherwise("-")
    slim = rows.select("conv_id", *order, initial.alias("initial"), fault.alias("blank"), end.alias("end"))
    slim = slim.withColumn("fault", F.coalesce("blank", F.when(~first, DUPLICATE), "end"))
    slim = slim.repartition("conv_id").sortWithinPartitions("conv_id", *order).select("conv_id", "turn", "initial", "fault")
    found = slim.mapInArrow(_judge, f"conv_id long, {FOUND}")

    texts = found.withColumn("follows", F.lit(False)).unionByName(rows.withColumn("follows", F.lit(True)), allowMissingColumns=True)
    texts = texts.repartition("conv_id").sortWithinPartitions("conv_id", "follows", *order)
    repaired = texts.select(*_FOUND.names, "role", "text").mapInArrow(_digest, f"conv_id long, {FOUND}, repaired_sha256 string")

    every = conversations.select(F.col("conv_id").cast("long").alias("of")).distinct()
    return every.join(repaired, F.col("of").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("of").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in _LONGS], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
