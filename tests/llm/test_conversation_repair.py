"""Repairs of conversations against a search of all edits by cost.  All turns are made up for these tests."""

import hashlib
import heapq
import random
import re

from msgflow.llm import conversation_repair
from msgflow.llm.conversation_repair import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def by_cost(roles, faults):
    """The least of all pairs of cost and edits, by expanding them in that order."""
    heap = [(0, "", 0, "")]
    while True:
        cost, edits, at, out = heapq.heappop(heap)
        if at == len(roles) and re.fullmatch("(s?(ua)+)?", out):
            return cost, edits
        steps = [("I", 5, 0, "u"), ("I", 5, 0, "a")]
        if at < len(roles):
            steps.append(("D", 2, 1, ""))
            if faults[at] not in "bd":
                cut = 5 * (faults[at] == "t")
                steps += [("K", cut, 1, roles[at]), ("R", 1 + cut, 1, "u"), ("R", 1 + cut, 1, "a")]
        for letter, extra, taken, role in steps:
            if re.fullmatch("(s?(ua)*u?)?", out + role):
                heapq.heappush(heap, (cost + extra, edits + letter, at + taken, out + role))


def test_edits_are_the_first_of_the_cheapest(monkeypatch):
    rng = random.Random(7)
    for block in (64, 3, 1):
        monkeypatch.setattr(conversation_repair, "BLOCK", block)
        for _ in range(250):
            n = rng.randrange(9)
            roles, faults = ("".join(rng.choices(letters, k=n)) for letters in ("uuaas-", "----tbd"))
            assert cheapest_edits(roles, faults) == by_cost(roles, faults), (roles, faults)


def test_blocks_do_not_change_the_edits_of_a_long_conversation(monkeypatch):
    rng = random.Random(8)
    roles, faults = "".join(rng.choices("ua", k=300)), "".join(rng.choices("-----tbd", k=300))
    found = []
    for block in (64, 50, 7):
        monkeypatch.setattr(conversation_repair, "BLOCK", block)
        found.append(cheapest_edits(roles, faults))
    assert found[0] == found[1] == found[2]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello! \n"),
        # A gap, a repeated turn, an empty one, one that breaks off, and a wrong role.
        (2, 4, "user", "Why?"), (2, 4, "user", "Why?"), (2, 7, "assistant", " \t"), (2, 8, "user", "Since."),
        (3, None, "user", "One."), (3, 5, "assistant", "It is bec"),
        (4, None, None, None), (None, 1, "user", "No id."), (None, 1, "assistant", "None."),
    ]
    turns = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).repartition(4)
    others = spark.createDataFrame([(5,), (5,), (None,), (1,), (2,), (3,), (4,)], "conv_id long")
    found = {row.conv_id: tuple(row)[1:] for row in repair_conversations(turns, others).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hi?\nassistant:Hello! \n")),
        2: (2, 1, 1, 0, 1, 5, "KDDR", sha("user:Why?\nassistant:Since.")),
        3: (0, 0, 0, 1, 0, 4, "DD", sha("")),
        4: (0, 1, 0, 0, 0, 2, "D", sha("")),
        5: (0, 0, 0, 0, 0, 0, "", sha("")),
        None: (0, 0, 0, 0, 0, 2, "RR", sha("user:None.\nassistant:No id.")),
    }


def test_a_conversation_longer_than_a_batch(spark):
    rows = [(1, i, "ua"[i % 2] + "x", f"{i}.") for i in range(30_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = repair_conversations(turns, turns).first()
    assert (found.gaps, found.cost, found.audit) == (0, 0, "K" * 30_000)
    assert found.repaired_sha256 == sha("\n".join(f"{role}:{text}" for _, _, role, text in rows))


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(turns, turns).collect() == []
