"""Periodic runs against a search of every period, over texts made up for these tests."""

import hashlib
import random
import re

import pytest

from msgflow.llm.periodic_runs import collapse_runs, runs_digest

WORD = "[^\x20\x09-\x0D]+"


def runs_by_period(words, min_words):
    """For every period, the stretches whose words equal those one period on."""
    found, n = {}, len(words)
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            # A stretch found before has a smaller period.
            if length >= max(min_words, 3 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", " \n\t", "a", "a " * 23, "a " * 24, "\x0b" + "a b\xa0c\n" * 12, "long " * 5000]
    for i in range(400):
        words = [f"é{rng.randrange(1 + i % 5)}" for _ in range(rng.randrange(120))]
        if words and i % 3:
            start, period = rng.randrange(len(words)), rng.randrange(1, 30)
            for j in range(start + period, min(len(words), start + 90)):
                words[j] = words[j - period]
        texts.append(rng.choice([" ", "\n", "\r \f"]).join(words))
    return texts


@pytest.mark.parametrize("min_words", [6, 24])
def test_runs_equal_a_search_of_every_period(spark, min_words):
    texts = made_up_texts()
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(3, texts[3], "x"), (None, texts[5], None)]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"), min_words=min_words).collect()
    assert len(found) == len(rows)
    for row in found:
        words = re.findall(WORD, row.text or "")
        runs = [(r.start, r.period, r.length) for r in row.runs]
        assert runs == runs_by_period(words, min_words)
        gone = {i for start, period, length in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert sum(len(row.runs) for row in found) > 100


def test_digest(spark):
    twice = "a b c " * 8 + "x " + "d " * 30 + "y " + "e " * 30  # the second run has the most periods, as has the third
    docs = spark.createDataFrame([(1, twice), (2, None)], "doc_id long, text string")
    first, second = sorted(runs_digest(docs).collect())
    digest = [hashlib.sha256(t.encode()).hexdigest() for t in ("0,24,3\n25,30,1\n56,30,1\n", "a b c x d y e", "")]
    assert tuple(first) == (1, 3, 25, 30, 1, 30000, digest[0], digest[1])
    assert tuple(second) == (2, 0, None, None, None, None, digest[2], digest[2])


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
