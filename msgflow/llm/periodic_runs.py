"""Find stretches of a text that repeat with a fixed period, and cut them down to one period.

Every run of words with a period holds a Lyndon word of that length: a word smaller than all its
own endings.  Such words show in the order of the text's suffixes, so each place of the text has
at most two candidates, one for each direction of the alphabet.  Suffix trees of the text and of
its reversal tell in constant time how far a candidate's period goes on to the right and left.

A run of three periods and 24 words repeats each of its nine-word phrases.  Stretches of the text
without repeated phrases therefore enter the trees as a single symbol each, and texts that have
nothing else need no tree at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.llm.suffix_tree import SuffixTree
from msgflow.llm.words import Words, grams, hash_words, mix, split_words, text_slices

#: Words and periods that a run has at least.
MIN_WORDS = 24
MIN_PERIODS = 3

RUN = "struct<start:bigint,length:bigint,period:bigint>"
_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


class Runs(NamedTuple):
    """Runs in the order of their starts and periods; places and lengths count words."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _next_beyond(rank: list[int]) -> tuple[list[int], list[int]]:
    """For each place, the next place of lower rank and the next one of higher rank; the last place if none."""
    n = len(rank)
    lower, higher = [n - 1] * n, [n - 1] * n
    falling, rising = [], []
    for i, r in enumerate(rank):
        while rising and rank[rising[-1]] > r:
            lower[rising.pop()] = i
        while falling and rank[falling[-1]] < r:
            higher[falling.pop()] = i
        rising.append(i)
        falling.append(i)
    return lower, higher


def find_runs(symbols: np.ndarray, min_words: int = MIN_WORDS) -> Runs:
    """The runs of a sequence of whole numbers from 1 up."""
    n = len(symbols)
    ahead, back = SuffixTree(symbols), SuffixTree(symbols[::-1])
    left = np.tile(np.arange(n + 1), 2)
    right = np.concatenate(_next_beyond(ahead.rank.tolist())).astype(np.int64)
    # A run has a Lyndon word that another period follows, so it ends before the text does.
    real = (right < n) & (left < right) & (MIN_PERIODS * (right - left) <= n)
    left, right = left[real], right[real]
    before = back.common(n - left, n - right)
    start, period = left - before, right - left
    length = before + period + ahead.common(left, right)
    long = length >= np.maximum(min_words, MIN_PERIODS * period)
    found = np.unique(np.stack([start[long], period[long], length[long]]), axis=1)
    return Runs(found[0], found[2], found[1])


def repeating_words(hashes: np.ndarray, first: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Which words stand in a phrase that its text has twice; ``first`` says where texts begin.

    Phrases are as long as they can be without missing a word of a run.
    """
    size = (min_words + 5) // 3
    found, at = grams(hashes, first, size)
    text = np.searchsorted(first, at, "right").astype(np.uint64)
    found = mix(found + text * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(found)
    twice = at[np.isin(found, ordered[1:][ordered[1:] == ordered[:-1]])]
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[twice] += 1
    edges[twice + size] -= 1
    return np.cumsum(edges[:-1]) > 0


def runs_of_text(hashes: np.ndarray, repeating: np.ndarray, min_words: int = MIN_WORDS) -> Runs:
    """The runs of one text, from its words' hashes and which of them stand in repeated phrases."""
    at = np.flatnonzero(repeating)
    if len(at) < min_words:
        return Runs(*np.zeros((3, 0), np.int64))
    names = np.unique(hashes[at], return_inverse=True)[1] + 1
    # One new symbol takes the place of the words between two repeating stretches.
    gaps = np.flatnonzero(np.diff(at) > 1) + 1
    symbols = np.insert(names, gaps, names.max() + 1 + np.arange(len(gaps)))
    place = np.insert(at, gaps, -1)
    found = find_runs(symbols, min_words)
    return found._replace(start=place[found.start])


def _collapse(text: bytes, runs: Runs) -> bytes:
    """The words that no run holds behind its first period, joined by single spaces."""
    words = text.split()  # at the same white space that splits words everywhere here
    if len(runs.start):
        gone = np.zeros(len(words) + 1, np.int64)
        np.add.at(gone, runs.start + runs.period, 1)
        np.add.at(gone, runs.start + runs.length, -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
    return b" ".join(words)


def _search(words: Words, min_words: int) -> Iterator[tuple[Runs, bytes]]:
    hashes = hash_words(words)
    repeating = repeating_words(hashes, words.first, min_words)
    for i, (low, high) in enumerate(zip(words.first, words.first[1:], strict=False)):
        runs = runs_of_text(hashes[low:high], repeating[low:high], min_words)
        yield runs, _collapse(words.data[words.offsets[i]:words.offsets[i + 1]].tobytes(), runs)


def collapse_runs(docs: DataFrame, text_column: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the periodic ``runs`` of each text and the text ``collapsed`` to one period of each.

    A run is a stretch of words with a smallest period: words one period apart are the same.  It
    has at least ``min_words`` words and three periods, and reaches as far as the period holds.
    Runs are listed by start and period, in words from 0.  ``collapsed`` has the words that no
    run holds behind its first period, with single spaces between them.

    Each row is judged by itself, so repeated rows get equal results and nothing is shuffled.  A
    null or empty text has no runs and collapses to an empty one.  Input columns named like the
    new ones are replaced.  A task holds one text at a time; its trees take about 1 KB for each
    word of a repeated phrase.
    """
    rows = docs.drop("runs", "collapsed")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch[text_column]):
                runs, collapsed = zip(*_search(split_words(texts), min_words), strict=True)
                sizes = np.cumsum([0, *(len(r.start) for r in runs)])
                flat = pa.StructArray.from_arrays([np.concatenate(c) for c in zip(*runs, strict=True)], fields=list(_RUNS.value_type))
                part = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), flat), pa.array(collapsed).cast(pa.string())],
                    names=[*part.schema.names, "runs", "collapsed"])

    return rows.mapInArrow(search, f"{schema}, runs array<{RUN}>, collapsed string")


def runs_digest(docs: DataFrame) -> DataFrame:
    """Per document: its runs, the one with the most periods, and digests of all runs and the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text"))
    # The first of the runs that hold their period most often; fractions are compared as whole numbers.
    most = F.aggregate("runs", F.col("runs")[0], lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("most", F.when(F.size("runs") > 0, most)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
