"""Quality rules for documents: word and line counts, and content lines marked by a linear-chain CRF.

Every line gets a few measures (words, their length, capitals, digits, symbols, punctuation,
repetition).  A conditional random field over a document's lines, with the two states content
and boilerplate, is decoded by the Viterbi algorithm; a document stays when content lines hold
at least half of its words.  The field is fitted on labelled documents, whose lines all take
the document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.llm.words import Words, grams, hash_words, mix, split_words, text_slices

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT = 0.5
#: At most so many labelled documents are used for fitting, those with the lowest hashes of their ids.
TRAINING_DOCUMENTS = 3000
#: For fitting, a document's lines are cut into chains of so many.
CHAIN = 16
#: What two neighbouring lines of the same state add to the score.
STAY = 1.0

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER, _DIGIT = np.zeros(256, bool), np.zeros(256, bool)
_UPPER[65:91] = _DIGIT[48:58] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".,;:?")] = True
N_MEASURES = 9


class Field(NamedTuple):
    """Weights of the measures for content over boilerplate, and of each pair of neighbouring states."""

    weights: np.ndarray
    steps: np.ndarray


class Lines(NamedTuple):
    """Lines that hold a word: ``first[i]:first[i + 1]`` are those of text i."""

    first: np.ndarray
    n_words: np.ndarray
    measures: np.ndarray


def _repeated_words(words: Words) -> np.ndarray:
    """Whether each word stands in a run of three words that its text has twice or more."""
    found, at = grams(hash_words(words), words.first, 3)
    owner = np.searchsorted(words.first, at, "right")
    key = mix(found + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    again = np.zeros(len(key), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(words.start), bool)
    for i in range(3):
        covered[at[again] + i] = True
    return covered


def measure(texts: pa.Array) -> tuple[np.ndarray, Lines]:
    """The counts of each non-null text, by COUNTS, and its lines."""
    words = split_words(texts)
    n, data = len(texts), words.data
    repeated = _repeated_words(words)

    def total(marks: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(marks)])

    newline = total(data == 10)
    line = newline[words.start] + np.repeat(np.arange(n), np.diff(words.first))
    heads = np.flatnonzero(np.diff(line, prepend=-1))
    size = np.diff(np.append(heads, len(line)))
    text_of = np.searchsorted(words.first, heads, "right") - 1

    # A line runs from the newline before its first word, or the text's start, to the next.
    breaks = np.flatnonzero(data == 10)
    nr = newline[words.start[heads]] if len(heads) else np.zeros(0, int)
    begin = np.maximum(np.concatenate([[-1], breaks])[nr] + 1, words.offsets[text_of])
    end = np.minimum(np.append(breaks, len(data))[nr], words.offsets[text_of + 1])
    raw, seen, again = data.tobytes(), set(), np.zeros(len(heads), bool)
    before = -1
    for i, (a, b, t) in enumerate(zip(begin.tolist(), end.tolist(), text_of.tolist(), strict=True)):
        if t != before:
            seen, before = set(), t
        again[i] = raw[a:b] in seen
        seen.add(raw[a:b])

    letters = total((data & 0xC0) != 0x80)
    word_chars = letters[words.end] - letters[words.start]
    symbols = total(_SYMBOL[data])
    each = lambda x: np.add.reduceat(x.astype(np.int64), heads) if len(heads) else np.zeros(0)
    share = lambda marks: total(marks)[end] - total(marks)[begin]
    chars = np.maximum(each(word_chars), 1)
    measures = np.column_stack([
        np.ones(len(heads)), np.log1p(size), chars / size / 10, share(_UPPER[data]) / chars, share(_DIGIT[data]) / chars,
        np.minimum((symbols[end] - symbols[begin]) / size, 3), each(_STOP[data[words.end - 1]]) / size,
        each(repeated) / size, again]) if len(heads) else np.zeros((0, N_MEASURES))
    by_text = lambda x: np.concatenate([[0], np.cumsum(x)])[words.first[1:]] - np.concatenate([[0], np.cumsum(x)])[words.first[:-1]]
    counts = np.column_stack([
        np.diff(words.first), by_text(word_chars), symbols[words.offsets[1:]] - symbols[words.offsets[:-1]],
        np.bincount(text_of[again], minlength=n), by_text(repeated)]).astype(np.int64)
    return counts, Lines(np.searchsorted(text_of, np.arange(n + 1)), size, measures)


def content_lines(lines: Lines, field: Field) -> np.ndarray:
    """The likeliest state of every line, by the Viterbi algorithm; all texts advance together."""
    score = lines.measures @ field.weights
    sizes = np.diff(lines.first)
    order = np.argsort(-sizes, kind="stable")
    best = np.zeros((len(sizes), 2))
    back = np.zeros((len(score), 2), np.int8)
    longest = int(sizes.max(initial=0))
    active = [int(np.searchsorted(-sizes[order], -i, "left")) for i in range(longest)]
    for i in range(longest):
        texts = order[:active[i]]
        at = lines.first[texts] + i
        if i:
            ways = best[texts][:, :, None] + field.steps[None]
            back[at] = ways.argmax(1)
            best[texts] = ways.max(1)
        best[texts, 1] += score[at]
    states = np.zeros(len(score), bool)
    last = (best[:, 1] >= best[:, 0]).astype(np.int8)
    for i in range(longest - 1, -1, -1):
        texts = order[:active[i]]
        at = lines.first[texts] + i
        now = last[texts]
        states[at] = now == 1
        last[texts] = back[at, now]
    return states


def fit_field(lines: Lines, good: np.ndarray, rounds: int = 120, rate: float = 0.2, decay: float = 1e-4) -> Field:
    """Fit by gradient ascent on the likelihood of the labels, with expectations from forward and backward sums.

    Labels speak for whole documents and cannot teach where content turns into boilerplate, so
    the weights of neighbouring states are given (STAY) and those of the measures are learnt.
    Without documents of both kinds, every line counts as content.
    """
    if len(good) == 0 or good.all() or not good.any():
        return Field(np.eye(N_MEASURES)[0], np.zeros((2, 2)))
    text = np.repeat(np.arange(len(good)), np.diff(lines.first))
    place = np.arange(len(text)) - lines.first[text]
    chain = np.cumsum((place % CHAIN == 0)) - 1
    n = chain[-1] + 1
    mean, spread = lines.measures.mean(0), lines.measures.std(0) + 1e-6
    mean[0], spread[0] = 0, 1
    x, held = np.zeros((n, CHAIN, N_MEASURES)), np.zeros((n, CHAIN), bool)
    x[chain, place % CHAIN] = (lines.measures - mean) / spread
    held[chain, place % CHAIN] = True
    label = np.zeros(n, int)
    label[chain] = good[text]
    weight = np.full(n, 1 / n)
    theta, steps = np.zeros(N_MEASURES), np.eye(2) * STAY
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, rounds + 1):
        emit = np.zeros((n, CHAIN, 2))
        emit[:, :, 1] = x @ theta
        ahead, behind = np.zeros((n, CHAIN, 2)), np.zeros((n, CHAIN, 2))
        ahead[:, 0] = emit[:, 0]
        for i in range(1, CHAIN):
            moved = np.logaddexp(ahead[:, i - 1, :1] + steps[0], ahead[:, i - 1, 1:] + steps[1]) + emit[:, i]
            ahead[:, i] = np.where(held[:, i, None], moved, ahead[:, i - 1])
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        for i in range(CHAIN - 2, -1, -1):
            onward = emit[:, i + 1] + behind[:, i + 1]
            moved = np.logaddexp(steps[:, 0] + onward[:, :1], steps[:, 1] + onward[:, 1:])
            behind[:, i] = np.where(held[:, i + 1, None], moved, 0)
        chance = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None])
        slope = np.einsum("nc,ncf->f", (label[:, None] - chance) * held * weight[:, None], x)
        slope -= decay * theta
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        theta += rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-9)
    weights = theta / spread
    weights[0] -= (weights[1:] * mean[1:]).sum()
    return Field(weights, steps)


def train_field(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, id_column: str = "doc_id",
                text_column: str = "text", label_column: str = "quality") -> Field:
    """Fit on at most ``most`` labelled documents; their line measures alone come to the driver."""
    marked = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
    marked = marked.select(F.col(id_column).alias("_id"), F.col(label_column).alias("_good"))
    marked = marked.orderBy(F.xxhash64("_id"), "_id").limit(most)
    rows = docs.join(F.broadcast(marked), F.col(id_column) == F.col("_id")).select(text_column, "_good")

    def measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(0)):
                lines = measure(texts)[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(at, len(texts)).cast(pa.int32()),
                     pa.array([lines.measures[a:b].astype(np.float32).tobytes()
                               for a, b in zip(lines.first[:-1], lines.first[1:], strict=True)], pa.binary())],
                    names=["good", "lines"])

    found = sorted((r.good, bytes(r.lines)) for r in rows.mapInArrow(measures, "good int, lines binary").collect())
    each = [np.frombuffer(lines, np.float32).reshape(-1, N_MEASURES) for _, lines in found]
    good = np.array([g == 1 for g, _ in found], bool)
    full = np.array([len(x) > 0 for x in each], bool)
    each = [x for x in each if len(x)]
    first = np.concatenate([[0], np.cumsum([len(x) for x in each])]).astype(int)
    stacked = np.concatenate(each).astype(float) if each else np.zeros((0, N_MEASURES))
    return fit_field(Lines(first, np.zeros(0), stacked), good[full] if len(found) else good)


def judge(docs: DataFrame, field: Field, text_column: str = "text") -> DataFrame:
    """``docs`` with COUNTS, ``base_failed``, ``content_share`` and ``kept``; columns of these names are replaced.

    A null text counts as empty.  ``base_failed`` says that a text has too few words or that
    too many stand in repeated runs; such a document is not kept.
    """
    added = [*COUNTS, "base_failed", "content_share", "kept"]
    rows = docs.drop(*added)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(batch.schema.get_field_index(text_column))):
                counts, lines = measure(texts)
                content = np.concatenate([[0], np.cumsum(lines.n_words * content_lines(lines, field))])
                share = (content[lines.first[1:]] - content[lines.first[:-1]]) / np.maximum(counts[:, 0], 1)
                failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(at, len(texts)).columns, *[pa.array(c) for c in counts.T], pa.array(failed), pa.array(share),
                     pa.array(~failed & (share >= MIN_CONTENT))], names=[*batch.schema.names, *added])

    return rows.mapInArrow(decide, f"{schema}, " + ", ".join(f"{c} long" for c in COUNTS)
                           + ", base_failed boolean, content_share double, kept boolean")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict for every document, by a field fitted on the labelled ones."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    field = train_field(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return judge(docs, field).drop("text")
