"""Remove passages that stand more than once in a corpus, by relative Lempel-Ziv parsing.

The corpus is its own reference.  Its phrases of ``min_words`` words are indexed in blocks,
each phrase with the place of another occurrence.  A document is then factored greedily
against all blocks: from the current word, the factor is the longest stretch that continues
at one place of the reference.  Stretches that reach ``min_words`` words are duplicate spans.
Where a factor ends, the phrases that lie across the boundary are looked up on their own, so
a passage that continues in another reference document is covered to its last word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.llm.repeats import Occurrences, block_bits, repeated_grams
from msgflow.llm.words import grams, hash_words, split_words, text_slices

MIN_WORDS = 35
FACTORS = "array<struct<start: long, length: long, ref_id: long, ref_start: long>>"


def duplicate_phrases(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      min_words: int = MIN_WORDS) -> DataFrame:
    """``owner`` (the document) with ``at``, ``ref`` and ``shift``: lists of lists, one per reference block."""
    def phrases(ids: np.ndarray, texts: pa.Array) -> Occurrences:
        words = split_words(texts)
        found, at = grams(hash_words(words), words.first, min_words)
        owner = np.searchsorted(words.first, at, "right") - 1
        counts = np.bincount(owner, minlength=len(ids))
        return Occurrences(ids, np.zeros(len(ids), np.int32), counts, found, at - words.first[owner])

    n_bytes = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    found = repeated_grams(docs, id_column, text_column, block_bits(n_bytes // 6), phrases, by_place=True, gram_bytes=7)
    return found.groupBy("owner").agg(*[F.collect_list(c).alias(c) for c in ("at", "ref", "shift")])


def factor(at: np.ndarray, ref: np.ndarray, shift: np.ndarray, min_words: int) -> list[dict]:
    """Greedy factors of one document, from its repeated phrases and where else each stands.

    From the first phrase not yet covered, the factor is the stretch that continues furthest
    at one place of the reference.  The phrases that start in it and end behind it are then
    checked in the same way, so factors may overlap by up to ``min_words - 1`` words.
    """
    order = np.lexsort((at, shift, ref))
    at, ref, shift = at[order], ref[order], shift[order]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (np.diff(ref) != 0) | (np.diff(shift) != 0)
    heads = np.flatnonzero(new)
    lasts = at[np.append(heads[1:], len(at)) - 1]
    order = np.argsort(at[heads], kind="stable")
    stretches = list(zip(at[heads][order].tolist(), lasts[order].tolist(), heads[order].tolist(), strict=True))
    factors, start, furthest, i = [], 0, (-1, 0), 0
    while True:
        while i < len(stretches) and stretches[i][0] <= start:
            furthest = max(furthest, stretches[i][1:])
            i += 1
        last, head = furthest
        if last >= start:
            factors.append({"start": start, "length": last + min_words - start,
                            "ref_id": int(ref[head]), "ref_start": int(start + shift[head])})
            start = last + 1
        elif i < len(stretches):
            start = stretches[i][0]
        else:
            return factors


def remove_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with every repeated passage cut out of the text, and what was cut.

    A word goes when a run of ``min_words`` words that covers it starts anywhere else too, in
    the same document or another; all occurrences go, and runs are judged on the input.  Adds
    ``n_words``, ``n_removed`` and ``factors`` (the duplicate spans, in words, with the place
    of another occurrence); input columns of these names are replaced.  White space before
    a removed word stays.  A null text counts as empty and stays null.  Rows that repeat an id
    and its text are one document; rows without an id are kept whole and not compared.
    """
    added = ("n_words", "n_removed", "factors")
    found = duplicate_phrases(docs, id_column, text_column, min_words)
    # A beginning that no input column has.
    own = "_"
    while any(c.startswith(own) for c in docs.columns):
        own += "_"
    rows = docs.drop(*added).withColumn(f"{own}owner", F.col(id_column).cast("long"))
    joined = rows.join(found.select(*[F.col(c).alias(f"{own}{c}") for c in found.columns]), f"{own}owner", "left")
    joined = joined.select(*docs.drop(*added).columns, *[f"{own}{c}" for c in ("at", "ref", "shift")])
    schema = docs.drop(*added).schema
    out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index(text_column)
            for at, texts in text_slices(batch.column(place)):
                part = batch.slice(at, len(texts))
                kept, n_words, n_removed, factors = _cut(texts, part, min_words)
                kept = pa.array(kept, batch.schema.field(place).type, mask=~part.column(place).is_valid().to_numpy(False))
                columns = [kept if i == place else c for i, c in enumerate(part.columns[:-3])]
                columns += [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(factors, _FACTORS)]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names[:-3], *added])

    return joined.mapInArrow(cut, f"{out}, n_words long, n_removed long, factors {FACTORS}")


_FACTORS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "ref_id", "ref_start")]))


def _cut(texts: pa.Array, part: pa.RecordBatch, min_words: int) -> tuple[list, np.ndarray, np.ndarray, list]:
    words = split_words(texts)
    n_words = np.diff(words.first)
    n_removed = np.zeros(len(texts), np.int64)
    kept, factors = texts.to_pylist(), [[] for _ in range(len(texts))]
    at, ref, shift = (part.column(i) for i in range(part.num_columns - 3, part.num_columns))
    for i in np.flatnonzero(at.is_valid().to_numpy(False)):
        lists = [np.concatenate([np.asarray(x.values) for x in column[int(i)]]) for column in (at, ref, shift)]
        factors[i] = factor(*lists, min_words)
        first, n = words.first[i], n_words[i]
        gone = np.zeros(n + 1, np.int64)
        for f in factors[i]:
            gone[f["start"]] += 1
            gone[min(f["start"] + f["length"], n)] -= 1
        gone = np.cumsum(gone[:-1]) > 0
        n_removed[i] = gone.sum()
        # Bytes from a removed word's start to its end go; the white space around it stays.
        edges = np.zeros(words.offsets[i + 1] - words.offsets[i] + 1, np.int8)
        edges[words.start[first:first + n][gone] - words.offsets[i]] += 1
        edges[words.end[first:first + n][gone] - words.offsets[i]] -= 1
        data = words.data[words.offsets[i]:words.offsets[i + 1]]
        kept[i] = data[np.cumsum(edges[:-1]) == 0].tobytes().decode()
    return kept, n_words, n_removed, factors


def deduplicated_digest(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its words, how many stand in repeated passages, and a digest of the words kept."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_duplicates(docs).select("doc_id", "n_words", "n_removed",
                                          F.sha2(kept.cast("binary"), 256).alias("kept_sha256"), "factors")
