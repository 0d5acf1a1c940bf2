"""Token ids of text columns, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose ids a Python worker remembers; it starts anew when there are more.
KNOWN_WORDS = 1_000_000
#: Text to encode at once; more of it shares the look-up of known words.
SLICE_BYTES = 1 << 23

_ENCODERS: dict[str, "Encoder"] = {}


def tokenizer_file(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """``path``, or the named file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file; it keeps what it has learnt between tasks."""
    if path not in _ENCODERS:
        # A task has one core; threads of the tokenizer's own would fight over it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


class Encoder:
    """Encodes texts without special tokens.

    Where the tokenizer drops white space, a text's ids are those of its words, so each distinct
    word is encoded once; other tokenizers encode whole texts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = self._same("a b\n c", ["a", "b", "c"])
        self.folds = self._same("THE Ab", ["the ab"])
        self.parts_stops = self._same("the. ab, re.", ["the", ".", "ab", ",", "re", "."])
        vocabulary = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _same(self, text: str, parts: list[str]) -> bool:
        return np.array_equal(self._ids([text])[0], self._ids(parts)[0])

    def _forget(self) -> None:
        """Start with the two stops alone; ``ends[i]:ends[i + 1]`` are the ids of word i in ``table``."""
        self.known = pa.array([".", ","])
        self.table, counts = self._ids(self.known.to_pylist())
        self.ends = np.concatenate([[0], np.cumsum(counts)])

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))

    def _letter_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of letters alone.  Many go in one text, as ids that close a word tell them apart."""
        ids = self._ids([" ".join(words[i:i + 256]) for i in range(0, len(words), 256)])[0]
        ends = np.flatnonzero(self.closing[ids]) + 1
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else self._ids(words)

    def sentence_ends(self) -> np.ndarray:
        """For each id, whether it is punctuation that can end a sentence."""
        ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            core = token.removesuffix("</w>")
            ends[i] = any(c in ".!?" for c in core) and not any(c.isalnum() for c in core)
        return ends

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the non-null texts one after another, and how many each text has."""
        if not self.by_word:
            return self._ids(texts.to_pylist())
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        table, lengths = self._words(words.dictionary)
        index = words.indices.to_numpy()
        flat = _gather(table, (np.cumsum(lengths) - lengths)[index], lengths[index])
        ends = np.concatenate([[0], np.cumsum(lengths[index])])
        offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        return flat, np.diff(ends[offsets])

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words.  Case is folded first, and a full stop or comma after letters encoded
        apart, where that leaves the ids as they are; both make for fewer distinct words."""
        if self.folds:
            words = pc.if_else(pc.match_substring(words, "<|"), words, pc.ascii_lower(words))
        stops = np.zeros(len(words), bool)
        if self.parts_stops:
            core, last = pc.utf8_slice_codeunits(words, 0, -1), pc.utf8_slice_codeunits(words, -1)
            stop = pc.fill_null(pc.index_in(last, value_set=self.known.slice(0, 2)), -1).to_numpy()
            stops = pc.ascii_is_alpha(core).to_numpy(zero_copy_only=False) & (stop >= 0)
            words = pc.if_else(pa.array(stops), core, words)
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        at = pc.index_in(words, value_set=self.known)
        if at.null_count:
            new = words.filter(at.is_null()).unique()
            letters = pc.ascii_is_alpha(new)
            new = [new.filter(letters), new.filter(pc.invert(letters))]
            ids, counts = zip(self._letter_ids(new[0].to_pylist()), self._ids(new[1].to_pylist()), strict=True)
            added = pc.add(pc.index_in(words, value_set=pa.concat_arrays(new)), len(self.known))
            at = pc.coalesce(at, added)
            self.known, self.table = pa.concat_arrays([self.known, *new]), np.concatenate([self.table, *ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(counts))])
        at = at.to_numpy()
        counts = self.ends[at + 1] - self.ends[at]
        ids = _gather(self.table, self.ends[at], counts)
        if stops.any():
            ids = np.insert(ids, np.cumsum(counts)[stops], self.table[self.ends[stop[stops]]])
        return ids, counts + stops


def _gather(table: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs of ``counts`` values from ``starts`` in ``table``, one after another."""
    ends = np.cumsum(counts)
    return table[np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same with ``end_id`` after each text."""
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1
