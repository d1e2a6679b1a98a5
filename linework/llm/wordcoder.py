"""Encode whole texts with a public tokenizer, one distinct word at a time."""

from __future__ import annotations

import os

import numpy as np

from linework.llm.bytetext import Texts, span_hashes

KNOWN_WORDS = 1_000_000
_coders: dict[int, WordCoder] = {}


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_tokenizer(path: str | None) -> str:
    """A tokenizer's JSON, read once by the caller and sent to the tasks."""
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return file.read()


def word_coder(tokenizer_json: str) -> WordCoder:
    """This process's coder, so that tasks run one after another share its words."""
    key = hash(tokenizer_json)
    if key not in _coders:
        _coders.clear()
        _coders[key] = WordCoder(tokenizer_json)
    return _coders[key]


class WordCoder:
    """Token ids of texts for tokenizers that never join text across white space.

    Each distinct word is encoded once and remembered, up to ``KNOWN_WORDS``
    words; then the memory starts afresh.  The ids equal those of the whole text.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        if len(self.hashes) > KNOWN_WORDS:
            self._forget()
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        size = np.fromiter(map(len, coded), np.int64, len(coded))
        first = len(self.flat) + np.cumsum(size) - size
        flat = np.fromiter((i for ids in coded for i in ids), np.uint32, int(size.sum()))
        self.flat = np.concatenate([self.flat, flat])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.first = np.insert(self.first, at, first)
        self.size = np.insert(self.size, at, size)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the number of ids of each text."""
        ids, size, counts = self.encode_words(texts)
        ends = np.cumsum(counts)
        total = np.concatenate([[0], np.cumsum(size)])
        return ids, total[ends] - total[ends - counts]

    def encode_words(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids in order, the ids of each word and the words of each text."""
        _, which, ids, size, counts = self.encode_distinct(texts)
        return (*in_order(ids, size, which), counts)

    def encode_distinct(self, texts: Texts) -> tuple[np.ndarray, ...]:
        """Hashes of the distinct words, which of them stands at each place, all ids of
        the distinct words, the ids of each one, and the words of each text."""
        starts, ends, counts = texts.words()
        distinct, example, which = np.unique(
            span_hashes(texts.running_hash(), starts, ends), return_index=True, return_inverse=True)

        def unknown() -> np.ndarray:
            at = np.minimum(np.searchsorted(self.hashes, distinct), max(0, len(self.hashes) - 1))
            return (self.hashes[at] != distinct if len(self.hashes)
                    else np.ones(len(distinct), bool))

        while (new := unknown()).any():
            words = [texts.data[starts[i]:ends[i]].tobytes().decode("utf-8", "replace")
                     for i in example[new]]
            self._learn(distinct[new], words)
        at = np.searchsorted(self.hashes, distinct)
        return distinct, which, _pick(self.flat, self.first[at], self.size[at]), self.size[at], counts


def _pick(flat: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The stretches of ``flat`` with these starts and sizes, one after another."""
    before = np.cumsum(size) - size
    return flat[np.repeat(first - before, size) + np.arange(int(size.sum()))]


def in_order(ids: np.ndarray, size: np.ndarray,
             which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words in the order of ``which``, and the ids of each, from the ids and
    sizes of the distinct words."""
    return _pick(ids, (np.cumsum(size) - size)[which], size[which]), size[which]
