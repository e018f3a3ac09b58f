"""Encoding whole texts with a byte-level tokenizer file, one spaced word at a time.

A byte-level tokenizer always starts a new piece at a space that stands
before a visible character.  A text can therefore be cut there and each
cut word encoded once, however often it occurs: the ids of the words, put
together, are those of the whole text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np

#: Words a task remembers before it starts afresh (about 120 MB), and words encoded in one call.
KNOWN_WORDS, CALLED_WORDS = 500_000, 200

_LOOSE_SPACE = re.compile(r" (?!\S)")
_WORD_START = re.compile(r" (?=\S)")


def load_tokenizer(path: str):
    """The tokenizer of a file, without truncation and padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordEncoder:
    """Ids of whole texts, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        self._tokenizer = load_tokenizer(path)
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.byte_lengths = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        for token, number in self._tokenizer.get_vocab().items():
            self.byte_lengths[number] = len(token)
        self._first: dict[str, bytes] = {}
        self._later: dict[str, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        found = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        return np.array(found.ids, "<u4")

    def _learn(self, texts: list[list[str]]) -> None:
        if len(self._later) + len(self._first) > KNOWN_WORDS:
            self._first, self._later = {}, {}
        for word in {words[0] for words in texts}.difference(self._first):
            self._first[word] = self._encode(word).tobytes()
        new = list(set().union(*(words[1:] for words in texts)).difference(self._later))
        if not new:
            return
        calls = [" " + " ".join(new[i : i + CALLED_WORDS]) for i in range(0, len(new), CALLED_WORDS)]
        found = self._tokenizer.encode_batch_fast(calls, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(x.ids for x in found), "<u4")
        ends = np.cumsum([len(word.encode()) + 1 for word in new])
        at = np.searchsorted(np.cumsum(self.byte_lengths[ids]), ends) + 1
        data, start = ids.tobytes(), 0
        for word, end in zip(new, (at * 4).tolist()):
            self._later[word] = data[start:end]
            start = end

    def forget(self) -> None:
        """Give back the memory of all words, for what runs next in this Python worker."""
        self._first, self._later = {}, {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for a null or empty one."""
        whole, cut = {}, {}
        for i, text in enumerate(texts):
            if not text:
                whole[i] = b""
            elif self._special.search(text):
                whole[i] = self._encode(text).tobytes()
            elif _LOOSE_SPACE.search(text):
                cut[i] = _WORD_START.split(text)
            else:
                cut[i] = text.split(" ")
        if cut:
            self._learn(list(cut.values()))
        for i, words in cut.items():
            whole[i] = self._first[words[0]] + b"".join(map(self._later.__getitem__, words[1:]))
        return [whole[i] for i in range(len(texts))]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each file in a Python worker, kept between its tasks, which forget their words."""
    return WordEncoder(path)
