"""Encoding with byte-pair vocabularies, cut where no token can reach across.

Two neighbouring bytes that stand together in no token of the vocabulary
are never merged, so a token boundary between them is certain.  Words are
cut at all such places, the fragments encoded on their own, and their ids
put together.  Fragments are short and repeat, so each is encoded once in
a worker; a very long run of characters without a space costs no more
than its fragments.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from reelhouse.llm.encoding import KNOWN_WORDS, load_tokenizer
from reelhouse.llm.shared import slices


#: Characters that normalisation leaves alone but for their case, and whose
#: classes no version of Unicode changes.
_PLAIN = re.compile("[!-~\u00a1-\u00ff]+")


class CutEncoder:
    """Encodes and decodes texts by a tokenizer file whose pieces never span a space.

    The file's own normaliser and splitter take many times as long as the
    rest, so words of Western letters and marks are split here, by the
    pattern that the file holds.
    """

    def __init__(self, path: str):
        from tokenizers.models import BPE

        self._tokenizer = load_tokenizer(path)
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        model = parts["model"]
        self._suffix = model.get("end_of_word_suffix") or ""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        kinds = [n["type"] for n in (parts["normalizer"] or {}).get("normalizers", [])]
        steps = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
        self._pattern = self._bytes = None
        if kinds == ["NFC", "Replace", "Lowercase"] and [x["type"] for x in steps] == ["Split", "ByteLevel"]:
            self._pattern = regex.compile(steps[0]["pattern"]["Regex"])
            shown = self._tokenizer.pre_tokenizer[1].pre_tokenize_str
            plain = [chr(c) for c in range(0x21, 0x100) if _PLAIN.match(chr(c))]
            self._bytes = str.maketrans({c: shown(c)[0][0] for c in plain})
        self._normalizer, self._splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        self._last = self._tokenizer.model
        self._inner = BPE(model["vocab"], merges)
        self.neighbours = {
            pair
            for token in model["vocab"]
            for text in [token.removesuffix(self._suffix) if self._suffix else token]
            for pair in zip(text, text[1:])
        }
        special = {n: t.content for n, t in self._tokenizer.get_added_tokens_decoder().items()}
        self._special = re.compile("|".join(map(re.escape, special.values())) or r"(?!)")
        self._tokens = [self._tokenizer.id_to_token(i) or "" for i in range(self._tokenizer.get_vocab_size())]
        self._words: dict[str, bytes] = {"": b""}
        self._fragments: dict[tuple[str, bool], list[int]] = {}

    def fragments(self, word: str) -> list[str]:
        """A word in the vocabulary's byte characters, cut at every certain boundary."""
        cuts = [i for i, pair in enumerate(zip(word, word[1:]), 1) if pair not in self.neighbours]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def _fragment_ids(self, fragment: str, last: bool) -> list[int]:
        key = fragment, last
        if key not in self._fragments:
            model = self._last if last else self._inner
            self._fragments[key] = [t.id for t in model.tokenize(fragment)]
        return self._fragments[key]

    def _split(self, spaced: str) -> list[str]:
        """The words that the file's rules make of a text, in byte characters."""
        if self._pattern and _PLAIN.fullmatch(spaced):
            return [word.translate(self._bytes) for word in self._pattern.findall(spaced.lower())]
        plain = self._normalizer.normalize_str(spaced) if self._normalizer else spaced
        return [word for word, _ in self._splitter.pre_tokenize_str(plain)]

    def _word_ids(self, spaced: str) -> bytes:
        """Ids of what stands between two spaces: often one word, or several with marks."""
        if self._special.search(spaced):
            ids = self._tokenizer.encode(spaced, add_special_tokens=False).ids
        else:
            ids = []
            for word in self._split(spaced):
                *inner, last = self.fragments(word)
                for fragment in inner:
                    ids += self._fragment_ids(fragment, False)
                ids += self._fragment_ids(last, True)
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; none for a null text."""
        if len(self._words) > KNOWN_WORDS:
            self._words = {"": b""}
        if len(self._fragments) > KNOWN_WORDS:
            self._fragments = {}
        words, known = (text or "").split(" "), self._words
        for word in set(words).difference(known):
            known[word] = self._word_ids(word)
        return b"".join(map(known.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """The text of ids, special tokens included."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self._tokenizer.decoder is not None:
            return self._tokenizer.decode(numbers, skip_special_tokens=False)
        return " ".join(map(self._tokens.__getitem__, numbers))


@lru_cache(maxsize=2)
def cut_encoder(path: str) -> CutEncoder:
    """One encoder for each file in a Python worker, kept between its tasks."""
    return CutEncoder(path)


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit) and ``decoded`` of each document.

    Nothing is shuffled.  A null or empty text has no ids and decodes to an
    empty text; a null ``doc_id`` stays null, repeated rows stay repeated,
    other columns are ignored, and an empty table gives an empty one.
    """

    def run(batches):
        encoder = cut_encoder(tokenizer_file)
        for batch in slices(batches):
            ids = [encoder.encode(text) for text in batch["text"].to_pylist()]
            yield pa.record_batch(
                [batch["doc_id"], pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())],
                names=["doc_id", "ids", "decoded"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids binary, decoded string")
