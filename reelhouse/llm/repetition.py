"""Dropping texts that mostly repeat themselves, by suffix arrays over their words.

Sorting the suffixes of a text brings its repeated passages together: the
words that two neighbours share are a repeated passage that cannot be made
longer.  A text is judged by how much of it such passages cover and by the
longest of them, beside a few plain counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelhouse.llm.shared import slices
from reelhouse.llm.suffixes import SuffixArray, covered

#: Words of the passages whose cover is limited, and of the windows of ``n_repeat_words``.
PASSAGE, WINDOW = 10, 3
#: Largest shares of a text's words that repeated passages may cover, and the longest one may have.
#: Prose hardly ever says ten words in a row again, so a tenth of a text in such passages is copied.
#: One passage that stands twice covers twice its length; a single long copy is limited below that tenth.
MOST_COVERED, MOST_LONGEST = 0.1, 0.04
#: Words whose suffixes are sorted at once; a longer text is sorted alone.
SORTED_WORDS = 400_000

_COLUMNS = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_COLUMNS += ["n_passage_words", "longest_repeat", "base_failed", "kept"]
_SPACE = b" \t\n\v\f\r"


def _repeats(texts: list[list[bytes]]) -> list[tuple[int, int, int]]:
    """Words in repeated windows, words in repeated passages, and words of the longest one."""
    counts = np.array([len(x) for x in texts], np.int64)
    ends = np.cumsum(counts)
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(word, len(numbers)) for text in texts for word in text], np.int64)
    if not len(words):
        return [(0, 0, 0)] * len(texts)
    owner = np.repeat(np.arange(len(texts)), counts)
    suffixes = SuffixArray(owner * len(numbers) + words, np.repeat(ends, counts))
    above, below = suffixes.order[:-1], suffixes.order[1:]
    common = suffixes.common(above, below)
    places, lengths = np.concatenate([above, below]), np.concatenate([common, common])
    found = []
    for least in (WINDOW, PASSAGE):
        long = lengths >= least
        inside = covered(places[long], lengths[long], len(words))
        found.append(np.bincount(owner, weights=inside, minlength=len(texts)).astype(int).tolist())
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, owner[places], lengths)
    return list(zip(*found, longest.tolist()))


def _plain_counts(text: str) -> tuple[int, int, int]:
    """Characters in words, symbols, and lines with a word that an earlier line equals."""
    data, seen, repeated = text.encode(), set(), 0
    for line in data.split(b"\n"):
        if line in seen:
            repeated += 1
        elif line.strip(_SPACE):
            seen.add(line)
    spaces = len(data) - len(data.translate(None, _SPACE))
    return len(text) - spaces, len(data) - len(data.translate(None, b"#*$%&|<>")), repeated


def judge_repetition(docs: DataFrame) -> DataFrame:
    """Counts of each text, whether they fail the plain rules, and whether the text is ``kept``.

    Words stand between ASCII white space.  ``n_repeat_words`` counts words
    in windows of ``WINDOW`` words found twice or more in the text,
    ``n_passage_words`` those in repeated passages of ``PASSAGE`` words or
    more, ``longest_repeat`` the words of the longest repeat.
    ``base_failed`` texts have under 50 words or over half of them in
    repeated windows.  Others are ``kept`` unless repeated passages cover
    over ``MOST_COVERED`` of their words or the longest has over
    ``MOST_LONGEST`` of them; repeats too short for a passage do not count.  A null or empty text has no words and fails; a null
    ``doc_id`` stays null, repeated rows are judged each, other columns are
    ignored, an empty table gives an empty one.
    """

    def judged(ids, texts, words):
        rows = []
        for doc_id, text, own, found in zip(ids, texts, words, _repeats(words)):
            chars, symbols, lines = _plain_counts(text or "")
            failed = len(own) < 50 or 100 * found[0] > 50 * len(own)
            longest = found[2] if found[2] >= PASSAGE else 0
            kept = not failed and found[1] <= MOST_COVERED * len(own) and longest <= MOST_LONGEST * len(own)
            rows.append((doc_id, len(own), chars, symbols, lines, *found, failed, kept))
        kinds = [pa.int64()] * 8 + [pa.bool_()] * 2
        return pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=_COLUMNS)

    def run(batches):
        for batch in slices(batches):
            ids, texts, words, held = [], [], [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                own = text.encode().split() if text else []
                if ids and held + len(own) > SORTED_WORDS:
                    yield judged(ids, texts, words)
                    ids, texts, words, held = [], [], [], 0
                ids.append(doc_id)
                texts.append(text)
                words.append(own)
                held += len(own)
            if ids:
                yield judged(ids, texts, words)

    counts = ", ".join(f"{name} bigint" for name in _COLUMNS[:-2])
    return docs.select("doc_id", "text").mapInArrow(run, f"{counts}, base_failed boolean, kept boolean")
