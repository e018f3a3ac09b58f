"""Which tokens of two tokenizers stand for the same stretches of text.

Both tokenizers encode a text, and byte offsets where tokens of both end cut
it into groups.  The offsets come from the character spans that the
tokenizers report; where a span is empty or shared, because tokens split a
character, the bytes that the tokens stand for tell the exact place.

The two tokens that end a group are linked.  Since one's bytes then end the
other's, the two vocabularies alone decide which pairs can ever be linked:
some hundred thousand, however large the corpus.  So links are stored as
numbers of such pairs, and the counts of all pairs fit every task.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.encoding import load_tokenizer
from reelhouse.llm.shared import Staged, slices

#: Words aligned in one call of the tokenizers, and words that a task remembers before it starts afresh.
CALLED_WORDS, KNOWN_WORDS = 100, 400_000

#: A word with the white space before it, if that begins with a space or line feed.  Other white space
#: before them stays inside, since tokens may join it with what is around it.
_WORD = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")


class Vocabulary:
    """The bytes of each token."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.array([len(x) for x in tokens], np.int64)

    def ends(self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Byte offsets where tokens end, from their character spans and the bytes before each character."""
        sure = starts < ends
        sure[:-1] &= starts[1:] >= ends[:-1]
        decoded = np.cumsum(self.lengths[ids])
        cut = np.maximum.accumulate(np.where(sure, np.arange(len(ids)), -1))
        before = np.where(cut >= 0, places[ends[cut]] - decoded[cut], 0)
        return before + decoded


def _byte_level() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


class Aligner:
    """Aligns whole texts, one spaced word at a time, with a byte-level and a sentencepiece tokenizer."""

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece

        self._first = load_tokenizer(byte_file)
        self._first.encode_special_tokens = True
        self._second = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        of, size = _byte_level(), self._first.get_vocab_size()
        tokens = [self._first.id_to_token(i) for i in range(size)]
        added = self._first.get_added_tokens_decoder()
        self.first = Vocabulary([tokens[i].encode() if i in added else bytes(map(of.__getitem__, tokens[i])) for i in range(size)])
        pieces = [self._second.id_to_piece(i) for i in range(len(self._second))]
        self.second = Vocabulary([
            bytes([int(piece[3:5], 16)]) if self._second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ])
        # A text can be cut before a space or line feed unless a token reaches over such a place.
        self._cut = not any(re.search(r"\S[ \n]", piece.replace("▁", " ")) for piece in pieces)
        self.pairs = self._possible_pairs()
        # How each id is written within a group and at the end of its side.
        self._names = [f"{i}{mark}" for i in range(size) for mark in ",|"] + [f"{i}{mark}" for i in range(len(pieces)) for mark in ",;"]
        self._name_lengths = np.array([len(x) for x in self._names])
        self._known: dict[str, tuple[str, bytes, int]] = {}
        self._foreign: set[str] = set()

    def _possible_pairs(self) -> np.ndarray:
        """Sorted numbers of all pairs of which one token's bytes end the other's."""
        found = set()
        for long, short, flip in ((self.first, self.second, False), (self.second, self.first, True)):
            of: dict[bytes, list[int]] = {}
            for i, token in enumerate(short.tokens):
                of.setdefault(token, []).append(i)
            for i, token in enumerate(long.tokens):
                for start in range(len(token)):
                    for j in of.get(token[start:], ()):
                        found.add((j, i) if flip else (i, j))
        pairs = np.array(sorted(found), np.int64).reshape(-1, 2)
        return pairs[:, 0] * len(self.second.tokens) + pairs[:, 1]

    def _learn(self, words: list[str]) -> None:
        """Align words that were not seen before."""
        # White space at the end of one would join the next one's; such a word is the last of its call.
        calls, call = [], []
        for word in words:
            call.append(word)
            if len(call) == CALLED_WORDS or word[-1].isspace():
                calls.append(call)
                call = []
        if call:
            calls.append(call)
        # Both tokenizers see the same text after a space, which the second one adds by itself.
        texts = ["a" + "".join(call) for call in calls]
        firsts = self._first.encode_batch([" " + text for text in texts], add_special_tokens=False)
        seconds = self._second.encode(texts, return_type="offset_mapping", num_threads=1)
        own = []
        for call, text, first, second in zip(calls, texts, firsts, seconds):
            a, b = first.ids, second["ids"]
            both = (b"".join(map(x.tokens.__getitem__, ids)) for x, ids in ((self.first, a), (self.second, b)))
            if set(both) == {(" " + text).encode()}:
                own.append((call, " " + text, a, first.offsets, b, second["offsets"]))
            elif len(call) > 1:
                # A tokenizer changes some of them; alone, the others keep their tokens.
                for word in call:
                    self._learn([word])
            else:
                self._foreign.add(call[0])
                self._known[call[0]] = "", b"", 0
        if own:
            self._align(*zip(*own))

    def _align(self, calls, texts, firsts, spans_a, seconds, spans_b) -> None:
        """Remember the groups of the words of some calls, all texts taken as one."""
        sizes = np.array([len(text) for text in texts])
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        places = np.concatenate([[0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))])

        def tokens(vocabulary, ids, spans, added):
            first = np.repeat(np.cumsum(sizes) - sizes + added, [len(x) for x in ids])
            ids = np.fromiter(chain.from_iterable(ids), np.int64, len(first))
            spans = np.fromiter(chain.from_iterable(chain.from_iterable(spans)), np.int64, 2 * len(first)).reshape(-1, 2)
            return ids, vocabulary.ends(ids, first + spans[:, 0], first + spans[:, 1], places)

        ids_a, ends_a = tokens(self.first, firsts, spans_a, 0)
        ids_b, ends_b = tokens(self.second, seconds, spans_b, 1)
        last_a, last_b = np.isin(ends_a, ends_b, assume_unique=True), np.isin(ends_b, ends_a, assume_unique=True)
        cuts, size = ends_a[last_a], len(self.second.tokens)
        links = np.searchsorted(self.pairs, ids_a[last_a] * size + ids_b[last_b]).astype("<i4").tobytes()

        # All groups as one text: each id with what follows it, in the order of groups and then of tokenizers.
        order = np.argsort(np.concatenate([2 * np.searchsorted(cuts, ends_a), 2 * np.searchsorted(cuts, ends_b) + 1]), kind="stable")
        named = np.concatenate([2 * ids_a + last_a, 2 * (len(self.first.tokens) + ids_b) + last_b])[order]
        groups = "".join(map(self._names.__getitem__, named.tolist()))
        written = np.concatenate([[0], np.cumsum(self._name_lengths[named])])

        # Each word ends a group; the first group of a call is the letter put before its words.
        edges = np.cumsum([n for call in calls for n in (2, *map(len, call))])
        at = np.searchsorted(cuts, places[edges]) + 1
        until_a, until_b = (np.concatenate([[0], np.flatnonzero(last) + 1])[at] for last in (last_a, last_b))
        tokens = np.diff(until_a, prepend=0) << 32 | np.diff(until_b, prepend=0)
        rows = zip((4 * at).tolist(), written[until_a + until_b].tolist(), tokens.tolist())
        for call in calls:
            link, name, _ = next(rows)
            for word in call:
                to_link, to_name, both = next(rows)
                self._known[word] = groups[name:to_name], links[link:to_link], both
                link, name = to_link, to_name

    def align(self, texts: list[str | None]) -> list[tuple[str, bytes, int, int] | None]:
        """Groups, links (numbers of pairs) and both counts of tokens; none where a text has no tokens."""
        split = [(_WORD.findall(" " + text) if self._cut else [" " + text]) if text else [] for text in texts]
        if len(self._known) > KNOWN_WORDS:
            self._known, self._foreign = {}, set()
        new = list(set().union(*split).difference(self._known))
        if new:
            self._learn(new)
        found = []
        for words in split:
            if not words or self._foreign and not self._foreign.isdisjoint(words):
                found.append(None)
                continue
            groups, links, both = zip(*map(self._known.__getitem__, words))
            both = sum(both)
            found.append(("".join(groups)[:-1], b"".join(links), both >> 32, both & 0xFFFFFFFF))
        return found


@lru_cache(maxsize=1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """One aligner in a Python worker, kept between its tasks."""
    return Aligner(byte_file, piece_file)


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Per document its groups of aligned tokens and how usual its links are in the corpus.

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens of the byte-level and the
    sentencepiece tokenizer), ``n_groups``, ``groups_sha256`` (of the groups
    as ``a1,a2|b1;a3|b2``), ``n_links``, ``n_best`` (links whose pair is as
    frequent as any with its second token) and ``count_sum`` (occurrences of
    each link's pair in the corpus, summed).

    A null or empty text has no tokens, nor has one that a tokenizer changes;
    its numbers are zero and its digest is empty.  A null ``doc_id`` stays,
    repeated rows count each, and an empty table gives an empty one.  Further
    columns are not looked at.
    """

    def grouped(batches):
        both = aligner(byte_file, piece_file)
        for batch in slices(batches, 250):
            rows = []
            for found in both.align(batch["text"].to_pylist()):
                if found is None:
                    rows.append((0, 0, "", b""))
                else:
                    rows.append((found[2], found[3], hashlib.sha256(found[0].encode()).hexdigest(), found[1]))
            kinds = pa.int64(), pa.int64(), pa.string(), pa.binary()
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]
            yield pa.record_batch([batch["doc_id"], *columns], names=["doc_id", "n_a", "n_b", "groups_sha256", "links"])

    def counted(batches):
        counts = np.zeros(0, np.int64)
        for batch in slices(batches, 250):
            found = np.bincount(np.frombuffer(b"".join(batch["links"].to_pylist()), "<i4"), minlength=len(counts))
            found[: len(counts)] += counts
            counts = found
        pairs = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(pairs), pa.array(counts[pairs])], names=["pair", "n"])

    schema = "doc_id bigint, n_a bigint, n_b bigint, groups_sha256 string, links binary"
    linked = Staged(docs.select("doc_id", "text").mapInArrow(grouped, schema), compression="zstd")
    counts = linked.df.select("links").mapInArrow(counted, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    # At most one row for each pair that the vocabularies allow.
    counts = counts.toArrow()
    both = aligner(byte_file, piece_file)
    times = np.zeros(len(both.pairs), np.int64)
    times[counts["pair"].to_numpy()] = counts["n"].to_numpy()
    second = both.pairs % len(both.second.tokens)
    most = np.zeros(len(both.second.tokens), np.int64)
    np.maximum.at(most, second, times)
    best = times == most[second]
    shared = docs.sparkSession.sparkContext.broadcast((times, best))

    def rated(batches):
        times, best = shared.value
        for batch in slices(batches, 250):
            links = [np.frombuffer(x, "<i4") for x in batch["links"].to_pylist()]
            sizes = pa.array([len(x) for x in links], pa.int64())
            sums = [pa.array([int(values[x].sum()) for x in links], pa.int64()) for values in (best, times)]
            columns = [batch["doc_id"], batch["n_a"], batch["n_b"], sizes, batch["groups_sha256"], sizes, *sums]
            yield pa.record_batch(columns, names=names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum"]
    schema = ", ".join(f"{name} {'string' if name == 'groups_sha256' else 'bigint'}" for name in names)
    return linked.df.mapInArrow(rated, schema)
