"""Removing long passages that occur more than once in a corpus.

A passage of ``LENGTH`` bytes is removed wherever it stands if it starts
anywhere else too.  To find such passages without comparing everything:

1. every window of that length is known by the smallest hash of the short
   strings in it.  Neighbouring windows mostly share it, so a text falls
   into stretches, one per hash; equal windows lie in stretches of equal
   hash, wherever they are;
2. stretches whose hash occurs once hold nothing repeated.  Where all
   stretches of a hash are the same string, all of them are repeated;
3. of the rest, the different strings of a hash go to one task, which
   builds a run-length index over them: their Burrows-Wheeler transform
   in runs, with the text places at run ends sampled.  The longest match
   of any place follows from the samples alone, and so do the long matches;
4. a hash with very many different strings is taken window by window
   instead, so it is spread over all tasks.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.llm.shared import Staged, join_by_size, row_key, slices
from reelhouse.llm.suffixes import SuffixArray, covered

#: Bytes of a passage that may stand in the corpus only once.
LENGTH = 200
#: Bytes of the short strings whose smallest hash names a window.
GRAM = 32
#: Different strings of one hash that an index takes; beyond, windows are compared one by one.
INDEXED_STRINGS = 20_000
#: Bytes under one index.
INDEXED_BYTES = 1_500_000

#: Low bits that hold a place in a batch while hashes are compared by the others.
_PLACE_BITS = 34
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def _least(values: np.ndarray, length: int) -> np.ndarray:
    """The least of each ``length`` neighbours, from those of 1, 2, 4 and so on."""
    done = 1
    while done < length:
        step = min(done, length - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


class Stretches:
    """The stretches of texts, put end to end, whose windows share their smallest hash.

    Of equal hashes in a window the first counts, and a stretch ends where
    that place changes.  So two equal windows never lie in one stretch, not
    even where a text repeats itself at once.
    """

    def __init__(self, data: np.ndarray, ends: np.ndarray, length: int = LENGTH, gram: int = GRAM):
        n = len(data)
        powers, inverses = _powers(1 << max(20, int(n + 1).bit_length()))
        codes = _mixed(data.astype(np.uint64) + np.uint64(_BASE))
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * powers[:n], dtype=np.uint64)])
        self._inverses, self._length = inverses, length
        if n < length:
            self.starts = self.counts = np.zeros(0, np.int64)
            self.hashes = np.zeros(0, np.int64)
            return
        grams = self.strings(np.arange(n - gram + 1), gram)
        ranked = (grams >> np.uint64(_PLACE_BITS)) << np.uint64(_PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        least = _least(ranked, length - gram + 1)
        whole = np.zeros(n + 1, bool)
        for start, end in zip(np.concatenate([[0], ends[:-1]]).tolist(), ends.tolist()):
            whole[start : max(start, end - length + 1)] = True
        whole = whole[: len(least) + 1]
        whole[-1] = False
        change = np.ones(len(least) + 1, bool)
        change[1:-1] = least[1:] != least[:-1]
        first = whole & (change | ~np.concatenate([[False], whole[:-1]]))
        self.starts = np.flatnonzero(first)
        last = whole[:-1] & (change[1:] | ~whole[1:])
        self.counts = np.flatnonzero(last) + 1 - self.starts
        chosen = least[self.starts] & np.uint64((1 << _PLACE_BITS) - 1)
        self.hashes = grams[chosen.astype(np.int64)].view(np.int64)

    def strings(self, starts: np.ndarray, lengths) -> np.ndarray:
        """Hashes of strings, the same wherever a string stands."""
        sums = self._sums[starts + lengths] - self._sums[starts]
        return _mixed(sums * self._inverses[starts])


class RunLengthIndex:
    """Run-compressed Burrows-Wheeler transform of strings, sampled at the ends of its runs.

    Within a run, a suffix and its neighbour are preceded by the same byte,
    so the suffixes one place earlier are neighbours as well and match one
    byte longer.  The samples are the places where that ends: every long
    match starts at one of them.
    """

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        suffixes = SuffixArray(data.astype(np.int64), ends)
        order = suffixes.order
        starts = np.concatenate([[0], np.flatnonzero(np.diff(ends)) + 1])
        before = data[order - 1].astype(np.int64)
        first = np.isin(order, starts)
        before[first] = -1 - order[first]
        heads = np.flatnonzero(before[1:] != before[:-1]) + 1
        self.runs = before[np.concatenate([[0], heads])]
        self.run_lengths = np.diff(np.concatenate([[0], heads, [len(data)]]))
        above, below = order[heads - 1], order[heads]
        common = suffixes.common(above, below)
        self.places, self.matches = np.concatenate([above, below]), np.concatenate([common, common])
        self._size = len(data)

    def matching_statistics(self) -> np.ndarray:
        """For each place the length of the longest string from there that also starts elsewhere."""
        reach = np.zeros(self._size, np.int64)
        np.maximum.at(reach, self.places, self.places + self.matches)
        return np.maximum(np.maximum.accumulate(reach) - np.arange(self._size), 0)


def _stretches_of(batches):
    for batch in slices(batches, 250):
        texts = [(text or "").encode() for text in batch["text"].to_pylist()]
        ends = np.cumsum([len(x) for x in texts])
        found = Stretches(np.frombuffer(b"".join(texts), np.uint8), ends)
        owner = np.searchsorted(ends, found.starts, side="right")
        keys = batch["key"].to_numpy(zero_copy_only=False)[owner]
        strings = found.strings(found.starts, found.counts + LENGTH - 1).view(np.int64)
        at = found.starts - np.concatenate([[0], ends])[owner]
        columns = [keys, at.astype(np.int32), found.counts.astype(np.int32), found.hashes, strings]
        yield pa.record_batch([pa.array(x) for x in columns], names=["key", "at", "windows", "hash", "string"])


def _cut_out(batches):
    """The bytes of strings, from the texts they were found in."""
    for batch in slices(batches, 100):
        rows = []
        for text, strings in zip(batch["text"].to_pylist(), batch["strings"].to_pylist()):
            data = text.encode()
            rows += [(x["hash"], x["string"], data[x["at"] : x["at"] + x["windows"] + LENGTH - 1]) for x in strings]
        columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))]
        yield pa.record_batch(columns, names=["hash", "string", "data"])


def _spans(rows, places, lengths, owners):
    columns = [pa.array([rows[i][0] for i in owners], pa.int64()), pa.array([rows[i][1] for i in owners], pa.int64())]
    columns += [pa.array(places, pa.int32()), pa.array(lengths, pa.int32())]
    return pa.record_batch(columns, names=["hash", "string", "place", "length"])


def _long_matches(batches):
    """Spans of strings that also start elsewhere, from an index over all strings of some hashes."""

    def indexed(rows):
        ends = np.cumsum([len(x[2]) for x in rows])
        data = np.frombuffer(b"".join(x[2] for x in rows), np.uint8)
        index = RunLengthIndex(data, np.repeat(ends, np.diff(np.concatenate([[0], ends]))))
        long = index.matches >= LENGTH
        repeated = covered(index.places[long], index.matches[long], len(data))
        edges = np.concatenate([[0], ends])
        border = np.zeros(len(data) + 1, bool)
        border[edges] = True
        change = np.ones(len(data) + 1, bool)
        change[1:-1] = repeated[1:] != repeated[:-1]
        cuts = np.flatnonzero(change | border)
        first, last = cuts[:-1], cuts[1:]
        first, last = first[repeated[first]], last[repeated[first]]
        owner = np.searchsorted(ends, first, side="right")
        return _spans(rows, first - edges[owner], last - first, owner.tolist())

    rows, held = [], 0
    for batch in batches:
        for row in zip(*(batch[name].to_pylist() for name in ("hash", "string", "data"))):
            if rows and row[:2] == rows[-1][:2]:
                continue
            if held > INDEXED_BYTES and row[0] != rows[-1][0]:
                yield indexed(rows)
                rows, held = [], 0
            rows.append(row)
            held += len(row[2])
    if rows:
        yield indexed(rows)


def _windows_of(batches):
    """The hash of each single window of some strings."""
    for batch in slices(batches, 2000):
        rows = list(zip(*(batch[name].to_pylist() for name in ("hash", "string", "data"))))
        ends = np.cumsum([len(x[2]) for x in rows])
        counts = np.array([len(x[2]) - LENGTH + 1 for x in rows])
        owner = np.repeat(np.arange(len(rows)), counts)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        data = Stretches(np.frombuffer(b"".join(x[2] for x in rows), np.uint8), ends)
        windows = data.strings((ends - [len(x[2]) for x in rows])[owner] + place, LENGTH).view(np.int64)
        spans = _spans(rows, place, np.full(len(owner), LENGTH), owner.tolist())
        yield pa.record_batch([*spans.columns, pa.array(windows)], names=[*spans.schema.names, "window"])


def _matched(left: DataFrame, right: Staged, on, how: str) -> DataFrame:
    """Join what grows with the corpus on both sides: by sorting, at every size."""
    return left.join(right.df.hint("merge"), on, how)


def repeated_passages(docs: DataFrame, indexed_strings: int = INDEXED_STRINGS) -> Staged:
    """``key`` (see ``row_key``) and ``spans`` (``place``, ``length`` in bytes) of texts with repeats.

    Spans may overlap; together they cover each byte of a passage of
    ``LENGTH`` bytes that also starts elsewhere, in the same text or another.
    """
    texts = docs.select("text", row_key().alias("key")).where(f"octet_length(text) >= {LENGTH}")
    schema = "key bigint, at int, windows int, hash bigint, string bigint"
    stretches = Staged(texts.mapInArrow(_stretches_of, schema))
    counts = stretches.df.groupBy("hash").agg(F.count("*").alias("n"), F.min("string").alias("a"), F.max("string").alias("b"))
    repeated = Staged(counts.where("n > 1").select("hash", F.expr("a <> b").alias("differ")))
    hits = Staged(_matched(stretches.df, repeated, "hash", "inner"))
    stretches.discard()
    repeated.discard()

    whole = hits.df.groupBy("hash", "string", "differ").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "at", "windows")).alias("seen")
    )
    strings = Staged(whole.where("differ").select("hash", "string", "n", "seen.*"))
    wide = strings.df.groupBy("hash").agg(F.count("*").alias("n")).where(F.col("n") > indexed_strings)
    wide = Staged(wide.select("hash", F.lit(True).alias("wide")))
    named = strings.df.groupBy("key").agg(F.collect_list(F.struct("hash", "string", "at", "windows")).alias("strings"))
    named = Staged(named)
    found = _matched(texts, named, "key", "inner").select("text", "strings")
    found = Staged(found.mapInArrow(_cut_out, "hash bigint, string bigint, data binary"))
    told = join_by_size(found.df, wide, "hash", "left")
    few, many = told.where("wide is null").drop("wide"), told.where("wide").drop("wide")

    span = "hash bigint, string bigint, place int, length int"
    near = few.repartition("hash").sortWithinPartitions("hash", "string").mapInArrow(_long_matches, span)
    windows = many.dropDuplicates(["hash", "string"]).mapInArrow(_windows_of, f"{span}, window bigint")
    again = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    parts = near.union(windows.join(again, "window").select("hash", "string", "place", "length"))
    copies = strings.df.where("n > 1").select("hash", "string", F.lit(0).alias("place"), F.expr(f"windows + {LENGTH - 1}"))
    parts = parts.union(copies).groupBy("hash", "string")
    parts = Staged(parts.agg(F.collect_set(F.struct("place", "length")).alias("parts")))

    same = hits.df.where("not differ").select("key", F.col("at").alias("place"), F.expr(f"windows + {LENGTH - 1}").alias("length"))
    partly = _matched(hits.df.where("differ"), parts, ["hash", "string"], "inner").select("key", "at", F.inline("parts"))
    spans = same.union(partly.select("key", F.expr("at + place"), "length")).groupBy("key")
    result = Staged(spans.agg(F.collect_set(F.struct("place", "length")).alias("spans")))
    for table in (hits, strings, wide, named, found, parts):
        table.discard()
    return result


_CUT = StructType().add("kept", "binary").add("n_removed", "long").add("n_spans", "long")


@F.pandas_udf(_CUT)
def _without(texts: pd.Series, places: pd.Series, lengths: pd.Series) -> pd.DataFrame:
    rows = []
    for text, starts, sizes in zip(texts, places, lengths):
        if text is None:
            rows.append((None, 0, 0))
            continue
        data = np.frombuffer(text.encode(), np.uint8)
        gone = covered(np.asarray(starts, np.int64), np.asarray(sizes, np.int64), len(data))
        runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
        rows.append((data[~gone].tobytes(), int(gone.sum()), runs))
    return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes), ``n_removed`` and ``n_spans`` (removed runs).

    Copies are removed everywhere, the first included, since each has one
    elsewhere.  A null or empty text keeps nothing and loses nothing; rows
    that repeat an id are texts of their own; an empty table gives an empty
    one.  All columns of ``docs`` stay, also of the names used here.
    """
    spans = repeated_passages(docs)
    keyed = docs.select(F.struct("*").alias("doc"), row_key().alias("key"))
    joined = _matched(keyed, spans, "key", "left")
    text = F.when(F.col("spans").isNotNull(), F.col("doc.text"))
    cut = joined.select("doc", _without(text, F.col("spans.place"), F.col("spans.length")).alias("cut"))
    whole = F.coalesce("doc.text", F.lit("")).cast("binary")
    return cut.select("doc", F.coalesce("cut.kept", whole).alias("kept"), "cut.n_removed", "cut.n_spans")
