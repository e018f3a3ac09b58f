"""Keeping one of each group of nearly equal lines in a corpus.

Lines are compared by their character shingles.  A line's signature holds
the smallest value that each of several hash functions takes on its
shingles; lines whose signatures agree in a whole band are candidates, and
those whose shingles really overlap enough are linked.  Of all lines that
are connected by such links, the first one stays.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from reelhouse.llm.components import connected_components
from reelhouse.llm.shared import Staged, join_by_size, row_key, slices

#: Characters of a shingle, and the share of all shingles of two lines that both must have.
#: A changed character alters as many shingles as they are long, so short ones link lines from 39 characters on.
SHINGLE, SIMILARITY = 4, 0.8
#: Bands and hash functions in each: a pair at the limit is found with a chance of 99.8 %.
BANDS, ROWS = 12, 4
#: Hash functions that may differ in the sketches, two bits for each, of lines whose texts are compared.
#: Of lines at the limit 15 % differ, so less than one pair in a thousand is lost; of lines that share a fifth, 60 % do.
MOST_DIFFERENT = 17
#: Lines of one band value whose sketches are compared in one go; more are dealt out as pairs of blocks.
COMPARED = 20_000
#: Lines of a set up to which its texts are compared together with those of other sets.
SHORT_RUN = 50

_MULTIPLIERS = np.random.default_rng(20).integers(1, 1 << 31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
_ADDED = np.random.default_rng(21).integers(0, 1 << 32, BANDS * ROWS, np.uint64).astype(np.uint32)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lines' shingles, one line after the other, and where each line's begin.

    A line shorter than a shingle is filled up at its end and has one.
    """
    padded = [line if len(line) >= SHINGLE else line.ljust(SHINGLE, "\0") for line in lines]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(np.uint64)
    base, length = 0x9E3779B97F4A7C15, 1
    values = codes + np.uint64(1)
    while length < SHINGLE:
        values = values[:-length] * np.uint64(base) + values[length:]
        base, length = base * base % (1 << 64), 2 * length
    ends = np.cumsum([len(line) for line in padded])
    whole = np.ones(len(codes), bool)
    for back in range(1, SHINGLE):
        whole[ends - back] = False
    counts = np.diff(np.concatenate([[0], ends])) - SHINGLE + 1
    return _mixed(values[whole[: len(values)]]), np.cumsum(counts) - counts


def band_values(lines: Column) -> Column:
    """The signature of each line as one number a band, and last its sketch, two numbers with a bit of each smallest value."""

    @F.pandas_udf(ArrayType(LongType()))
    def bands(texts: pd.Series) -> pd.Series:
        found, start, size = [], 0, 0
        texts = texts.tolist()
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size < 50_000 and end < len(texts):
                continue
            hashes, starts = shingle_hashes(texts[start:end])
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            least = np.empty((BANDS * ROWS, end - start), np.uint32)
            mixed = np.empty_like(short)
            for row, m, a in zip(least, _MULTIPLIERS, _ADDED):
                np.multiply(short, m, out=mixed)
                np.add(mixed, a, out=mixed)
                np.minimum.reduceat(mixed, starts, out=row)
            value = np.arange(1, BANDS + 1, dtype=np.uint64)[:, None] * np.ones(end - start, np.uint64)
            for row in range(ROWS):
                value = _mixed(value * np.uint64(0x9E3779B97F4A7C15) + least[row::ROWS].astype(np.uint64))
            bits = [sum((row >> np.uint32(k) & np.uint32(1)).astype(np.int64) << i for i, row in enumerate(least)) for k in (16, 12)]
            found += list(np.vstack([(value >> np.uint64(16)).astype(np.int64), *bits]).T)
            start, size = end, 0
        return pd.Series(found, dtype=object)

    return bands(lines)


def _near(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether lines are near enough by their sketches for a comparison of their texts."""
    return np.bitwise_count((some[0] ^ others[0]) | (some[1] ^ others[1])) <= MOST_DIFFERENT


def _joined(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group``, the smallest place that each place is connected with, once ``a`` and ``b`` are linked too."""
    while len(a):
        x, y = group[a], group[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while len(a) and (group[group] != group).any():
            group = group[group]
    return group


def _near_groups(bands: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """For each line the first place that near lines of its run of one band value connect it with."""
    borders = np.flatnonzero(np.concatenate([[True], bands[1:] != bands[:-1], [True]]))
    sizes = np.diff(borders)
    # In short runs each line is compared with the next one, then with the one after that, and so on.
    first, links = np.flatnonzero(np.repeat(sizes <= 50, sizes)), []
    for step in range(1, 50):
        first = first[first + step < len(bands)]
        first = first[bands[first] == bands[first + step]]
        near = first[_near(sketches[:, first], sketches[:, first + step])]
        links.append((near, near + step))
    group = _joined(np.arange(len(bands)), *(np.concatenate(x) for x in zip(*links)))
    for start, size in zip(borders[:-1][sizes > 50].tolist(), sizes[sizes > 50].tolist()):
        own, inside, rows = sketches[:, start : start + size], np.arange(size), max(1, 1_000_000 // size)
        for at in range(0, size, rows):
            a, b = np.nonzero(_near(own[:, at : at + rows, None], own[:, None, at:]))
            inside = _joined(inside, a + at, b + at)
        group[start : start + size] = inside + start
    return group


def _near_sets(rows: np.ndarray) -> pa.RecordBatch:
    """Sets of near lines, from whole runs of one band value; sets of the same lines get the same number.

    Of a run of more than ``COMPARED`` lines comes only its band value, without a line.
    """
    starts = np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1]))
    sizes = np.diff(np.append(starts, rows.shape[1]))
    long = rows[0, starts[sizes > COMPARED]]
    rows = rows[:, np.repeat((sizes > 1) & (sizes <= COMPARED), sizes)]
    group = _near_groups(rows[0], rows[2:].view(np.uint64))
    order = np.argsort(group, kind="stable")
    starts = np.flatnonzero(np.diff(group[order], prepend=-1))
    sizes = np.diff(np.append(starts, len(order)))
    hashes = _mixed(rows[1, order].view(np.uint64) + np.uint64(1))
    numbers = _mixed(np.add.reduceat(hashes, starts)) if len(order) else hashes
    several = np.repeat(sizes > 1, sizes)
    found = np.vstack([np.repeat(numbers, sizes).view(np.int64), rows[1:, order]])[:, several]
    found = np.hstack([found, np.vstack([long, np.zeros((3, len(long)), np.int64)])])
    columns = [pa.array(x) for x in found]
    columns[1] = pa.array(found[1], mask=np.arange(found.shape[1]) >= found.shape[1] - len(long))
    return pa.record_batch(columns, names=["band", "line", "sketch", "second"])


def _near_lines(batches):
    """Sets of near lines within each run of one ``band``."""
    held = np.empty((4, 0), np.int64)
    for batch in slices(batches, 10_000):
        held = np.hstack([held, [batch[name].to_numpy() for name in ("band", "line", "sketch", "second")]])
        if held.shape[1] >= 200_000:
            last = int(np.searchsorted(held[0], held[0, -1]))
            if last:
                yield _near_sets(held[:, :last])
            # A run that is too long anyway need not be held whole.
            held = held[:, last : last + COMPARED + 1]
    if held.shape[1]:
        yield _near_sets(held)


def _alike(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets of shingles reach the similarity."""
    small, large = sorted((len(a), len(b)))
    if small < SIMILARITY * large:
        return False
    merged = np.concatenate([a, b])
    merged.sort(kind="stable")
    both = np.count_nonzero(merged[1:] == merged[:-1])
    return both >= SIMILARITY * (small + large - both)


def _linked(parts: list, sketches: np.ndarray) -> list[tuple[int, int]]:
    """Links, by place, that connect all lines of one set which alike ones connect.

    ``parts`` are the lines' shingles, or their texts where there are too
    many to hash them all at once.  Shingles are compared only where
    sketches are near and no links connect the two lines yet, so neither a
    group of many near copies nor one of many unlike lines costs a
    comparison for each pair.
    """
    sets, held, group, links = {}, 0, np.arange(len(parts)), []

    def shingles(i: int) -> np.ndarray:
        nonlocal held
        if i not in sets:
            if held > 2_000_000:
                sets.clear()
                held = 0
            values = np.sort(shingle_hashes([parts[i]])[0] if isinstance(parts[i], str) else parts[i])
            sets[i] = values[np.append(True, values[1:] != values[:-1])]
            held += len(sets[i])
        return sets[i]

    for i in range(1, len(parts)):
        near = np.flatnonzero(_near(sketches[:, :i], sketches[:, i]))
        while len(near):
            j, near = int(near[0]), near[1:]
            if _alike(shingles(i), shingles(j)):
                links.append((i, j))
                group[group == group[j]] = group[i]
                near = near[group[near] != group[i]]
    return links


def _alike_pairs(hashes: np.ndarray, starts: np.ndarray):
    """A function that tells for pairs of lines, given by place, whether their shingles reach the similarity.

    ``hashes`` are the lines' shingles, one line after the other from ``starts`` on.
    """
    # A line's place in the upper 20 bits keeps its shingles together when all are sorted at once.
    place, shingle = np.uint64(44), np.uint64((1 << 44) - 1)
    owner = np.repeat(np.arange(len(starts), dtype=np.uint64), np.diff(np.append(starts, len(hashes))))
    keys = np.sort(owner << place | hashes >> np.uint64(20))
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    sizes = np.bincount((keys >> place).astype(np.int64), minlength=len(starts))
    begin, keys = np.cumsum(sizes) - sizes, keys & shingle

    def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        small, large = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
        found = small >= SIMILARITY * large
        a, b, both = a[found], b[found], small[found] + large[found]
        taken = np.concatenate([a, b])
        ends = np.cumsum(sizes[taken])
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin[taken] - ends + sizes[taken], sizes[taken])
        pair = np.repeat(np.tile(np.arange(len(a), dtype=np.uint64), 2), sizes[taken])
        merged = np.sort(pair << place | keys[at])
        same = np.bincount((merged[1:][merged[1:] == merged[:-1]] >> place).astype(np.int64), minlength=len(a))
        found[found] = same >= SIMILARITY * (both - same)
        return found

    return alike


def _links(rows: list[tuple], size: int) -> pa.RecordBatch:
    """Links within each run of rows ``(band, line, text, sketch, second)`` of one band; ``size`` characters are hashed in one go."""
    bands, lines, parts, *sketches = zip(*rows)
    bits, ids, lines = np.array(sketches, np.int64).view(np.uint64), np.array(bands, np.int64), np.array(lines, np.int64)
    borders = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1], [True]]))
    sizes, found = np.diff(borders), [np.empty((2, 0), np.int64)]
    together = np.zeros(len(sizes), bool)
    if size < 1_000_000:
        hashes, starts = shingle_hashes(parts)
        # All short runs are compared at once: each line with the next one, then with the one after that, and so on.
        together = sizes <= SHORT_RUN
        alike, group = _alike_pairs(hashes, starts), np.arange(len(rows))
        short = np.flatnonzero(np.repeat(together, sizes))
        for step in range(1, SHORT_RUN):
            short = short[short + step < len(rows)]
            short = short[ids[short] == ids[short + step]]
            a = short[(group[short] != group[short + step]) & _near(bits[:, short], bits[:, short + step])]
            if not len(a):
                continue
            a = a[alike(a, a + step)]
            group = _joined(group, a, a + step)
            found.append(np.array([a + step, a]))
        parts = hashes, np.append(starts, len(hashes))
    for start, end in zip(borders[:-1][~together].tolist(), borders[1:][~together].tolist()):
        own = parts[start:end] if size >= 1_000_000 else np.split(parts[0][parts[1][start] : parts[1][end]], parts[1][start + 1 : end] - parts[1][start])
        found.append(np.array(_linked(own, bits[:, start:end]), np.int64).reshape(-1, 2).T + start)
    a, b = lines[np.hstack(found)]
    return pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])


def _compared(batches):
    """Links within each run of lines of one ``band``; small runs are taken together."""
    rows, size = [], 0
    for batch in slices(batches, 10_000):
        for row in zip(*(batch[name].to_pylist() for name in ("band", "line", "text", "sketch", "second"))):
            if size >= 200_000 and row[0] != rows[-1][0]:
                yield _links(rows, size)
                rows, size = [], 0
            rows.append(row)
            size += len(row[2])
    if rows:
        yield _links(rows, size)


def _lines(docs: DataFrame) -> DataFrame:
    """Lines with a visible character: ``key`` of the document, ``place`` from 0, ``text`` and ``line``, its hash."""
    # The key is made before the text is split; else each line would carry its whole text and hash it.
    keyed = docs.select(row_key().alias("key"), "doc_id", "text")
    split = keyed.select("key", "doc_id", F.posexplode(F.split("text", "\n")).alias("place", "text"))
    return split.where(r"text rlike '[^ \\t-\\r]'").withColumn("line", F.xxhash64("text"))


def _compare_sketches(entries: DataFrame) -> Staged:
    """Sets of near lines, each with a ``band`` of its own, among lines of the same ``band``.

    Both tables have the columns ``band``, ``line``, ``sketch`` and ``second``.
    """

    def near(lines: DataFrame) -> DataFrame:
        return lines.repartition("band").sortWithinPartitions("band").mapInArrow(_near_lines, entries.schema).distinct()

    found = Staged(near(entries))
    long = found.df.where("line is null").select("band")
    if long.isEmpty():
        return found
    # Every two lines of a long run meet in some pair of blocks.
    members = entries.join(F.broadcast(long), "band")
    blocks = members.groupBy("band").agg(F.ceil(F.count("*") * 4 / COMPARED).cast("int").alias("blocks"))
    dealt = members.join(F.broadcast(blocks), "band").withColumn("block", F.expr("pmod(hash(line), blocks)"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    pair = F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")).alias("band")
    more = near(dealt.select(pair, "line", "sketch", "second"))
    result = Staged(found.df.where("line is not null").union(more).distinct())
    found.discard()
    return result


def _signed(lines: DataFrame) -> Staged:
    """``lines`` with their ``bands`` in place of the text."""
    return Staged(lines.withColumn("bands", band_values("text")).drop("text"))


def _candidates(signed: Staged) -> Staged:
    """Sets of lines to compare by their texts: ``band``, different for each set, ``line``, ``sketch`` and ``second``.

    ``signed`` is deleted once it has been read.
    """
    each = Staged(signed.df.groupBy("line").agg(*(F.first(F.col("bands")[i]).alias(f"b{i}") for i in range(BANDS + 2))))
    signed.discard()
    sketch = F.col(f"b{BANDS}").alias("sketch"), F.col(f"b{BANDS + 1}").alias("second")

    def compared(bands: range) -> Staged:
        return _compare_sketches(each.df.select(F.explode(F.array(*(f"b{i}" for i in bands))).alias("band"), "line", *sketch))

    # A third of the bands at a time, so that less is on disk at once.
    parts = [compared(range(start, BANDS, 3)) for start in range(3)]
    each.discard()
    result = Staged(reduce(DataFrame.union, (part.df for part in parts)).distinct())
    for part in parts:
        part.discard()
    return result


def _alike_lines(lines: DataFrame, signed: Staged | None = None) -> Staged:
    """``node`` and ``component`` of lines that are connected by alike ones; ``signed`` are the same lines with their bands."""
    sets = _candidates(signed or _signed(lines))
    wanted = Staged(sets.df.select("line").distinct())
    texts = Staged(join_by_size(lines.select("line", "text"), wanted, "line", "inner").dropDuplicates(["line"]))
    wanted.discard()
    together = sets.df.join(texts.df, "line").repartition("band").sortWithinPartitions("band", "line")
    result = connected_components(together.mapInArrow(_compared, "a bigint, b bigint"))
    sets.discard()
    texts.discard()
    return result


def repeated_lines(docs: DataFrame) -> Staged:
    """``key`` of documents (see ``row_key``) and the ``places`` of their lines that go."""
    signed = _signed(_lines(docs))
    lines = Staged(signed.df.drop("bands"))
    alike = _alike_lines(_lines(docs), signed)
    first = F.min(F.struct("doc_id", "key", "place")).alias("first")
    each = Staged(lines.df.groupBy("line").agg(F.count("*").alias("n"), first))
    named = join_by_size(each.df, alike, each.df["line"] == alike.df["node"], "left")
    named = Staged(named.select("line", "n", "first", F.coalesce("component", "line").alias("group")))
    groups = named.df.groupBy("group").agg(F.sum("n").alias("n"), F.min("first").alias("stays")).where("n > 1")
    repeated = Staged(named.df.select("line", "group").join(groups, "group").select("line", "stays"))
    here = F.struct("doc_id", "key", "place")
    gone = join_by_size(lines.df, repeated, "line", "inner").where(~here.eqNullSafe(F.col("stays")))
    result = Staged(gone.groupBy("key").agg(F.collect_set("place").alias("places")))
    for table in (alike, lines, each, named, repeated):
        table.discard()
    return result


def keep_one_line(docs: DataFrame) -> DataFrame:
    """``doc`` (all columns), ``text`` without its repeated lines, ``n_lines`` and ``n_removed``.

    Of all lines that alike ones connect, the one of the smallest
    ``doc_id`` stays, the first in its text.  Lines without a visible
    character stay and are not compared.  Rows that agree in id and text
    count as one document.  A null text stays null with no lines, an empty
    one has one line; a null ``doc_id`` comes before all others; an empty
    table gives an empty one.
    """
    places = repeated_lines(docs)
    keyed = docs.select(F.struct("*").alias("doc"), row_key().alias("key"))
    joined = join_by_size(keyed, places, "key", "left")
    kept = F.filter(F.split("doc.text", "\n"), lambda _, i: ~F.array_contains("places", i))
    text = F.when(F.col("places").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    removed = F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).cast("bigint")
    n_lines = F.when(F.col("doc.text").isNull(), 0).otherwise(F.size(F.split("doc.text", "\n"))).cast("bigint")
    return joined.select("doc", text.alias("text"), n_lines.alias("n_lines"), removed.alias("n_removed"))
