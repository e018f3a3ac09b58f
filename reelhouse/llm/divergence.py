"""How far the sources of a language differ in the terms they use, in exact whole numbers.

Each source of a language gives every term a probability, in billionths and
smoothed so that none is zero.  Two sources differ by the sum, over all
terms, of ``(p - q)^2 / (p + q)``.  Since a source's probability depends on
a term's count alone, terms need no comparing one by one:

* terms get numbers, and each source keeps a bitmap of 64 terms for every
  count that occurs among them;
* the AND of two sources' bitmaps, and the bits set in it, tell how many
  terms have that pair of counts; the difference is computed once for each
  such cell and multiplied;
* terms that one or both sources lack follow by complement, from how many
  terms there are and how many have each count.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.shared import Staged, join_by_size, slices

#: Documents of a language that a term must stand in.
LEAST_DOCUMENTS = 10
#: Terms shown for each source.
SHOWN_TERMS = 10
#: Different terms that a task counts before it hands them on.
HELD_TERMS = 400_000

# ASCII letters in lower case; other ASCII characters separate terms, all others belong to them.
_LETTERS = bytes(c if c > 127 or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))


def _count_terms(batches):
    """``n`` occurrences and ``docs`` documents of each term, by language and source."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)

    def counted():
        for (lang, source), found in counts.items():
            terms = list(found)
            columns = [pa.array([x] * len(terms), pa.string()) for x in (lang, source)]
            columns.append(pa.array(terms, pa.binary()).cast(pa.string()))
            columns += [pa.array([x[t] for t in terms], pa.int64()) for x in (found, docs[lang, source])]
            yield pa.record_batch(columns, names=["lang", "source", "term", "n", "docs"])
        counts.clear()
        docs.clear()

    for batch in slices(batches):
        for lang, source, text in zip(*(batch[name].to_pylist() for name in ("lang", "source", "text"))):
            words = text.encode().translate(_LETTERS).split()
            counts[lang, source].update(words)
            docs[lang, source].update(set(words))
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield from counted()
    yield from counted()


def _probability(n: str, total: str, terms: str) -> Column:
    """A term's share in billionths, rounded down, for its count ``n`` among ``total`` of ``terms`` different ones."""
    wide = "cast({} as decimal(20, 0))".format
    return F.expr(f"1 + (1000000000 * {wide(f'{n} + 2')}) div nullif({wide(f'{total} + 2 * {terms}')}, 0)")


def _difference(p: str, q: str) -> str:
    return f"(({p}) - ({q})) * (({p}) - ({q})) div (({p}) + ({q}))"


def _source_pairs(bits: DataFrame, groups: DataFrame) -> DataFrame:
    """``value`` of every ordered pair ``source``, ``item`` of one language."""
    left, right = (groups.select("lang", *(F.col(c).alias(f"{c}_{side}") for c in ("source", "absent")), "terms") for side in "ab")
    pairs = left.join(right.drop("terms"), "lang").where("source_a < source_b")

    # What each source's own counts add where the other lacks the term.
    levels = bits.groupBy("lang", "source", "p").agg(F.sum(F.bit_count("mask")).alias("n"))
    other = groups.select("lang", F.col("source").alias("other"), F.col("absent").alias("other_absent"))
    own = levels.join(groups.select("lang", "source", "absent"), ["lang", "source"]).join(other, "lang").where("source <> other")
    alone = F.expr(f"n * ({_difference('p', 'other_absent')} - {_difference('absent', 'other_absent')})")
    alone = own.select("lang", F.least("source", "other").alias("source_a"), F.greatest("source", "other").alias("source_b"), alone.alias("part"))

    # What changes where both have it.
    a, b = (bits.select("lang", "word", *(F.col(c).alias(f"{c}_{side}") for c in ("source", "p", "absent", "mask"))) for side in "ab")
    cells = a.join(b, ["lang", "word"]).where("source_a < source_b and (mask_a & mask_b) <> 0")
    cells = cells.groupBy("lang", "source_a", "source_b", "p_a", "p_b", "absent_a", "absent_b").agg(F.sum(F.expr("bit_count(mask_a & mask_b)")).alias("n"))
    change = " ".join((
        _difference("p_a", "p_b"), "-", _difference("p_a", "absent_b"), "-", _difference("absent_a", "p_b"), "+", _difference("absent_a", "absent_b"),
    ))
    both = cells.select("lang", "source_a", "source_b", F.expr(f"n * ({change})").alias("part"))

    sums = alone.union(both).groupBy("lang", "source_a", "source_b").agg(F.sum("part").alias("part"))
    value = F.coalesce(F.expr(f"terms * ({_difference('absent_a', 'absent_b')})"), F.lit(0)) + F.coalesce("part", F.lit(0))
    valued = pairs.join(sums, ["lang", "source_a", "source_b"], "left").withColumn("value", value)
    ways = (F.struct(F.col(f"source_{a}").alias("source"), F.col(f"source_{b}").alias("item")) for a, b in ("ab", "ba"))
    way = F.explode(F.array(*ways))
    return valued.select("lang", way.alias("way"), "value").select("lang", "way.*", "value")


def source_divergence(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, largest value first).

    Part ``pair`` has each other source of the language and how far both
    differ; part ``term`` the ``SHOWN_TERMS`` terms that a source uses most
    beyond its language as a whole.  Terms are runs of letters and non-ASCII
    characters, ASCII letters in lower case, that stand in
    ``LEAST_DOCUMENTS`` documents of the language.

    A null text, language or source counts as empty.  Sources without terms
    take part; a language without any has pairs of value 0.  Repeated rows
    count each; equal values are ranked by item.  Texts are taken whole.
    Further columns are not looked at, and an empty table gives an empty one.
    """
    named = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    found = named.mapInArrow(_count_terms, "lang string, source string, term string, n bigint, docs bigint")
    counts = Staged(found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    known = counts.df.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    known = known.where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs")
    # Frequent terms first, so that a bitmap's terms have few different counts; ids have gaps, which cost nothing.
    known = known.repartitionByRange("lang", F.desc("lang_n"), "term").sortWithinPartitions("lang", F.desc("lang_n"), "term")
    known = Staged(known.withColumn("id", F.monotonically_increasing_id()))

    used = join_by_size(counts.df.drop("docs"), known, ["lang", "term"], "inner")
    langs = known.df.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.na.fill(0, ["total", "terms", "lang_total"]).withColumn("absent", _probability("0", "total", "terms"))
    groups = Staged(groups)

    rated = join_by_size(used, groups, ["lang", "source"], "inner").withColumn("p", _probability("n", "total", "terms"))
    rated = Staged(rated)
    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    bits = rated.df.groupBy("lang", "source", "p", "absent", F.shiftright("id", 6).alias("word")).agg(F.bit_or(bit).alias("mask"))
    bits = Staged(bits)

    pairs = _source_pairs(bits.df, groups.df).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    terms = rated.df.withColumn("q", _probability("lang_n", "lang_total", "terms")).where("p > q")
    terms = terms.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(_difference("p", "q")).alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= SHOWN_TERMS)
    return pairs.withColumn("rank", F.row_number().over(order)).union(ranked)
