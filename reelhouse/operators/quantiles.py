"""Exact and approximate percentiles that scale past one task's memory.

``percentile`` in Spark is exact but merges a map of every distinct value
into a single aggregation buffer, which does not scale.  The exact
percentile here first brackets the wanted order statistics with
``percentile_approx``; only the distinct values inside the bracket --
about ``6 * N / accuracy`` of them, each with its count -- go through a
final window, and one pass counts the values below the bracket.  When the
bracket misses (it cannot, within the approximation's guarantee), or where
counts of values are at hand, the range that holds the wanted ranks is
narrowed step by step over those counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Percentile:
    value: float | None
    rows_used: int


def _values(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())


def exact_percentile(df: DataFrame, col: str, p: float, accuracy: int = 10000) -> Percentile:
    """Linearly interpolated percentile of the non-null values of ``col``.

    With values sorted ascending as ``v[0..N-1]`` and ``h = p * (N - 1)``,
    the result is ``v[floor(h)] + (h - floor(h)) * (v[ceil(h)] - v[floor(h)])``
    (the ``linear`` rule of NumPy and pandas); ``None`` when ``N = 0``.
    """
    values = _values(df, col)
    eps = 3.0 / accuracy
    probs = [max(0.0, p - eps), min(1.0, p + eps)]
    stats = values.agg(
        F.count("*").alias("n"),
        F.percentile_approx("v", probs, accuracy).alias("bracket"),
    ).first()
    n = int(stats["n"])
    if n == 0:
        return Percentile(None, 0)
    h = p * (n - 1)
    lo_rank, hi_rank = math.floor(h), math.ceil(h)
    low, high = stats["bracket"]

    # Distinct values inside the bracket with their counts; rows below the
    # bracket are only counted.  Both are partial aggregates, so a value
    # repeated in a third of all rows costs no more than any other.
    below = values.where(F.col("v") < low).agg(F.count("*").alias("below"))
    inside = values.where((F.col("v") >= low) & (F.col("v") <= high)).groupBy("v").agg(F.count("*").alias("c"))
    w = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.withColumn("upto", F.sum("c").over(w)).withColumn("from", F.col("upto") - F.col("c"))
    offset = below.first()["below"]
    wanted = ranked.where(
        ((F.col("from") + offset <= lo_rank) & (F.col("upto") + offset > lo_rank))
        | ((F.col("from") + offset <= hi_rank) & (F.col("upto") + offset > hi_rank))
    ).collect()
    picks = {}
    for row in wanted:
        for rank in (lo_rank, hi_rank):
            if row["from"] + offset <= rank < row["upto"] + offset:
                picks[rank] = row["v"]
    if lo_rank not in picks or hi_rank not in picks:
        return percentile_of_counts(values.groupBy("v").agg(F.count("*").alias("n")), p)
    v_lo, v_hi = picks[lo_rank], picks[hi_rank]
    return Percentile(v_lo + (h - lo_rank) * (v_hi - v_lo), n)


#: Values that are ranked on the driver, and parts that a wider range is cut into.
RANKED_VALUES, RANGE_PARTS = 10_000, 1_000


def percentile_of_counts(counts: DataFrame, p: float) -> Percentile:
    """Linearly interpolated percentile from distinct values ``v`` with their counts ``n``.

    Such counts can be kept and added up as more values arrive.  Each step
    counts the values in equal parts of the range and goes on with the part
    that holds the wanted rank, until few enough values are left to rank.
    """
    ends = F.min("v").alias("low"), F.max("v").alias("high"), F.sum("n").alias("n"), F.count("*").alias("values")
    whole = counts.agg(*ends).first()
    if not whole["n"]:
        return Percentile(None, 0)
    h = p * (whole["n"] - 1)

    def at(rank: int) -> float:
        held, before = whole, 0
        while held["values"] > RANKED_VALUES:
            low, width = held["low"], (held["high"] / RANGE_PARTS - held["low"] / RANGE_PARTS)
            part = F.least(F.floor((F.col("v") - low) / width), F.lit(RANGE_PARTS - 1)).alias("part")
            inside = counts.where(F.col("v").between(low, held["high"]))
            for held in sorted(inside.groupBy(part).agg(*ends).collect(), key=lambda row: row["low"]):
                if before + held["n"] > rank:
                    break
                before += held["n"]
        for row in sorted(counts.where(F.col("v").between(held["low"], held["high"])).collect(), key=lambda row: row["v"]):
            before += row["n"]
            if before > rank:
                break
        return row["v"]

    low = at(math.floor(h))
    high = at(math.ceil(h)) if h > math.floor(h) else low
    return Percentile(low + (h - math.floor(h)) * (high - low), int(whole["n"]))


def approx_percentile(df: DataFrame, col: str, p: float, accuracy: int = 10000) -> DataFrame:
    """One row ``(value, rows_used)``: an actual value of ``col`` whose rank is
    within ``N / accuracy`` of ``p * N``, and the exact count of values."""
    values = _values(df, col)
    return values.agg(
        F.percentile_approx("v", p, accuracy).alias("value"),
        F.count("*").cast("bigint").alias("rows_used"),
    )
