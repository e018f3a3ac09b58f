"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint is cut in segments, one more than half the allowed distance,
so two linked fingerprints differ in at most one bit in some segment.
Each is entered in a table by its segments and looks up its segments'
neighbours there; a full comparison follows.  Of two segments that differ
in one bit, one has a 0 there, so it is enough to set single 0 bits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.components import connected_components
from reelhouse.llm.shared import Staged, join_by_size

BITS = 64


def fingerprint_column(text: str, shingle: int) -> Column:
    """The SimHash of a text's word shingles as a signed 64-bit number.

    ASCII letters count in lower case, words are what stands between ASCII
    white space, and each shingle, repeats included, is hashed by XXH64
    with seed 42.  A bit is 1 if it is set in over half the hashes.  Fewer
    words than a shingle make one shingle; a text without words, or null,
    has fingerprint 0.
    """

    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        import xxhash

        def one(text: str | None) -> int:
            words = text.encode().lower().split() if text else []
            if not words:
                return 0
            n = max(1, len(words) - shingle + 1)
            ones = np.zeros(BITS, np.int64)
            for start in range(0, n, 1 << 14):
                part = words[start : start + (1 << 14) + shingle - 1]
                shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if n > 1 else None
                if shingles is None or len(words) < shingle:
                    shingles = [b" ".join(words)]
                found = b"".join([xxhash.xxh64_digest(x, 42) for x in shingles])
                bits = np.unpackbits(np.frombuffer(found, np.uint8).reshape(-1, 8), axis=1)
                ones += bits.sum(axis=0, dtype=np.uint32)
            return int(np.packbits(2 * ones > n).view(">i8")[0])

        return texts.map(one, na_action=None).astype("int64")

    return fingerprint(text)


def _segments(distance: int) -> list[tuple[int, int]]:
    """First bit and width of each segment."""
    count = distance // 2 + 1
    firsts = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(firsts, firsts[1:])]


def linked_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different values of column ``fingerprint`` within the distance."""
    known = fingerprints.select("fingerprint").distinct()
    entries, probes = [], []
    for number, (first, width) in enumerate(_segments(distance)):
        value = F.shiftrightunsigned("fingerprint", first)
        if width < BITS:
            value = value.bitwiseAND(F.lit((1 << width) - 1))
        entries.append(F.struct(F.lit(number).alias("segment"), value.alias("value")))
        bits = [F.shiftleft(F.lit(1).cast("bigint"), i) for i in range(width)]
        zeros = [F.when(value.bitwiseAND(bit) == 0, value.bitwiseOR(bit)) for bit in bits]
        probes += [F.struct(F.lit(number).alias("segment"), x.alias("value")) for x in [value, *zeros]]
    table = known.select(F.col("fingerprint").alias("b"), F.inline(F.array(*entries)))
    asked = known.select(F.col("fingerprint").alias("a"), F.inline(F.array(*probes))).where("value is not null")
    near = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    same = (asked["segment"] == table["segment"]) & (asked["value"] == table["value"])
    return asked.join(table, same & near).select("a", "b")


def simhash_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of each document.

    Documents are connected where their fingerprints differ in at most
    ``distance`` bits; ``component_id`` is the smallest ``doc_id`` that can
    be reached.  Documents with the same fingerprint are handled as one, so
    a very large group of copies costs no more than a single one.  Null and
    empty texts have fingerprint 0 and are linked like others; repeated
    rows stay; a null ``doc_id`` stays null and names no group unless all
    in it are null; an empty table gives an empty one.
    """
    return grouped_rows(docs, shingle, distance).select("doc_id", "fingerprint", "component_id")


def grouped_rows(docs: DataFrame, shingle: int, distance: int, *carried: Column) -> DataFrame:
    """What :func:`simhash_groups` gives, with ``carried`` columns and ``component``, which also tells groups without ids apart."""
    rows = Staged(docs.select("doc_id", *carried, fingerprint_column("text", shingle).alias("fingerprint")))
    first = Staged(rows.df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = connected_components(linked_fingerprints(first.df, distance))
    joined = join_by_size(first.df, links, first.df["fingerprint"] == links.df["node"], "left")
    joined = joined.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = Staged(joined.select("fingerprint", "component").join(smallest, "component"))
    first.discard()
    links.discard()
    digits = F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint")
    others = [name for name in rows.df.columns if name != "fingerprint"]
    return join_by_size(rows.df, named, "fingerprint", "left").select(*others, digits, "component_id", "component")
