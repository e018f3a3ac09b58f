"""Exact duplicates by polynomial fingerprints that combine, confirmed chunk by chunk.

A text's bytes are the digits of a number in some base, taken modulo
several primes.  The fingerprint of two parts together follows from theirs
by shifting the first by the length of the second, so a long text is
fingerprinted in chunks of equal cost.  Texts with equal fingerprints are
then compared chunk by chunk, each chunk of a group against the others by
its smallest and largest content, which needs no group in one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.shared import Staged, join_by_size, slices

#: Primes below 2^31 and a base for each; together about 124 bits.
PRIMES = (2147483647, 2147483629, 2147483587, 2147483579)
BASES = (911382323, 972663749, 1402024373, 1839617519)
#: Bytes in a chunk; sums of 2^13 products below 2^39 are exact in float64.
CHUNK = 1 << 13
#: Characters compared at once.
COMPARED = 1 << 16


class Fingerprints:
    """Polynomial fingerprints of byte strings modulo some primes."""

    def __init__(self, primes=PRIMES, bases=BASES):
        self.primes, self._bases = primes, bases
        powers = np.empty((CHUNK, len(primes)))
        for column, (prime, base) in enumerate(zip(primes, bases)):
            power = 1
            for row in range(CHUNK - 1, -1, -1):
                powers[row, column], power = power, power * base % prime
        self._powers = powers

    def of_chunk(self, data: bytes) -> tuple[int, ...]:
        """Of at most ``CHUNK`` bytes.  Bytes count from 1, so leading zero bytes matter."""
        sums = (np.frombuffer(data, np.uint8) + 1.0) @ self._powers[CHUNK - len(data) :]
        return tuple(int(x) % prime for x, prime in zip(sums.tolist(), self.primes))

    def combine(self, left: tuple[int, ...], right: tuple[int, ...], right_length: int) -> tuple[int, ...]:
        """Of two strings put together, from theirs."""
        return tuple(
            (x * pow(base, right_length, prime) + y) % prime
            for x, y, base, prime in zip(left, right, self._bases, self.primes)
        )

    def of(self, data: bytes) -> tuple[int, ...]:
        found = self.of_chunk(data[:CHUNK])
        for start in range(CHUNK, len(data), CHUNK):
            chunk = data[start : start + CHUNK]
            found = self.combine(found, self.of_chunk(chunk), len(chunk))
        return found


def normalised(text: str = "text") -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r][ \t-\r]+|[\t-\r]", " ")


def exact_groups(docs: DataFrame, primes=PRIMES) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are after :func:`normalised`.  Of equal texts
    the row with the smallest ``doc_id`` stays; a null id counts as larger
    than all others, and of rows that repeat that id each is ``kept``.  An
    empty table gives an empty one; other columns are ignored.
    """

    def run(batches):
        prints = Fingerprints(primes, BASES[: len(primes)])
        for batch in slices(batches, 2000):
            found = [np.array(prints.of(x.encode()), "<u4").tobytes() for x in batch["text"].to_pylist()]
            columns = [batch["doc_id"], batch["key"], batch["text_sha256"], pa.array(found, pa.binary())]
            yield pa.record_batch(columns, names=["doc_id", "key", "text_sha256", "print"])

    texts = docs.select("doc_id", normalised().alias("text")).withColumn("key", F.xxhash64("text"))
    hashed = texts.withColumn("text_sha256", F.sha2(F.col("text").cast("binary"), 256))
    rows = Staged(hashed.mapInArrow(run, "doc_id bigint, key bigint, text_sha256 string, print binary"))

    repeated = rows.df.groupBy("print").agg(F.count("*").alias("n")).where("n > 1").select("print")
    copies = Staged(rows.df.select("key", "print").distinct().join(repeated, "print"))
    unequal = Staged(_unequal(join_by_size(texts, copies, "key", "inner")))
    copies.discard()

    # Different texts under one fingerprint are told apart by their digests.
    told = join_by_size(rows.df, unequal, "print", "left").withColumn("apart", F.when(F.col("apart"), F.col("text_sha256")))
    same = ["print", "apart"]
    groups = Staged(told.groupBy(same).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    group = groups.df.withColumnsRenamed({"print": "group_print", "apart": "group_apart"})
    matches = (F.col("print") == F.col("group_print")) & F.col("apart").eqNullSafe(F.col("group_apart"))
    return told.join(group, matches).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def _unequal(texts: DataFrame) -> DataFrame:
    """The fingerprints (``print``) under which not all texts are the same, as ``apart``."""
    parts = F.expr(f"transform(sequence(0, length(text) div {COMPARED}), i -> substr(text, i * {COMPARED} + 1, {COMPARED}))")
    chunks = texts.select("print", F.length("text").alias("size"), F.posexplode(parts).alias("place", "chunk"))
    compared = chunks.groupBy("print", "place").agg(
        F.min("chunk").alias("first"), F.max("chunk").alias("last"), F.min("size").alias("least"), F.max("size").alias("most")
    )
    differ = compared.where("first <> last or least <> most")
    return differ.select("print").distinct().withColumn("apart", F.lit(True))
