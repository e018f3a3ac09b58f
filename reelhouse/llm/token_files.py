"""Token ids of a corpus as compact binary blocks with Elias-Fano document boundaries.

The files hold one row per block: a run of documents in ascending
``doc_id`` order, their ids put together in one array (two bytes an id
where the vocabulary allows, else four) and the places where documents
end as an Elias-Fano code, which takes about ``2 + log2(ids / documents)``
bits a document instead of 64.  ``select`` finds the end of any document
without decoding the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.encoding import word_encoder
from reelhouse.llm.shared import Staged, join_by_size, slices

#: Ids after which a block is written out; a longer document is a block of its own.
BLOCK_IDS = 1 << 20
_SAMPLE = 64

BLOCK_SCHEMA = (
    "shard int, first bigint, doc_ids array<bigint>, n_ids bigint, id_bytes int, ids binary,"
    " low_bits int, low binary, high binary"
)


@dataclass
class EliasFano:
    """A non-decreasing sequence of whole numbers, near its least possible size."""

    count: int
    low_bits: int
    low: bytes
    high: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros(n + int(values[-1] >> low_bits) + 1 if n else 0, np.uint8)
        high[(values >> low_bits) + np.arange(n)] = 1
        return cls(n, low_bits, np.packbits(low.astype(np.uint8)).tobytes(), np.packbits(high).tobytes())

    def __post_init__(self) -> None:
        counts = np.unpackbits(np.frombuffer(self.high, np.uint8).reshape(-1, 1), axis=1).sum(axis=1)
        self._ones = np.concatenate([[0], np.cumsum(counts)])[::_SAMPLE]

    def select(self, i: int) -> int:
        """The value at a place, from the sampled counts and one short stretch of bits."""
        stretch = int(np.searchsorted(self._ones, i, side="right")) - 1
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8, offset=stretch * _SAMPLE)[:_SAMPLE])
        at = stretch * _SAMPLE * 8 + int(np.flatnonzero(bits)[i - int(self._ones[stretch])])
        first = i * self.low_bits
        low = np.unpackbits(np.frombuffer(self.low, np.uint8)[first // 8 : (first + self.low_bits + 7) // 8])
        low = low[first % 8 : first % 8 + self.low_bits]
        return ((at - i) << self.low_bits) + int(low @ (1 << np.arange(self.low_bits)))

    def values(self) -> np.ndarray:
        """The whole sequence."""
        at = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8)))
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8))[: self.count * self.low_bits]
        low = bits.reshape(self.count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits))
        return ((at - np.arange(self.count)) << self.low_bits) + low


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> None:
    """Write the ids of all documents, each followed by ``end_id``, in ascending ``doc_id`` order.

    Documents are spread over the files by ranges of ``doc_id``.  Those
    with a null id come first; repeated ids stay together in any order; a
    null or empty text has the end id alone.  An empty table gives files
    without rows.
    """

    def run(batches):
        from pyspark import TaskContext

        encoder, shard = word_encoder(tokenizer_file), TaskContext.get().partitionId()
        width = "<u2" if max(end_id, len(encoder.byte_lengths) - 1) < 1 << 16 else "<u4"
        end, doc_ids, ids, first = np.array([end_id], width).tobytes(), [], [], 0

        def written():
            size = int(width[2])
            ends = EliasFano.encode(np.cumsum([len(x) // size for x in ids]))
            row = [shard, first, doc_ids, sum(map(len, ids)) // size, size, b"".join(ids)]
            columns = zip(row + [ends.low_bits, ends.low, ends.high], schema)
            return pa.record_batch([pa.array([x], field.type) for x, field in columns], schema=schema)

        held = 0
        for batch in slices(batches):
            for doc_id, found in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                doc_ids.append(doc_id)
                ids.append(np.frombuffer(found, "<u4").astype(width).tobytes() + end)
                held += len(ids[-1])
                if held >= BLOCK_IDS * len(end):
                    yield written()
                    doc_ids, ids, first, held = [], [], first + held // len(end), 0
        if ids:
            yield written()
        encoder.forget()

    schema = pa.schema(
        [("shard", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_ids", pa.int64())]
        + [("id_bytes", pa.int32()), ("ids", pa.binary()), ("low_bits", pa.int32())]
        + [("low", pa.binary()), ("high", pa.binary())]
    )
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, BLOCK_SCHEMA).write.parquet(path)


def _placed_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Blocks with ``start``, the ids of the whole corpus before them.

    A block knows the ids before it in its shard, so all that has to be
    added up is one total for each shard.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    totals = blocks.groupBy("shard").agg(F.max(F.col("first") + F.col("n_ids")).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = Staged(totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return join_by_size(blocks, shards, "shard", "inner").withColumn("start", F.col("first") + F.col("before"))


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` of some documents, without decoding the others' places."""
    wanted = set(doc_ids)

    def run(batches):
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            ends, size = EliasFano(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"]), row["id_bytes"]
            found = []
            for i in (i for i, doc_id in enumerate(row["doc_ids"]) if doc_id in wanted):
                first, last = ends.select(i - 1) if i else 0, ends.select(i)
                ids = np.frombuffer(row["ids"][first * size : last * size], f"<u{size}").astype("<u4").tobytes()
                found.append((row["doc_ids"][i], row["start"] + first, last - first, ids))
            kinds = pa.int64(), pa.int64(), pa.int64(), pa.binary()
            columns = [pa.array(column, kind) for column, kind in zip(zip(*found), kinds)]
            yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])

    asked = F.array(*(F.lit(doc_id).cast("bigint") for doc_id in wanted)) if wanted else F.array().cast("array<bigint>")
    blocks = _placed_blocks(spark, path).where(F.arrays_overlap("doc_ids", asked))
    return blocks.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit) of each document.

    ``start`` counts the ids of all documents before it in the whole corpus.
    """

    def run(batches):
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            ends = EliasFano(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"]).values()
            firsts, size = np.concatenate([[0], ends[:-1]]), row["id_bytes"]
            ids = np.frombuffer(row["ids"], f"<u{size}").astype("<u4").tobytes()
            texts = [ids[4 * a : 4 * b] for a, b in zip(firsts.tolist(), ends.tolist())]
            columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(firsts + row["start"]), pa.array(ends - firsts)]
            columns.append(pa.array(texts, pa.binary()))
            yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])

    return _placed_blocks(spark, path).mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
