"""Packing documents into token sequences of a fixed length by the sum of squares.

Each piece goes where the squared counts of open sequences per free space
become smallest in sum.  That keeps open sequences of many different free
spaces at hand, so that later pieces find one they fill exactly.  Every
task packs the documents it reads, without a shuffle; what it leaves open
at its end is a few sequences, however many documents it packed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelhouse.llm.encoding import word_encoder
from reelhouse.llm.shared import slices

#: Token ids that a task gathers before placing their pieces, longest first.
GATHERED_IDS = 4_000_000


class SquaresPacker:
    """Places pieces of at most ``size`` tokens, one at a time."""

    def __init__(self, size: int):
        self._size = size
        self._counts = np.zeros(size + 1, np.int64)
        self._open: list[list[int]] = [[] for _ in range(size + 1)]
        self.sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the place in it for a piece."""
        counts, size = self._counts, self._size
        # The change of the sum for each free space from length to size - 1; full sequences do not count.
        left = counts[: size - length].copy()
        left[:1] = 0
        change = 2 * left + 1 + 1 - 2 * counts[length:size]
        change[:1] -= 1
        change[counts[length:size] == 0] = np.iinfo(np.int64).max
        best = int(np.argmin(change)) if len(change) else 0
        if not len(change) or change[best] == np.iinfo(np.int64).max:
            space, sequence = size, self.sequences
            self.sequences += 1
        else:
            space = best + length
            sequence = self._open[space].pop()
            counts[space] -= 1
        if space > length:
            self._open[space - length].append(sequence)
            counts[space - length] += 1
        return sequence, size - space


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, size: int = 1024) -> DataFrame:
    """Place every document's ids, each followed by ``end_id``, in sequences of at most ``size``.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids
    of the document before it), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``sequence_id`` and ``offset``.  Only documents longer than a
    sequence are cut, and their first piece takes what is left over.  A
    null or empty text has the end id alone; a null ``doc_id`` stays null;
    repeated rows are packed each; an empty table gives an empty one.
    """

    def run(batches):
        from pyspark import TaskContext

        encoder, packer = word_encoder(tokenizer_file), SquaresPacker(size)
        first = TaskContext.get().partitionId() << 36
        end = np.array([end_id], "<u4").tobytes()

        def placed(rows):
            rows.sort(key=lambda row: -row[3])
            rows = [(*row, first + (at := packer.place(row[3]))[0], at[1]) for row in rows]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            for i in range(0, len(rows), 5000):
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows[i : i + 5000]), kinds)]
                yield pa.record_batch(columns, names=names)

        rows, held = [], 0
        for part in slices(batches):
            for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist())):
                ids += end
                n = len(ids) // 4
                cuts = [0, *range(n % size or size, n + 1, size)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, piece, a, b - a, ids[4 * a : 4 * b]))
                held += n
            if held > GATHERED_IDS:
                yield from placed(rows)
                rows, held = [], 0
        encoder.forget()
        if rows:
            yield from placed(rows)

    names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
