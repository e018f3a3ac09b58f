"""Tables that outlive a job step, and joins that choose by measured size."""

from __future__ import annotations

import tempfile
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A side of a join is broadcast if its files have at most this many bytes;
#: in memory it takes about ten times as much.
BROADCAST_BYTES = 8_000_000

#: Whether Spark deletes shuffled data at the end of a query, not only when the driver collects garbage.
_DELETE_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors see, from ``spark.checkpoint.dir``.

    Where the setting is missing the context's own checkpoint folder is
    used; a local session without one gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


class Staged:
    """A table written once to the shared folder and read from there.

    Later steps read the files instead of computing their input again, and
    a lost executor costs no more than its running tasks.  What was shuffled
    for the table is deleted once it is written.  :meth:`discard` deletes
    the files once nothing reads them any more.
    """

    def __init__(self, df: DataFrame, compression: str = "snappy"):
        self._spark = df.sparkSession
        self.path = f"{shared_folder(self._spark)}/staged-{uuid.uuid4().hex}"
        before = self._spark.conf.get(_DELETE_SHUFFLED)
        self._spark.conf.set(_DELETE_SHUFFLED, "true")
        try:
            df.write.parquet(self.path, compression=compression)
        finally:
            self._spark.conf.set(_DELETE_SHUFFLED, before)
        self.df = self._spark.read.schema(df.schema).parquet(self.path)

    def _files(self):
        context = self._spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self.path)
        return path, path.getFileSystem(context._jsc.hadoopConfiguration())

    def size(self) -> int:
        """Bytes of its files."""
        path, store = self._files()
        return store.getContentSummary(path).getLength()

    def discard(self) -> None:
        path, store = self._files()
        store.delete(path, True)


def join_by_size(left: DataFrame, right: Staged, on, how: str) -> DataFrame:
    """Join to a staged table: a broadcast up to ``BROADCAST_BYTES`` bytes, a shuffle beyond."""
    return left.join(F.broadcast(right.df) if right.size() <= BROADCAST_BYTES else right.df, on, how)


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """What tells documents apart where ids may be null or repeat.

    Rows that agree in id and text get one key; all decisions about them
    are the same.
    """
    return F.xxhash64(F.coalesce(F.col(doc_id), F.lit(-(2**63))), F.col(doc_id).isNull(), F.col(text))


def slices(batches, rows: int = 500):
    """Arrow batches in smaller ones, which bounds what a task holds at once.

    A Python worker outlives its tasks, so memory that Arrow keeps for later
    batches is given back after each.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        pa.default_memory_pool().release_unused()
