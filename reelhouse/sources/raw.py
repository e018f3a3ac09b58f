"""Readers for the delivered raw inputs.

The inputs are read by column name, every field as delivered.  Each table
must carry a source ordinal (``line_no`` for movies and credits,
``row_index`` for the catalogue) that fixes which of two repeated records
came first; when a CSV delivery has none, :func:`read_raw_csv` derives it
from the position in the file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas


class MissingColumnsError(ValueError):
    """A raw input lacks a column the jobs need; raised before any write."""


def require_columns(df: DataFrame, required: tuple[str, ...], table: str) -> DataFrame:
    """Fail early when ``df`` misses a required column; extra columns are fine."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table} is missing required columns: {', '.join(missing)}")
    return df


def read_raw_csv(spark: SparkSession, path: str, ordinal: str = "line_no") -> DataFrame:
    """Read a headed CSV delivery with every field as text.

    Quoted fields may hold commas, doubled quotes and newlines.  Only an
    empty field is NULL.  If the file has no ``ordinal`` column, one is
    added from the position in the file: a multi-line CSV file is never
    split, so ``monotonically_increasing_id`` grows in file order.
    """
    df = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    if ordinal not in df.columns:
        df = df.withColumn(ordinal, F.monotonically_increasing_id())
    else:
        df = df.withColumn(ordinal, F.col(ordinal).cast("bigint"))
    return df


@dataclass
class RawInputs:
    """The four delivered inputs of the warehouse."""

    movies: DataFrame
    credits: DataFrame
    catalog: DataFrame
    denylist: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> RawInputs:
        """Read ``movies_metadata``, ``credits``, ``streaming_movies`` and ``movie_denylist``."""
        ordinals = {"movies_metadata": "line_no", "credits": "line_no", "streaming_movies": "row_index"}

        def read(name: str) -> DataFrame:
            if fmt == "parquet":
                return spark.read.parquet(f"{folder}/{name}.parquet")
            return read_raw_csv(spark, f"{folder}/{name}.csv", ordinals.get(name, "line_no"))

        return cls(
            movies=read("movies_metadata"),
            credits=read("credits"),
            catalog=read("streaming_movies"),
            denylist=read("movie_denylist"),
        )

    def checked(self) -> RawInputs:
        """Verify the required columns of every input, failing before any work."""
        require_columns(self.movies, ("line_no",) + schemas.REQUIRED_MOVIE_COLUMNS, "movies_metadata")
        require_columns(self.credits, ("line_no",) + schemas.REQUIRED_CREDITS_COLUMNS, "credits")
        require_columns(self.catalog, ("row_index",) + schemas.REQUIRED_CATALOG_COLUMNS, "streaming_movies")
        require_columns(self.denylist, ("movie_id",), "movie_denylist")
        return self

    def without_denylist(self) -> RawInputs:
        """The same inputs with an empty deny-list."""
        return RawInputs(self.movies, self.credits, self.catalog, self.denylist.where(F.lit(False)))
