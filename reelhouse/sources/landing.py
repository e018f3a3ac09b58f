"""Landing deliveries that arrive as several CSV files, with every record numbered in delivery order.

A quoted field may hold line breaks, so Spark reads each CSV file in one
task; landing turns it into Parquet once, which later jobs read in parallel.
Records are numbered from 1 across the files in the order of their names: a
record's place in its file plus the records of all earlier files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.plans.build import write_table
from reelhouse.sources.raw import require_columns

#: Per delivered table the columns that must be there.
REQUIRED = {
    "movies_metadata": schemas.REQUIRED_MOVIE_COLUMNS,
    "credits": schemas.REQUIRED_CREDITS_COLUMNS,
    "streaming_movies": schemas.REQUIRED_CATALOG_COLUMNS,
}


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """All fields of a folder of headed CSV files as text, kept to the character; only an empty field is NULL.

    Every file must have the same header.
    """
    options = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "encoding": "UTF-8", "mode": "FAILFAST"}
    options |= {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "enforceSchema": False}
    read = spark.read.options(**options)
    # Naming the columns makes Spark compare them with the header of each file.
    return read.schema(", ".join(f"`{name}` string" for name in read.csv(path).columns)).csv(path)


def number_records(landed: DataFrame) -> DataFrame:
    """Replace ``file`` and ``place``, which grows within each file, by ``record_no`` from 1."""
    files = landed.groupBy("file").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    # One row per file goes through the window.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    number = (F.col("place") - F.col("first") + F.col("before") + 1).cast("bigint").alias("record_no")
    values = [name for name in landed.columns if name not in ("file", "place")]
    return landed.join(F.broadcast(files), "file").select(number, *values)


def land_deliveries(spark: SparkSession, delivery: str, out: str) -> dict[str, DataFrame]:
    """Land ``delivery/<table>`` as ``out/<table>``, all tables or none.

    Required columns are checked in all deliveries before anything is
    written.  Returns the landed tables, each with ``record_no``.
    """
    read = {}
    for table, required in REQUIRED.items():
        df = require_columns(read_delivery(spark, f"{delivery}/{table}"), required, table)
        empty_to_null = [F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name) for name in df.columns]
        read[table] = df.select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("place"), *empty_to_null)
    landed = {}
    for table, df in read.items():
        # Places hold for one reading of the files, so they are written before they are compared.
        write_table(df, f"{out}/read/{table}")
        write_table(number_records(spark.read.parquet(f"{out}/read/{table}")), f"{out}/{table}")
        landed[table] = spark.read.parquet(f"{out}/{table}")
    return landed
