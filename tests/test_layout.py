"""Published layouts let filters on each of their columns skip row groups."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelhouse.plans.maintenance import CATALOG_LAYOUT, MOVIE_LAYOUT, write_clustered


def read_share(folder, column, low):
    """Share of the rows in row groups that may hold a value of ``column`` from ``low`` on."""
    read = total = 0
    for path in glob.glob(f"{folder}/*/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        place = pq.ParquetFile(path).schema_arrow.names.index(column)
        for group in map(meta.row_group, range(meta.num_row_groups)):
            stats = group.column(place).statistics
            total += group.num_rows
            read += group.num_rows if stats.has_min_max and stats.max >= low else 0
    return read / total


@pytest.fixture()
def many_tasks(spark):
    """Write with 64 tasks, each of which makes a row group, as a large table has many."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_movie_filters_skip_row_groups(spark, many_tasks, out_dir):
    # Made-up movies of two years: profit and return are unrelated, some are missing.
    rows = spark.range(60_000).select(
        F.col("id").cast("int").alias("movie_id"),
        (2000 + F.col("id") % 2).cast("smallint").alias("release_year"),
        F.when(F.col("id") % 10 < 8, "en").otherwise("fr").alias("original_language"),
        F.when(F.col("id") % 50 > 0, F.pmod(F.xxhash64("id"), F.lit(1_000_000))).alias("profit"),
        F.when(F.col("id") % 7 > 0, F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1_000_000)).cast("double")).alias("roi_clean"),
    )
    written = write_clustered(rows, f"{out_dir}/movies", **MOVIE_LAYOUT)
    assert written == 60_000
    back = spark.read.parquet(f"{out_dir}/movies").select(rows.columns)
    assert back.exceptAll(rows).isEmpty() and rows.exceptAll(back).isEmpty()
    assert read_share(f"{out_dir}/movies", "profit", 950_000) < 0.4
    assert read_share(f"{out_dir}/movies", "roi_clean", 950_000) < 0.4
    assert read_share(f"{out_dir}/movies", "original_language", "f") < 0.4


def test_catalog_filters_skip_row_groups(spark, many_tasks, out_dir):
    rows = spark.range(60_000).select(
        F.col("id").alias("streaming_id"),
        F.pmod(F.xxhash64("id"), F.lit(1_000_000)).cast("int").alias("movie_id"),
        F.pmod(F.hash("id"), F.lit(120)).cast("smallint").alias("release_year"),
        F.lit("matched").alias("match_status"),
    )
    write_clustered(rows, f"{out_dir}/catalog", **CATALOG_LAYOUT)
    assert read_share(f"{out_dir}/catalog", "movie_id", 950_000) < 0.4
    assert read_share(f"{out_dir}/catalog", "release_year", 115) < 0.4


def test_empty_table(spark, out_dir):
    rows = spark.createDataFrame([], "release_year smallint, original_language string, profit bigint, roi_clean double")
    assert write_clustered(rows, f"{out_dir}/none", **MOVIE_LAYOUT) == 0
