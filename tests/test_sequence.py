"""Numbering within groups split over partitions, against plain windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelhouse.operators.sequence import number_within_groups, with_trailing_sums


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows: one group holds most rows, small groups, a NULL group,
    # repeated years (the id breaks ties) and NULL years and values.
    rng = random.Random(7)
    data = []
    for i in range(600):
        group = 1 if i % 3 else rng.choice([2, 3, 4, None])
        year = rng.choice([None, 1990, 1991, 1995, 2000, 2005])
        value = rng.choice([None, -5, 0, 3, 10**12])
        rating = rng.choice([None, "5.50", "7.25", "8.00"])
        data.append((i, group, year, value, rating))
    return spark.createDataFrame(data, "id int, grp int, year smallint, value bigint, rating string").withColumn(
        "rating", F.col("rating").cast("decimal(4,2)")
    )


@pytest.mark.parametrize("parts", [1, 3, 8, 40])
def test_matches_plain_windows(spark, rows, parts):
    order = [F.col("year").asc_nulls_first(), F.col("id").asc()]
    got = number_within_groups(
        rows, "grp", order, "no", previous_of="rating", previous_as="prev",
        running_sum_of="value", running_sum_as="running", partitions=parts,
    )
    w = Window.partitionBy("grp").orderBy(*order)
    want = rows.select(
        "*",
        F.row_number().over(w).alias("no"),
        F.lag("rating").over(w).alias("prev"),
        F.sum("value").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running"),
    )
    cols = ["id", "grp", "year", "value", "rating", "no", "prev", "running"]
    assert got.schema["running"].dataType == want.schema["running"].dataType
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())
    assert got.count() == rows.count()


def test_trailing_sums_match_plain_windows(spark, rows):
    rows = rows.where("grp is not null")
    order = [F.col("year").asc_nulls_first(), F.col("id").asc()]
    numbered = number_within_groups(rows, "grp", order, "no", partitions=5)
    got = with_trailing_sums(numbered, "grp", "no", "rating", 3, "total", "n")
    frame = Window.partitionBy("grp").orderBy(*order).rowsBetween(-2, Window.currentRow)
    want = rows.select("id", F.sum("rating").over(frame).alias("total"), F.count("rating").over(frame).alias("n"))
    assert sorted(got.select("id", "total", "n").collect()) == sorted(want.collect())


def test_rows_beyond_the_range_sample(spark):
    """Many made-up rows with a wide extra column, whose range borders Spark can only sample."""
    rows = spark.range(400_000).select(
        "id",
        F.when(F.col("id") % 3 == 0, F.hash("id") % 50).otherwise(F.lit(7)).alias("grp"),
        (F.xxhash64("id") % 1000).alias("year"),
        F.sha2(F.col("id").cast("string"), 256).alias("extra"),
    )
    order = [F.col("year").asc(), F.col("id").asc()]
    got = number_within_groups(rows, "grp", order, "no", running_sum_of="id", running_sum_as="running", partitions=8)
    by_group = Window.partitionBy("grp").orderBy(*order)
    want = rows.select("*", F.row_number().over(by_group).alias("no"), F.sum("id").over(by_group).alias("running"))
    columns = ["id", "grp", "year", "extra", "no", "running"]
    digest = [F.count("*"), F.expr("bit_xor(xxhash64(id, grp, year, extra, no, running))")]
    assert got.select(columns).agg(*digest).first() == want.select(columns).agg(*digest).first()
