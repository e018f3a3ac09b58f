"""Jobs behind the dashboard: the cube of its filters, what drives returns, and titles to link by hand."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.collation import name_groups
from reelhouse.operators.near_titles import rematch_candidates
from reelhouse.plans.build import published_table, write_table
from reelhouse.plans.movie_queries import avg_rating, avg_roi, budgeted, scorecard_aggs
from reelhouse.plans.warehouse import FilmWarehouse, ReportWarehouse

#: Weight of the squared effects against the squared error.
PENALTY = 0.01


def cube(wh) -> DataFrame:
    """Measures of budgeted movies for every combination of year, genre and platform, or all of each.

    A movie enters each combination once, however many of its genres or
    listings lead there, so totals do not count it again.  Its combinations
    are spread out from one row and added up in a single aggregation.
    """
    genres = wh.bridge_movie_genres.join(name_groups(wh.dim_genres, "genre_id", "genre_name"), "genre_id")
    genres = genres.groupBy("movie_id").agg(F.collect_set(F.struct("group_id", "group_name")).alias("genres"))
    platforms = wh.bridge_movie_platforms.where("movie_id is not null").join(F.broadcast(wh.dim_platforms), "platform_id")
    platforms = platforms.groupBy("movie_id").agg(F.collect_set("platform_name").alias("platforms"))
    movies = budgeted(wh.fact_movies).select("movie_id", F.array("release_year").alias("years"), "vote_average", "roi_clean", "profit")
    movies = movies.join(genres, "movie_id", "left").join(platforms, "movie_id", "left")

    def or_all(values: str, kind: str) -> F.Column:
        """Each value of a movie, or NULL if it has none, and an entry for all."""
        entry = lambda value, whole: F.struct(F.lit(whole).alias("all"), value.cast(kind).alias("value"))
        found = F.coalesce(F.transform(values, lambda x: entry(x, False)), F.array(entry(F.lit(None), False)))
        return F.concat(found, F.array(entry(F.lit(None), True)))

    spread = movies.withColumn("year", F.explode(or_all("years", "smallint")))
    spread = spread.withColumn("genre", F.explode(or_all("genres", "struct<group_id: int, group_name: string>")))
    spread = spread.withColumn("platform", F.explode(or_all("platforms", "string")))
    keys = {
        "all_years": "year.all", "all_genres": "genre.all", "all_platforms": "platform.all",
        "release_year": "year.value", "genre_id": "genre.value.group_id", "genre_name": "genre.value.group_name",
        "platform_name": "platform.value",
    }
    cells = spread.groupBy(*(F.col(source).alias(name) for name, source in keys.items()))
    measured = cells.agg(F.count("*").alias("movies"), *scorecard_aggs())
    return measured.select(
        *(name for name in keys if name != "genre_id"), "movies", "total_profit", avg_rating().alias("avg_rating"), avg_roi().alias("avg_roi")
    )


def dashboard_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """The cube of the dashboard's filters, stored in place of an earlier one."""
    path = published_table(spark, input_dir, "dashboard_cube")
    write_table(cube(ReportWarehouse.from_folder(spark, input_dir)), path)
    return spark.read.parquet(path)


def driver_effects(wh) -> DataFrame:
    """The separate effect of budget, runtime, year, rating, franchise and each genre on the capped return.

    Ridge regression on drivers of equal spread.  Tasks add up the products
    of each movie's drivers; what reaches the Spark driver is one number for
    each two of them, and the equations are solved there.
    """
    groups = name_groups(wh.dim_genres, "genre_id", "genre_name").select("genre_id", F.concat(F.lit("genre: "), "group_name").alias("name"))
    genres = wh.bridge_movie_genres.join(groups, "genre_id").groupBy("movie_id").agg(F.collect_set("name").alias("genres"))
    series = wh.bridge_movie_collections.select("movie_id", F.lit(1.0).alias("franchise")).distinct()
    movies = wh.fact_movies.where("budget > 0 and revenue > 0 and runtime is not null and release_year is not null and vote_average is not null")
    measured = {
        "roi_capped": F.col("roi_capped"), "budget": F.ln("budget"), "runtime": F.col("runtime"),
        "release_year": F.col("release_year"), "vote_average": F.col("vote_average"),
    }
    rows = movies.select("movie_id", *(value.cast("double").alias(name) for name, value in measured.items()))
    means = rows.agg(F.count("*").alias("n"), *(F.avg(name).alias(name) for name in measured)).first()
    schema = "driver string, effect double"
    if not means["n"]:
        return wh.spark.createDataFrame([], schema)
    rows = rows.join(genres, "movie_id", "left").join(series, "movie_id", "left")

    def value(name, number) -> F.Column:
        return F.struct(F.lit(name).alias("name") if isinstance(name, str) else name.alias("name"), number.alias("x"))

    # Measured values are taken from near their mean, which keeps the sums exact enough to subtract.
    own = [value("", F.lit(1.0)), *(value(name, F.col(name) - means[name]) for name in measured)]
    own.append(value("franchise", F.coalesce("franchise", F.lit(0.0))))
    marked = F.transform(F.coalesce("genres", F.array().cast("array<string>")), lambda name: value(name, F.lit(1.0)))
    rows = rows.select(F.concat(F.array(*own), marked).alias("values"))
    each = rows.select(F.explode("values").alias("a"), "values").select("a", F.explode("values").alias("b"))
    sums = each.groupBy("a.name", F.col("b.name").alias("other")).agg(F.sum(F.col("a.x") * F.col("b.x")).alias("total")).collect()

    known = {row["name"] for row in groups.select("name").distinct().collect()}
    names = ["roi_capped", *(name for name in measured if name != "roi_capped"), "franchise", *sorted(known)]
    totals = {(row["name"], row["other"]): row["total"] / means["n"] for row in sums}
    mean = np.array([totals.get(("", name), 0.0) for name in names])
    spread = np.array([[totals.get((a, b), 0.0) for b in names] for a in names]) - np.outer(mean, mean)
    deviation = np.sqrt(np.maximum(spread.diagonal()[1:], 0.0))
    deviation[deviation < 1e-9] = np.inf
    together = spread[1:, 1:] / np.outer(deviation, deviation)
    effects = np.linalg.solve(together + PENALTY * np.eye(len(deviation)), spread[1:, 0] / deviation)
    return wh.spark.createDataFrame([(name, round(float(w), 6) + 0.0) for name, w in zip(names[1:], effects)], schema)


def profit_drivers(spark: SparkSession, input_dir: str) -> DataFrame:
    """What drives a movie's return, each effect apart from the others."""
    return driver_effects(FilmWarehouse.from_folder(spark, input_dir))


def catalog_rematch_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """The movie that each unmatched catalogue title most likely is, to raise the match rate."""
    wh = ReportWarehouse.from_folder(spark, input_dir)
    return rematch_candidates(wh.fact_streaming_movies, wh.fact_movies)
