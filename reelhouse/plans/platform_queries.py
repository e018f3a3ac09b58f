"""Analytical reports over the catalogue tables of the warehouse.

The platform bridge is joined to the four-row platform dimension (a
broadcast with a fixed size), to the catalogue fact by streaming id and,
for movie figures, to the movie fact by the catalogue fact's movie id.
Only four platforms exist, so per-platform windows filter directly on
the rank: Spark then keeps at most ``k`` rows per platform inside each
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.collation import collated
from reelhouse.functions.rounding import mean_half_up, ratio_half_up
from reelhouse.plans.movie_queries import avg_rating, avg_roi, scorecard_aggs, share_pct, with_name_groups


def _on_platforms(wh) -> DataFrame:
    platforms = F.broadcast(wh.dim_platforms)
    return wh.bridge_movie_platforms.select("streaming_id", "platform_id").join(platforms, "platform_id")


def _with_titles(wh) -> DataFrame:
    return _on_platforms(wh).join(wh.fact_streaming_movies, "streaming_id")


def _with_movies(wh) -> DataFrame:
    titles = _with_titles(wh).select("platform_id", "platform_name", "streaming_id", "movie_id")
    return titles.join(wh.fact_movies, "movie_id")


def catalog_size(wh) -> DataFrame:
    """Catalogue titles per platform."""
    return (
        _on_platforms(wh)
        .groupBy("platform_id", "platform_name")
        .agg(F.count("*").alias("title_count"))
        .orderBy(F.col("title_count").desc(), "platform_id")
        .select("platform_name", "title_count")
    )


def exclusivity(wh) -> DataFrame:
    """Titles on exactly one platform versus all others (including none)."""
    kind = F.when(F.col("platform_count") == 1, "Exclusive").otherwise("Multi-platform")
    return (
        wh.fact_streaming_movies.groupBy(kind.alias("availability_type"))
        .agg(F.count("*").alias("title_count"))
        .orderBy("availability_type")
    )


def score_by_platform(wh) -> DataFrame:
    """Scored titles per platform and their exact mean critics' score."""
    rows = _with_titles(wh).where(F.col("rt_score").isNotNull())
    agg = rows.groupBy("platform_id", "platform_name").agg(
        F.count("*").alias("titles"), F.sum("rt_score").alias("_s"), F.count("rt_score").alias("_n")
    )
    return (
        agg.withColumn("avg_rt_score", mean_half_up(F.col("_s"), F.col("_n"), 2, 2))
        .orderBy(F.col("avg_rt_score").desc(), "platform_id")
        .select("platform_name", "titles", "avg_rt_score")
    )


def age_mix(wh) -> DataFrame:
    """Titles per platform and age rating."""
    rows = _with_titles(wh).where(F.col("age_rating").isNotNull())
    return (
        rows.groupBy("platform_id", "platform_name", "age_rating")
        .agg(F.count("*").alias("title_count"))
        .orderBy("platform_id", F.col("title_count").desc(), "age_rating")
        .select("platform_name", "age_rating", "title_count")
    )


def top_titles(wh, k: int = 10) -> DataFrame:
    """The ``k`` best critic-scored titles on each platform."""
    rows = _with_titles(wh).where(F.col("rt_score").isNotNull())
    w = Window.partitionBy("platform_id").orderBy(
        F.col("rt_score").desc(),
        F.col("release_year").desc_nulls_last(),
        collated("title").asc(),
        F.col("streaming_id").asc(),
    )
    return (
        rows.withColumn("platform_rank", F.row_number().over(w))
        .where(F.col("platform_rank") <= k)
        .orderBy("platform_id", "platform_rank")
        .select("platform_name", "title", "release_year", "rt_score", "platform_rank")
    )


def platform_performance(wh) -> DataFrame:
    """Linked titles per platform with their movies' rating, return and profit."""
    agg = _with_movies(wh).groupBy("platform_id", "platform_name").agg(
        F.countDistinct("streaming_id").alias("matched_titles"), *scorecard_aggs()
    )
    return (
        agg.select(
            "platform_id",
            "platform_name",
            "matched_titles",
            avg_rating().alias("avg_tmdb_rating"),
            avg_roi().alias("avg_roi"),
            "total_profit",
        )
        .orderBy(F.col("total_profit").desc_nulls_last(), "platform_id")
        .drop("platform_id")
    )


def _platform_genres(wh) -> DataFrame:
    rows = _with_movies(wh).select("platform_id", "platform_name", "movie_id").join(wh.bridge_movie_genres, "movie_id")
    rows = with_name_groups(rows, wh.dim_genres, "genre_id", "genre_name", "genre")
    return rows.groupBy("platform_id", "platform_name", "genre_gid", "genre_name").agg(
        F.countDistinct("movie_id").alias("movie_count")
    )


def platform_genre_mix(wh) -> DataFrame:
    """Distinct linked movies per platform and genre."""
    return (
        _platform_genres(wh)
        .orderBy("platform_id", F.col("movie_count").desc(), "genre_gid")
        .select("platform_name", "genre_name", "movie_count")
    )


def top_platform_genres(wh, k: int = 3) -> DataFrame:
    """The leading genres of each platform by linked movies, ties kept (dense rank)."""
    w = Window.partitionBy("platform_id").orderBy(F.col("movie_count").desc())
    return (
        _platform_genres(wh)
        .withColumn("genre_rank", F.dense_rank().over(w))
        .where(F.col("genre_rank") <= k)
        .orderBy("platform_id", "genre_rank", "genre_gid")
        .select("platform_name", "genre_name", "movie_count", "genre_rank")
    )


def platform_year_trend(wh, since: int = 1980) -> DataFrame:
    """Linked movies per platform and movie release year since ``since``."""
    rows = _with_movies(wh).where(F.col("release_year") >= since)
    agg = rows.groupBy("platform_id", "platform_name", "release_year").agg(
        F.countDistinct("movie_id").alias("movie_count"), *scorecard_aggs()
    )
    return (
        agg.select(
            "platform_id",
            "platform_name",
            "release_year",
            "movie_count",
            avg_rating().alias("avg_rating"),
            avg_roi().alias("avg_roi"),
        )
        .orderBy("platform_id", "release_year")
        .drop("platform_id")
    )


def platform_unmatched_by_year(wh) -> DataFrame:
    """Per platform and listed release year: titles, unlinked titles and their share.

    Shows where linking catalogue titles to movies fails, so that title
    and year cleaning can be aimed at the platforms and years that lose
    the most titles.  Titles without a year form their own row.
    """
    rows = _with_titles(wh)
    agg = rows.groupBy("platform_id", "platform_name", "release_year").agg(
        F.count("*").alias("titles"),
        F.count_if(F.col("movie_id").isNull()).alias("unmatched_titles"),
    )
    return (
        agg.withColumn("unmatched_pct", share_pct(F.col("unmatched_titles"), F.col("titles")))
        .orderBy("platform_id", F.col("release_year").asc_nulls_first())
        .select("platform_name", "release_year", "titles", "unmatched_titles", "unmatched_pct")
    )


def platform_profit_share(wh) -> DataFrame:
    """Each platform's total linked-movie profit and its share of all platforms'."""
    rows = _with_movies(wh).where(F.col("profit").isNotNull())
    agg = rows.groupBy("platform_id", "platform_name").agg(F.sum("profit").alias("total_profit"))
    grand = F.sum("total_profit").over(Window.partitionBy())
    return (
        agg.withColumn("profit_share_pct", share_pct(F.col("total_profit"), grand))
        .orderBy(F.col("total_profit").desc(), "platform_id")
        .select("platform_name", "total_profit", "profit_share_pct")
    )


def top_platform_movies(wh, k: int = 5) -> DataFrame:
    """The ``k`` most profitable linked movies on each platform."""
    rows = _with_movies(wh).where(F.col("profit").isNotNull())
    w = Window.partitionBy("platform_id").orderBy(
        F.col("profit").desc(), F.col("movie_id").asc(), F.col("streaming_id").asc()
    )
    return (
        rows.withColumn("movie_rank", F.row_number().over(w))
        .where(F.col("movie_rank") <= k)
        .orderBy("platform_id", "movie_rank")
        .select("platform_name", "title", "release_year", "profit", "movie_rank")
    )


def platform_overlap(wh) -> DataFrame:
    """Titles by the number of platforms carrying them, with their catalogue share."""
    counts = wh.fact_streaming_movies.groupBy("platform_count").agg(F.count("*").alias("title_count"))
    total = F.sum("title_count").over(Window.partitionBy())
    return (
        counts.withColumn("pct_of_catalog", ratio_half_up(F.col("title_count") * F.lit(100), total, 2))
        .orderBy("platform_count")
        .select("platform_count", "title_count", "pct_of_catalog")
    )
