"""Video-on-demand catalogue: cleaning, linking to movies, fact and platform bridge.

Listings are linked to movies by an exact match key -- the title
lower-cased with Unicode white space removed at both ends, and the year
with NULL read as 0 -- against the published movie fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.parsing import (
    AGE_RATINGS,
    map_age_rating,
    parse_rt_score,
    title_match_key,
    year_match_key,
)
from reelhouse.functions.rounding import ratio_half_even
from reelhouse.operators.movies import first_by_ordinal
from reelhouse.schemas import FACT_STREAMING_MOVIES

# The four platforms: id, published name, catalogue flag column and the
# fact column the flag becomes.
PLATFORMS = (
    (1, "Netflix", "netflix", "on_netflix"),
    (2, "Hulu", "hulu", "on_hulu"),
    (3, "Prime Video", "prime_video", "on_prime"),
    (4, "Disney+", "disney_plus", "on_disney"),
)
# Platform labels used by the validation breakdown report.
BREAKDOWN_LABELS = (("on_netflix", "Netflix"), ("on_hulu", "Hulu"), ("on_prime", "Prime"), ("on_disney", "Disney+"))

MATCHED, UNMATCHED = "matched", "unmatched"
# Reasons a listing is quarantined, in the order tested.
REPEATED_ID, BAD_RT_SCORE, UNKNOWN_AGE, NO_YEAR = "repeated_id", "bad_rt_score", "unknown_age", "no_year"


def dim_platforms(spark: SparkSession) -> DataFrame:
    """The platform dimension (four fixed rows)."""
    rows = [(pid, name) for pid, name, _, _ in PLATFORMS]
    return spark.createDataFrame(rows, "platform_id tinyint, platform_name string")


def clean_listings(raw: DataFrame) -> DataFrame:
    """Every listing with cleaned fields and its match key; repeats kept."""
    flags = {fact_col: F.col(raw_col).cast("tinyint") for _, _, raw_col, fact_col in PLATFORMS}
    out = raw.select(
        F.col("row_index").cast("bigint").alias("row_index"),
        F.col("streaming_id").cast("int").alias("streaming_id"),
        F.col("title"),
        F.col("release_year").cast("smallint").alias("release_year"),
        F.col("age").alias("raw_age"),
        F.col("rotten_tomatoes").alias("raw_rt"),
        map_age_rating("age").alias("age_rating"),
        parse_rt_score("rotten_tomatoes").try_cast("decimal(5,2)").alias("rt_score"),
        *[c.alias(n) for n, c in flags.items()],
    )
    count = sum((F.col(n).cast("int") for n in flags), F.lit(0))
    return out.withColumns(
        {
            "platform_count": count.cast("tinyint"),
            "k_title": title_match_key("title"),
            "k_year": year_match_key("release_year"),
        }
    )


def movie_keys(fact_with_lineage: DataFrame) -> DataFrame:
    """``(movie_id, line_no, k_title, k_year)`` of every published movie."""
    return fact_with_lineage.select(
        "movie_id",
        "line_no",
        title_match_key("title").alias("k_title"),
        year_match_key("release_year").alias("k_year"),
    )


def title_match(listings: DataFrame, keys: DataFrame) -> DataFrame:
    """Every listing against every movie with an equal key, plus unmatched listings.

    Written as an inner join (both sides can be split by adaptive skew
    handling when one key, such as an undated placeholder title, holds a
    large share of the movies) and an anti join for listings without a
    candidate, instead of one left join whose build side could not be split.
    """
    on = ["k_title", "k_year"]
    candidates = keys.select(*on, "movie_id", F.col("line_no").alias("movie_line_no"))
    matched = listings.join(candidates, on, "inner")
    unmatched = (
        listings.join(candidates.select(*on), on, "left_anti")
        .withColumn("movie_id", F.lit(None).cast("int"))
        .withColumn("movie_line_no", F.lit(None).cast("bigint"))
    )
    return matched.unionByName(unmatched)


def catalog_title_match(match: DataFrame) -> DataFrame:
    return match.select("row_index", "streaming_id", "title", "release_year", "movie_id")


def best_movie_per_key(keys: DataFrame) -> DataFrame:
    """Per match key, the movie whose kept record was delivered first."""
    return keys.groupBy("k_title", "k_year").agg(F.min_by("movie_id", "line_no").alias("movie_id"))


def fact_streaming_movies(listings: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per streaming id (first listing), linked to its best movie.

    The movie side is reduced to one row per key before the join, so a key
    shared by many movies does not fan the listing out.
    """
    firsts = listings.join(first_by_ordinal(listings, "streaming_id", "row_index"), "row_index", "left_semi")
    return link_listings(firsts, keys)


def link_listings(firsts: DataFrame, keys: DataFrame) -> DataFrame:
    """The catalogue fact from the one listing kept of each streaming id."""
    linked = firsts.join(best_movie_per_key(keys), ["k_title", "k_year"], "left")
    linked = linked.withColumn(
        "match_status", F.when(F.col("movie_id").isNotNull(), MATCHED).otherwise(UNMATCHED)
    )
    return FACT_STREAMING_MOVIES.conform(linked)


def bridge_movie_platforms(fact: DataFrame) -> DataFrame:
    """One row per title and platform whose flag is 1."""
    cols = [fact_col for _, _, _, fact_col in PLATFORMS]
    long = fact.unpivot(["streaming_id", "movie_id"], cols, "flag_col", "flag")
    platform_id = F.lit(None).cast("tinyint")
    for pid, _, _, fact_col in reversed(PLATFORMS):
        platform_id = F.when(F.col("flag_col") == fact_col, F.lit(pid).cast("tinyint")).otherwise(platform_id)
    return long.where(F.col("flag") == 1).select(
        "streaming_id", "movie_id", platform_id.alias("platform_id")
    )


def catalog_quarantine(listings: DataFrame) -> DataFrame:
    """Listings with a data problem and the first problem found."""
    firsts = first_by_ordinal(listings, "streaming_id", "row_index").withColumn("_first", F.lit(True))
    marked = listings.join(firsts, "row_index", "left")
    known_ages = list(AGE_RATINGS)
    reason = (
        F.when(F.col("_first").isNull(), REPEATED_ID)
        .when(F.col("raw_rt").isNotNull() & F.col("rt_score").isNull(), BAD_RT_SCORE)
        .when(F.col("raw_age").isNotNull() & ~F.col("raw_age").isin(*known_ages), UNKNOWN_AGE)
        .when(F.col("release_year").isNull(), NO_YEAR)
    )
    return (
        marked.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("row_index", "streaming_id", "reason")
    )


# ------------------------------------------------------------------ reports


def match_counts(listings: DataFrame, keys: DataFrame) -> DataFrame:
    """Every listing with its number of candidate movies, ``candidates`` (NULL for none).

    ``match_rows`` is how many rows :func:`title_match` has for the listing.
    Movies are counted per key before the join, so a title shared by very
    many movies costs one row instead of all its pairs.
    """
    counts = keys.groupBy("k_title", "k_year").agg(F.count("*").alias("candidates"))
    counted = listings.join(counts, ["k_title", "k_year"], "left")
    return counted.withColumn("match_rows", F.coalesce("candidates", F.lit(1).cast("bigint")))


def _total(rows: str, condition: F.Column | None = None) -> F.Column:
    counted = F.col(rows) if condition is None else F.when(condition, F.col(rows))
    return F.coalesce(F.sum(counted), F.lit(0)).cast("bigint")


def report_match_rate(counts: DataFrame) -> DataFrame:
    agg = counts.agg(
        _total("candidates").alias("matched"),
        F.count_if(F.col("candidates").isNull()).alias("unmatched"),
    )
    return agg.select(
        "matched",
        "unmatched",
        ratio_half_even(F.col("matched") * 100, F.col("matched") + F.col("unmatched"), 1).alias("match_rate_pct"),
    )


def report_catalog_coverage(counts: DataFrame) -> DataFrame:
    return counts.agg(
        _total("match_rows").alias("total_rows"),
        _total("candidates").alias("matched"),
        _total("match_rows", F.col("rt_score").isNotNull()).alias("with_rt_score"),
        _total("match_rows", F.col("age_rating").isNotNull()).alias("with_age_rating"),
        _total("match_rows", F.col("platform_count") == 1).alias("on_one_platform"),
        _total("match_rows", F.col("platform_count") >= 2).alias("on_two_or_more"),
    )


def report_platform_breakdown(counts: DataFrame) -> DataFrame:
    sums = counts.agg(*[_total("match_rows", F.col(c) == 1).alias(label) for c, label in BREAKDOWN_LABELS])
    labels = [label for _, label in BREAKDOWN_LABELS]
    return sums.unpivot([], labels, "platform_name", "listings")


def report_unmatched_sample(counts: DataFrame, n: int = 10) -> DataFrame:
    return (
        counts.where(F.col("candidates").isNull())
        .orderBy("row_index")
        .limit(n)
        .select("row_index", "title", "release_year")
    )
