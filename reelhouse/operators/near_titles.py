"""Movies for catalogue titles that found none: nearly the same title, about the same year.

Titles are compared by their letters and digits alone.  Two keys within one
inserted, deleted or replaced character meet in an index: each key is entered
whole and once for every character left out, so an equality join finds all
such pairs without comparing every title with every movie.  Movies are
counted per key and year first, so a title that thousands of movies share
costs a few rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Years that a title's and a movie's release may lie apart; an unknown year fits any.
YEARS_APART = 1


@F.pandas_udf(StringType())
def _decomposed_key(titles: pd.Series) -> pd.Series:
    def key(title: str | None) -> str | None:
        if title is None:
            return None
        found = unicodedata.normalize("NFD", title.lower())
        return "".join(c for c in found if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")

    return titles.map(key)


def title_key(title: str) -> Column:
    """A title's letters and decimal digits, lower-cased and without accents; NULL if it has none.

    Only titles with other than ASCII characters leave the JVM.
    """
    plain = F.col(title).rlike(r"^\p{ASCII}*$")
    key = F.when(plain, F.regexp_replace(F.lower(title), "[^a-z0-9]", "")).otherwise(_decomposed_key(F.when(~plain, F.col(title))))
    return F.nullif(key, F.lit(""))


def _index_entries(key: str, inserted: str, deleted: str) -> Column:
    """Hashes by which a key meets those within one edit.

    ``whole`` finds equal keys and ``replaced`` those that differ in the
    character left out at the same place.  A key that has one character more
    than another meets it under the other's name for its whole text.
    """
    cut = lambda i: F.concat(F.substring(key, F.lit(1), i - 1), F.substring(F.col(key), i + 1, F.length(key)))
    places = F.sequence(F.lit(1), F.length(key))
    return F.concat(
        F.array(F.xxhash64(F.lit("whole"), key), F.xxhash64(F.lit(inserted), key)),
        F.transform(places, lambda i: F.xxhash64(F.lit(deleted), cut(i))),
        F.transform(places, lambda i: F.xxhash64(F.lit("replaced"), cut(i), i)),
    )


def near_keys(titles: DataFrame, movies: DataFrame) -> DataFrame:
    """``title_key``, ``movie_key`` and ``edits`` (0 or 1) of all keys within one edit of each other.

    Both tables have distinct values in a column ``key``.
    """
    a = titles.select(F.col("key").alias("title_key"), F.explode(_index_entries("key", "longer", "shorter")).alias("entry"))
    b = movies.select(F.col("key").alias("movie_key"), F.explode(_index_entries("key", "shorter", "longer")).alias("entry"))
    pairs = a.join(b, "entry").select("title_key", "movie_key", F.levenshtein("title_key", "movie_key", 1).alias("edits"))
    return pairs.where("edits >= 0").distinct()


def rematch_candidates(listings: DataFrame, fact: DataFrame) -> DataFrame:
    """For each unmatched catalogue title with a near movie: how many there are, and the best.

    The best movie has the fewest edits, then the smallest difference in
    years (unknown last), then the smallest id.
    """
    wanted = listings.where(F.col("movie_id").isNull()).select("streaming_id", "title", "release_year", title_key("title").alias("title_key"))
    keyed = fact.select("movie_id", "title", "release_year", title_key("title").alias("movie_key")).where("movie_key is not null")
    per_year = keyed.groupBy("movie_key", F.col("release_year").alias("movie_year")).agg(
        F.count("*").alias("n"), F.min("movie_id").alias("movie_id"), F.min_by("title", "movie_id").alias("movie_title")
    )
    asked = wanted.where("title_key is not null").select("title_key", "release_year").distinct()
    pairs = near_keys(asked.select(F.col("title_key").alias("key")).distinct(), per_year.select(F.col("movie_key").alias("key")).distinct())
    apart = F.abs(F.col("release_year").cast("int") - F.col("movie_year").cast("int"))
    found = asked.join(pairs, "title_key").join(per_year, "movie_key").where(F.coalesce(apart, F.lit(0)) <= YEARS_APART)
    order = F.struct("edits", F.coalesce(apart, F.lit(YEARS_APART + 1)), "movie_id")
    best = found.groupBy("title_key", "release_year").agg(
        F.sum("n").alias("candidates"), F.min_by(F.struct("movie_id", "movie_title", "movie_year", "edits"), order).alias("best")
    )
    best = best.select(F.col("title_key").alias("key"), F.col("release_year").alias("year"), "candidates", "best")
    same = (F.col("title_key") == F.col("key")) & F.col("release_year").eqNullSafe(F.col("year"))
    return wanted.join(best, same).select(
        "streaming_id", "title", "release_year", "candidates", "best.movie_id", "best.movie_title", "best.movie_year",
        F.col("best.edits").cast("int").alias("title_edits"),
    )
