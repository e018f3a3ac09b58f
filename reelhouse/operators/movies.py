"""Movie records: parsing, return metrics, the return cap, keep-first and the fact.

Rules applied to ``movies_metadata``:

* ``movie_id`` is the id, when it is a decimal numeral, truncated to an
  int; records without one are set aside as ``bad_id``.
* ``profit = revenue - budget``; zero budgets and revenues are real.
* when ``budget > 0``: ``roi = revenue / budget`` (a gross multiple),
  ``roi_clean = roi`` if ``roi <= 100`` and
  ``rating_per_million_budget = vote_average / (budget / 1e6)``.
* the cap is the linearly interpolated 95th percentile of ``roi`` over
  every record with a valid id, repeats included; ``roi_capped`` clips
  ``roi`` at the cap and ``roi_outlier_flag`` marks ``roi > cap``.
* one record per movie id survives -- the one delivered first (smallest
  ``line_no``) -- and it is dropped when its title is blank or its id is
  deny-listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.parsing import blank_to_null, parse_movie_id, parse_number, parse_release_date
from reelhouse.operators.quantiles import Percentile, approx_percentile, exact_percentile
from reelhouse.schemas import FACT_MOVIES

ROI_CAP_QUANTILE = 0.95
MAX_CLEAN_ROI = 100.0

# Reasons a raw movie record does not reach the fact, in the order tested.
BAD_ID, DUPLICATE_ID, DENYLISTED, NO_TITLE = "bad_id", "duplicate_id", "denylisted", "no_title"


def parse_movies(raw: DataFrame) -> DataFrame:
    """Every raw movie record with typed fields and the cap-free metrics."""
    parsed = raw.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("id").alias("raw_id"),
        parse_movie_id("id").alias("movie_id"),
        F.col("title"),
        parse_release_date("release_date").alias("release_date"),
        parse_number("runtime").alias("runtime"),
        parse_number("budget").alias("budget"),
        parse_number("revenue").alias("revenue"),
        parse_number("vote_average").alias("vote_average"),
        parse_number("vote_count").alias("vote_count"),
        parse_number("popularity").alias("popularity"),
        F.col("poster_path"),
        F.col("overview"),
        F.col("original_language"),
    )
    return with_return_metrics(parsed)


def with_return_metrics(df: DataFrame) -> DataFrame:
    """Add profit, roi, roi_clean and rating_per_million_budget (doubles)."""
    budgeted = F.col("budget") > 0
    roi = F.when(budgeted, F.try_divide(F.col("revenue"), F.col("budget")))
    return df.withColumns(
        {
            "profit": F.col("revenue") - F.col("budget"),
            "roi": roi,
        }
    ).withColumns(
        {
            "roi_clean": F.when(F.col("roi") <= MAX_CLEAN_ROI, F.col("roi")),
            "rating_per_million_budget": F.when(
                budgeted, F.try_divide(F.col("vote_average"), F.col("budget") / F.lit(1_000_000.0))
            ),
        }
    )


def valid_movies(raw: DataFrame) -> DataFrame:
    """Parsed records that carry a valid movie id, repeats included."""
    return parse_movies(raw).where(F.col("movie_id").isNotNull())


def roi_cap(raw: DataFrame, q: float = ROI_CAP_QUANTILE) -> Percentile:
    """Exact cap: interpolated ``q`` quantile of roi over all valid-id records."""
    return exact_percentile(valid_movies(raw), "roi", q)


def roi_cap_approx(raw: DataFrame, q: float = ROI_CAP_QUANTILE, accuracy: int = 10000) -> DataFrame:
    """One row ``(roi_cap_approx, rows_used)``; rank error at most ``N / accuracy``."""
    approx = approx_percentile(valid_movies(raw), "roi", q, accuracy)
    return approx.select(F.col("value").alias("roi_cap_approx"), "rows_used")


def capped(df: DataFrame, cap: float | None) -> DataFrame:
    """Add roi_capped and roi_outlier_flag for a given cap (``None``: no roi at all)."""
    cap_col = F.lit(cap).cast("double")
    return df.withColumns(
        {
            "roi_capped": F.when(F.col("roi").isNotNull(), F.least(F.col("roi"), cap_col)),
            "roi_outlier_flag": F.when(F.col("roi") > cap_col, 1).otherwise(0),
        }
    )


def movie_metrics(raw: DataFrame, cap: float | None) -> DataFrame:
    """Unrounded metrics of every valid-id record, repeats included."""
    return capped(valid_movies(raw), cap).select(
        "line_no",
        "movie_id",
        "budget",
        "revenue",
        "profit",
        "roi",
        "roi_clean",
        "roi_capped",
        F.col("roi_outlier_flag").cast("int").alias("roi_outlier_flag"),
        "rating_per_million_budget",
    )


def first_by_ordinal(df: DataFrame, key: str, ordinal: str) -> DataFrame:
    """The ordinals of the first row per key, as a one-column frame.

    A hash aggregate with map-side partial aggregation, so a key that
    holds a third of all rows is reduced inside each task before the
    shuffle; joining back on the (unique) ordinal keeps the wide rows
    evenly spread.
    """
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(ordinal).alias(ordinal)).select(ordinal)


def movie_rows(raw: DataFrame, denylist: DataFrame, cap: float | None) -> DataFrame:
    """Every raw record with its metrics and ``reason`` (NULL when it is kept)."""
    parsed = capped(parse_movies(raw), cap)
    firsts = first_by_ordinal(parsed, "movie_id", "line_no").withColumn("_first", F.lit(True))
    denied = denylist.select(F.col("movie_id").cast("bigint").alias("_denied_id")).distinct()
    rows = parsed.join(firsts, "line_no", "left")
    rows = rows.join(denied, rows["movie_id"].cast("bigint") == denied["_denied_id"], "left")
    reason = (
        F.when(F.col("movie_id").isNull(), BAD_ID)
        .when(F.col("_first").isNull(), DUPLICATE_ID)
        .when(F.col("_denied_id").isNotNull(), DENYLISTED)
        .when(blank_to_null("title").isNull(), NO_TITLE)
    )
    return rows.withColumn("reason", reason).drop("_first", "_denied_id")


def _round_to(col: str, ddl: str) -> Column:
    return F.round(F.col(col), 0).try_cast(ddl)


def conform_fact(rows: DataFrame) -> DataFrame:
    """Round kept records to the published column types (half away from zero).

    Keeps ``line_no`` as the last column; :data:`FACT_MOVIES` projects it away.
    """
    out = rows.select(
        F.col("movie_id"),
        blank_to_null("title").alias("title"),
        F.col("release_date"),
        F.year("release_date").cast("smallint").alias("release_year"),
        _round_to("runtime", "int").alias("runtime"),
        _round_to("budget", "bigint").alias("budget"),
        _round_to("revenue", "bigint").alias("revenue"),
        _round_to("profit", "bigint").alias("profit"),
        F.col("roi").try_cast("decimal(18,6)").alias("roi"),
        F.col("roi_clean").try_cast("decimal(18,6)").alias("roi_clean"),
        F.col("roi_capped").try_cast("decimal(18,6)").alias("roi_capped"),
        F.col("roi_outlier_flag").cast("tinyint").alias("roi_outlier_flag"),
        F.col("vote_average").try_cast("decimal(4,2)").alias("vote_average"),
        _round_to("vote_count", "int").alias("vote_count"),
        F.col("popularity").try_cast("decimal(14,6)").alias("popularity"),
        F.col("rating_per_million_budget").try_cast("decimal(18,6)").alias("rating_per_million_budget"),
        blank_to_null("poster_path").alias("poster_path"),
        blank_to_null("overview").alias("overview"),
        F.col("original_language"),
        F.col("line_no"),
    )
    return out


def fact_movies_with_lineage(rows: DataFrame) -> DataFrame:
    """Published fact columns plus the ``line_no`` of the kept record."""
    return conform_fact(rows.where(F.col("reason").isNull()))


def fact_movies(rows: DataFrame) -> DataFrame:
    """The movie fact: one row per movie id in the published schema."""
    return FACT_MOVIES.conform(fact_movies_with_lineage(rows))


def movie_quarantine(rows: DataFrame) -> DataFrame:
    """Raw records that do not reach the fact, with the first reason that applies."""
    return rows.where(F.col("reason").isNotNull()).select(
        "line_no", "raw_id", "movie_id", "reason"
    )


def roi_outliers(fact: DataFrame) -> DataFrame:
    """Fact rows whose roi is above the cap."""
    return fact.where(F.col("roi_outlier_flag") == 1).select(
        "movie_id", "title", "budget", "revenue", "roi", "roi_capped"
    )
