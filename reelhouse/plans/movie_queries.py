"""Analytical reports over the movie tables of the warehouse.

Every function takes a warehouse (anything with the table attributes of
:class:`~reelhouse.plans.warehouse.FilmWarehouse`) and returns a lazy,
ordered ``DataFrame``.  Conventions:

* *budgeted* means ``budget > 0``; *priced* means budgeted with a profit.
* means are exact means of the stored decimals, rounded half away from
  zero to 2 places; shares are percentages rounded the same way.
* names are grouped ignoring case, accents and trailing spaces, over the
  rows the report joins, and shown as the name of the group's smallest id.
* ties in every "top" list are broken by the smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.collation import collated, name_groups, name_in
from reelhouse.functions.rounding import decimal_half_up, mean_half_up, ratio_half_up
from reelhouse.operators.sequence import number_within_groups, with_trailing_sums

# Franchises followed by the running-profit report unless others are named.
DEFAULT_FRANCHISES = (
    "The Lantern River Collection",
    "The Winter Midnight Collection",
    "The Ferry Archive Collection",
    "The Salt Northern Collection",
    "The Shore Station Collection",
)
# Actors followed by the rolling-rating report unless others are named.
DEFAULT_ACTORS = (
    "Oskel T. Marford",
    "Émile Lunton",
    "Mirela E. Belcrest",
    "Soren Salcrest",
    "Anaïs Belstone-Lunwyn",
)


# ----------------------------------------------------------------- helpers


def budgeted(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("budget") > 0)


def priced(fact: DataFrame) -> DataFrame:
    return fact.where((F.col("budget") > 0) & F.col("profit").isNotNull())


def scorecard_aggs() -> list:
    """Buffers for exact mean rating and mean return, and total profit."""
    return [
        F.sum("vote_average").alias("_rating_sum"),
        F.count("vote_average").alias("_rating_n"),
        F.sum("roi_clean").alias("_roi_sum"),
        F.count("roi_clean").alias("_roi_n"),
        F.sum("profit").alias("total_profit"),
    ]


def avg_rating() -> F.Column:
    return mean_half_up(F.col("_rating_sum"), F.col("_rating_n"), 2, 2)


def avg_roi() -> F.Column:
    return mean_half_up(F.col("_roi_sum"), F.col("_roi_n"), 6, 2)


def with_name_groups(
    rows: DataFrame, dim: DataFrame, id_col: str, name_col: str, prefix: str, present_in: DataFrame | None = None
) -> DataFrame:
    """Attach ``{prefix}_gid`` and ``{prefix}_name`` to joined rows.

    Groups are formed over the ids present in ``rows`` only, so the shown
    name is that of the smallest id among the rows being reported.
    ``present_in`` may name a smaller plan holding the same ids (the rows
    before other groups were attached), so the ids are not collected from
    a plan that already repeats the report's joins.
    """
    source = rows if present_in is None else present_in
    present = dim.join(source.select(id_col).distinct(), id_col, "left_semi")
    groups = name_groups(present, id_col, name_col).withColumnsRenamed(
        {"group_id": f"{prefix}_gid", "group_name": f"{prefix}_name"}
    )
    return rows.join(groups, id_col)


def share_pct(part: F.Column, total: F.Column) -> F.Column:
    """``100 * part / total`` rounded to 2 places; NULL when total is 0 or NULL."""
    return ratio_half_up(part * F.lit(100), total, 2)


# ------------------------------------------------------------------- tops


def top_profit(wh, n: int = 20) -> DataFrame:
    """The ``n`` most profitable movies; zero budgets count."""
    return (
        wh.fact_movies.where(F.col("profit").isNotNull())
        .orderBy(F.col("profit").desc(), F.col("movie_id").asc())
        .limit(n)
        .select(
            "title",
            "release_year",
            "budget",
            "revenue",
            "profit",
            decimal_half_up(F.col("roi_clean"), 2).alias("roi"),
            "vote_average",
        )
    )


def top_roi(wh, n: int = 20, min_budget: int = 100_000) -> DataFrame:
    """The ``n`` movies with the highest clean return among budgets >= ``min_budget``."""
    return (
        wh.fact_movies.where(F.col("roi_clean").isNotNull() & (F.col("budget") >= min_budget))
        .orderBy(F.col("roi_clean").desc(), F.col("movie_id").asc())
        .limit(n)
        .select(
            "title",
            "release_year",
            "budget",
            "revenue",
            decimal_half_up(F.col("roi_clean"), 2).alias("roi"),
            "vote_average",
        )
    )


def yearly_trend(wh, since: int = 1980) -> DataFrame:
    """Budgeted movies per release year since ``since``."""
    rows = budgeted(wh.fact_movies).where(F.col("release_year") >= since)
    return (
        rows.groupBy("release_year")
        .agg(F.count("*").alias("movies_released"), *scorecard_aggs())
        .select(
            "release_year",
            "movies_released",
            "total_profit",
            avg_roi().alias("avg_roi"),
            avg_rating().alias("avg_rating"),
        )
        .orderBy("release_year")
    )


# ----------------------------------------------------------------- genres


def _genre_groups(wh) -> DataFrame:
    rows = budgeted(wh.fact_movies).join(wh.bridge_movie_genres, "movie_id")
    rows = with_name_groups(rows, wh.dim_genres, "genre_id", "genre_name", "genre")
    return rows.groupBy("genre_gid", "genre_name").agg(
        F.countDistinct("movie_id").alias("movie_count"), *scorecard_aggs()
    )


def genre_performance(wh) -> DataFrame:
    """Per genre: budgeted movies, mean rating, mean return and total profit."""
    return (
        _genre_groups(wh)
        .select(
            "genre_name",
            "movie_count",
            avg_rating().alias("avg_rating"),
            avg_roi().alias("avg_roi"),
            "total_profit",
            "genre_gid",
        )
        .orderBy(F.col("total_profit").desc_nulls_last(), "genre_gid")
        .drop("genre_gid")
    )


def genre_ranking(wh) -> DataFrame:
    """Genres ranked by rounded mean return and by total profit, with profit shares.

    One row per genre goes through the unpartitioned windows.
    """
    g = _genre_groups(wh).select(
        "genre_gid", "genre_name", "movie_count", avg_roi().alias("avg_roi"), "total_profit"
    )
    everything = Window.partitionBy()
    ranked = g.select(
        "genre_name",
        "movie_count",
        "avg_roi",
        "total_profit",
        F.rank().over(Window.orderBy(F.col("avg_roi").desc_nulls_last())).alias("roi_rank"),
        F.rank().over(Window.orderBy(F.col("total_profit").desc_nulls_last())).alias("profit_rank"),
        F.sum("total_profit").over(everything).alias("grand_total_profit"),
        "genre_gid",
    )
    return (
        ranked.withColumn("profit_share_pct", share_pct(F.col("total_profit"), F.col("grand_total_profit")))
        .orderBy("profit_rank", "genre_gid")
        .drop("genre_gid")
    )


# ------------------------------------------------------------- franchises


def top_franchises(wh, min_movies: int = 2, n: int = 20) -> DataFrame:
    """The ``n`` most profitable franchises with at least ``min_movies`` priced movies."""
    rows = priced(wh.fact_movies).join(wh.bridge_movie_collections, "movie_id")
    rows = with_name_groups(rows, wh.dim_collections, "collection_id", "collection_name", "coll")
    agg = rows.groupBy("coll_gid", "coll_name").agg(
        F.countDistinct("movie_id").alias("movies_in_franchise"),
        *scorecard_aggs(),
        F.min("release_year").alias("first_movie"),
        F.max("release_year").alias("last_movie"),
    )
    return (
        agg.where(F.col("movies_in_franchise") >= min_movies)
        .orderBy(F.col("total_profit").desc(), F.col("coll_gid").asc())
        .limit(n)
        .select(
            F.col("coll_name").alias("collection_name"),
            "movies_in_franchise",
            "total_profit",
            avg_roi().alias("avg_roi"),
            avg_rating().alias("avg_rating"),
            "first_movie",
            "last_movie",
        )
    )


def franchise_running_profit(wh, names=DEFAULT_FRANCHISES) -> DataFrame:
    """Each listed franchise's movies in release order with running total profit."""
    chosen = wh.dim_collections.where(name_in("collection_name", list(names)))
    rows = wh.fact_movies.join(wh.bridge_movie_collections, "movie_id").join(
        chosen.select("collection_id"), "collection_id", "left_semi"
    )
    rows = with_name_groups(rows, chosen, "collection_id", "collection_name", "coll")
    numbered = number_within_groups(
        rows,
        "coll_gid",
        [F.col("release_year").asc_nulls_first(), F.col("movie_id").asc()],
        "movie_number_in_franchise",
        running_sum_of="profit",
        running_sum_as="running_franchise_profit",
    )
    return numbered.select(
        F.col("coll_name").alias("collection_name"),
        "movie_number_in_franchise",
        "title",
        "release_year",
        "profit",
        "running_franchise_profit",
    ).orderBy("collection_name", "movie_number_in_franchise")


def _numbered_sequels(wh) -> DataFrame:
    rows = wh.fact_movies.join(wh.bridge_movie_collections, "movie_id")
    rows = with_name_groups(rows, wh.dim_collections, "collection_id", "collection_name", "coll")
    return number_within_groups(
        rows,
        "coll_gid",
        [F.col("release_year").asc_nulls_first(), collated("title").asc_nulls_first(), F.col("movie_id").asc()],
        "sequel_no",
        previous_of="vote_average",
        previous_as="prev_rating",
    )


def sequel_rating_drift(wh) -> DataFrame:
    """Every franchise's movies in order with the rating change from the previous one."""
    return (
        _numbered_sequels(wh)
        .select(
            F.col("coll_name").alias("collection_name"),
            "sequel_no",
            "title",
            "release_year",
            "vote_average",
            "prev_rating",
        )
        .withColumn(
            "rating_change_vs_previous",
            (F.col("vote_average") - F.col("prev_rating")).cast("decimal(5,2)"),
        )
        .orderBy("collection_name", "sequel_no")
    )


def franchise_rating_trend(wh, min_rated: int = 3) -> DataFrame:
    """Per franchise, the least-squares trend of rating over release year.

    ``rating_change_per_year`` is the slope of ``vote_average`` against
    ``release_year`` over the franchise's rated, dated movies; a negative
    slope marks a franchise whose later movies are rated lower.  Only
    franchises with at least ``min_rated`` such movies are kept.  The fit
    is made of built-in regression aggregates, which combine partially
    before the shuffle, so a franchise with very many movies costs no more
    than a small one.
    """
    rows = wh.fact_movies.where(F.col("vote_average").isNotNull() & F.col("release_year").isNotNull())
    rows = rows.join(wh.bridge_movie_collections, "movie_id")
    rows = with_name_groups(rows, wh.dim_collections, "collection_id", "collection_name", "coll")
    y = F.col("vote_average").cast("double")
    x = F.col("release_year").cast("double")
    agg = rows.groupBy("coll_gid", "coll_name").agg(
        F.count("*").alias("rated_movies"),
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
        F.regr_slope(y, x).alias("rating_change_per_year"),
        F.regr_r2(y, x).alias("r_squared"),
        F.sum("vote_average").alias("_rating_sum"),
        F.count("vote_average").alias("_rating_n"),
    )
    return (
        agg.where(F.col("rated_movies") >= min_rated)
        .select(
            F.col("coll_name").alias("collection_name"),
            "rated_movies",
            "first_year",
            "last_year",
            avg_rating().alias("avg_rating"),
            "rating_change_per_year",
            "r_squared",
        )
        .orderBy(F.col("rating_change_per_year").asc_nulls_last(), "collection_name")
    )


def franchise_sequel_trend(wh, min_movies: int = 3) -> DataFrame:
    """Per franchise, the least-squares trend of rating over sequel number.

    Unrated movies keep their numbers but are not fitted; franchises with
    fewer than ``min_movies`` rated ones are left out.
    """
    rated = _numbered_sequels(wh).where(F.col("vote_average").isNotNull())
    y, x = F.col("vote_average").cast("double"), F.col("sequel_no").cast("double")
    fitted = rated.groupBy("coll_gid", F.col("coll_name").alias("collection_name")).agg(
        F.count("*").alias("rated_movies"),
        F.round(F.regr_slope(y, x), 6).alias("rating_slope"),
        F.round(F.when(F.min(y) == F.max(y), 1.0).otherwise(F.regr_r2(y, x)), 6).alias("r_squared"),
    )
    return fitted.where(F.col("rated_movies") >= min_movies).drop("coll_gid").orderBy("rating_slope", "collection_name")


def language_performance(wh) -> DataFrame:
    """Per original language: budgeted movies, mean rating, mean return and total profit."""
    groups = budgeted(wh.fact_movies).groupBy(collated("original_language").alias("_language"))
    totals = groups.agg(
        F.min_by("original_language", "movie_id").alias("original_language"),
        F.count("*").alias("movie_count"),
        *scorecard_aggs(),
    )
    return totals.select(
        "original_language", "movie_count", avg_rating().alias("avg_rating"), avg_roi().alias("avg_roi"), "total_profit"
    ).orderBy(F.col("total_profit").desc_nulls_last(), "original_language")


# ----------------------------------------------------------------- people


def _director_rows(wh) -> DataFrame:
    return priced(wh.fact_movies).join(wh.bridge_movie_directors, "movie_id")


def _lead_rows(wh, max_order: int, fact: DataFrame) -> DataFrame:
    cast = wh.bridge_movie_cast.where(F.col("cast_order") <= max_order).select("movie_id", "person_id")
    return cast.join(fact, "movie_id")


def _people_scorecard(rows: DataFrame, wh, min_movies: int, n: int, label: str, count_col: str) -> DataFrame:
    rows = with_name_groups(rows, wh.dim_people, "person_id", "person_name", "person")
    agg = rows.groupBy("person_gid", "person_name").agg(
        F.countDistinct("movie_id").alias(count_col), *scorecard_aggs()
    )
    scored = agg.where(F.col(count_col) >= min_movies).withColumns(
        {"avg_rating": avg_rating(), "avg_roi": avg_roi()}
    )
    return (
        scored.orderBy(F.col("avg_rating").desc_nulls_last(), F.col("person_gid").asc())
        .limit(n)
        .select(F.col("person_name").alias(label), count_col, "avg_rating", "avg_roi", "total_profit")
    )


def _people_by_id(rows: DataFrame, wh, min_movies: int, n: int, label: str, count_col: str) -> DataFrame:
    agg = rows.groupBy("person_id").agg(F.countDistinct("movie_id").alias(count_col), *scorecard_aggs())
    scored = agg.where(F.col(count_col) >= min_movies).withColumns(
        {"avg_rating": avg_rating(), "avg_roi": avg_roi()}
    )
    top = scored.orderBy(F.col("avg_rating").desc_nulls_last(), F.col("person_id").asc()).limit(n)
    named = top.join(wh.dim_people, "person_id", "left")
    return named.select(
        "person_id",
        F.col("person_name").alias(label),
        count_col,
        "avg_rating",
        "avg_roi",
        "total_profit",
    ).orderBy(F.col("avg_rating").desc_nulls_last(), F.col("person_id").asc())


def top_directors(wh, min_movies: int = 5, n: int = 20) -> DataFrame:
    """Best-rated director names with at least ``min_movies`` priced movies."""
    return _people_scorecard(_director_rows(wh), wh, min_movies, n, "director", "movies_directed")


def top_directors_by_id(wh, min_movies: int = 5, n: int = 20) -> DataFrame:
    """As :func:`top_directors`, but each person id on its own."""
    return _people_by_id(_director_rows(wh), wh, min_movies, n, "director", "movies_directed")


def top_lead_actors(wh, max_order: int = 2, min_movies: int = 5, n: int = 20) -> DataFrame:
    """Best-rated lead actor names (billed within ``max_order``) with enough priced movies."""
    rows = _lead_rows(wh, max_order, priced(wh.fact_movies))
    return _people_scorecard(rows, wh, min_movies, n, "actor", "movies")


def top_lead_actors_by_id(wh, max_order: int = 2, min_movies: int = 5, n: int = 20) -> DataFrame:
    """As :func:`top_lead_actors`, but each person id on its own."""
    rows = _lead_rows(wh, max_order, priced(wh.fact_movies))
    return _people_by_id(rows, wh, min_movies, n, "actor", "movies")


def directors_by_genre(wh, min_movies: int = 3, k: int = 3) -> DataFrame:
    """Within each genre, the top ``k`` director names by rounded mean rating (ties kept)."""
    base = _director_rows(wh).join(wh.bridge_movie_genres, "movie_id")
    rows = with_name_groups(base, wh.dim_people, "person_id", "person_name", "person")
    rows = with_name_groups(rows, wh.dim_genres, "genre_id", "genre_name", "genre", present_in=base)
    agg = rows.groupBy("genre_gid", "genre_name", "person_gid", "person_name").agg(
        F.countDistinct("movie_id").alias("movies"),
        F.sum("vote_average").alias("_rating_sum"),
        F.count("vote_average").alias("_rating_n"),
        F.sum("profit").alias("total_profit"),
    )
    scored = agg.where(F.col("movies") >= min_movies).withColumn("avg_rating", avg_rating())
    w = Window.partitionBy("genre_gid").orderBy(F.col("avg_rating").desc_nulls_last())
    ranked = scored.withColumn("rating_rank_in_genre", F.rank().over(w)).where(F.col("rating_rank_in_genre") <= k)
    return ranked.orderBy("genre_name", "rating_rank_in_genre", "person_gid").select(
        "genre_name",
        F.col("person_name").alias("director"),
        "movies",
        "avg_rating",
        "total_profit",
        "rating_rank_in_genre",
    )


def actor_rolling_rating(
    wh, names=DEFAULT_ACTORS, max_order: int = 2, min_movies: int = 10, window: int = 3
) -> DataFrame:
    """Career path of the listed lead actors with a trailing mean rating."""
    people = wh.dim_people.where(name_in("person_name", list(names)))
    cast = (
        wh.bridge_movie_cast.where(F.col("cast_order") <= max_order)
        .select("movie_id", "person_id")
        .join(people.select("person_id"), "person_id", "left_semi")
    )
    rows = cast.join(budgeted(wh.fact_movies), "movie_id")
    rows = with_name_groups(rows, people, "person_id", "person_name", "person")
    rows = rows.select("person_gid", "person_name", "person_id", "movie_id", "title", "release_year", "vote_average")
    order = [F.col("release_year").asc_nulls_first(), F.col("movie_id").asc(), F.col("person_id").asc()]
    numbered = number_within_groups(rows, "person_gid", order, "movie_number")
    busy = numbered.groupBy("person_gid").agg(F.count("*").alias("n")).where(F.col("n") >= min_movies)
    numbered = numbered.join(busy, "person_gid", "left_semi")
    trailing = with_trailing_sums(numbered, "person_gid", "movie_number", "vote_average", window, "_sum", "_n")
    out = trailing.select(
        F.col("person_name").alias("actor"),
        "title",
        "release_year",
        "vote_average",
        "movie_number",
        mean_half_up(F.col("_sum"), F.col("_n"), 2, 2).alias("rolling_avg_rating"),
    )
    return out.orderBy("actor", "movie_number")


# ----------------------------------------------------------- year reports


def yoy_profit_growth(wh, since: int = 1980) -> DataFrame:
    """Priced profit per year and its growth over the previous year present.

    One row per year goes through the unpartitioned window.
    """
    rows = priced(wh.fact_movies).where(F.col("release_year") >= since)
    years = rows.groupBy("release_year").agg(F.count("*").alias("movies"), F.sum("profit").alias("total_profit"))
    prev = F.lag("total_profit").over(Window.orderBy("release_year"))
    out = years.withColumn("prev_year_profit", prev)
    growth = ratio_half_up((F.col("total_profit") - F.col("prev_year_profit")) * F.lit(100), F.col("prev_year_profit"), 2)
    return out.withColumn("yoy_growth_pct", growth).orderBy("release_year")


def _roi_set(wh, min_budget: int) -> DataFrame:
    return wh.fact_movies.where(F.col("roi_clean").isNotNull() & (F.col("budget") >= min_budget))


def _top_roi_rows(s: DataFrame, n: int) -> DataFrame:
    return s.orderBy(F.col("roi_clean").desc(), F.col("movie_id").asc()).limit(n)


def roi_percentile(wh, min_budget: int = 1_000_000, n: int = 30) -> DataFrame:
    """Top ``n`` movies by clean return with their exact percentile within the set.

    Instead of a ``percent_rank`` window over the whole set (one task), the
    at most ``n`` shown values are fetched first and one aggregation pass
    counts, for each, the rows with a strictly smaller return.
    """
    s = _roi_set(wh, min_budget)
    top = _top_roi_rows(s, n)
    values = sorted({r["roi_clean"] for r in top.select("roi_clean").collect()})
    counts = s.agg(
        F.count("*").alias("n"), *[F.count_if(F.col("roi_clean") < F.lit(v)).alias(f"c{i}") for i, v in enumerate(values)]
    ).first()
    total = counts["n"]
    below = {v: counts[f"c{i}"] for i, v in enumerate(values)}
    pairs = []
    for v, c in below.items():
        pairs += [F.lit(v).cast("decimal(18,6)"), F.lit(c).cast("bigint")]
    smaller = F.element_at(F.create_map(*pairs), F.col("roi_clean")) if pairs else F.lit(None).cast("bigint")
    pct = F.lit(0.0) if total == 1 else ratio_half_up(smaller * F.lit(100), F.lit(total - 1), 1)
    return top.select(
        "title",
        "release_year",
        "budget",
        decimal_half_up(F.col("roi_clean"), 2).alias("roi"),
        "vote_average",
        pct.alias("roi_percentile"),
        "movie_id",
        "roi_clean",
    ).orderBy(F.col("roi_clean").desc(), "movie_id").drop("movie_id", "roi_clean")


def roi_percentile_approx(wh, min_budget: int = 1_000_000, n: int = 30, grid: int = 1000, accuracy: int = 10000) -> DataFrame:
    """As :func:`roi_percentile` with an approximate percentile from one sketch pass.

    ``percentile_approx`` is evaluated on a grid of ``grid + 1``
    probabilities in a single aggregation; a value's share of smaller rows
    is the largest grid probability whose quantile is below it.  Error: at
    most ``100 / grid + 100 / accuracy`` points.
    """
    s = _roi_set(wh, min_budget)
    probs = [i / grid for i in range(grid + 1)]
    sketch = s.agg(
        F.count("*").alias("n"),
        F.percentile_approx(F.col("roi_clean").cast("double"), probs, accuracy).alias("q"),
    ).first()
    total, quantiles = sketch["n"], sketch["q"] or []
    top = _top_roi_rows(s, n)
    v = F.col("roi_clean").cast("double")
    # Quantiles grow with the probability, so the number of grid points
    # below ``v`` locates the largest probability whose quantile is below it.
    points = F.array(*[F.lit(float(q)) for q in quantiles]) if quantiles else F.array().cast("array<double>")
    under = F.size(F.filter(points, lambda q: q < v))
    below = F.when(under > 0, (under - 1) / F.lit(float(grid))).otherwise(F.lit(0.0))
    pct = F.lit(0.0) if total <= 1 else F.round(below * F.lit(100.0 * total / (total - 1)), 1)
    return top.select(
        "title",
        "release_year",
        "budget",
        decimal_half_up(F.col("roi_clean"), 2).alias("roi"),
        "vote_average",
        pct.alias("roi_percentile"),
        "movie_id",
        "roi_clean",
    ).orderBy(F.col("roi_clean").desc(), "movie_id").drop("movie_id", "roi_clean")


def top_per_decade(wh, k: int = 5) -> DataFrame:
    """The ``k`` most profitable priced movies of each decade.

    The filter on the rank lets Spark trim each decade to ``k`` rows
    inside every task (``WindowGroupLimit``) before the shuffle.
    """
    rows = priced(wh.fact_movies).where(F.col("release_year").isNotNull())
    decade = F.concat((F.floor(F.col("release_year") / 10) * 10).cast("int").cast("string"), F.lit("s"))
    w = Window.partitionBy("decade").orderBy(F.col("profit").desc(), F.col("movie_id").asc())
    return (
        rows.withColumn("decade", decade)
        .withColumn("decade_rank", F.row_number().over(w))
        .where(F.col("decade_rank") <= k)
        .select("decade", "decade_rank", "title", "release_year", "profit", "vote_average")
        .orderBy("decade", "decade_rank")
    )


def studio_share(wh, since: int = 1980, min_share: float = 1) -> DataFrame:
    """Each studio's share of its year's summed studio profit, above ``min_share`` percent."""
    rows = priced(wh.fact_movies).where(F.col("release_year").isNotNull()).join(wh.bridge_movie_companies, "movie_id")
    rows = with_name_groups(rows, wh.dim_companies, "company_id", "company_name", "company")
    per_year = rows.where(F.col("release_year") >= since).groupBy("release_year", "company_gid", "company_name").agg(
        F.sum("profit").alias("studio_profit")
    )
    year_totals = per_year.groupBy("release_year").agg(F.sum("studio_profit").alias("total_year_profit"))
    out = per_year.join(year_totals, "release_year").withColumn(
        "profit_share_pct", share_pct(F.col("studio_profit"), F.col("total_year_profit"))
    )
    return (
        out.where(F.col("profit_share_pct") > min_share)
        .orderBy(F.col("release_year"), F.col("profit_share_pct").desc(), F.col("company_gid"))
        .select("release_year", "company_name", "studio_profit", "total_year_profit", "profit_share_pct")
    )
