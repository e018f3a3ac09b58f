"""Runnable jobs: each takes a Spark session and the folder of raw inputs.

Every function here reads ``movies_metadata``, ``credits``,
``streaming_movies`` and ``movie_denylist`` from ``input_dir`` (Parquet),
builds the warehouse lazily and returns the job's result as a
``DataFrame``.  Jobs named after a table also store it, under the session's
``spark.sql.warehouse.dir``.  Jobs that publish several tables take an
``output_dir``; when it is omitted they write there too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import catalog, movies, star
from reelhouse.plans import build, maintenance
from reelhouse.plans import movie_queries as mq
from reelhouse.plans import platform_queries as pq
from reelhouse.plans.warehouse import FilmWarehouse, ReportWarehouse
from reelhouse.streaming.catalog_ingest import catalog_stream_ingest as _catalog_stream_ingest
from reelhouse.streaming.movie_upsert import movie_stream_upsert as _movie_stream_upsert


def warehouse(spark: SparkSession, input_dir: str) -> FilmWarehouse:
    return FilmWarehouse.from_folder(spark, input_dir)


def reports(spark: SparkSession, input_dir: str) -> ReportWarehouse:
    return ReportWarehouse.from_folder(spark, input_dir)


def published(spark: SparkSession, input_dir: str, name: str, df: DataFrame) -> DataFrame:
    """``df`` as the stored table ``name``, which replaces an earlier one of the same inputs."""
    path = f"{build.default_location(spark, 'tables', input_dir)}/{name}"
    build.write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


# ------------------------------------------------------------ tables


def fact_movies(spark, input_dir) -> DataFrame:
    return published(spark, input_dir, "fact_movies", warehouse(spark, input_dir).fact_movies)


def dim_genres(spark, input_dir) -> DataFrame:
    return published(spark, input_dir, "dim_genres", reports(spark, input_dir).dim_genres)


def bridge_movie_genres(spark, input_dir) -> DataFrame:
    """The bridge; pairs without a movie or genre are stored as ``rejected_movie_genres``."""
    wh = reports(spark, input_dir)
    bridge = published(spark, input_dir, "bridge_movie_genres", wh.bridge_movie_genres)
    published(spark, input_dir, "rejected_movie_genres", star.rejected_movie_genres(wh.movie_attributes, wh.fact_movies, bridge))
    return bridge


def dim_collections(spark, input_dir) -> DataFrame:
    return published(spark, input_dir, "dim_collections", reports(spark, input_dir).dim_collections)


def bridge_movie_collections(spark, input_dir) -> DataFrame:
    return published(spark, input_dir, "bridge_movie_collections", reports(spark, input_dir).bridge_movie_collections)


def dim_companies(spark, input_dir) -> DataFrame:
    return published(spark, input_dir, "dim_companies", reports(spark, input_dir).dim_companies)


def bridge_movie_companies(spark, input_dir) -> DataFrame:
    return published(spark, input_dir, "bridge_movie_companies", reports(spark, input_dir).bridge_movie_companies)


def dim_people(spark, input_dir) -> DataFrame:
    return published(spark, input_dir, "dim_people", reports(spark, input_dir).dim_people)


def bridge_movie_cast(spark, input_dir) -> DataFrame:
    return published(spark, input_dir, "bridge_movie_cast", reports(spark, input_dir).bridge_movie_cast)


def bridge_movie_directors(spark, input_dir) -> DataFrame:
    return published(spark, input_dir, "bridge_movie_directors", reports(spark, input_dir).bridge_movie_directors)


def bridge_movie_producers(spark, input_dir) -> DataFrame:
    return published(spark, input_dir, "bridge_movie_producers", reports(spark, input_dir).bridge_movie_producers)


def fact_streaming_movies(spark, input_dir) -> DataFrame:
    """The catalogue fact; listings dropped for a repeated id are stored as ``repeated_listings``."""
    wh = reports(spark, input_dir)
    repeated = catalog.catalog_quarantine(wh.listings).where(F.col("reason") == catalog.REPEATED_ID)
    published(spark, input_dir, "repeated_listings", repeated)
    return published(spark, input_dir, "fact_streaming_movies", wh.fact_streaming_movies)


def bridge_movie_platforms(spark, input_dir) -> DataFrame:
    return published(spark, input_dir, "bridge_movie_platforms", reports(spark, input_dir).bridge_movie_platforms)


# ------------------------------------------------- staging and quality


def movie_metrics(spark, input_dir) -> DataFrame:
    return warehouse(spark, input_dir).movie_metrics


def roi_cap(spark, input_dir) -> DataFrame:
    """One row: the exact cap and the number of values it was taken over."""
    wh = warehouse(spark, input_dir)
    cap = wh.roi_cap
    return movies.valid_movies(wh.raw.movies).where("roi IS NOT NULL").agg(
        F.lit(cap.value).cast("double").alias("roi_cap"),
        F.count("*").cast("bigint").alias("rows_used"),
    )


def roi_cap_approx(spark, input_dir) -> DataFrame:
    return movies.roi_cap_approx(warehouse(spark, input_dir).raw.movies)


def roi_outliers(spark, input_dir) -> DataFrame:
    return movies.roi_outliers(warehouse(spark, input_dir).fact_movies)


def decoded_movie_attributes(spark, input_dir) -> DataFrame:
    return reports(spark, input_dir).movie_attributes


def decoded_credits(spark, input_dir) -> DataFrame:
    return reports(spark, input_dir).credits


def movie_quarantine(spark, input_dir) -> DataFrame:
    return published(spark, input_dir, "movie_quarantine", reports(spark, input_dir).movie_quarantine)


def catalog_title_match(spark, input_dir) -> DataFrame:
    return catalog.catalog_title_match(reports(spark, input_dir).title_match)


def catalog_quarantine(spark, input_dir) -> DataFrame:
    return published(spark, input_dir, "catalog_quarantine", catalog.catalog_quarantine(reports(spark, input_dir).listings))


def report_match_rate(spark, input_dir) -> DataFrame:
    return catalog.report_match_rate(reports(spark, input_dir).match_counts)


def report_catalog_coverage(spark, input_dir) -> DataFrame:
    return catalog.report_catalog_coverage(reports(spark, input_dir).match_counts)


def report_platform_breakdown(spark, input_dir) -> DataFrame:
    return catalog.report_platform_breakdown(reports(spark, input_dir).match_counts)


def report_unmatched_sample(spark, input_dir) -> DataFrame:
    return catalog.report_unmatched_sample(reports(spark, input_dir).match_counts)


# ------------------------------------------------------------ reports


def top_profit(spark, input_dir) -> DataFrame:
    return mq.top_profit(reports(spark, input_dir))


def top_roi(spark, input_dir) -> DataFrame:
    return mq.top_roi(reports(spark, input_dir))


def yearly_trend(spark, input_dir) -> DataFrame:
    return mq.yearly_trend(reports(spark, input_dir))


def genre_performance(spark, input_dir) -> DataFrame:
    return mq.genre_performance(reports(spark, input_dir))


def genre_ranking(spark, input_dir) -> DataFrame:
    return mq.genre_ranking(reports(spark, input_dir))


def top_franchises(spark, input_dir) -> DataFrame:
    return mq.top_franchises(reports(spark, input_dir))


def franchise_running_profit(spark, input_dir) -> DataFrame:
    return mq.franchise_running_profit(reports(spark, input_dir))


def top_directors(spark, input_dir) -> DataFrame:
    return mq.top_directors(reports(spark, input_dir))


def top_directors_by_id(spark, input_dir) -> DataFrame:
    return mq.top_directors_by_id(reports(spark, input_dir))


def directors_by_genre(spark, input_dir) -> DataFrame:
    return mq.directors_by_genre(reports(spark, input_dir))


def top_lead_actors(spark, input_dir) -> DataFrame:
    return mq.top_lead_actors(reports(spark, input_dir))


def top_lead_actors_by_id(spark, input_dir) -> DataFrame:
    return mq.top_lead_actors_by_id(reports(spark, input_dir))


def actor_rolling_rating(spark, input_dir) -> DataFrame:
    return mq.actor_rolling_rating(reports(spark, input_dir))


def yoy_profit_growth(spark, input_dir) -> DataFrame:
    return mq.yoy_profit_growth(reports(spark, input_dir))


def roi_percentile(spark, input_dir) -> DataFrame:
    return mq.roi_percentile(reports(spark, input_dir))


def roi_percentile_approx(spark, input_dir) -> DataFrame:
    return mq.roi_percentile_approx(reports(spark, input_dir))


def top_per_decade(spark, input_dir) -> DataFrame:
    return mq.top_per_decade(reports(spark, input_dir))


def sequel_rating_drift(spark, input_dir) -> DataFrame:
    return mq.sequel_rating_drift(reports(spark, input_dir))


def franchise_rating_trend(spark, input_dir) -> DataFrame:
    return mq.franchise_rating_trend(reports(spark, input_dir))


def franchise_sequel_trend(spark, input_dir) -> DataFrame:
    return mq.franchise_sequel_trend(reports(spark, input_dir))


def language_performance(spark, input_dir) -> DataFrame:
    return mq.language_performance(reports(spark, input_dir))


def platform_unmatched_by_year(spark, input_dir) -> DataFrame:
    return pq.platform_unmatched_by_year(reports(spark, input_dir))


def studio_share(spark, input_dir) -> DataFrame:
    return mq.studio_share(reports(spark, input_dir))


def catalog_size(spark, input_dir) -> DataFrame:
    return pq.catalog_size(reports(spark, input_dir))


def exclusivity(spark, input_dir) -> DataFrame:
    return pq.exclusivity(reports(spark, input_dir))


def score_by_platform(spark, input_dir) -> DataFrame:
    return pq.score_by_platform(reports(spark, input_dir))


def age_mix(spark, input_dir) -> DataFrame:
    return pq.age_mix(reports(spark, input_dir))


def top_titles(spark, input_dir) -> DataFrame:
    return pq.top_titles(reports(spark, input_dir))


def platform_performance(spark, input_dir) -> DataFrame:
    return pq.platform_performance(reports(spark, input_dir))


def platform_genre_mix(spark, input_dir) -> DataFrame:
    return pq.platform_genre_mix(reports(spark, input_dir))


def top_platform_genres(spark, input_dir) -> DataFrame:
    return pq.top_platform_genres(reports(spark, input_dir))


def platform_year_trend(spark, input_dir) -> DataFrame:
    return pq.platform_year_trend(reports(spark, input_dir))


def platform_profit_share(spark, input_dir) -> DataFrame:
    return pq.platform_profit_share(reports(spark, input_dir))


def top_platform_movies(spark, input_dir) -> DataFrame:
    return pq.top_platform_movies(reports(spark, input_dir))


def platform_overlap(spark, input_dir) -> DataFrame:
    return pq.platform_overlap(reports(spark, input_dir))


# ------------------------------------------------------------ pipelines

movie_warehouse_build = build.movie_warehouse_build
catalog_warehouse_build = build.catalog_warehouse_build
warehouse_full_refresh = build.warehouse_full_refresh
export_clean_csv = maintenance.export_clean_csv
warehouse_csv_round_trip = maintenance.warehouse_csv_round_trip
publish_clustered_warehouse = maintenance.publish_clustered_warehouse
apply_movie_denylist = maintenance.apply_movie_denylist
analysis_suite_run = maintenance.analysis_suite_run
report_table_shapes = maintenance.report_table_shapes
integrity_report = maintenance.integrity_report


def credits_quarantine(spark, input_dir) -> DataFrame:
    """Credits records that cannot contribute to the warehouse."""
    wh = reports(spark, input_dir)
    return published(spark, input_dir, "credits_quarantine", star.credits_quarantine(wh.checked_credits, wh.fact_movies))


def catalog_stream_ingest(spark, input_dir) -> DataFrame:
    """Catalogue fact built by streaming the listings (one file per micro-batch)."""
    return _catalog_stream_ingest(spark, input_dir)


def movie_stream_upsert(spark, input_dir) -> DataFrame:
    """Movie fact built by streaming the raw movie records (one file per micro-batch)."""
    return _movie_stream_upsert(spark, input_dir)
