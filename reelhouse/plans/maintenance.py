"""Jobs over a published warehouse: exports, layouts, deny-list merges, report runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators import catalog
from reelhouse.operators.integrity import rejection_report
from reelhouse.operators.layout import with_curve_position
from reelhouse.plans import build
from reelhouse.plans import movie_queries as mq
from reelhouse.plans import platform_queries as pq
from reelhouse.plans.deliveries import VersionedWarehouse
from reelhouse.plans.warehouse import FilmWarehouse, PublishedWarehouse, ReportWarehouse
from reelhouse.sources import csv_files
from reelhouse.sources.raw import RawInputs

# ------------------------------------------------------------------- CSV


def export_tables(spark: SparkSession, wh, csv_root: str) -> list[tuple[str, int]]:
    """Write every warehouse table as ``csv_root/<table>``; returns data lines written."""
    return [
        (spec.name, csv_files.export_csv(wh.table(spec.name), f"{csv_root}/{spec.name}"))
        for spec in schemas.WAREHOUSE_TABLES
    ]


def export_clean_csv(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the warehouse, then export each of its fourteen tables as CSV."""
    out = output_dir or build.default_location(spark, "export_clean_csv", input_dir)
    build.warehouse_full_refresh(spark, input_dir, out, database=None)
    counts = export_tables(spark, PublishedWarehouse(spark, out), f"{out}/csv")
    return build.counts_frame(spark, counts, "rows_written")


def warehouse_csv_round_trip(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export every table, load it back by position and count rows that changed."""
    out = output_dir or build.default_location(spark, "warehouse_csv_round_trip", input_dir)
    build.warehouse_full_refresh(spark, input_dir, out, database=None)
    pub = PublishedWarehouse(spark, out)
    rows = []
    for spec in schemas.WAREHOUSE_TABLES:
        path = f"{out}/csv/{spec.name}"
        written = csv_files.export_csv(pub.table(spec.name), path)
        loaded = csv_files.load_csv(spark, path, spec)
        loaded_rows = loaded.count()
        rows.append((spec.name, written, loaded_rows, csv_files.rows_differing(pub.table(spec.name), loaded)))
    return spark.createDataFrame(
        rows, "table_name string, rows_written bigint, rows_loaded bigint, rows_differing bigint"
    )


# ---------------------------------------------------------------- layout

# File layout of the facts: a partition folder for each value of the first
# column, rows sorted by the second, and within its values laid out so that
# the range of each remaining column is narrow in every row group.
MOVIE_LAYOUT = {"partition_by": "release_year", "sort_by": ["original_language"], "near_by": ["profit", "roi_clean"]}
CATALOG_LAYOUT = {"partition_by": "match_status", "sort_by": [], "near_by": ["release_year", "movie_id"]}


def write_clustered(df: DataFrame, path: str, partition_by: str, sort_by: list[str], near_by: list[str]) -> int:
    """Replace the table at ``path`` with ``df`` in the given layout; returns the rows written.

    Tasks take ranges over all layout columns, so a value that many rows
    share is written by several tasks.
    """
    placed = with_curve_position(build.materialize(df), near_by, "_position")
    order = [partition_by, *sort_by, "_position"]
    laid_out = placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("_position")
    return build.write_table(laid_out, path, partition_by=[partition_by])


def publish_clustered_warehouse(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish both facts laid out so that common filters read only matching data."""
    out = output_dir or build.default_location(spark, "publish_clustered_warehouse", input_dir)
    raw = RawInputs.from_folder(spark, input_dir).checked()
    wh = FilmWarehouse(spark, raw)
    pub = PublishedWarehouse(spark, out)
    counts = [("fact_movies", write_clustered(wh.fact_movies, pub.path("fact_movies"), **MOVIE_LAYOUT))]
    counts.append(
        (
            "fact_streaming_movies",
            write_clustered(wh.fact_streaming_movies, pub.path("fact_streaming_movies"), **CATALOG_LAYOUT),
        )
    )
    return build.counts_frame(spark, counts)


# ------------------------------------------------------------- deny-list

MOVIE_BRIDGES = (
    "bridge_movie_genres",
    "bridge_movie_collections",
    "bridge_movie_companies",
    "bridge_movie_cast",
    "bridge_movie_directors",
    "bridge_movie_producers",
)


def merge_denylist(warehouse: VersionedWarehouse, denylist: DataFrame) -> DataFrame:
    """Delete deny-listed movies from the current version of a warehouse.

    Movies go with their rows in the movie bridges; catalogue titles lose
    their link.  The changed tables form a new version, which takes the
    others over from where they are.  It becomes current in one step, so a
    run that stops midway changes nothing; where no deny-listed movie is
    left, no version is made.  Returns, per deleted movie, the bridge rows
    removed and catalogue titles unlinked.
    """
    pub = warehouse.current()
    if pub is None:
        raise ValueError(f"no published warehouse under {warehouse.root}")
    ids = denylist.select(F.col("movie_id").cast("bigint").alias("movie_id")).distinct()
    targets = build.materialize(pub.fact_movies.select("movie_id").join(ids, "movie_id", "left_semi"))

    hits = [targets.select("movie_id", F.lit(0).alias("in_bridge"), F.lit(0).alias("in_catalog"))]
    for name in (*MOVIE_BRIDGES, "fact_streaming_movies"):
        linked = int(name == "fact_streaming_movies")
        rows = pub.table(name).join(targets, "movie_id", "left_semi")
        hits.append(rows.select("movie_id", F.lit(1 - linked).alias("in_bridge"), F.lit(linked).alias("in_catalog")))
    sums = F.sum("in_bridge").alias("bridge_rows_removed"), F.sum("in_catalog").alias("catalog_links_cleared")
    result = build.materialize(reduce(DataFrame.union, hits).groupBy("movie_id").agg(*sums))
    if targets.isEmpty():
        return result

    new = PublishedWarehouse(pub.spark, warehouse.new_folder("+denylist"))
    tagged = targets.select(F.col("movie_id").alias("_target"))
    for name in ("fact_streaming_movies", "bridge_movie_platforms"):
        df = pub.table(name)
        df = df.join(tagged, df["movie_id"] == tagged["_target"], "left")
        hit = F.col("_target").isNotNull()
        updates = {"movie_id": F.when(~hit, F.col("movie_id"))}
        if name == "fact_streaming_movies":
            updates["match_status"] = F.when(hit, F.lit(catalog.UNMATCHED)).otherwise(F.col("match_status"))
        build.write_table(schemas.SPECS[name].conform(df.withColumns(updates)), new.path(name))
    for name in MOVIE_BRIDGES + ("fact_movies",):
        build.write_table(pub.table(name).join(targets, "movie_id", "left_anti"), new.path(name))
    warehouse.take_over(new.root, pub)
    warehouse.publish(new.root)
    return result


def apply_movie_denylist(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the warehouse without a deny-list, then merge the deny-list into it."""
    out = output_dir or build.default_location(spark, "apply_movie_denylist", input_dir)
    raw = RawInputs.from_folder(spark, input_dir).checked()
    warehouse = VersionedWarehouse(spark, out)
    folder = warehouse.new_folder("+rebuild")
    build.build_movie_tables(FilmWarehouse(spark, raw.without_denylist()), folder)
    build.build_catalog_tables(spark, raw.catalog, folder)
    warehouse.publish(folder)
    return merge_denylist(warehouse, raw.denylist)


# ------------------------------------------------------------ report run

# The twenty-eight analytical reports with their default parameters.
SUITE = (
    ("q01_top_profit", mq.top_profit),
    ("q02_top_roi", mq.top_roi),
    ("q03_yearly_trend", mq.yearly_trend),
    ("q04_genre_performance", mq.genre_performance),
    ("q05_genre_ranking", mq.genre_ranking),
    ("q06_top_franchises", mq.top_franchises),
    ("q07_franchise_running_profit", mq.franchise_running_profit),
    ("q08_top_directors", mq.top_directors),
    ("q09_directors_by_genre", mq.directors_by_genre),
    ("q10_top_lead_actors", mq.top_lead_actors),
    ("q11_actor_rolling_rating", mq.actor_rolling_rating),
    ("q13_yoy_profit_growth", mq.yoy_profit_growth),
    ("q14_roi_percentile", mq.roi_percentile),
    ("q15_top_per_decade", mq.top_per_decade),
    ("q16_sequel_rating_drift", mq.sequel_rating_drift),
    ("q17_studio_share", mq.studio_share),
    ("sq01_catalog_size", pq.catalog_size),
    ("sq02_exclusivity", pq.exclusivity),
    ("sq03_rt_by_platform", pq.score_by_platform),
    ("sq04_age_mix", pq.age_mix),
    ("sq05_top_rt_titles", pq.top_titles),
    ("sq06_platform_performance", pq.platform_performance),
    ("sq07_platform_genre_mix", pq.platform_genre_mix),
    ("sq08_top_platform_genres", pq.top_platform_genres),
    ("sq09_platform_year_trend", pq.platform_year_trend),
    ("sq10_platform_profit_share", pq.platform_profit_share),
    ("sq11_top_platform_movies", pq.top_platform_movies),
    ("sq12_platform_overlap", pq.platform_overlap),
)


def run_suite(spark: SparkSession, pub: PublishedWarehouse, results_root: str) -> list[tuple[str, int]]:
    """Run every report against ``pub`` and replace its stored result."""
    return [(name, build.write_table(report(pub), f"{results_root}/{name}")) for name, report in SUITE]


def analysis_suite_run(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the warehouse and store all twenty-eight report results beside it."""
    out = output_dir or build.default_location(spark, "analysis_suite_run", input_dir)
    build.warehouse_full_refresh(spark, input_dir, out, database=None)
    counts = run_suite(spark, PublishedWarehouse(spark, out), f"{out}/results")
    return spark.createDataFrame(counts, "query_name string, row_count bigint")


# ---------------------------------------------------------------- shapes


def report_table_shapes(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rows and columns of the raw inputs and of every published table."""
    out = output_dir or build.default_location(spark, "report_table_shapes", input_dir)
    raw = RawInputs.from_folder(spark, input_dir).checked()
    build.warehouse_full_refresh(spark, input_dir, out, database=None)
    return build.table_shapes(spark, raw, PublishedWarehouse(spark, out))


def integrity_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows rejected by each key, foreign-key and NOT NULL rule of the build."""
    return rejection_report(ReportWarehouse(spark, RawInputs.from_folder(spark, input_dir)))
