"""Build jobs: publish the warehouse, quarantines and reports to a location.

Every table is written with ``mode("overwrite")`` into its own Parquet
folder, parents before children, so a rerun -- also after a run stopped
midway -- replaces whatever an earlier run left and ends with the same
tables.  Children are defined against the *published* parents, read back
from storage, which keeps each plan short and lets a restarted run reuse
nothing from memory.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators import catalog, integrity, star
from reelhouse.plans.warehouse import FilmWarehouse, PublishedWarehouse
from reelhouse.sources.raw import RawInputs

# Tables written beside the warehouse tables.
MOVIE_SOURCE_LINES = "movie_source_lines"
MOVIE_QUARANTINE = "movie_quarantine"
CREDITS_QUARANTINE = "credits_quarantine"
CATALOG_QUARANTINE = "catalog_quarantine"
MATCH_REPORTS = (
    "report_match_rate",
    "report_catalog_coverage",
    "report_platform_breakdown",
    "report_unmatched_sample",
)


def default_location(spark: SparkSession, name: str, input_dir: str | None = None) -> str:
    """``<spark.sql.warehouse.dir>/reelhouse/<name>[/<input digest>]``.

    The session's warehouse folder is shared storage on a cluster.  A
    digest of the input folder keeps runs over different inputs apart,
    which matters for streams whose checkpoints remember what they read.
    """
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if input_dir is None:
        return f"{base}/reelhouse/{name}"
    digest = hashlib.sha1(input_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{base}/reelhouse/{name}/{digest}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Replace the Parquet table at ``path`` with ``df``; returns the rows written.

    The count is observed while writing, so it costs no extra pass.
    """
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def write_text(lines: DataFrame, path: str) -> int:
    """Replace the text files at ``path`` with the column ``value``; returns the rows written."""
    obs = Observation()
    lines.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").text(path)
    return int(obs.get["rows"])


def published_table(spark: SparkSession, input_dir: str, name: str) -> str:
    """Where a job that stores a single result keeps it."""
    return f"{default_location(spark, 'tables', input_dir)}/{name}"


def counts_frame(spark: SparkSession, counts: list[tuple[str, int]], label: str = "row_count") -> DataFrame:
    """A small report frame ``(table_name, <label>)`` from the counts a job observed."""
    return spark.createDataFrame(counts, f"table_name string, {label} bigint")


# --------------------------------------------------------------- movies


def build_movie_tables(wh: FilmWarehouse, out: str) -> list[tuple[str, int]]:
    """Publish the eleven movie tables and the two movie-side quarantines."""
    spark = wh.spark
    pub = PublishedWarehouse(spark, out)
    counts = []
    wh.persist_shared()
    try:
        counts.append(("fact_movies", write_table(wh.fact_movies, pub.path("fact_movies"))))
        write_table(wh.fact_movies_lineage.select("movie_id", "line_no"), pub.path(MOVIE_SOURCE_LINES))
        write_table(wh.movie_quarantine, pub.path(MOVIE_QUARANTINE))
        fact = pub.fact_movies

        dims = {
            "dim_genres": star.dim_genres(wh.movie_attributes),
            "dim_collections": star.dim_collections(wh.movie_attributes),
            "dim_companies": star.dim_companies(wh.movie_attributes),
            "dim_people": star.dim_people(wh.credits),
        }
        for name, df in dims.items():
            counts.append((name, write_table(schemas.SPECS[name].conform(df), pub.path(name))))

        bridges = {
            "bridge_movie_genres": star.bridge_movie_genres(wh.movie_attributes, fact, pub.dim_genres),
            "bridge_movie_collections": star.bridge_movie_collections(
                wh.movie_attributes, fact, pub.dim_collections
            ),
            "bridge_movie_companies": star.bridge_movie_companies(wh.movie_attributes, fact, pub.dim_companies),
            "bridge_movie_cast": star.bridge_movie_cast(wh.credits, fact, pub.dim_people),
            "bridge_movie_directors": star.bridge_movie_directors(wh.credits, fact, pub.dim_people),
            "bridge_movie_producers": star.bridge_movie_producers(wh.credits, fact, pub.dim_people),
        }
        for name, df in bridges.items():
            counts.append((name, write_table(schemas.SPECS[name].conform(df), pub.path(name))))
        write_table(star.credits_quarantine(wh.checked_credits, fact), pub.path(CREDITS_QUARANTINE))
    finally:
        wh.release()
    order = [t.name for t in schemas.MOVIE_TABLES]
    return sorted(counts, key=lambda c: order.index(c[0]))


def movie_warehouse_build(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw movies and credits in; movie fact, dimensions, bridges and quarantines out.

    Required input columns are checked before anything is written.
    """
    out = output_dir or default_location(spark, "movie_warehouse_build", input_dir)
    raw = RawInputs.from_folder(spark, input_dir).checked()
    counts = build_movie_tables(FilmWarehouse(spark, raw), out)
    return counts_frame(spark, counts)


# ------------------------------------------------------------ catalogue


def build_catalog_tables(spark: SparkSession, raw_catalog: DataFrame, out: str) -> list[tuple[str, int]]:
    """Link the catalogue to the published movie fact and publish its three tables."""
    pub = PublishedWarehouse(spark, out)
    lines = spark.read.parquet(pub.path(MOVIE_SOURCE_LINES))
    fact_lineage = pub.fact_movies.join(lines, "movie_id")
    keys = catalog.movie_keys(fact_lineage)
    listings = catalog.clean_listings(raw_catalog)
    counts = [("dim_platforms", write_table(catalog.dim_platforms(spark), pub.path("dim_platforms")))]
    fact = catalog.fact_streaming_movies(listings, keys)
    counts.append(("fact_streaming_movies", write_table(fact, pub.path("fact_streaming_movies"))))
    bridge = schemas.BRIDGE_MOVIE_PLATFORMS.conform(catalog.bridge_movie_platforms(pub.fact_streaming_movies))
    counts.append(("bridge_movie_platforms", write_table(bridge, pub.path("bridge_movie_platforms"))))

    match = catalog.match_counts(listings, keys)
    write_table(catalog.catalog_quarantine(listings), pub.path(CATALOG_QUARANTINE))
    reports = {
        "report_match_rate": catalog.report_match_rate(match),
        "report_catalog_coverage": catalog.report_catalog_coverage(match),
        "report_platform_breakdown": catalog.report_platform_breakdown(match),
        "report_unmatched_sample": catalog.report_unmatched_sample(match),
    }
    for name, df in reports.items():
        write_table(df, pub.path(name))
    return counts


def catalog_warehouse_build(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw catalogue in, linked to the published movie fact; catalogue tables and match reports out.

    Builds the movie side first when ``output_dir`` holds no movie fact yet.
    """
    out = output_dir or default_location(spark, "catalog_warehouse_build", input_dir)
    raw = RawInputs.from_folder(spark, input_dir).checked()
    if output_dir is None or not _exists(spark, PublishedWarehouse(spark, out).path("fact_movies")):
        build_movie_tables(FilmWarehouse(spark, raw), out)
    counts = build_catalog_tables(spark, raw.catalog, out)
    return counts_frame(spark, counts)


def exists(spark: SparkSession, path: str) -> bool:
    """True when a completed Spark write (``_SUCCESS`` marker) is at ``path``."""
    return _exists(spark, path)


def exists_any(spark: SparkSession, path: str) -> bool:
    """True when anything exists at ``path`` (such as a partitioned table's root)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _exists(spark: SparkSession, path: str) -> bool:
    return exists_any(spark, path + "/_SUCCESS")


# --------------------------------------------------------- full refresh


def table_shapes(spark: SparkSession, raw: RawInputs, pub: PublishedWarehouse) -> DataFrame:
    """Rows and columns of each raw input and each published table."""
    raw_tables = {
        "movies_metadata": raw.movies,
        "credits": raw.credits,
        "streaming_movies": raw.catalog,
        "movie_denylist": raw.denylist,
    }
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in raw_tables.items()
    ]
    parts += [
        pub.table(spec.name)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(spec.name).alias("table_name"), "row_count", F.lit(len(spec.columns)).alias("column_count"))
        for spec in schemas.WAREHOUSE_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def warehouse_full_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, database: str | None = "film_warehouse"
) -> DataFrame:
    """Rebuild and publish all fourteen tables from the raw inputs, then verify them.

    Raises when a published key is not unique or a bridge id has no parent.
    The tables are also registered under ``database`` in the session catalog.
    """
    out = output_dir or default_location(spark, "warehouse_full_refresh", input_dir)
    raw = RawInputs.from_folder(spark, input_dir).checked()
    counts = build_movie_tables(FilmWarehouse(spark, raw), out)
    counts += build_catalog_tables(spark, raw.catalog, out)
    pub = PublishedWarehouse(spark, out)
    violations = integrity.published_violations(pub).where(F.col("violations") > 0).collect()
    if violations:
        raise AssertionError(f"warehouse checks failed: {violations}")
    write_table(table_shapes(spark, raw, pub), pub.path("report_table_shapes"))
    if database:
        register(spark, pub, database)
    return counts_frame(spark, counts)


def register(spark: SparkSession, pub: PublishedWarehouse, database: str) -> None:
    """Expose the published tables as ``database.<table>`` in the session catalog."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for spec in schemas.WAREHOUSE_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{spec.name}`")
        spark.catalog.createTable(f"{database}.{spec.name}", path=pub.path(spec.name), source="parquet")
