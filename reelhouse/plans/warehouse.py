"""The fourteen-table film warehouse, defined lazily over the raw inputs.

:class:`FilmWarehouse` derives every table as a lazy ``DataFrame`` from
:class:`~reelhouse.sources.raw.RawInputs`; only the return cap is
computed eagerly, in a few small aggregations.  :class:`ReportWarehouse`
leaves out the capped columns and with them the cap.  :class:`PublishedWarehouse` reads the same tables back from where a
build job published them, so analytical queries run unchanged against
either.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from reelhouse import schemas
from reelhouse.operators import catalog, movies, star
from reelhouse.operators.quantiles import Percentile
from reelhouse.sources.raw import RawInputs


class FilmWarehouse:
    """Warehouse tables computed from raw inputs."""

    def __init__(self, spark: SparkSession, raw: RawInputs):
        self.spark = spark
        self.raw = raw
        self._persisted: list[DataFrame] = []

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> FilmWarehouse:
        return cls(spark, RawInputs.from_folder(spark, folder, fmt))

    # ------------------------------------------------------------ movies

    @cached_property
    def roi_cap(self) -> Percentile:
        return movies.roi_cap(self.raw.movies)

    @cached_property
    def movie_rows(self) -> DataFrame:
        return movies.movie_rows(self.raw.movies, self.raw.denylist, self.roi_cap.value)

    @cached_property
    def fact_movies_lineage(self) -> DataFrame:
        """Fact rows plus the ``line_no`` of the record each one was kept from."""
        return movies.fact_movies_with_lineage(self.movie_rows)

    @cached_property
    def fact_movies(self) -> DataFrame:
        return schemas.FACT_MOVIES.conform(self.fact_movies_lineage)

    @cached_property
    def movie_quarantine(self) -> DataFrame:
        return movies.movie_quarantine(self.movie_rows)

    @cached_property
    def movie_metrics(self) -> DataFrame:
        return movies.movie_metrics(self.raw.movies, self.roi_cap.value)

    # ---------------------------------------------------- nested attributes

    @cached_property
    def movie_attributes(self) -> DataFrame:
        return star.decoded_movie_attributes(self.raw.movies)

    @cached_property
    def checked_credits(self) -> DataFrame:
        """Every credits record, decoded, with flags telling whether its lists could be read."""
        return star.decoded_credits(self.raw.credits, validity=True)

    @cached_property
    def credits(self) -> DataFrame:
        return star.usable_credits(self.checked_credits)

    @cached_property
    def dim_genres(self) -> DataFrame:
        return schemas.DIM_GENRES.conform(star.dim_genres(self.movie_attributes))

    @cached_property
    def bridge_movie_genres(self) -> DataFrame:
        return schemas.BRIDGE_MOVIE_GENRES.conform(
            star.bridge_movie_genres(self.movie_attributes, self.fact_movies, self.dim_genres)
        )

    @cached_property
    def dim_collections(self) -> DataFrame:
        return schemas.DIM_COLLECTIONS.conform(star.dim_collections(self.movie_attributes))

    @cached_property
    def bridge_movie_collections(self) -> DataFrame:
        return schemas.BRIDGE_MOVIE_COLLECTIONS.conform(
            star.bridge_movie_collections(self.movie_attributes, self.fact_movies, self.dim_collections)
        )

    @cached_property
    def dim_companies(self) -> DataFrame:
        return schemas.DIM_COMPANIES.conform(star.dim_companies(self.movie_attributes))

    @cached_property
    def bridge_movie_companies(self) -> DataFrame:
        return schemas.BRIDGE_MOVIE_COMPANIES.conform(
            star.bridge_movie_companies(self.movie_attributes, self.fact_movies, self.dim_companies)
        )

    @cached_property
    def dim_people(self) -> DataFrame:
        return schemas.DIM_PEOPLE.conform(star.dim_people(self.credits))

    @cached_property
    def bridge_movie_cast(self) -> DataFrame:
        return schemas.BRIDGE_MOVIE_CAST.conform(
            star.bridge_movie_cast(self.credits, self.fact_movies, self.dim_people)
        )

    @cached_property
    def bridge_movie_directors(self) -> DataFrame:
        return schemas.BRIDGE_MOVIE_DIRECTORS.conform(
            star.bridge_movie_directors(self.credits, self.fact_movies, self.dim_people)
        )

    @cached_property
    def bridge_movie_producers(self) -> DataFrame:
        return schemas.BRIDGE_MOVIE_PRODUCERS.conform(
            star.bridge_movie_producers(self.credits, self.fact_movies, self.dim_people)
        )

    # ------------------------------------------------------------ catalogue

    @cached_property
    def listings(self) -> DataFrame:
        return catalog.clean_listings(self.raw.catalog)

    @cached_property
    def movie_keys(self) -> DataFrame:
        return catalog.movie_keys(self.fact_movies_lineage)

    @cached_property
    def title_match(self) -> DataFrame:
        return catalog.title_match(self.listings, self.movie_keys)

    @cached_property
    def match_counts(self) -> DataFrame:
        return catalog.match_counts(self.listings, self.movie_keys)

    @cached_property
    def fact_streaming_movies(self) -> DataFrame:
        return catalog.fact_streaming_movies(self.listings, self.movie_keys)

    @cached_property
    def dim_platforms(self) -> DataFrame:
        return catalog.dim_platforms(self.spark)

    @cached_property
    def bridge_movie_platforms(self) -> DataFrame:
        return schemas.BRIDGE_MOVIE_PLATFORMS.conform(catalog.bridge_movie_platforms(self.fact_streaming_movies))

    # -------------------------------------------------------------- helpers

    def table(self, name: str) -> DataFrame:
        if name not in schemas.SPECS:
            raise KeyError(name)
        return getattr(self, name)

    def persist_shared(self) -> FilmWarehouse:
        """Keep the decoded nested inputs for jobs that build many tables.

        ``MEMORY_AND_DISK`` keeps lost partitions recomputable from the raw
        files, so the job survives losing an executor.
        """
        for df in (self.movie_attributes, self.checked_credits):
            df.persist(StorageLevel.MEMORY_AND_DISK)
            self._persisted.append(df)
        return self

    def release(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()


class ReportWarehouse(FilmWarehouse):
    """The same tables for readers that need no capped return.

    ``fact_movies`` has no ``roi_capped`` and ``roi_outlier_flag``, so no
    pass over all returns is made to find the cap.
    """

    @cached_property
    def movie_rows(self) -> DataFrame:
        return movies.movie_rows(self.raw.movies, self.raw.denylist, None)

    @cached_property
    def fact_movies(self) -> DataFrame:
        return super().fact_movies.drop("roi_capped", "roi_outlier_flag")


class PublishedWarehouse:
    """The fourteen tables as published under ``root`` (one Parquet folder each).

    ``elsewhere`` gives the folders of tables that lie outside ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, elsewhere: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.elsewhere = elsewhere or {}

    def path(self, name: str) -> str:
        return self.elsewhere.get(name, f"{self.root}/{name}")

    def table(self, name: str) -> DataFrame:
        """A published table in its declared column order and types.

        Partitioned layouts return partition columns last and with inferred
        types; conforming restores the declared schema.
        """
        df = self.spark.read.parquet(self.path(name))
        spec = schemas.SPECS.get(name)
        return spec.conform(df) if spec else df

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.SPECS:
            return self.table(name)
        raise AttributeError(name)
