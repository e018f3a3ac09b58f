"""Schemas of the fourteen published warehouse tables.

Each :class:`TableSpec` lists the columns in published order with their
Spark types, the primary key, the NOT NULL columns, and the foreign keys
that the integrity checks enforce.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in self.columns))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the published columns in order, cast to the declared types."""
        return df.select(*[F.col(c).cast(t).alias(c) for c, t in self.columns])


def _fk(cols, parent, parent_cols=None) -> ForeignKey:
    cols = tuple(cols)
    return ForeignKey(cols, parent, tuple(parent_cols or cols))


FACT_MOVIES = TableSpec(
    "fact_movies",
    (
        ("movie_id", "int"),
        ("title", "string"),
        ("release_date", "date"),
        ("release_year", "smallint"),
        ("runtime", "int"),
        ("budget", "bigint"),
        ("revenue", "bigint"),
        ("profit", "bigint"),
        ("roi", "decimal(18,6)"),
        ("roi_clean", "decimal(18,6)"),
        ("roi_capped", "decimal(18,6)"),
        ("roi_outlier_flag", "tinyint"),
        ("vote_average", "decimal(4,2)"),
        ("vote_count", "int"),
        ("popularity", "decimal(14,6)"),
        ("rating_per_million_budget", "decimal(18,6)"),
        ("poster_path", "string"),
        ("overview", "string"),
        ("original_language", "string"),
    ),
    key=("movie_id",),
    not_null=("movie_id", "title"),
)

DIM_GENRES = TableSpec(
    "dim_genres", (("genre_id", "int"), ("genre_name", "string")), ("genre_id",), ("genre_id", "genre_name")
)
DIM_COLLECTIONS = TableSpec(
    "dim_collections",
    (("collection_id", "int"), ("collection_name", "string")),
    ("collection_id",),
    ("collection_id", "collection_name"),
)
DIM_COMPANIES = TableSpec(
    "dim_companies",
    (("company_id", "int"), ("company_name", "string")),
    ("company_id",),
    ("company_id", "company_name"),
)
DIM_PEOPLE = TableSpec(
    "dim_people", (("person_id", "int"), ("person_name", "string")), ("person_id",), ("person_id", "person_name")
)
DIM_PLATFORMS = TableSpec(
    "dim_platforms",
    (("platform_id", "tinyint"), ("platform_name", "string")),
    ("platform_id",),
    ("platform_id", "platform_name"),
)

BRIDGE_MOVIE_GENRES = TableSpec(
    "bridge_movie_genres",
    (("movie_id", "int"), ("genre_id", "int")),
    ("movie_id", "genre_id"),
    ("movie_id", "genre_id"),
    (_fk(["movie_id"], "fact_movies"), _fk(["genre_id"], "dim_genres")),
)
BRIDGE_MOVIE_COLLECTIONS = TableSpec(
    "bridge_movie_collections",
    (("movie_id", "int"), ("collection_id", "int")),
    ("movie_id", "collection_id"),
    ("movie_id", "collection_id"),
    (_fk(["movie_id"], "fact_movies"), _fk(["collection_id"], "dim_collections")),
)
BRIDGE_MOVIE_COMPANIES = TableSpec(
    "bridge_movie_companies",
    (("movie_id", "int"), ("company_id", "int")),
    ("movie_id", "company_id"),
    ("movie_id", "company_id"),
    (_fk(["movie_id"], "fact_movies"), _fk(["company_id"], "dim_companies")),
)
BRIDGE_MOVIE_CAST = TableSpec(
    "bridge_movie_cast",
    (("movie_id", "int"), ("person_id", "int"), ("character_name", "string"), ("cast_order", "int")),
    ("movie_id", "person_id"),
    ("movie_id", "person_id"),
    (_fk(["movie_id"], "fact_movies"), _fk(["person_id"], "dim_people")),
)
BRIDGE_MOVIE_DIRECTORS = TableSpec(
    "bridge_movie_directors",
    (("movie_id", "int"), ("person_id", "int")),
    ("movie_id", "person_id"),
    ("movie_id", "person_id"),
    (_fk(["movie_id"], "fact_movies"), _fk(["person_id"], "dim_people")),
)
BRIDGE_MOVIE_PRODUCERS = TableSpec(
    "bridge_movie_producers",
    (("movie_id", "int"), ("person_id", "int")),
    ("movie_id", "person_id"),
    ("movie_id", "person_id"),
    (_fk(["movie_id"], "fact_movies"), _fk(["person_id"], "dim_people")),
)

FACT_STREAMING_MOVIES = TableSpec(
    "fact_streaming_movies",
    (
        ("streaming_id", "int"),
        ("movie_id", "int"),
        ("title", "string"),
        ("release_year", "smallint"),
        ("age_rating", "string"),
        ("rt_score", "decimal(5,2)"),
        ("on_netflix", "tinyint"),
        ("on_hulu", "tinyint"),
        ("on_prime", "tinyint"),
        ("on_disney", "tinyint"),
        ("match_status", "string"),
        ("platform_count", "tinyint"),
    ),
    key=("streaming_id",),
    not_null=(
        "streaming_id",
        "title",
        "on_netflix",
        "on_hulu",
        "on_prime",
        "on_disney",
        "match_status",
        "platform_count",
    ),
    foreign_keys=(_fk(["movie_id"], "fact_movies"),),
)
BRIDGE_MOVIE_PLATFORMS = TableSpec(
    "bridge_movie_platforms",
    (("streaming_id", "int"), ("movie_id", "int"), ("platform_id", "tinyint")),
    ("streaming_id", "platform_id"),
    ("streaming_id", "platform_id"),
    (_fk(["streaming_id"], "fact_streaming_movies"), _fk(["platform_id"], "dim_platforms")),
)

# Publication order: parents before the tables that reference them.
MOVIE_TABLES = (
    FACT_MOVIES,
    DIM_GENRES,
    BRIDGE_MOVIE_GENRES,
    DIM_COLLECTIONS,
    BRIDGE_MOVIE_COLLECTIONS,
    DIM_COMPANIES,
    BRIDGE_MOVIE_COMPANIES,
    DIM_PEOPLE,
    BRIDGE_MOVIE_CAST,
    BRIDGE_MOVIE_DIRECTORS,
    BRIDGE_MOVIE_PRODUCERS,
)
CATALOG_TABLES = (DIM_PLATFORMS, FACT_STREAMING_MOVIES, BRIDGE_MOVIE_PLATFORMS)
WAREHOUSE_TABLES = MOVIE_TABLES + CATALOG_TABLES
SPECS = {t.name: t for t in WAREHOUSE_TABLES}

# Raw inputs: the columns the jobs need from each delivered table.
REQUIRED_MOVIE_COLUMNS = (
    "id",
    "title",
    "genres",
    "belongs_to_collection",
    "budget",
    "revenue",
    "release_date",
    "runtime",
    "vote_average",
    "vote_count",
    "popularity",
    "poster_path",
    "overview",
    "production_companies",
    "original_language",
)
REQUIRED_CREDITS_COLUMNS = ("cast", "crew", "id")
REQUIRED_CATALOG_COLUMNS = (
    "streaming_id",
    "title",
    "release_year",
    "age",
    "rotten_tomatoes",
    "netflix",
    "hulu",
    "prime_video",
    "disney_plus",
)
RAW_TABLES = ("movies_metadata", "credits", "streaming_movies", "movie_denylist")

# Declared schemas of the raw inputs, used when they are read as streams.
RAW_MOVIES_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType())]
    + [
        T.StructField(c, T.StringType())
        for c in (
            "id",
            "title",
            "original_title",
            "original_language",
            "overview",
            "tagline",
            "poster_path",
            "release_date",
            "status",
            "budget",
            "revenue",
            "runtime",
            "vote_average",
            "vote_count",
            "popularity",
            "genres",
            "production_companies",
            "production_countries",
            "belongs_to_collection",
            "adult",
            "homepage",
            "spoken_languages",
        )
    ]
)
RAW_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("row_index", T.LongType()),
        T.StructField("streaming_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("age", T.StringType()),
        T.StructField("rotten_tomatoes", T.StringType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in ("netflix", "hulu", "prime_video", "disney_plus", "content_type")]
)
