"""Nested movie attributes and credits, normalised into dimensions and bridges.

Decoded lists are exploded with their list position; every dimension
keeps, per id, the name seen first (by source ordinal, then position), and
every bridge keeps only pairs whose ids exist in the fact and the
dimension.  All "first" choices are ``min_by`` aggregates, which combine
map-side, so ids that recur in a third of all records do not pile up in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.literals import DICT, LIST, decode_literals
from reelhouse.functions.parsing import parse_movie_id

ID_NAME = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
CAST_ENTRY = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("character", T.StringType()),
        T.StructField("order", T.IntegerType()),
    ]
)
CREW_ENTRY = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("job", T.StringType()),
    ]
)

# Crew jobs that make a person a director or a producer (exact, case-sensitive).
DIRECTOR_JOB = "Director"
PRODUCER_JOB = "Producer"
# Role order used when one person id carries several names.
ROLE_CAST, ROLE_DIRECTOR, ROLE_PRODUCER = 0, 1, 2


def decoded_movie_attributes(raw_movies: DataFrame) -> DataFrame:
    """Typed genres, companies and collection of every valid-id movie record."""
    valid = raw_movies.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        parse_movie_id("id").alias("movie_id"),
        "genres",
        "production_companies",
        "belongs_to_collection",
    ).where(F.col("movie_id").isNotNull())
    decoded = decode_literals(
        valid,
        {
            "genres": ("genres", ID_NAME, LIST),
            "companies": ("production_companies", ID_NAME, LIST),
            "collection": ("belongs_to_collection", ID_NAME, DICT),
        },
    )
    return decoded.select("line_no", "movie_id", "genres", "companies", "collection")


def decoded_credits(raw_credits: DataFrame, validity: bool = False) -> DataFrame:
    """Typed cast and crew lists of every credits record with a valid movie id.

    With ``validity`` the frame also keeps every record (valid id or not)
    with ``raw_id`` and flags telling whether cast and crew were lists;
    :func:`usable_credits` takes the plain frame from it.
    """
    rows = raw_credits.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("id").alias("raw_id"),
        parse_movie_id("id").alias("movie_id"),
        F.col("cast").alias("cast_text"),
        F.col("crew").alias("crew_text"),
    )
    if not validity:
        rows = rows.where(F.col("movie_id").isNotNull())
    decoded = decode_literals(
        rows,
        {"cast": ("cast_text", CAST_ENTRY, LIST), "crew": ("crew_text", CREW_ENTRY, LIST)},
        validity=validity,
    )
    if validity:
        return decoded.select("line_no", "raw_id", "movie_id", "cast", "crew", "cast_is_literal", "crew_is_literal")
    return decoded.select("line_no", "movie_id", "cast", "crew")


def usable_credits(checked: DataFrame) -> DataFrame:
    """The records with a valid movie id among those decoded with ``validity``."""
    return checked.where(F.col("movie_id").isNotNull()).select("line_no", "movie_id", "cast", "crew")


# Reasons a credits record cannot contribute, in the order tested.
CREDITS_BAD_ID, CREDITS_NO_MOVIE, CREDITS_UNDECODABLE = "bad_id", "no_movie", "undecodable"


def credits_quarantine(checked: DataFrame, fact: DataFrame) -> DataFrame:
    """Credits records, decoded with ``validity``, that have a problem, and the first reason that applies."""
    known = fact.select(F.col("movie_id").alias("_known")).distinct()
    checked = checked.join(known, checked["movie_id"] == known["_known"], "left")
    reason = (
        F.when(F.col("movie_id").isNull(), CREDITS_BAD_ID)
        .when(F.col("_known").isNull(), CREDITS_NO_MOVIE)
        .when(~(F.col("cast_is_literal") & F.col("crew_is_literal")), CREDITS_UNDECODABLE)
    )
    return (
        checked.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("line_no", "raw_id", "movie_id", "reason")
    )


def _explode(df: DataFrame, keep: list[str], array: F.Column) -> DataFrame:
    """``posexplode`` that drops empty lists after exploding.

    An inner explode makes Spark infer a ``size(array) > 0`` filter and
    push it below the decoding, which would decode every record twice; the
    outer form infers nothing.
    """
    exploded = df.select(*keep, F.posexplode_outer(array).alias("pos", "e"))
    return exploded.where(F.col("pos").isNotNull())


def entries(decoded: DataFrame, list_col: str) -> DataFrame:
    """One row per list element: ``movie_id, line_no, pos`` and the element's fields."""
    exploded = _explode(decoded, ["movie_id", "line_no"], F.col(list_col))
    return exploded.select("movie_id", "line_no", "pos", "e.*")


def first_name(entries_df: DataFrame, id_col: str, name_col: str, order_cols: list[str]) -> DataFrame:
    """Per id, the name of its first appearance in ``order_cols`` order."""
    order = F.struct(*[F.col(c) for c in order_cols])
    named = entries_df.where(F.col(id_col).isNotNull() & F.col(name_col).isNotNull())
    return named.groupBy(id_col).agg(F.min_by(name_col, order).alias(name_col))


def keep_parents(child: DataFrame, parents: list[tuple[DataFrame, str]]) -> DataFrame:
    """Child rows whose key exists in every parent (``left_semi`` joins)."""
    for parent, col in parents:
        child = child.join(parent.select(col), col, "left_semi")
    return child


def listed_entries(attributes: DataFrame, credits: DataFrame) -> DataFrame:
    """Every genre, company, collection, actor, director and producer named for a movie, told apart by ``kind``."""

    def listed(kind: str, values: str, role: int, job: str | None = None, details: bool = False) -> F.Column:
        """One struct for each element of a decoded list, with its position."""

        def entry(e, i):
            character = e["character"] if details else F.lit(None).cast("string")
            order = e["order"] if details else F.lit(None).cast("int")
            return F.struct(
                F.lit(kind).alias("kind"), e["id"].alias("id"), e["name"].alias("name"), F.lit(role).alias("role"),
                i.alias("pos"), character.alias("character_name"), order.alias("cast_order"),
                (F.lit(True) if job is None else F.coalesce(e["job"] == job, F.lit(False))).alias("counts"),
            )

        return F.coalesce(F.transform(values, entry), F.array())

    collection = F.when(F.col("collection").isNotNull(), F.array("collection"))
    attributes = attributes.withColumn("collection", collection)
    of_movies = F.concat(listed("genre", "genres", 0), listed("company", "companies", 0), listed("collection", "collection", 0))
    of_credits = F.concat(
        listed("cast", "cast", ROLE_CAST, details=True),
        listed("director", "crew", ROLE_DIRECTOR, DIRECTOR_JOB),
        listed("producer", "crew", ROLE_PRODUCER, PRODUCER_JOB),
    )
    sources = (attributes, of_movies), (credits, of_credits)
    both = [df.select("movie_id", "line_no", F.explode_outer(entries).alias("e")) for df, entries in sources]
    return both[0].union(both[1]).select("movie_id", "line_no", "e.*").where("counts").drop("counts")


# ---------------------------------------------------------------- genres


def genre_entries(attrs: DataFrame) -> DataFrame:
    return entries(attrs, "genres").withColumnsRenamed({"id": "genre_id", "name": "genre_name"})


def dim_genres(attrs: DataFrame) -> DataFrame:
    return first_name(genre_entries(attrs), "genre_id", "genre_name", ["line_no", "pos"])


def bridge_movie_genres(attrs: DataFrame, fact: DataFrame, genres: DataFrame) -> DataFrame:
    pairs = genre_entries(attrs).where(F.col("genre_id").isNotNull()).select("movie_id", "genre_id").distinct()
    return keep_parents(pairs, [(fact, "movie_id"), (genres, "genre_id")])


def rejected_movie_genres(attrs: DataFrame, fact: DataFrame, bridge: DataFrame) -> DataFrame:
    """Pairs that ``bridge`` left out, and whether ``movie`` or ``genre`` is what they miss."""
    pairs = genre_entries(attrs).select("movie_id", "genre_id").distinct()
    left_out = pairs.join(bridge, ["movie_id", "genre_id"], "left_anti")
    known = fact.select("movie_id", F.lit("genre").alias("missing"))
    return left_out.join(known, "movie_id", "left").fillna("movie", ["missing"])


# ----------------------------------------------------------- collections


def collection_entries(attrs: DataFrame) -> DataFrame:
    """Movies that belong to a collection, with its id and name.

    The collection goes through a one-element generator before the NULL
    test: a filter on a generator's output stays above it, whereas a plain
    ``collection IS NOT NULL`` would be pushed below the projections and
    carry a second copy of the whole decode with it.
    """
    one = _explode(attrs, ["movie_id", "line_no"], F.array(F.col("collection")))
    return one.where(F.col("e").isNotNull()).select(
        "movie_id",
        "line_no",
        F.col("e.id").alias("collection_id"),
        F.col("e.name").alias("collection_name"),
    )


def dim_collections(attrs: DataFrame) -> DataFrame:
    return first_name(collection_entries(attrs), "collection_id", "collection_name", ["line_no"])


def bridge_movie_collections(attrs: DataFrame, fact: DataFrame, collections: DataFrame) -> DataFrame:
    pairs = (
        collection_entries(attrs)
        .where(F.col("collection_id").isNotNull())
        .select("movie_id", "collection_id")
        .distinct()
    )
    return keep_parents(pairs, [(fact, "movie_id"), (collections, "collection_id")])


# ------------------------------------------------------------- companies


def company_entries(attrs: DataFrame) -> DataFrame:
    return entries(attrs, "companies").withColumnsRenamed({"id": "company_id", "name": "company_name"})


def dim_companies(attrs: DataFrame) -> DataFrame:
    return first_name(company_entries(attrs), "company_id", "company_name", ["line_no", "pos"])


def bridge_movie_companies(attrs: DataFrame, fact: DataFrame, companies: DataFrame) -> DataFrame:
    pairs = (
        company_entries(attrs).where(F.col("company_id").isNotNull()).select("movie_id", "company_id").distinct()
    )
    return keep_parents(pairs, [(fact, "movie_id"), (companies, "company_id")])


# ---------------------------------------------------------------- people


def cast_entries(credits: DataFrame) -> DataFrame:
    return entries(credits, "cast").withColumnsRenamed(
        {"id": "person_id", "name": "person_name", "character": "character_name", "order": "cast_order"}
    )


def crew_entries(credits: DataFrame, job: str) -> DataFrame:
    """Crew entries whose job is exactly ``job``."""
    crew = _explode(credits, ["movie_id", "line_no"], F.col("crew"))
    return crew.where(F.col("e.job") == job).select(
        "movie_id", "line_no", "pos", F.col("e.id").alias("person_id"), F.col("e.name").alias("person_name")
    )


def _crew_role(entry) -> F.Column:
    return F.when(entry["job"] == DIRECTOR_JOB, F.lit(ROLE_DIRECTOR)).when(
        entry["job"] == PRODUCER_JOB, F.lit(ROLE_PRODUCER)
    )


def people_entries(credits: DataFrame) -> DataFrame:
    """Actors, directors and producers with their role rank, from one explode.

    Cast and the two crew jobs are gathered into one array per record, so
    the decoded lists are read once instead of once per role.
    """
    cast = F.transform(
        "cast",
        lambda e, i: F.struct(
            e["id"].alias("person_id"), e["name"].alias("person_name"), F.lit(ROLE_CAST).alias("role"), i.alias("pos")
        ),
    )
    crew = F.filter(
        F.transform(
            "crew",
            lambda e, i: F.struct(
                e["id"].alias("person_id"), e["name"].alias("person_name"), _crew_role(e).alias("role"), i.alias("pos")
            ),
        ),
        lambda x: x["role"].isNotNull(),
    )
    exploded = _explode(credits, ["line_no"], F.concat(cast, crew))
    return exploded.select("e.person_id", "e.person_name", "e.role", "line_no", "e.pos")


def dim_people(credits: DataFrame) -> DataFrame:
    return first_name(people_entries(credits), "person_id", "person_name", ["role", "line_no", "pos"])


def bridge_movie_cast(credits: DataFrame, fact: DataFrame, people: DataFrame) -> DataFrame:
    """One row per (movie, person): the first entry by credits line_no, then position."""
    first = (
        cast_entries(credits)
        .where(F.col("person_id").isNotNull())
        .groupBy("movie_id", "person_id")
        .agg(
            F.min_by(
                F.struct("character_name", "cast_order"), F.struct("line_no", "pos")
            ).alias("e")
        )
        .select("movie_id", "person_id", "e.character_name", "e.cast_order")
    )
    return keep_parents(first, [(fact, "movie_id"), (people, "person_id")])


def _crew_bridge(credits: DataFrame, job: str, fact: DataFrame, people: DataFrame) -> DataFrame:
    pairs = crew_entries(credits, job).where(F.col("person_id").isNotNull()).select("movie_id", "person_id").distinct()
    return keep_parents(pairs, [(fact, "movie_id"), (people, "person_id")])


def bridge_movie_directors(credits: DataFrame, fact: DataFrame, people: DataFrame) -> DataFrame:
    return _crew_bridge(credits, DIRECTOR_JOB, fact, people)


def bridge_movie_producers(credits: DataFrame, fact: DataFrame, people: DataFrame) -> DataFrame:
    return _crew_bridge(credits, PRODUCER_JOB, fact, people)
