"""Key, foreign-key and NOT NULL checks for warehouse tables.

Parquet enforces no constraints, so the build enforces them while
constructing each table (keep-first for keys, semi joins for foreign
keys, filters for NOT NULL).  :func:`rejection_report` counts, per table
and check, the candidate rows each rule removed; :func:`published_violations`
re-checks published tables, where every count must be 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators import catalog, movies, star
from reelhouse.operators.checkpoint import materialize


#: Per kind of entry its dimension, the dimension's key and the bridge to movies.
ENTRY_TABLES = {
    "genre": ("dim_genres", "genre_id", "bridge_movie_genres"),
    "collection": ("dim_collections", "collection_id", "bridge_movie_collections"),
    "company": ("dim_companies", "company_id", "bridge_movie_companies"),
    "cast": ("dim_people", "person_id", "bridge_movie_cast"),
    "director": ("dim_people", "person_id", "bridge_movie_directors"),
    "producer": ("dim_people", "person_id", "bridge_movie_producers"),
}


def _report(df: DataFrame, counts: dict[tuple[str, str], F.Column]) -> DataFrame:
    """One row for each ``(table, check)``, all counted in one aggregation of ``df``."""
    found = df.agg(*(F.coalesce(count, F.lit(0)).cast("bigint").alias(f"n{i}") for i, count in enumerate(counts.values())))
    rows = [
        F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.col(f"n{i}").alias("rejected_rows"))
        for i, (table, check) in enumerate(counts)
    ]
    return found.select(F.inline(F.array(*rows)))


def _key_report(table: str, candidates: DataFrame, key: list[str]) -> DataFrame:
    """Rows without a whole key, and repeats of a key."""
    whole = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    keys = candidates.groupBy(*key).agg(F.count("*").alias("n"))
    return _report(
        keys,
        {
            (table, "not_null:" + ",".join(key)): F.sum(F.when(~whole, F.col("n"))),
            (table, "primary_key"): F.sum(F.when(whole, F.col("n") - 1)),
        },
    )


def rejection_report(wh) -> DataFrame:
    """Rows removed by each primary-key, foreign-key and NOT NULL rule while building.

    Candidates are the rows a table is built from before its rules apply:
    raw movie records for the fact, decoded list entries for the dimensions
    and bridges, all listings for the catalogue fact.  An entry that breaks
    several rules counts for each.  Foreign keys count different keys
    without a parent; children and parents are brought together by one
    aggregation for all children of a parent, so no key sends its rows to
    one task.
    """
    reason = F.col("reason")
    facts = _report(
        wh.movie_quarantine,
        {
            ("fact_movies", "not_null:movie_id"): F.count_if(reason == movies.BAD_ID),
            ("fact_movies", "primary_key"): F.count_if(reason == movies.DUPLICATE_ID),
            ("fact_movies", "denylist"): F.count_if(reason == movies.DENYLISTED),
            ("fact_movies", "not_null:title"): F.count_if(reason == movies.NO_TITLE),
        },
    )

    # Decoding is the costly part: it happens once, and what is kept is one row per pair.
    entries = star.listed_entries(wh.movie_attributes, wh.credits)
    pairs = entries.groupBy("kind", "movie_id", "id").agg(F.count("*").alias("n"), F.count("name").alias("named"))
    pairs = materialize(pairs)
    has_id, n, named = F.col("id").isNotNull(), F.col("n"), F.col("named")

    of_kind = {kind: F.count_if(F.col("kind") == kind).alias(kind) for kind in ENTRY_TABLES}
    dimension = F.create_map(*(F.lit(x) for kind, tables in ENTRY_TABLES.items() for x in (kind, tables[0])))[F.col("kind")]
    ids = pairs.groupBy(dimension.alias("dimension"), "id").agg(F.sum("n").alias("n"), F.sum("named").alias("named"), *of_kind.values())
    of_dimensions, of_pairs = {}, {}
    for kind, (table, key, bridge) in ENTRY_TABLES.items():
        here, mine = F.col("dimension") == table, F.col("kind") == kind
        of_dimensions[table, f"not_null:{key}"] = F.sum(F.when(here & ~has_id, n))
        of_dimensions[table, f"not_null:{key.replace('_id', '_name')}"] = F.sum(F.when(here & has_id, n - named))
        of_dimensions[table, "primary_key"] = F.sum(F.when(here & has_id & (named > 0), named - 1))
        of_dimensions[bridge, f"foreign_key:{key}->{table}"] = F.sum(F.when(here & has_id & (named == 0), F.col(kind)))
        of_pairs[bridge, f"not_null:{key}"] = F.sum(F.when(mine & ~has_id, n))
        of_pairs[bridge, "primary_key"] = F.sum(F.when(mine & has_id, n - 1))

    linked = wh.fact_streaming_movies
    children = {kind: bridge for kind, (_, _, bridge) in ENTRY_TABLES.items()} | {"listing": "fact_streaming_movies"}
    keys = pairs.where(has_id).select("movie_id", "kind")
    keys = keys.union(linked.where("movie_id is not null").select("movie_id", F.lit("listing")))
    keys = keys.union(wh.fact_movies.select("movie_id", F.lit("parent")))
    tagged = keys.groupBy("movie_id").agg(*(F.count_if(F.col("kind") == kind).alias(kind) for kind in ("parent", *children)))
    orphans = {(table, "foreign_key:movie_id->fact_movies"): F.sum(kind) for kind, table in children.items()}

    on_platforms = catalog.bridge_movie_platforms(linked)
    parts = [
        facts,
        _report(ids, of_dimensions),
        _report(pairs, of_pairs),
        _report(tagged.where("parent = 0"), orphans),
        _key_report("dim_platforms", wh.dim_platforms, ["platform_id"]),
        _key_report("fact_streaming_movies", wh.listings, ["streaming_id"]),
        _key_report("bridge_movie_platforms", on_platforms, ["streaming_id", "platform_id"]),
        _report(
            on_platforms.join(wh.dim_platforms, "platform_id", "left_anti"),
            {("bridge_movie_platforms", "foreign_key:platform_id->dim_platforms"): F.count("*")},
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def published_violations(pub) -> DataFrame:
    """Duplicate keys, NULLs in required columns and orphans in published tables."""
    parts = []
    for spec in schemas.WAREHOUSE_TABLES:
        df = pub.table(spec.name)
        key_rows = df.select(*spec.key)
        dup = key_rows.groupBy(*spec.key).count().where(F.col("count") > 1)
        parts.append(_named(spec.name, "primary_key", dup.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)))))
        for col in spec.not_null:
            parts.append(_named(spec.name, f"not_null:{col}", df.agg(F.count_if(F.col(col).isNull()))))
        for fk in spec.foreign_keys:
            child = df.select(*fk.columns).where(F.col(fk.columns[0]).isNotNull())
            orphans = child.join(pub.table(fk.parent).select(*fk.parent_columns), list(fk.columns), "left_anti")
            parts.append(_named(spec.name, f"foreign_key:{fk.columns[0]}->{fk.parent}", orphans.agg(F.count(F.lit(1)))))
    return reduce(DataFrame.unionByName, parts)


def _named(table: str, check: str, one_value: DataFrame) -> DataFrame:
    col = one_value.columns[0]
    return one_value.select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.col(col).cast("bigint").alias("violations")
    )
