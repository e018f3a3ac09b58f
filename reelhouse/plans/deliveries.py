"""Merging later deliveries into a published warehouse, version by version.

A delivery brings further movie records, credits and listings.  Merging it
must end with the tables that a rebuild from all deliveries gives: the return
cap moves for old movies too, a new movie links an old listing, and credits
may come before their movie.  Instead of keeping all deliveries, each version
carries *foundations* -- what is known per movie, per name, per pair and per
listing, with the place it was first delivered at.  A merge decodes the new
delivery alone, adds it to the foundations and derives the tables from them.

Every merge writes a version folder of its own.  Readers see it once its
marker is there, which is written last, so a merge that stops midway changes
nothing and can be repeated; merging a delivery again changes nothing either.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions.parsing import blank_to_null
from reelhouse.operators import catalog, movies, star
from reelhouse.operators.quantiles import percentile_of_counts
from reelhouse.plans.build import write_table
from reelhouse.plans.warehouse import PublishedWarehouse
from reelhouse.sources.raw import RawInputs

MARKER = "_PUBLISHED"
#: Per foundation its key, and the columns that tell which of two rows was delivered first.
FOUNDATIONS = {
    "known_movies": (["movie_id"], ["line_no"]),
    "known_names": (["kind", "id"], ["role", "line_no", "pos"]),
    "known_pairs": (["kind", "movie_id", "id"], ["line_no", "pos"]),
    "known_listings": (["streaming_id"], ["row_index"]),
}
RETURN_COUNTS = "return_counts"
CHANGES = "delivery_changes"
#: Where tables lie that a version shares with earlier ones.
TAKEN_OVER = "tables_taken_over"


class VersionedWarehouse:
    """Versions of a warehouse under ``root``; the newest one with a marker is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _store(self, path: str):
        found = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def published(self) -> list[tuple[int, str, str]]:
        """Number, delivery and folder of each published version, oldest first."""
        root, store = self._store(self.root)
        if not store.exists(root):
            return []
        found = []
        for status in store.listStatus(root):
            name = status.getPath().getName()
            path = f"{self.root}/{name}"
            if name.startswith("version=") and store.exists(self._store(f"{path}/{MARKER}")[0]):
                number, delivery, _ = name.removeprefix("version=").split("~")
                found.append((int(number), delivery, path))
        return sorted(found)

    def current(self) -> PublishedWarehouse | None:
        """The tables as of the last merge that was completed."""
        found = self.published()
        if not found:
            return None
        folder, elsewhere = found[-1][2], {}
        path, store = self._store(f"{folder}/{TAKEN_OVER}")
        if store.exists(path):
            taken = self.spark.read.parquet(f"{folder}/{TAKEN_OVER}").collect()
            elsewhere = {row["table_name"]: f"{self.root}/{row['place']}" for row in taken}
        return PublishedWarehouse(self.spark, folder, elsewhere)

    def new_folder(self, delivery: str) -> str:
        """Where the next version goes, apart from what a stopped merge has left.

        Versions that no delivery leads to have a name that begins with ``+``, as no delivery's may.
        """
        found = self.published()
        return f"{self.root}/version={found[-1][0] + 1 if found else 1:06d}~{delivery}~{uuid.uuid4().hex[:12]}"

    def take_over(self, folder: str, source: PublishedWarehouse) -> None:
        """Let a new version share all tables of ``source`` that it has none of its own for, without copying them."""
        own, store = self._store(folder)
        written = {status.getPath().getName() for status in store.listStatus(own)}
        places = dict(source.elsewhere)
        for status in store.listStatus(self._store(source.root)[0]):
            name = status.getPath().getName()
            if status.isDirectory() and name != TAKEN_OVER:
                places[name] = source.path(name)
        rows = [(name, path.removeprefix(f"{self.root}/")) for name, path in places.items() if name not in written]
        if rows:
            write_table(self.spark.createDataFrame(rows, "table_name string, place string"), f"{folder}/{TAKEN_OVER}")

    def publish(self, folder: str) -> None:
        """Make a version current by one new file."""
        path, store = self._store(f"{folder}/{MARKER}")
        store.create(path, False).close()


def first_rows(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The row delivered first for each key, by an aggregate that combines within each task."""
    rest = [c for c in rows.columns if c not in key + order]
    first = rows.groupBy(*key).agg(F.min(F.struct(*order)).alias("at"), F.min_by(F.struct(*rest, F.lit(0)), F.struct(*order)).alias("row"))
    return first.select(*key, "at.*", *(f"row.{c}" for c in rest)).select(rows.columns)


def _delivered(raw: RawInputs, folder: str, spark: SparkSession) -> dict[str, DataFrame]:
    """The rows that a delivery adds to each foundation, decoded once."""
    path = f"{folder}/delivered_entries"
    decoded = star.decoded_movie_attributes(raw.movies), star.decoded_credits(raw.credits)
    write_table(star.listed_entries(*decoded).where("id is not null"), path)
    entries = spark.read.parquet(path)
    person = F.col("kind").isin("cast", "director", "producer")
    names = entries.where("name is not null").select(F.when(person, "person").otherwise(F.col("kind")).alias("kind"), "id", "role", "line_no", "pos", "name")
    return {
        "known_movies": movies.valid_movies(raw.movies),
        "known_names": names,
        "known_pairs": entries.select("kind", "movie_id", "id", "line_no", "pos", "character_name", "cast_order"),
        "known_listings": catalog.clean_listings(raw.catalog).drop("raw_age", "raw_rt"),
    }


def _derive_tables(base: PublishedWarehouse, denylist: DataFrame, out: PublishedWarehouse) -> None:
    """Write the fourteen tables that the foundations imply, parents before children."""

    def write(name: str, df: DataFrame) -> DataFrame:
        write_table(schemas.SPECS[name].conform(df), out.path(name))
        return out.table(name)

    cap = percentile_of_counts(base.table(RETURN_COUNTS), movies.ROI_CAP_QUANTILE).value
    known = base.table("known_movies")
    denied = denylist.select(F.col("movie_id").cast("int").alias("movie_id")).distinct()
    kept = movies.capped(known, cap).join(denied, "movie_id", "left_anti").where(blank_to_null("title").isNotNull())
    fact = write("fact_movies", movies.conform_fact(kept))

    def named(kind: str, prefix: str) -> DataFrame:
        names = base.table("known_names").where(F.col("kind") == kind)
        return names.select(F.col("id").alias(f"{prefix}_id"), F.col("name").alias(f"{prefix}_name"))

    people = write("dim_people", named("person", "person"))
    for kind, dim, bridge in (
        ("genre", "dim_genres", "bridge_movie_genres"),
        ("collection", "dim_collections", "bridge_movie_collections"),
        ("company", "dim_companies", "bridge_movie_companies"),
        ("cast", None, "bridge_movie_cast"),
        ("director", None, "bridge_movie_directors"),
        ("producer", None, "bridge_movie_producers"),
    ):
        parent = write(dim, named(kind, kind)) if dim else people
        column = parent.columns[0]
        pairs = base.table("known_pairs").where(F.col("kind") == kind).withColumnRenamed("id", column)
        write(bridge, star.keep_parents(pairs, [(fact, "movie_id"), (parent, column)]))

    write("dim_platforms", catalog.dim_platforms(base.spark))
    keys = catalog.movie_keys(fact.join(known.select("movie_id", "line_no"), "movie_id"))
    listings = write("fact_streaming_movies", catalog.link_listings(base.table("known_listings"), keys))
    write("bridge_movie_platforms", catalog.bridge_movie_platforms(listings))


def table_changes(before: DataFrame | None, after: DataFrame, spec: schemas.TableSpec) -> DataFrame:
    """One row: ``rows_before``, ``rows_added`` (new keys) and ``rows_changed`` (same key, another value)."""
    before = after.where("false") if before is None else before
    rest = [c for c in spec.names if c not in spec.key]
    old, new = (df.select(*spec.key, F.struct(F.lit(1), *rest).alias(side)) for df, side in ((before, "old"), (after, "new")))
    both = old.join(new, list(spec.key), "full")
    return both.agg(
        F.lit(spec.name).alias("table_name"),
        F.count("old").alias("rows_before"),
        F.count_if(F.col("old").isNull()).alias("rows_added"),
        F.count_if(F.col("old").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("rows_changed"),
    ).select("table_name", "rows_before", "rows_added", "rows_changed")


def merge_delivery(warehouse: VersionedWarehouse, raw: RawInputs, delivery: str) -> DataFrame:
    """Merge a delivery into the current version, and tell how each table changed.

    ``delivery`` names it (letters, digits, ``-``, ``_`` and ``.``); one that was merged before
    changes nothing, and its changes are returned again.  The first delivery
    starts the warehouse.  Later deliveries must have larger line numbers
    and row indexes.  The deny-list applies whole each time.
    """
    if not delivery or not all(c.isalnum() or c in "-_." for c in delivery):
        raise ValueError(f"not a name for a delivery: {delivery!r}")
    spark = warehouse.spark
    for _, name, folder in warehouse.published():
        if name == delivery:
            return spark.read.parquet(f"{folder}/{CHANGES}")
    raw = raw.checked()
    before = warehouse.current()
    new = PublishedWarehouse(spark, warehouse.new_folder(delivery))
    returns = movies.valid_movies(raw.movies).where("roi is not null").groupBy(F.col("roi").alias("v")).agg(F.count("*").alias("n"))
    if before:
        returns = returns.union(before.table(RETURN_COUNTS)).groupBy("v").agg(F.sum("n").alias("n"))
    write_table(returns, new.path(RETURN_COUNTS))
    for name, rows in _delivered(raw, new.root, spark).items():
        if before:
            rows = rows.unionByName(before.table(name))
        write_table(first_rows(rows, *FOUNDATIONS[name]), new.path(name))
    _derive_tables(new, raw.denylist, new)
    changes = [table_changes(before and before.table(s.name), new.table(s.name), s) for s in schemas.WAREHOUSE_TABLES]
    write_table(reduce(DataFrame.union, changes), new.path(CHANGES))
    warehouse.publish(new.root)
    return spark.read.parquet(new.path(CHANGES))
