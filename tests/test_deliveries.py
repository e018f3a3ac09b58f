"""Merging deliveries one after the other ends with the tables of a rebuild from all of them."""


import pytest

from reelhouse import schemas
from reelhouse.plans import deliveries, maintenance
from reelhouse.plans.deliveries import VersionedWarehouse, merge_delivery
from reelhouse.plans.warehouse import FilmWarehouse
from reelhouse.sources.raw import RawInputs

MOVIES = ["line_no bigint", *(f"{name} string" for name in schemas.REQUIRED_MOVIE_COLUMNS)]
CREDITS = "line_no bigint, cast string, crew string, id string"
LISTINGS = schemas.RAW_CATALOG_SCHEMA


def movie(line, id_, title, budget, revenue, genres="[]", series=None, studios="[]"):
    return (line, id_, title, genres, series, budget, revenue, "2001-02-03", "90.0", "7.5", "3.0", "1.5", "/p.jpg", "Plot", studios, "en")


# Made-up records; each later delivery changes what the earlier ones led to.
DRAMA, COMEDY = "[{'id': 1, 'name': 'Drama'}]", "[{'id': 1, 'name': 'drama'}, {'id': 2, 'name': 'Comedy'}]"
PARTS = [
    (
        [movie(1, "1", "One", "100", "300", DRAMA), movie(2, "bad", "No id", "1", "1"), movie(3, "3", "Denied", "10", "10")],
        [(1, "[{'id': 7, 'name': 'Ann', 'character': 'A', 'order': 0}]", "[{'id': 8, 'name': 'Bo', 'job': 'Director'}]", "4"),
         (2, "[]", "[{'id': 9, 'name': 'Cy B.', 'job': 'Producer'}, {'id': 9, 'name': 'x', 'job': 'Writer'}]", "1")],
        [(1, 50, "Four", 2001, "all", "90/100", 1, 0, 0, 0, 0), (2, 51, " one", 2001, None, None, 1, 1, 0, 0, 0)],
    ),
    (
        [movie(5, "4.0", "Four", "100", "5000", COMEDY, "{'id': 5, 'name': 'Saga'}"), movie(6, "1", "One again", "100", "999")],
        [(3, "[{'id': 9, 'name': 'Cy', 'character': '', 'order': 1}, {'id': 7, 'name': 'Anna', 'character': 'B', 'order': 2}]", "[]", "4")],
        [(3, 50, "Other", 1999, "7+", None, 0, 1, 0, 0, 0), (4, 52, "Nobody", None, "13+", "x", 0, 0, 0, 1, 0)],
    ),
    ([movie(7, "8", "Eight", "0", "5", DRAMA, None, "[{'name': 'S', 'id': 3}]")], [], []),
]


def raw_inputs(spark, parts):
    made = [spark.createDataFrame([row for part in parts for row in part[i]], schema) for i, schema in enumerate((", ".join(MOVIES), CREDITS, LISTINGS))]
    return RawInputs(*made, spark.createDataFrame([(3, "not a film"), (3, "again")], "movie_id bigint, reason string"))


def contents(warehouse):
    return {spec.name: sorted(map(tuple, spec.conform(warehouse.table(spec.name)).collect()), key=str) for spec in schemas.WAREHOUSE_TABLES}


@pytest.fixture(scope="module")
def merged(spark, scratch):
    warehouse = VersionedWarehouse(spark, f"{scratch}/versions")
    assert warehouse.current() is None
    merge_delivery(warehouse, raw_inputs(spark, PARTS[:1]), "first")
    changes = merge_delivery(warehouse, raw_inputs(spark, PARTS[1:2]), "second").collect()
    return warehouse, {r.table_name: tuple(r)[1:] for r in changes}


def test_same_tables_as_a_rebuild(spark, merged):
    assert contents(merged[0].current()) == contents(FilmWarehouse(spark, raw_inputs(spark, PARTS[:2])))


def test_changes_are_counted(merged):
    changes = merged[1]
    assert set(changes) == set(schemas.SPECS)
    # The cap moved for movie 1; movie 4 links a listing and completes credits that came before it.
    assert changes["fact_movies"] == (1, 1, 1)
    assert changes["fact_streaming_movies"] == (2, 1, 1)
    assert changes["bridge_movie_cast"] == (0, 2, 0)
    assert changes["bridge_movie_directors"] == (0, 1, 0)
    # Person 9 was first known as a producer; a cast entry's name comes before that.
    assert changes["dim_people"] == (3, 0, 1)
    assert changes["dim_platforms"] == (4, 0, 0)


def test_a_stopped_merge_can_be_repeated(spark, merged, monkeypatch):
    warehouse = merged[0]
    before = warehouse.published()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(deliveries, "table_changes", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            merge_delivery(warehouse, raw_inputs(spark, PARTS[2:]), "third")
    assert warehouse.published() == before

    first = merge_delivery(warehouse, raw_inputs(spark, PARTS[2:]), "third").collect()
    done = contents(warehouse.current())
    assert done == contents(FilmWarehouse(spark, raw_inputs(spark, PARTS)))
    again = merge_delivery(warehouse, raw_inputs(spark, PARTS[2:]), "third").collect()
    assert sorted(first) == sorted(again) and len(warehouse.published()) == 3
    with pytest.raises(ValueError):
        merge_delivery(warehouse, raw_inputs(spark, PARTS), "a/b")


def test_denylist_merge_makes_one_new_version(spark, scratch, monkeypatch):
    warehouse = VersionedWarehouse(spark, f"{scratch}/denied")
    merge_delivery(warehouse, raw_inputs(spark, PARTS[:2]), "first")
    before = contents(warehouse.current())
    denied = spark.createDataFrame([(4,), (4,), (77,), (None,)], "movie_id bigint")

    with monkeypatch.context() as patched:
        patched.setattr(VersionedWarehouse, "take_over", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            maintenance.merge_denylist(warehouse, denied)
    assert contents(warehouse.current()) == before

    # Movie 4 has two genres, a collection, two actors and a director; one listing links to it.
    assert [tuple(row) for row in maintenance.merge_denylist(warehouse, denied).collect()] == [(4, 6, 1)]
    after = contents(warehouse.current())
    assert [row[0] for row in after["fact_movies"]] == [1]
    assert {row[0] for name in maintenance.MOVIE_BRIDGES for row in after[name]} == {1}
    assert {row[0]: (row[1], row[-2]) for row in after["fact_streaming_movies"]}[50] == (None, "unmatched")
    assert all(after[name] == before[name] for name in after if name.startswith("dim_"))

    assert maintenance.merge_denylist(warehouse, denied).isEmpty() and len(warehouse.published()) == 2
    # A later delivery builds on what the version took over.
    merge_delivery(warehouse, raw_inputs(spark, PARTS[2:]), "third")
    assert contents(warehouse.current()) == contents(FilmWarehouse(spark, raw_inputs(spark, PARTS)))
