"""The integrity report counts what each rule removes, by hand-worked cases."""

from reelhouse import schemas
from reelhouse.operators.integrity import rejection_report
from reelhouse.plans.warehouse import ReportWarehouse
from reelhouse.sources.raw import RawInputs

MOVIE_COLUMNS = ["line_no bigint", *(f"{name} string" for name in schemas.REQUIRED_MOVIE_COLUMNS)]


def movie(line, id_, title, genres="[]", series=None, studios="[]"):
    return (line, id_, title, genres, series, "100", "300", "2001-02-03", "90.0", "7.5", "3.0", "1.5", "/p.jpg", "Plot", studios, "en")


def test_planted_faults_are_counted(spark):
    # Made-up records with faults in most tables.
    drama = "{'id': 1, 'name': 'Drama'}"
    movies = [
        movie(1, "1", "One", f"[{drama}, {drama}, {{'id': None, 'name': 'x'}}]", "{'id': 5, 'name': None}", "[{'name': 'S', 'id': 3}]"),
        movie(2, "1", "Again", f"[{drama}]", None, "[{'name': None, 'id': 3}]"),
        movie(3, "x", "No id", f"[{drama}]"),
        movie(4, "4", "  ", f"[{drama}]"),
        movie(5, "9", "Denied"),
    ]
    cast = "[{'id': 7, 'name': 'Ann', 'character': 'A', 'order': 0}, {'id': 8, 'name': None, 'character': 'B', 'order': 1}]"
    crew = "[{'id': 7, 'name': 'Ann', 'job': 'Director'}, {'id': 7, 'name': 'Ann', 'job': 'Producer'}, {'id': 7, 'name': 'Ann', 'job': 'Producer'}]"
    credits = [(1, cast, crew, "1"), (2, "[]", crew, "77")]
    listings = [(1, 50, "One", 2001, None, None, 1, 0, 0, 0, 0), (2, 50, "One", 2001, None, None, 1, 1, 0, 0, 0)]
    raw = RawInputs(
        spark.createDataFrame(movies, ", ".join(MOVIE_COLUMNS)),
        spark.createDataFrame(credits, "line_no bigint, cast string, crew string, id string"),
        spark.createDataFrame(listings, schemas.RAW_CATALOG_SCHEMA),
        spark.createDataFrame([(9, "not a film")], "movie_id bigint, reason string"),
    )
    report = rejection_report(ReportWarehouse(spark, raw)).collect()
    assert {row.table_name for row in report} == set(schemas.SPECS)
    assert len({(row.table_name, row.check_name) for row in report}) == len(report)
    assert {(row.table_name, row.check_name): row.rejected_rows for row in report if row.rejected_rows} == {
        ("fact_movies", "not_null:movie_id"): 1,
        ("fact_movies", "primary_key"): 1,
        ("fact_movies", "not_null:title"): 1,
        ("fact_movies", "denylist"): 1,
        ("dim_genres", "not_null:genre_id"): 1,
        ("dim_genres", "primary_key"): 3,
        ("bridge_movie_genres", "not_null:genre_id"): 1,
        ("bridge_movie_genres", "primary_key"): 2,
        ("bridge_movie_genres", "foreign_key:movie_id->fact_movies"): 1,
        ("dim_collections", "not_null:collection_name"): 1,
        ("bridge_movie_collections", "foreign_key:collection_id->dim_collections"): 1,
        ("dim_companies", "not_null:company_name"): 1,
        ("bridge_movie_companies", "primary_key"): 1,
        ("dim_people", "not_null:person_name"): 1,
        ("dim_people", "primary_key"): 6,
        ("bridge_movie_cast", "foreign_key:person_id->dim_people"): 1,
        ("bridge_movie_directors", "foreign_key:movie_id->fact_movies"): 1,
        ("bridge_movie_producers", "primary_key"): 2,
        ("bridge_movie_producers", "foreign_key:movie_id->fact_movies"): 1,
        ("fact_streaming_movies", "primary_key"): 1,
    }
