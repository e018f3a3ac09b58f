"""Reports worked out by hand over five made-up movies with namesakes, ties and missing values."""

import pytest

from reelhouse import jobs
from reelhouse.operators import star
from reelhouse.plans import build
from reelhouse.plans import movie_queries as mq
from reelhouse.plans import platform_queries as pq
from reelhouse.plans.warehouse import ReportWarehouse
from reelhouse.sources.raw import RawInputs

MOVIE_COLS = (
    "line_no bigint, id string, title string, release_date string, budget string, revenue string, "
    "vote_average string, genres string, production_companies string, belongs_to_collection string"
)
DRAMA, COMEDY = "{'id': 1, 'name': 'Drama'}", "{'id': 2, 'name': 'Comedy'}"
STUDIO_A, STUDIO_B = "{'name': 'Studio A', 'id': 7}", "{'name': 'Studio B', 'id': 9}"
SAGA = "{'id': 50, 'name': 'Tree Saga'}"
MOVIES = [
    (1, "1", "Amber", "2000-01-01", "1000000", "3000000", "8.0", f"[{DRAMA}, {COMEDY}]", f"[{STUDIO_A}, {STUDIO_B}]", SAGA),
    # The same genre and studio names under other ids, in another case and with an accent.
    (2, "2", "Birch", "2000-02-01", "1000000", "2000000", "7.0", "[{'id': 3, 'name': 'DRAMA'}, {'id': 4, 'name': None}]",
     "[{'name': 'studio á', 'id': 8}]", SAGA),
    (3, "3", "Cedar", "2001-01-01", "2000000", "1000000", "6.0", f"[{COMEDY}]", f"[{STUDIO_B}]", SAGA),
    (4, "4", "Dune Grass", "2001-02-01", "0", "500", "5.0", f"[{COMEDY}]", f"[{STUDIO_B}]", None),
    (5, "5", "Elm", "2001-03-01", "1000000", None, "9.0", f"[{DRAMA}]", "[]", None),
    (6, "6", "  ", "2001-03-01", "1000000", "1", "9.0", f"[{DRAMA}]", "[]", None),
]


def _cast(*people):
    return str([{"id": i, "name": name, "character": "Self", "order": order} for i, name, order in people])


def _director(i, name):
    return str([{"id": i, "name": name, "job": "Director"}])


CREDITS = [
    (1, _cast((100, "Ann", 0), (101, "Bob", 3)), _director(200, "Dée"), "1"),
    (2, _cast((100, "Ann", 0)), _director(201, "DEE"), "2"),
    (3, _cast((100, "Ann", 0), (101, "Bob", 1)), _director(202, "Eve"), "3"),
    (4, "[]", "[]", "4"),
    (5, _cast((100, "Ann", 0)), "[]", "5"),
]
CATALOG = [
    (0, 1, "amber", 2000, "all", "90/100", 1, 1, 0, 0),
    (1, 2, "Birch ", 2000, "all", "90/100", 1, 0, 0, 0),
    (2, 3, "CEDAR", 2001, None, None, 0, 1, 0, 0),
    (3, 4, "Unknown", 1999, "7+", "95/100", 1, 0, 0, 0),
]


@pytest.fixture(scope="module")
def wh(spark):
    raw_movies = spark.createDataFrame(MOVIES, MOVIE_COLS).selectExpr(
        "*", *(f"cast(null as string) as {c}" for c in
               ("runtime", "vote_count", "popularity", "poster_path", "overview", "original_language"))
    )
    catalog_cols = (
        "row_index bigint, streaming_id bigint, title string, release_year int, age string, rotten_tomatoes string, "
        "netflix int, hulu int, prime_video int, disney_plus int"
    )
    raw = RawInputs(
        movies=raw_movies,
        credits=spark.createDataFrame(CREDITS, "line_no bigint, cast string, crew string, id string"),
        catalog=spark.createDataFrame(CATALOG, catalog_cols),
        denylist=spark.createDataFrame([], "movie_id bigint, reason string"),
    )
    return ReportWarehouse(spark, raw)


A, B = "Studio A", "Studio B"
EXPECTED = {
    "genre performance": (mq.genre_performance, {}, [("Drama", 3, 8.0, 2.5, 3e6), ("Comedy", 2, 7.0, 1.75, 1e6)]),
    "genre ranking": (
        mq.genre_ranking, {},
        [("Drama", 3, 2.5, 3e6, 1, 1, 4e6, 75.0), ("Comedy", 2, 1.75, 1e6, 2, 2, 4e6, 25.0)],
    ),
    "top franchises": (mq.top_franchises, {}, [("Tree Saga", 3, 2e6, 1.83, 7.0, 2000, 2001)]),
    "top directors": (
        mq.top_directors, {"min_movies": 1}, [("Dée", 2, 7.5, 2.5, 3e6), ("Eve", 1, 6.0, 0.5, -1e6)],
    ),
    "directors with two movies": (mq.top_directors, {"min_movies": 2}, [("Dée", 2, 7.5, 2.5, 3e6)]),
    "directors by genre": (
        mq.directors_by_genre, {"min_movies": 1},
        [("Comedy", "Dée", 1, 8.0, 2e6, 1), ("Comedy", "Eve", 1, 6.0, -1e6, 2), ("Drama", "Dée", 2, 7.5, 3e6, 1)],
    ),
    "lead actors": (
        mq.top_lead_actors, {"min_movies": 1}, [("Ann", 3, 7.0, 1.83, 2e6), ("Bob", 1, 6.0, 0.5, -1e6)],
    ),
    "rolling rating": (
        mq.actor_rolling_rating, {"names": ["ann"], "min_movies": 4},
        [("Ann", "Amber", 2000, 8.0, 1, 8.0), ("Ann", "Birch", 2000, 7.0, 2, 7.5),
         ("Ann", "Cedar", 2001, 6.0, 3, 7.0), ("Ann", "Elm", 2001, 9.0, 4, 7.33)],
    ),
    "studio share": (
        mq.studio_share, {},
        [(2000, A, 3e6, 5e6, 60.0), (2000, B, 2e6, 5e6, 40.0), (2001, B, -1e6, -1e6, 100.0)],
    ),
    "return percentile": (
        mq.roi_percentile, {},
        [("Amber", 2000, 1e6, 3.0, 8.0, 100.0), ("Birch", 2000, 1e6, 2.0, 7.0, 50.0), ("Cedar", 2001, 2e6, 0.5, 6.0, 0.0)],
    ),
    "top titles": (
        pq.top_titles, {"k": 2},
        [("Netflix", "Unknown", 1999, 95.0, 1), ("Netflix", "amber", 2000, 90.0, 2), ("Hulu", "amber", 2000, 90.0, 1)],
    ),
    "platform performance": (
        pq.platform_performance, {}, [("Netflix", 2, 7.5, 2.5, 3e6), ("Hulu", 2, 7.0, 1.75, 1e6)],
    ),
    "platform genres": (
        pq.platform_genre_mix, {},
        [("Netflix", "Drama", 2), ("Netflix", "Comedy", 1), ("Hulu", "Comedy", 2), ("Hulu", "Drama", 1)],
    ),
    "leading platform genres": (
        pq.top_platform_genres, {"k": 1}, [("Netflix", "Drama", 2, 1), ("Hulu", "Comedy", 2, 1)],
    ),
    "platform years": (
        pq.platform_year_trend, {},
        [("Netflix", 2000, 2, 7.5, 2.5), ("Hulu", 2000, 1, 8.0, 3.0), ("Hulu", 2001, 1, 6.0, 0.5)],
    ),
    "platform profit": (pq.platform_profit_share, {}, [("Netflix", 3e6, 75.0), ("Hulu", 1e6, 25.0)]),
    "top platform movies": (
        pq.top_platform_movies, {"k": 1}, [("Netflix", "amber", 2000, 2e6, 1), ("Hulu", "amber", 2000, 2e6, 1)],
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_values(wh, name):
    report, arguments, expected = EXPECTED[name]
    found = [tuple(v if isinstance(v, str) else float(v) for v in row) for row in report(wh, **arguments).collect()]
    if report is pq.top_platform_movies:
        found = [(row[0], row[1].lower(), *row[2:]) for row in found]
    assert found == expected
    assert "roi_cap" not in vars(wh), "no report needs the cap"


def test_rejected_genres(wh):
    found = star.rejected_movie_genres(wh.movie_attributes, wh.fact_movies, wh.bridge_movie_genres)
    assert sorted(map(tuple, found.collect())) == [(2, 4, "genre"), (6, 1, "movie")]


def test_table_jobs_store_their_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    root = build.default_location(spark, "tables", folder)
    for _ in range(2):
        rows = jobs.bridge_movie_genres(spark, folder).collect()
        stored = spark.read.parquet(f"{root}/bridge_movie_genres").collect()
        assert len(rows) > 0 and sorted(rows) == sorted(stored)
    assert spark.read.parquet(f"{root}/rejected_movie_genres").count() > 0
