"""A hand-computed fixture: metrics, cap, keep-first, reports and catalogue linking."""

from decimal import Decimal

import pytest

from reelhouse.operators import catalog, star
from reelhouse.plans import build
from reelhouse.plans import movie_queries as mq
from reelhouse.plans import platform_queries as pq
from reelhouse.plans.warehouse import FilmWarehouse
from reelhouse.sources.raw import RawInputs

MOVIE_COLS = (
    "line_no bigint, id string, title string, release_date string, budget string, revenue string, "
    "runtime string, vote_average string, vote_count string, popularity string, poster_path string, "
    "overview string, original_language string, genres string, production_companies string, "
    "belongs_to_collection string"
)
GENRES = "[{'id': 1, 'name': 'Drama'}]"
COMPANIES = "[{'name': 'Studio A', 'id': 7}]"


def movie(line_no, id_, title, budget, revenue, date, vote, coll=None):
    return (line_no, id_, title, date, budget, revenue, "90.0", vote, "10.0", "1.000000", "/p.jpg", "Plot", "en",
            GENRES, COMPANIES, coll)


SAGA = "{'id': 50, 'name': 'Alpha Saga', 'poster_path': None}"
MOVIES = [
    movie(1, "1", "Alpha", "1000000", "5000000", "1994-06-01", "8.0", SAGA),
    movie(2, "2", "Alpha II", "2000000", "1000000", "1997-05-02", "6.5", SAGA),
    movie(3, "3", "Tiny", "1000", "200000", "2001-01-01", "7.0"),
    movie(4, "4", "Edge", "100000", "10000000", "1980-12-31", "5.0"),
    movie(5, "5", "Free", "0", "300", "1979-03-03", "4.0"),
    movie(6, "6", "Junk", "/x.jpg", "10", "1", "3.0"),
    # A shifted record: a date where the id should be (made up for the test).
    movie(7, "1997-08-20", "Shifted", "1", "1000", "1997-01-01", "1.0"),
    # The same movie delivered again with another revenue: the first record wins.
    movie(8, "1", "Alpha", "1000000", "9000000", "1994-06-01", "8.0"),
    movie(9, "9.0", "   ", "500", "600", "2001-01-01", "6.0"),
    movie(10, "10", "Denied", "100", "200", "2001-01-01", "6.0"),
]
CATALOG = [
    (0, 1, " ALPHA ", 1994, "13+", "98/100", 1, 0, 1, 0, 0),
    (1, 2, "Alpha II", 1998, "all", None, 0, 1, 0, 0, 0),
    (2, 3, "Tiny", 2001, "PG", "x/100", 0, 0, 0, 0, 0),
    (3, 4, "Junk\t", None, "18+", "40/100", 0, 0, 0, 1, 0),
]
CATALOG_COLS = (
    "row_index bigint, streaming_id bigint, title string, release_year int, age string, rotten_tomatoes string, "
    "netflix int, hulu int, prime_video int, disney_plus int, content_type int"
)


@pytest.fixture(scope="module")
def wh(spark):
    credits = spark.createDataFrame(
        [(1, "[{'id': 100, 'name': 'Ann', 'character': 'Hero', 'order': 0}]", "[{'id': 200, 'name': 'Dee', 'job': 'Director'}]", "1")],
        "line_no bigint, cast string, crew string, id string",
    )
    raw = RawInputs(
        movies=spark.createDataFrame(MOVIES, MOVIE_COLS),
        credits=credits,
        catalog=spark.createDataFrame(CATALOG, CATALOG_COLS),
        denylist=spark.createDataFrame([(10, "not a film"), (10, "not a film"), (999, "absent")], "movie_id bigint, reason string"),
    )
    return FilmWarehouse(spark, raw)


def test_cap_uses_every_valid_record(wh):
    # roi values 5, 0.5, 200, 100, 9 (the repeat), 1.2, 2: the repeat counts.
    values = sorted([5, 0.5, 200, 100, 9, 1.2, 2])
    h = 0.95 * (len(values) - 1)
    lo = int(h)
    expected = values[lo] + (h - lo) * (values[lo + 1] - values[lo])
    assert wh.roi_cap.rows_used == 7
    assert wh.roi_cap.value == pytest.approx(expected)


def test_fact_rows(wh):
    fact = {r.movie_id: r for r in wh.fact_movies.collect()}
    assert sorted(fact) == [1, 2, 3, 4, 5, 6]
    assert fact[1].revenue == 5000000 and fact[1].profit == 4000000
    assert fact[3].roi == Decimal("200.000000") and fact[3].roi_clean is None and fact[3].roi_outlier_flag == 1
    assert fact[4].roi_clean == Decimal("100.000000") and fact[4].roi_outlier_flag == 0
    assert fact[5].roi is None and fact[5].profit == 300 and fact[5].roi_outlier_flag == 0
    assert fact[6].budget is None and fact[6].profit is None and fact[6].release_date is None
    assert fact[2].rating_per_million_budget == Decimal("3.250000")


def test_quarantine_reasons(wh):
    reasons = {r.line_no: r.reason for r in wh.movie_quarantine.collect()}
    assert reasons == {7: "bad_id", 8: "duplicate_id", 9: "no_title", 10: "denylisted"}


def test_credits_are_decoded_once_for_a_build(wh, out_dir, monkeypatch):
    decoded = []
    decode = star.decode_literals
    monkeypatch.setattr(star, "decode_literals", lambda df, specs, **options: decoded.append(set(specs)) or decode(df, specs, **options))
    counts = dict(build.build_movie_tables(FilmWarehouse(wh.spark, wh.raw), out_dir))
    assert counts["bridge_movie_cast"] == 1 and counts["bridge_movie_directors"] == 1
    assert decoded.count({"cast", "crew"}) == 1


def test_top_profit_and_roi(wh):
    assert [r.title for r in mq.top_profit(wh).collect()] == ["Edge", "Alpha", "Tiny", "Free", "Alpha II"]
    assert [r.title for r in mq.top_roi(wh).collect()] == ["Edge", "Alpha", "Alpha II"]


def test_yoy_growth(wh):
    rows = {r.release_year: r.yoy_growth_pct for r in mq.yoy_profit_growth(wh).collect()}
    assert rows[1980] is None
    assert rows[1994] == pytest.approx(-59.6)
    assert rows[1997] == pytest.approx(-125.0)
    assert rows[2001] == pytest.approx(-119.9)


def test_franchise_drift(wh):
    rows = mq.sequel_rating_drift(wh).collect()
    assert [(r.sequel_no, r.title) for r in rows] == [(1, "Alpha"), (2, "Alpha II")]
    assert rows[1].rating_change_vs_previous == Decimal("-1.50")


def test_catalogue(wh):
    fact = {r.streaming_id: r for r in wh.fact_streaming_movies.collect()}
    assert fact[1].movie_id == 1 and fact[1].platform_count == 2 and fact[1].rt_score == Decimal("98.00")
    assert fact[2].movie_id is None and fact[2].age_rating == "All"
    assert fact[3].movie_id == 3 and fact[3].age_rating is None and fact[3].rt_score is None
    assert fact[4].movie_id == 6 and fact[4].match_status == "matched"
    rate = catalog.report_match_rate(wh.match_counts).first()
    assert (rate.matched, rate.unmatched, rate.match_rate_pct) == (3, 1, 75.0)
    bridge = sorted(tuple(r) for r in wh.bridge_movie_platforms.collect())
    assert bridge == [(1, 1, 1), (1, 1, 3), (2, None, 2), (4, 6, 4)]
    assert {r.availability_type: r.title_count for r in pq.exclusivity(wh).collect()} == {
        "Exclusive": 2,
        "Multi-platform": 2,
    }
    overlap = {r.platform_count: r.pct_of_catalog for r in pq.platform_overlap(wh).collect()}
    assert overlap == {0: 25.0, 1: 50.0, 2: 25.0}


def test_star_tables(wh):
    assert [tuple(r) for r in wh.dim_genres.collect()] == [(1, "Drama")]
    assert sorted(r.movie_id for r in wh.bridge_movie_genres.collect()) == [1, 2, 3, 4, 5, 6]
    assert [tuple(r) for r in wh.bridge_movie_directors.collect()] == [(1, 200)]
    assert sorted(tuple(r) for r in wh.dim_people.collect()) == [(100, "Ann"), (200, "Dee")]
