"""The filter cube by hand, and the drivers of returns against numpy."""

from decimal import Decimal
from types import SimpleNamespace

import numpy as np
import pytest

from reelhouse import schemas
from reelhouse.operators.quantiles import percentile_of_counts
from reelhouse.plans.dashboard import cube, driver_effects


def tables(spark, facts, **others):
    wh = {"spark": spark, "fact_movies": spark.createDataFrame(
        facts, "movie_id int, release_year smallint, runtime int, budget bigint, revenue bigint, profit bigint,"
        " roi_clean decimal(18,6), roi_capped decimal(18,6), vote_average decimal(4,2)")}
    return SimpleNamespace(**wh, **{name: spark.createDataFrame(rows, schemas.SPECS[name].schema) for name, rows in others.items()})


GENRES = [(1, "Drama"), (2, "Comedy"), (3, "drama ")]


def test_each_movie_counts_once(spark):
    d = Decimal
    facts = [
        (1, 2000, 90, 10, 30, 20, d("3"), d("3"), d("8.00")),
        (2, 2000, 90, 10, 5, -5, d("0.5"), d("0.5"), d("6.01")),
        (3, None, 90, 10, None, None, None, None, None),
        (4, 2000, 90, 0, 100, 100, None, None, d("1.00")),
    ]
    wh = tables(
        spark, facts, dim_genres=GENRES, dim_platforms=[(1, "Netflix"), (2, "Hulu")],
        bridge_movie_genres=[(1, 1), (1, 3), (1, 2), (2, 3), (4, 1)],
        bridge_movie_platforms=[(7, 1, 1), (8, 1, 1), (9, 1, 2), (10, None, 1), (11, 3, 2)],
    )
    got = {tuple(r)[:6]: tuple(r)[6:] for r in cube(wh).collect()}
    assert got[True, True, True, None, None, None] == (3, 15, 7.01, 1.75)
    assert got[True, False, True, None, "Drama", None] == (2, 15, 7.01, 1.75)
    assert got[True, False, True, None, None, None] == (1, None, None, None)
    assert got[False, True, True, 2000, None, None] == (2, 15, 7.01, 1.75)
    assert got[True, True, False, None, None, "Netflix"] == (1, 20, 8.0, 3.0)
    assert got[True, True, False, None, None, None] == (1, -5, 6.01, 0.5)
    assert got[False, False, False, 2000, "Comedy", "Hulu"] == (1, 20, 8.0, 3.0)
    # Movie 1 has 2 genres and 2 platforms, the others one of each: the number of cells follows.
    assert len(got) == 2 * (3 * 3 + 2 * 2 + 2 * 2) - 2 * 1 - 1 - 3


def test_effects_match_least_squares(spark):
    rng = np.random.default_rng(6)
    facts, genres, series = [], [], []
    for i in range(300):
        budget, runtime, year, vote = int(rng.integers(1, 10**8)), int(rng.integers(60, 200)), int(rng.integers(1950, 2020)), round(float(rng.uniform(1, 9)), 2)
        facts.append((i, year, runtime, budget, int(rng.integers(0, 3)) * 1000, 0, None, Decimal(str(round(vote + runtime / 100, 4))), Decimal(str(vote))))
        genres += [(i, g) for g in (1, 2, 3) if rng.random() < 0.4]
        series += [(i, 5)] if rng.random() < 0.3 else []
    wh = tables(spark, facts, dim_genres=[*GENRES, (4, "Unused")], bridge_movie_genres=genres, bridge_movie_collections=series)
    got = {r.driver: r.effect for r in driver_effects(wh).collect()}

    kept = [f for f in facts if f[4] > 0]
    has = lambda i, *ids: any((i, g) in genres for g in ids)
    x = np.array([[np.log(f[3]), f[2], f[1], float(f[8]), (f[0], 5) in series, has(f[0], 1, 3), has(f[0], 2)] for f in kept], float)
    y = np.array([float(f[7]) for f in kept])
    x, y = (x - x.mean(0)) / x.std(0), y - y.mean()
    want = np.linalg.solve(x.T @ x / len(y) + 0.01 * np.eye(x.shape[1]), x.T @ y / len(y))
    names = ["budget", "runtime", "release_year", "vote_average", "franchise", "genre: Drama", "genre: Comedy"]
    assert got.pop("genre: Unused") == 0
    assert got == pytest.approx(dict(zip(names, want)), abs=2e-6)
    wh.fact_movies = wh.fact_movies.where("false")
    assert driver_effects(wh).count() == 0


@pytest.mark.parametrize("p", [0.0, 0.5, 0.95, 1.0])
def test_percentile_of_counts(spark, p, monkeypatch):
    monkeypatch.setattr("reelhouse.operators.quantiles.RANKED_VALUES", 5)
    monkeypatch.setattr("reelhouse.operators.quantiles.RANGE_PARTS", 7)
    rng = np.random.default_rng(1)
    for values in (np.round(np.exp(rng.normal(0, 8, 300)), 3), np.array([1.0, 1e300, 2.0, 2.0]), np.array([3.0])):
        found, times = np.unique(values, return_counts=True)
        counts = spark.createDataFrame(list(zip(found.tolist(), times.tolist())), "v double, n bigint")
        got = percentile_of_counts(counts, p)
        assert (got.value, got.rows_used) == (pytest.approx(np.quantile(values, p), rel=1e-12), len(values))
