"""Reports beyond the published query set, checked by brute force."""

import math
from collections import defaultdict

import pytest

from reelhouse import jobs


def _fit(points):
    """Least-squares slope and r-squared of (x, y) points, by hand."""
    n = len(points)
    mx = sum(x for x, _ in points) / n
    my = sum(y for _, y in points) / n
    sxx = sum((x - mx) ** 2 for x, _ in points)
    syy = sum((y - my) ** 2 for _, y in points)
    sxy = sum((x - mx) * (y - my) for x, y in points)
    if sxx == 0:
        return None, None
    r2 = 1.0 if syy == 0 else sxy * sxy / (sxx * syy)
    return sxy / sxx, r2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_franchise_rating_trend_matches_hand_fit(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    # Every franchise movie, grouped by franchise name, as the drift report lists them.
    points = defaultdict(list)
    for r in jobs.sequel_rating_drift(spark, path).collect():
        if r.vote_average is not None and r.release_year is not None:
            points[r.collection_name].append((float(r.release_year), float(r.vote_average)))
    want = {}
    for name, pts in points.items():
        if len(pts) >= 3:
            want[name] = (len(pts), *_fit(pts))

    got = {r.collection_name: r for r in jobs.franchise_rating_trend(spark, path).collect()}
    assert set(got) == set(want)
    assert want, "the inputs should hold franchises with three rated movies"
    for name, (n, slope, r2) in want.items():
        row = got[name]
        assert row.rated_movies == n
        if slope is None:
            assert row.rating_change_per_year is None and row.r_squared is None
        else:
            assert math.isclose(row.rating_change_per_year, slope, rel_tol=1e-9, abs_tol=1e-12)
            assert math.isclose(row.r_squared, r2, rel_tol=1e-9, abs_tol=1e-12)


def test_franchise_rating_trend_orders_declines_first(spark, data_dir):
    slopes = [r.rating_change_per_year for r in jobs.franchise_rating_trend(spark, f"{data_dir}/sf0.01").collect()]
    present = [s for s in slopes if s is not None]
    assert present == sorted(present)
    assert slopes[: len(present)] == present
