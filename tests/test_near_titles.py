"""Near matches of titles against comparing every title with every movie."""

import random

import pytest

from reelhouse.operators.near_titles import near_keys, rematch_candidates


def edits(a, b):
    """0 or 1 edits between two texts, or None for more."""
    if a == b:
        return 0
    if len(a) < len(b):
        a, b = b, a
    for i in range(len(a)):
        if a[:i] + a[i + 1 :] == b or len(a) == len(b) and a[:i] + b[i] + a[i + 1 :] == b:
            return 1
    return None


def test_keys_within_one_edit(spark):
    rng = random.Random(4)
    keys = ["".join(rng.choice("ab漢😀") for _ in range(rng.randint(1, 5))) for _ in range(250)]
    left, right = sorted(set(keys[:150])), sorted(set(keys[100:]))
    tables = [spark.createDataFrame([(k,) for k in found], "key string") for found in (left, right)]
    got = sorted(tuple(r) for r in near_keys(*tables).collect())
    assert got == sorted((a, b, edits(a, b)) for a in left for b in right if edits(a, b) is not None)


@pytest.fixture(scope="module")
def found(spark):
    movies = [
        (1, "Amélie", 2001), (2, "Amelie!", 2002), (3, "AMELIES", 2001), (4, "Amelie", None), (5, "Up", 2009),
        (6, "???", 2000), (7, "Amelie", 2010), (8, "Untitled", None), (9, "Untitled", None),
    ]
    listings = [
        (10, None, "amelie", 2002), (11, None, "Amelia", 2001), (12, 1, "Amélie", 2001), (13, None, "Upp", None),
        (14, None, "...", 2000), (15, None, "Nothing like it", 2001), (16, None, "untitled ", 1999), (17, None, "amelie", 2002),
    ]
    fact = spark.createDataFrame(movies, "movie_id int, title string, release_year smallint")
    catalog = spark.createDataFrame(listings, "streaming_id int, movie_id int, title string, release_year smallint")
    return {r.streaming_id: tuple(r)[3:] for r in rematch_candidates(catalog, fact).collect()}


def test_best_candidate(found):
    # Fewest edits, then nearest year with unknown ones last, then smallest id.
    assert found == {
        10: (4, 2, "Amelie!", 2002, 0),
        11: (3, 1, "Amélie", 2001, 1),
        13: (1, 5, "Up", 2009, 1),
        16: (2, 8, "Untitled", None, 0),
        17: (4, 2, "Amelie!", 2002, 0),
    }
