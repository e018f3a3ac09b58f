"""Name groups against a brute-force grouping of made-up names."""

import unicodedata

from reelhouse.functions.collation import name_groups


def _loose(name):
    """Case-, accent- and trailing-space-insensitive form, for plain Latin names."""
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFD", name)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return bare.casefold().rstrip(" ")


def test_name_groups_match_brute_force(spark):
    # Made-up dimension rows: one name spelled many ways, accents, trailing
    # spaces, a hot name held by many ids and a missing name.
    rows = [(1, "Émile"), (2, "emile "), (3, "EMILE"), (4, "Zoë"), (5, "zoe"), (6, "Other"), (7, None), (8, None)]
    rows += [(100 + i, "Hot Name" if i % 2 else "hot name  ") for i in range(200)]
    dim = spark.createDataFrame(rows, "genre_id int, genre_name string")

    got = {r.genre_id: (r.group_id, r.group_name) for r in name_groups(dim, "genre_id", "genre_name").collect()}

    members = {}
    for gid, name in rows:
        members.setdefault(_loose(name), []).append((gid, name))
    want = {}
    for group in members.values():
        smallest = min(group)
        for gid, _ in group:
            want[gid] = smallest
    assert got == want
    assert got[2] == (1, "Émile") and got[5] == (4, "Zoë") and got[8] == (7, None)
