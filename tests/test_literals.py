"""Decoding Python-literal text into typed arrays and structs."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from reelhouse.functions.literals import DICT, LIST, decode_literals
from reelhouse.operators.star import CAST_ENTRY, ID_NAME

CASES = [
    ("""[{'id': 1, 'name': "O'Neil", 'photo': None}]""", [(1, "O'Neil")]),
    ("""[{'id': 2, 'name': 'x: None, y'}]""", [(2, "x: None, y")]),
    ("""[{'id': 3, 'name': 'A\\xa0B', 'adult': False}]""", [(3, "A\xa0B")]),
    ("""[{'id': 4, 'name': 'A'}, 5]""", [(4, "A"), (None, None)]),
    ("""{'id': 5, 'name': 'A'}""", []),
    ("""[{'id':""", []),
    ("[]", []),
    (None, []),
    ("False", []),
    ("", []),
    ("""[{'id': 6.0, 'name': 'it\\'s "q"'}, None, 'text', [1, 2]]""", [(None, 'it\'s "q"'), (None, None), (None, None), (None, None)]),
    ("""[{'id': 7, 'name': 'T'}, (1, 2)]""", [(7, "T"), (None, None)]),
    ("""[{'id': 8, 'name': 'U\\U0001f600'}]""", [(8, "U\U0001f600")]),
    ("""({'id': 9, 'name': 'tuple'},)""", []),
    ("""[{'id': 10, 'name': 'a\\\\xa0'}]""", [(10, "a\\xa0")]),
    # Made-up faulty texts: content after the list, JSON's bare words, a number as a name.
    ("""[{'id': 11, 'name': 'A'}] junk""", []),
    ("""[{'id': 12, 'name': 'A'}]]""", []),
    ("""[{'id': 13, 'name': 'A'}], [1]""", []),
    ("""[{'id': 14, 'name': null}]""", []),
    ("""[true]""", []),
    ("""[{'id': 15, 'name': 5}]""", [(15, None)]),
    ("""[{'id': 16, 'name': 'AC\\/DC'}]""", [(16, "AC\\/DC")]),
    ("""[{'id': True, 'name': 'b'}, {'name': 'no id'}]""", [(None, "b"), (None, "no id")]),
]

DICT_CASES = [
    ("""{'id': 1, 'name': 'Saga', 'poster_path': None, 'backdrop_path': '/x.jpg'}""", (1, "Saga")),
    ("[]", None),
    ("0", None),
    ("""{'id': 2, 'na""", None),
    ("""{'id': 3}""", (3, None)),
    (None, None),
    ("""{'id': 'z', 'name': 'Q'}""", (None, "Q")),
    ("""{'id': 4, 'name': (1,)}""", (4, None)),
]


def _pairs(arr):
    return [(e["id"], e["name"]) for e in arr]


def test_list_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, t string")
    out = {r.i: r for r in decode_literals(df, {"d": ("t", ID_NAME, LIST)}, validity=True).collect()}
    for i, (text, want) in enumerate(CASES):
        assert _pairs(out[i].d) == want, text
    assert out[6].d_is_literal and not out[4].d_is_literal and not out[5].d_is_literal


def test_dict_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(DICT_CASES)], "i int, t string")
    out = {r.i: r.d for r in decode_literals(df, {"d": ("t", ID_NAME, DICT)}).collect()}
    for i, (text, want) in enumerate(DICT_CASES):
        got = None if out[i] is None else (out[i]["id"], out[i]["name"])
        assert got == want, text


names = st.text(
    alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12
)
entries = st.fixed_dictionaries(
    {
        "id": st.integers(min_value=-(2**31), max_value=2**31 - 1),
        "name": names,
        "character": st.one_of(st.none(), names),
        "order": st.integers(min_value=0, max_value=400),
    },
    optional={"profile_path": st.one_of(st.none(), st.booleans(), names)},
)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(entries, max_size=5), min_size=1, max_size=8))
def test_repr_round_trip(spark, lists):
    """Decoding ``repr(x)`` gives back ``x`` for any list of cast entries."""
    df = spark.createDataFrame([(i, repr(v)) for i, v in enumerate(lists)], "i int, t string")
    out = {r.i: r.d for r in decode_literals(df, {"d": ("t", CAST_ENTRY, LIST)}).collect()}
    for i, value in enumerate(lists):
        want = [Row(id=e["id"], name=e["name"], character=e["character"], order=e["order"]) for e in value]
        assert out[i] == want
