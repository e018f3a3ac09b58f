"""Decode Python-literal text (lists of dicts, or one dict) into typed columns.

The nested movie and credits fields arrive as the ``repr`` of Python
objects: single-quoted strings, ``None``/``True``/``False`` and ``\\xNN``
escapes.  Decoding runs in two tiers:

1. **JVM path.**  Regular expressions rewrite the few Python-only tokens
   into JSON (``None`` -> ``null`` and so on, only outside string
   literals; ``\\xNN`` -> ``\\u00NN`` only where the backslash is not
   itself escaped).  ``from_json`` with single quotes allowed then reads
   the list as ``array<string>``, which keeps every element's own JSON
   text, and each element is parsed against the target struct.  Spark's
   partial results leave a mistyped field NULL while keeping the others.
2. **Arrow fallback.**  Text that starts like a list (or a dict, for the
   dict decoder) but that the JVM path cannot read -- tuples, ``\\U``
   escapes, trailing commas, truncated text -- is sent to a vectorised
   pandas UDF that uses ``ast.literal_eval``.  The UDF receives NULL for
   every row the JVM path has decoded, so it only does real work on the
   rare leftovers.

Rules, matching Python semantics: a list gives one element per item in
order; a dict item gives its named keys (missing key or wrong type gives
NULL); any other item gives an element whose fields are all NULL; NULL,
malformed or non-list text gives an empty list.  For the dict decoder,
only a dict gives a struct, anything else gives NULL.
"""

from __future__ import annotations

import ast
import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
}
_CORRUPT = "_corrupt_record"

# Prefix of text up to a bare word: quoted strings are skipped whole, so a
# word inside a string literal is never touched.  ``{first}`` is the first
# letter of the word being replaced.
_OUTSIDE_STRINGS = (
    r"""\G((?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|[^'"{first}])*+){word}"""
)
# Python constants and their JSON spelling.
_PY_WORDS = (("None", "null"), ("True", "true"), ("False", "false"))
# ``\xNN`` preceded by an even number of backslashes is an escape.
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})"


def _json_rewrites() -> list[tuple[str, str, str]]:
    """``(token, pattern, replacement)`` for each Python-only token."""
    steps = [
        (word, _OUTSIDE_STRINGS.format(first=word[0], word=word), "$1" + json_word) for word, json_word in _PY_WORDS
    ]
    return steps + [("\\x", _HEX_ESCAPE, "$1\\\\u00$2")]


def _with_json_text(df: DataFrame, src: str, out: str, wrap: bool) -> DataFrame:
    """Add ``out``: the text of ``src`` with Python-only tokens rewritten into JSON.

    Each rewrite is a regular-expression pass over the whole text, so it
    runs only on values that contain its token at all (a substring test is
    far cheaper than the pass), and each pass is its own projection so the
    text is never rebuilt twice.
    """
    df = df.withColumn(out, F.col(src))
    for token, pattern, replacement in _json_rewrites():
        c = F.col(out)
        df = df.withColumn(out, F.when(c.contains(token), F.regexp_replace(c, pattern, replacement)).otherwise(c))
    if wrap:
        df = df.withColumn(out, F.concat(F.lit("["), F.col(out), F.lit("]")))
    return df


def _first_char(text: Column) -> Column:
    return F.substring(F.regexp_replace(text, r"^[ \t]+", ""), 1, 1)


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(_CORRUPT, T.StringType())])


def _element(elem_json: Column, schema: T.StructType) -> Column:
    """One list item: a dict gives its fields, anything else all-NULL fields."""
    parsed = F.from_json(
        elem_json, _with_corrupt(schema), {**_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT}
    )
    fields = [parsed.getField(f.name).alias(f.name) for f in schema.fields]
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    is_dict = elem_json.startswith("{")
    return F.when(is_dict, F.struct(*fields)).otherwise(F.struct(*nulls))


def _whole_list(text: Column) -> Column:
    """The items of a JSON list; NULL if anything follows it."""
    kind = T.StructType([T.StructField("items", T.ArrayType(T.StringType())), T.StructField(_CORRUPT, T.StringType())])
    options = {**_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT}
    parsed = F.from_json(F.concat(F.lit('{"items":'), text, F.lit("}")), kind, options)
    return F.when(parsed[_CORRUPT].isNull(), parsed["items"])


def _odd_values(schema: T.StructType) -> str:
    """Pattern of what JSON takes but Python or the schema may not: bare words, text fields that hold no text, and ``\\/``."""
    texts = "|".join(f.name for f in schema.fields if isinstance(f.dataType, T.StringType))
    return rf"""\\/|\b(?:null|true|false)\b|['"](?:{texts})['"]\s*:\s*[^'"N\s]"""


def _element_of(schema: T.StructType):
    return lambda e: _element(e, schema)


# --------------------------------------------------------------------------
# Arrow fallback
# --------------------------------------------------------------------------


def _fallback_udf(schema: T.StructType, want_list: bool):
    """Vectorised ``ast.literal_eval`` decoder returning canonical JSON text.

    Everything it needs is defined inside, so the function pickles by
    value and runs on executors that do not have this package installed.
    """
    int_fields = {f.name for f in schema.fields if isinstance(f.dataType, (T.IntegerType, T.LongType))}
    names = [f.name for f in schema.fields]

    def typed(name, value):
        if name in int_fields:
            ok = isinstance(value, int) and not isinstance(value, bool) and -(2**31) <= value < 2**31
        else:
            ok = isinstance(value, str)
        return value if ok else None

    def item(value):
        if not isinstance(value, dict):
            return {}
        return {n: typed(n, value.get(n)) for n in names}

    def one(text):
        if text is None:
            return None
        try:
            value = ast.literal_eval(text)
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            value = None
        if want_list:
            return json.dumps([item(v) for v in value]) if isinstance(value, list) else "null"
        return json.dumps(item(value)) if isinstance(value, dict) else "null"

    @F.pandas_udf(T.StringType())
    def decode_python_literal(texts: pd.Series) -> pd.Series:
        return texts.map(one)

    return decode_python_literal


# --------------------------------------------------------------------------
# Public decoders
# --------------------------------------------------------------------------

LIST = "list"
DICT = "dict"


def decode_literals(
    df: DataFrame, specs: dict[str, tuple[str, T.StructType, str]], validity: bool = False
) -> DataFrame:
    """Add decoded columns to ``df``.

    ``specs`` maps an output column to ``(source column, struct schema,
    kind)`` where kind is :data:`LIST` (gives ``array<struct>``, never
    NULL) or :data:`DICT` (gives ``struct`` or NULL).

    The work is staged in separate projections -- JSON text and the
    item array first, then the typed result -- so the regular expressions
    run once per value and the Python fallback sees only the leftovers.
    """
    tmp = {out: f"__{out}" for out in specs}
    for out, (src, _schema, kind) in specs.items():
        df = _with_json_text(df, src, tmp[out] + "_json", wrap=kind == DICT)
    first = {}
    for out, (src, schema, _kind) in specs.items():
        first[tmp[out] + "_c"] = _first_char(F.col(src))
        first[tmp[out] + "_items"] = _whole_list(F.col(tmp[out] + "_json"))
        first[tmp[out] + "_odd"] = F.col(src).rlike(_odd_values(schema))
    df = df.withColumns(first).drop(*[tmp[out] + "_json" for out in specs])

    native = {}
    for out, (src, schema, kind) in specs.items():
        c, items = F.col(tmp[out] + "_c"), F.when(~F.col(tmp[out] + "_odd"), F.col(tmp[out] + "_items"))
        if kind == LIST:
            decoded = F.when(c == "[", F.transform(items, _element_of(schema)))
            leftover = F.when(c.isin("[", "(") & decoded.isNull(), F.col(src))
        else:
            ok = (c == "{") & items.isNotNull() & (F.size(items) == 1)
            decoded = F.when(ok & items[0].startswith("{"), _element(items[0], schema))
            leftover = F.when(c.isin("{", "(") & ~F.coalesce(ok, F.lit(False)), F.col(src))
        native[tmp[out] + "_native"] = decoded
        native[tmp[out] + "_left"] = leftover
    df = df.withColumns(native)

    final = {}
    for out, (src, schema, kind) in specs.items():
        left = F.col(tmp[out] + "_left")
        decoded = F.col(tmp[out] + "_native")
        if kind == LIST:
            target = T.ArrayType(schema)
            fallback = F.from_json(_fallback_udf(schema, True)(left), target)
            final[out] = F.when(left.isNull(), F.coalesce(decoded, F.array().cast(target))).otherwise(
                F.coalesce(fallback, F.array().cast(target))
            )
        else:
            text = _fallback_udf(schema, False)(left)
            # JSON ``null`` (not a dict) must stay NULL rather than a struct of NULLs.
            fallback = F.when(text != "null", F.from_json(text, schema))
            final[out] = F.when(left.isNull(), decoded).otherwise(fallback)
        if validity:
            final[out + "_is_literal"] = F.when(left.isNull(), decoded.isNotNull()).otherwise(fallback.isNotNull())
    df = df.withColumns(final)
    drop = [t + suffix for t in tmp.values() for suffix in ("_c", "_items", "_odd", "_native", "_left")]
    return df.drop(*drop)
