"""Column expressions that turn delivered text fields into typed values.

Every function here returns a ``Column`` built from built-in Spark
functions, so the work stays inside whole-stage codegen and never leaves
the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal numeral: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  NaN, infinity, hex and digit
# separators are rejected.
DECIMAL_NUMERAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Python's str.strip() removes any white space at both ends, including
# tabs and no-break spaces; (?U) makes \s Unicode-aware in Java regexes.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_unicode(col: Column | str) -> Column:
    """Remove Unicode white space (spaces, tabs, no-break spaces) at both ends."""
    return F.regexp_replace(_col(col), _EDGE_SPACE, "")


def parse_number(col: Column | str) -> Column:
    """Read text as a double when, trimmed, it is a decimal numeral; else NULL.

    ``try_cast`` alone would also accept ``NaN``, ``Infinity`` and ``1d``,
    so the numeral pattern gates it.
    """
    trimmed = F.regexp_replace(_col(col), r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(DECIMAL_NUMERAL), trimmed.try_cast("double"))


def parse_movie_id(col: Column | str) -> Column:
    """Movie id: the parsed number truncated toward zero to an int, or NULL."""
    return parse_number(col).try_cast("int")


def parse_release_date(col: Column | str) -> Column:
    """A strict ``yyyy-MM-dd`` date; impossible dates and other layouts give NULL."""
    return F.try_to_date(_col(col), "yyyy-MM-dd")


def parse_rt_score(col: Column | str) -> Column:
    """Critics' score: the number before the first ``/`` (whole text if none)."""
    return parse_number(F.substring_index(_col(col), "/", 1))


# Delivered age codes and the rating each one is published as.  The lookup
# is case-sensitive: anything else, including ``All`` or an empty string,
# has no rating.
AGE_RATINGS = {"all": "All", "7+": "7+", "13+": "13+", "16+": "16+", "18+": "18+"}


def map_age_rating(col: Column | str) -> Column:
    """Map a delivered age code to its published rating, NULL when unknown."""
    pairs = []
    for code, rating in AGE_RATINGS.items():
        pairs += [F.lit(code), F.lit(rating)]
    return F.try_element_at(F.create_map(*pairs), _col(col))


def title_match_key(col: Column | str) -> Column:
    """Title as compared when linking catalogue listings to movies.

    Lower-cased (Unicode) with Unicode white space removed at both ends.
    """
    return strip_unicode(F.lower(_col(col)))


def year_match_key(col: Column | str) -> Column:
    """Release year as compared when linking; a missing year reads as 0."""
    return F.coalesce(_col(col).cast("int"), F.lit(0))


def blank_to_null(col: Column | str) -> Column:
    """NULL when the text is only spaces (or empty); other values unchanged."""
    c = _col(col)
    return F.when(F.trim(c) != "", c)


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
