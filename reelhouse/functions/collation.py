"""Name groups: names that compare equal ignoring case, accents and trailing spaces.

Analytical reports group genres, franchises, studios and people by name
under the Unicode root collation at primary strength with trailing spaces
ignored (Spark's ``UNICODE_CI_AI_RTRIM``), so ``Émile`` and ``emile ``
form one group.  Grouping directly on a collated string makes Spark use
a sort-based aggregate, so each dimension is resolved once to an integer
group key -- the smallest id of the group -- and reports group by that
key with ordinary hash aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAME_COLLATION = "UNICODE_CI_AI_RTRIM"


def collated(col: Column | str) -> Column:
    """The column compared under the name collation."""
    return F.collate(F.col(col) if isinstance(col, str) else col, NAME_COLLATION)


def name_groups(dim: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Map every dimension id to its name group.

    Returns ``(id_col, group_id, group_name)``: ``group_id`` is the smallest
    id whose name is equal under the collation and ``group_name`` that id's
    name.  The groups are an aggregate on the collation key, which combines
    partially before its shuffle, joined back to the ids; a name shared by
    a large share of the ids therefore never has to fit one task, and the
    join back can be split by adaptive skew handling.
    """
    ids = dim.select(F.col(id_col), collated(name_col).alias("_key"))
    groups = dim.groupBy(collated(name_col).alias("_key")).agg(
        F.min(id_col).alias("group_id"), F.min_by(name_col, id_col).alias("group_name")
    )
    return ids.join(groups, ids["_key"].eqNullSafe(groups["_key"])).select(
        ids[id_col], "group_id", "group_name"
    )


def name_in(col: Column | str, names: list[str] | tuple[str, ...]) -> Column:
    """True when the column equals one of ``names`` under the collation."""
    return collated(col).isin(*names)
