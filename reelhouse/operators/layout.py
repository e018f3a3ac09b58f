"""File layouts that let filters on several columns skip data.

Parquet keeps the smallest and largest value of each column for every row
group.  Rows sorted by one column after another have narrow ranges in the
first alone.  Here each column is cut into parts of about equal row counts,
and the bits of the part numbers are interleaved (a Z-order curve): rows
that lie together are near each other in every one of the columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each column is cut into 2 to the power of this many parts.
BITS = 6


def with_curve_position(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Add the position of each row on the curve through numeric ``columns``; NULLs come first."""
    shares = [i / 2**BITS for i in range(1, 2**BITS)]
    cuts = df.agg(*(F.percentile_approx(F.col(c).cast("double"), shares, 1_000).alias(c) for c in columns)).first()

    def part(column: str) -> Column:
        """How many of the column's cuts the value has reached."""
        bounds = F.array(*map(F.lit, cuts[column] or [])).cast("array<double>")
        return F.coalesce(F.size(F.filter(bounds, lambda bound: bound <= F.col(column).cast("double"))), F.lit(0))

    parts = {f"_part{i}": part(column) for i, column in enumerate(columns)}
    position = F.lit(0).cast("bigint")
    for bit in range(BITS):
        for i, part_name in enumerate(parts):
            here = F.shiftright(part_name, bit).bitwiseAND(F.lit(1)).cast("bigint")
            position = position + F.shiftleft(here, bit * len(parts) + i)
    return df.withColumns(parts).withColumn(name, position).drop(*parts)
