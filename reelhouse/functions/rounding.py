"""Exact rounding of ratios and means.

Published figures are rounded half away from zero (or half to even where
stated).  Rounding a double, or a decimal that Spark has already rounded
to a fixed scale, can round twice; these helpers instead work on exact
integers (``decimal(38,0)``) with integral division, so the result is the
correctly rounded value of the true ratio.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _int(c: Column) -> Column:
    return c.cast(_INT)


def _lit(v: int) -> Column:
    return F.lit(v).cast(_INT)


def _div(a: Column, b: Column) -> Column:
    """Exact integral division (``div``); never passes through a rounded quotient."""
    return F.call_function("div", a, b).cast(_INT)


def ratio_half_up(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places``, as a double.

    ``num`` and ``den`` must hold exact integers (longs or scale-0
    decimals).  NULL when either is NULL or ``den`` is 0.
    """
    n = _int(num)
    d = _int(den)
    an = _int(F.abs(n) * _lit(10**places))
    ad = F.abs(d)
    q = _div(_int(_lit(2) * an + ad), _int(_lit(2) * ad))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10**places)))


def ratio_half_even(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half to even to ``places``; for non-negative inputs."""
    n = _int(_int(num) * _lit(10**places))
    d = _int(den)
    q = _div(n, d)
    twice_rem = _int(_lit(2) * _int(n - q * d))
    up = (twice_rem > d) | ((twice_rem == d) & (F.pmod(q, _lit(2)) == 1))
    rounded = F.when(up, q + 1).otherwise(q)
    return F.when(d != 0, rounded.cast("double") / F.lit(float(10**places)))


def mean_half_up(total: Column, count: Column, scale: int, places: int) -> Column:
    """Mean of decimals rounded half away from zero, as a double.

    ``total`` is the exact sum of values stored with ``scale`` decimal
    places and ``count`` the number of values.  NULL when ``count`` is 0.
    """
    unscaled = _int(total * _lit(10**scale))
    den = _int(_int(count) * _lit(10**scale))
    return ratio_half_up(unscaled, den, places)


def avg_half_up(col: str, scale: int, places: int, name: str) -> tuple[Column, Column]:
    """Aggregates for an exact rounded mean of a decimal column.

    Returns ``(sum, count)`` aggregate columns named ``_{name}_sum`` and
    ``_{name}_n``; combine them after the aggregation with
    :func:`finish_avg`.  Both are fixed-width buffers, so the aggregation
    stays a hash aggregate with map-side partial aggregation.
    """
    return (
        F.sum(F.col(col)).alias(f"_{name}_sum"),
        F.count(F.col(col)).alias(f"_{name}_n"),
    )


def finish_avg(name: str, scale: int, places: int) -> Column:
    """Rounded mean from the buffers made by :func:`avg_half_up`."""
    return mean_half_up(F.col(f"_{name}_sum"), F.col(f"_{name}_n"), scale, places)


def decimal_half_up(col: Column, places: int) -> Column:
    """Round a decimal column half away from zero and return a double."""
    return F.round(col, places).cast("double")
