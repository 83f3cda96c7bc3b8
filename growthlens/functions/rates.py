"""Exact rates and rounding as column expressions.

Reports show rates rounded half away from zero on the exact quotient, as
decimal SQL does.  Doing the division in doubles first would move ties such
as 201/20000 = 1.005 % the wrong way, so rates are computed with integer
arithmetic in ``decimal(38,0)``:

    round_half_up(s*n/d, k) = sign * floor((2*|n|*s*10^k + |d|) / (2*|d|)) / 10^k

The arithmetic runs once per output row of an aggregate, so its cost does not
grow with the input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def ratio(num, den, places: int, scale: int = 1) -> Column:
    """``scale * num / den`` rounded half away from zero to ``places``; NULL when ``den`` is 0 or NULL.

    ``num`` and ``den`` are integer-valued columns (counts or money in whole units).
    """
    n = _c(num).cast(_DEC)
    d = F.nullif(_c(den).cast(_DEC), F.lit(0).cast(_DEC))
    unit = 10 ** places
    x = F.abs(n) * F.lit(2 * scale * unit).cast(_DEC) + F.abs(d)
    y = F.abs(d) * F.lit(2).cast(_DEC)
    q = (x - F.pmod(x, y)) / y
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -q).otherwise(q)
    return (signed / F.lit(unit).cast(_DEC)).cast("double")


def rate(num, den, places: int = 2) -> Column:
    """Percentage ``100 * num / den`` rounded half up; NULL when ``den`` is 0."""
    return ratio(num, den, places, scale=100)


def fixed(value, places: int) -> Column:
    """A double column taken as the decimal it prints as, with ``places`` digits."""
    return _c(value).cast(f"decimal(38,{places})")


def diff(a, b, places: int = 2) -> Column:
    """``a - b`` of two already rounded values, subtracted as decimals."""
    return (fixed(a, places) - fixed(b, places)).cast("double")
