"""Text fragments for the DuckDB reference SQL that sits beside each report.

The reference SQL is an independent statement of what a report returns, used
by the tests.  These helpers spell the exact half-up rounding in DuckDB, whose
own ``round`` works on doubles.
"""

from __future__ import annotations


def ratio_sql(num: str, den: str, places: int, scale: int = 1) -> str:
    unit = 10 ** places
    n, d = f"({num})", f"nullif(({den}), 0)"
    mag = f"((2 * abs({n})::HUGEINT * {scale * unit} + abs({d})) // (2 * abs({d})))"
    return f"(sign({n}) * sign({d}) * {mag})::DOUBLE / {unit}"


def rate_sql(num: str, den: str, places: int = 2) -> str:
    return ratio_sql(num, den, places, scale=100)
