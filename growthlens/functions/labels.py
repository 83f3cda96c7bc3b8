"""Display labels for exported reports, as column expressions.

Counts use the Indian style: 1e7 and up in crores (``Cr``, 2 places), 1e5 and
up in lakhs (``L``, 1 place), 1e3 and up in thousands (``K``, 1 place), and
below that the number with Indian digit grouping (last three digits, then
groups of two: ``1,23,456``).  The tier is chosen before rounding, so 99,999
is ``100.0K``; rounding is half up; negative numbers are never shortened.
Currency labels put ``₹`` before the same tiers, but below 1,000 show the
whole number without grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.functions.rates import fixed, ratio

# Tiers: (threshold, divisor, decimals, suffix), largest first.
TIERS = [(10_000_000, 10_000_000, 2, "Cr"), (100_000, 100_000, 1, "L"), (1_000, 1_000, 1, "K")]
RUPEE = "₹"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def indian_grouping(value) -> Column:
    """Whole number with Indian digit grouping, e.g. -1234567 -> '-12,34,567'."""
    n = _c(value).cast("long")
    digits = F.abs(n).cast("string")
    length = F.length(digits)
    grouped = F.when(
        length > 3,
        F.concat(
            F.regexp_replace(F.left(digits, length - 3), r"(\d)(?=(\d{2})+$)", "$1,"),
            F.lit(","), F.right(digits, F.lit(3))),
    ).otherwise(digits)
    return F.when(n.isNull(), F.lit(None)).when(n < 0, F.concat(F.lit("-"), grouped)).otherwise(grouped)


def _tiered(n: Column, fallback: Column, prefix: str = "") -> Column:
    expr = None
    for threshold, divisor, places, suffix in TIERS:
        text = F.concat(F.lit(prefix), fixed(ratio(n, F.lit(divisor), places), places).cast("string"),
                        F.lit(suffix))
        cond = n >= threshold
        expr = F.when(cond, text) if expr is None else expr.when(cond, text)
    return expr.otherwise(fallback)


def count_label(value) -> Column:
    """Indian-style short count label (``1.50Cr``, ``2.3L``, ``100.0K``, ``999``)."""
    n = _c(value).cast("long")
    return F.when(n.isNotNull(), _tiered(n, indian_grouping(n)))


def currency_label(value) -> Column:
    """Rupee label: ``₹`` + the count tiers; below 1,000 the whole number."""
    n = _c(value).cast("long")
    return F.when(n.isNotNull(), _tiered(n, F.concat(F.lit(RUPEE), n.cast("string")), RUPEE))


def percent_label(num, den, places: int = 1) -> Column:
    """``100*num/den`` to ``places``; '0' when the divisor is zero or missing."""
    r = ratio(_c(num), _c(den), places, scale=100)
    return F.coalesce(fixed(r, places).cast("string"), F.lit("0"))


def short_date_label(value, style: str = "day_month") -> Column:
    """``3 Feb`` (day_month), ``Feb 3`` (month_day) or ``02-03`` (numeric)."""
    patterns = {"day_month": "d MMM", "month_day": "MMM d", "numeric": "MM-dd"}
    return F.date_format(_c(value), patterns[style])


def signed_label(value, unit: str = "pp", places: int = 1) -> Column:
    """A difference with one explicit sign: ``+20.2pp``, ``-0.3pp``, ``+0.24%``; ``-`` for null."""
    v = fixed(_c(value), places)
    sign = F.when(v >= 0, F.lit("+")).otherwise(F.lit(""))
    return F.coalesce(F.concat(sign, v.cast("string"), F.lit(unit)), F.lit("-"))


#: The styles a report can be labelled in, each a function of one column or, for ``percent``, of two.
STYLES = {
    "count": count_label,
    "rupees": currency_label,
    "percent": percent_label,
    "month_day": lambda value: short_date_label(value, "month_day"),
    "day_month": lambda value: short_date_label(value, "day_month"),
    "numeric_date": lambda value: short_date_label(value, "numeric"),
    "signed_points": signed_label,
    "signed_percent": lambda value: signed_label(value, "%", 2),
}


def label_report(report: DataFrame, labels: dict[str, tuple[str, ...]]) -> DataFrame:
    """Add display columns to a report.

    `labels` gives each new column a style and the columns that it shows, for example
    ``{"green_label": ("percent", "green", "trials")}``. An unknown style or column, a wrong
    number of columns, or a label named like a column of the report fails.
    """
    added = {}
    for name, (style, *columns) in labels.items():
        missing = [column for column in columns if column not in report.columns]
        if style not in STYLES or missing or name in report.columns or (
                len(columns) != (2 if style == "percent" else 1)):
            raise ValueError(f"can't label {name!r} in style {style!r} from {columns}")
        added[name] = STYLES[style](*columns)
    return report.withColumns(added)
