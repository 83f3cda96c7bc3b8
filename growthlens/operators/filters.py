"""Row filters and the grouping columns the reports share.

All filters are plain ``where`` predicates, so they reach the Parquet scan as
pushed filters and partition filters when the column is a partition key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.functions.dates import lookback_start, lookback_ts

# Payment statuses; comparisons are exact and case-sensitive.
SUCCESS = "SUCCESS"
REFUNDED = "REFUNDED"
ADMIN_GRANT = "ADMIN_GRANT"
# Smallest amount (paise) that is a real charge; 100 is a 1-rupee mandate check.
MIN_AMOUNT = 100
TRIAL_DURATION = "7"

POPULATIONS = ("billable", "successful", "captured", "attempted")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _date(value) -> _dt.date | None:
    if value is None or value == "":
        return None
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def lookback(df: DataFrame, col: str, days: int, as_of) -> DataFrame:
    """Keep rows with ``col >= as_of - days``; no upper bound.

    For a timestamp column the bound is midnight of ``as_of - days``, so both
    kinds of column keep the same ``days + 1`` calendar dates.
    """
    as_of = _date(as_of)
    kind = dict(df.dtypes)[col]
    if kind.startswith("timestamp"):
        return df.where(F.col(col) >= F.lit(lookback_ts(as_of, days)).cast(kind))
    return df.where(F.col(col) >= F.lit(lookback_start(as_of, days)))


def by_date_range(df: DataFrame, col: str, start, end) -> DataFrame:
    """Keep rows whose date of ``col`` lies in ``[start, end]``.

    When either bound is missing every row is kept.  Timestamp columns are
    compared as half-open timestamp ranges so the predicate still pushes down.
    """
    start, end = _date(start), _date(end)
    if start is None or end is None:
        return df
    kind = dict(df.dtypes)[col]
    if kind.startswith("timestamp"):
        lo = _dt.datetime(start.year, start.month, start.day)
        hi_day = end + _dt.timedelta(days=1)
        hi = _dt.datetime(hi_day.year, hi_day.month, hi_day.day)
        return df.where((F.col(col) >= F.lit(lo).cast(kind)) & (F.col(col) < F.lit(hi).cast(kind)))
    return df.where(F.col(col).between(F.lit(start), F.lit(end)))


def by_select(df: DataFrame, col: str, value) -> DataFrame:
    """Keep rows where ``col`` equals ``value`` exactly.

    ``None``, ``''`` and ``'all'`` mean "no filter".  Any other value, 0
    included, filters; rows whose ``col`` is NULL never match.
    """
    if value is None or value == "" or value == "all":
        return df
    return df.where(F.col(col) == F.lit(value))


def by_multi_select(df: DataFrame, col: str, values) -> DataFrame:
    """Keep rows where ``col`` is one of ``values``; an empty or missing list keeps none."""
    wanted = sorted({v for v in (values or []) if v is not None})
    if not wanted:
        return df.where(F.lit(False))
    return df.where(F.col(col).isin(wanted))


def is_billable(prefix: str = "") -> Column:
    """Captured charges that are not internal grants, above the mandate-check amount."""
    return (F.col(prefix + "status").isin(SUCCESS, REFUNDED)
            & (F.col(prefix + "payment_method").isNull()
               | (F.col(prefix + "payment_method") != ADMIN_GRANT))
            & (F.col(prefix + "amount") > MIN_AMOUNT))


def is_paid_plan(prefix: str = "") -> Column:
    """Billable charges for a paid plan: duration known and not the 7-day trial."""
    d = F.col(prefix + "duration")
    return is_billable(prefix) & d.isNotNull() & (d != TRIAL_DURATION)


def population_predicate(kind: str) -> Column:
    amount = F.col("amount") > MIN_AMOUNT
    if kind == "billable":
        return is_billable()
    if kind == "successful":
        return amount & (F.col("status") == SUCCESS)
    if kind == "captured":
        return amount & F.col("status").isin(SUCCESS, REFUNDED)
    if kind == "attempted":
        return amount
    raise ValueError(f"unknown payment population {kind!r}; expected one of {POPULATIONS}")


def payment_population(payments: DataFrame, kind: str) -> DataFrame:
    """The payments one family of revenue reports counts.

    ``billable``: SUCCESS or REFUNDED, not an internal grant (a NULL method is
    kept); ``successful``: SUCCESS; ``captured``: SUCCESS or REFUNDED, grants
    included; ``attempted``: any status.  All need ``amount > 100``.
    """
    return payments.where(population_predicate(kind))


def channel_group(col="channel") -> Column:
    """Marketing channel group: the exact names below, anything else 'Other Paid'."""
    c = _c(col)
    # Channel names reported on their own (case- and space-sensitive).
    named = ["Google", "Meta", "Organic"]
    return F.when(c.isin(named), c).otherwise(F.lit("Other Paid"))


def payment_method_group(col="payment_method") -> Column:
    """Payment method family by the first case-insensitive substring that matches.

    upi, gpay, phonepe, paytm -> UPI; card, visa, mastercard -> Card;
    net -> NetBanking; wallet -> Wallet; else the raw text; NULL -> Unknown.
    """
    c = _c(col)
    lower = F.lower(c)
    # Substring rules, tried in this order.
    rules = [
        (["upi", "gpay", "phonepe", "paytm"], "UPI"),
        (["card", "visa", "mastercard"], "Card"),
        (["net"], "NetBanking"),
        (["wallet"], "Wallet"),
    ]
    expr = None
    for needles, label in rules:
        cond = None
        for n in needles:
            hit = lower.contains(n)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.coalesce(expr.otherwise(c), F.lit("Unknown"))


def normalised_event(col="event") -> Column:
    """Event name without white space around it, lower-cased ('App_Open ' is 'app_open')."""
    return F.lower(F.btrim(_c(col), F.lit(" \t\n\r\f\v")))


# Events before this date come from devices with a reset clock.
EARLIEST_VALID_TS = _dt.datetime(2020, 1, 1)


def valid_event() -> Column:
    """An event whose device time is plausible: not before 2020 and at most a day ahead of the server."""
    return ((F.col("ts") >= F.lit(EARLIEST_VALID_TS).cast("timestamp_ntz"))
            & (F.col("ts") <= F.col("received_at") + F.expr("INTERVAL 1 DAY")))


# Reference SQL for the filters; ``$start``, ``$end``, ``$value``, ``$langs``
# and ``$kind_predicate`` are filled in with the parameters under test.
PAYMENTS_IN_DATE_RANGE_SQL = """
SELECT * FROM payments
WHERE created_at_ist::DATE BETWEEN DATE '$start' AND DATE '$end'
"""

FUNNEL_WITH_CHANNEL_SQL = """
SELECT * FROM funnel WHERE channel = '$value'
"""

FUNNEL_WITH_LANGS_SQL = """
SELECT * FROM funnel WHERE lang IN ($langs)
"""

BILLABLE_PAYMENTS_SQL = """
SELECT * FROM payments
WHERE status IN ('SUCCESS', 'REFUNDED') AND (payment_method IS NULL OR payment_method <> 'ADMIN_GRANT')
  AND amount > 100
"""
