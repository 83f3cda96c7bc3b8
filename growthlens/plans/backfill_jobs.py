"""Dashboard reports for past reporting dates and for chosen date ranges."""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DateType, StructField, StructType

from growthlens.config import resolve_as_of, run_dir
from growthlens.functions.dates import add_months
from growthlens.operators.filters import by_date_range
from growthlens.plans.report_jobs import dashboard_reports
from growthlens.sources.day_store import Load
from growthlens.sources.tables import load_table

_DATES = {"funnel": "install_date", "payments": "created_at_ist", "trials": "trial_payment_date"}
_FIRST = _dt.date(1900, 1, 1)


def _inputs(spark: SparkSession, tables_dir: str, start: _dt.date, end: _dt.date) -> dict:
    """The reports' inputs with the rows from `start` to `end`; nothing is cached, as each report
    reads few columns and only the days that it needs."""
    return {name: by_date_range(load_table(spark, tables_dir, name), column, start, end)
            for name, column in _DATES.items()}


def _chosen(names) -> list[str]:
    every = dashboard_reports(None)
    unknown = [name for name in names or [] if name not in every]
    if unknown:
        raise KeyError(f"unknown reports: {unknown}")
    return list(every if names is None else names)


def _totals(row: StructType, prefix: str = "") -> list:
    """The number of rows and, over all whole-number columns, the sum of all values."""
    sums = [F.sum(f"{prefix}{field.name}") for field in row.fields
            if field.dataType.simpleString() == "bigint"]
    total = F.lit(None).cast("long")
    for value in sums:
        total = F.coalesce(total + value, total, value)
    return [F.count(F.lit(1)).alias("rows"), total.cast("long").alias("control_total")]


def backfill_reports(spark: SparkSession, tables_dir: str, dates=None, names=None,
                     path: str | None = None) -> DataFrame:
    """Compute reports as they were on past dates and store them; return rows and control totals.

    Each date sees only rows up to itself. By default the dates are the firsts of the seven months
    up to the reporting date. The rows of one report for all dates are written in one job, several
    reports at a time; they replace what is stored for these dates and leave other dates alone.
    """
    names = _chosen(names)
    if dates is None:
        last = resolve_as_of(spark).replace(day=1)
        dates = [add_months(last, -back) for back in range(6, -1, -1)]
    dates = [resolve_as_of(spark, date) for date in dates]
    inputs = {date: _inputs(spark, tables_dir, _FIRST, date) for date in dates}
    load = Load(spark, path or run_dir(spark, "backfill"))

    def store(name: str) -> DataFrame:
        parts = [dashboard_reports(date)[name](inputs[date]) for date in dates]
        row = parts[0].schema
        # A report can have a column `dt` of its own, so its rows are stored whole.
        stored = [part.select(F.lit(date).alias("dt"), F.struct(*row.names).alias("row"))
                  for date, part in zip(dates, parts)]
        rows = stored[0]
        for part in stored[1:]:
            rows = rows.union(part)
        load.replace(name, rows, dates)
        return (load.read(name, StructType([StructField("dt", DateType()), StructField("row", row)]),
                          dates)
                .groupBy("dt").agg(*_totals(row, "row."))
                .select(F.col("dt").alias("as_of"), F.lit(name).alias("report"), "rows", "control_total"))

    with ThreadPoolExecutor(4) as pool:
        found = list(pool.map(store, names))
    load.commit()
    totals = found[0]
    for part in found[1:]:
        totals = totals.union(part)
    wanted = spark.createDataFrame([(date, name) for date in dates for name in names],
                                   "as_of date, report string")
    return (wanted.join(totals, ["as_of", "report"], "left")
            .select("as_of", "report", F.coalesce("rows", F.lit(0)).alias("rows"), "control_total")
            .orderBy("as_of", "report"))


def read_report(spark: SparkSession, path: str, name: str, date) -> DataFrame:
    """The stored rows of one report for one reporting date."""
    stored = spark.read.parquet(f"{path}/{name}").schema["row"]
    rows = Load(spark, path).read(name, StructType([StructField("dt", DateType()), stored]),
                                  [resolve_as_of(spark, date)])
    return rows.select("row.*")


def reports_for_range(spark: SparkSession, tables_dir: str, start="2025-10-01", end="2025-12-31",
                      names=None, as_of=None) -> dict[str, DataFrame]:
    """The named dashboard reports over the rows from `start` to `end`, both included.

    Without either date the reports keep their own look-back from `as_of`.
    """
    names = _chosen(names)
    if start is None or end is None:
        as_of = resolve_as_of(spark, as_of)
        inputs = {name: load_table(spark, tables_dir, name) for name in _DATES}
        reports = dashboard_reports(as_of)
    else:
        start, end = resolve_as_of(spark, start), resolve_as_of(spark, end)
        inputs = _inputs(spark, tables_dir, start, end)
        reports = dashboard_reports(end, days=max((end - start).days, 0))
    return {name: reports[name](inputs) for name in names}


def range_totals(spark: SparkSession, tables_dir: str, start="2025-10-01", end="2025-12-31",
                 names=None, as_of=None) -> DataFrame:
    """Rows and control total of every report for a date range."""
    totals = None
    for name, report in reports_for_range(spark, tables_dir, start, end, names, as_of).items():
        part = report.agg(*_totals(report.schema)).select(F.lit(name).alias("report"), "rows",
                                                                  "control_total")
        totals = part if totals is None else totals.union(part)
    return totals.orderBy("report")
