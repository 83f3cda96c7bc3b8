"""Keep a table of daily metrics current from what arrives each night."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from growthlens.config import run_dir
from growthlens.operators import ingest as ing
from growthlens.operators.daily import METRICS, check_metrics, daily_metrics
from growthlens.sources.day_store import Load, days_of
from growthlens.sources.payment_table import stored_payments, upsert_payments
from growthlens.sources.tables import SCHEMAS, load_table

#: The column of each input that says when a row arrived.
ARRIVAL = {"funnel": "loaded_at", "payments": "created_at_ist",
           "payment_updates": "received_at_ist", "ad_spend": "pulled_at"}


def _add(load: Load, name: str, day: str, arrived: DataFrame, merge: Callable) -> list:
    """Merge new rows into the stored ones of the same days; return those days."""
    days = days_of(arrived.select(F.col(day).alias("dt")))
    if days:
        both = load.read(name, SCHEMAS[name], days).unionByName(arrived)
        rows = merge(both)
        load.replace(name, rows if day == "dt" else rows.withColumn("dt", F.col(day)), days)
    return days


def refresh_metrics(spark: SparkSession, path: str, arrived: dict[str, DataFrame],
                    check: Callable[[DataFrame], None] = check_metrics) -> list[_dt.date]:
    """Bring one night's rows into the tables under `path`; return the days restated.

    `arrived` may hold rows of funnel, payments, payment_updates and ad_spend for any days.
    Metrics are computed again for just the days that these rows touch: their own, and those of
    payments whose status changed. `check` gets the new metrics and may raise an error. Then, as
    after any other failure, the tables stay as they were and the night can be run again. A night
    that comes twice changes nothing.
    """
    load = Load(spark, path)
    rows = {name: arrived.get(name, spark.createDataFrame([], SCHEMAS[name])) for name in ARRIVAL}
    days = {*_add(load, "funnel", "install_date", rows["funnel"], DataFrame.distinct),
            *_add(load, "ad_spend", "dt", rows["ad_spend"], ing.latest_ad_spend),
            *upsert_payments(load, rows["payments"], rows["payment_updates"])}
    if not days:
        return []
    metrics = daily_metrics(load.read("funnel", SCHEMAS["funnel"], days),
                            stored_payments(load, days), load.read("ad_spend", SCHEMAS["ad_spend"], days))
    load.replace("metrics", metrics, days)
    check(load.read("metrics", METRICS, days))
    load.commit()
    return sorted(days)


def current_metrics(spark: SparkSession, path: str) -> DataFrame:
    """The daily metrics as of the last complete night."""
    return Load(spark, path).read("metrics", METRICS)


def nightly_refresh(spark: SparkSession, tables_dir: str, nights: int = 1,
                    path: str | None = None) -> DataFrame:
    """Load what had arrived before the last `nights` nights, then each of these on its own."""
    path = path or run_dir(spark, "daily_metrics")
    tables = {name: load_table(spark, tables_dir, name) for name in ARRIVAL}
    arrivals = days_of(*[tables[name].select(F.to_date(column).alias("dt"))
                         for name, column in ARRIVAL.items()])
    bounds = [None, *sorted(arrivals)[-nights:], None] if nights else [None, None]
    for start, end in zip(bounds[:-1], bounds[1:]):
        refresh_metrics(spark, path, {
            name: tables[name].where((F.lit(start is None) | (F.col(column) >= F.lit(start)))
                                     & (F.lit(end is None) | (F.col(column) < F.lit(end))))
            for name, column in ARRIVAL.items()})
    return current_metrics(spark, path).orderBy("dt")
