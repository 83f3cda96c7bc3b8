"""Trial cohort and engagement jobs over the tables under a folder."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from growthlens.config import resolve_as_of
from growthlens.functions.dates import add_months
from growthlens.operators import cohorts as co
from growthlens.operators import engagement as en
from growthlens.sources.tables import load_table


def _t(spark, tables_dir, name):
    return load_table(spark, tables_dir, name)


def closed_cohort_month(as_of: _dt.date, within_days: int = co.CONVERSION_DAYS) -> _dt.date:
    """The latest month whose every cohort week has a closed conversion window at ``as_of``."""
    month = as_of.replace(day=1)
    while True:
        nxt = add_months(month, 1)
        last_day = nxt - _dt.timedelta(days=1)
        last_monday = last_day - _dt.timedelta(days=last_day.weekday())
        if last_monday + _dt.timedelta(days=6 + within_days) <= as_of:
            return month
        month = add_months(month, -1)


def cohort_green_weekly(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return co.cohort_green_weekly(_t(spark, tables_dir, "trials"), resolve_as_of(spark, as_of))


def trial_conversion(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return co.trial_conversion(_t(spark, tables_dir, "trials"), _t(spark, tables_dir, "payments"),
                               resolve_as_of(spark, as_of))


def _conversion(spark, tables_dir, as_of):
    return co.trial_conversion(_t(spark, tables_dir, "trials"), _t(spark, tables_dir, "payments"),
                               resolve_as_of(spark, as_of), ordered=False)


def cohort_conversion_rates(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return co.cohort_conversion_rates(_conversion(spark, tables_dir, as_of))


def cohort_month_conversion(spark: SparkSession, tables_dir: str, as_of=None,
                            month=None) -> DataFrame:
    """Pooled conversion of one month's cohorts; by default the latest fully closed month."""
    as_of = resolve_as_of(spark, as_of)
    month = month or closed_cohort_month(as_of)
    return co.cohort_month_conversion(_conversion(spark, tables_dir, as_of), month)


def cohort_engagement_kpis(spark: SparkSession, tables_dir: str, as_of=None,
                           month=None) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    month = month or closed_cohort_month(as_of)
    weekly = co.cohort_green_weekly(_t(spark, tables_dir, "trials"), as_of, ordered=False)
    return co.cohort_engagement_kpis(weekly, month)


def cohort_performance(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Cohort page job: weekly cohorts with engagement and closed-window conversion."""
    return co.cohort_performance(_t(spark, tables_dir, "trials"), _t(spark, tables_dir, "payments"),
                                 resolve_as_of(spark, as_of))


def green_threshold_sweep(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return co.green_threshold_sweep(_t(spark, tables_dir, "trials"),
                                    _t(spark, tables_dir, "payments"), resolve_as_of(spark, as_of))


def green_monthly_activation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.green_monthly_activation(_t(spark, tables_dir, "trials"))


def channel_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.channel_quality(_t(spark, tables_dir, "acquisitions"), _t(spark, tables_dir, "trials"))


def user_activity_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.user_activity_days(_t(spark, tables_dir, "activity"))


def trial_consumption(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return en.trial_consumption(_t(spark, tables_dir, "activity"), resolve_as_of(spark, as_of))


def engagement_daily(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return en.engagement_daily(_t(spark, tables_dir, "activity"), resolve_as_of(spark, as_of))


def engagement_weekly(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return en.engagement_weekly(_t(spark, tables_dir, "activity"), resolve_as_of(spark, as_of))


def active_users(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return en.active_users(_t(spark, tables_dir, "activity"), resolve_as_of(spark, as_of))


def approx_active_users(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return en.approx_active_users(_t(spark, tables_dir, "activity"), resolve_as_of(spark, as_of))
