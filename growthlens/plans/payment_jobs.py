"""Revenue, payment and subscription jobs over the tables under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.config import resolve_as_of, run_dir
from growthlens.functions.dates import add_months
from growthlens.operators import checkouts as co
from growthlens.operators import filters as flt
from growthlens.operators import forecast as fc
from growthlens.operators import revenue as rv
from growthlens.operators import subscriptions as sb
from growthlens.sources.day_store import Load
from growthlens.sources.payment_table import current_payments, upsert_payments
from growthlens.sources.tables import load_table


def _payments(spark, tables_dir):
    return load_table(spark, tables_dir, "payments")


def _updates(spark, tables_dir):
    return load_table(spark, tables_dir, "payment_updates")


def previous_month(as_of):
    """The last complete calendar month before ``as_of``."""
    return add_months(as_of.replace(day=1), -1)


def rev_daily(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return rv.rev_daily(_payments(spark, tables_dir), resolve_as_of(spark, as_of))


def mkt_revenue_daily(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return rv.mkt_revenue_daily(_payments(spark, tables_dir), resolve_as_of(spark, as_of))


def rev_weekly(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return rv.rev_weekly(_payments(spark, tables_dir), resolve_as_of(spark, as_of))


def rev_payment_method(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return rv.rev_payment_method(_payments(spark, tables_dir), resolve_as_of(spark, as_of))


def rev_by_type(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return rv.rev_by_type(_payments(spark, tables_dir), resolve_as_of(spark, as_of))


def rev_success_rate(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return rv.rev_success_rate(_payments(spark, tables_dir), resolve_as_of(spark, as_of))


def rev_providers(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return rv.rev_providers(_payments(spark, tables_dir), resolve_as_of(spark, as_of))


def approx_weekly_payers(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return rv.approx_weekly_payers(_payments(spark, tables_dir), resolve_as_of(spark, as_of))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return rv.approx_amount_quantiles(_payments(spark, tables_dir), resolve_as_of(spark, as_of))


def payment_audit_sample(spark: SparkSession, tables_dir: str, as_of=None, k: int = 50,
                         seed: int = 0) -> DataFrame:
    return rv.payment_audit_sample(_payments(spark, tables_dir), resolve_as_of(spark, as_of),
                                   k=k, seed=seed)


def revenue_by_payment_number(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return rv.revenue_by_payment_number(_payments(spark, tables_dir), resolve_as_of(spark, as_of))


def merge_payment_updates(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Merge new payments and status updates into the payments table stored under `path`.

    Without a path the table is a new one. Returns all stored payments with their current status.
    """
    load = Load(spark, path or run_dir(spark, "payment_table"))
    upsert_payments(load, _payments(spark, tables_dir), _updates(spark, tables_dir))
    load.commit()
    return current_payments(spark, load.path)


def checkout_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.checkout_recovery(rv.merge_payment_updates(_payments(spark, tables_dir),
                                                         _updates(spark, tables_dir)))


def double_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.double_charges(rv.merge_payment_updates(_payments(spark, tables_dir),
                                                      _updates(spark, tables_dir)))


def revenue_forecast(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return fc.revenue_forecast(_payments(spark, tables_dir), resolve_as_of(spark, as_of))


def late_refund_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.late_refund_restatement(_payments(spark, tables_dir), _updates(spark, tables_dir))


def payment_population(spark: SparkSession, tables_dir: str, kind: str = "billable") -> DataFrame:
    return flt.payment_population(_payments(spark, tables_dir), kind)


def filter_by_date_range(spark: SparkSession, tables_dir: str, start="2026-02-01",
                         end="2026-02-14") -> DataFrame:
    """Payments whose day lies in ``[start, end]``; a missing bound keeps every row."""
    return flt.by_date_range(_payments(spark, tables_dir), "created_at_ist", start, end)


def mrr(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return sb.mrr(_payments(spark, tables_dir), resolve_as_of(spark, as_of))


def monthly_churn(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return sb.monthly_churn(_payments(spark, tables_dir), resolve_as_of(spark, as_of))


def subscriber_tenure(spark: SparkSession, tables_dir: str, month=None, as_of=None) -> DataFrame:
    """Tenure buckets of one month's subscribers; by default the month before ``as_of``."""
    month = month or previous_month(resolve_as_of(spark, as_of))
    return sb.subscriber_tenure(_payments(spark, tables_dir), month)


def retention_index(spark: SparkSession, tables_dir: str, month=None, as_of=None) -> DataFrame:
    month = month or previous_month(resolve_as_of(spark, as_of))
    return sb.retention_index(sb.subscriber_tenure(_payments(spark, tables_dir), month,
                                                   ordered=False))


def retention_curves(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return sb.retention_curves(_payments(spark, tables_dir), load_table(spark, tables_dir, "trials"),
                               resolve_as_of(spark, as_of))


def ltv_by_vintage(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return sb.ltv_by_vintage(_payments(spark, tables_dir), resolve_as_of(spark, as_of))


def ltv_projection(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return sb.ltv_projection(_payments(spark, tables_dir), resolve_as_of(spark, as_of))


def provider_outage_windows(spark: SparkSession, tables_dir: str,
                            threshold: int = 50) -> DataFrame:
    return rv.provider_outage_windows(_payments(spark, tables_dir), threshold)


def cohort_week_retention(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return sb.cohort_week_retention(_payments(spark, tables_dir), resolve_as_of(spark, as_of))
