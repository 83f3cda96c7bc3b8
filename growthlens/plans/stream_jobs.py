"""Streaming jobs run over a tables folder until it is drained (``availableNow``).

Each call uses a new run folder under the shared folder for its output and
checkpoint; to keep a job running, call the ``start_*`` functions of
``growthlens.streaming.jobs`` with a fixed checkpoint and a processing-time
trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.config import run_dir
from growthlens.sources.day_store import Load
from growthlens.sources.payment_table import current_payments, upsert_payments
from growthlens.sources.tables import load_table
from growthlens.streaming import jobs as sj


def stream_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_daily_revenue")
    sj.start_daily_revenue(spark, tables_dir, f"{out}/daily_revenue", f"{out}/checkpoint")
    return sj.read_daily_revenue(spark, f"{out}/daily_revenue")


def stream_provider_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_provider_health")
    sj.start_provider_health(spark, tables_dir, f"{out}/provider_health", f"{out}/checkpoint")
    return sj.read_provider_health(spark, f"{out}/provider_health")


def stream_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_funnel_daily")
    sj.start_funnel_daily(spark, tables_dir, f"{out}/funnel_daily", f"{out}/checkpoint")
    return sj.read_funnel_daily(spark, f"{out}/funnel_daily")


def stream_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_active_users")
    sj.start_active_users(spark, tables_dir, f"{out}/active_pairs", f"{out}/checkpoint")
    return sj.read_active_users(spark, f"{out}/active_pairs")


def ingest_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "ingest_activity")
    sj.start_event_ingest(spark, tables_dir, f"{out}/events", f"{out}/checkpoint")
    return sj.read_events(spark, f"{out}/events")


def stream_payment_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_payment_status")
    load = Load(spark, f"{out}/table")
    upsert_payments(load, load_table(spark, tables_dir, "payments"))
    load.commit()
    sj.start_payment_status(spark, tables_dir, load.path, f"{out}/checkpoint")
    return current_payments(spark, load.path)
