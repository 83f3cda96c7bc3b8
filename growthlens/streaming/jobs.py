"""Streaming jobs: daily revenue, provider health, daily funnel, active users,
event ingestion and payment status, each kept current as files arrive.

Every job has a ``start_*`` function that wires the source stream to its
``foreachBatch`` handler (see ``growthlens.streaming.batches``) and a
``read_*`` function that returns the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from growthlens.functions.rates import rate
from growthlens.operators import ingest as ing
from growthlens.operators.filters import MIN_AMOUNT, SUCCESS, TRIAL_DURATION, is_billable
from growthlens.operators.funnel import DAILY_COUNTS
from growthlens.operators.revenue import rupees
from growthlens.operators.filters import valid_event
from growthlens.sources.day_store import Load
from growthlens.sources.payment_table import upsert_payments
from growthlens.sources.tables import SCHEMAS
from growthlens.streaming.batches import (read_batches, read_totals, run, source_stream, write_batch,
                                          write_totals)

# -- daily revenue -----------------------------------------------------------------------------

_REVENUE = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in [
        ("dt", "date"), ("trial", "long"), ("monthly", "long"), ("total", "long"),
        ("trial_txns", "long"), ("monthly_txns", "long"), ("txns", "long")]]})


def revenue_totals(payments: DataFrame) -> DataFrame:
    """Billable revenue and counts per day."""
    rev = rupees()
    trial, monthly = F.col("duration") == TRIAL_DURATION, F.col("duration") != TRIAL_DURATION
    return payments.where(is_billable()).groupBy(F.to_date("created_at_ist").alias("dt")).agg(
        F.coalesce(F.sum(F.when(trial, rev)), F.lit(0)).cast("long").alias("trial"),
        F.coalesce(F.sum(F.when(monthly, rev)), F.lit(0)).cast("long").alias("monthly"),
        F.coalesce(F.sum(rev), F.lit(0)).cast("long").alias("total"),
        F.count_if(trial).alias("trial_txns"), F.count_if(monthly).alias("monthly_txns"),
        F.count(F.lit(1)).alias("txns"))


def start_daily_revenue(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    stream = source_stream(spark, source_dir, "payments", max_files_per_trigger)
    return run(revenue_totals(stream), lambda df, bid: write_totals(df, bid, out_dir), checkpoint,
               available_now, name="daily_revenue", output_mode="complete")


def read_daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_totals(spark, out_dir, _REVENUE).orderBy("dt")


# -- provider health -------------------------------------------------------------------------

_PROVIDERS = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in [
        ("provider", "string"), ("hour", "timestamp_ntz"), ("attempts", "long"),
        ("success", "long")]]})


def provider_totals(payments: DataFrame) -> DataFrame:
    """Attempts and successes per provider and hour."""
    return (payments.where(F.col("amount") > MIN_AMOUNT)
            .groupBy(F.col("payment_provider").alias("provider"),
                     F.date_trunc("hour", "created_at_ist").cast("timestamp_ntz").alias("hour"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(F.col("status") == SUCCESS).alias("success")))


def start_provider_health(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None):
    stream = source_stream(spark, source_dir, "payments", max_files_per_trigger)
    return run(provider_totals(stream), lambda df, bid: write_totals(df, bid, out_dir), checkpoint,
               available_now, name="provider_health", output_mode="complete")


def read_provider_health(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_totals(spark, out_dir, _PROVIDERS).withColumn("success_rate", rate("success", "attempts", 1)).orderBy("provider", "hour")


# -- daily funnel ----------------------------------------------------------------------------

_FUNNEL = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in
    [("dt", "date")] + [(c, "long") for c in DAILY_COUNTS]]})


def funnel_totals(funnel: DataFrame) -> DataFrame:
    """Funnel counts per install date (NULL when a count is all NULL)."""
    return funnel.groupBy(F.col("install_date").alias("dt")).agg(
        *[F.sum(c).alias(c) for c in DAILY_COUNTS])


def start_funnel_daily(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    stream = source_stream(spark, source_dir, "funnel", max_files_per_trigger)
    return run(funnel_totals(stream), lambda df, bid: write_totals(df, bid, out_dir), checkpoint,
               available_now, name="funnel_daily", output_mode="complete")


def read_funnel_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_totals(spark, out_dir, _FUNNEL).orderBy("dt")


# -- daily active users ----------------------------------------------------------------------

_PAIRS = StructType.fromJson({"type": "struct", "fields": [
    {"name": "user_id", "type": "long", "nullable": True, "metadata": {}},
    {"name": "dt", "type": "date", "nullable": True, "metadata": {}}]})


def active_pairs(activity: DataFrame) -> DataFrame:
    """Distinct (user, day) pairs of one batch of valid events."""
    return activity.where(valid_event()).select("user_id", F.to_date("ts").alias("dt")).distinct()


def start_active_users(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    stream = source_stream(spark, source_dir, "activity", max_files_per_trigger)
    return run(stream, lambda df, bid: write_batch(active_pairs(df), bid, out_dir, ["dt"]),
               checkpoint, available_now, name="active_users")


def read_active_users(spark: SparkSession, out_dir: str) -> DataFrame:
    """Daily active users: distinct users over every batch's pairs of that day.

    The pairs table is partitioned by day, so refreshing recent days reads
    only their folders.
    """
    pairs = read_batches(spark, out_dir, _PAIRS)
    return pairs.groupBy("dt").agg(F.count_distinct("user_id").alias("dau")).orderBy("dt")


# -- event ingestion -------------------------------------------------------------------------

_EVENTS = StructType(list(SCHEMAS["activity"].fields)).add("dt", "date")


def start_event_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    """Deduplicated, validated event table partitioned by event day.

    Each batch drops its own copies, then anti-joins against events already
    stored by earlier batches for the same days (a copy has the same ``ts``,
    hence the same day folder, so only those folders are read).  Invalid rows
    go to ``<out_dir>_quarantine``.
    """
    def handle(df: DataFrame, batch_id: int):
        clean, bad = ing.clean_events(df)
        clean = clean.persist()
        days = [r["dt"] for r in clean.select("dt").distinct().collect()]
        stored = read_batches(spark, out_dir, _EVENTS)
        earlier = stored.where(F.col("dt").isin(days) & (F.col("batch_id") < batch_id))
        fresh = clean.join(earlier.select("event_id"), "event_id", "left_anti")
        write_batch(fresh.select(*_EVENTS.fieldNames()), batch_id, out_dir, ["dt"])
        write_batch(bad, batch_id, out_dir + "_quarantine")
        clean.unpersist()

    stream = source_stream(spark, source_dir, "activity", max_files_per_trigger)
    return run(stream, handle, checkpoint, available_now, name="event_ingest")


def read_events(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, _EVENTS).select(*_EVENTS.fieldNames())


# -- payment status --------------------------------------------------------------------------

def start_payment_status(spark: SparkSession, source_dir: str, path: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    """Apply status updates as they arrive to the payments table stored under `path`.

    Updates of payments that aren't stored yet wait there. An update counts only if it is newer
    than the one its payment has, so a batch that comes late or twice does no harm.
    """
    def handle(df: DataFrame, batch_id: int):
        load = Load(spark, path)
        upsert_payments(load, updates=df)
        load.commit()

    stream = source_stream(spark, source_dir, "payment_updates", max_files_per_trigger)
    return run(stream, handle, checkpoint, available_now, name="payment_status")


# Reference SQL for the final tables of the streams (the whole source, no look-back).
DAILY_REVENUE_ALL_SQL = """
SELECT created_at_ist::DATE AS dt,
  coalesce(sum(amount // 100) FILTER (WHERE duration = '7'), 0)::BIGINT AS trial,
  coalesce(sum(amount // 100) FILTER (WHERE duration <> '7'), 0)::BIGINT AS monthly,
  coalesce(sum(amount // 100), 0)::BIGINT AS total,
  count(*) FILTER (WHERE duration = '7') AS trial_txns,
  count(*) FILTER (WHERE duration <> '7') AS monthly_txns, count(*) AS txns
FROM payments WHERE status IN ('SUCCESS', 'REFUNDED')
  AND (payment_method IS NULL OR payment_method <> 'ADMIN_GRANT') AND amount > 100
GROUP BY 1 ORDER BY 1
"""

PROVIDER_HOURLY_SQL = """
SELECT payment_provider AS provider, date_trunc('hour', created_at_ist) AS hour, count(*) AS attempts,
  count(*) FILTER (WHERE status = 'SUCCESS') AS success,
  (2 * count(*) FILTER (WHERE status = 'SUCCESS') * 1000 + count(*)) // (2 * count(*)) / 10.0
    AS success_rate
FROM payments WHERE amount > 100 GROUP BY 1, 2 ORDER BY 1, 2
"""

FUNNEL_DAILY_ALL_SQL = """
SELECT install_date AS dt, """ + ", ".join(f"sum({c})::BIGINT AS {c}" for c in DAILY_COUNTS) + """
FROM funnel GROUP BY 1 ORDER BY 1
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT ts::DATE AS dt, count(DISTINCT user_id) AS dau FROM activity
WHERE ts >= TIMESTAMP '2020-01-01' AND ts <= received_at + INTERVAL 1 DAY
GROUP BY 1 ORDER BY 1
"""

CLEAN_EVENTS_SQL = """
SELECT DISTINCT event_id, user_id, lower(trim(event)) AS event, ts, received_at, platform,
  app_version, props, ts::DATE AS dt
FROM activity WHERE ts >= TIMESTAMP '2020-01-01' AND ts <= received_at + INTERVAL 1 DAY
ORDER BY event_id
"""
