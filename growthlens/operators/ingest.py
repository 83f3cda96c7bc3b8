"""Batch ingestion: validate raw rows, set aside invalid ones with a reason, drop copies.

Each ``clean_*`` function returns ``(clean, quarantine)`` DataFrames.  The
quarantine keeps the raw columns plus ``reason`` so rejected rows can be
inspected and replayed; the clean side holds one row per key.  Copies are
removed with a shuffle on the table's own key (``payment_id``, ``user_id``,
the whole row), which spreads evenly whatever the skew of other columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.functions.arms import parse_arms
from growthlens.operators.filters import normalised_event, valid_event
from growthlens.sources.tables import FUNNEL_COUNTS


def _split(df: DataFrame, reason: Column):
    tagged = df.withColumn("_reason", reason)
    clean = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return clean, bad


def _first_reason(checks) -> Column:
    expr = None
    for cond, text in checks:
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    return expr


def clean_payments(payments: DataFrame):
    """Valid payment attempts, one per ``payment_id``, with ``dt`` = day of ``created_at_ist``.

    Invalid: a missing id, user, time or status, or a missing or negative
    amount.  Text is kept exactly as exported.
    """
    reason = _first_reason([
        (F.col("payment_id").isNull(), "null payment_id"),
        (F.col("user_id").isNull(), "null user_id"),
        (F.col("created_at_ist").isNull(), "null created_at_ist"),
        (F.col("status").isNull(), "null status"),
        (F.col("amount").isNull(), "null amount"),
        (F.col("amount") < 0, "negative amount"),
    ])
    clean, bad = _split(payments, reason)
    clean = clean.dropDuplicates(["payment_id"]).withColumn("dt", F.to_date("created_at_ist"))
    return clean, bad


def clean_funnel(funnel: DataFrame):
    """Distinct funnel loads with the parsed assignment array; rows with a negative count are set aside.

    Rows equal in every column (``loaded_at`` included) are one load and
    count once; rows differing only in counts or load time are separate
    partial counts and are all kept.
    """
    negative = None
    for c in FUNNEL_COUNTS:
        cond = F.col(c) < 0
        negative = cond if negative is None else (negative | cond)
    reason = F.when(F.coalesce(negative, F.lit(False)), F.lit("negative count"))
    clean, bad = _split(funnel, reason)
    clean = clean.distinct().withColumn("arms", parse_arms("test_bucket"))
    return clean, bad


def clean_trials(trials: DataFrame):
    """One row per trial user; practice days outside 0..7 or negative lesson counts are set aside."""
    reason = _first_reason([
        (~F.col("trial_practice_days").between(0, 7), "practice days out of range"),
        ((F.col("d0_lesson_count") < 0) | (F.col("d1_lesson_count") < 0)
         | (F.col("d2_lesson_count") < 0), "negative lesson count"),
    ])
    clean, bad = _split(trials, reason)
    return clean.dropDuplicates(["user_id"]), bad


def first_acquisitions(acquisitions: DataFrame) -> DataFrame:
    """One row per user: the earliest install with its attribution and assignment.

    Ties on the earliest time go to the smallest channel, then campaign,
    lang, device_os and test_bucket (binary order, NULL last).  A single
    ``min`` over a struct does this as one partial aggregate per user.
    ``installs_seen`` counts the user's distinct install times.
    """
    dims = ["channel", "campaign", "lang", "device_os", "test_bucket"]
    order = [F.col("install_ts")]
    for d in dims:
        order += [F.col(d).isNull().alias(f"{d}_null"), F.col(d)]
    first = acquisitions.groupBy("user_id").agg(
        F.min(F.struct(*order)).alias("f"), F.count_distinct("install_ts").alias("installs_seen"))
    return first.select("user_id", F.col("f.install_ts").alias("install_ts"),
                        F.to_date("f.install_ts").alias("install_date"),
                        *[F.col(f"f.{d}").alias(d) for d in dims], "installs_seen")


def latest_ad_spend(ad_spend: DataFrame) -> DataFrame:
    """One row per (dt, campaign): the latest pull, which restates earlier ones."""
    cols = ["pulled_at", "channel", "spend", "impressions", "clicks"]
    latest = ad_spend.groupBy("dt", "campaign").agg(F.max(F.struct(*cols)).alias("l"))
    return latest.select("dt", F.col("l.channel").alias("channel"), "campaign",
                         *[F.col(f"l.{c}").alias(c) for c in ["spend", "impressions", "clicks",
                                                               "pulled_at"]])


def upsert_ad_spend(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge new pulls into the spend table: per (dt, campaign) the latest pull wins."""
    both = incoming if existing is None else existing.unionByName(incoming)
    return latest_ad_spend(both)


def clean_events(activity: DataFrame):
    """Valid app events, one per ``event_id``, event name normalised, with ``dt`` = day of ``ts``.

    Invalid: device time before 2020 or more than a day after the server
    received the event.  Late events are kept however late.
    """
    reason = F.when(~F.coalesce(valid_event(), F.lit(False)), F.lit("implausible device clock"))
    clean, bad = _split(activity, reason)
    clean = (clean.dropDuplicates(["event_id"]).withColumn("event", normalised_event())
             .withColumn("dt", F.to_date("ts")))
    return clean, bad


DEDUPE_PAYMENTS_SQL = """
SELECT DISTINCT *, created_at_ist::DATE AS dt FROM payments
WHERE payment_id IS NOT NULL AND user_id IS NOT NULL AND created_at_ist IS NOT NULL
  AND status IS NOT NULL AND amount IS NOT NULL AND amount >= 0
ORDER BY payment_id
"""

INGEST_TRIALS_SQL = """
SELECT DISTINCT * FROM trials
WHERE (trial_practice_days IS NULL OR trial_practice_days BETWEEN 0 AND 7)
  AND coalesce(d0_lesson_count, 0) >= 0 AND coalesce(d1_lesson_count, 0) >= 0
  AND coalesce(d2_lesson_count, 0) >= 0
ORDER BY user_id
"""

INGEST_AD_SPEND_SQL = """
SELECT dt, channel, campaign, spend, impressions, clicks, pulled_at FROM (
  SELECT DISTINCT *, max(pulled_at) OVER (PARTITION BY dt, campaign) AS latest FROM ad_spend
) WHERE pulled_at = latest ORDER BY dt, campaign
"""

INGEST_ACQUISITIONS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY install_ts,
      channel IS NULL, channel, campaign IS NULL, campaign, lang IS NULL, lang,
      device_os IS NULL, device_os, test_bucket IS NULL, test_bucket) AS rn,
    count(DISTINCT install_ts) OVER (PARTITION BY user_id) AS installs_seen
  FROM acquisitions
)
SELECT user_id, install_ts, install_ts::DATE AS install_date, channel, campaign, lang, device_os,
  test_bucket, installs_seen
FROM r WHERE rn = 1 ORDER BY user_id
"""

INGEST_FUNNEL_SQL = """
SELECT *, CASE WHEN json_valid(test_bucket)
               THEN CASE WHEN json_type(test_bucket::JSON) = 'ARRAY'
                         THEN from_json(test_bucket, '["VARCHAR"]') END END AS arms
FROM (SELECT DISTINCT * FROM funnel)
WHERE coalesce(installs, 0) >= 0 AND coalesce(fs_shown, 0) >= 0 AND coalesce(ob_completed, 0) >= 0
  AND coalesce(login_users, 0) >= 0 AND coalesce(premium_load, 0) >= 0
  AND coalesce(premium_ctr, 0) >= 0 AND coalesce(checkout_load, 0) >= 0
  AND coalesce(order_created, 0) >= 0 AND coalesce(payments, 0) >= 0
  AND coalesce(d0_cancellations, 0) >= 0
"""
