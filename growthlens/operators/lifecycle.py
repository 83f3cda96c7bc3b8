"""One row per user across installs, trials, payments and app use."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from growthlens.operators.filters import EARLIEST_VALID_TS, is_billable, is_paid_plan
from growthlens.operators.revenue import rupees

_NO_DAYS = 30


def user_lifecycle(acquisitions: DataFrame, trials: DataFrame, payments: DataFrame,
                   activity: DataFrame, as_of) -> DataFrame:
    """Each user's first install and trial, revenue, paid plans, last activity and current stage.

    The four tables become rows of one shape, so that a single aggregation by user, partial before
    its shuffle, folds them; a user found in one table only has a row too. Rows dated after
    `as_of` are left out. A plan covers its duration in days, or 30 days if that is no whole
    number above 0.
    """
    until = F.lit(as_of).cast("date")
    length = F.expr("CASE WHEN duration RLIKE '^[0-9]+$' THEN try_cast(duration AS INT) END")
    length = F.when(length > 0, length).otherwise(_NO_DAYS)
    day, paid = F.to_date("created_at_ist"), is_paid_plan()
    parts = [
        acquisitions.where(F.to_date("install_ts") <= until).select(
            "user_id", F.struct("install_ts", F.col("channel").isNull().alias("unknown"), "channel")
            .alias("install")),
        trials.where(F.col("trial_payment_date") <= until).select(
            "user_id", F.col("trial_payment_date").alias("trial_date")),
        payments.where(day <= until).dropDuplicates(["payment_id"]).select(
            "user_id", F.when(is_billable(), rupees()).alias("revenue"),
            F.when(paid, day).alias("first_paid_date"),
            F.when(paid, F.date_add(day, length - 1)).alias("paid_until")),
        activity.where((F.col("ts") >= F.lit(EARLIEST_VALID_TS).cast("timestamp_ntz"))
                       & (F.to_date("ts") <= until)).select(
            "user_id", F.to_date("ts").alias("last_active")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    users = rows.groupBy("user_id").agg(
        F.min("install").alias("install"), F.min("trial_date").alias("trial_date"),
        F.min("first_paid_date").alias("first_paid_date"), F.max("paid_until").alias("paid_until"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"), F.max("last_active").alias("last_active"))
    stage = (F.when(F.col("paid_until") >= until, "subscriber")
             .when(F.col("first_paid_date").isNotNull(), "lapsed")
             .when(F.col("trial_date").isNotNull(), "trial").otherwise("free"))
    return users.select("user_id", F.to_date("install.install_ts").alias("install_date"),
                        F.col("install.channel").alias("channel"), "trial_date", "first_paid_date",
                        "paid_until", "revenue", "last_active", stage.alias("stage"))


USER_LIFECYCLE_SQL = """
WITH i AS (
  SELECT user_id, install_ts::DATE AS install_date, channel FROM acquisitions
  WHERE install_ts::DATE <= DATE '$as_of'
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY install_ts, channel NULLS LAST) = 1
), t AS (
  SELECT user_id, min(trial_payment_date) AS trial_date FROM trials
  WHERE trial_payment_date <= DATE '$as_of' GROUP BY 1
), b AS (
  SELECT *, created_at_ist::DATE AS day, duration IS NOT NULL AND duration <> '7' AND ok AS paid,
    CASE WHEN regexp_full_match(duration, '[0-9]+') AND duration::INT > 0 THEN duration::INT
         ELSE 30 END AS length
  FROM (SELECT DISTINCT *, coalesce(status IN ('SUCCESS', 'REFUNDED') AND amount > 100
          AND (payment_method IS NULL OR payment_method <> 'ADMIN_GRANT'), FALSE) AS ok FROM payments)
  WHERE created_at_ist::DATE <= DATE '$as_of'
), p AS (
  SELECT user_id, min(day) FILTER (WHERE paid) AS first_paid_date,
    max(day + length - 1) FILTER (WHERE paid) AS paid_until,
    sum(amount // 100) FILTER (WHERE ok)::BIGINT AS revenue FROM b GROUP BY 1
), a AS (
  SELECT user_id, max(ts::DATE) AS last_active FROM activity
  WHERE ts >= TIMESTAMP '2020-01-01' AND ts::DATE <= DATE '$as_of' GROUP BY 1
)
SELECT user_id, install_date, channel, trial_date, first_paid_date, paid_until,
  coalesce(revenue, 0) AS revenue, last_active,
  CASE WHEN paid_until >= DATE '$as_of' THEN 'subscriber' WHEN first_paid_date IS NOT NULL THEN 'lapsed'
       WHEN trial_date IS NOT NULL THEN 'trial' ELSE 'free' END AS stage
FROM i FULL JOIN t USING (user_id) FULL JOIN p USING (user_id) FULL JOIN a USING (user_id)
ORDER BY user_id
"""
