"""Cross-source business summaries: the weekly growth summary and channel economics.

Each source is aggregated to (week[, channel]) on its own, and only the small
aggregates are joined (full outer), so the joins never touch raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.dates import month_index, month_start, week_start
from growthlens.functions.rates import ratio, rate
from growthlens.functions.sql_text import rate_sql, ratio_sql
from growthlens.operators.filters import is_billable, lookback
from growthlens.operators.ingest import first_acquisitions, latest_ad_spend
from growthlens.operators.revenue import rupees


def weekly_growth_summary(funnel: DataFrame, payments: DataFrame, trials: DataFrame, as_of,
                          days: int = 180) -> DataFrame:
    """Install funnel, billable revenue and trial cohort measures on one Monday-week row."""
    f = (lookback(funnel, "install_date", days, as_of)
         .groupBy(week_start("install_date").alias("week_start"))
         .agg(F.sum("installs").alias("installs"), F.sum("payments").alias("d0_payments")))
    p = (lookback(payments.where(is_billable()), "created_at_ist", days, as_of)
         .groupBy(week_start("created_at_ist").alias("week_start"))
         .agg(F.sum(rupees()).alias("revenue"), F.count_distinct("user_id").alias("payers")))
    t = (lookback(trials, "trial_payment_date", days, as_of)
         .groupBy(week_start("trial_payment_date").alias("week_start"))
         .agg(F.count(F.lit(1)).alias("trials"),
              F.count_if(F.col("trial_green_cohort_users") == "Yes").alias("_green")))
    j = f.join(p, "week_start", "full").join(t, "week_start", "full")
    return j.select("week_start", "installs", "d0_payments",
                    rate("d0_payments", "installs", 2).alias("cvr"), "revenue", "payers",
                    ratio("revenue", "payers", 2).alias("arpu"), "trials",
                    rate("_green", "trials", 1).alias("green_pct")).orderBy("week_start")


def _channel(col):
    return F.lower(F.trim(F.col(col)))


def channel_economics(ad_spend: DataFrame, funnel: DataFrame, acquisitions: DataFrame,
                      payments: DataFrame) -> DataFrame:
    """Weekly spend, cost per install, cost per day-zero payment and return on ad spend per channel.

    Channels are trimmed and lower-cased; NULL channels are left out.  Spend
    counts only each campaign-day's latest pull.  Revenue is attributed to
    the week and channel of the user's first install and counts billable
    payments on or after the install date.
    """
    spend = (latest_ad_spend(ad_spend).where(F.col("channel").isNotNull())
             .groupBy(week_start("dt").alias("week_start"), _channel("channel").alias("channel"))
             .agg(F.sum("spend").alias("spend")))
    inst = (funnel.where(F.col("channel").isNotNull())
            .groupBy(week_start("install_date").alias("week_start"),
                     _channel("channel").alias("channel"))
            .agg(F.sum("installs").alias("installs"), F.sum("payments").alias("d0_payments")))
    users = (first_acquisitions(acquisitions).where(F.col("channel").isNotNull())
             .select("user_id", "install_date", _channel("channel").alias("channel")))
    daily = (payments.where(is_billable()).dropDuplicates(["payment_id"])
             .groupBy("user_id", F.to_date("created_at_ist").alias("dt"))
             .agg(F.sum(rupees()).alias("rev")))
    rev = (users.join(daily, "user_id").where(F.col("dt") >= F.col("install_date"))
           .groupBy(week_start("install_date").alias("week_start"), "channel")
           .agg(F.sum("rev").alias("revenue")))
    keys = ["week_start", "channel"]
    j = spend.join(inst, keys, "full").join(rev, keys, "full")
    return j.select("week_start", "channel", F.col("spend").cast("long"), "installs", "d0_payments",
                    F.col("revenue").cast("long"),
                    ratio("spend", "installs", 2).alias("cpi"),
                    ratio("spend", "d0_payments", 2).alias("cac"),
                    ratio("revenue", "spend", 2).alias("roas")).orderBy("week_start", "channel")


def channel_payback(ad_spend: DataFrame, acquisitions: DataFrame, payments: DataFrame,
                    as_of) -> DataFrame:
    """How much of each channel's monthly ad spend its users have paid back, month after month.

    Users belong to the month and channel of their first install. A row counts their billable
    payments from the install day to the end of month ``month_offset``; only months before that
    of `as_of` are listed.
    """
    spend = (latest_ad_spend(ad_spend).where("channel is not null and spend is not null")
             .groupBy(month_start("dt").alias("cohort_month"), _channel("channel").alias("channel"))
             .agg(F.sum("spend").alias("spend")).where("spend > 0"))
    users = first_acquisitions(acquisitions).where("channel is not null").select(
        "user_id", "install_date", month_start("install_date").alias("cohort_month"),
        _channel("channel").alias("channel"))
    cohorts = users.groupBy("cohort_month", "channel").agg(F.count("*").alias("users"))
    # A day's payments of one user are one row before the join.
    paid = (payments.where(is_billable()).dropDuplicates(["payment_id"])
            .groupBy("user_id", F.to_date("created_at_ist").alias("dt"))
            .agg(F.sum(rupees()).alias("revenue")))
    offset = (month_index("dt") - month_index("cohort_month")).cast("int")
    earned = (users.join(paid, "user_id").where("dt >= install_date")
              .groupBy("cohort_month", "channel", offset.alias("month_offset"))
              .agg(F.sum("revenue").alias("revenue")))
    last = (month_index(F.lit(as_of).cast("date")) - month_index("cohort_month") - 1).cast("int")
    months = spend.where(last >= 0).withColumn("month_offset", F.explode(F.sequence(F.lit(0), last)))
    so_far = (Window.partitionBy("cohort_month", "channel").orderBy("month_offset")
              .rowsBetween(Window.unboundedPreceding, 0))
    keys = ["cohort_month", "channel"]
    return (months.join(cohorts, keys, "left").join(earned, [*keys, "month_offset"], "left")
            .select(*keys, "month_offset", "spend", F.coalesce("users", F.lit(0)).alias("users"),
                    F.coalesce(F.sum("revenue").over(so_far), F.lit(0)).alias("revenue"))
            .select("*", rate("revenue", "spend", 1).alias("payback_pct"),
                    (F.col("revenue") >= F.col("spend")).alias("repaid")))


WEEKLY_GROWTH_SUMMARY_SQL = f"""
WITH f AS (
  SELECT date_trunc('week', install_date)::DATE AS week_start, sum(installs)::BIGINT AS installs,
         sum(payments)::BIGINT AS d0_payments
  FROM funnel WHERE install_date >= DATE '$as_of' - 180 GROUP BY 1
), p AS (
  SELECT date_trunc('week', created_at_ist)::DATE AS week_start, sum(amount // 100)::BIGINT AS revenue,
         count(DISTINCT user_id) AS payers
  FROM payments WHERE status IN ('SUCCESS', 'REFUNDED')
    AND (payment_method IS NULL OR payment_method <> 'ADMIN_GRANT') AND amount > 100
    AND created_at_ist >= (DATE '$as_of' - 180)::TIMESTAMP GROUP BY 1
), t AS (
  SELECT date_trunc('week', trial_payment_date)::DATE AS week_start, count(*) AS trials,
         count(*) FILTER (WHERE trial_green_cohort_users = 'Yes') AS green
  FROM trials WHERE trial_payment_date >= DATE '$as_of' - 180 GROUP BY 1
), k AS (SELECT week_start FROM f UNION SELECT week_start FROM p UNION SELECT week_start FROM t)
SELECT k.week_start, installs, d0_payments, {rate_sql('d0_payments', 'installs', 2)} AS cvr,
  revenue, payers, {ratio_sql('revenue', 'payers', 2)} AS arpu, trials,
  {rate_sql('green', 'trials', 1)} AS green_pct
FROM k LEFT JOIN f USING (week_start) LEFT JOIN p USING (week_start) LEFT JOIN t USING (week_start)
ORDER BY 1
"""

CHANNEL_ECONOMICS_SQL = f"""
WITH s AS (
  SELECT date_trunc('week', dt)::DATE AS week_start, lower(trim(channel)) AS channel,
         sum(spend)::BIGINT AS spend
  FROM (SELECT DISTINCT *, max(pulled_at) OVER (PARTITION BY dt, campaign) AS latest FROM ad_spend)
  WHERE pulled_at = latest AND channel IS NOT NULL GROUP BY 1, 2
), f AS (
  SELECT date_trunc('week', install_date)::DATE AS week_start, lower(trim(channel)) AS channel,
         sum(installs)::BIGINT AS installs, sum(payments)::BIGINT AS d0_payments
  FROM funnel WHERE channel IS NOT NULL GROUP BY 1, 2
), u AS (
  SELECT user_id, install_ts::DATE AS install_date, lower(trim(channel)) AS channel FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY install_ts,
        channel IS NULL, channel, campaign IS NULL, campaign, lang IS NULL, lang,
        device_os IS NULL, device_os, test_bucket IS NULL, test_bucket) AS rn
    FROM acquisitions) WHERE rn = 1 AND channel IS NOT NULL
), r AS (
  SELECT date_trunc('week', u.install_date)::DATE AS week_start, u.channel,
         sum(p.amount // 100)::BIGINT AS revenue
  FROM u JOIN (SELECT DISTINCT * FROM payments WHERE status IN ('SUCCESS', 'REFUNDED')
               AND (payment_method IS NULL OR payment_method <> 'ADMIN_GRANT') AND amount > 100) p
    ON p.user_id = u.user_id AND p.created_at_ist::DATE >= u.install_date
  GROUP BY 1, 2
), k AS (SELECT week_start, channel FROM s UNION SELECT week_start, channel FROM f
         UNION SELECT week_start, channel FROM r)
SELECT k.week_start, k.channel, spend, installs, d0_payments, revenue,
  {ratio_sql('spend', 'installs', 2)} AS cpi, {ratio_sql('spend', 'd0_payments', 2)} AS cac,
  {ratio_sql('revenue', 'spend', 2)} AS roas
FROM k LEFT JOIN s USING (week_start, channel) LEFT JOIN f USING (week_start, channel)
  LEFT JOIN r USING (week_start, channel)
ORDER BY 1, 2
"""

CHANNEL_PAYBACK_SQL = f"""
WITH s AS (
  SELECT date_trunc('month', dt)::DATE AS cohort_month, lower(trim(channel)) AS channel,
    sum(spend)::BIGINT AS spend
  FROM (SELECT DISTINCT * FROM ad_spend
        QUALIFY rank() OVER (PARTITION BY dt, campaign ORDER BY pulled_at DESC) = 1)
  WHERE channel IS NOT NULL GROUP BY 1, 2 HAVING sum(spend) > 0
), u AS (
  SELECT user_id, install_ts::DATE AS day, date_trunc('month', install_ts)::DATE AS cohort_month,
    lower(trim(channel)) AS channel
  FROM acquisitions
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY install_ts, channel NULLS LAST) = 1
), p AS (
  SELECT DISTINCT * FROM payments WHERE status IN ('SUCCESS', 'REFUNDED') AND amount > 100
    AND (payment_method IS NULL OR payment_method <> 'ADMIN_GRANT')
), m AS (
  SELECT s.*, k::INT AS month_offset, (cohort_month + to_months(k::INT + 1))::DATE AS before
  FROM s, range(0, 1200) AS r(k) WHERE cohort_month + to_months(k::INT) < date_trunc('month', DATE '$as_of')
), r AS (
  SELECT cohort_month, channel, month_offset, spend,
    (SELECT count(*) FROM u WHERE u.cohort_month = m.cohort_month AND u.channel = m.channel) AS users,
    coalesce((SELECT sum(amount // 100) FROM u JOIN p USING (user_id) WHERE u.cohort_month = m.cohort_month
              AND u.channel = m.channel AND created_at_ist::DATE >= day AND created_at_ist < before),
             0)::BIGINT AS revenue
  FROM m
)
SELECT *, {rate_sql('revenue', 'spend', 1)} AS payback_pct, revenue >= spend AS repaid FROM r
"""
