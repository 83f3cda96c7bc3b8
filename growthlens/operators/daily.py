"""Business metrics per day, from the funnel, the payments with their current status, and ad spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from growthlens.operators.filters import is_billable
from growthlens.operators.quality import QualityCheckFailed
from growthlens.operators.revenue import rupees

METRICS = "dt date, installs long, d0_payments long, revenue long, payers long, spend long"


def daily_metrics(funnel: DataFrame, payments: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """One row per day found in any input; a measure that no row of the day adds to is null.

    The inputs hold each funnel load, payment and campaign's latest pull once. Each is summed by
    day on its own, so only a few rows per day meet.
    """
    installs = funnel.groupBy(F.col("install_date").alias("dt")).agg(
        F.sum("installs").alias("installs"), F.sum("payments").alias("d0_payments"))
    revenue = payments.groupBy(F.to_date("created_at_ist").alias("dt")).agg(
        F.sum(F.when(is_billable(), rupees())).alias("revenue"),
        F.nullif(F.count_distinct(F.when(is_billable(), F.col("user_id"))), F.lit(0)).alias("payers"))
    spend = ad_spend.groupBy("dt").agg(F.sum("spend").alias("spend"))
    parts = installs.unionByName(revenue, True).unionByName(spend, True)
    return parts.groupBy("dt").agg(*[F.max(name).alias(name) for name in
                                     ("installs", "d0_payments", "revenue", "payers", "spend")])


def check_metrics(metrics: DataFrame) -> None:
    """Fail if a count or the revenue of a day is negative; spend may be, by credits."""
    wrong = metrics.where("installs < 0 or d0_payments < 0 or revenue < 0").select("dt").take(5)
    if wrong:
        raise QualityCheckFailed(f"negative metrics on {', '.join(str(row.dt) for row in wrong)}")


DAILY_METRICS_SQL = """
WITH f AS (
  SELECT install_date AS dt, sum(installs)::BIGINT AS installs, sum(payments)::BIGINT AS d0_payments
  FROM (SELECT DISTINCT * FROM funnel) GROUP BY 1
), u AS (
  SELECT payment_id, arg_max(status, (updated_at_ist, received_at_ist, update_id)) AS new_status
  FROM payment_updates GROUP BY 1
), p AS (
  SELECT created_at_ist::DATE AS dt, user_id, amount,
    coalesce(new_status, status) IN ('SUCCESS', 'REFUNDED') AND amount > 100
      AND (payment_method IS NULL OR payment_method <> 'ADMIN_GRANT') AS ok
  FROM (SELECT DISTINCT * FROM payments) LEFT JOIN u USING (payment_id)
), r AS (
  SELECT dt, sum(amount // 100) FILTER (WHERE ok)::BIGINT AS revenue,
    nullif(count(DISTINCT user_id) FILTER (WHERE ok), 0) AS payers FROM p GROUP BY 1
), s AS (
  SELECT dt, sum(spend)::BIGINT AS spend FROM (
    SELECT DISTINCT *, max(pulled_at) OVER (PARTITION BY dt, campaign) AS latest FROM ad_spend)
  WHERE pulled_at = latest GROUP BY 1
)
SELECT dt, installs, d0_payments, revenue, payers, spend
FROM f FULL JOIN r USING (dt) FULL JOIN s USING (dt) ORDER BY dt
"""
