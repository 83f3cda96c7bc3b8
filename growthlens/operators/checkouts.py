"""Checkouts: runs of a user's payment attempts for one plan, with short gaps between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from growthlens.functions.dates import week_start
from growthlens.functions.rates import rate
from growthlens.functions.sql_text import rate_sql
from growthlens.operators.filters import ADMIN_GRANT, MIN_AMOUNT, REFUNDED, SUCCESS
from growthlens.operators.revenue import MERGE_PAYMENT_UPDATES_SQL, rupees

_WHO = ["user_id", "no_plan", "plan"]
_KEYS = [*_WHO, "started_at"]


def number_checkouts(attempts: DataFrame, minutes: int = 60) -> DataFrame:
    """Add the keys of each attempt's checkout, of which ``started_at`` is its first time.

    A checkout goes on while each attempt is at most `minutes` after the one before, also across
    midnight. No task holds all attempts of one user: they are ordered within each day, and the
    days of a user, of which there are few, hand on their last time and their last start.
    """
    rows = attempts.where(F.col("amount") > MIN_AMOUNT).withColumns({
        "no_plan": F.col("duration").isNull(), "plan": F.coalesce("duration", F.lit("")),
        "day": F.to_date("created_at_ist")})
    earlier_days = Window.partitionBy(*_WHO).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    in_day = Window.partitionBy(*_WHO, "day").orderBy("created_at_ist", "payment_id")
    ends = (rows.groupBy(*_WHO, "day").agg(F.max("created_at_ist").alias("end"))
            .withColumn("before", F.last("end").over(earlier_days)).drop("end"))
    previous = F.coalesce(F.lag("created_at_ist").over(in_day), F.col("before"))
    goes_on = F.col("created_at_ist") <= previous + F.expr(f"INTERVAL {minutes} MINUTES")
    rows = rows.join(ends, [*_WHO, "day"]).withColumn(
        "start", F.when(F.coalesce(goes_on, F.lit(False)), None).otherwise(F.col("created_at_ist")))
    starts = (rows.groupBy(*_WHO, "day").agg(F.max("start").alias("start"))
              .select(*_WHO, "day", F.last("start", True).over(earlier_days).alias("open")))
    started = F.coalesce(F.max("start").over(in_day), F.col("open"))
    return rows.join(starts, [*_WHO, "day"]).withColumn("started_at", started).drop(
        "day", "before", "start", "open")


def checkout_recovery(payments: DataFrame, minutes: int = 60) -> DataFrame:
    """Per week and first provider, checkouts paid at once, rescued by a retry, and lost.

    `payments` has one row per payment with its current status. The revenue lost is that of the
    last attempt of every lost checkout.
    """
    paid = F.col("status").isin(SUCCESS, REFUNDED)
    order = ["created_at_ist", "payment_id"]
    each = number_checkouts(payments, minutes).groupBy(*_KEYS).agg(
        F.min(F.struct(*order, paid.alias("paid"), "payment_provider")).alias("first"),
        F.max(F.struct(*order, rupees().alias("rupees"))).alias("last"), F.max(paid).alias("paid"))
    lost = ~F.col("paid")
    return (each.groupBy(week_start("started_at").alias("week_start"),
                         F.col("first.payment_provider").alias("provider"))
            .agg(F.count("*").alias("checkouts"), F.count_if("first.paid").alias("first_try"),
                 F.count_if(F.col("paid") & ~F.col("first.paid")).alias("recovered"),
                 F.count_if(lost).alias("lost"),
                 F.coalesce(F.sum(F.when(lost, F.col("last.rupees"))), F.lit(0)).alias("lost_revenue"))
            .select("week_start", "provider", "checkouts", "first_try", "recovered", "lost",
                    rate("recovered", F.col("recovered") + F.col("lost"), 1).alias("recovery_pct"),
                    "lost_revenue").orderBy("week_start", "provider"))


def double_charges(payments: DataFrame, minutes: int = 60) -> DataFrame:
    """Payments that charge a user again for a checkout already paid, to be refunded.

    `payments` is as in `checkout_recovery`, with ``status_updated_at``. The charge that was paid
    first is kept; refunded attempts and internal grants are no charges.
    """
    charges = number_checkouts(payments, minutes).where(
        (F.col("status") == SUCCESS) & (F.col("payment_method").isNull()
                                        | (F.col("payment_method") != ADMIN_GRANT))).withColumn(
        "paid_at", F.coalesce("status_updated_at", "created_at_ist"))
    kept = charges.groupBy(*_KEYS).agg(F.min(F.struct("paid_at", "payment_id")).alias("kept"))
    return (charges.join(kept, _KEYS).where("payment_id <> kept.payment_id")
            .select("payment_id", "user_id", F.col("payment_provider").alias("provider"), "paid_at",
                    rupees().alias("refund"), F.col("kept.payment_id").alias("kept_payment_id")))


_CHECKOUTS_SQL = f"""
WITH a AS (SELECT * FROM ({MERGE_PAYMENT_UPDATES_SQL}) WHERE amount > 100),
g AS (SELECT *, created_at_ist <= lag(created_at_ist) OVER w + INTERVAL 60 MINUTE AS goes_on FROM a
      WINDOW w AS (PARTITION BY user_id, duration ORDER BY created_at_ist, payment_id)),
c AS (SELECT *, status IN ('SUCCESS', 'REFUNDED') AS paid,
        count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (PARTITION BY user_id, duration
          ORDER BY created_at_ist, payment_id ROWS UNBOUNDED PRECEDING) AS checkout FROM g)
"""

CHECKOUT_RECOVERY_SQL = _CHECKOUTS_SQL + f""",
s AS (SELECT min(created_at_ist) AS started_at, bool_or(paid) AS paid,
        arg_min(payment_provider, (created_at_ist, payment_id)) AS provider,
        arg_min(paid, (created_at_ist, payment_id)) AS at_once,
        arg_max(amount // 100, (created_at_ist, payment_id)) AS rupees
      FROM c GROUP BY user_id, duration, checkout),
t AS (SELECT date_trunc('week', started_at)::DATE AS week_start, provider, count(*) AS checkouts,
        count(*) FILTER (WHERE at_once) AS first_try,
        count(*) FILTER (WHERE paid AND NOT at_once) AS recovered,
        count(*) FILTER (WHERE NOT paid) AS lost,
        coalesce(sum(rupees) FILTER (WHERE NOT paid), 0)::BIGINT AS lost_revenue
      FROM s GROUP BY 1, 2)
SELECT week_start, provider, checkouts, first_try, recovered, lost,
  {rate_sql('recovered', '(recovered + lost)', 1)} AS recovery_pct, lost_revenue
FROM t ORDER BY 1, 2
"""

DOUBLE_CHARGES_SQL = _CHECKOUTS_SQL + """,
p AS (SELECT *, coalesce(status_updated_at, created_at_ist) AS paid_at FROM c
      WHERE status = 'SUCCESS' AND (payment_method IS NULL OR payment_method <> 'ADMIN_GRANT')),
k AS (SELECT *, first_value(payment_id) OVER (PARTITION BY user_id, duration, checkout
        ORDER BY paid_at, payment_id) AS kept_payment_id FROM p)
SELECT payment_id, user_id, payment_provider AS provider, paid_at, amount // 100 AS refund,
  kept_payment_id
FROM k WHERE payment_id <> kept_payment_id ORDER BY payment_id
"""
