"""Funnels built from what single users did: the install-day counts and the path to a paid plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from growthlens.functions.dates import week_start
from growthlens.functions.rates import rate
from growthlens.functions.sql_text import rate_sql
from growthlens.operators.engagement import LESSON_START, MONTHLY_PAYMENT, TRIAL_START
from growthlens.operators.filters import (ADMIN_GRANT, MIN_AMOUNT, REFUNDED, SUCCESS,
                                          normalised_event, valid_event)
from growthlens.operators.ingest import first_acquisitions

#: Steps after the install, in the order in which users take them.
ACTIVATION_STEPS = [TRIAL_START, LESSON_START, MONTHLY_PAYMENT]
_MINUTE = 60_000_000


def build_funnel(acquisitions: DataFrame, activity: DataFrame, payments: DataFrame) -> DataFrame:
    """The day-zero funnel: users per step on their install day, by how they came.

    Events and payment attempts are first reduced to one row of flags per user and day, so that a
    heavy user adds few rows to the join. Steps for which the app sends no events are null.
    """
    screen = F.get_json_object("props", "$.screen")
    attempt = (F.col("amount") > MIN_AMOUNT) & (F.col("payment_method").isNull()
                                                | (F.col("payment_method") != ADMIN_GRANT))
    views = activity.where(valid_event() & (normalised_event() == "screen_view")
                           & screen.isin("premium", "checkout")).select(
        "user_id", F.to_date("ts").alias("install_date"),
        (screen == "premium").alias("premium_load"), (screen == "checkout").alias("checkout_load"))
    orders = payments.where(attempt).select(
        "user_id", F.to_date("created_at_ist").alias("install_date"),
        F.lit(True).alias("order_created"),
        F.col("status").isin(SUCCESS, REFUNDED).alias("payments"),
        (F.col("status") == REFUNDED).alias("d0_cancellations"))
    steps = ["premium_load", "checkout_load", "order_created", "payments", "d0_cancellations"]
    done = (views.unionByName(orders, allowMissingColumns=True).groupBy("user_id", "install_date")
            .agg(*[F.max(step).alias(step) for step in steps]))
    users = first_acquisitions(acquisitions).withColumnRenamed("campaign", "tracker_campaign_name")
    counts = (users.join(done, ["user_id", "install_date"], "left")
              .groupBy("install_date", "channel", "tracker_campaign_name", "lang", "test_bucket")
              .agg(F.count("*").alias("installs"), *[F.count_if(step).alias(step) for step in steps]))
    unseen = F.lit(None).cast("long")
    return counts.select(
        "install_date", "channel", "tracker_campaign_name", "lang", "test_bucket", "installs",
        unseen.alias("fs_shown"), unseen.alias("ob_completed"), unseen.alias("login_users"),
        "premium_load", unseen.alias("premium_ctr"), "checkout_load", "order_created", "payments",
        "d0_cancellations")


def _first_after(users: DataFrame, events: DataFrame, after: str, until: Column) -> DataFrame:
    """Add ``reached``: a user's earliest event at or after `after` and not after `until`.

    The day of `after` is looked at event by event, later days by their first event only. So a
    heavy user is spread over days and joined to one row for each.
    """
    keys = users.where(F.col(after).isNotNull()).select(
        "user_id", F.col(after).alias("_after"), F.to_date(after).alias("_day"))
    same = (events.join(keys.withColumnRenamed("_day", "dt"), ["user_id", "dt"])
            .where("ts >= _after").groupBy("user_id").agg(F.min("ts").alias("ts")))
    later = (events.groupBy("user_id", "dt").agg(F.min("ts").alias("ts")).join(keys, "user_id")
             .where("dt > _day").groupBy("user_id").agg(F.min("ts").alias("ts")))
    first = same.unionByName(later).groupBy("user_id").agg(F.min("ts").alias("_first"))
    return (users.join(first, "user_id", "left")
            .withColumn("reached", F.when(F.col("_first") <= until, F.col("_first"))).drop("_first"))


def activation_funnel(acquisitions: DataFrame, activity: DataFrame, as_of,
                      within_days: int = 30) -> DataFrame:
    """How far each install week's users get, step after step, and how long each step takes.

    A step counts only at or after the one before it and within `within_days` of the install;
    only users whose time is over by `as_of` take part.
    """
    users = first_acquisitions(acquisitions).select("user_id", "install_ts", "install_date").where(
        F.date_add("install_date", within_days) <= F.lit(as_of).cast("date"))
    events = activity.where(valid_event()).select(
        "user_id", normalised_event().alias("event"), "ts", F.to_date("ts").alias("dt"))
    until = F.col("install_ts") + F.expr(f"INTERVAL '{within_days * 24}' HOUR")
    users, before = users.withColumn("step_1", F.col("install_ts")), "step_1"
    for number, step in enumerate(ACTIVATION_STEPS, 2):
        users = _first_after(users, events.where(F.col("event") == step), before,
                             until).withColumnRenamed("reached", f"step_{number}")
        before = f"step_{number}"
    steps = ["install", *ACTIVATION_STEPS]
    taken = F.explode(F.array(*[F.struct(F.lit(i).alias("step_no"), F.lit(step).alias("step"),
                                         F.col(f"step_{i}").alias("at"))
                                for i, step in enumerate(steps, 1)]))
    waited = F.expr("timestampdiff(MICROSECOND, install_ts, taken.at)")
    weeks = (users.select(week_start("install_date").alias("week_start"), "install_ts",
                          taken.alias("taken"))
             .groupBy("week_start", "taken.step_no", "taken.step")
             .agg(F.count("*").alias("_installs"), F.count("taken.at").alias("users"),
                  F.percentile(waited, F.lit(0.5)).alias("_median")))
    return weeks.select(
        "week_start", "step_no", "step", "users", rate("users", "_installs", 1).alias("pct_of_installs"),
        F.floor((F.col("_median") + _MINUTE // 2) / _MINUTE).cast("long").alias("median_minutes"))


_USERS_SQL = """
  SELECT * FROM acquisitions QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY install_ts,
    channel NULLS LAST, campaign NULLS LAST, lang NULLS LAST, device_os NULLS LAST,
    test_bucket NULLS LAST) = 1
"""

_EVENTS_SQL = r"""
  SELECT *, lower(trim(event, E' \t\n\r\f\v')) AS name FROM activity
  WHERE ts >= TIMESTAMP '2020-01-01' AND ts <= received_at + INTERVAL 1 DAY
"""

BUILD_FUNNEL_SQL = f"""
WITH u AS ({_USERS_SQL}), e AS (
  SELECT DISTINCT user_id, ts::DATE AS dt,
    CASE WHEN json_valid(props) THEN json_extract_string(props, '$.screen') END AS screen
  FROM ({_EVENTS_SQL}) WHERE name = 'screen_view'
), p AS (
  SELECT user_id, created_at_ist::DATE AS dt, bool_or(status IN ('SUCCESS', 'REFUNDED')) AS paid,
    bool_or(status = 'REFUNDED') AS refunded
  FROM payments WHERE amount > 100 AND (payment_method IS NULL OR payment_method <> 'ADMIN_GRANT')
  GROUP BY 1, 2
), f AS (
  SELECT u.*, install_ts::DATE AS install_date, p.dt IS NOT NULL AS ordered, paid, refunded,
    EXISTS (FROM e WHERE e.user_id = u.user_id AND e.dt = install_ts::DATE AND screen = 'premium') AS pl,
    EXISTS (FROM e WHERE e.user_id = u.user_id AND e.dt = install_ts::DATE AND screen = 'checkout') AS cl
  FROM u LEFT JOIN p ON p.user_id = u.user_id AND p.dt = u.install_ts::DATE
)
SELECT install_date, channel, campaign AS tracker_campaign_name, lang, test_bucket,
  count(*) AS installs, NULL::BIGINT AS fs_shown, NULL::BIGINT AS ob_completed,
  NULL::BIGINT AS login_users, count(*) FILTER (WHERE pl) AS premium_load,
  NULL::BIGINT AS premium_ctr, count(*) FILTER (WHERE cl) AS checkout_load,
  count(*) FILTER (WHERE ordered) AS order_created, count(*) FILTER (WHERE paid) AS payments,
  count(*) FILTER (WHERE refunded) AS d0_cancellations
FROM f GROUP BY ALL
"""

ACTIVATION_FUNNEL_SQL = f"""
WITH e AS ({_EVENTS_SQL}), u AS (
  SELECT user_id, install_ts AS t1, install_ts + INTERVAL 720 HOUR AS until FROM ({_USERS_SQL})
  WHERE install_ts::DATE + 30 <= DATE '$as_of'
), s2 AS (
  SELECT u.*, (SELECT min(ts) FROM e WHERE e.user_id = u.user_id AND name = 'trial_start'
               AND ts >= t1 AND ts <= until) AS t2 FROM u
), s3 AS (
  SELECT s2.*, (SELECT min(ts) FROM e WHERE e.user_id = s2.user_id AND name = 'lesson_start'
                AND ts >= t2 AND ts <= until) AS t3 FROM s2
), s4 AS (
  SELECT s3.*, (SELECT min(ts) FROM e WHERE e.user_id = s3.user_id AND name = 'monthly_payment'
                AND ts >= t3 AND ts <= until) AS t4 FROM s3
), r AS (
  SELECT t1, 1 AS step_no, 'install' AS step, t1 AS reached FROM s4
  UNION ALL SELECT t1, 2, 'trial_start', t2 FROM s4
  UNION ALL SELECT t1, 3, 'lesson_start', t3 FROM s4
  UNION ALL SELECT t1, 4, 'monthly_payment', t4 FROM s4
)
SELECT date_trunc('week', t1)::DATE AS week_start, step_no, step, count(reached) AS users,
  {rate_sql('count(reached)', 'count(*)', 1)} AS pct_of_installs,
  floor(quantile_cont(epoch_us(reached) - epoch_us(t1), 0.5) / 60000000 + 0.5)::BIGINT AS median_minutes
FROM r GROUP BY ALL
"""
