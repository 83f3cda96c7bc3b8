"""Install-day funnel and marketing reports over the ``funnel`` table.

Every report is one aggregation of additive counts: filter by look-back,
group by date, week, channel, campaign or language, and sum.  Spark plans each
as scan (pushed date filter, pruned columns) -> partial aggregate -> shuffle
of one row per group and map task -> final aggregate, so the shuffle grows
with the number of groups, not with the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.dates import week_start
from growthlens.functions.rates import rate
from growthlens.functions.sql_text import rate_sql
from growthlens.operators.filters import channel_group, lookback

# The ten summed columns of the daily funnel, in report order.
DAILY_COUNTS = ["installs", "fs_shown", "ob_completed", "login_users", "premium_load",
                "premium_ctr", "checkout_load", "order_created", "payments", "d0_cancellations"]
# The eight sums of the channel and weekly funnels.
STEP_COUNTS = ["installs", "fs_shown", "ob_completed", "login_users", "premium_load",
               "checkout_load", "payments", "d0_cancellations"]
# Funnel steps in order, for drop-off.
STEPS = ["installs", "fs_shown", "ob_completed", "login_users", "premium_load",
         "premium_ctr", "checkout_load", "order_created", "payments"]


def funnel_sums(funnel: DataFrame, keys, counts) -> DataFrame:
    """Sum ``counts`` per ``keys`` (each a column name or ``(name, Column)``)."""
    cols = [k[1].alias(k[0]) if isinstance(k, tuple) else F.col(k) for k in keys]
    return funnel.groupBy(*cols).agg(*[F.sum(c).alias(c) for c in counts])


def cvr():
    """Install-day conversion: payments per 100 installs, 2 places."""
    return rate("payments", "installs", 2).alias("cvr")


def d0_daily_funnel(funnel: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Ten summed funnel counts per install date, in date order (no rate)."""
    f = lookback(funnel, "install_date", days, as_of)
    return funnel_sums(f, [("dt", F.col("install_date"))], DAILY_COUNTS).orderBy("dt")


def d0_channel_funnel(funnel: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Funnel sums and conversion per raw channel value, installs descending."""
    f = lookback(funnel, "install_date", days, as_of)
    out = funnel_sums(f, [("channel_group", F.col("channel"))], STEP_COUNTS)
    return out.select("channel_group", *STEP_COUNTS, cvr()).orderBy(F.desc("installs"))


def d0_weekly_funnel(funnel: DataFrame, as_of, days: int = 180) -> DataFrame:
    """Funnel sums and conversion per Monday week (look-back applied to dates first)."""
    f = lookback(funnel, "install_date", days, as_of)
    out = funnel_sums(f, [("week_start", week_start("install_date"))], STEP_COUNTS)
    return out.select("week_start", *STEP_COUNTS, cvr()).orderBy("week_start")


def d0_campaign_data(funnel: DataFrame, as_of, days: int = 90,
                     min_installs: int = 500) -> DataFrame:
    """Campaign and raw channel performance for groups with at least ``min_installs``."""
    f = lookback(funnel, "install_date", days, as_of)
    out = funnel_sums(f, [("campaign", F.col("tracker_campaign_name")),
                          ("channel_group", F.col("channel"))],
                      ["installs", "payments", "d0_cancellations"])
    return (out.where(F.col("installs") >= min_installs)
            .select("campaign", "channel_group", "installs", "payments", cvr(),
                    rate("d0_cancellations", "payments", 2).alias("cancel_rate"))
            .orderBy(F.desc("installs")))


def mkt_daily_channel(funnel: DataFrame, as_of, days: int = 60) -> DataFrame:
    """Installs, payments and conversion per day and marketing channel group."""
    f = lookback(funnel, "install_date", days, as_of)
    out = funnel_sums(f, [("dt", F.col("install_date")), ("channel_group", channel_group())],
                      ["installs", "payments"])
    return out.select("dt", "channel_group", "installs", "payments", cvr()).orderBy("dt", "channel_group")


def mkt_weekly_channel(funnel: DataFrame, as_of, days: int = 180,
                       ordered: bool = True) -> DataFrame:
    """Installs, payments and conversion per Monday week and marketing channel group."""
    f = lookback(funnel, "install_date", days, as_of)
    out = funnel_sums(f, [("week_start", week_start("install_date")),
                          ("channel_group", channel_group())], ["installs", "payments"])
    out = out.select("week_start", "channel_group", "installs", "payments", cvr())
    return out.orderBy("week_start", "channel_group") if ordered else out


def mkt_lang_data(funnel: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Installs, payments and conversion per raw (non-null) app language."""
    f = lookback(funnel, "install_date", days, as_of).where(F.col("lang").isNotNull())
    out = funnel_sums(f, ["lang"], ["installs", "payments"])
    return out.select("lang", "installs", "payments", cvr()).orderBy(F.desc("installs"))


def channel_mix(funnel: DataFrame, as_of, days: int = 180) -> DataFrame:
    """The weekly channel report plus each group's share of the week's installs.

    The share window is partitioned by week over the already aggregated
    report (a handful of rows per week), never over raw rows.
    """
    weekly = mkt_weekly_channel(funnel, as_of, days, ordered=False)
    week_total = F.sum("installs").over(Window.partitionBy("week_start"))
    return (weekly.withColumn("install_share", rate(F.col("installs"), week_total, 2))
            .orderBy("week_start", "channel_group"))


def funnel_dropoff(funnel: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Users at each of the nine funnel steps, their share of installs and the loss per step.

    Only rows with all nine step counts present are summed, so every step
    is measured on the same rows.  The nine sums come from one aggregate and
    are turned into nine rows with ``stack``; the step arithmetic then runs on
    that single row, so no window over raw data is needed.
    """
    f = lookback(funnel, "install_date", days, as_of)
    for c in STEPS:
        f = f.where(F.col(c).isNotNull())
    totals = f.agg(*[F.sum(c).alias(c) for c in STEPS])
    stacked = totals.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("step_no"), F.lit(c).alias("step"), F.col(c).alias("users"),
                 F.col(STEPS[i - 1]).alias("prev") if i else F.lit(None).cast("long").alias("prev"),
                 F.col("installs").alias("base"))
        for i, c in enumerate(STEPS)])))
    return stacked.select(
        "step_no", "step", "users",
        rate("users", "base", 2).alias("pct_of_installs"),
        rate(F.col("prev") - F.col("users"), F.col("prev"), 2).alias("dropoff_pct"),
    ).orderBy("step_no")


def _lookback_sql(days: int) -> str:
    return f"install_date >= DATE '$as_of' - {days}"


def _sums(cols) -> str:
    return ", ".join(f"sum({c})::BIGINT AS {c}" for c in cols)


D0_DAILY_FUNNEL_SQL = f"""
SELECT install_date AS dt, {_sums(DAILY_COUNTS)}
FROM funnel WHERE {_lookback_sql(90)}
GROUP BY 1 ORDER BY 1
"""

D0_CHANNEL_FUNNEL_SQL = f"""
SELECT channel AS channel_group, {_sums(STEP_COUNTS)},
       {rate_sql('sum(payments)', 'sum(installs)')} AS cvr
FROM funnel WHERE {_lookback_sql(90)}
GROUP BY 1 ORDER BY installs DESC
"""

D0_WEEKLY_FUNNEL_SQL = f"""
SELECT date_trunc('week', install_date)::DATE AS week_start, {_sums(STEP_COUNTS)},
       {rate_sql('sum(payments)', 'sum(installs)')} AS cvr
FROM funnel WHERE {_lookback_sql(180)}
GROUP BY 1 ORDER BY 1
"""

D0_CAMPAIGN_DATA_SQL = f"""
SELECT tracker_campaign_name AS campaign, channel AS channel_group,
       sum(installs)::BIGINT AS installs, sum(payments)::BIGINT AS payments,
       {rate_sql('sum(payments)', 'sum(installs)')} AS cvr,
       {rate_sql('sum(d0_cancellations)', 'sum(payments)')} AS cancel_rate
FROM funnel WHERE {_lookback_sql(90)}
GROUP BY 1, 2 HAVING sum(installs) >= 500 ORDER BY installs DESC
"""

_GROUP_SQL = ("CASE WHEN channel IN ('Google', 'Meta', 'Organic') THEN channel "
              "ELSE 'Other Paid' END")

MKT_DAILY_CHANNEL_SQL = f"""
SELECT install_date AS dt, {_GROUP_SQL} AS channel_group,
       sum(installs)::BIGINT AS installs, sum(payments)::BIGINT AS payments,
       {rate_sql('sum(payments)', 'sum(installs)')} AS cvr
FROM funnel WHERE {_lookback_sql(60)}
GROUP BY 1, 2 ORDER BY 1, 2
"""

MKT_WEEKLY_CHANNEL_SQL = f"""
SELECT date_trunc('week', install_date)::DATE AS week_start, {_GROUP_SQL} AS channel_group,
       sum(installs)::BIGINT AS installs, sum(payments)::BIGINT AS payments,
       {rate_sql('sum(payments)', 'sum(installs)')} AS cvr
FROM funnel WHERE {_lookback_sql(180)}
GROUP BY 1, 2 ORDER BY 1, 2
"""

MKT_LANG_DATA_SQL = f"""
SELECT lang, sum(installs)::BIGINT AS installs, sum(payments)::BIGINT AS payments,
       {rate_sql('sum(payments)', 'sum(installs)')} AS cvr
FROM funnel WHERE {_lookback_sql(90)} AND lang IS NOT NULL
GROUP BY 1 ORDER BY installs DESC
"""

CHANNEL_MIX_SQL = f"""
WITH w AS ({MKT_WEEKLY_CHANNEL_SQL.replace('ORDER BY 1, 2', '')})
SELECT *, {rate_sql('installs', 'sum(installs) OVER (PARTITION BY week_start)')} AS install_share
FROM w ORDER BY week_start, channel_group
"""

FUNNEL_DROPOFF_SQL = f"""
WITH t AS (
  SELECT {_sums(STEPS)} FROM funnel
  WHERE {_lookback_sql(90)} AND {' AND '.join(f'{c} IS NOT NULL' for c in STEPS)}
), s AS (
  {' UNION ALL '.join(
      f"SELECT {i + 1} AS step_no, '{c}' AS step, {c} AS users, "
      f"{STEPS[i - 1] if i else 'NULL::BIGINT'} AS prev, installs AS base FROM t"
      for i, c in enumerate(STEPS))}
)
SELECT step_no::INT AS step_no, step, users,
       {rate_sql('users', 'base')} AS pct_of_installs,
       {rate_sql('prev - users', 'prev')} AS dropoff_pct
FROM s ORDER BY step_no
"""
