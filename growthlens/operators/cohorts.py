"""Trial cohort reports: green activation, paid conversion and engagement.

A trial user is **green** when the summary flag is exactly ``'Yes'``
(3 or more practice days in the 7-day trial).  Conversion means a paid-plan
payment 0 to 14 days after the trial date.  To find converters, payments are
reduced to distinct (user, payment day) first, and the trial keys are
semi-joined to them on ``user_id`` with a day-range condition; the
per-user fan-out is bounded by the days a user pays on.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.config import resolve_as_of
from growthlens.functions.dates import as_month, lookback_start, month_start, week_start
from growthlens.functions.rates import diff, fixed, ratio, rate
from growthlens.functions.sql_text import rate_sql, ratio_sql
from growthlens.operators.filters import is_paid_plan, lookback

GREEN = "Yes"
# Days after the trial date within which a paid-plan payment counts as conversion.
CONVERSION_DAYS = 14
# Green share (percent) at or above which a cohort week is healthy.
HEALTHY_GREEN_PCT = 35


def is_green():
    return F.col("trial_green_cohort_users") == GREEN


def paid_days(payments: DataFrame) -> DataFrame:
    """Distinct (user_id, pay_date) of paid-plan payments."""
    return (payments.where(is_paid_plan())
            .select("user_id", F.to_date("created_at_ist").alias("pay_date")).distinct())


def with_conversion(trials: DataFrame, payments: DataFrame,
                    within_days: int = CONVERSION_DAYS) -> DataFrame:
    """Trials rows plus ``converted``: a paid-plan payment 0..within_days days after the trial date."""
    keys = trials.select("user_id", "trial_payment_date").distinct()
    pays = paid_days(payments)
    cond = ((keys["user_id"] == pays["user_id"])
            & (pays["pay_date"] >= keys["trial_payment_date"])
            & (pays["pay_date"] <= F.date_add(keys["trial_payment_date"], within_days)))
    converters = keys.join(pays, cond, "left_semi").withColumn("converted", F.lit(True))
    return (trials.join(converters, ["user_id", "trial_payment_date"], "left")
            .withColumn("converted", F.coalesce("converted", F.lit(False))))


def _weekly_engagement_aggs():
    pd_ = F.col("trial_practice_days")
    lessons = F.col("d0_lesson_count") + F.col("d1_lesson_count") + F.col("d2_lesson_count")
    return [
        F.count(F.lit(1)).alias("trials"),
        F.count_if(is_green()).alias("green"),
        F.sum(pd_).alias("_pd_sum"), F.count(pd_).alias("_pd_n"),
        F.sum(lessons).alias("_l_sum"), F.count(lessons).alias("_l_n"),
    ]


def _weekly_engagement_cols():
    return [
        rate("green", "trials", 1).alias("green_pct"),
        ratio("_pd_sum", "_pd_n", 2).alias("avg_practice_days"),
        # mean(lessons) / mean(practice days) = (L/nL) / (P/nP) = L*nP / (nL*P)
        ratio(F.col("_l_sum").cast("decimal(38,0)") * F.col("_pd_n"),
              F.col("_l_n").cast("decimal(38,0)") * F.col("_pd_sum"), 1)
        .alias("lessons_per_practice_day"),
    ]


def cohort_green_weekly(trials: DataFrame, as_of, days: int = 180,
                        ordered: bool = True) -> DataFrame:
    """Weekly trial cohorts: users, green users and share, practice days, lessons per practice day."""
    t = lookback(trials, "trial_payment_date", days, as_of)
    out = t.groupBy(week_start("trial_payment_date").alias("week_start")).agg(
        *_weekly_engagement_aggs())
    out = out.select("week_start", "trials", "green", *_weekly_engagement_cols())
    return out.orderBy("week_start") if ordered else out


def trial_conversion(trials: DataFrame, payments: DataFrame, as_of,
                     within_days: int = CONVERSION_DAYS, ordered: bool = True) -> DataFrame:
    """Per trial week: green and other trial users and how many converted within the window.

    Weeks whose last conversion window is still open at ``as_of`` are left out.
    """
    as_of = resolve_as_of(None, as_of)
    last_week = as_of - _dt.timedelta(days=6 + within_days)
    t = with_conversion(trials, payments, within_days)
    g, c = is_green(), F.col("converted")
    out = t.groupBy(week_start("trial_payment_date").alias("week_start")).agg(
        F.count_if(g).alias("green_trials"), F.count_if(g & c).alias("green_converted"),
        F.count_if(~F.coalesce(g, F.lit(False))).alias("non_green_trials"),
        F.count_if(~F.coalesce(g, F.lit(False)) & c).alias("non_green_converted"))
    out = out.where(F.col("week_start") <= F.lit(last_week))
    return out.orderBy("week_start") if ordered else out


def cohort_conversion_rates(conversion: DataFrame) -> DataFrame:
    """Weekly conversion of green and other trial users, in percent to 1 place."""
    return conversion.select(
        "week_start", rate("green_converted", "green_trials", 1).alias("green_cvr"),
        rate("non_green_converted", "non_green_trials", 1).alias("non_green_cvr")).orderBy("week_start")


def _in_month(col, month):
    m = as_month(month)
    return month_start(col) == F.lit(m)


def cohort_month_conversion(conversion: DataFrame, month) -> DataFrame:
    """Pooled green, other and blended conversion over the weeks starting in ``month`` (one row)."""
    w = conversion.where(_in_month("week_start", month))
    s = w.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in
                ["green_trials", "green_converted", "non_green_trials", "non_green_converted"]])
    g = F.coalesce(rate("green_converted", "green_trials", 1), F.lit(0.0))
    n = F.coalesce(rate("non_green_converted", "non_green_trials", 1), F.lit(0.0))
    b = F.coalesce(rate(F.col("green_converted") + F.col("non_green_converted"),
                        F.col("green_trials") + F.col("non_green_trials"), 1), F.lit(0.0))
    return s.select(g.alias("green_cvr"), n.alias("non_green_cvr"), b.alias("blended_cvr")).withColumn(
        "gap_pp", diff("green_cvr", "non_green_cvr", 1))


def cohort_engagement_kpis(weekly: DataFrame, month) -> DataFrame:
    """Unweighted mean green share of the month's weeks and mean practice days over all weeks."""
    in_m = _in_month("week_start", month)
    tenths = (fixed("green_pct", 1) * 10).cast("long")
    cents = (fixed("avg_practice_days", 2) * 100).cast("long")
    return weekly.agg(
        F.coalesce(ratio(F.sum(F.when(in_m, tenths)), F.count_if(in_m) * 10, 1),
                   F.lit(0.0)).alias("green_share"),
        F.coalesce(ratio(F.sum(cents), F.count(cents) * 100, 1), F.lit(0.0)).alias("avg_practice_days"))


def cohort_performance(trials: DataFrame, payments: DataFrame, as_of, days: int = 180,
                       within_days: int = CONVERSION_DAYS) -> DataFrame:
    """Weekly cohorts with green share and engagement, plus conversion where the window has closed.

    One aggregate over the look-back's trial rows (flagged with conversion)
    yields both the engagement columns and the conversion counts, so no join
    between two weekly tables is needed.
    """
    as_of = resolve_as_of(None, as_of)
    # A conversion is never earlier than its trial.
    t = with_conversion(lookback(trials, "trial_payment_date", days, as_of),
                        lookback(payments, "created_at_ist", days, as_of), within_days)
    g, c = is_green(), F.col("converted")
    ng = ~F.coalesce(g, F.lit(False))
    out = t.groupBy(week_start("trial_payment_date").alias("week_start")).agg(
        *_weekly_engagement_aggs(), F.count_if(g & c).alias("_gc"), F.count_if(ng).alias("_nt"),
        F.count_if(ng & c).alias("_nc"))
    closed = F.date_add("week_start", 6 + within_days) <= F.lit(as_of)
    res = out.select("week_start", "trials", "green", *_weekly_engagement_cols(),
                     F.when(closed, rate("_gc", "green", 1)).alias("green_cvr"),
                     F.when(closed, rate("_nc", "_nt", 1)).alias("non_green_cvr"))
    return (res.withColumn("gap_pp", diff("green_cvr", "non_green_cvr", 1))
            .withColumn("healthy", F.col("green_pct") >= HEALTHY_GREEN_PCT).orderBy("week_start"))


def green_threshold_sweep(trials: DataFrame, payments: DataFrame, as_of,
                          within_days: int = CONVERSION_DAYS) -> DataFrame:
    """For practice-day thresholds 1..7: trial users above and below and their conversion.

    One aggregate computes all 28 counts; ``stack`` turns them into seven rows.
    """
    as_of = resolve_as_of(None, as_of)
    t = trials.where(F.col("trial_practice_days").isNotNull() & (
        F.col("trial_payment_date") <= F.lit(as_of - _dt.timedelta(days=within_days))))
    t = with_conversion(t, payments, within_days)
    pd_, c = F.col("trial_practice_days"), F.col("converted")
    aggs = []
    for k in range(1, 8):
        aggs += [F.count_if(pd_ >= k).alias(f"at{k}"), F.count_if((pd_ >= k) & c).alias(f"ac{k}"),
                 F.count_if(pd_ < k).alias(f"bt{k}"), F.count_if((pd_ < k) & c).alias(f"bc{k}")]
    s = t.agg(*aggs)
    rows = s.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("threshold"), F.col(f"at{k}").alias("above_trials"),
                 F.col(f"ac{k}").alias("above_converted"), F.col(f"bt{k}").alias("below_trials"),
                 F.col(f"bc{k}").alias("below_converted")) for k in range(1, 8)])))
    out = rows.select("threshold", "above_trials", "above_converted", "below_trials",
                      "below_converted",
                      rate("above_converted", "above_trials", 1).alias("above_cvr"),
                      rate("below_converted", "below_trials", 1).alias("below_cvr"))
    return out.withColumn("gap_pp", diff("above_cvr", "below_cvr", 1)).orderBy("threshold")


def green_monthly_activation(trials: DataFrame) -> DataFrame:
    """Monthly trial users, green share and its change from the previous calendar month.

    The ``lag`` runs over the monthly aggregate (one row per month), so the
    unpartitioned window stays small.
    """
    out = trials.groupBy(month_start("trial_payment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("trials"), F.count_if(is_green()).alias("green"))
    out = out.withColumn("green_pct", rate("green", "trials", 2))
    w = Window.orderBy("month")
    prev_m, prev_p = F.lag("month").over(w), F.lag("green_pct").over(w)
    return out.withColumn(
        "change_pp", F.when(prev_m == F.add_months("month", -1),
                            (fixed("green_pct", 2) - fixed(prev_p, 2)).cast("double"))
    ).orderBy("month")


def channel_quality(acquisitions: DataFrame, trials: DataFrame) -> DataFrame:
    """Green share of trial users per acquisition channel (trimmed, lower-cased; 'unknown' if none)."""
    users = trials.groupBy("user_id").agg(F.max(is_green().cast("int")).alias("g"))
    first = acquisitions.groupBy("user_id").agg(F.min(F.struct(
        "install_ts", F.col("channel").isNull().alias("cn"), "channel")).alias("f"))
    chan = first.select("user_id", F.lower(F.trim("f.channel")).alias("channel"))
    j = users.join(chan, "user_id", "left").withColumn(
        "channel", F.coalesce("channel", F.lit("unknown")))
    out = j.groupBy("channel").agg(F.count(F.lit(1)).alias("trials"),
                                   F.count_if(F.col("g") == 1).alias("green"))
    return out.withColumn("green_pct", rate("green", "trials", 2)).orderBy("channel")


_WEEKLY_SQL_AGGS = f"""
  count(*) AS trials,
  count(*) FILTER (WHERE trial_green_cohort_users = 'Yes') AS green,
  {rate_sql("count(*) FILTER (WHERE trial_green_cohort_users = 'Yes')", 'count(*)', 1)} AS green_pct,
  {ratio_sql('sum(trial_practice_days)', 'count(trial_practice_days)', 2)} AS avg_practice_days,
  {ratio_sql('sum(d0_lesson_count + d1_lesson_count + d2_lesson_count) * count(trial_practice_days)',
             'count(d0_lesson_count + d1_lesson_count + d2_lesson_count) * sum(trial_practice_days)', 1)}
    AS lessons_per_practice_day"""

COHORT_GREEN_WEEKLY_SQL = f"""
SELECT date_trunc('week', trial_payment_date)::DATE AS week_start, {_WEEKLY_SQL_AGGS}
FROM trials WHERE trial_payment_date >= DATE '$as_of' - 180
GROUP BY 1 ORDER BY 1
"""

_CONVERTED_SQL = """
WITH pays AS (
  SELECT DISTINCT user_id, created_at_ist::DATE AS pay_date FROM payments
  WHERE status IN ('SUCCESS', 'REFUNDED') AND (payment_method IS NULL OR payment_method <> 'ADMIN_GRANT')
    AND amount > 100 AND duration IS NOT NULL AND duration <> '7'
),
t AS (
  SELECT trials.*, EXISTS (SELECT 1 FROM pays WHERE pays.user_id = trials.user_id
      AND pays.pay_date BETWEEN trials.trial_payment_date AND trials.trial_payment_date + 14) AS converted
  FROM trials
)
"""

TRIAL_CONVERSION_SQL = _CONVERTED_SQL + """
SELECT date_trunc('week', trial_payment_date)::DATE AS week_start,
  count(*) FILTER (WHERE trial_green_cohort_users = 'Yes') AS green_trials,
  count(*) FILTER (WHERE trial_green_cohort_users = 'Yes' AND converted) AS green_converted,
  count(*) FILTER (WHERE trial_green_cohort_users IS DISTINCT FROM 'Yes') AS non_green_trials,
  count(*) FILTER (WHERE trial_green_cohort_users IS DISTINCT FROM 'Yes' AND converted) AS non_green_converted
FROM t GROUP BY 1 HAVING date_trunc('week', trial_payment_date)::DATE + 20 <= DATE '$as_of'
ORDER BY 1
"""

COHORT_CONVERSION_RATES_SQL = f"""
WITH c AS ({TRIAL_CONVERSION_SQL.replace('ORDER BY 1', '')})
SELECT week_start, {rate_sql('green_converted', 'green_trials', 1)} AS green_cvr,
  {rate_sql('non_green_converted', 'non_green_trials', 1)} AS non_green_cvr
FROM c ORDER BY 1
"""

COHORT_PERFORMANCE_SQL = _CONVERTED_SQL + f"""
, w AS (
  SELECT date_trunc('week', trial_payment_date)::DATE AS week_start, {_WEEKLY_SQL_AGGS},
    {rate_sql("count(*) FILTER (WHERE trial_green_cohort_users = 'Yes' AND converted)",
              "count(*) FILTER (WHERE trial_green_cohort_users = 'Yes')", 1)} AS g_cvr,
    {rate_sql("count(*) FILTER (WHERE trial_green_cohort_users IS DISTINCT FROM 'Yes' AND converted)",
              "count(*) FILTER (WHERE trial_green_cohort_users IS DISTINCT FROM 'Yes')", 1)} AS n_cvr
  FROM t WHERE trial_payment_date >= DATE '$as_of' - 180 GROUP BY 1
)
SELECT week_start, trials, green, green_pct, avg_practice_days, lessons_per_practice_day,
  CASE WHEN week_start + 20 <= DATE '$as_of' THEN g_cvr END AS green_cvr,
  CASE WHEN week_start + 20 <= DATE '$as_of' THEN n_cvr END AS non_green_cvr,
  CASE WHEN week_start + 20 <= DATE '$as_of'
       THEN (g_cvr::DECIMAL(18,1) - n_cvr::DECIMAL(18,1))::DOUBLE END AS gap_pp,
  green_pct >= 35 AS healthy
FROM w ORDER BY 1
"""

GREEN_MONTHLY_ACTIVATION_SQL = f"""
WITH m AS (
  SELECT date_trunc('month', trial_payment_date)::DATE AS month, count(*) AS trials,
    count(*) FILTER (WHERE trial_green_cohort_users = 'Yes') AS green,
    {rate_sql("count(*) FILTER (WHERE trial_green_cohort_users = 'Yes')", 'count(*)', 2)} AS green_pct
  FROM trials GROUP BY 1
)
SELECT a.*, (a.green_pct::DECIMAL(18,2) - b.green_pct::DECIMAL(18,2))::DOUBLE AS change_pp
FROM m a LEFT JOIN m b ON b.month = a.month - INTERVAL 1 MONTH ORDER BY 1
"""

GREEN_THRESHOLD_SWEEP_SQL = _CONVERTED_SQL + f"""
, e AS (SELECT * FROM t WHERE trial_practice_days IS NOT NULL
          AND trial_payment_date + 14 <= DATE '$as_of'),
s AS (
  SELECT k::INT AS threshold,
    count(*) FILTER (WHERE trial_practice_days >= k) AS above_trials,
    count(*) FILTER (WHERE trial_practice_days >= k AND converted) AS above_converted,
    count(*) FILTER (WHERE trial_practice_days < k) AS below_trials,
    count(*) FILTER (WHERE trial_practice_days < k AND converted) AS below_converted
  FROM range(1, 8) AS r(k) LEFT JOIN e ON TRUE GROUP BY 1
)
SELECT *, {rate_sql('above_converted', 'above_trials', 1)} AS above_cvr,
  {rate_sql('below_converted', 'below_trials', 1)} AS below_cvr,
  ({rate_sql('above_converted', 'above_trials', 1)})::DECIMAL(18,1)::DOUBLE
   - ({rate_sql('below_converted', 'below_trials', 1)})::DECIMAL(18,1)::DOUBLE AS gap_pp
FROM s ORDER BY 1
"""

CHANNEL_QUALITY_SQL = f"""
WITH u AS (SELECT user_id, bool_or(trial_green_cohort_users = 'Yes') AS g FROM trials GROUP BY 1),
a AS (
  SELECT user_id, channel FROM (
    SELECT user_id, channel, row_number() OVER (
      PARTITION BY user_id ORDER BY install_ts, channel IS NULL, channel) AS rn
    FROM acquisitions) WHERE rn = 1
)
SELECT coalesce(lower(trim(a.channel)), 'unknown') AS channel, count(*) AS trials,
  count(*) FILTER (WHERE u.g) AS green,
  {rate_sql('count(*) FILTER (WHERE u.g)', 'count(*)', 2)} AS green_pct
FROM u LEFT JOIN a USING (user_id) GROUP BY 1 ORDER BY 1
"""

COHORT_MONTH_CONVERSION_SQL = f"""
WITH c AS ({TRIAL_CONVERSION_SQL.replace('ORDER BY 1', '')}),
m AS (
  SELECT coalesce(sum(green_trials), 0) AS gt, coalesce(sum(green_converted), 0) AS gc,
         coalesce(sum(non_green_trials), 0) AS nt, coalesce(sum(non_green_converted), 0) AS nc
  FROM c WHERE date_trunc('month', week_start)::DATE = DATE '$month'
)
SELECT coalesce({rate_sql('gc', 'gt', 1)}, 0.0) AS green_cvr,
  coalesce({rate_sql('nc', 'nt', 1)}, 0.0) AS non_green_cvr,
  coalesce({rate_sql('gc + nc', 'gt + nt', 1)}, 0.0) AS blended_cvr,
  (coalesce({rate_sql('gc', 'gt', 1)}, 0.0)::DECIMAL(18,1)
   - coalesce({rate_sql('nc', 'nt', 1)}, 0.0)::DECIMAL(18,1))::DOUBLE AS gap_pp
FROM m
"""

COHORT_ENGAGEMENT_KPIS_SQL = f"""
WITH w AS ({COHORT_GREEN_WEEKLY_SQL.replace('ORDER BY 1', '')})
SELECT coalesce({ratio_sql("sum(round(green_pct * 10)::BIGINT) FILTER (WHERE date_trunc('month', week_start)::DATE = DATE '$month')",
                           "10 * count(*) FILTER (WHERE date_trunc('month', week_start)::DATE = DATE '$month')", 1)}, 0.0)
         AS green_share,
       coalesce({ratio_sql('sum(round(avg_practice_days * 100)::BIGINT)',
                           '100 * count(avg_practice_days)', 1)}, 0.0) AS avg_practice_days
FROM w
"""
