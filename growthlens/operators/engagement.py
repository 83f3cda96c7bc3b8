"""App engagement from raw events.

The events table is the largest input and one internal account produces a
large share of it, so every job here first reduces events to one row per
(user, day): copies of an event are dropped with a shuffle keyed on the
unique ``event_id`` (evenly spread whatever the user), then a partial
aggregate per (user, day) collapses a heavy user's rows inside each map task.
Later joins and windows see at most one row per user and calendar day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.config import resolve_as_of
from growthlens.functions.partitions import partitions_for
from growthlens.functions.rates import rate
from growthlens.functions.sql_text import rate_sql
from growthlens.operators.filters import normalised_event, valid_event

# Event names (after trimming and lower-casing) the engagement jobs read.
APP_OPEN = "app_open"
LESSON_START = "lesson_start"
LESSON_COMPLETE = "lesson_complete"
TRIAL_START = "trial_start"
MONTHLY_PAYMENT = "monthly_payment"


def event_days(activity: DataFrame, valid_only: bool = True) -> DataFrame:
    """One row per (user_id, dt = date of ts) with per-event counts and first and last ts.

    With ``valid_only`` events with an implausible device clock (before 2020
    or more than a day ahead of the server) are left out first.
    """
    a = activity.where(valid_event()) if valid_only else activity
    ev = normalised_event()
    d = (a.select("event_id", "user_id", "ts", ev.alias("event"))
         .repartition(partitions_for(activity), "event_id").dropDuplicates(["event_id"]))
    e = F.col("event")
    return d.groupBy("user_id", F.to_date("ts").alias("dt")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(e == APP_OPEN).alias("app_opens"),
        F.count_if(e == LESSON_START).alias("lessons_started"),
        F.count_if(e == LESSON_COMPLETE).alias("lessons_completed"),
        F.count_if(e == TRIAL_START).alias("trial_starts"),
        F.count_if(e == MONTHLY_PAYMENT).alias("monthly_payments"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def event_flags(activity: DataFrame) -> DataFrame:
    """Per user and day, 1 or 0 for an app open, a lesson start and a paid charge.

    Repeated events change no flag, so they need not be removed first.
    """
    event = normalised_event()
    names = {"app_opens": APP_OPEN, "lessons_started": LESSON_START,
             "monthly_payments": MONTHLY_PAYMENT}
    return (activity.where(event.isin(*names.values()))
            .groupBy("user_id", F.to_date("ts").alias("dt"))
            .agg(*[F.max((event == name).cast("int")).alias(c) for c, name in names.items()]))


def user_activity_days(activity: DataFrame) -> DataFrame:
    """Valid events reduced to one row per user and day, for engagement and cohort jobs."""
    d = event_days(activity, valid_only=True)
    return d.select("user_id", "dt", "events", (F.col("app_opens") > 0).alias("opened"),
                    "lessons_started", "lessons_completed", "first_ts", "last_ts")


def _with_first_day(days: DataFrame, count_col: str, name: str) -> DataFrame:
    """User-day rows plus the user's first day with ``count_col > 0`` (NULL if none).

    A window over the user's days (a calendar-bounded partition), so the
    events are reduced once and never joined back to themselves.
    """
    first = F.min(F.when(F.col(count_col) > 0, F.col("dt"))).over(Window.partitionBy("user_id"))
    return days.withColumn(name, first).where(F.col(name).isNotNull())


def trial_consumption(activity: DataFrame, as_of, trial_days: int = 7,
                      min_days: int = 3) -> DataFrame:
    """Per-user trial summary built from events: practice days, day 0-2 lessons, green flag.

    The trial date is the day of the user's first ``trial_start``; trials not
    yet finished at ``as_of`` are left out.  Practice days count distinct
    days at offsets 0..trial_days-1 with a lesson started or completed.
    """
    as_of = resolve_as_of(None, as_of)
    days = _with_first_day(event_days(activity, valid_only=False), "trial_starts",
                           "trial_payment_date")
    days = days.where(F.col("trial_payment_date")
                      <= F.lit(as_of - _dt.timedelta(days=trial_days - 1)))
    off = F.datediff("dt", "trial_payment_date")
    practiced = off.between(0, trial_days - 1) & (
        (F.col("lessons_started") > 0) | (F.col("lessons_completed") > 0))

    def day_lessons(k):
        return F.coalesce(F.sum(F.when(off == k, F.col("lessons_completed"))), F.lit(0)).cast("long")

    out = days.groupBy("user_id", "trial_payment_date").agg(
        F.count_if(practiced).alias("trial_practice_days"),
        day_lessons(0).alias("d0_lesson_count"), day_lessons(1).alias("d1_lesson_count"),
        day_lessons(2).alias("d2_lesson_count"))
    return out.select(
        "user_id", "trial_payment_date",
        F.when(F.col("trial_practice_days") >= min_days, "Yes").otherwise("No")
        .alias("trial_green_cohort_users"),
        "trial_practice_days", "d0_lesson_count", "d1_lesson_count", "d2_lesson_count"
    ).orderBy("user_id")


def engagement_daily(activity: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Share of new paying users who open the app / start a lesson on each of their first days.

    The anchor is the user's first ``monthly_payment`` day.  The base of
    offset k is users whose anchor + k has been reached by ``as_of``; each
    user's anchor row counts them once.  One aggregate yields every offset.
    """
    as_of = resolve_as_of(None, as_of)
    ud = _with_first_day(event_flags(activity), "monthly_payments", "anchor")
    off = F.datediff("dt", "anchor")
    reached = F.col("dt") <= F.lit(as_of)
    aggs = []
    for k in range(days):
        aggs += [
            F.count_if((F.col("dt") == F.col("anchor"))
                       & (F.date_add("anchor", k) <= F.lit(as_of))).alias(f"b{k}"),
            F.count_if((off == k) & reached & (F.col("app_opens") > 0)).alias(f"o{k}"),
            F.count_if((off == k) & reached & (F.col("lessons_started") > 0)).alias(f"l{k}"),
        ]
    s = ud.agg(*aggs)
    rows = s.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("day_offset"), F.col(f"b{k}").alias("users"),
                 F.col(f"o{k}").alias("opened"), F.col(f"l{k}").alias("lessoned"))
        for k in range(days)])))
    return rows.select(F.col("day_offset").cast("int"), "users",
                       rate("opened", "users", 1).alias("open_pct"),
                       rate("lessoned", "users", 1).alias("lesson_pct")).orderBy("day_offset")


def engagement_weekly(activity: DataFrame, as_of, weeks: int = 4) -> DataFrame:
    """Share of new paying users who open the app in each of their first complete weeks.

    Per user (the partitioning the anchor window already made), one flag per
    week says whether any day of it had an app open; a global aggregate then
    counts users per week.
    """
    as_of = resolve_as_of(None, as_of)
    ud = _with_first_day(event_flags(activity), "monthly_payments", "anchor")
    off = F.datediff("dt", "anchor")
    per_user = ud.groupBy("user_id", "anchor").agg(*[
        F.max(off.between(7 * w, 7 * w + 6) & (F.col("app_opens") > 0)).alias(f"o{w}")
        for w in range(weeks)])
    closed = [F.date_add("anchor", 7 * w + 6) <= F.lit(as_of) for w in range(weeks)]
    s = per_user.agg(*[F.count_if(closed[w]).alias(f"b{w}") for w in range(weeks)],
                     *[F.count_if(closed[w] & F.col(f"o{w}")).alias(f"n{w}") for w in range(weeks)])
    rows = s.select(F.inline(F.array(*[
        F.struct(F.lit(w).alias("week_offset"), F.col(f"b{w}").alias("users"),
                 F.col(f"n{w}").alias("opened")) for w in range(weeks)])))
    return rows.select(F.col("week_offset").cast("int"), "users",
                       rate("opened", "users", 1).alias("open_pct")).orderBy("week_offset")


def active_users(activity: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Exact daily, weekly and monthly active users for the ``days`` days up to ``as_of``.

    Instead of expanding every user-day into the 30 windows it belongs to,
    each user's active days are merged into coverage runs per window length
    (an active day d covers d .. d + W - 1): with ``lag``/``lead`` over the
    user's days, a run starts where the gap to the previous day exceeds W and
    ends where the gap to the next does.  Each run adds +1 at its start and
    -1 after its end; a running sum over the (small) per-day totals gives the
    distinct users active in every window.  Work is linear in user-days.
    """
    as_of = resolve_as_of(None, as_of)
    first = as_of - _dt.timedelta(days=days - 1)
    span_start = first - _dt.timedelta(days=29)
    a = activity.where(valid_event() & (F.col("ts") >= F.lit(
        _dt.datetime(span_start.year, span_start.month, span_start.day)).cast("timestamp_ntz")))
    ud = (a.select("user_id", F.to_date("ts").alias("dt"))
          .where(F.col("dt").between(F.lit(span_start), F.lit(as_of))).distinct())
    w = Window.partitionBy("user_id").orderBy("dt")
    gaps = ud.select("dt", F.datediff("dt", F.lag("dt").over(w)).alias("gp"),
                     F.datediff(F.lead("dt").over(w), "dt").alias("gn"))
    deltas = []
    for name, width in (("dau", 1), ("wau", 7), ("mau", 30)):
        starts = F.col("gp").isNull() | (F.col("gp") > width)
        ends = F.col("gn").isNull() | (F.col("gn") > width)
        deltas += [
            F.when(starts, F.struct(F.lit(name).alias("k"), F.col("dt").alias("day"),
                                    F.lit(1).alias("d"))),
            F.when(ends, F.struct(F.lit(name).alias("k"), F.date_add("dt", width).alias("day"),
                                  F.lit(-1).alias("d"))),
        ]
    ev = gaps.select(F.explode(F.filter(F.array(*deltas), lambda x: x.isNotNull())).alias("e"))
    per_day = ev.groupBy("e.day").pivot("e.k", ["dau", "wau", "mau"]).agg(F.sum("e.d"))
    spark = activity.sparkSession
    spine = spark.range(0, (as_of - span_start).days + 2).select(
        F.date_add(F.lit(span_start), F.col("id").cast("int")).alias("day"))
    full = spine.join(per_day, "day", "left")
    run = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counted = full.select("day", *[F.sum(F.coalesce(k, F.lit(0))).over(run).cast("long").alias(k)
                                   for k in ("dau", "wau", "mau")])
    return (counted.where(F.col("day").between(F.lit(first), F.lit(as_of)))
            .select(F.col("day").alias("dt"), "dau", "wau", "mau",
                    rate("dau", "mau", 2).alias("stickiness")).orderBy("dt"))


def approx_active_users(activity: DataFrame, as_of, days: int = 90, lg_k: int = 14) -> DataFrame:
    """Daily and 30-day active users from mergeable HyperLogLog sketches.

    One sketch per day is built with a partial aggregate; each output day
    unions the 30 daily sketches of its window.  The day-level table has one
    row per calendar day, so the window join is between two tables bounded
    by the date range, not by the event volume.
    """
    as_of = resolve_as_of(None, as_of)
    first = as_of - _dt.timedelta(days=days - 1)
    span_start = first - _dt.timedelta(days=29)
    a = activity.where(valid_event() & (F.col("ts") >= F.lit(
        _dt.datetime(span_start.year, span_start.month, span_start.day)).cast("timestamp_ntz")))
    daily = (a.select("user_id", F.to_date("ts").alias("dt"))
             .where(F.col("dt").between(F.lit(span_start), F.lit(as_of)))
             .groupBy("dt").agg(F.hll_sketch_agg("user_id", lg_k).alias("sk")))
    spark = activity.sparkSession
    out_days = spark.range(0, days).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))
    # Both sides hold one row per calendar day of a bounded range (days + 29 rows).
    pairs = out_days.join(F.broadcast(daily),
                          (daily["dt"] <= out_days["day"])
                          & (daily["dt"] >= F.date_sub(out_days["day"], 29)), "left")
    agg = pairs.groupBy("day").agg(
        F.max(F.when(F.col("dt") == F.col("day"), F.hll_sketch_estimate("sk"))).alias("dau"),
        F.hll_union_agg("sk", True).alias("u"))
    res = agg.select(F.col("day").alias("dt"), F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
                     F.coalesce(F.hll_sketch_estimate("u"), F.lit(0)).cast("long").alias("mau"))
    return res.withColumn("stickiness", rate("dau", "mau", 2)).orderBy("dt")


_VALID_SQL = ("ts >= TIMESTAMP '2020-01-01' AND ts <= received_at + INTERVAL 1 DAY")

USER_ACTIVITY_DAYS_SQL = f"""
WITH d AS (SELECT DISTINCT event_id, user_id, lower(trim(event)) AS event, ts FROM activity
           WHERE {_VALID_SQL})
SELECT user_id, ts::DATE AS dt, count(*) AS events, bool_or(event = 'app_open') AS opened,
  count(*) FILTER (WHERE event = 'lesson_start') AS lessons_started,
  count(*) FILTER (WHERE event = 'lesson_complete') AS lessons_completed,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM d GROUP BY 1, 2 ORDER BY 1, 2
"""

ACTIVE_USERS_SQL = f"""
WITH ud AS (SELECT DISTINCT user_id, ts::DATE AS dt FROM activity WHERE {_VALID_SQL}),
days AS (SELECT (DATE '$as_of' - i::INT)::DATE AS dt FROM range(0, 90) AS r(i))
SELECT days.dt,
  (SELECT count(DISTINCT user_id) FROM ud WHERE ud.dt = days.dt) AS dau,
  (SELECT count(DISTINCT user_id) FROM ud WHERE ud.dt BETWEEN days.dt - 6 AND days.dt) AS wau,
  (SELECT count(DISTINCT user_id) FROM ud WHERE ud.dt BETWEEN days.dt - 29 AND days.dt) AS mau,
  {rate_sql('(SELECT count(DISTINCT user_id) FROM ud WHERE ud.dt = days.dt)',
            '(SELECT count(DISTINCT user_id) FROM ud WHERE ud.dt BETWEEN days.dt - 29 AND days.dt)', 2)}
    AS stickiness
FROM days ORDER BY 1
"""

_EV_SQL = """
WITH d AS (SELECT DISTINCT event_id, user_id, lower(trim(event)) AS event, ts::DATE AS dt
           FROM activity)
"""

TRIAL_CONSUMPTION_SQL = _EV_SQL + """
, s AS (SELECT user_id, min(dt) AS trial_payment_date FROM d WHERE event = 'trial_start'
        GROUP BY 1 HAVING min(dt) + 6 <= DATE '$as_of'),
x AS (
  SELECT s.user_id, s.trial_payment_date,
    count(DISTINCT d.dt) FILTER (WHERE d.event IN ('lesson_start', 'lesson_complete')
                                 AND d.dt BETWEEN s.trial_payment_date AND s.trial_payment_date + 6) AS pd,
    count(*) FILTER (WHERE d.event = 'lesson_complete' AND d.dt = s.trial_payment_date) AS l0,
    count(*) FILTER (WHERE d.event = 'lesson_complete' AND d.dt = s.trial_payment_date + 1) AS l1,
    count(*) FILTER (WHERE d.event = 'lesson_complete' AND d.dt = s.trial_payment_date + 2) AS l2
  FROM s LEFT JOIN d ON d.user_id = s.user_id GROUP BY 1, 2
)
SELECT user_id, trial_payment_date, CASE WHEN pd >= 3 THEN 'Yes' ELSE 'No' END
  AS trial_green_cohort_users, pd AS trial_practice_days, l0 AS d0_lesson_count,
  l1 AS d1_lesson_count, l2 AS d2_lesson_count
FROM x ORDER BY 1
"""

ENGAGEMENT_DAILY_SQL = _EV_SQL + f"""
, a AS (SELECT user_id, min(dt) AS anchor FROM d WHERE event = 'monthly_payment' GROUP BY 1),
o AS (SELECT k FROM range(0, 7) AS r(k)),
s AS (
  SELECT o.k::INT AS day_offset,
    count(*) FILTER (WHERE a.anchor + o.k::INT <= DATE '$as_of') AS users,
    count(*) FILTER (WHERE a.anchor + o.k::INT <= DATE '$as_of' AND EXISTS (
      SELECT 1 FROM d WHERE d.user_id = a.user_id AND d.dt = a.anchor + o.k::INT AND d.event = 'app_open')) AS opened,
    count(*) FILTER (WHERE a.anchor + o.k::INT <= DATE '$as_of' AND EXISTS (
      SELECT 1 FROM d WHERE d.user_id = a.user_id AND d.dt = a.anchor + o.k::INT AND d.event = 'lesson_start')) AS lessoned
  FROM o LEFT JOIN a ON TRUE GROUP BY 1
)
SELECT day_offset, users, {rate_sql('opened', 'users', 1)} AS open_pct,
  {rate_sql('lessoned', 'users', 1)} AS lesson_pct
FROM s ORDER BY 1
"""

ENGAGEMENT_WEEKLY_SQL = _EV_SQL + f"""
, a AS (SELECT user_id, min(dt) AS anchor FROM d WHERE event = 'monthly_payment' GROUP BY 1),
o AS (SELECT w FROM range(0, 4) AS r(w)),
s AS (
  SELECT o.w::INT AS week_offset,
    count(*) FILTER (WHERE a.anchor + (7 * o.w + 6)::INT <= DATE '$as_of') AS users,
    count(*) FILTER (WHERE a.anchor + (7 * o.w + 6)::INT <= DATE '$as_of' AND EXISTS (
      SELECT 1 FROM d WHERE d.user_id = a.user_id AND d.event = 'app_open'
        AND d.dt BETWEEN a.anchor + (7 * o.w)::INT AND a.anchor + (7 * o.w + 6)::INT)) AS opened
  FROM o LEFT JOIN a ON TRUE GROUP BY 1
)
SELECT week_offset, users, {rate_sql('opened', 'users', 1)} AS open_pct FROM s ORDER BY 1
"""
