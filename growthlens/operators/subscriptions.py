"""Subscription metrics built on paid-plan coverage months.

A paid-plan payment (billable, duration known and not the 7-day trial)
covers ``n = max(1, round_half_up(duration / 30))`` calendar months starting
with its own month (``n = 1`` when the duration is not an integer), so
'30' covers 1, '90' 3 and '365' 12.  Coverage is expanded to one row per
(payment, month) with ``explode(sequence)``; ``n`` is bounded by the plan
length, so the expansion is a constant factor.  Everything else is
aggregation on (user, month) pairs, whose count per user is bounded by the
calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.config import resolve_as_of
from growthlens.functions.dates import as_month, month_from_index, month_index, week_start
from growthlens.functions.rates import ratio, rate
from growthlens.functions.sql_text import rate_sql, ratio_sql
from growthlens.operators.filters import is_paid_plan, payment_population
from growthlens.operators.revenue import rupees

GREEN = "Yes"


def months_covered():
    """Number of calendar months a paid-plan payment covers."""
    days = F.expr("try_cast(trim(duration) AS BIGINT)")
    n = F.expr("(2 * try_cast(trim(duration) AS BIGINT) + 30) div 60")
    return F.when(days.isNull(), F.lit(1)).otherwise(F.greatest(F.lit(1), n)).cast("int")


def paid_plan_payments(payments: DataFrame) -> DataFrame:
    """Billable paid-plan charges, one row per payment id."""
    return payments.where(is_paid_plan()).dropDuplicates(["payment_id"])


def coverage(paid: DataFrame) -> DataFrame:
    """One row per (paid-plan charge, month): user_id, month_idx, share of the charge's revenue."""
    p = paid.select(
        "user_id", month_index("created_at_ist").alias("start_idx"), months_covered().alias("n"),
        rupees().alias("revenue"))
    return p.select("user_id", F.explode(
        F.sequence(F.col("start_idx"), F.col("start_idx") + F.col("n") - 1)).alias("month_idx"),
        (F.col("revenue").cast("double") / F.col("n")).alias("share"))


def user_months(payments: DataFrame) -> DataFrame:
    """Distinct (user_id, month_idx) pairs of paid-plan coverage."""
    return coverage(payments.where(is_paid_plan())).select("user_id", "month_idx").distinct()


def mrr(payments: DataFrame, as_of) -> DataFrame:
    """Monthly recurring revenue and covered subscribers, up to the month of ``as_of``."""
    last = month_index(F.lit(resolve_as_of(None, as_of)))
    c = coverage(paid_plan_payments(payments)).where(F.col("month_idx") <= last)
    out = c.groupBy("month_idx").agg(F.sum("share").alias("mrr"),
                                     F.count_distinct("user_id").alias("subscribers"))
    return out.select(month_from_index("month_idx").alias("month"), "mrr",
                      "subscribers").orderBy("month")


def monthly_churn(payments: DataFrame, as_of) -> DataFrame:
    """Churned and reactivated subscribers per complete month.

    Per user, each covered month looks at the previous and next covered month
    (``lag``/``lead`` over the user's months, a calendar-bounded partition):
    a gap after month m churns the user in m + 1; a gap before m reactivates
    the user in m.
    """
    last = month_index(F.lit(resolve_as_of(None, as_of)))
    um = user_months(payments)
    w = Window.partitionBy("user_id").orderBy("month_idx")
    marked = um.select("month_idx", F.lag("month_idx").over(w).alias("prev"),
                       F.lead("month_idx").over(w).alias("next"))
    events = marked.select(F.explode(F.array(
        F.struct((F.col("month_idx") + 1).alias("m"), F.lit(1).alias("prior"),
                 (F.col("next").isNull() | (F.col("next") != F.col("month_idx") + 1))
                 .cast("int").alias("churned"), F.lit(0).alias("reactivated")),
        F.struct(F.col("month_idx").alias("m"), F.lit(0).alias("prior"), F.lit(0).alias("churned"),
                 (F.col("prev").isNotNull() & (F.col("prev") < F.col("month_idx") - 1))
                 .cast("int").alias("reactivated")),
    )).alias("e")).select("e.*")
    counts = events.groupBy("m").agg(F.sum("prior").alias("prior_active"),
                                     F.sum("churned").alias("churned"),
                                     F.sum("reactivated").alias("reactivated"))
    # A sequence whose end lies before its start would count down.
    first = um.agg(F.min("month_idx").alias("lo")).where(F.col("lo") + 1 <= last - 1)
    spine = first.select(F.explode(F.sequence(F.col("lo") + 1, last - 1)).alias("m"))
    out = spine.join(counts, "m", "left").select(
        month_from_index("m").alias("month"),
        F.coalesce("prior_active", F.lit(0)).cast("long").alias("prior_active"),
        F.coalesce("churned", F.lit(0)).cast("long").alias("churned"),
        F.coalesce("reactivated", F.lit(0)).cast("long").alias("reactivated"))
    return out.withColumn("churn_pct", rate("churned", "prior_active", 2)).orderBy("month")


def subscriber_tenure(payments: DataFrame, month, ordered: bool = True) -> DataFrame:
    """Subscribers paying in ``month`` by calendar months since their first paid-plan payment."""
    m = month_index(F.lit(as_month(month)))
    p = payments.where(is_paid_plan()).select("user_id", month_index("created_at_ist").alias("mi"))
    per_user = p.groupBy("user_id").agg(F.min("mi").alias("first"),
                                        F.max((F.col("mi") == m).cast("int")).alias("paid"))
    tenure = per_user.where(F.col("paid") == 1).select(
        F.least(F.lit(7), m - F.col("first") + 1).cast("int").alias("tenure_no"))
    counts = tenure.groupBy("tenure_no").agg(F.count(F.lit(1)).alias("users"))
    spark = payments.sparkSession
    buckets = spark.range(1, 8).select(F.col("id").cast("int").alias("tenure_no"))
    out = buckets.join(counts, "tenure_no", "left").select(
        "tenure_no",
        F.when(F.col("tenure_no") == 7, F.lit("M7+"))
        .otherwise(F.concat(F.lit("M"), F.col("tenure_no").cast("string"))).alias("tenure"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"))
    return out.orderBy("tenure_no") if ordered else out


def retention_index(tenure: DataFrame) -> DataFrame:
    """Each tenure bucket as a percentage of the first bucket (seven rows in, seven out)."""
    m1 = F.max(F.when(F.col("tenure_no") == 1, F.col("users"))).over(Window.partitionBy())
    return tenure.withColumn("pct_of_m1", rate(F.col("users"), m1, 1)).orderBy("tenure_no")


def _segments(trials: DataFrame) -> DataFrame:
    return trials.groupBy("user_id").agg(
        F.max((F.col("trial_green_cohort_users") == GREEN).cast("int")).alias("g")).select(
        "user_id", F.when(F.col("g") == 1, "green").otherwise("non_green").alias("segment"))


def retention_curves(payments: DataFrame, trials: DataFrame, as_of) -> DataFrame:
    """Share of each first-paid-month cohort still covered at each later month, by trial segment."""
    last = month_index(F.lit(resolve_as_of(None, as_of)))
    um = user_months(payments)
    users = (um.groupBy("user_id").agg(F.min("month_idx").alias("vintage"))
             .join(_segments(trials), "user_id", "left")
             .withColumn("segment", F.coalesce("segment", F.lit("no_trial"))))
    sizes = users.groupBy("vintage", "segment").agg(F.count(F.lit(1)).alias("users"))
    kept = (um.join(users, "user_id").withColumn("offset", F.col("month_idx") - F.col("vintage"))
            .where(F.col("month_idx") < last)
            .groupBy("vintage", "segment", "offset").agg(F.count(F.lit(1)).alias("covered")))
    spine = (sizes.where(F.col("vintage") < last)
             .withColumn("offset", F.explode(F.sequence(F.lit(0), last - 1 - F.col("vintage")))))
    out = spine.join(kept, ["vintage", "segment", "offset"], "left")
    return out.select(month_from_index("vintage").alias("vintage"), "segment",
                      F.col("offset").cast("int").alias("month_offset"), "users",
                      rate(F.coalesce("covered", F.lit(0)), "users", 2).alias("retained_pct")
                      ).orderBy("vintage", "segment", "month_offset")


def cohort_week_retention(payments: DataFrame, as_of) -> DataFrame:
    """Share of each first-payment week that a plan still covers in each later week.

    A user's weeks count from their own first billable payment. A week is reported once it is
    over for the whole cohort. Trial charges count; a plan of unknown length covers 30 days.
    """
    as_of = F.lit(resolve_as_of(None, as_of))
    length = F.expr("try_cast(trim(duration) AS BIGINT)")
    paid = (payment_population(payments, "billable").where(F.to_date("created_at_ist") <= as_of)
            .select("user_id", F.to_date("created_at_ist").alias("day"),
                    F.when(length > 0, length).otherwise(30).alias("days")).distinct())
    users = paid.groupBy("user_id").agg(F.min("day").alias("first")).select(
        "user_id", "first", F.date_trunc("week", "first").cast("date").alias("cohort_week"))
    complete = F.floor((F.date_diff(as_of, F.col("cohort_week")) - 12) / 7)
    cohorts = (users.groupBy("cohort_week").agg(F.count("*").alias("users"))
               .where(complete >= 0)
               .select("cohort_week", "users",
                       F.explode(F.sequence(F.lit(0), complete.cast("int"))).alias("week_offset")))
    since = F.date_diff("day", "first").cast("long")
    last = F.least(F.floor((since + F.col("days") - 1) / 7), complete)
    begin = F.floor(since / 7)
    kept = (paid.join(users, "user_id").where(last >= begin)
            .select("user_id", "cohort_week", F.explode(F.sequence(
                begin.cast("int"), last.cast("int"))).alias("week_offset")).distinct()
            .groupBy("cohort_week", "week_offset").agg(F.count("*").alias("retained")))
    retained = F.coalesce("retained", F.lit(0))
    return cohorts.join(kept, ["cohort_week", "week_offset"], "left").select(
        "cohort_week", "week_offset", "users", retained.alias("retained"),
        rate(retained, "users", 1).alias("retained_pct"))


def ltv_by_vintage(payments: DataFrame, as_of) -> DataFrame:
    """Cumulative billable revenue per user by months since the first billable payment.

    Revenue is reduced to (user, month) before the join to each user's
    vintage; the running sum runs over the small (vintage, offset) table.
    """
    last = month_index(F.lit(resolve_as_of(None, as_of)))
    b = payment_population(payments, "billable").dropDuplicates(["payment_id"])
    per_month = b.groupBy("user_id", month_index("created_at_ist").alias("mi")).agg(
        F.sum(rupees()).alias("revenue"))
    vint = per_month.groupBy("user_id").agg(F.min("mi").alias("vintage"))
    sizes = vint.groupBy("vintage").agg(F.count(F.lit(1)).alias("cohort_users"))
    rev = (per_month.join(vint, "user_id").withColumn("offset", F.col("mi") - F.col("vintage"))
           .groupBy("vintage", "offset").agg(F.sum("revenue").alias("revenue")))
    spine = sizes.where(F.col("vintage") <= last).withColumn(
        "offset", F.explode(F.sequence(F.lit(0), last - F.col("vintage"))))
    w = Window.partitionBy("vintage").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    out = spine.join(rev, ["vintage", "offset"], "left").withColumn(
        "cum", F.sum(F.coalesce("revenue", F.lit(0))).over(w))
    return out.select(month_from_index("vintage").alias("vintage"),
                      F.col("offset").cast("int").alias("month_offset"), "cohort_users",
                      ratio("cum", "cohort_users", 2).alias("ltv")).orderBy("vintage", "month_offset")


def ltv_projection(payments: DataFrame, as_of, horizon: int = 12) -> DataFrame:
    """Twelve-month LTV per first-payment cohort: observed months plus a fitted geometric tail.

    Months before the month of ``as_of`` count as complete. Two factors are fitted across all
    cohorts as ratios of summed revenue in consecutive months: from the first month to the
    second, where most users leave, and from each later month to the next. Beyond its last
    complete month, a cohort's revenue follows these factors.
    """
    last = month_index(F.lit(resolve_as_of(None, as_of)))
    b = payment_population(payments, "billable").dropDuplicates(["payment_id"])
    per_month = b.groupBy("user_id", month_index("created_at_ist").alias("mi")).agg(
        F.sum(rupees()).alias("revenue"))
    vint = per_month.groupBy("user_id").agg(F.min("mi").alias("vintage"))
    sizes = vint.groupBy("vintage").agg(F.count(F.lit(1)).alias("cohort_users"))
    rev = (per_month.join(vint, "user_id").withColumn("offset", F.col("mi") - F.col("vintage"))
           .where(F.col("mi") < last)
           .groupBy("vintage", "offset").agg(F.sum("revenue").alias("revenue")))
    spine = sizes.where(F.col("vintage") < last).withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.least(last - 1 - F.col("vintage"),
                                                          F.lit(horizon - 1)))))
    cells = spine.join(rev, ["vintage", "offset"], "left").withColumn(
        "revenue", F.coalesce("revenue", F.lit(0)).cast("double"))
    following = F.lead("revenue").over(Window.partitionBy("vintage").orderBy("offset"))
    known = F.col("next").isNotNull()
    per_cohort = cells.withColumn("next", following).groupBy("vintage", "cohort_users").agg(
        F.max("offset").alias("last_offset"), F.sum("revenue").alias("observed"),
        F.max_by("revenue", "offset").alias("last_revenue"),
        F.sum(F.when(known & (F.col("offset") == 0), F.col("revenue"))).alias("first"),
        F.sum(F.when(F.col("offset") == 0, F.col("next"))).alias("after_first"),
        F.sum(F.when(known & (F.col("offset") > 0), F.col("revenue"))).alias("later"),
        F.sum(F.when(F.col("offset") > 0, F.col("next"))).alias("after_later"))
    # One row per calendar month is left, so a window over all of them is small.
    every = Window.partitionBy()

    def factor(after, before):
        return F.coalesce(F.try_divide(F.sum(after).over(every), F.sum(before).over(every)),
                          F.lit(0.0))

    fitted = per_cohort.select("*", factor("after_first", "first").alias("q_first"),
                               factor("after_later", "later").alias("q"))
    remaining = F.lit(horizon - 1) - F.col("last_offset")
    step = F.when(F.col("last_offset") == 0, F.col("q_first")).otherwise(F.col("q"))
    # 1 + q + ... + q^(remaining - 1)
    months = F.when(F.col("q") == 1.0, remaining).otherwise(
        (F.lit(1.0) - F.pow("q", remaining)) / (F.lit(1.0) - F.col("q")))
    return fitted.select(
        month_from_index("vintage").alias("vintage"), "cohort_users",
        (F.col("last_offset") + 1).cast("int").alias("observed_months"),
        F.round(F.col("observed") / F.col("cohort_users"), 2).alias("ltv_observed"),
        F.round("q_first", 4).alias("first_month_retention"),
        F.round("q", 4).alias("monthly_retention"),
        F.round((F.col("observed") + F.col("last_revenue") * step * months)
                / F.col("cohort_users"), 2).alias("ltv_12m"),
    ).orderBy("vintage")


_PAID_SQL = ("status IN ('SUCCESS', 'REFUNDED') AND (payment_method IS NULL OR "
             "payment_method <> 'ADMIN_GRANT') AND amount > 100 AND duration IS NOT NULL "
             "AND duration <> '7'")

_COVERAGE_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM payments WHERE {_PAID_SQL}),
n AS (
  SELECT *, CASE WHEN TRY_CAST(trim(duration) AS BIGINT) IS NULL THEN 1
                 ELSE greatest(1, (2 * TRY_CAST(trim(duration) AS BIGINT) + 30) // 60) END AS n,
         (year(created_at_ist) * 12 + month(created_at_ist) - 1) AS start_idx
  FROM p
),
c AS (
  SELECT user_id, start_idx + i AS month_idx, (amount // 100)::DOUBLE / n AS share
  FROM n, range(0, n) AS r(i)
)
"""

_ASOF_IDX = "(year(DATE '$as_of') * 12 + month(DATE '$as_of') - 1)"
_MONTH_OF = "make_date(({0}) // 12, ({0}) % 12 + 1, 1)"

MRR_SQL = _COVERAGE_SQL + f"""
SELECT {_MONTH_OF.format('month_idx')} AS month, sum(share) AS mrr,
       count(DISTINCT user_id) AS subscribers
FROM c WHERE month_idx <= {_ASOF_IDX}
GROUP BY month_idx ORDER BY 1
"""

MONTHLY_CHURN_SQL = _COVERAGE_SQL + f"""
, um AS (SELECT DISTINCT user_id, month_idx FROM c),
months AS (
  SELECT m FROM range((SELECT min(month_idx) + 1 FROM um), {_ASOF_IDX}) AS r(m)
),
stats AS (
  SELECT months.m,
    (SELECT count(*) FROM um a WHERE a.month_idx = months.m - 1) AS prior_active,
    (SELECT count(*) FROM um a WHERE a.month_idx = months.m - 1
       AND NOT EXISTS (SELECT 1 FROM um b WHERE b.user_id = a.user_id AND b.month_idx = months.m)) AS churned,
    (SELECT count(*) FROM um a WHERE a.month_idx = months.m
       AND NOT EXISTS (SELECT 1 FROM um b WHERE b.user_id = a.user_id AND b.month_idx = months.m - 1)
       AND EXISTS (SELECT 1 FROM um b WHERE b.user_id = a.user_id AND b.month_idx < months.m - 1)) AS reactivated
  FROM months
)
SELECT {_MONTH_OF.format('m')} AS month, prior_active::BIGINT AS prior_active,
       churned::BIGINT AS churned, reactivated::BIGINT AS reactivated,
       {rate_sql('churned', 'prior_active', 2)} AS churn_pct
FROM stats ORDER BY 1
"""

SUBSCRIBER_TENURE_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM payments WHERE {_PAID_SQL}),
u AS (
  SELECT user_id, min(year(created_at_ist) * 12 + month(created_at_ist) - 1) AS first,
    bool_or(date_trunc('month', created_at_ist)::DATE = DATE '$month') AS paid
  FROM p GROUP BY 1
),
t AS (
  SELECT least(7, (year(DATE '$month') * 12 + month(DATE '$month') - 1) - first + 1) AS tenure_no
  FROM u WHERE paid
)
SELECT b.k::INT AS tenure_no, CASE WHEN b.k = 7 THEN 'M7+' ELSE 'M' || b.k END AS tenure,
  (SELECT count(*) FROM t WHERE t.tenure_no = b.k)::BIGINT AS users
FROM range(1, 8) AS b(k) ORDER BY 1
"""

RETENTION_INDEX_SQL = f"""
WITH s AS ({SUBSCRIBER_TENURE_SQL.replace('ORDER BY 1', '')})
SELECT *, {rate_sql('users', "max(CASE WHEN tenure_no = 1 THEN users END) OVER ()", 1)} AS pct_of_m1
FROM s ORDER BY tenure_no
"""

LTV_BY_VINTAGE_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM payments WHERE status IN ('SUCCESS', 'REFUNDED')
             AND (payment_method IS NULL OR payment_method <> 'ADMIN_GRANT') AND amount > 100),
pm AS (SELECT user_id, year(created_at_ist) * 12 + month(created_at_ist) - 1 AS mi,
              sum(amount // 100) AS revenue FROM b GROUP BY 1, 2),
v AS (SELECT user_id, min(mi) AS vintage FROM pm GROUP BY 1),
sz AS (SELECT vintage, count(*) AS cohort_users FROM v GROUP BY 1),
cells AS (SELECT sz.vintage, o AS month_offset, cohort_users FROM sz,
          range(0, {_ASOF_IDX} - sz.vintage + 1) AS r(o)),
cum AS (
  SELECT cells.*, (SELECT coalesce(sum(pm.revenue), 0) FROM pm JOIN v USING (user_id)
                   WHERE v.vintage = cells.vintage AND pm.mi - v.vintage <= cells.month_offset) AS rev
  FROM cells
)
SELECT {_MONTH_OF.format('vintage')} AS vintage, month_offset::INT AS month_offset,
       cohort_users::BIGINT AS cohort_users, {ratio_sql('rev', 'cohort_users', 2)} AS ltv
FROM cum ORDER BY 1, 2
"""

RETENTION_CURVES_SQL = _COVERAGE_SQL + f"""
, um AS (SELECT DISTINCT user_id, month_idx FROM c),
seg AS (
  SELECT user_id, CASE WHEN bool_or(trial_green_cohort_users = 'Yes') THEN 'green'
                       ELSE 'non_green' END AS segment
  FROM trials GROUP BY 1
),
u AS (
  SELECT um.user_id, min(month_idx) AS vintage, coalesce(any_value(seg.segment), 'no_trial') AS segment
  FROM um LEFT JOIN seg USING (user_id) GROUP BY 1
),
sizes AS (SELECT vintage, segment, count(*) AS users FROM u GROUP BY 1, 2),
cells AS (
  SELECT sizes.*, o AS month_offset FROM sizes, range(0, {_ASOF_IDX} - sizes.vintage) AS r(o)
),
cov AS (
  SELECT u.vintage, u.segment, um.month_idx - u.vintage AS month_offset, count(*) AS covered
  FROM um JOIN u USING (user_id) GROUP BY 1, 2, 3
)
SELECT {_MONTH_OF.format('cells.vintage')} AS vintage, cells.segment, cells.month_offset::INT AS month_offset,
  cells.users::BIGINT AS users, {rate_sql('coalesce(cov.covered, 0)', 'cells.users', 2)} AS retained_pct
FROM cells LEFT JOIN cov USING (vintage, segment, month_offset)
ORDER BY 1, 2, 3
"""
