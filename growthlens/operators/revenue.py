"""Revenue and payment-health reports over payment attempts.

Revenue is ``amount div 100`` per row (paise to whole rupees, truncated per
row before summing).  Each report is one filtered aggregation; the filters
are plain predicates on ``created_at_ist``, ``status`` and ``amount`` that
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.dates import week_start
from growthlens.functions.rates import ratio, rate
from growthlens.functions.sql_text import rate_sql, ratio_sql
from growthlens.operators.filters import (
    SUCCESS,
    TRIAL_DURATION,
    is_billable,
    lookback,
    payment_method_group,
    payment_population,
)


def rupees(col: str = "amount") -> Column:
    """Whole rupees of an amount in paise, truncated per row."""
    return F.expr(f"`{col}` div 100")


def _plan_sums():
    rev = rupees()
    trial = F.col("duration") == TRIAL_DURATION
    monthly = F.col("duration") != TRIAL_DURATION
    return {
        "trial": F.coalesce(F.sum(F.when(trial, rev)), F.lit(0)).cast("long"),
        "monthly": F.coalesce(F.sum(F.when(monthly, rev)), F.lit(0)).cast("long"),
        "total": F.coalesce(F.sum(rev), F.lit(0)).cast("long"),
        "trial_txns": F.count_if(trial),
        "monthly_txns": F.count_if(monthly),
        "txns": F.count(F.lit(1)),
    }


def _billable(payments: DataFrame, as_of, days: int | None) -> DataFrame:
    p = payment_population(payments, "billable")
    return p if days is None else lookback(p, "created_at_ist", days, as_of)


def daily_revenue(billable: DataFrame, ordered: bool = True) -> DataFrame:
    """Daily revenue and counts by plan class over already selected billable rows."""
    s = _plan_sums()
    out = (billable.groupBy(F.to_date("created_at_ist").alias("dt"))
           .agg(*[v.alias(k) for k, v in s.items()]))
    return out.orderBy("dt") if ordered else out


def rev_daily(payments: DataFrame, as_of, days: int = 60, ordered: bool = True) -> DataFrame:
    """Daily billable revenue and transactions: trial, paid plan and all."""
    return daily_revenue(_billable(payments, as_of, days), ordered)


def mkt_revenue_daily(payments: DataFrame, as_of, days: int = 60) -> DataFrame:
    """Daily trial and paid-plan transaction counts and revenue, for the marketing page."""
    r = rev_daily(payments, as_of, days, ordered=False)
    return r.select("dt", "trial_txns", F.col("trial").alias("trial_revenue"), "monthly_txns",
                    F.col("monthly").alias("monthly_revenue")).orderBy("dt")


def rev_weekly(payments: DataFrame, as_of, days: int = 180) -> DataFrame:
    """Weekly revenue by plan class, exact distinct payers and revenue per paying user."""
    s = _plan_sums()
    b = _billable(payments, as_of, days)
    out = b.groupBy(week_start("created_at_ist").alias("week_start")).agg(
        s["trial"].alias("trial"), s["monthly"].alias("monthly"), s["total"].alias("total"),
        F.count_distinct("user_id").alias("payers"))
    return out.withColumn("arpu", ratio("total", "payers", 2)).orderBy("week_start")


def approx_weekly_payers(payments: DataFrame, as_of, days: int = 180,
                         rsd: float = 0.01) -> DataFrame:
    """Weekly revenue with a HyperLogLog++ payer estimate (relative error ``rsd``).

    For very long histories the exact distinct count needs a shuffle of
    every (week, user) pair; the sketch keeps one fixed-size register set per
    week and map task instead.
    """
    b = _billable(payments, as_of, days)
    out = b.groupBy(week_start("created_at_ist").alias("week_start")).agg(
        F.coalesce(F.sum(rupees()), F.lit(0)).cast("long").alias("total"),
        F.approx_count_distinct("user_id", rsd).alias("payers"))
    return out.withColumn("arpu", ratio("total", "payers", 2)).orderBy("week_start")


def approx_amount_quantiles(payments: DataFrame, as_of, days: int = 30,
                            accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of billable amounts (paise) per raw plan duration.

    ``percentile_approx`` returns amounts that occur in the group, with rank
    error at most ``txns / accuracy``.
    """
    b = _billable(payments, as_of, days)
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = b.groupBy(F.col("duration").alias("plan")).agg(F.count(F.lit(1)).alias("txns"),
                                                          q.alias("q"))
    return out.select("plan", "txns", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99")).orderBy("plan")


def rev_payment_method(payments: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Successful revenue and transactions per payment method family, revenue descending."""
    p = lookback(payment_population(payments, "successful"), "created_at_ist", days, as_of)
    out = p.groupBy(payment_method_group().alias("method")).agg(
        F.sum(rupees()).alias("revenue"), F.count(F.lit(1)).alias("txns"))
    return out.orderBy(F.desc("revenue"))


def rev_by_type(payments: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Captured revenue and transactions per checkout type and raw plan duration."""
    p = lookback(payment_population(payments, "captured"), "created_at_ist", days, as_of)
    out = p.groupBy(F.col("type").alias("checkout_type"), F.col("duration").alias("plan")).agg(
        F.sum(rupees()).alias("revenue"), F.count(F.lit(1)).alias("txns"))
    return out.orderBy(F.desc("revenue"))


def rev_success_rate(payments: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Daily attempts, exact-'SUCCESS' count and success rate (1 place)."""
    p = lookback(payment_population(payments, "attempted"), "created_at_ist", days, as_of)
    out = p.groupBy(F.to_date("created_at_ist").alias("dt")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status") == SUCCESS).alias("success"))
    return out.withColumn("success_rate", rate("success", "attempts", 1)).orderBy("dt")


def rev_providers(payments: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Revenue from successes, success and total attempts, and success rate per provider.

    A provider without a success has NULL revenue and sorts first, as a
    descending sort with NULLs first puts it.
    """
    p = lookback(payment_population(payments, "attempted"), "created_at_ist", days, as_of)
    ok = F.col("status") == SUCCESS
    out = p.groupBy(F.col("payment_provider").alias("provider")).agg(
        F.sum(F.when(ok, rupees())).alias("revenue"), F.count_if(ok).alias("success_txns"),
        F.count(F.lit(1)).alias("total_txns"))
    return (out.withColumn("success_rate", rate("success_txns", "total_txns", 1))
            .orderBy(F.desc_nulls_first("revenue")))


def sample_per_stratum(df: DataFrame, strata, id_col: str, k: int, seed=0) -> DataFrame:
    """Up to ``k`` distinct ``id_col`` values per stratum, each equally likely, repeatable by seed.

    Each row gets a pseudo-random key from a hash of its id and the seed (a
    number or a column), so copies of one id share a key and the same seed
    always gives the same sample.  ``dense_rank <= k`` per stratum lets Spark
    keep only the best ``k`` keys per stratum in each map task before the
    shuffle, so a stratum with billions of candidates still ships only ``k``
    rows per task.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(seed)
    keyed = df.withColumn("_key", F.xxhash64(F.col(id_col), seed_col))
    w = Window.partitionBy(*strata).orderBy("_key", id_col)
    picked = keyed.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= k)
    return picked.drop("_key", "_rank").dropDuplicates([*strata, id_col])


def payment_audit_sample(payments: DataFrame, as_of, k: int = 50, seed: int = 0,
                         days: int = 30) -> DataFrame:
    """A uniform sample of ``k`` recent successful payments per provider for reconciliation."""
    c = lookback(payments.where(F.col("status") == SUCCESS), "created_at_ist", days, as_of)
    return sample_per_stratum(c, ["payment_provider"], "payment_id", k, seed)


def number_payments(billable: DataFrame) -> DataFrame:
    """Add ``payment_no``: each user's payments numbered 1, 2, ... by time, amount, id.

    Numbering runs in two steps so that no task holds all of one user's
    payments: rows are numbered within (user, day), and each (user, day)
    gets the count of the user's payments on earlier days from a running sum
    over the small per-(user, day) count table.
    """
    day = F.to_date("created_at_ist")
    b = billable.withColumn("_day", day)
    local = Window.partitionBy("user_id", "_day").orderBy("created_at_ist", "amount", "payment_id")
    counts = b.groupBy("user_id", "_day").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("user_id", "_day",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = b.withColumn("_local", F.row_number().over(local)).join(offsets, ["user_id", "_day"])
    return numbered.withColumn("payment_no", (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_day", "_local", "_offset")


def revenue_by_payment_number(payments: DataFrame, as_of, days: int = 180) -> DataFrame:
    """Weekly billable revenue by the user's payment number (1st, 2nd, ...) over all history.

    Payments are numbered per user over the whole table before the look-back,
    by time, then amount, then id.
    """
    b = payment_population(payments, "billable").dropDuplicates(["payment_id"])
    recent = lookback(number_payments(b), "created_at_ist", days, as_of)
    return (recent.groupBy(week_start("created_at_ist").alias("week_start"), "payment_no")
            .agg(F.sum(rupees()).alias("revenue"), F.count(F.lit(1)).alias("txns"))
            .orderBy("week_start", "payment_no"))


def latest_updates(updates: DataFrame) -> DataFrame:
    """Each payment's latest status change: greatest updated, then received time, then update id."""
    latest = F.max(F.struct("updated_at_ist", "received_at_ist", "update_id", "status"))
    return (updates.groupBy("payment_id").agg(latest.alias("u"))
            .select("payment_id", F.col("u.status").alias("new_status"),
                    F.col("u.updated_at_ist").alias("status_updated_at")))


def _merged(payments: DataFrame, updates: DataFrame) -> DataFrame:
    base = payments.dropDuplicates(["payment_id"])
    return base.join(latest_updates(updates), "payment_id", "left").withColumn(
        "old_status", F.col("status")).withColumn("status", F.coalesce("new_status", "status"))


def merge_payment_updates(payments: DataFrame, updates: DataFrame) -> DataFrame:
    """Payments (one row per id) carrying the status of their latest update, if any.

    Both sides reduce to one row per ``payment_id`` before an equi-join on
    that unique key, so the join neither fans out nor skews.  The result does
    not depend on update arrival order, and applying the same updates again
    changes nothing.  Updates for unknown payments change no row.
    """
    return _merged(payments, updates).select(*payments.columns, "status_updated_at")


def unmatched_updates(payments: DataFrame, updates: DataFrame) -> DataFrame:
    """Updates naming a payment id absent from the payments table (parked for later)."""
    return updates.join(payments.select("payment_id").distinct(), "payment_id", "left_anti")


def apply_updates_to_table(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Fold status updates into rows of a stored payments table that records applied updates.

    The table carries ``status_updated_at``, ``status_received_at`` and
    ``status_update_id`` of the update it last applied (NULL before any), so
    an update only wins when it is newer by (updated, received, update id):
    replaying updates, or receiving them out of order, changes nothing.
    """
    latest = updates.groupBy("payment_id").agg(F.max(F.struct(
        F.col("updated_at_ist").alias("at"), F.col("received_at_ist").alias("rcv"),
        F.col("update_id").alias("uid"), "status")).alias("u"))
    j = table.join(latest, "payment_id", "left")
    current = F.struct(F.col("status_updated_at").alias("at"),
                       F.col("status_received_at").alias("rcv"),
                       F.col("status_update_id").alias("uid"), F.col("status"))
    newer = F.col("u").isNotNull() & (F.col("status_updated_at").isNull() | (F.col("u") > current))
    return j.select(*[F.when(newer, F.col("u.status")).otherwise(F.col("status")).alias("status")
                      if c == "status" else
                      F.when(newer, F.col("u.at")).otherwise(F.col(c)).alias(c)
                      if c == "status_updated_at" else
                      F.when(newer, F.col("u.rcv")).otherwise(F.col(c)).alias(c)
                      if c == "status_received_at" else
                      F.when(newer, F.col("u.uid")).otherwise(F.col(c)).alias(c)
                      if c == "status_update_id" else F.col(c)
                      for c in table.columns])


def late_refund_restatement(payments: DataFrame, updates: DataFrame) -> DataFrame:
    """How later status changes restate each day's billable revenue and transactions."""
    both = _merged(payments, updates)
    old_ok = is_billable_status("old_status")
    new_ok = is_billable()
    rev = rupees()
    out = both.groupBy(F.to_date("created_at_ist").alias("dt")).agg(
        F.coalesce(F.sum(F.when(old_ok, rev)), F.lit(0)).cast("long").alias("total_before"),
        F.coalesce(F.sum(F.when(new_ok, rev)), F.lit(0)).cast("long").alias("total_after"),
        F.count_if(old_ok).alias("txns_before"),
        F.count_if(new_ok).alias("txns_after"),
        F.count_if(~F.col("old_status").eqNullSafe(F.col("status"))).alias("changed"))
    return out.where((F.col("txns_before") > 0) | (F.col("txns_after") > 0)).orderBy("dt")


def provider_outage_windows(payments: DataFrame, threshold: int = 50) -> DataFrame:
    """Unbroken runs of hours in which a provider's success rate is below `threshold` per cent.

    An hour without attempts ends a window. A provider has at most 24 rows a day here, so the
    window function works on few rows however many payments there are.
    """
    hour = F.date_trunc("hour", "created_at_ist").cast("timestamp_ntz")
    hours = (payment_population(payments, "attempted")
             .groupBy(F.col("payment_provider").alias("provider"), hour.alias("hour"))
             .agg(F.count("*").alias("attempts"),
                  F.count(F.when(F.col("status") == SUCCESS, 1)).alias("success"))
             .where(100 * F.col("success") < threshold * F.col("attempts")))
    place = F.row_number().over(Window.partitionBy("provider").orderBy("hour"))
    run = F.expr("timestampdiff(HOUR, TIMESTAMP_NTZ '1970-01-01 00:00:00', hour)") - place
    return (hours.withColumn("run", run).groupBy("provider", "run")
            .agg(F.min("hour").alias("start_ts"),
                 (F.max("hour") + F.expr("INTERVAL 1 HOUR")).alias("end_ts"),
                 F.count("*").cast("int").alias("hours"), F.sum("attempts").alias("attempts"),
                 F.sum("success").alias("success"))
            .withColumn("success_rate", rate("success", "attempts", 1)).drop("run"))


def is_billable_status(status_col: str):
    """``is_billable`` judged on another status column (for before/after comparisons)."""
    return (F.col(status_col).isin(SUCCESS, "REFUNDED")
            & (F.col("payment_method").isNull() | (F.col("payment_method") != "ADMIN_GRANT"))
            & (F.col("amount") > 100))


def _lb(days: int) -> str:
    return f"created_at_ist >= (DATE '$as_of' - {days})::TIMESTAMP"


_BILLABLE_SQL = ("status IN ('SUCCESS', 'REFUNDED') AND (payment_method IS NULL OR "
                 "payment_method <> 'ADMIN_GRANT') AND amount > 100")
_PLAN_SQL = """
  coalesce(sum(amount // 100) FILTER (WHERE duration = '7'), 0)::BIGINT AS trial,
  coalesce(sum(amount // 100) FILTER (WHERE duration <> '7'), 0)::BIGINT AS monthly,
  coalesce(sum(amount // 100), 0)::BIGINT AS total"""

REV_DAILY_SQL = f"""
SELECT created_at_ist::DATE AS dt, {_PLAN_SQL},
  count(*) FILTER (WHERE duration = '7') AS trial_txns,
  count(*) FILTER (WHERE duration <> '7') AS monthly_txns,
  count(*) AS txns
FROM payments WHERE {_BILLABLE_SQL} AND {_lb(60)}
GROUP BY 1 ORDER BY 1
"""

MKT_REVENUE_DAILY_SQL = f"""
SELECT created_at_ist::DATE AS dt,
  count(*) FILTER (WHERE duration = '7') AS trial_txns,
  coalesce(sum(amount // 100) FILTER (WHERE duration = '7'), 0)::BIGINT AS trial_revenue,
  count(*) FILTER (WHERE duration <> '7') AS monthly_txns,
  coalesce(sum(amount // 100) FILTER (WHERE duration <> '7'), 0)::BIGINT AS monthly_revenue
FROM payments WHERE {_BILLABLE_SQL} AND {_lb(60)}
GROUP BY 1 ORDER BY 1
"""

REV_WEEKLY_SQL = f"""
SELECT date_trunc('week', created_at_ist)::DATE AS week_start, {_PLAN_SQL},
  count(DISTINCT user_id) AS payers,
  {ratio_sql('sum(amount // 100)', 'count(DISTINCT user_id)', 2)} AS arpu
FROM payments WHERE {_BILLABLE_SQL} AND {_lb(180)}
GROUP BY 1 ORDER BY 1
"""

REV_PAYMENT_METHOD_SQL = f"""
SELECT CASE
    WHEN payment_method IS NULL THEN 'Unknown'
    WHEN payment_method ILIKE '%upi%' OR payment_method ILIKE '%gpay%'
      OR payment_method ILIKE '%phonepe%' OR payment_method ILIKE '%paytm%' THEN 'UPI'
    WHEN payment_method ILIKE '%card%' OR payment_method ILIKE '%visa%'
      OR payment_method ILIKE '%mastercard%' THEN 'Card'
    WHEN payment_method ILIKE '%net%' THEN 'NetBanking'
    WHEN payment_method ILIKE '%wallet%' THEN 'Wallet'
    ELSE payment_method END AS method,
  sum(amount // 100)::BIGINT AS revenue, count(*) AS txns
FROM payments WHERE status = 'SUCCESS' AND amount > 100 AND {_lb(30)}
GROUP BY 1 ORDER BY revenue DESC
"""

REV_BY_TYPE_SQL = f"""
SELECT type AS checkout_type, duration AS plan, sum(amount // 100)::BIGINT AS revenue,
  count(*) AS txns
FROM payments WHERE status IN ('SUCCESS', 'REFUNDED') AND amount > 100 AND {_lb(30)}
GROUP BY 1, 2 ORDER BY revenue DESC
"""

REV_SUCCESS_RATE_SQL = f"""
SELECT created_at_ist::DATE AS dt, count(*) AS attempts,
  count(*) FILTER (WHERE status = 'SUCCESS') AS success,
  {rate_sql("count(*) FILTER (WHERE status = 'SUCCESS')", 'count(*)', 1)} AS success_rate
FROM payments WHERE amount > 100 AND {_lb(30)}
GROUP BY 1 ORDER BY 1
"""

REV_PROVIDERS_SQL = f"""
SELECT payment_provider AS provider,
  sum(amount // 100) FILTER (WHERE status = 'SUCCESS')::BIGINT AS revenue,
  count(*) FILTER (WHERE status = 'SUCCESS') AS success_txns, count(*) AS total_txns,
  {rate_sql("count(*) FILTER (WHERE status = 'SUCCESS')", 'count(*)', 1)} AS success_rate
FROM payments WHERE amount > 100 AND {_lb(30)}
GROUP BY 1 ORDER BY revenue DESC NULLS FIRST
"""

REVENUE_BY_PAYMENT_NUMBER_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM payments WHERE {_BILLABLE_SQL}),
n AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY created_at_ist, amount, payment_id) AS payment_no
  FROM b
)
SELECT date_trunc('week', created_at_ist)::DATE AS week_start, payment_no::BIGINT AS payment_no,
  sum(amount // 100)::BIGINT AS revenue, count(*) AS txns
FROM n WHERE {_lb(180)} GROUP BY 1, 2 ORDER BY 1, 2
"""

_MERGED_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments),
u AS (
  SELECT payment_id, arg_max(status, (updated_at_ist, received_at_ist, update_id)) AS new_status,
         max(updated_at_ist) AS status_updated_at
  FROM payment_updates GROUP BY 1
),
m AS (
  SELECT p.payment_id, p.user_id, p.created_at_ist, p.amount, p.duration,
         coalesce(u.new_status, p.status) AS status, p.payment_method, p.type,
         p.payment_provider, u.status_updated_at, p.status AS old_status
  FROM p LEFT JOIN u USING (payment_id)
)
"""

MERGE_PAYMENT_UPDATES_SQL = _MERGED_SQL + """
SELECT payment_id, user_id, created_at_ist, amount, duration, status, payment_method, type,
       payment_provider, status_updated_at
FROM m ORDER BY payment_id
"""

LATE_REFUND_RESTATEMENT_SQL = _MERGED_SQL + f"""
, f AS (
  SELECT *,
    old_status IN ('SUCCESS', 'REFUNDED') AND (payment_method IS NULL OR payment_method <> 'ADMIN_GRANT')
      AND amount > 100 AS old_ok,
    {_BILLABLE_SQL} AS new_ok
  FROM m
)
SELECT created_at_ist::DATE AS dt,
  coalesce(sum(amount // 100) FILTER (WHERE old_ok), 0)::BIGINT AS total_before,
  coalesce(sum(amount // 100) FILTER (WHERE new_ok), 0)::BIGINT AS total_after,
  count(*) FILTER (WHERE old_ok) AS txns_before,
  count(*) FILTER (WHERE new_ok) AS txns_after,
  count(*) FILTER (WHERE old_status IS DISTINCT FROM status) AS changed
FROM f GROUP BY 1
HAVING count(*) FILTER (WHERE old_ok) > 0 OR count(*) FILTER (WHERE new_ok) > 0
ORDER BY 1
"""
