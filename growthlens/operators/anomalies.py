"""Days on which a daily metric departs from its recent level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from growthlens.functions.rates import rate
from growthlens.functions.sql_text import rate_sql
from growthlens.operators.filters import SUCCESS, is_billable, payment_population
from growthlens.operators.revenue import rupees

#: Makes the median deviation of normally distributed values their standard deviation.
_TO_DEVIATION = 1.4826


def watched_metrics(funnel: DataFrame, payments: DataFrame) -> DataFrame:
    """Rows ``dt, metric, value``: installs, day-zero payments, revenue and payment success.

    Every row counts, repeated ones too; a day without rows has no value.
    """
    installs = funnel.groupBy(F.col("install_date").alias("dt")).agg(
        F.sum("installs").alias("installs"), F.sum("payments").alias("d0_payments"))
    day = F.to_date("created_at_ist").alias("dt")
    revenue = payments.where(is_billable()).groupBy(day).agg(F.sum(rupees()).alias("revenue"))
    success = payment_population(payments, "attempted").groupBy(day).agg(
        F.count_if(F.col("status") == SUCCESS).alias("good"), F.count("*").alias("every"))
    parts = [installs.select("dt", F.lit(name).alias("metric"), F.col(name).cast("double").alias("value"))
             for name in ("installs", "d0_payments")]
    parts.append(revenue.select("dt", F.lit("revenue"), F.col("revenue").cast("double")))
    parts.append(success.select("dt", F.lit("success_rate"), rate("good", "every", 1)))
    values = parts[0]
    for part in parts[1:]:
        values = values.union(part)
    return values.where("value is not null and dt is not null")


def _median(values: Column) -> Column:
    """The middle value of an array, or the mean of the middle two."""
    ordered, size = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int"))
            + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def flag_anomalies(values: DataFrame, days: int = 28, least: int = 14, limit: float = 3.0) -> DataFrame:
    """Compare every value with those of the `days` calendar days before.

    ``baseline`` is the earlier values' median and ``spread`` their median distance from it, so
    single outliers don't move them. ``score`` counts deviations from the baseline; a day is an
    anomaly beyond `limit` of them or, where all earlier values were equal, if it differs at all.
    Days with fewer than `least` earlier values are left out.
    """
    day = F.unix_date("dt")
    earlier = Window.partitionBy("metric").orderBy(day).rangeBetween(-days, -1)
    rows = (values.withColumn("earlier", F.collect_list("value").over(earlier))
            .where(F.size("earlier") >= least).withColumn("baseline", _median(F.col("earlier")))
            .withColumn("distances", F.expr("transform(earlier, x -> abs(x - baseline))"))
            .withColumn("spread", _median(F.col("distances"))))
    score = (F.col("value") - F.col("baseline")) / F.nullif(_TO_DEVIATION * F.col("spread"), F.lit(0.0))
    return rows.select(
        "dt", "metric", "value", "baseline", "spread", F.round(score, 2).alias("score"),
        F.coalesce(F.abs(score) > limit, F.col("value") != F.col("baseline")).alias("anomaly"))


METRIC_ANOMALIES_SQL = f"""
WITH v AS (
  SELECT install_date AS dt, 'installs' AS metric, sum(installs)::DOUBLE AS value FROM funnel GROUP BY 1
  UNION ALL SELECT install_date, 'd0_payments', sum(payments)::DOUBLE FROM funnel GROUP BY 1
  UNION ALL SELECT created_at_ist::DATE, 'revenue', sum(amount // 100)::DOUBLE FROM payments
    WHERE status IN ('SUCCESS', 'REFUNDED') AND amount > 100
      AND (payment_method IS NULL OR payment_method <> 'ADMIN_GRANT') GROUP BY 1
  UNION ALL SELECT created_at_ist::DATE, 'success_rate',
    {rate_sql("count(*) FILTER (WHERE status = 'SUCCESS')", 'count(*)', 1)}
    FROM payments WHERE amount > 100 GROUP BY 1
), e AS (
  SELECT *, list(value) OVER (PARTITION BY metric ORDER BY dt
    RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS earlier
  FROM v WHERE value IS NOT NULL
), b AS (SELECT *, list_median(earlier) AS baseline FROM e WHERE len(earlier) >= 14),
s AS (SELECT *, list_median(list_transform(earlier, lambda x: abs(x - baseline))) AS spread FROM b)
SELECT dt, metric, value, baseline, spread,
  round((value - baseline) / nullif(1.4826::DOUBLE * spread, 0), 2) AS score,
  CASE WHEN spread = 0 THEN value <> baseline
       ELSE abs((value - baseline) / (1.4826::DOUBLE * spread)) > 3 END AS anomaly
FROM s ORDER BY dt, metric
"""
