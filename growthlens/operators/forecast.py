"""Daily revenue of the coming weeks, from recent sales and the renewals that fall due."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, functions as F

from growthlens.operators.filters import is_billable, is_paid_plan
from growthlens.operators.revenue import rupees

_RENEWAL = "RENEWAL"


def revenue_forecast(payments: DataFrame, as_of: _dt.date, days: int = 28,
                     renewal_days: int = 84) -> DataFrame:
    """Forecast billable revenue for the `days` after `as_of`, and for the `days` up to it.

    The second part is a back-test (``held_out``): it sees only payments before its first day, and
    ``actual`` shows what came. A forecast adds two parts. Sales other than renewals are the mean
    of the same weekday in the four weeks before. Renewals are the revenue of the plans that end on
    that day times the share of ended plans' revenue that was renewed in the last `renewal_days`.
    Payments shrink to a few sums per day first; all else works on those.
    """
    cuts = [as_of - _dt.timedelta(days=days), as_of]
    cut = F.explode(F.array(*[F.lit(value) for value in cuts])).alias("cut")
    day = F.to_date("created_at_ist")
    length = F.when(is_paid_plan(), F.expr(
        "CASE WHEN duration RLIKE '^[0-9]+$' THEN try_cast(duration AS INT) END"))
    sums = (payments.where(is_billable() & (day <= F.lit(as_of))).dropDuplicates(["payment_id"])
            .groupBy(day.alias("day"), F.date_add(day, length).alias("ends"))
            .agg(F.sum(rupees()).alias("total"),
                 F.coalesce(F.sum(F.when(F.col("type") == _RENEWAL, rupees())), F.lit(0))
                 .alias("renewed")))
    past = sums.select("*", cut).where("day <= cut")
    recent = F.datediff("cut", "day") < 28
    sales = (past.where(recent).groupBy("cut", F.weekday("day").alias("weekday"))
             .agg((F.sum(F.col("total") - F.col("renewed")) / 4).alias("sales")))
    due = (past.where("ends > cut").groupBy("cut", F.col("ends").alias("dt"))
           .agg(F.sum("total").alias("due")))
    span = lambda column: F.datediff("cut", column).between(0, renewal_days - 1)
    share = past.groupBy("cut").agg(
        (F.sum(F.when(span("day"), F.col("renewed")))
         / F.nullif(F.sum(F.when(span("ends"), F.col("total"))), F.lit(0))).alias("share"))
    actual = sums.groupBy(F.col("day").alias("dt")).agg(F.sum("total").alias("actual"))
    wanted = payments.sparkSession.createDataFrame(
        [(value, value + _dt.timedelta(days=ahead)) for value in cuts
         for ahead in range(1, days + 1)], "cut date, dt date").withColumn("weekday", F.weekday("dt"))
    zero = lambda name: F.coalesce(name, F.lit(0.0))
    held_out = F.col("dt") <= F.lit(as_of)
    return (wanted.join(sales, ["cut", "weekday"], "left").join(due, ["cut", "dt"], "left")
            .join(share, "cut", "left").join(actual, "dt", "left")
            .select("dt", held_out.alias("held_out"),
                    (zero("sales") + zero("due") * zero("share")).alias("forecast"),
                    F.when(held_out, F.coalesce("actual", F.lit(0))).alias("actual"))
            .orderBy("dt"))
