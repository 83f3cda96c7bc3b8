"""A/B experiment reports over the funnel's per-row assignment arrays.

The summary unnests ``test_bucket`` (one row per row and experiment), keeps
the exact arm names and sums the funnel counts per (experiment, arm).  The
unnest multiplies rows by the array length, so the date filter and column
pruning run before it and a partial aggregate right after it; the shuffle
then carries at most one row per (experiment, arm) and map task.  Everything
downstream (spread, verdicts, tests, pivots) works on that small summary.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.arms import ARMS, CONTROL, assignments
from growthlens.functions.rates import diff, fixed, ratio, rate
from growthlens.functions.stats import chi2_sf, normal_two_sided_p
from growthlens.functions.sql_text import rate_sql, ratio_sql
from growthlens.functions.shipping import ship_by_value
from growthlens.operators.filters import by_date_range, is_billable, lookback

ship_by_value(sys.modules[__name__])

# Funnel counts the experiment summary sums, in step order.
SUMMARY_COUNTS = ["installs", "fs_shown", "ob_completed", "login_users", "checkout_load",
                  "order_created", "payments"]

# Spread thresholds (percentage points) of the impact tiers.
HIGH_SPREAD = 0.5
MEDIUM_SPREAD = 0.2


def _cvr():
    return rate("payments", "installs", 2).alias("cvr")


def ab_experiment_summary(funnel: DataFrame, as_of, days: int = 90,
                          ordered: bool = True) -> DataFrame:
    """Funnel sums and conversion per experiment and arm over the look-back.

    ``ordered=False`` skips the final sort when the summary feeds another
    operator, which saves a range shuffle.
    """
    f = lookback(funnel, "install_date", days, as_of).where(F.col("test_bucket").isNotNull())
    a = assignments(f, keep=SUMMARY_COUNTS)
    out = a.groupBy("experiment", "arm").agg(*[F.sum(c).alias(c) for c in SUMMARY_COUNTS])
    out = out.select("experiment", "arm", *SUMMARY_COUNTS, _cvr())
    return out.orderBy("experiment", "arm") if ordered else out


def ab_daily_trend(funnel: DataFrame, as_of, days: int = 30, ordered: bool = True) -> DataFrame:
    """Conversion per install date, experiment and arm over the look-back."""
    f = lookback(funnel, "install_date", days, as_of).where(F.col("test_bucket").isNotNull())
    a = assignments(f, keep=[F.col("install_date").alias("dt"), "installs", "payments"])
    out = a.groupBy("dt", "experiment", "arm").agg(F.sum("installs").alias("installs"),
                                                   F.sum("payments").alias("payments"))
    out = out.select("dt", "experiment", "arm", _cvr())
    return out.orderBy("dt", "experiment", "arm") if ordered else out


def _spread_col(window) -> F.Column:
    return (F.max(fixed("cvr", 2)).over(window) - F.min(fixed("cvr", 2)).over(window)).cast("double")


def ab_spread(summary: DataFrame) -> DataFrame:
    """Attach each experiment's spread: best minus worst non-null arm cvr, control included."""
    w = Window.partitionBy("experiment")
    return summary.withColumn("spread", _spread_col(w))


def impact_tier(spread="spread"):
    s = F.col(spread) if isinstance(spread, str) else spread
    return (F.when(s >= HIGH_SPREAD, "high").when(s >= MEDIUM_SPREAD, "medium")
            .when(s.isNotNull(), "low"))


def ab_vs_control(summary: DataFrame) -> DataFrame:
    """Each arm against its experiment's control: delta in points, verdict and impact tier.

    ``delta_pp`` subtracts the already rounded rates; it is NULL on the control
    row and when either rate is missing.  A tie with control is a loser.
    """
    w = Window.partitionBy("experiment")
    with_spread = summary.withColumn("spread", _spread_col(w))
    control = F.max(F.when(F.col("arm") == CONTROL, fixed("cvr", 2))).over(w)
    delta = F.when(F.col("arm") != CONTROL, (fixed("cvr", 2) - control).cast("double"))
    return (with_spread.withColumn("delta_pp", delta)
            .withColumn("verdict", F.when(F.col("delta_pp") > 0, "winner")
                        .when(F.col("delta_pp") <= 0, "loser"))
            .withColumn("impact", impact_tier()))


def arms_vs_control(funnel: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Which arms beat control over the look-back, with spread and impact tier."""
    summary = ab_experiment_summary(funnel, as_of, days, ordered=False)
    return ab_vs_control(summary).orderBy("experiment", "arm")


def experiment_spreads(summary: DataFrame) -> DataFrame:
    """One row per experiment with its spread (NULL when no arm has a rate)."""
    return summary.groupBy("experiment").agg(
        (F.max(fixed("cvr", 2)) - F.min(fixed("cvr", 2))).cast("double").alias("spread"))


def ab_impact_kpis(summary: DataFrame) -> DataFrame:
    """Headline counts per impact tier, mean spreads and the top high-impact experiment."""
    s = experiment_spreads(summary).withColumn("tier", impact_tier())
    cents = (fixed("spread", 2) * 100).cast("long")

    def tier_mean(name):
        is_t = F.col("tier") == name
        return F.coalesce(ratio(F.sum(F.when(is_t, cents)), F.count_if(is_t) * 100, 2), F.lit(0.0))

    high = F.col("tier") == "high"
    order = F.when(high, F.struct((-fixed("spread", 2)).alias("neg"), F.col("experiment")))
    return s.agg(
        F.count("experiment").alias("experiments"),
        F.count_if(high).alias("high_count"),
        F.count_if(F.col("tier") == "medium").alias("medium_count"),
        F.count_if(F.col("tier") == "low").alias("low_count"),
        tier_mean("medium").alias("avg_medium_spread"),
        tier_mean("low").alias("avg_low_spread"),
        F.min(order).alias("top"),
    ).select("experiments", "high_count", "medium_count", "low_count", "avg_medium_spread",
             "avg_low_spread", F.col("top.experiment").alias("top_experiment"),
             (-F.col("top.neg")).cast("double").alias("top_spread"))


def ab_ranking(summary: DataFrame) -> DataFrame:
    """Experiments by spread descending (NULL last), then id; rank 1 is the default pick.

    The ranking window has no partition key, so it runs in one task; its input
    is one row per experiment, which stays small however large the funnel is.
    """
    s = experiment_spreads(summary)
    w = Window.orderBy(F.desc_nulls_last("spread"), F.asc("experiment"))
    return s.select(F.row_number().over(w).cast("int").alias("rank"), "experiment",
                    "spread").orderBy("rank")


def ab_coverage(trend: DataFrame, start=None, end=None) -> DataFrame:
    """Experiment count and date extent of the trend within ``[start, end]`` (one row)."""
    t = by_date_range(trend, "dt", start, end)
    return t.agg(F.count_distinct("experiment").alias("experiments"),
                 F.min("dt").alias("first_date"), F.max("dt").alias("last_date"))


def ab_cvr_matrix(summary: DataFrame) -> DataFrame:
    """One column of cvr per arm; an absent arm is 0, a present arm with NULL cvr stays NULL."""
    p = summary.groupBy("experiment").pivot("arm", ARMS).agg(F.first(F.struct("cvr")))
    return p.select("experiment", *[
        F.when(F.col(a).isNull(), F.lit(0.0)).otherwise(F.col(a).getField("cvr")).alias(a)
        for a in ARMS]).orderBy("experiment")


def ab_trend_matrix(trend: DataFrame, experiment: int, start=None, end=None) -> DataFrame:
    """One experiment's daily cvr with a column per arm, on observed dates in the range."""
    t = by_date_range(trend.where(F.col("experiment") == F.lit(experiment)), "dt", start, end)
    p = t.groupBy("dt").pivot("arm", ARMS).agg(F.first("cvr"))
    return p.select("dt", *[F.col(a).cast("double").alias(a) for a in ARMS]).orderBy("dt")


def ab_funnel_breakdown(summary: DataFrame, experiment: int) -> DataFrame:
    """One experiment's seven funnel steps as rows, with a count column per arm (absent arm 0)."""
    s = summary.where(F.col("experiment") == F.lit(experiment))
    steps = s.select("arm", F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("step_no"), F.lit(c).alias("step"), F.col(c).alias("n"))
        for i, c in enumerate(SUMMARY_COUNTS)])))
    p = steps.groupBy("step_no", "step").pivot("arm", ARMS).agg(F.sum("n"))
    return p.select(F.col("step_no").cast("int"), "step",
                    *[F.coalesce(F.col(a), F.lit(0)).cast("long").alias(a) for a in ARMS]
                    ).orderBy("step_no")


def _with_control(summary: DataFrame) -> DataFrame:
    w = Window.partitionBy("experiment")
    is_c = F.col("arm") == CONTROL
    return (summary.withColumn("x0", F.max(F.when(is_c, F.col("payments"))).over(w))
            .withColumn("n0", F.max(F.when(is_c, F.col("installs"))).over(w))
            .withColumn("has_control", F.max(is_c.cast("int")).over(w) == 1))


def _tested_arms(summary: DataFrame) -> DataFrame:
    """Arms with control's counts ``x0, n0`` and the unrounded ``z`` of their difference."""
    s = _with_control(summary).where(F.col("has_control") & (F.col("arm") != CONTROL))
    x1, n1 = F.col("payments").cast("double"), F.col("installs").cast("double")
    x0, n0 = F.col("x0").cast("double"), F.col("n0").cast("double")
    p = (x1 + x0) / (n1 + n0)
    var = p * (F.lit(1.0) - p) * (F.lit(1.0) / n1 + F.lit(1.0) / n0)
    ok = (n1 > 0) & (n0 > 0) & (var > 0)
    return s.withColumn("z", F.when(ok, (x1 / n1 - x0 / n0) / F.sqrt(var)))


def ab_significance(summary: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Pooled two-proportion z-test of each arm's payment rate against control.

    Two-sided, without correction for several arms; NULL when either arm has
    no installs or the pooled variance is 0.
    """
    pv = F.round(normal_two_sided_p(F.col("z")), 4)
    return _tested_arms(summary).select(
        "experiment", "arm", F.round("z", 3).alias("z"), pv.alias("p_value"),
        (pv < F.lit(alpha)).alias("significant")).orderBy("experiment", "arm")


def experiment_readout(summary: DataFrame, revenue_by_arm: DataFrame,
                       alpha: float = 0.05) -> DataFrame:
    """Which arms to ship: lift, corrected significance, revenue per user and a verdict per arm.

    P-values are corrected for all arms tested (Benjamini-Hochberg). Experiments whose users
    were not split evenly are ``invalid``; other arms are ``winner``, ``loser`` or ``open``.
    `summary` is that of `ab_experiment_summary`, `revenue_by_arm` that of `ab_revenue_by_arm`.
    """
    arms = _tested_arms(summary).withColumn("p", normal_two_sided_p(F.col("z")))
    # As many rows as there are arms, so one task can order them.
    everyone = Window.partitionBy(F.col("p").isNull())
    upward = everyone.orderBy("p", "experiment", "arm")
    arms = (arms.withColumn("scaled", F.col("p") * F.count("p").over(everyone)
                            / F.row_number().over(upward))
            .withColumn("adjusted", F.min("scaled").over(
                upward.rowsBetween(Window.currentRow, Window.unboundedFollowing))))
    arpu = revenue_by_arm.select("experiment", "arm", "arpu")
    control = arpu.where(F.col("arm") == CONTROL).select("experiment", F.col("arpu").alias("arpu_0"))
    uneven = ab_sample_ratio_check(summary).select("experiment", "mismatch")
    gain = F.col("payments") * F.col("n0") > F.col("x0") * F.col("installs")
    verdict = (F.when(F.col("mismatch"), "invalid")
               .when(F.col("adjusted") < alpha, F.when(gain, "winner").otherwise("loser"))
               .otherwise("open"))
    return (arms.join(arpu, ["experiment", "arm"], "left").join(control, "experiment", "left")
            .join(uneven, "experiment", "left")
            .select("experiment", "arm", relative_lift("payments", "installs", "x0", "n0")
                    .alias("lift_pct"), F.round("p", 4).alias("p_value"),
                    F.round("adjusted", 3).alias("adjusted_p"),
                    diff("arpu", "arpu_0").alias("arpu_diff"), verdict.alias("verdict")))


def ab_interactions(funnel: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Whether an arm's gain over control depends on the user's arm in another experiment.

    Rows are summed by assignment text first, so pairs of experiments are formed once for each
    combination of arms in use, not for each row.
    """
    sums = (lookback(funnel, "install_date", days, as_of).where(F.col("test_bucket").isNotNull())
            .groupBy("test_bucket").agg(F.sum("installs").alias("installs"),
                                        F.sum("payments").alias("payments")))
    first = assignments(sums, keep=["test_bucket", "installs", "payments"]).select(
        F.col("experiment").alias("experiment_a"), F.col("arm").alias("arm_a"), "test_bucket",
        "installs", "payments")
    cells = (assignments(first, keep=["experiment_a", "arm_a", "installs", "payments"])
             .where("experiment_a < experiment")
             .groupBy("experiment_a", "arm_a", F.col("experiment").alias("experiment_b"),
                      F.col("arm").alias("arm_b"))
             .agg(F.sum("installs").cast("double").alias("n"), F.sum("payments").alias("x"))
             .where("n > 0").withColumn("r", F.col("x") / F.col("n"))
             .withColumn("v", F.col("r") * (1 - F.col("r")) / F.col("n")))
    pair, in_a, in_b = ["experiment_a", "experiment_b"], F.col("arm_a"), F.col("arm_b")

    def of_control(own, name: str):
        """Rate and variance of the cell whose other arm, or both, is control."""
        window = Window.partitionBy(*pair, *own)
        hit = (in_b if name == "b" else in_a) == CONTROL
        hit = hit & (in_b == CONTROL) if name == "ab" else hit
        return F.max(F.when(hit, F.struct("r", "v"))).over(window)

    cells = (cells.withColumn("control_b", of_control(["arm_a"], "b"))
             .withColumn("control_a", of_control(["arm_b"], "a"))
             .withColumn("controls", of_control([], "ab"))
             .where((in_a != CONTROL) & (in_b != CONTROL)).dropna(subset=["control_b", "control_a", "controls"]))
    d = F.col("r") - F.col("control_b.r") - F.col("control_a.r") + F.col("controls.r")
    v = F.col("v") + F.col("control_b.v") + F.col("control_a.v") + F.col("controls.v")
    z = F.when(v > 0, d / F.sqrt(v))
    return cells.select("experiment_a", "arm_a", "experiment_b", "arm_b",
                        F.col("n").cast("long").alias("installs"),
                        F.round(100 * d, 2).alias("interaction_pp"), F.round(z, 3).alias("z"),
                        F.round(normal_two_sided_p(z), 4).alias("p_value"))


def ab_lift(summary: DataFrame) -> DataFrame:
    """Relative change in payment rate against control, in percent, from unrounded rates.

    ``100*(r1/r0 - 1)`` is computed exactly as ``100*(x1*n0 - x0*n1)/(n1*x0)``.
    """
    s = _with_control(summary).where(F.col("arm") != CONTROL)
    lift = relative_lift("payments", "installs", "x0", "n0")
    return s.select("experiment", "arm", F.when(F.col("has_control"), lift).alias("lift_pct")
                    ).orderBy("experiment", "arm")


def relative_lift(x1: str, n1: str, x0: str, n0: str):
    """``100*(r1/r0 - 1)`` to 2 places for counts x of n; NULL when a rate or r0's inverse is."""
    a, b, c, d = (F.col(x).cast("decimal(19,0)") for x in (x1, n1, x0, n0))
    return F.when((b > 0) & (d > 0) & (c > 0), ratio(a * d - c * b, b * c, 2, scale=100))


def ab_arm_daily_lift(funnel: DataFrame) -> DataFrame:
    """Each arm's lift over control per day and up to that day, with a z-test on the latter.

    Control's cumulative counts include its days without a row of the arm, and the other way
    round. Lift and test are NULL where control has no rows or a rate is undefined.
    """
    rows = assignments(funnel, keep=["install_date", "installs", "payments"])
    days = (rows.groupBy(F.col("install_date").alias("dt"), "experiment", "arm")
            .agg(F.sum("installs").alias("installs"), F.sum("payments").alias("payments")))
    control = F.col("arm") == CONTROL
    day = Window.partitionBy("experiment", "dt")
    so_far = (Window.partitionBy("experiment").orderBy("dt")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    own = (Window.partitionBy("experiment", "arm").orderBy("dt")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for name in ("installs", "payments"):
        days = (days.withColumn(f"{name}_0", F.max(F.when(control, F.col(name))).over(day))
                .withColumn(f"cum_{name}_0", F.sum(F.when(control, F.col(name))).over(so_far))
                .withColumn(f"cum_{name}", F.sum(name).over(own)))
    x1, n1, x0, n0 = (F.col(f"cum_{x}").cast("double") for x in
                      ("payments", "installs", "payments_0", "installs_0"))
    p = F.try_divide(x1 + x0, n1 + n0)
    var = p * (1 - p) * (F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n0))
    z = F.when(var > 0, F.try_divide(F.try_divide(x1, n1) - F.try_divide(x0, n0), F.sqrt(var)))
    return days.where(~control).select(
        "dt", "experiment", "arm", "installs", "payments",
        relative_lift("payments", "installs", "payments_0", "installs_0").alias("lift_pct"),
        "cum_installs", "cum_payments",
        relative_lift("cum_payments", "cum_installs", "cum_payments_0", "cum_installs_0")
        .alias("cum_lift_pct"), F.round(z, 3).alias("z"),
        F.round(normal_two_sided_p(z), 4).alias("p_value"))


def ab_history(funnel: DataFrame, as_of, active_days: int = 7) -> DataFrame:
    """Every experiment ever assigned: first and last dates, still active, best arm.

    Aggregates per (experiment, arm) first, so the per-experiment step works
    on a few rows each.  The best arm has the highest unrounded payment rate
    among arms with installs; ties go to the alphabetically first arm.
    """
    from growthlens.functions.dates import lookback_start
    from growthlens.config import resolve_as_of

    as_of = resolve_as_of(None, as_of)
    f = funnel.where(F.col("test_bucket").isNotNull())
    a = assignments(f, keep=["install_date", "installs", "payments"])
    per_arm = a.groupBy("experiment", "arm").agg(
        F.min("install_date").alias("first_date"), F.max("install_date").alias("last_date"),
        F.sum("installs").alias("installs"), F.sum("payments").alias("payments"))
    pr = F.col("payments").cast("double") / F.col("installs").cast("double")
    order = F.when(F.col("installs") > 0, F.struct((-pr).alias("neg_rate"), F.col("arm")))
    return per_arm.groupBy("experiment").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.min(order).alias("best"),
    ).select("experiment", "first_date", "last_date",
             (F.col("last_date") >= F.lit(lookback_start(as_of, active_days))).alias("active"),
             F.col("best.arm").alias("best_arm")).orderBy("experiment")


def ab_sample_ratio_check(summary: DataFrame, threshold: float = 0.001) -> DataFrame:
    """Sample ratio mismatch: chi-square test of equal installs across an experiment's arms."""
    per = summary.groupBy("experiment").agg(
        F.count("arm").cast("int").alias("arms"), F.sum("installs").alias("installs"),
        F.sum(F.col("installs").cast("double") * F.col("installs").cast("double")).alias("sq"))
    arms = F.col("arms").cast("double")
    total = F.col("installs").cast("double")
    # sum (n_i - N/k)^2 / (N/k) = k * sum n_i^2 / N - N
    chi2 = F.when(F.col("installs") > 0, arms * F.col("sq") / total - total)
    df = (F.col("arms") - 1).cast("int")
    return (per.where(F.col("arms") >= 2)
            .select("experiment", "arms", "installs", chi2.alias("chi2"), df.alias("df"))
            .withColumn("p_value", F.when(F.col("chi2").isNotNull(),
                                          F.least(F.lit(1.0), F.greatest(F.lit(0.0), chi2_sf(F.greatest(F.col("chi2"), F.lit(0.0)), F.col("df"))))))
            .withColumn("mismatch", F.col("p_value") < F.lit(threshold))
            .orderBy("experiment"))


def _beat_probability(a1: float, b1: float, a0: float, b0: float, points: int = 20001) -> float:
    """P(X1 > X0) for independent Beta(a1, b1) and Beta(a0, b0), by quadrature on a grid."""
    def moments(a, b):
        m = a / (a + b)
        return m, math.sqrt(a * b / ((a + b) ** 2 * (a + b + 1)))

    m1, s1 = moments(a1, b1)
    m0, s0 = moments(a0, b0)
    lo = max(0.0, min(m1 - 14 * s1, m0 - 14 * s0))
    hi = min(1.0, max(m1 + 14 * s1, m0 + 14 * s0))
    x = np.linspace(lo, hi, points)
    inner = x[1:-1]

    def density(a, b):
        logc = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
        d = np.zeros_like(x)
        d[1:-1] = np.exp(logc + (a - 1) * np.log(inner) + (b - 1) * np.log1p(-inner))
        if lo == 0.0:
            d[0] = b if a == 1 else 0.0
        if hi == 1.0:
            d[-1] = a if b == 1 else 0.0
        return d

    d1, d0 = density(a1, b1), density(a0, b0)
    dx = x[1] - x[0]
    cdf0 = np.concatenate([[0.0], np.cumsum((d0[1:] + d0[:-1]) * dx / 2)])
    cdf0 = cdf0 / cdf0[-1] if cdf0[-1] > 0 else cdf0
    integrand = d1 * cdf0
    total1 = np.trapezoid(d1, x)
    p = float(np.trapezoid(integrand, x) / total1) if total1 > 0 else float("nan")
    return min(1.0, max(0.0, p))


def _bayes_batches(batches):
    for pdf in batches:
        probs = [
            _beat_probability(1.0 + x, 1.0 + n - x, 1.0 + x0, 1.0 + n0 - x0)
            for x, n, x0, n0 in zip(pdf["payments"], pdf["installs"], pdf["x0"], pdf["n0"])
        ]
        yield pd.DataFrame({"experiment": pdf["experiment"], "arm": pdf["arm"],
                            "prob_to_beat": pd.Series(probs, dtype="float64")})


def ab_bayes_prob_to_beat(summary: DataFrame) -> DataFrame:
    """Posterior probability that each arm's payment rate beats control's, and expected lift.

    Rates get uniform Beta(1, 1) priors.  The probability is a numeric
    integral per arm, run by ``mapInPandas`` over the per-arm summary (one row
    per experiment and arm, so it stays small as the funnel grows).  The
    expected lift is ``100*(E[p1]/E[p0] - 1)`` in closed form.  Arms with more
    payments than installs are left out.
    """
    s = (_with_control(summary)
         .where(F.col("has_control") & (F.col("arm") != CONTROL))
         .where((F.col("payments") <= F.col("installs")) & (F.col("x0") <= F.col("n0")))
         .where(F.col("payments").isNotNull() & F.col("installs").isNotNull()))
    probs = s.select("experiment", "arm", "payments", "installs", "x0", "n0").mapInPandas(
        _bayes_batches, "experiment int, arm string, prob_to_beat double")
    mean1 = (F.col("payments") + 1).cast("double") / (F.col("installs") + 2).cast("double")
    mean0 = (F.col("x0") + 1).cast("double") / (F.col("n0") + 2).cast("double")
    lift = s.select("experiment", "arm",
                    (F.lit(100.0) * (mean1 / mean0 - F.lit(1.0))).alias("expected_lift_pct"))
    return probs.join(lift, ["experiment", "arm"]).orderBy("experiment", "arm")


def ab_revenue_by_arm(acquisitions: DataFrame, payments: DataFrame, as_of,
                      window_days: int = 30) -> DataFrame:
    """Arms compared on revenue per installed user in the first ``window_days`` after install.

    Users are assigned from their first install (earliest ``install_ts``;
    ties to the smallest ``test_bucket``, NULL last).  Payments are reduced to
    per-user daily revenue before the range join, so a heavy payer adds at
    most one row per day, and the join key stays ``user_id``.
    """
    from growthlens.config import resolve_as_of
    from growthlens.functions.dates import lookback_start

    as_of = resolve_as_of(None, as_of)
    first = acquisitions.groupBy("user_id").agg(F.min(F.struct(
        "install_ts", F.col("test_bucket").isNull().alias("tb_null"), "test_bucket")).alias("f"))
    users = (first.select("user_id", F.to_date("f.install_ts").alias("install_date"),
                          F.col("f.test_bucket").alias("test_bucket"))
             .where(F.col("install_date") <= F.lit(lookback_start(as_of, window_days))))
    assigned = assignments(users.where(F.col("test_bucket").isNotNull()),
                           keep=["user_id", "install_date"])
    daily = (payments.where(is_billable()).dropDuplicates(["payment_id"])
             .groupBy("user_id", F.to_date("created_at_ist").alias("dt"))
             .agg(F.sum(F.expr("amount div 100")).alias("revenue")))
    window_rev = (users.select("user_id", "install_date").join(daily, "user_id")
                  .where(F.col("dt").between(F.col("install_date"),
                                             F.date_add("install_date", window_days)))
                  .groupBy("user_id").agg(F.sum("revenue").alias("revenue")))
    joined = assigned.join(window_rev, "user_id", "left")
    out = joined.groupBy("experiment", "arm").agg(
        F.count("user_id").alias("users"),
        F.count("revenue").alias("payers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("revenue"))
    return out.select("experiment", "arm", "users", "payers", "revenue",
                      ratio("revenue", "users", 2).alias("arpu")).orderBy("experiment", "arm")


# DuckDB reference SQL.  The unnest: element k of the JSON array (0-based).
_ASSIGN_SQL = """
WITH src AS (
  SELECT *, CASE WHEN json_valid(test_bucket)
                 THEN CASE WHEN json_type(test_bucket::JSON) = 'ARRAY' THEN test_bucket::JSON END
            END AS tb
  FROM funnel WHERE install_date >= DATE '$as_of' - $days
), assigned AS (
  SELECT src.*, k::INT AS experiment, json_extract_string(tb, '$[' || k || ']') AS arm
  FROM src, range(0, json_array_length(tb)::BIGINT) AS r(k)
  WHERE tb IS NOT NULL
)
"""


def _assign_sql(days: int) -> str:
    return _ASSIGN_SQL.replace("$days", str(days))


AB_EXPERIMENT_SUMMARY_SQL = _assign_sql(90) + f"""
SELECT experiment, arm, {', '.join(f'sum({c})::BIGINT AS {c}' for c in SUMMARY_COUNTS)},
       {rate_sql('sum(payments)', 'sum(installs)')} AS cvr
FROM assigned WHERE arm IN ('CONTROL', 'A', 'B', 'C')
GROUP BY 1, 2 ORDER BY 1, 2
"""

AB_DAILY_TREND_SQL = _assign_sql(30) + f"""
SELECT install_date AS dt, experiment, arm,
       {rate_sql('sum(payments)', 'sum(installs)')} AS cvr
FROM assigned WHERE arm IN ('CONTROL', 'A', 'B', 'C')
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

ARMS_VS_CONTROL_SQL = f"""
WITH s AS ({AB_EXPERIMENT_SUMMARY_SQL.replace('ORDER BY 1, 2', '')}),
e AS (
  SELECT *,
    (max(cvr::DECIMAL(18,2)) OVER (PARTITION BY experiment)
     - min(cvr::DECIMAL(18,2)) OVER (PARTITION BY experiment))::DOUBLE AS spread,
    max(CASE WHEN arm = 'CONTROL' THEN cvr::DECIMAL(18,2) END) OVER (PARTITION BY experiment) AS ctl
  FROM s
)
SELECT experiment, arm, {', '.join(SUMMARY_COUNTS)}, cvr, spread,
  CASE WHEN arm <> 'CONTROL' THEN (cvr::DECIMAL(18,2) - ctl)::DOUBLE END AS delta_pp,
  CASE WHEN arm = 'CONTROL' OR cvr IS NULL OR ctl IS NULL THEN NULL
       WHEN cvr::DECIMAL(18,2) - ctl > 0 THEN 'winner' ELSE 'loser' END AS verdict,
  CASE WHEN spread >= 0.5 THEN 'high' WHEN spread >= 0.2 THEN 'medium'
       WHEN spread IS NOT NULL THEN 'low' END AS impact
FROM e ORDER BY experiment, arm
"""

_SPREADS_SQL = f"""
WITH s AS ({AB_EXPERIMENT_SUMMARY_SQL.replace('ORDER BY 1, 2', '')}),
sp AS (
  SELECT experiment, (max(cvr::DECIMAL(18,2)) - min(cvr::DECIMAL(18,2)))::DOUBLE AS spread
  FROM s GROUP BY 1
)
"""

AB_RANKING_SQL = _SPREADS_SQL + """
SELECT (row_number() OVER (ORDER BY spread DESC NULLS LAST, experiment))::INT AS rank,
       experiment, spread
FROM sp ORDER BY rank
"""

AB_IMPACT_KPIS_SQL = _SPREADS_SQL + f"""
, t AS (
  SELECT *, CASE WHEN spread >= 0.5 THEN 'high' WHEN spread >= 0.2 THEN 'medium'
                 WHEN spread IS NOT NULL THEN 'low' END AS tier,
         round(spread * 100)::BIGINT AS cents
  FROM sp
)
SELECT count(*)::BIGINT AS experiments,
  count(*) FILTER (WHERE tier = 'high')::BIGINT AS high_count,
  count(*) FILTER (WHERE tier = 'medium')::BIGINT AS medium_count,
  count(*) FILTER (WHERE tier = 'low')::BIGINT AS low_count,
  coalesce({ratio_sql("sum(cents) FILTER (WHERE tier = 'medium')",
                      "100 * count(*) FILTER (WHERE tier = 'medium')", 2)}, 0.0) AS avg_medium_spread,
  coalesce({ratio_sql("sum(cents) FILTER (WHERE tier = 'low')",
                      "100 * count(*) FILTER (WHERE tier = 'low')", 2)}, 0.0) AS avg_low_spread,
  arg_min(experiment, (-spread, experiment)) FILTER (WHERE tier = 'high') AS top_experiment,
  max(spread) FILTER (WHERE tier = 'high') AS top_spread
FROM t
"""

AB_CVR_MATRIX_SQL = f"""
WITH s AS ({AB_EXPERIMENT_SUMMARY_SQL.replace('ORDER BY 1, 2', '')})
SELECT experiment,
  {', '.join(f"CASE WHEN count(*) FILTER (WHERE arm = '{a}') = 0 THEN 0.0 ELSE max(cvr) FILTER (WHERE arm = '{a}') END AS \"{a}\"" for a in ARMS)}
FROM s GROUP BY 1 ORDER BY 1
"""

AB_LIFT_SQL = f"""
WITH s AS ({AB_EXPERIMENT_SUMMARY_SQL.replace('ORDER BY 1, 2', '')}),
c AS (SELECT experiment, payments AS x0, installs AS n0 FROM s WHERE arm = 'CONTROL')
SELECT s.experiment, s.arm,
  CASE WHEN c.experiment IS NOT NULL AND s.installs > 0 AND c.n0 > 0 AND c.x0 > 0
       THEN {ratio_sql('s.payments * c.n0 - c.x0 * s.installs', 's.installs * c.x0', 2, 100)} END AS lift_pct
FROM s LEFT JOIN c USING (experiment)
WHERE s.arm <> 'CONTROL' ORDER BY 1, 2
"""

_TREND_BODY = AB_DAILY_TREND_SQL.replace("ORDER BY 1, 2, 3", "")

AB_COVERAGE_SQL = f"""
WITH t AS ({_TREND_BODY})
SELECT count(DISTINCT experiment) AS experiments, min(dt) AS first_date, max(dt) AS last_date
FROM t
"""

AB_TREND_MATRIX_SQL = f"""
WITH t AS ({_TREND_BODY}),
e AS (SELECT * FROM t WHERE experiment = (SELECT min(experiment) FROM t))
SELECT dt, {', '.join(f"max(cvr) FILTER (WHERE arm = '{a}') AS \"{a}\"" for a in ARMS)}
FROM e GROUP BY dt ORDER BY dt
"""

AB_FUNNEL_BREAKDOWN_SQL = f"""
WITH s AS ({AB_EXPERIMENT_SUMMARY_SQL.replace('ORDER BY 1, 2', '')}),
top AS (
  SELECT experiment FROM (
    SELECT experiment, (max(cvr::DECIMAL(18,2)) - min(cvr::DECIMAL(18,2)))::DOUBLE AS spread
    FROM s GROUP BY 1) ORDER BY spread DESC NULLS LAST, experiment LIMIT 1
),
e AS (SELECT s.* FROM s JOIN top USING (experiment)),
steps AS (
  {' UNION ALL '.join(f"SELECT {i + 1} AS step_no, '{c}' AS step, arm, {c} AS n FROM e"
                      for i, c in enumerate(SUMMARY_COUNTS))}
)
SELECT step_no::INT AS step_no, step,
  {', '.join(f"coalesce(sum(n) FILTER (WHERE arm = '{a}'), 0)::BIGINT AS \"{a}\"" for a in ARMS)}
FROM steps GROUP BY 1, 2 ORDER BY 1
"""

AB_HISTORY_SQL = _assign_sql(100000).replace(
    "WHERE install_date >= DATE '$as_of' - 100000", "") + """
, per_arm AS (
  SELECT experiment, arm, min(install_date) AS first_date, max(install_date) AS last_date,
         sum(installs) AS installs, sum(payments) AS payments
  FROM assigned WHERE arm IN ('CONTROL', 'A', 'B', 'C') GROUP BY 1, 2
), best AS (
  SELECT experiment, arm AS best_arm FROM (
    SELECT experiment, arm, row_number() OVER (PARTITION BY experiment
        ORDER BY payments::DOUBLE / installs DESC, arm) AS rn
    FROM per_arm WHERE installs > 0) WHERE rn = 1
)
SELECT p.experiment, min(first_date) AS first_date, max(last_date) AS last_date,
  max(last_date) >= DATE '$as_of' - 7 AS active, any_value(b.best_arm) AS best_arm
FROM per_arm p LEFT JOIN best b USING (experiment)
GROUP BY 1 ORDER BY 1
"""

AB_SIGNIFICANCE_SQL = f"""
WITH s AS ({AB_EXPERIMENT_SUMMARY_SQL.replace('ORDER BY 1, 2', '')}),
c AS (SELECT experiment, payments::DOUBLE AS x0, installs::DOUBLE AS n0 FROM s WHERE arm = 'CONTROL'),
j AS (
  SELECT s.experiment, s.arm, s.payments::DOUBLE AS x1, s.installs::DOUBLE AS n1, c.x0, c.n0
  FROM s JOIN c USING (experiment) WHERE s.arm <> 'CONTROL'
), v AS (
  SELECT *, (x1 + x0) / (n1 + n0) AS p FROM j WHERE n1 > 0 AND n0 > 0
), z AS (
  SELECT experiment, arm, (x1 / n1 - x0 / n0) / sqrt(p * (1 - p) * (1 / n1 + 1 / n0)) AS z
  FROM v WHERE p * (1 - p) * (1 / n1 + 1 / n0) > 0
), za AS (
  SELECT *, abs(z) / sqrt(2.0) AS a FROM z
), pv AS (
  SELECT experiment, arm, z, CASE WHEN a < 1e-5 THEN 1 - 2 * a / sqrt(pi()) ELSE
    a * exp(-a * a) / pi() * (1 / (2 * a * a) + list_sum(list_transform(range(1, 13),
      lambda n: exp(-n * n / 4.0) / (n * n / 4.0 + a * a))))
    - CASE WHEN a < 2 * pi() THEN 2 / (exp(4 * pi() * a) - 1) ELSE 0 END END AS p_value FROM za
)
SELECT j.experiment, j.arm, round(pv.z, 3) AS z, round(pv.p_value, 4) AS p_value,
  round(pv.p_value, 4) < 0.05 AS significant
FROM j LEFT JOIN pv USING (experiment, arm) ORDER BY 1, 2
"""

AB_REVENUE_BY_ARM_SQL = f"""
WITH first AS (
  SELECT user_id, install_ts::DATE AS install_date, test_bucket FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY install_ts, test_bucket IS NULL, test_bucket) AS rn
    FROM acquisitions) WHERE rn = 1 AND install_ts::DATE + 30 <= DATE '$as_of'
), src AS (
  SELECT *, CASE WHEN json_valid(test_bucket)
                 THEN CASE WHEN json_type(test_bucket::JSON) = 'ARRAY' THEN test_bucket::JSON END
            END AS tb FROM first
), assigned AS (
  SELECT user_id, install_date, k::INT AS experiment,
         json_extract_string(tb, '$[' || k || ']') AS arm
  FROM src, range(0, json_array_length(tb)::BIGINT) AS r(k) WHERE tb IS NOT NULL
), pay AS (
  SELECT DISTINCT * FROM payments WHERE status IN ('SUCCESS', 'REFUNDED')
    AND (payment_method IS NULL OR payment_method <> 'ADMIN_GRANT') AND amount > 100
), rev AS (
  SELECT f.user_id, sum(p.amount // 100) AS revenue
  FROM first f JOIN pay p ON p.user_id = f.user_id
    AND p.created_at_ist::DATE BETWEEN f.install_date AND f.install_date + 30
  GROUP BY 1
)
SELECT experiment, arm, count(*) AS users, count(rev.revenue) AS payers,
  coalesce(sum(rev.revenue), 0)::BIGINT AS revenue,
  {ratio_sql('coalesce(sum(rev.revenue), 0)', 'count(*)', 2)} AS arpu
FROM assigned LEFT JOIN rev USING (user_id)
WHERE arm IN ('CONTROL', 'A', 'B', 'C') GROUP BY 1, 2 ORDER BY 1, 2
"""
