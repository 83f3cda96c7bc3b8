"""Statistical models: empirical-Bayes shrinkage of campaign conversion, trial
conversion scoring and subscriber churn risk.

Fitting runs as Spark jobs: each Newton step of the beta-binomial fit sums
the likelihood, gradient and Hessian over the per-campaign table in
Arrow-batched tasks (only six numbers return to the driver), and the
classifiers are Spark ML pipelines trained on distributed feature tables.
"""

from __future__ import annotations

import datetime as _dt
import math
import sys

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.config import resolve_as_of
from growthlens.functions import special
from growthlens.functions.shipping import ship_by_value
from growthlens.functions.special import digamma, lgamma, trigamma
from growthlens.operators.cohorts import with_conversion
from growthlens.operators.engagement import event_days
from growthlens.operators.filters import is_paid_plan, lookback
from growthlens.operators.ingest import first_acquisitions

ship_by_value(sys.modules[__name__], special)

# Beyond this prior strength the data show no extra-binomial spread: the
# likelihood keeps rising toward alpha + beta = infinity (no finite maximum).
_MAX_PRIOR_STRENGTH = 1e9


_STEP_SCHEMA = "ll double, ga double, gb double, haa double, hbb double, hab double"


def _beta_binomial_partials(a: float, b: float):
    """Per-batch sums of the log-likelihood, gradient and Hessian at (a, b)."""
    def run(batches):
        for pdf in batches:
            x = pdf["x"].to_numpy(dtype="float64")
            n = pdf["n"].to_numpy(dtype="float64")
            if len(x) == 0:
                continue
            ab = a + b
            ll = (lgamma(x + a) + lgamma(n - x + b) - lgamma(n + ab)
                  - lgamma(np.full_like(x, a)) - lgamma(np.full_like(x, b))
                  + lgamma(np.full_like(x, ab)))
            cg = digamma(np.full_like(x, ab)) - digamma(n + ab)
            ch = trigamma(np.full_like(x, ab)) - trigamma(n + ab)
            yield pd.DataFrame({
                "ll": [ll.sum()],
                "ga": [(digamma(x + a) - digamma(np.full_like(x, a)) + cg).sum()],
                "gb": [(digamma(n - x + b) - digamma(np.full_like(x, b)) + cg).sum()],
                "haa": [(trigamma(x + a) - trigamma(np.full_like(x, a)) + ch).sum()],
                "hbb": [(trigamma(n - x + b) - trigamma(np.full_like(x, b)) + ch).sum()],
                "hab": [ch.sum()]})
    return run


def _beta_binomial_step(groups: DataFrame, a: float, b: float):
    """Log-likelihood, gradient and Hessian at (a, b): partial sums per task, then one total."""
    parts = groups.mapInPandas(_beta_binomial_partials(a, b), _STEP_SCHEMA)
    return parts.agg(*[F.sum(c).alias(c) for c in
                       ["ll", "ga", "gb", "haa", "hbb", "hab"]]).first()


def fit_beta_binomial(groups: DataFrame, max_iter: int = 60, tol: float = 1e-7):
    """Maximum-likelihood (alpha, beta) of a beta-binomial over rows ``(x, n)``; None if unbounded.

    Newton's method in (log alpha, log beta) with step halving; starts from
    the method-of-moments estimate.
    """
    m = groups.agg(F.sum("x").alias("sx"), F.sum("n").alias("sn"),
                   F.avg(F.col("x") / F.col("n")).alias("mr"),
                   F.var_pop(F.col("x") / F.col("n")).alias("vr"),
                   F.avg(F.lit(1.0) / F.col("n")).alias("inv_n"), F.count(F.lit(1)).alias("k")).first()
    if not m["k"] or not m["sn"] or m["sx"] in (0, m["sn"]):
        return None
    mu = min(max(m["mr"], 1e-6), 1 - 1e-6)
    extra = (m["vr"] or 0.0) - mu * (1 - mu) * (m["inv_n"] or 0.0)
    strength = mu * (1 - mu) / extra - 1 if extra > 0 else 100.0
    strength = min(max(strength, 1e-2), 1e6)
    u, v = math.log(mu * strength), math.log((1 - mu) * strength)
    step = _beta_binomial_step(groups, math.exp(u), math.exp(v))
    for _ in range(max_iter):
        a, b = math.exp(u), math.exp(v)
        gu, gv = a * step["ga"], b * step["gb"]
        huu = a * a * step["haa"] + gu
        hvv = b * b * step["hbb"] + gv
        huv = a * b * step["hab"]
        det = huu * hvv - huv * huv
        if huu < 0 and det > 0:
            du, dv = -(hvv * gu - huv * gv) / det, -(huu * gv - huv * gu) / det
        else:
            du, dv = 0.1 * gu / (abs(gu) + abs(gv) + 1e-12), 0.1 * gv / (abs(gu) + abs(gv) + 1e-12)
        scale = 1.0
        while True:
            nu, nv = u + scale * du, v + scale * dv
            nu, nv = min(nu, 50.0), min(nv, 50.0)
            trial = _beta_binomial_step(groups, math.exp(nu), math.exp(nv))
            if trial["ll"] >= step["ll"] - 1e-12 or scale < 1e-4:
                break
            scale /= 2
        moved = abs(nu - u) + abs(nv - v)
        u, v, step = nu, nv, trial
        if math.exp(u) + math.exp(v) > _MAX_PRIOR_STRENGTH:
            return None
        if moved < tol:
            return math.exp(u), math.exp(v)
    raise RuntimeError(f"the beta prior had not settled after {max_iter} steps")


def campaign_cvr_shrinkage(funnel: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Campaign conversion shrunk toward a fitted beta prior (empirical Bayes).

    ``shrunk_cvr = 100 (x + alpha) / (n + alpha + beta)``: small campaigns move
    toward the prior mean, large ones keep their own rate.  When the data
    show no spread beyond binomial noise there is no finite maximum; then
    alpha and beta are NULL and every campaign gets the pooled rate.
    """
    f = lookback(funnel, "install_date", days, as_of)
    groups = (f.groupBy(F.col("tracker_campaign_name").alias("campaign"), "channel")
              .agg(F.sum("installs").alias("n"), F.sum("payments").alias("x"))
              .where(F.col("n") > 0)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Late rows can give a group more payments than installs, which no rate explains.
        fitted = fit_beta_binomial(groups.where("x <= n").select("x", "n"))
        pooled = groups.agg(F.sum("x") / F.sum("n")).first()[0]
    finally:
        groups.unpersist()
    if fitted is None:
        a = b = None
        shrunk = F.lit(100.0 * pooled if pooled is not None else None).cast("double")
    else:
        a, b = fitted
        shrunk = F.lit(100.0) * (F.col("x") + F.lit(a)) / (F.col("n") + F.lit(a + b))
    out = groups.select(
        "campaign", "channel", F.col("n").alias("installs"), F.col("x").alias("payments"),
        (F.lit(100.0) * F.col("x") / F.col("n")).alias("raw_cvr"), shrunk.alias("shrunk_cvr"),
        F.lit(a).cast("double").alias("alpha"), F.lit(b).cast("double").alias("beta"))
    return out.orderBy(F.desc("shrunk_cvr"), "campaign", "channel")


def _norm(col):
    return F.coalesce(F.lower(F.trim(F.col(col))), F.lit("unknown"))


def trial_features(trials: DataFrame, acquisitions: DataFrame, payments: DataFrame, as_of,
                   within_days: int = 14, holdout_days: int = 28) -> DataFrame:
    """One row per eligible trial user: label, model features and the ``held_out`` flag.

    Users are the distinct trial users (first row by trial date) whose
    conversion window has closed at ``as_of``; the last ``holdout_days``
    eligible trial days are held out.
    """
    as_of = resolve_as_of(None, as_of)
    last = as_of - _dt.timedelta(days=within_days)
    cutoff = last - _dt.timedelta(days=holdout_days - 1)
    cols = [c for c in trials.columns if c != "user_id"]
    first_trial = (trials.groupBy("user_id")
                   .agg(F.min(F.struct("trial_payment_date", *[c for c in cols
                                                               if c != "trial_payment_date"]))
                        .alias("t"))
                   .select("user_id", "t.*")
                   .where(F.col("trial_payment_date") <= F.lit(last)))
    labelled = with_conversion(first_trial, payments, within_days)
    acq = first_acquisitions(acquisitions)
    return labelled.join(acq, "user_id", "left").select(
        "user_id", "trial_payment_date", F.col("converted").cast("int").alias("label"),
        F.coalesce(F.col("trial_practice_days"), F.lit(0)).cast("double").alias("practice_days"),
        F.col("trial_practice_days").isNull().cast("double").alias("practice_missing"),
        *[F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0))).alias(c)
          for c in ["d0_lesson_count", "d1_lesson_count", "d2_lesson_count"]],
        F.coalesce((F.col("trial_green_cohort_users") == "Yes").cast("double"),
                   F.lit(0.0)).alias("green"),
        _norm("channel").alias("channel"), _norm("lang").alias("lang"),
        _norm("device_os").alias("device_os"),
        F.log1p(F.coalesce(F.col("installs_seen"), F.lit(0))).alias("reinstalls"),
        F.log1p(F.greatest(F.coalesce(F.datediff("trial_payment_date", "install_date"), F.lit(0)),
                           F.lit(0))).alias("days_to_trial"),
        F.coalesce(F.col("trial_practice_days"), F.lit(-1)).cast("string").alias("practice_level"),
        (F.col("trial_payment_date") >= F.lit(cutoff)).alias("held_out"))


def trial_conversion_model(trials: DataFrame, acquisitions: DataFrame, payments: DataFrame,
                           as_of, within_days: int = 14, holdout_days: int = 28,
                           folds: int = 3, seed: int = 42) -> DataFrame:
    """Score each trial user's chance of a paid plan within ``within_days`` of the trial.

    Features come from the trial summary (practice days, day 0-2 lessons,
    green flag) and the user's first install (channel, language, device,
    re-installs, days from install to trial); payments only give the label.
    Logistic regressions over several candidate feature sets (practice days
    alone among them) are compared by ``folds``-fold cross-validated AUC on
    the users before the last ``holdout_days`` eligible days; the best is
    refitted on all of them and scores everyone.  ``held_out`` marks the
    evaluation users the fit never saw.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    data = trial_features(trials, acquisitions, payments, as_of, within_days, holdout_days)
    train = data.where(~F.col("held_out")).persist(StorageLevel.MEMORY_AND_DISK)
    pipe, assembler, lr = _trial_pipeline()
    grid = ParamGridBuilder().addGrid(assembler.inputCols, list(TRIAL_FEATURE_SETS.values())).build()
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, numFolds=folds, seed=seed,
                        parallelism=len(grid),
                        evaluator=BinaryClassificationEvaluator(labelCol="label",
                                                                metricName="areaUnderROC"))
    try:
        model = cv.fit(train).bestModel
    finally:
        train.unpersist()
    scored = model.transform(data)
    return scored.select("user_id", "label", vector_to_array("probability")[1].alias("score"),
                         "held_out").orderBy("user_id")


# Candidate feature sets compared by cross-validation.
TRIAL_FEATURE_SETS = {
    "practice_days": ["practice_days"],
    "trial_summary": ["practice_days", "practice_missing", "d0_lesson_count", "d1_lesson_count",
                      "d2_lesson_count", "green"],
    "trial_summary_by_day": ["practice_missing", "d0_lesson_count", "d1_lesson_count",
                             "d2_lesson_count", "green", "practice_level_v"],
    "with_acquisition": ["practice_missing", "d0_lesson_count", "d1_lesson_count",
                         "d2_lesson_count", "green", "reinstalls", "days_to_trial",
                         "practice_level_v", "channel_v", "lang_v", "device_os_v"],
}
_TRIAL_CATEGORIES = ["practice_level", "channel", "lang", "device_os"]


def _trial_pipeline():
    cats = _TRIAL_CATEGORIES
    assembler = VectorAssembler(inputCols=TRIAL_FEATURE_SETS["practice_days"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, tol=1e-5,
                            regParam=0.1)
    pipe = Pipeline(stages=[
        StringIndexer(inputCols=cats, outputCols=[c + "_i" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[c + "_i" for c in cats], outputCols=[c + "_v" for c in cats],
                      handleInvalid="keep"),
        assembler, lr])
    return pipe, assembler, lr


CHURN_FEATURES = ["active_days", "opens", "lessons", "plan_len", "days_left", "payment_no", "green"]


def churn_snapshots(payments: DataFrame, activity: DataFrame, trials: DataFrame, as_of,
                    grace_days: int = 7, window_days: int = 14, every_days: int = 28) -> DataFrame:
    """Running paid plans as they stood at `as_of` and every `every_days` before.

    A row describes one plan on one ``decision_date`` by what was known then: app use in the
    `window_days` before it, days left, plan length, payments so far and the trial's green flag.
    Plans renewed by then are left out. ``churned`` is 0 if another paid plan starts by
    `grace_days` after the end, 1 if none does, and null while that is open at `as_of`.
    """
    if window_days > every_days:
        raise ValueError("window_days must not exceed every_days")
    as_of = resolve_as_of(None, as_of)
    today = F.lit(as_of)
    length = F.expr("try_cast(trim(duration) AS INT)")
    paid = payments.where(is_paid_plan() & (F.to_date("created_at_ist") <= today))
    plans = paid.dropDuplicates(["payment_id"]).select(
        "payment_id", "user_id", F.to_date("created_at_ist").alias("start"),
        F.when(length > 0, length).otherwise(30).alias("plan_days"))
    own = Window.partitionBy("user_id").orderBy("start", "payment_id")
    plans = (plans.withColumn("period_end", F.date_add("start", F.col("plan_days")))
             .withColumn("next_start", F.lead("start").over(own))
             .withColumn("payment_no", F.row_number().over(own)))
    # Decision dates are numbered backwards from as_of.
    newest = F.greatest(F.lit(0), F.floor(F.datediff(today, "period_end") / every_days) + 1)
    oldest = F.floor((F.datediff(today, "start") - 1) / every_days)
    rows = (plans.where(newest <= oldest)
            .withColumn("turn", F.explode(F.sequence(newest.cast("int"), oldest.cast("int"))))
            .withColumn("decision_date", F.date_sub(today, F.col("turn") * every_days))
            .where(F.col("next_start").isNull() | (F.col("next_start") > F.col("decision_date"))))
    limit = F.date_add("period_end", grace_days)
    churned = F.when(F.col("next_start") <= limit, 0).when(limit <= today, 1)
    # A day lies in the window of one decision date at most, so use joins by number, not by range.
    ago = F.datediff(today, "dt") - 1
    use = (event_days(activity, valid_only=True)
           .where((ago >= 0) & (ago % every_days < window_days))
           .groupBy("user_id", F.floor(ago / every_days).cast("int").alias("turn"))
           .agg(F.count("*").alias("active_days"), F.sum("app_opens").alias("opens"),
                F.sum("lessons_started").alias("lessons")))
    # A trial's green flag is known once its seven days are over.
    green = (trials.where(F.col("trial_green_cohort_users") == "Yes").groupBy("user_id")
             .agg(F.date_add(F.min("trial_payment_date"), 7).alias("green_from")))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("double")
    return rows.join(use, ["user_id", "turn"], "left").join(green, "user_id", "left").select(
        "user_id", "payment_id", "decision_date", "period_end", churned.alias("churned"),
        limit.alias("outcome_date"), count("active_days").alias("active_days"),
        F.log1p(count("opens")).alias("opens"), F.log1p(count("lessons")).alias("lessons"),
        F.log1p("plan_days").alias("plan_len"),
        F.log1p(F.datediff("period_end", "decision_date")).alias("days_left"),
        F.log1p("payment_no").alias("payment_no"),
        F.coalesce((F.col("green_from") <= F.col("decision_date")).cast("double"), F.lit(0.0))
        .alias("green"))


def churn_risk_model(payments: DataFrame, activity: DataFrame, trials: DataFrame, as_of,
                     grace_days: int = 7, window_days: int = 14,
                     holdout_days: int = 28) -> DataFrame:
    """Probability that a paid plan ends without renewal, as judged on a decision date.

    Rows are those of `churn_snapshots`; the ones dated `as_of` are the plans running now. The
    model learns from outcomes settled `holdout_days` before `as_of`; ``held_out`` marks the
    rows it never saw. Without two kinds of outcome to learn from, scores are null.
    """
    as_of = resolve_as_of(None, as_of)
    settled = F.lit(as_of - _dt.timedelta(days=holdout_days))
    data = churn_snapshots(payments, activity, trials, as_of, grace_days, window_days).withColumn(
        "held_out", F.col("outcome_date") > settled)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="churned", maxIter=100, regParam=0.01)])
    columns = ["user_id", "payment_id", "decision_date", "period_end", "churned"]
    train = data.where(F.col("churned").isNotNull() & ~F.col("held_out")).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        if train.select("churned").distinct().count() < 2:
            return data.select(*columns, F.lit(None).cast("double").alias("churn_score"), "held_out")
        model = pipe.fit(train)
    finally:
        train.unpersist()
    return model.transform(data).select(
        *columns, vector_to_array("probability")[1].alias("churn_score"), "held_out")
