import datetime as dt
import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from growthlens.functions.special import digamma, lgamma, trigamma
from growthlens.operators import models as md
from growthlens.plans import model_jobs as mj
from growthlens.sources.tables import SCHEMAS, load_table
from growthlens.operators.filters import lookback


def test_special_functions():
    zs = [0.01, 0.3, 1.0, 2.5, 7.0, 33.3, 1000.0, 1e6]
    rows = [{"z": z, "lg": float(lgamma([z])[0]), "dg": float(digamma([z])[0]),
             "tg": float(trigamma([z])[0])} for z in zs]
    for r in rows:
        z = r["z"]
        assert r["lg"] == pytest.approx(math.lgamma(z), rel=1e-10, abs=1e-10)
        h = 1e-5 * max(z, 1.0)
        assert r["dg"] == pytest.approx((math.lgamma(z + h) - math.lgamma(z - h)) / (2 * h),
                                        rel=1e-5, abs=1e-5)
    # psi(1) = -Euler gamma; psi1(1) = pi^2 / 6
    r1 = [r for r in rows if r["z"] == 1.0][0]
    assert r1["dg"] == pytest.approx(-0.5772156649015329, abs=1e-10)
    assert r1["tg"] == pytest.approx(math.pi ** 2 / 6, abs=1e-10)


def _loglik(groups, a, b):
    return sum(math.lgamma(x + a) + math.lgamma(n - x + b) - math.lgamma(n + a + b)
               - math.lgamma(a) - math.lgamma(b) + math.lgamma(a + b) for x, n in groups)


def test_shrinkage_fit_is_the_maximum(spark, sf_mid):
    out = mj.campaign_cvr_shrinkage(spark, sf_mid, as_of="2026-03-05")
    rows = out.collect()
    assert rows
    f = lookback(load_table(spark, sf_mid, "funnel"), "install_date", 90, "2026-03-05")
    groups = [(r["x"], r["n"]) for r in f.groupBy("tracker_campaign_name", "channel").agg(
        F.sum("payments").alias("x"), F.sum("installs").alias("n")).where("n > 0").collect()]
    a, b = rows[0]["alpha"], rows[0]["beta"]
    if a is None:
        pooled = sum(x for x, _ in groups) / sum(n for _, n in groups)
        assert all(r["shrunk_cvr"] == pytest.approx(100 * pooled) for r in rows)
        return
    best = _loglik(groups, a, b)
    for da in (0.9, 0.97, 1.03, 1.1):
        for db in (0.9, 0.97, 1.03, 1.1):
            assert _loglik(groups, a * da, b * db) <= best + 1e-6
    prior = 100 * a / (a + b)
    for r in rows:
        lo, hi = sorted([r["raw_cvr"], prior])
        assert lo - 1e-9 <= r["shrunk_cvr"] <= hi + 1e-9


def test_shrinkage_without_extra_spread_uses_pooled_rate(spark):
    # Made-up groups with identical rates: no spread beyond binomial noise.
    groups = spark.createDataFrame([(10, 100), (20, 200), (30, 300), (40, 400)], "x long, n long")
    assert md.fit_beta_binomial(groups) is None


def test_shrinkage_recovers_a_known_prior(spark):
    rng = np.random.default_rng(3)
    p = rng.beta(4.0, 36.0, 400)
    n = rng.integers(50, 400, 400)
    x = rng.binomial(n, p)
    groups = spark.createDataFrame([(int(a), int(b)) for a, b in zip(x, n)], "x long, n long")
    a, b = md.fit_beta_binomial(groups)
    assert a / (a + b) == pytest.approx(0.1, abs=0.01)
    assert 15 < a + b < 80


def test_trial_conversion_model_beats_practice_days(spark, sf_mid):
    scored = mj.trial_conversion_model(spark, sf_mid, as_of="2026-03-05")
    assert scored.columns == ["user_id", "label", "score", "held_out"]
    assert scored.count() == scored.select("user_id").distinct().count()
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    held = scored.where("held_out").join(
        load_table(spark, sf_mid, "trials").groupBy("user_id").agg(
            F.min("trial_practice_days").alias("pd")), "user_id")
    held = held.withColumn("label_d", F.col("label").cast("double")).withColumn(
        "pd_d", F.coalesce(F.col("pd"), F.lit(0)).cast("double"))
    if held.select("label").distinct().count() < 2:
        pytest.skip("held-out users have a single label")
    ev = BinaryClassificationEvaluator(labelCol="label_d", metricName="areaUnderROC")
    auc_model = ev.setRawPredictionCol("score").evaluate(held)
    auc_pd = ev.setRawPredictionCol("pd_d").evaluate(held)
    assert auc_model >= auc_pd - 0.01


def _plans(spark, rows):
    """Made-up paid plans: (payment, user, day, length)."""
    return spark.createDataFrame(
        [(i, user, dt.datetime.combine(day, dt.time(9)), 50000, str(days), "SUCCESS", "UPI", "NEW", "gw_a")
         for i, user, day, days in rows], SCHEMAS["payments"])


def _opens(spark, rows):
    """Made-up app opens: (user, day)."""
    return spark.createDataFrame(
        [(i, user, "app_open", *[dt.datetime.combine(day, dt.time(8))] * 2, None, None, None)
         for i, (user, day) in enumerate(rows)], SCHEMAS["activity"])


def test_churn_rows_know_only_what_came_before(spark):
    as_of = dt.date(2026, 3, 5)
    day = lambda n: as_of - dt.timedelta(days=n)
    no_trials = spark.createDataFrame([], SCHEMAS["trials"])
    plans = _plans(spark, [(1, 7, day(70), 30), (2, 7, day(36), 90), (3, 8, day(40), 30), (4, 9, day(30), 30)])
    opens = _opens(spark, [(7, day(57)), (7, day(56)), (7, day(28)), (7, day(14)), (7, day(15)),
                           (7, day(1)), (7, day(0))])
    found = {(r.payment_id, (as_of - r.decision_date).days): (r.churned, r.active_days)
             for r in md.churn_snapshots(plans, opens, no_trials, as_of).collect()}
    assert found == {(1, 56): (0, 1.0), (2, 28): (None, 0.0), (2, 0): (None, 2.0), (3, 28): (1, 0.0),
                     (4, 28): (None, 0.0)}


def test_churn_model_finds_users_who_stopped(spark):
    as_of, rng = dt.date(2026, 3, 5), np.random.default_rng(5)
    plans, opens = [], []
    for user in range(300):
        start = as_of - dt.timedelta(days=int(rng.integers(31, 200)))
        keen = user % 2 == 0
        while start < as_of:
            plans.append((len(plans), user, start, 30))
            opens += [(user, start + dt.timedelta(days=n)) for n in range(30) if rng.random() < (0.6 if keen else 0.1)]
            start += dt.timedelta(days=30)
            if not keen:
                break
    scored = md.churn_risk_model(_plans(spark, plans), _opens(spark, opens),
                                 spark.createDataFrame([], SCHEMAS["trials"]), as_of)
    mean = lambda rows: np.mean([r.churn_score for r in rows])
    held = scored.where("held_out and churned is not null").collect()
    assert mean([r for r in held if r.churned]) > mean([r for r in held if not r.churned]) + 0.3
    running = scored.where(F.col("decision_date") == F.lit(as_of)).collect()
    assert running and all(r.churned is None and r.period_end > as_of for r in running)


def test_churn_scores_of_given_plans(spark, sf_mid):
    out = mj.churn_risk_model(spark, sf_mid, as_of="2026-03-05")
    assert out.count() == out.select("payment_id", "decision_date").distinct().count()
    assert out.where("churn_score is null or churn_score < 0 or churn_score > 1").count() == 0
    assert out.where("decision_date >= period_end").count() == 0
