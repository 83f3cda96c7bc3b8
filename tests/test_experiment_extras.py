import math
import random

import numpy as np
import pytest
from growthlens.operators import cohorts as co
from growthlens.operators import experiments as ex
from growthlens.operators import subscriptions as sb
from growthlens.plans import cohort_jobs as cj
from growthlens.plans import funnel_jobs as fj
from growthlens.plans import payment_jobs as pj

from compare import assert_same, duck_rows


CASES = [
    (fj.ab_coverage, ex.AB_COVERAGE_SQL),
    (fj.ab_trend_matrix, ex.AB_TREND_MATRIX_SQL),
    (fj.ab_funnel_breakdown, ex.AB_FUNNEL_BREAKDOWN_SQL),
    (fj.ab_history, ex.AB_HISTORY_SQL),
    (fj.ab_significance, ex.AB_SIGNIFICANCE_SQL),
    (fj.ab_revenue_by_arm, ex.AB_REVENUE_BY_ARM_SQL),
    (pj.retention_curves, sb.RETENTION_CURVES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir, as_of="2026-03-05"), tables_dir, sql)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_cohort_month_kpis(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    for job, sql in [(cj.cohort_month_conversion, co.COHORT_MONTH_CONVERSION_SQL),
                     (cj.cohort_engagement_kpis, co.COHORT_ENGAGEMENT_KPIS_SQL)]:
        assert_same(job(spark, tables_dir, as_of="2026-03-05"), tables_dir,
                    sql.replace("$month", "2026-01-01"))
        assert_same(job(spark, tables_dir, as_of="2026-03-05", month="2025-12"), tables_dir,
                    sql.replace("$month", "2025-12-01"))


def test_coverage_with_range(spark, sf_mid):
    got = fj.ab_coverage(spark, sf_mid, as_of="2026-03-05", start="2026-02-20", end="2026-02-28")
    sql = ex.AB_COVERAGE_SQL.replace("FROM t\n", "FROM t WHERE dt BETWEEN DATE '2026-02-20' AND DATE '2026-02-28'\n")
    assert_same(got, sf_mid, sql)
    empty = fj.ab_coverage(spark, sf_mid, as_of="2026-03-05", start="2030-01-01", end="2030-01-02")
    assert [tuple(r) for r in empty.collect()] == [(0, None, None)]


def test_unknown_experiment_gives_no_rows(spark, sf_mid):
    assert fj.ab_funnel_breakdown(spark, sf_mid, as_of="2026-03-05", experiment=9999).count() == 0
    assert fj.ab_trend_matrix(spark, sf_mid, as_of="2026-03-05", experiment=9999).count() == 0


def _chi2_sf_reference(x, k):
    # Series of the regularised upper incomplete gamma Q(k/2, x/2).
    a, y = k / 2.0, x / 2.0
    if y == 0:
        return 1.0
    term = 1.0 / a
    total = term
    n = 1
    while term > 1e-17 * total:
        term *= y / (a + n)
        total += term
        n += 1
    p = total * math.exp(-y + a * math.log(y) - math.lgamma(a))
    return 1.0 - p


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_sample_ratio_check_against_python(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {r["experiment"]: r for r in fj.ab_sample_ratio_check(spark, tables_dir, as_of="2026-03-05").collect()}
    _, rows = duck_rows(tables_dir, ex.AB_EXPERIMENT_SUMMARY_SQL)
    per = {}
    for e, arm, installs, *_ in rows:
        per.setdefault(e, []).append(installs or 0)
    expected = {e: v for e, v in per.items() if len(v) >= 2}
    assert set(got) == set(expected)
    for e, v in expected.items():
        n = sum(v)
        r = got[e]
        assert r["arms"] == len(v) and r["installs"] == n and r["df"] == len(v) - 1
        if n == 0:
            assert r["chi2"] is None and r["p_value"] is None and r["mismatch"] is None
            continue
        m = n / len(v)
        chi2 = sum((x - m) ** 2 / m for x in v)
        assert r["chi2"] == pytest.approx(chi2, rel=1e-9, abs=1e-9)
        assert r["p_value"] == pytest.approx(_chi2_sf_reference(chi2, len(v) - 1), abs=1e-6)
        assert r["mismatch"] == (r["p_value"] < 0.001)


def test_bayes_probability_against_monte_carlo(spark, sf_mid):
    got = fj.ab_bayes_prob_to_beat(spark, sf_mid, as_of="2026-03-05").collect()
    _, rows = duck_rows(sf_mid, ex.AB_EXPERIMENT_SUMMARY_SQL)
    ctl = {e: (p, n) for e, arm, n, *rest in rows for p in [rest[-2]] if arm == "CONTROL"}
    arms = {(e, arm): (rest[-2], n) for e, arm, n, *rest in rows}
    rng = np.random.default_rng(7)
    assert got
    for r in got[:12]:
        x, n = arms[(r["experiment"], r["arm"])]
        x0, n0 = ctl[r["experiment"]]
        a = rng.beta(1 + x, 1 + n - x, 400_000)
        b = rng.beta(1 + x0, 1 + n0 - x0, 400_000)
        assert r["prob_to_beat"] == pytest.approx(float(np.mean(a > b)), abs=0.005)
        lift = 100 * (((1 + x) / (2 + n)) / ((1 + x0) / (2 + n0)) - 1)
        assert r["expected_lift_pct"] == pytest.approx(lift, rel=0.01, abs=1e-9)


def test_bayes_small_counts_against_monte_carlo():
    from growthlens.operators.experiments import _beat_probability
    rng = np.random.default_rng(11)
    for _ in range(20):
        x, n = random.Random(_).randint(0, 5), random.Random(_ + 100).randint(5, 40)
        x0, n0 = random.Random(_ + 7).randint(0, 5), random.Random(_ + 200).randint(5, 40)
        a = rng.beta(1 + x, 1 + n - x, 400_000)
        b = rng.beta(1 + x0, 1 + n0 - x0, 400_000)
        assert _beat_probability(1 + x, 1 + n - x, 1 + x0, 1 + n0 - x0) == pytest.approx(
            float(np.mean(a > b)), abs=0.005)
