import pytest

from growthlens.operators import cohorts as co
from growthlens.operators import engagement as en
from growthlens.operators import revenue as rv
from growthlens.operators import subscriptions as sb
from growthlens.plans import cohort_jobs as cj
from growthlens.plans import payment_jobs as pj

from compare import assert_same


def _month(sql, month="2026-02-01"):
    return sql.replace("$month", month)


CASES = [
    (pj.rev_daily, rv.REV_DAILY_SQL),
    (pj.mkt_revenue_daily, rv.MKT_REVENUE_DAILY_SQL),
    (pj.rev_weekly, rv.REV_WEEKLY_SQL),
    (pj.rev_payment_method, rv.REV_PAYMENT_METHOD_SQL),
    (pj.rev_by_type, rv.REV_BY_TYPE_SQL),
    (pj.rev_success_rate, rv.REV_SUCCESS_RATE_SQL),
    (pj.rev_providers, rv.REV_PROVIDERS_SQL),
    (pj.revenue_by_payment_number, rv.REVENUE_BY_PAYMENT_NUMBER_SQL),
    (pj.mrr, sb.MRR_SQL),
    (pj.monthly_churn, sb.MONTHLY_CHURN_SQL),
    (pj.subscriber_tenure, _month(sb.SUBSCRIBER_TENURE_SQL)),
    (pj.retention_index, _month(sb.RETENTION_INDEX_SQL)),
    (pj.ltv_by_vintage, sb.LTV_BY_VINTAGE_SQL),
    (cj.cohort_green_weekly, co.COHORT_GREEN_WEEKLY_SQL),
    (cj.trial_conversion, co.TRIAL_CONVERSION_SQL),
    (cj.cohort_conversion_rates, co.COHORT_CONVERSION_RATES_SQL),
    (cj.cohort_performance, co.COHORT_PERFORMANCE_SQL),
    (cj.green_threshold_sweep, co.GREEN_THRESHOLD_SWEEP_SQL),
    (cj.trial_consumption, en.TRIAL_CONSUMPTION_SQL),
    (cj.engagement_daily, en.ENGAGEMENT_DAILY_SQL),
    (cj.engagement_weekly, en.ENGAGEMENT_WEEKLY_SQL),
    (cj.active_users, en.ACTIVE_USERS_SQL),
]

NO_AS_OF = [
    (pj.merge_payment_updates, rv.MERGE_PAYMENT_UPDATES_SQL),
    (pj.late_refund_restatement, rv.LATE_REFUND_RESTATEMENT_SQL),
    (cj.green_monthly_activation, co.GREEN_MONTHLY_ACTIVATION_SQL),
    (cj.channel_quality, co.CHANNEL_QUALITY_SQL),
    (cj.user_activity_days, en.USER_ACTIVITY_DAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir, as_of="2026-03-05"), tables_dir, sql)


@pytest.mark.parametrize("job,sql", NO_AS_OF, ids=[c[0].__name__ for c in NO_AS_OF])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql_without_date(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, sql)
