import pytest

from growthlens.operators import experiments as ex
from growthlens.operators import funnel as fn
from growthlens.plans import funnel_jobs as jobs

from compare import assert_same

CASES = [
    (jobs.d0_daily_funnel, fn.D0_DAILY_FUNNEL_SQL),
    (jobs.d0_channel_funnel, fn.D0_CHANNEL_FUNNEL_SQL),
    (jobs.d0_weekly_funnel, fn.D0_WEEKLY_FUNNEL_SQL),
    (jobs.d0_campaign_data, fn.D0_CAMPAIGN_DATA_SQL),
    (jobs.mkt_daily_channel, fn.MKT_DAILY_CHANNEL_SQL),
    (jobs.mkt_weekly_channel, fn.MKT_WEEKLY_CHANNEL_SQL),
    (jobs.mkt_lang_data, fn.MKT_LANG_DATA_SQL),
    (jobs.channel_mix, fn.CHANNEL_MIX_SQL),
    (jobs.funnel_dropoff, fn.FUNNEL_DROPOFF_SQL),
    (jobs.ab_experiment_summary, ex.AB_EXPERIMENT_SUMMARY_SQL),
    (jobs.ab_daily_trend, ex.AB_DAILY_TREND_SQL),
    (jobs.arms_vs_control, ex.ARMS_VS_CONTROL_SQL),
    (jobs.ab_ranking, ex.AB_RANKING_SQL),
    (jobs.ab_impact_kpis, ex.AB_IMPACT_KPIS_SQL),
    (jobs.ab_cvr_matrix, ex.AB_CVR_MATRIX_SQL),
    (jobs.ab_lift, ex.AB_LIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir, as_of="2026-03-05"), tables_dir, sql)
