"""Plan shape: filters reach the scan, columns are pruned, no Python in SQL-expressible reports."""

import re

import pytest

from growthlens.operators.engagement import user_activity_days
from growthlens.plans import cohort_jobs as cj
from growthlens.plans import funnel_jobs as fj
from growthlens.plans import payment_jobs as pj
from growthlens.sources.tables import load_table


def _plan(df) -> str:
    import contextlib
    import io

    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job,filter_text", [
    (fj.d0_daily_funnel, "GreaterThanOrEqual(install_date,2025-12-05)"),
    (fj.arms_vs_control, "GreaterThanOrEqual(install_date,2025-12-05)"),
    (pj.rev_daily, "GreaterThanOrEqual(created_at_ist,2026-01-04T00:00)"),
    (pj.rev_weekly, "GreaterThanOrEqual(created_at_ist,2025-09-06T00:00)"),
    (cj.cohort_green_weekly, "GreaterThanOrEqual(trial_payment_date,2025-09-06)"),
    (cj.cohort_performance, "GreaterThanOrEqual(created_at_ist,2025-09-06T00:00)"),
])
def test_date_filter_is_pushed_to_parquet(spark, sf_small, job, filter_text):
    plan = _plan(job(spark, sf_small, as_of="2026-03-05"))
    assert "PushedFilters" in plan and filter_text in plan


@pytest.mark.parametrize("job", [fj.d0_daily_funnel, fj.arms_vs_control, pj.rev_weekly,
                                 pj.mrr, cj.trial_conversion, cj.active_users,
                                 cj.user_activity_days, fj.ab_significance])
def test_no_python_evaluation(spark, sf_small, job):
    plan = _plan(job(spark, sf_small, as_of="2026-03-05") if job is not cj.user_activity_days
                 else job(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_unused_columns_are_not_read(spark, sf_small):
    plan = _plan(pj.rev_success_rate(spark, sf_small, as_of="2026-03-05"))
    text = " ".join(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "payment_provider" not in text and "user_id" not in text


def test_aggregates_are_partial_before_the_shuffle(spark, sf_small):
    plan = _plan(fj.ab_experiment_summary(spark, sf_small, as_of="2026-03-05"))
    assert plan.count("HashAggregate") >= 2
    assert "partial_sum" in plan


@pytest.mark.parametrize("job,key", [(cj.engagement_daily, "event_id"),
                                     (cj.engagement_weekly, "event_id"),
                                     (pj.monthly_churn, "payment_id"),
                                     (pj.subscriber_tenure, "payment_id")])
def test_reports_that_copies_cannot_change_read_no_row_key(spark, sf_small, job, key):
    assert key not in _plan(job(spark, sf_small))


def test_more_input_is_deduplicated_in_more_partitions(spark, sf_small):
    events = load_table(spark, sf_small, "activity")
    for copies in (1, 3):
        many = events
        for _ in range(copies - 1):
            many = many.unionAll(events)
        parts = re.findall(r"hashpartitioning\(event_id#\d+L, (\d+)\)", _plan(user_activity_days(many)))
        assert {int(n) for n in parts} == {4 * copies * events.rdd.getNumPartitions()}
