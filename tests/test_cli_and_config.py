import datetime as dt

from growthlens.__main__ import available_jobs, main
from growthlens.config import AS_OF_KEY, DEFAULT_AS_OF, resolve_as_of


def test_runner_lists_dataframe_jobs(capsys):
    jobs = available_jobs()
    assert "arms_vs_control" in jobs and "rev_weekly" in jobs and "ingest_activity" in jobs
    assert "dashboard_inputs" not in jobs
    main(["--list"])
    printed = capsys.readouterr().out.split()
    assert sorted(printed) == sorted(jobs)


def test_reporting_date_precedence(spark):
    assert resolve_as_of(None, None) == dt.date.fromisoformat(DEFAULT_AS_OF)
    spark.conf.set(AS_OF_KEY, "2026-01-31")
    try:
        assert resolve_as_of(spark, None) == dt.date(2026, 1, 31)
        assert resolve_as_of(spark, "2025-12-01") == dt.date(2025, 12, 1)
        assert resolve_as_of(spark, dt.datetime(2025, 11, 2, 5)) == dt.date(2025, 11, 2)
    finally:
        spark.conf.unset(AS_OF_KEY)
    assert resolve_as_of(spark, None) == dt.date.fromisoformat(DEFAULT_AS_OF)


def test_job_runs_for_session_reporting_date(spark, sf_mid):
    from growthlens.plans import funnel_jobs
    spark.conf.set(AS_OF_KEY, "2026-02-01")
    try:
        last = funnel_jobs.d0_daily_funnel(spark, sf_mid).agg({"dt": "min"}).first()[0]
    finally:
        spark.conf.unset(AS_OF_KEY)
    assert last == dt.date(2026, 2, 1) - dt.timedelta(days=90)
