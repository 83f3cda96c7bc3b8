"""Outages, weekly retention, daily lift and strict parsing, on a few rows worked out by hand."""

import datetime as dt

from growthlens.functions.arms import parse_arms
from growthlens.operators import experiments, models, revenue, subscriptions
from growthlens.sources.tables import SCHEMAS
from growthlens.streaming import jobs


def _payments(spark, rows):
    names = SCHEMAS["payments"].fieldNames()
    base = dict(amount=50000, duration="30", status="SUCCESS", payment_method="UPI", type="NEW",
                payment_provider="gw_a")
    full = [base | row | {"payment_id": i} for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in full],
                                 SCHEMAS["payments"])


def test_outage_windows_end_at_good_and_empty_hours(spark):
    at = lambda day, hour: dt.datetime(2026, 1, day, hour, 30)
    rows = [dict(user_id=1, created_at_ist=at(d, h), status=s) for d, h, s in [
        (1, 22, "FAILED"), (1, 23, "FAILED"), (1, 23, "FAILED"), (1, 23, "SUCCESS"),
        (2, 0, "PENDING"), (2, 1, "SUCCESS"), (2, 1, "FAILED"), (2, 2, "FAILED"), (2, 4, "FAILED")]]
    found = sorted(tuple(r) for r in revenue.provider_outage_windows(_payments(spark, rows)).collect())
    hour = lambda day, h: dt.datetime(2026, 1, day, h)
    assert found == [("gw_a", hour(1, 22), hour(2, 1), 3, 5, 1, 20.0),
                     ("gw_a", hour(2, 2), hour(2, 3), 1, 1, 0, 0.0),
                     ("gw_a", hour(2, 4), hour(2, 5), 1, 1, 0, 0.0)]


def test_weekly_retention_of_complete_weeks(spark):
    day = lambda n: dt.datetime(2026, 1, 5) + dt.timedelta(days=n)
    rows = [dict(user_id=1, created_at_ist=day(0), duration="7"),
            dict(user_id=1, created_at_ist=day(14), duration="7"),
            dict(user_id=2, created_at_ist=day(3), duration="8"),
            dict(user_id=2, created_at_ist=day(40), duration="8")]
    found = subscriptions.cohort_week_retention(_payments(spark, rows), "2026-01-31").collect()
    assert sorted(tuple(r)[1:] for r in found) == [(0, 2, 2, 100.0), (1, 2, 1, 50.0), (2, 2, 1, 50.0)]


def test_daily_and_cumulative_lift(spark):
    rows = [(dt.date(2026, 1, d), b, n, x) for d, b, n, x in [
        (1, '["CONTROL"]', 100, 10), (1, '["A"]', 100, 20), (2, '["CONTROL"]', 100, 10),
        (3, '["A"]', 100, 10), (3, "['A']", 100, 100)]]
    funnel = spark.createDataFrame(rows, "install_date date, test_bucket string, installs long, "
                                         "payments long")
    first, second = sorted(tuple(r) for r in experiments.ab_arm_daily_lift(funnel).collect())
    assert first == (dt.date(2026, 1, 1), 0, "A", 100, 20, 100.0, 100, 20, 100.0, 1.98, 0.0477)
    assert second[5:9] == (None, 200, 30, 50.0)


def test_only_whole_arrays_of_strings_assign(spark):
    texts = ['["A", null]', " [] ", "['A']", '["A"] junk', '["A"', "[1]", '{"a": 1}', None]
    rows = spark.createDataFrame([(t,) for t in texts], "test_bucket string").select(parse_arms())
    assert [r[0] for r in rows.collect()] == [["A", None], []] + [None] * 6


def test_no_month_of_churn_before_coverage(spark):
    rows = [dict(user_id=1, created_at_ist=dt.datetime(2025, 6, 3))]
    assert subscriptions.monthly_churn(_payments(spark, rows), "2025-07-05").count() == 0
    assert subscriptions.monthly_churn(_payments(spark, rows), "2025-08-05").count() == 1


def test_prior_without_payments_or_with_too_many(spark):
    fields = "install_date date, tracker_campaign_name string, channel string, installs long, payments long"
    rows = lambda *counts: spark.createDataFrame(
        [(dt.date(2026, 1, 1), f"c{i}", "Meta", n, x) for i, (n, x) in enumerate(counts)], fields)
    none = models.campaign_cvr_shrinkage(rows((10, 0), (20, 0)), "2026-01-02").collect()
    assert len(none) == 2 and all(r["alpha"] is None for r in none)
    many = models.campaign_cvr_shrinkage(
        rows((100, 10), (100, 40), (100, 2), (5, 7)), "2026-01-02").collect()
    assert len(many) == 4 and all(r["alpha"] is not None for r in many)


def test_a_stream_reads_a_table_that_is_a_folder(spark, sf_small, scratch_dir):
    payments = spark.read.parquet(f"{sf_small}/payments.parquet")
    payments.repartition(3).write.parquet(f"{scratch_dir}/folder/payments.parquet")

    def run(source, name):
        jobs.start_daily_revenue(spark, source, f"{scratch_dir}/{name}", f"{scratch_dir}/{name}-log")
        return sorted(tuple(r) for r in jobs.read_daily_revenue(
            spark, f"{scratch_dir}/{name}").collect())
    found = run(f"{scratch_dir}/folder", "a")
    assert found and found == run(sf_small, "b")


def test_projection_fits_the_first_month_on_its_own(spark):
    month = lambda m: dt.datetime(2026, m, 10)
    rows = [dict(user_id=1, created_at_ist=month(1), amount=10000),
            dict(user_id=1, created_at_ist=month(2), amount=4000),
            dict(user_id=1, created_at_ist=month(3), amount=2000),
            dict(user_id=2, created_at_ist=month(3), amount=20000)]
    found = subscriptions.ltv_projection(_payments(spark, rows), "2026-04-05", horizon=4).collect()
    # January adds 20 * 0.5; March adds 200 * 0.4 * (1 + 0.5 + 0.25).
    assert [tuple(r) for r in found] == [(dt.date(2026, 1, 1), 1, 3, 160.0, 0.4, 0.5, 170.0),
                                         (dt.date(2026, 3, 1), 1, 1, 200.0, 0.4, 0.5, 340.0)]
