"""Anomalies, checkouts, user lifecycle, forecast: reference SQL and cases made up by hand."""

import datetime as dt

import pytest

from growthlens.operators import anomalies, checkouts, forecast, lifecycle
from growthlens.plans import payment_jobs, report_jobs
from growthlens.sources.tables import SCHEMAS, load_table

from compare import assert_same, rows_of


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("job,sql", [
    (report_jobs.metric_anomalies, anomalies.METRIC_ANOMALIES_SQL),
    (payment_jobs.checkout_recovery, checkouts.CHECKOUT_RECOVERY_SQL),
    (payment_jobs.double_charges, checkouts.DOUBLE_CHARGES_SQL),
    (report_jobs.user_lifecycle, lifecycle.USER_LIFECYCLE_SQL)])
def test_reports_equal_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_anomalies_with_gaps_even_counts_and_no_spread(spark):
    day = lambda n: dt.date(2026, 1, 1) + dt.timedelta(n)
    rows = [(day(n), "flat", 5.0) for n in range(14)] + [(day(14), "flat", 5.0), (day(15), "flat", 6.0)]
    # Two days are missing, and 16 earlier values make an even number.
    rows += [(day(n), "wave", float(n % 4)) for n in range(18) if n not in (3, 9)]
    rows += [(day(18), "wave", 9.0), (day(60), "wave", 9.0)]
    found = {(r.metric, r.dt): tuple(r)[3:] for r in anomalies.flag_anomalies(
        spark.createDataFrame(rows, "dt date, metric string, value double")).collect()}
    assert found["flat", day(14)] == (5.0, 0.0, None, False)
    assert found["flat", day(15)] == (5.0, 0.0, None, True)
    # Sorted: five 0, four 1, four 2, three 3; median (1 + 1) / 2, distances' median 1.
    assert found["wave", day(18)] == (1.0, 1.0, round(8 / 1.4826, 2), True)
    assert ("wave", day(60)) not in found


def _attempts(spark, *rows):
    """Attempts as (payment_id, user_id, time, status, duration) of 200 rupees each."""
    names = [*SCHEMAS["payments"].names, "status_updated_at"]
    full = [dict(payment_id=i, user_id=u, created_at_ist=at, status=s, duration=d, amount=20_000 + i,
                 payment_provider=f"gw_{i}") for i, u, at, s, d in rows]
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in full],
                                 ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in
                                           SCHEMAS["payments"]) + ", status_updated_at timestamp_ntz")


def test_checkouts_cross_midnight_and_end_after_an_hour(spark):
    at = lambda day, hour, minute=0, second=0: dt.datetime(2026, 1, day, hour, minute, second)
    table = _attempts(
        spark, (1, 1, at(4, 23, 30), "FAILED", "30"), (2, 1, at(5, 0, 30), "SUCCESS", "30"),
        (3, 1, at(5, 1, 30, 1), "FAILED", "30"), (4, 1, at(5, 1, 40), "FAILED", "90"),
        (5, 2, at(6, 9), "FAILED", None), (6, 2, at(6, 9), "SUCCESS", None),
        (7, 2, at(6, 9, 50), "SUCCESS", None), (8, 2, at(6, 9, 55), "FAILED", "7"))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in checkouts.checkout_recovery(table).collect()}
    weeks = dt.date(2025, 12, 29), dt.date(2026, 1, 5)
    # A gap of exactly an hour goes on, one second more doesn't; equal times go by id.
    assert found == {(weeks[0], "gw_1"): (1, 0, 1, 0, 100.0, 0), (weeks[1], "gw_3"): (1, 0, 0, 1, 0.0, 200),
                     (weeks[1], "gw_4"): (1, 0, 0, 1, 0.0, 200), (weeks[1], "gw_5"): (1, 0, 1, 0, 100.0, 0),
                     (weeks[1], "gw_8"): (1, 0, 0, 1, 0.0, 200)}
    again = [tuple(r) for r in checkouts.double_charges(table).collect()]
    assert again == [(7, 2, "gw_7", at(6, 9, 50), 200, 6)]


def test_attempts_of_one_user_are_spread_over_days(spark):
    attempts = _attempts(spark, *[(i, 1, dt.datetime(2026, 1, 1) + dt.timedelta(minutes=30 * i), "FAILED",
                                   "30") for i in range(500)])
    row, = checkouts.checkout_recovery(attempts).collect()
    assert (row.checkouts, row.lost, row.provider) == (1, 1, "gw_0")
    plan = checkouts.number_checkouts(attempts)._jdf.queryExecution().executedPlan().toString()
    assert "windowspecdefinition(user_id" in plan and "created_at_ist" in plan
    # Every window over single attempts is cut by day.
    for line in plan.splitlines():
        if "windowspecdefinition(user_id" in line and "payment_id" in line.split("windowspecdefinition")[1]:
            assert "day#" in line.split("windowspecdefinition")[1].split("ASC")[0]


def test_users_of_one_table_only(spark, sf_small):
    tables = {name: load_table(spark, sf_small, name).where("false") for name in
              ("acquisitions", "trials", "payments", "activity")}
    when = dt.datetime(2026, 1, 10, 8)

    def only(table, **values):
        row = [tuple(values.get(n) for n in SCHEMAS[table].names)]
        given = tables | {table: spark.createDataFrame(row, SCHEMAS[table])}
        return [tuple(r)[1:] for r in lifecycle.user_lifecycle(*given.values(), "2026-02-08").collect()]
    assert only("acquisitions", user_id=1, install_ts=when) == [
        (when.date(), None, None, None, None, 0, None, "free")]
    assert only("trials", user_id=1, trial_payment_date=when.date())[0][-1] == "trial"
    assert only("activity", user_id=1, ts=when)[0][-2:] == (when.date(), "free")
    assert only("activity", user_id=1, ts=dt.datetime(2026, 2, 9)) == []
    paid = dict(user_id=1, payment_id=1, created_at_ist=when, amount=30_000, status="SUCCESS")
    # 30 days from 10 January on end on 8 February; a duration that is no number counts as 30 days.
    for duration, last, stage in (("30", 8, "subscriber"), ("yearly", 8, "subscriber"), ("29", 7, "lapsed")):
        assert only("payments", duration=duration, **paid) == [
            (None, None, None, when.date(), dt.date(2026, 2, last), 300, None, stage)]


def test_forecast_beats_repeating_last_month_and_ignores_later_payments(spark, data_root):
    payments = load_table(spark, f"{data_root}/sf0.1", "payments")
    as_of, month = dt.date(2026, 3, 5), dt.timedelta(28)
    rows = forecast.revenue_forecast(payments, as_of).collect()
    assert [r.dt for r in rows] == [as_of + dt.timedelta(n) for n in range(-27, 29)]
    assert all(r.forecast >= 0 and r.held_out == (r.actual is not None) for r in rows)
    held = [r for r in rows if r.held_out]
    before = [r.actual for r in forecast.revenue_forecast(payments, as_of - month).collect()[:28]]
    error = sum(abs(r.forecast - r.actual) for r in held)
    assert error <= 1.05 * sum(abs(r.actual - old) for r, old in zip(held, before))
    early = payments.where("created_at_ist < '2026-02-06'")
    again = forecast.revenue_forecast(early, as_of).collect()
    assert [r.forecast for r in again[:28]] == pytest.approx([r.forecast for r in held])
    nothing = forecast.revenue_forecast(payments.where("false"), as_of).collect()
    assert len(nothing) == 56 and {r.forecast for r in nothing} == {0.0}
