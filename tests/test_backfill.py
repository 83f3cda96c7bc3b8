"""Reports of past dates and chosen ranges."""

import datetime as dt

import pytest

from growthlens.plans import backfill_jobs as bf
from growthlens.plans.report_jobs import dashboard_reports
from growthlens.sources.tables import load_table

from compare import rows_of

NAMES = ["rev_daily", "ab_daily_trend", "mkt_lang_data", "cohort_green_weekly"]


def test_each_date_stands_alone_and_replaces_only_itself(spark, odd_dir, scratch_dir):
    dates = [dt.date(2025, 5, 1), dt.date(2025, 10, 1), dt.date(2026, 1, 1)]
    totals = lambda found: {(r.as_of, r.report): (r.rows, r.control_total) for r in found.collect()}
    every = totals(bf.backfill_reports(spark, odd_dir, dates, NAMES, scratch_dir))
    assert len(every) == 12 and every[dates[0], "rev_daily"] == (0, None)
    stored = lambda: sorted(rows_of(bf.read_report(spark, scratch_dir, "rev_daily", dates[2])))
    before = stored()
    payments = load_table(spark, odd_dir, "payments").where("created_at_ist < '2026-01-02'")
    expected = rows_of(dashboard_reports(dates[2])["rev_daily"]({"payments": payments}))
    assert before == sorted(expected)
    numbers = [value for row in expected for value in row[1:]]
    assert every[dates[2], "rev_daily"] == (len(expected), sum(numbers))
    alone = totals(bf.backfill_reports(spark, odd_dir, [dates[1]], NAMES, scratch_dir))
    assert alone == {key: value for key, value in every.items() if key[0] == dates[1]}
    assert stored() == before
    with pytest.raises(KeyError):
        bf.backfill_reports(spark, odd_dir, dates, ["nope"])


def test_ranges_add_up_and_missing_dates_keep_the_look_back(spark, odd_dir):
    run = lambda start, end: {name: sorted(rows_of(report), key=str) for name, report in
                              bf.reports_for_range(spark, odd_dir, start, end, NAMES[:2]).items()}
    first, second = run("2025-10-01", "2025-10-15"), run("2025-10-16", "2025-11-02")
    whole = run("2025-10-01", "2025-11-02")
    assert all(sorted(first[n] + second[n], key=str) == whole[n] and first[n] for n in whole)
    assert run("2025-11-02", "2025-10-01") == {name: [] for name in NAMES[:2]}
    inputs = {name: load_table(spark, odd_dir, name) for name in ("funnel", "payments")}
    assert run(None, "2025-10-01")["rev_daily"] == sorted(rows_of(
        dashboard_reports(dt.date(2026, 3, 5))["rev_daily"](inputs)), key=str)
    with pytest.raises(KeyError):
        bf.range_totals(spark, odd_dir, names=["nope"])
