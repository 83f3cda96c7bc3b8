"""The stored payments table and the daily metrics, kept current batch by batch."""

import datetime as dt
import os

import pytest

from growthlens.operators import daily
from growthlens.operators import revenue as rv
from growthlens.operators.quality import QualityCheckFailed
from growthlens.plans import payment_jobs, refresh_jobs
from growthlens.sources.day_store import Load
from growthlens.sources.payment_table import (current_payments, stored_payments, upsert_payments,
                                              waiting_updates)
from growthlens.sources.tables import SCHEMAS, load_table
from growthlens.streaming import jobs as sj

from compare import assert_same, rows_of


def _rows(spark, table, *rows):
    """Rows of a table with the given values, the rest null. All are made up for the tests."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(row.get(n) for n in schema.names) for row in rows], schema)


def _payment(i, day, **more):
    return dict(payment_id=i, user_id=i, created_at_ist=dt.datetime(2026, 1, day), amount=50_000,
                status="PENDING", payment_provider="gw_a") | more


def _update(i, payment, status, day, received=None):
    return dict(update_id=i, payment_id=payment, status=status, updated_at_ist=dt.datetime(2026, 2, day),
                received_at_ist=dt.datetime(2026, 2, received or day))


def _apply(spark, path, **batch):
    load = Load(spark, path)
    days = upsert_payments(load, **batch)
    load.commit()
    return days


def _statuses(spark, path):
    return dict(current_payments(spark, path).select("payment_id", "status").collect())


def test_updates_wait_for_their_payment_and_old_ones_lose(spark, scratch_dir):
    early = _rows(spark, "payment_updates", _update(1, 2, "SUCCESS", 3), _update(2, 2, "FAILED", 2),
                  _update(3, 1, "SUCCESS", 3), _update(4, 9, "FAILED", 1))
    _apply(spark, scratch_dir, updates=early)
    assert _statuses(spark, scratch_dir) == {}
    first = _rows(spark, "payments", _payment(1, 5), _payment(3, 6))
    _apply(spark, scratch_dir, payments=first)
    assert _statuses(spark, scratch_dir) == {1: "SUCCESS", 3: "PENDING"}
    days = _apply(spark, scratch_dir, payments=_rows(spark, "payments", _payment(2, 7), _payment(2, 7)))
    assert days == [dt.date(2026, 1, 7)]
    assert _statuses(spark, scratch_dir) == {1: "SUCCESS", 2: "SUCCESS", 3: "PENDING"}
    # An older update, one of equal time but lower id, and repeated rows change nothing.
    assert _apply(spark, scratch_dir, updates=early) == []
    assert _apply(spark, scratch_dir, updates=_rows(spark, "payment_updates", _update(0, 1, "FAILED", 3),
                                                    _update(9, 1, "FAILED", 2))) == []
    assert _apply(spark, scratch_dir, updates=_rows(
        spark, "payment_updates", _update(5, 1, "REFUNDED", 4))) == [dt.date(2026, 1, 5)]
    _apply(spark, scratch_dir, payments=first)
    assert _statuses(spark, scratch_dir) == {1: "REFUNDED", 2: "SUCCESS", 3: "PENDING"}
    assert [row.payment_id for row in waiting_updates(Load(spark, scratch_dir)).collect()] == [9]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_merged_table_equals_reference(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(payment_jobs.merge_payment_updates(spark, tables_dir), tables_dir,
                rv.MERGE_PAYMENT_UPDATES_SQL)


def test_stream_applies_updates_that_came_before_the_payment(spark, odd_dir, scratch_dir):
    landing, path = f"{scratch_dir}/landing", f"{scratch_dir}/table"
    payments = load_table(spark, odd_dir, "payments")
    updates = load_table(spark, odd_dir, "payment_updates")
    os.makedirs(landing)

    def land(rows, name):
        rows.toPandas().to_parquet(f"{landing}/{name}.staged", coerce_timestamps="us")
        os.rename(f"{landing}/{name}.staged", f"{landing}/payment_updates-{name}.parquet")
        sj.start_payment_status(spark, landing, path, f"{scratch_dir}/checkpoint")

    land(updates.where("update_id % 2 = 0"), "a")
    _apply(spark, path, payments=payments.where("payment_id % 3 = 0"))
    land(updates.where("update_id % 2 = 1"), "b")
    _apply(spark, path, payments=payments)
    assert sorted(rows_of(current_payments(spark, path)), key=str) == sorted(
        rows_of(rv.merge_payment_updates(payments, updates)), key=str)


@pytest.mark.parametrize("nights", [0, 3])
def test_nights_add_up_to_one_load(spark, odd_dir, nights):
    assert_same(refresh_jobs.nightly_refresh(spark, odd_dir, nights), odd_dir, daily.DAILY_METRICS_SQL)


def test_failed_night_changes_nothing_and_can_run_again(spark, scratch_dir):
    night = lambda day: dt.datetime(2026, 2, day)
    funnel = dict(install_date=dt.date(2026, 1, 5), installs=10, payments=2, loaded_at=night(1))
    spend = dict(dt=dt.date(2026, 1, 5), campaign="c", spend=70, pulled_at=night(1))
    first = {"funnel": _rows(spark, "funnel", funnel, funnel),
             "payments": _rows(spark, "payments", _payment(1, 5), _payment(2, 6, status="SUCCESS")),
             "ad_spend": _rows(spark, "ad_spend", spend)}
    assert refresh_jobs.refresh_metrics(spark, scratch_dir, first) == [dt.date(2026, 1, 5),
                                                                       dt.date(2026, 1, 6)]
    metrics = lambda: {row[0].day: row[1:] for row in
                       refresh_jobs.current_metrics(spark, scratch_dir).collect()}
    before = {5: (10, 2, None, None, 70), 6: (None, None, 500, 1, None)}
    assert metrics() == before
    second = {"funnel": _rows(spark, "funnel", funnel | dict(installs=3, loaded_at=night(2))),
              "payment_updates": _rows(spark, "payment_updates", _update(1, 1, "SUCCESS", 2)),
              "ad_spend": _rows(spark, "ad_spend", spend | dict(spend=60, pulled_at=night(2)))}

    def refuse(metrics):
        raise QualityCheckFailed("made up for the test")
    with pytest.raises(QualityCheckFailed):
        refresh_jobs.refresh_metrics(spark, scratch_dir, second, check=refuse)
    assert metrics() == before
    assert stored_payments(Load(spark, scratch_dir)).where("status_update_id is not null").count() == 0
    for _ in range(2):
        # Only the day with late rows, a changed status and corrected spend is restated.
        assert refresh_jobs.refresh_metrics(spark, scratch_dir, second) == [dt.date(2026, 1, 5)]
        assert metrics() == before | {5: (13, 4, 500, 1, 60)}
    with pytest.raises(QualityCheckFailed):
        refresh_jobs.refresh_metrics(spark, scratch_dir, {
            "funnel": _rows(spark, "funnel", funnel | dict(installs=-50, loaded_at=night(3)))})
    assert refresh_jobs.refresh_metrics(spark, scratch_dir, {}) == []
    assert metrics()[5] == (13, 4, 500, 1, 60)
