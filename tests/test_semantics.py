"""Edge cases of the reporting rules, on small frames built here (values are made up)."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from growthlens.functions.rates import diff, ratio, rate
from growthlens.operators import experiments as ex
from growthlens.operators import funnel as fn
from growthlens.operators import revenue as rv
from growthlens.operators.filters import channel_group, payment_method_group
from growthlens.sources.tables import SCHEMAS

AS_OF = dt.date(2026, 3, 5)


def _funnel(spark, rows):
    base = {f.name: None for f in SCHEMAS["funnel"].fields}
    full = []
    for r in rows:
        x = dict(base)
        x.update(r)
        full.append(tuple(x[f.name] for f in SCHEMAS["funnel"].fields))
    return spark.createDataFrame(full, SCHEMAS["funnel"])


def _payments(spark, rows):
    cols = [f.name for f in SCHEMAS["payments"].fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS["payments"])


def test_rate_rounds_exact_ties_half_up(spark):
    df = spark.createDataFrame([(201, 20000), (1, 8), (-1, 8), (5, 0), (None, 3)], "a bigint, b bigint")
    got = [r[0] for r in df.select(rate("a", "b", 2)).collect()]
    assert got == [1.01, 12.5, -12.5, None, None]
    got = [r[0] for r in df.select(ratio("a", "b", 1)).collect()]
    assert got == [0.0, 0.1, -0.1, None, None]


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 10**9), st.integers(1, 10**9), st.integers(0, 3))
def test_rate_matches_decimal_arithmetic(spark, a, b, k):
    from decimal import ROUND_HALF_UP, Decimal
    expected = float((Decimal(100 * a) / Decimal(b)).quantize(Decimal(1).scaleb(-k), ROUND_HALF_UP))
    got = spark.range(1).select(rate(F.lit(a), F.lit(b), k)).first()[0]
    assert got == expected


def test_channel_and_method_groups(spark):
    df = spark.createDataFrame([("Google",), ("google",), (" Meta",), ("Organic",), (None,)], "c string")
    assert [r[0] for r in df.select(channel_group("c")).collect()] == [
        "Google", "Other Paid", "Other Paid", "Organic", "Other Paid"]
    m = spark.createDataFrame([("Paytm Wallet",), ("credit_card",), ("VISA",), ("net_banking",),
                               ("Mobikwik Wallet",), ("EMI",), (None,), ("UPI Autopay",)], "m string")
    assert [r[0] for r in m.select(payment_method_group("m")).collect()] == [
        "UPI", "Card", "Card", "NetBanking", "Wallet", "EMI", "Unknown", "UPI"]


def test_assignment_positions_and_invalid_arms(spark):
    f = _funnel(spark, [
        {"install_date": AS_OF, "test_bucket": '[null, "A", "control", "OFF", "B"]', "installs": 10,
         "payments": 1, "fs_shown": 0, "ob_completed": 0, "login_users": 0, "checkout_load": 0,
         "order_created": 0},
        {"install_date": AS_OF, "test_bucket": 'not json', "installs": 5, "payments": 5},
        {"install_date": AS_OF, "test_bucket": '["CONTROL", "A"]', "installs": 20, "payments": 2,
         "fs_shown": 0, "ob_completed": 0, "login_users": 0, "checkout_load": 0, "order_created": 0},
    ])
    s = {(r["experiment"], r["arm"]): r for r in ex.ab_experiment_summary(f, AS_OF).collect()}
    assert set(s) == {(0, "CONTROL"), (1, "A"), (4, "B")}
    assert s[(1, "A")]["installs"] == 30 and s[(1, "A")]["payments"] == 3
    assert s[(1, "A")]["cvr"] == 10.0


def test_verdicts_ties_and_missing_control(spark):
    summary = spark.createDataFrame([
        (0, "CONTROL", 1000, 20, 2.0), (0, "A", 1000, 20, 2.0), (0, "B", 1000, 25, 2.5),
        (1, "A", 100, 1, 1.0), (1, "B", 0, 0, None),
    ], "experiment int, arm string, installs bigint, payments bigint, cvr double")
    got = {(r["experiment"], r["arm"]): r for r in ex.ab_vs_control(summary).collect()}
    assert got[(0, "CONTROL")]["delta_pp"] is None and got[(0, "CONTROL")]["verdict"] is None
    assert got[(0, "A")]["verdict"] == "loser" and got[(0, "A")]["delta_pp"] == 0.0
    assert got[(0, "B")]["verdict"] == "winner" and got[(0, "B")]["delta_pp"] == 0.5
    assert got[(0, "B")]["impact"] == "high" and got[(0, "B")]["spread"] == 0.5
    assert got[(1, "A")]["delta_pp"] is None and got[(1, "A")]["verdict"] is None
    assert got[(1, "A")]["spread"] == 0.0 and got[(1, "A")]["impact"] == "low"
    matrix = {r["experiment"]: r for r in ex.ab_cvr_matrix(summary).collect()}
    assert matrix[1]["CONTROL"] == 0.0 and matrix[1]["B"] is None and matrix[1]["C"] == 0.0


def test_refunds_are_revenue_but_not_successes_and_null_revenue_sorts_first(spark):
    ts = dt.datetime(2026, 3, 1, 10, 0)
    p = _payments(spark, [
        {"payment_id": 1, "user_id": 1, "created_at_ist": ts, "amount": 19900, "duration": "30",
         "status": "REFUNDED", "payment_provider": "gw_a"},
        {"payment_id": 2, "user_id": 2, "created_at_ist": ts, "amount": 19950, "duration": None,
         "status": "SUCCESS", "payment_provider": "gw_a"},
        {"payment_id": 3, "user_id": 3, "created_at_ist": ts, "amount": 500, "duration": "7",
         "status": "success", "payment_provider": "gw_b"},
        {"payment_id": 4, "user_id": 4, "created_at_ist": ts, "amount": 100, "duration": "7",
         "status": "SUCCESS", "payment_provider": "gw_c"},
        {"payment_id": 5, "user_id": 5, "created_at_ist": ts, "amount": 900, "duration": "7",
         "status": "SUCCESS", "payment_method": "ADMIN_GRANT", "payment_provider": "gw_a"},
    ])
    daily = rv.rev_daily(p, AS_OF).collect()
    assert len(daily) == 1
    d = daily[0]
    assert (d["trial"], d["monthly"], d["total"]) == (0, 199, 199 + 199)
    assert (d["trial_txns"], d["monthly_txns"], d["txns"]) == (0, 1, 2)
    sr = rv.rev_success_rate(p, AS_OF).first()
    assert (sr["attempts"], sr["success"], sr["success_rate"]) == (4, 2, 50.0)
    prov = rv.rev_providers(p, AS_OF).collect()
    assert prov[0]["provider"] == "gw_b" and prov[0]["revenue"] is None


def test_lookback_has_no_upper_bound_and_counts_n_plus_one_days(spark):
    rows = [{"install_date": AS_OF - dt.timedelta(days=d), "channel": "Google", "installs": 1,
             "payments": 0} for d in range(0, 95)]
    rows.append({"install_date": AS_OF + dt.timedelta(days=3), "channel": "Google", "installs": 1,
                 "payments": 0})
    f = _funnel(spark, rows)
    assert fn.d0_daily_funnel(f, AS_OF).count() == 92


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 200), st.integers(0, 50), st.integers(0, 10)),
                min_size=1, max_size=40), st.integers(1, 6))
def test_weeks_are_sums_of_days_and_ignore_partitioning(spark, rows, parts):
    data = [{"install_date": AS_OF - dt.timedelta(days=d), "installs": i, "payments": min(p, i),
             "fs_shown": 0, "ob_completed": 0, "login_users": 0, "premium_load": 0,
             "checkout_load": 0, "d0_cancellations": None} for d, i, p in rows]
    f = _funnel(spark, data)
    weekly = {r["week_start"]: r for r in fn.d0_weekly_funnel(f, AS_OF).collect()}
    daily = fn.d0_daily_funnel(f, AS_OF, days=180).collect()
    sums = {}
    for r in daily:
        wk = r["dt"] - dt.timedelta(days=r["dt"].weekday())
        sums[wk] = sums.get(wk, 0) + r["installs"]
    assert {k: v["installs"] for k, v in weekly.items()} == sums
    shuffled = fn.d0_weekly_funnel(f.repartition(parts), AS_OF).collect()
    assert sorted(map(tuple, shuffled)) == sorted(map(tuple, weekly.values()))


def test_gap_subtracts_rounded_values(spark):
    df = spark.createDataFrame([(12.35, 12.05), (None, 1.0)], "a double, b double")
    assert [r[0] for r in df.select(diff("a", "b", 2)).collect()] == [0.3, None]


def test_spread_ignores_null_rates_and_keeps_rows(spark):
    summary = spark.createDataFrame([
        (0, "CONTROL", 2.01), (0, "A", 2.5), (0, "B", None), (1, "A", None),
    ], "experiment int, arm string, cvr double")
    got = {(r["experiment"], r["arm"]): r["spread"] for r in ex.ab_spread(summary).collect()}
    assert got == {(0, "CONTROL"): 0.49, (0, "A"): 0.49, (0, "B"): 0.49, (1, "A"): None}
