"""Approximate reports stay within their error bounds; the audit sample obeys its laws."""

import pytest
from pyspark.sql import functions as F

from growthlens.operators import revenue as rv
from growthlens.plans import cohort_jobs as cj
from growthlens.plans import payment_jobs as pj
from growthlens.sources.tables import load_table

from compare import duck_rows


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_approx_weekly_payers_within_five_percent(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    approx = {r["week_start"]: r for r in pj.approx_weekly_payers(spark, tables_dir, as_of="2026-03-05").collect()}
    exact = {r["week_start"]: r for r in pj.rev_weekly(spark, tables_dir, as_of="2026-03-05").collect()}
    assert set(approx) == set(exact)
    for week, e in exact.items():
        a = approx[week]
        assert a["total"] == e["total"]
        assert abs(a["payers"] - e["payers"]) <= 0.05 * e["payers"]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_approx_active_users_within_five_percent(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    approx = {r["dt"]: r for r in cj.approx_active_users(spark, tables_dir, as_of="2026-03-05").collect()}
    exact = {r["dt"]: r for r in cj.active_users(spark, tables_dir, as_of="2026-03-05").collect()}
    assert set(approx) == set(exact) and len(exact) == 90
    for day, e in exact.items():
        a = approx[day]
        for k in ("dau", "mau"):
            if e[k] == 0:
                assert a[k] == 0
            else:
                assert abs(a[k] - e[k]) <= 0.05 * e[k]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_amount_quantiles_rank_law(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = pj.approx_amount_quantiles(spark, tables_dir, as_of="2026-03-05").collect()
    _, rows = duck_rows(tables_dir, """
        SELECT duration, amount FROM payments WHERE status IN ('SUCCESS', 'REFUNDED')
          AND (payment_method IS NULL OR payment_method <> 'ADMIN_GRANT') AND amount > 100
          AND created_at_ist >= (DATE '2026-03-05' - 30)::TIMESTAMP""")
    groups = {}
    for plan, amount in rows:
        groups.setdefault(plan, []).append(amount)
    assert {r["plan"] for r in got} == set(groups)
    for r in got:
        amounts = sorted(groups[r["plan"]])
        n = len(amounts)
        assert r["txns"] == n
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in amounts
            lo = amounts.index(v) + 1
            hi = n - amounts[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_audit_sample_laws(spark, sf_mid, odd_dir):
    for tables_dir in (sf_mid, odd_dir):
        sample = pj.payment_audit_sample(spark, tables_dir, as_of="2026-03-05", k=5, seed=1)
        rows = sample.collect()
        ids = [r["payment_id"] for r in rows]
        assert len(ids) == len(set(ids))
        _, cand = duck_rows(tables_dir, """
            SELECT DISTINCT payment_id, payment_provider FROM payments
            WHERE status = 'SUCCESS' AND created_at_ist >= (DATE '2026-03-05' - 30)::TIMESTAMP""")
        per = {}
        for pid, prov in cand:
            per.setdefault(prov, set()).add(pid)
        got = {}
        for r in rows:
            got.setdefault(r["payment_provider"], set()).add(r["payment_id"])
        assert set(got) == set(per)
        for prov, ids_ in per.items():
            assert len(got[prov]) == min(5, len(ids_))
            assert got[prov] <= ids_
        again = sorted(r["payment_id"] for r in pj.payment_audit_sample(
            spark, tables_dir, as_of="2026-03-05", k=5, seed=1).collect())
        assert again == sorted(ids)


def test_audit_sample_is_uniform(spark):
    # Made-up candidates: 20 payments, each listed under 400 seeds; one job samples every seed.
    rows = spark.range(1, 21).select(F.col("id").alias("payment_id"),
                                     F.explode(F.sequence(F.lit(0), F.lit(399))).alias("seed"))
    picks = rv.sample_per_stratum(rows, ["seed"], "payment_id", 5, F.col("seed"))
    per_seed = picks.groupBy("seed").count().select("count").distinct().collect()
    assert [r["count"] for r in per_seed] == [5]
    counts = [r["count"] for r in picks.groupBy("payment_id").count().collect()]
    assert len(counts) == 20
    # each payment is expected 100 times (400 seeds * 5 / 20); wide binomial bounds
    assert all(60 <= c <= 140 for c in counts)
