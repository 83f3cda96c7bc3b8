"""Funnels from user-level tables, payback and experiment readouts against plain versions."""

import datetime as dt
import json
import math
from collections import Counter

import pytest

from compare import assert_same
from growthlens.operators import experiments, growth, user_funnels
from growthlens.plans import funnel_jobs, ingest_jobs, report_jobs
from growthlens.sources.tables import SCHEMAS, load_table

AS_OF = "2026-03-05"


def test_built_funnel(spark, sf_mid):
    built = ingest_jobs.build_funnel(spark, sf_mid)
    assert_same(built, sf_mid, user_funnels.BUILD_FUNNEL_SQL)
    users = load_table(spark, sf_mid, "acquisitions").select("user_id").distinct().count()
    assert built.agg({"installs": "sum"}).first()[0] == users
    assert built.where("d0_cancellations > payments or payments > order_created "
                       "or order_created > installs").count() == 0


def test_activation_funnel(spark, sf_mid):
    assert_same(funnel_jobs.activation_funnel(spark, sf_mid, AS_OF), sf_mid,
                user_funnels.ACTIVATION_FUNNEL_SQL)


def test_activation_steps_count_in_order_only(spark):
    at = lambda day, hour=12, minute=0: dt.datetime(2026, 1, day, hour, minute)
    installs = [(user, at(5), "Meta", None, None, None, None) for user in (1, 2, 3)]
    events = [(1, "trial_start", at(5)), (1, "lesson_start", at(5, 11)), (1, "lesson_start", at(7)),
              (1, "lesson_start", at(5, 12, 3)), (1, "monthly_payment", at(5, 12, 3)),
              (2, "lesson_start", at(6)), (2, " Trial_Start\t", at(6, 13)),
              (3, "trial_start", at(5) + dt.timedelta(hours=720, seconds=1))]
    activity = spark.createDataFrame(
        [(i, user, name, ts, ts, None, None, None) for i, (user, name, ts) in enumerate(events)],
        SCHEMAS["activity"])
    found = user_funnels.activation_funnel(spark.createDataFrame(installs, SCHEMAS["acquisitions"]),
                                           activity, dt.date(2026, 3, 1)).orderBy("step_no")
    assert [tuple(r)[2:] for r in found.collect()] == [
        ("install", 3, 100.0, 0), ("trial_start", 2, 66.7, 750), ("lesson_start", 1, 33.3, 3),
        ("monthly_payment", 1, 33.3, 3)]


def test_channel_payback(spark, sf_mid):
    paid_back = report_jobs.channel_payback(spark, sf_mid, AS_OF)
    assert_same(paid_back, sf_mid, growth.CHANNEL_PAYBACK_SQL)
    assert paid_back.count() > 0


def _tail(z):
    return math.erfc(abs(z) / math.sqrt(2))


def test_readout_corrects_for_all_arms(spark):
    # Made-up experiments: a clear gain, a clear loss, two doubtful arms, an uneven split, no control.
    counts = [(0, "CONTROL", 10000, 500), (0, "A", 10000, 620), (0, "B", 10000, 400),
              (1, "CONTROL", 10000, 500), (1, "A", 10000, 555), (1, "B", 10000, 555),
              (2, "CONTROL", 10000, 500), (2, "A", 5000, 400), (3, "A", 100, 10),
              (4, "CONTROL", 10, 0), (4, "A", 10, 0)]
    summary = spark.createDataFrame(counts, "experiment int, arm string, installs long, payments long")
    revenue = spark.createDataFrame([(0, "CONTROL", 10.5), (0, "A", 12.25), (1, "A", 3.0)],
                                    "experiment int, arm string, arpu double")
    found = {(r.experiment, r.arm): r for r in
             experiments.experiment_readout(summary, revenue).collect()}
    table = {(e, a): (n, x) for e, a, n, x in counts}
    values = {}
    for e, a in found:
        (n1, x1), (n0, x0) = table[e, a], table[e, "CONTROL"]
        p = (x1 + x0) / (n1 + n0)
        if p:
            values[e, a] = _tail((x1 / n1 - x0 / n0) / math.sqrt(p * (1 - p) * (1 / n1 + 1 / n0)))
    order = sorted(values.values())
    for key, p in values.items():
        adjusted = min(q * len(order) / (j + 1) for j, q in enumerate(order) if q >= p)
        assert found[key].adjusted_p == pytest.approx(adjusted, abs=6e-4)
        assert found[key].p_value == pytest.approx(p, abs=6e-5)
    assert {key: r.verdict for key, r in found.items()} == {
        (0, "A"): "winner", (0, "B"): "loser", (1, "A"): "open", (1, "B"): "open",
        (2, "A"): "invalid", (4, "A"): "open"}
    assert found[0, "A"].arpu_diff == 1.75 and found[1, "A"].arpu_diff is None
    assert found[4, "A"].p_value is None and found[4, "A"].adjusted_p is None


def test_readout_covers_the_tested_arms(spark, sf_mid):
    tested = funnel_jobs.ab_significance(spark, sf_mid, AS_OF).select("experiment", "arm", "p_value")
    readout = funnel_jobs.experiment_readout(spark, sf_mid, AS_OF)
    assert sorted(map(tuple, readout.select(*tested.columns).collect()), key=str) == sorted(
        map(tuple, tested.collect()), key=str)


def test_interactions_of_experiments(spark, sf_mid):
    installs, payments = Counter(), Counter()
    rows = load_table(spark, sf_mid, "funnel").where(
        f"install_date >= date'{AS_OF}' - 90 and test_bucket is not null").collect()
    for row in rows:
        arms = json.loads(row.test_bucket)
        known = [(k, arm) for k, arm in enumerate(arms) if arm in ("CONTROL", "A", "B", "C")]
        for i, first in enumerate(known):
            for second in known[i + 1:]:
                installs[first, second] += row.installs
                payments[first, second] += row.payments
    expected = {}
    for (a, x), (b, y) in installs:
        cells = [((a, s), (b, t)) for s, t in [(x, y), (x, "CONTROL"), ("CONTROL", y), ("CONTROL",) * 2]]
        if "CONTROL" in (x, y) or not all(installs[cell] for cell in cells):
            continue
        r = [payments[cell] / installs[cell] for cell in cells]
        v = sum(rate * (1 - rate) / installs[cell] for rate, cell in zip(r, cells))
        d = r[0] - r[1] - r[2] + r[3]
        expected[a, x, b, y] = (installs[cells[0]], 100 * d, d / math.sqrt(v) if v > 0 else None)
    found = {tuple(r)[:4]: r for r in funnel_jobs.ab_interactions(spark, sf_mid, AS_OF).collect()}
    assert found.keys() == expected.keys() and found
    for key, (n, points, z) in expected.items():
        assert found[key].installs == n
        assert found[key].interaction_pp == pytest.approx(points, abs=0.0051)
        assert (found[key].z is None) == (z is None)
        if z is not None:
            assert found[key].z == pytest.approx(z, abs=0.00051)
            assert found[key].p_value == pytest.approx(_tail(z), abs=0.000051)
