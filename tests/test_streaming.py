"""Streaming jobs: the stream's table equals the batch answer, across restarts and replays."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from growthlens.operators import engagement as en
from growthlens.operators import funnel as fn
from growthlens.operators import revenue as rv
from growthlens.operators.filters import payment_population
from growthlens.sources.tables import load_table
from growthlens.streaming import jobs as sj
from growthlens.streaming.batches import write_totals

from compare import rows_of


def _split(src_dir, table, dest, parts, order_col):
    """Write ``table`` as ``parts`` files in arrival order; return their paths."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet")).sort_by(order_col)
    n = t.num_rows
    paths = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dest, f"{table}-{i:03d}.parquet.staged")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _land(paths):
    for p in paths:
        os.rename(p, p[: -len(".staged")])


def _same(a, b):
    assert sorted(rows_of(a)) == sorted(rows_of(b))


@pytest.fixture()
def landing(scratch_dir):
    path = os.path.join(scratch_dir, "landing")
    os.makedirs(path)
    return path


def test_daily_revenue_survives_restart(spark, odd_dir, landing, scratch_dir):
    files = _split(odd_dir, "payments", landing, 4, "created_at_ist")
    out, ck = f"{scratch_dir}/rev", f"{scratch_dir}/ck"
    _land(files[:2])
    sj.start_daily_revenue(spark, landing, out, ck, max_files_per_trigger=1)
    _land(files[2:])
    sj.start_daily_revenue(spark, landing, out, ck, max_files_per_trigger=1)
    expected = rv.daily_revenue(payment_population(load_table(spark, odd_dir, "payments"),
                                                   "billable"))
    _same(sj.read_daily_revenue(spark, out), expected)


def test_stored_totals_dont_grow_with_batches(spark, odd_dir, landing, scratch_dir):
    # Many small batches in random order, so that days are late all the time.
    _land(_split(odd_dir, "payments", landing, 12, "payment_provider"))
    out = f"{scratch_dir}/rev"
    sj.start_daily_revenue(spark, landing, out, f"{scratch_dir}/ck", max_files_per_trigger=1)
    expected = rv.daily_revenue(payment_population(load_table(spark, odd_dir, "payments"), "billable"))
    _same(sj.read_daily_revenue(spark, out), expected)
    files = [name for _, _, names in os.walk(out) for name in names if name.endswith(".parquet")]
    assert len(files) == 2 and spark.read.parquet(out).count() <= 2 * expected.count()


def test_totals_are_summed_in_parallel_and_stored_in_one_file(spark, scratch_dir):
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    write_totals(spark.range(0, 8, 1, 4).select("id", task("id").alias("task")), 0, scratch_dir)
    stored = spark.read.parquet(scratch_dir)
    assert stored.count() == 8 and stored.select("task").distinct().count() == 4
    assert len(stored.inputFiles()) == 1


def test_replayed_batch_is_not_double_counted(spark, odd_dir, scratch_dir):
    payments = load_table(spark, odd_dir, "payments")
    out = f"{scratch_dir}/rev"
    write_totals(sj.revenue_totals(payments.where("payment_id % 2 = 0")), 0, out)
    write_totals(sj.revenue_totals(payments), 1, out)
    write_totals(sj.revenue_totals(payments), 1, out)
    _same(sj.read_daily_revenue(spark, out), rv.daily_revenue(payment_population(payments, "billable")))


def test_provider_health_and_funnel_daily(spark, odd_dir, landing, scratch_dir):
    _land(_split(odd_dir, "payments", landing, 3, "created_at_ist"))
    _land(_split(odd_dir, "funnel", landing, 3, "loaded_at"))
    sj.start_provider_health(spark, landing, f"{scratch_dir}/ph", f"{scratch_dir}/ck1",
                             max_files_per_trigger=1)
    got = sj.read_provider_health(spark, f"{scratch_dir}/ph")
    p = load_table(spark, odd_dir, "payments")
    exp = sj.provider_totals(p).withColumn("success_rate", F.round(F.col("success") * 100.0 / F.col("attempts"), 1))
    assert got.count() == exp.count()
    assert sorted(rows_of(got.drop("success_rate"))) == sorted(rows_of(exp.drop("success_rate")))
    sj.start_funnel_daily(spark, landing, f"{scratch_dir}/fd", f"{scratch_dir}/ck2",
                          max_files_per_trigger=1)
    f = load_table(spark, odd_dir, "funnel")
    expected = fn.funnel_sums(f, [("dt", F.col("install_date"))], fn.DAILY_COUNTS)
    _same(sj.read_funnel_daily(spark, f"{scratch_dir}/fd"), expected)


def test_active_users_and_event_ingest(spark, odd_dir, landing, scratch_dir):
    files = _split(odd_dir, "activity", landing, 4, "received_at")
    _land(files[:1])
    sj.start_active_users(spark, landing, f"{scratch_dir}/au", f"{scratch_dir}/ck1",
                          max_files_per_trigger=1)
    sj.start_event_ingest(spark, landing, f"{scratch_dir}/ev", f"{scratch_dir}/ck2",
                          max_files_per_trigger=1)
    _land(files[1:])
    sj.start_active_users(spark, landing, f"{scratch_dir}/au", f"{scratch_dir}/ck1",
                          max_files_per_trigger=1)
    sj.start_event_ingest(spark, landing, f"{scratch_dir}/ev", f"{scratch_dir}/ck2",
                          max_files_per_trigger=1)
    a = load_table(spark, odd_dir, "activity")
    days = en.user_activity_days(a).groupBy("dt").agg(F.count(F.lit(1)).alias("dau"))
    _same(sj.read_active_users(spark, f"{scratch_dir}/au"), days)
    events = sj.read_events(spark, f"{scratch_dir}/ev")
    assert events.count() == events.select("event_id").distinct().count()
    from growthlens.operators.ingest import clean_events
    clean, _ = clean_events(a)
    _same(events, clean)
