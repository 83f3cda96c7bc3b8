import datetime as dt

import pytest
from pyspark.sql import functions as F

from growthlens.functions import labels as lb
from growthlens.operators import growth as gr
from growthlens.operators import revenue as rv
from growthlens.plans import report_jobs as rj
from growthlens.sources.results import load_result_json
from growthlens.sources.snapshots import live_or_snapshot, read_snapshot
from growthlens.sources.tables import load_table

from compare import assert_same, rows_of


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_weekly_growth_summary_and_channel_economics(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(rj.weekly_growth_summary(spark, tables_dir, as_of="2026-03-05"), tables_dir,
                gr.WEEKLY_GROWTH_SUMMARY_SQL)
    assert_same(rj.channel_economics(spark, tables_dir), tables_dir, gr.CHANNEL_ECONOMICS_SQL)


def test_publish_all_reports_and_serve_snapshot(spark, sf_mid, scratch_dir):
    status = rj.publish(spark, sf_mid, as_of="2026-03-05", snapshot_dir=scratch_dir)
    rows = {r["report"]: r for r in status.collect()}
    assert len(rows) == 17
    assert all(r["status"] == "ok" and r["error"] is None for r in rows.values())
    live = rj.dashboard_reports(dt.date(2026, 3, 5))["rev_daily"](
        rj.dashboard_inputs(spark, sf_mid, dt.date(2026, 3, 5)))
    assert rows["rev_daily"]["rows"] == live.count()
    snap = read_snapshot(spark, scratch_dir, "rev_daily")
    assert sorted(rows_of(snap)) == sorted(rows_of(live))
    served = live_or_snapshot(live, snap)
    assert set(r["data_source"] for r in served.collect()) == {"live"}
    empty = live.where(F.lit(False))
    fallback = live_or_snapshot(empty, snap)
    assert fallback.count() == live.count()
    assert set(r["data_source"] for r in fallback.collect()) == {"snapshot"}


def test_failed_report_keeps_previous_snapshot(spark, sf_small, scratch_dir):
    from growthlens.sources.snapshots import publish_reports
    payments = load_table(spark, sf_small, "payments")
    good = {"rev_daily": lambda i: rv.rev_daily(i["payments"], "2026-03-05")}
    publish_reports(spark, good, {"payments": payments}, ["rev_daily"], scratch_dir, "2026-03-05")
    before = sorted(rows_of(read_snapshot(spark, scratch_dir, "rev_daily")))

    def broken(i):
        return i["payments"].select(F.raise_error(F.lit("boom")).alias("dt"))

    other = {"rev_daily": broken, "rev_weekly": lambda i: rv.rev_weekly(i["payments"], "2026-03-05")}
    status = publish_reports(spark, other, {"payments": payments}, ["rev_daily", "rev_weekly"],
                             scratch_dir, "2026-03-05")
    got = {r["report"]: r for r in status.collect()}
    assert got["rev_daily"]["status"] == "failed" and got["rev_daily"]["error"]
    assert got["rev_daily"]["rows"] is None
    assert got["rev_weekly"]["status"] == "ok"
    assert sorted(rows_of(read_snapshot(spark, scratch_dir, "rev_daily"))) == before
    with pytest.raises(KeyError):
        publish_reports(spark, good, {"payments": payments}, ["nope"], scratch_dir, "2026-03-05")


def test_result_json_round_trip_and_empty_documents(spark, sf_mid, scratch_dir):
    back = rj.rev_daily_result_json(spark, sf_mid, as_of="2026-03-05", out_dir=scratch_dir)
    direct = rv.rev_daily(load_table(spark, sf_mid, "payments"), "2026-03-05")
    assert sorted(rows_of(back)) == sorted(rows_of(direct))
    # Made-up result documents: one with rows, one failed export without rows.
    folder = f"{scratch_dir}/docs"
    import os
    os.makedirs(folder)
    with open(f"{folder}/a.json", "w") as fh:
        fh.write('{"query_result": {"data": {"rows": [{"dt": "2026-01-02", "txns": 3}]}}}\n')
    with open(f"{folder}/b.json", "w") as fh:
        fh.write('{"job": {"error": "timeout"}}\n')
    from pyspark.sql.types import DateType, LongType, StructField, StructType
    schema = StructType([StructField("dt", DateType()), StructField("txns", LongType())])
    rows = load_result_json(spark, folder, schema).collect()
    assert [(r["dt"], r["txns"]) for r in rows] == [(dt.date(2026, 1, 2), 3)]


def test_label_rules(spark):
    values = [0, 7, 999, 1000, 1049, 1050, 99_999, 100_000, 123_456, 9_999_999, 10_000_000,
              123_456_789, -1234567, None]
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    got = {r["n"]: (r["c"], r["m"]) for r in df.select(
        "n", lb.count_label("n").alias("c"), lb.currency_label("n").alias("m")).collect()}
    assert got[0] == ("0", "₹0")
    assert got[999] == ("999", "₹999")
    assert got[1000] == ("1.0K", "₹1.0K")
    assert got[1049] == ("1.0K", "₹1.0K")
    assert got[1050] == ("1.1K", "₹1.1K")
    assert got[99_999] == ("100.0K", "₹100.0K")
    assert got[100_000] == ("1.0L", "₹1.0L")
    assert got[123_456] == ("1.2L", "₹1.2L")
    assert got[9_999_999] == ("100.0L", "₹100.0L")
    assert got[10_000_000] == ("1.00Cr", "₹1.00Cr")
    assert got[123_456_789] == ("12.35Cr", "₹12.35Cr")
    assert got[-1234567] == ("-12,34,567", "₹-1234567")
    assert got[None] == (None, None)
    g = spark.createDataFrame([(1234,), (12345678,)], "n bigint").select(
        lb.indian_grouping("n").alias("g")).collect()
    assert [r["g"] for r in g] == ["1,234", "1,23,45,678"]
    d = spark.createDataFrame([(dt.date(2026, 2, 3),)], "d date").select(
        lb.short_date_label("d").alias("a"), lb.short_date_label("d", "month_day").alias("b"),
        lb.short_date_label("d", "numeric").alias("c")).first()
    assert (d["a"], d["b"], d["c"]) == ("3 Feb", "Feb 3", "02-03")
    s = spark.createDataFrame([(20.2,), (-0.3,), (0.0,), (None,)], "v double").select(
        lb.signed_label("v").alias("s")).collect()
    assert [r["s"] for r in s] == ["+20.2pp", "-0.3pp", "+0.0pp", "-"]
    p = spark.createDataFrame([(1, 3), (1, 0), (2, None)], "a bigint, b bigint").select(
        lb.percent_label("a", "b").alias("p")).collect()
    assert [r["p"] for r in p] == ["33.3", "0", "0"]


def test_label_revenue_daily(spark, sf_mid):
    out = rj.label_revenue_daily(spark, sf_mid, as_of="2026-03-05")
    assert out.columns == ["dt", "total", "txns", "total_label", "txns_label", "dt_label"]
    r = out.first()
    assert r["dt_label"] == f"{r['dt'].day} {r['dt'].strftime('%b')}"
