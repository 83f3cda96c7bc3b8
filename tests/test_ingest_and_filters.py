import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from growthlens.operators import filters as flt
from growthlens.operators import ingest as ing
from growthlens.operators.quality import input_quality_report
from growthlens.plans import funnel_jobs, ingest_jobs, payment_jobs
from growthlens.sources.tables import SCHEMAS, load_table

from compare import assert_same, duck_rows, rows_of


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_ingest_payments_matches_sql_and_is_idempotent(spark, request, scratch_dir, which):
    tables_dir = request.getfixturevalue(which)
    out = ingest_jobs.ingest_payments(spark, tables_dir, out_dir=scratch_dir)
    out = out.orderBy("payment_id")
    assert_same(out, tables_dir, ing.DEDUPE_PAYMENTS_SQL, ordered=True)
    first_rows = sorted(rows_of(out))
    again = ingest_jobs.ingest_payments(spark, tables_dir, out_dir=scratch_dir)
    assert sorted(rows_of(again)) == first_rows
    assert again.select("payment_id").distinct().count() == again.count()
    quarantine = spark.read.parquet(f"{scratch_dir}/payments_quarantine")
    assert "reason" in quarantine.columns


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_ingest_trials_acquisitions_ad_spend(spark, request, scratch_dir, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(ingest_jobs.ingest_trials(spark, tables_dir, out_dir=scratch_dir),
                tables_dir, ing.INGEST_TRIALS_SQL)
    assert_same(ingest_jobs.ingest_acquisitions(spark, tables_dir, out_dir=scratch_dir),
                tables_dir, ing.INGEST_ACQUISITIONS_SQL)
    assert_same(ingest_jobs.ingest_ad_spend(spark, tables_dir, out_dir=scratch_dir),
                tables_dir, ing.INGEST_AD_SPEND_SQL)


def test_ad_spend_upsert_ignores_older_pulls(spark, sf_mid):
    raw = load_table(spark, sf_mid, "ad_spend")
    current = ing.latest_ad_spend(raw)
    older = raw.withColumn("pulled_at", F.col("pulled_at") - F.expr("INTERVAL 3 DAYS")).withColumn(
        "spend", F.col("spend") + 1)
    merged = ing.upsert_ad_spend(current, older)
    assert sorted(rows_of(merged)) == sorted(rows_of(current))


def test_ingest_funnel_keeps_partial_counts_and_drops_copies(spark, odd_dir, scratch_dir):
    out = ingest_jobs.ingest_funnel(spark, odd_dir, out_dir=scratch_dir)
    raw = load_table(spark, odd_dir, "funnel")
    valid = raw.where(" AND ".join(f"coalesce({c}, 0) >= 0" for c in
                                   ["installs", "fs_shown", "ob_completed", "login_users",
                                    "premium_load", "premium_ctr", "checkout_load",
                                    "order_created", "payments", "d0_cancellations"]))
    assert out.count() == valid.distinct().count()
    s1 = out.agg(F.sum("installs")).first()[0]
    s2 = valid.distinct().agg(F.sum("installs")).first()[0]
    assert s1 == s2
    assert dict(out.dtypes)["arms"] == "array<string>"


def test_filter_by_value_rules(spark, sf_mid):
    raw = load_table(spark, sf_mid, "funnel")
    total = raw.count()
    assert funnel_jobs.filter_by_value(spark, sf_mid, None).count() == total
    assert funnel_jobs.filter_by_value(spark, sf_mid, "").count() == total
    assert funnel_jobs.filter_by_value(spark, sf_mid, "all").count() == total
    meta = funnel_jobs.filter_by_value(spark, sf_mid, "Meta")
    _, expected = duck_rows(sf_mid, "SELECT count(*) FROM funnel WHERE channel = 'Meta'")
    assert meta.count() == expected[0][0]


def test_filter_by_values_rules(spark, sf_mid):
    assert funnel_jobs.filter_by_values(spark, sf_mid, []).count() == 0
    assert funnel_jobs.filter_by_values(spark, sf_mid, None).count() == 0
    got = funnel_jobs.filter_by_values(spark, sf_mid, ["hi", "ta", "hi", None]).count()
    _, expected = duck_rows(sf_mid, "SELECT count(*) FROM funnel WHERE lang IN ('hi', 'ta')")
    assert got == expected[0][0]


def test_date_range_filter(spark, sf_mid):
    got = payment_jobs.filter_by_date_range(spark, sf_mid, "2026-02-01", "2026-02-14").count()
    _, expected = duck_rows(sf_mid, "SELECT count(*) FROM payments WHERE created_at_ist::DATE "
                                    "BETWEEN DATE '2026-02-01' AND DATE '2026-02-14'")
    assert got == expected[0][0]
    total = load_table(spark, sf_mid, "payments").count()
    assert payment_jobs.filter_by_date_range(spark, sf_mid, None, "2026-02-14").count() == total
    assert payment_jobs.filter_by_date_range(spark, sf_mid, "2026-02-14", "2026-02-01").count() == 0


@pytest.mark.parametrize("kind,where", [
    ("billable", "status IN ('SUCCESS','REFUNDED') AND (payment_method IS NULL OR "
                 "payment_method <> 'ADMIN_GRANT') AND amount > 100"),
    ("successful", "status = 'SUCCESS' AND amount > 100"),
    ("captured", "status IN ('SUCCESS','REFUNDED') AND amount > 100"),
    ("attempted", "amount > 100"),
])
def test_payment_populations(spark, odd_dir, kind, where):
    got = payment_jobs.payment_population(spark, odd_dir, kind).count()
    _, expected = duck_rows(odd_dir, f"SELECT count(*) FROM payments WHERE {where}")
    assert got == expected[0][0]


def test_unknown_population_fails(spark, sf_small):
    with pytest.raises(ValueError):
        payment_jobs.payment_population(spark, sf_small, "refunds")


def test_select_filter_treats_zero_as_a_value(spark):
    df = spark.createDataFrame([(0,), (1,), (None,)], "experiment int")
    assert flt.by_select(df, "experiment", 0).count() == 1


def test_input_quality_report_counts(spark, odd_dir):
    rep = ingest_jobs.input_quality_report(spark, odd_dir, as_of=dt.date(2026, 3, 5))
    rows = {(r["table_name"], r["check_name"]): r for r in rep.collect()}
    _, e = duck_rows(odd_dir, "SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) FROM payments")
    assert rows[("payments", "repeated")]["bad_rows"] == e[0][0]
    _, e = duck_rows(odd_dir, "SELECT count(*) FROM payment_updates WHERE payment_id NOT IN (SELECT payment_id FROM payments)")
    assert rows[("payment_updates", "orphan")]["bad_rows"] == e[0][0]
    _, e = duck_rows(odd_dir, "SELECT count(*) FROM trials WHERE trial_green_cohort_users IS NULL OR trial_green_cohort_users NOT IN ('Yes','No')")
    assert rows[("trials", "bad_green_flag")]["bad_rows"] == e[0][0]
    _, e = duck_rows(odd_dir, "SELECT count(*) FROM activity WHERE received_at > ts + INTERVAL 1 DAY")
    assert rows[("activity", "late")]["bad_rows"] == e[0][0]
    assert len(rows) == 17


def test_repeated_rows_are_counted_without_shuffling_their_texts(spark, capsys):
    # Made-up events: texts that only differ in where they end, or in a null; one row comes twice.
    at = dt.datetime(2026, 3, 1)
    texts = [("a", "b", "c"), ("ab", "", "c"), ("a", None, "c"), (None, "a", "c"), ("a", "-", "c"),
             ("a", "1:b", "c"), ("a", "b", "c")]
    events = spark.createDataFrame([(1, 1, "app_open", at, at, *t) for t in texts],
                                   SCHEMAS["activity"])
    tables = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    report = input_quality_report(tables | {"activity": events}, dt.date(2026, 3, 5))
    found = report.where("table_name = 'activity' AND check_name = 'repeated'").first()
    assert (found["bad_rows"], found["total_rows"]) == (1, 7)
    report.explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert shuffled and not any("props" in line for line in shuffled)
