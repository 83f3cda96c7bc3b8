"""Reading tables by name or path with declared types, and labelling reports."""

import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from growthlens.functions.labels import label_report
from growthlens.plans import payment_jobs, report_jobs
from growthlens.sources.tables import SCHEMAS, load_table, read_table

from compare import rows_of

PAYMENTS = SCHEMAS["payments"]


@pytest.fixture()
def schema_name(spark, scratch_dir):
    name = f"growth_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch_dir}/{name}'")
    return name


def test_name_file_and_folder_give_equal_rows(spark, odd_dir, scratch_dir, schema_name):
    stored = spark.read.parquet(f"{odd_dir}/payments.parquet").withColumns(
        {"note": F.lit("x"), "user_id": F.col("user_id").cast("decimal(20,0)")})
    stored.repartition(5).write.saveAsTable(f"{schema_name}.payments")
    stored.repartition(3).write.parquet(f"{scratch_dir}/folder")
    expected = sorted(rows_of(spark.read.parquet(f"{odd_dir}/payments.parquet")), key=str)
    for source in (f"{schema_name}.payments", f"{scratch_dir}/folder", f"{odd_dir}/payments.parquet"):
        table = read_table(spark, source, PAYMENTS)
        assert table.schema.names == PAYMENTS.names and sorted(rows_of(table), key=str) == expected
        assert [f.dataType for f in table.schema] == [f.dataType for f in PAYMENTS]
    # Every job takes a catalog schema in place of a folder.
    assert rows_of(payment_jobs.rev_daily(spark, schema_name, "2026-03-05")) == rows_of(
        payment_jobs.rev_daily(spark, odd_dir, "2026-03-05"))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_what_does_not_fit_fails(spark, scratch_dir, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        for i, (value, declared) in enumerate([("'12x'", "long"), ("1.5D", "long"), ("5000000000", "int"),
                                               ("TIMESTAMP_NTZ'2026-01-01 10:00:00'", "date")]):
            path = f"{scratch_dir}/{i}"
            spark.sql(f"SELECT {value} AS v").write.parquet(path)
            schema = spark.createDataFrame([], f"v {declared}").schema
            with pytest.raises(PySparkException):
                read_table(spark, path, schema).collect()
        with pytest.raises(PySparkException):
            read_table(spark, path, PAYMENTS)
        with pytest.raises(PySparkException):
            read_table(spark, "no_such_table", PAYMENTS)
        with pytest.raises(PySparkException):
            load_table(spark, f"{scratch_dir}/nowhere", "payments")
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_label_styles_and_failures(spark, odd_dir):
    row = spark.sql("SELECT 123456 AS n, 7 AS a, 20 AS b, DATE'2026-02-03' AS d, 0.24D AS s, -3D AS t")
    labels = {"l1": ("count", "n"), "l2": ("rupees", "n"), "l3": ("percent", "a", "b"),
              "l4": ("month_day", "d"), "l5": ("day_month", "d"), "l6": ("numeric_date", "d"),
              "l7": ("signed_points", "t"), "l8": ("signed_percent", "s")}
    assert tuple(label_report(row, labels).first())[6:] == (
        "1.2L", "₹1.2L", "35.0", "Feb 3", "3 Feb", "02-03", "-3.0pp", "+0.24%")
    for wrong in (("shout", "n"), ("count", "gone"), ("percent", "a"), ("count", "a", "b")):
        with pytest.raises(ValueError):
            label_report(row, {"label": wrong})
    with pytest.raises(ValueError):
        label_report(row, {"n": ("count", "a")})
    cohorts = report_jobs.label_cohort_performance(spark, odd_dir).collect()
    assert all(r.gap_label == "-" if r.gap_pp is None else r.gap_label.endswith("pp") for r in cohorts)
    assert [r.week_label for r in cohorts] == [f"{r.week_start:%b} {r.week_start.day}" for r in cohorts]
