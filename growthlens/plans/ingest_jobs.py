"""Ingestion and validation jobs: raw tables in, clean tables and quarantines out.

Each job writes under a new run folder inside the shared folder named by
``spark.checkpoint.dir`` (or under ``out_dir`` when given) and returns the
clean table read back from storage, so the result is what downstream jobs
will see.  Reruns write with dynamic partition overwrite: a day is replaced,
never appended twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from growthlens.config import resolve_as_of, run_dir
from growthlens.operators import ingest as ing
from growthlens.operators import quality as qa
from growthlens.operators.user_funnels import build_funnel as build_user_funnel
from growthlens.sources.tables import SCHEMAS, load_table
from growthlens.sources.writers import write_partitioned, write_table


def _out(spark, job, out_dir):
    return out_dir or run_dir(spark, job)


def ingest_payments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean payments table partitioned by day, plus a quarantine of invalid rows."""
    out = _out(spark, "ingest_payments", out_dir)
    clean, bad = ing.clean_payments(load_table(spark, tables_dir, "payments"))
    write_partitioned(clean, f"{out}/payments", "dt", key_col="payment_id")
    write_table(bad, f"{out}/payments_quarantine")
    cols = [f.name for f in SCHEMAS["payments"].fields] + ["dt"]
    return spark.read.parquet(f"{out}/payments").select(*cols)


def ingest_funnel(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean funnel table partitioned by install date; late rows land in their own install date."""
    out = _out(spark, "ingest_funnel", out_dir)
    clean, bad = ing.clean_funnel(load_table(spark, tables_dir, "funnel"))
    write_partitioned(clean, f"{out}/funnel", "install_date", key_col="loaded_at")
    write_table(bad, f"{out}/funnel_quarantine")
    cols = [f.name for f in SCHEMAS["funnel"].fields] + ["arms"]
    return spark.read.parquet(f"{out}/funnel").select(*cols)


def ingest_trials(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per trial user, impossible values set aside."""
    out = _out(spark, "ingest_trials", out_dir)
    clean, bad = ing.clean_trials(load_table(spark, tables_dir, "trials"))
    write_table(clean, f"{out}/trials")
    write_table(bad, f"{out}/trials_quarantine")
    return spark.read.parquet(f"{out}/trials")


def ingest_acquisitions(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """One acquisition per user (first install), partitioned by install date."""
    out = _out(spark, "ingest_acquisitions", out_dir)
    first = ing.first_acquisitions(load_table(spark, tables_dir, "acquisitions"))
    write_partitioned(first, f"{out}/acquisitions", "install_date", key_col="user_id")
    cols = ["user_id", "install_ts", "install_date", "channel", "campaign", "lang", "device_os",
            "test_bucket", "installs_seen"]
    return spark.read.parquet(f"{out}/acquisitions").select(*cols)


def ingest_ad_spend(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    existing_path: str | None = None) -> DataFrame:
    """Upsert the ad spend pulls into the spend table: the latest pull per campaign-day wins.

    With ``existing_path`` the current table is merged with the new pulls
    and the result is written as a new version next to it.
    """
    out = _out(spark, "ingest_ad_spend", out_dir)
    existing = spark.read.parquet(existing_path) if existing_path else None
    merged = ing.upsert_ad_spend(existing, load_table(spark, tables_dir, "ad_spend"))
    write_table(merged, f"{out}/ad_spend")
    return spark.read.parquet(f"{out}/ad_spend")


def input_quality_report(spark: SparkSession, tables_dir: str, as_of=None,
                         out_dir: str | None = None, thresholds=None) -> DataFrame:
    """Nightly validation counts per input table; written with ``as_of``; optional gate."""
    as_of = resolve_as_of(spark, as_of)
    names = ["funnel", "acquisitions", "payments", "payment_updates", "trials", "ad_spend",
             "activity"]
    report = qa.input_quality_report({n: load_table(spark, tables_dir, n) for n in names}, as_of)
    out = _out(spark, "input_quality", out_dir)
    write_table(report.withColumn("as_of", F.lit(as_of)), f"{out}/input_quality")
    report = spark.read.parquet(f"{out}/input_quality").drop("as_of")
    if thresholds:
        qa.gate(report, thresholds)
    return report


def build_funnel(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The day-zero funnel built from users' installs, events and payments, stored by install date."""
    out = _out(spark, "build_funnel", out_dir)
    funnel = build_user_funnel(*[load_table(spark, tables_dir, name) for name in
                                 ("acquisitions", "activity", "payments")])
    write_partitioned(funnel, f"{out}/funnel", "install_date")
    return spark.read.schema(funnel.schema).parquet(f"{out}/funnel").select(*funnel.columns)
