"""Dashboard report publishing and serving jobs.

``DASHBOARD_REPORTS`` names the seventeen reports the dashboards read, each
as a function of the shared inputs.  ``publish`` computes them for one
``as_of`` and stores each as a new snapshot version; pages then read live
rows when a report has any and fall back to the snapshot otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from growthlens.config import resolve_as_of, run_dir
from growthlens.functions.labels import count_label, currency_label, label_report, short_date_label
from growthlens.operators import anomalies as an
from growthlens.operators import cohorts as co
from growthlens.operators import experiments as ex
from growthlens.operators import funnel as fn
from growthlens.operators import growth as gr
from growthlens.operators import lifecycle as lc
from growthlens.operators import revenue as rv
from growthlens.operators.filters import lookback
from growthlens.sources.results import export_result_json, load_result_json
from growthlens.sources.snapshots import (
    live_or_snapshot as serve,
    publish_reports,
    read_snapshot,
)
from growthlens.sources.tables import load_table

# Longest look-back any dashboard report uses; inputs are cut to it before caching.
MAX_LOOKBACK_DAYS = 180


def dashboard_reports(as_of, **span) -> dict:
    """The dashboard reports as functions of ``{"funnel", "payments", "trials"}`` inputs.

    ``days=n`` gives all of them a look-back of n days in place of their own.
    """
    return {
        "d0_daily_funnel": lambda i: fn.d0_daily_funnel(i["funnel"], as_of, **span),
        "d0_channel_funnel": lambda i: fn.d0_channel_funnel(i["funnel"], as_of, **span),
        "d0_weekly_funnel": lambda i: fn.d0_weekly_funnel(i["funnel"], as_of, **span),
        "d0_campaign_data": lambda i: fn.d0_campaign_data(i["funnel"], as_of, **span),
        "mkt_daily_channel": lambda i: fn.mkt_daily_channel(i["funnel"], as_of, **span),
        "mkt_revenue_daily": lambda i: rv.mkt_revenue_daily(i["payments"], as_of, **span),
        "mkt_weekly_channel": lambda i: fn.mkt_weekly_channel(i["funnel"], as_of, **span),
        "mkt_lang_data": lambda i: fn.mkt_lang_data(i["funnel"], as_of, **span),
        "rev_daily": lambda i: rv.rev_daily(i["payments"], as_of, **span),
        "rev_weekly": lambda i: rv.rev_weekly(i["payments"], as_of, **span),
        "rev_payment_method": lambda i: rv.rev_payment_method(i["payments"], as_of, **span),
        "rev_by_type": lambda i: rv.rev_by_type(i["payments"], as_of, **span),
        "rev_success_rate": lambda i: rv.rev_success_rate(i["payments"], as_of, **span),
        "rev_providers": lambda i: rv.rev_providers(i["payments"], as_of, **span),
        "cohort_green_weekly": lambda i: co.cohort_green_weekly(i["trials"], as_of, **span),
        "ab_experiment_summary": lambda i: ex.ab_experiment_summary(i["funnel"], as_of, **span),
        "ab_daily_trend": lambda i: ex.ab_daily_trend(i["funnel"], as_of, **span),
    }


def dashboard_inputs(spark: SparkSession, tables_dir: str, as_of) -> dict[str, DataFrame]:
    """The three inputs, cut to the longest look-back so caching them stays bounded."""
    return {
        "funnel": lookback(load_table(spark, tables_dir, "funnel"), "install_date",
                           MAX_LOOKBACK_DAYS, as_of),
        "payments": lookback(load_table(spark, tables_dir, "payments"), "created_at_ist",
                             MAX_LOOKBACK_DAYS, as_of),
        "trials": lookback(load_table(spark, tables_dir, "trials"), "trial_payment_date",
                           MAX_LOOKBACK_DAYS, as_of),
    }


def publish(spark: SparkSession, tables_dir: str, as_of=None, names=None,
            snapshot_dir: str | None = None) -> DataFrame:
    """Publish the named dashboard reports (all by default); one row per report with its status."""
    as_of = resolve_as_of(spark, as_of)
    builders = dashboard_reports(as_of)
    names = list(builders) if names is None else list(names)
    snapshot_dir = snapshot_dir or run_dir(spark, "snapshots")
    return publish_reports(spark, builders, dashboard_inputs(spark, tables_dir, as_of), names,
                           snapshot_dir, as_of)


def publish_dashboard_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All seventeen dashboard reports for the session's reporting date."""
    return publish(spark, tables_dir)


def live_or_snapshot(spark: SparkSession, tables_dir: str, report: str = "d0_daily_funnel",
                     as_of=None, snapshot_dir: str | None = None) -> DataFrame:
    """A report's live rows, or its last stored snapshot when the live result is empty.

    Without ``snapshot_dir`` the report is first published to a new snapshot
    folder, as the nightly publish would have done.
    """
    as_of = resolve_as_of(spark, as_of)
    if snapshot_dir is None:
        snapshot_dir = run_dir(spark, "snapshots")
        publish(spark, tables_dir, as_of, [report], snapshot_dir)
    live = dashboard_reports(as_of)[report](dashboard_inputs(spark, tables_dir, as_of))
    return serve(live, read_snapshot(spark, snapshot_dir, report))


def rev_daily_result_json(spark: SparkSession, tables_dir: str, as_of=None,
                          out_dir: str | None = None) -> DataFrame:
    """Export the daily revenue report as monthly JSON result documents and read them back."""
    as_of = resolve_as_of(spark, as_of)
    report = rv.rev_daily(load_table(spark, tables_dir, "payments"), as_of)
    path = f"{out_dir or run_dir(spark, 'results')}/rev_daily"
    export_result_json(report.withColumn("_month", F.trunc("dt", "month")).select(
        *report.columns, "_month"), path, "_month")
    schema = StructType([f for f in report.schema.fields])
    return load_result_json(spark, path, schema, multi_line=False).orderBy("dt")


def label_revenue_daily(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The daily revenue report with Indian-style count, rupee and short date labels."""
    r = rv.rev_daily(load_table(spark, tables_dir, "payments"), resolve_as_of(spark, as_of),
                     ordered=False)
    return r.select("dt", "total", "txns", currency_label("total").alias("total_label"),
                    count_label("txns").alias("txns_label"),
                    short_date_label("dt").alias("dt_label")).orderBy("dt")


def label_cohort_performance(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The weekly trial cohorts with labels for the week, the trials, the green share and the gap."""
    report = co.cohort_performance(load_table(spark, tables_dir, "trials"),
                                   load_table(spark, tables_dir, "payments"), resolve_as_of(spark, as_of))
    return label_report(report, {"week_label": ("month_day", "week_start"),
                                 "trials_label": ("count", "trials"),
                                 "green_label": ("percent", "green", "trials"),
                                 "gap_label": ("signed_points", "gap_pp")})


def metric_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.flag_anomalies(an.watched_metrics(load_table(spark, tables_dir, "funnel"),
                                                load_table(spark, tables_dir, "payments")))


def user_lifecycle(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return lc.user_lifecycle(*[load_table(spark, tables_dir, name) for name in
                               ("acquisitions", "trials", "payments", "activity")],
                             resolve_as_of(spark, as_of))


def weekly_growth_summary(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return gr.weekly_growth_summary(load_table(spark, tables_dir, "funnel"),
                                    load_table(spark, tables_dir, "payments"),
                                    load_table(spark, tables_dir, "trials"),
                                    resolve_as_of(spark, as_of))


def channel_economics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.channel_economics(load_table(spark, tables_dir, "ad_spend"),
                                load_table(spark, tables_dir, "funnel"),
                                load_table(spark, tables_dir, "acquisitions"),
                                load_table(spark, tables_dir, "payments"))


def channel_payback(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return gr.channel_payback(load_table(spark, tables_dir, "ad_spend"),
                              load_table(spark, tables_dir, "acquisitions"),
                              load_table(spark, tables_dir, "payments"),
                              resolve_as_of(spark, as_of))
