"""Funnel, marketing and experiment jobs: read the tables under a folder, run a report.

Each job takes ``(spark, tables_dir)`` plus keyword parameters; ``as_of``
defaults to the session's reporting date (see ``growthlens.config``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.config import resolve_as_of
from growthlens.operators import experiments as ex
from growthlens.operators import funnel as fn
from growthlens.operators import user_funnels as uf
from growthlens.sources.tables import load_table


def _funnel(spark, tables_dir):
    return load_table(spark, tables_dir, "funnel")


def d0_daily_funnel(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return fn.d0_daily_funnel(_funnel(spark, tables_dir), resolve_as_of(spark, as_of))


def d0_channel_funnel(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return fn.d0_channel_funnel(_funnel(spark, tables_dir), resolve_as_of(spark, as_of))


def d0_weekly_funnel(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return fn.d0_weekly_funnel(_funnel(spark, tables_dir), resolve_as_of(spark, as_of))


def d0_campaign_data(spark: SparkSession, tables_dir: str, as_of=None,
                     min_installs: int = 500) -> DataFrame:
    return fn.d0_campaign_data(_funnel(spark, tables_dir), resolve_as_of(spark, as_of),
                               min_installs=min_installs)


def mkt_daily_channel(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return fn.mkt_daily_channel(_funnel(spark, tables_dir), resolve_as_of(spark, as_of))


def mkt_weekly_channel(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return fn.mkt_weekly_channel(_funnel(spark, tables_dir), resolve_as_of(spark, as_of))


def mkt_lang_data(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return fn.mkt_lang_data(_funnel(spark, tables_dir), resolve_as_of(spark, as_of))


def channel_mix(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return fn.channel_mix(_funnel(spark, tables_dir), resolve_as_of(spark, as_of))


def funnel_dropoff(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return fn.funnel_dropoff(_funnel(spark, tables_dir), resolve_as_of(spark, as_of))


def _summary(spark, tables_dir, as_of):
    return ex.ab_experiment_summary(_funnel(spark, tables_dir), resolve_as_of(spark, as_of),
                                    ordered=False)


def _trend(spark, tables_dir, as_of):
    return ex.ab_daily_trend(_funnel(spark, tables_dir), resolve_as_of(spark, as_of),
                             ordered=False)


def arms_vs_control(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Which experiment arms beat control over the last 90 days."""
    return ex.arms_vs_control(_funnel(spark, tables_dir), resolve_as_of(spark, as_of))


def ab_experiment_summary(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return ex.ab_experiment_summary(_funnel(spark, tables_dir), resolve_as_of(spark, as_of))


def ab_daily_trend(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return ex.ab_daily_trend(_funnel(spark, tables_dir), resolve_as_of(spark, as_of))


def ab_impact_kpis(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return ex.ab_impact_kpis(_summary(spark, tables_dir, as_of))


def ab_ranking(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return ex.ab_ranking(_summary(spark, tables_dir, as_of))


def ab_coverage(spark: SparkSession, tables_dir: str, as_of=None, start=None,
                end=None) -> DataFrame:
    return ex.ab_coverage(_trend(spark, tables_dir, as_of), start, end)


def ab_cvr_matrix(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return ex.ab_cvr_matrix(_summary(spark, tables_dir, as_of))


def ab_trend_matrix(spark: SparkSession, tables_dir: str, as_of=None, experiment=None,
                    start=None, end=None) -> DataFrame:
    """One experiment's daily arm columns; by default the lowest experiment id in the trend."""
    trend = _trend(spark, tables_dir, as_of)
    if experiment is None:
        first = trend.agg({"experiment": "min"}).first()[0]
        experiment = -1 if first is None else first
    return ex.ab_trend_matrix(trend, experiment, start, end)


def ab_funnel_breakdown(spark: SparkSession, tables_dir: str, as_of=None,
                        experiment=None) -> DataFrame:
    """One experiment's funnel steps by arm; by default the experiment ranked first."""
    summary = _summary(spark, tables_dir, as_of)
    if experiment is None:
        top = ex.ab_ranking(summary).where("rank = 1").first()
        experiment = -1 if top is None else top["experiment"]
    return ex.ab_funnel_breakdown(summary, experiment)


def ab_significance(spark: SparkSession, tables_dir: str, as_of=None,
                    alpha: float = 0.05) -> DataFrame:
    return ex.ab_significance(_summary(spark, tables_dir, as_of), alpha)


def ab_lift(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return ex.ab_lift(_summary(spark, tables_dir, as_of))


def ab_history(spark: SparkSession, tables_dir: str, as_of=None,
               active_days: int = 7) -> DataFrame:
    return ex.ab_history(_funnel(spark, tables_dir), resolve_as_of(spark, as_of), active_days)


def ab_sample_ratio_check(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return ex.ab_sample_ratio_check(_summary(spark, tables_dir, as_of))


def ab_bayes_prob_to_beat(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return ex.ab_bayes_prob_to_beat(_summary(spark, tables_dir, as_of))


def ab_revenue_by_arm(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return ex.ab_revenue_by_arm(load_table(spark, tables_dir, "acquisitions"),
                                load_table(spark, tables_dir, "payments"),
                                resolve_as_of(spark, as_of))


def experiment_readout(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return ex.experiment_readout(_summary(spark, tables_dir, as_of),
                                 ab_revenue_by_arm(spark, tables_dir, as_of))


def ab_interactions(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return ex.ab_interactions(_funnel(spark, tables_dir), resolve_as_of(spark, as_of))


def activation_funnel(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return uf.activation_funnel(load_table(spark, tables_dir, "acquisitions"),
                                load_table(spark, tables_dir, "activity"),
                                resolve_as_of(spark, as_of))


def filter_by_value(spark: SparkSession, tables_dir: str, value="Meta") -> DataFrame:
    """Funnel rows whose channel equals ``value``; None, '' or 'all' keep every row."""
    from growthlens.operators.filters import by_select
    return by_select(_funnel(spark, tables_dir), "channel", value)


def filter_by_values(spark: SparkSession, tables_dir: str, langs=("hi", "ta")) -> DataFrame:
    """Funnel rows whose language is one of ``langs``; an empty or missing list keeps none."""
    from growthlens.operators.filters import by_multi_select
    return by_multi_select(_funnel(spark, tables_dir), "lang", langs)


def ab_arm_daily_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.ab_arm_daily_lift(load_table(spark, tables_dir, "funnel"))
