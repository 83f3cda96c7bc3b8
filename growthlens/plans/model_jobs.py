"""Model jobs over the tables under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.config import resolve_as_of
from growthlens.operators import models as md
from growthlens.sources.tables import load_table


def campaign_cvr_shrinkage(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return md.campaign_cvr_shrinkage(load_table(spark, tables_dir, "funnel"),
                                     resolve_as_of(spark, as_of))


def trial_conversion_model(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return md.trial_conversion_model(load_table(spark, tables_dir, "trials"),
                                     load_table(spark, tables_dir, "acquisitions"),
                                     load_table(spark, tables_dir, "payments"),
                                     resolve_as_of(spark, as_of))


def churn_risk_model(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return md.churn_risk_model(load_table(spark, tables_dir, "payments"),
                               load_table(spark, tables_dir, "activity"),
                               load_table(spark, tables_dir, "trials"),
                               resolve_as_of(spark, as_of))
