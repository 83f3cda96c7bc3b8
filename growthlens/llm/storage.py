"""Intermediate tables of a run, kept where every executor can read them again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.config import run_dir


class RunFolder:
    """A new folder under ``spark.checkpoint.dir`` that holds one run's tables.

    Writing a table cuts the lineage: if an executor is lost, only its own tasks run again,
    not the jobs before.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = run_dir(spark, job)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")
