"""Report snapshots: publish named reports, and serve live rows or the last snapshot.

A snapshot folder holds one sub-folder per report, and each publish adds a
``version=<sortable stamp>`` folder with the report's rows and ``as_of``.
Spark's output committer makes a version visible only when its write job
succeeds, so a failed report leaves the previous version as the latest.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from growthlens.sources.tables import read_stored

LIVE = "live"
SNAPSHOT = "snapshot"

PUBLISH_SCHEMA = StructType([StructField("report", StringType()), StructField("status", StringType()),
                             StructField("rows", LongType()), StructField("error", StringType())])


def _version() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def write_snapshot(df: DataFrame, snapshot_dir: str, report: str, as_of) -> int:
    """Store ``df`` as a new version of ``report``; return its row count."""
    version = _version()
    path = f"{snapshot_dir}/{report}/version={version}"
    df.withColumn("as_of", F.lit(as_of).cast("date")).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def read_snapshot(spark: SparkSession, snapshot_dir: str, report: str) -> DataFrame | None:
    """The latest stored version of ``report`` (without bookkeeping columns), or None."""
    all_versions = read_stored(spark, f"{snapshot_dir}/{report}")
    if all_versions is None:
        return None
    latest = all_versions.agg(F.max("version")).first()[0]
    if latest is None:
        return None
    return all_versions.where(F.col("version") == latest).drop("version", "as_of")


def live_or_snapshot(live: DataFrame, snapshot: DataFrame | None) -> DataFrame:
    """Live rows when there are any, else the snapshot's rows; ``data_source`` tags which.

    Lazy: the snapshot is anti-joined against one row of the live result, so
    no action runs on the driver and the choice is made per execution.
    """
    tagged_live = live.withColumn("data_source", F.lit(LIVE))
    if snapshot is None:
        return tagged_live
    any_live = live.limit(1).select(F.lit(1).alias("_any"))
    fallback = (snapshot.select(*live.columns).join(F.broadcast(any_live), how="left_anti")
                .withColumn("data_source", F.lit(SNAPSHOT)))
    return tagged_live.unionByName(fallback)


def publish_reports(spark: SparkSession, builders: dict, inputs: dict[str, DataFrame],
                    names, snapshot_dir: str, as_of, concurrency: int = 4) -> DataFrame:
    """Compute each named report from shared inputs and store it as a new snapshot version.

    ``builders`` maps a report name to a function of the ``inputs`` dict.
    Inputs are persisted once, so every report reads the tables a single
    time, and up to ``concurrency`` reports run as concurrent Spark jobs
    sharing the cluster.  Unknown names fail before anything runs; a report
    that fails is recorded with its error and does not stop the others.
    """
    from concurrent.futures import ThreadPoolExecutor

    unknown = [n for n in names if n not in builders]
    if unknown:
        raise KeyError(f"unknown reports: {unknown}")
    cached = {k: v.persist(StorageLevel.MEMORY_AND_DISK) for k, v in inputs.items()}

    def one(name):
        try:
            rows = write_snapshot(builders[name](cached), snapshot_dir, name, as_of)
            return (name, "ok", rows, None)
        except Exception as exc:
            message = f"{type(exc).__name__}: {exc}".strip() or type(exc).__name__
            return (name, "failed", None, message)

    try:
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            results = list(pool.map(one, names))
    finally:
        for v in cached.values():
            v.unpersist()
    return spark.createDataFrame(results, PUBLISH_SCHEMA)
