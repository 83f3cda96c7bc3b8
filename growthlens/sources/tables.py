"""Fact tables with declared schemas.

Each input is a table of the catalog or Parquet (a file or a folder of files, partitioned or not)
and is projected onto its declared schema.  Columns whose stored type already matches are taken as
they are, so column pruning and filter pushdown still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.utils import AnalysisException


def _schema(spec: str) -> StructType:
    kinds = {"long": LongType(), "string": StringType(), "date": DateType(),
             "ts": TimestampNTZType()}
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


FUNNEL_COUNTS = [
    "installs", "fs_shown", "ob_completed", "login_users", "premium_load",
    "premium_ctr", "checkout_load", "order_created", "payments", "d0_cancellations",
]

SCHEMAS: dict[str, StructType] = {
    # Day-zero conversion funnel: additive partial counts per install date and dimensions.
    "funnel": _schema(
        "install_date date, channel string, tracker_campaign_name string, lang string, "
        "test_bucket string, " + ", ".join(f"{c} long" for c in FUNNEL_COUNTS) + ", loaded_at ts"),
    # One row per app install (re-installs repeat the user).
    "acquisitions": _schema(
        "user_id long, install_ts ts, channel string, campaign string, lang string, "
        "device_os string, test_bucket string"),
    # One row per payment attempt; amount in paise, duration in days as text.
    "payments": _schema(
        "payment_id long, user_id long, created_at_ist ts, amount long, duration string, "
        "status string, payment_method string, type string, payment_provider string"),
    # Later status changes of payment attempts (webhooks).
    "payment_updates": _schema(
        "update_id long, payment_id long, status string, updated_at_ist ts, "
        "received_at_ist ts, reason string"),
    # One row per trial user.
    "trials": _schema(
        "user_id long, trial_payment_date date, trial_green_cohort_users string, "
        "trial_practice_days long, d0_lesson_count long, d1_lesson_count long, "
        "d2_lesson_count long"),
    # Daily ad platform pulls per campaign; spend in whole rupees.
    "ad_spend": _schema(
        "dt date, channel string, campaign string, spend long, impressions long, clicks long, "
        "pulled_at ts"),
    # App events; ts is device time, received_at server time.
    "activity": _schema(
        "event_id long, user_id long, event string, ts ts, received_at ts, platform string, "
        "app_version string, props string"),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _fitted(column: Column, stored: DataType, declared: DataType, name: str) -> Column:
    """The column in its declared type; a value that the type can't hold fails the query."""
    if stored == declared:
        return column
    value = column.try_cast(declared)
    same = value.try_cast(stored).eqNullSafe(column)
    wrong = F.concat(F.lit(f"{name} doesn't fit {declared.simpleString()}: "), column.cast("string"))
    return F.when(same, value).otherwise(F.raise_error(wrong).cast(declared))


def read_table(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """Read a table with exactly the declared columns and types.

    `source` is a name in the catalog or, if it has a slash, the path of a Parquet file or folder.
    Further stored columns are left out and never read. A missing table or column fails, as does
    a stored value that would change in its declared type, whatever the session's ANSI setting.
    """
    df = spark.read.parquet(source) if "/" in source else spark.table(source)
    stored = {field.name.lower(): field.dataType for field in df.schema.fields}
    return df.select([_fitted(F.col(f"`{f.name}`"), stored.get(f.name.lower(), f.dataType),
                              f.dataType, f.name).alias(f.name) for f in schema.fields])


def load_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema.

    `tables` is a folder or, without a slash, a schema of the catalog: ``growth`` reads the tables
    ``growth.payments``, ``growth.funnel`` and so on.
    """
    source = table_path(tables, name) if "/" in tables else f"{tables}.{name}"
    return read_table(spark, source, SCHEMAS[name])


def read_stored(spark: SparkSession, path: str,
                schema: StructType | None = None) -> DataFrame | None:
    """A table that a job keeps under ``path``, or None before its first write."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
