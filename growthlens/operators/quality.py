"""Input validation report: repeated, late, malformed and orphan rows per table.

Each table is scanned once: its checks are ``count_if`` columns of one
aggregate, and repeated rows are total rows minus distinct rows.  A digest
stands for a row's texts there, so that long ones are neither shuffled nor
held.  The per-table rows are then stacked into one small report that a
scheduler can gate on before publishing reports.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from growthlens.config import resolve_as_of
from growthlens.functions.partitions import partitions_for
from growthlens.functions.rates import rate
from growthlens.operators.filters import valid_event
from growthlens.sources.tables import FUNNEL_COUNTS

# Payment statuses the gateways export.
KNOWN_STATUSES = ["SUCCESS", "FAILED", "PENDING", "REFUNDED", "CANCELLED"]
# Green flag values of the trial summary.
GREEN_FLAGS = ["Yes", "No"]


class QualityCheckFailed(RuntimeError):
    """Raised by ``gate`` when a check's bad share exceeds its threshold."""


def _row_key(table: DataFrame) -> Column:
    """Equal for equal rows only: a row's values, with one SHA-256 in place of all its texts.

    Each text goes in with its length, so that no two rows' texts read the same.
    """
    texts = [f.name for f in table.schema.fields if f.dataType == StringType()]
    values = [F.col(c) for c in table.columns if c not in texts]
    if texts:
        values.append(F.unhex(F.sha2(F.concat(*[
            F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-"))
            for c in texts]), 256)).alias("texts"))
    return F.struct(*values)


def _table_checks(name: str, table: DataFrame, checks: dict[str, Column],
                  joined: DataFrame | None = None) -> DataFrame:
    """The checks of one table, or of its rows ``joined`` to what a check needs."""
    rows = (table if joined is None else joined).select(
        _row_key(table).alias("_row"),
        *[F.coalesce(c, F.lit(False)).alias(k) for k, c in checks.items()])
    totals = rows.repartition(partitions_for(table), "_row").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_distinct("_row").alias("distinct_rows"),
        *[F.count_if(k).alias(k) for k in checks])
    items = [F.struct(F.lit("repeated").alias("check_name"),
                      (F.col("total_rows") - F.col("distinct_rows")).alias("bad_rows"))]
    items += [F.struct(F.lit(k).alias("check_name"), F.col(k).alias("bad_rows")) for k in checks]
    return totals.select(F.lit(name).alias("table_name"), "total_rows",
                         F.inline(F.array(*items)))


def input_quality_report(tables: dict[str, DataFrame], as_of) -> DataFrame:
    """One row per (table, check) with bad rows, total rows and their share in percent."""
    as_of = resolve_as_of(None, as_of)
    future = _dt.datetime.combine(as_of + _dt.timedelta(days=2), _dt.time())
    neg = None
    for c in FUNNEL_COUNTS:
        neg = (F.col(c) < 0) if neg is None else (neg | (F.col(c) < 0))
    payment_ids = tables["payments"].select("payment_id").distinct()
    updates = tables["payment_updates"].join(
        payment_ids.withColumn("_known", F.lit(True)), "payment_id", "left")
    parts = [
        _table_checks("funnel", tables["funnel"], {
            "negative_count": neg,
            "late": F.col("loaded_at") > F.date_add("install_date", 2).cast("timestamp_ntz")}),
        _table_checks("acquisitions", tables["acquisitions"], {}),
        _table_checks("payments", tables["payments"], {
            "null_amount": F.col("amount").isNull(),
            "unknown_status": ~F.coalesce(F.col("status").isin(KNOWN_STATUSES), F.lit(False)),
            "future": F.col("created_at_ist") >= F.lit(future).cast("timestamp_ntz")}),
        _table_checks("payment_updates", tables["payment_updates"],
                      {"orphan": F.col("_known").isNull()}, joined=updates),
        _table_checks("trials", tables["trials"], {
            "bad_green_flag": ~F.coalesce(
                F.col("trial_green_cohort_users").isin(GREEN_FLAGS), F.lit(False))}),
        _table_checks("ad_spend", tables["ad_spend"], {"null_spend": F.col("spend").isNull()}),
        _table_checks("activity", tables["activity"], {
            "bad_clock": ~F.coalesce(valid_event(), F.lit(False)),
            "late": F.col("received_at") > F.col("ts") + F.expr("INTERVAL 1 DAY")}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "check_name", F.col("bad_rows").cast("long"),
                      F.col("total_rows").cast("long"),
                      rate("bad_rows", "total_rows", 2).alias("bad_pct")
                      ).orderBy("table_name", "check_name")


def gate(report: DataFrame, thresholds: dict[tuple[str, str], float]) -> DataFrame:
    """Fail when a chosen (table, check) has a bad share above its threshold (percent)."""
    rows = report.collect()
    breaches = []
    for r in rows:
        limit = thresholds.get((r["table_name"], r["check_name"]))
        if limit is not None and (r["bad_pct"] or 0.0) > limit:
            breaches.append(f"{r['table_name']}.{r['check_name']}={r['bad_pct']}% > {limit}%")
    if breaches:
        raise QualityCheckFailed("; ".join(breaches))
    return report


def _check_sql(table: str, checks: dict[str, str]) -> str:
    parts = [f"SELECT '{table}' AS table_name, 'repeated' AS check_name, "
             f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) "
             f"AS bad_rows, (SELECT count(*) FROM {table}) AS total_rows"]
    for name, cond in checks.items():
        parts.append(f"SELECT '{table}', '{name}', (SELECT count(*) FROM {table} WHERE {cond}), "
                     f"(SELECT count(*) FROM {table})")
    return " UNION ALL ".join(parts)


INPUT_QUALITY_REPORT_SQL = "WITH r AS (" + " UNION ALL ".join([
    _check_sql("funnel", {
        "negative_count": " OR ".join(f"{c} < 0" for c in FUNNEL_COUNTS),
        "late": "loaded_at > (install_date + 2)::TIMESTAMP"}),
    _check_sql("acquisitions", {}),
    _check_sql("payments", {
        "null_amount": "amount IS NULL",
        "unknown_status": "status IS NULL OR status NOT IN ('SUCCESS', 'FAILED', 'PENDING', 'REFUNDED', 'CANCELLED')",
        "future": "created_at_ist >= (DATE '$as_of' + 2)::TIMESTAMP"}),
    _check_sql("payment_updates", {
        "orphan": "payment_id NOT IN (SELECT payment_id FROM payments)"}),
    _check_sql("trials", {
        "bad_green_flag": "trial_green_cohort_users IS NULL OR trial_green_cohort_users NOT IN ('Yes', 'No')"}),
    _check_sql("ad_spend", {"null_spend": "spend IS NULL"}),
    _check_sql("activity", {
        "bad_clock": "NOT (ts >= TIMESTAMP '2020-01-01' AND ts <= received_at + INTERVAL 1 DAY)",
        "late": "received_at > ts + INTERVAL 1 DAY"}),
]) + """)
SELECT table_name, check_name, bad_rows::BIGINT AS bad_rows, total_rows::BIGINT AS total_rows,
  (2 * bad_rows * 10000 + total_rows) // nullif(2 * total_rows, 0) / 100.0 AS bad_pct
FROM r ORDER BY 1, 2
"""
