"""Tables that are corrected day by day, several of them as one.

A load replaces whole days. It writes the new rows of those days next to the old ones, and
becomes visible for all tables at once when it is committed, by one small write that says which
version of each day holds. A load that fails before leaves nothing but unused files and can be
run again. Old versions stay until the storage's own retention removes them.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from growthlens.sources.tables import read_stored

#: The day under which a table that isn't kept by day is stored.
WHOLE = _dt.date(1970, 1, 1)
_VERSIONS = "name string, dt date, version string, number long"


class Load:
    """Changes to the day tables under `path`, seen by others once committed.

    One load runs at a time. `number` orders the loads; the versions of all days are known to the
    driver, at most one row per table and calendar day.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        stored = read_stored(spark, f"{path}/versions", StructType.fromDDL(_VERSIONS))
        rows = [] if stored is None else stored.groupBy("name", "dt").agg(
            F.max("number").alias("number"), F.max_by("version", "number").alias("version")).collect()
        self.number = 1 + max((row.number for row in rows), default=0)
        self.current = {(row["name"], row["dt"]): row["version"] for row in rows}
        self.changed: set[tuple[str, _dt.date]] = set()

    def read(self, name: str, schema: str | StructType, days=None) -> DataFrame:
        """The rows of a table, of all days or of some, with this load's own changes."""
        wanted = [(day, version) for (table, day), version in self.current.items()
                  if table == name and (days is None or day in days)]
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not wanted:
            return self.spark.createDataFrame([], schema)
        full = StructType([*schema.fields, StructField("version", StringType())])
        if "dt" not in schema.names:
            full.add("dt", "date")
        stored = self.spark.read.schema(full).parquet(f"{self.path}/{name}")
        valid = self.spark.createDataFrame(wanted, "dt date, version string")
        # The literals reach the scan: other versions and most other days aren't read.
        first, last = min(day for day, _ in wanted), max(day for day, _ in wanted)
        return (stored.where(F.col("version").isin(sorted({version for _, version in wanted}))
                             & F.col("dt").between(first, last))
                .join(F.broadcast(valid), ["dt", "version"]).select(*schema.names))

    def replace(self, name: str, rows: DataFrame, days) -> None:
        """Give the days exactly these rows; a day without rows becomes empty."""
        if "dt" not in rows.columns:
            rows = rows.withColumn("dt", F.lit(WHOLE))
        version = uuid.uuid4().hex
        # Light days share a file and heavy ones are split; sorted rows let a reader skip days.
        rows.hint("rebalance", "dt").sortWithinPartitions("dt").write.parquet(
            f"{self.path}/{name}/version={version}")
        for day in days:
            self.current[name, day] = version
            self.changed.add((name, day))

    def commit(self) -> None:
        if self.changed:
            rows = [(name, day, self.current[name, day], self.number) for name, day in self.changed]
            self.spark.createDataFrame(rows, _VERSIONS).coalesce(1).write.mode("append").parquet(
                f"{self.path}/versions")


def days_of(*tables: DataFrame) -> list[_dt.date]:
    """The distinct days of all tables, by their column ``dt``; bounded by the calendar."""
    days = tables[0].select("dt")
    for table in tables[1:]:
        days = days.union(table.select("dt"))
    return [row.dt for row in days.where("dt is not null").distinct().collect()]
