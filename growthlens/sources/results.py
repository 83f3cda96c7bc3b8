"""Exported report results: folders of JSON documents that wrap row arrays.

A document looks like ``{"query_result": {"data": {"rows": [{...}, ...]}}}``.
Reading unwraps the rows with ``inline``; a document without that path
(an error, an empty result) yields no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType


def document_schema(row_schema: StructType) -> StructType:
    rows = StructField("rows", ArrayType(row_schema))
    data = StructField("data", StructType([rows]))
    return StructType([StructField("query_result", StructType([data]))])


def load_result_json(spark: SparkSession, path: str, row_schema: StructType,
                     multi_line: bool = True) -> DataFrame:
    """Typed rows of every result document under ``path`` (files or folders)."""
    docs = (spark.read.schema(document_schema(row_schema)).option("multiLine", multi_line)
            .option("recursiveFileLookup", "true").json(path))
    return docs.select(F.inline(F.coalesce("query_result.data.rows",
                                           F.array().cast(ArrayType(row_schema)))))


def export_result_json(df: DataFrame, path: str, group_col: str) -> None:
    """Write ``df`` as result documents, one per value of ``group_col`` (one per line).

    Each document holds the rows of one group, so keep groups small (for
    example a month of a daily report).
    """
    fields = [F.col(c) for c in df.columns]
    docs = df.groupBy(group_col).agg(F.collect_list(F.struct(*fields)).alias("rows"))
    wrapped = docs.select(F.struct(F.struct("rows").alias("data")).alias("query_result"))
    wrapped.write.mode("overwrite").json(path)
