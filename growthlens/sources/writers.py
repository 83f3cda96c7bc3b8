"""Table writers shared by the ingestion and publishing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, partition_col: str, key_col: str | None = None,
                      partitions: int | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet partitioned by ``partition_col`` (for example a day).

    Rows are gathered by partition value first. Adaptive execution then merges
    light days into one task and splits a heavy one over several, so the number
    of tasks and files follows the data volume. With an explicit number of
    ``partitions``, rows are range-partitioned on (partition value, key) instead.
    Dynamic partition overwrite replaces only the day folders present in
    ``df``: rerunning a load replaces its days instead of duplicating them.
    """
    if partitions:
        cols = [partition_col] + ([key_col] if key_col else [])
        df = df.repartitionByRange(partitions, *cols)
    else:
        df = df.hint("rebalance", partition_col)
    (df.write.mode(mode)
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)
