"""Partitions for steps that hold many distinct rows at once."""

from __future__ import annotations

from pyspark.sql import DataFrame


def partitions_for(table: DataFrame) -> int:
    """How many partitions to deal a table's rows out to so that each task holds few of them.

    It follows the splits in which the table is read, so a task's share stays the same
    however large the table gets. An empty table may have no splits.
    """
    return 4 * max(1, table.rdd.getNumPartitions())
