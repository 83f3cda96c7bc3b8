"""Experiment assignment arrays.

``test_bucket`` holds a JSON array text whose element ``k`` (from 0) is the
row's arm in experiment ``k``.  Only the exact arm names below assign; ``OFF``,
other spellings, null elements, null arrays and text that is not an array of
strings assign nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Arm names, control first, in the order reports show them.
ARMS = ["CONTROL", "A", "B", "C"]
CONTROL = "CONTROL"


# A whole JSON array of strings and nulls; the JSON reader alone accepts more than that.
_ELEMENT = r'(?:"(?:[^"\\]++|\\.)*+"|null)'
_ARRAY = rf"\A\s*+\[\s*+(?:{_ELEMENT}\s*+(?:,\s*+{_ELEMENT}\s*+)*+)?\]\s*+\z"


def parse_arms(col="test_bucket") -> Column:
    """JSON array text to ``array<string>``; NULL when it is not such an array."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_ARRAY), F.from_json(c, "array<string>"))


def assignments(df: DataFrame, col: str = "test_bucket", keep=()) -> DataFrame:
    """One row per (input row, experiment) the row is assigned to.

    Emits ``experiment int`` and ``arm string`` next to the columns in ``keep``.
    A row with several experiments appears once per experiment.  Callers
    should filter and prune before calling: the unnest multiplies rows by the
    array length, and aggregating right after keeps the shuffle small.
    """
    exploded = df.select(*keep, F.posexplode(parse_arms(col)).alias("experiment", "arm"))
    return (exploded.where(F.col("arm").isin(ARMS))
            .withColumn("experiment", F.col("experiment").cast("int")))
