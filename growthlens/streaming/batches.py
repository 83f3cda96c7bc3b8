"""Exactly-once micro-batch outputs for Structured Streaming jobs.

Totals per day or hour are kept by Spark's own stateful aggregation: its state has one row per
total, however many batches there are, and without a watermark a late row still reaches its own
day. After each batch all totals are written anew, in place of older ones.

Events and distinct user-days, of which there are too many for that, run a stateless
``foreachBatch`` that writes each micro-batch's rows under ``batch_id=<n>`` of a Parquet
table, overwriting only that batch's partitions.  Spark records a batch as
done in the checkpoint only after ``foreachBatch`` returns, and replays it
with the same id after a failure; the replay overwrites what the failed
attempt wrote, so nothing is lost or counted twice.  Readers fold the batch
outputs, so late rows simply update their own day whenever they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from growthlens.sources.tables import SCHEMAS, read_stored


def write_batch(df: DataFrame, batch_id: int, path: str, partition_cols=()) -> None:
    """Write one micro-batch's output under ``batch_id``, replacing a previous attempt.

    With partition columns (a day), rows are gathered by them first; adaptive
    execution merges light days into one task and splits a heavy one over several.
    """
    out = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    if partition_cols:
        out = out.hint("rebalance", *partition_cols)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols, "batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All batch outputs written so far (empty, with ``schema``, before the first batch)."""
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    stored = read_stored(spark, path, full)
    return spark.createDataFrame([], full) if stored is None else stored


def write_totals(totals: DataFrame, batch_id: int, path: str) -> None:
    """Store the totals after one micro-batch, in place of those after the batch before the last.

    There are few totals, so each version is one file, which appears as a whole; the version
    before stays for readers until then. A replayed batch writes the same version again.
    The totals are shuffled into that file: with ``coalesce`` one task would also have to keep
    the state of all partitions.
    """
    (totals.withColumn("batch_id", F.lit(batch_id).cast("long")).repartition(1)
     .write.mode("overwrite").parquet(f"{path}/turn={batch_id % 2}"))


def read_totals(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The latest totals (none, with ``schema``, before the first batch)."""
    stored = read_stored(spark, path, StructType([*schema.fields, StructField("batch_id", LongType())]))
    if stored is None:
        return spark.createDataFrame([], schema)
    latest = stored.agg(F.max("batch_id")).first()[0]
    return stored.where(F.col("batch_id") == latest).select(*schema.names)


def source_stream(spark: SparkSession, source_dir: str, table: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` as they land in ``source_dir``.

    A table is a file or a folder of part files named ``<table>*.parquet``, so one
    folder can receive several tables.  The schema is declared, never inferred.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir}/{table}*.parquet")


def run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
        processing_time: str | None = None, name: str | None = None, output_mode: str = "append"):
    """Start ``stream`` with ``foreachBatch(handler)``; with ``available_now`` wait until drained."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "1 minute").start()
