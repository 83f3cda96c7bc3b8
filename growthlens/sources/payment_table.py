"""The stored payments table, in which every payment has its current status.

Batches of payments and of status updates go into it in any order. An update counts if it is newer
than the one its payment has; an update whose payment isn't there yet waits in a table beside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from growthlens.operators import revenue as rv
from growthlens.sources.day_store import WHOLE, Load, days_of
from growthlens.sources.tables import SCHEMAS

PAYMENTS, WAITING = "payments", "waiting_updates"
#: The update that a payment's status comes from; null if it is still its own.
_APPLIED = {"status_updated_at": "timestamp_ntz", "status_received_at": "timestamp_ntz",
            "status_update_id": "long"}
_STORED = StructType(list(SCHEMAS["payments"].fields))
for _name, _kind in _APPLIED.items():
    _STORED.add(_name, _kind)
_STORED.add("dt", "date")
_UPDATE = ["payment_id", "updated_at_ist", "received_at_ist", "update_id", "status"]
_UPDATES = StructType([SCHEMAS["payment_updates"][name] for name in _UPDATE])


def stored_payments(load: Load, days=None) -> DataFrame:
    """All stored columns of the payments, of all days or of some."""
    return load.read(PAYMENTS, _STORED, days)


def waiting_updates(load: Load) -> DataFrame:
    """The latest update of every payment that hasn't arrived."""
    return load.read(WAITING, _UPDATES)


def upsert_payments(load: Load, payments: DataFrame | None = None,
                    updates: DataFrame | None = None) -> list:
    """Bring a batch of payments, of status updates or of both in; return the days it changed.

    Only the days with a new payment or a newer status are written again. To find the days of
    updated payments, the ids of all stored payments are read, but no other wide column.
    Payments that are stored already are copies and change nothing.
    """
    spark = load.spark
    if payments is None:
        payments = spark.createDataFrame([], SCHEMAS["payments"])
    arrived = (payments.dropDuplicates(["payment_id"])
               .withColumns({name: F.lit(None).cast(kind) for name, kind in _APPLIED.items()})
               .withColumn("dt", F.to_date("created_at_ist")).select(_STORED.names).persist())
    pending = waiting_updates(load)
    if updates is not None:
        pending = pending.union(updates.select(_UPDATE))
    # Of a payment's updates only the latest can count.
    latest = F.max(F.struct(*[name for name in _UPDATE if name != "payment_id"])).alias("latest")
    pending = pending.groupBy("payment_id").agg(latest).select("payment_id", "latest.*").persist()

    keys = ["payment_id", "dt", *_APPLIED]
    known = stored_payments(load).select(keys).union(arrived.select(keys))
    newer = F.col("status_updated_at").isNull() | (
        F.struct("updated_at_ist", "received_at_ist", "update_id") > F.struct(*_APPLIED))
    days = days_of(arrived, known.join(pending, "payment_id").where(newer))
    before = stored_payments(load, days)
    rows = before.unionByName(arrived.join(before.select("payment_id"), "payment_id", "left_anti"))
    waiting = pending.join(known.select("payment_id"), "payment_id", "left_anti").select(_UPDATE)
    load.replace(WAITING, waiting, [WHOLE])
    load.replace(PAYMENTS, rv.apply_updates_to_table(rows, pending), days)
    arrived.unpersist()
    pending.unpersist()
    return days


def current_payments(spark: SparkSession, path: str) -> DataFrame:
    """One row per payment with its current status and when that was set by an update."""
    return stored_payments(Load(spark, path)).select(*SCHEMAS["payments"].names,
                                                     "status_updated_at")

