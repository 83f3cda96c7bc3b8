"""Job settings read from the Spark session.

``growthlens.as_of``  the reporting date (``YYYY-MM-DD``) jobs run for when the
                      caller passes none.  Pinning it keeps scheduled reruns and
                      backfills reproducible; reports never read the clock.
``spark.checkpoint.dir``  the shared folder jobs write their tables, stream
                      checkpoints and snapshots under.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

AS_OF_KEY = "growthlens.as_of"

# Reporting date used when neither the caller nor the session names one.
DEFAULT_AS_OF = "2026-03-05"


def resolve_as_of(spark: SparkSession | None, as_of=None) -> _dt.date:
    """The explicit ``as_of``, else the session's ``growthlens.as_of``, else the default."""
    if as_of is None and spark is not None:
        as_of = spark.conf.get(AS_OF_KEY, None)
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, _dt.datetime):
        return as_of.date()
    if isinstance(as_of, _dt.date):
        return as_of
    return _dt.date.fromisoformat(str(as_of))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only a
    local-mode session without one gets a fresh private folder, which is also
    registered as its checkpoint dir so ``DataFrame.checkpoint`` works there.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="growthlens-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark)
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    path = f"{base}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
