"""Session settings and shared storage locations.

Observation and load times are wall-clock readings stored as UTC
timestamps, so every job pins the session time zone to UTC before it
builds a plan; dates and timestamps then read back exactly as received.

Jobs that persist state (published tables, the incremental fact, history
versions, stream checkpoints) write below the shared folder that the
cluster names in ``spark.checkpoint.dir``. Each run takes a fresh
sub-folder, so nothing written by another run is ever touched.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Folders taken for local sessions that name no shared folder, per application.
_LOCAL_ROOTS: dict[str, str] = {}


def ensure_utc(spark: SparkSession) -> None:
    """Read and write timestamps as wall-clock values (UTC session zone)."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for state and lineage cuts.

    Taken from ``spark.checkpoint.dir``. Only a local-mode session with
    no such setting gets a folder of its own (one per application, also
    registered as the checkpoint directory); a cluster session without it
    is an error, because a machine-local folder is not visible to other
    executors.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a shared folder before running persistent jobs"
        )
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="pricemart-")
        spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_ROOTS[app], "rdd"))
    return _LOCAL_ROOTS[app]


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/pricemart/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/rdd")
