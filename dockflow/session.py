"""Session settings the jobs rely on, and the shared work folder.

All stamps in the store are zone-less local wall times held in Spark's
``TimestampType``. Reading and truncating them under a session zone of UTC
shows the wall time unchanged and keeps daylight-saving shifts out of
``date_trunc``/``hour``; every job therefore pins the session zone first.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WALL_CLOCK_ZONE = "UTC"


def use_wall_clock(spark: SparkSession) -> SparkSession:
    """Pin the session settings every job depends on."""
    spark.conf.set("spark.sql.session.timeZone", WALL_CLOCK_ZONE)
    # Written stamps are plain microsecond timestamps, so readers get
    # min/max statistics for pushdown (INT96 has none).
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder,
    because a machine-local folder is meaningless on a cluster.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs checkpoint and "
            "write their outputs there"
        )
    local = tempfile.mkdtemp(prefix="dockflow-")
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused output folder for one run of ``job``."""
    return f"{shared_dir(spark)}/dockflow-runs/{job}/{uuid.uuid4().hex}"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def wall_times(row) -> list:
    """Values of a row of ``wall_text`` columns as naive datetimes (None kept)."""
    import datetime as dt

    return [None if v is None else dt.datetime.fromisoformat(v) for v in row]
