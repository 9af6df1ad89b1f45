"""Session settings the jobs rely on, and the shared workspace folder.

All stored timestamps are UTC wall-clock values (``TIMESTAMP_NTZ``).  The
expressions in this package are written to be zone independent, but display
and the ``TIMESTAMP`` columns of the landed tables follow the session zone,
so jobs pin it to UTC.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Layout of the stored tables; raised when a change makes older ones unreadable.
TABLE_FORMAT = 4

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # The size of a NULL array is NULL, and overflow fails instead of giving NULL.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Stored tables are rewritten one touched partition at a time.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings every job in this package expects."""
    for key, value in _SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def workspace_root(spark: SparkSession) -> str:
    """Shared folder for stored tables, staging and stream checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``; every
    executor must be able to reach it.  Only a single-machine session
    without the setting, as in tests, gets a fresh local folder, which is then
    recorded as its checkpoint directory; on a cluster its absence is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="meterflow-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused sub-folder of the workspace for one run."""
    return os.path.join(workspace_root(spark), "meterflow", purpose, uuid.uuid4().hex)


def tables_root(spark: SparkSession, data_dir: str) -> str:
    """Workspace folder of the stored tables loaded from ``data_dir``.

    The folder also names the table format, so tables of another layout are
    never merged with (or served instead of) this one's.
    """
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:16]
    return os.path.join(
        workspace_root(spark), "meterflow", "tables", f"{tag}-v{TABLE_FORMAT}"
    )
