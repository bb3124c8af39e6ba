"""Session settings and shared storage locations.

Jobs that write tables or cut lineage need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``;
the library reads it from the session. Only a local session without one gets
a folder of its own; on a cluster that is an error, since each machine would
write to its own disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    Uses the session's checkpoint directory (``spark.checkpoint.dir`` or one
    set with ``setCheckpointDir``). When neither is set, a local session gets a
    fresh folder as its checkpoint directory, and any other session an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="logpulse-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    root = shared_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def new_table_name(name: str) -> str:
    """A new, unique table name for one run of a job."""
    return f"{name}_{uuid.uuid4().hex[:12]}"
