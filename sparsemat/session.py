"""Where jobs keep their durable outputs and checkpoints.

Jobs that write (loads, products, streams) put their files under the shared
folder the cluster names in ``spark.checkpoint.dir``. Only a local session
without that setting gets a fresh private folder, so a laptop run works out
of the box while a cluster run never lands on one machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session (created on demand for local runs)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="sparsemat-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/sparsemat/{name}-{uuid.uuid4().hex[:12]}"
