"""Where jobs write their tables.

Jobs write under the shared folder that the cluster configures as
`spark.checkpoint.dir`, in a fresh sub-folder per run, so every executor can
read what another wrote and a lost executor loses nothing.  Only a local
session with no such setting falls back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="almacen-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder for one run of a job."""
    return f"{shared_root(spark)}/almacen-{label}-{uuid.uuid4().hex[:12]}"
