"""Session helpers: where jobs write their datasets and checkpoints.

Jobs write stage tables and checkpoints under a shared folder. It is read from the
session: ``spark.prospecta.workspace`` if set, else the folder named by
``spark.checkpoint.dir`` (or the SparkContext checkpoint directory). Only a local
session with neither setting gets a fresh private folder; a cluster session without
them is refused, because a machine-local folder is not visible to every executor.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.prospecta.workspace"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a private one only on a local master."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
            )
        conf_dir = tempfile.mkdtemp(prefix="prospecta-checkpoints-")
    sc.setCheckpointDir(conf_dir)
    return sc._jsc.sc().getCheckpointDir().get()


def workspace(spark: SparkSession) -> str:
    ws = spark.conf.get(WORKSPACE_CONF, None)
    if ws:
        return ws.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/prospecta-workspace"


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Output folder of one job over one input folder; a rerun reuses (and replaces) it."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{workspace(spark)}/{job}/{tag}"


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the workspace for intermediate tables of one run."""
    return f"{workspace(spark)}/scratch/{purpose}-{uuid.uuid4().hex[:12]}"
