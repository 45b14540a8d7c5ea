"""Where jobs put the files they write for themselves.

Jobs that stage data (keyless normalisation, write-then-read-back sinks,
streaming checkpoints) write under the shared folder the cluster names in
``spark.checkpoint.dir``.  Each call takes a fresh sub-folder so runs never
collide and nothing has to be deleted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` (or a directory set with
    ``SparkContext.setCheckpointDir``).  Only in local mode, where the machine
    is the whole cluster, is a missing setting filled with a new local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach (for example an object store prefix)"
            )
        base = tempfile.mkdtemp(prefix="frameweave-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder, labelled with ``name``."""
    return f"{shared_dir(spark)}/frameweave/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: point it at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/frameweave/rdd-checkpoints")
