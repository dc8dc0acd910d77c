"""Where jobs that write tables put them: the cluster's shared checkpoint folder.

Jobs that materialise outputs (the whole-chain run, the streaming jobs with their
checkpoints) write under the folder named by ``spark.checkpoint.dir``, which on a
cluster is shared storage every executor can reach. Only when the session has no
such folder (a local run or a test) is a fresh local folder created and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one only under a local master."""
    d = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder on shared storage: jobs write their outputs and stream state there"
            )
        d = tempfile.mkdtemp(prefix="meterflow-")
        spark.conf.set(CHECKPOINT_DIR, d)
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job. To resume a stream, or to write the same
    tables again, give the job the folder of the earlier run instead."""
    return f"{shared_dir(spark)}/meterflow/{job}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)
