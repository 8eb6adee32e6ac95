"""Where jobs keep intermediate tables and streaming progress.

Jobs that write and read back (maintenance runs, stream checkpoints, model
folders, lineage cuts of iterative algorithms) use the shared folder the
cluster names in ``spark.checkpoint.dir``. It is read from the session and
never replaced by a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error when the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach "
            "(for example an hdfs:// or s3a:// path) in the session configuration"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/tripyard/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared root when only the setting names it."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def filesystem(spark: SparkSession, path: str):
    """(Hadoop FileSystem for ``path``, the JVM gateway): listing and metadata only, no data."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jvm = filesystem(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path)))
