"""Where jobs put intermediate tables, and whether a path exists."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system (HDFS, object store) so
    that intermediate tables and streaming checkpoints survive the loss of
    an executor.  Falls back to a folder set with
    ``SparkContext.setCheckpointDir``; only a local-mode session without
    either gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for intermediate tables")
        root = tempfile.mkdtemp(prefix="tessera-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whichever file system its path names."""
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(context._jsc.hadoopConfiguration()).exists(target)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    return [s.getPath().getName() for s in folder.getFileSystem(context._jsc.hadoopConfiguration()).listStatus(folder)]


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/tessera-work/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The rows are computed once, the lineage ends there, and every executor
    can read the files again.  Unlike after a checkpoint, Spark then plans with the
    size of the files, not with an estimate that grows with every join before.
    """
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
