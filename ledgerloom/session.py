"""Where jobs keep the tables they write.

Jobs that write intermediate or output tables put them under the shared folder
named by ``spark.checkpoint.dir``, so every executor can read them back and a
lost executor never takes a table with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir`` of the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the work root for one run of one job."""
    return f"{work_root(spark)}/ledgerloom/{label}/{uuid.uuid4().hex}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem object and Path for ``path`` (driver side only)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))
