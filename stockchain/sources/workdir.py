"""Shared working folders for staged and published tables.

Work that must outlive a task (staged merges, published tables of a job run)
goes under the folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach.  Only a local session without that setting gets a
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from the session; a local session without one gets a fresh
    temporary folder.  On a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stockchain-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(hpath) and files.getFileStatus(hpath).isDirectory()


def _catalog_utils(spark: SparkSession):
    return spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils


def escape_partition_value(spark: SparkSession, value: str) -> str:
    """A partition value as Spark writes it in a folder name."""
    return _catalog_utils(spark).escapePathName(value)


def list_partition_folders(spark: SparkSession, path: str, columns: Sequence[str]) -> list[str]:
    """Partition folders ``c1=v1/c2=v2/...`` under ``path``, relative to it,
    read from the file listing alone."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [(root, "")]
    for column in columns:
        found = [(status.getPath(), f"{name}/{status.getPath().getName()}".lstrip("/"))
                 for folder, name in found for status in files.listStatus(folder)
                 if status.isDirectory() and status.getPath().getName().startswith(f"{column}=")]
    return [name for _, name in found]
